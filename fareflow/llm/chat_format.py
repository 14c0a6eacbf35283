"""Chat turns as training text, with what is said in images, audio and documents.

A turn is a list of typed parts. A visitor writes them in order: text as it is, every
attachment as a placeholder, with a record of where it lies and how many tokens a model
will put in the placeholder's place. ``<|`` opens a control string in the template and
nowhere else: inside texts a backslash parts the two characters, and reading takes it out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from math import ceil
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One part of a turn. Text parts fill ``text``, all others ``reference`` and what their size is measured by.
PART_TYPE = "struct<type string, text string, reference string, width int, height int, seconds double, pages int>"

_FORMATTED = pa.struct(
    {
        "text": pa.string(),
        "loss": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "attachments": pa.list_(pa.struct({"type": pa.string(), "reference": pa.string(), "start": pa.int64(), "tokens": pa.int64()})),
    }
)
_FORMATTED_TYPE = (
    "struct<text string, loss array<struct<start bigint, end bigint>>, "
    "attachments array<struct<type string, reference string, start bigint, tokens bigint>>>"
)
_DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

_PLACEHOLDER = re.compile(r"<\|(image|audio|document)\|>")


class TokenRates(NamedTuple):
    """How many tokens attachments expand to: one per image patch (side in pixels), and so many a second and a page."""

    patch: int = 28
    second: float = 25.0
    page: int = 1024


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class PartWriter:
    """Writes the parts of one turn and notes spans of text and attachments, in code points."""

    def __init__(self, head: str, rates: TokenRates):
        self.written, self.size, self.rates = [head], len(head), rates
        self.pending: list[str] = []
        self.texts: list[dict] = []
        self.attachments: list[dict] = []

    def visit(self, part: dict) -> None:
        getattr(self, f"visit_{part['type']}", self.visit_text)(part)

    def visit_text(self, part: dict) -> None:
        self.pending.append(part["text"] or "")

    def visit_image(self, part: dict) -> None:
        sides = [ceil((part[side] or 0) / self.rates.patch) for side in ("width", "height")]
        self._attach(part, sides[0] * sides[1])

    def visit_audio(self, part: dict) -> None:
        self._attach(part, ceil((part["seconds"] or 0) * self.rates.second))

    def visit_document(self, part: dict) -> None:
        self._attach(part, (part["pages"] or 0) * self.rates.page)

    def _write(self, text: str) -> None:
        self.written.append(text)
        self.size += len(text)

    def _attach(self, part: dict, tokens: int) -> None:
        self.end_text()
        self.attachments.append({"type": part["type"], "reference": part["reference"], "start": self.size, "tokens": max(tokens, 1)})
        self._write(f"<|{part['type']}|>")

    def end_text(self) -> None:
        """Write the text parts since the last attachment as one, so that no control string forms where two meet."""
        text = escape("".join(self.pending))
        self.pending = []
        if text:
            self.texts.append({"start": self.size, "end": self.size + len(text)})
            self._write(text)


def write_turn(role: str | None, parts: list[dict] | None, rates: TokenRates = TokenRates()) -> dict:
    name = escape((role or "").replace("\\", "\\\\").replace("\n", "\\n"))
    writer = PartWriter(f"<|im_start|>{name}\n", rates)
    for part in parts or ():
        if part is not None:
            writer.visit(part)
    writer.end_text()
    text = "".join([*writer.written, "<|im_end|>\n"])
    return {"text": text, "loss": writer.texts if role == "assistant" else [], "attachments": writer.attachments}


def read_turn(text: str) -> tuple[str, list[tuple[str, str | None]]]:
    """Role and parts of a written turn: ``("text", its text)``, or an attachment's type and None."""
    name, content = text.removeprefix("<|im_start|>").removesuffix("<|im_end|>\n").split("\n", 1)
    name = re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], unescape(name))
    pieces = _PLACEHOLDER.split(content)
    parts = [(kind, None) if at % 2 else ("text", unescape(kind)) for at, kind in enumerate(pieces) if at % 2 or kind]
    return name, parts


def text_part(text: Column) -> Column:
    """A turn's parts where all it has is a text; a null text is an empty one."""
    return F.array(F.struct(F.lit("text").alias("type"), F.coalesce(text, F.lit("")).alias("text"))).cast(
        "array<struct<type string, text string>>"
    )


def formatted_turn(role: Column, parts: Column, rates: TokenRates = TokenRates()) -> Column:
    """A turn as the struct ``text``, ``loss`` and ``attachments``.

    ``parts`` is an array of ``PART_TYPE``; fields that no part uses can be missing. ``loss``
    lists the spans of ``text`` that a model learns to write: the texts of the role
    ``assistant``, without placeholders and turn marks. The k-th placeholder stands for the
    k-th of ``attachments``, each with the number of tokens that it expands to (1 at least).
    Spans count code points.

    A null role is an empty one, null parts are left out, null texts are empty, and a part of
    another type counts as text. A turn without parts still has its marks.
    """

    @F.arrow_udf(_FORMATTED_TYPE)
    def form(roles: pa.Array, parts: pa.Array) -> pa.Array:
        absent = dict.fromkeys(("type", "text", "reference", "width", "height", "seconds", "pages"))
        turns = []
        for name, own in zip(roles.to_pylist(), parts.to_pylist(), strict=True):
            turns.append(write_turn(name, [absent | part for part in own or () if part is not None], rates))
        return pa.array(turns, _FORMATTED)

    return form(role, parts)


class _Conversation:
    """Running digests of one conversation, so that its length does not matter."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = sha256(), sha256()

    def add(self, formatted: dict) -> None:
        text = formatted["text"]
        role, parts = read_turn(text)
        self.turns += 1
        self.chars += len(text)
        self.all.update(f"{role}\n{''.join(part or '' for _, part in parts)}\n".encode())
        for span in formatted["loss"]:
            learnt = unescape(text[span["start"] : span["end"]])
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What each conversation says, read back from its formatted turns.

    ``turns`` has ``conv_id``, ``turn`` and ``formatted`` (of ``formatted_turn``). Digests cover role
    and text of every turn, and all text under the loss spans, control strings as they were first
    written. Turns are taken in order of ``turn`` (nulls first), equal ones in order of
    their text; repeated turns count each time. Rows without ``conv_id`` form one conversation.

    A digest can't be put together from parts, so one task reads each conversation, turn by turn.
    """
    conv_type = turns.schema["conv_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *(field.split()[0] for field in _DIGESTS.split(", "))]
        types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current = None
        for batch in batches:
            done = []
            for conv_id, formatted in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "formatted")), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current.row()] if current else []
                    current = _Conversation(conv_id)
                current.add(formatted)
            types = [batch.schema.field("conv_id").type, *types[-5:]]
            yield pa.RecordBatch.from_arrays([pa.array([row[at] for row in done], kind) for at, kind in enumerate(types)], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(current.row(), types, strict=True)], names)

    ordered = turns.select("conv_id", "turn", "formatted").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "formatted.text").select("conv_id", "formatted")
    return ordered.mapInArrow(read, f"conv_id {conv_type}, {_DIGESTS}")
