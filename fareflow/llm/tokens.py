"""Token ids of whole text columns.

``tokenizers`` works word by word, and most words repeat. The texts of a batch
are therefore cut into the tokenizer's words with array operations, each word is
looked up in a table of words seen before, and only new words go through the
tokenizer. Texts holding characters whose class differs between Unicode versions,
or a special token's text, go through the tokenizer whole.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
from tokenizers import Tokenizer

from fareflow.llm.words import mix

LETTER, NUMBER, OTHER, SPACE, BORDER, UNSURE = range(6)
_BORDER_CHAR = "\U0010ffff"

SLICE_CHARS = 1 << 17
TABLE_SLOTS = 1 << 19
WIDEST = 10

#: Characters that the Unicode standard lists as white space.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

_CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


def _character_classes() -> np.ndarray:
    classes = np.full(0x110000, UNSURE, np.uint8)
    stable = unicodedata.ucd_3_2_0
    for code in range(0x30000):
        char = chr(code)
        kind = unicodedata.category(char)
        if kind == stable.category(char) and kind not in ("Cn", "Cs"):
            classes[code] = {"L": LETTER, "N": NUMBER}.get(kind[0], OTHER)
    classes[_WHITE_SPACE] = SPACE
    classes[0x180E] = UNSURE
    classes[ord(_BORDER_CHAR)] = BORDER
    return classes


class BatchTokenizer:
    """Token ids of many texts by a byte-level BPE tokenizer file, given as its JSON text."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        self.special = [added["content"] for added in parts.get("added_tokens", [])]
        splitter = parts.get("pre_tokenizer") or {}
        self.by_word = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and parts.get("normalizer") is None
        )
        self.classes = _character_classes()
        self.keys = np.zeros(TABLE_SLOTS, np.uint64)
        self.counts = np.zeros(TABLE_SLOTS, np.uint8)
        self.ids = np.zeros((TABLE_SLOTS, WIDEST), np.uint32)
        self.values = mix(np.arange(1, 0x110001, dtype=np.uint64))
        base = np.full(SLICE_CHARS, 0x9E3779B97F4A7C15, np.uint64)
        base[0] = 1
        self.powers = np.multiply.accumulate(base)
        base[1:] = pow(0x9E3779B97F4A7C15, -1, 1 << 64)
        self.inverse = np.multiply.accumulate(base)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each text, as the tokenizer gives them without added special tokens."""
        waiting: list[str] = []
        size = 0
        for text in texts:
            if size and size + len(text) + 1 > SLICE_CHARS - 2:
                yield from self._slice(waiting)
                waiting, size = [], 0
            if len(text) + 3 > SLICE_CHARS:
                yield self.whole(text)
                continue
            waiting.append(text)
            size += len(text) + 1
        if waiting:
            yield from self._slice(waiting)

    def _slice(self, texts: list[str]) -> Iterator[np.ndarray]:
        odd = {at for at, text in enumerate(texts) if not self.by_word or any(word in text for word in self.special)}
        joined = _BORDER_CHAR + _BORDER_CHAR.join("" if at in odd else text for at, text in enumerate(texts)) + _BORDER_CHAR
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = self.classes[codes]
        borders = np.flatnonzero(kinds == BORDER)
        if len(borders) != len(texts) + 1:  # a text holds the border character itself
            yield from map(self.whole, texts)
            return
        odd.update(np.searchsorted(borders, np.flatnonzero(kinds == UNSURE)) - 1)
        starts = word_starts(codes, kinds)
        ids, ends = self._look_up(joined, codes, starts, kinds[starts] == BORDER)
        first = ends[np.searchsorted(starts, borders)]
        for at, text in enumerate(texts):
            yield self.whole(text) if at in odd else ids[first[at] : first[at + 1]]

    def _look_up(self, joined: str, codes: np.ndarray, starts: np.ndarray, border: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many there are up to the end of each word."""
        sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(self.values[codes] * self.powers[: len(codes)], out=sums[1:])
        stops = np.append(starts[1:], len(codes))
        keys = mix((sums[stops] - sums[starts]) * self.inverse[starts]) | np.uint64(1)
        slots = (keys >> np.uint64(40)).astype(np.int64) % TABLE_SLOTS
        counts = self.counts[slots].astype(np.int64)
        counts[border] = 0
        missing = np.flatnonzero((self.keys[slots] != keys) & ~border)
        ids = self.ids[slots]
        if not len(missing):
            return ids[np.arange(WIDEST) < counts[:, None]], np.cumsum(counts)

        _, first, which = np.unique(keys[missing], return_index=True, return_inverse=True)
        new = missing[first]
        words = [joined[a:b] for a, b in zip(starts[new], stops[new], strict=True)]
        encoded = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        flat = np.array(encoded.ids, np.uint32)
        lengths = np.bincount(np.array(encoded.word_ids, np.int64), minlength=len(words))
        offsets = np.append(0, np.cumsum(lengths))
        if lengths.max() > WIDEST:  # words too long for the table widen this slice alone
            ids = np.pad(ids, ((0, 0), (0, int(lengths.max()) - WIDEST)))
        table = np.zeros((len(words), ids.shape[1]), np.uint32)
        inside = np.arange(ids.shape[1]) < lengths[:, None]
        table[inside] = flat
        assert offsets[-1] == len(flat)
        ids[missing] = table[which]
        counts[missing] = lengths[which]
        fits = lengths <= WIDEST
        kept = slots[new[fits]]
        self.keys[kept] = keys[new[fits]]
        self.ids[kept] = table[fits, :WIDEST]
        self.counts[kept] = lengths[fits]
        return ids[np.arange(ids.shape[1]) < counts[:, None]], np.cumsum(counts)


def word_starts(codes: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Where the byte-level tokenizer's words start; each border character is a word of its own.

    A word is a run of letters, of numbers or of other characters, with one plain
    space before it. White space left over is a word, but for its last character,
    which stands alone before text. A contraction such as ``'s`` is a word where no
    run before it takes its apostrophe.
    """
    change = np.ones(len(codes), bool)
    change[1:] = (kinds[1:] != kinds[:-1]) | (kinds[1:] == BORDER)
    space = kinds == SPACE
    last = np.zeros(len(codes), bool)  # last white space before text
    last[:-1] = space[:-1] & ~space[1:] & (kinds[1:] != BORDER)
    starts = change | last
    joins = np.flatnonzero(last & (codes == 0x20)) + 1
    starts[joins] = False
    quotes = np.flatnonzero((codes[:-1] == 0x27) & starts[:-1] & (kinds[1:] == LETTER))
    for at in quotes:
        after = codes[at + 1 : at + 3].tobytes().decode("utf-32-le", "surrogatepass")
        for ending in _CONTRACTIONS:
            if after.startswith(ending):
                starts[at + 1] = False
                if kinds[at + 1 + len(ending)] == LETTER:
                    starts[at + 1 + len(ending)] = True
                break
    return np.flatnonzero(starts)
