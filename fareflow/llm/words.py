"""Words, word hashes and shingles of Arrow text columns, computed on whole batches.

A word is a run of bytes other than space and ``\\x09`` to ``\\x0D``; hashes
ignore the case of A-Z. Texts are worked on in slices of bounded size, so the
memory a task needs follows its longest text, not its batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
SHINGLE_WORDS = 5

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but the letters; words between these have no punctuation.
NO_LETTER = np.zeros(256, bool)
NO_LETTER[:0x80] = [not chr(code).isalpha() for code in range(0x80)]
#: Every ASCII character but letters and digits.
NO_ALPHANUMERIC = np.zeros(256, bool)
NO_ALPHANUMERIC[:0x80] = [not chr(code).isalnum() for code in range(0x80)]

_BYTE_VALUES = np.random.default_rng(20260301).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_EXACT_VALUES = _BYTE_VALUES.copy()
_BYTE_VALUES[ord("A") : ord("Z") + 1] = _BYTE_VALUES[ord("a") : ord("z") + 1]

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


class TextSlice(NamedTuple):
    """Some consecutive rows of a text column: UTF-8 bytes and each row's start in them."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a slice: hash, first byte and end byte of each, and each row's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray


def text_slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a text column into runs of rows of about ``size`` bytes; a null is an empty text."""
    if not len(column):
        return
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + size, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextSlice(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def running_hash(data: np.ndarray, exact_case: bool = False) -> np.ndarray:
    """Prefix sums from which ``span_hash`` takes the hash of any span of bytes."""
    values = _EXACT_VALUES if exact_case else _BYTE_VALUES
    up, _ = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * up[: len(data)], out=sums[1:])
    return sums


def span_hash(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans hash alike anywhere."""
    _, down = _power_tables(len(sums))
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(part: TextSlice, between: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every word, and each row's first word; ``between`` marks the bytes that part words."""
    gap = between[part.data]
    size = len(gap)
    opens = np.ones(size + 1, bool)
    opens[1:] = np.append(gap[:-1], True) if size else True
    opens[part.offsets] = True
    starts = np.flatnonzero(opens[:size] & ~gap)
    closes = np.ones(size, bool)
    closes[:-1] = gap[1:]
    inner = part.offsets[part.offsets > 0] - 1
    closes[inner] = True
    ends = np.flatnonzero(closes & ~gap) + 1
    return starts, ends, np.searchsorted(starts, part.offsets)


def hash_words(part: TextSlice, between: np.ndarray = WHITE_SPACE) -> Words:
    starts, ends, rows = split_words(part, between)
    return Words(span_hash(running_hash(part.data), starts, ends), starts, ends, rows)


def shingle_sets(part: TextSlice, size: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each row's distinct shingle hashes, ascending.

    A text with fewer than ``size`` words has one shingle, its whole sequence;
    a text without words has none.
    """
    words = hash_words(part)
    count = len(words.hashes)
    weights = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    padded = np.append(words.hashes, np.zeros(size, np.uint64))
    sums = np.zeros(count, np.uint64)
    for k in range(size):
        sums += padded[k : k + count] * weights[k]
    sums = mix(sums)
    for first, end in zip(words.rows[:-1], words.rows[1:], strict=True):
        if end - first >= size:
            yield np.unique(sums[first : end - size + 1])
        elif end > first:
            short = np.sum(words.hashes[first:end] * weights[: end - first], dtype=np.uint64)
            yield mix(np.array([short + np.uint64(end - first)], np.uint64))
        else:
            yield np.zeros(0, np.uint64)
