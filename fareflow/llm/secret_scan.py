"""Secrets in texts: keyword search, anchored patterns at the hits, checksum validation."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "github", "npm")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
GITHUB = re.compile(r"gh[pousr]_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
NPM = re.compile(r"npm_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")

KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "github", "gho_": "github", "ghu_": "github", "ghs_": "github",
    "ghr_": "github", "npm_": "npm",
}

_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"


def token_checksum(body: str) -> str:
    """CRC-32 of a token's random part in six base-62 digits, as these tokens end."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def _sums_up(match: re.Match) -> bool:
    return token_checksum(match[1]) == match[2]


#: For each kind with keywords: its pattern and what a match must meet beyond it.
_PATTERNS = {
    "assign": (ASSIGN, lambda match: len(match[2]) >= 12),
    "access": (ACCESS, lambda match: len(match[0]) >= 18),
    "github": (GITHUB, _sums_up),
    "npm": (NPM, _sums_up),
}


def _keyword_search() -> ahocorasick.Automaton:
    search = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        search.add_word(word, (len(word), kind))
    search.make_automaton()
    return search


def _lower(text: str) -> str:
    """Lower case with every character at its place (a few characters lower to two)."""
    lower = text.lower()
    return lower if len(lower) == len(text) else "".join(c.lower() if c.isascii() else c for c in text)


def _spans(text: str, search: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    found = [("hex", *match.span()) for match in HEX.finditer(text)]
    past = dict.fromkeys(_PATTERNS, 0)
    hits = sorted((end + 1 - length, kind) for end, (length, kind) in search.iter(_lower(text)))
    for start, kind in hits:
        pattern, holds = _PATTERNS[kind]
        if start >= past[kind] and (match := pattern.match(text, start)):
            past[kind] = match.end()
            if holds(match):
                found.append((kind, start, match.end()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def find_secrets(text: Column) -> Column:
    """Secrets of a text column as an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    ``assign``: a value of 12 or more characters assigned to a password, secret,
    token or API key. ``access``: a cloud access key id of 18 or more characters.
    ``hex``: 16 or more hexadecimal digits. ``github``, ``npm``: tokens whose
    embedded checksum holds. Matches of a kind are leftmost and don't overlap.
    Spans come by start, then in the order of ``KINDS``. A null text has none.
    """

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        search = _keyword_search()
        for texts in batches:
            yield pd.Series([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in _spans(t or "", search)] for t in texts])

    return scan(text)
