"""Document fingerprints of the words that follow very common ones.

Wherever common words (such as "the") stand in a text, the next two other words form
a signature. Boilerplate made of links and labels holds few common words, so a
fingerprint follows the prose. Everything here is made of built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fareflow.llm.common_words import COMMON_WORDS

_ANCHOR = "\x01"
_ANCHORS = "(?<= )(?:(?:" + "|".join(sorted({word for words in COMMON_WORDS.values() for word in words})) + ") )++"


def signature_set(text: Column) -> Column:
    """The text's signatures: distinct 32-bit hashes in ascending order.

    Case and punctuation don't count. A text without signatures has one for every
    two words in a row instead, and a text of one word has that word. Null texts and
    those without letters and digits have none.
    """
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    words = F.regexp_replace(words, "  +", " ")
    marked = F.regexp_replace(words, _ANCHORS, _ANCHOR)
    chains = F.regexp_extract_all(marked, F.lit(rf"{_ANCHOR}(?=(\S+ \S+))"), F.lit(1))
    pairs = F.regexp_extract_all(words, F.lit(r" (?=(\S+ \S+))"), F.lit(1))
    single = F.filter(F.array(F.trim(words)), lambda word: word != "")
    chosen = F.when(F.size(chains) > 0, chains).when(F.size(pairs) > 0, pairs).otherwise(single)
    return F.array_sort(F.array_distinct(F.transform(chosen, lambda chain: F.hash(F.translate(chain, _ANCHOR, "")))))


def fingerprint(signatures: Column) -> Column:
    """A signature set as text: its numbers, parted by spaces."""
    return F.array_join(signatures.cast("array<string>"), " ")


def likeness(left: Column, right: Column, at_least: float = 0.05) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty ones are alike.

    Where the lengths of the sets alone keep it under ``at_least``, the sets are not
    compared and the result is 0.
    """
    a, b = F.size(left), F.size(right)
    shared = F.size(F.array_intersect(left, right))
    return (
        F.when((a == 0) & (b == 0), F.lit(1.0))
        .when(F.least(a, b) < at_least * F.greatest(a, b), F.lit(0.0))
        .otherwise(shared / (a + b - shared))
    )
