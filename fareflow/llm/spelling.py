"""Groups of spellings: words one edit apart, and the common form behind a rare one.

Words are indexed by grams of variable length. A dictionary lists the frequent grams; a
gram found in it is lengthened letter by letter, up to half the word, so that lists of
words stay short. An edit changes a gram only if it touches it. Of two grams that do not
overlap one edit changes one at most, so merging the lists of a word's two rarest such
grams finds every word one edit away. Edit distance then decides.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.session import run_folder

LETTERS = "A-Za-zÀ-ÿ"
SHORTEST_GRAM = 2
LONGEST_GRAM = 8
#: A gram is frequent if it starts at more than one in so many letters; of each length only so many can be.
FREQUENT = 50_000
#: Shorter words have no two grams that do not overlap.
LEAST_LENGTH = 2 * SHORTEST_GRAM

_RUN = re.compile(f"[{LETTERS}]+")
_GAP = re.compile(f"[^{LETTERS}]")
_PIECE = 1 << 20
_DISTINCT = 1 << 17

_GRAMS = "array<struct<gram string, start int, size int, longer boolean>>"


def lower_ascii(text: str) -> str:
    """``text`` with only A-Z in lower case."""
    return text.encode().lower().decode()


def _added_up(pieces: Iterable[list[str]]) -> Iterator[pa.RecordBatch]:
    """``item`` and how often it occurs (``n``), a batch whenever many different ones have come together."""
    counts: Counter[str] = Counter()

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["item", "n"])

    for piece in pieces:
        counts.update(piece)
        if len(counts) > _DISTINCT:
            yield batch()
            counts.clear()
    yield batch()


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
    """Runs of letters of every text; long texts come in pieces that end between words."""
    for batch in batches:
        for value in batch.column("text"):
            text, start = value.as_py() or "", 0
            while start < len(text):
                gap = _GAP.search(text, start + _PIECE)
                end = gap.start() if gap else len(text)
                yield _RUN.findall(lower_ascii(text[start:end]))
                start = end


def count_words(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of all runs of letters in ``text``, A-Z in lower case; null texts have none."""
    counts = documents.select("text").mapInArrow(lambda batches: _added_up(_words(batches)), "item string, n bigint")
    return counts.groupBy(F.col("item").alias("word")).agg(F.sum("n").alias("n"))


def _longest(size: int) -> int:
    return min(LONGEST_GRAM, (size + 1) // 2)


def frequent_grams(words: DataFrame) -> dict[str, int]:
    """The dictionary: frequent grams of all words, and at how many places they start."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[list[str]]:
        for batch in batches:
            for word in batch.column("word").to_pylist():
                sizes = range(SHORTEST_GRAM, _longest(len(word)) + 1)
                yield [word[start : start + size] for size in sizes for start in range(len(word) - size + 1)]

    letters = words.agg(F.sum(F.length("word"))).first()[0] or 0
    counts = words.select("word").mapInArrow(lambda batches: _added_up(grams(batches)), "item string, n bigint")
    counts = counts.groupBy("item").agg(F.sum("n").alias("n")).where(F.col("n") * FREQUENT > letters)
    found = counts.toArrow()
    return dict(zip(found["item"].to_pylist(), found["n"].to_pylist(), strict=True))


def split_grams(word: str, longest: int, frequent: dict[str, int]) -> list[tuple[str, int]]:
    """The gram at each start: two letters, and more as long as it is frequent."""
    size, found = len(word), []
    for start in range(size - SHORTEST_GRAM + 1):
        end = start + SHORTEST_GRAM
        stop = min(size, start + longest)
        while end < stop and word[start:end] in frequent:
            end += 1
        found.append((word[start:end], start))
    return found


def rarest_apart(grams: list[tuple[str, int]], frequent: dict[str, int]) -> tuple[tuple[str, int], tuple[str, int]]:
    """Of all pairs of grams that do not overlap the one with the fewest words in its lists, as the dictionary knows."""
    costs = [frequent.get(gram, 0) for gram, _ in grams]
    by_end = sorted(range(len(grams)), key=lambda at: grams[at][1] + len(grams[at][0]))
    best, left, passed = None, None, 0
    for right, (_, start) in enumerate(grams):
        while passed < len(by_end) and grams[by_end[passed]][1] + len(grams[by_end[passed]][0]) <= start:
            at = by_end[passed]
            if left is None or (costs[at], -len(grams[at][0])) < (costs[left], -len(grams[left][0])):
                left = at
            passed += 1
        if left is not None:
            cost = (costs[left] + costs[right], -len(grams[left][0]) - len(grams[right][0]))
            if best is None or cost < best[0]:
                best = (cost, grams[left], grams[right])
    return best[1], best[2]


def _words_met(words: DataFrame) -> DataFrame:
    """``word`` and ``other`` with their ``n`` and ``other_n`` of words one edit apart; a pair can come twice.

    Words look for others as long as themselves, or one letter longer. To be found by a
    shorter word, a word is also split as that one is.
    """
    frequent = frequent_grams(words)

    @F.arrow_udf(_GRAMS)
    def held(column: pa.Array) -> pa.Array:
        rows = []
        for word in column.to_pylist():
            size = len(word)
            rows.append([(gram, start, size, False) for gram, start in split_grams(word, _longest(size), frequent)])
            if size > LEAST_LENGTH:
                rows[-1] += [(gram, start, size - 1, True) for gram, start in split_grams(word, _longest(size - 1), frequent)]
        return _gram_lists(rows)

    @F.arrow_udf(_GRAMS)
    def sought(column: pa.Array) -> pa.Array:
        rows = []
        for word in column.to_pylist():
            size = len(word)
            (left, at), (right, then) = rarest_apart(split_grams(word, _longest(size), frequent), frequent)
            rows.append([(left, at, size, False), (right, then, size, False), (left, at, size, True), (right, then + 1, size, True)])
        return _gram_lists(rows)

    key = F.xxhash64("one.gram", "one.start", "one.size", "one.longer").alias("key")
    index = words.select(F.col("word").alias("other"), F.col("n").alias("other_n"), F.explode(held("word")).alias("one"))
    index = index.select(key, "other", "other_n")
    probes = words.select("word", "n", F.explode(sought("word")).alias("one")).select(key, "word", "n", "one.longer")
    # The index has many rows a word, but Spark judges its size by that of the words and would broadcast it.
    met = probes.join(index.hint("merge"), "key").where("longer or word < other").where(F.levenshtein("word", "other", 1) == 1)
    return met.select("word", "n", "other", "other_n")


def _near_words(words: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``other`` with their ``n`` and ``other_n``, both ways round, of all words one edit apart."""
    _words_met(words).write.parquet(f"{folder}/near")
    near = words.sparkSession.read.parquet(f"{folder}/near")
    back = near.select(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n"))
    return near.union(back).distinct()


def _gram_lists(rows: list[list[tuple[str, int, int, bool]]]) -> pa.Array:
    flat = [one for row in rows for one in row]
    kinds = (("gram", pa.string()), ("start", pa.int32()), ("size", pa.int32()), ("longer", pa.bool_()))
    columns = [pa.array([one[at] for one in flat], kind) for at, (_, kind) in enumerate(kinds)]
    ends = [0]
    for row in rows:
        ends.append(ends[-1] + len(row))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(columns, [name for name, _ in kinds]))


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word`` and ``root`` of every word that has a form; each turn doubles how far forms are followed."""
    spark = forms.sparkSession
    forms.select("word", F.col("form").alias("root")).write.parquet(f"{folder}/roots-0")
    turn, further = 0, 1
    while further:
        roots = spark.read.parquet(f"{folder}/roots-{turn}")
        turn += 1
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        stepped = roots.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.col("after").isNotNull().alias("moved"))
        stepped.write.parquet(f"{folder}/roots-{turn}")
        further = spark.read.parquet(f"{folder}/roots-{turn}").where("moved").limit(1).count()
    return spark.read.parquet(f"{folder}/roots-{turn}").select("word", "root")


def group_spellings(words: DataFrame, times: int = 10) -> DataFrame:
    """Every word with the more common ``form`` one edit away, if there is one, and the ``root`` of its group.

    ``words`` has ``word`` and its number of occurrences, ``n``. Two words are near if inserting,
    deleting or replacing one code point turns one into the other. A word's form is the
    near word that occurs most (the first in code-point order of several), if it occurs at least
    ``times`` as often as the word. Following forms leads to the root; a word without form is
    its own. Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` (number of near words) and ``form_n``.

    Rows of one word are added up (null counts are 0); rows without a word are left out.
    Words under four letters are near to none. Intermediate tables are stored in the session's
    shared folder.
    """
    folder = run_folder(words.sparkSession, "spellings")
    words = words.where("word is not null").groupBy("word").agg(F.sum(F.coalesce("n", F.lit(0))).cast("bigint").alias("n"))
    words.write.parquet(f"{folder}/words")
    words = words.sparkSession.read.parquet(f"{folder}/words")
    near = _near_words(words.where(F.length("word") >= LEAST_LENGTH), folder)
    most = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("most")
    found = near.groupBy("word", "n").agg(F.count("*").alias("n_near"), most)
    common = -F.col("most.less") >= times * F.col("n")
    found = found.select("word", "n_near", F.when(common, F.col("most.other")).alias("form"), F.when(common, -F.col("most.less")).alias("form_n"))
    found.write.parquet(f"{folder}/forms")
    found = words.sparkSession.read.parquet(f"{folder}/forms")
    roots = _roots(found.where("form is not null"), folder)
    grouped = words.join(found, "word", "left").join(roots, "word", "left")
    return grouped.select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
