"""Lines that repeat earlier ones, equal or a few edits apart.

A line within some edits of another keeps at least one of its segments, if it is cut
into one segment more than that. Each line is indexed by the hashes of its segments
and its length, and probed with the substrings that may be a segment of a line of its
length or a shorter one. Lines that meet are compared by bit-parallel edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.ngram_join import row_hash, set_hash, similar_pairs
from fareflow.llm.slots import filled_slots, in_slots
from fareflow.llm.words import SLICE_BYTES, WHITE_SPACE, TextSlice, mix, running_hash, shingle_sets, span_hash, text_slices
from fareflow.session import run_folder

#: Texts that a worker holds as Python strings while it cuts lines.
TEXTS_AT_ONCE = 100


def _lines(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and end byte of every line, and each text's first line."""
    breaks = np.flatnonzero(part.data == 0x0A)
    ends = np.sort(np.append(breaks, part.offsets[1:]), kind="stable")
    starts = np.sort(np.append(breaks + 1, part.offsets[:-1]), kind="stable")
    return starts, ends, np.searchsorted(breaks, part.offsets) + np.arange(len(part.offsets))


def _places(edits: int) -> list[tuple[int, int, int]]:
    """How many bytes shorter a similar line may be, each of its segments, and how far that can have moved.

    A segment can only have moved by the edits left and right of it.
    """
    found = []
    for shorter in range(edits + 1):
        for segment in range(edits + 1):
            after = edits - segment
            moves = range(max(-segment, shorter - after), min(segment, shorter + after) + 1)
            found += [(shorter, segment, moved) for moved in moves]
    return found


def _segment_span(starts: np.ndarray, ends: np.ndarray, edits: int, place: tuple[int, int, int]) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte, in each line, of what may be a similar line's segment."""
    shorter, segment, moved = place
    size = ends - starts - shorter
    begin = np.clip(starts + size * segment // (edits + 1) + moved, starts, ends)
    return begin, np.clip(starts + size * (segment + 1) // (edits + 1) + moved, begin, ends)


def _segment_keys(
    sums: np.ndarray, starts: np.ndarray, ends: np.ndarray, edits: int, places: list[tuple[int, int, int]]
) -> np.ndarray:
    """A column of hashes for every place; a line's own segments and what others probe with give equal keys."""
    keys = []
    for place in places:
        content = span_hash(sums, *_segment_span(starts, ends, edits, place))
        size = ends - starts - place[0]
        keys.append(mix(content + mix((size * (edits + 1) + place[1]).astype(np.uint64))))
    return np.stack(keys, axis=1)


def _rest_keys(contents: list[bytes], edits: int, place: tuple[int, int, int]) -> np.ndarray:
    """Keys of lines without the segment at a place: what is left of similar lines is similar too."""
    sizes = np.array([len(content) for content in contents])
    begins, ends = _segment_span(np.zeros_like(sizes), sizes, edits, place)
    rests = [content[:begin] + content[end:] for content, begin, end in zip(contents, begins.tolist(), ends.tolist(), strict=True)]
    last = np.cumsum(sizes - ends + begins)
    sums = running_hash(np.frombuffer(b"".join(rests), np.uint8), exact_case=True)
    places = [one for one in _places(edits) if one[0] == place[0]]
    return _segment_keys(sums, np.append(0, last[:-1]), last, edits, places)


def _keys_beside(contents: list[bytes], shared: np.ndarray, edits: int) -> pa.Array:
    """For each line, a list of the keys of what is left beside the segment that has the shared key."""
    places = _places(edits)
    last = np.cumsum([len(content) for content in contents])
    sums = running_hash(np.frombuffer(b"".join(contents), np.uint8), exact_case=True)
    keys = _segment_keys(sums, np.append(0, last[:-1]), last, edits, places)
    rows, held = np.nonzero(keys.view(np.int64) == shared[:, None])
    found, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for place in np.unique(held):
        own = rows[held == place]
        rest = _rest_keys([contents[row] for row in own], edits, places[place])
        found.append(rest.ravel())
        owners.append(np.repeat(own, rest.shape[1]))
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    ends = np.searchsorted(owner[order], np.arange(len(contents) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)[order].view(np.int64)))


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``doc_id``, ``row``, ``line_no`` and ``line`` (hash) of every line that is not blank."""
    for batch in batches:
        for part in text_slices(batch.column("text")):
            starts, ends, rows = _lines(part)
            row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
            filled = np.append(0, np.cumsum(~WHITE_SPACE[part.data]))
            kept = np.flatnonzero(filled[ends] > filled[starts])
            hashes = span_hash(running_hash(part.data, exact_case=True), starts[kept], ends[kept])
            columns = [batch.column(name).take(pa.array(part.first_row + row[kept])) for name in ("doc_id", "row")]
            columns += [pa.array((kept - rows[row[kept]]).astype(np.int32)), pa.array(hashes.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "line_no", "line"])


def _key_rows(min_bytes: int, edits: int):
    """``key`` and ``line`` for every place in every line long enough; lines seen lately give none."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = _places(edits)
        lately = np.zeros(1 << 16, np.uint64)
        for batch in batches:
            for part in text_slices(batch.column("text")):
                starts, ends, _ = _lines(part)
                sums = running_hash(part.data, exact_case=True)
                long = ends - starts >= min_bytes
                lines, first = np.unique(span_hash(sums, starts[long], ends[long]), return_index=True)
                slots = (lines & np.uint64(len(lately) - 1)).astype(np.int64)
                new = lately[slots] != lines
                lately[slots] = lines
                lines, first = lines[new], first[new]
                keys = _segment_keys(sums, starts[long][first], ends[long][first], edits, places)
                columns = [keys.ravel().view(np.int64), np.repeat(lines.view(np.int64), len(places))]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names=["key", "line"])

    return find


def _sets_of(filled: np.ndarray):
    """Hash and size of the shingle set of rows whose hash may be among the wanted ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("row").to_numpy().view(np.uint64)
            wanted = batch.filter(pa.array(in_slots(rows, filled)))
            for part in text_slices(wanted.column("text")):
                sets = [(set_hash(elements), len(elements)) for elements in shingle_sets(part)]
                names, sizes = np.array(sets, np.uint64).reshape(-1, 2).T
                own = wanted.column("row").slice(part.first_row, len(sets))
                columns = [own, pa.array(names.view(np.int64)), pa.array(sizes.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "set", "n_shingles"])

    return find


def _texts_of(filled: np.ndarray):
    """Texts of lines whose hash may be among the wanted ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                starts, ends, _ = _lines(part)
                hashes = span_hash(running_hash(part.data, exact_case=True), starts, ends)
                _, first = np.unique(hashes, return_index=True)
                wanted = first[in_slots(hashes[first], filled)]
                texts = pa.array([part.data[starts[at] : ends[at]].tobytes() for at in wanted], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(hashes[wanted].view(np.int64)), texts], names=["line", "content"])

    return find


def within_edits(left: bytes, right: bytes, edits: int) -> bool:
    """Whether ``left`` becomes ``right`` by at most so many byte insertions, deletions or replacements.

    What both begin and end with is left out. The band of cells within ``edits`` of the
    diagonal is kept as the bits of one integer per number of edits; once all are
    empty the rest can't matter.
    """
    if abs(len(left) - len(right)) > edits:
        return False
    for order in ("big", "little"):
        size = min(len(left), len(right))
        ends = (left[:size], right[:size]) if order == "big" else (left[len(left) - size :], right[len(right) - size :])
        differ = int.from_bytes(ends[0], order) ^ int.from_bytes(ends[1], order)
        same = size - (differ.bit_length() + 7) // 8
        left, right = (left[same:], right[same:]) if order == "big" else (left[: len(left) - same], right[: len(right) - same])
    if max(len(left), len(right)) <= edits:
        return True
    band = (1 << (2 * edits + 1)) - 1
    # Bit k of reach[d]: the prefix of right that ends k - edits bytes after that of left is d edits away at most.
    reach = [((1 << (d + 1)) - 1) << edits for d in range(edits + 1)]
    for at, byte in enumerate(left):
        equal = 0
        for near in range(max(at - edits, 0), min(at + edits + 1, len(right))):
            if right[near] == byte:
                equal |= 1 << (near - at + edits)
        step = [reach[0] & equal]
        for d in range(1, edits + 1):
            cells = (reach[d] & equal) | reach[d - 1] | (reach[d - 1] >> 1) | (step[d - 1] << 1)
            step.append(cells & band)
        reach = step
        if not reach[edits]:
            return False
    return bool(reach[edits] >> (len(right) - len(left) + edits) & 1)


def _close(pairs: DataFrame, texts: DataFrame, edits: int) -> DataFrame:
    """(``line``, ``other``) pairs with whether they are ``close``."""

    @F.arrow_udf("boolean")
    def close(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([within_edits(a, b, edits) for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.bool_())

    others = texts.select(F.col("line").alias("other"), F.col("content").alias("other_content"))
    return pairs.join(texts, "line").join(others, "other").select("line", "other", close("content", "other_content").alias("close"))


def _edited_lines(documents: DataFrame, firsts: DataFrame, edits: int, min_bytes: int, folder: str) -> DataFrame:
    """(``line``, ``other``) pairs, both ways round, of different lines at most ``edits`` apart.

    Each line is first compared with the earliest line of each of its keys. Those that
    differ from it are then compared with the lines of the key that also share a segment
    of what is left when the common one is cut out. So the earliest line close to a line
    is always among its pairs; of two lines close to an earlier one the pair may be missing.
    """

    @F.arrow_udf("array<bigint>")
    def rest_keys(contents: pa.Array, shared: pa.Array) -> pa.Array:
        contents, shared, found = contents.to_pylist(), shared.to_numpy(), []
        part = np.cumsum([len(content) for content in contents]) // SLICE_BYTES
        for start, end in zip(*(np.searchsorted(part, np.unique(part), side) for side in ("left", "right")), strict=True):
            found.append(_keys_beside(contents[start:end], shared[start:end], edits))
        return pa.concat_arrays(found)

    spark = documents.sparkSession
    keyed = documents.select("text").mapInArrow(_key_rows(min_bytes, edits), "key bigint, line bigint")
    by_line = Window.partitionBy("key").orderBy("line")
    keyed = keyed.select("*", F.lag("line").over(by_line).alias("last"), F.lead("line").over(by_line).alias("next"))
    keyed.where("last <> line or next <> line").select("key", "line").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared").distinct()
    placed = shared.join(firsts.select("line", "first"), "line")
    earliest = placed.groupBy("key").agg(F.min(F.struct("first", "line")).alias("earliest")).select("key", F.col("earliest.line").alias("other"))
    shared.join(earliest, "key").write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    texts = documents.select("text").mapInArrow(_texts_of(filled_slots(met, "line")), "line bigint, content binary")
    texts = texts.join(met.select("line").distinct(), "line", "left_semi").groupBy("line").agg(F.max("content").alias("content"))
    texts.write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")
    first = met.where("line <> other").select("line", "other").distinct()
    _close(first, texts, edits).write.parquet(f"{folder}/first")
    first = spark.read.parquet(f"{folder}/first")
    met = met.join(first.select("line", "other", (~F.col("close")).alias("apart")), ["line", "other"], "left").drop("other")
    met = met.join(met.where("apart").select("key").distinct(), "key", "left_semi").join(texts, "line")
    finer = met.select("line", "apart", "key", F.explode(rest_keys("content", "key")).alias("rest"))
    finer.distinct().write.parquet(f"{folder}/finer")
    finer = spark.read.parquet(f"{folder}/finer")
    others = finer.select("key", "rest", F.col("line").alias("other"), F.col("apart").alias("other_apart"))
    once = "line > other or line < other and not other_apart"
    rest = finer.where("apart").join(others, ["key", "rest"]).where(once).select("line", "other").distinct()
    rest = rest.join(first, ["line", "other"], "left_anti")
    close = first.union(_close(rest, texts, edits)).where("close")
    return close.select("line", "other").union(close.select("other", "line")).distinct()


def _of_copies(documents: DataFrame, repeats: DataFrame, folder: str) -> DataFrame:
    """``row`` and ``line_no`` of the repeats whose origin is in a document similar to their own.

    Where several lines of a document have one origin only the first counts, as in the
    original itself. Only documents that share a line are compared.
    """
    spark = documents.sparkSession
    first = repeats.where("origin.row <> row").groupBy("row", "origin").agg(F.min("line_no").alias("line_no"))
    first.write.parquet(f"{folder}/taken")
    first = spark.read.parquet(f"{folder}/taken")
    pairs = first.select("row", F.col("origin.row").alias("source")).distinct()
    rows = pairs.select("row").union(pairs.select("source"))
    texts = documents.select(row_hash().alias("row"), "text")
    sets = texts.mapInArrow(_sets_of(filled_slots(rows, "row")), "row bigint, set bigint, n_shingles int").distinct()
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets").where("set <> 0")
    own = sets.select("row", F.col("set").alias("b"), F.col("n_shingles").alias("size"))
    sources = sets.select(F.col("row").alias("source"), F.col("set").alias("a"), F.col("n_shingles").alias("source_size"))
    sizes = "10 * least(size, source_size) >= 8 * greatest(size, source_size)"
    pairs.join(own, "row").join(sources, "source").where(sizes).write.parquet(f"{folder}/alike")
    pairs = spark.read.parquet(f"{folder}/alike")
    similar = similar_pairs(documents, pairs.where("a <> b").select("a", "b").distinct(), folder)
    copies = pairs.join(similar, ["a", "b"], "left_semi").select("row", "source").union(pairs.where("a = b").select("row", "source"))
    return first.withColumn("source", F.col("origin.row")).join(copies, ["row", "source"], "left_semi").select("row", "line_no")


def drop_repeated_lines(documents: DataFrame, edits: int = 1, min_bytes: int = 24) -> DataFrame:
    """``documents`` whose ``text`` has lost the lines that an earlier line repeats.

    Lines are cut at line feeds. Two lines are the same where at most ``edits`` bytes of
    UTF-8 differ, or none if one of them is under ``min_bytes``; the first one by ``doc_id``,
    then by place, stays (documents without ``doc_id`` come last). Blank lines always stay.
    A document keeps the lines that first stand in an earlier one if the two are similar as
    ``link_similar_documents`` defines it: it is a copy as a whole, which deduplication of
    documents judges better. What both have from a third document goes from both.

    Adds ``removed_lines``, their number (an existing column of this name is replaced).
    Null and empty texts stay as they are; rows equal in ``doc_id`` and ``text`` are
    treated alike. Intermediate tables are stored in the session's shared folder.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "repeated-lines")
    documents = documents.drop("removed_lines")
    texts = documents.select("doc_id", row_hash().alias("row"), "text").where("text is not null")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    texts.mapInArrow(_line_rows, f"doc_id {doc_id}, row bigint, line_no int, line bigint").write.parquet(f"{folder}/lines")
    lines = spark.read.parquet(f"{folder}/lines")

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line_no")
    lines.groupBy("line").agg(F.min(place).alias("first"), F.count("*").alias("times")).write.parquet(f"{folder}/firsts")
    firsts = spark.read.parquet(f"{folder}/firsts")
    edited = _edited_lines(documents, firsts, edits, min_bytes, folder)
    nearby = edited.join(firsts.select(F.col("line").alias("other"), "first"), "other").groupBy("line").agg(F.min("first").alias("near"))
    origins = firsts.join(nearby, "line", "left").where("times > 1 or near is not null")
    origins = origins.select("line", F.least("first", F.coalesce("near", "first")).alias("origin"))
    repeats = lines.withColumn("place", place).join(origins, "line").where("origin < place")
    repeats.select("row", "line_no", "origin").write.parquet(f"{folder}/repeats")
    repeats = spark.read.parquet(f"{folder}/repeats").distinct()
    cuts = repeats.join(_of_copies(documents, repeats, folder), ["row", "line_no"], "left_anti")
    cuts = cuts.groupBy("row").agg(F.collect_set("line_no").alias("cuts"))

    @F.arrow_udf("string")
    def without(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        def shortened(text: str, dropped: set[int]) -> str:
            return "\n".join(line for at, line in enumerate(text.split("\n")) if at not in dropped) if dropped else text

        kept = [texts.slice(0, 0)]
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = zip(texts.slice(at, TEXTS_AT_ONCE).to_pylist(), cuts.slice(at, TEXTS_AT_ONCE).to_pylist(), strict=True)
            kept.append(pa.array([shortened(text, set(cut or ())) for text, cut in some], texts.type))
        return pa.concat_arrays(kept)

    cuts.write.parquet(f"{folder}/cuts")
    cuts = spark.read.parquet(f"{folder}/cuts")
    filled = filled_slots(cuts, "row")

    @F.arrow_udf("boolean")
    def may_be_cut(rows: pa.Array) -> pa.Array:
        return pa.array(in_slots(rows.to_numpy().view(np.uint64), filled))

    named = documents.select(row_hash().alias("row"), F.struct("*").alias("document")).withColumn("cut", may_be_cut("row"))
    whole = named.where("not cut").select("document.*", F.lit(0).alias("removed_lines"))
    named = named.where("cut").join(cuts, "row", "left")
    text = F.when(F.col("cuts").isNotNull(), without("document.text", "cuts")).otherwise(F.col("document.text"))
    removed = F.coalesce(F.size("cuts"), F.lit(0)).alias("removed_lines")
    kept = [text.alias(name) if name == "text" else F.col("document").getField(name).alias(name) for name in documents.columns]
    return whole.union(named.select(*kept, removed))
