"""Documents linked by the Jaccard similarity of their word n-grams.

Two similar sets differ in few elements. The hash universe is therefore split into
segments, more of them for larger sets; sets that are alike must agree on some whole
segments, and a segment's hash is a signature to join on. A set for which too few
filled segments are left to guarantee that also gets the next cheapest signatures:
its segments with one element left out, then its single elements. Each set's
number of shared signatures rules out most; the rest are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareflow.llm.components import connected_components
from fareflow.llm.slots import filled_slots, in_slots
from fareflow.llm.words import mix, shingle_sets, text_slices
from fareflow.session import run_folder

SMALL_SET = 64
DENSITY = 0.3


class Signatures(NamedTuple):
    """Signature hashes of a set in one size band, and how many of them any similar set of the band must share."""

    band: int
    hashes: np.ndarray
    shared: int


def _segments_used(size: np.ndarray | int, segments: int) -> np.ndarray:
    """Of how many segments a set of this size gives signatures; never fewer for a larger set."""
    used = np.ceil(DENSITY * size / -np.expm1(-np.asarray(size) / segments))
    return np.minimum(used, segments).astype(np.int64)


def _in_band(elements: np.ndarray, band: int) -> tuple[np.ndarray, int, bool]:
    """Signatures in one size band, the shared number, and whether single elements are needed too.

    The band holds sets of 2**band to 2.5 * 2**band elements. The similarity is 0.8:
    two such sets differ in a ninth of their joint size at most.
    """
    size = len(elements)
    segments = 4 << band if 1 << band < SMALL_SET else int(0.8 * (1 << band))
    salt = mix(np.array([band], np.uint64))[0]
    segment = (mix(elements ^ salt) >> np.uint64(32)).astype(np.int64) % segments
    order = np.argsort(segment, kind="stable")
    segment, values = segment[order], mix(elements[order] + np.uint64(band))
    starts = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
    places = segment[starts]
    sums = np.add.reduceat(values, starts)
    small = 1 << band < SMALL_SET
    own, smaller = (segments, segments) if small else _segments_used(np.array([size, int(np.ceil(0.8 * size))]), segments)
    with_larger = int(np.searchsorted(places, own)) - (size + size * 5 // 4) // 9
    with_smaller = int(np.searchsorted(places, smaller)) - 2 * size // 9
    keys = mix(places.astype(np.uint64) + (salt | np.uint64(1)))
    hashes = mix(sums + keys)[places < own]
    shared = min(with_larger, with_smaller)
    if shared > 0:
        return hashes, shared, False
    counts = np.diff(np.append(starts, size))
    less_one = mix(np.repeat(sums, counts) - values + np.repeat(keys, counts) + np.uint64(1))[np.repeat(counts > 1, counts)]
    hashes = np.concatenate([hashes, less_one, mix(sums + keys + np.uint64(1))])
    return hashes, 1, int((counts > 1).sum()) <= (size + size * 5 // 4) // 18


def set_signatures(elements: np.ndarray) -> list[Signatures]:
    """Signatures of a set of distinct 64-bit hashes; sets under four elements resemble only equal ones.

    Two similar sets have a band in common. Band 0 stands for single elements.
    """
    size = len(elements)
    if size < 4:
        return []
    band = size.bit_length() - 1
    found = []
    singles = False
    for one in [band - 1, band] if size <= 1.25 * (1 << band) else [band]:
        hashes, shared, more = _in_band(elements, one)
        found.append(Signatures(one, np.unique(hashes), shared))
        singles |= more
    return [*found, Signatures(0, mix(elements + np.uint64(3)), 1)] if singles else found


def set_hash(elements: np.ndarray) -> int:
    """One hash for the whole set; 0 stands for the empty set."""
    if not len(elements):
        return 0
    return int(mix(np.array([np.sum(mix(elements), dtype=np.uint64)]))[0] | np.uint64(1))


def _long(values: list[int]) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            sets = list(shingle_sets(part))
            ids = batch.column("doc_id").slice(part.first_row, len(sets))
            rows = batch.column("row").slice(part.first_row, len(sets))
            sizes = pa.array([len(elements) for elements in sets], pa.int64())
            columns = [ids, rows, _long([*map(set_hash, sets)]), sizes]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "row", "set", "n_shingles"])


def _signature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per signature of each set; sets repeated in a task give theirs once."""
    done: set[int] = set()
    for batch in batches:
        for part in text_slices(batch.column("text")):
            names, found = [], []
            for elements in shingle_sets(part):
                name = set_hash(elements)
                if len(elements) >= 4 and name not in done:
                    done.add(name)
                    own = set_signatures(elements)
                    names += [name] * len(own)
                    found += own
            if names:
                rows = np.repeat(np.arange(len(names)), [len(one.hashes) for one in found])
                limits = np.array([one.band << 16 | min(one.shared, 0xFFFF) for one in found], np.int32)
                totals = np.array([len(one.hashes) for one in found], np.int32)
                columns = [pa.array(np.concatenate([one.hashes for one in found]).view(np.int64)), _long(names).take(pa.array(rows))]
                columns += [pa.array(limits[rows]), pa.array(totals[rows])]
                yield pa.RecordBatch.from_arrays(columns, names=["signature", "set", "band_limit", "total"])


def _elements_of(filled: np.ndarray):
    """The elements of sets whose hash may be among the wanted ones."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[int] = set()
        for batch in batches:
            for part in text_slices(batch.column("text")):
                names, found = [], []
                for elements in shingle_sets(part):
                    name = set_hash(elements)
                    if name not in done and in_slots(np.array([name], np.uint64), filled)[0]:
                        done.add(name)
                        names.append(name)
                        found.append(elements)
                if names:
                    ends = np.append(0, np.cumsum([len(elements) for elements in found])).astype(np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found).view(np.int64)))
                    yield pa.RecordBatch.from_arrays([_long(names), lists], names=["set", "elements"])

    return find


def _similar(pairs: DataFrame, elements: DataFrame) -> DataFrame:
    """Of (``a``, ``b``) pairs of sets those with a Jaccard similarity of 0.8 or more."""
    left = elements.select(F.col("set").alias("a"), F.col("elements").alias("left"))
    right = elements.select(F.col("set").alias("b"), F.col("elements").alias("right"))
    shared = F.size(F.array_intersect("left", "right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("shared", shared)
    return both.where(100 * F.col("shared") >= 80 * (F.size("left") + F.size("right") - F.col("shared"))).select("a", "b")


def _stored(frame: DataFrame, folder: str, name: str) -> DataFrame:
    frame.write.parquet(f"{folder}/{name}")
    return frame.sparkSession.read.parquet(f"{folder}/{name}")


def _elements(documents: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """``set`` and ``elements`` of every set in (``a``, ``b``) pairs."""
    able = pairs.select(F.col("a").alias("set")).union(pairs.select("b")).distinct()
    elements = documents.select("text").mapInArrow(_elements_of(filled_slots(able, "set")), "set bigint, elements array<bigint>")
    elements = elements.join(able, "set", "left_semi").groupBy("set").agg(F.any_value("elements").alias("elements"))
    return _stored(elements, folder, "elements")


def similar_pairs(documents: DataFrame, pairs: DataFrame, folder: str) -> DataFrame:
    """Of (``a``, ``b``) pairs of sets of the ``documents`` those with a Jaccard similarity of 0.8 or more."""
    return _similar(pairs, _elements(documents, pairs, folder))


def _with_originals(documents: DataFrame, folder: str) -> DataFrame:
    """Pairs of an original (``a``) and a set (``b``); two similar sets always have an original in common, or are such a pair.

    A set that shares fewer signatures with others than a similar one needs has no
    partner. Any other can leave out as many as that number less one, and leaves out
    those that the most sets have. A set's likeliest source is, among all that
    share any with it, the one that shares most of its own, with the most others; the
    original of a signature is the best source of the sets that keep it. So edited copies
    meet at one original.
    """
    rows = documents.select("text").mapInArrow(_signature_rows, "signature bigint, set bigint, band_limit int, total int")
    alike = Window.partitionBy("signature")
    met = rows.withColumns({"first": F.min("set").over(alike), "last": F.max("set").over(alike), "held": F.count("*").over(alike)})
    met = met.where("first <> last").drop("first", "last").distinct()
    met = _stored(met, folder, "met")
    own = Window.partitionBy("set", "band_limit")
    rank = F.row_number().over(own.orderBy("held", "signature"))
    spare = F.count("*").over(own) - F.expr("band_limit & 65535")
    source = F.struct((F.count("*").over(own) / F.col("total")).alias("share"), F.sum("held").over(own).alias("held"), "set")
    ranked = met.select("signature", "set", source.alias("source"), spare.alias("spare"), (rank <= spare + 1).alias("kept")).where("spare >= 0")
    ranked = _stored(ranked, folder, "ranked")
    best = ranked.groupBy("signature").agg(F.max("source").alias("original"))
    sources = ranked.select("signature", "set").join(best, "signature").groupBy("set").agg(F.max("original").alias("original"))
    kept = ranked.where("kept").join(sources, "set").select("signature", "set", "original")
    originals = kept.groupBy("signature").agg(F.max("original").alias("original"), F.count("*").alias("keep")).where("keep > 1")
    pairs = kept.drop("original").join(originals, "signature").select(F.col("original.set").alias("a"), F.col("set").alias("b"))
    return _stored(pairs.where("a <> b").distinct(), folder, "pairs")


def _pairs_near(pairs: DataFrame, labels: DataFrame, elements: DataFrame, folder: str) -> DataFrame:
    """Pairs of sets (``a``, ``b``) that may be similar, out of those compared with the same original.

    ``pairs`` holds originals (``a``) and sets (``b``), ``labels`` the ``component`` of each linked
    set. Sets are similar if they differ in a ninth of their summed sizes at most. Where one
    of them differs from the original by more, both must do so in some of the same elements:
    more than half of those of the other one, if sizes are equal. Two sets can only have so many in
    common if they also have one of their rarest in common, so these are joined on.
    """
    compared = pairs.join(labels.withColumnRenamed("set", "b"), "b", "left").withColumn("component", F.coalesce("component", "b"))
    split = compared.groupBy("a").agg(F.min("component").alias("one"), F.max("component").alias("other")).where("one <> other")
    compared = compared.join(split.select("a"), "a", "left_semi")
    compared = compared.join(elements.select(F.col("set").alias("a"), F.col("elements").alias("original")), "a")
    compared = compared.join(elements.withColumnRenamed("set", "b"), "b")
    other = F.concat(F.array_except("elements", "original"), F.array_except("original", "elements"))
    sizes = [F.size("elements").alias("size"), F.size("original").alias("original_size"), F.size("other").alias("others")]
    compared = compared.withColumn("other", other).select("a", "b", "component", *sizes, F.explode("other").alias("element"))
    compared = _stored(compared, folder, "differences")

    held = compared.groupBy("a", "element").agg(F.count("*").alias("held")).where("held > 1")
    rarest = Window.partitionBy("a", "b").orderBy("held", "element")
    met = compared.join(held, ["a", "element"]).withColumn("linked", F.expr("9 * others <= size + original_size"))
    met = met.withColumn("left", F.count("*").over(Window.partitionBy("a", "b")) - F.row_number().over(rarest) + 1)
    least = F.when(F.col("linked"), F.expr("9 * others + original_size - size + 1")).otherwise(F.expr("9 * others - size - original_size"))
    met = _stored(met.where(18 * F.col("left") >= least), folder, "rarest")
    left, right = met.where("not linked").alias("l"), met.alias("r")
    common = F.expr("9 * (l.others + r.others) - l.size - r.size")
    near = (
        (F.col("l.a") == F.col("r.a"))
        & (F.col("l.element") == F.col("r.element"))
        & (F.col("l.component") != F.col("r.component"))
        & (F.col("r.linked") | (F.col("l.b") < F.col("r.b")))
        & (18 * F.least("l.left", "r.left") >= common)
    )
    return left.join(right, near).select(F.least("l.b", "r.b").alias("a"), F.greatest("l.b", "r.b").alias("b")).distinct()


def similar_set_links(documents: DataFrame, folder: str) -> DataFrame:
    """Links (``a``, ``b``) between different sets that connect all similar ones.

    First, every set is compared with the original of each of its signatures. Sets that
    still stand apart are then compared with others of the same original, if they
    differ from it in the same way.
    """
    pairs = _with_originals(documents, folder)
    elements = _elements(documents, pairs, folder)
    links = _stored(_similar(pairs, elements), folder, "links")
    labels = connected_components(links).withColumnRenamed("node", "set")
    return links.union(_similar(_pairs_near(pairs, labels, elements, folder), elements))


def _grouped(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``doc_id``, ``row`` (hash), ``set`` and ``n_shingles`` of every row, and the ``component`` of every set with words."""
    folder = run_folder(documents.sparkSession, "similar-documents")
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    documents = documents.select("doc_id", row_hash().alias("row"), "text")
    sets = _stored(documents.mapInArrow(_sets, f"doc_id {doc_id}, row bigint, set bigint, n_shingles bigint"), folder, "sets")
    labels = connected_components(similar_set_links(documents, folder)).withColumnRenamed("node", "set")
    filled = sets.where("n_shingles > 0").select("set").distinct().join(labels, "set", "left")
    return sets, filled.select("set", F.coalesce("component", "set").alias("component"))


def row_hash() -> Column:
    """A hash that tells rows of different ``doc_id`` or ``text`` apart."""
    return F.xxhash64("doc_id", "text")


def link_similar_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every (``doc_id``, ``text``) row.

    A text's set holds its distinct five-word shingles (A-Z in lower case; a shorter
    text is one shingle). Documents with a Jaccard similarity of 0.8 or more are
    linked; ``component_id`` is the smallest ``doc_id`` reachable by links. Texts
    without words, and null ones, are linked with nothing. Equal sets are handled as
    one, by 64-bit hashes. A row without ``doc_id`` takes part; if no linked row has
    one its component is null.

    Intermediate tables are stored in the session's shared folder.
    """
    sets, components = _grouped(documents)
    ids = sets.groupBy("set").agg(F.min("doc_id").alias("first_id")).join(components, "set")
    least = ids.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = components.join(least, "component").select("set", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return sets.join(found, "set", "left").select("doc_id", "n_shingles", component.alias("component_id"))


def drop_similar_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with one row of each group that ``link_similar_documents`` links.

    The row with the smallest ``doc_id`` stays. Rows without words all stay, but rows
    equal in ``doc_id`` and ``text`` count as one.
    """
    sets, components = _grouped(documents)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    stay = sets.join(components, "set").groupBy("component").agg(F.min(order).alias("stays")).select("stays.row")
    stay = stay.union(sets.where("n_shingles = 0").select("row"))
    named = documents.select(row_hash().alias("row"), F.struct("*").alias("document"))
    return named.join(stay, "row", "left_semi").dropDuplicates(["row"]).select("document.*")
