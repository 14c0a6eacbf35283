"""Benchmark passages in documents, found by spaced-seed hashing.

A seed is the hash of the words that a fixed mask selects from ten words in a row;
the words it skips may differ. Seeds of documents are joined with those of benchmark
items. Where they meet, both word sequences are laid over each other and the longest
stretch with few substitutions is measured.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.slots import filled_slots, in_slots
from fareflow.llm.words import NO_ALPHANUMERIC, Words, hash_words, mix, text_slices
from fareflow.session import run_folder

MASKS = ("1101001011", "1110010101", "1010110011")
SPAN = len(MASKS[0])

_SEEDS = pa.list_(pa.struct([("hash", pa.int64()), ("at", pa.int32())]))
_SEEDS_DDL = "array<struct<hash: bigint, at: int>>"


def _seeds(words: Words) -> np.ndarray:
    """A hash for every mask and word position; only those with a whole span before the text's end count."""
    count = len(words.hashes)
    padded = np.append(words.hashes, np.zeros(SPAN, np.uint64))
    weights = mix(np.arange(11, 11 + SPAN, dtype=np.uint64)) | np.uint64(1)
    seeds = np.zeros((len(MASKS), count), np.uint64)
    for row, mask in enumerate(MASKS):
        for k, used in enumerate(mask):
            if used == "1":
                seeds[row] += padded[k : k + count] * weights[k]
        seeds[row] = mix(seeds[row] + np.uint64(row))
    return seeds


def _listed(hashes: list[np.ndarray], places: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(part) for part in hashes])).astype(np.int32)
    flat = [np.concatenate(parts) if parts else np.zeros(0) for parts in (hashes, places)]
    structs = pa.StructArray.from_arrays(
        [pa.array(flat[0].astype(np.uint64).view(np.int64)), pa.array(flat[1].astype(np.int32))], names=["hash", "at"]
    )
    return pa.ListArray.from_arrays(pa.array(ends), structs).cast(_SEEDS)


def _word_lists(parts: list[np.ndarray]) -> pa.Array:
    ends = np.append(0, np.cumsum([len(part) for part in parts])).astype(np.int32)
    flat = np.concatenate(parts) if parts else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.astype(np.uint64).view(np.int64)))


def _items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            words = hash_words(part, NO_ALPHANUMERIC)
            seeds = _seeds(words)
            hashes, places, texts = [], [], []
            for first, end in zip(words.rows[:-1], words.rows[1:], strict=True):
                at = np.arange(max(0, end - first - SPAN + 1))
                hashes.append(seeds[:, first + at].ravel())
                places.append(np.tile(at, len(MASKS)))
                texts.append(words.hashes[first:end])
            ids = batch.column("item_id").slice(part.first_row, len(texts))
            yield pa.RecordBatch.from_arrays([ids, _word_lists(texts), _listed(hashes, places)], names=["item_id", "item_words", "seeds"])


def _regions(filled: np.ndarray, reach: int):
    """Stretches of documents around seeds that a benchmark item may hold."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch.column("text")):
                words = hash_words(part, NO_ALPHANUMERIC)
                seeds = _seeds(words)
                left = np.repeat(words.rows[1:], np.diff(words.rows)) - np.arange(len(words.hashes))
                hits = in_slots(seeds, filled) & (left >= SPAN)
                places = np.flatnonzero(hits.any(axis=0))
                if not len(places):
                    continue
                row = np.searchsorted(words.rows, places, "right") - 1
                new = np.append(True, (np.diff(places) > 2 * reach) | (np.diff(row) > 0))
                bounds = np.append(np.flatnonzero(new), len(places))
                rows, starts, texts, hashes, offsets = [], [], [], [], []
                for a, b in zip(bounds[:-1], bounds[1:], strict=True):
                    own = row[a]
                    start = max(words.rows[own], places[a] - reach)
                    end = min(words.rows[own + 1], places[b - 1] + SPAN + reach)
                    mask, at = np.nonzero(hits[:, places[a:b]])
                    rows.append(part.first_row + own)
                    starts.append(start - words.rows[own])
                    texts.append(words.hashes[start:end])
                    hashes.append(seeds[mask, places[a + at]])
                    offsets.append(places[a + at] - start)
                ids = batch.column("doc_id").take(pa.array(rows))
                columns = [ids, pa.array(starts, pa.int64()), _word_lists(texts), _listed(hashes, offsets)]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "region_start", "region_words", "seeds"])

    return find


def longest_overlap(equal: np.ndarray, min_match: float) -> tuple[int, int]:
    """Start and end of the longest stretch of which ``min_match`` or more is true."""
    sums = np.append(0, np.cumsum(equal - min_match)) + 1e-9 * np.arange(len(equal) + 1)
    least = np.minimum.accumulate(sums)
    first = np.searchsorted(-least, -sums, "left")
    end = int((np.arange(len(sums)) - first).argmax())
    return int(first[end]), end


def find_benchmark_passages(
    documents: DataFrame, benchmark: DataFrame, min_words: int = 12, min_match: float = 0.8
) -> DataFrame:
    """Overlaps of (``doc_id``, ``text``) documents with (``item_id``, ``text``) benchmark items.

    Case and punctuation don't count. An overlap has ``min_words`` words, or all of
    a shorter item, and at least ``min_match`` of them are equal, place by place.
    Returns one row per document and item: ``doc_id``, ``item_id``, ``start_word``
    (from 0), ``words`` and ``matched_words`` of the longest overlap. Null and short
    texts (under ten words) never overlap. Stretches of documents worth a look are
    stored in the session's shared folder first.
    """
    spark = documents.sparkSession
    item_id = benchmark.schema["item_id"].dataType.simpleString()
    doc_id = documents.schema["doc_id"].dataType.simpleString()
    items = benchmark.select("item_id", "text").mapInArrow(_items, f"item_id {item_id}, item_words array<bigint>, seeds {_SEEDS_DDL}")
    item_seeds = items.select("item_id", F.inline("seeds").alias("hash", "item_at")).distinct()
    regions = documents.select("doc_id", "text").mapInArrow(
        _regions(filled_slots(item_seeds, "hash"), min_words),
        f"doc_id {doc_id}, region_start bigint, region_words array<bigint>, seeds {_SEEDS_DDL}",
    )
    stored = run_folder(spark, "benchmark-regions")
    regions.withColumn("region", F.xxhash64("doc_id", "region_start", "region_words")).write.parquet(stored)
    regions = spark.read.parquet(stored)

    met = regions.select("region", F.inline("seeds").alias("hash", "at")).join(item_seeds, "hash")
    met = met.select("region", "item_id", (F.col("at") - F.col("item_at")).alias("shift")).distinct()
    laid = met.join(regions.drop("seeds"), "region").join(items.select("item_id", "item_words"), "item_id")

    @F.arrow_udf("start bigint, words bigint, matched bigint")
    def overlap(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, items, shifts in columns:
            found = np.zeros((3, len(texts)), np.int64)
            for row, (text, item, shift) in enumerate(zip(texts, items, shifts.to_pylist(), strict=True)):
                text, item = text.values.to_numpy(), item.values.to_numpy()
                first, end = max(0, shift), min(len(text), len(item) + shift)
                equal = text[first:end] == item[first - shift : end - shift]
                start, stop = longest_overlap(equal, min_match)
                if stop - start >= min(min_words, len(item)):
                    found[:, row] = first + start, stop - start, equal[start:stop].sum()
            yield pa.StructArray.from_arrays([pa.array(values) for values in found], names=["start", "words", "matched"])

    found = laid.select("doc_id", "item_id", "region_start", overlap("region_words", "item_words", "shift").alias("found"))
    best = F.max(F.struct("found.words", "found.matched", (-(F.col("region_start") + F.col("found.start"))).alias("back")))
    return (
        found.where("found.words > 0")
        .groupBy("doc_id", "item_id")
        .agg(best.alias("best"))
        .select("doc_id", "item_id", (-F.col("best.back")).alias("start_word"), "best.words", F.col("best.matched").alias("matched_words"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, min_words: int = 12, min_match: float = 0.8) -> DataFrame:
    """``documents`` without those that hold a benchmark passage; a row without ``doc_id`` stays."""
    found = find_benchmark_passages(documents, benchmark, min_words, min_match).select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti")
