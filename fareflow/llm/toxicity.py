"""Toxicity of texts by a small convolutional network over hashed word embeddings.

A word's embedding is the sum of those of its hash and of the hashes of its
beginnings, so that inflected forms of known words are recognised. Filters of
one, two and three words slide over the text; the largest response of each one
feeds a logistic output. Decision thresholds differ by the text's language, which
is told from its common words, and are shifted to a score of 0.5.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from fareflow.llm.common_words import COMMON_WORDS
from fareflow.llm.slots import filled_slots, in_slots
from fareflow.llm.words import NO_LETTER, TextSlice, running_hash, span_hash, split_words, text_slices

BUCKETS = 1 << 16
BEGINNINGS = (5, 6, 7, 8)
DIMENSIONS = 12
WIDTHS = (1, 2, 3)
FILTERS = 8
LANGUAGES = tuple(COMMON_WORDS)
#: Characters of text whose words a task holds while it learns from them.
CHUNK_CHARS = 1 << 23
#: Steps to which scores are rounded when thresholds are set.
LOGITS = np.arange(-3000, 3001) / 100


class Network(NamedTuple):
    """Weights, and each language's threshold (one more for texts of no known language)."""

    embedding: np.ndarray
    filters: np.ndarray  # width offset, dimension, filter; see ``_taps``
    shift: np.ndarray
    output: np.ndarray
    bias: np.ndarray
    thresholds: np.ndarray


class _Words(NamedTuple):
    buckets: np.ndarray
    rows: np.ndarray
    language: np.ndarray


def _taps() -> list[tuple[int, int]]:
    """(offset, filter bank) of every weight matrix."""
    return [(offset, bank) for bank, width in enumerate(WIDTHS) for offset in range(width)]


def _word_hashes(words: tuple[str, ...]) -> np.ndarray:
    part = next(text_slices(pa.array([" ".join(words)])))
    starts, ends, _ = split_words(part, NO_LETTER)
    return span_hash(running_hash(part.data), starts, ends)


def _language_table() -> np.ndarray:
    table = np.full(1 << 16, len(LANGUAGES), np.uint8)
    for index, words in enumerate(COMMON_WORDS.values()):
        table[_word_hashes(words) >> np.uint64(48)] = index
    return table


_LANGUAGE_OF = _language_table()


def _embedded_words(part: TextSlice) -> _Words:
    """Bucket ids of every word (0: none), each row's first word, and each row's language."""
    starts, ends, rows = split_words(part, NO_LETTER)
    sums = running_hash(part.data)
    full = span_hash(sums, starts, ends)
    buckets = np.zeros((len(starts), 1 + len(BEGINNINGS)), np.int32)
    buckets[:, 0] = full % np.uint64(BUCKETS - 1) + np.uint64(1)
    for column, size in enumerate(BEGINNINGS, 1):
        longer = np.flatnonzero(ends - starts > size)
        begins = span_hash(sums, starts[longer], starts[longer] + size) + np.uint64(column)
        buckets[longer, column] = begins % np.uint64(BUCKETS - 1) + np.uint64(1)
    votes = np.zeros((len(rows) - 1, len(LANGUAGES) + 1), np.int64)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    np.add.at(votes, (row, _LANGUAGE_OF[full >> np.uint64(48)]), 1)
    known = votes[:, :-1]
    language = np.where(known.any(axis=1), known.argmax(axis=1), len(LANGUAGES))
    return _Words(buckets, rows, language)


def _product(vectors: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Matrix product in blocks so small that no threads are started for it beside Spark's tasks."""
    out = np.empty((len(vectors), matrix.shape[1]), np.float32)
    for first in range(0, len(vectors), 2048):
        np.matmul(vectors[first : first + 2048], matrix, out=out[first : first + 2048])
    return out


def _responses(network: Network, buckets: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word vectors, and every filter's response at every word (zeros follow a text's end)."""
    vectors = network.embedding[buckets[:, 0]]
    for column in range(1, buckets.shape[1]):
        vectors += network.embedding[buckets[:, column]]
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(buckets))  # words up to the text's end
    out = np.tile(network.shift, (len(buckets), 1))
    for tap, (offset, bank) in enumerate(_taps()):
        part = _product(vectors[offset:], network.filters[tap])
        if offset:
            part[left[: len(part)] <= offset] = 0
        out[: len(part), bank * FILTERS : (bank + 1) * FILTERS] += part
    return vectors, out


def _logits(network: Network, words: _Words) -> np.ndarray:
    pooled = np.zeros((len(words.rows) - 1, len(network.shift)), np.float32)
    filled = np.flatnonzero(np.diff(words.rows))
    if len(filled):
        _, out = _responses(network, words.buckets, words.rows)
        pooled[filled] = np.maximum(np.maximum.reduceat(out, words.rows[filled], axis=0), 0)
    return pooled @ network.output + network.bias


def _parts(weights: np.ndarray) -> Network:
    """A network whose arrays are views of one table with ``DIMENSIONS`` columns."""
    units, taps = FILTERS * len(WIDTHS), len(_taps())
    ends = np.cumsum([BUCKETS * DIMENSIONS, taps * DIMENSIONS * FILTERS, units, units, 1])
    embedding, filters, shift, output, bias, _ = np.split(weights.reshape(-1), ends)
    shapes = (BUCKETS, DIMENSIONS), (taps, DIMENSIONS, FILTERS)
    return Network(embedding.reshape(shapes[0]), filters.reshape(shapes[1]), shift, output, bias, np.zeros(len(LANGUAGES) + 1))


def _start(seen: np.ndarray, texts: np.ndarray, seed: int) -> np.ndarray:
    """Random weights; each bucket's first dimension starts at its log-odds of standing in a toxic text.

    ``seen`` has the number of clean and of toxic texts with each bucket, ``texts`` that of all.
    """
    units, taps = FILTERS * len(WIDTHS), len(_taps())
    size = BUCKETS * DIMENSIONS + taps * DIMENSIONS * FILTERS + 2 * units + 1
    weights = np.zeros((-(-size // DIMENSIONS), DIMENSIONS), np.float32)
    network = _parts(weights)
    random = np.random.default_rng(seed)
    share = (seen + 0.5) / (texts[:, None] + 1)
    network.embedding[:] = random.normal(0, 0.05, network.embedding.shape)
    network.embedding[:, 0] = np.clip(np.log(share[1] / share[0]), -4, 4) / 4 * np.minimum(1, seen.sum(axis=0) / 10)
    network.embedding[0] = 0
    network.filters[:] = random.normal(0, 0.2, network.filters.shape)
    network.filters[:, 0] = np.abs(network.filters[:, 0]) + 0.3
    network.output[:] = 0.3
    network.bias[:] = -1
    return weights


def _descend(value: np.ndarray, squares: np.ndarray, slope: np.ndarray, at=slice(None), rate: float = 0.05) -> None:
    squares[at] += slope * slope
    value[at] -= rate * slope / (np.sqrt(squares[at]) + 1e-6)


def _learn_batch(network: Network, squares: Network, texts: list[np.ndarray], labels: np.ndarray) -> None:
    """Move the weights one step towards the labels of some texts, given as their words' buckets."""
    buckets = np.concatenate(texts)
    rows = np.append(0, np.cumsum([len(text) for text in texts]))
    vectors, out = _responses(network, buckets, rows)
    best = np.stack([a + out[a:b].argmax(axis=0) for a, b in zip(rows[:-1], rows[1:], strict=True)])
    pooled = np.maximum(np.take_along_axis(out, best, axis=0), 0)
    logit = pooled @ network.output + network.bias
    error = (1 / (1 + np.exp(-logit)) - labels) / len(labels)
    back = (error[:, None] * network.output * (pooled > 0)).astype(np.float32)
    filter_slope = np.zeros_like(network.filters)
    touched, slopes = [], []
    for tap, (offset, bank) in enumerate(_taps()):
        unit = slice(bank * FILTERS, (bank + 1) * FILTERS)
        place = best[:, unit] + offset
        inside = place < rows[1:, None]
        weight = back[:, unit] * inside
        place = np.where(inside, place, 0)
        filter_slope[tap] = np.einsum("nf,nfd->df", weight, vectors[place])
        own = weight[:, :, None] * network.filters[tap].T[None]
        for column in range(buckets.shape[1]):
            touched.append(buckets[place, column].ravel())
            slopes.append(own.reshape(-1, DIMENSIONS))
    ids, where = np.unique(np.concatenate(touched), return_inverse=True)
    slope = np.zeros((len(ids), DIMENSIONS), np.float32)
    np.add.at(slope, where, np.concatenate(slopes))
    slope[ids == 0] = 0
    _descend(network.embedding, squares.embedding, slope, ids)
    _descend(network.filters, squares.filters, filter_slope)
    _descend(network.shift, squares.shift, back.sum(axis=0))
    _descend(network.output, squares.output, (error @ pooled).astype(np.float32))
    _descend(network.bias, squares.bias, np.array([error.sum()], np.float32))


def _chunks(rows: Iterator[Row], held: bool) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Texts and labels of the held rows or of the others, in runs of about ``CHUNK_CHARS``."""
    texts, labels, size = [], [], 0
    for row in rows:
        if row.held == held:
            texts.append(row.text)
            labels.append(row.label)
            size += len(row.text)
        if size >= CHUNK_CHARS:
            yield pa.array(texts, pa.string()), np.array(labels)
            texts, labels, size = [], [], 0
    if texts:
        yield pa.array(texts, pa.string()), np.array(labels)


def _labelled_words(texts: pa.Array, labels: np.ndarray) -> Iterator[tuple[_Words, np.ndarray]]:
    """Words and labels of the texts that have words."""
    for part in text_slices(texts):
        words = _embedded_words(part)
        filled = np.flatnonzero(np.diff(words.rows))
        if len(filled):
            rows = np.append(words.rows[filled], words.rows[-1])
            yield _Words(words.buckets, rows, words.language[filled]), labels[part.first_row + filled]


def _sum_arrays(texts: RDD, of_partition: Callable[[Iterator[Row]], np.ndarray]) -> np.ndarray:
    """Sum of an array that is computed from each partition."""
    return texts.mapPartitions(lambda rows: [of_partition(rows)]).treeReduce(lambda a, b: np.add(a, b, dtype=float), depth=3)


def _bucket_counts(rows: Iterator[Row]) -> np.ndarray:
    """Number of clean and of toxic texts with each bucket, and of all clean and toxic texts."""
    seen = np.zeros((2, BUCKETS + 1), np.int32)
    for chunk in _chunks(rows, held=False):
        for words, labels in _labelled_words(*chunk):
            for first, end, label in zip(words.rows[:-1], words.rows[1:], labels, strict=True):
                seen[label, np.unique(words.buckets[first:end])] += 1
            seen[:, BUCKETS] += np.bincount(labels, minlength=2)
    return seen


def _learned_weights(rows: Iterator[Row], start: np.ndarray, epochs: int, batch: int, seed: int) -> np.ndarray:
    """Weights after all epochs, and a last column of ones; rows of weights that did not change are 0."""
    weights, squares = start.copy(), np.full_like(start, 1e-3)
    network, network_squares = _parts(weights), _parts(squares)
    random = np.random.default_rng(seed)
    for chunk in _chunks(rows, held=False):
        texts, toxic = [], []
        for words, labels in _labelled_words(*chunk):
            texts += np.split(words.buckets, words.rows[1:-1])
            toxic.append(labels)
        for _ in range(epochs if texts else 0):
            order = random.permutation(len(texts))
            for first in range(0, len(order), batch):
                chosen = order[first : first + batch]
                _learn_batch(network, network_squares, [texts[at] for at in chosen], np.concatenate(toxic)[chosen])
    changed = (weights != start).any(axis=1, keepdims=True)
    return np.hstack([weights * changed, changed]).astype(np.float32)


def _logit_counts(rows: Iterator[Row], network: Network) -> np.ndarray:
    """Number of clean and of toxic held texts by language and logit."""
    counts = np.zeros((2, len(LANGUAGES) + 1, len(LOGITS)), np.int32)
    for chunk in _chunks(rows, held=True):
        for words, labels in _labelled_words(*chunk):
            np.add.at(counts, (labels, words.language, np.searchsorted(LOGITS[1:], _logits(network, words))), 1)
    return counts


def _threshold(clean: np.ndarray, toxic: np.ndarray, false_alarm_weight: float) -> float:
    """The middle of the gap between scores that costs least in missed and false alarms.

    ``clean`` and ``toxic`` are the numbers of texts with each of ``LOGITS``.
    """
    found = np.flatnonzero(clean + toxic)
    scores, clean, toxic = LOGITS[found], clean[found], toxic[found]
    missed = np.append(0, np.cumsum(toxic)) / max(toxic.sum(), 1)
    alarms = np.append(np.cumsum(clean[::-1])[::-1], 0) / max(clean.sum(), 1)
    cost = missed + false_alarm_weight * alarms
    cut = int(np.flatnonzero(cost == cost.min()).mean())
    low = scores[cut - 1] if cut else scores[0] - 1
    high = scores[cut] if cut < len(scores) else scores[-1] + 1
    return float((low + high) / 2)


def _thresholds(counts: np.ndarray, false_alarm_weight: float) -> np.ndarray:
    thresholds = np.zeros(len(LANGUAGES) + 1)
    if not counts.any(axis=(1, 2)).all():
        return thresholds
    thresholds[:] = _threshold(*counts.sum(axis=1), false_alarm_weight)
    for index in range(len(LANGUAGES)):
        own = counts[:, index]
        if own.sum(axis=1).min() >= 10:
            thresholds[index] = _threshold(*own, false_alarm_weight)
    return thresholds


def _labelled_texts(documents: DataFrame, labels: DataFrame, partition_rows: int) -> RDD:
    """``text``, ``label`` and ``held`` (a quarter of them) of all labelled documents.

    Partitions and their order depend on the rows alone, not on the cluster, and so does
    what is learnt from them. Texts are shuffled once, whatever the number of labels: both
    tables are dealt by ``doc_id`` before they are joined, and all passes read that one shuffle.
    Most texts without a label are left out before it.
    """
    doc_id = F.col("doc_id").cast(documents.schema["doc_id"].dataType)
    known = labels.select(doc_id.alias("doc_id"), F.col("toxic").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    partitions = max(1, -(-known.count() // partition_rows))
    filled = filled_slots(known.select(F.xxhash64("doc_id").alias("hash")), "hash")

    @F.arrow_udf("boolean")
    def may_have_label(hashes: pa.Array) -> pa.Array:
        return pa.array(in_slots(hashes.to_numpy().view(np.uint64), filled))

    texts = documents.select("doc_id", "text").where("text is not null").where(may_have_label(F.xxhash64("doc_id")))
    texts = texts.repartition(partitions, "doc_id")
    mixed = texts.join(known.repartition(partitions, "doc_id").distinct(), "doc_id")
    mixed = mixed.sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "label", F.xxhash64("text"))
    return mixed.select("text", "label", (F.pmod(F.xxhash64("doc_id", F.lit("held")), F.lit(4)) == 0).alias("held")).rdd


def learn_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    epochs: int = 6,
    false_alarm_weight: float = 2.0,
    seed: int = 7,
    partition_rows: int = 10_000,
) -> Network:
    """Train on (``doc_id``, ``text``) and (``doc_id``, ``toxic``).

    All labelled documents are used, a quarter of them to set the thresholds. Partitions
    of about ``partition_rows`` learn side by side from the same first weights; each
    weight becomes the mean over the partitions that changed it. A language with fewer
    than ten held texts per class takes the threshold of all. Without documents of both
    classes every text scores low.
    """
    texts = _labelled_texts(documents, labels, partition_rows)
    seen = _sum_arrays(texts, _bucket_counts) if texts.getNumPartitions() else np.zeros((2, BUCKETS + 1))
    start = _start(seen[:, :BUCKETS], seen[:, BUCKETS], seed)
    if not seen[:, BUCKETS].all():
        network = _parts(start)
        return network._replace(output=np.zeros_like(network.output))
    sums = _sum_arrays(texts, lambda rows: _learned_weights(rows, start, epochs, 64, seed))
    number = sums[:, -1:]
    network = _parts(np.where(number > 0, sums[:, :-1] / np.maximum(number, 1), start).astype(np.float32))
    counts = _sum_arrays(texts, lambda rows: _logit_counts(rows, network))
    return network._replace(thresholds=_thresholds(counts, false_alarm_weight))


def toxicity_score(text: Column, network: Network) -> Column:
    """Toxicity of each text from 0 to 1; 0.5 and above counts as toxic. Null and empty texts score low."""

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scores = np.zeros(len(column))
            for part in text_slices(column):
                words = _embedded_words(part)
                logits = _logits(network, words) - network.thresholds[words.language]
                logits[np.diff(words.rows) == 0] = -5.0
                scores[part.first_row : part.first_row + len(logits)] = 1 / (1 + np.exp(-np.clip(logits, -30, 30)))
            yield pa.array(scores)

    return score(text)
