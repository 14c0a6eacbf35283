"""Document quality by two classifiers that teach each other.

One classifier sees only the words of a text, the other only what is known about
the page: its source, language, length and layout. In each round, either one labels
the unlabelled documents that it is surest of for the other. Both are then
calibrated on documents kept aside, and their evidence is added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fareflow.llm.samples import labelled_sample
from fareflow.llm.words import TextSlice, running_hash, span_hash, split_words, text_slices

WORD_BUCKETS = 1024
CATEGORY_BUCKETS = 64
BINS = 16

_UPPER = np.zeros(256, np.int64)
_UPPER[ord("A") : ord("Z") + 1] = 1
_SYMBOL = np.array([0x21 <= code < 0x7F and not chr(code).isalnum() for code in range(256)], np.int64)
_LINE_END = np.array([code == 0x0A for code in range(256)], np.int64)


class View(NamedTuple):
    """Weights of one classifier (the last is the bias) and its calibration: slope and shift."""

    weights: np.ndarray
    slope: float
    shift: float


class QualityModel(NamedTuple):
    words: View
    page: View
    prior: float


def _word_view(part: TextSlice) -> np.ndarray:
    """For each text the root of the share of its words in every bucket.

    A word counts by its hash, by its last two bytes, and where it repeats the word before.
    """
    starts, ends, rows = split_words(part)
    sums = running_hash(part.data)
    full = span_hash(sums, starts, ends)
    endings = span_hash(sums, np.maximum(starts, ends - 2), ends)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    size = (len(rows) - 1) * WORD_BUCKETS
    half = np.uint64(WORD_BUCKETS // 2 - 1)
    counts = np.bincount(row * WORD_BUCKETS + (full % half).astype(np.int64) + 1, minlength=size)
    counts += np.bincount(row * WORD_BUCKETS + (endings % half).astype(np.int64) + WORD_BUCKETS // 2, minlength=size)
    again = np.flatnonzero((full[1:] == full[:-1]) & (row[1:] == row[:-1])) + 1
    counts += np.bincount(row[again] * WORD_BUCKETS, minlength=size)
    words = np.maximum(np.diff(rows), 1)
    return np.sqrt(counts.reshape(-1, WORD_BUCKETS) / words[:, None]).astype(np.float32)


def _categories(values: pa.Array) -> np.ndarray:
    known = [str(value) if value is not None else "" for value in values.to_pylist()]
    part = list(text_slices(pa.array(known, pa.string())))
    return np.concatenate([span_hash(running_hash(p.data), p.offsets[:-1], p.offsets[1:]) for p in part]) % np.uint64(CATEGORY_BUCKETS)


def _page_view(part: TextSlice, source: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """Zeros and ones: hashed source and language, and binned length and layout figures."""
    length = np.maximum(np.diff(part.offsets), 1)

    def share(table: np.ndarray) -> np.ndarray:
        total = np.append(0, np.cumsum(table[part.data]))
        return (total[part.offsets[1:]] - total[part.offsets[:-1]]) / length

    figures = (
        np.log2(length),
        -np.log2(share(_LINE_END) + 1 / length),
        share(_UPPER) * BINS * 4,
        share(_SYMBOL) * BINS * 4,
    )
    view = np.zeros((len(length), 2 * CATEGORY_BUCKETS + len(figures) * BINS), np.float32)
    at = np.arange(len(length))
    view[at, source.astype(np.int64)] = 1
    view[at, CATEGORY_BUCKETS + lang.astype(np.int64)] = 1
    for k, figure in enumerate(figures):
        view[at, 2 * CATEGORY_BUCKETS + k * BINS + np.clip(figure, 0, BINS - 1).astype(np.int64)] = 1
    return view


def _views(text: pa.Array, source: pa.Array, lang: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, word view and page view of some rows at a time."""
    if not len(text):
        return
    sources, langs = _categories(source), _categories(lang)
    for part in text_slices(text):
        rows = slice(part.first_row, part.first_row + len(part.offsets) - 1)
        yield part.first_row, _word_view(part), _page_view(part, sources[rows], langs[rows])


def _fit(features: np.ndarray, labels: np.ndarray, decay: float = 1e-4, steps: int = 300) -> np.ndarray:
    """Logistic regression by gradient descent with momentum of both orders; the bias comes last."""
    features = np.column_stack([features, np.ones(len(features), np.float32)])
    weights, mean, square = (np.zeros(features.shape[1]) for _ in range(3))
    for step in range(1, steps + 1):
        error = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30))) - labels
        slope = error @ features / len(labels) + decay * weights
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weights -= 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weights


def _logit(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return features @ weights[:-1] + weights[-1]


def _calibrated(features: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> View:
    slope, shift = _fit(_logit(features, weights)[:, None], labels, decay=1e-3)
    return View(weights.astype(np.float32), float(max(slope, 0)), float(shift))


def _gather(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    table = rows.toArrow().combine_chunks()
    columns = [pa.array(table[name].to_pylist(), pa.string()) for name in ("text", "source", "lang")]
    found = list(_views(*columns))
    if not found:
        return np.zeros((0, WORD_BUCKETS)), np.zeros((0, 2 * CATEGORY_BUCKETS + 4 * BINS)), table
    return np.concatenate([f[1] for f in found]), np.concatenate([f[2] for f in found]), table


def learn_quality(
    documents: DataFrame, labels: DataFrame, sample_rows: int = 2000, pool_rows: int = 3000, rounds: int = 4, share: float = 0.05
) -> QualityModel | None:
    """Train on (``doc_id``, ``text``, ``source``, ``lang``) and (``doc_id``, ``quality``).

    At most ``sample_rows`` labelled documents are used, a quarter of them for
    calibration, and ``pool_rows`` unlabelled ones. In each of ``rounds`` rounds a
    classifier labels the ``share`` of the pool that it is surest of for the other.
    None where the labelled documents are not of both classes.
    """
    known = labelled_sample(documents, labels, "quality", sample_rows, keep=("source", "lang"))
    words, page, table = _gather(known)
    good = np.array(table["label"].to_pylist(), float)
    order = np.random.default_rng(3).permutation(len(good))
    held, used = order[: len(order) // 4], order[len(order) // 4 :]
    if len(set(good[held])) < 2 or len(set(good[used])) < 2:
        return None
    picked = documents.select("doc_id").join(labels.select("doc_id"), "doc_id", "left_anti")
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(pool_rows).distinct()
    pool_words, pool_page, _ = _gather(documents.select("doc_id", "text", "source", "lang").join(picked, "doc_id"))
    pools = (pool_words, pool_page)
    taught = [[np.zeros(0, int), np.zeros(0)] for _ in pools]  # rows of the pool, and labels, that a view has learnt from the other
    views = (words[used], page[used])
    for turn in range(rounds + 1):
        weights = [
            _fit(np.concatenate([own, pool[rows]]), np.concatenate([good[used], marks]))
            for own, pool, (rows, marks) in zip(views, pools, taught, strict=True)
        ]
        if turn == rounds or not len(pool_words):
            break
        for teacher, learner in ((0, 1), (1, 0)):
            logits = _logit(pools[teacher], weights[teacher])
            logits[taught[learner][0]] = 0
            sure = np.argsort(-np.abs(logits))[: max(1, int(share * len(logits)))]
            taught[learner] = [
                np.append(taught[learner][0], sure),
                np.append(taught[learner][1], (logits[sure] > 0).astype(float)),
            ]
    prior = good[held].mean()
    return QualityModel(
        _calibrated(words[held], good[held], weights[0]), _calibrated(page[held], good[held], weights[1]), float(np.log(prior / (1 - prior)))
    )


def quality_score(text: Column, source: Column, lang: Column, model: QualityModel | None) -> Column:
    """A struct of ``score``, ``words_score`` and ``page_score``, each from 0 to 1 (1: good).

    Nulls count as empty text, source or language. Without a model every score is 0.5.
    """

    @F.arrow_udf("score double, words_score double, page_score double")
    def score(columns: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, sources, langs in columns:
            logits = np.zeros((3, len(texts)))
            for first, words, page in _views(texts, sources, langs) if model else ():
                rows = slice(first, first + len(words))
                for at, (features, view) in enumerate(((words, model.words), (page, model.page)), 1):
                    logits[at, rows] = view.slope * _logit(features, view.weights) + view.shift
                logits[0, rows] = logits[1, rows] + logits[2, rows] - model.prior
            parts = [pa.array(values) for values in 1 / (1 + np.exp(-np.clip(logits, -30, 30)))]
            yield pa.StructArray.from_arrays(parts, names=["score", "words_score", "page_score"])

    return score(text, source, lang)
