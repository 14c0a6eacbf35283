"""Documents packed into token sequences of bounded length by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.llm.tokens import BatchTokenizer
from fareflow.session import run_folder

PIECES_PER_GROUP = 8192
_PIECE = "piece int, start bigint, length bigint, ids_crc32 bigint"


def token_pieces(documents: DataFrame, tokenizer: str, sequence_tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token counts and checksums of (``doc_id``, ``text``) documents.

    A document's ids are those of its whole text (null: empty) by the ``tokenizer``
    definition (JSON), then ``end_id``. Longer ones are cut into pieces of
    ``sequence_tokens``, the first of which may be shorter. Returns per piece
    ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids_crc32`` (of the
    ids as little-endian unsigned 32-bit numbers).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = BatchTokenizer(tokenizer)
        for batch in batches:
            rows, pieces = [], []
            texts = (value.as_py() or "" for value in batch.column("text"))
            for row, ids in enumerate(encoder.encode(texts)):
                ids = np.append(ids, end_id).astype("<u4")
                start = 0
                end = len(ids) % sequence_tokens or sequence_tokens
                for piece in range(-(-len(ids) // sequence_tokens)):
                    rows.append(row)
                    pieces.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start, end = end, end + sequence_tokens
            table = np.array(pieces, np.int64).reshape(-1, 4)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(table[:, 0].astype(np.int32))]
            columns += [pa.array(table[:, k]) for k in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "piece", "start", "length", "ids_crc32"])

    doc_id = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(cut, f"doc_id {doc_id}, {_PIECE}")


def best_fit(lengths: np.ndarray, capacity: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece; ``lengths`` must not ascend.

    A piece takes up tokens, one document, and attention cost (its length squared).
    It goes to the sequence whose weighted residual is smallest once it is in, of
    those with room in every respect, or to a new one.
    """
    sequence, offset = np.zeros((2, len(lengths)), np.int64)
    residual = np.zeros((len(lengths), 3))
    number = np.zeros(len(lengths), np.int64)
    scale = weights / capacity**2
    count = made = 0
    shortest = lengths[-1] if len(lengths) else 0
    for at, length in enumerate(lengths):
        demand = np.array([length, 1, length * length], float)
        left = residual[:count] - demand
        fits = np.flatnonzero((left >= 0).all(axis=1))
        if len(fits):
            place = fits[(left[fits] ** 2 @ scale).argmin()]
        else:
            place, count = count, count + 1
            residual[place], number[place], made = capacity, made, made + 1
        sequence[at], offset[at] = number[place], capacity[0] - residual[place, 0]
        residual[place] -= demand
        if residual[place, 0] < shortest or residual[place, 1] < 1:  # full: the last open sequence takes its place
            count -= 1
            residual[place], number[place] = residual[count], number[count]
    return sequence, offset


def pack_sequences(
    documents: DataFrame,
    tokenizer: str,
    sequence_tokens: int = 2048,
    max_documents: int | None = None,
    max_attention_cost: int | None = None,
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01),
) -> DataFrame:
    """Place the pieces of ``token_pieces`` in as few sequences as best fit finds.

    A sequence holds up to ``sequence_tokens`` tokens, ``max_documents`` pieces and
    ``max_attention_cost`` (the sum of squared piece lengths); None sets no limit
    beyond that on tokens. ``weights`` are those of the three residuals. Adds
    ``sequence_id`` and ``offset`` (gapless from 0 in each sequence).

    Pieces are dealt by hash into groups of some thousands, each packed by one task;
    a group leaves at most a few sequences half full. Token counts are stored in the
    session's shared folder first, so no text is tokenized twice.
    """
    if max_attention_cost is not None and max_attention_cost < sequence_tokens**2:
        raise ValueError("a full piece must fit into an empty sequence")
    spark = documents.sparkSession
    stored = run_folder(spark, "token-pieces")
    token_pieces(documents, tokenizer, sequence_tokens).write.parquet(stored)
    pieces = spark.read.parquet(stored)
    groups = -(-pieces.count() // PIECES_PER_GROUP) or 1
    group = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups)).alias("group")
    capacity = np.array([sequence_tokens, max_documents or sequence_tokens, max_attention_cost or sequence_tokens**2], float)

    order = [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")]

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.drop_columns("group").sort_by(order)
        sequence, offset = best_fit(rows["length"].to_numpy(), capacity, np.array(weights))
        sequence += key[0].as_py() << 32
        return rows.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    doc_id = pieces.schema["doc_id"].dataType.simpleString()
    return (
        pieces.select("*", group).groupBy("group").applyInArrow(pack, f"doc_id {doc_id}, {_PIECE}, sequence_id bigint, offset bigint")
    )
