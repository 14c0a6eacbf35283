"""Language identification by compression.

One raw-content zstandard dictionary per language is filled with text of that
language. A text is compressed, piece by piece, with each dictionary; the
language whose dictionary gives the fewest bytes wins. A narrow margin over the
second-best language marks the answer as not accepted.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
PIECE_BYTES = 4096
LEVEL = 7

#: ASCII letters in lower case, bytes of other letters as they are, anything else a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class LanguageModel(NamedTuple):
    """Languages, most frequent first, and the dictionary text of each."""

    languages: tuple[str, ...]
    dictionaries: tuple[bytes, ...]


def _letters(text: str) -> bytes:
    return b" ".join(text.lower().encode("utf-8", "replace").translate(_LETTERS).split())


def learn_languages(
    labelled: DataFrame, sample_rows: int = 400, sample_chars: int = 1000, dictionary_bytes: int = 1 << 16
) -> LanguageModel:
    """Fill one dictionary per language from (``text``, ``lang``) rows.

    At most ``sample_rows`` texts per language, picked by hash, give up to
    ``sample_chars`` characters each. Rows without text or language are left
    out. Without any row the model knows no language.
    """
    rows = labelled.select("text", "lang").where("lang is not null and text is not null and length(text) > 0")
    frequency = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    piece = rows.select("lang", F.xxhash64("text").alias("pick"), F.substring("text", 1, sample_chars).alias("piece"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick", "piece"))
    picked = piece.withColumn("rank", rank).where(F.col("rank") <= sample_rows).toPandas()
    languages = sorted(frequency, key=lambda name: (-frequency[name], name))
    dictionaries = []
    for language in languages:
        own = picked[picked.lang == language].sort_values("rank")
        dictionaries.append(b" ".join(map(_letters, own.piece.unique()))[:dictionary_bytes])
    return LanguageModel(tuple(languages), tuple(dictionaries))


def _compressors(model: LanguageModel) -> list[zstandard.ZstdCompressor]:
    made = []
    for content in model.dictionaries:
        settings = zstandard.ZstdCompressionParameters.from_level(
            LEVEL, source_size=PIECE_BYTES, dict_size=len(content), write_content_size=0, write_dict_id=0
        )
        # A dictionary needs at least 8 bytes.
        words = zstandard.ZstdCompressionDict(content.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
    return made


def classify_language(text: Column, model: LanguageModel, min_margin: float = 0.01) -> Column:
    """A struct of ``language``, ``score`` and ``accepted`` for a text column.

    ``language`` is ``und`` with score 0 where the text is null or has no letter
    (or the model knows no language). ``score`` is the winner's share when each
    language weighs 2 to the power of minus its bytes. ``accepted`` is false
    where the second-best language needs less than ``min_margin`` more bytes.
    Ties go to the language more frequent in training.
    """

    @F.pandas_udf("language string, score double, accepted boolean")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = _compressors(model)
        for texts in batches:
            found = []
            for value in texts:
                if not value or not compressors or not any(map(str.isalpha, value)):
                    found.append((UNDETERMINED, 0.0, False))
                    continue
                letters = _letters(value)
                pieces = [letters[at : at + PIECE_BYTES] for at in range(0, len(letters), PIECE_BYTES)]
                sizes = np.array([sum(len(c.compress(piece)) for piece in pieces) for c in compressors], float)
                best = int(sizes.argmin())
                margin = np.partition(sizes, 1)[1] / sizes[best] - 1 if len(sizes) > 1 else 1.0
                score = 1 / np.exp2(np.maximum(sizes[best] - sizes, -60)).sum()
                found.append((model.languages[best], float(score), bool(margin >= min_margin)))
            yield pd.DataFrame(found, columns=["language", "score", "accepted"])

    return classify(text)
