"""Language identification with a string kernel.

Two texts are as similar as the character n-grams (one to three letters) that both
contain, whatever their number: ``|a & b| / sqrt(|a| |b|)`` over hashed n-grams.
The classifier is a one-versus-rest kernel ridge regression in the space that a few
landmark texts span (Nystroem approximation). A batch of texts is scored with two
matrix products: texts by landmarks, then landmarks by languages.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 15
ROWS_AT_ONCE = 64
_PIECE = 1 << 20
_LETTER = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)
_PRIME = np.uint32(2654435761)


class LanguageModel(NamedTuple):
    languages: list[str]
    landmarks: np.ndarray  # n-gram presence by landmark, each column divided by its length
    weights: np.ndarray  # landmark by language


def mark_ngrams(text: str | None, row: np.ndarray) -> None:
    """Set the buckets of a text's n-grams in ``row``; none for a text without letters."""
    text = text or ""
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[max(0, start - 2) : start + _PIECE].lower().encode("utf-32-le", "replace"), np.uint32)
        letter = _LETTER[codes]
        codes = np.where(letter, codes, np.uint32(32))
        first = codes * _PRIME
        row[first[letter] >> np.uint32(32 - BUCKET_BITS)] = 1
        if row.any():
            pairs = (first[:-1] ^ codes[1:]) * _PRIME
            row[pairs >> np.uint32(32 - BUCKET_BITS)] = 1
            triples = (pairs[:-1] ^ codes[2:]) * _PRIME
            row[triples >> np.uint32(32 - BUCKET_BITS)] = 1


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of the documents that never trains; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(documents: DataFrame, per_language: int = 400) -> DataFrame:
    """About ``per_language`` documents of each language (all, if there are fewer), picked by their id's hash."""
    known = documents.select("doc_id", "text", "lang").where(F.col("doc_id").isNotNull() & F.col("lang").isNotNull())
    known = known.where(~held_out(F.col("doc_id")))
    counts = dict(known.groupBy("lang").count().collect())  # a row per language
    if not counts:
        return known.select("text", "lang").limit(0)
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return known.where(draw < share[F.col("lang")]).select("text", "lang")


def train_language_model(sample: DataFrame, landmarks: int = 128, ridge: float = 1e-3) -> LanguageModel:
    """Fit the classifier on rows (text, lang).

    The sample's n-gram presence (4 kB a text) comes to the driver, so the sample
    should have at most some ten thousand rows. Without one, every prediction is
    ``und``.
    """

    def presence(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            packed = []
            for text in batch["text"]:
                row = np.zeros(1 << BUCKET_BITS, np.uint8)
                mark_ngrams(text, row)
                packed.append(np.packbits(row).tobytes())
            yield pd.DataFrame({"lang": batch["lang"], "packed": packed})

    rows = sample.mapInPandas(presence, "lang string, packed binary").toPandas()
    rows = rows[np.array([any(x) for x in rows["packed"]], bool)].sort_values(["lang", "packed"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), np.zeros((0, 0)))
    grams = np.unpackbits(np.array([np.frombuffer(x, np.uint8) for x in rows["packed"]]), axis=1).astype(np.float32)
    grams /= np.sqrt(grams.sum(axis=1, keepdims=True))
    chosen = np.unique(np.linspace(0, len(rows) - 1, min(landmarks, len(rows))).astype(int))
    basis = grams[chosen].T
    near = (grams @ basis).astype(np.float64)
    # Every language counts alike, however many of the sample's rows it has.
    target = np.where(rows["lang"].to_numpy()[:, None] == np.array(languages), 1.0, -1.0)
    weight = 1 / rows.groupby("lang")["lang"].transform("size").to_numpy()[:, None]
    inner = near.T @ (near * weight) + ridge * near[chosen] + 1e-9 * np.eye(len(chosen))
    return LanguageModel(languages, basis, np.linalg.solve(inner, near.T @ (target * weight)))


def predicted_language(text: Column, model: LanguageModel, spark_context) -> Column:
    """A struct of the predicted language and its score between 0 and 1.

    Null texts and texts without a letter are ``und`` with score 0.
    """
    shared = spark_context.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        languages, basis, weights = shared.value
        names = np.array([*languages, UNKNOWN], dtype=object)
        grams = np.zeros((ROWS_AT_ONCE, 1 << BUCKET_BITS), np.float32)
        for texts in batches:
            best, score = np.full(len(texts), len(languages)), np.zeros(len(texts))
            for start in range(0, len(texts) if languages else 0, ROWS_AT_ONCE):
                part = texts.iloc[start : start + ROWS_AT_ONCE]
                grams[:] = 0
                for row, text in zip(grams, part):
                    mark_ngrams(text, row)
                sizes = grams[: len(part)].sum(axis=1, keepdims=True)
                values = (grams[: len(part)] @ basis / np.sqrt(np.maximum(sizes, 1))) @ weights
                odds = np.exp(4 * (values - values.max(axis=1, keepdims=True)))
                found = np.flatnonzero(sizes[:, 0])
                best[start + found] = values.argmax(axis=1)[found]
                score[start + found] = (1 / odds.sum(axis=1))[found]
            yield pd.DataFrame({"lang_pred": names[best], "score": score})

    return predict(text)


def has_letters(text: Column) -> Column:
    """Whether a text has a letter of any script; false for null."""

    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """All rows and columns of the documents with a struct ``language`` (lang_pred, score) behind them.

    It replaces a column of that name.
    """
    return documents.withColumn(
        "language", predicted_language(F.col("text"), model, documents.sparkSession.sparkContext)
    )
