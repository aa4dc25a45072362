"""Toxic documents, and the sentences that make them so, learned from labels of whole documents.

Labels say which documents are toxic, not where. A document is taken as a bag of
sentences and is toxic if any of them is (multiple-instance learning): with a
probability ``p`` for each sentence, the document's is the noisy-or
``1 - (1 - leak)(1 - p1)(1 - p2)...``, where the leak stands for labels that no
sentence explains. The sentence scores are a logistic regression on its words and the
words' first letters, fitted so that the noisy-or agrees with the documents' labels.
The same scores then point at the offending sentences. A sentence without any sign
counts as zero, so that a long text is not toxic for its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Lengths of the beginnings of a word that count besides the word itself.
BEGINNINGS = (3, 4, 5, 6)
#: A sentence ends here, or after so many words.
LONGEST_SENTENCE = 40
KNOWN_WORDS = 500_000
#: Log odds of a sentence without a sign, and the share of toxic labels without one.
SILENT = -6.0
LEAK = 0.01
_SENTENCE = re.compile(r"[^.!?\n|]+")
_WORD = re.compile(r"[^\W\d_]+")


class ToxicityModel(NamedTuple):
    weights: dict[str, float]  # of words (marked by a space) and beginnings


def sentences(text: str | None) -> Iterator[tuple[int, int, list[str]]]:
    """Where each sentence begins and ends (code points), and its words in lower case; none without words."""
    for found in _SENTENCE.finditer(text or ""):
        words = _WORD.findall(found[0].lower())
        if len(words) <= LONGEST_SENTENCE:
            if words:
                yield found.start(), found.end(), words
            continue
        places = list(_WORD.finditer(found[0]))
        for first in range(0, len(places), LONGEST_SENTENCE):
            part = places[first : first + LONGEST_SENTENCE]
            yield found.start() + part[0].start(), found.start() + part[-1].end(), [w[0].lower() for w in part]


def _left_clean(signs: np.ndarray) -> np.ndarray:
    """The logarithm of a sentence's factor in the noisy-or, from the sum of its signs."""
    return np.minimum(np.logaddexp(0, SILENT) - np.logaddexp(0, SILENT + signs), 0)


def _parts(word: str) -> list[str]:
    return [" " + word, *(word[:size] for size in BEGINNINGS if size <= len(word))]


def training_sample(documents: DataFrame, labels: DataFrame, per_label: int = 2000, longest: int = 20_000) -> DataFrame:
    """Rows (text, toxic, weight) to learn from: about ``per_label`` documents of each label.

    They are picked by a hash of their id among labelled texts of at most ``longest``
    letters. ``weight`` is how many labelled documents each stands for.
    """
    known = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    counts = dict(known.groupBy("toxic").count().collect())  # two rows at most
    share = {label: min(1.0, per_label / counts.get(label, 1)) for label in (0, 1)}
    draw = F.pmod(F.xxhash64("doc_id", F.lit("toxic")), F.lit(1 << 30)) / float(1 << 30)
    own = F.when(F.col("toxic") == 1, share[1]).otherwise(share[0])
    chosen = known.where(draw < own).select(F.col("doc_id").alias("chosen"), "toxic", (1 / own).alias("weight"))
    texts = documents.where(F.length("text") <= longest).select("doc_id", "text")
    # The sample's size is bounded by per_label.
    return texts.join(F.broadcast(chosen), F.col("doc_id") == F.col("chosen")).select("text", "toxic", "weight")


def _evidence(holds: np.ndarray, part_of: np.ndarray, part_word: np.ndarray, label: np.ndarray) -> np.ndarray:
    """For each part, twice the log likelihood ratio of "toxic documents hold it more or less often" to "all alike".

    Zero if their shares differ by less than a factor of two.
    """
    order = np.argsort(part_word, kind="stable")
    first, count = np.searchsorted(part_word[order], holds[1]), np.bincount(part_word)[holds[1]]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)
    pairs = np.unique(part_of[order][place] * np.int64(label.size) + np.repeat(holds[0], count))
    part, toxic = pairs // label.size, label[pairs % label.size]
    with_it = np.stack([np.bincount(part, toxic == kind, part_of.max() + 1) for kind in (False, True)])
    of_kind = np.array([[np.sum(~label)], [np.sum(label)]])

    def likelihood(held: np.ndarray, total: np.ndarray) -> np.ndarray:
        share = np.clip(held / total, 1e-12, 1 - 1e-12)
        return held * np.log(share) + (total - held) * np.log(1 - share)

    ratio = 2 * (likelihood(with_it, of_kind).sum(axis=0) - likelihood(with_it.sum(axis=0), np.float64(label.size)))
    clean, toxic = with_it / of_kind
    return np.where((toxic >= 2 * clean) | (clean >= 2 * toxic), ratio, 0)


def train_toxicity_model(
    sample: DataFrame, evidence: float = 12.0, penalty: float = 0.1, steps: int = 300
) -> ToxicityModel:
    """Fit the sentence scores to the documents' labels.

    The sample comes to the driver, so it should have some thousand rows. Only words
    and beginnings that toxic documents hold at least twice or at most half as often
    as others take part, if that is no accident: their likelihood ratio statistic
    reaches ``evidence``. Without documents of both labels, there are none.
    """
    rows = sample.toPandas().sort_values(["toxic", "text"], ignore_index=True)
    if rows["toxic"].nunique() < 2:
        return ToxicityModel({})
    words, sentence_of, word_of, document_of = {}, [], [], []
    for document, text in enumerate(rows["text"]):
        for _, _, found in sentences(text):
            distinct = set(found)
            word_of += [words.setdefault(word, len(words)) for word in sorted(distinct)]
            sentence_of += [len(document_of)] * len(distinct)
            document_of.append(document)
    sentence_of, word_of, document_of = (np.array(x, np.int64) for x in (sentence_of, word_of, document_of))
    holds = np.unique(np.stack([document_of[sentence_of], word_of]), axis=1)
    parts, part_of, part_word = {}, [], []
    for word, place in words.items():
        for part in _parts(word):
            part_of.append(parts.setdefault(part, len(parts)))
            part_word.append(place)
    part_of, part_word = np.array(part_of), np.array(part_word)
    label, weight = rows["toxic"].to_numpy(bool), rows["weight"].to_numpy(float)
    weight = weight / weight.mean()
    keep = _evidence(holds, part_of, part_word, label)[part_of] >= evidence
    part_of, part_word = part_of[keep], part_word[keep]
    telling = np.isin(word_of, part_word)
    sentence_of, word_of = sentence_of[telling], word_of[telling]
    values, mean, spread = np.zeros((3, len(parts)))
    for step in range(1, steps + 1):
        by_word = np.bincount(part_word, values[part_of], len(words))
        signs = np.bincount(sentence_of, by_word[word_of], len(document_of))
        clean = np.exp(np.log1p(-LEAK) + np.bincount(document_of, _left_clean(signs), len(rows)))
        # Minus the slope of the log likelihood: by document, by sentence, by word and by part.
        pull = np.where(label, -clean / (1 - clean), 1.0) * weight
        pull = np.where(signs >= 0, pull[document_of] / (1 + np.exp(-SILENT - signs)), 0)
        pull = np.bincount(word_of, pull[sentence_of], len(words))
        pull = np.bincount(part_of, pull[part_word], len(parts)) + penalty * values
        # Steps of a like size for rare and frequent parts (Adam).
        mean, spread = 0.9 * mean + 0.1 * pull, 0.99 * spread + 0.01 * pull**2
        values = values - 0.1 * mean / (1 - 0.9**step) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-6)
    names = list(parts)
    return ToxicityModel({names[place]: float(values[place]) for place in np.unique(part_of)})


class _WordScores(dict):
    """The score of each word seen so far."""

    def __init__(self, model: ToxicityModel):
        super().__init__()
        self.weights = model.weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        self[word] = score = sum(self.weights.get(part, 0.0) for part in _parts(word))
        return score


def toxicity(text: Column, model: ToxicityModel, spark_context, offending: float = 0.5) -> Column:
    """A struct: ``score`` from 0 to 1, and ``sentences`` with a probability of ``offending`` or more.

    Each sentence has its ``begin``, ``end`` (code points, end exclusive) and ``score``.
    Texts without a sign, empty and null ones included, score ``LEAK`` and have no sentences.
    """
    shared = spark_context.broadcast(model)

    @F.pandas_udf("score double, sentences array<struct<begin: int, end: int, score: double>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scores = _WordScores(shared.value)
        for texts in batches:
            places, signs, counts = [], [], []
            for text in texts:
                before = len(signs)
                for begin, end, words in sentences(text):
                    sign = sum(map(scores.__getitem__, set(words)))
                    if sign > 0:
                        places.append((begin, end))
                        signs.append(sign)
                counts.append(len(signs) - before)
            signs, document = np.array(signs, float), np.repeat(np.arange(len(counts)), counts)
            clean = np.exp(np.log1p(-LEAK) + np.bincount(document, _left_clean(signs), len(counts)))
            chance = -np.expm1(_left_clean(signs))
            found = [[] for _ in counts]
            for place in np.flatnonzero(chance >= offending).tolist():
                begin, end = places[place]
                found[document[place]].append({"begin": begin, "end": end, "score": float(chance[place])})
            yield pd.DataFrame({"score": 1 - clean, "sentences": found})

    return judge(text)


def score_toxicity(documents: DataFrame, model: ToxicityModel, name: str = "toxicity") -> DataFrame:
    """All rows and columns of the documents with the struct ``name`` (score, sentences) behind them.

    It replaces a column of that name. Repeated rows score alike.
    """
    return documents.withColumn(name, toxicity(F.col("text"), model, documents.sparkSession.sparkContext))
