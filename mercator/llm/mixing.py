"""Mixing a corpus to target shares of its tokens.

Targets are given for several marginals at once, such as sources, languages and
topics. Iterative proportional fitting rakes the documents' probabilities until the
expected tokens match every marginal; documents are then drawn by them.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHER = "other"
#: How far the largest sample may be off the shares that a very small one reaches.
_NEAR = 1e-4
_log = logging.getLogger(__name__)

Targets = Mapping[str, Mapping[str, float]]

#: Shares of the sampled tokens. Values that a marginal doesn't name share what is left;
#: where nothing is left, they keep the share they have and the named ones share the rest.
DEFAULT_TARGETS: Targets = {
    "source": {"src0": 0.15, "src1": 0.10},
    "lang": {"en": 0.50, "de": 0.20, "fr": 0.18, "es": 0.12},
    "topic": {"table": 0.05, "licensed": 0.02},
}


class Raked(NamedTuple):
    strata: dict[tuple, float]  # probability by the marginals' values
    tokens: float  # expected in the sample
    error: float  # largest difference between a target share and its expected share


def token_count(text: Column) -> Column:
    """Words between white space; 0 for null and blank texts."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0))


def text_topic(text: Column) -> Column:
    """What kind of text it is, by plain marks: ``table``, ``licensed`` or ``prose``."""
    return (
        F.when(text.contains(" | "), "table")
        .when(text.contains("Licensed under"), "licensed")
        .otherwise("prose")
    )


def _strata(targets: Targets, topic: Column) -> list[Column]:
    """Each marginal's value, with unnamed and null values as ``other``."""
    values = [topic if name == "topic" else F.col(name) for name in targets]
    return [
        F.when(value.isin(*shares), value).otherwise(OTHER).alias(f"stratum_{place}")
        for place, (value, shares) in enumerate(zip(values, targets.values()))
    ]


def _shares(named: Mapping[str, float], present: Mapping[str, float]) -> dict[str, float]:
    """Target shares of the values that are present, given with their present shares."""
    found = {value: named[value] for value in present if value != OTHER}
    if OTHER in present:
        left = 1 - sum(share for value, share in named.items() if value != OTHER)
        if left < 1e-9:
            scale = (1 - present[OTHER]) / (sum(found.values()) or 1.0)
            found, left = {value: share * scale for value, share in found.items()}, present[OTHER]
        found[OTHER] = left
    total = sum(found.values()) or 1.0
    return {value: share / total for value, share in found.items()}


def rake(
    tokens: Mapping[tuple, float], targets: Targets, keep: float, passes: int = 1000, highest: float = 1.0
) -> Raked:
    """Probabilities by stratum so that the expected tokens are ``keep`` of all and match the targets.

    A value without any tokens leaves its share to the others. Probabilities end at
    ``highest``; where that makes the targets unreachable, the result is the closest pass and
    ``error`` says how far it is off.
    """
    strata = [key for key, n in tokens.items() if n > 0]
    if not strata:
        return Raked({}, 0.0, 0.0)
    size = np.array([float(tokens[key]) for key in strata])
    chance, goal = np.full(len(strata), keep), keep * size.sum()
    marginals = []
    for place, shares in enumerate(targets.values()):
        rows = {value: np.array([key[place] == value for key in strata]) for value in sorted({key[place] for key in strata})}
        present = {value: size[own].sum() / size.sum() for value, own in rows.items()}
        marginals += [(rows[value], share) for value, share in _shares(shares, present).items()]
    for _ in range(passes):
        before = chance.copy()
        for rows, share in marginals:
            # Strata that reached the highest probability stay there; the rest of the marginal makes up for them.
            for _ in range(3):
                now = (size * chance)[rows].sum()
                chance[rows] = np.minimum(highest, chance[rows] * (share * goal / now if now else 1.0))
        if np.abs(chance - before).max() < 1e-10:
            break
    total = (size * chance).sum()
    error = max(abs((size * chance)[rows].sum() / total - share) for rows, share in marginals) if total else 1.0
    return Raked(dict(zip(strata, chance.tolist())), float(total), float(error))


def rake_largest(tokens: Mapping[tuple, float], targets: Targets, keep: float) -> Raked:
    """Probabilities for the largest sample, up to ``keep`` of all tokens, that meets the targets.

    A value with few tokens and a high target share makes the sample small. Targets
    that contradict each other are met as closely as in a sample of any size.
    """
    raked, free = rake(tokens, targets, keep), rake(tokens, targets, keep, highest=np.inf)
    if raked.error <= free.error + _NEAR:
        return raked
    low, high = keep / max(1.0, *free.strata.values()), keep
    raked = rake(tokens, targets, low)
    while high > 1.002 * low:
        middle = (low * high) ** 0.5
        tried = rake(tokens, targets, middle)
        if tried.error <= free.error + _NEAR:
            low, raked = middle, tried
        else:
            high = middle
    return raked


def _mixture(documents: DataFrame, targets: Targets, keep: float) -> dict[str, Column]:
    """Each document's topic, n_tokens, probability and selected, in terms of the columns that it came with."""
    topic = F.col("topic") if "topic" in documents.columns else text_topic(F.col("text"))
    strata, n_tokens = _strata(targets, topic), token_count(F.col("text"))
    counted = documents.select(n_tokens.alias("n_tokens"), *strata).groupBy(*(f"stratum_{i}" for i in range(len(targets))))
    tokens = {tuple(row[:-1]): row[-1] for row in counted.agg(F.sum("n_tokens")).collect()}
    raked = rake_largest(tokens, targets, keep)
    share = raked.tokens / max(1, sum(tokens.values()))
    level = logging.WARNING if raked.strata and (share < 0.999 * keep or raked.error > _NEAR) else logging.INFO
    _log.log(level, "Sample of %.4f of all tokens (%.4f asked for), shares off by up to %.5f", share, keep, raked.error)
    chance = F.lit(0.0)
    if raked.strata:
        table = F.create_map(*(F.lit(x) for k, p in raked.strata.items() for x in (_json(k), p)))
        chance = F.coalesce(table[F.to_json(F.array(*strata))], F.lit(0.0))
    draw = F.pmod(F.xxhash64("doc_id", "text", F.lit("mix")), F.lit(1 << 40)) / float(1 << 40)
    return {"topic": topic, "n_tokens": n_tokens, "probability": chance, "selected": (n_tokens > 0) & (draw < chance)}


def sampling_probabilities(documents: DataFrame, targets: Targets = DEFAULT_TARGETS, keep: float = 0.4) -> DataFrame:
    """All rows and columns of the documents with topic, n_tokens, probability and selected.

    A topic that the documents have is kept; columns with the other names are replaced.
    The marginals are columns of the documents; ``topic`` is derived from the text if
    there is no such column. The strata that meet on the driver are as many as the
    targets allow, however many values the columns have. Documents without tokens
    are never selected. Rows with the same id and text are drawn alike. The sample is
    smaller than ``keep`` where only that meets the targets; the log has the size and
    the error reached.
    """
    return documents.withColumns(_mixture(documents, targets, keep))


def _json(values: tuple) -> str:
    import json

    return json.dumps(values, ensure_ascii=False, separators=(",", ":"))


def sample_mixture(documents: DataFrame, targets: Targets = DEFAULT_TARGETS, keep: float = 0.4) -> DataFrame:
    """The documents drawn by their probabilities, with the columns they came with."""
    return documents.where(_mixture(documents, targets, keep)["selected"])
