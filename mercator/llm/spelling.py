"""Grouping spelling variants: words that differ by one letter from a far more frequent one.

Two words differ by a single edit exactly if their common prefix and common suffix
together reach the longer word's length minus one. Words are compared that way in
dense tiles: their code points form padded matrices, one aligned at the first letter
and one at the last, and every word of a tile meets every word of another one.

Not every pair of words has to meet. A word is cut into short segments, and a single
edit touches only one of them. So a word is put in one group per segment, named by
everything in front of it and behind it, and only groups are tiled. A group holds no
more words than its one segment has spellings, however large the corpus is.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

#: Letters of two to a segment, up to this many segments.
SEGMENTS = 16
TILE = 32
TILES_AT_ONCE = 128
#: Different words that a task counts before it hands them on.
HELD_WORDS = 200_000
#: Cells of a padded matrix.
MATRIX_CELLS = 1 << 24

# Words have letters below U+0100 only, so one byte each; A to Z are lower-cased.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def word_counts(documents: DataFrame, shortest: int) -> DataFrame:
    """Rows (word, n): how often each word of ``shortest`` letters or more occurs in the texts."""
    pattern = re.compile(rb"[a-z\xc0-\xff]{%d,}" % shortest)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Counter()
        for batch in batches:
            for text in batch["text"]:
                total.update(pattern.findall(text.encode("latin-1", "replace").translate(_LOWER)))
                if len(total) > HELD_WORDS:
                    yield table(total)
                    total = Counter()
        yield table(total)

    def table(total: Counter) -> pd.DataFrame:
        words = np.array([w.decode("latin-1") for w in total], dtype=object)
        return pd.DataFrame({"word": pd.Series(words, dtype=object), "n": np.fromiter(total.values(), np.int64, len(total))})

    counted = documents.select("text").where("text is not null").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def _grouped(words: DataFrame, shortest: int) -> DataFrame:
    """Rows (key, word, n): each word in the groups of all its segments, as the shorter and as the longer of a pair."""
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("size")).where(F.col("size") >= shortest)
    rows = rows.withColumn("parts", F.greatest(F.lit(1), F.least(F.lit(SEGMENTS), F.expr("size div 2"))))
    rows = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts").cast("int") - 1)))
    front = F.expr("left(word, cast(part * size div parts as int))")
    back = F.expr("right(word, cast(size - (part + 1) * size div parts as int))")
    return rows.select(F.xxhash64("size", "part", front, back).alias("key"), "word", "n")


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For every pair of words of two blocks of tiles, how many leading columns agree."""
    alive = np.ones((len(left), left.shape[1], right.shape[1]), bool)
    total = np.zeros(alive.shape, np.int32)
    for column in range(left.shape[2]):
        alive &= left[:, :, None, column] == right[:, None, :, column]
        if not alive.any():
            break
        total += alive
    return total


def near_places(words: list[bytes], keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (i, j), i < j, of words that differ by one edit, among those that share a key; keys are sorted.

    Neighbouring groups share a tile, so a pair may come back under several keys.
    """
    longest = max(map(len, words))
    rows = -(-len(words) // TILE) * TILE
    sizes = np.zeros(rows, np.int32)
    sizes[: len(words)] = [len(w) for w in words]

    def matrix(aligned: list[bytes]) -> np.ndarray:
        cells = np.zeros((rows, longest), np.uint8)
        cells[: len(words)] = np.array(aligned, f"S{longest}").view(np.uint8).reshape(len(words), longest)
        return cells.reshape(-1, TILE, longest)

    fronts, backs = matrix(words), matrix([w[::-1] for w in words])
    sizes = sizes.reshape(-1, TILE)
    first, last = keys[::TILE], keys[np.minimum(np.arange(TILE - 1, rows, TILE), len(keys) - 1)]
    found, step = [], 0
    while True:
        # Tiles that are `step` apart meet while one group reaches from the first to the second.
        meet = np.flatnonzero(last[: len(last) - step] >= first[step:])
        if not meet.size:
            break
        for start in range(0, meet.size, TILES_AT_ONCE):
            a = meet[start : start + TILES_AT_ONCE]
            b = a + step
            short = np.minimum(sizes[a][:, :, None], sizes[b][:, None, :])
            long = np.maximum(sizes[a][:, :, None], sizes[b][:, None, :])
            prefix, suffix = np.minimum(_common(fronts[a], fronts[b]), short), np.minimum(_common(backs[a], backs[b]), short)
            near = (prefix + suffix >= long - 1) & (long - short <= 1) & (prefix < long) & (short > 0)
            tile, i, j = np.nonzero(near)
            i, j = a[tile] * TILE + i, b[tile] * TILE + j
            found.append((i[i < j], j[i < j]))
        step += 1
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])


def near_words(words: DataFrame, shortest: int) -> DataFrame:
    """Rows (word, near, near_n) for every pair of words one edit apart, in both directions."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            edge = np.searchsorted(rows["key"].to_numpy(), rows["key"].iloc[-1]) if len(rows) else 0
            yield from pairs(rows.iloc[:edge])
            held = rows.iloc[edge:]
        if held is not None:
            yield from pairs(held)

    def pairs(rows: pd.DataFrame) -> Iterator[pd.DataFrame]:
        keys = rows["key"].to_numpy()
        same = keys[1:] == keys[:-1]
        several = np.concatenate([same, [False]]) | np.concatenate([[False], same]) if len(keys) else same
        keys, names, counts = keys[several], rows["word"].to_numpy(object)[several], rows["n"].to_numpy()[several]
        codes = [w.encode("latin-1") for w in names]
        start = 0
        while start < len(keys):
            # As many whole groups as fit in a matrix; one at least.
            width, end = 0, start
            while end < len(keys):
                group = int(np.searchsorted(keys, keys[end], "right"))
                width = max(width, *map(len, codes[end:group]))
                if end > start and width * (group - start) > MATRIX_CELLS:
                    break
                end = group
            i, j = near_places(codes[start:end], keys[start:end])
            i, j = np.concatenate([i, j]) + start, np.concatenate([j, i]) + start
            yield pd.DataFrame({"word": pd.Series(names[i], dtype=object), "near": pd.Series(names[j], dtype=object), "near_n": counts[j]})
            start = end

    groups = _grouped(words, shortest).repartition("key").sortWithinPartitions("key")
    return groups.mapInPandas(compare, "word string, near string, near_n long").dropDuplicates(["word", "near"])


def spelling_variants(documents: DataFrame, shortest: int = 6, least: int = 5, ratio: int = 5) -> DataFrame:
    """One row per word of the texts: word, form, root, n, n_near, form_n.

    Words are runs of letters up to U+00FF, A to Z lower-cased, with ``shortest``
    letters or more and ``least`` occurrences (``n``) or more. ``n_near`` counts the
    words one edit away: one letter inserted, deleted or replaced. ``form`` is the most
    frequent of them (ties: the first in code-point order) if it occurs ``ratio`` times
    as often as the word or more, with its count ``form_n``; else both are null.
    ``root`` follows the forms to the last, and is the word itself if it has none.

    Null and empty texts have no words, an empty table gives no rows, repeated rows
    count each time, and other columns are ignored.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variant")
    spark, path = documents.sparkSession, work_dir(documents.sparkSession, "spelling")
    word_counts(documents, shortest).where(F.col("n") >= least).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words, shortest).groupBy(F.col("word").alias("of")).agg(F.count("*").alias("n_near"), best)
    known = words.join(near, F.col("word") == F.col("of"), "left")
    taken = -F.col("best.less") >= ratio * F.col("n")
    known.select(
        "word",
        F.when(taken, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(taken, -F.col("best.less")).alias("form_n"),
    ).write.parquet(f"{path}/forms")
    forms = spark.read.parquet(f"{path}/forms")
    # Counts grow by `ratio` with each step to a form, which bounds the steps; every pass doubles those taken.
    most = forms.agg(F.max("n")).first()[0] or least
    steps = max(1, math.ceil(math.log(max(most / least, 1), ratio)) + 1)
    roots = forms.where("form is not null").select(F.col("word").alias("at"), F.col("form").alias("up"))
    for _ in range(math.ceil(math.log2(steps))):
        further = roots.select(F.col("at").alias("next"), F.col("up").alias("beyond"))
        roots = roots.join(further, F.col("up") == F.col("next"), "left").select("at", F.coalesce("beyond", "up").alias("up"))
    found = forms.join(roots, F.col("word") == F.col("at"), "left")
    return found.select("word", "form", F.coalesce("up", "word").alias("root"), "n", "n_near", "form_n")
