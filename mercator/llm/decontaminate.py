"""Finding benchmark passages in documents, also where single words were replaced.

Words are compared through spaced seeds: fixed masks pick some of the words in a
short window and ignore the others, so a replaced word hides a passage from some
seeds only. Where a document's seed equals one of a benchmark item, the two texts
are compared word by word along that alignment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .hashing import mix, word_hashes

#: 1: the word counts, 0: it may differ. Together they hit 13 to 15 words wherever a fifth of them is replaced.
MASKS = ("111111", "1011111", "110110101", "1110010011", "101001110001")
#: For items of 8 to 12 words, which leave fewer equal words in a row.
SHORT_MASKS = ("1111", "11101")
#: Items of fewer words count only as a whole, without replaced words.
LEAST_REPLACED = 8
WORDS_AT_ONCE = 2_000_000
_FILTER_BITS = 22
_OVERLAPS = "array<struct<item_id:long,first_word:long,n_words:long,n_equal:long>>"


class SeedTable(NamedTuple):
    """Benchmark items as word hashes, and their seeds in sorted order."""

    item_ids: np.ndarray
    words: np.ndarray
    starts: np.ndarray  # of each item in ``words``, with the end behind the last
    seeds: np.ndarray
    places: np.ndarray  # in ``words``
    likely: np.ndarray  # by the seeds' leading bits
    masks: list[str]  # that the seeds were made with


def _masks(size: int) -> tuple[str, ...]:
    """The masks for an item of so many words."""
    if size < LEAST_REPLACED:
        return ("1" * size,)
    return SHORT_MASKS if size <= 12 else MASKS


def _seeds(words: np.ndarray, mask: str) -> np.ndarray:
    count = max(0, words.size - len(mask) + 1)
    total = np.full(count, len(mask), np.uint64)
    for place, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[place : place + count]
    return mix(total)


def _seed_table(items: list[tuple[int, np.ndarray]]) -> SeedTable:
    sizes = np.array([words.size for _, words in items], np.int64)
    starts = np.concatenate([[0], np.cumsum(sizes)])
    seeds, places = [], []
    for start, (_, words) in zip(starts, items):
        for mask in _masks(words.size):
            found = _seeds(words, mask)
            seeds.append(found)
            places.append(start + np.arange(found.size))
    seeds, places = np.concatenate(seeds), np.concatenate(places)
    order = np.argsort(seeds, kind="stable")
    likely = np.zeros(1 << _FILTER_BITS, bool)
    likely[seeds >> np.uint64(64 - _FILTER_BITS)] = True
    ids = np.array([item_id for item_id, _ in items], np.int64)
    masks = sorted({mask for size in set(sizes.tolist()) for mask in _masks(size)})
    return SeedTable(ids, np.concatenate([w for _, w in items]), starts, seeds[order], places[order], likely, masks)


def benchmark_seeds(benchmark: DataFrame) -> Iterator[SeedTable]:
    """Seed tables of the benchmark's items (item_id, text), of about ``WORDS_AT_ONCE`` words each.

    That bounds a table at some 150 MB, whatever the benchmark's size. Items without
    words and rows without an id are left out.
    """
    held, room = [], 0
    for item_id, text in benchmark.where("item_id is not null").select("item_id", "text").toLocalIterator():
        words = word_hashes(text)
        if words.size:
            held.append((item_id, words))
            room += words.size
        if room >= WORDS_AT_ONCE:
            yield _seed_table(held)
            held, room = [], 0
    if held:
        yield _seed_table(held)


def longest_alike(equal: np.ndarray, identity: float) -> tuple[int, int]:
    """Start and end of the longest stretch with at least the share ``identity`` of equal words.

    Differing words at its ends are left out. No other such stretch has more equal words.
    """
    # A stretch has the share if the sum behind it is no lower than the one before it.
    sums = np.concatenate([[0], np.cumsum(equal)]) - identity * np.arange(equal.size + 1)
    starts = np.searchsorted(-np.minimum.accumulate(sums), -sums - 1e-9)
    end = int((np.arange(sums.size) - starts).argmax())
    inside = np.flatnonzero(equal[starts[end] : end]) + starts[end]
    return (int(inside[0]), int(inside[-1]) + 1) if inside.size else (0, 0)


def find_overlaps(words: np.ndarray, table: SeedTable, least_equal: int, identity: float) -> list[tuple]:
    """Per item, the longest stretch (item_id, first_word, n_words, n_equal) that the words share with it."""
    hits = []
    for mask in table.masks:
        seeds = _seeds(words, mask)
        here = np.flatnonzero(table.likely[seeds >> np.uint64(64 - _FILTER_BITS)])
        low = np.searchsorted(table.seeds, seeds[here], "left")
        count = np.searchsorted(table.seeds, seeds[here], "right") - low
        if count.any():
            entry = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)
            hits.append(np.stack([table.places[entry], np.repeat(here, count)]))
    if not hits:
        return []
    place, here = np.concatenate(hits, axis=1)
    item = np.searchsorted(table.starts, place, "right") - 1
    # An item that counts only as a whole is there or not: its first place is enough.
    whole = np.diff(table.starts)[item] < LEAST_REPLACED
    needed = ~whole
    needed[np.flatnonzero(whole)[np.unique(item[whole], return_index=True)[1]]] = True
    item, place, here = item[needed], place[needed], here[needed]
    best: dict[int, tuple] = {}
    for which, shift in np.unique(np.stack([item, here - (place - table.starts[item])], axis=1), axis=0).tolist():
        own = table.words[table.starts[which] : table.starts[which + 1]]
        first = max(0, shift)
        theirs = words[first : shift + own.size]
        equal = theirs == own[first - shift : first - shift + theirs.size]
        start, end = longest_alike(equal, identity)
        same = int(equal[start:end].sum())
        least = own.size if own.size < LEAST_REPLACED else min(least_equal, identity * own.size)
        if same >= least and same > best.get(which, (0, 0, 0, 0))[3]:
            best[which] = (int(table.item_ids[which]), first + start, end - start, same)
    return list(best.values())


def _overlaps_with(shared: Broadcast, least_equal: int, identity: float):
    fields = ("item_id", "first_word", "n_words", "n_equal")

    @F.pandas_udf(_OVERLAPS)
    def overlaps(texts: pd.Series) -> pd.Series:
        found = (find_overlaps(word_hashes(text), shared.value, least_equal, identity) for text in texts)
        return pd.Series([[dict(zip(fields, overlap)) for overlap in own] for own in found], dtype=object)

    return overlaps


def benchmark_overlaps(text: Column, benchmark: DataFrame, least_equal: int = 13, identity: float = 0.8) -> Column:
    """An array of (item_id, first_word, n_words, n_equal) for the benchmark passages in a text.

    A passage counts if at least ``least_equal`` of its words (or the share
    ``identity`` of a shorter item) are in the text in the same order, with no more
    replaced words between them than ``identity`` allows. An item of fewer than eight
    words counts if all of them follow each other in the text. Case and punctuation
    don't matter. Null and empty texts, and an empty benchmark, give an empty array.
    """
    context = benchmark.sparkSession.sparkContext
    found = [_overlaps_with(context.broadcast(t), least_equal, identity)(text) for t in benchmark_seeds(benchmark)]
    return F.concat(*found) if found else F.array().cast(_OVERLAPS)


def contaminated(documents: DataFrame, benchmark: DataFrame, least_equal: int = 13, identity: float = 0.8) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, first_word, n_words, n_equal."""
    rows = documents.select("doc_id", benchmark_overlaps(F.col("text"), benchmark, least_equal, identity).alias("found"))
    return rows.select("doc_id", F.inline("found"))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, least_equal: int = 13, identity: float = 0.8) -> DataFrame:
    """The documents without those that hold a benchmark passage; all columns stay."""
    found = benchmark_overlaps(F.col("text"), benchmark, least_equal, identity)
    return documents.where(F.size(found) == 0)
