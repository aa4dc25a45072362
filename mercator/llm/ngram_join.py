"""Finding all pairs of documents whose word n-gram sets are alike (Jaccard similarity).

MinHash signatures are cut into bands; documents that agree on a band meet in its
bucket. Buckets are joined into candidate groups, and inside a group every pair is
verified on the full n-gram sets. Copies of one set are compared once. Large groups
are cut into blocks that are compared two at a time, so no task holds a whole group
and no pair ever becomes a row: what leaves a task is, per document, its number of
links and one link towards its class.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .components import connected_components
from .hashing import mix, ngram_hashes, word_hashes

# Most sets of a block, and most bytes of their n-grams, on average. A task holds two blocks.
BLOCK_SETS = 1024
BLOCK_BYTES = 16 << 20
_COLUMNS_AT_ONCE = 4096


class Bands(NamedTuple):
    count: int
    rows: int


def choose_bands(threshold: float, recall: float, most: int = 24) -> Bands:
    """The most selective banding of at most ``most`` bands that finds a pair at the threshold with the given probability."""
    best = None
    for rows in range(1, 65):
        count = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows)) if threshold < 1 else 1
        if count > most and best:
            break
        best = Bands(count, rows)
    return best


def _band_hashes(grams: np.ndarray, factors: np.ndarray, bands: Bands) -> np.ndarray:
    short = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.size, 0xFFFFFFFF, np.uint32)
    for start in range(0, short.size, 1024):
        np.minimum(least, (short[start : start + 1024, None] * factors).min(axis=0), out=least)
    total = np.arange(bands.count, dtype=np.uint64)
    for column in least.reshape(bands).T.astype(np.uint64):
        total = mix(total + column)
    return total.view(np.int64)


def sketch_documents(documents: DataFrame, size: int, bands: Bands) -> DataFrame:
    """Rows (doc_id, tie, node, bands, grams), one per row of the documents.

    ``node`` stands for the n-gram set, ``grams`` is the set (sorted 32-bit hashes)
    and ``bands`` the band hashes. ``tie`` tells rows with the same id apart. A text
    of fewer words than ``size`` has one n-gram; one without words but not empty is
    its own n-gram; empty and null texts have none and a node of their own.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(*documents.columns).alias("tie"), "text"
    )
    factors = np.random.default_rng(5).integers(1, 1 << 31, bands.count * bands.rows, dtype=np.uint32) * 2 + 1

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for text in batch["text"]:
                grams = ngram_hashes(word_hashes(text), size)
                if not grams.size and text:
                    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8).astype(np.uint64)
                    grams = mix(np.array([np.bitwise_xor.reduce(mix(raw + (np.arange(raw.size, dtype=np.uint64) << np.uint64(8))))]))
                if grams.size:
                    node = mix(np.array([np.add.reduce(grams), grams.size], np.uint64)).sum().view(np.int64)
                    short = np.unique((grams & np.uint64(0xFFFFFFFF)).astype("<u4"))
                    found.append((int(node), _band_hashes(grams, factors, bands), short.tobytes()))
                else:
                    found.append((None, None, None))
            node, keys, sets = zip(*found) if found else ((), (), ())
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].astype("Int64"),
                    "tie": batch["tie"],
                    "node": pd.array(node, "Int64"),
                    "bands": keys,
                    "grams": sets,
                }
            )

    found = rows.mapInPandas(sketch, "doc_id long, tie long, node long, bands array<long>, grams binary")
    return found.withColumn("node", F.coalesce("node", F.xxhash64("doc_id", F.lit("no words"))))


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Rows (node, component): nodes that share a band, directly or through others."""
    buckets = sketches.select(F.explode("bands").alias("bucket"), "node")
    least = buckets.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
    least = least.where("least < most").select(F.col("bucket").alias("shared"), "least")
    edges = buckets.join(least, F.col("bucket") == F.col("shared")).where("node != least")
    return connected_components(edges.select(F.col("node").alias("a"), F.col("least").alias("b")).distinct())


def _verified(sketches: DataFrame, groups: DataFrame, threshold: float) -> DataFrame:
    """Rows (node, linked, links) from every pair of blocks of every candidate group.

    ``links`` counts the verified partners of a node in the two blocks; ``linked`` is
    the smallest node that its links there lead to.
    """
    lengths = sketches.groupBy(F.col("node").alias("measured")).agg(F.max(F.octet_length("grams")).alias("bytes"))
    fill = F.greatest(F.count("*") / BLOCK_SETS, F.sum("bytes") / BLOCK_BYTES)
    sizes = groups.join(lengths, F.col("node") == F.col("measured")).groupBy(F.col("component").alias("sized"))
    sizes = sizes.agg(F.ceil(fill).alias("blocks"))
    members = (
        groups.join(sizes, F.col("component") == F.col("sized"))
        .select(
            F.col("node").alias("member"),
            "component",
            F.pmod(F.xxhash64("node"), F.col("blocks")).alias("block"),
            "blocks",
        )
    )
    # One copy of each set; the join on the same key needs no further shuffle of the sets.
    sets = sketches.where(F.col("grams").isNotNull()).select("node", "grams").dropDuplicates(["node"])
    rows = sets.join(members, F.col("node") == F.col("member")).select(
        "component", "block", "node", "grams", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")
    )
    rows = rows.select(
        F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("task"),
        "component",
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        "block",
        "node",
        "grams",
    )
    rows = rows.repartition("task").sortWithinPartitions("task", "component", "low", "high", "node")

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in _whole_groups(batches, ["component", "low", "high"]):
            nodes = group["node"].to_numpy(np.int64)
            grams = [np.frombuffer(x, "<u4") for x in group["grams"]]
            alike = similar_sets(grams, threshold)
            if group["low"].iat[0] != group["high"].iat[0]:
                block = group["block"].to_numpy()
                alike &= block[:, None] != block
            links = alike.sum(axis=1)
            linked = nodes.copy()
            while True:
                lower = np.minimum(linked, np.where(alike, linked, np.iinfo(np.int64).max).min(axis=1))
                if (lower == linked).all():
                    break
                linked = lower
            found = links > 0
            if found.any():
                yield pd.DataFrame({"node": nodes[found], "linked": linked[found], "links": links[found]})

    return rows.drop("task").mapInPandas(verify, "node long, linked long, links long")


def _whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """The groups of rows with equal keys, which lie together but may span batches."""
    held = None
    for batch in batches:
        rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
        values = rows[keys].to_numpy()
        cuts = (np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist()
        for start, end in zip([0, *cuts[:-1]], cuts):
            yield rows.iloc[start:end]
        held = rows.iloc[cuts[-1] if cuts else 0 :]
    if held is not None and len(held):
        yield held


def similar_sets(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Which pairs of sorted sets have a Jaccard similarity of the threshold or more, as a square of booleans."""
    sizes = np.array([s.size for s in sets], np.float64)
    if len(sets) == 2:
        shared = np.intersect1d(*sets, assume_unique=True).size
        common = np.array([[sizes[0], shared], [shared, sizes[1]]], np.float64)
    else:
        _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes.astype(int))
        # An element of a single set adds to no intersection.
        several = count[column] > 1
        column, row = (np.cumsum(count > 1) - 1)[column[several]], row[several]
        order = np.argsort(column, kind="stable")
        column, row = column[order], row[order]
        common = np.zeros((len(sets), len(sets)))
        for start in range(0, int(column[-1]) + 1 if column.size else 0, _COLUMNS_AT_ONCE):
            here = slice(*np.searchsorted(column, [start, start + _COLUMNS_AT_ONCE]))
            held = np.zeros((len(sets), _COLUMNS_AT_ONCE), np.float32)
            held[row[here], column[here] - start] = 1
            common += held @ held.T
    alike = common >= threshold * (sizes[:, None] + sizes - common) - 1e-9
    np.fill_diagonal(alike, False)
    return alike


def similar_documents(
    documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999
) -> DataFrame:
    """One row per document: doc_id, tie, class_id, set_id, n_links.

    ``n_links`` counts the other n-gram sets with a similarity of ``threshold`` or
    more, ``class_id`` is the smallest doc_id that such links lead to, and ``set_id``
    the smallest doc_id with the same set. A pair at the threshold is found with
    probability ``recall``, closer ones more surely. ``tie`` is a hash of the whole
    row. An id may repeat or be null; a class without any id has a null class_id.
    Empty texts are alone in their class, short ones are compared by all their words.
    """
    spark = documents.sparkSession
    path = work_dir(spark, "ngram-join")
    sketch_documents(documents, size, choose_bands(threshold, recall)).write.parquet(f"{path}/sketches")
    sketches = spark.read.parquet(f"{path}/sketches")
    _verified(sketches, _candidate_groups(sketches), threshold).write.parquet(f"{path}/links")
    links = spark.read.parquet(f"{path}/links")
    classes = connected_components(links.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    counts = links.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("n_links"))
    ids = sketches.groupBy("node").agg(F.min("doc_id").alias("set_id"))
    ids = ids.join(classes.withColumnRenamed("node", "member"), F.col("node") == F.col("member"), "left")
    ids = ids.join(counts, F.col("node") == F.col("counted"), "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    names = ids.groupBy(F.col("component").alias("named")).agg(F.min("set_id").alias("class_id"))
    ids = ids.join(names, F.col("component") == F.col("named")).select(
        F.col("node").alias("known"), "component", "class_id", "set_id", F.coalesce("n_links", F.lit(0)).alias("n_links")
    )
    return (
        sketches.select("doc_id", "tie", "node")
        .join(ids, F.col("node") == F.col("known"))
        .select("doc_id", "tie", "class_id", "set_id", "n_links", F.col("component").alias("group"))
    )


def drop_near_copies(documents: DataFrame, threshold: float = 0.8, size: int = 5, recall: float = 0.999) -> DataFrame:
    """The documents without near copies: of each class the row with the smallest doc_id stays, whole and once.

    Rows without an id go before others only in a class that has no ids.
    """
    found = similar_documents(documents, threshold, size, recall)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "tie")).alias("first")
    kept = found.groupBy("group").agg(first).select(F.col("first.tie").alias("kept_tie"))
    # The documents' own columns stay inside a struct, so that no name can clash.
    rows = documents.select(F.struct("*").alias("document"), F.xxhash64(*documents.columns).alias("kept_by"))
    rows = rows.join(kept, F.col("kept_by") == F.col("kept_tie")).dropDuplicates(["kept_by"])
    return rows.select("document.*")
