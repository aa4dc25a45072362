"""Removing long passages that occur more than once, byte for byte, anywhere in a corpus.

Every window of ``width`` bytes is put in a bucket named by the smallest hash among
its 64-byte pieces, so equal windows share a bucket. Neighbouring windows mostly
have the same bucket and travel as one run, of which first only fingerprints are
exchanged. Runs with equal bytes are repeats. Where different runs share a bucket,
their bytes are fetched and the bucket's suffixes are sorted (``suffix_blocks``), one
bucket at a time.

A passage that very many texts share in different surroundings gives a bucket too many
different runs for one task. Such a bucket is divided by what its windows begin and end
with, which neighbouring windows mostly have in common, so that they go on as shorter
runs. Inside the passage these are equal and need no sorting; only where they reach into
the surroundings are they divided once more, into single windows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .hashing import mix
from .suffix_blocks import repeated_windows

PIECE = 64
#: Different runs of a bucket that one task sorts together.
BUCKET_RUNS = 2000
LONGEST_RUN = 1024
#: Pieces at either end of a window that divide a bucket with more runs than that.
END_PIECES = 34
_AT_ONCE = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int) -> np.ndarray:
    powers = np.full(2 * _AT_ONCE, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWERS, _INVERSES = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


def window_runs(data: bytes, width: int) -> np.ndarray:
    """Rows (bucket, print, first, count, inside) of the windows that follow each other in one bucket.

    ``print`` is a fingerprint of the run's bytes. ``inside`` is 1 if the run may hold
    equal windows itself.
    """
    found = []
    for start in range(0, len(data) - width + 1, _AT_ONCE):
        found.append(_part_runs(np.frombuffer(data, np.uint8, min(len(data) - start, _AT_ONCE + width - 1), start), width))
        found[-1][2] += start
    return np.concatenate(found, axis=1) if found else np.empty((5, 0), np.int64)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ``PIECE`` bytes from every place on."""
    pieces, size = data.astype(np.uint64) + np.uint64(1), 1
    while size < PIECE:
        pieces = pieces[:-size] * _POWERS[size] + pieces[size:]
        size *= 2
    return mix(pieces)


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """The smallest of every ``span`` neighbouring values."""
    size = 1
    while 2 * size <= span:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: size - span], values[span - size :]) if size < span else values


def _part_runs(data: np.ndarray, width: int) -> np.ndarray:
    pieces = _piece_hashes(data)
    # The smallest leading bits with their place behind them: the leftmost of equals wins.
    least = pieces & ~np.uint64((1 << 20) - 1) | np.arange(pieces.size, dtype=np.uint64)
    least = _least(least, width - PIECE + 1)
    place = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
    bucket = pieces[place]
    cuts = np.flatnonzero(bucket[1:] != bucket[:-1]) + 1
    edges = np.concatenate([[0], cuts, [bucket.size]])
    if np.diff(edges).max() > LONGEST_RUN:
        edges = np.concatenate([*(np.arange(a, b, LONGEST_RUN) for a, b in zip(edges[:-1], edges[1:])), [bucket.size]])
    first, last = edges[:-1], edges[1:] - 1
    total = np.zeros(data.size + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _POWERS[: data.size], out=total[1:])
    prints = mix((total[last + width] - total[first]) * _INVERSES[first] + (last - first).astype(np.uint64))
    inside = place[first] != place[last]
    return np.stack([bucket[first].view(np.int64), prints.view(np.int64), first, last - first + 1, inside])


def _text_rows(documents: DataFrame) -> DataFrame:
    """The documents' bytes under a name made of their content: equal texts share their runs."""
    text = F.coalesce("text", F.lit(""))
    return documents.select("doc_id", text.alias("text"), F.xxhash64(text).alias("name"), F.octet_length(text).alias("size"))


def _all_runs(texts: DataFrame, width: int) -> DataFrame:
    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [window_runs(text.encode("utf-8", "replace"), width) for text in batch["text"]]
            counts = [x.shape[1] for x in found]
            rows = pd.DataFrame(dict(zip(("bucket", "print", "first", "count", "inside"), np.concatenate(found, axis=1)))) if found else None
            if rows is not None:
                yield rows.assign(name=np.repeat(batch["name"], counts).to_numpy(), size=np.repeat(batch["size"], counts).to_numpy())

    long_enough = texts.where(F.col("size") >= width).select("name", "size", "text")
    return long_enough.mapInPandas(runs, "name long, size int, bucket long, print long, first int, count int, inside int")


def divided(data: bytes, width: int, ends: int) -> Iterator[tuple[int, int, bytes]]:
    """The run's windows as shorter runs (key, first window, bytes): those that follow each other with one key.

    Equal windows have equal keys. A key is made of the smallest hashes among the first
    and the last ``ends`` pieces of a window; with a single one, windows stay alone.
    """
    pieces = _piece_hashes(np.frombuffer(data, np.uint8))
    least, windows = _least(pieces, ends), len(data) - width + 1
    keys = mix(least[:windows] * _POWERS[1] + least[least.size - windows :])
    cuts = np.arange(1, windows) if ends == 1 else np.flatnonzero(keys[1:] != keys[:-1]) + 1
    edges = [0, *cuts.tolist(), windows]
    for first, last in zip(edges, edges[1:]):
        yield int(keys[first].view(np.int64)), first, data[first : last + width - 1]


def _divided(strings: DataFrame, width: int, ends: int, path: str) -> DataFrame:
    """The strings' windows as shorter runs, with the number of ``copies`` of each and whether it is the ``first`` of them."""

    def divide(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (row.block ^ key, row.bucket, row.print, row.start + first, row.copies, part)
                for row in batch.itertuples(index=False)
                for key, first, part in divided(row.bytes, width, ends)
            ]
            yield pd.DataFrame(rows, columns=["block", "bucket", "print", "start", "copies", "bytes"])

    schema = "block long, bucket long, print long, start int, copies long, bytes binary"
    strings.mapInPandas(divide, schema).withColumn("content", F.xxhash64("bytes")).write.parquet(path)
    rows = strings.sparkSession.read.parquet(path)
    place = F.struct("bucket", "print", "start")
    same = rows.groupBy(F.col("block").alias("of"), F.col("content").alias("like")).agg(F.sum("copies").alias("all"), F.min(place).alias("one"))
    rows = rows.join(same, (F.col("block") == F.col("of")) & (F.col("content") == F.col("like")))
    return rows.select("block", "bucket", "print", "start", F.col("all").alias("copies"), "bytes", (place == F.col("one")).alias("first"))


def _sorted_buckets(strings: DataFrame, width: int, path: str) -> DataFrame:
    """Rows (bucket, print, from, to): stretches of a run's windows that occur elsewhere, from sorted buckets."""
    schema = "bucket long, print long, from int, to int"

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            blocks = rows["block"].to_numpy()
            # Small blocks are sorted together, since no window of one equals any of another.
            edges = [0]
            for edge in (np.flatnonzero(blocks[1:] != blocks[:-1]) + 1).tolist():
                if edge - edges[-1] >= BUCKET_RUNS:
                    edges.append(edge)
            yield stretches(rows, edges)
            held = rows.iloc[edges[-1] :]
        if held is not None:
            yield stretches(held, [0, len(held)])

    def stretches(rows: pd.DataFrame, edges: list[int]) -> pd.DataFrame:
        found = []
        for low, high in zip(edges, edges[1:]):
            block = rows.iloc[low:high]
            repeated = repeated_windows(block["bytes"].tolist(), width)
            for row, mask in zip(block.itertuples(index=False), repeated):
                mask = mask | (row.copies > 1)
                cuts = np.flatnonzero(np.diff(mask.astype(np.int8), prepend=0, append=0))
                found += [(row.bucket, row.print, row.start + a, row.start + b) for a, b in cuts.reshape(-1, 2).tolist()]
        return pd.DataFrame(found, columns=["bucket", "print", "from", "to"])

    columns = ("block", "bucket", "print", "start", "copies", "bytes")
    strings = strings.withColumns({"block": F.col("bucket"), "start": F.lit(0)})
    shorter = _divided(strings.where("large").select(*columns), width, END_PIECES, f"{path}/ends")
    # A run with copies is repeated as a whole; one of them stays to be compared with others.
    windows = (F.col("start") + F.octet_length("bytes") - width + 1).alias("to")
    whole = shorter.where("copies > 1 and not first").select("bucket", "print", F.col("start").alias("from"), windows)
    one_each = shorter.where("first")
    sizes = one_each.groupBy(F.col("block").alias("sized")).agg((F.count("*") > BUCKET_RUNS).alias("large"))
    one_each = one_each.join(sizes, F.col("block") == F.col("sized"))
    single = _divided(one_each.where("large").select(*columns), width, 1, f"{path}/windows")
    alone = single.where("copies > 1").select("bucket", "print", F.col("start").alias("from"), (F.col("start") + 1).alias("to"))
    rows = strings.where("not large").select(*columns).union(one_each.where("not large").select(*columns))
    return rows.repartition("block").sortWithinPartitions("block").mapInPandas(sort, schema).union(whole).union(alone)


def _run_bytes(texts: DataFrame, runs: DataFrame, width: int) -> DataFrame:
    """Rows (bucket, print, copies, large, bytes): each different run once, cut from a text that holds it."""
    one = runs.groupBy("bucket", "print").agg(
        F.count("*").alias("copies"), F.min(F.struct("name", "size", "first", "count")).alias("one")
    )
    sizes = one.groupBy(F.col("bucket").alias("sized")).agg((F.count("*") > BUCKET_RUNS).alias("large"))
    one = one.join(sizes, F.col("bucket") == F.col("sized")).withColumn("name", F.col("one.name"))
    wanted = F.collect_list(F.struct("bucket", "print", "copies", "large", "one.first", "one.count"))
    wanted = one.groupBy(F.col("name").alias("named"), F.col("one.size").alias("sized")).agg(wanted.alias("wanted"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, runs in zip(batch["text"], batch["wanted"]):
                data = text.encode("utf-8", "replace")
                for run in runs:
                    part = data[run["first"] : run["first"] + run["count"] + width - 1]
                    rows.append((run["bucket"], run["print"], run["copies"], run["large"], part))
            yield pd.DataFrame(rows, columns=["bucket", "print", "copies", "large", "bytes"])

    # All columns of the texts go along, so that this join and the last one share one exchange of them.
    rows = texts.join(wanted, (F.col("name") == F.col("named")) & (F.col("size") == F.col("sized")))
    rows = rows.select(*texts.columns, "wanted")
    schema = "bucket long, print long, copies long, large boolean, bytes binary"
    return rows.mapInPandas(cut, schema).dropDuplicates(["bucket", "print"])


def repeated_stretches(texts: DataFrame, width: int) -> DataFrame:
    """Rows (name, size, begin, end): bytes of a text covered by windows that also start elsewhere."""
    spark, path = texts.sparkSession, work_dir(texts.sparkSession, "repeats")
    _all_runs(texts, width).write.option("compression", "zstd").parquet(f"{path}/runs")
    runs = spark.read.parquet(f"{path}/runs")
    # Most buckets have a single run without repeats inside; they end here.
    places = runs.groupBy(F.col("bucket").alias("shared")).agg(F.sum(F.col("inside") + 1).alias("places"))
    runs = runs.join(places.where("places > 1").select("shared"), F.col("bucket") == F.col("shared")).drop("shared")
    runs.write.option("compression", "zstd").parquet(f"{path}/shared")
    runs = spark.read.parquet(f"{path}/shared")
    mixed = (F.min("print") != F.max("print")) | (F.max("inside") == 1)
    kinds = runs.groupBy(F.col("bucket").alias("shared")).agg(mixed.alias("mixed"))
    runs = runs.join(kinds, F.col("bucket") == F.col("shared")).drop("shared", "inside")
    equal = runs.where("NOT mixed").selectExpr("name", "size", "first AS begin", f"first + count - 1 + {width} AS end")
    runs = runs.where("mixed")
    strings = _run_bytes(texts, runs, width)
    strings.write.option("compression", "zstd").parquet(f"{path}/strings")
    found = _sorted_buckets(spark.read.parquet(f"{path}/strings"), width, path)
    found = found.withColumnsRenamed({"bucket": "in_bucket", "print": "in_print"})
    found = runs.join(found, (F.col("bucket") == F.col("in_bucket")) & (F.col("print") == F.col("in_print")))
    return equal.union(found.selectExpr("name", "size", "first + from AS begin", f"first + to - 1 + {width} AS end"))


def remove_repeats(documents: DataFrame, width: int = 200) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans, kept (binary).

    Removed is every byte covered by a ``width``-byte string that starts anywhere
    else too, in another document or the same one, judged on the texts as they came.
    ``n_spans`` counts the removed stretches. Null and empty texts have no bytes;
    repeated rows are each other's copies; ids play no part. Other columns are ignored.
    """
    texts = _text_rows(documents)
    covered = repeated_stretches(texts, width).groupBy(F.col("name").alias("named"), F.col("size").alias("sized"))
    covered = covered.agg(F.collect_set(F.struct("begin", "end")).alias("spans"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"], batch["spans"]):
                data = text.encode("utf-8", "replace")
                kept, at, removed, stretches = [], 0, 0, 0
                for begin, end in sorted((s["begin"], s["end"]) for s in (spans if spans is not None else ())):
                    if begin > at or not stretches:
                        kept.append(data[at:begin])
                        stretches, at = stretches + 1, begin
                    if end > at:
                        removed, at = removed + end - at, end
                kept.append(data[at:])
                rows.append((len(data), removed, stretches, b"".join(kept)))
            yield pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"]).assign(doc_id=batch["doc_id"].astype("Int64"))

    rows = texts.join(covered, (F.col("name") == F.col("named")) & (F.col("size") == F.col("sized")), "left")
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    return rows.select("doc_id", "text", "spans").mapInPandas(cut, schema)
