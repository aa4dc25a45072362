"""Exact search for the vectors with the highest inner products.

Vectors are packed into blocks in order of descending length. A block of queries
meets them in that order: once the longest vector left cannot reach a query's k-th
best score, the rest is skipped. For the others, scores are first summed over the
leading directions of the vectors' singular value decomposition; what the remaining
directions can add is at most the product of both residual lengths
(Cauchy-Schwarz), and only vectors that may still win are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 2048
SHARD_BLOCKS = 16
LEADING = 16


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, scale: float, query_step: int) -> DataFrame:
    """Rows (vec_id, is_query, vector, length) with integer components ``floor(scale * x)``.

    Null vectors and those with a null or non-finite component are left out, as are
    rows without an id.
    """
    x = F.col("vector")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vec_id").isNotNull() & x.isNotNull()).where(finite)
    rows = rows.withColumn("vector", F.transform(x, lambda v: F.floor(v * scale).cast("double")))
    return rows.withColumns(
        {
            "is_query": F.pmod("vec_id", F.lit(query_step)) == 0,
            "length": F.sqrt(F.aggregate(x, F.lit(0.0), lambda total, v: total + v * v)),
        }
    )


def _pack(rows: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors by descending length; a vector's row number is its block and place."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_VECTORS):
                part = batch.iloc[start : start + BLOCK_VECTORS]
                matrix = np.zeros((len(part), width))
                for row, vector in zip(matrix, part["vector"]):
                    row[: len(vector)] = vector
                yield pd.DataFrame(
                    {
                        "longest": [part["length"].max()],
                        "ids": [part["vec_id"].to_numpy("<i8").tobytes()],
                        "queries": [part["is_query"].to_numpy(bool).tobytes()],
                        "matrix": [matrix.tobytes()],
                    }
                )

    ordered = rows.repartitionByRange(F.desc("length"), "vec_id").sortWithinPartitions(F.desc("length"), "vec_id")
    packed = ordered.mapInPandas(pack, "longest double, ids binary, queries binary, matrix binary")
    return packed.withColumn("block", F.monotonically_increasing_id())


def _directions(blocks: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all vectors, strongest first."""

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            for packed in batch["matrix"]:
                matrix = np.frombuffer(packed).reshape(-1, width)
                total += matrix.T @ matrix
        yield pd.DataFrame({"cell": np.arange(width * width), "value": total.ravel()})

    sums = blocks.select("matrix").mapInPandas(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    cells = sums.toPandas().sort_values("cell")["value"].to_numpy()  # width squared numbers
    return np.linalg.eigh(cells.reshape(width, width))[1][:, ::-1] if cells.size else np.eye(width)


class _Best:
    """The k best (score, vec_id) of every query so far; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k, self.least = k, np.full(queries, -np.inf)
        self.row, self.score, self.vec_id = np.empty(0, int), np.empty(0), np.empty(0, np.int64)

    def add(self, row: np.ndarray, score: np.ndarray, vec_id: np.ndarray) -> None:
        row, score, vec_id = (np.concatenate(x) for x in ((self.row, row), (self.score, score), (self.vec_id, vec_id)))
        order = np.lexsort((vec_id, -score, row))
        row, score, vec_id = row[order], score[order], vec_id[order]
        rank = np.arange(row.size) - np.searchsorted(row, row, "left")
        self.row, self.score, self.vec_id = (x[rank < self.k] for x in (row, score, vec_id))
        last = row[rank == self.k - 1]
        self.least[last] = score[rank == self.k - 1]


def _search(queries: np.ndarray, own: np.ndarray, blocks: pd.DataFrame, turn: np.ndarray, k: int) -> _Best:
    width, best = queries.shape[1], _Best(len(queries), k)
    turned = queries @ turn
    reach = np.sqrt((queries**2).sum(axis=1))
    rest = np.sqrt((turned[:, LEADING:] ** 2).sum(axis=1))
    for block in blocks.sort_values("longest", ascending=False).itertuples(index=False):
        open_ = np.flatnonzero(reach * block.longest * (1 + 1e-9) + 1e-6 >= best.least)
        if not open_.size:
            break
        vectors, ids = np.frombuffer(block.matrix).reshape(-1, width), np.frombuffer(block.ids, "<i8")
        lead = vectors @ turn
        most = turned[open_, :LEADING] @ lead[:, :LEADING].T
        most += rest[open_, None] * np.sqrt((lead[:, LEADING:] ** 2).sum(axis=1))
        # Rounding may only raise the bound, also where it is negative.
        row, column = np.nonzero(most + np.abs(most) * 1e-9 + 1e-3 >= best.least[open_, None])
        if row.size > most.size // 16:
            # Many are left: one product, then only what reaches the block's own k-th best.
            score = queries[open_] @ vectors.T
            mine = own[open_] - (block.block << 20)
            inside = np.flatnonzero((mine >= 0) & (mine < len(ids)))
            score[inside, mine[inside]] = -np.inf
            least = best.least[open_]
            if len(ids) >= k:
                least = np.maximum(least, np.partition(score, len(ids) - k, axis=1)[:, len(ids) - k])
            row, column = np.nonzero((score >= least[:, None]) & (score > -np.inf))
            score = score[row, column]
        else:
            score = np.einsum("ij,ij->i", queries[open_[row]], vectors[column])
            wins = (score >= best.least[open_[row]]) & (own[open_[row]] != (block.block << 20) + column)
            row, column, score = row[wins], column[wins], score[wins]
        best.add(open_[row], score, ids[column])
    return best


def top_inner_products(
    vectors: DataFrame,
    k: int = 5,
    query_step: int = 50,
    scale: float = 256.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """The k highest integer inner products of every query: query_id, rank, vec_id, score.

    Queries are the rows whose id is divisible by ``query_step``; all other rows are
    their candidates, also rows that repeat the query's id. Ties go to the smaller
    vec_id. Shorter vectors count as zero beyond their end. Fewer than k candidates
    give fewer rows, an empty table none.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_column, vector_column, scale, query_step)
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    path = work_dir(spark, "top-k")
    _pack(rows, width).write.parquet(path)
    blocks = spark.read.parquet(path)
    turn = spark.sparkContext.broadcast(_directions(blocks, width))

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for block in batch.itertuples(index=False):
                chosen = np.flatnonzero(np.frombuffer(block.queries, bool))
                ids = np.frombuffer(block.ids, "<i8")[chosen]
                matrix = np.frombuffer(block.matrix).reshape(-1, width)[chosen]
                found += [(i, (block.block << 20) + place, row.tobytes()) for i, place, row in zip(ids.tolist(), chosen.tolist(), matrix)]
            yield pd.DataFrame(found, columns=["query_id", "own", "query"])

    queries = blocks.mapInPandas(gather, "query_id long, own long, query binary")
    query_blocks = max(1, -(-rows.where("is_query").count() // BLOCK_QUERIES))
    shards = max(1, -(-blocks.count() // SHARD_BLOCKS))
    # Every block of queries meets every shard of vectors once.
    queries = queries.select("*", F.pmod(F.xxhash64("own"), F.lit(query_blocks)).alias("group"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"))
    shared = blocks.select("*", F.pmod(F.xxhash64("block"), F.lit(shards)).cast("int").alias("shard"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(query_blocks - 1).cast("long"))).alias("group"))

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(held):
            return pd.DataFrame({name: [] for name in ("own", "query_id", "vec_id", "score")}).astype("int64")
        matrix = np.frombuffer(b"".join(asked["query"])).reshape(-1, width)
        own = asked["own"].to_numpy(np.int64)
        best = _search(matrix, own, held, turn.value, k)
        return pd.DataFrame(
            {"own": own[best.row], "query_id": asked["query_id"].to_numpy(np.int64)[best.row], "vec_id": best.vec_id, "score": best.score.astype(np.int64)}
        )

    found = queries.groupBy("group", "shard").cogroup(shared.groupBy("group", "shard")).applyInPandas(search, "own long, query_id long, vec_id long, score long")
    return found.selectExpr(
        "query_id", "row_number() OVER (PARTITION BY own ORDER BY score DESC, vec_id) AS rank", "vec_id", "score"
    ).where(F.col("rank") <= k)
