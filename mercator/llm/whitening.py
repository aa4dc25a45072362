"""Whitening vectors: uncorrelated components of unit variance, strongest first.

Centred rows are reduced block by block to their triangular factor (QR), the factors
are reduced again until one is left, and only that one, as large as the vectors are
wide, reaches the driver. Products of rows are never summed up, so no accuracy is lost
to squaring. Its singular values and vectors (``bidiagonal``) give the components.

Vectors are first put on a grid of whole numbers: their sums and distances from the mean
are then exact, in whatever order the cluster adds them up.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import work_dir
from .bidiagonal import right_singular_vectors

#: Triangular factors that are reduced together.
FACTORS = 64
#: Variances this much below the largest one are rounding.
_NO_VARIANCE = 1e-24


class Whitening(NamedTuple):
    n: int
    sums: np.ndarray  # of the grid values, by dimension
    directions: np.ndarray  # dimension by component
    variances: np.ndarray  # by component
    total: float  # variance over all dimensions


def grid_vectors(vectors: DataFrame, steps: float, id_column: str, vector_column: str) -> DataFrame:
    """Rows (vec_id, grid) with ``floor(steps * x)`` for every entry x.

    Null vectors and those with a null or non-finite entry are left out. Grid values
    times the number of vectors must fit a long.
    """
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("grid")
    )
    finite = F.forall("grid", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where("grid is not null").where(finite).withColumn("grid", F.transform("grid", lambda x: F.floor(x * steps)))


def _matrix(grid: pd.Series, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones count as zero beyond their end."""
    if all(len(x) == width for x in grid):
        return np.array(grid.tolist(), np.int64).reshape(len(grid), width)
    rows = np.zeros((len(grid), width), np.int64)
    for row, vector in zip(rows, grid):
        row[: len(vector)] = vector
    return rows


def _sums(rows: DataFrame) -> tuple[int, np.ndarray]:
    """The number of vectors and the sum of each dimension."""

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = 0, np.zeros(0, np.int64)
        for batch in batches:
            own = _matrix(batch["grid"], max(map(len, batch["grid"]), default=0)).sum(axis=0)
            longer, shorter = (own, total) if own.size > total.size else (total, own)
            longer[: shorter.size] += shorter
            n, total = n + len(batch), longer
        yield pd.DataFrame({"place": np.arange(-1, total.size), "value": np.append(n, total)})

    added = rows.select("grid").mapInPandas(add, "place int, value long").groupBy("place").agg(F.sum("value").alias("value"))
    found = added.toPandas().sort_values("place")["value"].to_numpy(np.int64)  # a row per dimension
    return (int(found[0]), found[1:]) if found.size else (0, found)


def _triangle(blocks: Iterator[np.ndarray]) -> np.ndarray | None:
    factor = None
    for block in blocks:
        if len(block):
            factor = np.linalg.qr(block if factor is None else np.concatenate([factor, block]), mode="r")
    return factor


def fit_whitening(rows: DataFrame, components: int = 8) -> Whitening:
    """The mean and the strongest components of all rows (see ``grid_vectors``)."""
    spark, path = rows.sparkSession, work_dir(rows.sparkSession, "whitening")
    n, sums = _sums(rows)
    width = sums.size
    if not n or not width:
        return Whitening(n, sums, np.zeros((width, 0)), np.zeros(0), 0.0)

    def centred(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield packed(_triangle((_matrix(batch["grid"], width) * n - sums) / n for batch in batches))

    def reduced(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield packed(_triangle(np.frombuffer(x).reshape(-1, width) for batch in batches for x in batch["factor"]))

    def packed(factor: np.ndarray | None) -> pd.DataFrame:
        return pd.DataFrame({"factor": [] if factor is None else [factor.tobytes()]})

    factors, level = rows.select("grid").mapInPandas(centred, "factor binary"), 0
    while True:
        factors.write.parquet(f"{path}/{level}")
        factors = spark.read.parquet(f"{path}/{level}")
        count, level = factors.count(), level + 1
        if count <= FACTORS:
            break
        factors = factors.repartition(-(-count // FACTORS)).mapInPandas(reduced, "factor binary")
    last = _triangle(np.frombuffer(bytes(row.factor)).reshape(-1, width) for row in factors.collect())  # FACTORS rows at most
    square = np.zeros((width, width))
    square[: len(last)] = last
    values, directions = right_singular_vectors(square / np.sqrt(n), components)
    return Whitening(n, sums, directions, values[: directions.shape[1]], float(values.sum()))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """Rows (vec_id, deviation, whitened) with the whitened components as an array.

    ``deviation`` is the sum over the dimensions of (n * grid value - sum) squared, exact;
    null if it exceeds a long. A component without variance is null for every row.
    """
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, sums, directions, variances, _ = shared.value
        varied = variances > _NO_VARIANCE * variances.max(initial=0)
        lengths = np.where(varied, np.sqrt(variances), 1)
        for batch in batches:
            apart = _matrix(batch["grid"], sums.size) * n - sums
            fits = (apart.astype(float) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
            white = (apart / n) @ directions / lengths
            found = white.astype(object)
            found[:, ~varied] = None
            yield pd.DataFrame(
                {
                    "vec_id": batch["vec_id"].astype("Int64"),
                    "deviation": pd.Series((apart**2).sum(axis=1), dtype="Int64").where(fits),
                    "whitened": list(found if not varied.all() else white),
                }
            )

    return rows.mapInPandas(project, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened rows is from the identity: the largest difference of an entry.

    Components without variance are left out; null if there are no others.
    """
    used = np.flatnonzero(model.variances > _NO_VARIANCE * model.variances.max(initial=0)).tolist()
    if not used:
        return None
    w = F.col("whitened")
    pairs = [(i, j) for i in used for j in used if i <= j]
    found = whitened.agg(*[F.avg(w[i]) for i in used], *[F.avg(w[i] * w[j]) for i, j in pairs]).first()
    mean = dict(zip(used, found))
    return max(abs(x - mean[i] * mean[j] - (i == j)) for (i, j), x in zip(pairs, found[len(used) :]))


def whitened_components(
    vectors: DataFrame,
    components: int = 8,
    steps: float = 1024.0,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained, identity_error.

    All vectors are fitted and whitened but those that are null or hold a null or
    non-finite entry. ``explained`` is the component's share of the variance; see
    ``whiten`` and ``identity_error`` for the others. Repeated rows count and return
    each time. Vectors narrower than ``components`` have fewer of them; without any
    vector there are no rows.
    """
    spark, path = vectors.sparkSession, work_dir(vectors.sparkSession, "whitened")
    rows = grid_vectors(vectors, steps, id_column, vector_column)
    model = fit_whitening(rows, components)
    whiten(rows, model).write.parquet(path)
    found = spark.read.parquet(path)
    error = identity_error(found, model)
    explained = F.array(*[F.lit(float(x / model.total) if model.total else None).cast("double") for x in model.variances])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).cast("double").alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
