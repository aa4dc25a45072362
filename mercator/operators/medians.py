"""Exact medians of groups of any size."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_dir

# Accuracy of the quantile sketch: a rank is off by at most one in so many rows of its group.
SKETCH = 10_000


def written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """``df`` through a table in the shared work folder, so that later plans know its size."""
    path = work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.parquet(path)


def group_medians(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Rows ``(key, name)`` with the exact median of each group's values, which are numbers without NaN.

    With an even number of values it is the mean of the middle two. No group
    comes together in one task: a mergeable quantile sketch first gives two bounds that
    surely enclose the middle, then only the values between them, a small and fixed
    share of the group, are counted and put in order. Rows are read twice and not
    shuffled.
    """
    spark = rows.sparkSession
    off = 2 / SKETCH
    sketch = F.percentile_approx(value, [0.5 - off, 0.5 + off], SKETCH)
    bounds = rows.groupBy(F.col(key).alias("_key")).agg(sketch.alias("_bounds"), F.count(F.lit(1)).alias("_rows"))
    bounds = bounds.select("_key", "_rows", F.col("_bounds")[0].alias("_low"), F.col("_bounds")[1].alias("_high"))
    placed = rows.join(written(spark, bounds, "median-bounds"), F.col(key) == F.col("_key")).where(F.col(value) <= F.col("_high"))
    # All values below the bounds count as one.
    inside = F.when(F.col(value) >= F.col("_low"), F.col(value)).alias("_value")
    counts = placed.groupBy("_key", "_rows", inside).agg(F.count(F.lit(1)).alias("_count"))
    in_order = Window.partitionBy("_key").orderBy(F.col("_value").asc_nulls_first())
    ranked = counts.withColumn("_last", F.sum("_count").over(in_order))
    first = F.col("_last") - F.col("_count") + 1
    lower, upper = F.floor((F.col("_rows") + 1) / 2), F.floor((F.col("_rows") + 2) / 2)
    middle = ranked.select(
        "_key",
        F.when(lower.between(first, F.col("_last")), F.col("_value")).alias("_lower"),
        F.when(upper.between(first, F.col("_last")), F.col("_value")).alias("_upper"),
    )
    halves = middle.groupBy("_key").agg(F.max("_lower").alias("_lower"), F.max("_upper").alias("_upper"))
    return halves.select(F.col("_key").alias(key), (F.col("_lower") / 2 + F.col("_upper") / 2).alias(name))
