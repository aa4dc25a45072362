"""Numbering rows in a total order without moving them into one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_POSITION_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def number_in_order(df: DataFrame, order_cols, name: str = "line_no") -> DataFrame:
    """Add ``name``, the 1-based rank of each row in ascending ``order_cols``.

    The rows are range-partitioned and sorted, so partition ``i`` holds the
    ``i``-th slice of the order. The sorted data is checkpointed to fix the
    partition boundaries, the rows of each partition are counted, and a row's
    number is the count of all earlier partitions plus its position in its
    own. Only the per-partition counts (one row per partition) meet in one
    place. Rows that tie on ``order_cols`` get consecutive numbers in no
    particular order among themselves.
    """
    if isinstance(order_cols, str):
        order_cols = [order_cols]
    ordered = df.orderBy(*order_cols).withColumn("_row_id", F.monotonically_increasing_id()).checkpoint(eager=True)
    located = ordered.withColumn("_part", F.shiftright("_row_id", _POSITION_BITS)).withColumn(
        "_pos", F.col("_row_id").bitwiseAND((1 << _POSITION_BITS) - 1)
    )
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    # One row per partition: small by construction, so every task gets a copy.
    numbered = located.join(F.broadcast(starts), "_part")
    return numbered.withColumn(name, F.col("_start") + F.col("_pos") + 1).drop("_row_id", "_part", "_pos", "_start")
