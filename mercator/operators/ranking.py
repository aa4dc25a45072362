"""Keeping the best rows of each group, ties included."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_with_ties(df: DataFrame, group_cols, value_col: str) -> DataFrame:
    """Rows of ``df`` whose ``value_col`` equals the largest value of their group.

    NaN and null values never compete, and a group with nothing else keeps no
    row. The rows are ranked in one pass, so a value that is itself a sum is
    computed once and compared with itself. Spark drops all but a task's best
    rows of each group before the shuffle.
    """
    best_first = Window.partitionBy(*group_cols).orderBy(F.desc(value_col))
    candidates = df.where(F.col(value_col).isNotNull() & ~F.isnan(F.col(value_col)))
    return candidates.withColumn("_rank", F.rank().over(best_first)).where("_rank = 1").select(*df.columns)
