"""Every version of each trade record, oldest first.

A record is named and its lines are ordered as in ``current_trades``, whose values
are those of the current versions here. A line opens a new version unless it repeats
the values of the line before it.

The history is a folder that only grows: every addition writes the typed lines that
are new to ``additions/<number>-<id>`` and then one row to ``log``, without which it
never happened. Lines are kept and versions found when reading, so that a file that
comes late takes its place among the versions that are there already.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .current_trades import RECORD_KEY, VALUES, positioned_records, read_log

# Lines of a record are first compared within so many bytes of a file, or messages of the feed.
STRETCH = 1 << 20


def add_to_history(lines: DataFrame, path: str) -> None:
    """Add lines of files (``source_file, byte_offset, line``) or of the feed (``feed_offset, line``).

    Lines without a price are left out, and so are those whose position an earlier
    addition holds: adding the same again changes nothing. Only one addition may run at
    a time.
    """
    spark = lines.sparkSession
    log = read_log(spark, path)
    rows = positioned_records(lines).where("price is not null").select(*RECORD_KEY, *VALUES, "position")
    if log:
        rows = rows.join(_additions(spark, path, log).select("position"), "position", "left_anti")
    folder = f"additions/{len(log) + 1}-{uuid.uuid4().hex}"
    rows.select(*RECORD_KEY, *VALUES, "position").write.parquet(f"{path}/{folder}")
    entry = spark.createDataFrame([(len(log) + 1, folder)], "addition long, folder string")
    entry.coalesce(1).write.mode("append").parquet(f"{path}/log")


def _additions(spark: SparkSession, path: str, log: list) -> DataFrame:
    return spark.read.parquet(*[f"{path}/{addition.folder}" for addition in log])


def _changes(value: str, window) -> Column:
    """1 where the value is not that of the row before; null equals null and NaN equals NaN."""
    return (~F.col(value).eqNullSafe(F.lag(value).over(window))).cast("long")


def record_versions(rows: DataFrame) -> DataFrame:
    """The versions of typed lines with their ``position``, numbered from 1 per record.

    A record may have any number of lines. They are first reduced to their changes
    within stretches of a file or of the feed, and only the changes of a record come
    together.
    """
    place = F.struct("position.from_feed", "position.source_file", F.floor(F.col("position.place") / STRETCH).alias("stretch"))
    stretch = Window.partitionBy(*RECORD_KEY, "_stretch").orderBy("position", "_value")
    runs = (
        rows.select(*RECORD_KEY, "position", F.struct(*VALUES).alias("_value"), place.alias("_stretch"))
        .withColumn("_change", _changes("_value", stretch))
        .withColumn("_run", F.sum("_change").over(stretch))
        .groupBy(*RECORD_KEY, "_stretch", "_run")
        .agg(F.min(F.struct("position", "_value")).alias("_first"), F.count(F.lit(1)).alias("copies"))
        .select(*RECORD_KEY, "_first.*", "copies")
    )
    record = Window.partitionBy(*RECORD_KEY)
    in_order = record.orderBy("position", "_value")
    versions = (
        runs.withColumn("_change", _changes("_value", in_order))
        .withColumn("version", F.sum("_change").over(in_order))
        .groupBy(*RECORD_KEY, "version")
        .agg(F.min(F.struct("position", "_value")).alias("_first"), F.sum("copies").alias("copies"))
        .withColumn("is_current", F.col("version") == F.max("version").over(record))
    )
    position = F.col("_first.position")
    from_feed = position["from_feed"]
    return versions.select(
        *RECORD_KEY,
        "version",
        "_first._value.*",
        F.when(~from_feed, position["source_file"]).alias("source_file"),
        F.when(~from_feed, position["place"]).alias("byte_offset"),
        F.when(from_feed, position["place"]).alias("feed_offset"),
        "copies",
        "is_current",
    )


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All versions in the history at ``path``."""
    return record_versions(_additions(spark, path, read_log(spark, path)))


TRADE_RECORD_HISTORY_SQL = """
WITH r AS (
  SELECT country, year, commodity_code, flow, p,
         {'commodity': commodity, 'price': price, 'weight_kg': weight_kg, 'unit_type': unit_type,
          'quantity': quantity, 'category': category} AS v
  FROM (SELECT *, {'feed': false, 'f': source_file, 'o': byte_offset} AS p FROM (%s) AS a
        UNION ALL BY NAME SELECT *, {'feed': true, 'f': '', 'o': feed_offset} AS p FROM (%s) AS b) AS u
  WHERE price IS NOT NULL),
marked AS (
  SELECT *, v IS DISTINCT FROM lag(v) OVER w OR row_number() OVER w = 1 AS opens
  FROM r WINDOW w AS (PARTITION BY country, year, commodity_code, flow ORDER BY p, v)),
numbered AS (
  SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY country, year, commodity_code, flow ORDER BY p, v
                                               ROWS UNBOUNDED PRECEDING) AS version FROM marked),
versions AS (
  SELECT country, year, commodity_code, flow, version, arg_min(v, p) AS v, min(p) AS p, count(*) AS copies
  FROM numbered GROUP BY ALL)
SELECT country, year, commodity_code, flow, version, v.commodity AS commodity, v.price AS price, v.weight_kg AS weight_kg,
       v.unit_type AS unit_type, v.quantity AS quantity, v.category AS category,
       CASE WHEN NOT p.feed THEN p.f END AS source_file, CASE WHEN NOT p.feed THEN p.o END AS byte_offset,
       CASE WHEN p.feed THEN p.o END AS feed_offset, copies,
       version = max(version) OVER (PARTITION BY country, year, commodity_code, flow) AS is_current
FROM versions
"""
