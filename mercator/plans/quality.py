"""Data quality checks on delivered lines, the feed and the typed table.

Repeated values are found with a partially aggregated ``groupBy`` and joined
back in parts, so no group of equal values has to fit into one task.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.fields import is_header, split_fields

# Offsets per bucket when computing a running maximum in offset order: each
# bucket is one bounded window partition, and only one row per bucket meets
# in the prefix over buckets.
OFFSET_BUCKET = 1_000_000

# Parts that the rows of one repeated line are spread over.
SPREAD = 16


def _data_text(line) -> F.Column:
    """Lines that carry a record: not blank and not a header."""
    return (F.col(line) != "") & ~is_header(split_fields(line))


def _repeats(df: DataFrame, order_cols, payload_cols) -> DataFrame:
    """Rows whose ``line`` equals that of an earlier row in ``order_cols`` order,
    with the ``first_*`` values of that earliest row.

    Copies are counted by a fixed-width fingerprint of the text, so the count
    moves no text. Rows of one fingerprint are spread over ``SPREAD`` parts by
    their position, and the small side of each join is repeated for every part:
    a line that makes up a third of all rows still meets in many tasks. Texts
    that share a fingerprint stay apart, since first copies are found by text.
    """
    position = F.pmod(F.xxhash64(*order_cols), F.lit(SPREAD))
    parts = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SPREAD - 1).cast("long")))
    data = df.where(_data_text("line")).withColumns({"_print": F.xxhash64("line"), "_part": position})
    prints = data.groupBy("_print").agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    repeated = data.join(prints.select("_print", parts.alias("_part")), ["_print", "_part"], "left_semi")
    earliest = F.min(F.struct(*order_cols, *payload_cols)).alias("_first")
    firsts = repeated.groupBy("_print", "line").agg(earliest).select("_print", "line", "_first", parts.alias("_part"))
    joined = repeated.join(firsts, ["_print", "_part", "line"])
    own, first = F.struct(*order_cols), F.struct(*[F.col(f"_first.{c}") for c in order_cols])
    later = joined.where(own != first)
    return later.select(*df.columns, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order_cols + payload_cols])


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """Record lines whose exact text arrived before, at an earlier file and position.

    Headers and blank lines are left out. Each later copy gives one row with
    the file and position of the first copy.
    """
    repeats = _repeats(lines, ["source_file", "byte_offset"], [])
    return repeats.select("source_file", "byte_offset", "line", "first_source_file", "first_byte_offset")


REDELIVERED_LINES_SQL = """
SELECT source_file, byte_offset, line, first_source_file, first_byte_offset FROM (
  SELECT source_file, byte_offset, line,
         first_value(source_file) OVER w AS first_source_file,
         first_value(byte_offset) OVER w AS first_byte_offset,
         row_number() OVER w AS copy
  FROM trade_lines
  WHERE line <> '' AND coalesce(string_split(rtrim(line, ';'), ';')[2] <> 'year', true)
  WINDOW w AS (PARTITION BY line ORDER BY source_file, byte_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS t
WHERE copy > 1
"""


def feed_resends(feed: DataFrame) -> DataFrame:
    """Feed messages whose line was already sent under a lower offset, with the
    first offset and the delay since it was received (seconds)."""
    repeats = _repeats(feed, ["feed_offset"], ["received_at"])
    delay = (F.unix_micros("received_at") - F.unix_micros("first_received_at")) / 1e6
    return repeats.select("feed_offset", "sender", "line", "first_feed_offset", delay.alias("delay_seconds"))


FEED_RESENDS_SQL = """
SELECT feed_offset, sender, line, first_feed_offset,
       (epoch_us(received_at) - epoch_us(first_received_at)) / 1e6 AS delay_seconds FROM (
  SELECT feed_offset, sender, line, received_at,
         first_value(feed_offset) OVER w AS first_feed_offset,
         first_value(received_at) OVER w AS first_received_at,
         row_number() OVER w AS copy
  FROM trade_feed
  WHERE line <> '' AND coalesce(string_split(rtrim(line, ';'), ';')[2] <> 'year', true)
  WINDOW w AS (PARTITION BY line ORDER BY feed_offset
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS t
WHERE copy > 1
"""


def late_feed_messages(feed: DataFrame, bucket: int = OFFSET_BUCKET) -> DataFrame:
    """Messages received earlier than some message with a lower offset.

    ``ahead_at`` is the latest receive time among all lower offsets and
    ``lateness_seconds`` how far the message lags it; this sizes the watermark
    a time-windowed feed report would need. The running maximum is computed
    per bucket of ``bucket`` offsets, plus the maximum of all earlier buckets
    (one row per bucket), so no window holds more than one bucket.
    """
    stamped = feed.select("feed_offset", "sender", "received_at", F.floor(F.col("feed_offset") / bucket).alias("_b"))
    earlier = Window.partitionBy("_b").orderBy("feed_offset").rowsBetween(Window.unboundedPreceding, -1)
    local = stamped.withColumn("_in_bucket", F.max("received_at").over(earlier))
    tops = stamped.groupBy("_b").agg(F.max("received_at").alias("_top"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    prior = tops.select("_b", F.max("_top").over(before).alias("_prior"))
    joined = local.join(prior, "_b")
    ahead = F.greatest("_in_bucket", "_prior")
    late = joined.withColumn("ahead_at", ahead).where(F.col("received_at") < F.col("ahead_at"))
    lateness = (F.unix_micros("ahead_at") - F.unix_micros("received_at")) / 1e6
    return late.select("feed_offset", "sender", "received_at", "ahead_at", lateness.alias("lateness_seconds"))


LATE_FEED_MESSAGES_SQL = """
SELECT feed_offset, sender, received_at, ahead_at, (epoch_us(ahead_at) - epoch_us(received_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, max(received_at) OVER (ORDER BY feed_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
             AS ahead_at FROM trade_feed) AS t
WHERE received_at < ahead_at
"""


def commodity_code_descriptions(records: DataFrame) -> DataFrame:
    """Commodity codes written with more than one description: one row per
    (code, description) of such codes, with its number of records."""
    pairs = records.where(F.col("commodity_code").isNotNull()).groupBy("commodity_code", "commodity").agg(
        F.count(F.lit(1)).alias("records")
    )
    codes = pairs.groupBy("commodity_code").agg(F.count(F.lit(1)).alias("descriptions"))
    ambiguous = codes.where(F.col("descriptions") > 1)
    return pairs.join(ambiguous, "commodity_code").select("commodity_code", "commodity", "descriptions", "records")


COMMODITY_CODE_DESCRIPTIONS_SQL = """
SELECT commodity_code, commodity, descriptions, records FROM (
  SELECT commodity_code, commodity, count(*) AS records,
         count(*) OVER (PARTITION BY commodity_code) AS descriptions
  FROM trade_records WHERE commodity_code IS NOT NULL GROUP BY commodity_code, commodity) AS t
WHERE descriptions > 1
"""
