"""Mending delivered lines that the typed trade table could not take.

Two faults leave no doubt about the record that was meant: a field in double quotes
that holds separators, and a decimal comma in the trade value.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import field
from ..functions.numbers import parse_number
from ..layout import FIELD_POSITIONS, SEPARATOR
from ..operators.parsing import parse_trade_lines
from .lines import PARSED_LINES_SQL, ingest_trade_lines

# One field with the separator behind it: up to a quote that ends the field if a quote starts it, else up to
# the next separator.
QUOTED_FIELD_PATTERN = r'(?s)(?:".*?"|[^;]*);'
DECIMAL_COMMA_PATTERN = r"^([+-]?[0-9]+),([0-9]{1,2})\z"


def split_quoted_fields(line: str):
    """Split a line on ``;`` outside of quoted fields, which lose their quotes; trailing empty fields are dropped.

    A quoted field ends at the next quote before a separator or the line's end. Without
    one its first quote is ordinary text.
    """
    pieces = F.regexp_extract_all(F.concat(line, F.lit(SEPARATOR)), F.lit(QUOTED_FIELD_PATTERN), F.lit(0))
    fields = F.transform(pieces, lambda piece: F.regexp_replace(piece, r'(?s)^"(.*)";\z|;\z', "$1"))
    filled = F.transform(fields, lambda text, i: F.when(text != "", i + 1).otherwise(0))
    return F.slice(fields, 1, F.coalesce(F.array_max(filled), F.lit(0)))


def repair_rejected_lines(lines: DataFrame) -> DataFrame:
    """Every data line without a usable trade value: its record if it can be mended, else the ``reason``.

    ``reason`` is ``missing_field`` for lines that end before the trade value and
    ``bad_price`` for values that are no number. Headers are not data.
    """
    rejected = parse_trade_lines(lines).where(~F.col("is_header") & F.col("price").isNull())
    split = rejected.select("source_file", "byte_offset", "line", split_quoted_fields("line").alias("_fields"))
    text = F.regexp_replace(F.trim(field("_fields", FIELD_POSITIONS["price"])), DECIMAL_COMMA_PATTERN, "$1.$2")
    priced = split.withColumn("_text", text).withColumn("_price", parse_number("_text"))
    mended = F.col("_price").isNotNull()
    values = {name: field("_fields", place) for name, place in FIELD_POSITIONS.items()} | {"price": F.col("_price")}
    reason = F.when(F.col("_text").isNull(), "missing_field").when(~mended, "bad_price")
    return priced.select(
        "source_file",
        "byte_offset",
        mended.alias("mended"),
        reason.alias("reason"),
        *[F.when(mended, value).alias(name) for name, value in values.items()],
        "line",
    )


def write_repaired_trades(lines: DataFrame, repaired: DataFrame, path: str) -> None:
    """Write the typed trade table with the mended records in it, and the lines that stay out.

    ``path`` gets ``records`` (every line with a trade value, mended or not, by its
    position) and ``rejected`` (position, reason and line).
    """
    records = ingest_trade_lines(lines).where(F.col("price").isNotNull())
    mended = repaired.where("mended").select(*records.columns)
    records.unionByName(mended).write.parquet(f"{path}/records")
    repaired.where("not mended").select("source_file", "byte_offset", "reason", "line").write.parquet(f"{path}/rejected")


REPAIR_REJECTED_LINES_SQL = "WITH " + PARSED_LINES_SQL + r""",
pieces AS (
  SELECT source_file, byte_offset, regexp_extract_all(line || ';', '(?s)(?:".*?"|[^;]*);') AS p
  FROM parsed WHERE NOT is_header AND price IS NULL),
fields AS (
  SELECT source_file, byte_offset,
         list_transform(p, lambda x: CASE WHEN x LIKE '"%";' AND len(x) > 2 THEN x[2:-3] ELSE x[:-2] END) AS f
  FROM pieces),
kept AS (
  SELECT source_file, byte_offset,
         f[:coalesce(list_max(list_transform(f, lambda x, i: CASE WHEN x <> '' THEN i ELSE 0 END)), 0)] AS f FROM fields),
priced AS (
  SELECT *, f[6] IS NULL AS short,
         CASE WHEN regexp_full_match(trim(f[6]), '[+-]?[0-9]+,[0-9][0-9]?') THEN replace(trim(f[6]), ',', '.')
              WHEN regexp_full_match(trim(f[6]), '(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)')
              THEN trim(f[6]) END AS text
  FROM kept)
SELECT source_file, byte_offset, text IS NOT NULL AS mended,
       CASE WHEN short THEN 'missing_field' WHEN text IS NULL THEN 'bad_price' END AS reason,
       CASE WHEN text IS NOT NULL THEN f[1] END AS country, CASE WHEN text IS NOT NULL THEN f[2] END AS year,
       CASE WHEN text IS NOT NULL THEN f[3] END AS commodity_code, CASE WHEN text IS NOT NULL THEN f[4] END AS commodity,
       CASE WHEN text IS NOT NULL THEN f[5] END AS flow, CAST(text AS DOUBLE) AS price,
       CASE WHEN text IS NOT NULL THEN f[7] END AS weight_kg, CASE WHEN text IS NOT NULL THEN f[8] END AS unit_type,
       CASE WHEN text IS NOT NULL THEN f[9] END AS quantity, CASE WHEN text IS NOT NULL THEN f[10] END AS category
FROM priced
"""
