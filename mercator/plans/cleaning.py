"""Publishing a cleaner typed trade table: one spelling per name, no double-loaded rows, gaps filled."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layout import TRADE_RECORDS_SCHEMA
from ..operators.medians import group_medians, written
from .trade_analysis import is_finite, with_unit_value

NAME_COLUMNS = ("country", "flow", "commodity")
RECORD_COLUMNS = tuple(part.split()[0] for part in TRADE_RECORDS_SCHEMA.split(", "))


def trimmed(text: str) -> Column:
    """Text without white space at either end, whatever its kind: no-break spaces too."""
    return F.regexp_replace(text, r"(?U)\A\s+|\s+\z", "")


def common_spellings(records: DataFrame) -> DataFrame:
    """Rows (column, name, spelling): trimmed names whose most frequent spelling, but for case, is another one."""
    names = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("name")) for c in NAME_COLUMNS])
    counts = (
        records.select(*[trimmed(c).alias(c) for c in NAME_COLUMNS])
        .select(F.inline(names))
        .groupBy("column", "name")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    best = F.min(F.struct((-F.col("rows")).alias("less"), F.col("name").alias("spelling"))).alias("best")
    chosen = counts.groupBy("column", F.lower("name").alias("lower")).agg(best, F.collect_list("name").alias("names"))
    pairs = chosen.select("column", F.explode("names").alias("name"), F.col("best.spelling").alias("spelling"))
    return pairs.where("name != spelling")


def clean_trade_records(records: DataFrame) -> DataFrame:
    """The table with one spelling per country, flow and commodity, and equal rows once with their number of ``copies``.

    In equal rows null equals null, NaN equals NaN and 0.0 equals -0.0.
    """
    spellings = written(records.sparkSession, common_spellings(records), "spellings")
    rows = records.withColumns({c: trimmed(c) for c in NAME_COLUMNS})
    for column in NAME_COLUMNS:
        other = spellings.where(F.col("column") == column).select(F.col("name").alias("_name"), "spelling")
        rows = rows.join(other, F.col(column) == F.col("_name"), "left")
        rows = rows.withColumn(column, F.coalesce("spelling", column)).drop("_name", "spelling")
    return rows.groupBy(*RECORD_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


CLEAN_TRADE_RECORDS_SQL = """
WITH tidy AS (
  SELECT * REPLACE (trim(country, chr(160) || chr(9) || ' ') AS country, trim(flow, chr(160) || chr(9) || ' ') AS flow,
                    trim(commodity, chr(160) || chr(9) || ' ') AS commodity)
  FROM trade_records),
countries AS (SELECT lower(country) AS l, country AS best FROM tidy GROUP BY country
  QUALIFY row_number() OVER (PARTITION BY lower(country) ORDER BY count(*) DESC, country) = 1),
flows AS (SELECT lower(flow) AS l, flow AS best FROM tidy GROUP BY flow
  QUALIFY row_number() OVER (PARTITION BY lower(flow) ORDER BY count(*) DESC, flow) = 1),
commodities AS (SELECT lower(commodity) AS l, commodity AS best FROM tidy GROUP BY commodity
  QUALIFY row_number() OVER (PARTITION BY lower(commodity) ORDER BY count(*) DESC, commodity) = 1)
SELECT c.best AS country, year, commodity_code, g.best AS commodity, f.best AS flow, price + 0.0 AS price, weight_kg,
       unit_type, quantity, category, count(*) AS copies
FROM tidy JOIN countries AS c ON c.l = lower(country) JOIN flows AS f ON f.l = lower(flow)
     JOIN commodities AS g ON g.l = lower(commodity)
GROUP BY ALL
"""


def _most_frequent(records: DataFrame, column: str) -> DataFrame:
    """Rows (_name, column): each commodity's most frequent value that is neither null nor empty."""
    filled = records.where(F.col(column) != "").groupBy(F.trim("commodity").alias("_name"), column)
    ranked = filled.agg((-F.count(F.lit(1))).alias("_less"))
    return ranked.groupBy("_name").agg(F.min(F.struct("_less", column)).alias("_best")).select("_name", f"_best.{column}")


def complete_trade_records(records: DataFrame) -> DataFrame:
    """Every record with missing codes, categories and weights filled in from others of its commodity.

    A code or category becomes the commodity's most frequent one (ties: the first in
    byte order), a null weight the price divided by the commodity's median value per
    kilogram. ``code_filled``, ``category_filled`` and ``weight_filled`` mark what was
    filled; what nothing can fill stays.
    """
    name = F.trim("commodity")
    values = with_unit_value(records).select(name.alias("_name"), "unit_value")
    known = (
        group_medians(values, "_name", "unit_value", "_median")
        .join(_most_frequent(records, "commodity_code").withColumnRenamed("commodity_code", "_code"), "_name", "full")
        .join(_most_frequent(records, "category").withColumnRenamed("category", "_category"), "_name", "full")
    )
    known = written(records.sparkSession, known, "known-commodities")
    rows = records.join(known, name == F.col("_name"), "left")

    def gap(column: str, filler: str) -> Column:
        return (F.coalesce(column, F.lit("")) == "") & F.col(filler).isNotNull()

    weight = F.when(is_finite("price") & (F.col("price") > 0), F.col("price") / F.col("_median"))
    rows = rows.withColumns(
        {
            "_weight": weight,
            "code_filled": gap("commodity_code", "_code"),
            "category_filled": gap("category", "_category"),
            "weight_filled": F.col("weight_kg").isNull() & weight.isNotNull(),
        }
    )
    filled = {
        "commodity_code": F.when(F.col("code_filled"), F.col("_code")).otherwise(F.col("commodity_code")),
        "category": F.when(F.col("category_filled"), F.col("_category")).otherwise(F.col("category")),
        "weight_kg": F.coalesce("weight_kg", "_weight"),
    }
    return rows.withColumns(filled).select(*RECORD_COLUMNS, "code_filled", "category_filled", "weight_filled")


COMPLETE_TRADE_RECORDS_SQL = """
WITH named AS (SELECT *, trim(commodity) AS name FROM trade_records),
codes AS (SELECT name, commodity_code AS best FROM named WHERE commodity_code <> '' GROUP BY name, commodity_code
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, commodity_code) = 1),
categories AS (SELECT name, category AS best FROM named WHERE category <> '' GROUP BY name, category
  QUALIFY row_number() OVER (PARTITION BY name ORDER BY count(*) DESC, category) = 1),
medians AS (SELECT name, median(price / weight_kg) AS best FROM named
  WHERE isfinite(price) AND price > 0 AND isfinite(weight_kg) AND weight_kg > 0 GROUP BY name),
filled AS (
  SELECT named.*, coalesce(commodity_code, '') = '' AND c.best IS NOT NULL AS code_filled, c.best AS code,
         coalesce(category, '') = '' AND g.best IS NOT NULL AS category_filled, g.best AS chapter,
         CASE WHEN isfinite(price) AND price > 0 THEN price / m.best END AS weight
  FROM named LEFT JOIN codes AS c USING (name) LEFT JOIN categories AS g USING (name) LEFT JOIN medians AS m USING (name))
SELECT country, year, CASE WHEN code_filled THEN code ELSE commodity_code END AS commodity_code, commodity, flow, price,
       coalesce(weight_kg, weight) AS weight_kg, unit_type, quantity,
       CASE WHEN category_filled THEN chapter ELSE category END AS category,
       code_filled, category_filled, weight_kg IS NULL AND weight IS NOT NULL AS weight_filled
FROM filled
"""
