"""Queries over the typed trade table (``trade_records``).

Every function takes the table as a DataFrame and returns a DataFrame; keys
compare exactly as text, repeated rows count each time, and doubles follow
IEEE rules (a NaN price makes sums and means NaN). Aggregates are single
``groupBy`` plans: Spark aggregates each task's rows before the shuffle, so
only one row per group and task crosses the network, whatever the skew.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``trade_records``; tests run them on DuckDB as an independent check.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.render import render_double
from ..layout import DEFAULT_COUNTRY, DEFAULT_FLOW, DEFAULT_VALUE, DEFAULT_YEAR, TEXT_COLUMNS
from ..operators.ranking import top_with_ties
from ..operators.reports import (
    REPORTS,
    REPORTS_BY_NAME,
    combined_report_groups,
    floored_price,
    long_report_rows,
    measure,
    typed_selected,
)


def _matches(value: str, columns=TEXT_COLUMNS) -> Column:
    """Number of the given text columns equal to ``value`` in a row (nulls never match)."""
    terms = [F.when(F.col(c) == F.lit(value), 1).otherwise(0) for c in columns]
    return reduce(lambda a, b: a + b, terms)


def _report(records: DataFrame, name: str, **params) -> DataFrame:
    spec = REPORTS_BY_NAME[name]
    rows = records.where(typed_selected(name, **params))
    return rows.groupBy(*spec.keys).agg(measure(spec))


def value_occurrences(records: DataFrame, value: str = DEFAULT_VALUE) -> DataFrame:
    """Fields of the text columns equal to ``value``; one row, or none without a match."""
    total = records.agg(F.sum(_matches(value)).cast("long").alias("occurrences"))
    return total.where(F.col("occurrences") > 0).select(F.lit(value).alias("value"), "occurrences")


VALUE_OCCURRENCES_SQL = """
SELECT 'Brazil' AS value, occurrences FROM (
  SELECT CAST(sum(CAST(coalesce(country = 'Brazil', false) AS INT)
                + CAST(coalesce(year = 'Brazil', false) AS INT)
                + CAST(coalesce(commodity_code = 'Brazil', false) AS INT)
                + CAST(coalesce(commodity = 'Brazil', false) AS INT)
                + CAST(coalesce(flow = 'Brazil', false) AS INT)
                + CAST(coalesce(unit_type = 'Brazil', false) AS INT)
                + CAST(coalesce(category = 'Brazil', false) AS INT)) AS BIGINT) AS occurrences
  FROM trade_records) AS t
WHERE occurrences > 0
"""


def transactions_by_year(records: DataFrame) -> DataFrame:
    """Trade records per year text."""
    return _report(records, "yearly")


TRANSACTIONS_BY_YEAR_SQL = "SELECT year, count(*) AS transactions FROM trade_records GROUP BY year"


def total_by_commodity_flow(records: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Total trade value per commodity and flow within one year; every group is returned."""
    return _report(records, "commodity_flow_total", year=year).select("commodity", "flow", "year", "total_price")


TOTAL_BY_COMMODITY_FLOW_SQL = """
SELECT commodity, flow, year, sum(price) AS total_price
FROM trade_records WHERE year = '2016' GROUP BY commodity, flow, year
"""


def avg_price_by_commodity_year(records: DataFrame) -> DataFrame:
    """Mean trade value per commodity and year over all countries and flows."""
    return _report(records, "commodity_year_mean")


AVG_PRICE_BY_COMMODITY_YEAR_SQL = """
SELECT commodity, year, sum(price) / count(*) AS avg_price
FROM trade_records GROUP BY commodity, year
"""


def avg_price_for_country_flow(
    records: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean trade value of one country's one flow per commodity, unit type, category and year."""
    return _report(records, "country_export_mean", country=country, flow=flow)


AVG_PRICE_FOR_COUNTRY_FLOW_SQL = """
SELECT commodity, unit_type, category, year, sum(price) / count(*) AS avg_price
FROM trade_records WHERE country = 'Brazil' AND flow = 'Export'
GROUP BY commodity, unit_type, category, year
"""


def max_price_by_commodity_unit_year(records: DataFrame) -> DataFrame:
    """Highest trade value per commodity, unit type and year, floored at zero (NaN never wins)."""
    return _report(records, "max_price")


MAX_PRICE_BY_COMMODITY_UNIT_YEAR_SQL = """
SELECT commodity, unit_type, year,
       coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0) AS max_price
FROM trade_records GROUP BY commodity, unit_type, year
"""


def transactions_by_year_flow(records: DataFrame) -> DataFrame:
    """Trade records per year and flow."""
    return _report(records, "year_flow")


TRANSACTIONS_BY_YEAR_FLOW_SQL = "SELECT year, flow, count(*) AS transactions FROM trade_records GROUP BY year, flow"


def trades_in_year(records: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Trade records of one year, compared as text; the filter reaches the Parquet scan."""
    return records.where(F.col("year") == F.lit(year))


TRADES_IN_YEAR_SQL = "SELECT * FROM trade_records WHERE year = '2016'"


def trades_for_country_flow(records: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> DataFrame:
    """Trade records of one country and one flow, exact text match."""
    return records.where((F.col("country") == F.lit(country)) & (F.col("flow") == F.lit(flow)))


TRADES_FOR_COUNTRY_FLOW_SQL = "SELECT * FROM trade_records WHERE country = 'Brazil' AND flow = 'Export'"


def value_matches_by_column(records: DataFrame, value: str = DEFAULT_VALUE) -> DataFrame:
    """Per text column, the number of fields equal to ``value``; columns without a match give no row."""
    counts = records.agg(
        *[F.sum(F.when(F.col(c) == F.lit(value), 1).otherwise(0)).cast("long").alias(c) for c in TEXT_COLUMNS]
    )
    pairs = ", ".join(f"'{c}', `{c}`" for c in TEXT_COLUMNS)
    long = counts.selectExpr(f"stack({len(TEXT_COLUMNS)}, {pairs}) AS (column_name, matches)")
    return long.where(F.col("matches") > 0)


VALUE_MATCHES_BY_COLUMN_SQL = """
SELECT column_name, matches FROM (
  SELECT 'country' AS column_name, count(*) FILTER (WHERE country = 'Brazil') AS matches FROM trade_records
  UNION ALL SELECT 'year', count(*) FILTER (WHERE year = 'Brazil') FROM trade_records
  UNION ALL SELECT 'commodity_code', count(*) FILTER (WHERE commodity_code = 'Brazil') FROM trade_records
  UNION ALL SELECT 'commodity', count(*) FILTER (WHERE commodity = 'Brazil') FROM trade_records
  UNION ALL SELECT 'flow', count(*) FILTER (WHERE flow = 'Brazil') FROM trade_records
  UNION ALL SELECT 'unit_type', count(*) FILTER (WHERE unit_type = 'Brazil') FROM trade_records
  UNION ALL SELECT 'category', count(*) FILTER (WHERE category = 'Brazil') FROM trade_records
) AS t WHERE matches > 0
"""


def top_commodity_per_flow(records: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Per flow, the commodity (all tied ones) with the largest total value in one year.

    NaN totals are not candidates, so a flow whose totals are all NaN gives no row.
    """
    totals = total_by_commodity_flow(records, year)
    return top_with_ties(totals, ["flow"], "total_price").select("flow", "year", "commodity", "total_price")


TOP_COMMODITY_PER_FLOW_SQL = """
WITH totals AS (
  SELECT commodity, flow, year, sum(price) AS total_price
  FROM trade_records WHERE year = '2016' GROUP BY commodity, flow, year),
candidates AS (SELECT * FROM totals WHERE NOT isnan(total_price)),
best AS (SELECT flow, max(total_price) AS best FROM candidates GROUP BY flow)
SELECT c.flow, c.year, c.commodity, c.total_price
FROM candidates c JOIN best b ON c.flow IS NOT DISTINCT FROM b.flow AND c.total_price = b.best
"""


def top_priced_commodity_per_unit_year(records: DataFrame) -> DataFrame:
    """Per unit type and year, every commodity whose floored maximum price is the highest."""
    maxima = max_price_by_commodity_unit_year(records)
    return top_with_ties(maxima, ["unit_type", "year"], "max_price").select(
        "unit_type", "year", "commodity", "max_price"
    )


TOP_PRICED_COMMODITY_PER_UNIT_YEAR_SQL = """
WITH maxima AS (
  SELECT commodity, unit_type, year,
         coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0) AS max_price
  FROM trade_records GROUP BY commodity, unit_type, year),
best AS (SELECT unit_type, year, max(max_price) AS best FROM maxima GROUP BY unit_type, year)
SELECT m.unit_type, m.year, m.commodity, m.max_price
FROM maxima m JOIN best b
  ON m.unit_type IS NOT DISTINCT FROM b.unit_type AND m.year IS NOT DISTINCT FROM b.year
 AND m.max_price = b.best
"""


def commodity_year_price_stats(records: DataFrame) -> DataFrame:
    """Per commodity and year: record count, total, mean and floored maximum, in one aggregation."""
    stats = records.groupBy("commodity", "year").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("price").alias("total_price"),
        F.coalesce(F.max(floored_price(F.col("price"))), F.lit(0.0)).alias("max_price"),
    )
    return stats.select(
        "commodity",
        "year",
        "transactions",
        "total_price",
        (F.col("total_price") / F.col("transactions")).alias("avg_price"),
        "max_price",
    )


COMMODITY_YEAR_PRICE_STATS_SQL = """
SELECT commodity, year, count(*) AS transactions, sum(price) AS total_price,
       sum(price) / count(*) AS avg_price,
       coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0) AS max_price
FROM trade_records GROUP BY commodity, year
"""


def flow_share_by_year(records: DataFrame) -> DataFrame:
    """Share of each flow in the number of records of its year.

    The year totals are a window over the already aggregated (year, flow)
    counts, so the window sees a handful of rows per year, not the records.
    """
    counts = records.groupBy("year", "flow").agg(F.count(F.lit(1)).alias("transactions"))
    year_total = F.sum("transactions").over(Window.partitionBy("year"))
    return counts.select(
        "year",
        "flow",
        "transactions",
        year_total.alias("year_transactions"),
        (F.col("transactions") / year_total).alias("share"),
    )


FLOW_SHARE_BY_YEAR_SQL = """
SELECT year, flow, transactions,
       sum(transactions) OVER (PARTITION BY year) AS year_transactions,
       transactions / sum(transactions) OVER (PARTITION BY year) AS share
FROM (SELECT year, flow, count(*) AS transactions FROM trade_records GROUP BY year, flow) AS t
"""


def country_export_vs_world_mean(
    records: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """One country's mean export value per commodity and year against the mean of all records.

    Both means come from one aggregation with conditional sums: one scan, one
    shuffle. ``ratio`` is null where the world mean is zero.
    """
    chosen = (F.col("country") == F.lit(country)) & (F.col("flow") == F.lit(flow))
    sums = records.groupBy("commodity", "year").agg(
        F.sum(F.when(chosen, F.col("price"))).alias("_c_sum"),
        F.count(F.when(chosen, F.lit(1))).alias("_c_n"),
        F.sum("price").alias("_w_sum"),
        F.count(F.lit(1)).alias("_w_n"),
    )
    means = sums.where(F.col("_c_n") > 0).select(
        "commodity",
        "year",
        (F.col("_c_sum") / F.col("_c_n")).alias("country_avg"),
        (F.col("_w_sum") / F.col("_w_n")).alias("world_avg"),
    )
    ratio = F.when(F.col("world_avg") != 0.0, F.col("country_avg") / F.col("world_avg"))
    return means.withColumn("ratio", ratio)


COUNTRY_EXPORT_VS_WORLD_MEAN_SQL = """
SELECT commodity, year, country_avg, world_avg,
       CASE WHEN world_avg <> 0.0 THEN country_avg / world_avg END AS ratio
FROM (
  SELECT commodity, year,
         sum(price) FILTER (WHERE country = 'Brazil' AND flow = 'Export')
           / count(*) FILTER (WHERE country = 'Brazil' AND flow = 'Export') AS country_avg,
         sum(price) / count(*) AS world_avg,
         count(*) FILTER (WHERE country = 'Brazil' AND flow = 'Export') AS chosen
  FROM trade_records GROUP BY commodity, year) AS t
WHERE chosen > 0
"""


def country_flow_year_summary(records: DataFrame) -> DataFrame:
    """Per country, flow and year: record count, total and mean trade value."""
    sums = records.groupBy("country", "flow", "year").agg(
        F.count(F.lit(1)).alias("transactions"), F.sum("price").alias("total_price")
    )
    return sums.withColumn("avg_price", F.col("total_price") / F.col("transactions"))


COUNTRY_FLOW_YEAR_SUMMARY_SQL = """
SELECT country, flow, year, count(*) AS transactions, sum(price) AS total_price,
       sum(price) / count(*) AS avg_price
FROM trade_records GROUP BY country, flow, year
"""


def render_price_text(records: DataFrame) -> DataFrame:
    """Each distinct trade value with its report text.

    NaN is one value, while ``0.0`` and ``-0.0`` stay apart: Spark merges the
    two zeros when grouping, so the zero's own text is a second grouping key.
    """
    price = F.col("price")
    zero_text = F.when(price == 0.0, price.cast("string")).alias("_zero")
    distinct = records.select("price", zero_text).distinct()
    restored = F.when(F.col("_zero") == "-0.0", F.lit(-0.0)).otherwise(price)
    values = distinct.select(restored.alias("price"))
    return values.select("price", render_double("price").alias("text"))


def typed_report_groups(records: DataFrame, value: str = DEFAULT_VALUE, **params) -> DataFrame:
    """The groups of all seven reports from one scan of the typed table (see ``combined_report_groups``).

    ``params`` may name another ``year``, ``country`` and ``flow`` than the defaults.
    """
    counted = {spec.name: typed_selected(spec.name, **params) for spec in REPORTS if spec.name != "occurrences"}
    return combined_report_groups(records, counted, _matches(value), value)


def typed_trade_reports(records: DataFrame, **params) -> DataFrame:
    """All seven reports from the typed table in one scan: ``report, label, value``."""
    return long_report_rows(typed_report_groups(records, **params))


def busiest_country(records: DataFrame, besides: str) -> str | None:
    """The country with most records, another one left aside (ties: the first in byte order)."""
    counts = records.where(F.col("country") != besides).groupBy("country").agg((-F.count(F.lit(1))).alias("less"))
    first = counts.agg(F.min(F.struct("less", "country")).alias("first")).first().first
    return first and first.country


TYPED_TRADE_REPORTS_SQL = """
SELECT 'occurrences' AS report, value AS label, CAST(occurrences AS DOUBLE) AS value FROM (""" + VALUE_OCCURRENCES_SQL + """) AS q1
UNION ALL SELECT 'yearly', year, CAST(count(*) AS DOUBLE) FROM trade_records GROUP BY year
UNION ALL SELECT 'commodity_flow_total', format('{} - {} - {}: ', commodity, flow, year), sum(price)
  FROM trade_records WHERE year = '2016' GROUP BY commodity, flow, year
UNION ALL SELECT 'commodity_year_mean', format('{} {}: ', commodity, year), sum(price) / count(*)
  FROM trade_records GROUP BY commodity, year
UNION ALL SELECT 'country_export_mean', format('{} - {} - {} - {}: ', commodity, unit_type, category, year),
  sum(price) / count(*)
  FROM trade_records WHERE country = 'Brazil' AND flow = 'Export' GROUP BY commodity, unit_type, category, year
UNION ALL SELECT 'max_price', format('{} - {} - {}: ', commodity, unit_type, year),
  coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0)
  FROM trade_records GROUP BY commodity, unit_type, year
UNION ALL SELECT 'year_flow', format('{} {} : ', year, flow), CAST(count(*) AS DOUBLE)
  FROM trade_records GROUP BY year, flow
"""
