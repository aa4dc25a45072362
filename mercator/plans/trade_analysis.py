"""Analyses over the typed trade table: specialisation, balances, totals and suspect values.

A price counts if it is finite. Aggregate rows, whose commodity is ``All goods,
total``, repeat the trade of other rows and stay out unless a query is about them.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``trade_records``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.medians import group_medians, written

ALL_GOODS = "All goods, total"
ALL_GOODS_CODE = "000000"

# A specialisation this little below 1 is rounding.
ROUNDING = 1e-9


def is_finite(value: str) -> Column:
    """The number is there, and neither NaN nor infinite."""
    c = F.col(value)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))


def is_all_goods() -> Column:
    """The row repeats other rows' trade as a total of all goods."""
    return F.trim("commodity") == ALL_GOODS


def valued_exports(records: DataFrame) -> DataFrame:
    """Exports of single commodities with a finite price above zero."""
    return records.where((F.col("flow") == "Export") & is_finite("price") & (F.col("price") > 0) & ~is_all_goods())


def export_specialisation(records: DataFrame) -> DataFrame:
    """How much larger each category's share of a country's exports is than its share of the world's, per year.

    The records are aggregated once; countries, categories and the world are sums of
    those groups.
    """
    groups = valued_exports(records).groupBy("country", "year", "category").agg(F.sum("price").alias("exported"))

    def total(*keys: str) -> Column:
        return F.sum("exported").over(Window.partitionBy(*keys))

    shares = groups.withColumn("country_share", F.col("exported") / total("country", "year")).withColumn(
        "world_share", total("year", "category") / total("year")
    )
    return shares.withColumn("specialisation", F.col("country_share") / F.col("world_share"))


EXPORT_SPECIALISATION_SQL = """
SELECT *, country_share / world_share AS specialisation FROM (
  SELECT country, year, category, exported,
         exported / sum(exported) OVER (PARTITION BY country, year) AS country_share,
         sum(exported) OVER (PARTITION BY year, category) / sum(exported) OVER (PARTITION BY year) AS world_share
  FROM (SELECT country, year, category, sum(price) AS exported FROM trade_records
        WHERE flow = 'Export' AND isfinite(price) AND price > 0 AND trim(commodity) <> 'All goods, total'
        GROUP BY ALL) AS g) AS s
"""


def fitness_and_complexity(competitive: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Fitness per country and complexity per category, from who exports what competitively.

    A country is as fit as its categories are complex, and a category is complex if
    few and only fit countries export it. Both start at 1 and average 1 after every
    round, which reads only the round before.
    """
    fitness, complexity = np.ones(competitive.shape[0]), np.ones(competitive.shape[1])
    with np.errstate(divide="ignore"):
        for _ in range(rounds):
            fitness, complexity = competitive @ complexity, 1 / (competitive.T @ (1 / fitness))
            fitness, complexity = fitness / fitness.mean(), complexity / complexity.mean()
    return fitness, complexity


def country_export_fitness(records: DataFrame, rounds: int = 20) -> DataFrame:
    """Each country's number of competitive export categories and its fitness, per year.

    A year's countries by categories is a small table however many records there
    are, so the rounds run inside one task per year and the plan does not grow with
    them.
    """
    rows = export_specialisation(records).select("country", "year", "category", "specialisation")

    def score(year: pd.DataFrame) -> pd.DataFrame:
        countries, row = np.unique(year["country"].to_numpy(object), return_inverse=True)
        categories, column = np.unique(year["category"].to_numpy(object), return_inverse=True)
        competitive = np.zeros((countries.size, categories.size))
        competitive[row, column] = year["specialisation"] >= 1 - ROUNDING
        return pd.DataFrame(
            {
                "country": pd.Series(countries, dtype=object),
                "year": year["year"].iloc[0],
                "competitive_categories": competitive.sum(axis=1).astype(np.int64),
                "fitness": fitness_and_complexity(competitive, rounds)[0],
            }
        )

    return rows.groupBy("year").applyInPandas(
        score, "country string, year string, competitive_categories long, fitness double"
    )


def country_trade_balance(records: DataFrame) -> DataFrame:
    """Exports, imports and balance per country and year, with the change from the calendar year before.

    A change is null if the year before is missing or its sum is not above zero, or if
    the year is not four digits.
    """
    trade = records.where(F.col("flow").isin("Export", "Import") & is_finite("price") & ~is_all_goods())

    def flow_sum(flow: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("flow") == flow, F.col("price"))), F.lit(0.0))

    sums = trade.groupBy("country", "year").agg(flow_sum("Export").alias("exports"), flow_sum("Import").alias("imports"))
    number = F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year").cast("int"))
    numbered = sums.withColumn("_year", number)
    before = Window.partitionBy("country", F.col("_year").isNull()).orderBy("_year")

    def change(name: str) -> Column:
        earlier = F.lag(name).over(before)
        follows = F.lag("_year").over(before) == F.col("_year") - 1
        return F.when(follows & (earlier > 0), F.col(name) / earlier - 1).alias(f"{name}_change")

    balance = (F.col("exports") - F.col("imports")).alias("balance")
    return numbered.select("country", "year", "exports", "imports", balance, change("exports"), change("imports"))


COUNTRY_TRADE_BALANCE_SQL = """
WITH sums AS (
  SELECT country, year, CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS y,
         coalesce(sum(price) FILTER (WHERE flow = 'Export'), 0.0) AS exports,
         coalesce(sum(price) FILTER (WHERE flow = 'Import'), 0.0) AS imports
  FROM trade_records
  WHERE flow IN ('Export', 'Import') AND isfinite(price) AND trim(commodity) <> 'All goods, total'
  GROUP BY country, year)
SELECT s.country, s.year, s.exports, s.imports, s.exports - s.imports AS balance,
       CASE WHEN b.exports > 0 THEN s.exports / b.exports - 1 END AS exports_change,
       CASE WHEN b.imports > 0 THEN s.imports / b.imports - 1 END AS imports_change
FROM sums AS s LEFT JOIN sums AS b ON b.country = s.country AND b.y = s.y - 1
"""


def declared_total_check(records: DataFrame) -> DataFrame:
    """Declared totals of all goods against the sum of the single commodities, per country, year and flow."""
    usable, declared = is_finite("price"), F.coalesce(is_all_goods(), F.lit(False))
    sums = records.groupBy("country", "year", "flow").agg(
        F.sum(F.when(usable & declared, F.col("price"))).alias("declared"),
        F.sum(F.when(usable & ~declared, F.col("price"))).alias("parts"),
        F.count_if(usable & declared).alias("total_rows"),
        F.count_if(usable & ~declared).alias("part_rows"),
        F.count_if(~usable).alias("unusable_rows"),
    )
    ratio = F.when(F.col("parts") != 0, F.col("declared") / F.col("parts"))
    return sums.withColumn("difference", F.col("declared") - F.col("parts")).withColumn("ratio", ratio)


DECLARED_TOTAL_CHECK_SQL = """
SELECT *, declared - parts AS difference, CASE WHEN parts <> 0 THEN declared / parts END AS ratio FROM (
  SELECT country, year, flow,
         sum(price) FILTER (WHERE usable AND total) AS declared,
         sum(price) FILTER (WHERE usable AND NOT total) AS parts,
         count(*) FILTER (WHERE usable AND total) AS total_rows,
         count(*) FILTER (WHERE usable AND NOT total) AS part_rows,
         count(*) FILTER (WHERE NOT usable) AS unusable_rows
  FROM (SELECT *, coalesce(isfinite(price), false) AS usable, trim(commodity) = 'All goods, total' AS total
        FROM trade_records) AS r
  GROUP BY country, year, flow) AS s
"""


def with_unit_value(records: DataFrame) -> DataFrame:
    """Records whose price and weight are finite and above zero, with ``unit_value``: dollars per kilogram."""
    weighed = is_finite("price") & (F.col("price") > 0) & is_finite("weight_kg") & (F.col("weight_kg") > 0)
    return records.where(weighed).withColumn("unit_value", F.col("price") / F.col("weight_kg"))


def unit_value_outliers(records: DataFrame, factor: float = 100.0) -> DataFrame:
    """Records whose value per kilogram is over ``factor`` times their commodity's median, or that much below it."""
    rows = with_unit_value(records)
    medians = group_medians(rows.select("commodity", "unit_value"), "commodity", "unit_value", "median_unit_value")
    # Written first, so that Spark knows whether the medians are small enough to send to every task.
    found = rows.join(written(records.sparkSession, medians, "unit-values"), "commodity")
    median, own = F.col("median_unit_value"), F.col("unit_value")
    columns = ("country", "year", "commodity_code", "commodity", "flow", "price", "weight_kg")
    return found.where((own > factor * median) | (own < median / factor)).select(*columns, own, median)


UNIT_VALUE_OUTLIERS_SQL = """
WITH weighed AS (
  SELECT *, price / weight_kg AS unit_value FROM trade_records
  WHERE isfinite(price) AND price > 0 AND isfinite(weight_kg) AND weight_kg > 0)
SELECT country, year, commodity_code, commodity, flow, price, weight_kg, unit_value, median_unit_value
FROM weighed JOIN (SELECT commodity, median(unit_value) AS median_unit_value FROM weighed GROUP BY commodity) AS m
     USING (commodity)
WHERE unit_value > 100 * median_unit_value OR unit_value < median_unit_value / 100
"""
