"""Price indices of a country's trade, and the exports that lie close to what it sells already.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``trade_records``.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .trade_analysis import ROUNDING, is_all_goods, valued_exports, with_unit_value


def trade_price_index(records: DataFrame) -> DataFrame:
    """How much of the yearly change in a country's exports and imports is price and how much is volume.

    Only commodities traded in the calendar year before too are compared
    (``matched``). ``price_ratio`` is Fisher's: the geometric mean of the price change
    at last year's weights and at this year's. ``price_index`` chains it, starting from
    100 in every year without a comparison. Years that are not four digits have none.
    """
    traded = with_unit_value(records).where(F.col("flow").isin("Export", "Import") & ~is_all_goods())
    sums = traded.groupBy("country", "flow", "commodity", "year").agg(
        F.sum("price").alias("_value"), F.sum("weight_kg").alias("_weight")
    )
    number = F.when(F.col("year").rlike(r"^[0-9]{4}\z"), F.col("year").cast("int"))
    numbered = sums.withColumn("_year", number)
    before = Window.partitionBy("country", "flow", "commodity", F.col("_year").isNull()).orderBy("_year")
    follows = F.lag("_year").over(before) == F.col("_year") - 1

    def earlier(name: str) -> Column:
        return F.when(follows, F.lag(name).over(before))

    compared = numbered.withColumns({"_value0": earlier("_value"), "_weight0": earlier("_weight")})
    matched = F.col("_value0").isNotNull()
    now = F.sum(F.when(matched, F.col("_value")))
    last = F.sum("_value0")
    at_last_weights = F.sum(F.col("_weight0") * F.col("_value") / F.col("_weight")) / last
    at_own_weights = now / F.sum(F.col("_weight") * F.col("_value0") / F.col("_weight0"))
    years = compared.groupBy("country", "flow", "year", "_year").agg(
        F.count_if(matched).alias("matched"),
        F.sqrt(at_last_weights * at_own_weights).alias("price_ratio"),
        (now / last).alias("_change"),
    )
    in_order = Window.partitionBy("country", "flow", F.col("_year").isNull()).orderBy("_year")
    chains = years.withColumn("_chain", F.count_if(F.col("matched") == 0).over(in_order))
    chain = Window.partitionBy("country", "flow", F.col("_year").isNull(), "_chain").orderBy("_year")
    return chains.select(
        "country",
        "flow",
        "year",
        "matched",
        "price_ratio",
        (F.col("_change") / F.col("price_ratio")).alias("volume_ratio"),
        (100 * F.product(F.coalesce("price_ratio", F.lit(1.0))).over(chain)).alias("price_index"),
    )


TRADE_PRICE_INDEX_SQL = """
WITH RECURSIVE sums AS (
  SELECT country, flow, commodity, year, CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN CAST(year AS INTEGER) END AS y,
         sum(price) AS v, sum(weight_kg) AS w
  FROM trade_records
  WHERE flow IN ('Export', 'Import') AND isfinite(price) AND price > 0 AND isfinite(weight_kg) AND weight_kg > 0
        AND trim(commodity) <> 'All goods, total'
  GROUP BY ALL),
years AS (
  SELECT s.country, s.flow, s.year, s.y, count(b.v) AS matched,
         sqrt(sum(b.w * s.v / s.w) / sum(b.v) * sum(s.v) FILTER (WHERE b.v IS NOT NULL) / sum(s.w * b.v / b.w)) AS price_ratio,
         sum(s.v) FILTER (WHERE b.v IS NOT NULL) / sum(b.v) AS change
  FROM sums AS s LEFT JOIN sums AS b
       ON b.country = s.country AND b.flow = s.flow AND b.commodity = s.commodity AND b.y = s.y - 1
  GROUP BY ALL),
chained AS (
  SELECT *, CAST(100 AS DOUBLE) AS price_index FROM years WHERE matched = 0
  UNION ALL
  SELECT n.*, c.price_index * n.price_ratio FROM chained AS c JOIN years AS n
         ON n.country = c.country AND n.flow = c.flow AND n.y = c.y + 1 AND n.matched > 0)
SELECT country, flow, year, matched, price_ratio, change / price_ratio AS volume_ratio, price_index FROM chained
"""

# Rows of the commodity-by-commodity matrix that a task holds at a time.
ROWS_AT_ONCE = 256


def export_opportunities(records: DataFrame, blocks: int = 8) -> DataFrame:
    """How close each commodity that a country does not export competitively is to those that it does.

    Two commodities are close if the same countries are competitive in both.
    ``density`` is the part of a commodity's closeness to all others that falls on the
    country's competitive ones. All years count together.

    The exports are first summed to one row per country and commodity, a table bounded
    by the trade nomenclature and not by the records. Each of the ``blocks`` tasks gets
    that table and scores its own share of the commodities against all of them.
    """
    sums = valued_exports(records).groupBy("country", F.trim("commodity").alias("commodity"))
    sums = sums.agg(F.sum("price").alias("exported"))
    dealt = sums.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def score(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        countries, row = np.unique(rows["country"].to_numpy(object), return_inverse=True)
        commodities, column = np.unique(rows["commodity"].to_numpy(object), return_inverse=True)
        exported = np.zeros((countries.size, commodities.size))
        exported[row, column] = rows["exported"]
        shares = exported / exported.sum(axis=1, keepdims=True)
        world = exported.sum(axis=0) / exported.sum()
        competitive = (exported > 0) & (shares >= world * (1 - ROUNDING))
        ones = competitive.astype(float)
        competitors = ones.sum(axis=0)
        found = []
        own = np.arange(key[0], commodities.size, blocks)
        for start in range(0, own.size, ROWS_AT_ONCE):
            some = own[start : start + ROWS_AT_ONCE]
            closeness = ones[:, some].T @ ones
            closeness /= np.maximum(np.maximum(competitors[some, None], competitors), 1)
            closeness[np.arange(some.size), some] = 0
            whole = closeness.sum(axis=1, keepdims=True)
            density = np.divide(closeness @ ones.T, whole, out=np.zeros((some.size, countries.size)), where=whole > 0)
            i, country = np.nonzero(~competitive[:, some].T)
            part = {
                "country": countries[country],
                "commodity": commodities[some[i]],
                "exported": exported[country, some[i]],
                "competitors": competitors[some[i]].astype(np.int64),
                "density": density[i, country],
            }
            found.append(pd.DataFrame(part))
        return pd.concat(found) if found else pd.DataFrame(columns=["country", "commodity", "exported", "competitors", "density"])

    schema = "country string, commodity string, exported double, competitors long, density double"
    return dealt.groupBy("block").applyInPandas(score, schema)


EXPORT_OPPORTUNITIES_SQL = """
WITH sums AS (
  SELECT country, trim(commodity) AS commodity, sum(price) AS exported FROM trade_records
  WHERE flow = 'Export' AND isfinite(price) AND price > 0 AND trim(commodity) <> 'All goods, total' GROUP BY ALL),
competitive AS (
  SELECT country, commodity FROM sums
  QUALIFY exported / sum(exported) OVER (PARTITION BY country)
          >= (1 - 1e-9) * sum(exported) OVER (PARTITION BY commodity) / sum(exported) OVER ()),
counts AS (SELECT commodity, count(*) AS k FROM competitive GROUP BY commodity),
both_in AS (
  SELECT a.commodity AS i, b.commodity AS j, count(*) AS n
  FROM competitive AS a JOIN competitive AS b ON a.country = b.country AND a.commodity <> b.commodity GROUP BY ALL),
near AS (
  SELECT i, j, n / greatest(p.k, q.k) AS proximity
  FROM both_in JOIN counts AS p ON p.commodity = i JOIN counts AS q ON q.commodity = j),
whole AS (SELECT i, sum(proximity) AS total FROM near GROUP BY i),
held AS (SELECT country, i, sum(proximity) AS part FROM near JOIN competitive ON commodity = j GROUP BY ALL)
SELECT c.country, g.commodity, coalesce(s.exported, 0.0) AS exported, coalesce(k.k, 0) AS competitors,
       coalesce(h.part / w.total, 0.0) AS density
FROM (SELECT DISTINCT country FROM sums) AS c CROSS JOIN (SELECT DISTINCT commodity FROM sums) AS g
     LEFT JOIN sums AS s ON s.country = c.country AND s.commodity = g.commodity
     LEFT JOIN counts AS k ON k.commodity = g.commodity
     LEFT JOIN whole AS w ON w.i = g.commodity
     LEFT JOIN held AS h ON h.country = c.country AND h.i = g.commodity
     ANTI JOIN competitive AS m ON m.country = c.country AND m.commodity = g.commodity
"""
