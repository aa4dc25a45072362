"""Analyses, cleaning and merging of trade records against SQL and plain versions."""

import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from mercator import jobs
from mercator.layout import TRADE_RECORDS_SCHEMA
from mercator.operators import medians
from mercator.plans import cleaning, trade_analysis
from mercator.plans import lines as L
from mercator.plans import typed as T

from .compare import data_dir


def _records(spark, rows):
    """Rows from dicts; what they leave out gets a usual value."""
    usual = dict(country="A", year="2010", commodity_code="1", commodity="tea", flow="Export", price=1.0, weight_kg=1.0, unit_type="u", quantity=1.0, category="c")
    return spark.createDataFrame([tuple((usual | row).values()) for row in rows], TRADE_RECORDS_SCHEMA)


def test_fitness_equals_plain_rounds(spark):
    tables = data_dir("sf0.01")
    competitive = {}
    for row in jobs.export_specialisation(spark, tables).collect():
        if row.specialisation >= 1 - 1e-9:
            competitive.setdefault(row.year, set()).add((row.country, row.category))
    found = {(r.country, r.year): r for r in jobs.country_export_fitness(spark, tables).collect()}
    for year, pairs in competitive.items():
        fitness, complexity = dict.fromkeys((c for c, _ in pairs), 1.0), dict.fromkeys((g for _, g in pairs), 1.0)
        for _ in range(20):
            new = {c: sum(complexity[g] for d, g in pairs if d == c) for c in fitness}
            complexity = {g: 1 / sum(1 / fitness[c] for c, h in pairs if h == g) for g in complexity}
            fitness = {c: x / statistics.mean(new.values()) for c, x in new.items()}
            complexity = {g: x / statistics.mean(complexity.values()) for g, x in complexity.items()}
        for country, x in fitness.items():
            row = found.pop((country, year))
            assert math.isclose(row.fitness, x, rel_tol=1e-6, abs_tol=1e-12)
            assert row.competitive_categories == sum(c == country for c, _ in pairs)
    assert not found


def test_medians_of_small_and_large_groups(spark, monkeypatch):
    rng = random.Random(1)
    groups = {f"g{n}": [rng.choice([rng.random(), 0.5]) for _ in range(n)] for n in (1, 2, 3, 4, 5, 10, 11)}
    groups |= {"large": [rng.lognormvariate(0, 3) for _ in range(30_001)], "even": [rng.random() for _ in range(20_000)], "same": [7.0] * 9_000}
    rows = spark.createDataFrame([(k, x) for k, values in groups.items() for x in values], "k string, x double").repartition(7)
    for sketch in (10_000, 100):  # the second leaves many values between the bounds
        monkeypatch.setattr(medians, "SKETCH", sketch)
        found = {r.k: r.m for r in medians.group_medians(rows, "k", "x", "m").collect()}
        assert found == pytest.approx({k: statistics.median(values) for k, values in groups.items()}, rel=1e-12)


def test_changes_do_not_bridge_missing_years(spark):
    rows = [("2010", 2.0), ("2012", 3.0), ("2013", 6.0), ("13", 9.0), ("2014", -1.0), ("2015", 5.0)]
    records = _records(spark, [dict(year=y, price=p) for y, p in rows])
    found = {r.year: (r.exports_change, r.imports_change) for r in trade_analysis.country_trade_balance(records).collect()}
    assert found == {
        "2010": (None, None), "2012": (None, None), "2013": (1.0, None), "13": (None, None),
        "2014": (-1 / 6 - 1, None), "2015": (None, None),
    }


def test_cleaning_again_changes_nothing(spark):
    odd = [
        dict(country=" Brazil "), dict(country="brazil"), dict(country="Brazil"), dict(country=" BRAZIL\t"),
        dict(price=float("nan"), weight_kg=None), dict(price=float("nan"), weight_kg=None), dict(price=0.0), dict(price=-0.0),
    ]
    once = cleaning.clean_trade_records(_records(spark, odd))
    assert {r.country: r.copies for r in once.where("country != 'A'").collect()} == {"Brazil": 4}
    assert sorted(r.copies for r in once.collect()) == [2, 2, 4]
    again = cleaning.clean_trade_records(once.drop("copies"))
    assert again.count() == once.count() and again.where("copies != 1").count() == 0
    real = cleaning.clean_trade_records(spark.read.parquet(f"{data_dir('odd')}/trade_records.parquet")).cache()
    again = cleaning.clean_trade_records(real.drop("copies"))
    assert again.where("copies != 1").count() == 0 and again.drop("copies").exceptAll(real.drop("copies")).count() == 0


def test_completing_again_fills_nothing(spark):
    once = jobs.complete_trade_records(spark, data_dir("odd"))
    flags = ["code_filled", "category_filled", "weight_filled"]
    assert once.where(" or ".join(flags)).count() > 0
    again = cleaning.complete_trade_records(once.drop(*flags))
    assert again.where(" or ".join(flags)).count() == 0


def test_requested_reports(spark):
    tables = data_dir("sf0.01")
    found = jobs.requested_trade_reports(spark, tables, value="Brazil", year="2016", flow="Export", country="Brazil")
    for source, whole in (("lines", jobs.all_trade_reports(spark, tables)), ("records", jobs.typed_trade_reports(spark, tables))):
        usual = whole.where(F.col("report").isin(*L.REQUESTED_REPORTS))
        rows = found.where(F.col("source") == source)
        assert rows.count() == usual.count()
        assert rows.select("report", "label").exceptAll(usual.select("report", "label")).count() == 0
    asked = jobs.requested_trade_reports(spark, tables)
    assert {r.label for r in asked.where("report = 'occurrences'").collect()} == {"Export"}
    country = T.busiest_country(spark.read.parquet(f"{tables}/trade_records.parquet"), "Brazil")
    mean = jobs._records(spark, tables).where((F.col("country") == country) & (F.col("flow") == "Import"))
    groups = mean.select("commodity", "unit_type", "category", "year").distinct().count()
    assert asked.where("source = 'records' and report = 'country_export_mean'").count() == groups > 0


def test_empty_tables(spark):
    empty = _records(spark, [dict()]).limit(0)
    for query in (
        trade_analysis.export_specialisation, trade_analysis.country_export_fitness, trade_analysis.country_trade_balance,
        trade_analysis.declared_total_check, trade_analysis.unit_value_outliers, cleaning.clean_trade_records,
        cleaning.complete_trade_records,
    ):
        assert query(empty).count() == 0
    assert np.isfinite(trade_analysis.fitness_and_complexity(np.ones((2, 2)), 20)[0]).all()
