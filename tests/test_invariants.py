"""Laws that tie the queries together, on the shared sf0.01 tables."""

import contextlib
import io
import math

import pytest
from pyspark.sql import functions as F

from mercator import jobs
from mercator.plans import lines as L
from mercator.plans import typed as T
from mercator.sources.tables import read_trade_lines, read_trade_records, table_path

from .compare import data_dir, diff_rows


@pytest.fixture(scope="module")
def records(spark):
    return read_trade_records(spark, table_path(data_dir("sf0.01"), "trade_records"))


@pytest.fixture(scope="module")
def lines(spark):
    return read_trade_lines(spark, table_path(data_dir("sf0.01"), "trade_lines"))


def test_year_flow_counts_sum_to_year_counts(records):
    by_flow = T.transactions_by_year_flow(records).groupBy("year").agg(F.sum("transactions").alias("n"))
    assert diff_rows(by_flow.collect(), T.transactions_by_year(records).collect()) == []
    assert T.transactions_by_year(records).agg(F.sum("transactions")).first()[0] == records.count()


def test_price_stats_agree_with_the_single_measures(records):
    stats = T.commodity_year_price_stats(records)
    assert diff_rows(
        stats.select("commodity", "year", "avg_price").collect(), T.avg_price_by_commodity_year(records).collect()
    ) == []
    per_year = stats.groupBy("year").agg(F.sum("transactions").alias("n"))
    assert diff_rows(per_year.collect(), T.transactions_by_year(records).collect()) == []


def test_value_counts_agree(records, lines):
    by_column = T.value_matches_by_column(records).agg(F.sum("matches")).first()[0]
    assert by_column == T.value_occurrences(records).first().occurrences
    counts = L.field_value_counts(lines).where(F.col("value") == "Brazil").first().occurrences
    assert counts == L.value_occurrence_report(lines).first().occurrences


def test_flow_shares_sum_to_one(records):
    sums = T.flow_share_by_year(records).groupBy("year").agg(F.sum("share").alias("s")).collect()
    assert all(math.isclose(r.s, 1.0) for r in sums)


def test_country_summary_sums_to_year_flow(records):
    summary = T.country_flow_year_summary(records).groupBy("year", "flow").agg(F.sum("transactions"))
    assert diff_rows(summary.collect(), T.transactions_by_year_flow(records).collect()) == []


def test_results_do_not_depend_on_partitioning(records):
    scattered = records.repartition(13)
    for query in (T.avg_price_by_commodity_year, T.max_price_by_commodity_unit_year, T.top_commodity_per_flow):
        assert diff_rows(query(scattered).collect(), query(records).collect()) == []


def test_combined_reports_equal_the_single_reports(lines):
    combined = L.all_trade_reports(lines)
    singles = {
        "yearly": L.yearly_transaction_report(lines),
        "max_price": L.commodity_unit_year_max_price_report(lines),
        "year_flow": L.year_flow_transaction_report(lines),
    }
    for report, single in singles.items():
        got = combined.where(F.col("report") == report).count()
        assert got == single.count(), report


def test_quarantine_is_what_fitness_rejects(lines):
    fitness = L.line_query_fitness(lines)
    rejected = L.rejected_lines(lines)
    for report, flag in L.FITNESS_FLAGS.items():
        bad = fitness.where(~F.col(flag)).count()
        assert rejected.where(F.col("report") == report).count() == bad, report


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    [
        "transactions_by_year",
        "total_by_commodity_flow",
        "avg_price_by_commodity_year",
        "avg_price_for_country_flow",
        "max_price_by_commodity_unit_year",
        "transactions_by_year_flow",
        "commodity_year_price_stats",
        "country_export_vs_world_mean",
        "typed_trade_reports",
        "yearly_transaction_report",
        "commodity_unit_year_max_price_report",
        "all_trade_reports",
        "file_quality_summary",
    ],
)
def test_aggregates_shuffle_once_after_partial_aggregation_without_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, data_dir("sf0.01")))
    physical = plan.split("\n\n")[0]
    assert physical.count("Exchange") == 1, physical
    assert "partial_" in plan
    assert "EvalPython" not in plan and "ArrowEval" not in plan


def test_filters_and_columns_reach_the_scan(spark):
    plan = _plan(jobs.trades_in_year(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(year), EqualTo(year,2016)]" in plan
    plan = _plan(jobs.transactions_by_year(spark, data_dir("sf0.01")))
    assert "ReadSchema: struct<year:string>" in plan
    plan = _plan(jobs.avg_price_for_country_flow(spark, data_dir("sf0.01")))
    assert "EqualTo(country,Brazil)" in plan and "EqualTo(flow,Export)" in plan
