"""Edge cases of the report semantics, on small inputs built here (all made up)."""

from pyspark.sql import functions as F

from mercator.plans import lines as L
from mercator.plans import typed as T

from .golden import lines_table

RECORDS = (
    "country string, year string, commodity_code string, commodity string, flow string, price double, "
    "weight_kg double, unit_type string, quantity double, category string"
)


def _records(spark, rows, partitions=1):
    full = [(c, y, "000001", com, f, p, None, u, None, "cat") for c, y, com, f, p, u in rows]
    return spark.createDataFrame(full, RECORDS).repartition(partitions)


def test_mean_is_the_true_mean_across_partitions(spark):
    rows = [("Brazil", "2016", "Coffee", "Export", p, "kg") for p in (100.0, 200.0, 600.0)]
    df = spark.createDataFrame(
        [(c, y, "000001", com, f, p, None, u, None, "cat") for c, y, com, f, p, u in rows], RECORDS
    )
    # A local list is sliced across partitions, so the group is aggregated in parts.
    assert df.select(F.spark_partition_id()).distinct().count() >= 2
    assert T.avg_price_by_commodity_year(df).first().avg_price == 300.0


def test_occurrences_no_match_gives_no_row_and_extra_fields_count(spark):
    lines = lines_table(spark, ["Chile;2016;01;Tea;Export;5;1;kg;1;food"])
    assert L.value_occurrence_report(lines).count() == 0
    lines = lines_table(spark, ["Chile;2016;01;Tea;Export;5;1;kg;1;food;Brazil", "Brazil;Brazil"])
    assert L.value_occurrence_report(lines).first().occurrences == 3
    records = _records(spark, [("Chile", "2016", "Tea", "Export", 5.0, "kg")])
    assert T.value_occurrences(records).count() == 0


def test_floored_maximum_ignores_nan_and_negatives(spark):
    nan = float("nan")
    records = _records(
        spark,
        [
            ("C", "2016", "A", "Export", nan, "kg"),
            ("C", "2016", "A", "Export", 3.0, "kg"),
            ("C", "2016", "B", "Export", nan, "kg"),
            ("C", "2016", "D", "Export", -5.0, "kg"),
            ("C", "2016", "E", "Export", float("inf"), "kg"),
            ("C", "2016", "E", "Export", 1.0, "kg"),
            ("C", "2016", "F", "Export", -0.0, "kg"),
        ],
        partitions=3,
    )
    got = {r.commodity: r.max_price for r in T.max_price_by_commodity_unit_year(records).collect()}
    assert got == {"A": 3.0, "B": 0.0, "D": 0.0, "E": float("inf"), "F": 0.0}


def test_keys_that_render_to_the_same_label_stay_apart(spark):
    records = _records(
        spark,
        [("C", "2016", "a - b", "Export", 1.0, "c"), ("C", "2016", "a", "Export", 2.0, "b - c")],
    )
    assert T.max_price_by_commodity_unit_year(records).count() == 2
    reports = T.typed_trade_reports(records).where(F.col("report") == "max_price").collect()
    assert sorted(r.value for r in reports) == [1.0, 2.0]
    assert len({r.label for r in reports}) == 1


def test_header_only_file_gives_no_report_rows(spark):
    lines = lines_table(spark, ["country;year"])
    assert L.all_trade_reports(lines).count() == 0
    assert L.rejected_lines(lines).count() == 0
    assert L.header_lines(lines).count() == 1


def test_null_lines_are_rejected_not_fatal(spark):
    df = spark.createDataFrame(
        [("f", 0, None), ("f", 1, "Brazil;2016;01;Tea;Export;5;1;kg;1;food")],
        "source_file string, byte_offset long, line string",
    )
    rejected = {(r.byte_offset, r.reason) for r in L.rejected_lines(df).collect()}
    assert rejected == {(0, "missing_field")}
    assert L.yearly_transaction_report(df).collect()[0].transactions == 1


def test_flow_share_and_world_ratio_edges(spark):
    records = _records(
        spark,
        [
            ("Brazil", "2016", "A", "Export", 0.0, "kg"),
            ("Chile", "2016", "A", "Import", 0.0, "kg"),
            ("Brazil", "2016", "B", "Export", float("nan"), "kg"),
            ("Chile", "2016", "C", "Export", 4.0, "kg"),
        ],
    )
    ratios = {r.commodity: r.ratio for r in T.country_export_vs_world_mean(records).collect()}
    assert ratios["A"] is None
    assert ratios["B"] != ratios["B"]
    assert "C" not in ratios
    shares = {r.flow: r.share for r in T.flow_share_by_year(records).collect()}
    assert shares == {"Export": 0.75, "Import": 0.25}
