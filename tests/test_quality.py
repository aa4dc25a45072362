"""Data quality checks on rows written by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from mercator.plans import quality as Q

# Made-up lines: a repeated record, a repeated header, repeated blanks and a record of its own.
LINES = [
    ("b.csv", 0, "country;year;code"),
    ("b.csv", 18, "Peru;2016;01"),
    ("a.csv", 0, "country;year;code"),
    ("a.csv", 18, "Peru;2016;01"),
    ("a.csv", 31, ""),
    ("a.csv", 32, ""),
    ("a.csv", 33, "Peru;2016;01"),
    ("c.csv", 0, "Peru;2016;02"),
    ("c.csv", 13, None),
]


@pytest.mark.parametrize("same_fingerprint", [False, True])
def test_redelivered_lines_name_the_first_copy(spark, monkeypatch, same_fingerprint):
    if same_fingerprint:
        monkeypatch.setattr(F, "xxhash64", lambda *columns: F.lit(3).cast("long"))
    found = Q.redelivered_lines(spark.createDataFrame(LINES, "source_file string, byte_offset long, line string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("a.csv", 33, "Peru;2016;01", "a.csv", 18),
        ("b.csv", 18, "Peru;2016;01", "a.csv", 18),
    ]


def test_a_line_that_is_most_of_the_table(spark):
    lines = spark.range(0, 300_000, 1, 8).select(
        F.lit("a.csv").alias("source_file"),
        F.col("id").alias("byte_offset"),
        F.when(F.col("id") % 3 < 2, "Peru;2016;01").otherwise(F.concat(F.lit("Peru;2016;x"), "id")).alias("line"),
    )
    found = Q.redelivered_lines(lines)
    assert found.agg(F.count("*"), F.min("byte_offset"), F.max("first_byte_offset")).first()[:] == (199_999, 1, 0)


def _feed(spark):
    stamps = [(0, "x;2016", 10), (1, "y;2016", 30), (2, "x;2016", 25), (3, "z;2016", 40), (4, "x;2016", 41)]
    rows = [(n, datetime(2026, 1, 5, 0, 0, second), "gw-01", line) for n, line, second in stamps]
    return spark.createDataFrame(rows, "feed_offset long, received_at timestamp, sender string, line string")


def test_resends_measure_the_delay_since_the_first(spark):
    found = Q.feed_resends(_feed(spark)).select("feed_offset", "first_feed_offset", "delay_seconds").collect()
    assert sorted(tuple(r) for r in found) == [(2, 0, 15.0), (4, 0, 31.0)]


@pytest.mark.parametrize("bucket", [2, 100])
def test_late_messages_lag_the_latest_before_them(spark, bucket):
    found = Q.late_feed_messages(_feed(spark), bucket).select("feed_offset", "lateness_seconds").collect()
    assert [tuple(r) for r in found] == [(2, 5.0)]


def test_codes_with_several_descriptions(spark):
    rows = [("01", "Tea"), ("01", "Tea"), ("01", "Tea "), ("02", "Iron"), (None, "Tea"), (None, "Iron")]
    found = Q.commodity_code_descriptions(spark.createDataFrame(rows, "commodity_code string, commodity string"))
    assert sorted(tuple(r) for r in found.collect()) == [("01", "Tea", 2, 2), ("01", "Tea ", 2, 1)]
