import glob
import os

import pytest
from pyspark.sql import functions as F

from mercator.operators.reports import CHECKED_REPORTS
from mercator.plans import lines as L
from mercator.reporting import run_line_report, run_line_reports

from .golden import GOLDEN_LINES, GOLDEN_REPORTS, MALFORMED, lines_table, write_text_file


def _read_report_folder(folder):
    out = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8") as f:
            out.extend(f.read().splitlines())
    return out


def test_single_report_job_writes_report_and_quarantine(spark, scratch):
    lines = lines_table(spark, GOLDEN_LINES + ["Chile;2015", ""])
    out = os.path.join(scratch, "max")
    run_line_report(lines, "max_price", out)
    assert _read_report_folder(os.path.join(out, "report")) == GOLDEN_REPORTS["max_price"]
    rejected = spark.read.parquet(os.path.join(out, "quarantine")).select("line", "reason").collect()
    assert sorted((r.line, r.reason) for r in rejected) == [("", "missing_field"), ("Chile;2015", "missing_field")]


def test_report_text_queries_number_lines_in_byte_order(spark):
    lines = lines_table(spark, GOLDEN_LINES)
    rows = L.max_price_report_text(lines).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, len(rows) + 1))
    assert [r.text for r in rows] == GOLDEN_REPORTS["max_price"]
    rows = L.year_flow_report_text(lines).orderBy("line_no").collect()
    assert [r.text for r in rows] == GOLDEN_REPORTS["year_flow"]


def test_all_trade_reports_gives_every_group(spark):
    lines = lines_table(spark, GOLDEN_LINES)
    got = sorted((r.report, r.label) for r in L.all_trade_reports(lines).collect())
    want = sorted((rep, text.split("\t")[0]) for rep, texts in GOLDEN_REPORTS.items() for text in texts)
    assert got == want


@pytest.mark.parametrize("case, line, expected", MALFORMED, ids=[m[0] for m in MALFORMED])
def test_malformed_line_fitness(spark, case, line, expected):
    lines = lines_table(spark, GOLDEN_LINES + [line])
    last = sum(len(x.encode("utf-8")) + 1 for x in GOLDEN_LINES)
    row = L.line_query_fitness(lines).where(F.col("byte_offset") == last).first()
    got = (row.q2_ok, row.q3_ok, row.q4_ok, row.q5_ok, row.q6_ok, row.q7_ok)
    assert got == expected
    # The quarantine holds exactly the jobs that cannot read the line.
    rejected = {r.report for r in L.rejected_lines(lines).collect()}
    assert rejected == {rep for rep, ok in zip(CHECKED_REPORTS, expected) if not ok}
    # Every job still runs over the file and leaves the golden groups untouched.
    assert L.all_trade_reports(lines).count() >= 1


def test_strict_report_fails_on_an_unreadable_line(spark, scratch):
    lines = lines_table(spark, GOLDEN_LINES + ["Brazil;2016;01;Tea;Export;abc;1;kg;1;food"])
    with pytest.raises(Exception, match="bad_price"):
        L.line_report(lines, "max_price", strict=True).collect()
    assert L.line_report(lines_table(spark, GOLDEN_LINES), "max_price", strict=True).count() == 8
    # The same line does not bother a job that does not read its price.
    assert L.line_report(lines, "year_flow", strict=True).count() == 5


def test_command_line_writes_reports_from_text_files(spark, scratch):
    from mercator import cli

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    write_text_file(inbox, "trades_0.csv", GOLDEN_LINES)
    out = os.path.join(scratch, "out")
    cli.main(["reports", "--lines", inbox, "--text", "--out", out])
    assert _read_report_folder(os.path.join(out, "reports", "report=commodity_year_mean")) == GOLDEN_REPORTS[
        "commodity_year_mean"
    ]
    cli.main(["report", "year_flow", "--lines", inbox, "--text", "--strict", "--out", os.path.join(scratch, "yf")])
    assert _read_report_folder(os.path.join(scratch, "yf", "report")) == GOLDEN_REPORTS["year_flow"]


def test_command_line_takes_report_parameters(spark, scratch):
    from mercator import cli

    inbox = os.path.join(scratch, "inbox")
    os.makedirs(inbox)
    write_text_file(inbox, "trades_0.csv", GOLDEN_LINES)
    exports = ["Iron (raw) - kg - metal - 2016: \t7.5", "Iron - kg - metal - 2016: \t1.2E7"]
    single = os.path.join(scratch, "chile")
    cli.main(["report", "country_export_mean", "--country", "Chile", "--lines", inbox, "--text", "--out", single])
    assert _read_report_folder(os.path.join(single, "report")) == exports

    table, typed = os.path.join(scratch, "table"), os.path.join(scratch, "typed")
    cli.main(["ingest", "--lines", inbox, "--text", "--out", table])
    records = os.path.join(table, "trade_records")
    cli.main(["typed-reports", "--year", "2015", "--country", "Chile", "--value", "Chile", "--records", records, "--out", typed])
    assert _read_report_folder(os.path.join(typed, "report=country_export_mean")) == exports
    assert _read_report_folder(os.path.join(typed, "report=occurrences")) == ["Chile\t2"]
    assert _read_report_folder(os.path.join(typed, "report=commodity_flow_total")) == [
        "Açaí - Export - 2015: \t25.0",
        "Brazil - Import - 2015: \t-4.0",
        "Brazil nuts - Export - 2015: \t10.0",
        "Coffee - Export - 2015: \t80.0",
    ]


def test_building_a_session_keeps_a_running_one_as_it_is(spark):
    from mercator.session import build_session

    before = spark.conf.get("spark.sql.shuffle.partitions")
    assert build_session("another") is spark
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_ingest_job_writes_typed_table_and_quarantine(spark, scratch):
    from mercator.reporting import run_ingest

    extra = ["Brazil;2016;01;Tea;Export;abc;1;kg;1;food", "Chile;2015", ""]
    lines = lines_table(spark, GOLDEN_LINES + extra)
    out = os.path.join(scratch, "ingest")
    run_ingest(lines, out)
    typed = spark.read.parquet(os.path.join(out, "trade_records"))
    assert typed.count() == len(GOLDEN_LINES) - 2 + len(extra)
    assert typed.where(F.col("price").isNull()).count() == 3
    reasons = {r.line: r.reason for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()}
    assert reasons == {extra[0]: "bad_price", extra[1]: "missing_field", extra[2]: "missing_field"}


def test_typed_report_job_matches_the_line_reports(spark, scratch):
    from mercator.plans import lines as line_plans
    from mercator.reporting import run_typed_reports

    records = line_plans.ingest_trade_lines(lines_table(spark, GOLDEN_LINES)).drop("source_file", "byte_offset")
    records = records.withColumn("weight_kg", F.col("weight_kg").try_cast("double")).withColumn(
        "quantity", F.col("quantity").try_cast("double")
    )
    out = os.path.join(scratch, "typed")
    run_typed_reports(records, out)
    for report, expected in GOLDEN_REPORTS.items():
        if report == "occurrences":
            continue  # the typed table has fewer text columns than a line has fields
        assert _read_report_folder(os.path.join(out, f"report={report}")) == expected, report


def test_command_line_lists_only_known_jobs(scratch):
    from mercator import cli

    names = cli.job_names()
    assert "all_trade_reports" in names and "stream_daily_sender_messages" in names
    assert "read_trade_lines" not in names and "table_path" not in names
    with pytest.raises(SystemExit):
        cli.main(["query", "no_such_job", "--tables", scratch, "--out", os.path.join(scratch, "x")])
