"""Report jobs that write their outputs: sorted text report folders, the
quarantine of rejected lines, and the typed trade table.

Output folders must not exist yet; a job never replaces earlier results.
"""

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .layout import DEFAULT_VALUE
from .operators.reports import REPORTS_BY_NAME, LineChecks, quarantine_rows
from .plans import lines as line_queries
from .plans import typed as typed_queries
from .sinks.reports import write_quarantine, write_report, write_reports

# Report names a single report job accepts.
LINE_REPORTS = tuple(REPORTS_BY_NAME)


def run_line_reports(lines: DataFrame, out_dir: str, **params) -> None:
    """All seven reports and their quarantine from one read of the lines.

    Writes ``out_dir/reports/report=<name>`` (text, ``label<TAB>value`` in label
    order) and ``out_dir/quarantine/report=<name>`` (rejected lines with file,
    position and reason). The aggregated groups, which are far smaller than
    the input, are kept on executors between the two writes.
    """
    groups = line_queries.all_report_groups(lines, with_quarantine=True, **params)
    groups = groups.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_reports(groups, os.path.join(out_dir, "reports"))
        write_quarantine(quarantine_rows(groups), os.path.join(out_dir, "quarantine"))
    finally:
        groups.unpersist()


def run_line_report(
    lines: DataFrame, report: str, out_dir: str, strict: bool = False, value: str = DEFAULT_VALUE, **params
) -> None:
    """One report job over raw lines: its text report folder and its quarantine.

    With ``strict`` the job fails on the first line the report cannot read
    and writes no quarantine. ``value`` is what the occurrence report counts;
    ``params`` (``year``, ``country``, ``flow``) select the lines of the others.
    """
    if report == "occurrences":
        groups = line_queries.value_occurrence_report(lines, value)
    else:
        groups = line_queries.line_report(lines, report, strict=strict, **params)
        spec = REPORTS_BY_NAME[report]
        groups = groups.select(*spec.keys, spec.value_column)
    write_report(groups, report, os.path.join(out_dir, "report"))
    if report != "occurrences" and not strict:
        checks = LineChecks(**params)
        rejected = line_queries.rejected_lines(lines, checks.year, checks.country, checks.flow)
        write_quarantine(rejected.where(F.col("report") == report), os.path.join(out_dir, "quarantine"))


def run_validation(lines: DataFrame, out_dir: str, **params) -> None:
    """Check every line and file before reports are published.

    Writes ``out_dir/fitness`` (per line, which report jobs can read it) and
    ``out_dir/files`` (per delivered file: lines, headers, blank, short and
    bad-price lines, lines some report rejects, and size in bytes).
    """
    checks = LineChecks(**params)
    args = (checks.year, checks.country, checks.flow)
    line_queries.line_query_fitness(lines, *args).write.parquet(os.path.join(out_dir, "fitness"))
    line_queries.file_quality_summary(lines, *args).write.parquet(os.path.join(out_dir, "files"))


def run_typed_reports(records: DataFrame, out_dir: str, **params) -> None:
    """All seven reports from the typed table in one read, as text report folders."""
    write_reports(typed_queries.typed_report_groups(records, **params), out_dir)


def run_ingest(lines: DataFrame, out_dir: str) -> None:
    """Write the typed trade table and the quarantine of lines it cannot hold whole."""
    line_queries.ingest_trade_lines(lines).write.parquet(os.path.join(out_dir, "trade_records"))
    line_queries.ingest_quarantine(lines).write.parquet(os.path.join(out_dir, "quarantine"))
