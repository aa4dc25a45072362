"""Runnable jobs: each reads the trade tables from a folder of ``<name>.parquet``
tables and returns the query's result DataFrame.

These are the functions a scheduler or the command line calls; the query logic
itself lives in ``mercator.plans`` (batch) and ``mercator.streaming``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .layout import DEFAULT_COUNTRY
from .operators.medians import written
from .plans import cleaning, repairs, trade_analysis, trade_indices
from .plans import lines as L
from .plans import quality as Q
from .plans import typed as T
from .session import work_dir
from .sinks.current_trades import merge_trade_lines, read_current_trades
from .sinks.trade_history import add_to_history, read_history
from .sources.streams import read_feed_stream
from .sources.tables import read_trade_feed, read_trade_lines, read_trade_records, table_path
from .streaming.feed import (
    CURRENT_TOTALS_SCHEMA,
    DAILY_SENDER_SCHEMA,
    FITNESS_SCHEMA,
    INGEST_SCHEMA,
    REPORT_SCHEMAS,
    start_feed_current_totals,
    start_feed_daily_senders,
    start_feed_fitness,
    start_feed_history,
    start_feed_ingest,
    start_feed_merge,
    start_feed_report,
)
from .streaming.runs import AVAILABLE_NOW


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trade_records(spark, table_path(tables_dir, "trade_records"))


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_trade_lines(spark, table_path(tables_dir, "trade_lines"))


# Typed trade table.


def value_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.value_occurrences(_records(spark, tables_dir))


def transactions_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.transactions_by_year(_records(spark, tables_dir))


def total_by_commodity_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.total_by_commodity_flow(_records(spark, tables_dir))


def avg_price_by_commodity_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.avg_price_by_commodity_year(_records(spark, tables_dir))


def avg_price_for_country_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.avg_price_for_country_flow(_records(spark, tables_dir))


def max_price_by_commodity_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.max_price_by_commodity_unit_year(_records(spark, tables_dir))


def transactions_by_year_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.transactions_by_year_flow(_records(spark, tables_dir))


def trades_in_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trades_in_year(_records(spark, tables_dir))


def trades_for_country_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.trades_for_country_flow(_records(spark, tables_dir))


def value_matches_by_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.value_matches_by_column(_records(spark, tables_dir))


def top_commodity_per_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.top_commodity_per_flow(_records(spark, tables_dir))


def top_priced_commodity_per_unit_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.top_priced_commodity_per_unit_year(_records(spark, tables_dir))


def commodity_year_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.commodity_year_price_stats(_records(spark, tables_dir))


def flow_share_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.flow_share_by_year(_records(spark, tables_dir))


def country_export_vs_world_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.country_export_vs_world_mean(_records(spark, tables_dir))


def country_flow_year_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.country_flow_year_summary(_records(spark, tables_dir))


def render_price_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.render_price_text(_records(spark, tables_dir))


def typed_trade_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.typed_trade_reports(_records(spark, tables_dir))


# Raw delivered lines.


def split_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.split_trade_lines(_lines(spark, tables_dir))


def parse_price_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parse_price_field(_lines(spark, tables_dir))


def header_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.header_lines(_lines(spark, tables_dir))


def line_query_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.line_query_fitness(_lines(spark, tables_dir))


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.rejected_lines(_lines(spark, tables_dir))


def file_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_quality_summary(_lines(spark, tables_dir))


def ingest_trade_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.ingest_trade_lines(_lines(spark, tables_dir))


def field_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.field_value_counts(_lines(spark, tables_dir))


def value_occurrence_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.value_occurrence_report(_lines(spark, tables_dir))


def yearly_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.yearly_transaction_report(_lines(spark, tables_dir))


def commodity_flow_total_2016_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.commodity_flow_total_2016_report(_lines(spark, tables_dir))


def commodity_year_mean_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.commodity_year_mean_price_report(_lines(spark, tables_dir))


def country_export_mean_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.country_export_mean_price_report(_lines(spark, tables_dir))


def commodity_unit_year_max_price_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.commodity_unit_year_max_price_report(_lines(spark, tables_dir))


def year_flow_transaction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.year_flow_transaction_report(_lines(spark, tables_dir))


def all_trade_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.all_trade_reports(_lines(spark, tables_dir))


def max_price_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.max_price_report_text(_lines(spark, tables_dir))


def year_flow_report_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.year_flow_report_text(_lines(spark, tables_dir))


# The line feed as a stream. Each job processes every message available now
# in a fresh folder under the session's checkpoint folder, then returns the
# final result table.


def _feed_report(spark: SparkSession, tables_dir: str, report: str, name: str) -> DataFrame:
    out = work_dir(spark, name)
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    run = start_feed_report(feed, report, out, AVAILABLE_NOW)
    run.await_completion()
    return run.read_result(spark, REPORT_SCHEMAS[report])


def stream_yearly_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "yearly", "stream_yearly_transactions")


def stream_year_flow_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "year_flow", "stream_year_flow_transactions")


def stream_value_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "occurrences", "stream_value_occurrences")


def stream_commodity_year_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "commodity_year_mean", "stream_commodity_year_mean_price")


def stream_commodity_unit_year_max_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "max_price", "stream_commodity_unit_year_max_price")


def stream_commodity_flow_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "commodity_flow_total", "stream_commodity_flow_total")


def stream_country_export_mean_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _feed_report(spark, tables_dir, "country_export_mean", "stream_country_export_mean_price")


def stream_line_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_line_fitness")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    run = start_feed_fitness(feed, out, AVAILABLE_NOW)
    run.await_completion()
    return run.read_result(spark, FITNESS_SCHEMA)


def stream_ingest_feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_ingest_feed_lines")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    run = start_feed_ingest(feed, out, AVAILABLE_NOW)
    run.await_completion()
    return run.read_result(spark, INGEST_SCHEMA)


def stream_daily_sender_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_daily_sender_messages")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    run = start_feed_daily_senders(feed, out, AVAILABLE_NOW)
    run.await_completion()
    return run.read_result(spark, DAILY_SENDER_SCHEMA)


def stream_current_trade_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = work_dir(spark, "stream_current_trade_totals")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    run = start_feed_current_totals(feed, out, AVAILABLE_NOW)
    run.await_completion()
    return run.read_result(spark, CURRENT_TOTALS_SCHEMA)


# Data quality checks.


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.redelivered_lines(_lines(spark, tables_dir))


def feed_resends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.feed_resends(read_trade_feed(spark, table_path(tables_dir, "trade_feed")))


def late_feed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.late_feed_messages(read_trade_feed(spark, table_path(tables_dir, "trade_feed")))


def commodity_code_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.commodity_code_descriptions(_records(spark, tables_dir))


# Analyses of the typed trade table.


def export_specialisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_analysis.export_specialisation(_records(spark, tables_dir))


def country_export_fitness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_analysis.country_export_fitness(_records(spark, tables_dir))


def country_trade_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_analysis.country_trade_balance(_records(spark, tables_dir))


def declared_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_analysis.declared_total_check(_records(spark, tables_dir))


def unit_value_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_analysis.unit_value_outliers(_records(spark, tables_dir))


def trade_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_indices.trade_price_index(_records(spark, tables_dir))


def export_opportunities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return trade_indices.export_opportunities(_records(spark, tables_dir))


# Tables that are published.


def clean_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, cleaning.clean_trade_records(_records(spark, tables_dir)), "clean-trade-records")


def complete_trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return written(spark, cleaning.complete_trade_records(_records(spark, tables_dir)), "complete-trade-records")


def merge_feed_into_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all delivered files into a new trade table, then the feed's messages as they come."""
    out = work_dir(spark, "current-trades")
    merge_trade_lines(_lines(spark, tables_dir), f"{out}/table")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    start_feed_merge(feed, f"{out}/table", f"{out}/stream", AVAILABLE_NOW).await_completion()
    return read_current_trades(spark, f"{out}/table")


def trade_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the history of all delivered files, then add the feed's messages as they come."""
    out = work_dir(spark, "trade-history")
    add_to_history(_lines(spark, tables_dir), f"{out}/history")
    feed = read_feed_stream(spark, table_path(tables_dir, "trade_feed"))
    start_feed_history(feed, f"{out}/history", f"{out}/stream", AVAILABLE_NOW).await_completion()
    return read_history(spark, f"{out}/history")


def repair_rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the typed table with the mended records and the lines that stay out; return what became of each."""
    lines = _lines(spark, tables_dir)
    repaired = written(spark, repairs.repair_rejected_lines(lines), "repaired-lines")
    repairs.write_repaired_trades(lines, repaired, work_dir(spark, "repaired-trades"))
    return repaired.drop("line")


def requested_trade_reports(
    spark: SparkSession, tables_dir: str, value: str = "Export", year: str = "2014", flow: str = "Import", country: str = None
) -> DataFrame:
    """The three reports that take parameters, over the raw lines and the typed table: source, report, label, value.

    Without a ``country``, it is the busiest one besides the default reports' own.
    """
    records = _records(spark, tables_dir)
    country = country or T.busiest_country(records, besides=DEFAULT_COUNTRY) or DEFAULT_COUNTRY
    asked = {"value": value, "year": year, "flow": flow, "country": country}
    lines = L.all_trade_reports(_lines(spark, tables_dir), **asked).select(F.lit("lines").alias("source"), "*")
    typed = T.typed_trade_reports(records, **asked).select(F.lit("records").alias("source"), "*")
    return lines.unionByName(typed).where(F.col("report").isin(*L.REQUESTED_REPORTS))
