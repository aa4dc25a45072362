"""Reading the trade tables stored as Parquet."""

from pyspark.sql import DataFrame, SparkSession

from ..layout import TRADE_FEED_SCHEMA, TRADE_LINES_SCHEMA, TRADE_RECORDS_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of ``<name>.parquet`` tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_trade_records(spark: SparkSession, path: str) -> DataFrame:
    """The typed trade table: one row per trade record."""
    return spark.read.schema(TRADE_RECORDS_SCHEMA).parquet(path)


def read_trade_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of delivered files with their file and byte position."""
    return spark.read.schema(TRADE_LINES_SCHEMA).parquet(path)


def read_trade_feed(spark: SparkSession, path: str) -> DataFrame:
    """The message feed as a batch table."""
    return spark.read.schema(TRADE_FEED_SCHEMA).parquet(path)
