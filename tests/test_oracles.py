"""Every query against its result stated in SQL and run on DuckDB, over the shared test tables."""

import math

import duckdb
import pytest
from mercator.plans import quality as Q
from mercator.plans import typed as T

from .compare import compare_with_sql, data_dir


def test_late_messages_across_many_offset_buckets(spark):
    from mercator.sources.tables import read_trade_feed, table_path

    tables = data_dir("sf0.01")
    feed = read_trade_feed(spark, table_path(tables, "trade_feed"))
    small_buckets = Q.late_feed_messages(feed, bucket=37)
    assert compare_with_sql(small_buckets, Q.LATE_FEED_MESSAGES_SQL, tables) == []
