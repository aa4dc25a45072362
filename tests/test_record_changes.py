"""Price indices, export opportunities, repaired lines, record histories and corrected totals."""

import math
import random

import pytest

from mercator import jobs
from mercator.layout import TRADE_LINES_SCHEMA, TRADE_RECORDS_SCHEMA
from mercator.plans import repairs, trade_indices
from mercator.sinks import trade_history

from .compare import data_dir


def _records(spark, rows):
    """Records (country, year, commodity, price, weight) of exports."""
    usual = [(c, y, "1", g, "Export", p, w, "u", 1.0, "c") for c, y, g, p, w in rows]
    return spark.createDataFrame(usual, TRADE_RECORDS_SCHEMA)


def test_price_index_separates_price_from_volume(spark):
    years = [("2010", 10.0, 1.0), ("2011", 40.0, 2.0), ("2012", 20.0, 2.0), ("2014", 5.0, 1.0), ("2015", 10.0, 1.0), ("15", 1.0, 1.0)]
    records = _records(spark, [("A", y, "tea", p, w) for y, p, w in years] + [("A", "2011", "new", 99.0, 1.0)])
    found = {r.year: tuple(r)[3:] for r in trade_indices.trade_price_index(records).collect()}
    expected = {
        "2010": (0, None, None, 100.0), "2011": (1, 2.0, 2.0, 200.0), "2012": (1, 0.5, 1.0, 100.0),
        "2014": (0, None, None, 100.0), "2015": (1, 2.0, 1.0, 200.0), "15": (0, None, None, 100.0),
    }
    assert found.keys() == expected.keys()
    assert all(found[y] == pytest.approx(expected[y]) for y in found)


def test_opportunities_do_not_depend_on_blocks_or_currency(spark):
    rng = random.Random(3)
    rows = [(f"c{rng.randrange(9)}", "2010", f"g{rng.randrange(40)}", rng.lognormvariate(0, 2), 1.0) for _ in range(300)]

    def found(factor, blocks):
        records = _records(spark, [(c, y, g, p * factor, w) for c, y, g, p, w in rows])
        return {(r.country, r.commodity): r for r in trade_indices.export_opportunities(records, blocks).collect()}

    one = found(1.0, 1)
    for factor, blocks in ((1.0, 64), (1024.0, 3)):
        other = found(factor, blocks)
        assert other.keys() == one.keys()
        for key, row in one.items():
            assert math.isclose(other[key].density, row.density, abs_tol=1e-12) and 0 <= row.density <= 1
            assert math.isclose(other[key].exported, row.exported * factor) and other[key].competitors == row.competitors


def test_repairs(spark, scratch):
    # Damaged lines made up for this test.
    cases = {
        'A;2010;1;"tea; green";Export;7;1;u;2;c': (True, None, "tea; green", 7.0, "c"),
        "A;2010;1;tea;Export; -1,5 ;1": (True, None, "tea", -1.5, None),
        'A;2010;1;"a"b;c";Export;"1,25"': (True, None, 'a"b;c', 1.25, None),
        'A;2010;1;"tea;Export;1,5': (True, None, '"tea', 1.5, None),
        "A;2010;1;tea;Export;1,500;1": (False, "bad_price", None, None, None),
        "A;2010;1;tea;Export;;1": (False, "bad_price", None, None, None),
        'A;2010;1;"tea;Export;5";;': (False, "missing_field", None, None, None),
        'A;2010;1;tea;Export;"";""': (False, "missing_field", None, None, None),
        "": (False, "missing_field", None, None, None),
        ";;;;;;;": (False, "missing_field", None, None, None),
    }
    fine = ["A;2010;1;tea;Export;5", "country;year;x"]
    lines = spark.createDataFrame([("f", i, line) for i, line in enumerate([*cases, *fine])], TRADE_LINES_SCHEMA)
    repaired = repairs.repair_rejected_lines(lines)
    assert {r.line: (r.mended, r.reason, r.commodity, r.price, r.category) for r in repaired.collect()} == cases
    repairs.write_repaired_trades(lines, repaired, f"{scratch}/trades")
    assert sorted(r.price for r in spark.read.parquet(f"{scratch}/trades/records").collect()) == [-1.5, 1.25, 1.5, 5.0, 7.0]
    assert spark.read.parquet(f"{scratch}/trades/rejected").count() == 6


@pytest.mark.parametrize("stretch", [1, 3, 1 << 20])
def test_history_in_any_order_of_arrival(spark, scratch, monkeypatch, stretch):
    monkeypatch.setattr(trade_history, "STRETCH", stretch)
    prices = ["1", "1", "2", "1", "NaN", "NaN", "0.0", "-0.0", "3"]
    feed = spark.createDataFrame([(i, f"A;2010;1;tea;Export;{p}") for i, p in enumerate(prices)], "feed_offset long, line string")
    files = spark.createDataFrame([("a", 0, "A;2010;1;tea;Export;1"), ("a", 50, "A;2010;1"), ("a", 60, "x;year")], TRADE_LINES_SCHEMA)
    path = f"{scratch}/history"
    for rows in (feed.where("feed_offset % 2 = 1"), feed, files, feed, files):
        trade_history.add_to_history(rows, path)
    found = sorted(trade_history.read_history(spark, path).collect(), key=lambda r: r.version)
    assert [(r.version, str(abs(r.price)), r.feed_offset, r.copies) for r in found] == [
        (1, "1.0", None, 3), (2, "2.0", 2, 1), (3, "1.0", 3, 1), (4, "nan", 4, 2), (5, "0.0", 6, 2), (6, "3.0", 8, 1),
    ]
    assert [r.is_current for r in found] == [False] * 5 + [True] and (found[0].source_file, found[0].byte_offset) == ("a", 0)


def test_current_versions_are_the_merged_table(spark):
    tables = data_dir("sf0.001")
    key = ["country", "year", "commodity_code", "flow", "commodity", "price", "weight_kg", "unit_type", "quantity", "category"]
    current = jobs.trade_record_history(spark, tables).where("is_current").select(key)
    merged = jobs.merge_feed_into_trades(spark, tables).select(key)
    assert current.count() == merged.count() and current.exceptAll(merged).count() == 0


def test_empty_tables(spark):
    assert trade_indices.trade_price_index(_records(spark, [])).count() == 0
    assert trade_indices.export_opportunities(_records(spark, [])).count() == 0
    assert repairs.repair_rejected_lines(spark.createDataFrame([], TRADE_LINES_SCHEMA)).count() == 0
