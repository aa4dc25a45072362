import contextlib
import io
import math
import random
import struct

import duckdb
import pytest
from pyspark.sql import functions as F

from mercator.functions import is_number_text, parse_number, split_fields
from mercator.plans import lines as line_queries


@pytest.mark.parametrize(
    "line, fields",
    [
        ("a;;b;;", ["a", "", "b"]),
        ("", [""]),
        (";a", ["", "a"]),
        ('Brazil;2016;"Tea; green";x', ["Brazil", "2016", '"Tea', ' green"', "x"]),
        ("a;b\r", ["a", "b\r"]),
        (" São ; Açaí ", [" São ", " Açaí "]),
    ],
)
def test_split_keeps_inner_and_drops_trailing_empty_fields(spark, line, fields):
    row = spark.createDataFrame([(line,)], "line string").select(split_fields("line").alias("f")).first()
    assert row.f == fields


NUMBER_CASES = [
    (" 12", True, 12.0),
    ("3.4E6", True, 3400000.0),
    ("-0.0", True, -0.0),
    ("+5", True, 5.0),
    ("1.", True, 1.0),
    (".5", True, 0.5),
    ("1e-3", True, 0.001),
    ("NaN", True, float("nan")),
    ("Infinity", True, float("inf")),
    ("1e400", True, float("inf")),
    ("-1e400", True, float("-inf")),
    ("1e-400", True, 0.0),
    ("00012", True, 12.0),
    ("+.5e-3", True, 0.0005),
    ("-Infinity", True, float("-inf")),
    ("", False, None),
    ("1,5", False, None),
    ("abc", False, None),
    ("n/a", False, None),
    ("12.3.4", False, None),
    ("price", False, None),
    ("1d", False, None),
    ("0x1p3", False, None),
    (".", False, None),
    ("1e", False, None),
    ("12\n", False, None),
    (None, False, None),
]


def test_number_grammar_and_values(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in NUMBER_CASES], "t string")
    rows = df.select("t", is_number_text("t").alias("ok"), parse_number("t").alias("v")).collect()
    for row, (text, ok, value) in zip(rows, NUMBER_CASES):
        assert row.t == text
        assert row.ok is ok, text
        if value is None:
            assert row.v is None, text
        elif math.isnan(value):
            assert math.isnan(row.v)
        else:
            assert row.v == value and math.copysign(1, row.v) == math.copysign(1, value), text


def _shortest_digits(x: float) -> int:
    mantissa = repr(abs(x)).split("e")[0].replace(".", "").strip("0")
    return len(mantissa) or 1


def test_pushed_filters_do_not_copy_the_split(spark):
    from mercator.operators.parsing import parse_trade_lines

    df = spark.createDataFrame([("a;2016;x",)], "line string")
    plan = parse_trade_lines(df).where("field_count > 1 AND NOT is_header").select(F.col("year"))
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        plan.explain("extended")
    optimized = out.getvalue().split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("split(") == 1


def test_a_line_of_separators_has_no_fields(spark):
    cases = {"": [""], ";": [], ";;;": [], "a;;b;;": ["a", "", "b"], ";a": ["", "a"], " ;": [" "]}
    rows = spark.createDataFrame([("f", i, line) for i, line in enumerate(cases)], "source_file string, byte_offset long, line string")
    found = line_queries.split_trade_lines(rows).orderBy("byte_offset").collect()
    assert [r.fields for r in found] == list(cases.values())
    typed = line_queries.ingest_trade_lines(rows.where("line = ';;;'")).first()
    assert typed.country is None
    assert line_queries.line_query_fitness(rows.where("line = ';'")).first().field_count == 0


def test_numbers_in_any_written_form(spark):
    cases = {
        "1d": 1.0, "2.5F": 2.5, "0x1.8p3": 12.0, "-0X.8P1f": -1.0, "\t7.5": 7.5, "\x00 3 \x1f": 3.0, "+Infinity": math.inf,
        "1e400": math.inf, ".5": 0.5, "5.": 5.0, "-NaN": math.nan, "NaN": math.nan, "": None, "1,5": None, "abc": None,
        "nan": None, "12.3.4": None, "0x1.8": None, "0xp1": None, "NaNd": None, "Infinityf": None, "1 d": None, "\u00a07": None, "inf": None,
    }
    lines = [("f", i, f"a;b;c;d;e;{text};x") for i, text in enumerate(cases)]
    rows = spark.createDataFrame(lines, "source_file string, byte_offset long, line string")
    found = line_queries.parse_price_field(rows).orderBy("byte_offset").collect()
    for row, (text, number) in zip(found, cases.items(), strict=True):
        assert row.price_text == text and row.ok == (number is not None)
        assert row.price == number or (row.price != row.price and number != number), text
    con = duckdb.connect()
    con.execute("CREATE TABLE trade_lines (source_file VARCHAR, byte_offset BIGINT, line VARCHAR)")
    con.executemany("INSERT INTO trade_lines VALUES (?, ?, ?)", lines)
    stated = con.execute(line_queries.PARSE_PRICE_FIELD_SQL + " ORDER BY byte_offset").fetchall()
    assert [repr(r[3]) for r in stated if "400" not in r[2]] == [repr(r.price) for r in found if "400" not in r.price_text]
