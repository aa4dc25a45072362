import os
import random

from mercator.operators.ordering import number_in_order
from mercator.operators.ranking import top_with_ties


def test_number_in_order_matches_a_sorted_enumeration(spark):
    rnd = random.Random(3)
    alphabet = ["a", "b", "B", " ", "-", "é", "Ø", "(", "\t", "1"]
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 6))) for _ in range(2000)]
    texts += texts[:50]  # ties
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(7)
    rows = number_in_order(df, "text").collect()
    expected = sorted(texts, key=lambda t: t.encode("utf-8"))
    assert sorted((r.line_no, r.text) for r in rows) == list(enumerate(expected, start=1))


def test_number_in_order_of_nothing_is_empty(spark):
    df = spark.createDataFrame([], "text string")
    assert number_in_order(df, "text").count() == 0


def test_top_with_ties_keeps_ties_and_ignores_nan(spark):
    rows = [
        ("Export", "a", 5.0),
        ("Export", "b", 5.0),
        ("Export", "c", 1.0),
        ("Import", "d", float("nan")),
        ("Import", "e", -2.0),
        ("Re-Export", "f", float("nan")),
        (None, "g", 3.0),
    ]
    df = spark.createDataFrame(rows, "flow string, commodity string, total double")
    got = sorted((r.flow or "", r.commodity) for r in top_with_ties(df, ["flow"], "total").collect())
    assert got == [("", "g"), ("Export", "a"), ("Export", "b"), ("Import", "e")]
