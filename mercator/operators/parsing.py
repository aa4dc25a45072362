"""Turning delimited trade lines into named, typed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.fields import field, is_header, split_fields
from ..functions.numbers import is_number_text
from ..layout import FIELD_POSITIONS

# Columns added by parse_trade_lines.
PARSED_COLUMNS = (
    "fields",
    "field_count",
    "is_header",
    *[name if name != "price" else "price_text" for name in FIELD_POSITIONS],
    "price_ok",
    "price",
)


def parse_trade_lines(df: DataFrame, line_col: str = "line", with_price: bool = True) -> DataFrame:
    """Add the parsed view of each line to ``df``, keeping its other columns.

    Adds ``fields`` (the split line), ``field_count`` (0 for a null line),
    ``is_header``, the ten named fields as text (null when the line is shorter,
    field 5 as ``price_text``) and, unless ``with_price`` is false,
    ``price_ok`` and ``price`` (the trade value, or null when field 5 is
    missing or not a number). Jobs that never read the price skip its number
    check and cast.

    The line is split once, and the parsed values come out of a one-row
    generator: filters written against them stay above it, instead of being
    pushed down as copies of the split and of the number check, one per
    predicate.
    """
    split = df.withColumn("_fields", split_fields(line_col))
    parts = [
        F.col("_fields").alias("fields"),
        F.coalesce(F.size("_fields"), F.lit(0)).alias("field_count"),
        is_header("_fields").alias("is_header"),
        *[
            field("_fields", pos).alias("price_text" if name == "price" else name)
            for name, pos in FIELD_POSITIONS.items()
        ],
    ]
    if with_price:
        price_field = field("_fields", FIELD_POSITIONS["price"])
        parts.append(is_number_text(price_field).alias("price_ok"))
        parts.append(F.trim(price_field).try_cast("double").alias("_price_cast"))
    rows = split.select(*[F.col(c) for c in df.columns], F.inline(F.array(F.struct(*parts))))
    if not with_price:
        return rows
    price = F.when(F.col("price_ok"), F.col("_price_cast")).alias("price")
    return rows.select(*[F.col(c) for c in rows.columns if c != "_price_cast"], price)
