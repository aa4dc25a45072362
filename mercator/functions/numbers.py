"""Parsing trade values written as text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A trade value, once leading and trailing spaces are removed: an optional sign,
# digits with an optional point and fraction (at least one digit in all), an
# optional exponent; or NaN; or Infinity with an optional sign.
NUMBER_PATTERN = r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text) -> Column:
    """True when ``text`` is a trade value; false for null, empty or malformed text."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_PATTERN), F.lit(False))


def parse_number(text) -> Column:
    """The double written in ``text``, or null when it is not a trade value.

    The grammar check comes first because Spark's cast alone would also accept
    forms such as ``1d`` or hexadecimal floats.
    """
    trimmed = F.trim(_col(text))
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


# Any written form of a double: NaN and Infinity with an optional sign, decimal numbers, and hexadecimal
# ones with a binary exponent; the last two may end in a type letter.
ANY_NUMBER_PATTERN = (
    r"^[+-]?(?:NaN|Infinity|(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+)[dDfF]?)\z"
)
_BLANKS = "".join(map(chr, range(33)))


def parse_any_number(text) -> Column:
    """The double written in ``text`` in any form that Java programs read, or null.

    Spaces, tabs and control characters around it are ignored. ``1d`` is 1.0,
    ``0x1.8p3`` is 12.0 and ``-NaN`` is NaN.
    """
    trimmed = F.trim(_col(text), F.lit(_BLANKS))
    unsigned = F.when(trimmed.endswith("NaN"), F.lit("NaN")).otherwise(trimmed)
    return F.when(trimmed.rlike(ANY_NUMBER_PATTERN), unsigned.try_cast("double"))
