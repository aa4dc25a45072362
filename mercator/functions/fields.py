"""Splitting delimited trade lines into fields, as column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..layout import HEADER_TOKEN, SEPARATOR


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line) -> Column:
    """Split a line on every ``;`` into an ``array<string>``.

    Quotes are ordinary characters, leading and inner empty fields are kept and
    trailing empty fields are dropped. A blank line gives one empty field, a line
    of separators alone none. Text is kept byte for byte.
    """
    text = _col(line)
    kept = F.rtrim(text, F.lit(SEPARATOR))
    only_separators = (kept == "") & (text != "")
    return F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(kept, SEPARATOR))


def field(fields, index: int) -> Column:
    """Field ``index`` (zero-based) of a split line, or null when the line is shorter."""
    return F.get(_col(fields), index)


def has_field(fields, index: int) -> Column:
    """True when the split line has a field at ``index``."""
    return F.size(_col(fields)) > index


def is_header(fields) -> Column:
    """True for a header line: field 1 exists and equals ``year`` exactly."""
    return F.coalesce(field(fields, 1) == F.lit(HEADER_TOKEN), F.lit(False))
