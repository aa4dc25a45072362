"""Column expressions: field splitting, number parsing and report rendering."""

from .fields import field, has_field, is_header, split_fields
from .numbers import NUMBER_PATTERN, is_number_text, parse_number

__all__ = [
    "NUMBER_PATTERN",
    "field",
    "has_field",
    "is_header",
    "is_number_text",
    "parse_number",
    "split_fields",
]
