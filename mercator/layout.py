"""Record layout shared by delimited trade lines and the typed trade table.

A trade line holds ten fields separated by ``;`` with no quoting or escaping::

    country;year;commodity_code;commodity;flow;price;weight_kg;unit_type;quantity;category

Any line whose field 1 reads ``year`` is a header, wherever it appears.
"""

SEPARATOR = ";"

# Text of field 1 that marks a header line.
HEADER_TOKEN = "year"

# Zero-based position of each field in a delimited trade line.
FIELD_POSITIONS = {
    "country": 0,
    "year": 1,
    "commodity_code": 2,
    "commodity": 3,
    "flow": 4,
    "price": 5,
    "weight_kg": 6,
    "unit_type": 7,
    "quantity": 8,
    "category": 9,
}


# Text columns of the typed trade table that value searches examine.
TEXT_COLUMNS = ("country", "year", "commodity_code", "commodity", "flow", "unit_type", "category")

# Defaults of the report jobs: the country and flow of the export report,
# the year of the commodity-and-flow total, and the value that is counted.
DEFAULT_COUNTRY = "Brazil"
DEFAULT_FLOW = "Export"
DEFAULT_YEAR = "2016"
DEFAULT_VALUE = "Brazil"

TRADE_RECORDS_SCHEMA = (
    "country string, year string, commodity_code string, commodity string, flow string, "
    "price double, weight_kg double, unit_type string, quantity double, category string"
)
TRADE_LINES_SCHEMA = "source_file string, byte_offset bigint, line string"
TRADE_FEED_SCHEMA = "feed_offset bigint, received_at timestamp, sender string, line string"
