"""Queries over raw delimited trade lines (``trade_lines``).

The input has one row per delivered line: ``source_file``, ``byte_offset``
(the position of the line's first byte in its file) and ``line``. Lines are
split on ``;`` with no quoting and trailing empty fields dropped; a line whose
field 1 reads ``year`` is a header wherever it appears. Nothing here fails on
a malformed line: each report job counts what it can read and sends the rest
to its quarantine, with the reason.

The ``*_SQL`` constants state the same results in plain SQL over a view named
``trade_lines``; tests run them on DuckDB as an independent check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import is_number_text, parse_any_number
from ..functions.render import render_count, render_double
from ..layout import DEFAULT_COUNTRY, DEFAULT_FLOW, DEFAULT_VALUE, DEFAULT_YEAR, FIELD_POSITIONS
from ..operators.ordering import number_in_order
from ..operators.parsing import parse_trade_lines
from ..operators.reports import (
    CHECKED_REPORTS,
    REPORTS_BY_NAME,
    LineChecks,
    combined_report_groups,
    label,
    long_report_rows,
    measure,
)

# Fitness flag column of each report job that can reject a line.
FITNESS_FLAGS = {
    "yearly": "q2_ok",
    "commodity_flow_total": "q3_ok",
    "commodity_year_mean": "q4_ok",
    "country_export_mean": "q5_ok",
    "max_price": "q6_ok",
    "year_flow": "q7_ok",
}


# Fields of a line, in SQL: a line of separators alone has none.
FIELDS_SQL = """CASE WHEN line <> '' AND rtrim(line, ';') = '' THEN CAST([] AS VARCHAR[])
                ELSE string_split(rtrim(line, ';'), ';') END"""


def parsed_lines_sql(table: str = "trade_lines", keys: str = "source_file, byte_offset") -> str:
    """A SQL ``parsed`` view of ``table``'s lines: split fields (1-based) and the trade value grammar."""
    return rf"""
parsed AS (
  SELECT {keys}, line, f, len(f) AS n,
         f[1] AS country, f[2] AS year, f[4] AS commodity, f[5] AS flow, f[6] AS price_text,
         f[8] AS unit_type, f[10] AS category,
         coalesce(f[2] = 'year', false) AS is_header,
         coalesce(regexp_full_match(trim(f[6]),
           '(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)'), false) AS price_ok,
         CASE WHEN regexp_full_match(trim(f[6]),
           '(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|[+-]?Infinity)')
              THEN TRY_CAST(trim(f[6]) AS DOUBLE) END AS price
  FROM (SELECT *, {FIELDS_SQL} AS f FROM {table}) AS s
)"""


PARSED_LINES_SQL = parsed_lines_sql()


def _parsed(lines: DataFrame, with_price: bool = True) -> DataFrame:
    return parse_trade_lines(lines, with_price=with_price)


def split_trade_lines(lines: DataFrame) -> DataFrame:
    """Each line as an array of fields, with its file and position."""
    return _parsed(lines, with_price=False).select("source_file", "byte_offset", "fields")


SPLIT_TRADE_LINES_SQL = f"SELECT source_file, byte_offset, {FIELDS_SQL} AS fields FROM trade_lines"


def parse_price_field(lines: DataFrame) -> DataFrame:
    """Field 5 of every line that has one (headers included), parsed as a number in any written form.

    More forms are numbers here than in the reports: see ``functions.numbers.parse_any_number``.
    """
    rows = _parsed(lines, with_price=False).where(F.col("field_count") > 5)
    rows = rows.select("source_file", "byte_offset", "price_text", parse_any_number("price_text").alias("price"))
    return rows.withColumn("ok", F.col("price").isNotNull())


# Hexadecimal numbers are their digits as a whole number, moved by the exponent and by four bits per fraction digit.
PARSE_PRICE_FIELD_SQL = "WITH " + PARSED_LINES_SQL + r"""
SELECT source_file, byte_offset, price_text, price, price IS NOT NULL AS ok FROM (
  SELECT *, CASE
    WHEN regexp_full_match(t, '[+-]?NaN') THEN CAST('NaN' AS DOUBLE)
    WHEN regexp_full_match(t, '[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
      THEN TRY_CAST(regexp_replace(t, '([0-9.])[dDfF]$', '\1') AS DOUBLE)
    WHEN h[2] <> '' OR h[3] <> ''
      THEN CASE h[1] WHEN '-' THEN -1.0 ELSE 1.0 END * CAST('0x' || h[2] || h[3] AS BIGINT)
           * pow(2.0, CAST(h[4] AS INTEGER) - 4 * length(h[3])) END AS price
  FROM (SELECT source_file, byte_offset, price_text, t,
               [regexp_extract(t, hex, 1), regexp_extract(t, hex, 2), regexp_extract(t, hex, 3), regexp_extract(t, hex, 4)] AS h
        FROM (SELECT source_file, byte_offset, price_text, regexp_replace(price_text, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS t,
                     '^([+-]?)0[xX]([0-9a-fA-F]*)\.?([0-9a-fA-F]*)[pP]([+-]?[0-9]+)[dDfF]?$' AS hex
              FROM parsed WHERE n > 5) AS a) AS b) AS c
"""


def header_lines(lines: DataFrame) -> DataFrame:
    """Header lines wherever they occur, flagged when they open their file."""
    return (
        _parsed(lines, with_price=False)
        .where("is_header")
        .select("source_file", "byte_offset", (F.col("byte_offset") == 0).alias("at_start"))
    )


HEADER_LINES_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT source_file, byte_offset, byte_offset = 0 AS at_start FROM parsed WHERE is_header
"""


def line_query_fitness(
    lines: DataFrame, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Per line, which report jobs can read it (``q2_ok`` to ``q7_ok``)."""
    checks = LineChecks(year, country, flow)
    flags = [checks.ok(report).alias(col) for report, col in FITNESS_FLAGS.items()]
    return _parsed(lines).select(
        "source_file", "byte_offset", F.col("field_count").cast("int").alias("field_count"), "is_header", *flags
    )


# The fitness rules in SQL, shared by the quality queries below.
FITNESS_SQL = "WITH " + PARSED_LINES_SQL + """,
fitness AS (
  SELECT *,
    n > 1 AS q2_ok,
    n > 1 AND (year <> '2016' OR (n > 4 AND price_ok)) AS q3_ok,
    n > 1 AND (is_header OR (n > 3 AND price_ok)) AS q4_ok,
    n > 1 AND (is_header OR country <> 'Brazil'
               OR (n > 4 AND (flow <> 'Export' OR (n > 9 AND price_ok)))) AS q5_ok,
    n > 1 AND (is_header OR (n > 7 AND price_ok)) AS q6_ok,
    n > 1 AND (is_header OR n > 4) AS q7_ok
  FROM parsed
)"""

LINE_QUERY_FITNESS_SQL = FITNESS_SQL + """
SELECT source_file, byte_offset, CAST(n AS INTEGER) AS field_count, is_header,
       q2_ok, q3_ok, q4_ok, q5_ok, q6_ok, q7_ok
FROM fitness
"""


def rejected_lines(
    lines: DataFrame, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """One row per line and report job that cannot read it, with the reason: the quarantine."""
    checks = LineChecks(year, country, flow)
    verdicts = F.array(
        *[F.struct(F.lit(r).alias("report"), checks.reason(r).alias("reason")) for r in CHECKED_REPORTS]
    )
    return (
        _parsed(lines)
        .select("source_file", "byte_offset", "line", F.explode(verdicts).alias("_v"))
        .where(F.col("_v.reason").isNotNull())
        .select("source_file", "byte_offset", "_v.report", "_v.reason", "line")
    )


REJECTED_LINES_SQL = FITNESS_SQL + """
SELECT source_file, byte_offset, report, reason, line FROM (
  SELECT source_file, byte_offset, line, 'yearly' AS report, 'missing_field' AS reason, 1 AS k
    FROM fitness WHERE NOT q2_ok
  UNION ALL SELECT source_file, byte_offset, line, 'commodity_flow_total',
    CASE WHEN n > 1 AND (year <> '2016' OR n > 5) THEN 'bad_price' ELSE 'missing_field' END, 2
    FROM fitness WHERE NOT q3_ok
  UNION ALL SELECT source_file, byte_offset, line, 'commodity_year_mean',
    CASE WHEN n > 5 THEN 'bad_price' ELSE 'missing_field' END, 3 FROM fitness WHERE NOT q4_ok
  UNION ALL SELECT source_file, byte_offset, line, 'country_export_mean',
    CASE WHEN n > 9 THEN 'bad_price' ELSE 'missing_field' END, 4 FROM fitness WHERE NOT q5_ok
  UNION ALL SELECT source_file, byte_offset, line, 'max_price',
    CASE WHEN n > 7 THEN 'bad_price' ELSE 'missing_field' END, 5 FROM fitness WHERE NOT q6_ok
  UNION ALL SELECT source_file, byte_offset, line, 'year_flow', 'missing_field', 6 FROM fitness WHERE NOT q7_ok
) AS r
"""


def file_quality_summary(
    lines: DataFrame, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Per delivered file: lines, headers, blank, short and bad-price lines, lines some
    report rejects, and the file's size in bytes. One partially aggregated ``groupBy``."""
    checks = LineChecks(year, country, flow)
    all_ok = checks.ok(CHECKED_REPORTS[0])
    for report in CHECKED_REPORTS[1:]:
        all_ok = all_ok & checks.ok(report)
    data = ~F.col("is_header")
    end = F.col("byte_offset") + F.octet_length("line") + 1
    return (
        _parsed(lines)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("is_header")).alias("headers"),
            F.count_if(F.col("line") == "").alias("blank_lines"),
            F.count_if(data & (F.col("field_count") < len(FIELD_POSITIONS))).alias("short_lines"),
            F.count_if(data & checks.has(5) & ~F.col("price_ok")).alias("bad_price_lines"),
            F.count_if(~all_ok).alias("rejected_any"),
            F.max_by(end, "byte_offset").cast("long").alias("bytes"),
        )
    )


FILE_QUALITY_SUMMARY_SQL = FITNESS_SQL + """
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE is_header) AS headers,
       count(*) FILTER (WHERE line = '') AS blank_lines,
       count(*) FILTER (WHERE NOT is_header AND n < 10) AS short_lines,
       count(*) FILTER (WHERE NOT is_header AND n > 5 AND NOT price_ok) AS bad_price_lines,
       count(*) FILTER (WHERE NOT (q2_ok AND q3_ok AND q4_ok AND q5_ok AND q6_ok AND q7_ok)) AS rejected_any,
       max(byte_offset + strlen(line) + 1) AS bytes
FROM fitness GROUP BY source_file
"""


def ingest_trade_lines(lines: DataFrame) -> DataFrame:
    """The typed trade table from raw lines: every non-header line, fields by position,
    price parsed (null when missing or not a number), weight and quantity kept as text."""
    return _parsed(lines).where(~F.col("is_header")).select("source_file", "byte_offset", *FIELD_POSITIONS)


def ingest_quarantine(lines: DataFrame) -> DataFrame:
    """Non-header lines the typed table cannot hold whole: a missing field or a bad price."""
    reason = F.when(F.col("field_count") < len(FIELD_POSITIONS), F.lit("missing_field")).when(
        ~F.col("price_ok"), F.lit("bad_price")
    )
    return (
        _parsed(lines)
        .where(~F.col("is_header"))
        .select("source_file", "byte_offset", reason.alias("reason"), "line")
        .where(F.col("reason").isNotNull())
    )


INGEST_TRADE_LINES_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT source_file, byte_offset, f[1] AS country, f[2] AS year, f[3] AS commodity_code, f[4] AS commodity,
       f[5] AS flow, price, f[7] AS weight_kg, f[8] AS unit_type, f[9] AS quantity, f[10] AS category
FROM parsed WHERE NOT is_header
"""


def _value_matches(value: str) -> Column:
    return F.size(F.filter("fields", lambda x: x == F.lit(value)))


def field_value_counts(lines: DataFrame) -> DataFrame:
    """Every distinct field value over all lines and positions, with its number of fields.

    Frequent values (the empty field, a common country) are pre-counted in
    each task before the shuffle, so skew does not concentrate rows.
    """
    values = _parsed(lines, with_price=False).select(F.explode("fields").alias("value"))
    return values.groupBy("value").agg(F.count(F.lit(1)).alias("occurrences"))


FIELD_VALUE_COUNTS_SQL = f"""
SELECT value, count(*) AS occurrences
FROM (SELECT unnest({FIELDS_SQL}) AS value FROM trade_lines) AS v
GROUP BY value
"""


def value_occurrence_report(lines: DataFrame, value: str = DEFAULT_VALUE) -> DataFrame:
    """Fields equal to ``value`` over all lines, in any position; one row, or none."""
    total = _parsed(lines, with_price=False).agg(F.sum(_value_matches(value)).cast("long").alias("occurrences"))
    return total.where(F.col("occurrences") > 0).select(F.lit(value).alias("value"), "occurrences")


VALUE_OCCURRENCE_REPORT_SQL = """
SELECT 'Brazil' AS value, occurrences FROM (
  SELECT CAST(count(*) AS BIGINT) AS occurrences
  FROM (SELECT unnest(string_split(rtrim(line, ';'), ';')) AS v FROM trade_lines) AS u
  WHERE v = 'Brazil') AS t
WHERE occurrences > 0
"""


def line_report(lines: DataFrame, report: str, strict: bool = False, **params) -> DataFrame:
    """One report's groups over raw lines (key columns and measure).

    By default lines the report cannot read are left out (``rejected_lines``
    lists them). With ``strict`` the job fails on the first such line
    instead, naming the report, the reason and the line. Otherwise only the
    prices of lines that the report selects are checked and parsed.
    """
    spec = REPORTS_BY_NAME[report]
    checks = LineChecks(**params)
    if spec.reads_price and not strict:
        rows = _parsed(lines, with_price=False).where(checks.readable(report))
        rows = rows.where(is_number_text("price_text")).withColumn("price", F.trim("price_text").try_cast("double"))
        return rows.groupBy(*spec.keys).agg(measure(spec))
    parsed = _parsed(lines, with_price=spec.reads_price)
    if strict and report != "occurrences":
        reason = checks.reason(report)
        message = F.concat(F.lit(f"{report} cannot read line ("), reason, F.lit("): "), F.col("line"))
        parsed = parsed.where(F.coalesce(F.when(reason.isNotNull(), F.raise_error(message)).cast("boolean"), F.lit(True)))
    return parsed.where(checks.counted(report)).groupBy(*spec.keys).agg(measure(spec))


def yearly_transaction_report(lines: DataFrame) -> DataFrame:
    """Data lines per year text; lines without field 1 are rejected."""
    return line_report(lines, "yearly")


YEARLY_TRANSACTION_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT year, count(*) AS transactions FROM parsed WHERE n > 1 AND NOT is_header GROUP BY year
"""


def commodity_flow_total_2016_report(lines: DataFrame, year: str = DEFAULT_YEAR) -> DataFrame:
    """Total value per commodity and flow of one year's lines; every group is returned."""
    return line_report(lines, "commodity_flow_total", year=year).select("commodity", "flow", "year", "total_price")


COMMODITY_FLOW_TOTAL_2016_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT commodity, flow, year, sum(price) AS total_price
FROM parsed WHERE year = '2016' AND n > 4 AND price_ok GROUP BY commodity, flow, year
"""


def commodity_year_mean_price_report(lines: DataFrame) -> DataFrame:
    """Mean value per commodity and year over all readable data lines."""
    return line_report(lines, "commodity_year_mean")


COMMODITY_YEAR_MEAN_PRICE_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT commodity, year, sum(price) / count(*) AS avg_price
FROM parsed WHERE NOT is_header AND n > 5 AND price_ok GROUP BY commodity, year
"""


def country_export_mean_price_report(
    lines: DataFrame, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW
) -> DataFrame:
    """Mean value of one country's exports per commodity, unit type, category and year."""
    return line_report(lines, "country_export_mean", country=country, flow=flow)


COUNTRY_EXPORT_MEAN_PRICE_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT commodity, unit_type, category, year, sum(price) / count(*) AS avg_price
FROM parsed WHERE NOT is_header AND country = 'Brazil' AND flow = 'Export' AND n > 9 AND price_ok
GROUP BY commodity, unit_type, category, year
"""


def commodity_unit_year_max_price_report(lines: DataFrame) -> DataFrame:
    """Highest value per commodity, unit type and year, floored at zero."""
    return line_report(lines, "max_price")


COMMODITY_UNIT_YEAR_MAX_PRICE_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT commodity, unit_type, year,
       coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0) AS max_price
FROM parsed WHERE NOT is_header AND n > 7 AND price_ok GROUP BY commodity, unit_type, year
"""


def year_flow_transaction_report(lines: DataFrame) -> DataFrame:
    """Data lines per year and flow; lines without field 1 or 4 are rejected."""
    return line_report(lines, "year_flow")


YEAR_FLOW_TRANSACTION_REPORT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT year, flow, count(*) AS transactions FROM parsed WHERE NOT is_header AND n > 4 GROUP BY year, flow
"""


def all_report_groups(
    lines: DataFrame,
    year: str = DEFAULT_YEAR,
    country: str = DEFAULT_COUNTRY,
    flow: str = DEFAULT_FLOW,
    value: str = DEFAULT_VALUE,
    with_quarantine: bool = False,
) -> DataFrame:
    """The groups of all seven reports from one scan of the lines (see ``combined_report_groups``),
    with the quarantine of rejected lines carried along when ``with_quarantine``."""
    checks = LineChecks(year, country, flow)
    counted = {r: checks.counted(r) for r in CHECKED_REPORTS}
    rejects = {r: checks.reason(r) for r in CHECKED_REPORTS} if with_quarantine else None
    return combined_report_groups(_parsed(lines), counted, _value_matches(value), value, rejects)


def all_trade_reports(lines: DataFrame, **params) -> DataFrame:
    """Every group of the seven reports as ``report, label, value``, from one scan."""
    return long_report_rows(all_report_groups(lines, **params))


ALL_TRADE_REPORTS_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT 'occurrences' AS report, 'Brazil' AS label, CAST(occurrences AS DOUBLE) AS value FROM (
  SELECT count(*) AS occurrences
  FROM (SELECT unnest(string_split(rtrim(line, ';'), ';')) AS v FROM trade_lines) AS u WHERE v = 'Brazil') AS o
  WHERE occurrences > 0
UNION ALL SELECT 'yearly', year, CAST(count(*) AS DOUBLE) FROM parsed WHERE n > 1 AND NOT is_header GROUP BY year
UNION ALL SELECT 'commodity_flow_total', format('{} - {} - {}: ', commodity, flow, year), sum(price)
  FROM parsed WHERE year = '2016' AND n > 4 AND price_ok GROUP BY commodity, flow, year
UNION ALL SELECT 'commodity_year_mean', format('{} {}: ', commodity, year), sum(price) / count(*)
  FROM parsed WHERE NOT is_header AND n > 5 AND price_ok GROUP BY commodity, year
UNION ALL SELECT 'country_export_mean', format('{} - {} - {} - {}: ', commodity, unit_type, category, year),
  sum(price) / count(*)
  FROM parsed WHERE NOT is_header AND country = 'Brazil' AND flow = 'Export' AND n > 9 AND price_ok
  GROUP BY commodity, unit_type, category, year
UNION ALL SELECT 'max_price', format('{} - {} - {}: ', commodity, unit_type, year),
  coalesce(max(CASE WHEN price > 0 AND NOT isnan(price) THEN price END), 0.0)
  FROM parsed WHERE NOT is_header AND n > 7 AND price_ok GROUP BY commodity, unit_type, year
UNION ALL SELECT 'year_flow', format('{} {} : ', year, flow), CAST(count(*) AS DOUBLE)
  FROM parsed WHERE NOT is_header AND n > 4 GROUP BY year, flow
"""


# Reports whose groups depend on the requested value, country, flow or year.
REQUESTED_REPORTS = ("occurrences", "commodity_flow_total", "country_export_mean")


def report_text_lines(groups: DataFrame, report: str) -> DataFrame:
    """Report file lines ``label<TAB>value`` of one report's groups, numbered in byte order of the text."""
    spec = REPORTS_BY_NAME[report]
    value = F.col(spec.value_column)
    rendered = render_count(value) if spec.measure == "count" else render_double(value)
    text = groups.select(F.concat(label(spec), F.lit("\t"), rendered).alias("text"))
    return number_in_order(text, "text").select("line_no", "text")


def max_price_report_text(lines: DataFrame) -> DataFrame:
    """The maximum-price report file, line by line, in report order."""
    return report_text_lines(commodity_unit_year_max_price_report(lines), "max_price")


def year_flow_report_text(lines: DataFrame) -> DataFrame:
    """The year-and-flow count report file, line by line, in report order."""
    return report_text_lines(year_flow_transaction_report(lines), "year_flow")


YEAR_FLOW_REPORT_TEXT_SQL = "WITH " + PARSED_LINES_SQL + """
SELECT row_number() OVER (ORDER BY text) AS line_no, text FROM (
  SELECT year || ' ' || flow || ' : ' || chr(9) || CAST(count(*) AS VARCHAR) AS text
  FROM parsed WHERE NOT is_header AND n > 4 GROUP BY year, flow) AS t
"""

