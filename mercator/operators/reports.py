"""The seven trade reports: what each one groups, measures and labels, and
which lines each one reads, counts or rejects.

Each report is a grouped aggregate over trade records. Over raw lines a report
reads only the fields it needs; a line that lacks one of them, or whose price
is not a number where the report needs it, is rejected to the quarantine
instead of failing the job, and every other job still reads it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..layout import DEFAULT_COUNTRY, DEFAULT_FLOW, DEFAULT_VALUE, DEFAULT_YEAR


@dataclass(frozen=True)
class ReportSpec:
    name: str
    keys: tuple
    measure: str  # "count", "sum", "mean" or "floored_max"
    value_column: str
    template: str

    @property
    def reads_price(self) -> bool:
        return self.measure != "count"


# The seven reports in their standard order, with the label template of each
# (key values joined as in the report files; the spaces are significant).
REPORTS = (
    ReportSpec("occurrences", ("value",), "count", "occurrences", "%s"),
    ReportSpec("yearly", ("year",), "count", "transactions", "%s"),
    ReportSpec("commodity_flow_total", ("commodity", "flow", "year"), "sum", "total_price", "%s - %s - %s: "),
    ReportSpec("commodity_year_mean", ("commodity", "year"), "mean", "avg_price", "%s %s: "),
    ReportSpec(
        "country_export_mean",
        ("commodity", "unit_type", "category", "year"),
        "mean",
        "avg_price",
        "%s - %s - %s - %s: ",
    ),
    ReportSpec("max_price", ("commodity", "unit_type", "year"), "floored_max", "max_price", "%s - %s - %s: "),
    ReportSpec("year_flow", ("year", "flow"), "count", "transactions", "%s %s : "),
)
REPORTS_BY_NAME = {r.name: r for r in REPORTS}
# Reports that can reject a line (the occurrence count reads every line whole).
CHECKED_REPORTS = tuple(r.name for r in REPORTS if r.name != "occurrences")
MAX_KEYS = max(len(r.keys) for r in REPORTS)


def floored_price(price: Column) -> Column:
    """The price where it can win a floored maximum (greater than zero, not NaN), else null."""
    return F.when((price > 0) & ~F.isnan(price), price)


def measure(spec: ReportSpec, price: str = "price") -> Column:
    """The aggregate expression of a report's measure, named after its value column."""
    p = F.col(price)
    if spec.measure == "count":
        agg = F.count(F.lit(1))
    elif spec.measure == "sum":
        agg = F.sum(p)
    elif spec.measure == "mean":
        agg = F.avg(p)
    else:
        # Largest price above zero; NaN and non-positive prices never win.
        agg = F.coalesce(F.max(floored_price(p)), F.lit(0.0))
    return agg.alias(spec.value_column)


def _is(col: str, value: str) -> Column:
    return F.coalesce(F.col(col) == F.lit(value), F.lit(False))


def label(spec: ReportSpec, keys=None) -> Column:
    """The report label of a group: its key values joined by the report's template."""
    cols = [F.col(k) for k in (keys or spec.keys)]
    return F.format_string(spec.template, *cols)


# Fields (zero-based) each report reads from a line it selects, besides field 1.
NEEDED_FIELDS = {
    "yearly": (),
    "commodity_flow_total": (3, 4, 5),
    "commodity_year_mean": (3, 5),
    "country_export_mean": (3, 5, 7, 9),
    "max_price": (3, 5, 7),
    "year_flow": (4,),
}


class LineChecks:
    """Rules deciding, per parsed line and report, whether the line is counted,
    rejected for a missing field, or rejected for a bad price.

    All expressions read the columns added by ``parse_trade_lines`` and are
    never null. Each expression is built once per instance and reused, which
    keeps the plans of jobs that check every report small.
    """

    def __init__(self, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW):
        self.year = year
        self.country = country
        self.flow = flow
        self._built = {}

    def _once(self, key, build) -> Column:
        if key not in self._built:
            self._built[key] = build()
        return self._built[key]

    def has(self, *indexes: int) -> Column:
        """The line has every field in ``indexes``: only the largest index matters."""
        if not indexes:
            return F.lit(True)
        return self._once(("has", max(indexes)), lambda: F.col("field_count") > max(indexes))

    def data_line(self) -> Column:
        """A line with field 1 that is not a header."""
        return self._once(("data",), lambda: self.has(1) & ~F.col("is_header"))

    def _selected(self, report: str) -> Column:
        """Data lines the report selects, before its field and price checks."""

        def build():
            data = self.data_line()
            if report == "commodity_flow_total":
                return data & _is("year", self.year)
            if report == "country_export_mean":
                return data & _is("country", self.country) & _is("flow", self.flow)
            return data

        return self._once(("selected", report), build)

    def missing_field(self, report: str) -> Column:
        """The report reads a field this line does not have."""

        def build():
            missing = ~self.has(1)
            if report == "country_export_mean":
                # The country is compared first, then the flow of that country's lines.
                country_line = self.data_line() & _is("country", self.country)
                missing = missing | (country_line & ~self.has(4))
            needed = NEEDED_FIELDS[report]
            if needed:
                missing = missing | (self._selected(report) & ~self.has(*needed))
            return missing

        return self._once(("missing", report), build)

    def bad_price(self, report: str) -> Column:
        """The report needs this line's price, which is present but not a number."""
        if not REPORTS_BY_NAME[report].reads_price:
            return F.lit(False)
        return self._once(
            ("bad", report),
            lambda: ~self.missing_field(report) & self._selected(report) & ~F.col("price_ok"),
        )

    def ok(self, report: str) -> Column:
        """The report can read this line (it counts it or ignores it)."""
        if report == "occurrences":
            return F.lit(True)
        return self._once(("ok", report), lambda: ~(self.missing_field(report) | self.bad_price(report)))

    def readable(self, report: str) -> Column:
        """The report selects this line, which has every field it reads; the price is not looked at."""
        return self._selected(report) & self.has(*NEEDED_FIELDS[report])

    def counted(self, report: str) -> Column:
        """The line contributes to one of the report's groups."""

        def build():
            cond = self.readable(report)
            if REPORTS_BY_NAME[report].reads_price:
                cond = cond & F.col("price_ok")
            return cond

        return self._once(("counted", report), build)

    def reason(self, report: str) -> Column:
        """Why the report rejects this line, or null when it does not."""
        return self._once(
            ("reason", report),
            lambda: F.when(self.missing_field(report), F.lit("missing_field")).when(
                self.bad_price(report), F.lit("bad_price")
            ),
        )


def typed_selected(report: str, year: str = DEFAULT_YEAR, country: str = DEFAULT_COUNTRY, flow: str = DEFAULT_FLOW) -> Column:
    """Rows of the typed trade table that a report reads.

    Plain equalities, so that Spark hands them to the Parquet scan (a null
    key is not selected either way).
    """
    if report == "commodity_flow_total":
        return F.col("year") == F.lit(year)
    if report == "country_export_mean":
        return (F.col("country") == F.lit(country)) & (F.col("flow") == F.lit(flow))
    return F.lit(True)


QUARANTINE = "quarantine"


def _emission(report, cond: Column, keys, n: Column, price: Column, line: Column = None) -> Column:
    key_cols = [F.col(k).cast("string") if isinstance(k, str) else k.cast("string") for k in keys]
    key_cols += [F.lit(None).cast("string")] * (MAX_KEYS - len(key_cols))
    parts = [
        (F.lit(report) if isinstance(report, str) else report).alias("report"),
        *[c.alias(f"k{i + 1}") for i, c in enumerate(key_cols)],
        n.cast("long").alias("n"),
        price.cast("double").alias("price"),
    ]
    if line is not None:
        parts.append(line.cast("string").alias("line"))
    return F.when(cond, F.struct(*parts))


def combined_report_groups(
    df: DataFrame,
    counted: dict,
    matches: Column,
    value: str = DEFAULT_VALUE,
    rejects: dict = None,
    position=("source_file", "byte_offset"),
) -> DataFrame:
    """All seven reports in one scan and one shuffle.

    Each row emits at most one keyed tuple per report that counts it (the
    occurrence report emits the row's number of matching fields), and a single
    grouped aggregation folds them. Partial aggregation runs before the
    shuffle, so only per-task groups cross the network and a hot key costs no
    more than any other.

    With ``rejects`` (report name to reason column), each rejected line also
    emits a ``quarantine`` tuple keyed by report, reason and ``position``,
    carrying its text, so the same scan yields the quarantine.

    Returns ``report, k1..k4, n, total, top`` (plus ``line`` with
    ``rejects``): the report name, its key values in template order (padded
    with nulls), the count or number of matches, the price sum and the
    floored maximum.
    """
    line = F.lit(None).cast("string") if rejects else None
    counts = df.withColumn("_matches", matches)
    emissions = []
    for spec in REPORTS:
        if spec.name == "occurrences":
            found = F.col("_matches")
            emissions.append(_emission(spec.name, found > 0, [F.lit(value)], found, F.lit(None), line))
        else:
            price = F.col("price") if spec.reads_price else F.lit(None)
            emissions.append(_emission(spec.name, counted[spec.name], list(spec.keys), F.lit(1), price, line))
    for report, reason in (rejects or {}).items():
        keys = [F.lit(report), reason, *[F.col(c) for c in position]]
        emissions.append(_emission(QUARANTINE, reason.isNotNull(), keys, F.lit(1), F.lit(None), F.col("line")))
    emitted = counts.select(F.explode(F.array(*emissions)).alias("_e")).where(F.col("_e").isNotNull())
    rows = emitted.select("_e.*")
    keys = ["report", *[f"k{i + 1}" for i in range(MAX_KEYS)]] + (["line"] if rejects else [])
    return rows.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        F.sum("price").alias("total"),
        F.max(floored_price(F.col("price"))).alias("top"),
    )


def quarantine_rows(groups: DataFrame) -> DataFrame:
    """The quarantine carried by combined report groups: ``source_file, byte_offset, report, reason, line``."""
    return groups.where(F.col("report") == QUARANTINE).select(
        F.col("k3").alias("source_file"),
        F.col("k4").cast("long").alias("byte_offset"),
        F.col("k1").alias("report"),
        F.col("k2").alias("reason"),
        "line",
    )


def report_value(report: Column = None) -> Column:
    """The measure of a combined report group as a double."""
    report = F.col("report") if report is None else report
    value = None
    for spec in REPORTS:
        if spec.measure == "count":
            v = F.col("n").cast("double")
        elif spec.measure == "sum":
            v = F.col("total")
        elif spec.measure == "mean":
            v = F.col("total") / F.col("n").cast("double")
        else:
            v = F.coalesce(F.col("top"), F.lit(0.0))
        value = F.when(report == spec.name, v) if value is None else value.when(report == spec.name, v)
    return value


def report_label(report: Column = None) -> Column:
    """The label of a combined report group, from its report's template."""
    report = F.col("report") if report is None else report
    out = None
    for spec in REPORTS:
        keys = [f"k{i + 1}" for i in range(len(spec.keys))]
        lab = label(spec, keys)
        out = F.when(report == spec.name, lab) if out is None else out.when(report == spec.name, lab)
    return out


def long_report_rows(groups: DataFrame) -> DataFrame:
    """``report, label, value`` rows from combined report groups (quarantine rows left out)."""
    reports = groups.where(F.col("report") != QUARANTINE)
    return reports.select("report", report_label().alias("label"), report_value().alias("value"))
