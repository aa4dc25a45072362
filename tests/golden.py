"""A small delivered file and the reports it must give.

All rows are made up for the tests. They cover a repeated header, near-miss
spellings of the default country and flow, empty fields, non-ASCII text, a
negative price, a price printed in E notation and labels whose byte order
differs from their column order.
"""

GOLDEN_LINES = [
    "country;year;field_2;commodity;flow;price;field_6;unit_type;field_8;category",
    "Brazil;2016;01;Coffee;Export;100;5;kg;5;food",
    "Brazil;2016;01;Coffee;Export;200;5;kg;5;food",
    "Brazil;2016;01;Coffee;Export;600;;kg;;food",
    "Brazil;2016;01;Coffee;Import;50;1;bags;1;food",
    "Brazil;2015;01;Coffee;Export;80;4;kg;4;food",
    "Brazil;2016;02;Iron;Re-Export;30;9;kg;9;metal",
    "Chile;2016;02;Iron;Export;12000000;9;kg;9;metal",
    "Chile;2016;03;Iron (raw);Export;7.5;9;kg;9;metal",
    "country;year;field_2;commodity;flow;price;field_6;unit_type;field_8;category",
    "Peru;2015;04;Brazil;Import;-4;1;kg;1;Brazil",
    "brazil;2015;05;Brazil nuts;Export;10;1;kg;1;food",
    "Brazil;2015;06;Açaí;Export;25;1;;1;food",
]

# Report files, line by line, in report order.
GOLDEN_REPORTS = {
    "occurrences": ["Brazil\t9"],
    "yearly": ["2015\t4", "2016\t7"],
    "commodity_flow_total": [
        "Coffee - Export - 2016: \t900.0",
        "Coffee - Import - 2016: \t50.0",
        "Iron (raw) - Export - 2016: \t7.5",
        "Iron - Export - 2016: \t1.2E7",
        "Iron - Re-Export - 2016: \t30.0",
    ],
    "commodity_year_mean": [
        "Açaí 2015: \t25.0",
        "Brazil 2015: \t-4.0",
        "Brazil nuts 2015: \t10.0",
        "Coffee 2015: \t80.0",
        "Coffee 2016: \t237.5",
        "Iron (raw) 2016: \t7.5",
        "Iron 2016: \t6000015.0",
    ],
    "country_export_mean": [
        "Açaí -  - food - 2015: \t25.0",
        "Coffee - kg - food - 2015: \t80.0",
        "Coffee - kg - food - 2016: \t300.0",
    ],
    "max_price": [
        "Açaí -  - 2015: \t25.0",
        "Brazil - kg - 2015: \t0.0",
        "Brazil nuts - kg - 2015: \t10.0",
        "Coffee - bags - 2016: \t50.0",
        "Coffee - kg - 2015: \t80.0",
        "Coffee - kg - 2016: \t600.0",
        "Iron (raw) - kg - 2016: \t7.5",
        "Iron - kg - 2016: \t1.2E7",
    ],
    "year_flow": [
        "2015 Export : \t3",
        "2015 Import : \t1",
        "2016 Export : \t5",
        "2016 Import : \t1",
        "2016 Re-Export : \t1",
    ],
}

# Malformed lines, each appended alone to the golden file, and whether the
# yearly, commodity_flow_total, commodity_year_mean, country_export_mean,
# max_price and year_flow jobs can read it.
MALFORMED = [
    ("blank", "", (False, False, False, False, False, False)),
    ("short, filtered out", "Chile;2015", (True, True, False, True, False, False)),
    ("short, selected", "Brazil;2016", (True, False, False, False, False, False)),
    ("bad price, filtered out", "Chile;2015;01;Tea;Import;abc;1;kg;1;food", (True, True, False, True, False, True)),
    ("empty price, selected", "Brazil;2016;01;Tea;Export;;1;kg;1;food", (True, False, False, False, False, True)),
    ("empty last field", "Brazil;2016;01;Tea;Export;5;1;kg;1;", (True, True, True, False, True, True)),
    ("empty tail", "Chile;2016;01;Tea;Export;5;;;;", (True, True, True, True, False, True)),
    ("quoted separator", 'Brazil;2016;01;"Tea; green";Export;5;1;kg;1;food', (True, False, False, True, False, True)),
]


def write_text_file(folder: str, name: str, lines) -> str:
    import os

    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("".join(line + "\n" for line in lines))
    return path


def lines_table(spark, lines, source_file: str = "golden.csv"):
    """A trade_lines DataFrame for ``lines`` with true byte offsets."""
    rows, offset = [], 0
    for line in lines:
        rows.append((source_file, offset, line))
        offset += len(line.encode("utf-8")) + 1
    return spark.createDataFrame(rows, "source_file string, byte_offset bigint, line string")
