"""Small feeds made up for the tests: a list with several kinds per line, a merged-cell sheet, and
a workbook whose sheets are attached to each other."""

from claimlens.operators.lines import CELLS
from claimlens.tables import table_path

SPEC = "feed string, state_name string, preamble_lines int, header_marker string, explode_delimiter string, fill_columns array<string>, fill_key string, clear_status_when_paid boolean"
SPECS = [
    ("lists", "Ohio", 1, "Employer", ";", [], None, True),
    ("cases", "Iowa", 0, "Case", None, ["Employer"], "Case", False),
    ("sheets", "Atlantis", 0, "Case", None, [], None, False),
]
COLUMNS = [
    ("lists", None, ["Employer", "Kinds", "Status", "Paid"], ["employer_name", "violation_category", "case_status", "amount_paid"], ["value", "list", "value", "value"]),
    ("cases", None, ["Case", "Employer", "Paid"], [None, "employer_name", "amount_paid"], ["case_key", "value", "value"]),
    ("sheets", "Main", ["Case", "Status"], [None, "case_status"], ["case_key", "value"]),
    ("sheets", "Pay", ["Case", "Paid"], [None, "amount_paid"], ["case_key", "value"]),
    ("sheets", "Open", ["Case", "Opened"], [None, "date_opened"], ["case_key", "value"]),
    ("sheets", "Names", ["Case", "Employer"], [None, "employer_name"], ["case_key", "value"]),
]
SHEETS = [("lists", None, "main"), ("cases", None, "main"), ("sheets", "Main", "main"), ("sheets", "Pay", "all_matches"), ("sheets", "Open", "first_match"), ("sheets", "Names", "collapsed")]
MAPS = [("lists", "violation_category", 1, "OT", "overtime"), ("lists", "violation_category", 2, "other", "drop"), ("lists", "case_status", 3, "void", "drop")]
LINES = {
    ("lists", "l.csv", None): [
        ["A list"], ["Employer", "Kinds", "Status", "Paid"],
        ["one", "OT; tips", "open", None], ["two", "other", None, None], ["three", "OT;other", "open", "5"], ["four", "tips", "void", None], ["five", "tips", "void", "0"],
        ["Total", None, None, "5"], [None], ["Employer", "Kinds", "Status", "Paid"], ["six", None, "closed", "-3"], ["seven", "gossip", "odd", None],
    ],
    ("cases", "c.csv", None): [
        ["Case", "Employer", "Paid"], ["K1", "one", "10"], [None, None, "5.50"], [None, "two", "1"], ["K2", "three", None],
    ],
    ("sheets", "s.xlsx", "Main"): [["Case", "Status"], ["A1 ", "open"], ["b2", "closed"], [None, "closed"]],
    ("sheets", "s.xlsx", "Pay"): [["Case", "Paid"], ["a1", "7"], ["A1", "0"], ["zz", "9"]],
    ("sheets", "s.xlsx", "Open"): [["Case", "Opened"], ["b2", "2020-01-02"], ["b2", "2020-01-03"], ["a1", "2020-01-04"]],
    ("sheets", "s.xlsx", "Names"): [["Case", "Employer"], ["b2", "x"], ["b2", "y"], [None, "z"]],
    ("sheets", "s.xlsx", "Unlisted"): [["Case", "Note"], ["b2", "words"]],
    ("unknown", "u.csv", None): [["no", "spec"]],
}


def write_feeds(spark, root):
    """Write the feed tables to the folder ``root``."""
    columns = [(f, s, k, h, d, r) for f, s, *lists in COLUMNS for k, (h, d, r) in enumerate(zip(*lists), 1)]
    lines = [(feed, file, sheet, row, *cells, *[None] * (12 - len(cells))) for (feed, file, sheet), rows in LINES.items() for row, cells in enumerate(rows, 1)]
    tables = {
        "feed_specs": (SPECS, SPEC),
        "feed_columns": (columns, "feed string, sheet string, position int, source_header string, dest_column string, role string"),
        "feed_sheets": (SHEETS, "feed string, sheet string, attach_mode string"),
        "value_maps": (MAPS, "feed string, column_name string, entry_no int, raw_label string, mapped_label string"),
        "export_lines": (lines, "feed string, src_file string, src_sheet string, src_row long, " + ", ".join(f"{c} string" for c in CELLS)),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(table_path(root, name))
