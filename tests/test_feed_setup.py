"""Sheet headers against the listed columns, and suggested value map entries."""

import re
import unicodedata
from collections import Counter

from table_sql import assert_same, duck

from claimlens.operators.lines import CELLS
from claimlens.plans import exports, feed_setup
from claimlens.tables import read_table

LINES = ", ".join(["feed string, src_file string, src_sheet string, src_row long", *(f"{c} string" for c in CELLS)])
COLUMNS = "feed string, sheet string, position int, source_header string, dest_column string"


def test_layouts_match_sql(spark, sf):
    assert_same(feed_setup.audit_feed_layouts_query(spark, sf), duck(sf, feed_setup.AUDIT_FEED_LAYOUTS_SQL))


def test_layout_findings(spark):
    headers = {
        ("same", None): ["Case", "Paid", "Paid date", None],
        ("moved", None): ["Paid", "Case", "Paid date"],
        ("renamed", None): ["Case", "Amount", "Amount", "Paid date"],
        ("other sheet", "Notes"): ["Case", "Note"],
        ("headless", None): ["Paid"],
    }
    rows = [("f", file, sheet, n, *cells, *[None] * (12 - len(cells))) for (file, sheet), h in headers.items() for n, cells in ((1, ["title"]), (2, h), (3, ["Case"]))]
    rows = [r for r in rows if not (r[1] == "headless" and r[3] == 3)]
    listed = [("f", None, 1, "Case", None), ("f", None, 2, "Paid", "amount_paid"), ("f", None, 3, "Paid date", "date_paid"), ("f", None, 4, None, None)]
    found = feed_setup.layout_findings(
        spark.createDataFrame(rows, LINES), spark.createDataFrame([("f", "Case", 0)], "feed string, header_marker string, preamble_lines int"), spark.createDataFrame(listed, COLUMNS)
    )
    assert {r.src_file: tuple(r)[3:] for r in found.collect()} == {
        "same": ("as_listed", [], [], [], []),
        "moved": ("changed", [], [], ["Case", "Paid"], []),
        "renamed": ("changed", ["Paid"], ["Amount"], ["Paid date"], ["amount_paid"]),
        "other sheet": ("unlisted", [], ["Case", "Note"], [], []),
        "headless": ("no_header", [], [], [], []),
    }


def clean(label):
    text = unicodedata.normalize("NFKC", label).lower()
    return re.sub(" +", " ", "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text)).strip()


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def suggested(label, entries):
    """Distance, suggestion and votes by comparing the label with every entry (raw label, mapping)."""
    measured = [(distance(clean(raw), clean(label)), mapping) for raw, mapping in entries]
    least = min((d for d, _ in measured), default=None)
    if least is None or 2 * least > len(clean(label)):
        return least, None, 0
    votes = Counter(mapping for d, mapping in measured if d == least)
    best = min(votes, key=lambda m: (-votes[m], m is None, (m or "").encode()))
    return least, best, votes[best]


def check_suggestions(found, labels, maps):
    latest = {(m.feed, m.column_name, m.raw_label): m.mapped_label for m in sorted(maps, key=lambda m: m.entry_no)}
    assert sorted((r.feed, r.column_name, r.label, r.rows) for r in found) == sorted(tuple(r) for r in labels)
    for r in found:
        others = [(raw, mapping) for (feed, column, raw), mapping in latest.items() if column == r.column_name and feed != r.feed]
        own = (r.feed, r.column_name, r.label)
        assert (r.mapped, r.own_label) == (own in latest, latest.get(own))
        assert (r.distance, r.suggestion, r.votes) == suggested(r.label, others), r


def test_suggestions_on_odd_labels(spark):
    maps = [
        ("a", "case_status", 1, "Paid in full", "paid"), ("b", "case_status", 1, "PAID - IN FULL", "closed"), ("b", "case_status", 2, "Void", "drop"),
        ("c", "case_status", 1, "void.", None), ("c", "case_status", 2, "void.", "drop"), ("d", "case_status", 1, "n/a", None), ("d", "case_status", 2, "N.A.", None),
        ("e", "case_status", 1, "n a", "open"), ("a", "violation_category", 1, "tips", "tips"),
    ]
    texts = ["paid in full", "Void", "ｖｏｉｄ", "N/A", "", "--", "voids", "something else entirely", "É x"]
    labels = [(feed, "case_status", x, n) for feed in "az" for n, x in enumerate(texts, 1)] + [("a", "violation_category", "tips", 3), ("z", "violation_category", "Tip", 2)]
    maps = spark.createDataFrame(maps, "feed string, column_name string, entry_no int, raw_label string, mapped_label string")
    labels = spark.createDataFrame(labels, "feed string, column_name string, label string, rows long")
    check_suggestions(feed_setup.map_suggestions(labels, maps).collect(), labels.collect(), maps.collect())


def test_suggestions_for_the_export_labels(spark, sf):
    found = feed_setup.suggest_value_map_entries_query(spark, sf).collect()
    check_suggestions(found, exports.data_labels_query(spark, sf).collect(), read_table(spark, sf, "value_maps").collect())
