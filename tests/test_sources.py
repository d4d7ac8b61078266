"""Reading irregular web tables and CSV files, with input made up for the test."""
from claimlens.sources.html_tables import first_table_rows, table_rows


def test_irregular_tables():
    assert table_rows("<p>x<TABLE class='a'><tr><td>1<td>a &amp; b</tr><!-- <tr><td>no</td></tr> --><tr><th>2</table><table><tr><td>3") == [["1", "a & b"], ["2"]]
    nested = "<table><tr><td>out <table><tr><td>in</td></tr></table> side</td><td>b</td></tr><tr><td>last</td></tr></table>"
    assert table_rows(nested) == [["out in side", "b"], ["last"]]
    assert table_rows("<table><td><b>bold</b> 1 < 2</td><tr></tr>") == [["bold 1 < 2"], []]
    assert table_rows("</table>none") == [] and table_rows("<table><tr><td>cut off") == [["cut off"]]


def test_narrow_and_wide_rows(spark):
    wide = "".join(f"<td>{k}</td>" for k in range(15))
    pages = spark.createDataFrame([("p", f"<table><tr><td>a</td><td></td></tr><tr>{wide}</tr></table>"), ("q", None), ("r", "no table")], "page string, html string")
    rows = [tuple(r) for r in first_table_rows(pages).orderBy("row_no").collect()]
    assert rows == [("p", 1, "a", *[None] * 11), ("p", 2, *map(str, range(12)))]
