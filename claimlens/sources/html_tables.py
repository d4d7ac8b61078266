"""The first table of stored web pages as text rows with page lineage.

Pages are rows of a table (page name, html). Real markup leaves cells and rows unclosed, nests
tables and comments rows out, so a small scanner walks the tags of each page up to the end of
its first table, in Arrow batches.
"""

from __future__ import annotations

import html
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.lines import CELLS

# A comment, closed or not, or a tag with its closing slash and name.
MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)[^>]*>", re.DOTALL)


def table_rows(page: str) -> list[list[str]]:
    """The cell texts of each row of the first table; tags are dropped and entities decoded.

    A cell ends with its row, its table or the next cell. The text of a table within a cell
    belongs to that cell.
    """
    rows: list[list[str]] = []
    cell: list[str] | None = None
    depth = at = 0

    def close() -> None:
        nonlocal cell
        if cell is not None:
            rows[-1].append(html.unescape("".join(cell)))
        cell = None

    for tag in MARKUP.finditer(page):
        if cell is not None:
            cell.append(page[at : tag.start()])
        at = tag.end()
        closing, name = tag[1], (tag[2] or "").lower()
        if name == "table":
            depth += -1 if closing else 1
            if closing and depth <= 0:
                if depth == 0:
                    close()
                    return rows
                depth = 0
        elif depth == 1 and name in ("tr", "td", "th"):
            close()
            if name == "tr" and not closing:
                rows.append([])
            elif name != "tr" and not closing:
                # A cell outside any row begins one.
                rows = rows or [[]]
                cell = []
    if cell is not None:
        cell.append(page[at:])
        close()
    return rows


@F.arrow_udf(T.ArrayType(T.ArrayType(T.StringType())))
def first_table(pages: pa.Array) -> pa.Array:
    """:func:`table_rows` of each page; null for a null page. Only one page's rows are Python objects at a time."""
    kind = pa.list_(pa.list_(pa.string()))
    found = [pa.array([table_rows(p.as_py()) if p.is_valid else None], kind) for p in pages]
    return pa.concat_arrays(found) if found else pa.array([], kind)


def first_table_rows(pages: DataFrame, page_col: str = "page", html_col: str = "html") -> DataFrame:
    """One row per <tr> of each page's first table: page, row_no (1-based) and the first
    twelve cell texts. Empty and missing cells are null; pages without a table give no rows."""
    rows = pages.select(F.col(page_col).alias("page"), F.posexplode(first_table(F.col(html_col))).alias("_i", "_cells"))
    cells = [F.get("_cells", F.lit(i)) for i in range(len(CELLS))]
    return rows.select("page", (F.col("_i") + 1).cast("bigint").alias("row_no"), *(F.when(c != "", c).alias(n) for c, n in zip(cells, CELLS)))
