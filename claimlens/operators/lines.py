"""Raw export lines: header detection, records keyed by header label, layout furniture,
blank lines and columns, preambles, sheet stacking, and line accounting.

An export line has lineage (src_file, src_sheet, src_row), its feed, and its first twelve
cells c01..c12. Per-sheet facts (the header line and its labels, column counts) are
aggregated to one row per sheet and joined back; nothing groups a whole sheet's lines into
one task except where noted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.common import present
from claimlens.operators.ordered import join_null_safe, positions

CELLS = [f"c{i:02d}" for i in range(1, 13)]
SHEET = ["src_file", "src_sheet"]
LINE = ["src_file", "src_sheet", "src_row"]

# A subtotal, page total, grand total or total label at the start of a cell (after white
# space), in any case; the word must end the cell or be followed by a non-letter.
FURNITURE = r"(?i)^[\s\p{Z}]*(subtotal|sub total|page total|grand total|total)([^a-z]|$)"


def cells_array(prefix: str = "") -> Column:
    return F.array(*[F.col(f"{prefix}{c}") for c in CELLS])


def with_marker(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Attach the feed's header marker and preamble length (fixed, small spec table)."""
    s = specs.select("feed", "header_marker", "preamble_lines")
    return lines.join(F.broadcast(s), "feed", "left")


def any_cell(pred) -> Column:
    """True when ``pred`` holds for some cell (null cells never count). Written as plain
    column expressions so it stays inside whole-stage code generation."""
    out = None
    for c in CELLS:
        term = F.coalesce(pred(F.col(c)), F.lit(False))
        out = term if out is None else out | term
    return out


def has_marker(marker: Column) -> Column:
    return any_cell(lambda c: c == marker)


def header_lines(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Per sheet: the first line holding the feed's header marker in some cell.

    Returns src_file, src_sheet, header_row, header_cells (the twelve labels) and header_width
    (see :func:`record_map`). One grouped minimum over the marked lines, one row per sheet.
    """
    marked = with_marker(lines, specs).filter(F.coalesce(has_marker(F.col("header_marker")), F.lit(False)))
    first = marked.groupBy(*SHEET).agg(F.min(F.struct("src_row", cells_array().alias("cells"))).alias("_h"))
    labels = F.col("_h.cells")
    named = F.size(F.array_compact(labels))
    width = F.when(F.size(F.array_distinct(F.array_compact(F.slice(labels, 1, named)))) == named, named)
    return first.select(*SHEET, F.col("_h.src_row").alias("header_row"), labels.alias("header_cells"), width.alias("header_width"))


def sheets_without_header(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Sheets where no line holds the feed's header marker, for review."""
    sheets = lines.select("feed", *SHEET).distinct()
    return join_null_safe(sheets, header_lines(lines, specs).select(*SHEET, F.lit(1).alias("_h")), SHEET).filter(
        F.col("_h").isNull()
    ).drop("_h")


def record_map(header: Column, cells: Column, width: Column | None = None) -> Column:
    """Map each non-null header label to the cell at its position; for a label that
    occurs twice the leftmost position wins.

    ``width`` is the number of labels where they differ and stand in the first positions, else
    null. It is found once per sheet and spares most lines the comparison of their labels."""
    entries = [
        (
            header[i].isNotNull() & (F.array_position(header, header[i]) == i + 1),
            F.struct(header[i].alias("key"), cells[i].alias("value")),
        )
        for i in range(len(CELLS))
    ]
    compared = F.map_from_entries(present(*entries))
    if width is None:
        return compared
    return F.when(width.isNotNull(), F.map_from_arrays(F.slice(header, F.lit(1), width), F.slice(cells, F.lit(1), width))).otherwise(compared)


def with_header(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Lines with their sheet's header_row, header_cells and header_width (null for sheets without
    a header line)."""
    return join_null_safe(lines, header_lines(lines, specs), SHEET)


def after_header(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Lines after their sheet's header line, with header_row and header_cells."""
    return with_header(lines, specs).filter(F.col("src_row") > F.col("header_row"))


def promote_header(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every line after its sheet's header line as a record keyed by header label.

    Keeps the twelve cells and header_cells alongside ``record`` for positional work.
    """
    data = after_header(lines, specs)
    return data.withColumn("record", record_map(F.col("header_cells"), cells_array(), F.col("header_width")))


def skip_preamble(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Drop the feed's fixed number of preamble lines in every sheet; lines of feeds
    without a spec are kept."""
    j = lines.join(F.broadcast(specs.select("feed", "preamble_lines")), "feed", "left")
    return j.filter(F.col("src_row") > F.coalesce(F.col("preamble_lines"), F.lit(0))).drop("preamble_lines")


def is_blank() -> Column:
    return F.coalesce(*[F.col(c) for c in CELLS]).isNull()


def drop_blank_rows(lines: DataFrame) -> DataFrame:
    """Drop lines whose twelve cells are all null (empty strings count as present)."""
    return lines.filter(~is_blank())


def is_furniture() -> Column:
    return any_cell(lambda c: c.rlike(FURNITURE))


def classify_layout(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Lines with header_row, header_marker, preamble_lines and the flags
    ``_repeated_header`` and ``_furniture``."""
    j = with_marker(with_header(lines, specs), specs)
    marked = F.coalesce(has_marker(F.col("header_marker")), F.lit(False))
    repeated = marked & F.coalesce(F.col("src_row") > F.col("header_row"), F.lit(False))
    return j.withColumn("_repeated_header", repeated).withColumn("_furniture", F.coalesce(is_furniture(), F.lit(False)))


def drop_furniture_rows(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Drop repeated header lines and subtotal/total lines; keep everything else."""
    c = classify_layout(lines, specs)
    return c.filter(~F.col("_repeated_header") & ~F.col("_furniture")).select(*lines.columns)


def drop_empty_columns(lines: DataFrame) -> DataFrame:
    """Per sheet: the cell columns with at least one non-null value, and how many of the
    twelve are empty throughout."""
    g = lines.groupBy(*SHEET).agg(*[F.count(c).alias(c) for c in CELLS])
    kept = F.filter(F.array(*[F.when(F.col(c) > 0, F.lit(c)) for c in CELLS]), lambda x: x.isNotNull())
    return g.select(*SHEET, kept.alias("kept_columns"), (F.lit(len(CELLS)) - F.size(kept)).cast("int").alias("dropped_count"))


def line_categories(lines: DataFrame, specs: DataFrame) -> DataFrame:
    """Every line with its category: preamble, header, before_header, repeated_header,
    furniture, blank, repeated_data or data (first that applies).

    Repeated data lines are found with a window partitioned by the sheet and all twelve
    cells, so each partition holds only copies of one line.
    """
    c = classify_layout(lines, specs)
    row = F.col("src_row")
    first_pass = (
        F.when(row <= F.coalesce(F.col("preamble_lines"), F.lit(0)), F.lit("preamble"))
        .when(row == F.col("header_row"), F.lit("header"))
        .when(F.col("header_row").isNull() | (row < F.col("header_row")), F.lit("before_header"))
        .when(F.col("_repeated_header"), F.lit("repeated_header"))
        .when(F.col("_furniture"), F.lit("furniture"))
        .when(is_blank(), F.lit("blank"))
    )
    staged = c.withColumn("category", first_pass)
    # Only the remaining lines are compared, so blank or header lines of a huge sheet never
    # gather in one window partition; each partition holds the copies of one data line.
    done = staged.filter(F.col("category").isNotNull())
    rest = staged.filter(F.col("category").isNull())
    w = Window.partitionBy(*SHEET, *CELLS).orderBy("src_row")
    ranked = rest.withColumn(
        "category", F.when(F.row_number().over(w) > 1, F.lit("repeated_data")).otherwise(F.lit("data"))
    )
    return done.select(*lines.columns, "category").unionByName(ranked.select(*lines.columns, "category"))


def line_accounting(categorised: DataFrame) -> DataFrame:
    """Line counts per sheet and category."""
    return categorised.groupBy(*SHEET, "category").agg(F.count(F.lit(1)).alias("lines"))


def stack_sheets(lines: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 across its sheets (sheet name ascending, null
    first, then line number). Sheet offsets come from a small per-sheet count table, and
    positions within a sheet are computed blockwise, so a huge file is not one task."""
    within = positions(lines, SHEET, "src_row", name="_pos")
    counts = lines.groupBy(*SHEET).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("src_file").orderBy(F.col("src_sheet").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(*SHEET, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))
    j = join_null_safe(within, offsets, SHEET)
    return j.withColumn("stack_row", (F.col("_off") + F.col("_pos")).cast("bigint")).select(
        "src_file", "src_sheet", "src_row", "stack_row", *CELLS
    )


def stack_positional(data_lines: DataFrame, names: Sequence[str]) -> DataFrame:
    """Records mapping the i-th supplied name to cell ci, for lines of any sheet layout
    stacked by position; cells beyond the last name are ignored."""
    entries = [F.struct(F.lit(n).alias("k"), F.col(CELLS[i]).alias("v")) for i, n in enumerate(names[: len(CELLS)])]
    return data_lines.select(*LINE, F.map_from_entries(F.array(*entries)).alias("record"))
