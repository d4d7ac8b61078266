"""Jobs over raw agency export lines: layout repair, field parsing, derivations, sheet
joins, value maps and line accounting.

Inputs are the export lines and the feed configuration tables (specs, column layouts,
value maps) of a data folder. The configuration tables are small and fixed; they are
broadcast. Work on lines is per line or per sheet aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount
from claimlens.functions.dates import parse_date
from claimlens.functions.text import (
    clean_key,
    clean_name,
    collapse_appeal,
    collapse_paid_flag,
    parse_flag,
    split_amount_text,
    split_city_state,
)
from claimlens.operators import feeds, fields, fill, lines, recode, sheets
from claimlens.operators.lines import CELLS, LINE, SHEET
from claimlens.session import work_dir
from claimlens.tables import read_table


class ExportTables:
    """The export lines and feed configuration of one data folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lines = read_table(spark, root, "export_lines")
        self.specs = read_table(spark, root, "feed_specs")
        self.columns = read_table(spark, root, "feed_columns")
        self.maps = read_table(spark, root, "value_maps")

    def records(self) -> DataFrame:
        """Lines after their sheet's header line, keyed by header label."""
        return lines.promote_header(self.lines, self.specs)

    def laid_out(self) -> DataFrame:
        """Records with their feed's layout attached."""
        return fields.with_layout(self.records(), self.columns)

    def feeds_with_role(self, role: str) -> DataFrame:
        return self.columns.filter(F.col("role") == role).select("feed").distinct()

    def of_feeds_with(self, df: DataFrame, *roles: str) -> DataFrame:
        out = df
        for r in roles:
            out = out.join(F.broadcast(self.feeds_with_role(r)), "feed", "left_semi")
        return out


# ---------------------------------------------------------------- layout


def skip_preamble_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return lines.skip_preamble(t.lines, t.specs).select(*LINE, "feed", *CELLS)


def promote_header_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return t.records().select(*LINE, "feed", "record")


def sheets_without_header_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return lines.sheets_without_header(t.lines, t.specs)


def drop_blank_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return lines.drop_blank_rows(read_table(spark, root, "export_lines")).select(*LINE, "feed", *CELLS)


def drop_furniture_rows_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return lines.drop_furniture_rows(t.lines, t.specs).select(*LINE, "feed", *CELLS)


def drop_empty_columns_query(spark: SparkSession, root: str) -> DataFrame:
    return lines.drop_empty_columns(read_table(spark, root, "export_lines"))


def ingest_line_accounting_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Line counts per sheet and category; lines other than data are written to a
    quarantine table with their category."""
    t = ExportTables(spark, root)
    target = out or work_dir(spark, "ingest_line_accounting")
    lines.line_categories(t.lines, t.specs).write.mode("error").parquet(f"{target}/categorised")
    categorised = spark.read.parquet(f"{target}/categorised")
    categorised.filter(F.col("category") != "data").write.mode("error").parquet(f"{target}/quarantine")
    return lines.line_accounting(categorised)


def stack_sheets_query(spark: SparkSession, root: str, feed: str = "kansas") -> DataFrame:
    t = ExportTables(spark, root)
    return lines.stack_sheets(t.lines.filter(F.col("feed") == feed))


def stack_positional_query(spark: SparkSession, root: str, feed: str = "kansas", names: list[str] | None = None) -> DataFrame:
    """Data lines of every sheet of ``feed`` stacked by position under one header:
    ``names``, by default the labels of the feed's first sheet layout in position order.
    The default names come from the small fixed layout table."""
    t = ExportTables(spark, root)
    if names is None:
        fc = t.columns.filter((F.col("feed") == feed) & F.col("source_header").isNotNull())
        first = fc.agg(F.min("sheet").alias("s")).collect()[0]["s"]
        fc = fc.filter(F.col("sheet").eqNullSafe(F.lit(first)))
        names = [r["source_header"] for r in fc.orderBy("position").select("source_header").collect()]
    data = lines.after_header(t.lines.filter(F.col("feed") == feed), t.specs)
    return lines.stack_positional(data, names)


def clean_column_names_query(spark: SparkSession, root: str) -> DataFrame:
    fc = read_table(spark, root, "feed_columns").filter(F.col("source_header").isNotNull())
    return fc.select("feed", "sheet", "position", "source_header", clean_name("source_header").alias("clean_name"))


def assign_ids_query(spark: SparkSession, root: str) -> DataFrame:
    """A case id per export line from (feed, src_file, src_sheet, src_row) only: a SHA-256
    of their JSON form, so it is stable across runs and partitionings and distinguishes a
    null sheet from an empty one."""
    t = ExportTables(spark, root)
    key = F.to_json(F.struct("feed", "src_file", "src_sheet", "src_row"))
    j = t.lines.join(F.broadcast(t.specs.select("feed", "state_name")), "feed", "left")
    return j.select(*LINE, "state_name", F.sha2(key, 256).alias("case_id"))


def normalize_unicode_query(spark: SparkSession, root: str) -> DataFrame:
    """NFKC form of every export cell (only lines with non-ASCII text reach Python)."""
    df = read_table(spark, root, "export_lines").select(*LINE, "feed", *CELLS)
    return feeds.normalise_unicode_cells(df)


# ---------------------------------------------------------------- field parsing


def _cells(t: ExportTables, keep) -> DataFrame:
    return fields.column_cells(t.records(), t.columns, keep)


def parse_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    keep = F.col("dest_column").isin("amount_claimed", "amount_assessed", "amount_paid") & F.col("role").isin(
        "value", "final", "outstanding"
    )
    c = _cells(t, keep)
    return c.select(*LINE, "source_header", F.col("raw").alias("raw_amount"), parse_amount("raw").alias("amount"))


def parse_flags_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    c = _cells(t, F.col("role").isin("paid_flag", "affirmed", "appeal", "withdrawn", "owed_flag"))
    return c.select(*LINE, "source_header", F.col("raw").alias("raw_flag"), parse_flag("raw").alias("flag"))


def parse_dates_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    keep = (F.col("dest_column").isin("date_opened", "date_closed", "date_paid") & (F.col("role") == "value")) | (
        F.col("role") == "hearing_date"
    )
    c = _cells(t, keep)
    return c.select(*LINE, "source_header", F.col("raw").alias("raw_date"), parse_date("raw").alias("parsed"))


def normalize_case_keys_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    c = _cells(t, F.col("role") == "case_key")
    return c.select(*LINE, "source_header", F.col("raw").alias("raw_key"), clean_key("raw").alias("clean_key"))


def split_city_state_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    c = _cells(t, F.col("role") == "city_state")
    city, code = split_city_state(F.col("raw"))
    return c.select(*LINE, "raw", city.alias("city"), code.alias("state_code"))


def collapse_flag_text_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    c = _cells(t, F.col("role").isin("appeal", "paid_flag"))
    collapsed = F.when(F.col("role") == "appeal", collapse_appeal("raw")).otherwise(collapse_paid_flag("raw"))
    return c.select(*LINE, "role", "raw", collapsed.alias("collapsed"))


def date_from_parts_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    r = t.of_feeds_with(t.laid_out(), "year", "month", "day")
    d = fields.derived_fields(r)
    return d.select(
        *LINE,
        fields.role_value("year").alias("year_text"),
        fields.role_value("month").alias("month_text"),
        fields.role_value("day").alias("day_text"),
        F.col("parts_date").alias("date_opened"),
    )


def paid_from_flag_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    d = fields.derived_fields(t.of_feeds_with(t.laid_out(), "paid_flag"))
    return d.select(*LINE, "flag", "base", F.col("derived_paid").alias("amount_paid"))


def assessed_if_owed_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    d = fields.derived_fields(t.of_feeds_with(t.laid_out(), "owed_flag"))
    return d.select(*LINE, "owed", "claimed", F.col("derived_assessed").alias("amount_assessed"))


def paid_from_balance_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    d = fields.derived_fields(t.of_feeds_with(t.laid_out(), "final", "outstanding"))
    return d.select(*LINE, "final", "outstanding", F.col("balance_paid").alias("amount_paid"))


def status_from_flags_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    d = fields.derived_fields(t.of_feeds_with(t.laid_out(), "affirmed", "appeal", "hearing_date", "withdrawn"))
    return d.select(*LINE, F.col("derived_status").alias("case_status"))


# ---------------------------------------------------------------- spill columns


def merged_cells(records: DataFrame) -> DataFrame:
    """Add ``merged``: each named position's cell with the unnamed positions after it (up
    to the next named one) appended without separator; null cells count as empty, all
    null gives null.

    Positions are fixed, so nothing is worked out again for each element of an array."""
    hdr, cells, n = F.col("header_cells"), lines.cells_array(), len(CELLS)

    def joined(p: int) -> Column:
        """The cell at ``p`` and the unnamed ones after it."""
        next_name = F.array_position(F.transform(F.slice(hdr, p + 2, n), lambda h: h.isNotNull()), F.lit(True)).cast("int")
        own = F.slice(cells, F.lit(p + 1), F.when(next_name > 0, next_name).otherwise(F.lit(n - p)))
        append = lambda text, cell: F.when(cell.isNull(), text).otherwise(F.concat(F.coalesce(text, F.lit("")), cell))
        return F.aggregate(own, F.lit(None).cast("string"), append)

    named = [
        F.when(hdr[p].isNotNull() & (F.array_position(hdr, hdr[p]) == p + 1), F.struct(hdr[p].alias("key"), joined(p).alias("value")))
        for p in range(n)
    ]
    return records.withColumn("merged", F.map_from_entries(F.array_compact(F.array(*named))))


def merge_split_columns_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    r = t.of_feeds_with(t.records(), "spill")
    return merged_cells(r).select(*LINE, "feed", "merged")


def split_amount_text_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    r = fields.with_layout(merged_cells(t.of_feeds_with(t.records(), "amount_text")), t.columns)
    raw = F.col("merged")[fields.header_of_role("amount_text")]
    amount, action = split_amount_text(raw)
    return r.select(*LINE, raw.alias("raw"), amount.alias("amount"), action.alias("action"))


# ---------------------------------------------------------------- fills and rollups


def _fill_inputs(t: ExportTables) -> DataFrame:
    data = lines.after_header(t.lines, t.specs)
    return data.join(F.broadcast(t.specs.select("feed", "fill_columns", "fill_key")), "feed", "inner")


def forward_fill_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    d = _fill_inputs(t).filter((F.size("fill_columns") > 0) & F.col("fill_key").isNull())
    return fill.forward_fill(d).select(*LINE, "feed", "filled")


def grouped_filled(t: ExportTables) -> DataFrame:
    d = _fill_inputs(t).filter(F.col("fill_key").isNotNull())
    return fill.grouped_forward_fill(d)


def grouped_forward_fill_query(spark: SparkSession, root: str) -> DataFrame:
    return grouped_filled(ExportTables(spark, root)).select(*LINE, "feed", "record")


def rollup_claims_query(spark: SparkSession, root: str) -> DataFrame:
    """Claim lines of case-keyed reports summed per file and identifying values, after the
    grouped fill and without blank, repeated header and total lines."""
    t = ExportTables(spark, root)
    dropped = F.col("_repeated_header") | F.col("_furniture") | lines.is_blank()
    marked = lines.classify_layout(t.lines, t.specs).filter(F.col("src_row") > F.col("header_row")).withColumn("_dropped", dropped)
    keyed = t.specs.filter(F.col("fill_key").isNotNull()).select("feed", "fill_key")
    kept = fill.grouped_forward_fill(marked.join(F.broadcast(keyed), "feed")).filter(~F.col("_dropped"))
    amounts = (
        t.columns.filter(F.col("dest_column").isin("amount_claimed", "amount_assessed", "amount_paid"))
        .select("feed", "source_header", "dest_column")
        .distinct()
    )
    return fill.rollup_claims(kept, amounts)


# ---------------------------------------------------------------- sheet joins


def _sheet_records(t: ExportTables, feed: str, sheet: str) -> DataFrame:
    r = t.records().filter((F.col("feed") == feed) & (F.col("src_sheet") == sheet))
    return fields.with_layout(r, t.columns)


def concat_distinct_query(spark: SparkSession, root: str, feed: str = "utah", sheet: str = "Parties") -> DataFrame:
    t = ExportTables(spark, root)
    r = _sheet_records(t, feed, sheet).select(
        "src_file", "src_row", fields.role_value("case_key").alias("case_key"),
        fields.dest_value("employer_name").alias("employer"),
    )
    out = sheets.concat_distinct(r, "case_key", "employer")
    return out.select(F.lit(feed).alias("feed"), "case_key", F.col("joined").alias("employer_names"))


def _claims(t: ExportTables, feed: str, sheet: str) -> DataFrame:
    return _sheet_records(t, feed, sheet).select(*LINE, fields.role_value("case_key").alias("case_key"))


def join_first_match_query(
    spark: SparkSession, root: str, feed: str = "utah", claims: str = "Claims", openings: str = "Openings",
    description_header: str = "Description",
) -> DataFrame:
    t = ExportTables(spark, root)
    right = _sheet_records(t, feed, openings).select(
        "src_file", "src_row", fields.role_value("case_key").alias("case_key"),
        fields.dest_value("date_opened").alias("opened_text"),
        F.col("record")[description_header].alias("description"),
    )
    return sheets.join_first_match(_claims(t, feed, claims), right, "case_key", ["opened_text", "description"]).select(
        *LINE, "case_key", "opened_text", "description"
    )


def join_collapsed_query(
    spark: SparkSession, root: str, feed: str = "utah", claims: str = "Claims", parties: str = "Parties"
) -> DataFrame:
    t = ExportTables(spark, root)
    names = concat_distinct_query(spark, root, feed, parties).select("case_key", "employer_names")
    return _claims(t, feed, claims).join(names, "case_key", "left").select(*LINE, "case_key", "employer_names")


def join_on_clean_key_query(
    spark: SparkSession, root: str, feed: str = "south_carolina", cases: str = "Cases", payments: str = "Payments"
) -> DataFrame:
    t = ExportTables(spark, root)
    left = _sheet_records(t, feed, cases).select(*LINE, fields.role_value("case_key").alias("_key"))
    right = _sheet_records(t, feed, payments).select(
        F.col("src_file").alias("payment_src_file"), F.col("src_row").alias("payment_src_row"),
        fields.role_value("case_key").alias("_pkey"),
        fields.dest_value("amount_assessed").alias("assessed_text"),
        fields.dest_value("amount_paid").alias("paid_text"),
    )
    j = sheets.join_on_clean_key(left, right, F.col("_key"), F.col("_pkey"))
    return j.select(*LINE, "clean_key", "payment_src_file", "payment_src_row", "assessed_text", "paid_text")


# ---------------------------------------------------------------- value maps


def _status_lines(t: ExportTables) -> DataFrame:
    c = _cells(t, (F.col("dest_column") == "case_status") & (F.col("role") == "value"))
    return c.select(*LINE, "feed", F.col("raw").alias("raw_status"))


def recode_values_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return recode.recode(_status_lines(t), "raw_status", t.maps, "case_status").select(
        *LINE, "feed", "raw_status", "status", "mapped"
    )


def drop_sentinel_rows_query(spark: SparkSession, root: str) -> DataFrame:
    return recode.drop_sentinel(recode_values_query(spark, root))


def _category_cells(t: ExportTables) -> DataFrame:
    c = _cells(t, (F.col("dest_column") == "violation_category") & F.col("role").isin("value", "list"))
    return c.select(*LINE, "feed", "role", "raw")


def explode_violations_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    specs = t.specs.filter(F.col("explode_delimiter").isNotNull()).select("feed", "explode_delimiter")
    c = _cells(t, F.col("role") == "list").join(F.broadcast(specs), "feed", "inner")
    e = recode.explode_pieces(c.select(*LINE, "raw", "explode_delimiter"), F.col("raw"), F.col("explode_delimiter"))
    return e.select(*LINE, "position", "piece")


def distinct_values_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    c = _cells(t, F.col("dest_column").isin("case_status", "violation_category") & F.col("role").isin("value", "list"))
    g = c.groupBy("feed", "dest_column", F.col("raw").alias("value")).agg(F.count(F.lit(1)).alias("rows"))
    return g.orderBy("feed", "dest_column", F.col("value").asc_nulls_first())


def _data_labels(t: ExportTables) -> DataFrame:
    """The raw status and category labels of each feed's lines, with their line or piece counts."""
    status = _status_lines(t).filter(F.col("raw_status").isNotNull()).select(
        "feed", F.lit("case_status").alias("column_name"), F.col("raw_status").alias("label")
    )
    cats = _category_cells(t)
    specs = t.specs.select("feed", "explode_delimiter")
    listed = cats.filter(F.col("role") == "list").join(F.broadcast(specs), "feed", "left")
    pieces = recode.explode_pieces(
        listed.select("feed", "raw", "explode_delimiter"), F.col("raw"), F.coalesce("explode_delimiter", F.lit(","))
    ).select(
        "feed", F.lit("violation_category").alias("column_name"), F.col("piece").alias("label")
    )
    plain = cats.filter(F.col("role") == "value").select(
        "feed", F.lit("violation_category").alias("column_name"), F.col("raw").alias("label")
    )
    labels = status.unionByName(pieces).unionByName(plain.filter(F.col("label").isNotNull()))
    return labels.filter(F.col("label").isNotNull()).groupBy("feed", "column_name", "label").agg(
        F.count(F.lit(1)).alias("rows")
    )


def data_labels_query(spark: SparkSession, root: str) -> DataFrame:
    return _data_labels(ExportTables(spark, root))


def audit_value_maps_query(spark: SparkSession, root: str) -> DataFrame:
    t = ExportTables(spark, root)
    return recode.audit(_data_labels(t), t.maps)


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements over the export tables, stating each job's rule directly: header
# line per sheet, values by header label (leftmost label wins), then the rule.

_CELLS_LIST = "[" + ", ".join(f"l.{c}" for c in CELLS) + "]"
_STRIP = r"regexp_replace({x}, '^[\s\p{{Z}}]+|[\s\p{{Z}}]+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


# hdr: first header line per sheet; data: lines after it with header_cells and cells;
# cc: one row per (data line, layout column) with the raw value under its header.
LINES_CTE = f"""
WITH hdr AS (
  SELECT l.src_file, l.src_sheet, min(l.src_row) AS header_row
  FROM export_lines l JOIN feed_specs s ON l.feed = s.feed
  WHERE list_contains({_CELLS_LIST}, s.header_marker)
  GROUP BY l.src_file, l.src_sheet
),
hcells AS (
  SELECT h.src_file, h.src_sheet, h.header_row, {_CELLS_LIST} AS header_cells
  FROM hdr h JOIN export_lines l
    ON l.src_file = h.src_file AND l.src_sheet IS NOT DISTINCT FROM h.src_sheet AND l.src_row = h.header_row
),
data AS (
  SELECT l.*, h.header_row, h.header_cells, {_CELLS_LIST} AS cells
  FROM export_lines l JOIN hcells h ON l.src_file = h.src_file AND l.src_sheet IS NOT DISTINCT FROM h.src_sheet
  WHERE l.src_row > h.header_row
),
cc AS (
  SELECT d.src_file, d.src_sheet, d.src_row, d.feed, fc.source_header, fc.dest_column, fc.role,
         d.cells[list_position(d.header_cells, fc.source_header)] AS raw
  FROM data d JOIN feed_columns fc ON fc.feed = d.feed AND (fc.sheet IS NULL OR fc.sheet = d.src_sheet)
  WHERE fc.source_header IS NOT NULL
)
"""

_AMOUNT_NUM = r"regexp_replace(regexp_replace(t, ',', '', 'g'), '[km]$', '')"
AMOUNT_SQL = rf"""CAST(round_even(CASE
  WHEN {{x}} IS NULL THEN NULL
  WHEN regexp_full_match(trim({{x}}), '-?[0-9]+(\.[0-9]+)?') THEN CAST(trim({{x}}) AS DECIMAL(30,8))
  WHEN list_bool_or(list_transform(regexp_extract_all({{x}}, '(^|[\s$])([0-9.,]+[km]?)', 2),
         lambda t: NOT regexp_full_match({_AMOUNT_NUM}, '([0-9]+\.?[0-9]*|\.[0-9]+)'))) THEN NULL
  ELSE list_min(list_transform(regexp_extract_all({{x}}, '(^|[\s$])([0-9.,]+[km]?)', 2),
         lambda t: CAST({_AMOUNT_NUM} AS DECIMAL(30,8))
                   * CASE WHEN t LIKE '%k' THEN 1000 WHEN t LIKE '%m' THEN 1000000 ELSE 1 END))
END, 2) AS DECIMAL(18,2))"""


def _amount(x: str) -> str:
    return AMOUNT_SQL.format(x=x)


def _flag(x: str) -> str:
    t = f"lower({_strip(x)})"
    return (
        f"CASE WHEN {t} IN ('y','yes','t','true','on','1') THEN true "
        f"WHEN {t} IN ('n','no','f','false','off','0','') THEN false END"
    )


_MONTHS = "['january','february','march','april','may','june','july','august','september','october','november','december']"


def _date(x: str) -> str:
    t = _strip(x)

    def iso(y, m, d, time="'00:00:00'"):
        return f"try_strptime(printf('%04d-%02d-%02d %s', {y}, {m}, {d}, {time}), '%Y-%m-%d %H:%M:%S')"


    def g(pat, i):
        return f"CAST(regexp_extract({t}, '{pat}', {i}) AS INTEGER)"

    mdy4 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    mdy2 = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$"
    isod = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    isot = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})$"
    dmon = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{4})$"
    mdy = r"^([A-Za-z]+) ([0-9]{1,2}), ([0-9]{4})$"
    yy = g(mdy2, 3)
    abbr = f"list_position(list_transform({_MONTHS}, lambda m: m[1:3]), lower(regexp_extract({t}, '{dmon}', 2)))"
    full = f"list_position({_MONTHS}, lower(regexp_extract({t}, '{mdy}', 1)))"
    return f"""CASE
  WHEN regexp_matches({t}, '{mdy4}') THEN {iso(g(mdy4, 3), g(mdy4, 1), g(mdy4, 2))}
  WHEN regexp_matches({t}, '{mdy2}') THEN {iso(f"CASE WHEN {yy} <= 68 THEN {yy} + 2000 ELSE {yy} + 1900 END", g(mdy2, 1), g(mdy2, 2))}
  WHEN regexp_matches({t}, '{isod}') THEN {iso(g(isod, 1), g(isod, 2), g(isod, 3))}
  WHEN regexp_matches({t}, '{isot}') THEN {iso(g(isot, 1), g(isot, 2), g(isot, 3), f"printf('%02d:%s:%s', {g(isot, 4)}, regexp_extract({t}, '{isot}', 5), regexp_extract({t}, '{isot}', 6))")}
  WHEN regexp_matches({t}, '{dmon}') AND {abbr} IS NOT NULL THEN {iso(g(dmon, 3), abbr, g(dmon, 1))}
  WHEN regexp_matches({t}, '{mdy}') AND {full} IS NOT NULL THEN {iso(g(mdy, 3), full, g(mdy, 2))}
  WHEN regexp_matches({t}, '^[0-9]{{5}}$') THEN CAST(DATE '1899-12-30' + CAST({t} AS INTEGER) AS TIMESTAMP)
END"""


_LINE = "src_file, src_sheet, src_row"

PARSE_AMOUNTS_SQL = LINES_CTE + f"""
SELECT {_LINE}, source_header, raw AS raw_amount, {_amount('raw')} AS amount FROM cc
WHERE dest_column IN ('amount_claimed', 'amount_assessed', 'amount_paid') AND role IN ('value', 'final', 'outstanding')
"""

PARSE_FLAGS_SQL = LINES_CTE + f"""
SELECT {_LINE}, source_header, raw AS raw_flag, {_flag('raw')} AS flag FROM cc
WHERE role IN ('paid_flag', 'affirmed', 'appeal', 'withdrawn', 'owed_flag')
"""

PARSE_DATES_SQL = LINES_CTE + f"""
SELECT {_LINE}, source_header, raw AS raw_date, {_date('raw')} AS parsed FROM cc
WHERE (dest_column IN ('date_opened', 'date_closed', 'date_paid') AND role = 'value') OR role = 'hearing_date'
"""

NORMALIZE_CASE_KEYS_SQL = LINES_CTE + f"""
SELECT {_LINE}, source_header, raw AS raw_key, lower({_strip('raw')}) AS clean_key FROM cc WHERE role = 'case_key'
"""

_CITY = r"(?s)^(.*?),?\s+([A-Z]{2}) *$"
SPLIT_CITY_STATE_SQL = LINES_CTE + f"""
SELECT {_LINE}, raw,
       CASE WHEN regexp_matches(raw, '{_CITY}') THEN {_strip(f"regexp_extract(raw, '{_CITY}', 1)")} ELSE {_strip('raw')} END AS city,
       CASE WHEN regexp_matches(raw, '{_CITY}') THEN regexp_extract(raw, '{_CITY}', 2) END AS state_code
FROM cc WHERE role = 'city_state'
"""

COLLAPSE_FLAG_TEXT_SQL = LINES_CTE + f"""
SELECT {_LINE}, role, raw,
       CASE WHEN role = 'appeal' THEN CASE WHEN contains(lower(raw), 'yes') THEN 'Yes' ELSE raw END
            ELSE CASE WHEN raw IS NULL OR raw = '' THEN 'No' WHEN raw = 'N/A' THEN NULL ELSE raw END END AS collapsed
FROM cc WHERE role IN ('appeal', 'paid_flag')
"""

_PIVOT = LINES_CTE + """,
pv AS (
  SELECT src_file, src_sheet, src_row, feed,
    max(raw) FILTER (WHERE role = 'year') AS year_text,
    max(raw) FILTER (WHERE role = 'month') AS month_text,
    max(raw) FILTER (WHERE role = 'day') AS day_text,
    max(raw) FILTER (WHERE role = 'paid_flag') AS paid_flag,
    max(raw) FILTER (WHERE role = 'owed_flag') AS owed_flag,
    max(raw) FILTER (WHERE role = 'final') AS final_text,
    max(raw) FILTER (WHERE role = 'outstanding') AS outstanding_text,
    max(raw) FILTER (WHERE role = 'affirmed') AS affirmed,
    max(raw) FILTER (WHERE role = 'appeal') AS appeal,
    max(raw) FILTER (WHERE role = 'hearing_date') AS hearing,
    max(raw) FILTER (WHERE role = 'withdrawn') AS withdrawn,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'amount_claimed') AS claimed_text,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'amount_assessed') AS assessed_text,
    bool_or(role = 'value' AND dest_column = 'amount_assessed') AS has_assessed
  FROM cc GROUP BY src_file, src_sheet, src_row, feed
),
roles AS (SELECT feed, list(DISTINCT role) AS roles FROM feed_columns GROUP BY feed)
"""


def _feeds_with(*roles: str) -> str:
    return " AND ".join(f"list_contains(roles, '{r}')" for r in roles)


def _part(x: str) -> str:
    return _strip(x)


DATE_FROM_PARTS_SQL = _PIVOT + f"""
SELECT {_LINE}, year_text, month_text, day_text,
  CASE WHEN regexp_full_match({_part('year_text')}, '[0-9]+') AND regexp_full_match({_part('month_text')}, '[0-9]+')
            AND regexp_full_match({_part('day_text')}, '[0-9]+')
       THEN try_strptime(printf('%04d-%02d-%02d', CAST({_part('year_text')} AS INTEGER), CAST({_part('month_text')} AS INTEGER),
                                CAST({_part('day_text')} AS INTEGER)), '%Y-%m-%d') END AS date_opened
FROM pv JOIN roles USING (feed) WHERE {_feeds_with('year', 'month', 'day')}
"""

PAID_FROM_FLAG_SQL = _PIVOT + f"""
SELECT {_LINE}, flag, base,
       CASE WHEN flag THEN base WHEN NOT flag THEN CAST(0 AS DECIMAL(18,2)) END AS amount_paid
FROM (SELECT *, {_flag('paid_flag')} AS flag,
             CASE WHEN has_assessed THEN {_amount('assessed_text')} ELSE {_amount('claimed_text')} END AS base
      FROM pv JOIN roles USING (feed) WHERE {_feeds_with('paid_flag')})
"""

ASSESSED_IF_OWED_SQL = _PIVOT + f"""
SELECT {_LINE}, owed, claimed, CASE WHEN owed THEN claimed END AS amount_assessed
FROM (SELECT *, {_flag('owed_flag')} AS owed, {_amount('claimed_text')} AS claimed
      FROM pv JOIN roles USING (feed) WHERE {_feeds_with('owed_flag')})
"""

PAID_FROM_BALANCE_SQL = _PIVOT + f"""
SELECT {_LINE}, final, outstanding,
       CAST(CASE WHEN outstanding > 0 THEN final - outstanding ELSE final END AS DECIMAL(18,2)) AS amount_paid
FROM (SELECT *, {_amount('final_text')} AS final, {_amount('outstanding_text')} AS outstanding
      FROM pv JOIN roles USING (feed) WHERE {_feeds_with('final', 'outstanding')})
"""

STATUS_FROM_FLAGS_SQL = _PIVOT + f"""
SELECT {_LINE},
  CASE WHEN coalesce({_flag('affirmed')}, false) THEN 'affirmed'
       WHEN coalesce({_flag('appeal')}, false) AND hearing IS NOT NULL THEN 'overturned'
       WHEN coalesce({_flag('appeal')}, false) THEN 'pending appeal'
       WHEN coalesce({_flag('withdrawn')}, false) THEN 'withdrawn'
       ELSE 'closed' END AS case_status
FROM pv JOIN roles USING (feed) WHERE {_feeds_with('affirmed', 'appeal', 'hearing_date', 'withdrawn')}
"""

_RECODED = LINES_CTE + """,
vm AS (
  SELECT feed, raw_label, arg_max(mapped_label, entry_no) AS mapped_label, true AS hit
  FROM value_maps WHERE column_name = 'case_status' GROUP BY feed, raw_label
),
rv AS (
  SELECT cc.src_file, cc.src_sheet, cc.src_row, cc.feed, cc.raw AS raw_status,
         CASE WHEN vm.hit THEN vm.mapped_label ELSE cc.raw END AS status, coalesce(vm.hit, false) AS mapped
  FROM cc LEFT JOIN vm ON vm.feed = cc.feed AND vm.raw_label = cc.raw
  WHERE cc.dest_column = 'case_status' AND cc.role = 'value'
)
"""

RECODE_VALUES_SQL = _RECODED + "SELECT * FROM rv"
DROP_SENTINEL_ROWS_SQL = _RECODED + "SELECT * FROM rv WHERE status IS DISTINCT FROM 'drop'"

EXPLODE_VIOLATIONS_SQL = LINES_CTE + f"""
SELECT src_file, src_sheet, src_row, CAST(pos - 1 AS INTEGER) AS position, {_strip('piece')} AS piece
FROM (
  SELECT cc.src_file, cc.src_sheet, cc.src_row,
         unnest(coalesce(string_split(cc.raw, s.explode_delimiter), [NULL])) AS piece,
         generate_subscripts(coalesce(string_split(cc.raw, s.explode_delimiter), [NULL]), 1) AS pos
  FROM cc JOIN feed_specs s ON s.feed = cc.feed
  WHERE cc.role = 'list' AND s.explode_delimiter IS NOT NULL
)
"""

DISTINCT_VALUES_SQL = LINES_CTE + """
SELECT feed, dest_column, raw AS value, CAST(count(*) AS BIGINT) AS rows FROM cc
WHERE dest_column IN ('case_status', 'violation_category') AND role IN ('value', 'list')
GROUP BY feed, dest_column, raw ORDER BY feed, dest_column, value NULLS FIRST
"""

SKIP_PREAMBLE_SQL = f"""
SELECT {_LINE}, l.feed, {", ".join(CELLS)} FROM export_lines l LEFT JOIN feed_specs s ON s.feed = l.feed
WHERE l.src_row > coalesce(s.preamble_lines, 0)
"""

DROP_BLANK_ROWS_SQL = f"""
SELECT {_LINE}, feed, {", ".join(CELLS)} FROM export_lines WHERE coalesce({", ".join(CELLS)}) IS NOT NULL
"""

_FURN = "^(subtotal|sub total|page total|grand total|total)([^a-z]|$)"
_LAYOUT_CTE = LINES_CTE + f""",
lay AS (
  SELECT l.*, h.header_row, s.preamble_lines,
    list_contains({_CELLS_LIST}, s.header_marker) AND coalesce(l.src_row > h.header_row, false) AS rep,
    coalesce(list_bool_or(list_transform({_CELLS_LIST}, lambda c: regexp_matches(lower({_strip('c')}), '{_FURN}'))), false) AS furn,
    coalesce({", ".join('l.' + c for c in CELLS)}) IS NULL AS blank
  FROM export_lines l LEFT JOIN feed_specs s ON s.feed = l.feed
  LEFT JOIN hdr h ON h.src_file = l.src_file AND h.src_sheet IS NOT DISTINCT FROM l.src_sheet
)
"""

DROP_FURNITURE_ROWS_SQL = _LAYOUT_CTE + f"""
SELECT {_LINE}, feed, {", ".join(CELLS)} FROM lay WHERE NOT rep AND NOT furn
"""

INGEST_LINE_ACCOUNTING_SQL = _LAYOUT_CTE + f""",
cat1 AS (
  SELECT *, CASE
    WHEN src_row <= coalesce(preamble_lines, 0) THEN 'preamble'
    WHEN src_row = header_row THEN 'header'
    WHEN header_row IS NULL OR src_row < header_row THEN 'before_header'
    WHEN rep THEN 'repeated_header'
    WHEN furn THEN 'furniture'
    WHEN blank THEN 'blank' END AS c1
  FROM lay
),
cat2 AS (
  SELECT *, coalesce(c1, CASE WHEN row_number() OVER (
      PARTITION BY src_file, src_sheet, c1, {", ".join(CELLS)} ORDER BY src_row) > 1 THEN 'repeated_data' ELSE 'data' END) AS category
  FROM cat1
)
SELECT src_file, src_sheet, category, CAST(count(*) AS BIGINT) AS lines FROM cat2 GROUP BY src_file, src_sheet, category
"""

DROP_EMPTY_COLUMNS_SQL = f"""
SELECT src_file, src_sheet, kept AS kept_columns, CAST(12 - len(kept) AS INTEGER) AS dropped_count FROM (
  SELECT src_file, src_sheet, list_filter([{", ".join(f"CASE WHEN count({c}) > 0 THEN '{c}' END" for c in CELLS)}],
                                           lambda x: x IS NOT NULL) AS kept
  FROM export_lines GROUP BY src_file, src_sheet
)
"""

CLEAN_COLUMN_NAMES_SQL = """
SELECT feed, sheet, position, source_header,
       lower(regexp_replace(regexp_replace(source_header, '[^A-Za-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')) AS clean_name
FROM feed_columns WHERE source_header IS NOT NULL
"""

STACK_SHEETS_SQL = f"""
SELECT src_file, src_sheet, src_row,
       row_number() OVER (PARTITION BY src_file ORDER BY src_sheet ASC NULLS FIRST, src_row) AS stack_row,
       {", ".join(CELLS)}
FROM export_lines WHERE feed = 'kansas'
"""

_SHEET_VALUES = LINES_CTE + """,
sv AS (
  SELECT src_file, src_sheet, src_row, feed,
    max(raw) FILTER (WHERE role = 'case_key') AS case_key,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'employer_name') AS employer,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'date_opened') AS opened_text,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'amount_assessed') AS assessed_text,
    max(raw) FILTER (WHERE role = 'value' AND dest_column = 'amount_paid') AS paid_text
  FROM cc GROUP BY src_file, src_sheet, src_row, feed
),
parties AS (
  SELECT case_key, string_agg(employer, ',' ORDER BY fs, fr) AS employer_names FROM (
    SELECT case_key, employer, min(src_file) AS fs, arg_min(src_row, src_file || lpad(CAST(src_row AS VARCHAR), 20, '0')) AS fr
    FROM sv WHERE feed = 'utah' AND src_sheet = 'Parties' AND case_key IS NOT NULL AND employer IS NOT NULL
    GROUP BY case_key, employer
  ) GROUP BY case_key
),
keys AS (SELECT DISTINCT case_key FROM sv WHERE feed = 'utah' AND src_sheet = 'Parties' AND case_key IS NOT NULL)
"""

CONCAT_DISTINCT_SQL = _SHEET_VALUES + """
SELECT 'utah' AS feed, keys.case_key, parties.employer_names FROM keys LEFT JOIN parties USING (case_key)
"""

JOIN_COLLAPSED_SQL = _SHEET_VALUES + """
SELECT c.src_file, c.src_sheet, c.src_row, c.case_key, p.employer_names
FROM sv c LEFT JOIN parties p ON p.case_key = c.case_key
WHERE c.feed = 'utah' AND c.src_sheet = 'Claims'
"""

JOIN_FIRST_MATCH_SQL = _SHEET_VALUES + """,
firsts AS (
  SELECT f.*, d.cells[list_position(d.header_cells, 'Description')] AS description FROM (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY case_key ORDER BY src_file, src_row) AS rn
                   FROM sv WHERE feed = 'utah' AND src_sheet = 'Openings' AND case_key IS NOT NULL) WHERE rn = 1
  ) f JOIN data d ON d.src_file = f.src_file AND d.src_sheet = f.src_sheet AND d.src_row = f.src_row
)
SELECT c.src_file, c.src_sheet, c.src_row, c.case_key, f.opened_text, f.description
FROM sv c LEFT JOIN firsts f ON f.case_key = c.case_key
WHERE c.feed = 'utah' AND c.src_sheet = 'Claims'
"""

JOIN_ON_CLEAN_KEY_SQL = _SHEET_VALUES + f""",
cs AS (SELECT *, lower({_strip('case_key')}) AS ck FROM sv WHERE feed = 'south_carolina' AND src_sheet = 'Cases'),
ps AS (SELECT *, lower({_strip('case_key')}) AS ck FROM sv WHERE feed = 'south_carolina' AND src_sheet = 'Payments')
SELECT cs.src_file, cs.src_sheet, cs.src_row, cs.ck AS clean_key, ps.src_file AS payment_src_file,
       ps.src_row AS payment_src_row, ps.assessed_text, ps.paid_text
FROM cs LEFT JOIN ps ON cs.ck = ps.ck
"""

AUDIT_VALUE_MAPS_SQL = LINES_CTE + f""",
labels AS (
  SELECT feed, 'case_status' AS column_name, raw AS label FROM cc
  WHERE dest_column = 'case_status' AND role = 'value' AND raw IS NOT NULL
  UNION ALL
  SELECT cc.feed, 'violation_category', {_strip('piece')} FROM cc JOIN feed_specs s ON s.feed = cc.feed,
    unnest(string_split(cc.raw, coalesce(s.explode_delimiter, ','))) AS u(piece)
  WHERE cc.dest_column = 'violation_category' AND cc.role = 'list' AND cc.raw IS NOT NULL
  UNION ALL
  SELECT feed, 'violation_category', raw FROM cc
  WHERE dest_column = 'violation_category' AND role = 'value' AND raw IS NOT NULL
),
counted AS (SELECT feed, column_name, label, CAST(count(*) AS BIGINT) AS rows FROM labels GROUP BY ALL),
entries AS (SELECT DISTINCT feed, column_name, raw_label AS label FROM value_maps)
SELECT c.feed, c.column_name, c.label, 'unmapped' AS finding, c.rows FROM counted c
WHERE NOT EXISTS (SELECT 1 FROM entries e WHERE e.feed = c.feed AND e.column_name = c.column_name AND e.label = c.label)
UNION ALL
SELECT e.feed, e.column_name, e.label, 'unused', CAST(0 AS BIGINT) FROM entries e
WHERE NOT EXISTS (SELECT 1 FROM counted c WHERE e.feed = c.feed AND e.column_name = c.column_name AND e.label = c.label)
"""

SHEETS_WITHOUT_HEADER_SQL = LINES_CTE + """
SELECT DISTINCT l.feed, l.src_file, l.src_sheet FROM export_lines l
WHERE NOT EXISTS (SELECT 1 FROM hdr h WHERE h.src_file = l.src_file AND h.src_sheet IS NOT DISTINCT FROM l.src_sheet)
"""

_AMOUNT_IN_TEXT = r"\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?"

SPLIT_AMOUNT_TEXT_SQL = LINES_CTE + f""",
sp AS (
  SELECT d.src_file, d.src_sheet, d.src_row, d.cells, d.header_cells,
         list_position(d.header_cells, fc.source_header) AS pos
  FROM data d JOIN feed_columns fc ON fc.feed = d.feed AND (fc.sheet IS NULL OR fc.sheet = d.src_sheet)
  WHERE fc.role = 'amount_text'
    AND d.feed IN (SELECT feed FROM feed_columns WHERE role = 'spill')
),
span AS (
  SELECT *, coalesce(list_min(list_filter(range(pos + 1, 13), lambda i: header_cells[i] IS NOT NULL)), 13) AS nxt FROM sp
),
m AS (
  SELECT src_file, src_sheet, src_row,
         CASE WHEN list_bool_or(list_transform(cells[pos:nxt - 1], lambda x: x IS NOT NULL))
              THEN array_to_string(list_transform(cells[pos:nxt - 1], lambda x: coalesce(x, '')), '') END AS raw
  FROM span
)
SELECT src_file, src_sheet, src_row, raw,
       CASE WHEN regexp_matches(raw, '{_AMOUNT_IN_TEXT}')
            THEN CAST(replace(replace(regexp_extract(raw, '{_AMOUNT_IN_TEXT}', 0), '$', ''), ',', '') AS DECIMAL(18,2)) END AS amount,
       nullif({_strip(f"regexp_replace(raw, '{_AMOUNT_IN_TEXT}', '', 'g')")}, '') AS action
FROM m
"""
