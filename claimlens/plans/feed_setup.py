"""Checks of the feed configuration against new deliveries: sheet headers against the listed
columns, and raw labels against what other feeds' value maps make of them.

Both run before a normalisation, so that a renamed column or a new label is noticed while the
published table is still the old one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.feeds import nfkc_cells
from claimlens.operators.lines import SHEET, cells_array, has_marker, with_marker
from claimlens.operators.ordered import join_null_safe
from claimlens.operators.recode import latest_entries
from claimlens.plans.exports import LINES_CTE, data_labels_query
from claimlens.tables import read_table


def _listing(feed_columns: DataFrame) -> DataFrame:
    """Per feed and sheet the columns listed for it, in ``listed``; unnamed columns leave no entry."""
    column = F.struct(F.col("source_header").alias("label"), "position", F.col("dest_column").alias("dest"))
    return feed_columns.groupBy("feed", F.col("sheet").alias("src_sheet")).agg(
        F.collect_set(F.when(F.col("source_header").isNotNull(), column)).alias("listed")
    )


def layout_findings(lines: DataFrame, specs: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """One row per sheet: how its header departs from the columns listed for its feed.

    ``finding`` is no_header, unlisted (nothing is listed for the sheet), changed or as_listed.
    ``lost_columns`` are the canonical columns that no label in the header supplies any more.
    """
    marked = with_marker(lines, specs).withColumn("_cells", cells_array())
    sheets = marked.groupBy(*SHEET).agg(
        F.min(F.struct("src_row", "feed")).alias("_first"),
        F.min(F.when(has_marker(F.col("header_marker")), F.struct("src_row", "_cells", "feed"))).alias("_head"),
    )
    sheets = sheets.select(
        *SHEET, F.when(F.col("_head").isNotNull(), F.col("_head.feed")).otherwise(F.col("_first.feed")).alias("feed"), F.col("_head._cells").alias("header")
    )
    found = join_null_safe(sheets, F.broadcast(_listing(feed_columns)), ["feed", "src_sheet"])

    listed = F.coalesce("listed", F.array().cast(found.schema["listed"].dataType))
    found = found.withColumns({"_listed": listed, "_labels": F.array_distinct(F.array_compact("header"))})
    names = F.array_distinct(F.transform("_listed", lambda c: c.label))
    present = lambda c: F.array_contains("_labels", c.label)

    def stays(label: Column) -> Column:
        return F.exists("_listed", lambda c: (c.label == label) & (c.position == F.array_position("header", label)))

    dests = lambda columns: F.array_compact(F.transform(columns, lambda c: c.dest))
    lists = {
        "missing": F.array_except(names, "_labels"),
        "added": F.array_except("_labels", names),
        "moved": F.filter(F.array_intersect("_labels", names), lambda x: ~F.coalesce(stays(x), F.lit(False))),
        "lost_columns": F.array_except(dests(F.filter("_listed", lambda c: ~present(c))), dests(F.filter("_listed", present))),
    }
    none = F.array().cast("array<string>")
    found = found.withColumns({n: F.when(F.col("header").isNotNull(), F.array_sort(c)).otherwise(none) for n, c in lists.items()})
    finding = (
        F.when(F.col("header").isNull(), "no_header")
        .when(F.col("listed").isNull(), "unlisted")
        .when(F.size("missing") + F.size("added") + F.size("moved") > 0, "changed")
        .otherwise("as_listed")
    )
    return found.select(*SHEET, "feed", finding.alias("finding"), *lists)


def audit_feed_layouts_query(spark: SparkSession, root: str) -> DataFrame:
    return layout_findings(*(read_table(spark, root, n) for n in ("export_lines", "feed_specs", "feed_columns")))


def cleaned(label: str) -> Column:
    """A label for comparison: NFKC, lower case, one space for whatever isn't a letter, mark or number."""
    normal = nfkc_cells(F.array(label))[0]
    return F.trim(F.regexp_replace(F.lower(normal), r"[^\p{L}\p{M}\p{N}]+", " "))


def map_suggestions(labels: DataFrame, value_maps: DataFrame) -> DataFrame:
    """What the other feeds' value maps make of each label (feed, column_name, label, rows).

    The other feeds' entries for the column that are nearest by Levenshtein distance vote; the
    mapping most of them have is suggested, unless more than half the label would have to
    change. ``drop`` and null (map to missing) are mappings like others. Every label meets the
    entries of its column in one array, which is as large as the value maps.
    """
    columns = ("case_status", "violation_category")
    entries = [latest_entries(value_maps, c).withColumn("column_name", F.lit(c)) for c in columns]
    entries = entries[0].unionByName(entries[1]).withColumn("hit", F.lit(True))
    entry = F.struct("feed", cleaned("raw_label").alias("text"), F.col("mapped_label").alias("mapping"))
    known = entries.filter("raw_label is not null").select("column_name", entry.alias("entry")).groupBy("column_name").agg(F.collect_list("entry").alias("_known"))
    own = entries.select("feed", "column_name", F.col("raw_label").alias("label"), F.col("mapped_label").alias("own_label"), "hit")

    asked = labels.withColumn("_text", cleaned("label")).join(F.broadcast(own), ["feed", "column_name", "label"], "left")
    asked = asked.join(F.broadcast(known), "column_name", "left")
    others = F.filter("_known", lambda e: ~e.feed.eqNullSafe(F.col("feed")))
    compared = F.transform(others, lambda e: F.struct(F.levenshtein(e.text, F.col("_text")).alias("distance"), e.mapping.alias("mapping")))
    asked = asked.withColumn("_compared", compared).withColumn("distance", F.array_min(F.transform("_compared", lambda e: e.distance)))
    nearest = F.transform(F.filter("_compared", lambda e: e.distance == F.col("distance")), lambda e: e.mapping)
    close = F.col("distance") * 2 <= F.length("_text")
    asked = asked.withColumn("_nearest", F.when(close, nearest))

    def ballot(mapping: Column) -> Column:
        votes = F.size(F.filter("_nearest", lambda m: m.eqNullSafe(mapping)))
        return F.struct((-votes).alias("against"), mapping.isNull().alias("missing"), mapping.alias("mapping"))

    first = F.array_min(F.transform(F.array_distinct("_nearest"), ballot))
    return asked.withColumn("_first", first).select(
        "feed",
        "column_name",
        "label",
        "rows",
        F.coalesce("hit", F.lit(False)).alias("mapped"),
        "own_label",
        "distance",
        F.col("_first.mapping").alias("suggestion"),
        F.coalesce(-F.col("_first.against"), F.lit(0)).cast("bigint").alias("votes"),
    )


def suggest_value_map_entries_query(spark: SparkSession, root: str) -> DataFrame:
    return map_suggestions(data_labels_query(spark, root), read_table(spark, root, "value_maps"))


AUDIT_FEED_LAYOUTS_SQL = LINES_CTE + """,
firsts AS (SELECT src_file, src_sheet, arg_min(feed, src_row) AS feed FROM export_lines GROUP BY ALL),
sheets AS (
  SELECT f.src_file, f.src_sheet, f.feed, h.header_cells AS header FROM firsts f
  LEFT JOIN (SELECT DISTINCT * FROM hcells) h ON h.src_file = f.src_file AND h.src_sheet IS NOT DISTINCT FROM f.src_sheet
),
labels AS (
  SELECT DISTINCT src_file, src_sheet, feed, label, list_position(header, label) AS place
  FROM (SELECT *, unnest(header) AS label FROM sheets) WHERE label IS NOT NULL
),
listed AS (
  SELECT s.src_file, s.src_sheet, c.source_header AS label, c.position, c.dest_column FROM sheets s
  JOIN feed_columns c ON c.feed = s.feed AND c.sheet IS NOT DISTINCT FROM s.src_sheet
  WHERE s.header IS NOT NULL AND c.source_header IS NOT NULL
),
both_ways AS (
  SELECT coalesce(a.src_file, b.src_file) AS src_file, CASE WHEN a.label IS NULL THEN b.src_sheet ELSE a.src_sheet END AS src_sheet,
    coalesce(a.label, b.label) AS label, a.label IS NULL AS missing, b.label IS NULL AS added,
    bool_or(coalesce(a.place = b.position, false)) AS stays
  FROM labels a FULL JOIN listed b ON a.src_file = b.src_file AND coalesce(a.src_sheet, chr(1)) = coalesce(b.src_sheet, chr(1)) AND a.label = b.label
  GROUP BY ALL
),
lost AS (
  SELECT l.src_file, l.src_sheet, l.dest_column FROM listed l
  JOIN both_ways b ON b.src_file = l.src_file AND b.src_sheet IS NOT DISTINCT FROM l.src_sheet AND b.label = l.label
  WHERE l.dest_column IS NOT NULL GROUP BY ALL HAVING bool_and(b.missing)
),
found AS (
  SELECT s.*,
    EXISTS (SELECT 1 FROM feed_columns c WHERE c.feed = s.feed AND c.sheet IS NOT DISTINCT FROM s.src_sheet) AS is_listed,
    ARRAY(SELECT label FROM both_ways b WHERE b.src_file = s.src_file AND b.src_sheet IS NOT DISTINCT FROM s.src_sheet AND missing ORDER BY label) AS missing,
    ARRAY(SELECT label FROM both_ways b WHERE b.src_file = s.src_file AND b.src_sheet IS NOT DISTINCT FROM s.src_sheet AND added ORDER BY label) AS added,
    ARRAY(SELECT label FROM both_ways b WHERE b.src_file = s.src_file AND b.src_sheet IS NOT DISTINCT FROM s.src_sheet
          AND NOT missing AND NOT added AND NOT stays ORDER BY label) AS moved,
    ARRAY(SELECT dest_column FROM lost b WHERE b.src_file = s.src_file AND b.src_sheet IS NOT DISTINCT FROM s.src_sheet ORDER BY dest_column) AS lost_columns
  FROM sheets s
)
SELECT src_file, src_sheet, feed,
  CASE WHEN header IS NULL THEN 'no_header' WHEN NOT is_listed THEN 'unlisted'
       WHEN len(missing) + len(added) + len(moved) > 0 THEN 'changed' ELSE 'as_listed' END AS finding,
  missing, added, moved, lost_columns
FROM found
"""
