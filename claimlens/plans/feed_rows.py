"""Export records before they are mapped: each feed's own row filters and its mapped columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.lines import LINE, promote_header
from claimlens.schema import CANONICAL_COLUMNS
from claimlens.tables import read_table

MAPPED_COLUMNS = [c for c in CANONICAL_COLUMNS if c not in ("case_uuid", "violation_uuid", "state_name")]
MAPPED_ROLES = ["value", "list", "city_state"]


@dataclass(frozen=True)
class RowRule:
    """Keep a feed's lines whose cell in a column is filled or, with ``excluded``, isn't exactly that text.

    The column is the one that feeds ``dest_column`` in ``role``.
    """

    feed: str
    dest_column: str
    role: str
    excluded: str | None = None


FEED_RULES = (
    RowRule("massachusetts", "employer_name", "value"),
    RowRule("massachusetts", "amount_paid", "paid_flag", "Vacated"),
)


def filter_feed_rows(records: DataFrame, feed_columns: DataFrame, rules: Sequence[RowRule] = FEED_RULES) -> DataFrame:
    """The records that pass every rule of their feed; feeds without rules are kept whole.

    A rule for a column that ``feed_columns`` doesn't list is an error.
    """
    listed = feed_columns.filter(F.col("source_header").isNotNull() & F.col("feed").isin([r.feed for r in rules]))
    headers: dict[tuple, list[str]] = {}
    for c in listed.orderBy("position").collect():
        headers.setdefault((c.feed, c.dest_column, c.role), []).append(c.source_header)
    for r in rules:
        if (r.feed, r.dest_column, r.role) not in headers:
            raise ValueError(f"feed {r.feed} has no column for {r.dest_column} in role {r.role}")
        cell = F.coalesce(F.lit(None), *(F.col("record")[h] for h in headers[r.feed, r.dest_column, r.role]))
        passes = F.coalesce(cell != ("" if r.excluded is None else r.excluded), F.lit(r.excluded is not None))
        records = records.filter((F.col("feed") != r.feed) | passes)
    return records


def select_mapped_columns(records: DataFrame, feed_columns: DataFrame) -> DataFrame:
    """Every record cut down to the canonical columns its feed and sheet map, as raw text.

    Of several headers for a column the leftmost counts; a column without one is null.
    """
    named = feed_columns.filter(F.col("source_header").isNotNull() & F.col("role").isin(MAPPED_ROLES) & F.col("dest_column").isNotNull())
    leftmost = named.groupBy("feed", "sheet", "dest_column").agg(F.min_by("source_header", "position").alias("header"))
    layout = leftmost.groupBy(F.col("feed").alias("_feed"), F.col("sheet").alias("_sheet")).agg(
        F.map_from_entries(F.collect_list(F.struct("dest_column", "header"))).alias("_headers")
    )
    joined = records.join(F.broadcast(layout), (F.col("feed") == F.col("_feed")) & F.col("src_sheet").eqNullSafe(F.col("_sheet")), "left")
    return joined.select(*LINE, *(F.col("record")[F.col("_headers")[c]].alias(c) for c in MAPPED_COLUMNS))


def _records(spark: SparkSession, root: str) -> DataFrame:
    return promote_header(read_table(spark, root, "export_lines"), read_table(spark, root, "feed_specs"))


def filter_feed_rows_query(spark: SparkSession, root: str, rules: Sequence[RowRule] = FEED_RULES) -> DataFrame:
    kept = filter_feed_rows(_records(spark, root), read_table(spark, root, "feed_columns"), rules)
    return kept.select(*LINE, "feed", "record")


def select_columns_query(spark: SparkSession, root: str) -> DataFrame:
    return select_mapped_columns(_records(spark, root), read_table(spark, root, "feed_columns"))
