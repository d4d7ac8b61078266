"""Reading canonical fields out of export records through the feed's column layout.

``feed_columns`` says which raw header feeds which canonical column and in which role. It
is a small fixed configuration table; it is folded into one layout row per (feed, sheet)
with two structs (the header of each role and of each canonical column) and broadcast onto the
records, so every field read is one map lookup, in the record, inside one projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount
from claimlens.functions.dates import date_from_parts, parse_date
from claimlens.functions.text import parse_flag
from claimlens.operators.ordered import join_null_safe
from claimlens.schema import CANONICAL_COLUMNS

# Roles that occur at most once per sheet layout.
SINGLE_ROLES = [
    "list", "city_state", "case_key", "paid_flag", "final", "outstanding", "year", "month", "day",
    "affirmed", "appeal", "hearing_date", "withdrawn", "owed_flag", "amount_text",
]


def layouts(feed_columns: DataFrame) -> DataFrame:
    """One row per (feed, sheet): role_header and dest_header, structs of header labels."""
    named = feed_columns.filter(F.col("source_header").isNotNull())
    single = named.filter(F.col("role").isin(SINGLE_ROLES))
    values = named.filter((F.col("role") == "value") & F.col("dest_column").isNotNull())
    r = single.groupBy("feed", "sheet").agg(
        F.map_from_entries(F.collect_list(F.struct("role", "source_header"))).alias("role_header")
    )
    d = values.groupBy("feed", "sheet").agg(
        F.map_from_entries(F.collect_list(F.struct("dest_column", "source_header"))).alias("dest_header")
    )
    keys = named.select("feed", "sheet").distinct()
    joined = join_null_safe(join_null_safe(keys, r, ["feed", "sheet"]), d, ["feed", "sheet"])
    return joined.select(
        "feed",
        F.col("sheet").alias("layout_sheet"),
        F.struct(*(F.col("role_header")[r].alias(r) for r in SINGLE_ROLES)).alias("role_header"),
        F.struct(*(F.col("dest_header")[c].alias(c) for c in CANONICAL_COLUMNS)).alias("dest_header"),
    )


def with_layout(records: DataFrame, feed_columns: DataFrame, unlisted: bool = False) -> DataFrame:
    """Attach the layout of each record's feed and sheet (a sheet-less layout applies to
    every sheet of the feed). Records of sheets without a layout are left out or, with
    ``unlisted``, kept with null structs, so that every field reads as null."""
    lay = F.broadcast(layouts(feed_columns).withColumnRenamed("feed", "_lay_feed"))
    cond = (F.col("feed") == F.col("_lay_feed")) & (
        F.col("layout_sheet").isNull() | (F.col("layout_sheet") == F.col("src_sheet"))
    )
    return records.join(lay, cond, "left" if unlisted else "inner").drop("_lay_feed")


def header_of_role(role: str) -> Column:
    return F.col("role_header")[role]


def header_of_dest(dest: str) -> Column:
    return F.col("dest_header")[dest]


def lookup(header: Column) -> Column:
    """The record's value under ``header``; null when the layout has no such header."""
    return F.when(header.isNotNull(), F.col("record")[header])


def role_value(role: str) -> Column:
    return lookup(header_of_role(role))


def dest_value(dest: str) -> Column:
    return lookup(header_of_dest(dest))


def has_role(role: str) -> Column:
    return header_of_role(role).isNotNull()


def column_cells(records: DataFrame, feed_columns: DataFrame, keep: Column) -> DataFrame:
    """One row per (record, feed_columns row selected by ``keep``) with that column's
    source_header, dest_column, role and raw value."""
    fc = feed_columns.filter(keep & F.col("source_header").isNotNull()).select(
        F.col("feed").alias("_fc_feed"), F.col("sheet").alias("fc_sheet"), "source_header", "dest_column", "role", "position"
    )
    cond = (F.col("feed") == F.col("_fc_feed")) & (F.col("fc_sheet").isNull() | (F.col("fc_sheet") == F.col("src_sheet")))
    j = records.join(F.broadcast(fc), cond, "inner").drop("_fc_feed")
    return j.withColumn("raw", F.col("record")[F.col("source_header")])


# ---------------------------------------------------------------- derivations


def paid_from_flag(flag: Column, base: Column) -> Column:
    """Paid amount from a paid-in-full flag: base when set, 0 when unset, else null."""
    return F.when(flag, base).when(~flag, F.lit(0).cast("decimal(18,2)"))


def assessed_if_owed(owed: Column, claimed: Column) -> Column:
    return F.when(F.coalesce(owed, F.lit(False)), claimed)


def paid_from_balance(final: Column, outstanding: Column) -> Column:
    return F.when(F.coalesce(outstanding > 0, F.lit(False)), final - outstanding).otherwise(final).cast("decimal(18,2)")


def status_from_flags(affirmed: Column, appeal: Column, hearing: Column, withdrawn: Column) -> Column:
    """affirmed; overturned (appeal with a hearing); pending appeal; withdrawn; closed."""

    def t(c: Column) -> Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(t(affirmed), F.lit("affirmed"))
        .when(t(appeal) & hearing.isNotNull(), F.lit("overturned"))
        .when(t(appeal), F.lit("pending appeal"))
        .when(t(withdrawn), F.lit("withdrawn"))
        .otherwise(F.lit("closed"))
    )


def derived_fields(records: DataFrame, flagged_only: bool = False) -> DataFrame:
    """Per record (with its layout attached): parsed flags and amounts and the fields
    derived from them. Columns: flag, base, derived_paid, owed, claimed, derived_assessed,
    final, outstanding, balance_paid, derived_status, parts_date.

    With ``flagged_only``, base and claimed are parsed only in layouts with a flag that needs them."""
    flag = parse_flag(role_value("paid_flag"))
    needed = has_role("paid_flag") | has_role("owed_flag") if flagged_only else F.lit(True)
    assessed, claimed = (F.when(needed, parse_amount(dest_value(c))) for c in ("amount_assessed", "amount_claimed"))
    base = F.when(header_of_dest("amount_assessed").isNotNull(), assessed).otherwise(claimed)
    owed = parse_flag(role_value("owed_flag"))
    final = parse_amount(role_value("final"))
    outstanding = parse_amount(role_value("outstanding"))
    return records.withColumns(
        {
            "flag": flag,
            "base": base,
            "owed": owed,
            "claimed": claimed,
            "final": final,
            "outstanding": outstanding,
        }
    ).withColumns(
        {
            "derived_paid": paid_from_flag(F.col("flag"), F.col("base")),
            "derived_assessed": assessed_if_owed(F.col("owed"), F.col("claimed")),
            "balance_paid": paid_from_balance(F.col("final"), F.col("outstanding")),
            "derived_status": status_from_flags(
                parse_flag(role_value("affirmed")),
                parse_flag(role_value("appeal")),
                role_value("hearing_date"),
                parse_flag(role_value("withdrawn")),
            ),
            "parts_date": date_from_parts(role_value("year"), role_value("month"), role_value("day")),
        }
    )


__all__ = [
    "layouts", "with_layout", "role_value", "dest_value", "has_role", "column_cells", "derived_fields",
    "paid_from_flag", "assessed_if_owed", "paid_from_balance", "status_from_flags", "parse_date",
]
