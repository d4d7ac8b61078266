"""Coded claim status histories: award correction by status code, exclusion of withdrawn
claims, first row per claim in stored order, and the paid rate by status code.

Stored order is the order of rows in the files: (file path, row index within the file),
taken from the Parquet scan's hidden metadata before any shuffle. "First row per claim"
is a grouped minimum over a struct led by that order, one aggregation with partial
aggregation rather than a window sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.schema import DEFAULT_AS_OF, DETACHED_AMOUNT_STATE

# Status codes that mean the claim was paid.
PAID_CODES = [950, 970, 999]
# Status code of a withdrawn claim.
WITHDRAWN_CODE = 975

CODED_COLUMNS = ["wage_claim_id", "awarded", "status_code", "owner_name", "dba_name", "filed_at", "status_at"]


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row``, the row's position in the stored files. Call it directly
    on a Parquet scan."""
    return df.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def first_in_stored_order(df: DataFrame, key: str) -> DataFrame:
    """The first row per ``key`` by (_file, _row); the order columns are dropped."""
    rest = [c for c in df.columns if c not in (key, "_file", "_row")]
    picked = df.groupBy(key).agg(F.min(F.struct("_file", "_row", *rest)).alias("r"))
    return picked.select(key, *[F.col("r")[c].alias(c) for c in rest])


def is_paid_code(code: Column, paid_codes: Sequence[int] = PAID_CODES) -> Column:
    return F.coalesce(code.isin(list(paid_codes)), F.lit(False))


def is_withdrawn(code: Column, withdrawn: int = WITHDRAWN_CODE) -> Column:
    """Exact code comparison: 1975 is not 975, a null code is not withdrawn."""
    return F.coalesce(code == withdrawn, F.lit(False))


def awarded_fixed(awarded: Column, code: Column, paid_codes: Sequence[int] = PAID_CODES) -> Column:
    """YES for paid status codes, else the awarded flag unchanged."""
    return F.when(is_paid_code(code, paid_codes), F.lit("YES")).otherwise(awarded)


def awarded_by_code(coded: DataFrame) -> DataFrame:
    code = F.col("status_code")
    return coded.select(
        "wage_claim_id", "status_code", "awarded",
        awarded_fixed(F.col("awarded"), code).alias("awarded_fixed"),
        is_withdrawn(code).alias("excluded"),
        is_paid_code(code).alias("paid_code"),
    )


def regex_filter(df: DataFrame, column: str, pattern: str, invert: bool = False) -> DataFrame:
    """Keep rows whose column text (null as empty) contains a match of ``pattern``; with
    ``invert`` keep the others."""
    text = F.coalesce(F.col(column).cast("string"), F.lit(""))
    hit = text.rlike(pattern)
    return df.filter(~hit if invert else hit)


def claims_feed(coded: DataFrame, as_of: str = DEFAULT_AS_OF, state: str = DETACHED_AMOUNT_STATE) -> DataFrame:
    """Coded claims as canonical case rows, one per awarded, non-withdrawn claim.

    Order of steps: force YES for paid codes, keep awarded rows (``YES`` anywhere in the
    flag, case-sensitive), drop withdrawn rows, then keep the first remaining row per
    claim in stored order. Dates are nulled together when the status date precedes the
    filing date or either lies after ``as_of``. ``coded`` must come from
    :func:`with_stored_order`.
    """
    code = F.col("status_code")
    kept = coded.withColumn("awarded", awarded_fixed(F.col("awarded"), code)).filter(
        F.col("awarded").contains("YES") & ~is_withdrawn(code)
    )
    first = first_in_stored_order(kept.select(*CODED_COLUMNS, "_file", "_row"), "wage_claim_id")
    opened, closed = F.col("filed_at"), F.col("status_at")
    limit = F.lit(as_of).cast("timestamp_ntz")
    bad = F.coalesce(closed < opened, F.lit(False)) | F.coalesce(opened > limit, F.lit(False)) | F.coalesce(
        closed > limit, F.lit(False)
    )
    none_s, none_ts, none_d = (F.lit(None).cast(t) for t in ("string", "timestamp_ntz", "double"))
    return first.select(
        F.col("wage_claim_id").cast("string").alias("case_uuid"),
        F.lit(state).alias("state_name"),
        F.col("owner_name").alias("employer_name"),
        F.col("dba_name").alias("employer_dba_name"),
        F.when(~bad, opened).alias("date_opened"),
        F.when(~bad, closed).alias("date_closed"),
        none_s.alias("violation_category"),
        none_s.alias("case_status"),
        none_ts.alias("date_paid"),
        none_d.alias("amount_claimed"),
        none_d.alias("amount_assessed"),
        none_d.alias("amount_paid"),
    )


def paid_rates(coded: DataFrame) -> DataFrame:
    """Distinct awarded claims paid and unpaid by status code, total and share paid.
    Claims are unique after the first-row step, so plain counts are distinct counts.

    Order of steps: first row per claim in stored order, then keep rows awarded exactly
    YES or with a paid code, then drop withdrawn codes. ``coded`` is a Parquet scan of the
    coded claims (stored order is taken here) or already carries ``_file``/``_row``.
    """
    if "_file" not in coded.columns:
        coded = with_stored_order(coded)
    first = first_in_stored_order(coded.select("wage_claim_id", "awarded", "status_code", "_file", "_row"), "wage_claim_id")
    code = F.col("status_code")
    kept = first.filter(((F.col("awarded") == "YES") | is_paid_code(code)) & ~is_withdrawn(code))
    t = kept.agg(
        F.count_if(is_paid_code(code)).alias("paid_claims"),
        F.count_if(~is_paid_code(code)).alias("unpaid_claims"),
    )
    return t.select(
        "paid_claims", "unpaid_claims", (F.col("paid_claims") + F.col("unpaid_claims")).alias("total"),
        F.try_divide(F.col("paid_claims"), F.col("paid_claims") + F.col("unpaid_claims")).cast("double").alias("pct_paid"),
    )
