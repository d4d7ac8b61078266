"""Case-level derivations over the canonical violation table.

The case view keeps one row per case; the derived fields (overall amount, amount owed,
duration and the three-valued outcome with its reason) are plain column expressions, so
they stay inside whole-stage code generation. The only state-level input, whether a state
supplies assessed or paid amounts at all, is a per-state aggregate joined back by state,
never a window over a state's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.functions.amounts import nan_to_null
from claimlens.functions.dates import floor_days_between
from claimlens.schema import (
    ALWAYS_CLOSED_STATES,
    AMOUNT_COLUMNS,
    CANONICAL_COLUMNS,
    CASE_STATUSES,
    DETACHED_AMOUNT_STATE,
    FINAL_STATUSES,
    INCOMPLETE_STATUSES,
)

# Reason strings of the outcome rule, in rule order.
REASON_ALWAYS_CLOSED = "state only provided closed cases"
REASON_INCOMPLETE = "has open or incomplete case status"
REASON_FINAL = "has final case status"
REASON_PAID = "has amount paid"
REASON_NO_AMOUNTS = "has no amount values"
REASON_ASSESSED_POSITIVE = "has assessed amount greater than 0"
REASON_ASSESSED_NOT_POSITIVE = "has assessed amount less than or equal to 0"
REASON_STATE_HAS_ASSESSED = "has no assessed amount, but state provided assessed amount"
REASON_UNDECIDED = (
    "closed case with no assessed amount and no paid amount in a state that provided neither"
)


def per_state(table: DataFrame) -> DataFrame:
    """Mark a per-state table (one row per state) for broadcast when joined onto case
    rows. Its size is bounded by the number of jurisdictions, and broadcasting keeps a
    state that holds a large share of all rows from becoming one join partition, whether
    or not adaptive execution is on."""
    return F.broadcast(table)


def clean_amounts(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Replace NaN by null in the amount columns."""
    return df.withColumns({c: nan_to_null(c) for c in columns})


def case_view(records: DataFrame) -> DataFrame:
    """One row per case_uuid: the case's row with the smallest violation_uuid.

    A grouped minimum over a struct led by violation_uuid picks that row in one
    aggregation with map-side partial aggregation, so repeated copies collapse before the
    shuffle; the result does not depend on partitioning or file order. NaN amounts are
    null in the result.
    """
    rest = [c for c in CANONICAL_COLUMNS if c not in ("case_uuid", "violation_uuid")]
    picked = (
        clean_amounts(records.select(*CANONICAL_COLUMNS))
        .groupBy("case_uuid")
        .agg(F.min(F.struct("violation_uuid", *rest)).alias("r"))
    )
    return picked.select("case_uuid", *[F.col("r")[c].alias(c) for c in ["violation_uuid", *rest]])


def overall_case_amount(assessed="amount_assessed", paid="amount_paid", claimed="amount_claimed") -> Column:
    """Assessed when non-negative, else paid when positive, else claimed (possibly null)."""
    a, p, c = (F.col(x) if isinstance(x, str) else x for x in (assessed, paid, claimed))
    return F.when(a >= 0, a).when(p > 0, p).otherwise(c)


def amount_owed(assessed="amount_assessed", claimed="amount_claimed") -> Column:
    """Assessed when present, else claimed."""
    return F.coalesce(F.col(assessed), F.col(claimed))


def case_duration(opened="date_opened", closed="date_closed", paid="date_paid") -> Column:
    """Whole days (floor) from opening to closing, or to payment when there is no closing."""
    return floor_days_between(F.col(opened), F.coalesce(F.col(closed), F.col(paid)))


def state_amount_coverage(records: DataFrame) -> DataFrame:
    """Per state, whether any row carries an assessed or a paid amount (NaN is missing).

    The result has one row per state, so joining it back is a small-side join that AQE
    broadcasts once it has measured it.
    """
    has = nan_to_null("amount_assessed").isNotNull() | nan_to_null("amount_paid").isNotNull()
    return records.groupBy("state_name").agg(F.bool_or(has).alias("state_provides_amounts"))


def known_status(status: Column) -> Column:
    return status.isNull() | status.isin(CASE_STATUSES)


def outcome_struct(
    state_provides_amounts: Column,
    always_closed_states: Sequence[str] = ALWAYS_CLOSED_STATES,
    zero_paid_wins: bool = True,
) -> Column:
    """The outcome rule as one CASE expression yielding struct(outcome, reason).

    First match wins: always-closed state; incomplete status; final status; a paid amount
    (zero included unless ``zero_paid_wins`` is off); no amounts; assessed above zero;
    assessed at or below zero; the state supplies assessed or paid amounts elsewhere;
    otherwise undecided (null outcome).
    """
    s = F.col("case_status")
    a, p, c = F.col("amount_assessed"), F.col("amount_paid"), F.col("amount_claimed")
    paid_rule = p.isNotNull() if zero_paid_wins else (p > 0)

    def pick(flag, reason):
        return F.struct(F.lit(flag).cast("boolean").alias("outcome"), F.lit(reason).alias("reason"))

    return (
        F.when(F.col("state_name").isin(list(always_closed_states)), pick(True, REASON_ALWAYS_CLOSED))
        .when(s.isin(INCOMPLETE_STATUSES), pick(False, REASON_INCOMPLETE))
        .when(s.isin(FINAL_STATUSES), pick(True, REASON_FINAL))
        .when(paid_rule, pick(True, REASON_PAID))
        .when(a.isNull() & p.isNull() & c.isNull(), pick(False, REASON_NO_AMOUNTS))
        .when(a > 0, pick(True, REASON_ASSESSED_POSITIVE))
        .when(a.isNotNull(), pick(False, REASON_ASSESSED_NOT_POSITIVE))
        .when(F.coalesce(state_provides_amounts, F.lit(False)), pick(False, REASON_STATE_HAS_ASSESSED))
        .otherwise(pick(None, REASON_UNDECIDED))
    )


def with_outcome(rows: DataFrame, coverage: DataFrame, keep_unknown: bool = False, **options) -> DataFrame:
    """Add ``outcome`` and ``reason`` to rows with a known (or null) status.

    ``rows`` must carry state_name, case_status and the three amounts with NaN as null;
    ``coverage`` is :func:`state_amount_coverage` of the whole table. Rows whose status
    is outside the vocabulary are not decidable: they are removed, or with
    ``keep_unknown`` kept with a null outcome and reason. Report them with
    :func:`unknown_status_rows`.
    """
    known = known_status(F.col("case_status"))
    base = rows if keep_unknown else rows.filter(known)
    joined = base.join(per_state(coverage), "state_name", "left")
    decided = joined.withColumn("_o", F.when(known, outcome_struct(F.col("state_provides_amounts"), **options)))
    return decided.withColumn("outcome", F.col("_o.outcome")).withColumn("reason", F.col("_o.reason")).drop(
        "_o", "state_provides_amounts"
    )


def unknown_status_rows(rows: DataFrame) -> DataFrame:
    """Rows whose non-null status is not one of the canonical statuses."""
    return rows.filter(~known_status(F.col("case_status")))


def decided_cases(records: DataFrame, keep_unknown: bool = False, **options) -> DataFrame:
    """The case view with outcome and reason (cases with an unknown status removed, or
    kept undecided with ``keep_unknown``)."""
    return with_outcome(case_view(records), state_amount_coverage(records), keep_unknown, **options)


def won_cases(records: DataFrame) -> DataFrame:
    return decided_cases(records).filter(F.col("outcome"))


def detached_amount_rows(detached: DataFrame, state: str = DETACHED_AMOUNT_STATE) -> DataFrame:
    """Detached amount rows with a positive award, shaped as amount rows of ``state``.

    The leading reference column carries no key and is discarded; claimed, award and paid
    become the three amounts (NaN as null); case_uuid is null.
    """
    award = nan_to_null("award_amount")
    return detached.filter(award > 0).select(
        F.lit(None).cast("string").alias("case_uuid"),
        F.lit(state).alias("state_name"),
        nan_to_null("claimed").alias("amount_claimed"),
        award.alias("amount_assessed"),
        nan_to_null("paid").alias("amount_paid"),
    )


def substitute_detached_amounts(
    cases: DataFrame, detached: DataFrame, state: str = DETACHED_AMOUNT_STATE
) -> DataFrame:
    """Drop ``state``'s cases and append its detached amount rows (a union, never a join).

    Returns case_uuid, state_name, the three amounts and overall_case_amount.
    """
    cols = ["case_uuid", "state_name", *AMOUNT_COLUMNS]
    kept = cases.filter(F.col("state_name") != state).select(*cols)
    return kept.unionByName(detached_amount_rows(detached, state)).withColumn(
        "overall_case_amount", overall_case_amount()
    )
