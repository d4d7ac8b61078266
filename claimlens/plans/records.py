"""Jobs over the canonical violation table: the case view and its derived fields,
enrichment, sanity rules, selection, de-duplication, merging with validation, quarantine,
and the detached-amount substitution.

Each job takes (spark, root) where ``root`` is the folder holding the input tables; jobs
that must persist results write them under a fresh folder of the shared work folder (or
an explicit ``out``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import nan_to_null
from claimlens.operators import sanitise
from claimlens.operators.cases import (
    amount_owed,
    case_duration,
    case_view,
    clean_amounts,
    decided_cases,
    overall_case_amount,
    state_amount_coverage,
    substitute_detached_amounts,
    unknown_status_rows,
    with_outcome,
)
from claimlens.operators.columns import merge_feeds
from claimlens.operators.validate import quarantine, raise_on_failure, validation_report
from claimlens.plans.case_sql import (
    ALL_AMOUNTS_CTE,
    CASES_CTE,
    DETACHED_CTE,
    KNOWN_STATUS_SQL,
    OUTCOME_SQL,
    OVERALL_SQL,
    REASON_SQL,
    with_ctes,
)
from claimlens.schema import CANONICAL_COLUMNS, CASE_STATUSES, DEFAULT_AS_OF, US_STATES, VIOLATION_CATEGORIES
from claimlens.session import work_dir
from claimlens.sources.canonical_csv import write_canonical_csv
from claimlens.tables import read_table


def _records(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "violation_records")


def case_view_query(spark: SparkSession, root: str) -> DataFrame:
    return case_view(_records(spark, root))


def case_outcome_query(spark: SparkSession, root: str) -> DataFrame:
    """Outcome and reason per case; cases with an unknown status are left out (see
    :func:`unknown_status_cases`)."""
    return decided_cases(_records(spark, root)).select("case_uuid", "state_name", "outcome", "reason")


def unknown_status_cases(spark: SparkSession, root: str) -> DataFrame:
    """Cases of the case view whose status is outside the vocabulary, for review."""
    return unknown_status_rows(case_view(_records(spark, root)))


def overall_case_amount_query(spark: SparkSession, root: str) -> DataFrame:
    return case_view(_records(spark, root)).select(
        "case_uuid", "state_name", overall_case_amount().alias("overall_case_amount")
    )


def amount_owed_query(spark: SparkSession, root: str) -> DataFrame:
    return case_view(_records(spark, root)).select("case_uuid", "state_name", amount_owed().alias("amount_owed"))


def case_duration_query(spark: SparkSession, root: str) -> DataFrame:
    return case_view(_records(spark, root)).select("case_uuid", "state_name", case_duration().alias("case_duration"))


def substitute_texas_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    return substitute_detached_amounts(case_view(_records(spark, root)), read_table(spark, root, "detached_amounts"))


# ---------------------------------------------------------------- enrichment


def enrich(records: DataFrame) -> DataFrame:
    """Canonical rows plus outcome, outcome reason, overall case amount and duration, each
    on the row's own values (NaN as null); state coverage is taken over all of
    ``records``. Rows with an unknown status are removed."""
    rows = clean_amounts(records.select(*CANONICAL_COLUMNS))
    decided = with_outcome(rows, state_amount_coverage(records))
    return decided.select(
        *CANONICAL_COLUMNS,
        F.col("outcome").alias("case_decided_in_favor_of_claimant"),
        F.col("reason").alias("case_decided_in_favor_of_claimant_reason"),
        overall_case_amount().alias("overall_case_amount"),
        case_duration().alias("case_duration"),
    )


def enrich_records_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enriched table, the unknown-status rows and the detached amounts with
    their overall amount under ``out``; return the derived fields per violation, read back
    from the written table (so the result does not recompute the plan)."""
    target = out or work_dir(spark, "enrich_records")
    records = _records(spark, root)
    enrich(records).write.mode("error").parquet(f"{target}/enriched")
    unknown_status_rows(records).write.mode("error").parquet(f"{target}/unknown_status")
    detached = read_table(spark, root, "detached_amounts")
    detached.withColumn(
        "overall_case_amount",
        overall_case_amount(nan_to_null("award_amount"), nan_to_null("paid"), nan_to_null("claimed")),
    ).write.mode("error").parquet(f"{target}/detached_amounts")
    return spark.read.parquet(f"{target}/enriched").select(
        "violation_uuid", "case_uuid", "state_name",
        "case_decided_in_favor_of_claimant", "case_decided_in_favor_of_claimant_reason",
        "overall_case_amount", "case_duration",
    )


# ---------------------------------------------------------------- sanity rules and selection


def null_reversed_dates_query(spark: SparkSession, root: str) -> DataFrame:
    return sanitise.null_reversed_dates(_records(spark, root)).select(
        "violation_uuid", "date_opened", "date_paid", "date_closed"
    )


def null_future_dates_query(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return sanitise.null_future_dates(_records(spark, root), as_of).select(
        "violation_uuid", "date_opened", "date_paid", "date_closed"
    )


def null_negative_amounts_query(spark: SparkSession, root: str) -> DataFrame:
    return sanitise.null_negative_amounts(_records(spark, root)).select(
        "violation_uuid", "amount_claimed", "amount_assessed", "amount_paid"
    )


def clear_status_if_paid_query(spark: SparkSession, root: str) -> DataFrame:
    specs = read_table(spark, root, "feed_specs").filter(F.col("clear_status_when_paid")).select("state_name")
    return sanitise.clear_status_if_paid(_records(spark, root), specs).select(
        "violation_uuid", "state_name", "amount_paid", "case_status"
    )


def filter_cases(records: DataFrame, states: Sequence[str] | None = None, excluded_status: str = "open") -> DataFrame:
    """Rows of ``states`` (all when None) whose status is not exactly ``excluded_status``;
    a null status is kept."""
    keep = ~F.coalesce(F.col("case_status") == excluded_status, F.lit(False))
    if states is not None:
        keep = keep & F.col("state_name").isin(list(states))
    return records.filter(keep)


def filter_cases_query(
    spark: SparkSession, root: str, states: Sequence[str] | None = None, excluded_status: str = "open"
) -> DataFrame:
    return filter_cases(_records(spark, root), states, excluded_status)


def dedupe_all(records: DataFrame) -> DataFrame:
    """One row per group of rows equal on every column without 'uuid' in its name (nulls
    equal nulls, NaN equals NaN): the group's row with the smallest violation_uuid."""
    keys = [c for c in records.columns if "uuid" not in c]
    ids = [c for c in records.columns if "uuid" in c]
    order = ["violation_uuid"] + [c for c in ids if c != "violation_uuid"]
    picked = records.groupBy(*keys).agg(F.min(F.struct(*order)).alias("_r"))
    return picked.select(*[F.col(f"_r.{c}").alias(c) if c in ids else F.col(c) for c in records.columns])


def dedupe_all_query(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_all(_records(spark, root).select(*CANONICAL_COLUMNS))


# ---------------------------------------------------------------- merge, validate, quarantine


def merge_validate_records_query(
    spark: SparkSession, root: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Stack the canonical feed tables (here the given violation table), write the result
    in canonical column order (Parquet, then one gzip CSV for hand-off) and return the
    eight-row validation report; in strict mode raise naming the failed checks."""
    target = out or work_dir(spark, "merge_validate_records")
    merge_feeds([_records(spark, root)]).write.mode("error").parquet(f"{target}/merged")
    merged = spark.read.parquet(f"{target}/merged")
    write_canonical_csv(merged, f"{target}/merged_csv", single_file=False)
    report = validation_report(merged)
    if strict:
        raise_on_failure(report)
    return report


def quarantine_invalid_records_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Split rows into quarantined (failing a row check, with the failed checks) and
    validated rows, write both, and return the quarantined rows."""
    target = out or work_dir(spark, "quarantine_invalid_records")
    checked = quarantine(_records(spark, root).select(*CANONICAL_COLUMNS))
    checked.write.mode("error").parquet(f"{target}/checked")
    back = spark.read.parquet(f"{target}/checked")
    bad = back.filter(F.size("failed_checks") > 0)
    bad.write.mode("error").parquet(f"{target}/quarantined")
    back.filter(F.size("failed_checks") == 0).drop("failed_checks").write.mode("error").parquet(f"{target}/validated")
    return spark.read.parquet(f"{target}/quarantined")


# ---------------------------------------------------------------- reference SQL

_CV = with_ctes(CASES_CTE)
_CANON = ", ".join(CANONICAL_COLUMNS)
_DAYS_SQL = (
    "CAST(floor((epoch_us(coalesce(date_closed, date_paid)) - epoch_us(date_opened)) / 86400000000.0) AS BIGINT)"
)

CASE_VIEW_SQL = _CV + f"SELECT {_CANON} FROM cv"
CASE_OUTCOME_SQL = _CV + "SELECT case_uuid, state_name, outcome, reason FROM dec"
OVERALL_CASE_AMOUNT_SQL = _CV + f"SELECT case_uuid, state_name, {OVERALL_SQL} AS overall_case_amount FROM cv"
AMOUNT_OWED_SQL = _CV + "SELECT case_uuid, state_name, coalesce(amount_assessed, amount_claimed) AS amount_owed FROM cv"
CASE_DURATION_SQL = _CV + f"SELECT case_uuid, state_name, {_DAYS_SQL} AS case_duration FROM cv"
SUBSTITUTE_TEXAS_AMOUNTS_SQL = with_ctes(CASES_CTE, DETACHED_CTE, ALL_AMOUNTS_CTE) + "SELECT * FROM amt"

ENRICH_RECORDS_SQL = _CV + f"""
SELECT violation_uuid, case_uuid, state_name,
       {OUTCOME_SQL} AS case_decided_in_favor_of_claimant,
       {REASON_SQL} AS case_decided_in_favor_of_claimant_reason,
       {OVERALL_SQL} AS overall_case_amount,
       {_DAYS_SQL} AS case_duration
FROM vr LEFT JOIN cov USING (state_name)
WHERE {KNOWN_STATUS_SQL}
"""

NULL_REVERSED_DATES_SQL = """
SELECT violation_uuid,
       CASE WHEN NOT bad THEN date_opened END AS date_opened,
       CASE WHEN NOT bad THEN date_paid END AS date_paid,
       CASE WHEN NOT bad THEN date_closed END AS date_closed
FROM (SELECT *, coalesce(date_paid < date_opened, false) OR coalesce(date_closed < date_opened, false) AS bad
      FROM violation_records)
"""

NULL_FUTURE_DATES_SQL = """
SELECT violation_uuid,
       CASE WHEN NOT bad THEN date_opened END AS date_opened,
       CASE WHEN NOT bad THEN date_paid END AS date_paid,
       CASE WHEN NOT bad THEN date_closed END AS date_closed
FROM (SELECT *, coalesce(date_opened > TIMESTAMP '2024-01-01 00:00:00', false)
                OR coalesce(date_paid > TIMESTAMP '2024-01-01 00:00:00', false)
                OR coalesce(date_closed > TIMESTAMP '2024-01-01 00:00:00', false) AS bad
      FROM violation_records)
"""

NULL_NEGATIVE_AMOUNTS_SQL = """
WITH c AS (
  SELECT violation_uuid,
         CASE WHEN NOT isnan(amount_claimed) THEN amount_claimed END AS c,
         CASE WHEN NOT isnan(amount_assessed) THEN amount_assessed END AS a,
         CASE WHEN NOT isnan(amount_paid) THEN amount_paid END AS p
  FROM violation_records
)
SELECT violation_uuid,
       CASE WHEN NOT bad THEN c END AS amount_claimed,
       CASE WHEN NOT bad THEN a END AS amount_assessed,
       CASE WHEN NOT bad THEN p END AS amount_paid
FROM (SELECT *, coalesce(c < 0, false) OR coalesce(a < 0, false) OR coalesce(p < 0, false) AS bad FROM c)
"""

CLEAR_STATUS_IF_PAID_SQL = """
SELECT violation_uuid, state_name, amount_paid,
       CASE WHEN state_name IN (SELECT state_name FROM feed_specs WHERE clear_status_when_paid)
                 AND amount_paid IS NOT NULL AND NOT isnan(amount_paid) THEN NULL ELSE case_status END AS case_status
FROM violation_records
"""

FILTER_CASES_SQL = f"SELECT {_CANON} FROM violation_records WHERE case_status IS DISTINCT FROM 'open'"

DEDUPE_ALL_SQL = """
SELECT case_uuid, violation_uuid, state_name, employer_name, employer_dba_name, employer_city,
       violation_category, case_status, date_opened, date_paid, date_closed,
       amount_claimed, amount_assessed, amount_paid
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY state_name, employer_name, employer_dba_name, employer_city, violation_category, case_status,
                 date_opened, date_paid, date_closed, amount_claimed, amount_assessed, amount_paid
    ORDER BY violation_uuid) AS rn
  FROM violation_records
) WHERE rn = 1
"""

_STATES_SQL = ", ".join(f"'{s}'" for s in US_STATES)
_CATEGORIES_SQL = ", ".join(f"'{s}'" for s in VIOLATION_CATEGORIES)
_STATUSES_SQL = ", ".join(f"'{s}'" for s in CASE_STATUSES)

_ROW_CHECKS_CTE = f"""
WITH d AS (
  SELECT violation_uuid FROM violation_records GROUP BY violation_uuid HAVING count(*) > 1
),
r AS (
  SELECT v.*,
    v.case_uuid IS NULL AS f1, v.violation_uuid IS NULL AS f2, v.state_name IS NULL AS f3,
    v.state_name IS NOT NULL AND v.state_name NOT IN ({_STATES_SQL}) AS f4,
    v.violation_category IS NOT NULL AND v.violation_category NOT IN ({_CATEGORIES_SQL}) AS f5,
    v.case_status IS NOT NULL AND v.case_status NOT IN ({_STATUSES_SQL}) AS f6,
    v.violation_uuid IN (SELECT violation_uuid FROM d) AS f7,
    coalesce(v.case_status = 'open' AND NOT isnan(v.amount_paid) AND v.amount_paid <> 0, false) AS f8
  FROM violation_records v
)
"""

MERGE_VALIDATE_RECORDS_SQL = _ROW_CHECKS_CTE + """,
t AS (
  SELECT count(*) FILTER (WHERE f1) AS n1, count(*) FILTER (WHERE f2) AS n2, count(*) FILTER (WHERE f3) AS n3,
         count(*) FILTER (WHERE f4) AS n4, count(*) FILTER (WHERE f5) AS n5, count(*) FILTER (WHERE f6) AS n6,
         count(*) FILTER (WHERE coalesce(f7, false)) AS n7, count(*) FILTER (WHERE f8) AS n8
  FROM r
)
SELECT "check", column_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM (
  SELECT 'not_null' AS "check", 'case_uuid' AS column_name, n1 AS failures FROM t
  UNION ALL SELECT 'not_null', 'violation_uuid', n2 FROM t
  UNION ALL SELECT 'not_null', 'state_name', n3 FROM t
  UNION ALL SELECT 'in_vocabulary', 'state_name', n4 FROM t
  UNION ALL SELECT 'in_vocabulary', 'violation_category', n5 FROM t
  UNION ALL SELECT 'in_vocabulary', 'case_status', n6 FROM t
  UNION ALL SELECT 'unique', 'violation_uuid', n7 FROM t
  UNION ALL SELECT 'open_unpaid', 'amount_paid', n8 FROM t
)
"""

QUARANTINE_INVALID_RECORDS_SQL = _ROW_CHECKS_CTE + f"""
SELECT {_CANON}, failed_checks FROM (
  SELECT *, list_distinct_ordered AS failed_checks FROM (
    SELECT *, list_filter([
      CASE WHEN f1 OR f2 OR f3 THEN 'not_null' END,
      CASE WHEN f4 OR f5 OR f6 THEN 'in_vocabulary' END,
      CASE WHEN coalesce(f7, false) THEN 'unique' END,
      CASE WHEN f8 THEN 'open_unpaid' END], lambda x: x IS NOT NULL) AS list_distinct_ordered
    FROM r
  )
) WHERE len(failed_checks) > 0
"""

UNKNOWN_STATUS_CASES_SQL = _CV + f"SELECT {_CANON} FROM cv WHERE NOT {KNOWN_STATUS_SQL}"
