"""Jobs over the coded claim histories of the detached-amount state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import texas
from claimlens.operators.validate import check_schema, conform
from claimlens.schema import DEFAULT_AS_OF
from claimlens.session import work_dir
from claimlens.tables import read_table

FEED_COLUMNS = [
    "case_uuid", "state_name", "employer_name", "employer_dba_name", "date_opened", "date_closed",
    "violation_category", "case_status", "date_paid", "amount_claimed", "amount_assessed", "amount_paid",
]


def _coded(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "coded_claims")


def awarded_by_code_query(spark: SparkSession, root: str) -> DataFrame:
    return texas.awarded_by_code(_coded(spark, root))


def regex_filter_query(
    spark: SparkSession, root: str, column: str = "status_code", pattern: str = "975", invert: bool = True
) -> DataFrame:
    return texas.regex_filter(_coded(spark, root), column, pattern, invert)


def texas_claims_feed_query(
    spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, out: str | None = None
) -> DataFrame:
    """Canonical case rows from the coded claims. Each row gets a violation id derived
    from its claim id (one violation per claim), the table is conformed to and checked
    against the canonical schema, and written as the state's canonical table."""
    rows = texas.claims_feed(texas.with_stored_order(_coded(spark, root)), as_of)
    canonical = conform(rows.withColumn("violation_uuid", F.sha2(F.concat_ws("|", F.lit("texas"), "case_uuid"), 256)))
    problems = check_schema(canonical)
    if problems:
        raise ValueError("; ".join(problems))
    target = out or work_dir(spark, "texas_claims_feed")
    canonical.write.mode("error").parquet(target)
    return spark.read.parquet(target).select(*FEED_COLUMNS)


def texas_paid_rates_query(spark: SparkSession, root: str) -> DataFrame:
    return texas.paid_rates(_coded(spark, root))


# Reference SQL. Stored order is the scan order of the single coded-claims file, numbered
# by a window without ordering (which keeps the input order).
_ORDERED = "(SELECT *, row_number() OVER () AS _ord FROM coded_claims)"

AWARDED_BY_CODE_SQL = """
SELECT wage_claim_id, status_code, awarded,
       CASE WHEN status_code IN (950, 970, 999) THEN 'YES' ELSE awarded END AS awarded_fixed,
       coalesce(status_code = 975, false) AS excluded,
       coalesce(status_code IN (950, 970, 999), false) AS paid_code
FROM coded_claims
"""

REGEX_FILTER_SQL = """
SELECT * FROM coded_claims WHERE NOT regexp_matches(coalesce(CAST(status_code AS VARCHAR), ''), '975')
"""

TEXAS_PAID_RATES_SQL = f"""
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wage_claim_id ORDER BY _ord) AS rn FROM {_ORDERED}) WHERE rn = 1
),
kept AS (
  SELECT * FROM firsts
  WHERE (awarded = 'YES' OR coalesce(status_code IN (950, 970, 999), false)) AND NOT coalesce(status_code = 975, false)
),
t AS (
  SELECT CAST(count(DISTINCT wage_claim_id) FILTER (WHERE coalesce(status_code IN (950, 970, 999), false)) AS BIGINT) AS paid_claims,
         CAST(count(DISTINCT wage_claim_id) FILTER (WHERE NOT coalesce(status_code IN (950, 970, 999), false)) AS BIGINT) AS unpaid_claims
  FROM kept
)
SELECT paid_claims, unpaid_claims, paid_claims + unpaid_claims AS total,
       CASE WHEN paid_claims + unpaid_claims > 0 THEN paid_claims / (paid_claims + unpaid_claims) END AS pct_paid
FROM t
"""

TEXAS_CLAIMS_FEED_SQL = f"""
WITH fixed AS (
  SELECT *, CASE WHEN status_code IN (950, 970, 999) THEN 'YES' ELSE awarded END AS aw FROM {_ORDERED}
),
kept AS (
  SELECT * FROM fixed WHERE contains(aw, 'YES') AND NOT coalesce(status_code = 975, false)
),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wage_claim_id ORDER BY _ord) AS rn FROM kept) WHERE rn = 1
),
flagged AS (
  SELECT *, (coalesce(status_at < filed_at, false) OR coalesce(filed_at > TIMESTAMP '2024-01-01 00:00:00', false)
             OR coalesce(status_at > TIMESTAMP '2024-01-01 00:00:00', false)) AS bad
  FROM firsts
)
SELECT CAST(wage_claim_id AS VARCHAR) AS case_uuid, 'Texas' AS state_name, owner_name AS employer_name,
       dba_name AS employer_dba_name,
       CASE WHEN NOT bad THEN filed_at END AS date_opened, CASE WHEN NOT bad THEN status_at END AS date_closed,
       CAST(NULL AS VARCHAR) AS violation_category, CAST(NULL AS VARCHAR) AS case_status,
       CAST(NULL AS TIMESTAMP) AS date_paid, CAST(NULL AS DOUBLE) AS amount_claimed,
       CAST(NULL AS DOUBLE) AS amount_assessed, CAST(NULL AS DOUBLE) AS amount_paid
FROM flagged
"""
