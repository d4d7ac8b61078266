"""How many complaints reach their state's felony theft threshold.

Cases are the case view of every state (all outcomes) with the detached-amount state's
cases replaced by its detached amount rows; each is valued by its overall case amount and
compared with the state's threshold. A missing amount counts as below the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.cases import case_view, substitute_detached_amounts
from claimlens.plans.case_sql import ALL_AMOUNTS_CTE, CASES_CTE, DETACHED_CTE, THRESHOLDS_CTE, with_ctes
from claimlens.session import work_dir
from claimlens.sources.lookups import thresholds
from claimlens.tables import read_table


CROSSTAB_SCHEMA = (
    "state_name STRING, felony_theft_threshold DOUBLE, below BIGINT, at_or_above BIGINT, total BIGINT, pct DOUBLE"
)


def flag_felony(amount_rows: DataFrame, threshold_table: DataFrame) -> DataFrame:
    """Attach each row's state threshold and the felony flag; rows of states without a
    threshold are left out. The threshold lookup is fixed and small, so it is broadcast."""
    joined = amount_rows.join(F.broadcast(threshold_table), "state_name", "inner")
    return joined.withColumn(
        "felony", F.coalesce(F.col("overall_case_amount") >= F.col("felony_theft_threshold"), F.lit(False))
    )


def felony_rows(records: DataFrame, detached: DataFrame, felony_thresholds: DataFrame) -> DataFrame:
    amounts = substitute_detached_amounts(case_view(records), detached)
    return flag_felony(amounts, thresholds(felony_thresholds)).select(
        "case_uuid", "state_name", "overall_case_amount", "felony_theft_threshold", "felony"
    )


def crosstab(flagged: DataFrame, total_label: str = "total") -> DataFrame:
    """Per (state, threshold): below, at_or_above, total and share at or above, plus a
    national total row. The total row sums the small per-state table rather than
    re-reading the cases."""
    per_state = flagged.groupBy("state_name", "felony_theft_threshold").agg(
        F.count_if(~F.col("felony")).alias("below"),
        F.count_if(F.col("felony")).alias("at_or_above"),
    )
    national = per_state.agg(
        F.lit(total_label).alias("state_name"),
        F.lit(None).cast("double").alias("felony_theft_threshold"),
        F.sum("below").alias("below"),
        F.sum("at_or_above").alias("at_or_above"),
    )
    both = per_state.unionByName(national).withColumn("total", F.col("below") + F.col("at_or_above"))
    return both.withColumn("pct", F.try_divide(F.col("at_or_above"), F.col("total")).cast("double")).select(
        "state_name", "felony_theft_threshold", "below", "at_or_above", "total", "pct"
    )


def felony_flag_query(spark: SparkSession, root: str) -> DataFrame:
    """Every case (Texas as detached rows) with its amount, threshold and felony flag."""
    return felony_rows(
        read_table(spark, root, "violation_records"),
        read_table(spark, root, "detached_amounts"),
        read_table(spark, root, "felony_thresholds"),
    )


def felony_crosstab_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The felony crosstab by state with a national total row, also written as one CSV
    file with a header under ``out`` (a fresh folder in the shared work folder by
    default)."""
    table = crosstab(felony_flag_query(spark, root)).orderBy(
        (F.col("state_name") == "total").asc(), "state_name"
    )
    target = out or work_dir(spark, "felony_crosstab")
    table.coalesce(1).write.mode("error").option("header", True).csv(target)
    # Read the written file back instead of recomputing the plan for the caller.
    return spark.read.schema(CROSSTAB_SCHEMA).option("header", True).csv(target)


def share(flagged: DataFrame) -> DataFrame:
    """National count and share of flagged cases at or above versus below."""
    counts = flagged.agg(
        F.count_if(F.col("felony")).alias("t"), F.count_if(~F.col("felony")).alias("f"), F.count("*").alias("n")
    )
    rows = counts.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("felony"), F.col("t").alias("total_cases"), F.col("n").alias("n")),
                F.struct(F.lit(False).alias("felony"), F.col("f").alias("total_cases"), F.col("n").alias("n")),
            )
        )
    )
    return rows.select(
        "felony", "total_cases", F.try_divide(F.col("total_cases"), F.col("n")).cast("double").alias("pct_of_total_cases")
    )


def felony_share_query(spark: SparkSession, root: str) -> DataFrame:
    """National count and share of cases at or above versus below their threshold."""
    return share(felony_flag_query(spark, root))


# Reference SQL for the felony results.
_FELONY_BASE = with_ctes(CASES_CTE, DETACHED_CTE, ALL_AMOUNTS_CTE, THRESHOLDS_CTE) + """,
f AS (
  SELECT amt.case_uuid, amt.state_name, amt.overall_case_amount, th.felony_theft_threshold,
         coalesce(amt.overall_case_amount >= th.felony_theft_threshold, false) AS felony
  FROM amt JOIN th ON amt.state_name = th.state_name
)
"""

FELONY_FLAG_SQL = _FELONY_BASE + "SELECT * FROM f"

FELONY_CROSSTAB_SQL = _FELONY_BASE + """,
per AS (
  SELECT state_name, felony_theft_threshold,
         CAST(count(*) FILTER (WHERE NOT felony) AS BIGINT) AS below,
         CAST(count(*) FILTER (WHERE felony) AS BIGINT) AS at_or_above
  FROM f GROUP BY state_name, felony_theft_threshold
),
tab AS (
  SELECT * FROM per
  UNION ALL
  SELECT 'total', CAST(NULL AS DOUBLE), CAST(sum(below) AS BIGINT), CAST(sum(at_or_above) AS BIGINT) FROM per
)
SELECT state_name, felony_theft_threshold, below, at_or_above, below + at_or_above AS total,
       at_or_above / (below + at_or_above) AS pct
FROM tab
"""

FELONY_SHARE_SQL = _FELONY_BASE + """
SELECT flag AS felony, CAST(count(f.felony) AS BIGINT) AS total_cases,
       count(f.felony) / (SELECT count(*) FROM f) AS pct_of_total_cases
FROM (VALUES (true), (false)) v(flag) LEFT JOIN f ON f.felony = v.flag
GROUP BY flag
"""
