"""How long cases take and how many wait: both count cases that are still running.

A summary of finished cases alone leaves out the slow ones, which have no end yet. Here a
running case counts for as long as it has been watched, up to its state's latest date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.dates import floor_days_between
from claimlens.operators.cases import case_view, per_state
from claimlens.operators.sanitise import null_future_dates, null_reversed_dates
from claimlens.plans.case_sql import CASES_CTE, with_ctes
from claimlens.schema import DATE_COLUMNS, DEFAULT_AS_OF
from claimlens.tables import read_table

RUNNING_STATUSES = ["open", "pending appeal"]
# Days after which the share of cases still running is reported.
HORIZONS = [30, 60, 90, 180, 360, 720]


def case_spans(cases: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Opening and ``ended_at`` (null: still running) of every case that can be followed.

    A case ends when it is closed, else when it is paid. Left out are cases without an
    opening date, cases that neither ended nor run, and states that lack ended or running
    cases, since they deliver only one kind. ``last_date`` is the latest date of the state.
    """
    ended_at = F.coalesce("date_closed", "date_paid")
    dated = null_future_dates(null_reversed_dates(cases), as_of).select(
        "state_name",
        "date_opened",
        ended_at.alias("ended_at"),
        F.greatest(*DATE_COLUMNS).alias("latest"),
        (F.col("date_opened").isNotNull() & (ended_at.isNotNull() | F.col("case_status").isin(RUNNING_STATUSES))).alias("followed"),
    )
    states = dated.groupBy("state_name").agg(
        F.max("latest").alias("last_date"),
        F.count_if(F.col("followed") & F.col("ended_at").isNotNull()).alias("ended"),
        F.count_if(F.col("followed") & F.col("ended_at").isNull()).alias("running"),
    )
    both = per_state(states.where("ended > 0 and running > 0").select("state_name", "last_date"))
    return dated.where("followed").join(both, "state_name").select("state_name", "date_opened", "ended_at", "last_date")


def time_to_resolution(spans: DataFrame) -> DataFrame:
    """Kaplan-Meier estimate of the share of cases that still run after each of HORIZONS days.

    One row per state and horizon, and the same for all states together. Cases are first
    counted by duration, so the windows run over at most one row per day.
    """
    days = floor_days_between(F.col("date_opened"), F.coalesce("ended_at", "last_date"))
    by_duration = (
        spans.select(F.explode(F.array("state_name", F.lit("all"))).alias("state_name"), days.alias("duration"), "ended_at")
        .groupBy("state_name", "duration")
        .agg(F.count("ended_at").alias("ended"), F.count(F.lit(1)).alias("cases"))
    )
    at_risk = F.expr("sum(cases) over (partition by state_name order by duration desc)")
    steps = by_duration.withColumn("remaining", 1 - F.col("ended") / at_risk)
    share = lambda k: F.coalesce(F.product(F.when(F.col("duration") <= k, F.col("remaining"))), F.lit(1.0))
    points = F.array(*(F.struct(F.lit(k).alias("days"), share(k).alias("running_share")) for k in HORIZONS))
    totals = steps.groupBy("state_name").agg(
        F.sum("ended").alias("ended_cases"), F.sum(F.col("cases") - F.col("ended")).alias("running_cases"), points.alias("points")
    )
    return totals.select("state_name", "ended_cases", "running_cases", F.inline("points")).select(
        "state_name", "days", "ended_cases", "running_cases", "running_share"
    )


def case_backlog_by_month(spans: DataFrame) -> DataFrame:
    """Cases opened, ended and open at the end of each month, months without events included."""
    month = lambda c: F.trunc(c, "month")
    event = lambda at, opened, ended: F.struct(month(at).alias("month"), F.lit(opened).alias("opened"), F.lit(ended).alias("ended"))
    events = spans.select("state_name", F.inline(F.array(event("date_opened", 1, 0), event("ended_at", 0, 1)))).where("month is not null")
    calendar = spans.groupBy("state_name").agg(month(F.min("date_opened")).alias("first"), month(F.max("last_date")).alias("last"))
    months = calendar.select("state_name", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("month"))
    counted = (
        events.unionByName(months.withColumns({"opened": F.lit(0), "ended": F.lit(0)}))
        .groupBy("state_name", "month")
        .agg(F.sum("opened").alias("opened"), F.sum("ended").alias("ended"))
    )
    return counted.withColumn("open_at_month_end", F.expr("sum(opened - ended) over (partition by state_name order by month)"))


def _spans(spark: SparkSession, root: str) -> DataFrame:
    return case_spans(case_view(read_table(spark, root, "violation_records")))


def time_to_resolution_query(spark: SparkSession, root: str) -> DataFrame:
    return time_to_resolution(_spans(spark, root))


def case_backlog_by_month_query(spark: SparkSession, root: str) -> DataFrame:
    return case_backlog_by_month(_spans(spark, root))


# ---------------------------------------------------------------- reference SQL

SPANS_CTE = """
nulled AS (
  SELECT state_name, case_status, date_opened AS o, date_paid AS p, date_closed AS c FROM cv
  WHERE NOT coalesce(date_paid < date_opened, false) AND NOT coalesce(date_closed < date_opened, false)
    AND coalesce(greatest(date_opened, date_paid, date_closed) <= TIMESTAMP '2024-01-01', true)
),
latest AS (SELECT state_name, max(greatest(o, p, c)) AS last_date FROM nulled GROUP BY state_name),
followed AS (
  SELECT state_name, o, coalesce(c, p) AS e FROM nulled
  WHERE o IS NOT NULL AND (coalesce(c, p) IS NOT NULL OR case_status IN ('open', 'pending appeal'))
),
spans AS (
  SELECT f.*, last_date FROM followed f JOIN latest USING (state_name)
  WHERE state_name IN (SELECT state_name FROM followed WHERE e IS NULL)
    AND state_name IN (SELECT state_name FROM followed WHERE e IS NOT NULL)
)
"""

TIME_TO_RESOLUTION_SQL = with_ctes(CASES_CTE, SPANS_CTE) + """,
d AS (
  SELECT s AS state_name, e IS NOT NULL AS ended,
         CAST(floor((epoch_us(coalesce(e, last_date)) - epoch_us(o)) / 86400000000.0) AS BIGINT) AS duration
  FROM spans, (VALUES (true), (false)) v(whole), LATERAL (SELECT CASE WHEN whole THEN 'all' ELSE state_name END AS s)
),
factors AS (
  SELECT a.state_name, a.duration,
         1 - a.n / (SELECT count(*) FROM d b WHERE b.state_name = a.state_name AND b.duration >= a.duration) AS factor
  FROM (SELECT state_name, duration, count(*) AS n FROM d WHERE ended GROUP BY ALL) a
)
SELECT t.state_name, CAST(days AS INT) AS days, ended_cases, running_cases,
       coalesce((SELECT product(factor) FROM factors f WHERE f.state_name = t.state_name AND f.duration <= days), 1) AS running_share
FROM (SELECT state_name, count(*) FILTER (WHERE ended) AS ended_cases, count(*) FILTER (WHERE NOT ended) AS running_cases
      FROM d GROUP BY state_name) t, (VALUES (30), (60), (90), (180), (360), (720)) h(days)
"""

CASE_BACKLOG_BY_MONTH_SQL = with_ctes(CASES_CTE, SPANS_CTE) + """,
months AS (
  SELECT state_name, CAST(unnest(generate_series(date_trunc('month', min(o)), date_trunc('month', max(last_date)), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM spans GROUP BY state_name
)
SELECT m.state_name, m.month,
       count(*) FILTER (WHERE date_trunc('month', o) = m.month) AS opened,
       count(*) FILTER (WHERE date_trunc('month', e) = m.month) AS ended,
       count(*) FILTER (WHERE date_trunc('month', o) <= m.month AND (e IS NULL OR date_trunc('month', e) > m.month)) AS open_at_month_end
FROM months m JOIN spans s USING (state_name) GROUP BY ALL
"""
