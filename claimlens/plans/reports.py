"""Per-state report figures, for every state in one grouped query.

Population: a state's won cases, or all its cases (flagged) when none was won. Amount
rows: the population, except for the detached-amount state, whose amount rows are its
detached amount rows. States whose amount rows carry no amount at all are not reported.
Every figure is a per-state aggregate; the pieces are joined on state_name, and each
piece has one row per state.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import exact_sum
from claimlens.functions.bins import DURATION_BINS, REPORT_AMOUNT_BINS, bins_sql, histogram
from claimlens.functions.format import (
    grouped_count,
    humanize_ratio,
    money,
    month_year,
    percent,
    percent_one_decimal,
    rounded,
    whole_dollars,
)
from claimlens.operators.cases import (
    amount_owed,
    case_duration,
    decided_cases,
    detached_amount_rows,
    overall_case_amount,
    per_state,
)
from claimlens.operators.quantiles import exact_quantiles
from claimlens.plans.case_sql import CASES_CTE, DETACHED_CTE, OVERALL_SQL, with_ctes
from claimlens.schema import DETACHED_AMOUNT_STATE
from claimlens.session import work_dir
from claimlens.sources.lookups import keyed, state_characteristics
from claimlens.tables import read_table


class ReportInputs:
    """The report population and amount rows of one data folder, built once per job."""

    def __init__(self, spark: SparkSession, root: str, materialize: bool = True):
        self.spark, self.root = spark, root
        records = read_table(spark, root, "violation_records")
        # Cases of unknown status have no outcome, but belong to a state without won cases.
        decided = decided_cases(records, keep_unknown=True)
        won_any = decided.groupBy("state_name").agg(F.bool_or(F.col("outcome")).alias("_has_won"))
        flagged = decided.join(per_state(won_any), "state_name", "left").withColumn(
            "no_won_cases", ~F.coalesce(F.col("_has_won"), F.lit(False))
        )
        self.population = flagged.filter(F.col("no_won_cases") | F.coalesce(F.col("outcome"), F.lit(False))).drop(
            "_has_won"
        )
        cols = ["state_name", "amount_claimed", "amount_assessed", "amount_paid"]
        own = self.population.filter(F.col("state_name") != DETACHED_AMOUNT_STATE).select(*cols)
        detached = detached_amount_rows(read_table(spark, root, "detached_amounts")).select(*cols)
        self.amount_rows = own.unionByName(detached).withColumn("overall_case_amount", overall_case_amount())
        if materialize:
            # Written once and read back: every figure of the report derives from these two.
            target = work_dir(spark, "report_inputs")
            self.population.write.mode("error").parquet(f"{target}/population")
            self.amount_rows.write.mode("error").parquet(f"{target}/amount_rows")
            self.population = spark.read.parquet(f"{target}/population")
            self.amount_rows = spark.read.parquet(f"{target}/amount_rows")
        pop_states = self.population.groupBy("state_name").agg(
            F.count(F.lit(1)).alias("population_cases"), F.bool_or("no_won_cases").alias("no_won_cases")
        )
        amt_states = self.amount_rows.groupBy("state_name").agg(
            F.count(F.lit(1)).alias("amount_rows"),
            F.bool_or(F.coalesce("amount_claimed", "amount_assessed", "amount_paid").isNotNull()).alias("_any"),
        )
        self.states = (
            pop_states.join(amt_states, "state_name", "inner")
            .filter(F.col("_any"))
            .select("state_name", "population_cases", "amount_rows", "no_won_cases")
        )

    def reported(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` whose state is reported (a semi-join on the per-state table)."""
        return df.join(per_state(self.states.select("state_name")), "state_name", "left_semi")


def report_population_query(spark: SparkSession, root: str) -> DataFrame:
    return ReportInputs(spark, root).states


def headline(inp: ReportInputs) -> DataFrame:
    pop = inp.population.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("total_records"),
        F.coalesce(F.min("date_opened"), F.min("date_closed"), F.min("date_paid")).alias("min_date"),
    )
    amt = inp.amount_rows.groupBy("state_name").agg(
        F.coalesce(exact_sum("overall_case_amount"), F.lit(0.0)).alias("total_case_amount"),
        F.when(F.bool_or(F.col("amount_claimed").isNotNull()), F.lit("amount_claimed"))
        .when(F.bool_or(F.col("amount_assessed").isNotNull()), F.lit("amount_assessed"))
        .otherwise(F.lit("amount_paid"))
        .alias("case_amount_field"),
    )
    med = exact_quantiles(inp.amount_rows, ["state_name"], "overall_case_amount", [0.5], ["median_case_amount"])
    amt = amt.join(med, "state_name", "left").select(
        "state_name", "total_case_amount", "median_case_amount", "case_amount_field"
    )
    agencies = keyed(read_table(inp.spark, inp.root, "state_agencies")).select(
        "state_name", "agency_name", "records_statute"
    )
    joined = inp.states.select("state_name").join(pop, "state_name", "left").join(amt, "state_name", "left")
    return joined.join(F.broadcast(agencies), "state_name", "left")


def report_headline_query(spark: SparkSession, root: str) -> DataFrame:
    return headline(ReportInputs(spark, root))


def cost_equivalents(inp: ReportInputs, head: DataFrame | None = None) -> DataFrame:
    head = head if head is not None else headline(inp)
    dims = state_characteristics(
        *[read_table(inp.spark, inp.root, n) for n in ("state_rents", "state_incomes", "state_expenses", "state_agencies", "felony_thresholds")]
    )
    j = head.select("state_name", "median_case_amount").join(F.broadcast(dims), "state_name", "left")
    m = F.col("median_case_amount")

    def ratio(c):
        return humanize_ratio(F.try_divide(m, F.col(c).cast("double")))

    return j.select(
        "state_name",
        ratio("median_weekly_income").alias("weeks_of_income"),
        ratio("fair_market_rent_3br").alias("rent_payments"),
        ratio("median_monthly_mortgage").alias("mortgage_payments"),
        ratio("grocery_weekly_two_adults").alias("grocery_weeks"),
    )


def cost_equivalents_query(spark: SparkSession, root: str) -> DataFrame:
    return cost_equivalents(ReportInputs(spark, root))


def recovery(inp: ReportInputs) -> DataFrame:
    p = F.col("amount_paid")
    n = F.count(F.lit(1))
    full = p.isNotNull() & (p != 0) & (p == amount_owed())
    rows = inp.reported(inp.amount_rows)
    g = rows.groupBy("state_name").agg(
        F.bool_or(p.isNotNull()).alias("has_paid"),
        F.try_divide(F.count_if(p > 0), n).cast("double").alias("pct_cases_paid"),
        exact_sum(p).alias("total_amount_paid"),
        F.try_divide(F.count_if(full), n).cast("double").alias("pct_cases_paid_full"),
    )
    med = exact_quantiles(rows, ["state_name"], "amount_paid", [0.5], ["median_amount_paid"])
    g = g.join(med, "state_name", "left")
    cols = ["pct_cases_paid", "total_amount_paid", "median_amount_paid", "pct_cases_paid_full"]
    return g.select("state_name", "has_paid", *[F.when(F.col("has_paid"), F.col(c)).alias(c) for c in cols])


def report_recovery_query(spark: SparkSession, root: str) -> DataFrame:
    return recovery(ReportInputs(spark, root))


def duration(inp: ReportInputs) -> DataFrame:
    o, c, p = F.col("date_opened"), F.col("date_closed"), F.col("date_paid")
    pop = inp.reported(inp.population)
    g = pop.groupBy("state_name").agg(
        F.bool_or(o.isNotNull() & (c.isNotNull() | p.isNotNull())).alias("has_duration")
    )
    days = pop.select("state_name", case_duration().cast("double").alias("_d"))
    med = exact_quantiles(days, ["state_name"], "_d", [0.5], ["median_case_duration"])
    return g.join(med, "state_name", "left")


def report_duration_query(spark: SparkSession, root: str) -> DataFrame:
    return duration(ReportInputs(spark, root))


def amount_histogram_by_state(inp: ReportInputs) -> DataFrame:
    return histogram(inp.reported(inp.amount_rows), "overall_case_amount", REPORT_AMOUNT_BINS, by=["state_name"])


def duration_histogram_by_state(inp: ReportInputs) -> DataFrame:
    rows = inp.reported(inp.population).select("state_name", case_duration().alias("case_duration"))
    return histogram(rows, "case_duration", DURATION_BINS, by=["state_name"])


def amount_histogram_by_state_query(spark: SparkSession, root: str) -> DataFrame:
    return amount_histogram_by_state(ReportInputs(spark, root))


def duration_histogram_by_state_query(spark: SparkSession, root: str) -> DataFrame:
    return duration_histogram_by_state(ReportInputs(spark, root))


def _nested(hist: DataFrame, name: str) -> DataFrame:
    """Histogram rows folded into one sorted array per state (seven cells each)."""
    return hist.groupBy("state_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "label", "cases", "share"))).alias(name)
    )


def state_report_rows_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every figure of the per-state report, one row per reported state, with both
    histograms as arrays; written as Parquet under ``out`` when given."""
    inp = ReportInputs(spark, root, materialize=True)
    head = headline(inp)
    rows = (
        inp.states.join(head, "state_name", "left")
        .join(cost_equivalents(inp, head), "state_name", "left")
        .join(recovery(inp), "state_name", "left")
        .join(duration(inp), "state_name", "left")
        .join(_nested(amount_histogram_by_state(inp), "amount_histogram"), "state_name", "left")
        .join(_nested(duration_histogram_by_state(inp), "duration_histogram"), "state_name", "left")
    )
    if out:
        rows.write.mode("error").parquet(out)
        return spark.read.parquet(out)
    return rows


def format_report_metrics_query(spark: SparkSession, root: str) -> DataFrame:
    """Display text per state: case count, total amount, won share and first month."""
    cases = decided_cases(read_table(spark, root, "violation_records"), keep_unknown=True)
    g = cases.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(overall_case_amount().cast("decimal(18,2)")).alias("_amount"),
        F.count_if(F.coalesce(F.col("outcome"), F.lit(False))).alias("_won"),
        F.min("date_opened").alias("_since"),
    )
    return g.select(
        "state_name",
        grouped_count("_n").alias("cases_text"),
        whole_dollars(F.coalesce(F.col("_amount"), F.lit(0).cast("decimal(28,2)"))).alias("amount_text"),
        percent_one_decimal("_won", "_n").alias("won_pct_text"),
        month_year("_since").alias("since_text"),
        F.year("_since").cast("string").alias("since_year"),
    )


def _bin_lines(histogram: str) -> Column:
    """A state's histogram cells as '$0-$100: 1,234 cases (12.3% of all cases)'."""

    def line(cell: Column) -> Column:
        share = percent(F.coalesce(cell["share"], F.lit(0.0)), 1)
        return F.concat(cell["label"], F.lit(": "), rounded(cell["cases"]), F.lit(" cases ("), share, F.lit(" of all cases)"))

    return F.transform(histogram, line)


def report_text_query(spark: SparkSession, root: str) -> DataFrame:
    """Every figure of the per-state report as display text, one row per reported state.
    Figures that a state lacks are null."""
    rows = state_report_rows_query(spark, root)
    won = format_report_metrics_query(spark, root).select("state_name", "won_pct_text")
    return rows.join(won, "state_name", "left").select(
        "state_name",
        "agency_name",
        "records_statute",
        rounded("total_records").alias("cases_text"),
        month_year("min_date").alias("since_text"),
        F.year("min_date").cast("string").alias("since_year"),
        "won_pct_text",
        money("total_case_amount").alias("amount_text"),
        money("median_case_amount").alias("median_text"),
        "weeks_of_income",
        "rent_payments",
        "mortgage_payments",
        "grocery_weeks",
        percent("pct_cases_paid").alias("paid_pct_text"),
        money("total_amount_paid").alias("paid_text"),
        percent("pct_cases_paid_full").alias("paid_full_pct_text"),
        rounded("median_case_duration").alias("duration_text"),
        _bin_lines("amount_histogram").alias("amount_lines"),
        F.when(F.col("has_duration"), _bin_lines("duration_histogram")).alias("duration_lines"),
    )


def publish_state_reports(spark: SparkSession, root: str) -> str:
    """Write the state report rows to a fresh folder of the shared work folder."""
    target = work_dir(spark, "state_report_rows")
    state_report_rows_query(spark, root, out=target)
    return target


# ---------------------------------------------------------------- reference SQL

_POP = with_ctes(CASES_CTE, DETACHED_CTE) + f""",
ac AS (SELECT cv.*, dec.outcome FROM cv LEFT JOIN dec ON dec.case_uuid = cv.case_uuid),
hw AS (SELECT state_name, bool_or(outcome) AS has_won FROM ac GROUP BY state_name),
pop AS (
  SELECT ac.*, NOT coalesce(hw.has_won, false) AS no_won_cases FROM ac JOIN hw USING (state_name)
  WHERE coalesce(outcome, false) OR NOT coalesce(hw.has_won, false)
),
ar AS (
  SELECT *, {OVERALL_SQL} AS overall_case_amount FROM (
    SELECT state_name, amount_claimed, amount_assessed, amount_paid FROM pop WHERE state_name <> 'Texas'
    UNION ALL SELECT state_name, amount_claimed, amount_assessed, amount_paid FROM det
  )
),
ps AS (SELECT state_name, CAST(count(*) AS BIGINT) AS population_cases, bool_or(no_won_cases) AS no_won_cases FROM pop GROUP BY state_name),
ast AS (
  SELECT state_name, CAST(count(*) AS BIGINT) AS amount_rows,
         bool_or(coalesce(amount_claimed, amount_assessed, amount_paid) IS NOT NULL) AS any_amount
  FROM ar GROUP BY state_name
),
rs AS (
  SELECT ps.state_name, population_cases, amount_rows, no_won_cases FROM ps JOIN ast USING (state_name) WHERE any_amount
)
"""

REPORT_POPULATION_SQL = _POP + "SELECT * FROM rs"

REPORT_HEADLINE_SQL = _POP + r""",
ag AS (
  SELECT regexp_replace(state_name, '^\x{FEFF}?[\s\p{Z}]*|[\s\p{Z}]+$', '', 'g') AS state_name, agency_name, records_statute
  FROM state_agencies
),
h1 AS (
  SELECT state_name, CAST(count(*) AS BIGINT) AS total_records,
         coalesce(min(date_opened), min(date_closed), min(date_paid)) AS min_date
  FROM pop GROUP BY state_name
),
h2 AS (
  SELECT state_name, coalesce(CAST(sum(CAST(overall_case_amount AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_case_amount,
         median(overall_case_amount) AS median_case_amount,
         CASE WHEN bool_or(amount_claimed IS NOT NULL) THEN 'amount_claimed'
              WHEN bool_or(amount_assessed IS NOT NULL) THEN 'amount_assessed' ELSE 'amount_paid' END AS case_amount_field
  FROM ar GROUP BY state_name
)
SELECT rs.state_name, total_records, min_date, total_case_amount, median_case_amount, case_amount_field,
       agency_name, records_statute
FROM rs LEFT JOIN h1 USING (state_name) LEFT JOIN h2 USING (state_name) LEFT JOIN ag USING (state_name)
"""

REPORT_RECOVERY_SQL = _POP + """,
g AS (
  SELECT state_name, bool_or(amount_paid IS NOT NULL) AS has_paid,
         count(*) FILTER (WHERE amount_paid > 0) / count(*) AS pct_cases_paid,
         CAST(sum(CAST(amount_paid AS DECIMAL(18,2))) AS DOUBLE) AS total_amount_paid,
         median(amount_paid) AS median_amount_paid,
         count(*) FILTER (WHERE amount_paid IS NOT NULL AND amount_paid <> 0
                          AND amount_paid = coalesce(amount_assessed, amount_claimed)) / count(*) AS pct_cases_paid_full
  FROM ar WHERE state_name IN (SELECT state_name FROM rs) GROUP BY state_name
)
SELECT state_name, has_paid,
       CASE WHEN has_paid THEN pct_cases_paid END AS pct_cases_paid,
       CASE WHEN has_paid THEN total_amount_paid END AS total_amount_paid,
       CASE WHEN has_paid THEN median_amount_paid END AS median_amount_paid,
       CASE WHEN has_paid THEN pct_cases_paid_full END AS pct_cases_paid_full
FROM g
"""

_POP_DAYS = (
    "floor((epoch_us(coalesce(date_closed, date_paid)) - epoch_us(date_opened)) / 86400000000.0)"
)

REPORT_DURATION_SQL = _POP + f"""
SELECT state_name,
       bool_or(date_opened IS NOT NULL AND (date_closed IS NOT NULL OR date_paid IS NOT NULL)) AS has_duration,
       median({_POP_DAYS}) AS median_case_duration
FROM pop WHERE state_name IN (SELECT state_name FROM rs) GROUP BY state_name
"""


def _hist_by_state_sql(source: str, value: str, bins) -> str:
    return f""",
hb AS (SELECT * FROM {bins_sql(bins)}),
grid AS (SELECT rs.state_name, hb.* FROM rs, hb),
c AS (
  SELECT grid.state_name, grid.ordinal, grid.label, CAST(count(v.x) AS BIGINT) AS cases
  FROM grid LEFT JOIN (SELECT state_name, {value} AS x FROM {source}) v
    ON v.state_name = grid.state_name AND v.x > grid.lo AND v.x <= grid.hi
  GROUP BY grid.state_name, grid.ordinal, grid.label
)
SELECT state_name, CAST(ordinal AS INTEGER) AS ordinal, label, cases,
       CASE WHEN sum(cases) OVER (PARTITION BY state_name) > 0 THEN cases / sum(cases) OVER (PARTITION BY state_name) END AS share
FROM c
"""


AMOUNT_HISTOGRAM_BY_STATE_SQL = _POP + _hist_by_state_sql("ar", "overall_case_amount", REPORT_AMOUNT_BINS)
DURATION_HISTOGRAM_BY_STATE_SQL = _POP + _hist_by_state_sql("pop", _POP_DAYS, DURATION_BINS)

FORMAT_REPORT_METRICS_SQL = with_ctes(CASES_CTE) + f""",
d AS (
  SELECT cv.*, dec.outcome FROM cv LEFT JOIN dec ON dec.case_uuid = cv.case_uuid
),
g AS (
  SELECT state_name, count(*) AS n,
         sum(CAST({OVERALL_SQL} AS DECIMAL(18,2))) AS amount,
         count(*) FILTER (WHERE outcome) AS won,
         min(date_opened) AS since
  FROM d GROUP BY state_name
)
SELECT state_name,
       format('{{:,}}', n) AS cases_text,
       '$' || format('{{:,}}', CAST(round_even(coalesce(amount, 0), 0) AS BIGINT)) AS amount_text,
       CAST(round_even(CAST(won AS DECIMAL(20,0)) * 100 / n, 1) AS DECIMAL(20,1)) || '%' AS won_pct_text,
       strftime(since, '%B %Y') AS since_text,
       CAST(year(since) AS VARCHAR) AS since_year
FROM g
"""
