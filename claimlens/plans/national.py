"""National analysis: coverage, outcomes, amounts, recovery and durations over all feeds.

Every statistic is a grouped query over the case view. Per-state results are one row per
state, so combining them (joins of per-state tables) is cheap; the case-grain work is a
handful of aggregations with partial (map-side) aggregation.

Exact quantiles (``percentile``) keep a group's distinct values in one task; for the
largest states at scale use :func:`approx_amount_quantiles`, which has bounded memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.amounts import exact_sum, nan_to_null
from claimlens.functions.bins import DURATION_BINS, NATIONAL_AMOUNT_BINS, bins_sql, histogram
from claimlens.functions.dates import elapsed_days, floor_days_between
from claimlens.operators import texas
from claimlens.operators.cases import decided_cases, known_status, per_state, substitute_detached_amounts
from claimlens.operators.quantiles import exact_quantiles
from claimlens.plans import felony
from claimlens.plans.case_sql import (
    ALL_AMOUNTS_CTE,
    CASES_CTE,
    DETACHED_CTE,
    THRESHOLDS_CTE,
    WON_AMOUNTS_CTE,
    with_ctes,
)
from claimlens.publish import Release
from claimlens.schema import DETACHED_AMOUNT_STATE
from claimlens.session import work_dir
from claimlens.sources.lookups import thresholds
from claimlens.tables import read_table

COVERAGE_COLUMNS = ["case_status", "amount_claimed", "amount_assessed", "amount_paid", "date_opened", "date_closed"]


# ---------------------------------------------------------------- populations


class CaseBase:
    """The inputs every national statistic derives from: the case view with outcome and
    reason (undecidable statuses kept with a null outcome), and the detached amounts.

    With ``materialize`` the decided case view is written once to a fresh folder of the
    shared work folder and read back, so a job computing many statistics derives the case
    view once instead of once per statistic.
    """

    def __init__(self, spark: SparkSession, root: str, materialize: bool = False):
        self.spark, self.root = spark, root
        decided = decided_cases(read_table(spark, root, "violation_records"), keep_unknown=True)
        if materialize:
            target = work_dir(spark, "decided_cases")
            decided.write.mode("error").parquet(target)
            decided = spark.read.parquet(target)
        self.decided_all = decided
        self._counts = self._amounts = None
        if materialize:
            for name, table in (("state_counts", self.state_counts()), ("won_amounts", self.won_amounts())):
                table.write.mode("error").parquet(f"{target}_{name}")
            self._counts, self._amounts = (spark.read.parquet(f"{target}_{name}") for name in ("state_counts", "won_amounts"))

    def state_counts(self) -> DataFrame:
        """One row per state with every number of cases that the national results count: all and
        won ones, those that carry each key field, and those over the limit or without amounts."""
        if self._counts is not None:
            return self._counts
        won = F.coalesce(F.col("outcome"), F.lit(False))
        none = F.coalesce("amount_claimed", "amount_assessed", "amount_paid").isNull()
        counts = {"all_cases": F.count(F.lit(1)), "won_cases": F.count_if(won)}
        for c in COVERAGE_COLUMNS:
            counts |= {f"all_{c}": F.count(c), f"won_{c}": F.count_if(won & F.col(c).isNotNull())}
        counts |= {
            "over_limit_cases": F.count_if(F.col("case_status") == "amount exceeds statutory limit"),
            "no_amount_cases": F.count_if(won & none & (F.col("state_name") != DETACHED_AMOUNT_STATE)),
            "at_least_one_amount_cases": F.count_if(won & ~none),
        }
        return self.decided_all.groupBy("state_name").agg(*(c.alias(n) for n, c in counts.items()))

    def national_counts(self) -> DataFrame:
        """The numbers of :meth:`state_counts` over all states, in one row."""
        counts = self.state_counts()
        return counts.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts.columns if c != "state_name"))

    def case_view(self) -> DataFrame:
        return self.decided_all.drop("outcome", "reason")

    def decided(self) -> DataFrame:
        """Cases with a known (or null) status and their outcome."""
        return self.decided_all.filter(known_status(F.col("case_status")))

    def won(self) -> DataFrame:
        return self.decided_all.filter(F.coalesce(F.col("outcome"), F.lit(False)))

    def won_amounts(self) -> DataFrame:
        """Won cases with the detached-amount state replaced by its detached rows, valued
        by overall_case_amount: the amount population of the national statistics."""
        if self._amounts is not None:
            return self._amounts
        return substitute_detached_amounts(self.won(), read_table(self.spark, self.root, "detached_amounts"))

    def felony_flags(self) -> DataFrame:
        amounts = substitute_detached_amounts(self.case_view(), read_table(self.spark, self.root, "detached_amounts"))
        return felony.flag_felony(amounts, thresholds(read_table(self.spark, self.root, "felony_thresholds")))


def _base(spark: SparkSession, root: str, base: CaseBase | None) -> CaseBase:
    """Inputs handed on by a job that computes several statistics, else a fresh, lazily evaluated set."""
    return base or CaseBase(spark, root)


def won_amount_rows(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return _base(spark, root, base).won_amounts()


# ---------------------------------------------------------------- coverage


def _shares(counts: DataFrame, population: str) -> DataFrame:
    n = F.col(f"{population}_cases")
    shares = [
        F.coalesce(F.try_divide(F.col(f"{population}_{c}"), n), F.lit(0.0)).cast("double").alias(f"cases_with_{c}") for c in COVERAGE_COLUMNS
    ]
    return counts.filter(n > 0).select("state_name", n.alias("total_cases"), *shares)


def coverage_by_state_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Per state: cases and the share of cases carrying each key field."""
    return _shares(_base(spark, root, base).state_counts(), "all")


def won_coverage_by_state_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Per state: won cases and the share of them carrying each key field."""
    return _shares(_base(spark, root, base).state_counts(), "won")


def coverage_overall_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """National share of all cases, and of won cases, carrying each key field."""
    totals = _base(spark, root, base).national_counts()
    cells = [
        F.struct(
            F.lit(pop).alias("population"),
            F.lit(c).alias("column_name"),
            F.try_divide(F.col(f"{pop}_{c}"), F.col(f"{pop}_cases")).cast("double").alias("share"),
        )
        for pop in ("all", "won")
        for c in COVERAGE_COLUMNS
    ]
    return totals.select(F.inline(F.array(*cells)))


# ---------------------------------------------------------------- outcomes and totals


def outcome_counts_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Cases per (outcome, reason) with a decided outcome, largest first."""
    decided = _base(spark, root, base).decided().filter(F.col("outcome").isNotNull())
    return decided.groupBy("outcome", "reason").agg(F.count(F.lit(1)).alias("cases")).orderBy(F.desc("cases"))


def case_totals_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Cases, won cases and their share, and cases over the statutory limit."""
    return _base(spark, root, base).national_counts().select(
        F.col("all_cases").alias("cases"),
        "won_cases",
        F.try_divide(F.col("won_cases"), F.col("all_cases")).cast("double").alias("won_share"),
        "over_limit_cases",
    )


def missing_amount_audit_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Won cases without any amount (outside the detached-amount state, whose cases are
    replaced by amount rows without an outcome), and won cases with at least one."""
    return _base(spark, root, base).national_counts().select(
        "won_cases",
        "no_amount_cases",
        F.try_divide(F.col("no_amount_cases"), F.col("won_cases")).cast("double").alias("no_amount_share"),
        "at_least_one_amount_cases",
    )


# ---------------------------------------------------------------- distributions


def summary_aggs(value: str, exact_money: bool = True) -> list[Column]:
    """count, sum, mean, sample std, min and max of the non-null values of ``value``;
    statistics other than count and sum are null without values."""
    v = F.col(value)
    total = exact_sum(v) if exact_money else F.sum(v).cast("double")
    return [
        F.count(v).alias("count"),
        F.coalesce(total, F.lit(0.0)).alias("sum"),
        F.try_divide(total, F.count(v)).cast("double").alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).cast("double").alias("min"),
        F.max(v).cast("double").alias("max"),
    ]


def summarize(df: DataFrame, by: list[str], value: str, exact_money: bool = True, with_sum: bool = True) -> DataFrame:
    """Summary statistics of ``value`` per group (or overall when ``by`` is empty):
    count, sum, mean, std, min, exact quartiles p25/p50/p75 (linear interpolation between
    order statistics) and max. Quartiles are computed by :func:`exact_quantiles`, which
    never gathers a group's values in one task."""
    keys = by or ["_all"]
    src = df if by else df.withColumn("_all", F.lit(0))
    aggs = summary_aggs(value, exact_money)
    # A global aggregate has a row even without input.
    main = src.groupBy(*by).agg(*aggs) if by else src.agg(*aggs).withColumn("_all", F.lit(0))
    q = exact_quantiles(src, keys, value, [0.25, 0.5, 0.75], ["p25", "p50", "p75"])
    out = main.join(q, keys, "left")
    cols = [*by, "count"] + (["sum"] if with_sum else []) + ["mean", "std", "min", "p25", "p50", "p75", "max"]
    return out.select(*cols)


def amount_summary_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return summarize(won_amount_rows(spark, root, base), [], "overall_case_amount")


def amount_summary_by_state_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return summarize(won_amount_rows(spark, root, base), ["state_name"], "overall_case_amount")


def approx_amount_quantiles_query(spark: SparkSession, root: str, accuracy: int = 10000, base: CaseBase | None = None) -> DataFrame:
    """Per state quantiles with bounded memory: ``percentile_approx`` keeps a compact
    summary per group (rank error about 1/accuracy), so the largest state costs no more
    memory than the smallest."""
    rows = won_amount_rows(spark, root, base).filter(F.col("overall_case_amount").isNotNull())
    qs = [0.1, 0.25, 0.5, 0.75, 0.9]
    agg = rows.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.percentile_approx("overall_case_amount", qs, accuracy).alias("_q"),
    )
    names = ["p10", "p25", "p50", "p75", "p90"]
    return agg.select("state_name", "count", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def amount_histogram_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return histogram(won_amount_rows(spark, root, base), "overall_case_amount", NATIONAL_AMOUNT_BINS)


def won_durations(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Won cases with both an opened and a closed date, with floor and exact days."""
    won = _base(spark, root, base).won()
    both = won.filter(F.col("date_opened").isNotNull() & F.col("date_closed").isNotNull())
    return both.select(
        "state_name",
        floor_days_between("date_opened", "date_closed").alias("days"),
        elapsed_days("date_opened", "date_closed").alias("exact_days"),
    )


def duration_summary_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Summary of won-case durations: per state over whole days (states with at least two
    durations), and an 'all' row over exact elapsed days."""
    d = won_durations(spark, root, base).withColumn("days", F.col("days").cast("double"))
    per_state = summarize(d, ["state_name"], "days", exact_money=False, with_sum=False).filter(F.col("count") >= 2)
    national = summarize(d, [], "exact_days", exact_money=False, with_sum=False).select(
        F.lit("all").alias("state_name"), "*"
    )
    return per_state.unionByName(national)


def duration_histogram_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return histogram(won_durations(spark, root, base), "days", DURATION_BINS)


# ---------------------------------------------------------------- recovery


def paid_rate_by_amount_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Share of detached amount rows (claimed not exactly zero) with a non-zero paid."""
    d = read_table(spark, root, "detached_amounts")
    kept = d.filter(~F.coalesce(F.col("claimed") == 0, F.lit(False)))
    paid = nan_to_null("paid")
    t = kept.agg(
        F.count_if(paid.isNotNull() & (paid != 0)).alias("paid_rows"),
        F.count_if(~(paid.isNotNull() & (paid != 0))).alias("unpaid_rows"),
    )
    return t.select(
        "paid_rows", "unpaid_rows",
        F.try_divide(F.col("paid_rows"), F.col("paid_rows") + F.col("unpaid_rows")).cast("double").alias("pct_paid"),
    )


def eligible_state_rows(amount_rows: DataFrame) -> DataFrame:
    """States whose amount rows supply some paid amount and some claimed or assessed
    amount, with their row counts."""
    g = amount_rows.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.bool_or(F.col("amount_paid").isNotNull()).alias("_p"),
        F.bool_or(F.col("amount_claimed").isNotNull() | F.col("amount_assessed").isNotNull()).alias("_ca"),
    )
    return g.filter(F.col("_p") & F.col("_ca")).select("state_name", "rows")


def eligible_states_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    return eligible_state_rows(won_amount_rows(spark, root, base))


def recovery_population(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Won amount rows of eligible states (a semi-join against the per-state table)."""
    rows = won_amount_rows(spark, root, base)
    return rows.join(per_state(eligible_state_rows(rows).select("state_name")), "state_name", "left_semi")


def paid_case_totals_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Won cases with and without a paid amount (the detached-amount state counted by its
    status codes), shares, and the national total paid."""
    pop = recovery_population(spark, root, base or CaseBase(spark, root, materialize=True))
    outside = F.col("state_name") != DETACHED_AMOUNT_STATE
    has = F.coalesce(F.col("amount_paid") > 0, F.lit(False))
    rates = texas.paid_rates(read_table(spark, root, "coded_claims"))
    parts = pop.select(
        F.when(has & outside, 1).otherwise(0).cast("bigint").alias("t"),
        F.when(~has & outside, 1).otherwise(0).cast("bigint").alias("f"),
        F.col("amount_paid").cast("decimal(18,2)").alias("p"),
    ).unionByName(
        rates.select(F.col("paid_claims").alias("t"), F.col("unpaid_claims").alias("f"), F.lit(None).cast("decimal(18,2)").alias("p"))
    )
    both = parts.agg(
        F.coalesce(F.sum("t"), F.lit(0)).alias("t"),
        F.coalesce(F.sum("f"), F.lit(0)).alias("f"),
        F.coalesce(F.sum("p").cast("double"), F.lit(0.0)).alias("national_amount_paid"),
    )
    rows = both.select(
        "national_amount_paid",
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("has_amount_paid"), F.col("t").alias("total_cases")),
                F.struct(F.lit(False).alias("has_amount_paid"), F.col("f").alias("total_cases")),
            )
        ),
        (F.col("t") + F.col("f")).alias("_n"),
    )
    return rows.select(
        "has_amount_paid", "total_cases",
        F.try_divide(F.col("total_cases"), F.col("_n")).cast("double").alias("share"),
        "national_amount_paid",
    )


def paid_by_state_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """Per eligible state: cases, cases with a positive paid amount, total paid and the
    paid share; the detached-amount state's row comes from its status codes."""
    pop = recovery_population(spark, root, base or CaseBase(spark, root, materialize=True)).filter(F.col("state_name") != DETACHED_AMOUNT_STATE)
    g = pop.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("total_cases"),
        F.count_if(F.col("amount_paid") > 0).alias("_paid"),
        F.coalesce(exact_sum("amount_paid"), F.lit(0.0)).alias("total_amount_paid"),
    )
    states = g.select(
        "state_name", "total_cases",
        F.when(F.col("_paid") > 0, F.col("_paid")).alias("cases_with_paid_amounts"),
        "total_amount_paid",
    ).withColumn(
        "pct_of_total_cases", F.try_divide(F.col("cases_with_paid_amounts"), F.col("total_cases")).cast("double")
    )
    rates = texas.paid_rates(read_table(spark, root, "coded_claims"))
    tx = rates.select(
        F.lit(DETACHED_AMOUNT_STATE).alias("state_name"),
        F.col("total").alias("total_cases"),
        F.col("paid_claims").alias("cases_with_paid_amounts"),
        F.lit(None).cast("double").alias("total_amount_paid"),
        F.col("pct_paid").alias("pct_of_total_cases"),
    )
    return states.unionByName(tx)


# ---------------------------------------------------------------- comparison


def state_comparison_query(spark: SparkSession, root: str, base: CaseBase | None = None) -> DataFrame:
    """One row per state: cases, won cases and share, median won amount, paid share and
    felony share. All inputs are per-state tables, so the joins are small."""
    base = base or CaseBase(spark, root, materialize=True)
    counts = base.state_counts().select("state_name", F.col("all_cases").alias("cases"), "won_cases")
    med = exact_quantiles(won_amount_rows(spark, root, base), ["state_name"], "overall_case_amount", [0.5], ["median_won_amount"])
    paid = paid_by_state_query(spark, root, base).select("state_name", F.col("pct_of_total_cases").alias("pct_paid"))
    fel = felony.crosstab(_base(spark, root, base).felony_flags()).select(
        "state_name", F.col("pct").alias("felony_pct")
    )
    out = counts.join(med, "state_name", "left").join(paid, "state_name", "left").join(fel, "state_name", "left")
    return out.select(
        "state_name", "cases", "won_cases",
        F.try_divide(F.col("won_cases"), F.col("cases")).cast("double").alias("won_share"),
        "median_won_amount", "pct_paid", "felony_pct",
    )


# ---------------------------------------------------------------- the published set

NATIONAL_TABLES = {
    "coverage_overall": coverage_overall_query,
    "coverage_by_state": coverage_by_state_query,
    "won_coverage_by_state": won_coverage_by_state_query,
    "outcome_counts": outcome_counts_query,
    "case_totals": case_totals_query,
    "missing_amount_audit": missing_amount_audit_query,
    "amount_summary": amount_summary_query,
    "amount_summary_by_state": amount_summary_by_state_query,
    "amount_histogram": amount_histogram_query,
    "duration_summary": duration_summary_query,
    "duration_histogram": duration_histogram_query,
    "paid_rate_by_amount": paid_rate_by_amount_query,
    "eligible_states": eligible_states_query,
    "paid_case_totals": paid_case_totals_query,
    "paid_by_state": paid_by_state_query,
    "felony_share": lambda spark, root, base=None: felony.share(_base(spark, root, base).felony_flags()),
    "felony_crosstab": lambda spark, root, base=None: felony.crosstab(_base(spark, root, base).felony_flags()),
    "state_comparison": state_comparison_query,
}


# Results of the published set and the columns that identify their rows.
PUBLISHED_KEYS = {
    "case_totals": [],
    "coverage_overall": ["population", "column_name"],
    "coverage_by_state": ["state_name"],
    "won_coverage_by_state": ["state_name"],
    "outcome_counts": ["outcome", "reason"],
    "missing_amount_audit": [],
    "amount_summary": [],
    "amount_summary_by_state": ["state_name"],
    "amount_histogram": ["ordinal"],
    "duration_summary": ["state_name"],
    "duration_histogram": ["ordinal"],
    "paid_case_totals": ["has_amount_paid"],
    "paid_by_state": ["state_name"],
    "felony_share": ["felony"],
    "felony_crosstab": ["state_name"],
}


def national_statistics_query(spark: SparkSession, root: str) -> DataFrame:
    """Every national result table in one long DataFrame: (table_name, row_json), each
    row of each table serialised as JSON. Use :func:`publish_national_results_query` to
    write them as separate tables."""
    base = CaseBase(spark, root, materialize=True)
    parts = [
        q(spark, root, base=base).select(F.lit(name).alias("table_name"), F.to_json(F.struct("*")).alias("row_json"))
        for name, q in NATIONAL_TABLES.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def figures(table: DataFrame, name: str, keys: list[str]) -> DataFrame:
    """Every number of a result table outside its key, one a row: (result, row_key, measure, value)."""
    numeric = [f.name for f in table.schema if isinstance(f.dataType, T.NumericType) and f.name not in keys]
    cells = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value")) for c in numeric))
    row_key = F.concat_ws("/", *(F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys)) if keys else F.lit("")
    return table.select(F.lit(name).alias("result"), row_key.alias("row_key"), F.inline(cells))


def publish_national_results_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publish the national results under ``out``, each as a table of its own name, and the felony
    crosstab as CSV too. All become visible together (see :mod:`claimlens.publish`). Returns every
    figure in one long table, read back from what was written."""
    release = Release(spark, out or work_dir(spark, "national_results"))
    base = CaseBase(spark, root, materialize=True)
    written = {name: release.write(name, NATIONAL_TABLES[name](spark, root, base=base).coalesce(1)) for name in PUBLISHED_KEYS}
    release.write_csv("felony_crosstab_csv", written["felony_crosstab"])
    release.commit()
    return reduce(DataFrame.unionByName, (figures(table, name, PUBLISHED_KEYS[name]) for name, table in written.items()))


# ---------------------------------------------------------------- reference SQL

_BASE = with_ctes(CASES_CTE, DETACHED_CTE, WON_AMOUNTS_CTE)


def _coverage_sql(source: str) -> str:
    shares = ",\n  ".join(f"count({c}) / count(*) AS cases_with_{c}" for c in COVERAGE_COLUMNS)
    return f"SELECT state_name, CAST(count(*) AS BIGINT) AS total_cases,\n  {shares}\nFROM {source} GROUP BY state_name"


COVERAGE_BY_STATE_SQL = _BASE + _coverage_sql("cv")
WON_COVERAGE_BY_STATE_SQL = _BASE + _coverage_sql("(SELECT * FROM dec WHERE outcome)")

COVERAGE_OVERALL_SQL = _BASE + ",\nwon AS (SELECT * FROM dec WHERE outcome)\n" + "\nUNION ALL\n".join(
    f"SELECT '{pop}' AS population, '{c}' AS column_name, "
    f"CASE WHEN count(*) > 0 THEN count({c}) / count(*) END AS share FROM {src}"
    for pop, src in (("all", "cv"), ("won", "won"))
    for c in COVERAGE_COLUMNS
)

OUTCOME_COUNTS_SQL = _BASE + """
SELECT outcome, reason, CAST(count(*) AS BIGINT) AS cases FROM dec WHERE outcome IS NOT NULL
GROUP BY outcome, reason ORDER BY cases DESC
"""

CASE_TOTALS_SQL = _BASE + """,
t AS (
  SELECT CAST(count(*) AS BIGINT) AS cases,
         CAST((SELECT count(*) FROM dec WHERE outcome) AS BIGINT) AS won_cases,
         CAST(count(*) FILTER (WHERE case_status = 'amount exceeds statutory limit') AS BIGINT) AS over_limit_cases
  FROM cv
)
SELECT cases, won_cases, CASE WHEN cases > 0 THEN won_cases / cases END AS won_share, over_limit_cases FROM t
"""

MISSING_AMOUNT_AUDIT_SQL = _BASE + """,
t AS (
  SELECT CAST(count(*) AS BIGINT) AS won_cases,
         CAST(count(*) FILTER (WHERE state_name <> 'Texas' AND amount_claimed IS NULL AND amount_assessed IS NULL
                                AND amount_paid IS NULL) AS BIGINT) AS no_amount_cases,
         CAST(count(*) FILTER (WHERE coalesce(amount_claimed, amount_assessed, amount_paid) IS NOT NULL)
              AS BIGINT) AS at_least_one_amount_cases
  FROM dec WHERE outcome
)
SELECT won_cases, no_amount_cases, CASE WHEN won_cases > 0 THEN no_amount_cases / won_cases END AS no_amount_share,
       at_least_one_amount_cases
FROM t
"""


def _summary_sql(value: str, money: bool) -> str:
    total = f"CAST(sum(CAST({value} AS DECIMAL(18,2))) AS DOUBLE)" if money else f"sum({value})"
    return (
        f"CAST(count({value}) AS BIGINT) AS count, "
        + (f"coalesce({total}, 0.0) AS sum, " if money else "")
        + f"{total} / count({value}) AS mean, stddev_samp({value}) AS std, min({value}) AS min, "
        f"quantile_cont({value}, 0.25) AS p25, quantile_cont({value}, 0.5) AS p50, "
        f"quantile_cont({value}, 0.75) AS p75, max({value}) AS max"
    )


AMOUNT_SUMMARY_SQL = _BASE + f"SELECT {_summary_sql('overall_case_amount', True)} FROM won_amt"
AMOUNT_SUMMARY_BY_STATE_SQL = _BASE + (
    f"SELECT state_name, {_summary_sql('overall_case_amount', True)} FROM won_amt GROUP BY state_name"
)

AMOUNT_HISTOGRAM_SQL = _BASE + f""",
hb AS (SELECT * FROM {bins_sql(NATIONAL_AMOUNT_BINS)}),
c AS (
  SELECT hb.ordinal, hb.label, CAST(count(w.overall_case_amount) AS BIGINT) AS cases
  FROM hb LEFT JOIN won_amt w ON w.overall_case_amount > hb.lo AND w.overall_case_amount <= hb.hi
  GROUP BY hb.ordinal, hb.label
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, label, cases,
       CASE WHEN sum(cases) OVER () > 0 THEN cases / sum(cases) OVER () END AS share
FROM c
"""

_WON_DURATIONS = """,
wd AS (
  SELECT state_name,
         floor((epoch_us(date_closed) - epoch_us(date_opened)) / 86400000000.0) AS days,
         (epoch_us(date_closed) - epoch_us(date_opened)) / 86400000000.0 AS exact_days
  FROM dec WHERE outcome AND date_opened IS NOT NULL AND date_closed IS NOT NULL
)
"""

DURATION_SUMMARY_SQL = _BASE + _WON_DURATIONS + f"""
SELECT * FROM (SELECT state_name, {_summary_sql('days', False)} FROM wd GROUP BY state_name) WHERE count >= 2
UNION ALL
SELECT 'all', {_summary_sql('exact_days', False)} FROM wd
"""

DURATION_HISTOGRAM_SQL = _BASE + _WON_DURATIONS + f""",
hb AS (SELECT * FROM {bins_sql(DURATION_BINS)}),
c AS (
  SELECT hb.ordinal, hb.label, CAST(count(wd.days) AS BIGINT) AS cases
  FROM hb LEFT JOIN wd ON wd.days > hb.lo AND wd.days <= hb.hi
  GROUP BY hb.ordinal, hb.label
)
SELECT CAST(ordinal AS INTEGER) AS ordinal, label, cases,
       CASE WHEN sum(cases) OVER () > 0 THEN cases / sum(cases) OVER () END AS share
FROM c
"""

PAID_RATE_BY_AMOUNT_SQL = """
WITH k AS (
  SELECT (paid IS NOT NULL AND NOT isnan(paid) AND paid <> 0) AS is_paid
  FROM detached_amounts WHERE claimed IS NULL OR isnan(claimed) OR claimed <> 0
),
t AS (
  SELECT CAST(count(*) FILTER (WHERE is_paid) AS BIGINT) AS paid_rows,
         CAST(count(*) FILTER (WHERE NOT is_paid) AS BIGINT) AS unpaid_rows
  FROM k
)
SELECT paid_rows, unpaid_rows,
       CASE WHEN paid_rows + unpaid_rows > 0 THEN paid_rows / (paid_rows + unpaid_rows) END AS pct_paid
FROM t
"""

_ELIGIBLE = """,
elig AS (
  SELECT state_name, CAST(count(*) AS BIGINT) AS rows FROM won_amt GROUP BY state_name
  HAVING bool_or(amount_paid IS NOT NULL) AND bool_or(amount_claimed IS NOT NULL OR amount_assessed IS NOT NULL)
),
pop AS (SELECT * FROM won_amt WHERE state_name IN (SELECT state_name FROM elig))
"""

ELIGIBLE_STATES_SQL = _BASE + _ELIGIBLE + "SELECT * FROM elig"



def _texas_rates_cte() -> str:
    # The status-code paid rate as CTEs named tx_first, tx_kept and tx.
    return """,
tx_ord AS (SELECT *, row_number() OVER () AS _ord FROM coded_claims),
tx_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wage_claim_id ORDER BY _ord) AS rn FROM tx_ord) WHERE rn = 1
),
tx_kept AS (
  SELECT * FROM tx_first
  WHERE (awarded = 'YES' OR coalesce(status_code IN (950, 970, 999), false)) AND NOT coalesce(status_code = 975, false)
),
tx AS (
  SELECT CAST(count(DISTINCT wage_claim_id) FILTER (WHERE coalesce(status_code IN (950, 970, 999), false)) AS BIGINT) AS paid_claims,
         CAST(count(DISTINCT wage_claim_id) FILTER (WHERE NOT coalesce(status_code IN (950, 970, 999), false)) AS BIGINT) AS unpaid_claims
  FROM tx_kept
)
"""


PAID_CASE_TOTALS_SQL = _BASE + _ELIGIBLE + _texas_rates_cte() + """,
t AS (
  SELECT CAST(count(*) FILTER (WHERE state_name <> 'Texas' AND coalesce(amount_paid > 0, false)) AS BIGINT)
           + (SELECT paid_claims FROM tx) AS t,
         CAST(count(*) FILTER (WHERE state_name <> 'Texas' AND NOT coalesce(amount_paid > 0, false)) AS BIGINT)
           + (SELECT unpaid_claims FROM tx) AS f,
         coalesce(CAST(sum(CAST(amount_paid AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS national_amount_paid
  FROM pop
)
SELECT true AS has_amount_paid, t AS total_cases, t / (t + f) AS share, national_amount_paid FROM t
UNION ALL
SELECT false, f, f / (t + f), national_amount_paid FROM t
"""

PAID_BY_STATE_SQL = _BASE + _ELIGIBLE + _texas_rates_cte() + """,
g AS (
  SELECT state_name, CAST(count(*) AS BIGINT) AS total_cases,
         CAST(count(*) FILTER (WHERE amount_paid > 0) AS BIGINT) AS paid,
         coalesce(CAST(sum(CAST(amount_paid AS DECIMAL(18,2))) AS DOUBLE), 0.0) AS total_amount_paid
  FROM pop WHERE state_name <> 'Texas' GROUP BY state_name
)
SELECT state_name, total_cases, CASE WHEN paid > 0 THEN paid END AS cases_with_paid_amounts, total_amount_paid,
       CASE WHEN paid > 0 THEN paid / total_cases END AS pct_of_total_cases
FROM g
UNION ALL
SELECT 'Texas', paid_claims + unpaid_claims, paid_claims, CAST(NULL AS DOUBLE),
       CASE WHEN paid_claims + unpaid_claims > 0 THEN paid_claims / (paid_claims + unpaid_claims) END
FROM tx
"""

STATE_COMPARISON_SQL = (
    with_ctes(CASES_CTE, DETACHED_CTE, WON_AMOUNTS_CTE, ALL_AMOUNTS_CTE, THRESHOLDS_CTE)
    + _ELIGIBLE
    + _texas_rates_cte()
    + """,
g AS (
  SELECT state_name, CAST(count(*) FILTER (WHERE amount_paid > 0) AS BIGINT) AS paid, count(*) AS n
  FROM pop WHERE state_name <> 'Texas' GROUP BY state_name
),
paid AS (
  SELECT state_name, CASE WHEN paid > 0 THEN paid / n END AS pct_paid FROM g
  UNION ALL
  SELECT 'Texas', CASE WHEN paid_claims + unpaid_claims > 0 THEN paid_claims / (paid_claims + unpaid_claims) END FROM tx
),
fel AS (
  SELECT amt.state_name,
         count(*) FILTER (WHERE coalesce(amt.overall_case_amount >= th.felony_theft_threshold, false)) / count(*) AS felony_pct
  FROM amt JOIN th ON amt.state_name = th.state_name GROUP BY amt.state_name
),
med AS (SELECT state_name, median(overall_case_amount) AS median_won_amount FROM won_amt GROUP BY state_name),
base AS (
  SELECT cv.state_name, CAST(count(*) AS BIGINT) AS cases,
         CAST(count(*) FILTER (WHERE dec.outcome) AS BIGINT) AS won_cases
  FROM cv LEFT JOIN dec ON cv.case_uuid = dec.case_uuid GROUP BY cv.state_name
)
SELECT base.state_name, cases, won_cases, won_cases / cases AS won_share, median_won_amount, pct_paid, felony_pct
FROM base LEFT JOIN med USING (state_name) LEFT JOIN paid USING (state_name) LEFT JOIN fel USING (state_name)
"""
)
