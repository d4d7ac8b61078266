"""Jobs over the state lookup tables: the joined dimension table, the parsed values of
every lookup cell, and the per-state lookup attached to the case states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.session import work_dir
from claimlens.sources import lookups
from claimlens.tables import read_table

DIMENSION_TABLES = ["state_rents", "state_incomes", "state_expenses", "state_agencies", "felony_thresholds"]


class MissingLookupError(ValueError):
    pass


def state_characteristics_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Build the per-state dimension table, write it as Parquet and return it read back."""
    dims = lookups.state_characteristics(*[read_table(spark, root, t) for t in DIMENSION_TABLES])
    target = out or work_dir(spark, "state_characteristics")
    dims.write.mode("error").parquet(target)
    return spark.read.parquet(target)


def parse_dimension_values_query(spark: SparkSession, root: str) -> DataFrame:
    return lookups.dimension_values(
        {t: read_table(spark, root, t) for t in ("state_rents", "state_incomes", "state_expenses", "felony_thresholds")}
    )


def lookup_dimension_query(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Threshold, agency and statute for every state of the case data, and the lookups
    missing for it. In strict mode a case state without a threshold fails the run (the
    check collects only the offending state names, at most one row per state)."""
    states = read_table(spark, root, "violation_records").select("state_name").distinct()
    out = lookups.lookup_dimension(states, read_table(spark, root, "felony_thresholds"), read_table(spark, root, "state_agencies"))
    if strict:
        require_thresholds(out)
    return out


def require_thresholds(lookup: DataFrame) -> None:
    """Raise naming the case states without a felony threshold. Only those state names
    (at most one row per state) reach the driver."""
    missing = [r["state_name"] for r in lookup.filter(F.col("felony_theft_threshold").isNull()).select("state_name").collect()]
    if missing:
        raise MissingLookupError("no felony threshold for: " + ", ".join(sorted(missing)))


# ---------------------------------------------------------------- reference SQL

_CLEAN = r"regexp_replace({c}, '^\x{{FEFF}}?[\s\p{{Z}}]*|[\s\p{{Z}}]+$', '', 'g')"
_NUM = r"""CASE WHEN regexp_full_match(regexp_replace({c}, '[$,\s\p{{Z}}]', '', 'g'), '-?[0-9]+(\.[0-9]+)?')
  THEN CAST(round(CAST(regexp_replace({c}, '[$,\s\p{{Z}}]', '', 'g') AS DECIMAL(30,8)), 2) AS DECIMAL(18,2)) END"""


def _clean(c: str) -> str:
    return _CLEAN.format(c=c)


def _num(c: str) -> str:
    return _NUM.format(c=c)


STATE_CHARACTERISTICS_SQL = f"""
WITH r AS (
  SELECT {_clean('state_name')} AS state_name,
         {_num('fair_market_rent_0br')} AS fair_market_rent_0br, {_num('fair_market_rent_1br')} AS fair_market_rent_1br,
         {_num('fair_market_rent_2br')} AS fair_market_rent_2br, {_num('fair_market_rent_3br')} AS fair_market_rent_3br,
         {_num('fair_market_rent_4br')} AS fair_market_rent_4br, CAST({_num('est_population')} AS BIGINT) AS est_population
  FROM state_rents
),
i AS (
  SELECT {_clean('state_name')} AS state_name, {_num('median_household_income')} AS median_household_income,
         {_num('median_weekly_income')} AS median_weekly_income, {_num('median_monthly_mortgage')} AS median_monthly_mortgage
  FROM state_incomes
),
e AS (SELECT {_clean('state_name')} AS state_name, {_num('grocery_weekly_two_adults')} AS grocery_weekly_two_adults FROM state_expenses),
a AS (SELECT {_clean('state_name')} AS state_name, agency_name, records_statute FROM state_agencies),
t AS (SELECT {_clean('state_name')} AS state_name, {_num('felony_theft_threshold')} AS felony_theft_threshold FROM felony_thresholds)
SELECT r.state_name, fair_market_rent_0br, fair_market_rent_1br, fair_market_rent_2br, fair_market_rent_3br,
       fair_market_rent_4br, est_population, median_household_income, median_weekly_income, median_monthly_mortgage,
       grocery_weekly_two_adults, agency_name, records_statute, felony_theft_threshold
FROM r LEFT JOIN i USING (state_name) LEFT JOIN e USING (state_name) LEFT JOIN a USING (state_name)
       LEFT JOIN t USING (state_name)
"""


def _long(table: str, cols: list[str]) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS lookup, {_clean('state_name')} AS state_name, '{c}' AS column_name, "
        f"{c} AS raw_value, {_num(c)} AS value FROM {table}"
        for c in cols
    )


PARSE_DIMENSION_VALUES_SQL = "\nUNION ALL\n".join(
    _long(t, cols) for t, cols in lookups.LOOKUP_VALUE_COLUMNS.items()
)

LOOKUP_DIMENSION_SQL = f"""
WITH s AS (SELECT DISTINCT state_name FROM violation_records),
t AS (SELECT {_clean('state_name')} AS state_name, {_num('felony_theft_threshold')} AS felony_theft_threshold FROM felony_thresholds),
a AS (SELECT {_clean('state_name')} AS state_name, agency_name, records_statute FROM state_agencies)
SELECT s.state_name, t.felony_theft_threshold, a.agency_name, a.records_statute,
       list_filter([CASE WHEN t.state_name IS NULL THEN 'felony_thresholds' END,
                    CASE WHEN a.state_name IS NULL THEN 'state_agencies' END], lambda x: x IS NOT NULL) AS missing
FROM s LEFT JOIN t ON s.state_name = t.state_name LEFT JOIN a ON s.state_name = a.state_name
"""
