"""State lookup tables: cleaning their keys and parsing their money and count text.

Lookups are small, fixed reference tables (one row per state or territory), so joining
them onto case-grain data uses a broadcast hint: their size is bounded by the number of
jurisdictions, not by the case data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.amounts import PLAIN_NUMBER, parse_money_text, strip_state_key

# Value columns of each lookup, in table order.
LOOKUP_VALUE_COLUMNS = {
    "state_rents": [
        "fair_market_rent_0br", "fair_market_rent_1br", "fair_market_rent_2br",
        "fair_market_rent_3br", "fair_market_rent_4br", "est_population",
    ],
    "state_incomes": ["median_household_income", "median_weekly_income", "median_monthly_mortgage"],
    "state_expenses": [
        "grocery_spend_millions", "population", "grocery_weekly_per_capita", "grocery_weekly_two_adults",
    ],
    "felony_thresholds": ["felony_theft_threshold", "year_last_updated"],
}


def parse_threshold(c) -> F.Column:
    """Threshold text without commas and white space, as DOUBLE; null unless numeric."""
    stripped = F.regexp_replace(c, r"[,\s\p{Z}]", "")
    return F.when(stripped.rlike(PLAIN_NUMBER), stripped.cast("double"))


def thresholds(felony_thresholds: DataFrame) -> DataFrame:
    """(state_name, felony_theft_threshold DOUBLE) for rows with a parseable threshold."""
    t = felony_thresholds.select(
        strip_state_key(F.col("state_name")).alias("state_name"),
        parse_threshold(F.col("felony_theft_threshold")).alias("felony_theft_threshold"),
    )
    return t.filter(F.col("felony_theft_threshold").isNotNull())


def keyed(lookup: DataFrame) -> DataFrame:
    """The lookup with its state_name key cleaned."""
    return lookup.withColumn("state_name", strip_state_key(F.col("state_name")))


def dimension_values(lookups: dict[str, DataFrame]) -> DataFrame:
    """Every (lookup, state, value column) cell with its raw text and parsed number.

    ``lookups`` maps a lookup table name to its DataFrame. The cells are unpivoted, so the
    result is long: lookup, state_name, column_name, raw_value, value DECIMAL(18,2).
    """
    parts = []
    for name, df in lookups.items():
        cols = LOOKUP_VALUE_COLUMNS[name]
        long = keyed(df).unpivot(["state_name"], cols, "column_name", "raw_value")
        parts.append(long.select(F.lit(name).alias("lookup"), "state_name", "column_name", "raw_value"))
    stacked = reduce(DataFrame.unionByName, parts)
    return stacked.withColumn("value", parse_money_text(F.col("raw_value")))


def state_characteristics(
    rents: DataFrame, incomes: DataFrame, expenses: DataFrame, agencies: DataFrame, felony: DataFrame
) -> DataFrame:
    """The per-state dimension table: rents left-joined with the other lookups on the
    cleaned state name, money and counts parsed to numbers. One row per rents row."""
    r = keyed(rents).select(
        "state_name",
        *[parse_money_text(F.col(c)).alias(c) for c in LOOKUP_VALUE_COLUMNS["state_rents"][:5]],
        parse_money_text(F.col("est_population")).cast("bigint").alias("est_population"),
    )
    inc = keyed(incomes).select(
        "state_name",
        *[parse_money_text(F.col(c)).alias(c) for c in LOOKUP_VALUE_COLUMNS["state_incomes"]],
    )
    exp = keyed(expenses).select(
        "state_name", parse_money_text(F.col("grocery_weekly_two_adults")).alias("grocery_weekly_two_adults")
    )
    ag = keyed(agencies).select("state_name", "agency_name", "records_statute")
    th = keyed(felony).select(
        "state_name", parse_money_text(F.col("felony_theft_threshold")).alias("felony_theft_threshold")
    )
    out = r
    for side in (inc, exp, ag, th):
        out = out.join(F.broadcast(side), "state_name", "left")
    return out


def lookup_dimension(case_states: DataFrame, felony: DataFrame, agencies: DataFrame) -> DataFrame:
    """Threshold, agency and statute for every state of the case data, plus the list of
    lookups that have no row for it."""
    th = keyed(felony).select(
        "state_name",
        parse_threshold(F.col("felony_theft_threshold")).alias("felony_theft_threshold"),
        F.lit(True).alias("_in_thresholds"),
    )
    ag = keyed(agencies).select("state_name", "agency_name", "records_statute", F.lit(True).alias("_in_agencies"))
    out = case_states.join(F.broadcast(th), "state_name", "left").join(F.broadcast(ag), "state_name", "left")
    missing = F.filter(
        F.array(
            F.when(F.col("_in_thresholds").isNull(), F.lit("felony_thresholds")),
            F.when(F.col("_in_agencies").isNull(), F.lit("state_agencies")),
        ),
        lambda x: x.isNotNull(),
    )
    return out.select(
        "state_name",
        F.col("felony_theft_threshold").cast("decimal(18,2)").alias("felony_theft_threshold"),
        "agency_name",
        "records_statute",
        missing.alias("missing"),
    )
