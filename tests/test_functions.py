"""Column builders and row rules on small hand-made inputs with known answers."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount, parse_money_text, strip_state_key
from claimlens.functions.dates import date_from_parts, elapsed_days, floor_days_between, parse_date
from claimlens.functions.text import (
    clean_key,
    clean_name,
    collapse_appeal,
    collapse_paid_flag,
    parse_flag,
    split_amount_text,
    split_city_state,
)


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def run(spark, values, expr, typ="string"):
    df = one_col(spark, values, typ).withColumn("_i", F.monotonically_increasing_id())
    return [r[0] for r in df.orderBy("_i").select(expr.alias("x")).collect()]


def test_parse_amount(spark):
    vals = ["$1,200.50", "$900 to $1,200", "5k", "none", "1.2.3", "-50", "(125.00)", None, " 42 ", "2m", "$1,234.505", "."]
    got = run(spark, vals, parse_amount(F.col("v")))
    assert got == [
        Decimal("1200.50"), Decimal("900.00"), Decimal("5000.00"), None, None, Decimal("-50.00"), None, None,
        Decimal("42.00"), Decimal("2000000.00"), Decimal("1234.50"), None,
    ]


def test_parse_money_text_and_state_key(spark):
    assert run(spark, [" $1,234 ", "n/a", "", None, "1,428.63", "12a"], parse_money_text(F.col("v"))) == [
        Decimal("1234.00"), None, None, None, Decimal("1428.63"), None,
    ]
    assert run(spark, ["﻿Alabama", " Texas  ", "New York"], strip_state_key(F.col("v"))) == ["Alabama", "Texas", "New York"]


def test_parse_flag(spark):
    vals = [" On ", "", "maybe", "N/A", "YES", "f", "0", None, "\tTrue\n"]
    assert run(spark, vals, parse_flag(F.col("v"))) == [True, False, None, None, True, False, False, None, True]


def test_parse_date_styles(spark):
    vals = [
        "03/07/2021", "3/7/21", "3/7/69", "2021-03-07", "2021-03-07 13:45:10", "07-mar-2021", "March 7, 2021",
        "44262", "02/30/2020", "00/00/0000", "junk", None, " 2021-3-7 ",
    ]
    d = dt.datetime
    assert run(spark, vals, parse_date(F.col("v"))) == [
        d(2021, 3, 7), d(2021, 3, 7), d(1969, 3, 7), d(2021, 3, 7), d(2021, 3, 7, 13, 45, 10), d(2021, 3, 7),
        d(2021, 3, 7), d(2021, 3, 7), None, None, None, None, d(2021, 3, 7),
    ]


def test_date_from_parts_rejects_impossible(spark):
    df = spark.createDataFrame(
        [("2020", "2", "29"), ("2021", "2", "29"), ("2021", "13", "1"), (None, "1", "1"), (" 2021", "04 ", "30")],
        "y string, m string, d string",
    ).withColumn("_i", F.monotonically_increasing_id())
    got = [r[0] for r in df.orderBy("_i").select(date_from_parts("y", "m", "d")).collect()]
    assert got == [dt.datetime(2020, 2, 29), None, None, None, dt.datetime(2021, 4, 30)]


def test_day_counts(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2021, 1, 1, 23), dt.datetime(2021, 1, 2, 1)), (dt.datetime(2021, 1, 2, 1), dt.datetime(2021, 1, 2, 0))],
        "a timestamp_ntz, b timestamp_ntz",
    ).withColumn("_i", F.monotonically_increasing_id())
    rows = df.orderBy("_i").select(floor_days_between("a", "b"), elapsed_days("a", "b")).collect()
    assert [r[0] for r in rows] == [0, -1]
    assert abs(rows[0][1] - 2 / 24) < 1e-12


def test_text_helpers(spark):
    assert run(spark, ["City, State", "Case #", "Fully Paid?", "###"], clean_name(F.col("v"))) == [
        "city_state", "case", "fully_paid", "",
    ]
    assert run(spark, ["  AB-12 ", "\tx y\n", None], clean_key(F.col("v"))) == ["ab-12", "x y", None]
    city, code = split_city_state(F.col("v"))
    vals = ["Oakdale, KY", "Ashfield KY", "Oakton, ky", "Springfield", None, "Salem OR  "]
    assert run(spark, vals, F.struct(city, code)) == [
        ("Oakdale", "KY"), ("Ashfield", "KY"), ("Oakton, ky", None), ("Springfield", None), (None, None), ("Salem", "OR"),
    ]
    amount, action = split_amount_text(F.col("v"))
    vals = ["$715.06 Paid in full", "Collected", "0 Colle cted", "$1,409.66 Closed", None, "$12"]
    assert run(spark, vals, F.struct(amount, action)) == [
        (Decimal("715.06"), "Paid in full"), (None, "Collected"), (Decimal("0"), "Colle cted"),
        (Decimal("1409.66"), "Closed"), (None, None), (Decimal("12"), None),
    ]
    assert run(spark, ["yes sir", "No", None], collapse_appeal(F.col("v"))) == ["Yes", "No", None]
    assert run(spark, ["N/A", "", None, "Paid"], collapse_paid_flag(F.col("v"))) == [None, "No", "No", "Paid"]
