"""Case rules, sanity rules, validation and order-dependent operators on hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from claimlens.operators.cases import (
    case_view,
    overall_case_amount,
    state_amount_coverage,
    substitute_detached_amounts,
    with_outcome,
)
from claimlens.operators.fields import paid_from_balance
from claimlens.operators.ordered import fill_down, positions
from claimlens.plans.national import summarize
from claimlens.schema import CANONICAL_SCHEMA

D = dt.datetime


def rec(spark, rows):
    """Canonical rows from partial dicts (missing fields null)."""
    names = CANONICAL_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, CANONICAL_SCHEMA)


def test_overall_amount(spark):
    df = spark.createDataFrame(
        [(100.0, 0.0, 50.0), (100.0, None, 50.0), (100.0, None, 0.0), (100.0, -5.0, None)],
        "amount_claimed double, amount_assessed double, amount_paid double",
    ).withColumn("_i", F.monotonically_increasing_id())
    assert [r[0] for r in df.orderBy("_i").select(overall_case_amount()).collect()] == [0.0, 50.0, 100.0, 100.0]


def test_outcome_rules(spark):
    rows = [
        dict(case_uuid="1", violation_uuid="v1", state_name="Iowa", case_status="closed", amount_assessed=0.0, amount_paid=0.0),
        dict(case_uuid="2", violation_uuid="v2", state_name="Iowa", case_status="dismissed", amount_paid=50.0),
        dict(case_uuid="3", violation_uuid="v3", state_name="Texas", case_status="open"),
        dict(case_uuid="4", violation_uuid="v4", state_name="Iowa", case_status="paid"),
        dict(case_uuid="5", violation_uuid="v5", state_name="Iowa"),
        dict(case_uuid="6", violation_uuid="v6", state_name="Iowa", amount_assessed=10.0),
        dict(case_uuid="7", violation_uuid="v7", state_name="Iowa", amount_assessed=-1.0),
        dict(case_uuid="8", violation_uuid="v8", state_name="Iowa", amount_claimed=5.0),
        dict(case_uuid="9", violation_uuid="v9", state_name="Utah", amount_claimed=5.0),
        dict(case_uuid="10", violation_uuid="v10", state_name="Iowa", case_status="OPEN"),
    ]
    df = rec(spark, rows)
    got = {r.case_uuid: (r.outcome, r.reason) for r in with_outcome(case_view(df), state_amount_coverage(df)).collect()}
    assert got["1"] == (True, "has amount paid")
    assert got["2"] == (False, "has open or incomplete case status")
    assert got["3"] == (True, "state only provided closed cases")
    assert got["4"] == (True, "has final case status")
    assert got["5"] == (False, "has no amount values")
    assert got["6"] == (True, "has assessed amount greater than 0")
    assert got["7"] == (False, "has assessed amount less than or equal to 0")
    assert got["8"] == (False, "has no assessed amount, but state provided assessed amount")
    assert got["9"][0] is None
    assert "10" not in got


def test_case_view_picks_smallest_violation_and_nan_is_null(spark):
    rows = [
        dict(case_uuid="c", violation_uuid="b", state_name="Iowa", amount_paid=float("nan"), case_status="paid"),
        dict(case_uuid="c", violation_uuid="a", state_name="Iowa", amount_paid=float("nan"), case_status="open"),
        dict(case_uuid="c", violation_uuid="a", state_name="Iowa", amount_paid=float("nan"), case_status="open"),
    ]
    out = case_view(rec(spark, rows).repartition(3)).collect()
    assert len(out) == 1 and out[0].violation_uuid == "a" and out[0].case_status == "open" and out[0].amount_paid is None


def test_substitution_keeps_positive_awards(spark):
    cases = rec(spark, [dict(case_uuid="1", violation_uuid="v", state_name="Texas"), dict(case_uuid="2", violation_uuid="w", state_name="Iowa")])
    det = spark.createDataFrame(
        [("x", 1.0, 5.0, 2.0), ("y", 1.0, 0.0, 2.0), ("z", 1.0, float("nan"), 2.0), ("x", 1.0, 5.0, 2.0), ("n", 1.0, None, 1.0)],
        "source_ref string, claimed double, award_amount double, paid double",
    )
    out = substitute_detached_amounts(case_view(cases), det).collect()
    assert sorted((r.state_name, r.case_uuid) for r in out) == [("Iowa", "2"), ("Texas", None), ("Texas", None)]


def test_paid_from_balance(spark):
    df = spark.createDataFrame([(100, 30), (100, None), (100, 150), (None, 5)], "f int, o int").withColumn(
        "_i", F.monotonically_increasing_id()
    )
    got = [r[0] for r in df.orderBy("_i").select(paid_from_balance(F.col("f").cast("decimal(18,2)"), F.col("o").cast("decimal(18,2)"))).collect()]
    assert [None if g is None else float(g) for g in got] == [70.0, 100.0, -50.0, None]


def test_fill_down_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = []
    for f in ("x", "y"):
        for r in range(1, 400):
            rows.append((f, r, rnd.choice([None, None, "", str(r)])))
    df = spark.createDataFrame(rows, "f string, r long, v string").repartition(5)
    got = {(x.f, x.r): (x.inc, x.exc) for x in fill_down(
        fill_down(df, ["f"], "r", {"inc": F.col("v")}, block_rows=37), ["f"], "r", {"exc": F.col("v")}, inclusive=False, block_rows=16
    ).collect()}
    for f in ("x", "y"):
        last = None
        for _, r, v in [t for t in rows if t[0] == f]:
            before = last
            if v is not None:
                last = v
            assert got[(f, r)] == (last, before), (f, r)
    pos = {(x.f, x.r): x.position for x in positions(df, ["f"], "r", block_rows=50).collect()}
    assert all(pos[(f, r)] == r for f, r, _ in rows)


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    r = summarize(df, [], "x").collect()[0]
    assert r["count"] == 4 and (r.p25, r.p50, r.p75) == (1.75, 2.5, 4.75) and r["sum"] == 16.0 and r["mean"] == 4.0


def test_merge_and_select(spark):
    from claimlens.operators.columns import merge_feeds, select_columns

    a = rec(spark, [dict(case_uuid="1", violation_uuid="a", state_name="Iowa")])
    b = spark.createDataFrame([("2", "b", "Ohio", "x")], "case_uuid string, violation_uuid string, state_name string, extra string")
    merged = merge_feeds([a, b])
    assert merged.columns == CANONICAL_SCHEMA.fieldNames() and merged.count() == 2
    sel = select_columns(b, keep=[0, "state_name", 3], rename={3: "note"})
    assert sel.columns == ["case_uuid", "state_name", "note"]
