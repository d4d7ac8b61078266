"""Versions of cases over deliveries made up for the test."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from claimlens.plans import case_history
from claimlens.schema import CANONICAL_SCHEMA
from claimlens.storage import settings


def delivery(spark, *cases):
    """Cases given as id, state, status and paid amount."""
    rows = [(i, f"v{i}", state, None, None, None, None, status, None, None, None, None, None, paid) for i, state, status, paid in cases]
    return spark.createDataFrame(rows, CANONICAL_SCHEMA)


def versions(spark, out):
    found = case_history.case_versions(spark, out).collect()
    return sorted((r.case_uuid, r.case_status, r.valid_from.year, r.valid_to and r.valid_to.year) for r in found)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "history")


def test_a_correction_of_the_same_day_replaces_its_rows(spark, out):
    for status in ("open", "closed", "open"):
        case_history.apply_delivery(delivery(spark, ("a", "Ohio", status, None)), out, date(2021, 1, 1))
    assert versions(spark, out) == [("a", "open", 2021, None)]


def test_an_unfinished_delivery_changes_nothing(spark, out):
    case_history.apply_delivery(delivery(spark, ("a", "Ohio", "open", None)), out, date(2021, 1, 1))
    broken = delivery(spark, ("a", "Ohio", "closed", None)).withColumn("case_status", F.raise_error(F.lit("made-up failure")).cast("string"))
    with pytest.raises(Exception, match="made-up failure"):
        case_history.apply_delivery(broken, out, date(2022, 1, 1))
    assert versions(spark, out) == [("a", "open", 2021, None)]


def test_current_versions_are_shuffled_once(spark):
    started = delivery(spark, ("a", "Ohio", "open", None), ("b", "Ohio", "open", None)).withColumn("started_in", F.lit("r1"))
    ended = spark.createDataFrame([("a", "r1"), ("b", "r0")], "case_uuid string, started_in string")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new = started.select("case_uuid")
        both = new.join(case_history._current(started, ended), F.col("case_uuid").eqNullSafe(F.col("old_id")), "full")
        # One shuffle each for the delivery, the started and the ended versions.
        assert both._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 3
        assert {(r.case_uuid, r.old_id) for r in both.collect()} == {("a", None), ("b", "b")}
