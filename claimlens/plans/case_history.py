"""Every version of a case over the deliveries that states send, so that figures published from
an earlier delivery can be computed again.

The stored history only grows. A delivery adds the versions it starts and the ends of those it
replaces, as one release (:mod:`claimlens.publish`), so a delivery that changes little writes
little, and a run that stops half-way leaves the history as it was.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators.ordered import join_null_safe
from claimlens.publish import Release, committed
from claimlens.schema import CANONICAL_COLUMNS as CASE
from claimlens.storage import COMPACT_CONF, settings, stored


def _parts(spark: SparkSession, out: str, name: str) -> DataFrame | None:
    paths = [f"{out.rstrip('/')}/tables/{release}/{name}" for release in committed(spark, out)]
    return spark.read.parquet(*paths) if paths else None


def _versions(spark: SparkSession, out: str) -> DataFrame | None:
    """All versions with the delivery that started them (``started_in``); ``valid_to`` is null while current."""
    started = _parts(spark, out, "started")
    if started is None:
        return None
    return join_null_safe(started, _parts(spark, out, "ended"), ["case_uuid", "started_in"])


def case_versions(spark: SparkSession, out: str) -> DataFrame:
    """The versions stored under ``out``: the case's columns, ``valid_from`` and ``valid_to``.

    Versions that a correction of the same day replaced were never valid and are left out.
    """
    found = _versions(spark, out)
    if found is None:
        raise ValueError(f"no delivery has been applied to {out}")
    return found.filter("valid_to is null or valid_to > valid_from").select(*CASE, "valid_from", "valid_to")


def cases_as_of(spark: SparkSession, out: str, day: date) -> DataFrame:
    """The cases as they were known on ``day``."""
    known = case_versions(spark, out).filter((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))
    return known.select(*CASE)


def apply_delivery(cases: DataFrame, out: str, delivered: date) -> None:
    """Bring the history under ``out`` up to date with ``cases``, one row per case, delivered on a day.

    In the states that the delivery has rows for, a new or differing case starts a version, and
    a version that is replaced or whose case is missing ends. Other states stay as they are.
    Applying the latest delivery again changes nothing; one older than the latest is an error.
    """
    spark = cases.sparkSession
    with settings(spark, COMPACT_CONF):
        _apply(spark, cases.select(*CASE), out, delivered)


def _current(started: DataFrame, ended: DataFrame) -> DataFrame:
    """Versions that haven't ended: the case's id, its columns as ``old``, its state and ``started_in``.

    The join is on the id alone, with the release as a further condition, so that the rows lie
    where the join with a delivery needs them and are shuffled once.
    """
    ends = ended.select(F.col("case_uuid").alias("_id"), F.col("started_in").alias("_started_in"))
    left = started.join(ends, F.col("case_uuid").eqNullSafe(F.col("_id")) & ~(F.col("started_in") != F.col("_started_in")), "left_anti")
    return left.select(F.col("case_uuid").alias("old_id"), F.struct(*CASE).alias("old"), "state_name", "started_in")


def _apply(spark: SparkSession, new: DataFrame, out: str, delivered: date) -> None:
    started, ended = _parts(spark, out, "started"), _parts(spark, out, "ended")
    release = Release(spark, out)
    if started is None:
        changes = new.withColumns({"_new": F.lit(True), "_ends": F.lit(False), "started_in": F.lit(None).cast("string")})
    else:
        days = started.select("valid_from").union(ended.select("valid_to"))
        latest = days.agg(F.max("valid_from")).first()[0]
        if latest and delivered < latest:
            raise ValueError(f"delivery of {delivered} is older than the latest one, of {latest}")
        states = F.broadcast(new.select("state_name").distinct().withColumn("_delivered", F.lit(True)))
        current = join_null_safe(_current(started, ended), states, ["state_name"]).drop("state_name")
        both = new.select(F.struct(*CASE).alias("new")).join(current, F.col("new.case_uuid").eqNullSafe(F.col("old_id")), "full")
        here, there = F.col("new").isNotNull(), F.col("old").isNotNull()
        same = reduce(lambda a, b: a & b, (F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in CASE))
        changed = both.withColumns({"_new": here & ~(there & same), "_ends": there & F.when(here, ~same).otherwise(F.col("_delivered").isNotNull())})
        found = changed.select(*(F.when(here, F.col(f"new.{c}")).otherwise(F.col(f"old.{c}")).alias(c) for c in CASE), "_new", "_ends", "started_in")
        changes = stored(found.filter("_new or _ends"), "case_changes")
    release.write("started", changes.filter("_new").select(*CASE, F.lit(delivered).alias("valid_from"), F.lit(release.name).alias("started_in")))
    release.write("ended", changes.filter("_ends").select("case_uuid", "started_in", F.lit(delivered).alias("valid_to")))
    if started is None or not changes.isEmpty():
        release.commit()
