"""Keeping the published canonical table up to date by normalising only the feeds that changed.

Every release holds the canonical rows of the feeds it rebuilt, and a small table of all feeds:
which release has the feed's rows, how many they are, and digests of the inputs they were made
from. The next run compares digests, so unchanged feeds are neither normalised nor written.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.operators.ordered import join_null_safe
from claimlens.plans.feed_audit import FeedTrace
from claimlens.plans.normalize import FEED_TABLES, canonical_rows
from claimlens.publish import Release, committed, published
from claimlens.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from claimlens.session import work_dir
from claimlens.storage import LONG_ROWS_CONF, settings, stored


def row_hash(table: DataFrame) -> Column:
    """A hash over all columns of a row, in the order of their names."""
    marked = []
    for name in sorted(table.columns):
        value = F.col(name)
        # A hash passes over nulls, also those within lists, so lists are hashed as JSON and each
        # value is followed by whether it is null: a shifted cell differs from one in its place.
        nested = isinstance(table.schema[name].dataType, (T.ArrayType, T.MapType, T.StructType))
        marked += [F.to_json(F.struct(value), {"ignoreNullFields": "false"}) if nested else value, value.isNull()]
    return F.xxhash64(*marked)


def input_digests(tables: dict[str, DataFrame]) -> DataFrame:
    """Per feed in export_lines: ``inputs``, a map of table name to a digest of the feed's rows in it.

    A digest is the number of rows and the sums of both halves of their hashes, so the order of rows doesn't
    matter and repeated rows do. Tables without rows for the feed have no entry.
    """

    def digest(name: str) -> DataFrame:
        table = tables[name]
        rows = table.select("feed", row_hash(table).alias("hash"))
        # Sums of 32 signed bits each stay within 64 bits for billions of rows.
        halves = [F.shiftright("hash", 32), F.shiftright(F.shiftleft("hash", 32), 32)]
        digest = F.concat_ws(":", F.count(F.lit(1)), *map(F.sum, halves))
        return rows.groupBy("feed").agg(digest.alias("digest")).select("feed", F.lit(name).alias("name"), "digest")

    found = reduce(DataFrame.unionByName, map(digest, FEED_TABLES))
    inputs = found.groupBy("feed").agg(F.map_from_entries(F.collect_list(F.struct("name", "digest"))).alias("inputs"))
    return inputs.filter(F.map_contains_key("inputs", "export_lines"))


def changed_inputs(tables: dict[str, DataFrame], before: DataFrame | None) -> DataFrame:
    """Feeds with their ``inputs`` and the names of the tables whose rows for them changed since ``before``."""
    now = input_digests(tables)
    if before is None:
        joined = now.withColumn("_before", F.lit(None).cast("map<string,string>"))
    else:
        joined = join_null_safe(now, before.select("feed", F.col("inputs").alias("_before")), ["feed"])
    differs = [F.when(~F.col("inputs")[n].eqNullSafe(F.col("_before")[n]), F.lit(n)) for n in FEED_TABLES]
    return joined.select("feed", "inputs", F.array_compact(F.array(*differs)).alias("changed_inputs"))


def _feeds(table: DataFrame, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``table`` whose feed is (or with ``left_anti``, isn't) one of ``wanted``'s, one row per feed."""
    names = F.broadcast(wanted.select(F.col("feed").alias("_feed")))
    return table.join(names, F.col("feed").eqNullSafe(F.col("_feed")), how)


def _rebuilt(tables: dict[str, DataFrame], changed: DataFrame, release: Release) -> DataFrame:
    """Normalise the feeds of ``changed``, write their rows to ``release`` and describe them."""
    trace = FeedTrace({n: _feeds(t, changed) for n, t in tables.items()}, work_dir(changed.sparkSession, "rebuild_feeds"))
    rows = canonical_rows(trace.rows.filter("not sentinel"), keep=["feed"])
    with settings(changed.sparkSession, LONG_ROWS_CONF):
        rows = release.write("canonical", rows.hint("rebalance", "feed"), ["feed"])
    counts = rows.groupBy("feed").agg(F.count(F.lit(1)).alias("canonical_rows"), F.countDistinct("case_uuid").alias("cases"))
    counted = join_null_safe(changed.select("feed", "inputs"), counts, ["feed"]).fillna(0, ["canonical_rows", "cases"])
    return counted.withColumn("release", F.lit(release.name))


def rebuild_feeds(tables: dict[str, DataFrame], out: str) -> DataFrame:
    """Bring the table published under ``out`` up to date with ``tables`` and return what was done.

    One row per feed of export_lines: ``changed_inputs``, whether it was ``rebuilt``, and its
    published rows and cases. Feeds that export_lines no longer has leave the published table.
    """
    spark = tables["export_lines"].sparkSession
    feeds = published(spark, out, "feeds") if committed(spark, out) else None
    changes = stored(changed_inputs(tables, feeds), "changed_inputs")
    changed = changes.filter(F.size("changed_inputs") > 0)
    if feeds is None or not changed.isEmpty() or not _feeds(feeds, changes, "left_anti").isEmpty():
        release = Release(spark, out)
        now = _rebuilt(tables, changed, release)
        if feeds is not None:
            now = now.unionByName(_feeds(feeds, changes.filter(F.size("changed_inputs") == 0)))
        feeds = release.write("feeds", now.coalesce(1))
        release.commit()
    done = join_null_safe(changes.select("feed", "changed_inputs"), feeds, ["feed"])
    return done.select("feed", "changed_inputs", (F.size("changed_inputs") > 0).alias("rebuilt"), "canonical_rows", "cases")


def published_feeds(spark: SparkSession, out: str) -> DataFrame:
    """The canonical rows of all feeds with their ``feed``, each from the release that last rebuilt it."""
    feeds = published(spark, out, "feeds")
    schema = T.StructType([*CANONICAL_SCHEMA.fields, T.StructField("feed", T.StringType())])
    rows = spark.createDataFrame([], schema)
    # Every release in use was the last to rebuild some feed, so there are no more than feeds.
    for r in feeds.select("release").distinct().collect():
        written = spark.read.schema(schema).parquet(f"{out.rstrip('/')}/tables/{r.release}/canonical")
        rows = rows.unionByName(_feeds(written, feeds.filter(F.col("release") == r.release)))
    return rows.select("feed", *CANONICAL_COLUMNS)
