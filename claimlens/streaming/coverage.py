"""Running per-state coverage counts over arriving canonical record files.

A streaming aggregation by state keeps its partial counts in the checkpointed state
store, so restarts neither lose nor double count rows, and the counts do not depend on
arrival order or batch sizes. Each micro-batch writes the complete, current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.functions.amounts import nan_to_null
from claimlens.session import work_dir
from claimlens.streaming.ingest import record_files, record_stream

COVERAGE_SCHEMA = "state_name string, rows bigint, with_claimed bigint, with_assessed bigint, with_paid bigint, provides_assessed_or_paid boolean"


def coverage_counts(records: DataFrame) -> DataFrame:
    """Per state: rows (repeats included), rows with each amount present (not null, not
    NaN), and whether assessed or paid amounts are provided at all."""
    g = records.groupBy("state_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(nan_to_null("amount_claimed")).alias("with_claimed"),
        F.count(nan_to_null("amount_assessed")).alias("with_assessed"),
        F.count(nan_to_null("amount_paid")).alias("with_paid"),
    )
    return g.withColumn("provides_assessed_or_paid", (F.col("with_assessed") + F.col("with_paid")) > 0)


def start_coverage(stream: DataFrame, out: str, checkpoint: str, available_now: bool = True):
    """Start maintaining the coverage table at ``out`` (rewritten after each batch)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.coalesce(1).write.mode("overwrite").parquet(out)

    writer = (
        coverage_counts(stream)
        .writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def streaming_state_coverage_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    target = out or work_dir(spark, "streaming_state_coverage")
    q = start_coverage(record_stream(spark, record_files(root)), f"{target}/coverage", f"{target}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(COVERAGE_SCHEMA).parquet(f"{target}/coverage")



# Reference SQL: the per-state counts over the whole table.
STREAMING_STATE_COVERAGE_SQL = """
SELECT state_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE amount_claimed IS NOT NULL AND NOT isnan(amount_claimed)) AS BIGINT) AS with_claimed,
       CAST(count(*) FILTER (WHERE amount_assessed IS NOT NULL AND NOT isnan(amount_assessed)) AS BIGINT) AS with_assessed,
       CAST(count(*) FILTER (WHERE amount_paid IS NOT NULL AND NOT isnan(amount_paid)) AS BIGINT) AS with_paid,
       count(*) FILTER (WHERE (amount_assessed IS NOT NULL AND NOT isnan(amount_assessed))
                           OR (amount_paid IS NOT NULL AND NOT isnan(amount_paid))) > 0 AS provides_assessed_or_paid
FROM violation_records GROUP BY state_name
"""
