"""Incremental ingestion of canonical record files as they arrive.

The merged table is a file sink fed by a Structured Streaming query over the landing
folder: ``dropDuplicates`` on violation_uuid keeps every violation once (its state lives
in the checkpoint), and the file sink's commit log makes each micro-batch's output
appear exactly once. Stopping and restarting with the same checkpoint resumes after the
last committed batch, so no row is lost or written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from claimlens.session import work_dir


def record_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Canonical record files as a stream. ``landing`` is a folder, or a path pattern that
    matches files, folders of files, or both."""
    reader = spark.readStream.schema(CANONICAL_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def start_ingest(stream: DataFrame, merged: str, checkpoint: str, available_now: bool = True):
    """Start appending new, not yet seen violations of ``stream`` to the Parquet table
    ``merged``. Returns the running query."""
    unique = stream.select(*CANONICAL_COLUMNS).dropDuplicates(["violation_uuid"])
    writer = unique.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(merged)


def ingest_folder(spark: SparkSession, landing: str, out: str, files_per_batch: int | None = None) -> DataFrame:
    """Ingest everything currently in ``landing`` into ``out``/merged (checkpoint under
    ``out``/checkpoint) and return the merged table. Calling it again with the same
    ``out`` picks up only files that arrived since."""
    q = start_ingest(record_stream(spark, landing, files_per_batch), f"{out}/merged", f"{out}/checkpoint")
    q.awaitTermination()
    return spark.read.schema(CANONICAL_SCHEMA).parquet(f"{out}/merged")


def record_files(root: str) -> str:
    """Pattern of the violation records under ``root``, be they one file, several or folders of part files."""
    return f"{root.rstrip('/')}/violation_records*.parquet"


def incremental_record_ingest_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The violation records of ``root`` ingested as a stream into a merged table."""
    target = out or work_dir(spark, "incremental_record_ingest")
    return ingest_folder(spark, record_files(root), target)



# Reference SQL: once every file has been read, the merged table holds each distinct row.
INCREMENTAL_RECORD_INGEST_SQL = f"SELECT DISTINCT {', '.join(CANONICAL_COLUMNS)} FROM violation_records"
