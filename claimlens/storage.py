"""Cutting a plan's lineage with a table in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from claimlens.session import work_dir

# Settings for the time of a write: a query's shuffle files go when it ends, rather than when the
# driver next collects garbage, and Python gets long texts and packed numbers in small batches.
WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

# Java never compiles methods above this size, so Spark shall cut long projections into several.
LONG_ROWS_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# For tables that are mostly ids, which Snappy can't make smaller.
COMPACT_CONF = {"spark.sql.parquet.compression.codec": "zstd"}


@contextmanager
def settings(spark: SparkSession, conf: dict[str, str]) -> Iterator[None]:
    """``conf`` for the queries that run within, the settings from before afterwards."""
    before = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back.

    Later stages read the table instead of repeating the work, a lost executor costs only
    its own tasks, and Spark knows the table's size when it chooses joins. The shuffle files
    of the write are deleted with its end.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    with settings(spark, WRITE_CONF):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
