"""Hand-off of the canonical table between stages as one gzip CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimlens.schema import CANONICAL_COLUMNS
from claimlens.session import work_dir
from claimlens.sources.canonical_csv import read_canonical_text, write_canonical_csv
from claimlens.tables import read_table


def write_canonical_csv_query(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write violation_records as one gzip CSV with a header in canonical column order
    and return the written data lines read back as text."""
    target = out or work_dir(spark, "write_canonical_csv")
    write_canonical_csv(read_table(spark, root, "violation_records").select(*CANONICAL_COLUMNS), target)
    return read_canonical_text(spark, target)
