"""Loading the named input tables of a data folder.

Every table is one Parquet dataset named ``<table>.parquet`` under a root folder. Reads go
through ``spark.read.parquet`` so filters and column pruning reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CASE_TABLES = [
    "violation_records",
    "export_lines",
    "feed_specs",
    "feed_columns",
    "feed_sheets",
    "value_maps",
    "coded_claims",
    "detached_amounts",
    "felony_thresholds",
    "state_rents",
    "state_incomes",
    "state_expenses",
    "state_agencies",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root``."""
    return spark.read.parquet(table_path(root, name))
