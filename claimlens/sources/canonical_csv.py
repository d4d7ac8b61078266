"""Canonical tables as CSV: the hand-off format between stages.

Writing quotes as CSV requires (doubled quotes, no trimming of edge spaces), writes
timestamps as ``YYYY-MM-DD HH:MM:SS`` and amounts as plain decimal text (never
exponent notation). Reading applies the canonical types; gzip files are recognised by
their ``.gz`` suffix. Quoted fields may hold line breaks, so files are read whole
(``multiLine``), but for those of :func:`write_canonical_csv`, which tasks share out.
"""

from __future__ import annotations

import os
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.amounts import nan_to_null
from claimlens.schema import AMOUNT_COLUMNS, CANONICAL_COLUMNS, CANONICAL_SCHEMA, DATE_COLUMNS
from claimlens.session import work_dir
from claimlens.sources.gzip_parts import each_in_a_task, join_parts, members, mounted, open_member

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
}

CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "timestampNTZFormat": TIMESTAMP_FORMAT,
    "mode": "PERMISSIVE",
}

# Rows that one task packs and reads at a time in a single gzip file.
PART_ROWS = 500_000

TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in CANONICAL_COLUMNS])


def exact_decimal_text(value: F.Column) -> F.Column:
    """The shortest digits of a double with any exponent written out as zeros."""
    text = value.cast("string")
    sign, digits = F.regexp_extract(text, "^-", 0), F.regexp_replace(F.regexp_extract(text, "^-?([0-9.]+)", 1), r"\.", "")
    point = F.instr(F.regexp_extract(text, "^-?([0-9.]+)", 1), ".") - 1
    point = point + F.coalesce(F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int"), F.lit(0))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -point), digits)
    large = F.rpad(digits, point, "0")
    inside = F.concat(F.substring(digits, F.lit(1), point), F.lit("."), F.substring(digits, point + 1, F.length(digits)))
    return F.concat(sign, F.when(point <= 0, small).when(point >= F.length(digits), large).otherwise(inside))


def plain_decimal_text(c) -> F.Column:
    """A double as decimal text that reads back to the same double: plain up to ten
    decimals, the shortest exact form for anything finer or larger. NaN is null."""
    value = nan_to_null(c)
    text = value.try_cast("decimal(38,10)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(plain.try_cast("double") == value, plain).otherwise(exact_decimal_text(value))


def as_csv_text(df: DataFrame) -> DataFrame:
    """Canonical columns in canonical order, dates and amounts rendered as text."""
    cols = []
    for c in CANONICAL_COLUMNS:
        if c in DATE_COLUMNS:
            cols.append(F.date_format(F.col(c), TIMESTAMP_FORMAT).alias(c))
        elif c in AMOUNT_COLUMNS:
            cols.append(plain_decimal_text(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def write_canonical_csv(df: DataFrame, path: str, single_file: bool = True, compression: str = "gzip") -> None:
    """Write ``df`` as headered CSV under ``path``.

    With ``single_file`` the folder holds one file. Tasks pack its parts and join them in
    parallel if it is a gzip file in a folder that they can open; in other stores one task writes it.
    """
    spark, out = df.sparkSession, as_csv_text(df)
    folder = mounted(spark, path) if single_file and compression == "gzip" else None
    parts = folder and work_dir(spark, "csv_parts")
    packed = parts and mounted(spark, parts)
    if packed:
        os.makedirs(folder)
        writer = out.write.options(**CSV_WRITE_OPTIONS | {"header": "false"}).option("maxRecordsPerFile", PART_ROWS)
        writer.option("compression", compression).csv(parts)
        join_parts(spark, ",".join(CANONICAL_COLUMNS) + "\n", packed, f"{folder}/part-00000.csv.gz")
        shutil.rmtree(packed)
        return
    if single_file:
        out = out.repartition(1)
    out.write.mode("error").options(**CSV_WRITE_OPTIONS).option("compression", compression).csv(path)


def _member_rows(member: tuple[str, int, int]) -> Iterator[pa.RecordBatch]:
    """The rows of one part of a gzip file, without a header, as text."""
    convert = csv.ConvertOptions(column_types=dict.fromkeys(CANONICAL_COLUMNS, pa.string()), null_values=[""], strings_can_be_null=True)
    read = csv.ReadOptions(column_names=CANONICAL_COLUMNS, block_size=8 << 20, use_threads=False)
    yield from csv.open_csv(open_member(member), read, csv.ParseOptions(newlines_in_values=True), convert)


def read_canonical_text(spark: SparkSession, path: str) -> DataFrame:
    """Canonical CSV read back with every field as text. Every task reads one part of a file
    that :func:`write_canonical_csv` joined; other files are read whole."""
    file = f"{mounted(spark, path)}/part-00000.csv.gz"
    if os.path.isfile(file) and (found := members(file)):
        return each_in_a_task(spark, found[1:], _member_rows, TEXT_SCHEMA)
    return spark.read.schema(TEXT_SCHEMA).options(**CSV_READ_OPTIONS).csv(path)


def read_canonical_csv(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Plain or gzip canonical CSV files with a header, typed by the canonical schema."""
    paths = [path] if isinstance(path, str) else path
    return spark.read.schema(CANONICAL_SCHEMA).options(**CSV_READ_OPTIONS).csv(paths)


def _spanning_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files with a quoted field that may hold a line break: some line of them has an odd number of quotes."""
    line = F.col("value")
    odd = (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1
    return spark.read.text(folder).filter(odd).select(F.col("_metadata.file_path").alias("file")).distinct()


def scan_state_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of per-state canonical CSV outputs in one scan, with each row's
    source file name (without folder and extension) as ``state_file``.

    Files whose records are one line each are read in parts by many tasks; only a file with a
    line break within a field is read whole.
    """
    name = F.regexp_replace(F.col("_metadata.file_name"), r"\.csv(\.gz)?$", "").alias("state_file")
    reader = spark.read.schema(CANONICAL_SCHEMA).options(**CSV_READ_OPTIONS)
    # One name per state at most.
    spanning = [r.file for r in _spanning_files(spark, folder).collect()]
    in_parts = reader.option("multiLine", "false").csv(folder).filter(~F.col("_metadata.file_path").isin(spanning)).select(name, *CANONICAL_COLUMNS)
    if not spanning:
        return in_parts
    whole = spark.read.schema(CANONICAL_SCHEMA).options(**CSV_READ_OPTIONS).csv(folder)
    return in_parts.unionByName(whole.filter(F.col("_metadata.file_path").isin(spanning)).select(name, *CANONICAL_COLUMNS))
