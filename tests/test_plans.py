"""Physical plans: case-level jobs stay in the JVM, fixed lookups are broadcast, scans
read only the columns a job needs, and order-dependent work is partitioned."""

import pytest
from pyspark.sql import functions as F

from claimlens.functions.common import strip_space
from claimlens.operators.lines import CELLS, cells_array, header_lines, record_map
from claimlens.plans import felony, national, records


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        records.case_view_query,
        records.case_outcome_query,
        records.enrich,
        national.amount_summary_by_state_query,
        national.paid_by_state_query,
        felony.felony_flag_query,
    ],
    ids=lambda q: q.__name__,
)
def test_no_python_in_case_plans(spark, sf, query):
    if query is records.enrich:
        df = records.enrich(spark.read.parquet(f"{sf}/violation_records.parquet"))
    else:
        df = query(spark, sf)
    plan = plan_of(df)
    assert "EvalPython" not in plan


def test_threshold_lookup_is_broadcast(spark, sf):
    plan = plan_of(felony.felony_flag_query(spark, sf))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scan_reads_only_needed_columns(spark, sf):
    plan = plan_of(national.paid_rate_by_amount_query(spark, sf))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("award_amount" not in s and "source_ref" not in s for s in schemas)


def test_windows_are_partitioned(spark, sf):
    from claimlens.plans import exports

    for q in (exports.forward_fill_query, exports.grouped_forward_fill_query, exports.stack_sheets_query):
        windows = [line for line in plan_of(q(spark, sf)).split("\n") if "Window [" in line]
        assert windows
        # A window's partition list is its second bracket list; an empty one would put all
        # rows into one task.
        assert all("], [], [" not in line for line in windows)


def test_records_are_made_in_compiled_code(spark):
    labels = ["a", None, "b", "a", *[None] * 8]
    cells = spark.range(1, 2).select(*(F.when(F.col("id") > i - 3, F.concat(F.lit(f"{i}."), "id")).alias(c) for i, c in enumerate(CELLS)))
    df = cells.select(record_map(F.array(*map(F.lit, labels)), cells_array()).alias("record"), cells_array().alias("cells"))
    assert "lambda" not in plan_of(df)
    assert df.first().record == {"a": "0.1", "b": "2.1"}


def test_the_width_of_a_header_changes_no_record(spark):
    labels = [["a", "b", *[None] * 10], ["a", None, "b", *[None] * 9], ["a", "a", "b", *[None] * 9], list("abcdefghijkl")]
    rows = [(f"f{n}", None, 1, "x", *header) for n, header in enumerate(labels)]
    lines = spark.createDataFrame(rows, f"src_file string, src_sheet string, src_row long, feed string, {', '.join(f'{c} string' for c in CELLS)}")
    specs = spark.createDataFrame([("x", "a", 0)], "feed string, header_marker string, preamble_lines int")
    headers = header_lines(lines, specs)
    assert {r.src_file: r.header_width for r in headers.collect()} == {"f0": 2, "f1": None, "f2": None, "f3": 12}
    cells = F.array(*(F.lit(None if i == 1 else str(i)) for i in range(12)))
    both = headers.select(record_map(F.col("header_cells"), cells, F.col("header_width")).alias("a"), record_map(F.col("header_cells"), cells).alias("b"))
    assert all(r.a == r.b for r in both.collect())


def test_edges_lose_every_kind_of_white_space(spark):
    text = "\u00a0\t\u2003 a \u3000b\u2028\r\n"
    df = spark.createDataFrame([(text,), (" \u202f",), (None,)], "t string").select(strip_space("t").alias("t"))
    assert "regexp" not in plan_of(df)
    assert [r.t for r in df.collect()] == ["a \u3000b", "", None]
