"""Readers of large files: what they hold in memory, and how far a file can be shared out."""

import gzip
import os
import tracemalloc
from datetime import datetime

import pyarrow as pa
import pytest

from claimlens.operators.lines import CELLS
from claimlens.schema import CANONICAL_COLUMNS, CANONICAL_SCHEMA
from claimlens.sources import canonical_csv
from claimlens.sources.canonical_csv import CSV_WRITE_OPTIONS, as_csv_text, scan_state_files
from claimlens.sources.html_tables import first_table
from claimlens.sources.workbooks import read_workbook, workbook_bytes


def _peak_mb(work) -> float:
    tracemalloc.start()
    work()
    peak = tracemalloc.get_traced_memory()[1] / 1e6
    tracemalloc.stop()
    return peak


def test_a_sheet_is_read_row_by_row():
    rows = [(r, [f"{r} {c}" for c in CELLS]) for r in range(1, 10_001)]
    data = workbook_bytes({"Sheet1": rows})
    assert [(r, cells) for _, r, cells in read_workbook(data)] == rows
    assert _peak_mb(lambda: sum(1 for _ in read_workbook(data))) < 2


def test_pages_are_read_one_by_one():
    page = "<table>" + "<tr><td>a cell</td><td>another</td></tr>" * 5000 + "</table>"
    read = lambda n: first_table.func(pa.array([page] * n))
    assert read(3).to_pylist() == [[["a cell", "another"]] * 5000] * 3
    assert _peak_mb(lambda: read(20)) < 1.5 * _peak_mb(lambda: read(1))


@pytest.mark.parametrize("name", ["Acme", 'Acme "A", Inc.', "two\nlines", "a\rb", 'a "\r\n b', " edge "])
def test_state_files_are_shared_out_and_keep_their_text(spark, tmp_path, name):
    day = datetime(2020, 1, 2)
    row = lambda i: (f"c{i}", f"v{i}", "Ohio", name, None, "", None, "open", day, None, None, 1.5, None, 0.0)
    rows = spark.createDataFrame([row(i) for i in range(2000)], CANONICAL_SCHEMA)
    as_csv_text(rows).coalesce(1).write.options(**CSV_WRITE_OPTIONS).csv(f"{tmp_path}/ohio.csv")
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for k in before:
            spark.conf.set(k, "20000")
        found = scan_state_files(spark, f"{tmp_path}/ohio.csv")
        assert found.count() == 2000
        assert {r.employer_name for r in found.select("employer_name").distinct().collect()} == {name}
        assert found.columns == ["state_file", *CANONICAL_COLUMNS]
        if not {"\n", "\r"} & set(name):
            assert found.rdd.getNumPartitions() > 3
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_one_gzip_file_is_written_and_read_in_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(canonical_csv, "PART_ROWS", 100)
    names = ["Acme", 'Acme "A", Inc.', "two\nlines", "a\rb", 'a "\r\n b', " edge ", None]
    row = lambda i: (f"c{i}", f"v{i}", "Ohio", names[i % 7], None, None, None, "open", datetime(2020, 1, 2), None, None, 1.5, float("nan"), 0.0)
    rows = spark.createDataFrame([row(i) for i in range(1000)], CANONICAL_SCHEMA)
    out = f"{tmp_path}/out"
    canonical_csv.write_canonical_csv(rows, out)
    [file] = os.listdir(out)
    with gzip.open(f"{out}/{file}", "rt", newline="") as text:
        assert text.read().count(",".join(CANONICAL_COLUMNS)) == 1
    found = canonical_csv.read_canonical_text(spark, out)
    assert found.rdd.getNumPartitions() >= 10
    want = {(f"c{i}", names[i % 7], "2020-01-02 00:00:00", "1.5", None, "0") for i in range(1000)}
    picked = ["case_uuid", "employer_name", "date_opened", "amount_claimed", "amount_assessed", "amount_paid"]
    assert {tuple(r) for r in found.select(*picked).collect()} == want
    # Readers that know nothing of the parts find one ordinary file.
    whole = canonical_csv.read_canonical_csv(spark, out)
    assert whole.count() == 1000 and {r.employer_name for r in whole.select("employer_name").collect()} == set(names)


def test_a_gzip_file_without_rows_has_its_header(spark, tmp_path):
    canonical_csv.write_canonical_csv(spark.createDataFrame([], CANONICAL_SCHEMA), f"{tmp_path}/out")
    assert canonical_csv.read_canonical_text(spark, f"{tmp_path}/out").count() == 0
    assert canonical_csv.read_canonical_csv(spark, f"{tmp_path}/out").columns == CANONICAL_COLUMNS
