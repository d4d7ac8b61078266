"""The feed normalisation end to end, attached sheets, and streaming over file and folder tables."""

import shutil

import pytest
from pyspark.sql import functions as F
from claimlens.streaming import coverage, ingest
from claimlens.tables import read_table, table_path


@pytest.mark.parametrize("parts", [1, 3])
def test_streams_read_file_and_folder_tables(spark, data_dir, tmp_path, parts):
    source = f"{data_dir}/sf0.001"
    records = read_table(spark, source, "violation_records")
    root = tmp_path / "tables"
    root.mkdir()
    if parts == 1:
        shutil.copy(table_path(source, "violation_records"), root)
    else:
        records.repartition(parts).write.parquet(table_path(str(root), "violation_records"))
    merged = ingest.incremental_record_ingest_query(spark, str(root), out=str(tmp_path / "i"))
    assert merged.count() == records.select("violation_uuid").distinct().count()
    for _ in range(2):
        counts = coverage.streaming_state_coverage_query(spark, str(root), out=str(tmp_path / "c"))
        assert counts.agg(F.sum("rows")).first()[0] == records.count()
