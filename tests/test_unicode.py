"""Unicode compatibility normalisation of export cells against Python's own NFKC."""

import os
import unicodedata

from claimlens.operators.lines import CELLS
from claimlens.plans import exports


def test_normalize_unicode_matches_python(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {
        (r.src_file, r.src_sheet, r.src_row): tuple(r[c] for c in CELLS)
        for r in exports.normalize_unicode_query(spark, root).collect()
    }
    raw = spark.read.parquet(f"{root}/export_lines.parquet").collect()
    assert len(got) == len(raw)
    for r in raw:
        expected = tuple(unicodedata.normalize("NFKC", r[c]) if r[c] is not None else None for c in CELLS)
        assert got[(r.src_file, r.src_sheet, r.src_row)] == expected
