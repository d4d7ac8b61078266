"""Cells that extraction spilled to the right, put back together."""

import re

from pyspark.sql import functions as F

from claimlens.operators.lines import CELLS
from claimlens.plans.exports import merged_cells


def _records(spark, rows):
    pad = lambda values: [*values, *[None] * (len(CELLS) - len(values))]
    schema = "header_cells array<string>, " + ", ".join(f"{c} string" for c in CELLS)
    return spark.createDataFrame([(None if h is None else pad(h), *pad(cells)) for h, cells in rows], schema)


def test_cells_join_the_named_one_on_their_left(spark):
    rows = [
        ([None, "name", None, None, "city", "name"], ["x", "Ann", None, " Lee", None, "y"]),
        (["name", None, "city"], ["", None, None, None, "z"]),
        ([*"abcdefghijkl"], [*"ABCDEFGHIJKL"]),
        (None, ["x"]),
    ]
    got = [r.merged for r in merged_cells(_records(spark, rows)).collect()]
    assert got == [{"name": "Ann Lee", "city": None}, {"name": "", "city": "z"}, dict(zip("abcdefghijkl", "ABCDEFGHIJKL")), {}]


def test_no_array_is_built_anew_for_each_element(spark):
    merged = merged_cells(_records(spark, [(["name"], ["Ann"])])).select(F.to_json("merged"))
    depth = deepest = 0
    opened = []
    for token in re.findall(r"lambdafunction\(|\(|\)", merged._jdf.queryExecution().optimizedPlan().toString()):
        if token == ")":
            depth -= opened.pop()
        else:
            opened.append(token != "(")
            depth += opened[-1]
        deepest = max(deepest, depth)
    assert deepest == 1
