"""Rebuilding only the feeds whose inputs changed, over small feeds built for the test."""

import os

import pytest

from claimlens.plans.feed_rebuild import  row_hash


def done(found):
    return {r.feed: (r.changed_inputs, r.rebuilt, r.canonical_rows, r.cases) for r in found.collect()}


def test_rows_that_differ_in_nulls_or_places_have_other_hashes(spark):
    rows = [("a", None, ["x"]), (None, "a", ["x"]), ("a", "", ["x"]), ("a", None, ["x", None]), ("a", None, []), ("a", None, None)]
    table = spark.createDataFrame(rows, "c01 string, c02 string, labels array<string>")
    found = [r.h for r in table.select(row_hash(table).alias("h")).collect()]
    assert len(set(found)) == len(rows)
    reordered = table.select("labels", "c02", "c01")
    assert sorted(found) == sorted(r.h for r in reordered.select(row_hash(reordered).alias("h")).collect())
