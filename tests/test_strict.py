"""Strict modes stop the run and name what failed."""

import pytest
from claimlens.plans import dimensions, records


def test_missing_threshold_raises(spark):
    df = spark.createDataFrame(
        [("Iowa", 1000.0, None, None, []), ("Guam", None, None, None, ["felony_thresholds"])],
        "state_name string, felony_theft_threshold double, agency_name string, records_statute string, missing array<string>",
    )
    with pytest.raises(dimensions.MissingLookupError, match="Guam"):
        dimensions.require_thresholds(df)
    dimensions.require_thresholds(df.filter("state_name = 'Iowa'"))


def test_lookup_dimension_strict_passes_when_complete(spark, sf):
    assert dimensions.lookup_dimension_query(spark, sf, strict=True).count() > 0
