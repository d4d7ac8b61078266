from table_sql import assert_same, duck

from claimlens.plans import felony


def test_crosstab_matches_sql(spark, sf, tmp_path):
    df = felony.felony_crosstab_query(spark, sf, out=str(tmp_path / "out"))
    assert_same(df, duck(sf, felony.FELONY_CROSSTAB_SQL))
    written = spark.read.option("header", True).csv(str(tmp_path / "out"))
    assert written.count() == df.count()


def test_flag_and_share_match_sql(spark, sf):
    assert_same(felony.felony_flag_query(spark, sf), duck(sf, felony.FELONY_FLAG_SQL))
    assert_same(felony.felony_share_query(spark, sf), duck(sf, felony.FELONY_SHARE_SQL))
