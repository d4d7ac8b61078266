"""Employer histories, violation categories, row filters and mapped columns on hand-made rows,
and input that the supplied tables lack."""

import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from claimlens.functions.amounts import parse_amount
from claimlens.functions.dates import parse_date
from claimlens.plans import feed_rows, national
from claimlens.schema import CANONICAL_SCHEMA
from claimlens.sources.canonical_csv import plain_decimal_text

CASE = "case_uuid string, state_name string, employer_name string, outcome boolean, amount_claimed double, amount_assessed double, amount_paid double"


@pytest.fixture(scope="module")
def cases(spark):
    rows = [
        ("1", "Ohio", " ACME\t Inc", True, 10.0, None, 4.0),
        ("2", "Iowa", "acme　inc", True, 10.0, 30.0, None),
        ("3", "Iowa", "Ａcme Inc", None, 99.0, None, 99.0),
        ("4", "Iowa", "Acme Inc.", False, 1.0, None, 1.0),
        ("5", "Iowa", " ", True, 7.0, None, None),
    ]
    return spark.createDataFrame(rows, CASE)


def test_row_rules_and_mapped_columns(spark):
    columns = spark.createDataFrame(
        [("a", None, 2, "Second", "employer_name", "value"), ("a", None, 1, "Name", "employer_name", "value"), ("a", None, 3, "Flag", "amount_paid", "paid_flag")],
        "feed string, sheet string, position int, source_header string, dest_column string, role string",
    )
    rows = [(1, "a", {"Name": "x", "Flag": "Vacated"}), (2, "a", {"Name": "", "Flag": "y"}), (3, "a", {"Name": " z "}), (4, "b", {"Name": ""})]
    records = spark.createDataFrame([("f", None, *r) for r in rows], "src_file string, src_sheet string, src_row long, feed string, record map<string,string>")
    rules = [feed_rows.RowRule("a", "employer_name", "value"), feed_rows.RowRule("a", "amount_paid", "paid_flag", "Vacated")]
    assert {r.src_row for r in feed_rows.filter_feed_rows(records, columns, rules).collect()} == {3, 4}
    assert {r.src_row: r.employer_name for r in feed_rows.select_mapped_columns(records, columns).collect()} == {1: "x", 2: "", 3: " z ", 4: None}
    with pytest.raises(ValueError, match="city"):
        feed_rows.filter_feed_rows(records, columns, [feed_rows.RowRule("a", "city", "value")])


def test_odd_cells(spark):
    rows = spark.createDataFrame([("-50\t", "2020-01-02 10:10:60"), ("USD 500", "2020-01-02 10:10:59")], "a string, d string")
    found = [(float(r[0]), r[1] and r[1].second) for r in rows.select(parse_amount("a"), parse_date("d")).collect()]
    assert found == [(-50.0, None), (500.0, 59)]


def test_amount_text_reads_back_to_the_same_double(spark):
    values = [0.30000000000000004, 1e-11, 1.5, -2e-7, 1e30, 123456.78, 0.0, -1.2345678901234567e20, 3e-320]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", plain_decimal_text("v").alias("t")).collect()
    for r in rows:
        assert float(r.t) == r.v and "E" not in r.t, r


def test_statistics_of_won_cases(spark, tmp_path):
    empty = spark.createDataFrame([], "v double")
    assert [tuple(r)[:2] for r in national.summarize(empty, [], "v").collect()] == [(0, 0.0)]
    names = [f.name for f in CANONICAL_SCHEMA]
    row = lambda k, state, paid: tuple({"case_uuid": k, "violation_uuid": k, "state_name": state, "case_status": "claimant won", "amount_paid": paid}.get(n) for n in names)
    records = spark.createDataFrame([row("1", "Ohio", 5.0), row("2", "Texas", None), row("3", "Texas", None)], CANONICAL_SCHEMA)
    records.write.parquet(str(tmp_path / "violation_records.parquet"))
    spark.createDataFrame([("x", 1.0, 2.0, 1.0)] * 4, "source_ref string, claimed double, award_amount double, paid double").write.parquet(
        str(tmp_path / "detached_amounts.parquet")
    )
    found = national.missing_amount_audit_query(spark, str(tmp_path)).first()
    won = national.CaseBase(spark, str(tmp_path)).won()
    assert found.won_cases == won.count()
    assert found.at_least_one_amount_cases == won.where(F.col("amount_paid").isNotNull()).count() < 4
