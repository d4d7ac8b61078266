"""Report text and published national results, against the figures they show."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from claimlens.plans import national, reports
from claimlens.tables import read_table, table_path


def test_report_text_shows_the_report_figures(spark, sf):
    figures = {r.state_name: r for r in reports.state_report_rows_query(spark, sf).collect()}
    texts = {r.state_name: r for r in reports.report_text_query(spark, sf).collect()}
    assert texts.keys() == figures.keys() and texts
    shown = lambda x, form: None if x is None else format(x, form)
    for state, r in figures.items():
        t = texts[state]
        assert t.cases_text == f"{r.total_records:,}" and t.weeks_of_income == r.weeks_of_income
        assert t.since_text == (r.min_date and r.min_date.strftime("%B %Y"))
        assert (t.median_text or "$")[1:] == (shown(r.median_case_amount, ",.2f") or "")
        assert (t.paid_pct_text or "%")[:-1] == (shown(r.pct_cases_paid and r.pct_cases_paid * 100, ".0f") or "")
        assert t.amount_lines == [f"{b.label}: {b.cases:,} cases ({(b.share or 0) * 100:.1f}% of all cases)" for b in r.amount_histogram]
        assert (t.duration_lines is None) == (not r.has_duration)


def test_a_state_without_won_cases_reports_those_of_unknown_status(spark, sf, tmp_path):
    records = read_table(spark, sf, "violation_records")
    one = records.limit(1).withColumns({"date_opened": F.lit(datetime(2020, 1, 1)).cast("timestamp_ntz"), "amount_claimed": F.lit(5.0)})
    made = lambda n, status: one.withColumns({"case_uuid": F.lit(n), "violation_uuid": F.lit(n), "state_name": F.lit("Utah"), "case_status": F.lit(status)})
    made("a", "open").unionByName(made("b", "OPEN?")).write.parquet(table_path(str(tmp_path), "violation_records"))
    read_table(spark, sf, "detached_amounts").limit(0).write.parquet(table_path(str(tmp_path), "detached_amounts"))
    assert [tuple(r) for r in reports.report_population_query(spark, str(tmp_path)).collect()] == [("Utah", 2, 2, True)]


@pytest.fixture(scope="module")
def results(spark, sf, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("national"))
    return out, national.publish_national_results_query(spark, sf, out).collect()
