"""Approximate per-state quantiles stay within a 1% rank error of the exact ranks."""

from table_sql import duck

from claimlens.plans import national
from claimlens.plans.case_sql import CASES_CTE, DETACHED_CTE, WON_AMOUNTS_CTE, with_ctes


def test_approx_quantiles_rank_error(spark, sf):
    got = {r.state_name: r for r in national.approx_amount_quantiles_query(spark, sf).collect()}
    values = duck(sf, with_ctes(CASES_CTE, DETACHED_CTE, WON_AMOUNTS_CTE)
                  + "SELECT state_name, overall_case_amount AS v FROM won_amt WHERE overall_case_amount IS NOT NULL")
    by_state = values.groupby("state_name")["v"].apply(sorted).to_dict()
    assert set(got) == set(by_state)
    for state, vs in by_state.items():
        n = len(vs)
        assert got[state]["count"] == n
        for q, col in ((0.1, "p10"), (0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90")):
            v = got[state][col]
            below = sum(1 for x in vs if x < v)
            at_or_below = sum(1 for x in vs if x <= v)
            assert v in vs
            assert below <= q * n + 0.01 * n and at_or_below >= q * n - 0.01 * n, (state, col)
