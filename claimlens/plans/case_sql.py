"""Reference SQL (DuckDB dialect) for the case-level results, used to cross-check the
Spark plans. Each constant is a WITH-clause fragment over the input tables registered as
views under their table names; query constants elsewhere build on them.

The fragments state the rules directly: NaN amounts are null, the case view is the
first row by violation_uuid per case, the outcome rule is a first-match CASE, and the
detached-amount state is replaced by its detached rows with a positive award.
"""

# Vocabulary lists written out for SQL.
_INCOMPLETE = "'open','dismissed','withdrawn','pending appeal','overturned','amount exceeds statutory limit'"
_FINAL = "'pending enforcement','affirmed','claimant_won','paid'"
_ALL_STATUSES = _INCOMPLETE + "," + _FINAL + ",'closed'"

# The outcome rule over a row with state_name, case_status, the three amounts and the
# state's coverage flag ``provides``.
OUTCOME_SQL = f"""CASE
      WHEN state_name = 'Texas' THEN true
      WHEN case_status IN ({_INCOMPLETE}) THEN false
      WHEN case_status IN ({_FINAL}) THEN true
      WHEN amount_paid IS NOT NULL THEN true
      WHEN amount_claimed IS NULL AND amount_assessed IS NULL AND amount_paid IS NULL THEN false
      WHEN amount_assessed > 0 THEN true
      WHEN amount_assessed IS NOT NULL THEN false
      WHEN coalesce(provides, false) THEN false
      ELSE NULL
    END"""
REASON_SQL = f"""CASE
      WHEN state_name = 'Texas' THEN 'state only provided closed cases'
      WHEN case_status IN ({_INCOMPLETE}) THEN 'has open or incomplete case status'
      WHEN case_status IN ({_FINAL}) THEN 'has final case status'
      WHEN amount_paid IS NOT NULL THEN 'has amount paid'
      WHEN amount_claimed IS NULL AND amount_assessed IS NULL AND amount_paid IS NULL THEN 'has no amount values'
      WHEN amount_assessed > 0 THEN 'has assessed amount greater than 0'
      WHEN amount_assessed IS NOT NULL THEN 'has assessed amount less than or equal to 0'
      WHEN coalesce(provides, false) THEN 'has no assessed amount, but state provided assessed amount'
      ELSE 'closed case with no assessed amount and no paid amount in a state that provided neither'
    END"""
KNOWN_STATUS_SQL = f"(case_status IS NULL OR case_status IN ({_ALL_STATUSES}))"

# vr: records with NaN amounts as null; cv: one row per case; cov: per-state amount
# coverage; dec: decided cases (known statuses only) with outcome and reason.
CASES_CTE = f"""
vr AS (
  SELECT case_uuid, violation_uuid, state_name, employer_name, employer_dba_name, employer_city,
         violation_category, case_status, date_opened, date_paid, date_closed,
         CASE WHEN NOT isnan(amount_claimed) THEN amount_claimed END AS amount_claimed,
         CASE WHEN NOT isnan(amount_assessed) THEN amount_assessed END AS amount_assessed,
         CASE WHEN NOT isnan(amount_paid) THEN amount_paid END AS amount_paid
  FROM violation_records
),
cv AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY case_uuid ORDER BY violation_uuid) AS rn FROM vr
  ) WHERE rn = 1
),
cov AS (
  SELECT state_name, bool_or(amount_assessed IS NOT NULL OR amount_paid IS NOT NULL) AS provides
  FROM vr GROUP BY state_name
),
dec AS (
  SELECT cv.*, {OUTCOME_SQL} AS outcome, {REASON_SQL} AS reason
  FROM cv LEFT JOIN cov USING (state_name)
  WHERE {KNOWN_STATUS_SQL}
)
"""

# det: detached rows with a positive award as Texas amount rows.
DETACHED_CTE = """
det AS (
  SELECT CAST(NULL AS VARCHAR) AS case_uuid, 'Texas' AS state_name,
         CASE WHEN NOT isnan(claimed) THEN claimed END AS amount_claimed,
         award_amount AS amount_assessed,
         CASE WHEN NOT isnan(paid) THEN paid END AS amount_paid
  FROM detached_amounts WHERE NOT isnan(award_amount) AND award_amount > 0
)
"""

OVERALL_SQL = (
    "CASE WHEN amount_assessed >= 0 THEN amount_assessed WHEN amount_paid > 0 THEN amount_paid "
    "ELSE amount_claimed END"
)

# amt: every case outside Texas plus the detached rows, with overall_case_amount.
ALL_AMOUNTS_CTE = f"""
amt AS (
  SELECT *, {OVERALL_SQL} AS overall_case_amount FROM (
    SELECT case_uuid, state_name, amount_claimed, amount_assessed, amount_paid FROM cv WHERE state_name <> 'Texas'
    UNION ALL SELECT * FROM det
  )
)
"""

# won_amt: won cases outside Texas plus the detached rows, with overall_case_amount.
WON_AMOUNTS_CTE = f"""
won_amt AS (
  SELECT *, {OVERALL_SQL} AS overall_case_amount FROM (
    SELECT case_uuid, state_name, amount_claimed, amount_assessed, amount_paid FROM dec
    WHERE outcome AND state_name <> 'Texas'
    UNION ALL SELECT * FROM det
  )
)
"""

# th: parseable felony thresholds keyed by the cleaned state name.
THRESHOLDS_CTE = r"""
th AS (
  SELECT state_name, CAST(t AS DOUBLE) AS felony_theft_threshold FROM (
    SELECT regexp_replace(state_name, '^\x{FEFF}?[\s\p{Z}]*|[\s\p{Z}]+$', '', 'g') AS state_name,
           regexp_replace(felony_theft_threshold, '[,\s\p{Z}]', '', 'g') AS t
    FROM felony_thresholds
  ) WHERE regexp_full_match(t, '-?[0-9]+(\.[0-9]+)?')
)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"
