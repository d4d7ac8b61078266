"""Canonical case-record schema and the controlled vocabularies it is checked against.

A canonical table holds one row per violation. Every row of a case repeats the case's
fields (state, employer, status, dates and amounts); only the category and the violation
id differ between the rows of one case.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Canonical column order, as written by every feed and read by every later stage.
CANONICAL_COLUMNS = [
    "case_uuid",
    "violation_uuid",
    "state_name",
    "employer_name",
    "employer_dba_name",
    "employer_city",
    "violation_category",
    "case_status",
    "date_opened",
    "date_paid",
    "date_closed",
    "amount_claimed",
    "amount_assessed",
    "amount_paid",
]

DATE_COLUMNS = ["date_opened", "date_paid", "date_closed"]
AMOUNT_COLUMNS = ["amount_claimed", "amount_assessed", "amount_paid"]
TEXT_COLUMNS = CANONICAL_COLUMNS[:8]

CANONICAL_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.TimestampNTZType()) for c in DATE_COLUMNS]
    + [T.StructField(c, T.DoubleType()) for c in AMOUNT_COLUMNS]
)

# Columns appended by enrichment.
ENRICHED_COLUMNS = [
    "case_decided_in_favor_of_claimant",
    "case_decided_in_favor_of_claimant_reason",
    "overall_case_amount",
    "case_duration",
]

# The 50 US states; the District of Columbia and territories are not valid case states.
US_STATES = [
    "Alabama", "Alaska", "Arizona", "Arkansas", "California", "Colorado", "Connecticut",
    "Delaware", "Florida", "Georgia", "Hawaii", "Idaho", "Illinois", "Indiana", "Iowa",
    "Kansas", "Kentucky", "Louisiana", "Maine", "Maryland", "Massachusetts", "Michigan",
    "Minnesota", "Mississippi", "Missouri", "Montana", "Nebraska", "Nevada",
    "New Hampshire", "New Jersey", "New Mexico", "New York", "North Carolina",
    "North Dakota", "Ohio", "Oklahoma", "Oregon", "Pennsylvania", "Rhode Island",
    "South Carolina", "South Dakota", "Tennessee", "Texas", "Utah", "Vermont",
    "Virginia", "Washington", "West Virginia", "Wisconsin", "Wyoming",
]

# The eight violation categories.
VIOLATION_CATEGORIES = [
    "minimum wage", "prevailing wage", "tips", "deductions", "overtime", "breaks",
    "unpaid wages", "benefits",
]

# Case statuses grouped the way the outcome rule reads them. A null status and
# "closed" are indeterminate: the amounts decide those cases.
INCOMPLETE_STATUSES = [
    "open", "dismissed", "withdrawn", "pending appeal", "overturned",
    "amount exceeds statutory limit",
]
FINAL_STATUSES = ["pending enforcement", "affirmed", "claimant_won", "paid"]
INDETERMINATE_STATUSES = ["closed"]
CASE_STATUSES = INCOMPLETE_STATUSES + FINAL_STATUSES + INDETERMINATE_STATUSES

# States whose feeds only ever contain closed, decided cases (their claims come from
# coded status histories rather than case exports).
ALWAYS_CLOSED_STATES = ["Texas"]

# The state whose amounts arrive detached from its cases.
DETACHED_AMOUNT_STATE = "Texas"

# Default as-of time for the future-date sanity rule: dates after it are not credible.
DEFAULT_AS_OF = "2024-01-01 00:00:00"
