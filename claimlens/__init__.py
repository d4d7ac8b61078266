"""claimlens: wage-complaint case records on Spark.

Ingest inconsistent agency exports, repair and normalise them into one validated
violation table, derive each case's outcome, amount and duration, and compute national and
per-state statistics, all as DataFrame operators that Catalyst plans and Spark runs at
scale.
"""
