"""Export-line jobs against their reference SQL in DuckDB over the same tables."""

import pytest
from table_sql import assert_same, duck

from claimlens.plans import exports as ex

PAIRS = {
    "parse_amounts": (ex.parse_amounts_query, ex.PARSE_AMOUNTS_SQL),
    "parse_flags": (ex.parse_flags_query, ex.PARSE_FLAGS_SQL),
    "parse_dates": (ex.parse_dates_query, ex.PARSE_DATES_SQL),
    "normalize_case_keys": (ex.normalize_case_keys_query, ex.NORMALIZE_CASE_KEYS_SQL),
    "split_city_state": (ex.split_city_state_query, ex.SPLIT_CITY_STATE_SQL),
    "collapse_flag_text": (ex.collapse_flag_text_query, ex.COLLAPSE_FLAG_TEXT_SQL),
    "date_from_parts": (ex.date_from_parts_query, ex.DATE_FROM_PARTS_SQL),
    "paid_from_flag": (ex.paid_from_flag_query, ex.PAID_FROM_FLAG_SQL),
    "assessed_if_owed": (ex.assessed_if_owed_query, ex.ASSESSED_IF_OWED_SQL),
    "paid_from_balance": (ex.paid_from_balance_query, ex.PAID_FROM_BALANCE_SQL),
    "status_from_flags": (ex.status_from_flags_query, ex.STATUS_FROM_FLAGS_SQL),
    "recode_values": (ex.recode_values_query, ex.RECODE_VALUES_SQL),
    "drop_sentinel_rows": (ex.drop_sentinel_rows_query, ex.DROP_SENTINEL_ROWS_SQL),
    "explode_violations": (ex.explode_violations_query, ex.EXPLODE_VIOLATIONS_SQL),
    "distinct_values": (ex.distinct_values_query, ex.DISTINCT_VALUES_SQL),
    "skip_preamble": (ex.skip_preamble_query, ex.SKIP_PREAMBLE_SQL),
    "drop_blank_rows": (ex.drop_blank_rows_query, ex.DROP_BLANK_ROWS_SQL),
    "drop_furniture_rows": (ex.drop_furniture_rows_query, ex.DROP_FURNITURE_ROWS_SQL),
    "ingest_line_accounting": (ex.ingest_line_accounting_query, ex.INGEST_LINE_ACCOUNTING_SQL),
    "drop_empty_columns": (ex.drop_empty_columns_query, ex.DROP_EMPTY_COLUMNS_SQL),
    "clean_column_names": (ex.clean_column_names_query, ex.CLEAN_COLUMN_NAMES_SQL),
    "stack_sheets": (ex.stack_sheets_query, ex.STACK_SHEETS_SQL),
    "concat_distinct": (ex.concat_distinct_query, ex.CONCAT_DISTINCT_SQL),
    "join_collapsed": (ex.join_collapsed_query, ex.JOIN_COLLAPSED_SQL),
    "join_first_match": (ex.join_first_match_query, ex.JOIN_FIRST_MATCH_SQL),
    "join_on_clean_key": (ex.join_on_clean_key_query, ex.JOIN_ON_CLEAN_KEY_SQL),
    "audit_value_maps": (ex.audit_value_maps_query, ex.AUDIT_VALUE_MAPS_SQL),
    "sheets_without_header": (ex.sheets_without_header_query, ex.SHEETS_WITHOUT_HEADER_SQL),
    "split_amount_text": (ex.split_amount_text_query, ex.SPLIT_AMOUNT_TEXT_SQL),
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_export_query_matches_sql(spark, sf, name):
    query, sql = PAIRS[name]
    assert_same(query(spark, sf), duck(sf, sql))
