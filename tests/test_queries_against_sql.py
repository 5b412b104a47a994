"""Tests that compare every query with a SQL equivalent against its reference SQL in DuckDB."""

import pytest

from lingomart.queries import (
    crawl,
    crawl_sql,
    files,
    files_sql,
    matching,
    matching_sql,
    quality,
    quality_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
    warehouse,
    warehouse_sql,
)
from tests.support.tables import assert_same_rows

CASES = [
    (files.csv_export, files_sql.CSV_EXPORT),
    (files.csv_gzip_export, files_sql.CSV_GZIP_EXPORT),
    (files.staging_refresh, files_sql.STAGING_REFRESH),
    (files.typed_casts, files_sql.TYPED_CASTS),
    (files.clean_whitespace, files_sql.CLEAN_WHITESPACE),
    (files.login_date_text, files_sql.LOGIN_DATE_TEXT),
    (files.business_day_filter, files_sql.BUSINESS_DAY_FILTER),
    (files.login_slice, files_sql.LOGIN_SLICE),
    (files.dedupe_observations, files_sql.DEDUPE_OBSERVATIONS),
    (files.recent_logins_paged, files_sql.RECENT_LOGINS_PAGED),
    (crawl.url_parts, crawl_sql.URL_PARTS),
    (crawl.business_dates, crawl_sql.BUSINESS_DATES),
    (warehouse.dim_current, warehouse_sql.DIM_CURRENT),
    (warehouse.dim_as_of, warehouse_sql.DIM_AS_OF),
    (warehouse.change_projection, warehouse_sql.CHANGE_PROJECTION),
    (warehouse.detect_changes, warehouse_sql.DETECT_CHANGES),
    (warehouse.versions_to_reopen, warehouse_sql.VERSIONS_TO_REOPEN),
    (warehouse.versions_to_expire, warehouse_sql.VERSIONS_TO_EXPIRE),
    (warehouse.scd2_expire, warehouse_sql.SCD2_EXPIRE),
    (warehouse.scd2_rollback, warehouse_sql.SCD2_ROLLBACK),
    (warehouse.scd2_late_changes, warehouse_sql.SCD2_LATE_CHANGES),
    (warehouse.scd2_history_repair, warehouse_sql.SCD2_HISTORY_REPAIR),
    (warehouse.description_history, warehouse_sql.DESCRIPTION_HISTORY),
    (warehouse.surrogate_keys, warehouse_sql.SURROGATE_KEYS),
    (warehouse.fact_key_lookup, warehouse_sql.FACT_KEY_LOOKUP),
    (warehouse.fact_key_as_of, warehouse_sql.FACT_KEY_AS_OF),
    (warehouse.fact_reload_day, warehouse_sql.FACT_RELOAD_DAY),
    (warehouse.insert_if_absent, warehouse_sql.INSERT_IF_ABSENT),
    (quality.batch_count, quality_sql.BATCH_COUNT),
    (quality.baseline_bounds, quality_sql.BASELINE_BOUNDS),
    (quality.volume_gate, quality_sql.VOLUME_GATE),
    (quality.volume_gate_history, quality_sql.VOLUME_GATE_HISTORY),
    (quality.country_volume_check, quality_sql.COUNTRY_VOLUME_CHECK),
    (quality.key_violations, quality_sql.KEY_VIOLATIONS),
    (quality.scd2_interval_audit, quality_sql.SCD2_INTERVAL_AUDIT),
    (quality.fact_integrity_audit, quality_sql.FACT_INTEGRITY_AUDIT),
    (quality.load_reconciliation, quality_sql.LOAD_RECONCILIATION),
    (quality.staging_column_profile, quality_sql.STAGING_COLUMN_PROFILE),
    (quality.missed_logins, quality_sql.MISSED_LOGINS),
    (matching.partner_match, matching_sql.PARTNER_MATCH),
    (matching.partner_match_as_of, matching_sql.PARTNER_MATCH_AS_OF),
    (matching.first_day_matches, matching_sql.FIRST_DAY_MATCHES),
    (matching.match_backtest, matching_sql.MATCH_BACKTEST),
    (matching.match_churn, matching_sql.MATCH_CHURN),
    (matching.partner_match_by_weekday, matching_sql.PARTNER_MATCH_BY_WEEKDAY),
    (matching.partner_candidate_counts, matching_sql.PARTNER_CANDIDATE_COUNTS),
    (matching.language_supply_demand, matching_sql.LANGUAGE_SUPPLY_DEMAND),
    (reports.login_history, reports_sql.LOGIN_HISTORY),
    (reports.daily_logins_by_language, reports_sql.DAILY_LOGINS_BY_LANGUAGE),
    (reports.login_cube, reports_sql.LOGIN_CUBE),
    (reports.active_members, reports_sql.ACTIVE_MEMBERS),
    (reports.cohort_retention, reports_sql.COHORT_RETENTION),
    (reports.login_streaks, reports_sql.LOGIN_STREAKS),
    (reports.approx_login_gap_quantiles, reports_sql.LOGIN_GAP_QUANTILES),
    (reports.profile_change_log, reports_sql.PROFILE_CHANGE_LOG),
    (reports.snapshot_diff, reports_sql.SNAPSHOT_DIFF),
    (reports.language_switch_flows, reports_sql.LANGUAGE_SWITCH_FLOWS),
    (reports.daily_learner_counts, reports_sql.DAILY_LEARNER_COUNTS),
    (reports.approx_frequent_values, reports_sql.FREQUENT_VALUES),
    (streams.stream_overlap_dedupe, streams_sql.DISTINCT_LOGINS),
    (streams.stream_country_volume, streams_sql.COUNTRY_VOLUME),
    (streams.stream_activity_spells, streams_sql.ACTIVITY_SPELLS),
    (streams.stream_latest_profile, streams_sql.LATEST_PROFILES),
    (streams.stream_profile_changes, streams_sql.PROFILE_CHANGES),
    (streams.stream_new_member_matches, streams_sql.NEWCOMER_MATCHES),
]
QUERIES = [query for query, _ in CASES]


@pytest.mark.parametrize(
    "query, statement", CASES, ids=[query.__name__ for query in QUERIES]
)
def test_query_matches_reference_sql(results, tables, query, statement):
    actual = results[query]
    expected = tables.sql(statement)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
