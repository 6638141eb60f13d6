"""Spark reports against independent plain-SQL statements run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

import oracle
from unifeed.plans import delivery_reports, dq_log_reports, intake_sql, profiling, quarantine, report_sql, reports

CASES = [
    (profiling.conform_legacy_feed, report_sql.CONFORM_LEGACY_FEED_SQL),
    (profiling.conform_partner_feed, report_sql.CONFORM_PARTNER_FEED_SQL),
    (profiling.conform_api_feed, report_sql.CONFORM_API_FEED_SQL),
    (reports.layer_counts, report_sql.LAYER_COUNTS_SQL),
    (reports.entity_count, report_sql.ENTITY_COUNT_SQL),
    (reports.reduction_ratio, report_sql.REDUCTION_RATIO_SQL),
    (reports.entity_size_distribution, report_sql.ENTITY_SIZE_DISTRIBUTION_SQL),
    (reports.winners_by_source, report_sql.WINNERS_BY_SOURCE_SQL),
    (reports.cross_source_overlap, report_sql.CROSS_SOURCE_OVERLAP_SQL),
    (reports.plan_mix_by_source, report_sql.PLAN_MIX_BY_SOURCE_SQL),
    (reports.trace_lineage, report_sql.TRACE_LINEAGE_SQL),
    (reports.member_crosswalk, report_sql.MEMBER_CROSSWALK_SQL),
    (reports.golden_completeness, report_sql.GOLDEN_COMPLETENESS_SQL),
    (reports.hot_match_keys, report_sql.HOT_MATCH_KEYS_SQL),
    (reports.attribute_conflicts, report_sql.ATTRIBUTE_CONFLICTS_SQL),
    (reports.unknown_ssn_collisions, report_sql.UNKNOWN_SSN_COLLISIONS_SQL),
    (reports.ssn_split_candidates, report_sql.SSN_SPLIT_CANDIDATES_SQL),
    (reports.surname_split_candidates, report_sql.SURNAME_SPLIT_CANDIDATES_SQL),
    (reports.recover_negative_epochs, report_sql.RECOVER_NEGATIVE_EPOCHS_SQL),
    (reports.membership_cube, report_sql.MEMBERSHIP_CUBE_SQL),
    (quarantine.reject_reason_summary, report_sql.REJECT_REASON_SUMMARY_SQL),
    (dq_log_reports.dq_summary, intake_sql.DQ_SUMMARY_SQL),
    (dq_log_reports.dq_latest_status, intake_sql.DQ_LATEST_STATUS_SQL),
    (dq_log_reports.dq_rule_trend, intake_sql.DQ_RULE_TREND_SQL),
    (dq_log_reports.dq_regressions, intake_sql.DQ_REGRESSIONS_SQL),
    (delivery_reports.repeated_raw_rows, intake_sql.REPEATED_RAW_ROWS_SQL),
    (delivery_reports.delivery_reconciliation, intake_sql.DELIVERY_RECONCILIATION_SQL),
    (delivery_reports.late_rows_report, intake_sql.LATE_ROWS_REPORT_SQL),
    (delivery_reports.daily_intake_counts, intake_sql.DAILY_INTAKE_COUNTS_SQL),
    (delivery_reports.delivery_gaps, intake_sql.DELIVERY_GAPS_SQL),
    (delivery_reports.duplicate_source_ids, intake_sql.DUPLICATE_SOURCE_IDS_SQL),
    (delivery_reports.conflicting_source_ids, intake_sql.CONFLICTING_SOURCE_IDS_SQL),
    (profiling.profile_feed_completeness, intake_sql.PROFILE_FEED_COMPLETENESS_SQL),
    (profiling.check_feed_formats, intake_sql.CHECK_FEED_FORMATS_SQL),
    (profiling.normalize_plan_codes, intake_sql.NORMALIZE_PLAN_CODES_SQL),
    (profiling.normalize_zip_codes, intake_sql.NORMALIZE_ZIP_CODES_SQL),
    (profiling.parse_birth_dates, intake_sql.PARSE_BIRTH_DATES_SQL),
    (profiling.clean_names, intake_sql.CLEAN_NAMES_SQL),
    (profiling.payload_key_profile, intake_sql.PAYLOAD_KEY_PROFILE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, scale, query, sql):
    tables = f"{data_root}/{scale}"
    got = oracle.rows_of_spark(query(spark, tables))
    want = oracle.rows_of_sql(oracle.duck(tables), sql)
    assert got == want, oracle.diff(got, want)
