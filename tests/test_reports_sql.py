"""Every exact report against its hand-written DuckDB statement, on two table sets.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.001`` is clean.
"""

from __future__ import annotations

import pytest

from adlens.plans import report_sql as sql
from adlens.plans import reports
from tests.conftest import assert_same_rows, data_dir, duck, rows

CASES = {
    "ingest_reject_quarantine": sql.INGEST_REJECTS_SQL,
    "ingest_control_totals": sql.INGEST_CONTROL_TOTALS_SQL,
    "log_field_token_audit": sql.LOG_FIELD_TOKEN_AUDIT_SQL,
    "late_arrival_audit": sql.LATE_ARRIVAL_AUDIT_SQL,
    "line_duplicate_audit": sql.LINE_DUPLICATE_AUDIT_SQL,
    "parse_app_dictionary": sql.PARSED_DICTIONARY_SQL,
    "latest_app_dictionary": sql.LATEST_DICTIONARY_SQL,
    "app_dictionary_conflicts": sql.DICTIONARY_CONFLICTS_SQL,
    "app_dictionary_upsert": sql.MERGED_DICTIONARY_SQL,
    "unresolved_app_ids": sql.UNRESOLVED_APP_IDS_SQL,
    "app_name_drift": sql.APP_NAME_DRIFT_SQL,
    "geo_counts_json_export": sql.GEO_COUNTS_SQL,
    "geo_counts_text_export": sql.GEO_COUNTS_FROM_LINES_SQL,
    "city_ordinals_report": sql.CITY_ORDINALS_SQL,
    "province_sorted_city_files": sql.PROVINCE_SORTED_CITY_COUNTS_SQL,
    "top_cities_per_province": sql.TOP_CITIES_PER_PROVINCE_SQL,
    "city_traffic_share": sql.CITY_TRAFFIC_SHARE_SQL,
    "region_request_funnel": sql.REGION_REQUEST_FUNNEL_SQL,
    "region_kpis": sql.REGION_KPIS_SQL,
    "log_record_kpi_flags": sql.LOG_RECORD_KPI_FLAGS_SQL,
    "region_kpis_cascade_from_parquet": sql.REGION_KPIS_CASCADE_SQL,
    "region_kpis_cascade_from_text": sql.REGION_KPIS_CASCADE_FROM_LINES_SQL,
    "combined_region_kpis": sql.COMBINED_REGION_KPIS_SQL,
    "region_kpis_by_hour": sql.REGION_KPIS_BY_HOUR_SQL,
    "daily_kpis": sql.DAILY_KPIS_SQL,
    "province_kpis": sql.PROVINCE_KPIS_SQL,
    "app_region_kpis": sql.APP_REGION_KPIS_SQL,
    "order_kpis": sql.ORDER_KPIS_SQL,
    "isp_network_kpis": sql.ISP_NETWORK_KPIS_SQL,
    "terminal_kpis": sql.TERMINAL_KPIS_SQL,
    "slot_type_kpis": sql.SLOT_TYPE_KPIS_SQL,
    "region_kpi_rates": sql.REGION_KPI_RATES_SQL,
    "dialect_reconciliation": sql.DIALECT_RECONCILIATION_SQL,
    "winprice_summary_by_slot": sql.WINPRICE_SUMMARY_BY_SLOT_SQL,
    "media_request_report_broadcast": sql.MEDIA_REQUESTS_BROADCAST_SQL,
    "media_request_report_store": sql.MEDIA_REQUESTS_STORE_SQL,
    "media_kpis_report": sql.MEDIA_KPIS_WITH_DUPLICATES_SQL,
    "media_kpis_deduped": sql.MEDIA_KPIS_CURRENT_SQL,
    "top_apps_per_province": sql.TOP_APPS_PER_PROVINCE_SQL,
    "device_tag_report": sql.DEVICE_TAGS_FROM_LINES_SQL,
    "devices_per_region": sql.DEVICES_PER_REGION_SQL,
    "device_activity_span": sql.DEVICE_ACTIVITY_SPAN_SQL,
    "app_daily_active_devices": sql.APP_DAILY_ACTIVE_DEVICES_SQL,
    "heavy_devices_top100": sql.HEAVY_DEVICES_SQL,
    "session_funnel_by_app": sql.SESSION_FUNNEL_SQL,
    "device_id_source_mix": sql.DEVICE_ID_SOURCE_MIX_SQL,
    "count_by_province_city": sql.GEO_COUNTS_SQL,
    "distinct_provinces": sql.DISTINCT_PROVINCES_SQL,
    "app_hourly_funnel": sql.APP_HOURLY_FUNNEL_SQL,
    "dictionary_coverage": sql.DICTIONARY_COVERAGE_SQL,
    "order_reach_frequency": sql.ORDER_REACH_FREQUENCY_SQL,
    "order_spend_pacing": sql.ORDER_SPEND_PACING_SQL,
    "keyword_performance": sql.KEYWORD_PERFORMANCE_SQL,
    "device_retention": sql.DEVICE_RETENTION_SQL,
    "device_tag_changes": sql.DEVICE_TAG_CHANGES_SQL,
    "click_attribution": sql.CLICK_ATTRIBUTION_SQL,
    "app_dictionary_history": sql.APP_DICTIONARY_HISTORY_SQL,
    "device_audience_profile": sql.DEVICE_AUDIENCE_PROFILE_SQL,
    "campaign_totals": sql.CAMPAIGN_TOTALS_SQL,
    "advertiser_invoices": sql.ADVERTISER_INVOICES_SQL,
    "nightly_report_refresh": sql.NIGHTLY_REPORT_REFRESH_SQL,
}


@pytest.mark.parametrize("table_set", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, table_set, name):
    tables_dir = data_dir(table_set)
    got = getattr(reports, name)(spark, tables_dir)
    expected = duck(tables_dir).sql(CASES[name])
    assert got.columns == expected.columns
    assert_same_rows(rows(got), expected.fetchall())
