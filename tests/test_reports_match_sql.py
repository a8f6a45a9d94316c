"""Every report with a SQL statement of its result matches DuckDB on the same tables."""

import os

import pytest

from clickmart import jobs
from clickmart.operators import marts
from clickmart.plans import activity, audit, journeys, maintenance, monitoring, recommend, sales, wire
from clickmart.sources import catalog
from clickmart.testing import compare_with_sql

CASES = [
    (jobs.daily_events_summary, marts.DAILY_EVENTS_SUMMARY_SQL, 0.011),
    (jobs.category_stats, marts.CATEGORY_STATS_SQL, 1e-9),
    (jobs.brand_stats, marts.BRAND_STATS_SQL, 1e-9),
    (jobs.conversion_funnel, marts.CONVERSION_FUNNEL_SQL, 1e-9),
    (jobs.unique_users_rollup, marts.UNIQUE_USERS_ROLLUP_SQL, 0.011),
    (jobs.monthly_active_users, activity.MONTHLY_ACTIVE_USERS_SQL, 0.011),
    (jobs.hourly_traffic_profile, activity.HOURLY_TRAFFIC_PROFILE_SQL, 1e-9),
    (jobs.daily_conversion_rates, activity.DAILY_CONVERSION_RATES_SQL, 1e-9),
    (jobs.top_products_daily, activity.TOP_PRODUCTS_DAILY_SQL, 1e-9),
    (jobs.recommend_products, recommend.RECOMMEND_PRODUCTS_SQL, 1e-9),
    (jobs.user_activity_summary, activity.USER_ACTIVITY_SUMMARY_SQL, 1e-9),
    (jobs.session_label_summary, activity.SESSION_LABEL_SUMMARY_SQL, 1e-9),
    (jobs.cart_abandonment_daily, activity.CART_ABANDONMENT_DAILY_SQL, 1e-9),
    (jobs.device_mix_daily, activity.DEVICE_MIX_DAILY_SQL, 1e-9),
    (jobs.referrer_breakdown, activity.REFERRER_BREAKDOWN_SQL, 1e-9),
    (jobs.brand_revenue_share_daily, activity.BRAND_REVENUE_SHARE_DAILY_SQL, 1e-9),
    (jobs.revenue_by_category_month, activity.REVENUE_BY_CATEGORY_MONTH_SQL, 1e-9),
    (jobs.product_funnel, activity.PRODUCT_FUNNEL_SQL, 1e-9),
    (jobs.repeat_buyers, activity.REPEAT_BUYERS_SQL, 1e-9),
    (jobs.hourly_traffic_anomalies, activity.HOURLY_TRAFFIC_ANOMALIES_SQL, 1e-9),
    (jobs.hot_user_detection, activity.HOT_USER_DETECTION_SQL, 1e-9),
    (jobs.sessionize_visits, journeys.SESSIONIZE_VISITS_SQL, 1e-9),
    (jobs.weekly_user_cohorts, journeys.WEEKLY_USER_COHORTS_SQL, 1e-9),
    (jobs.product_path_conversion, journeys.PRODUCT_PATH_CONVERSION_SQL, 1e-9),
    (jobs.revenue_by_last_page, journeys.REVENUE_BY_LAST_PAGE_SQL, 1e-9),
    (jobs.build_sales_mart, sales.BUILD_SALES_MART_SQL, 1e-9),
    (jobs.score_buyers, sales.SCORE_BUYERS_SQL, 1e-9),
    (jobs.exact_daily_users, activity.EXACT_DAILY_USERS_SQL, 1e-9),
    (jobs.duplicate_event_report, audit.DUPLICATE_EVENT_REPORT_SQL, 1e-9),
    (jobs.late_event_report, audit.LATE_EVENT_REPORT_SQL, 1e-9),
    (jobs.events_per_batch, audit.EVENTS_PER_BATCH_SQL, 1e-9),
    (jobs.category_name_conflicts, audit.CATEGORY_NAME_CONFLICTS_SQL, 1e-9),
    (jobs.unknown_event_types, audit.UNKNOWN_EVENT_TYPES_SQL, 1e-9),
    (jobs.load_catalog, catalog.LOAD_CATALOG_SQL, 1e-9),
    (jobs.attach_product, catalog.ATTACH_PRODUCT_SQL, 1e-9),
    (jobs.catalog_mismatches, catalog.CATALOG_MISMATCHES_SQL, 1e-9),
    (jobs.key_skew_by_partition, wire.KEY_SKEW_BY_PARTITION_SQL, 1e-9),
    (jobs.throughput_per_minute, wire.THROUGHPUT_PER_MINUTE_SQL, 1e-9),
    (jobs.partition_lag, wire.PARTITION_LAG_SQL, 1e-9),
    (jobs.latest_sample, monitoring.LATEST_SAMPLE_SQL, 1e-9),
    (jobs.counter_increase_hourly, monitoring.COUNTER_INCREASE_HOURLY_SQL, 1e-9),
    (jobs.scrape_gaps, monitoring.SCRAPE_GAPS_SQL, 1e-9),
    (jobs.expire_metric_samples, monitoring.EXPIRE_METRIC_SAMPLES_SQL, 1e-9),
    (jobs.expiry_counts, maintenance.EXPIRY_COUNTS_SQL, 1e-9),
    (jobs.scan_events, maintenance.SCAN_EVENTS_SQL, 1e-9),
    (jobs.expire_raw_events, maintenance.EXPIRE_RAW_EVENTS_SQL, 1e-9),
    (jobs.load_raw_events, maintenance.LOADED_TABLE_SQL, 1e-9),
    (jobs.cluster_raw_table, maintenance.LOADED_TABLE_SQL, 1e-9),
    (jobs.maintain_marts_incremental, marts.MERGED_CONVERSION_FUNNEL_SQL, 1e-9),
    (jobs.compact_category_stats, marts.MERGED_CATEGORY_STATS_SQL, 1e-9),
    (jobs.compact_brand_stats, marts.MERGED_BRAND_STATS_SQL, 1e-9),
    (jobs.compact_conversion_funnel, marts.MERGED_CONVERSION_FUNNEL_SQL, 1e-9),
    (jobs.compact_daily_summary, marts.DAILY_EVENTS_SUMMARY_SQL, 0.011),
    (jobs.backfill_marts, maintenance.BACKFILL_MARTS_SQL, 1e-9),
]


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, which, job, sql, rel):
    tables_dir = os.path.join(data_root, which)
    assert compare_with_sql(job(spark, tables_dir), tables_dir, sql, rel) is None
