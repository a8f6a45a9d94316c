"""Runnable jobs: each reads the shop's tables from a folder and returns a result.

Every job has the signature ``job(spark, tables_dir) -> DataFrame``; the folder
holds ``wire_events``, ``stored_events``, ``product_catalog`` and
``metric_samples`` as Parquet.  Jobs that maintain tables write them under a
fresh folder below ``spark.checkpoint.dir`` and return what they read back.

Fixed parameters (instants, thresholds) are the defaults a scheduled run
uses; the underlying functions take them as arguments.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators import ingest, marts
from clickmart.plans import activity, audit, journeys, maintenance, monitoring, reading, recommend, repair, sales, wire
from clickmart.schemas import (
    LOADED_EVENT_COLUMNS, RAW_EVENT_COLUMNS, RECEIVED_EVENTS_METRIC, SENT_EVENTS_METRIC,
)
from clickmart.session import apply_job_conf, new_work_dir
from clickmart.sources import catalog as catalog_src
from clickmart.sources import publish, sql
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import (
    Warehouse, read_mart, read_raw_events, run_concurrently, write_raw_events, write_rejects,
)


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "stored_events")


# ---- marts over the raw table -------------------------------------------

def daily_events_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.daily_events_summary(_stored(spark, tables_dir))


def category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.category_stats(_stored(spark, tables_dir))


def brand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.brand_stats(_stored(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.conversion_funnel(_stored(spark, tables_dir))


def unique_users_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    states = marts.daily_summary_states(_stored(spark, tables_dir))
    return marts.unique_users_rollup(states)


# ---- activity reports ----------------------------------------------------

def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_traffic_profile(_stored(spark, tables_dir))


def daily_conversion_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.daily_conversion_rates(_stored(spark, tables_dir))


def top_products_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_products_daily(_stored(spark, tables_dir))


def top_search_queries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.top_search_queries(_stored(spark, tables_dir))


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.user_activity_summary(_stored(spark, tables_dir))


def session_label_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.session_label_summary(_stored(spark, tables_dir))


def cart_abandonment_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.cart_abandonment_daily(_stored(spark, tables_dir))


def device_mix_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.device_mix_daily(_stored(spark, tables_dir))


def referrer_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.referrer_breakdown(_stored(spark, tables_dir))


def brand_revenue_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.brand_revenue_share_daily(_stored(spark, tables_dir))


def revenue_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.revenue_by_category_month(_stored(spark, tables_dir))


def product_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.product_funnel(_stored(spark, tables_dir))


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.repeat_buyers(_stored(spark, tables_dir))


def hourly_traffic_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hourly_traffic_anomalies(_stored(spark, tables_dir))


def hot_user_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.hot_user_detection(_stored(spark, tables_dir))


def sessionize_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.sessionize_visits(_stored(spark, tables_dir))


def weekly_user_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.weekly_user_cohorts(_stored(spark, tables_dir))


def product_path_conversion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.product_path_conversion(_stored(spark, tables_dir))


def revenue_by_last_page(spark: SparkSession, tables_dir: str) -> DataFrame:
    return journeys.revenue_by_last_page(_stored(spark, tables_dir))


def recommend_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    products = catalog_src.flatten_catalog(_catalog(spark, tables_dir))
    return recommend.recommend_products(_stored(spark, tables_dir), products)


def exact_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.exact_daily_users(_stored(spark, tables_dir))


def monthly_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity.monthly_active_users(_stored(spark, tables_dir))


# ---- load audits ---------------------------------------------------------

def duplicate_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.duplicate_event_report(_stored(spark, tables_dir))


def late_event_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.late_event_report(_stored(spark, tables_dir))


def processing_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.processing_delay_quantiles(_stored(spark, tables_dir))


def events_per_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.events_per_batch(_stored(spark, tables_dir))


def category_name_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.category_name_conflicts(_stored(spark, tables_dir))


def unknown_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.unknown_event_types(_stored(spark, tables_dir))


# ---- catalogue -----------------------------------------------------------

def _catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "product_catalog")


def load_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_src.flatten_catalog(_catalog(spark, tables_dir))


def attach_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_src.attach_product(_stored(spark, tables_dir), _catalog(spark, tables_dir))


def catalog_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_src.catalog_mismatches(_stored(spark, tables_dir), _catalog(spark, tables_dir))


# ---- ingest of raw topic messages ------------------------------------------

# Fixed parameters of the scheduled reports.
METRICS_FROM = "2026-03-28 08:00:00"
METRICS_TO = "2026-03-28 12:00:00"
RATES_FROM = "2026-03-28 08:01:00"
LATEST_AS_OF = "2026-03-28 10:00:00"
METRIC_RETENTION_AS_OF = "2026-04-12 09:00:00"
CONSUMED_UNTIL = "2026-03-20 00:00:00"
RAW_RETENTION_AS_OF = "2026-04-15 00:00:00"
SCAN_START = "2026-02-10 00:00:00"
SCAN_END = "2026-02-17 00:00:00"
SCAN_TYPES = ("product_view", "search")
SCAN_USER = "user_00000042"
BACKFILL_FIRST_DAY = "2026-02-01"
BACKFILL_LAST_DAY = "2026-02-28"


def _wire(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "wire_events")


def _metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    apply_job_conf(spark)
    return read_table(spark, tables_dir, "metric_samples")


def ingest_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the topic into the raw table (load batch 0), quarantine rejects,
    and return the raw table's 16 columns."""
    wh = Warehouse(new_work_dir(spark, "ingest"))
    classified = ingest.classify_messages(ingest.distinct_messages(_wire(spark, tables_dir)))
    # One parse feeds both tables: the slim outcome rows are kept on disk
    # (recomputed from the source if an executor is lost) for the two writes.
    done = ingest.outcomes(classified).persist(StorageLevel.DISK_ONLY)
    kept = done.where(F.col(ingest.REASON).isNull()).select(*RAW_EVENT_COLUMNS)
    rejected = done.where(F.col(ingest.REASON).isNotNull()).select(
        "topic", "partition", "offset", "payload", F.col(ingest.REASON).alias("reason"))
    try:
        run_concurrently([
            lambda: write_raw_events(kept, wh.raw, batch_id=0),
            lambda: write_rejects(rejected, wh.quarantine, batch_id=0),
        ])
    finally:
        done.unpersist()
    return read_raw_events(spark, wh.raw).select(*RAW_EVENT_COLUMNS)


def rejected_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.ingest_events(_wire(spark, tables_dir))[1]


def event_time_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.event_time_sources(_wire(spark, tables_dir))


def reject_reason_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest.reject_reason_counts(_wire(spark, tables_dir))


def tap_enriched_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each cleaned event as a JSON line to a text folder and read it back."""
    path = new_work_dir(spark, "tap") + "/lines"
    clean, _ = ingest.ingest_events(_wire(spark, tables_dir))
    ingest.tap_lines(clean).write.text(path)
    return spark.read.text(path).withColumnRenamed("value", "line")


def publish_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish stored events as keyed messages to a folder and read them back."""
    path = new_work_dir(spark, "publish") + "/messages"
    publish.write_messages(publish.publish_events(_stored(spark, tables_dir)), path)
    return spark.read.parquet(path)


def unexpected_payload_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.unexpected_payload_keys(_wire(spark, tables_dir))


def delivery_delay_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.delivery_delay_quantiles(_wire(spark, tables_dir))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.clock_skew_report(_wire(spark, tables_dir))


def key_skew_by_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.key_skew_by_partition(_wire(spark, tables_dir))


def throughput_per_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.throughput_per_minute(_wire(spark, tables_dir))


def partition_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.partition_lag(_wire(spark, tables_dir), CONSUMED_UNTIL)


def component_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return wire.component_counters(_wire(spark, tables_dir))


# ---- ingest service metrics ---------------------------------------------------

def events_received_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counter_rate(_metrics(spark, tables_dir), RECEIVED_EVENTS_METRIC,
                                   RATES_FROM, METRICS_TO)


def events_sent_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counter_rate(_metrics(spark, tables_dir), SENT_EVENTS_METRIC,
                                   RATES_FROM, METRICS_TO)


def stage_drop_ratio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.stage_drop_ratio(_metrics(spark, tables_dir), RATES_FROM, METRICS_TO)


def total_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.total_errors(_metrics(spark, tables_dir), METRICS_FROM, METRICS_TO)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.consumer_lag(_metrics(spark, tables_dir), METRICS_FROM, METRICS_TO)


def latest_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.latest_sample(_metrics(spark, tables_dir), LATEST_AS_OF)


def counter_increase_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.counter_increase_hourly(_metrics(spark, tables_dir))


def scrape_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.scrape_gaps(_metrics(spark, tables_dir))


def expire_metric_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monitoring.expire_samples(_metrics(spark, tables_dir), METRIC_RETENTION_AS_OF)


def ingest_wait_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reading.daily_waits(_wire(spark, tables_dir), read_table(spark, tables_dir, "ingest_progress"))


def ingest_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the ingest's counters and lags to a metric table and answer the four panels from it."""
    path = new_work_dir(spark, "dashboard") + "/metrics"
    messages = _wire(spark, tables_dir)
    counters = wire.counter_samples(wire.component_counters(messages), "ingest")
    lags = reading.lag_samples(reading.consumer_lags(messages, read_table(spark, tables_dir, "ingest_progress")))
    counters.unionByName(lags).write.parquet(path)
    return reading.dashboard(spark.read.parquet(path))


# ---- raw table upkeep -----------------------------------------------------------

def load_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load stored events into a new raw table by batch and read it back."""
    wh = Warehouse(new_work_dir(spark, "load"))
    return maintenance.load_raw_events(spark, _stored(spark, tables_dir), wh.raw,
                                       table=_table_name("raw_events"))


def scan_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(new_work_dir(spark, "scan"))
    write_raw_events(_stored(spark, tables_dir), wh.raw)
    return maintenance.scan_events(read_raw_events(spark, wh.raw), SCAN_START, SCAN_END,
                                   SCAN_TYPES, SCAN_USER)


def expire_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw table, apply 90-day retention to it, return what it holds."""
    wh = Warehouse(new_work_dir(spark, "expire"))
    table = _table_name("raw_events")
    maintenance.load_raw_events(spark, _stored(spark, tables_dir), wh.raw, table=table)
    kept = maintenance.expire_raw_table(spark, table, wh.raw, RAW_RETENTION_AS_OF)
    return kept.select(*LOADED_EVENT_COLUMNS)


def expiry_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return maintenance.expiry_counts(_stored(spark, tables_dir), RAW_RETENTION_AS_OF)


def cluster_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = new_work_dir(spark, "cluster") + "/raw_events"
    return maintenance.cluster_raw_table(spark, _stored(spark, tables_dir), path,
                                         table=_table_name("raw_events_clustered"))


# ---- mart upkeep -------------------------------------------------------------------

def _maintained(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    wh = Warehouse(new_work_dir(spark, label))
    maintenance.maintain_marts(_stored(spark, tables_dir), wh)
    return wh


def build_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create an empty warehouse, load events into it and create it again.

    Returns, per table as SQL readers see it, its rows before and after the
    load and how many events these rows stand for.
    """
    root = new_work_dir(spark, "warehouse")
    wh = Warehouse(root)
    run = uuid.uuid4().hex[:8]
    spaces = {"dwh": f"dwh_{run}", "marts": f"marts_{run}"}
    tables = [("dwh", "raw_events", "1"), ("marts", marts.DAILY_SUMMARY_NAME, "event_count"),
              *[("marts", mart.name, " + ".join(m for m, _ in mart.counts)) for mart in marts.SUMMED_MARTS]]

    def contents(rows: str) -> DataFrame:
        return reduce(DataFrame.unionByName, [spark.sql(
            f"SELECT '{space}' AS namespace, '{name}' AS table_name, count(*) AS {rows}, "
            f"CAST(coalesce(sum({counted}), 0) AS BIGINT) AS events FROM {spaces[space]}.{name}")
            for space, name, counted in tables])

    sql.create_warehouse(spark, wh, spaces["dwh"], spaces["marts"])
    before = f"{root}/rows_before"
    contents("rows_before").drop("events").write.parquet(before)
    stored = _stored(spark, tables_dir)
    write_raw_events(stored, wh.raw)
    maintenance.maintain_marts(stored, wh)
    sql.create_warehouse(spark, wh, spaces["dwh"], spaces["marts"])
    return (spark.read.parquet(before).join(contents("rows_after"), ["namespace", "table_name"])
            .select("namespace", "table_name", "rows_before", "rows_after", "events"))


def maintain_warehouse_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month-end runs of a new warehouse, one for each month of loads."""
    wh = Warehouse(new_work_dir(spark, "months"))
    return maintenance.run_months(spark, _stored(spark, tables_dir), wh, _table_name("raw_events"))


def deduplicate_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw table and the marts, then keep each event once."""
    wh = Warehouse(new_work_dir(spark, "repair"))
    stored = _stored(spark, tables_dir)
    write_raw_events(stored, wh.raw)
    maintenance.maintain_marts(stored, wh)
    return maintenance.deduplicate_raw_table(spark, wh, f"{wh.root}/repaired").select(*LOADED_EVENT_COLUMNS)


def remove_crawler_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the raw table and the marts, then take crawlers out of both."""
    wh = Warehouse(new_work_dir(spark, "crawlers"))
    stored = _stored(spark, tables_dir)
    write_raw_events(stored, wh.raw)
    maintenance.maintain_marts(stored, wh)
    return repair.remove_crawler_traffic(spark, wh)


def build_sales_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the tables of sales and products, and answer daily product sales from them."""
    root = new_work_dir(spark, "sales")
    sales.load_sales(spark, _stored(spark, tables_dir), f"{root}/sales")
    sold = sales.read_sales(spark, f"{root}/sales")
    sales.sold_products(sold, _catalog(spark, tables_dir)).write.parquet(f"{root}/products")
    return sales.sales_by_product(sold, spark.read.parquet(f"{root}/products"))


def score_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.score_buyers(_stored(spark, tables_dir))


def maintain_marts_incremental(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _maintained(spark, tables_dir, "marts")
    return read_mart(spark, wh, marts.CONVERSION_FUNNEL.name)


def mart_fragmentation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Maintain the marts batch by batch, then report how fragmented they are."""
    return maintenance.mart_fragmentation(spark, _maintained(spark, tables_dir, "fragments"))


def compact_category_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _maintained(spark, tables_dir, "compact")
    return maintenance.compact_mart(spark, wh, marts.CATEGORY_STATS.name)


def compact_brand_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _maintained(spark, tables_dir, "compact")
    return maintenance.compact_mart(spark, wh, marts.BRAND_STATS.name)


def compact_conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _maintained(spark, tables_dir, "compact")
    return maintenance.compact_mart(spark, wh, marts.CONVERSION_FUNNEL.name)


def compact_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = _maintained(spark, tables_dir, "compact")
    return maintenance.compact_mart(spark, wh, marts.DAILY_SUMMARY_NAME)


def backfill_marts(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = Warehouse(new_work_dir(spark, "backfill"))
    return maintenance.backfill_marts(spark, _stored(spark, tables_dir), wh,
                                      BACKFILL_FIRST_DAY, BACKFILL_LAST_DAY)


def _table_name(base: str) -> str:
    return f"dwh.{base}_{uuid.uuid4().hex[:8]}"
