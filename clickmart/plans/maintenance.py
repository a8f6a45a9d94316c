"""Warehouse maintenance: loads, scans, retention, layout, mart upkeep.

Tables are changed a day at a time (see ``sources/day_table``), so a step that
fails can be run again.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions import event_date, month_start
from clickmart.operators import marts
from clickmart.schemas import LOADED_EVENT_COLUMNS, RAW_EVENT_COLUMNS
from clickmart.sources.day_table import BATCH_ID, days_of, remove_rows, replace_days
from clickmart.sources.warehouse import (
    MART_DAY, MART_NAMES, RAW_DAY, RAW_SORT_KEYS, Warehouse, compact_rows, mart_partials, read_mart,
    read_mart_rows, read_merged_batches, read_raw_events, register_raw_table, run_concurrently, write_mart_partials,
    write_raw_events,
)

# The view property that says how far back a raw table reaches.
KEPT_AFTER = "events.kept_after"


def _ts(value: datetime | str) -> Column:
    return F.to_timestamp(F.lit(value)) if isinstance(value, str) else F.lit(value)


def _as_datetime(value: datetime | str) -> datetime:
    return value if isinstance(value, datetime) else datetime.fromisoformat(value)


# ---- load and scan ---------------------------------------------------------

def load_raw_events(spark: SparkSession, events: DataFrame, raw_path: str,
                    table: str | None = None) -> DataFrame:
    """Write loaded rows (with ``batch_id``) to the raw table and read it back.

    Rows land in their event day's folder; writing a batch again replaces
    that batch's rows.  With ``table`` the raw table is also registered for SQL
    readers, and events that its retention has removed before stay out.
    """
    if table:
        register_raw_table(spark, table, raw_path)
        kept_after = _kept_after(spark, table)
        if kept_after:
            events = events.where(F.date_trunc("second", "timestamp") > F.lit(kept_after))
    write_raw_events(events, raw_path)
    return read_raw_events(spark, raw_path)


def _kept_after(spark: SparkSession, table: str) -> datetime | None:
    limits = [r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r["key"] == KEPT_AFTER]
    return datetime.fromisoformat(limits[0]) if limits else None


def scan_events(raw: DataFrame, start: datetime | str, end: datetime | str,
                event_types: list[str] | tuple[str, ...] | None = None,
                user_id: str | None = None) -> DataFrame:
    """Raw rows with start <= timestamp < end, optionally of given types and one user.

    The range is also stated on the ``event_date`` partition column, which is
    what lets Spark skip every day folder outside it; the type and user
    conditions are pushed to the Parquet reader.
    """
    lo, hi = _as_datetime(start), _as_datetime(end)
    last_day = (hi - timedelta(microseconds=1)).date()
    cond = ((F.col("event_date") >= F.lit(lo.date())) & (F.col("event_date") <= F.lit(last_day))
            & (F.col("timestamp") >= _ts(start)) & (F.col("timestamp") < _ts(end)))
    if event_types:
        cond = cond & F.col("event_type").isin(*event_types)
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    return raw.where(cond).select(*LOADED_EVENT_COLUMNS)


# ---- retention ---------------------------------------------------------------

def retained(ts: str = "timestamp", as_of: datetime | str = None, days: int = 90) -> Column:
    """True for rows still inside retention: whole-second event time + days > as_of."""
    return F.date_trunc("second", F.col(ts)) + F.expr(f"INTERVAL {days} DAYS") > _ts(as_of)


def apply_retention(events: DataFrame, as_of: datetime | str, days: int = 90,
                    ts: str = "timestamp") -> DataFrame:
    """Rows that survive retention as of ``as_of`` (load time plays no part)."""
    return events.where(retained(ts, as_of, days))


def expiry_counts(events: DataFrame, as_of: datetime | str, days: int = 90) -> DataFrame:
    """Per event day: rows held and rows retention would remove as of ``as_of``."""
    return events.groupBy(event_date().alias("event_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(~retained("timestamp", as_of, days)).alias("expiring"))


def expire_raw_table(spark: SparkSession, table: str, path: str, as_of: datetime | str,
                     days: int = 90) -> DataFrame:
    """Apply retention to the raw table at ``path``, registered as ``table``.

    Days wholly before the limit are emptied and the day it falls on is written
    again with what remains.  The limit is kept as a property of the table and
    never moves back, so older events stay gone when they are loaded again.
    Marts are not touched: their totals keep expired days.  Returns what the
    table holds.
    """
    limit = _as_datetime(as_of) - timedelta(days=days)
    if limit.tzinfo is None:
        limit = limit.replace(tzinfo=timezone.utc)
    limit = max(limit, _kept_after(spark, table) or limit)
    spark.sql(f"ALTER VIEW {table} SET TBLPROPERTIES ('{KEPT_AFTER}' = '{limit.isoformat()}')")
    old = (F.col(RAW_DAY) <= F.lit(limit.date())) & (F.date_trunc("second", "timestamp") <= F.lit(limit))
    remove_rows(read_raw_events(spark, path), path, RAW_DAY, lambda rows: rows.where(old), lambda rows: rows.where(~old), RAW_SORT_KEYS)
    return spark.table(table)


# ---- layout ------------------------------------------------------------------

def cluster_raw_table(spark: SparkSession, events: DataFrame, new_path: str,
                      table: str | None = None) -> DataFrame:
    """Rewrite raw rows in storage order: one folder per event day, files sorted
    by event type, user and time.

    Range partitioning on the full key spreads a heavy day over several tasks
    (and files) instead of one, and keeps each file's key range disjoint for
    row-group skipping.  The copy is written to a new location; readers are
    switched to it (``table`` re-pointed) only after the write has completed.
    """
    keys = [RAW_DAY, *RAW_SORT_KEYS]
    rows = events.select(*LOADED_EVENT_COLUMNS).withColumn(RAW_DAY, event_date())
    rows.repartitionByRange(*keys).sortWithinPartitions(*keys).write.partitionBy(RAW_DAY).parquet(new_path)
    if table:
        register_raw_table(spark, table, new_path, replace=True)
        return spark.table(table)
    return read_raw_events(spark, new_path)


# ---- repair --------------------------------------------------------------------

def first_loads(events: DataFrame) -> DataFrame:
    """Each event once: of the rows that share an ``event_id`` the first loaded.

    The first is the one with the smallest ``processed_at``, then the smallest
    ``batch_id``, then the smallest row by its other columns in table order,
    nulls last.  Rows without an id (``''``) are different events and all stay.
    An id shared by very many rows is reduced within each task first.
    """
    others = [c for c in RAW_EVENT_COLUMNS if c not in ("event_id", "processed_at")]
    order = F.struct("processed_at", BATCH_ID, *[F.struct(F.col(c).isNull().alias("none"), F.col(c).alias("value")).alias(c) for c in others])
    first = events.where(F.col("event_id") != "").groupBy("event_id").agg(F.min(order).alias("row"))
    first = first.select(*[F.col("event_id") if c == "event_id" else F.col(f"row.{c}.value").alias(c) if c in others else F.col(f"row.{c}").alias(c)
                           for c in LOADED_EVENT_COLUMNS])
    return first.unionByName(events.where(F.col("event_id") == "").select(*LOADED_EVENT_COLUMNS))


def deduplicate_raw_table(spark: SparkSession, wh: Warehouse, copy_path: str) -> DataFrame:
    """Keep each event of the raw table once and rebuild the marts from what remains.

    The repaired rows are written to ``copy_path`` first; once that is complete,
    it replaces the table's days, so a failure at any point loses nothing and the
    repair can be run again.  Days that retention has removed keep their totals.
    """
    raw = read_raw_events(spark, wh.raw)
    days = days_of(raw, RAW_DAY)
    repaired = cluster_raw_table(spark, first_loads(raw), copy_path)
    replace_days(repaired, wh.raw, RAW_DAY, days, RAW_SORT_KEYS)
    if days:
        rebuild_marts(spark, repaired, wh, days[0], days[-1])
    return read_raw_events(spark, wh.raw)


# ---- marts ---------------------------------------------------------------------

def maintain_marts(events: DataFrame, wh: Warehouse) -> None:
    """Aggregate each load batch's rows into partial rows of all four marts.

    Grouping by ``batch_id`` computes every batch's partials from that
    batch's rows alone (late events go to their own day or hour), all in one
    distributed job per mart.  Each batch's partials replace any earlier
    write of the same batch.
    """
    batches = events.select(BATCH_ID).distinct().persist()
    try:
        write_mart_partials(mart_partials(events), wh, batches)
    finally:
        batches.unpersist()


def compact_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """Merge a mart's partial rows into one stored row per key and return the mart.

    Batches that come later, or are written again, add partial rows until the
    next compaction.
    """
    compact_rows(spark, wh, name)
    return read_mart(spark, wh, name)


def rebuild_marts(spark: SparkSession, events: DataFrame, wh: Warehouse, first_day: date, last_day: date) -> None:
    """Let all four marts hold for [first_day, last_day] exactly what ``events`` give for these days."""
    in_range = events.where((F.col("timestamp") >= _ts(first_day.isoformat()))
                            & (F.col("timestamp") < _ts((last_day + timedelta(days=1)).isoformat())))

    def rebuild(name: str, rows: DataFrame) -> None:
        inside = F.col(MART_DAY).between(F.lit(first_day), F.lit(last_day))
        held = read_merged_batches(spark, wh, name)
        merged_days = days_of(held.where(inside), MART_DAY)
        if merged_days:
            replace_days(held.limit(0), wh.merged_batches(name), MART_DAY, merged_days)
        replace_days(rows, wh.mart(name), MART_DAY, days_of(read_mart_rows(spark, wh, name).where(inside), MART_DAY))

    run_concurrently([lambda n=name, r=rows: rebuild(n, r) for name, rows in mart_partials(in_range).items()])


def backfill_marts(spark: SparkSession, events: DataFrame, wh: Warehouse,
                   first_day: date | str, last_day: date | str) -> DataFrame:
    """Replace the content of all four marts for [first_day, last_day] by what
    ``events`` (raw rows with their ``batch_id``) give for those days.

    Only the storage of these days is written, so running it twice gives the
    same marts, and a day without events becomes empty.  Returns, per (mart,
    day), the merged rows and the raw rows each mart grouped.
    """
    lo = first_day if isinstance(first_day, date) else date.fromisoformat(first_day)
    hi = last_day if isinstance(last_day, date) else date.fromisoformat(last_day)
    rebuild_marts(spark, events, wh, lo, hi)
    d = event_date()
    # The range on the time itself is what reaches the file reader.
    in_range = events.where((F.col("timestamp") >= _ts(lo.isoformat())) & (
        F.col("timestamp") < _ts((hi + timedelta(days=1)).isoformat())))
    raw_counts = in_range.groupBy(d.alias("event_date")).agg(
        F.count(F.lit(1)).alias("all_rows"),
        F.count_if(F.col("category_id").isNotNull()).alias("category_rows"),
        F.count_if(F.col("brand").isNotNull()).alias("brand_rows"))
    grouped = {marts.DAILY_SUMMARY_NAME: "all_rows", marts.CONVERSION_FUNNEL.name: "all_rows",
               marts.CATEGORY_STATS.name: "category_rows", marts.BRAND_STATS.name: "brand_rows"}
    parts = []
    for name in MART_NAMES:
        day = F.to_date("event_hour") if name == marts.CONVERSION_FUNNEL.name else F.col("event_date")
        per_day = (read_mart(spark, wh, name).where(day.between(F.lit(lo), F.lit(hi)))
                   .groupBy(day.alias("event_date")).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(per_day.join(raw_counts.select("event_date", F.col(grouped[name]).alias("events")), "event_date", "left")
                     .select(F.lit(name).alias("mart"), "event_date", "rows",
                             F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events")))
    return reduce(DataFrame.unionByName, parts)


# ---- month end -------------------------------------------------------------------

def run_month(spark: SparkSession, events: DataFrame, wh: Warehouse, table: str, month: date) -> dict:
    """Load the events processed in ``month``, update and compact the marts, expire old raw events.

    The month is one load batch, so running it again changes nothing, and later
    months stay as they are.  Returns the month's figures.
    """
    following = (month.replace(day=28) + timedelta(days=4)).replace(day=1)
    own = F.lit(month.year * 100 + month.month).cast("bigint")
    batch = events.where(month_start("processed_at") == F.lit(month)).withColumn(BATCH_ID, own)
    before = read_raw_events(spark, wh.raw).where(F.col(BATCH_ID) != own).count()
    loaded = batch.count()
    load_raw_events(spark, batch, wh.raw, table)
    maintain_marts(batch, wh)
    run_concurrently([lambda n=name: compact_rows(spark, wh, n) for name in MART_NAMES])
    held = expire_raw_table(spark, table, wh.raw, following.isoformat()).count()
    activity = read_mart(spark, wh, marts.DAILY_SUMMARY_NAME).agg(F.sum("event_count")).first()[0]
    revenue = read_mart(spark, wh, marts.CATEGORY_STATS.name).agg(F.sum("total_revenue")).first()[0]
    return {"month": month, "loaded": loaded, "expired": before + loaded - held, "raw_rows": held,
            "mart_events": activity or 0, "mart_revenue": revenue or 0.0}


def run_months(spark: SparkSession, events: DataFrame, wh: Warehouse, table: str) -> DataFrame:
    """:func:`run_month` for every month from the first load to the last, one figure row each."""
    first, last = events.agg(month_start(F.min("processed_at")), month_start(F.max("processed_at"))).first()
    done = []
    while first and first <= last:
        done.append(run_month(spark, events, wh, table, first))
        first = (first.replace(day=28) + timedelta(days=4)).replace(day=1)
    return spark.createDataFrame(done, "month date, loaded bigint, expired bigint, raw_rows bigint, mart_events bigint, mart_revenue double")


def mart_fragmentation(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per mart and storage period: partial rows not compacted yet, batches that
    wrote them, and rows after merging; a high ratio says compaction will pay."""
    out = None
    for name in MART_NAMES:
        hourly = name == marts.CONVERSION_FUNNEL.name
        bucket = F.to_date("event_hour") if hourly else F.trunc("event_date", "month")
        partials = read_mart_rows(spark, wh, name).where(F.col(BATCH_ID).isNotNull()).withColumn("period_start", bucket)
        per = partials.groupBy("period_start").agg(
            F.count(F.lit(1)).alias("partial_rows"), F.count_distinct(BATCH_ID).alias("batches"))
        merged = (read_mart(spark, wh, name).withColumn("period_start", bucket)
                  .groupBy("period_start").agg(F.count(F.lit(1)).alias("merged_rows")))
        rows = (per.join(merged, "period_start", "left")
                .select(F.lit(name).alias("mart"), "period_start", "partial_rows", "batches",
                        F.coalesce(F.col("merged_rows"), F.lit(0)).alias("merged_rows")))
        out = rows if out is None else out.unionByName(rows)
    return out.withColumn("rows_per_merged_row",
                          F.when(F.col("merged_rows") > 0, F.col("partial_rows") / F.col("merged_rows")))


EXPIRE_RAW_EVENTS_SQL = """
SELECT * FROM stored_events
WHERE date_trunc('second', "timestamp") + INTERVAL 90 DAY > TIMESTAMPTZ '2026-04-15 00:00:00+00'
"""

EXPIRY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE NOT (date_trunc('second', "timestamp") + INTERVAL 90 DAY
                                        > TIMESTAMPTZ '2026-04-15 00:00:00+00')) AS BIGINT) AS expiring
FROM stored_events GROUP BY 1
"""

SCAN_EVENTS_SQL = """
SELECT * FROM stored_events
WHERE "timestamp" >= TIMESTAMPTZ '2026-02-10 00:00:00+00' AND "timestamp" < TIMESTAMPTZ '2026-02-17 00:00:00+00'
  AND event_type IN ('product_view', 'search') AND user_id = 'user_00000042'
"""

LOADED_TABLE_SQL = """
SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS event_date FROM stored_events
"""

BACKFILL_MARTS_SQL = """
WITH e AS (
  SELECT *, CAST(timezone('UTC', "timestamp") AS DATE) AS d FROM stored_events
  WHERE CAST(timezone('UTC', "timestamp") AS DATE) BETWEEN DATE '2026-02-01' AND DATE '2026-02-28'),
summary AS (SELECT d, count(DISTINCT (event_type, device)) AS n FROM e GROUP BY d),
cat AS (
  SELECT d, count(*) AS n FROM (
    SELECT d, category_id,
           count(*) FILTER (WHERE event_type IN ('product_view', 'add_to_cart', 'checkout')) AS c,
           coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS rev
    FROM e WHERE category_id IS NOT NULL GROUP BY d, category_id) WHERE c > 0 OR rev <> 0 GROUP BY d),
brand AS (
  SELECT d, count(*) AS n FROM (
    SELECT d, brand,
           count(*) FILTER (WHERE event_type IN ('product_view', 'add_to_cart', 'checkout')) AS c,
           coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS rev
    FROM e WHERE brand IS NOT NULL GROUP BY d, brand) WHERE c > 0 OR rev <> 0 GROUP BY d),
funnel AS (
  SELECT d, count(*) AS n FROM (
    SELECT d, date_trunc('hour', timezone('UTC', "timestamp")) AS h,
           count(*) FILTER (WHERE event_type IN ('page_view', 'product_view', 'add_to_cart', 'checkout')) AS c
    FROM e GROUP BY d, h) WHERE c > 0 GROUP BY d),
raw AS (SELECT d, count(*) AS all_rows, count(category_id) AS cat_rows, count(brand) AS brand_rows
        FROM e GROUP BY d)
SELECT 'daily_events_summary' AS mart, s.d AS event_date, CAST(s.n AS BIGINT) AS rows,
       CAST(r.all_rows AS BIGINT) AS events FROM summary s JOIN raw r USING (d)
UNION ALL SELECT 'category_stats', c.d, CAST(c.n AS BIGINT), CAST(r.cat_rows AS BIGINT) FROM cat c JOIN raw r USING (d)
UNION ALL SELECT 'brand_stats', b.d, CAST(b.n AS BIGINT), CAST(r.brand_rows AS BIGINT) FROM brand b JOIN raw r USING (d)
UNION ALL SELECT 'conversion_funnel', f.d, CAST(f.n AS BIGINT), CAST(r.all_rows AS BIGINT) FROM funnel f JOIN raw r USING (d)
"""
