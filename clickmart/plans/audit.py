"""Data-quality and load audits over the raw event table.

These find what the ingest rules let through on purpose (late loads, repeated
loads, unknown event types, conflicting labels) so a data team can see it.
The ``*_SQL`` constants state the results in DuckDB SQL over ``stored_events``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions import event_date, seconds_between
from clickmart.schemas import KNOWN_EVENT_TYPES, LOADED_EVENT_COLUMNS


def row_digest(columns: tuple[str, ...] | list[str]):
    """SHA-256 of a row's full content, NULLs included, microseconds kept.

    Lets whole-row comparisons shuffle 32 bytes instead of the row.
    """
    body = F.to_json(F.struct(*[F.col(c) for c in columns]),
                     {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"})
    return F.sha2(body, 256)


def duplicate_event_report(events: DataFrame) -> DataFrame:
    """Event ids stored more than once: rows, distinct loads, exact copies, load span."""
    slim = events.select("event_id", "processed_at",
                         row_digest(LOADED_EVENT_COLUMNS).alias("digest"))
    # Two aggregations, each combined map-side: exact copies collapse before
    # the first shuffle, and an event id shared by very many rows (such as '')
    # is spread over tasks by its row digests, then merged as partial counts.
    per_row = slim.groupBy("event_id", "processed_at", "digest").agg(F.count(F.lit(1)).alias("n"))
    return (per_row.groupBy("event_id")
            .agg(F.sum("n").cast("bigint").alias("rows"),
                 F.count_distinct("processed_at").alias("loads"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.min("processed_at").alias("first_load"),
                 F.max("processed_at").alias("last_load"))
            .where(F.col("rows") > 1)
            .select("event_id", "rows", "loads",
                    (F.col("rows") - F.col("distinct_rows")).alias("exact_copies"),
                    "first_load", "last_load"))


DUPLICATE_EVENT_REPORT_SQL = """
SELECT event_id, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT processed_at) AS BIGINT) AS loads,
       CAST(count(*) - count(DISTINCT (event_id, event_type, "timestamp", user_id, session_id,
            product_id, product_name, category_id, category_name, brand, price, url, referrer,
            search_query, device, processed_at, batch_id)) AS BIGINT) AS exact_copies,
       min(processed_at) AS first_load, max(processed_at) AS last_load
FROM stored_events GROUP BY event_id HAVING count(*) > 1
"""


def late_event_report(events: DataFrame) -> DataFrame:
    """Per event day: rows, rows loaded after the day ended, a week late, worst delay."""
    d = event_date()
    next_midnight = F.to_timestamp(F.date_add(d, 1))
    return (events.groupBy(d.alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_if(F.col("processed_at") >= next_midnight).alias("late"),
                 F.count_if(F.col("processed_at") >= F.col("timestamp") + F.expr("INTERVAL 7 DAYS"))
                 .alias("very_late"),
                 F.max(seconds_between("processed_at", "timestamp")).alias("max_delay_s")))


LATE_EVENT_REPORT_SQL = """
WITH e AS (SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS d, "timestamp" AS ts, processed_at
           FROM stored_events)
SELECT d AS event_date, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE processed_at >= timezone('UTC', CAST(d + 1 AS TIMESTAMP))) AS BIGINT) AS late,
       CAST(count(*) FILTER (WHERE processed_at >= ts + INTERVAL 7 DAY) AS BIGINT) AS very_late,
       max(epoch(processed_at) - epoch(ts)) AS max_delay_s
FROM e GROUP BY d
"""


def processing_delay_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event day: approximate p50, p95 and p99 of load delay in seconds.

    ``percentile_approx`` keeps a bounded summary per group and merges
    partial summaries, so a heavy day costs no more memory than a light one;
    its rank error is at most n / accuracy.
    """
    q = F.percentile_approx(seconds_between("processed_at", "timestamp"),
                            [0.5, 0.95, 0.99], accuracy)
    return (events.groupBy(event_date().alias("event_date")).agg(q.alias("q"))
            .select("event_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def events_per_batch(events: DataFrame) -> DataFrame:
    """Load audit: rows, load-time span, event-time span and event days per batch."""
    return events.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("processed_at").alias("first_processed"), F.max("processed_at").alias("last_processed"),
        F.min("timestamp").alias("oldest_event"), F.max("timestamp").alias("newest_event"),
        F.count_distinct(event_date()).alias("event_days"))


EVENTS_PER_BATCH_SQL = """
SELECT batch_id, CAST(count(*) AS BIGINT) AS rows, min(processed_at) AS first_processed,
       max(processed_at) AS last_processed, min("timestamp") AS oldest_event,
       max("timestamp") AS newest_event,
       CAST(count(DISTINCT CAST(timezone('UTC', "timestamp") AS DATE)) AS BIGINT) AS event_days
FROM stored_events GROUP BY batch_id
"""


def category_name_conflicts(events: DataFrame) -> DataFrame:
    """Category ids stored with two or more distinct display names."""
    return (events.where(F.col("category_id").isNotNull() & F.col("category_name").isNotNull())
            .groupBy("category_id")
            .agg(F.array_sort(F.collect_set("category_name")).alias("names"),
                 F.count(F.lit(1)).alias("rows"))
            .where(F.size("names") >= 2))


CATEGORY_NAME_CONFLICTS_SQL = """
SELECT category_id, list_sort(list(DISTINCT category_name)) AS names, CAST(count(*) AS BIGINT) AS rows
FROM stored_events WHERE category_id IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_id HAVING count(DISTINCT category_name) >= 2
"""


def unknown_event_types(events: DataFrame) -> DataFrame:
    """Event types outside the shop's seven, with volume and first/last time."""
    return (events.where(~F.col("event_type").isin(*KNOWN_EVENT_TYPES))
            .groupBy("event_type")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("timestamp").alias("first_seen"),
                 F.max("timestamp").alias("last_seen")))


UNKNOWN_EVENT_TYPES_SQL = """
SELECT event_type, CAST(count(*) AS BIGINT) AS rows, min("timestamp") AS first_seen,
       max("timestamp") AS last_seen
FROM stored_events
WHERE event_type NOT IN ('page_view', 'product_view', 'add_to_cart', 'add_to_wishlist',
                         'remove_from_cart', 'checkout', 'search')
GROUP BY event_type
"""
