"""The four marts, each described once.

A mart is a grouping of raw events into time buckets plus optional
dimensions, with conditional counts (and, for product marts, checkout revenue
and a display label).  From one description we derive:

* the batch query over raw events (``build_mart``),
* per-load-batch partial rows (``build_mart(..., by=("batch_id",))``), which
  is how the marts are maintained incrementally, and
* the merge that collapses partial rows (``merge_mart``).

The daily activity mart also keeps a mergeable distinct-user state per row
and has its own build and merge functions.

Aggregations are plain ``groupBy().agg()`` calls, so Spark aggregates each
partition before the shuffle (map-side combine) and a hot key costs no more
than one partial row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions import (
    count_where, event_date, hour_start, pick_label, sum_where, users_estimate,
    users_state, users_union,
)


@dataclass(frozen=True)
class MartSpec:
    name: str
    bucket: str                      # "event_date" or "event_hour"
    dims: tuple[str, ...]            # grouping dimensions after the bucket
    counts: tuple[tuple[str, str], ...]  # (measure, event_type counted exactly)
    revenue: str | None = None       # checkout revenue measure, if any
    present: str | None = None       # rows need this column non-NULL
    label: str | None = None         # display label picked per group
    period: str = "month"            # partition of stored partial rows

    @property
    def keys(self) -> tuple[str, ...]:
        return (self.bucket,) + self.dims

    @property
    def measures(self) -> tuple[str, ...]:
        names = tuple(m for m, _ in self.counts)
        return names + ((self.revenue,) if self.revenue else ())

    @property
    def columns(self) -> tuple[str, ...]:
        label = (self.label,) if self.label else ()
        return self.keys + label + self.measures


_PRODUCT_COUNTS = (("views_count", "product_view"), ("cart_adds", "add_to_cart"),
                   ("purchases", "checkout"))

CATEGORY_STATS = MartSpec(
    name="category_stats", bucket="event_date", dims=("category_id",),
    counts=_PRODUCT_COUNTS, revenue="total_revenue", present="category_id",
    label="category_name")

BRAND_STATS = MartSpec(
    name="brand_stats", bucket="event_date", dims=("brand",),
    counts=_PRODUCT_COUNTS, revenue="total_revenue", present="brand")

CONVERSION_FUNNEL = MartSpec(
    name="conversion_funnel", bucket="event_hour", dims=(),
    counts=(("page_views", "page_view"), ("product_views", "product_view"),
            ("add_to_cart", "add_to_cart"), ("checkouts", "checkout")),
    period="day")

SUMMED_MARTS = (CATEGORY_STATS, BRAND_STATS, CONVERSION_FUNNEL)

DAILY_SUMMARY_KEYS = ("event_date", "event_type", "device")
DAILY_SUMMARY_NAME = "daily_events_summary"
USERS_STATE = "users_state"


def _bucket_expr(bucket: str) -> Column:
    return event_date() if bucket == "event_date" else hour_start()


def _measure_aggs(spec: MartSpec) -> list[Column]:
    aggs = [count_where(F.col("event_type") == F.lit(t)).alias(m) for m, t in spec.counts]
    if spec.revenue:
        aggs.append(sum_where("price", F.col("event_type") == F.lit("checkout"))
                    .alias(spec.revenue))
    return aggs


def _sum_aggs(spec: MartSpec) -> list[Column]:
    aggs = [F.sum(m).cast("bigint").alias(m) for m, _ in spec.counts]
    if spec.revenue:
        aggs.append(F.sum(spec.revenue).cast("double").alias(spec.revenue))
    return aggs


def build_mart(events: DataFrame, spec: MartSpec, by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate raw events into mart rows, grouped additionally by ``by``.

    With ``by=()`` this is the mart over all given events; with
    ``by=("batch_id",)`` it yields each load batch's partial rows in one job.
    All-zero rows are kept.  The label stays NULL when a group has none; use
    ``finish_mart`` for the final '' substitution.
    """
    rows = events
    if spec.present:
        rows = rows.where(F.col(spec.present).isNotNull())
    rows = rows.withColumn(spec.bucket, _bucket_expr(spec.bucket))
    group = list(by) + list(spec.keys)
    if not spec.label:
        return rows.groupBy(*group).agg(*_measure_aggs(spec)).select(*by, *spec.columns)
    # A string min would force a sort-based aggregate over every event.  Group
    # by the label too (hash aggregate, fixed-width buffers), then pick the
    # label over the already tiny result.
    per_label = rows.groupBy(*group, spec.label).agg(*_measure_aggs(spec))
    return (per_label.groupBy(*group)
            .agg(pick_label(spec.label).alias(spec.label), *_sum_aggs(spec))
            .select(*by, *spec.columns))


def merge_mart(partials: DataFrame, spec: MartSpec, drop_zero_rows: bool = True) -> DataFrame:
    """Collapse partial rows to one row per key by summing the measures.

    Rows whose measures are all zero are dropped, as a summing table would.
    Merging already merged rows changes nothing.
    """
    aggs = _sum_aggs(spec)
    if spec.label:
        aggs = [pick_label(F.col(spec.label)).alias(spec.label)] + aggs
    merged = partials.groupBy(*spec.keys).agg(*aggs)
    if drop_zero_rows:
        nonzero = None
        for m in spec.measures:
            cond = F.col(m) != 0
            nonzero = cond if nonzero is None else (nonzero | cond)
        merged = merged.where(nonzero)
    return merged.select(*spec.columns)


def finish_mart(mart: DataFrame, spec: MartSpec) -> DataFrame:
    """Final output form: a missing label becomes ''."""
    if not spec.label:
        return mart.select(*spec.columns)
    return mart.withColumn(spec.label, F.coalesce(F.col(spec.label), F.lit(""))) \
        .select(*spec.columns)


def daily_summary_states(events: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Daily activity rows with a storable distinct-user state per group."""
    return (events.withColumn("event_date", event_date())
            .groupBy(*by, *DAILY_SUMMARY_KEYS)
            .agg(F.count(F.lit(1)).alias("event_count"), users_state("user_id").alias(USERS_STATE))
            .select(*by, *DAILY_SUMMARY_KEYS, "event_count", USERS_STATE))


def merge_daily_summary(partials: DataFrame) -> DataFrame:
    """Add event counts and union distinct-user states per key."""
    return (partials.groupBy(*DAILY_SUMMARY_KEYS)
            .agg(F.sum("event_count").cast("bigint").alias("event_count"),
                 users_union(USERS_STATE).alias(USERS_STATE)))


def estimate_daily_summary(states: DataFrame) -> DataFrame:
    """Turn distinct-user states into counts for reading."""
    return states.select(*DAILY_SUMMARY_KEYS, "event_count",
                         users_estimate(USERS_STATE).alias("unique_users"))


def daily_events_summary(events: DataFrame) -> DataFrame:
    """Events and distinct users per UTC day, event type and device."""
    return estimate_daily_summary(daily_summary_states(events))


def category_stats(events: DataFrame) -> DataFrame:
    """Daily product views, cart adds, purchases and revenue per category."""
    return finish_mart(build_mart(events, CATEGORY_STATS), CATEGORY_STATS)


def brand_stats(events: DataFrame) -> DataFrame:
    """Daily product views, cart adds, purchases and revenue per brand."""
    return finish_mart(build_mart(events, BRAND_STATS), BRAND_STATS)


def conversion_funnel(events: DataFrame) -> DataFrame:
    """Page views, product views, cart adds and checkouts per UTC hour."""
    return build_mart(events, CONVERSION_FUNNEL)


def unique_users_rollup(states: DataFrame, keys: tuple[str, ...] = ("event_date",),
                        out: str = "users") -> DataFrame:
    """Distinct users at a coarser grain, answered from stored states alone."""
    return (states.groupBy(*keys).agg(users_union(USERS_STATE).alias("_u"))
            .select(*keys, users_estimate("_u").alias(out)))


# The marts stated in DuckDB SQL over a ``stored_events`` view, for tests.
DAILY_EVENTS_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, event_type, device,
       CAST(count(*) AS BIGINT) AS event_count, CAST(count(DISTINCT user_id) AS DOUBLE) AS unique_users
FROM stored_events GROUP BY 1, 2, 3
"""

CATEGORY_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, category_id,
       coalesce(min(category_name), '') AS category_name,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS views_count,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS purchases,
       CAST(coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS DOUBLE) AS total_revenue
FROM stored_events WHERE category_id IS NOT NULL GROUP BY 1, 2
"""

BRAND_STATS_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date, brand,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS views_count,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS cart_adds,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS purchases,
       CAST(coalesce(sum(coalesce(price, 0)) FILTER (WHERE event_type = 'checkout'), 0) AS DOUBLE) AS total_revenue
FROM stored_events WHERE brand IS NOT NULL GROUP BY 1, 2
"""

CONVERSION_FUNNEL_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS event_hour,
       CAST(count(*) FILTER (WHERE event_type = 'page_view') AS BIGINT) AS page_views,
       CAST(count(*) FILTER (WHERE event_type = 'product_view') AS BIGINT) AS product_views,
       CAST(count(*) FILTER (WHERE event_type = 'add_to_cart') AS BIGINT) AS add_to_cart,
       CAST(count(*) FILTER (WHERE event_type = 'checkout') AS BIGINT) AS checkouts
FROM stored_events GROUP BY 1
"""

UNIQUE_USERS_ROLLUP_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS event_date,
       CAST(count(DISTINCT user_id) AS DOUBLE) AS users
FROM stored_events GROUP BY 1
"""

# Merged (compacted) marts drop rows whose measures are all zero.
MERGED_CATEGORY_STATS_SQL = f"""
SELECT * FROM ({CATEGORY_STATS_SQL})
WHERE views_count <> 0 OR cart_adds <> 0 OR purchases <> 0 OR total_revenue <> 0
"""

MERGED_BRAND_STATS_SQL = f"""
SELECT * FROM ({BRAND_STATS_SQL})
WHERE views_count <> 0 OR cart_adds <> 0 OR purchases <> 0 OR total_revenue <> 0
"""

MERGED_CONVERSION_FUNNEL_SQL = f"""
SELECT * FROM ({CONVERSION_FUNNEL_SQL})
WHERE page_views <> 0 OR product_views <> 0 OR add_to_cart <> 0 OR checkouts <> 0
"""
