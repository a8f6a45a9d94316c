"""Queries over the ingest service's scraped metric samples.

Samples are ``(metric, component_id, ..., host, kafka_partition, ts, value)``
rows scraped every 15 s.  Counters only grow, except that a restart resets
them to zero; gauges move freely.  Samples repeated at the same ``ts`` count
once.

Time-range evaluation explodes each sample into the few evaluation instants
whose range holds it, then works per (series, instant).  Every group holds a
handful of samples, so a long or heavy series never lands in one task.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.schemas import CONSUMER_LAG_METRIC, ERRORS_METRIC

SERIES = ("metric", "component_id", "host", "kafka_partition")


def _ts(value: datetime | str) -> Column:
    return F.to_timestamp(F.lit(value)) if isinstance(value, str) else F.lit(value)


def _grid_after(ts: Column, step_s: int, inclusive: bool) -> Column:
    """Smallest epoch-aligned grid instant after ``ts`` (or at it, if inclusive)."""
    micros = F.unix_micros(ts)
    step = F.lit(step_s * 1_000_000)
    if inclusive:
        k = F.ceil(micros / step)
    else:
        k = F.floor(micros / step) + 1
    return F.timestamp_micros(k * step)


def _deltas(order_window: Window) -> tuple[Column, Column]:
    """Per-sample growth since the previous sample (the new value after a reset)
    and whether that step was a reset; both NULL for the first sample."""
    prev = F.lag("value").over(order_window)
    delta = F.when(prev.isNull(), F.lit(None)).when(F.col("value") >= prev, F.col("value") - prev) \
        .otherwise(F.col("value"))
    reset = F.when(prev.isNull(), F.lit(None)).otherwise(F.col("value") < prev)
    return delta, reset


def _in_reach(samples: DataFrame, metric: str, start: datetime | str, end: datetime | str,
              back_s: int) -> DataFrame:
    """Samples that any instant in [start, end] looks back to; the reader skips all others."""
    ts = F.col("ts")
    return samples.where((F.col("metric") == metric) & (ts >= _ts(start) - F.expr(f"INTERVAL {back_s} SECONDS"))
                         & (ts <= _ts(end)))


def counter_rate(samples: DataFrame, metric: str, start: datetime | str, end: datetime | str,
                 step_s: int = 15, range_s: int = 60,
                 series: tuple[str, ...] = ("component_id", "host")) -> DataFrame:
    """Per-second rate of a counter over a trailing range at each grid instant.

    For instant t the range is [t - range_s, t).  Growth is the sum of
    consecutive differences, a decrease counting as a reset; the result is
    extrapolated towards the range edges as a counter rate is conventionally
    computed (edges capped at the zero crossing, long edges replaced by half
    the mean sample gap).  Fewer than two samples give no row.
    """
    s = _in_reach(samples, metric, start, end, range_s).select(*series, "ts", "value")
    # Sample at ts is in the range of instants t with ts < t <= ts + range_s.
    t = F.explode(F.sequence(_grid_after(F.col("ts"), step_s, inclusive=False),
                             F.col("ts") + F.expr(f"INTERVAL {range_s} SECONDS"),
                             F.expr(f"INTERVAL {step_s} SECONDS")))
    keyed = (s.select("*", t.alias("t"))
             .where((F.col("t") >= _ts(start)) & (F.col("t") <= _ts(end)))
             .repartition(*series, "t")
             .dropDuplicates([*series, "t", "ts"]))
    delta, _ = _deltas(Window.partitionBy(*series, "t").orderBy("ts"))
    per = (keyed.withColumn("d", delta)
           .groupBy(*series, "t")
           .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"),
                F.max("ts").alias("last_ts"), F.min_by("value", "ts").alias("first_v"),
                F.coalesce(F.sum("d"), F.lit(0.0)).alias("increase"))
           .where(F.col("n") >= 2))
    micros = 1_000_000.0
    span = (F.unix_micros("last_ts") - F.unix_micros("first_ts")) / micros
    gap = span / (F.col("n") - 1)
    head0 = (F.unix_micros("first_ts") - F.unix_micros("t")) / micros + range_s
    tail0 = (F.unix_micros("t") - F.unix_micros("last_ts")) / micros
    head1 = F.when(F.col("increase") > 0,
                   F.least(head0, span * F.col("first_v") / F.col("increase"))).otherwise(head0)
    head = F.when(head1 >= 1.1 * gap, gap / 2).otherwise(head1)
    tail = F.when(tail0 >= 1.1 * gap, gap / 2).otherwise(tail0)
    rate = F.col("increase") * (span + head + tail) / span / range_s
    return per.select(*series, F.col("t").alias("ts"), rate.alias("rate"))


def latest_values(samples: DataFrame, metric: str, series: tuple[str, ...],
                  start: datetime | str, end: datetime | str, step_s: int = 60,
                  lookback_s: int = 300) -> DataFrame:
    """Each series' newest value at every grid instant t, from samples in
    (t - lookback_s, t]; series without one are left out."""
    s = _in_reach(samples, metric, start, end, lookback_s).select(*series, "ts", "value")
    # Sample at ts is the candidate for instants ts <= t < ts + lookback_s.
    t = F.explode(F.sequence(_grid_after(F.col("ts"), step_s, inclusive=True),
                             F.col("ts") + F.expr(f"INTERVAL {lookback_s} SECONDS")
                             - F.expr("INTERVAL 1 MICROSECOND"),
                             F.expr(f"INTERVAL {step_s} SECONDS")))
    return (s.select("*", t.alias("t"))
            .where((F.col("t") >= _ts(start)) & (F.col("t") <= _ts(end)))
            .groupBy(*series, "t").agg(F.max_by("value", "ts").alias("value")))


def total_errors(samples: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Sum of every error counter's current value at each minute."""
    latest = latest_values(samples, ERRORS_METRIC, ("component_id", "host"), start, end)
    return latest.groupBy(F.col("t").alias("ts")).agg(F.sum("value").alias("total_errors"))


def consumer_lag(samples: DataFrame, start: datetime | str, end: datetime | str) -> DataFrame:
    """Sum over partitions of the current unread-message gauge at each minute."""
    latest = latest_values(samples, CONSUMER_LAG_METRIC, ("host", "kafka_partition"), start, end)
    return latest.groupBy(F.col("t").alias("ts")).agg(F.sum("value").alias("lag"))


def latest_sample(samples: DataFrame, as_of: datetime | str, lookback_s: int = 300) -> DataFrame:
    """Newest sample of every series in (as_of - lookback_s, as_of]."""
    at = _ts(as_of)
    recent = samples.where((F.col("ts") > at - F.expr(f"INTERVAL {lookback_s} SECONDS"))
                           & (F.col("ts") <= at))
    return recent.groupBy(*SERIES).agg(F.max("ts").alias("ts"),
                                       F.max_by("value", "ts").alias("value"))


def counter_increase_hourly(samples: DataFrame) -> DataFrame:
    """Per counter series and UTC hour: growth allowing for resets, and resets seen."""
    series = ("metric", "component_id", "host")
    s = (samples.where(F.col("metric").endswith("_total"))
         .select(*series, "ts", "value", F.date_trunc("hour", "ts").alias("hour"))
         .repartition(*series, "hour")
         .dropDuplicates([*series, "hour", "ts"]))
    delta, reset = _deltas(Window.partitionBy(*series, "hour").orderBy("ts"))
    return (s.withColumn("d", delta).withColumn("r", reset)
            .groupBy(*series, "hour")
            .agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("d"), F.lit(0.0)).alias("increase"),
                 F.count_if(F.col("r")).alias("resets"))
            .where(F.col("n") >= 2).drop("n"))


def scrape_gaps(samples: DataFrame, max_gap_s: float = 30.0) -> DataFrame:
    """Consecutive samples of a series more than ``max_gap_s`` apart."""
    s = samples.select(*SERIES, "ts").dropDuplicates([*SERIES, "ts"])
    nxt = F.lead("ts").over(Window.partitionBy(*SERIES).orderBy("ts"))
    gaps = s.withColumn("gap_end", nxt).where(F.col("gap_end").isNotNull())
    seconds = (F.unix_micros("gap_end") - F.unix_micros("ts")) / 1_000_000.0
    return (gaps.withColumn("seconds", seconds).where(F.col("seconds") > max_gap_s)
            .select(*SERIES, F.col("ts").alias("gap_start"), "gap_end", "seconds"))


def expire_samples(samples: DataFrame, as_of: datetime | str, days: int = 15) -> DataFrame:
    """Samples younger than ``days`` days at ``as_of`` (the retention of the metric store)."""
    return samples.where(F.col("ts") > _ts(as_of) - F.expr(f"INTERVAL {days} DAYS"))


LATEST_SAMPLE_SQL = """
WITH r AS (
  SELECT * FROM metric_samples
  WHERE ts > TIMESTAMPTZ '2026-03-28 09:55:00+00' AND ts <= TIMESTAMPTZ '2026-03-28 10:00:00+00')
SELECT metric, component_id, host, kafka_partition, max(ts) AS ts, arg_max(value, ts) AS value
FROM r GROUP BY metric, component_id, host, kafka_partition
"""

SCRAPE_GAPS_SQL = """
WITH s AS (SELECT DISTINCT metric, component_id, host, kafka_partition, ts FROM metric_samples),
g AS (SELECT *, lead(ts) OVER (PARTITION BY metric, component_id, host, kafka_partition ORDER BY ts) AS gap_end FROM s)
SELECT metric, component_id, host, kafka_partition, ts AS gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(ts)) / 1e6 AS seconds
FROM g WHERE gap_end IS NOT NULL AND epoch_us(gap_end) - epoch_us(ts) > 30000000
"""

EXPIRE_METRIC_SAMPLES_SQL = """
SELECT * FROM metric_samples WHERE ts > TIMESTAMPTZ '2026-03-28 09:00:00+00'
"""

COUNTER_INCREASE_HOURLY_SQL = """
WITH s AS (
  SELECT DISTINCT metric, component_id, host, ts, value,
         date_trunc('hour', timezone('UTC', ts)) AS hr
  FROM metric_samples WHERE metric LIKE '%\\_total' ESCAPE '\\'),
l AS (SELECT *, lag(value) OVER (PARTITION BY metric, component_id, host, hr ORDER BY ts) AS prev FROM s)
SELECT metric, component_id, host, timezone('UTC', hr) AS hour,
       CAST(sum(CASE WHEN prev IS NULL THEN 0 WHEN value >= prev THEN value - prev ELSE value END) AS DOUBLE) AS increase,
       CAST(count(*) FILTER (WHERE value < prev) AS BIGINT) AS resets
FROM l GROUP BY metric, component_id, host, hr HAVING count(*) >= 2
"""


def stage_drop_ratio(samples: DataFrame, start: datetime | str, end: datetime | str,
                     from_component: str = "kafka_source", to_component: str = "validate_events",
                     received_metric: str = "vector_component_received_events_total",
                     sent_metric: str = "vector_component_sent_events_total") -> DataFrame:
    """Per host and instant: the rate of events received by ``from_component``,
    the rate sent on by ``to_component``, and the share of received events
    lost in between (filtered or failed); NULL when nothing arrived.

    Both rates are computed as in ``counter_rate`` and joined on host and
    instant; instants where either rate is missing give no row.
    """
    keys = ["host", "ts"]
    received = (counter_rate(samples.where(F.col("component_id") == from_component),
                             received_metric, start, end)
                .select(*keys, F.col("rate").alias("received_rate")))
    sent = (counter_rate(samples.where(F.col("component_id") == to_component), sent_metric, start, end)
            .select(*keys, F.col("rate").alias("sent_rate")))
    ratio = F.when(F.col("received_rate") > 0, 1 - F.col("sent_rate") / F.col("received_rate"))
    return received.join(sent, keys).select(*keys, "received_rate", "sent_rate",
                                            ratio.alias("drop_ratio"))
