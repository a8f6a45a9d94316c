"""Reports over the raw event topic: ingest outcomes, delivery and load shape.

All of them count distinct messages: re-read copies of one (topic, partition,
offset) count once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import event_date, seconds_between
from clickmart.operators.ingest import (
    DOC, EVENT_TIME, REASON, classify_messages, distinct_messages, distinct_outcomes, field, payload_keys,
    reject_reason,
)
from clickmart.schemas import (
    ERRORS_METRIC, MESSAGE_ID, RAW_EVENT_COLUMNS, RECEIVED_EVENTS_METRIC, SENT_EVENTS_METRIC,
)


def unexpected_payload_keys(wire: DataFrame) -> DataFrame:
    """Top-level payload keys the raw table does not store, with message counts."""
    decoded = classify_messages(distinct_messages(wire)).where(F.col(DOC).isNotNull())
    keys = decoded.select(F.explode(payload_keys()).alias("key_name"))
    return (keys.where(~F.col("key_name").isin(*RAW_EVENT_COLUMNS))
            .groupBy("key_name").agg(F.count(F.lit(1)).alias("messages")))


def event_time_sources(wire: DataFrame) -> DataFrame:
    """Kept messages per UTC day when event time is the payload's, and when it is the broker's.

    Each payload is parsed once for both readings.
    """
    days = distinct_messages(classify_messages(wire).select(
        *MESSAGE_ID, F.when(F.col(REASON).isNull(), event_date(EVENT_TIME)).alias("by_payload"),
        F.when(reject_reason("record").isNull(), event_date("timestamp")).alias("by_record")))
    pairs = days.groupBy("by_payload", "by_record").agg(F.count(F.lit(1)).alias("n"))
    day = F.explode(F.array_distinct(F.array_compact(F.array("by_payload", "by_record"))))

    def events(matches: Column) -> Column:
        return F.sum(F.when(matches, F.col("n")).otherwise(0))

    in_payload, in_record = (F.col(c) == F.col("event_date") for c in ("by_payload", "by_record"))
    return (pairs.withColumn("event_date", day).groupBy("event_date")
            .agg(events(in_payload).alias("payload_events"), events(in_record).alias("record_events"),
                 events(in_payload & in_record).alias("same_day")))


def _timed_messages(wire: DataFrame) -> DataFrame:
    """Distinct decodable messages with a valid event time, and their delay."""
    decoded = classify_messages(distinct_messages(wire))
    return (decoded.where(F.col(DOC).isNotNull())
            .withColumn("event_time", F.col(EVENT_TIME))
            .where(F.col("event_time").isNotNull())
            .withColumn("delay_s", seconds_between("timestamp", "event_time")))


def delivery_delay_quantiles(wire: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC event day: approximate p50, p95, p99 of broker time minus event time."""
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return (_timed_messages(wire).groupBy(event_date("event_time").alias("event_date"))
            .agg(q.alias("q"))
            .select("event_date", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))


def clock_skew_report(wire: DataFrame, tolerance_s: float = 60.0) -> DataFrame:
    """Senders with messages whose event time is over ``tolerance_s`` ahead of receipt."""
    timed = _timed_messages(wire).where(
        F.schema_of_variant(field("user_id")) == F.lit("STRING"))
    ahead_s = -F.col("delay_s")
    return (timed.groupBy(F.try_variant_get(field("user_id"), "$", "string").alias("user_id"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_if(ahead_s > tolerance_s).alias("ahead"),
                 F.max(ahead_s).alias("max_ahead_s"))
            .where(F.col("ahead") > 0))


def key_skew_by_partition(wire: DataFrame) -> DataFrame:
    """Per topic partition: messages, distinct keys, heaviest key and its share."""
    per_key = (distinct_messages(wire.select("topic", "partition", "offset", "key"))
               .groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("n")))
    # Heaviest key: most messages, then smallest bytes; NULL keys never win.
    rank = F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key")))
    return (per_key.groupBy("topic", "partition")
            .agg(F.sum("n").cast("bigint").alias("messages"),
                 F.count("key").alias("keys"),
                 F.min_by("key", rank).alias("top_key"),
                 F.min_by("n", rank).alias("top_n"))
            .select("topic", "partition", "messages", "keys", "top_key",
                    (F.coalesce(F.col("top_n"), F.lit(0)) / F.col("messages")).alias("top_share")))


def throughput_per_minute(wire: DataFrame) -> DataFrame:
    """Per UTC minute of receipt: messages, payload bytes and the busiest partition's count."""
    msgs = distinct_messages(wire.select("topic", "partition", "offset", "timestamp",
                                         F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")))
    per_part = (msgs.groupBy(F.date_trunc("minute", "timestamp").alias("minute"), "topic", "partition")
                .agg(F.count(F.lit(1)).alias("n"), F.sum("bytes").alias("b")))
    return per_part.groupBy("minute").agg(
        F.sum("n").cast("bigint").alias("messages"), F.sum("b").cast("bigint").alias("bytes"),
        F.max("n").cast("bigint").alias("peak_partition_messages"))


def partition_lag(wire: DataFrame, consumed_until: datetime | str) -> DataFrame:
    """Unread messages per partition for a consumer caught up to ``consumed_until``."""
    cutoff = F.to_timestamp(F.lit(consumed_until)) if isinstance(consumed_until, str) \
        else F.lit(consumed_until)
    msgs = distinct_messages(wire.select("topic", "partition", "offset", "timestamp"))
    return msgs.groupBy("topic", "partition").agg(
        F.count_if(F.col("timestamp") >= cutoff).alias("lag"),
        (F.max("offset") + 1).alias("end_offset"))


# Each ingest stage's counters, from the four message outcomes: undecodable
# (J), missing a required key (M), other rejects (R) and kept (K).
COMPONENT_SERIES = (
    ("received", "kafka_source", ("J", "M", "R", "K")),
    ("sent", "kafka_source", ("M", "R", "K")),
    ("errors", "kafka_source", ("J",)),
    ("received", "validate_events", ("M", "R", "K")),
    ("sent", "validate_events", ("R", "K")),
    ("received", "enrich_events", ("R", "K")),
    ("sent", "enrich_events", ("K",)),
    ("errors", "enrich_events", ("R",)),
    ("received", "clickhouse_sink", ("K",)),
)


def outcome_counts(classified: DataFrame, by: list) -> DataFrame:
    """Counts of the four outcomes per group of classified messages."""
    reason = F.col(REASON)
    return classified.groupBy(*by).agg(
        F.count_if(reason == "bad_json").alias("J"),
        F.count_if(reason == "missing_field").alias("M"),
        F.count_if(reason.isNotNull() & ~reason.isin("bad_json", "missing_field")).alias("R"),
        F.count_if(reason.isNull()).alias("K"))


def series_rows(counts: DataFrame, keep: list[str]) -> DataFrame:
    """Unpivot outcome counts into one row per (metric, component_id)."""
    parts = []
    for metric, component, outcomes in COMPONENT_SERIES:
        total = None
        for o in outcomes:
            total = F.col(o) if total is None else total + F.col(o)
        parts.append(F.struct(F.lit(metric).alias("metric"), F.lit(component).alias("component_id"),
                              total.cast("bigint").alias("value")))
    return counts.select(*keep, F.explode(F.array(*parts)).alias("s")) \
        .select("s.metric", "s.component_id", *keep, "s.value")


# Kind and type of each stage, and the full name of each counter, as a metric table has them.
COMPONENT_TYPES = {
    "kafka_source": ("source", "kafka"), "validate_events": ("transform", "filter"),
    "enrich_events": ("transform", "remap"), "clickhouse_sink": ("sink", "clickhouse"),
}
COUNTER_NAMES = {"received": RECEIVED_EVENTS_METRIC, "sent": SENT_EVENTS_METRIC, "errors": ERRORS_METRIC}


def _looked_up(key: str, values: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[F.col(key)]


def counter_samples(counters: DataFrame, host: str) -> DataFrame:
    """Counter values ``(metric, component_id, ts, value)`` as rows of a metric table."""
    columns = {
        "metric": _looked_up("metric", COUNTER_NAMES), "component_id": F.col("component_id"),
        "component_kind": _looked_up("component_id", {k: v[0] for k, v in COMPONENT_TYPES.items()}),
        "component_type": _looked_up("component_id", {k: v[1] for k, v in COMPONENT_TYPES.items()}),
        "host": F.lit(host), "kafka_partition": F.lit(None).cast("int"), "ts": F.col("ts"), "value": F.col("value").cast("double")}
    return counters.select(*[c.alias(name) for name, c in columns.items()])


def short_names(samples: DataFrame) -> DataFrame:
    """Samples with the short name of their counter; null for other metrics."""
    return samples.withColumn("metric", _looked_up("metric", {v: k for k, v in COUNTER_NAMES.items()}))


def component_counters(wire: DataFrame, every_s: int = 15) -> DataFrame:
    """Cumulative received, sent and error counts per ingest stage at every
    ``every_s``-second window end (epoch-aligned, by broker time), from the
    first window holding a message to the last."""
    step = F.expr(f"INTERVAL {every_s} SECONDS")
    window_end = F.window("timestamp", f"{every_s} seconds").end
    per_window = outcome_counts(distinct_outcomes(wire).withColumn("e", window_end), ["e"])
    # Dense grid of window ends, generated one day at a time in parallel.  Its
    # bounds need the broker times only, not another parse.
    bounds = wire.select(window_end.alias("e")).agg(F.min("e").alias("lo"), F.max("e").alias("hi"))
    days = bounds.select("lo", "hi", F.explode(F.sequence(F.to_date("lo"), F.to_date("hi"))).alias("day"))
    day_lo = F.greatest(F.col("lo"), F.to_timestamp("day"))
    day_hi = F.least(F.col("hi"), F.to_timestamp(F.date_add("day", 1)) - F.expr("INTERVAL 1 MICROSECOND"))
    # The first end in a day is the smallest grid point at or after its start.
    first_end = F.timestamp_seconds(
        F.ceil((F.unix_micros(day_lo) - F.unix_micros("lo")) / F.lit(every_s * 1_000_000.0))
        * every_s + F.unix_seconds("lo"))
    grid = (days.repartition("day")
            .select(F.explode(F.sequence(first_end, day_hi, step)).alias("e")))
    dense = (grid.join(per_window, "e", "left").na.fill(0, ["J", "M", "R", "K"])
             .withColumn("day", F.to_date("e")))
    return running_totals(dense, "day", "e", ["J", "M", "R", "K"]) \
        .transform(lambda d: series_rows(d, ["e"])) \
        .select("metric", "component_id", F.col("e").alias("ts"), "value")


def running_totals(df: DataFrame, bucket: str, order: str, cols: list[str]) -> DataFrame:
    """Cumulative sums of ``cols`` in ``order``, computed per ``bucket``.

    Each bucket's running sum is a window over that bucket only, and the
    totals of all earlier buckets (a window over one row per bucket) are added
    on, so no task ever holds more than one bucket.
    """
    per_bucket = df.groupBy(bucket).agg(*[F.sum(c).alias(f"_b_{c}") for c in cols])
    before = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(bucket, *[F.coalesce(F.sum(f"_b_{c}").over(before), F.lit(0))
                                         .alias(f"_o_{c}") for c in cols])
    within = Window.partitionBy(bucket).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (df.join(F.broadcast(offsets), bucket)
            .select(*[c for c in df.columns if c not in cols],
                    *[(F.sum(c).over(within) + F.col(f"_o_{c}")).alias(c) for c in cols]))


# Wire reports that need no JSON decoding, stated in DuckDB SQL over ``wire_events``.
KEY_SKEW_BY_PARTITION_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", key FROM wire_events),
k AS (SELECT topic, "partition", key, count(*) AS n FROM m GROUP BY ALL),
t AS (SELECT topic, "partition", CAST(sum(n) AS BIGINT) AS messages, CAST(count(key) AS BIGINT) AS keys,
             arg_min(key, (-n, key)) FILTER (WHERE key IS NOT NULL) AS top_key,
             max(n) FILTER (WHERE key IS NOT NULL) AS top_n
      FROM k GROUP BY ALL)
SELECT topic, "partition", messages, keys, top_key, coalesce(top_n, 0) / messages AS top_share FROM t
"""

THROUGHPUT_PER_MINUTE_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(octet_length(value), 0) AS b
           FROM wire_events),
p AS (SELECT date_trunc('minute', "timestamp") AS minute, topic, "partition", count(*) AS n, sum(b) AS b
      FROM m GROUP BY ALL)
SELECT minute, CAST(sum(n) AS BIGINT) AS messages, CAST(sum(b) AS BIGINT) AS bytes,
       CAST(max(n) AS BIGINT) AS peak_partition_messages
FROM p GROUP BY minute
"""

PARTITION_LAG_SQL = """
WITH m AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM wire_events)
SELECT topic, "partition",
       CAST(count(*) FILTER (WHERE "timestamp" >= TIMESTAMPTZ '2026-03-20 00:00:00+00') AS BIGINT) AS lag,
       max("offset") + 1 AS end_offset
FROM m GROUP BY topic, "partition"
"""
