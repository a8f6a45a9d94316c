"""Reports on what the ingest stream read when: its lag, and messages it read again.

Progress rows say which offsets of a topic partition a micro-batch read and when
it was committed.  Both they and messages count once however often and in which
order they arrive, so a report over more rows corrects an earlier one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.functions import seconds_between
from clickmart.operators.offsets import PARTITION
from clickmart.operators.order_statistics import exact_percentiles
from clickmart.plans import monitoring
from clickmart.schemas import CONSUMER_LAG_METRIC, RECEIVED_EVENTS_METRIC, SENT_EVENTS_METRIC

MICRO_BATCH = ("stream_id", "batch_id")
# Messages and ranges are laid side by side in stretches of so many offsets.
STRETCH = 10_000


def _progress(progress: DataFrame) -> DataFrame:
    return progress.dropDuplicates([*MICRO_BATCH, *PARTITION])


def consumer_lags(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Unread messages of each partition after each micro-batch.

    The newest offset by then is a running maximum over broker time.  It is taken
    hour by hour, with what earlier hours reached, so a busy partition is spread
    over many tasks.
    """
    done = _progress(progress).select(*MICRO_BATCH, *PARTITION, "committed_at", F.col("end_offset").alias("processed_offset"))
    seen = messages.select(*PARTITION, F.col("timestamp").alias("at"), (F.col("offset") + 1).alias("reached"))
    both = seen.unionByName(done.withColumn("at", F.col("committed_at")), allowMissingColumns=True)
    both = both.withColumn("hour", F.date_trunc("hour", "at"))
    earlier = Window.partitionBy(*PARTITION).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = both.groupBy(*PARTITION, "hour").agg(F.max("reached").alias("top")).select(
        *PARTITION, "hour", F.max("top").over(earlier).alias("before"))
    # Messages of the same instant come first.
    within = Window.partitionBy(*PARTITION, "hour").orderBy("at", F.col("committed_at").asc_nulls_first()).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    latest = F.greatest("processed_offset", "newest", "before")
    return (both.withColumn("newest", F.max("reached").over(within)).where(F.col("committed_at").isNotNull())
            .join(hours, [*PARTITION, "hour"])
            .select(*MICRO_BATCH, *PARTITION, "committed_at", "processed_offset", latest.alias("latest_offset"),
                    (latest - F.col("processed_offset")).alias("lag")))


def lag_samples(lags: DataFrame) -> DataFrame:
    """Lags as gauge samples of a metric table; of equal times the later micro-batch counts."""
    series = ["stream_id", *PARTITION, "committed_at"]
    return lags.groupBy(*series).agg(F.max_by("lag", "batch_id").cast("double").alias("value")).select(
        F.lit(CONSUMER_LAG_METRIC).alias("metric"), F.lit("kafka_source").alias("component_id"),
        F.lit("source").alias("component_kind"), F.lit("kafka").alias("component_type"),
        F.concat_ws("/", "stream_id", "topic").alias("host"), F.col("partition").alias("kafka_partition"),
        F.col("committed_at").alias("ts"), "value")


def _in_stretches(messages: DataFrame, ranges: DataFrame, place: list[str]) -> tuple[DataFrame, DataFrame]:
    """Cut the offsets of each ``place`` at every end of a range, and number the stretches.

    Returns the ranges, one row for each stretch in them, and the messages, each
    with the last stretch that starts at or before it and with its end (``next``).
    """
    cuts = ranges.select(*place, F.explode(F.array("start_offset", "end_offset")).alias("cut")).distinct()
    order = Window.partitionBy(*place).orderBy("cut")
    cuts = cuts.select(*place, "cut", F.row_number().over(order).alias("number"), F.lead("cut").over(order).alias("next"))
    numbers = [cuts.select(*place, F.col("cut").alias(f"{end}_offset"), F.col("number").alias(end)) for end in ("start", "end")]
    covered = reduce(lambda left, right: left.join(right, [*place, right.columns[-2]]), numbers, ranges).withColumn(
        "number", F.explode(F.sequence("start", F.col("end") - 1))).drop("start_offset", "end_offset", "start", "end")

    blocks = F.explode(F.sequence(F.floor(F.col("cut") / STRETCH), F.floor((F.col("next") - 1) / STRETCH)))
    starts = cuts.where(F.col("next").isNotNull()).select(*place, "number", "cut", "next", blocks.alias("block")).select(
        *place, "number", "next", "block", F.greatest("cut", F.col("block") * STRETCH).alias("offset"))
    sent = messages.withColumn("block", F.floor(F.col("offset") / STRETCH))
    last = Window.partitionBy(*place, "block").orderBy("offset", F.col("timestamp").isNotNull()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    held = starts.unionByName(sent, allowMissingColumns=True).select(
        *place, "offset", "timestamp", F.last("number", True).over(last).alias("number"), F.last("next", True).over(last).alias("next"))
    return covered, held


def _first_readings(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """For each micro-batch and stretch of offsets that it read: the messages in it,
    the earliest of them, and the micro-batch that read them first.

    Stretches lie between neighbouring ends of ranges, so each was read as a whole
    or not at all.
    """
    place = ["stream_id", *PARTITION]
    rows = _progress(progress).where("start_offset < end_offset").select(*MICRO_BATCH, *PARTITION, "start_offset", "end_offset")
    once = messages.select(*PARTITION, "offset", "timestamp").dropDuplicates([*PARTITION, "offset"])
    read, held = _in_stretches(once.join(rows.select(*place).distinct(), list(PARTITION)), rows, place)
    held = held.where(F.col("timestamp").isNotNull() & (F.col("offset") < F.col("next"))).groupBy(*place, "number").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("oldest"))
    first = read.groupBy(*place, "number").agg(F.min("batch_id").alias("first_batch_id"))
    return read.join(first, [*place, "number"]).join(held, [*place, "number"])


def dedupe_window_report(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Per micro-batch: messages read, those of them read before, and how far back
    one must remember to find them."""
    again = F.col("first_batch_id") < F.col("batch_id")
    read = _first_readings(messages, progress).groupBy(*MICRO_BATCH).agg(
        F.sum("n").alias("messages"), F.sum(F.when(again, F.col("n")).otherwise(0)).alias("copies_dropped"),
        F.min(F.when(again, F.col("oldest"))).alias("oldest_dropped"), F.min("oldest").alias("oldest"))
    so_far = Window.partitionBy("stream_id").orderBy("batch_id")
    return (progress.select(*MICRO_BATCH).distinct().join(read, list(MICRO_BATCH), "left")
            .select(*MICRO_BATCH, F.coalesce("messages", F.lit(0)).alias("messages"),
                    F.coalesce("copies_dropped", F.lit(0)).alias("copies_dropped"), "oldest_dropped",
                    F.min("oldest").over(so_far).alias("oldest_held")))


def reread_report(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Per micro-batch that read messages again: how many, and which micro-batches read them first."""
    again = _first_readings(messages, progress).where(F.col("first_batch_id") < F.col("batch_id"))
    return again.groupBy(*MICRO_BATCH).agg(
        F.sum("n").alias("copies_dropped"), F.count_distinct(*PARTITION).alias("partitions"),
        F.min("first_batch_id").alias("first_batch_id"), F.max("first_batch_id").alias("last_batch_id"))


def daily_waits(messages: DataFrame, progress: DataFrame) -> DataFrame:
    """Per day of receipt: messages, those still unread, and how long the others waited to be read.

    A message is read when the first micro-batch that holds it is committed, of
    whichever stream; reading it again changes nothing.
    """
    rows = _progress(progress).where("start_offset < end_offset").select(*PARTITION, "start_offset", "end_offset", "committed_at")
    once = messages.select(*PARTITION, "offset", "timestamp").dropDuplicates([*PARTITION, "offset"])
    covered, held = _in_stretches(once, rows, list(PARTITION))
    first = covered.groupBy(*PARTITION, "number").agg(F.min("committed_at").alias("read_at"))
    sent = held.where(F.col("timestamp").isNotNull()).withColumn("number", F.when(F.col("offset") < F.col("next"), F.col("number")))
    waits = sent.join(first, [*PARTITION, "number"], "left").select(
        F.to_date("timestamp").alias("received_date"), seconds_between("read_at", "timestamp").alias("wait_s"))
    ends = exact_percentiles(waits, "wait_s", F.floor("value"), (50, 95), by=("received_date",)).groupBy("received_date").agg(
        *[F.max(F.when(F.col("percent") == percent, F.col("value"))).alias(name) for percent, name in ((50, "median_s"), (95, "p95_s"))])
    days = waits.groupBy("received_date").agg(F.count("*").alias("messages"), F.count_if(F.col("wait_s").isNull()).alias("unread"),
                                              F.max("wait_s").alias("max_s"))
    return days.join(ends, "received_date", "left").select("received_date", "messages", "unread", "median_s", "p95_s", "max_s")


def dashboard(samples: DataFrame) -> DataFrame:
    """The four monitoring panels at every full minute, from the ingest's own samples.

    ``received`` and ``sent`` are rates per component, ``errors`` and ``lag`` current
    totals; the minutes run from the first counter sample to the last.
    """
    first, last = samples.where(F.col("metric") != CONSUMER_LAG_METRIC).agg(F.min("ts"), F.max("ts")).first()
    if first is None:
        return samples.sparkSession.createDataFrame([], "panel string, component_id string, ts timestamp, value double")

    def panel(name: str, rows: DataFrame, value: str, component: Column) -> DataFrame:
        return rows.select(F.lit(name).alias("panel"), component.alias("component_id"), "ts", F.col(value).alias("value"))

    rates = [panel(name, monitoring.counter_rate(samples, metric, first, last, step_s=60, series=("component_id",)), "rate", F.col("component_id"))
             for name, metric in (("received", RECEIVED_EVENTS_METRIC), ("sent", SENT_EVENTS_METRIC))]
    return reduce(DataFrame.unionByName, [
        *rates, panel("errors", monitoring.total_errors(samples, first, last), "total_errors", F.lit("")),
        panel("lag", monitoring.consumer_lag(samples, first, last), "lag", F.lit(""))])
