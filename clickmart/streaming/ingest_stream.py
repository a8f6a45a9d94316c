"""Continuous ingest with Structured Streaming.

The event topic (or a landing folder) is read as a stream; each micro-batch
goes through ``IngestBatchWriter``, which

* classifies the batch's messages once (kept, or rejected with a reason),
* writes kept rows to the raw table, partitioned by event day,
* writes rejects to the quarantine table,
* writes the batch's partial rows of all four marts,
* saves which offsets were read and the totals of the ingest's own counters, and
* appends each kept event as a JSON line to the tap folder.

A batch replayed after a failure (Spark re-runs the last uncommitted batch with
the same id) replaces its own rows instead of adding to them.  The writes run
concurrently and each is retried with backoff from 1 s up to 30 s unless the
error is a lasting one; an empty batch writes nothing.

Marts keep no streaming state: an event of any age adds a partial row to its
own day or hour, and readers merge partial rows.  Re-read topic messages are
found by the offset ranges that were read before: a few rows per partition,
however long the stream has run.  So no message is dropped for its time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickmart.operators.ingest import (
    REASON, classify_messages, distinct_messages, outcomes, tap_lines,
)
from clickmart.operators.offsets import PARTITION, merged_ranges, message_ranges, outside
from clickmart.plans import wire
from clickmart.plans.wire import outcome_counts, series_rows
from clickmart.schemas import METRIC_SCHEMA, RAW_EVENT_COLUMNS, WIRE_SCHEMA
from clickmart.sources.day_table import path_exists
from clickmart.sources.warehouse import (
    Warehouse, mart_partials, one_batch, with_retries, write_mart_partials, write_raw_events, write_rejects,
)
from clickmart.streaming.progress import record_consumer_lag


# Read at once at most, unless other options are given.
MAX_MESSAGES = 5_000_000
MAX_BYTES = 1 << 31


def read_event_stream(spark: SparkSession, source: str = "kafka", path: str | None = None,
                      topic: str = "raw_events", **options: str) -> DataFrame:
    """The event topic as a streaming DataFrame of topic records.

    ``source="kafka"`` subscribes to ``topic`` from the earliest offset (pass
    ``kafka.bootstrap.servers`` and other options through ``options``).
    ``source="files"`` reads Parquet files of the same record shape from
    ``path``, a stand-in for the topic that replays captured messages.

    A backlog is read in bounded batches: up to ``maxOffsetsPerTrigger`` messages
    of the topic, or ``maxBytesPerTrigger`` of files.  A quiet topic is read at
    every trigger, however little has come.
    """
    if source == "kafka":
        reader = (spark.readStream.format("kafka").option("subscribe", topic)
                  .option("startingOffsets", "earliest").option("maxOffsetsPerTrigger", MAX_MESSAGES))
        for k, v in options.items():
            reader = reader.option(k, v)
        return reader.load()
    reader = spark.readStream.schema(WIRE_SCHEMA).format("parquet")
    if not {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(options):
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)


def read_landing_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """A landing folder of JSON-lines files as a stream of topic-shaped records.

    Each line's identity is its file (as ``topic``) and place in it (as
    ``offset``); ``timestamp`` is when the micro-batch read it.  The schema
    is fixed; nothing is inferred.  Large files are read by several tasks, and
    bytes are passed on as they are, so invalid text can be rejected.

    The place is the line's byte offset.  In later splits of a large file it is
    short by most of the line that the split cuts, and still unique and rising.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    for k, v in options.items():
        reader = reader.option(k, v)
    lines = reader.load(path).select(
        F.col("_metadata.file_path").alias("topic"), F.col("_metadata.file_block_start").alias("offset"),
        F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_place_lines, "topic string, offset bigint, value binary").select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        "topic",
        F.lit(0).alias("partition"),
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
        F.lit(None).cast(WIRE_SCHEMA["headers"].dataType).alias("headers"))


def _place_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the start of each line's split by the line's own place in the file."""
    split, place = None, 0
    for batch in batches:
        places = []
        for file, start, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(),
                                     pc.binary_length(batch.column(2)).to_pylist()):
            if split != (file, start):
                # A line that begins where a split ends belongs to that split.
                split, place = (file, start), start + (start > 0)
            places.append(place)
            place += size + 1
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(places, pa.int64()), batch.column(2)],
                                         names=["topic", "offset", "value"])


_STATE_SCHEMA = ("batch_id bigint, topic string, partition int, start_offset bigint, end_offset bigint, "
                 "metric string, component_id string, value bigint")


def read_stream_state(spark: SparkSession, path: str, before: int | None = None) -> tuple[DataFrame, int]:
    """What the stream had read and counted after its latest batch, or the latest one before ``before``.

    Rows are gapless offset ranges, or totals of a counter.  The state is kept
    twice, for the latest batch and the one before it, so a batch that is run
    again finds what it started from.  Also returns the place of the older one.
    A running stream may replace the older state meanwhile; it is then passed over.
    """
    latest, rows, free = None, spark.createDataFrame([], _STATE_SCHEMA), 0
    for place in (0, 1):
        folder = f"{path}/{place}"
        if not path_exists(spark, f"{folder}/_SUCCESS"):
            continue
        try:
            kept = spark.read.schema(_STATE_SCHEMA).parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        batch_id = kept.agg(F.max("batch_id")).first()[0]
        if batch_id is None:
            continue
        if (before is None or batch_id < before) and (latest is None or batch_id > latest):
            latest, rows, free = batch_id, kept, 1 - place
    return rows, free


def save_stream_state(known: DataFrame, path: str, place: int, batch_id: int) -> None:
    """Keep offset ranges and counter totals as of ``batch_id``, in place of the older state."""
    known = known.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    schema = known.sparkSession.createDataFrame([], _STATE_SCHEMA).schema
    known = known.select(*[F.col(c) if c in known.columns else F.lit(None).alias(c) for c in schema.names]).to(schema)
    known.coalesce(1).write.mode("overwrite").parquet(f"{path}/{place}")


class IngestBatchWriter:
    """The per-micro-batch work of the ingest stream (a ``foreachBatch`` function)."""

    def __init__(self, warehouse: Warehouse, maintain_marts: bool = True, tap_to_console: bool = False,
                 dedupe: bool = True, clock: Callable[[], datetime] | None = None):
        """``dedupe`` drops messages that were taken in before; turn it off for
        sources that deliver each record once."""
        self.wh = warehouse
        self.maintain_marts = maintain_marts
        self.tap_to_console = tap_to_console
        self.dedupe = dedupe
        self.clock = clock or (lambda: datetime.now(timezone.utc))
        self.finished: int | None = None  # the last batch that this writer completed

    def write_tables(self, batch: DataFrame, batch_id: int) -> None:
        now = self.clock()
        spark = batch.sparkSession
        state, free = read_stream_state(spark, self.wh.stream_state, before=batch_id)
        taken = state.where(F.col("topic").isNotNull()).select(*PARTITION, "start_offset", "end_offset")
        messages = distinct_messages(batch) if self.dedupe else batch
        if self.dedupe:
            messages = outside(messages, taken)
        # Parsed once: the writes share the typed rows, not the payloads.
        done = outcomes(classify_messages(messages), now).persist()
        try:
            if not done.isEmpty():
                self._write_outcomes(done, batch_id, state, taken, free, now)
        finally:
            done.unpersist()
        self.finished = batch_id

    def _write_outcomes(self, done: DataFrame, batch_id: int, state: DataFrame, taken: DataFrame, free: int,
                        now: datetime) -> None:
        spark = done.sparkSession
        clean = done.where(F.col(REASON).isNull()).select(*RAW_EVENT_COLUMNS)
        rejected = done.where(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason")
        writes = [lambda new: write_raw_events(clean, self.wh.raw, batch_id, new=new),
                  lambda new: write_rejects(rejected, self.wh.quarantine, batch_id, new=new)]
        if self.maintain_marts:
            tagged = clean.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            for name, partials in mart_partials(tagged).items():
                writes.append(lambda new, one={name: partials}: write_mart_partials(
                    one, self.wh, None if new else one_batch(spark, batch_id)))
        counted = series_rows(outcome_counts(done, []), []).unionByName(
            state.where(F.col("metric").isNotNull()).select("metric", "component_id", "value"))
        totals = counted.groupBy("metric", "component_id").agg(F.sum("value").alias("value"))
        known = totals
        if self.dedupe:
            known = merged_ranges(taken.unionByName(message_ranges(done))).unionByName(totals, allowMissingColumns=True)
        writes.append(lambda new: save_stream_state(known, self.wh.stream_state, free, batch_id))
        # The tap is for watching the stream, like a console: at-least-once
        # text lines, appended per batch.
        lines = tap_lines(clean)
        writes.append(lambda new: lines.write.mode("append").text(f"{self.wh.root}/tap"))
        # The first batch after a start may have been written before; later ones
        # only by an attempt that failed.
        first_try = self.finished is not None and batch_id > self.finished

        def write(one: Callable[[bool], None]) -> None:
            tries = iter([first_try])
            with_retries(lambda: one(next(tries, False)))

        # The writes read the same persisted batch and touch different
        # tables, so they run as concurrent Spark jobs.
        with ThreadPoolExecutor(max_workers=len(writes)) as pool:
            for written in [pool.submit(write, w) for w in writes]:
                written.result()
        if self.tap_to_console:
            for row in lines.toLocalIterator():
                print(row["line"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.write_tables(batch, batch_id)


def run_ingest_stream(source: DataFrame, warehouse: Warehouse, checkpoint: str,
                      trigger: str = "5 seconds", writer: Callable[[DataFrame, int], None] | None = None,
                      query_name: str | None = None,
                      shuffle_partitions: int | None = None) -> StreamingQuery:
    """Start the ingest stream.

    ``trigger`` is a processing-time interval, or ``"available-now"`` to
    process everything present and stop.  Progress is saved in
    ``checkpoint``, so a restart continues with the first unfinished batch.
    ``shuffle_partitions`` sizes the stream's shuffles; the stream copies
    the session's settings when it starts, so the session itself is unchanged.
    """
    stream = (source.writeStream.foreachBatch(writer or IngestBatchWriter(warehouse))
              .option("checkpointLocation", checkpoint))
    if query_name:
        stream = stream.queryName(query_name)
    if trigger == "available-now":
        stream = stream.trigger(availableNow=True)
    else:
        stream = stream.trigger(processingTime=trigger)
    if shuffle_partitions is None:
        return stream.start()
    conf = source.sparkSession.conf
    previous = conf.get("spark.sql.shuffle.partitions")
    conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    try:
        return stream.start()
    finally:
        conf.set("spark.sql.shuffle.partitions", previous)


def publish_counters(spark: SparkSession, warehouse: Warehouse, host: str = "ingest", at: datetime | None = None) -> None:
    """Append the current value of each of the stream's counters to the metric table."""
    state, _ = read_stream_state(spark, warehouse.stream_state)
    totals = state.where(F.col("metric").isNotNull())
    samples = wire.counter_samples(totals.withColumn("ts", F.lit(at or datetime.now(timezone.utc))), host)
    samples.coalesce(1).write.mode("append").parquet(warehouse.metrics)


def publish_while_running(query: StreamingQuery, warehouse: Warehouse, every_s: int = 15, host: str = "ingest") -> None:
    """Publish counters and consumer lag every ``every_s`` seconds until the stream ends, and once more then.

    Totals go on from where they were when the stream is started again.
    """
    spark = query.sparkSession if hasattr(query, "sparkSession") else SparkSession.active()
    running = True
    while running:
        try:
            running = not query.awaitTermination(every_s)
        finally:
            # A micro-batch may replace the saved totals while they are read.
            with_retries(lambda: publish_counters(spark, warehouse, host), attempts=6)
            record_consumer_lag(spark, query, warehouse.metrics, host)


def stream_counter_totals(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Latest published value of every ingest counter."""
    return (wire.short_names(spark.read.schema(METRIC_SCHEMA).parquet(warehouse.metrics)).where(F.col("metric").isNotNull())
            .groupBy("metric", "component_id").agg(F.max_by("value", "ts").cast("bigint").alias("value")))
