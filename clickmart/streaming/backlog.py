"""Working off a topic's backlog in inserts of bounded size.

Run it with ``run_ingest_stream(..., writer=BacklogWriter(warehouse))``.  The source
bounds a micro-batch, and each micro-batch is divided into inserts.  On a quiet
topic the trigger ends an insert that isn't full.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.operators.ingest import REASON, classify_messages, distinct_messages, outcomes
from clickmart.operators.offsets import PARTITION, merged_ranges, message_ranges, outside
from clickmart.schemas import MESSAGE_ID, RAW_EVENT_COLUMNS
from clickmart.sources.day_table import BATCH_ID
from clickmart.sources.warehouse import Warehouse, run_concurrently, with_retries, write_raw_events, write_rejects
from clickmart.streaming.ingest_stream import read_stream_state, save_stream_state

INSERT_BYTES = 1 << 20
# Messages of a partition whose bytes are added up in one task.
STRETCH = 10_000
# Inserts that a micro-batch can have; their numbers start at a multiple of it.
INSERTS_A_BATCH = 1 << 32


def divide_into_inserts(messages: DataFrame, limit: int = INSERT_BYTES, first_id: int = 0) -> DataFrame:
    """Adds ``insert_id`` to ``messages`` with their ``bytes``: no insert has more than ``limit`` bytes.

    Messages above half the limit get an insert each.  The others are laid end to
    end, and a new insert begins wherever so many bytes have passed that the
    largest of them still fits.  Even ids are shared inserts, odd ones single messages.
    """
    bytes_ = F.col("bytes")
    small = messages.where(bytes_ * 2 <= limit).withColumn("stretch", F.floor(F.col("offset") / STRETCH))
    place = [*PARTITION, "stretch"]
    # One row for each stretch, so a single window over all of them stays small.
    before = F.sum("held").over(Window.orderBy(*place)) - F.col("held")
    stretches = small.groupBy(*place).agg(F.sum("bytes").alias("held"), F.max("bytes").alias("largest")).select(
        *place, before.alias("before"), F.max("largest").over(Window.partitionBy(F.lit(0))).alias("largest"))
    start = F.col("before") + F.sum("bytes").over(Window.partitionBy(*place).orderBy("offset")) - bytes_
    shared = small.join(stretches, place).withColumn("insert_id", F.floor(start / (limit - F.col("largest"))) * 2)
    single = messages.where(bytes_ * 2 > limit).withColumn("insert_id", F.row_number().over(Window.orderBy(*MESSAGE_ID)) * 2 + 1)
    columns = [*messages.columns, (F.col("insert_id") + F.lit(first_id)).cast("bigint").alias("insert_id")]
    return shared.select(*columns).unionByName(single.select(*columns))


class BacklogWriter:
    """The work of each micro-batch: raw rows by insert, rejects, and what has been read.

    Each insert is a load batch of the raw table.  A micro-batch that is run again
    divides its messages alike and replaces what it wrote.  Marts are not touched;
    backfill them when the backlog is done.
    """

    def __init__(self, warehouse: Warehouse, limit: int = INSERT_BYTES):
        self.wh = warehouse
        self.limit = limit
        self.finished: int | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        state, free = read_stream_state(batch.sparkSession, self.wh.stream_state, before=batch_id)
        taken = state.where(F.col("topic").isNotNull()).select(*PARTITION, "start_offset", "end_offset")
        messages = distinct_messages(batch).withColumn("bytes", F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint"))
        messages = outside(messages, taken)
        done = outcomes(classify_messages(messages), datetime.now(timezone.utc), keep=("bytes",)).persist()
        try:
            if not done.isEmpty():
                self._write(done, batch_id, merged_ranges(taken.unionByName(message_ranges(done))), free)
        finally:
            done.unpersist()
        self.finished = batch_id

    def _write(self, done: DataFrame, batch_id: int, read: DataFrame, free: int) -> None:
        kept = done.where(F.col(REASON).isNull()).drop(REASON, "payload")
        rejected = done.where(F.col(REASON).isNotNull()).withColumnRenamed(REASON, "reason")
        numbered = divide_into_inserts(kept, self.limit, batch_id * INSERTS_A_BATCH)
        rows = numbered.select(*RAW_EVENT_COLUMNS, F.col("insert_id").alias(BATCH_ID))
        ledger = numbered.select(*MESSAGE_ID, "bytes", "insert_id")
        # The first micro-batch after a start may have been written before.
        tries = iter([self.finished is not None])
        rejects = iter([self.finished is not None])
        run_concurrently([
            lambda: with_retries(lambda: write_raw_events(rows, self.wh.raw, new=next(tries, False))),
            lambda: with_retries(lambda: write_rejects(rejected, self.wh.quarantine, batch_id, new=next(rejects, False))),
            lambda: with_retries(lambda: ledger.write.mode("overwrite").parquet(f"{self.wh.inserts}/micro_batch={batch_id}")),
            lambda: with_retries(lambda: save_stream_state(read, self.wh.stream_state, free, batch_id))])


def read_inserts(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Each kept message with its bytes and its insert."""
    return spark.read.parquet(warehouse.inserts).select(*MESSAGE_ID, "bytes", "insert_id")
