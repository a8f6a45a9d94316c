"""A backlog is read in bounded batches, and counters go on after a restart."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmart.operators.offsets import STRETCH, merged_ranges, message_ranges, outside
from clickmart.schemas import WIRE_SCHEMA
from clickmart.session import new_work_dir
from clickmart.sources.warehouse import Warehouse, with_retries
from clickmart.streaming import ingest_stream
from clickmart.streaming.ingest_stream import (
    IngestBatchWriter, publish_while_running, read_event_stream, read_stream_state, run_ingest_stream,
    save_stream_state, stream_counter_totals,
)

START = datetime(2026, 3, 10, tzinfo=timezone.utc)


def _messages(first, count):
    # Made-up events for the test.
    return [(None, json.dumps({"event_id": str(i), "event_type": "page_view", "user_id": "u", "timestamp": START.isoformat()}).encode(),
             "raw_events", 0, i, START + timedelta(seconds=i), 0, None) for i in range(first, first + count)]


def test_backlog_in_bounded_batches_and_counters_after_a_restart(spark):
    work = new_work_dir(spark, "stream")
    topic = f"{work}/topic"
    wh = Warehouse(f"{work}/warehouse")
    sizes = []

    for first in (0, 60):
        spark.createDataFrame(_messages(first, 60), WIRE_SCHEMA).repartition(6).write.mode("append").parquet(topic)
        writer = IngestBatchWriter(wh, maintain_marts=False)

        def count(batch, batch_id, write=writer):
            sizes.append(batch.count())
            write(batch, batch_id)

        source = read_event_stream(spark, "files", topic, maxBytesPerTrigger="6000")
        query = run_ingest_stream(source, wh, f"{work}/checkpoint", trigger="available-now", writer=count, shuffle_partitions=2)
        publish_while_running(query, wh)
        assert sum(sizes) == first + 60 and max(sizes) < 60
        totals = {(r["metric"], r["component_id"]): r["value"] for r in stream_counter_totals(spark, wh).collect()}
        assert totals["received", "clickhouse_sink"] == first + 60 and totals["errors", "kafka_source"] == 0
    # However long the stream runs, what it has read is one range.
    state, _ = read_stream_state(spark, wh.stream_state)
    assert [(r["start_offset"], r["end_offset"]) for r in state.where("topic is not null").collect()] == [(0, 120)]


@pytest.mark.parametrize("left", ["nothing", "no rows yet"])
def test_state_is_read_while_the_older_one_is_replaced(spark, monkeypatch, left):
    path = f"{new_work_dir(spark, 'state')}/state"
    known = spark.createDataFrame([("t", 0, 0, 5)], "topic string, partition int, start_offset long, end_offset long")
    save_stream_state(known, path, 0, 7)
    if left == "no rows yet":
        save_stream_state(known.limit(0), path, 1, 6)
    # The older state was there when it was looked for, and is gone when it is read.
    monkeypatch.setattr(ingest_stream, "path_exists", lambda *_: True)
    state, free = read_stream_state(spark, path)
    assert [(r["batch_id"], r["end_offset"]) for r in state.collect()] == [(7, 5)] and free == 1


def test_ranges_merge_where_they_touch(spark):
    ranges = spark.createDataFrame([("t", 0, 5, 7), ("t", 0, 0, 3), ("t", 0, 3, 5), ("t", 0, 1, 2), ("t", 0, 9, 12), ("t", 0, 10, 11),
                                    ("t", 0, 20, 20), ("t", 1, 7, 8)], "topic string, partition int, start_offset long, end_offset long")
    assert sorted(map(tuple, merged_ranges(ranges).collect())) == [("t", 0, 0, 7), ("t", 0, 9, 12), ("t", 1, 7, 8)]


def test_a_busy_partition_is_merged_in_stretches(spark):
    offsets = spark.range(5, 3 * STRETCH).where(f"id != {STRETCH + 7}").selectExpr("'t' topic", "0 partition", "id offset")
    ranges = message_ranges(offsets)
    # One row for each stretch and gap: no task holds all messages of the partition.
    assert sorted((r["start_offset"], r["end_offset"]) for r in ranges.collect()) == [
        (5, STRETCH), (STRETCH, STRETCH + 7), (STRETCH + 8, 2 * STRETCH), (2 * STRETCH, 3 * STRETCH)]
    assert sorted((r["start_offset"], r["end_offset"]) for r in merged_ranges(ranges).collect()) == [
        (5, STRETCH + 7), (STRETCH + 8, 3 * STRETCH)]


def test_messages_stay_where_they_are_when_looked_up(spark):
    offsets = spark.range(20).selectExpr("'t' topic", "0 partition", "id offset")
    nothing = spark.createDataFrame([], "topic string, partition int, start_offset long, end_offset long")
    some = spark.createDataFrame([("t", 0, 3, 20)], nothing.schema)
    for ranges, left in ((nothing, 20), (some, 3)):
        new = outside(offsets, ranges)
        assert new.count() == left
        # Sorting by partition would bring all its messages into one task.
        assert "SortMergeJoin" not in new._jdf.queryExecution().executedPlan().toString()


def test_only_errors_that_can_pass_are_retried(spark):
    calls = []

    def missing_column():
        calls.append(1)
        spark.range(1).select("nothing")

    with pytest.raises(AnalysisException):
        with_retries(missing_column, first_wait_s=0.01)
    assert len(calls) == 1

    def storage():
        calls.append(1)
        if len(calls) < 4:
            raise OSError("made up: storage is away")

    with_retries(storage, first_wait_s=0.01)
    assert len(calls) == 4
