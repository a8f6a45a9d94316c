"""A backlog is worked off in bounded inserts, each event once, also after a stop."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from clickmart.operators import ingest
from clickmart.schemas import MESSAGE_ID, RAW_EVENT_COLUMNS
from clickmart.session import new_work_dir
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import Warehouse, read_raw_events, read_rejects
from clickmart.streaming.backlog import BacklogWriter, divide_into_inserts, read_inserts
from clickmart.streaming.ingest_stream import read_event_stream, run_ingest_stream

LIMIT = 50_000
CONTENT = [c for c in RAW_EVENT_COLUMNS if c != "processed_at"]


@pytest.mark.parametrize("sizes", [[1] * 500, [50, 51, 100, 200, 0, 49] * 60, [100], []])
def test_inserts_are_bounded_and_few(spark, sizes):
    rows = [("t", i % 3, i * 5_000, n) for i, n in enumerate(sizes)]
    got = divide_into_inserts(spark.createDataFrame(rows, "topic string, partition int, offset bigint, bytes bigint"), 100, 7).collect()
    inserts = defaultdict(list)
    for r in got:
        inserts[r.insert_id].append(r.bytes)
    assert sorted(r.offset for r in got) == [r[2] for r in rows]
    assert all(sum(held) <= 100 or len(held) == 1 for held in inserts.values())
    assert len(inserts) <= 2 * sum(sizes) / 100 + 1


def test_a_stopped_backlog_ends_as_if_never_stopped(spark, odd_dir):
    work = new_work_dir(spark, "backlog")
    wire = read_table(spark, odd_dir, "wire_events")
    wire.repartition(3).write.parquet(f"{work}/topic")
    wh = Warehouse(f"{work}/wh")
    writer = BacklogWriter(wh, LIMIT)

    def stopped(batch, batch_id):
        writer(batch, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped before progress was saved")

    def run(each):
        source = read_event_stream(spark, "files", f"{work}/topic", maxFilesPerTrigger="1")
        run_ingest_stream(source, wh, f"{work}/progress", trigger="available-now", writer=each).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run(stopped)
    run(BacklogWriter(wh, LIMIT))
    clean, rejected = ingest.ingest_events(wire)
    raw = read_raw_events(spark, wh.raw)
    assert Counter(map(tuple, raw.select(*CONTENT).collect())) == Counter(map(tuple, clean.select(*CONTENT).collect()))
    assert read_rejects(spark, wh.quarantine).count() == rejected.count()
    inserts = read_inserts(spark, wh)
    assert inserts.count() == inserts.select(*MESSAGE_ID).distinct().count() == clean.count()
    held = inserts.groupBy("insert_id").agg(F.sum("bytes").alias("n"), F.count("*").alias("events")).collect()
    assert all(r.n <= LIMIT or r.events == 1 for r in held)
    assert len(held) <= 2 * math.ceil(sum(r.n for r in held) / LIMIT) + 3
    assert {(r.insert_id, r.events) for r in held} == {tuple(r) for r in raw.groupBy("batch_id").count().collect()}
