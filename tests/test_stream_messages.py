"""The ingest stream keeps every message once, whatever its broker time."""

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException

from clickmart.operators.ingest import ingest_events
from clickmart.schemas import WIRE_SCHEMA
from clickmart.session import new_work_dir
from clickmart.sources.warehouse import Warehouse, read_raw_events, read_rejects
from clickmart.streaming.ingest_stream import IngestBatchWriter, read_event_stream, run_ingest_stream

START = datetime(2026, 3, 10, tzinfo=timezone.utc)


def _message(partition, offset, at):
    # Made-up events for the test; every seventh lacks its type.
    doc = {"event_id": f"{partition}-{offset}", "event_type": "page_view", "user_id": "u", "timestamp": at.isoformat()}
    if offset % 7 == 3:
        del doc["event_type"]
    return (None, json.dumps(doc).encode(), "raw_events", partition, offset, at, 0, None)


def test_lagging_partition_repeats_and_a_crash(spark):
    work = new_work_dir(spark, "stream")
    ahead = [_message(0, i, START + timedelta(minutes=i)) for i in range(30)]
    behind = [_message(1, i, START - timedelta(days=3) + timedelta(minutes=i)) for i in range(30)]
    # The second partition is read days behind the first; old messages come again at the end.
    for i, part in enumerate([ahead[:20], behind[:10] + ahead[20:], behind[10:] + ahead[:5], behind[:3] + ahead[25:]]):
        spark.createDataFrame(part, WIRE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{work}/topic")
        folder = f"{work}/topic".removeprefix("file:")
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.stat(path).st_mtime > 2_000:
                os.utime(path, (1_000 + i, 1_000 + i))
    wh = Warehouse(f"{work}/warehouse")
    inner = IngestBatchWriter(wh)
    crashed = []

    def crash_once(batch, batch_id):
        inner(batch, batch_id)
        if batch_id == 2 and not crashed:
            crashed.append(batch_id)
            raise RuntimeError("planned failure after the tables were written")

    def run():
        source = read_event_stream(spark, "files", f"{work}/topic", maxFilesPerTrigger="1")
        run_ingest_stream(source, wh, f"{work}/checkpoint", trigger="available-now", writer=crash_once,
                          shuffle_partitions=4).awaitTermination()

    with pytest.raises(StreamingQueryException):
        run()
    run()
    assert crashed == [2]
    clean, rejected = ingest_events(spark.createDataFrame(ahead + behind, WIRE_SCHEMA))
    ids = lambda df: sorted(r["event_id"] for r in df.collect())
    assert ids(read_raw_events(spark, wh.raw)) == ids(clean)
    assert read_rejects(spark, wh.quarantine).count() == rejected.count() == 8
