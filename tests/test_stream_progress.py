"""The consumer-lag gauge derived from a stream progress report."""

from datetime import datetime, timezone

from clickmart.plans import monitoring
from clickmart.schemas import METRIC_SCHEMA
from clickmart.streaming.progress import lag_from_progress, lag_samples

# A made-up progress report of a Kafka-sourced stream.
PROGRESS = {
    "timestamp": "2026-03-28T10:00:00.000Z",
    "sources": [{
        "description": "KafkaV2[Subscribe[raw_events]]",
        "startOffset": '{"raw_events":{"0":100,"1":200,"2":300}}',
        "endOffset": '{"raw_events":{"0":150,"1":260,"2":300}}',
        "latestOffset": '{"raw_events":{"0":170,"1":260,"2":345}}',
    }],
}


def test_lag_per_partition():
    assert sorted(lag_from_progress(PROGRESS)) == [("raw_events", 0, 20), ("raw_events", 1, 0),
                                                   ("raw_events", 2, 45)]
    assert lag_from_progress({"sources": [{"endOffset": {"logOffset": 3}}]}) == []


def test_samples_feed_the_lag_query(spark):
    rows = lag_samples(PROGRESS, "ingest-1") * 2  # recorded twice: counted once
    df = spark.createDataFrame(rows, METRIC_SCHEMA)
    at = datetime(2026, 3, 28, 10, 0, tzinfo=timezone.utc)
    got = monitoring.consumer_lag(df, at, at).collect()
    assert [(r.ts.astimezone(timezone.utc), r.lag) for r in got] == [(at, 65.0)]
