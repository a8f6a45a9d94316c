"""The ingest stream's own consumer-lag gauge, from its progress reports.

Each progress report of a Kafka-sourced query names, per topic partition, the
latest offset available and the offset processed up to.  Their difference is
the number of unread messages.  ``record_consumer_lag`` appends these as
metric samples (``vector_kafka_consumer_lag`` per partition), so the metric
queries (``consumer_lag``, ``latest_sample``) read them like scraped samples.
Recording the same report twice adds rows with the same ``ts``, which those
queries count once.
"""

from __future__ import annotations

import json
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from clickmart.schemas import CONSUMER_LAG_METRIC, METRIC_SCHEMA


def _offsets(value: Any) -> dict:
    if value is None:
        return {}
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return {}
    return value if isinstance(value, dict) else {}


def lag_from_progress(progress: dict) -> list[tuple[str, int, int]]:
    """(topic, partition, unread messages) for every Kafka partition in a report."""
    out = []
    for source in progress.get("sources", []):
        latest, done = _offsets(source.get("latestOffset")), _offsets(source.get("endOffset"))
        for topic, parts in latest.items():
            if not isinstance(parts, dict):
                continue
            for partition, offset in parts.items():
                processed = done.get(topic, {}).get(partition, offset)
                out.append((topic, int(partition), max(int(offset) - int(processed), 0)))
    return out


def lag_samples(progress: dict, host: str) -> list[tuple]:
    """Metric-sample rows of one progress report."""
    ts = datetime.fromisoformat(progress["timestamp"].replace("Z", "+00:00"))
    return [(CONSUMER_LAG_METRIC, "kafka_source", "source", "kafka", host, partition, ts, float(lag))
            for _, partition, lag in lag_from_progress(progress)]


def record_consumer_lag(spark: SparkSession, query: StreamingQuery, metrics_path: str,
                        host: str) -> int:
    """Append the lag gauge of the query's latest progress report to a metric table.

    Call it on a schedule (every scrape interval).  Returns the rows added.
    """
    progress = query.lastProgress
    if not progress:
        return 0
    rows = lag_samples(progress, host)
    if rows:
        spark.createDataFrame(rows, METRIC_SCHEMA).write.mode("append").parquet(metrics_path)
    return len(rows)
