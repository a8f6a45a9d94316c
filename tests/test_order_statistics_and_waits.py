"""Exact percentiles, and how long messages waited to be read, against plain counts."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.operators.order_statistics import exact_percentiles
from clickmart.sources.tables import read_table
from clickmart.testing import diff_rows


def _percentile(values, percent):
    return sorted(values)[math.ceil(percent * len(values) / 100) - 1]


def test_percentiles_with_ties_and_small_groups(spark):
    draw = random.Random(2)
    groups = {"one": [7], "same": [3] * 50, "many": [draw.randrange(-200, 200) for _ in range(999)]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("many", None)]
    df = spark.createDataFrame(rows, "g string, v int")
    got = {(r.g, r.percent): r.value for r in exact_percentiles(df, "v", F.floor(F.col("value") / 10), (1, 50, 95, 100), by=("g",)).collect()}
    assert got == {(g, p): _percentile(values, p) for g, values in groups.items() for p in (1, 50, 95, 100)}


@pytest.mark.parametrize("repeated", [False, True])
def test_daily_waits(spark, odd_dir, repeated):
    from clickmart.plans import reading

    messages, progress = read_table(spark, odd_dir, "wire_events"), read_table(spark, odd_dir, "ingest_progress")
    if repeated:  # read once more, much later
        later = progress.withColumn("committed_at", F.col("committed_at") + F.expr("INTERVAL 1 DAY")).withColumn("stream_id", F.lit("later"))
        got = reading.daily_waits(messages.unionByName(messages), progress.unionByName(later)).collect()
    else:
        got = jobs.ingest_wait_daily(spark, odd_dir).collect()
    ranges = defaultdict(list)
    for r in progress.collect():
        ranges[r.topic, r.partition].append((r.start_offset, r.end_offset, r.committed_at))
    days = defaultdict(list)
    for topic, partition, offset, at, day in {tuple(r) for r in messages.select("topic", "partition", "offset", "timestamp", F.to_date("timestamp")).collect()}:
        read = [done for start, end, done in ranges[topic, partition] if start <= offset < end]
        days[day].append((min(read) - at).total_seconds() if read else None)
    expected = []
    for day, waits in days.items():
        done = [w for w in waits if w is not None]
        expected.append((day, len(waits), len(waits) - len(done), *([_percentile(done, 50), _percentile(done, 95), max(done)] if done else [None] * 3)))
    assert diff_rows([tuple(r) for r in got], expected) is None
