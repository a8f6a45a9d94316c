"""Metric queries on the given samples against a direct per-instant computation."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from clickmart import jobs
from clickmart.sources.tables import read_table

START = datetime(2026, 3, 28, 8, 0, tzinfo=timezone.utc)
END = datetime(2026, 3, 28, 12, 0, tzinfo=timezone.utc)


def _series(spark, tables_dir, metric, keys):
    out = defaultdict(dict)
    for r in read_table(spark, tables_dir, "metric_samples").where(f"metric = '{metric}'").collect():
        out[tuple(r[k] for k in keys)][r.ts.astimezone(timezone.utc)] = r.value
    return {k: sorted(v.items()) for k, v in out.items()}


def _rate(points, t, rng=60.0):
    inside = [(ts, v) for ts, v in points if t - timedelta(seconds=rng) <= ts < t]
    if len(inside) < 2:
        return None
    inc = 0.0
    for (_, a), (_, b) in zip(inside, inside[1:]):
        inc += b - a if b >= a else b
    first_t, first_v = inside[0]
    last_t = inside[-1][0]
    span = (last_t - first_t).total_seconds()
    gap = span / (len(inside) - 1)
    head = (first_t - (t - timedelta(seconds=rng))).total_seconds()
    tail = (t - last_t).total_seconds()
    if inc > 0:
        head = min(head, span * first_v / inc)
    head = gap / 2 if head >= 1.1 * gap else head
    tail = gap / 2 if tail >= 1.1 * gap else tail
    return inc * (span + head + tail) / span / rng


def test_received_rate(spark, small_dir):
    series = _series(spark, small_dir, "vector_component_received_events_total", ("component_id", "host"))
    want = {}
    t = START + timedelta(minutes=1)
    while t <= END:
        for key, points in series.items():
            r = _rate(points, t)
            if r is not None:
                want[key + (t,)] = r
        t += timedelta(seconds=15)
    got = {(r.component_id, r.host, r.ts.astimezone(timezone.utc)): r.rate
           for r in jobs.events_received_rate(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= 1e-9 * max(1.0, abs(v))


def _latest_sums(series, lookback=300):
    out = {}
    t = START
    while t <= END:
        total, seen = 0.0, False
        for points in series.values():
            recent = [(ts, v) for ts, v in points if t - timedelta(seconds=lookback) < ts <= t]
            if recent:
                total += max(recent)[1]
                seen = True
        if seen:
            out[t] = total
        t += timedelta(seconds=60)
    return out


def test_total_errors_and_lag(spark, small_dir):
    errors = _latest_sums(_series(spark, small_dir, "vector_component_errors_total", ("component_id", "host")))
    got = {r.ts.astimezone(timezone.utc): r.total_errors for r in jobs.total_errors(spark, small_dir).collect()}
    assert got == errors
    lag = _latest_sums(_series(spark, small_dir, "vector_kafka_consumer_lag", ("host", "kafka_partition")))
    got = {r.ts.astimezone(timezone.utc): r.lag for r in jobs.consumer_lag(spark, small_dir).collect()}
    assert got == lag


def test_stage_drop_ratio(spark, small_dir):
    rec = _series(spark, small_dir, "vector_component_received_events_total", ("component_id", "host"))
    sent = _series(spark, small_dir, "vector_component_sent_events_total", ("component_id", "host"))
    rec = {k[1]: v for k, v in rec.items() if k[0] == "kafka_source"}
    sent = {k[1]: v for k, v in sent.items() if k[0] == "validate_events"}
    want = {}
    t = START + timedelta(minutes=1)
    while t <= END:
        for host in set(rec) & set(sent):
            a, b = _rate(rec[host], t), _rate(sent[host], t)
            if a is not None and b is not None:
                want[(host, t)] = (1 - b / a) if a > 0 else None
        t += timedelta(seconds=15)
    assert want
    got = {(r.host, r.ts.astimezone(timezone.utc)): r.drop_ratio
           for r in jobs.stage_drop_ratio(spark, small_dir).collect()}
    assert set(got) == set(want)
    for k, v in want.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) <= 1e-9
