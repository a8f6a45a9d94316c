"""Approximate percentiles are within the allowed rank error; counters match a brute force."""

import bisect
import os
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

from clickmart.plans import audit, wire
from clickmart.sources.tables import read_table
from tests.plain_ingest import classify


def _within_rank(sorted_vals, value, q):
    n = len(sorted_vals)
    lo = bisect.bisect_left(sorted_vals, value - 1e-6)
    hi = bisect.bisect_right(sorted_vals, value + 1e-6)
    if lo == hi:
        return False
    target = q * n
    return any(abs(r - target) <= 0.01 * n + 1 for r in range(lo, hi + 1))


def test_processing_delay_percentiles_rank_error(spark, small_dir):
    stored = read_table(spark, small_dir, "stored_events")
    delays = defaultdict(list)
    for r in stored.select("timestamp", "processed_at").collect():
        d = r.timestamp.astimezone(timezone.utc).date()
        delays[d].append((r.processed_at - r.timestamp).total_seconds())
    for v in delays.values():
        v.sort()
    for r in audit.processing_delay_quantiles(stored).collect():
        vals = delays[r.event_date]
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _within_rank(vals, got, q), (r.event_date, q, got)


def test_component_counters_match_brute_force(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.001")
    msgs = {}
    for r in read_table(spark, tables_dir, "wire_events").collect():
        msgs[(r.topic, r.partition, r.offset)] = (r.timestamp.astimezone(timezone.utc), r.value)
    outcome = []
    for ts, value in msgs.values():
        reason, _ = classify(value)
        o = "K" if reason is None else "J" if reason == "bad_json" else "M" if reason == "missing_field" else "R"
        outcome.append((ts, o))
    series = {(m, c): set(o) for m, c, o in wire.COMPONENT_SERIES}
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    first = min(t for t, _ in outcome)
    last = max(t for t, _ in outcome)
    def end_of(t):
        return epoch + timedelta(seconds=((t - epoch) // timedelta(seconds=15) + 1) * 15)
    lo, hi = end_of(first), end_of(last)
    n_ends = int((hi - lo) / timedelta(seconds=15)) + 1
    got = wire.component_counters(read_table(spark, tables_dir, "wire_events"))
    assert got.count() == n_ends * len(series)
    rng = random.Random(7)
    picks = [lo + timedelta(seconds=15 * rng.randrange(n_ends)) for _ in range(25)] + [lo, hi]
    rows = {(r.metric, r.component_id, r.ts.astimezone(timezone.utc)): r.value
            for r in got.where(got.ts.isin(picks)).collect()}
    for e in picks:
        for (metric, comp), kinds in series.items():
            want = sum(1 for t, o in outcome if t < e and o in kinds)
            assert rows[(metric, comp, e)] == want
