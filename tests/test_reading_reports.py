"""Reports on what the stream read when, against a message-by-message count."""

from collections import defaultdict
from datetime import timedelta

import pytest

from clickmart import jobs
from clickmart.plans import monitoring, reading, recommend
from clickmart.session import new_work_dir
from clickmart.sources.tables import read_table
from clickmart.streaming.reading_log import ReadingLog
from clickmart.testing import diff_rows


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def tables(request, spark, data_root):
    folder = f"{data_root}/{request.param}"
    wire, progress = read_table(spark, folder, "wire_events"), read_table(spark, folder, "ingest_progress")
    messages = {(r.topic, r.partition, r.offset): r.timestamp for r in wire.select("topic", "partition", "offset", "timestamp").collect()}
    rows = {(r.stream_id, r.batch_id, r.topic, r.partition): r for r in progress.collect()}
    return wire, progress, messages, rows


def test_lag_after_each_batch(tables):
    wire, progress, messages, rows = tables
    sent = defaultdict(list)
    for (topic, partition, offset), at in messages.items():
        sent[topic, partition].append((at, offset))
    expected = []
    for key, row in rows.items():
        newest = max([o + 1 for at, o in sent[key[2:]] if at <= row.committed_at] + [row.end_offset])
        expected.append((*key, row.committed_at, row.end_offset, newest, newest - row.end_offset))
    assert diff_rows([tuple(r) for r in reading.consumer_lags(wire, progress).collect()], expected) is None


def test_messages_read_again(tables):
    wire, progress, messages, rows = tables
    batches = defaultdict(list)
    for (stream, batch, topic, partition), row in rows.items():
        batches[stream, batch].append((topic, partition, row.start_offset, row.end_offset))
    windows, rereads = [], []
    first, held = {}, {}
    for stream, batch in sorted(batches):
        read = [(t, p, o) for t, p, lo, hi in batches[stream, batch] for o in range(lo, hi) if (t, p, o) in messages]
        dropped = [m for m in read if (stream, m) in first]
        held[stream] = min([messages[m] for m in read] + ([held[stream]] if held.get(stream) else []), default=None)
        windows.append((stream, batch, len(read), len(dropped), min((messages[m] for m in dropped), default=None), held[stream]))
        if dropped:
            readers = [first[stream, m] for m in dropped]
            rereads.append((stream, batch, len(dropped), len({m[:2] for m in dropped}), min(readers), max(readers)))
        for m in read:
            first.setdefault((stream, m), batch)
    assert diff_rows([tuple(r) for r in reading.dedupe_window_report(wire, progress).collect()], windows) is None
    assert diff_rows([tuple(r) for r in reading.reread_report(wire, progress).collect()], rereads) is None


def test_a_log_that_grows_in_any_order(spark, odd_dir):
    work = new_work_dir(spark, "log")
    wire, progress = read_table(spark, odd_dir, "wire_events"), read_table(spark, odd_dir, "ingest_progress")
    log = ReadingLog(f"{work}/log")
    # The progress rows of half the batches come after a restart, and so do half the messages.
    for half in (1, 0):
        wire.where(wire["offset"] % 2 == half).write.mode("append").parquet(f"{work}/wire")
        progress.where(progress["batch_id"] % 2 == half).write.mode("append").parquet(f"{work}/progress")
        sources = [spark.readStream.schema(t.schema).parquet(f"{work}/{name}") for t, name in ((wire, "wire"), (progress, "progress"))]
        for query in log.follow(*sources, availableNow=True):
            query.awaitTermination()
        lags = log.publish_lags(spark, f"{work}/metrics{half}")
    assert diff_rows([tuple(r) for r in lags.collect()], [tuple(r) for r in reading.consumer_lags(wire, progress).collect()]) is None
    last = max(r.committed_at for r in lags.collect()) + timedelta(minutes=1)
    assert monitoring.consumer_lag(spark.read.parquet(f"{work}/metrics0"), last - timedelta(hours=1), last).count() > 0


def test_dashboard_from_the_ingests_own_samples(spark, odd_dir):
    panels = jobs.ingest_dashboard(spark, odd_dir).collect()
    assert {p.panel for p in panels} == {"received", "sent", "errors", "lag"}
    assert len({(p.panel, p.component_id, p.ts) for p in panels}) == len(panels)
    totals = jobs.component_counters(spark, odd_dir).where("metric = 'errors'").groupBy("component_id").agg({"value": "max"}).collect()
    # Error counters only grow, and the last minute sees nearly all of it.
    last = max((p for p in panels if p.panel == "errors"), key=lambda p: p.ts)
    assert 0 < last.value <= sum(t[1] for t in totals)


def test_recommendations_with_a_user_who_likes_everything(spark, monkeypatch):
    monkeypatch.setattr(recommend, "MANY_INTERESTS", 3)
    likes = {"all": "abcdefgh", "u1": "ab", "u2": "abc", "u3": "cd", "u4": "z", "": "ab"}
    rows = [(u, p, t) for u, ps in likes.items() for p in ps for t in ("checkout", "add_to_cart")] + [("u4", "a", "product_view"), ("u4", None, "checkout")]
    events = spark.createDataFrame(rows, "user_id string, product_id string, event_type string")
    offered = set("abcdxz")
    users = {u: set(ps) for u, ps in likes.items() if u}
    together = lambda p, q: sum(p in s and q in s for s in users.values())
    expected = []
    for user, own in users.items():
        scores = sorted((-sum(together(p, q) for p in own), q) for q in offered - own)
        expected += [(user, i + 1, q, -s) for i, (s, q) in enumerate(s for s in scores if s[0])][:3]
    products = spark.createDataFrame([(p,) for p in offered], "product_id string")
    assert sorted(map(tuple, recommend.recommend_products(events, products).collect())) == sorted(expected)
