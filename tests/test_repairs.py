"""Repairs of a loaded warehouse: results, marts, and a second run."""

from collections import Counter

from clickmart.operators import marts
from clickmart.plans import maintenance, repair
from clickmart.schemas import RAW_EVENT_COLUMNS
from clickmart.session import new_work_dir
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import MART_NAMES, Warehouse, read_mart, read_raw_events, write_raw_events
from clickmart.testing import diff_rows
from pyspark.sql import functions as F

CONTENT = [c for c in RAW_EVENT_COLUMNS if c != "processed_at"]


def _loaded(spark, events, label):
    wh = Warehouse(new_work_dir(spark, label))
    write_raw_events(events, wh.raw)
    maintenance.maintain_marts(events, wh)
    return wh


def _contents(df):
    return Counter(tuple(r) for r in df.select(*CONTENT).collect())


def _marts(spark, wh):
    return {m: [tuple(r) for r in read_mart(spark, wh, m).collect()] for m in MART_NAMES}


def _assert_marts_hold(spark, wh, events):
    fresh = _marts(spark, _loaded(spark, events, "fresh"))
    held = _marts(spark, wh)
    assert [m for m in MART_NAMES if diff_rows(held[m], fresh[m])] == []


def test_lost_and_doubled_events_are_mended(spark, odd_dir):
    sent = read_table(spark, odd_dir, "stored_events")
    number = F.pmod(F.xxhash64("event_id", "timestamp"), F.lit(20))
    copies = F.when(number == 0, 0).when(number == 1, 3).otherwise(1)
    damaged = sent.withColumn("copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("copy")
    wh = _loaded(spark, damaged, "damaged")
    wanted, had = _contents(sent), _contents(damaged)
    got = repair.reconcile_raw_table(spark, wh, sent, 99, f"{wh.root}/first").collect()
    assert _contents(read_raw_events(spark, wh.raw)) == wanted
    assert sum(r.lost for r in got) == (wanted - had).total() > 0 and sum(r.surplus for r in got) == (had - wanted).total() > 0
    assert all(r.stored == r.expected for r in got) and sum(r.expected for r in got) == wanted.total()
    _assert_marts_hold(spark, wh, sent)
    again = repair.reconcile_raw_table(spark, wh, sent, 100, f"{wh.root}/second").collect()
    assert not any(r.lost or r.surplus for r in again) and len(again) == len(got)


def test_days_that_the_topic_no_longer_has_stay(spark, odd_dir):
    stored = read_table(spark, odd_dir, "stored_events")
    first = sorted(r[0] for r in stored.select(F.to_date("timestamp")).distinct().collect())[20]
    wh = _loaded(spark, stored, "short_topic")
    repair.reconcile_raw_table(spark, wh, stored.where(F.to_date("timestamp") >= F.lit(first)), 99, f"{wh.root}/copy", first_day=first)
    assert read_raw_events(spark, wh.raw).count() == stored.count()


def test_crawlers_leave_and_come_back_no_more(spark, odd_dir):
    stored = read_table(spark, odd_dir, "stored_events")
    users = Counter(r[0] for r in stored.select("user_id").collect())
    crawlers = {u for u, n in users.items() if u and n * 100 > users.total() * 5}
    assert crawlers
    wh = _loaded(spark, stored, "crawled")
    got = repair.remove_crawler_traffic(spark, wh)
    first = sorted(map(tuple, got.collect()))
    left = stored.where(~F.col("user_id").isin(*crawlers))
    day = F.to_date("timestamp")
    expected = stored.groupBy(day).agg(
        F.count_if(F.col("user_id").isin(*crawlers)), F.count_if(~F.col("user_id").isin(*crawlers)),
        F.count_distinct(F.when(~F.col("user_id").isin(*crawlers), F.col("user_id"))).cast("double"),
        *[F.count_if((F.col("event_type") == t) & ~F.col("user_id").isin(*crawlers)) for t in ("product_view", "checkout")])
    assert diff_rows(first, [tuple(r) for r in expected.collect()]) is None
    _assert_marts_hold(spark, wh, left)
    assert sorted(map(tuple, repair.remove_crawler_traffic(spark, wh).collect())) == first
    assert _contents(read_raw_events(spark, wh.raw)) == _contents(left)


def test_a_stopped_move_of_crawlers_is_ended_by_the_next_run(spark, odd_dir, monkeypatch):
    stored = read_table(spark, odd_dir, "stored_events")
    wh = _loaded(spark, stored, "stopped")

    def stop(*args):
        raise RuntimeError("stopped before the originals went")

    with monkeypatch.context() as patch:
        patch.setattr(repair, "rebuild_marts", stop)
        try:
            repair.remove_crawler_traffic(spark, wh)
        except RuntimeError:
            pass
    got = repair.remove_crawler_traffic(spark, wh).agg(F.sum("removed"), F.sum("events")).first()
    assert sum(got) == stored.count() and got[1] == read_raw_events(spark, wh.raw).count()
    assert got[1] == read_mart(spark, wh, marts.DAILY_SUMMARY_NAME).agg(F.sum("event_count")).first()[0]
