"""Month-end runs and the repair of repeated loads, each done twice."""

from collections import defaultdict
from datetime import datetime, timedelta, timezone

from clickmart import jobs
from clickmart.operators import marts
from clickmart.plans import maintenance
from clickmart.schemas import LOADED_EVENT_COLUMNS
from clickmart.session import new_work_dir
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import MART_NAMES, Warehouse, read_mart, read_raw_events, write_raw_events
from clickmart.testing import diff_rows, spark_rows


def _tables(spark, wh):
    return {"raw": spark_rows(read_raw_events(spark, wh.raw), list(LOADED_EVENT_COLUMNS)),
            **{m: [tuple(r) for r in read_mart(spark, wh, m).collect()] for m in MART_NAMES}}


def _same(before, after):
    return [m for m in before if diff_rows(before[m], after[m])]


def test_months_add_up_and_can_run_again(spark, odd_dir):
    events = read_table(spark, odd_dir, "stored_events")
    work = new_work_dir(spark, "months")
    wh, table = Warehouse(f"{work}/wh"), "dwh.months_" + work.rsplit("-", 1)[-1]
    got = sorted(maintenance.run_months(spark, events, wh, table).collect())
    rows = [(r.timestamp.astimezone(timezone.utc).replace(microsecond=0), r.processed_at.astimezone(timezone.utc), r) for r in events.collect()]
    held, mart_events = [], 0
    for figures in got:
        month = figures.month
        start = datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=timezone.utc)
        loaded = [r for r in rows if (r[1].year, r[1].month) == (month.year, month.month)]
        kept = [r for r in held + loaded if r[0] + timedelta(days=90) > start]
        mart_events += len(loaded)
        assert tuple(figures)[1:5] == (len(loaded), len(held) + len(loaded) - len(kept), len(kept), mart_events)
        held = kept
    assert mart_events == len(rows)
    before = _tables(spark, wh)
    maintenance.run_month(spark, events, wh, table, got[0].month)
    assert _same(before, _tables(spark, wh)) == []
    assert spark.table(table).count() == len(held)


def test_each_event_stays_once(spark, odd_dir):
    events = read_table(spark, odd_dir, "stored_events")
    wh = Warehouse(new_work_dir(spark, "repair"))
    write_raw_events(events, wh.raw)
    maintenance.maintain_marts(events, wh)
    maintenance.compact_mart(spark, wh, marts.BRAND_STATS.name)
    maintenance.deduplicate_raw_table(spark, wh, f"{wh.root}/first_copy")
    loads = defaultdict(list)
    expected = []
    for row in events.select(*LOADED_EVENT_COLUMNS).collect():
        (loads[row.event_id].append(row) if row.event_id else expected.append(row))
    others = [c for c in LOADED_EVENT_COLUMNS if c not in ("event_id", "processed_at", "batch_id")]
    expected += [min(rows, key=lambda r: (r.processed_at, r.batch_id, *[(r[c] is None, r[c] if r[c] is not None else 0) for c in others]))
                 for rows in loads.values()]
    before = _tables(spark, wh)
    assert diff_rows(before["raw"], [tuple(r) for r in expected]) is None and len(expected) < events.count()
    repaired = spark.createDataFrame(expected, read_raw_events(spark, wh.raw).drop("event_date").schema)
    assert diff_rows(before[marts.BRAND_STATS.name], [tuple(r) for r in marts.brand_stats(repaired).collect() if any(r[2:])]) is None
    maintenance.deduplicate_raw_table(spark, wh, f"{wh.root}/second_copy")
    assert _same(before, _tables(spark, wh)) == []
    assert jobs.deduplicate_raw_events(spark, odd_dir).count() == len(expected)
