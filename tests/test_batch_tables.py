"""Tables by day: replays replace, emptied days are empty, SQL sees rows."""

from datetime import datetime, timezone

from clickmart.plans import maintenance
from clickmart.schemas import LOADED_EVENT_COLUMNS, LOADED_EVENT_SCHEMA
from clickmart.session import new_work_dir
from clickmart.sources.warehouse import read_raw_events, write_raw_events


def _event(i, day, batch, ts_hour=10):
    t = datetime(2026, 1, day, ts_hour, 0, i % 60, tzinfo=timezone.utc)
    return (f"e{i}", "page_view", t, f"u{i % 3}", "", None, None, None, None, None, 0.0,
            "/", "direct", None, "desktop", t, batch)


def _rows(spark):
    rows = [_event(i, 1 + i % 3, i % 4) for i in range(40)]
    rows.append(rows[0])  # an exact repeat is kept
    return spark.createDataFrame(rows, LOADED_EVENT_SCHEMA)


def _multiset(df):
    return sorted(tuple(r[c] for c in LOADED_EVENT_COLUMNS) for r in df.collect())


def test_rewriting_a_batch_replaces_it(spark):
    path = new_work_dir(spark, "bt") + "/raw"
    events = _rows(spark)
    write_raw_events(events, path)
    before = _multiset(read_raw_events(spark, path))
    assert len(before) == 41
    write_raw_events(events.where("batch_id = 2"), path)
    write_raw_events(events.where("batch_id = 2"), path)
    assert _multiset(read_raw_events(spark, path)) == before


def test_empty_rewrite_of_a_batch_clears_it(spark):
    path = new_work_dir(spark, "bt") + "/raw"
    events = _rows(spark).where("batch_id in (1, 2)")
    write_raw_events(events, path)
    write_raw_events(events.where("false"), path, batch_id=2)
    assert _multiset(read_raw_events(spark, path)) == _multiset(events.where("batch_id = 1"))


def test_a_day_that_loses_all_its_rows_is_emptied(spark):
    path = new_work_dir(spark, "bt") + "/raw"
    write_raw_events(spark.createDataFrame([_event(1, 1, 1), _event(2, 2, 1), _event(3, 2, 2)], LOADED_EVENT_SCHEMA), path)
    write_raw_events(spark.createDataFrame([_event(4, 3, 1)], LOADED_EVENT_SCHEMA), path)
    assert [r["event_id"] for r in read_raw_events(spark, path).orderBy("event_id").collect()] == ["e3", "e4"]
    assert spark.read.parquet(f"{path}/event_date=2026-01-01").count() == 0


def test_sql_readers_see_written_rows_and_retention(spark):
    work = new_work_dir(spark, "bt")
    events = _rows(spark)
    table = "dwh.raw_test_" + work.rsplit("-", 1)[-1]
    maintenance.load_raw_events(spark, events, f"{work}/raw", table=table)
    assert spark.sql(f"SELECT count(*) FROM {table}").first()[0] == 41
    as_of = "2026-04-01 10:00:30"  # the boundary day is 2026-01-01 10:00:30
    kept = maintenance.expire_raw_table(spark, table, f"{work}/raw", as_of)
    expected = maintenance.apply_retention(events, as_of)
    assert _multiset(kept) == _multiset(expected)
    assert 0 < kept.count() < 41
    # The files themselves hold no expired rows.
    assert spark.read.parquet(f"{work}/raw").count() == kept.count()
