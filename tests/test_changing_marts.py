"""Marts, retention and views after later batches, corrections, backfills and loads."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.plans import maintenance
from clickmart.schemas import LOADED_EVENT_SCHEMA
from clickmart.session import new_work_dir
from clickmart.sources.sql import MART_NAMES, create_warehouse
from clickmart.sources.warehouse import Warehouse, read_raw_events, write_raw_events

FUNNEL = marts.CONVERSION_FUNNEL.name


def _events(spark, batch, day, n):
    t = datetime(2026, 1, day, 10, tzinfo=timezone.utc)
    return spark.createDataFrame(
        [(f"{batch}-{day}-{i}", "page_view", t, "u", "", None, None, "c", "C", "b", 0.0, "/", "direct", None, "desktop", t, batch)
         for i in range(n)], LOADED_EVENT_SCHEMA)


def _views(df):
    return {str(r[0])[:10]: r[1] for r in df.groupBy(F.to_date("event_hour")).agg(F.sum("page_views")).collect()}


def test_compaction_then_a_late_and_a_corrected_batch(spark):
    work = new_work_dir(spark, "marts")
    wh = Warehouse(work)
    name = work.rsplit("-", 1)[-1]
    maintenance.maintain_marts(_events(spark, 5, 1, 3).union(_events(spark, 6, 2, 4)), wh)
    create_warehouse(spark, wh, f"raw_{name}", f"marts_{name}")
    assert _views(maintenance.compact_mart(spark, wh, FUNNEL)) == {"2026-01-01": 3, "2026-01-02": 4}
    assert maintenance.mart_fragmentation(spark, wh).where(F.col("mart") == FUNNEL).count() == 0
    for change, expected in [(_events(spark, 1, 1, 10), {"2026-01-01": 13, "2026-01-02": 4}),
                             (_events(spark, 6, 2, 1), {"2026-01-01": 13, "2026-01-02": 1})]:
        maintenance.maintain_marts(change, wh)
        assert _views(maintenance.read_mart(spark, wh, FUNNEL)) == expected
        assert _views(spark.table(f"marts_{name}.{FUNNEL}")) == expected
    assert _views(maintenance.compact_mart(spark, wh, FUNNEL)) == expected


def test_backfill_replaces_its_days_only(spark):
    wh = Warehouse(new_work_dir(spark, "marts"))
    first = _events(spark, 1, 1, 3).union(_events(spark, 1, 2, 4)).union(_events(spark, 2, 3, 5))
    maintenance.maintain_marts(first, wh)
    right = _events(spark, 1, 2, 9).union(_events(spark, 1, 1, 50))
    for _ in range(2):
        maintenance.backfill_marts(spark, right, wh, "2026-01-02", "2026-01-03")
        assert _views(maintenance.read_mart(spark, wh, FUNNEL)) == {"2026-01-01": 3, "2026-01-02": 9}
    assert maintenance.backfill_marts(spark, right, wh, "2025-01-01", "2025-01-02").count() == 0


def test_expired_rows_stay_gone_after_another_load(spark):
    work = new_work_dir(spark, "raw")
    table = "dwh.kept_" + work.rsplit("-", 1)[-1]
    events = _events(spark, 1, 1, 3).union(_events(spark, 2, 20, 4))
    maintenance.load_raw_events(spark, events, f"{work}/raw", table=table)
    assert maintenance.expire_raw_table(spark, table, f"{work}/raw", "2026-04-10 00:00:00").count() == 4
    again = maintenance.load_raw_events(spark, events.where("batch_id = 1"), f"{work}/raw", table=table)
    assert again.count() == spark.table(table).count() == read_raw_events(spark, f"{work}/raw").count() == 4


def test_a_new_warehouse_has_five_empty_tables(spark):
    work = new_work_dir(spark, "new")
    wh = Warehouse(f"{work}/warehouse")
    name = work.rsplit("-", 1)[-1]
    tables = [f"raw_{name}.raw_events", *[f"marts_{name}.{m}" for m in MART_NAMES]]
    create_warehouse(spark, wh, f"raw_{name}", f"marts_{name}")
    assert [spark.table(t).count() for t in tables] == [0] * 5
    events = _events(spark, 1, 1, 3).withColumn("event_type", F.lit("product_view"))
    write_raw_events(events, wh.raw)
    maintenance.maintain_marts(events, wh)
    create_warehouse(spark, wh, f"raw_{name}", f"marts_{name}")
    assert all(spark.table(t).count() > 0 for t in tables)
