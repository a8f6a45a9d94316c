"""SQL readers: the warehouse's views show merged marts and all raw rows."""

from clickmart import jobs
from clickmart.operators import marts
from clickmart.plans import maintenance
from clickmart.session import new_work_dir
from clickmart.sources.sql import MART_NAMES, create_warehouse, run_sql
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import Warehouse, write_raw_events
from clickmart.testing import diff_rows


def test_views_equal_merged_marts(spark, odd_dir):
    work = new_work_dir(spark, "sqlwh")
    wh = Warehouse(work)
    events = read_table(spark, odd_dir, "stored_events")
    write_raw_events(events, wh.raw)
    maintenance.maintain_marts(events, wh)
    suffix = work.rsplit("-", 1)[-1]
    raw_db, marts_db = f"dwh_{suffix}", f"marts_{suffix}"
    create_warehouse(spark, wh, raw_db, marts_db)
    create_warehouse(spark, wh, raw_db, marts_db)  # safe to repeat
    assert run_sql(spark, f"SELECT count(*) FROM {raw_db}.raw_events").first()[0] == events.count()
    for name in MART_NAMES:
        view = spark.table(f"{marts_db}.{name}")
        merged = maintenance.read_mart(spark, wh, name)
        cols = merged.columns
        rel = 0.011 if name == marts.DAILY_SUMMARY_NAME else 1e-9
        assert diff_rows([tuple(r[c] for c in cols) for r in view.collect()],
                         [tuple(r[c] for c in cols) for r in merged.collect()], rel) is None, name
    n = run_sql(spark, f"SELECT count(*) FROM {marts_db}.conversion_funnel WHERE checkouts > :k",
                {"k": 0}).first()[0]
    assert n > 0


def test_a_warehouse_is_created_empty_and_filled_by_loads(spark, odd_dir):
    got = {r.table_name: r for r in jobs.build_warehouse(spark, odd_dir).collect()}
    events = read_table(spark, odd_dir, "stored_events")
    assert set(got) == {"raw_events", *MART_NAMES} and {r.rows_before for r in got.values()} == {0}
    assert got["raw_events"].rows_after == got["raw_events"].events == events.count()
    assert got[marts.DAILY_SUMMARY_NAME].events == events.count()
    for mart, query in ((marts.CATEGORY_STATS, marts.category_stats), (marts.BRAND_STATS, marts.brand_stats),
                        (marts.CONVERSION_FUNNEL, marts.conversion_funnel)):
        # Merging drops rows that measure nothing.
        rows = [sum(r[m] for m, _ in mart.counts) for r in query(events).collect() if any(r[m] for m in mart.measures)]
        assert (got[mart.name].rows_after, got[mart.name].events) == (len(rows), sum(rows))
