"""Physical plans: pruning, pushdown, broadcast lookups and no Python in the marts."""

from clickmart import jobs
from clickmart.plans.maintenance import scan_events
from clickmart.sources.tables import read_table
from clickmart.sources.warehouse import read_raw_events, write_raw_events
from clickmart.session import new_work_dir


def _plan(df):
    # Scan details are abbreviated to 100 characters unless this is raised.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_prunes_days_and_pushes_filters(spark, small_dir):
    root = new_work_dir(spark, "plan-scan")
    write_raw_events(read_table(spark, small_dir, "stored_events"), f"{root}/raw")
    df = scan_events(read_raw_events(spark, f"{root}/raw"), "2026-02-10 00:00:00",
                     "2026-02-17 00:00:00", ["search"], "user_00000042")
    plan = _plan(df)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert "PushedFilters: [" in plan and "EqualTo(user_id,user_00000042)" in plan


def test_catalogue_join_is_broadcast(spark, small_dir):
    plan = _plan(jobs.attach_product(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_marts_have_no_python(spark, small_dir):
    for job in (jobs.daily_events_summary, jobs.category_stats, jobs.brand_stats,
                jobs.conversion_funnel, jobs.ingest_events):
        plan = _plan(job(spark, small_dir))
        assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    df = jobs.conversion_funnel(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<event_type:string,timestamp:timestamp>" in plan
