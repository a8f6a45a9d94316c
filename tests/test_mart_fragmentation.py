"""Fragmentation report: partial rows per period add up to what was written."""

from pyspark.sql import functions as F

from clickmart import jobs
from clickmart.operators import marts
from clickmart.sources.tables import read_table


def test_partial_rows_add_up(spark, odd_dir):
    report = jobs.mart_fragmentation(spark, odd_dir)
    events = read_table(spark, odd_dir, "stored_events")
    got = {r.mart: (r.p, r.m) for r in report.groupBy("mart").agg(
        F.sum("partial_rows").alias("p"), F.sum("merged_rows").alias("m")).collect()}
    funnel_parts = marts.build_mart(events, marts.CONVERSION_FUNNEL, by=("batch_id",)).count()
    funnel_merged = marts.merge_mart(marts.build_mart(events, marts.CONVERSION_FUNNEL),
                                     marts.CONVERSION_FUNNEL).count()
    assert got["conversion_funnel"] == (funnel_parts, funnel_merged)
    daily_parts = marts.daily_summary_states(events, by=("batch_id",)).count()
    assert got[marts.DAILY_SUMMARY_NAME][0] == daily_parts
    assert report.where("partial_rows < merged_rows").count() == 0
