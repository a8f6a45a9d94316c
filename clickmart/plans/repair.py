"""Repairs of a loaded warehouse: lost and doubled inserts, and traffic that isn't shoppers'."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions import event_date, users_estimate, users_union
from clickmart.operators import marts
from clickmart.plans.maintenance import rebuild_marts
from clickmart.schemas import LOADED_EVENT_COLUMNS, RAW_EVENT_COLUMNS
from clickmart.sources.day_table import BATCH_ID, append_days, days_of, read_days, replace_days
from clickmart.sources.warehouse import (
    RAW_DAY, RAW_SORT_KEYS, RAW_TABLE_SCHEMA, Warehouse, read_mart_rows, read_raw_events,
)

CONTENT = tuple(c for c in RAW_EVENT_COLUMNS if c != "processed_at")
# Copies of one row that are written from one array.
COPIES_AT_ONCE = 10_000


# ---- lost and doubled inserts --------------------------------------------------------

def _digest(rows: DataFrame) -> DataFrame:
    """Adds ``content``: equal for rows that differ only in how they were loaded."""
    return rows.withColumn("content", F.sha2(F.to_json(F.struct(*[F.col(c) for c in CONTENT if c != "timestamp"],
                                                               F.unix_micros("timestamp").alias("at"))), 256))


def compare_with_topic(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Per event day: rows by the topic (``expected``), rows ``lost`` and rows in ``surplus``."""
    def counted(rows: DataFrame, name: str) -> DataFrame:
        return _digest(rows).groupBy(event_date().alias(RAW_DAY), "content").agg(F.count("*").alias(name))

    both = counted(sent, "sent").unionByName(counted(stored, "stored"), allowMissingColumns=True)
    each = both.groupBy(RAW_DAY, "content").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("sent", "stored")])
    return each.groupBy(RAW_DAY).agg(
        F.sum("sent").alias("expected"), F.sum(F.greatest(F.col("sent") - F.col("stored"), F.lit(0))).alias("lost"),
        F.sum(F.greatest(F.col("stored") - F.col("sent"), F.lit(0))).alias("surplus"))


def _reconciled(stored: DataFrame, sent: DataFrame, batch_id: int) -> DataFrame:
    """As many copies of each row as were ``sent``: stored ones first, then new ones."""
    loaded = stored.select(*LOADED_EVENT_COLUMNS).withColumn("new", F.lit(False))
    supply = loaded.unionByName(sent.select(*RAW_EVENT_COLUMNS, F.lit(batch_id).cast("bigint").alias(BATCH_ID), F.lit(True).alias("new")))
    # Equal rows become one with a number first, so many copies don't meet in one task.
    counted = _digest(supply.groupBy(*supply.columns).agg(F.count("*").alias("n")))
    same = Window.partitionBy("content")
    wanted = F.sum(F.when(F.col("new"), F.col("n")).otherwise(0)).over(same)
    before = F.sum("n").over(same.orderBy("new", "processed_at", BATCH_ID)) - F.col("n")
    kept = counted.withColumn("copies", F.least(F.col("n"), wanted - before)).where(F.col("copies") > 0)
    blocks = kept.withColumn("first", F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(COPIES_AT_ONCE))))
    size = F.least(F.col("copies") - F.col("first"), F.lit(COPIES_AT_ONCE)).cast("int")
    return blocks.withColumn("copy", F.explode(F.array_repeat(F.lit(0), size))).select(*LOADED_EVENT_COLUMNS)


def reconcile_raw_table(spark: SparkSession, wh: Warehouse, sent: DataFrame, batch_id: int, copy_path: str,
                        first_day: date | None = None) -> DataFrame:
    """Let the raw table hold each event of the topic as often as it was sent, and the marts follow.

    ``sent`` has the cleaned events of the topic, each message once.  Lost ones are
    loaded as batch ``batch_id``.  Where the topic no longer has all messages, days
    before ``first_day`` stay as they are.  Only days with a difference are written,
    so a second repair changes nothing.  They are written to ``copy_path`` and the
    marts corrected before the table changes: a repair that fails starts over.
    Returns the days with their differences and the rows ``stored`` afterwards.
    """
    def in_reach(rows: DataFrame) -> DataFrame:
        return rows if first_day is None else rows.where(event_date() >= F.lit(first_day))

    found = compare_with_topic(in_reach(read_raw_events(spark, wh.raw)), in_reach(sent)).collect()  # one row a day
    days = sorted(r[RAW_DAY] for r in found if r["lost"] or r["surplus"])
    if days:
        raw, changed = read_raw_events(spark, wh.raw), F.col(RAW_DAY).isin(days)
        rows = _reconciled(raw.where(changed), sent.where(event_date().isin(days)), batch_id)
        append_days(rows.withColumn(RAW_DAY, event_date()), copy_path, RAW_DAY)
        repaired = read_raw_events(spark, copy_path)
        rebuild_marts(spark, raw.where(~changed).unionByName(repaired), wh, days[0], days[-1])
        replace_days(repaired, wh.raw, RAW_DAY, days, RAW_SORT_KEYS)
    held = read_raw_events(spark, wh.raw).groupBy(RAW_DAY).agg(F.count("*").alias("stored"))
    report = spark.createDataFrame(found, f"{RAW_DAY} date, expected bigint, lost bigint, surplus bigint")
    return report.join(held, RAW_DAY, "left").fillna(0, ["stored"])


# ---- crawlers ---------------------------------------------------------------------------

def _set_aside(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return read_days(spark, wh.crawlers, RAW_TABLE_SCHEMA)


def remove_crawler_traffic(spark: SparkSession, wh: Warehouse, share_percent: int = 5) -> DataFrame:
    """Move the events of accounts with more than ``share_percent`` of all events out of the raw table.

    They go to a table of their own and the marts are corrected.  Shares count the
    moved events too, so a second run changes nothing.  The copies and the marts are
    complete before the originals go; after a failure in between, events that are in
    both places count once and the next run starts over.  ``''`` is no account.
    Returns, per day, the events moved and the shoppers' figures by the marts.
    """
    raw, aside = read_raw_events(spark, wh.raw), _set_aside(spark, wh)
    # A load's events of an account leave a day together.
    load = [RAW_DAY, BATCH_ID, "user_id"]
    moved = aside.groupBy(*load).agg(F.count("*").alias("moved"))
    loads = raw.groupBy(*load).agg(F.count("*").alias("held")).join(moved, load, "full")
    users = loads.groupBy("user_id").agg(F.sum(F.coalesce("held", "moved")).alias("n"))
    total = users.agg(F.sum("n")).first()[0] or 0
    # Fewer than 100 / share_percent accounts can have such a share.
    crawlers = [r[0] for r in users.where((F.col("user_id") != "") & (F.col("n") * 100 > total * share_percent)).collect()]
    leaving = F.col("user_id").isin(crawlers)
    days = days_of(raw.where(leaving), RAW_DAY) if crawlers else []
    if days:
        inside = F.col(RAW_DAY).isin(days)
        going = raw.where(inside & leaving)
        others = aside.where(inside).join(going.select(*load).distinct(), load, "left_anti")
        replace_days(others.unionByName(going), wh.crawlers, RAW_DAY, days, RAW_SORT_KEYS)
        rebuild_marts(spark, raw.where(~leaving), wh, days[0], days[-1])
        replace_days(raw.where(inside & ~leaving), wh.raw, RAW_DAY, days, RAW_SORT_KEYS)
    return shopper_traffic(spark, wh)


def shopper_traffic(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Per day: events set aside, and events, users, views and checkouts that the daily mart has."""
    of_type = {name: F.sum(F.when(F.col("event_type") == kind, F.col("event_count")).otherwise(0))
               for name, kind in (("product_views", "product_view"), ("checkouts", "checkout"))}
    left = read_mart_rows(spark, wh, marts.DAILY_SUMMARY_NAME).groupBy(RAW_DAY).agg(
        F.sum("event_count").alias("events"), users_union(marts.USERS_STATE).alias("state"), *[c.alias(n) for n, c in of_type.items()])
    left = left.withColumn("users", users_estimate("state"))
    gone = _set_aside(spark, wh).groupBy(RAW_DAY).agg(F.count("*").alias("removed"))
    counts = ("removed", "events", "users", "product_views", "checkouts")
    return gone.join(left, RAW_DAY, "full").select(RAW_DAY, *counts).fillna(0, list(counts))
