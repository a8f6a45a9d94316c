"""Ranges of topic offsets: merged into gapless runs, and messages looked up in them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PARTITION = ("topic", "partition")
# Messages are merged in stretches of so many offsets, so that a busy partition is spread over many tasks.
STRETCH = 10_000


def message_ranges(messages: DataFrame) -> DataFrame:
    """The messages' offsets as ranges without a gap, none of them across two stretches."""
    single = messages.select(*PARTITION, F.floor(F.col("offset") / STRETCH).alias("stretch"),
                             F.col("offset").alias("start_offset"), (F.col("offset") + 1).alias("end_offset"))
    return merged_ranges(single, (*PARTITION, "stretch")).drop("stretch")


def merged_ranges(ranges: DataFrame, by: tuple[str, ...] = PARTITION) -> DataFrame:
    """``ranges`` from ``start_offset`` up to but not including ``end_offset``, merged where
    they touch or overlap: per partition one row for every stretch without a gap."""
    order = Window.partitionBy(*by).orderBy("start_offset", "end_offset")
    reached = F.max("end_offset").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("start_offset") <= reached, 0).otherwise(1)
    return (ranges.where(F.col("start_offset") < F.col("end_offset"))
            .withColumn("opens", opens).withColumn("run", F.sum("opens").over(order))
            .groupBy(*by, "run").agg(F.min("start_offset").alias("start_offset"), F.max("end_offset").alias("end_offset"))
            .drop("run"))


def outside(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages that lie in none of the merged ``ranges``, which are few."""
    return messages.join(F.broadcast(ranges), inside(messages, ranges), "left_anti")


def inside(messages: DataFrame, ranges: DataFrame, by: tuple[str, ...] = PARTITION) -> Column:
    """Join condition: the message lies in the range."""
    same = [messages[c] == ranges[c] for c in by]
    within = (messages["offset"] >= ranges["start_offset"]) & (messages["offset"] < ranges["end_offset"])
    for condition in same:
        within = condition & within
    return within
