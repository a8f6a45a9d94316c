"""Exact percentiles of groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(rows: DataFrame, value: str, bucket: Column, percents: tuple[int, ...],
                      by: tuple[str, ...] = ()) -> DataFrame:
    """Per group and percent: the smallest ``value`` that at least so many percent of its rows don't exceed.

    ``bucket`` is a coarser form of the value that rises with it.  Buckets are
    counted first, and only those that hold an answer are looked into, so no task
    sees all values of a large group.  NULL values are left out.  Returns ``by``,
    ``percent`` and ``value``.
    """
    counted = (rows.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("value")).agg(F.count("*").alias("n"))
               .withColumn("bucket", bucket))
    group = Window.partitionBy(*by) if by else Window.partitionBy(F.lit(0))
    so_far = F.sum("n").over(group.orderBy("bucket"))
    wanted = (counted.groupBy(*by, "bucket").agg(F.sum("n").alias("n"))
              .select(*by, "bucket", (so_far - F.col("n")).alias("before"), so_far.alias("reached"), F.sum("n").over(group).alias("total"))
              .withColumn("percent", F.explode(F.array(*map(F.lit, percents))))
              .withColumn("place", F.ceil(F.col("percent") * F.col("total") / 100))
              .where((F.col("before") < F.col("place")) & (F.col("place") <= F.col("reached"))))
    inside = F.sum("n").over(Window.partitionBy(*by, "percent").orderBy("value"))
    found = counted.join(wanted.select(*by, "bucket", "before", "percent", "place"), [*by, "bucket"]).withColumn("reached", F.col("before") + inside)
    return found.where(F.col("reached") >= F.col("place")).groupBy(*by, "percent").agg(F.min("value").alias("value"))
