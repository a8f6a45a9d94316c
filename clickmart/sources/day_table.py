"""Parquet tables partitioned by day whose days are replaced as a whole.

New rows are appended.  Rows are changed or removed by writing the days that
hold them again, with dynamic partition overwrite: the new files are written
aside and take the old ones' place when the job ends.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH_ID = "batch_id"
# Holds the file that gives an empty table its columns.
FIRST_DAY = date(1970, 1, 1)
# Small jobs that empty a day each and run at the same time.
EMPTIED_AT_ONCE = 16


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is there, on any storage Spark can reach."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def read_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table's rows; none if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def create_days(spark: SparkSession, path: str, schema: T.StructType, day: str) -> None:
    """Let an unwritten table be read by its path: an empty file carries its columns."""
    if not path_exists(spark, path):
        _clear_day(spark, path, schema, day, FIRST_DAY)


def _clear_day(spark: SparkSession, path: str, schema: T.StructType, day: str, value: date) -> None:
    columns = T.StructType([f for f in schema.fields if f.name != day])
    spark.createDataFrame([], columns).coalesce(1).write.mode("overwrite").parquet(f"{path}/{day}={value}")


def append_days(rows: DataFrame, path: str, day: str, sort: tuple[str, ...] = ()) -> None:
    """Add rows to their days.  ``rebalance`` lets AQE split a heavy day over
    several tasks and merge light ones; files are sorted for row-group skipping."""
    laid_out(rows, day, sort).write.mode("append").partitionBy(day).parquet(path)


def laid_out(rows: DataFrame, day: str, sort: tuple[str, ...]) -> DataFrame:
    return rows.hint("rebalance", day).sortWithinPartitions(day, *sort)


def replace_days(rows: DataFrame, path: str, day: str, days: list[date], sort: tuple[str, ...] = ()) -> None:
    """Make ``days`` hold exactly ``rows``, which may be read from the table itself."""
    left = {r[0] for r in rows.select(day).distinct().collect()}
    if left:
        (laid_out(rows, day, sort).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(day).parquet(path))
    gone = sorted(set(days) - left)
    if gone:
        with ThreadPoolExecutor(max_workers=min(len(gone), EMPTIED_AT_ONCE)) as pool:
            list(pool.map(lambda value: _clear_day(rows.sparkSession, path, rows.schema, day, value), gone))


def days_of(rows: DataFrame, day: str) -> list[date]:
    """The days that hold rows; a table has few."""
    return sorted(r[0] for r in rows.select(day).distinct().collect())


def remove_rows(table: DataFrame, path: str, day: str, unwanted: Callable[[DataFrame], DataFrame],
                wanted: Callable[[DataFrame], DataFrame], sort: tuple[str, ...] = ()) -> list[date]:
    """Write the days that hold ``unwanted`` rows again with the ``wanted`` ones; returns these days."""
    days = days_of(unwanted(table), day)
    if days:
        replace_days(wanted(table.where(F.col(day).isin(days))), path, day, days, sort)
    return days


def remove_batches(table: DataFrame, path: str, day: str, batches: DataFrame, sort: tuple[str, ...] = ()) -> list[date]:
    """Remove the rows of ``batches(batch_id)``; returns the days that held some."""
    return remove_rows(table, path, day, lambda rows: rows.join(batches, BATCH_ID, "left_semi"),
                       lambda rows: rows.join(batches, BATCH_ID, "left_anti"), sort)


def put_batches(rows: DataFrame, table: DataFrame, path: str, day: str, batches: DataFrame, sort: tuple[str, ...] = ()) -> None:
    """Write the rows of ``batches(batch_id)`` in place of those that ``table`` has of them."""
    days = days_of(table.join(batches, BATCH_ID, "left_semi"), day)
    if not days:
        append_days(rows, path, day, sort)
        return
    changed = F.col(day).isin(days)
    others = table.where(changed).join(batches, BATCH_ID, "left_anti")
    replace_days(others.unionByName(rows.where(changed)), path, day, days, sort)
    append_days(rows.where(~changed), path, day, sort)
