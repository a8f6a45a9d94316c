"""The warehouse on plain Parquet: raw table, quarantine, marts, the ingest's own metrics.

Layout under one root folder::

    raw_events/event_date=D/        cleaned events, by event day
    quarantine/received_date=D/     rejected messages, by the day they were written
    marts/<mart>/event_day=D/       partial rows of load batches and compacted rows
    mart_batches/<mart>/event_day=D/  the partial rows that compaction has merged
    crawler_events/event_date=D/    events moved out of the raw table
    metrics/                        samples of the ingest's counters and lag

Every row belongs to a load batch, and writing a batch again replaces its rows:
a replayed stream batch or a re-run load adds none.  Compacted mart rows have no
batch id; they equal the merged rows of ``mart_batches``, from which a day is
merged anew when one of its batches changes.  Readers of the marts always merge,
so they never see partial rows.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import lru_cache

from pyspark.errors import AnalysisException, ParseException, PySparkTypeError, PySparkValueError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions import event_date
from clickmart.operators import marts
from clickmart.schemas import LOADED_EVENT_COLUMNS, LOADED_EVENT_SCHEMA, RAW_EVENT_COLUMNS, REJECT_SCHEMA
from clickmart.sources.day_table import (
    BATCH_ID, append_days, create_days, days_of, put_batches, read_days, remove_batches, replace_days,
)

log = logging.getLogger(__name__)

RAW_SORT_KEYS = ("event_type", "user_id", "timestamp")
RAW_DAY = "event_date"
MART_DAY = "event_day"
REJECT_DAY = "received_date"
MART_NAMES = (marts.DAILY_SUMMARY_NAME, *[m.name for m in marts.SUMMED_MARTS])

# Repeating an action doesn't mend these.
LASTING_ERRORS = (AnalysisException, ParseException, PySparkTypeError, PySparkValueError, TypeError, KeyError,
                  AttributeError)


@dataclass(frozen=True)
class Warehouse:
    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw_events"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def metrics(self) -> str:
        """Samples of the ingest's own counters and lag, shaped like scraped ones."""
        return f"{self.root}/metrics"

    @property
    def stream_state(self) -> str:
        """What the ingest stream has read and counted so far."""
        return f"{self.root}/stream_state"

    @property
    def inserts(self) -> str:
        """Which insert brought each message of a backlog."""
        return f"{self.root}/inserts"

    @property
    def crawlers(self) -> str:
        """Events that were taken out of the raw table because a crawler made them."""
        return f"{self.root}/crawler_events"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    def merged_batches(self, name: str) -> str:
        return f"{self.root}/mart_batches/{name}"


def with_retries(action: Callable[[], None], first_wait_s: float = 1.0, max_wait_s: float = 30.0,
                 attempts: int | None = None) -> None:
    """Run ``action``; on failure wait 1 s, 2 s, 4 s ... (capped at 30 s) and retry,
    without end unless ``attempts`` limits it.  Errors that would come again, such
    as a missing column, are raised at once."""
    wait = first_wait_s
    attempt = 0
    while True:
        attempt += 1
        try:
            action()
            return
        except LASTING_ERRORS:
            raise
        except Exception as error:
            if attempt == attempts:
                raise
            log.warning("attempt %d failed, next in %.0f s: %s", attempt, wait, error)
            time.sleep(wait)
            wait = min(wait * 2, max_wait_s)


RAW_TABLE_SCHEMA = T.StructType(list(LOADED_EVENT_SCHEMA.fields)
                                + [T.StructField(RAW_DAY, T.DateType(), True)])
REJECT_TABLE_SCHEMA = T.StructType([*REJECT_SCHEMA.fields, T.StructField(BATCH_ID, T.LongType()),
                                    T.StructField(REJECT_DAY, T.DateType())])


def one_batch(spark: SparkSession, batch_id: int) -> DataFrame:
    return spark.createDataFrame([(batch_id,)], f"{BATCH_ID} bigint")


def write_raw_events(events: DataFrame, path: str, batch_id: int | None = None, new: bool = False) -> None:
    """Write raw rows to the raw table, partitioned by UTC event day.

    ``batch_id`` tags every row as one load batch; without it the rows' own
    ``batch_id`` column says which batch each belongs to.  Earlier rows of these
    batches are replaced, unless the batches are known to be ``new``.
    """
    rows = events if batch_id is None else events.withColumn(BATCH_ID, F.lit(batch_id))
    rows = (rows.select(*RAW_EVENT_COLUMNS, F.col(BATCH_ID).cast("bigint"))
            .withColumn(RAW_DAY, event_date()))
    spark = events.sparkSession
    if new:
        append_days(rows, path, RAW_DAY, RAW_SORT_KEYS)
        return
    batches = rows.select(BATCH_ID).distinct() if batch_id is None else one_batch(spark, batch_id)
    put_batches(rows, read_raw_events(spark, path), path, RAW_DAY, batches, RAW_SORT_KEYS)


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw table's rows, with ``batch_id`` and ``event_date``."""
    return read_days(spark, path, RAW_TABLE_SCHEMA)


def register_raw_table(spark: SparkSession, name: str, path: str, replace: bool = False) -> None:
    """Let SQL read the raw table as ``name``: a view of the folder, so that rows
    show as soon as they are loaded.  An existing view stays as it is unless it is
    to be ``replace``d by one of another folder."""
    if "." in name:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name.split('.')[0]}")
    create_days(spark, path, RAW_TABLE_SCHEMA, RAW_DAY)
    columns = ", ".join(f"`{c}`" for c in (*LOADED_EVENT_COLUMNS, RAW_DAY))
    create = "CREATE OR REPLACE VIEW" if replace else "CREATE VIEW IF NOT EXISTS"
    spark.sql(f"{create} {name} AS SELECT {columns} FROM parquet.`{path}`")


def write_rejects(rejected: DataFrame, path: str, batch_id: int, new: bool = False) -> None:
    """Write one batch's rejected messages to the quarantine table."""
    spark = rejected.sparkSession
    rows = (rejected.select(*[F.col(f.name) for f in REJECT_SCHEMA.fields])
            .withColumn(BATCH_ID, F.lit(batch_id).cast("bigint")).withColumn(REJECT_DAY, F.current_date()))
    if new:
        append_days(rows, path, REJECT_DAY)
    else:
        put_batches(rows, read_days(spark, path, REJECT_TABLE_SCHEMA), path, REJECT_DAY, one_batch(spark, batch_id))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return read_days(spark, path, REJECT_TABLE_SCHEMA).drop(REJECT_DAY)


# ---- marts -------------------------------------------------------------------

def with_mart_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(MART_DAY, F.to_date("event_hour" if name == marts.CONVERSION_FUNNEL.name else "event_date"))


def mart_partials(events: DataFrame) -> dict[str, DataFrame]:
    """Partial rows of all four marts, one group per load batch."""
    out = {marts.DAILY_SUMMARY_NAME: marts.daily_summary_states(events, by=(BATCH_ID,))}
    for spec in marts.SUMMED_MARTS:
        out[spec.name] = marts.build_mart(events, spec, by=(BATCH_ID,))
    return {name: with_mart_day(rows, name) for name, rows in out.items()}


@lru_cache(maxsize=1)
def _mart_schemas(spark: SparkSession) -> dict[str, T.StructType]:
    return {name: rows.schema for name, rows in mart_partials(spark.createDataFrame([], LOADED_EVENT_SCHEMA)).items()}


def create_mart(spark: SparkSession, wh: Warehouse, name: str) -> None:
    """Let a mart without any write be read by its path."""
    create_days(spark, wh.mart(name), _mart_schemas(spark)[name], MART_DAY)


def read_mart_rows(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """Partial rows of batches, and compacted rows (without batch id)."""
    return read_days(spark, wh.mart(name), _mart_schemas(spark)[name])


def read_merged_batches(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """The partial rows behind the mart's compacted rows."""
    return read_days(spark, wh.merged_batches(name), _mart_schemas(spark)[name])


def write_mart_partials(partials: dict[str, DataFrame], wh: Warehouse, batches: DataFrame | None = None) -> None:
    """Add partial rows to their marts, each as a Spark job of its own.

    They replace what ``batches`` gave the marts before; None says that these are new.
    """
    def write_one(name: str, rows: DataFrame) -> None:
        if batches is None:
            append_days(rows, wh.mart(name), MART_DAY)
            return
        spark = rows.sparkSession
        put_batches(rows, read_mart_rows(spark, wh, name), wh.mart(name), MART_DAY, batches)
        _remove_merged(spark, wh, name, batches)

    run_concurrently([lambda n=name, r=rows: write_one(n, r) for name, rows in partials.items()])


def _remove_merged(spark: SparkSession, wh: Warehouse, name: str, batches: DataFrame) -> None:
    """Take what ``batches`` gave to compacted rows out of them."""
    merged = read_merged_batches(spark, wh, name)
    days = remove_batches(merged, wh.merged_batches(name), MART_DAY, batches)
    if days:
        inside = F.col(MART_DAY).isin(days)
        partial = read_mart_rows(spark, wh, name).where(inside & F.col(BATCH_ID).isNotNull())
        rows = merge_rows(read_merged_batches(spark, wh, name).where(inside), name)
        replace_days(partial.unionByName(as_compacted(rows, name)), wh.mart(name), MART_DAY, days)


def as_compacted(merged: DataFrame, name: str) -> DataFrame:
    return with_mart_day(merged, name).withColumn(BATCH_ID, F.lit(None).cast("bigint"))


def compact_rows(spark: SparkSession, wh: Warehouse, name: str) -> None:
    """Merge the rows of each day that has partial ones, and put these aside.

    They are put aside first: after a failure in between, another call finds them
    in both places and starts over.
    """
    held = read_mart_rows(spark, wh, name)
    partial = held.where(F.col(BATCH_ID).isNotNull())
    days = days_of(partial, MART_DAY)
    if not days:
        return
    put_batches(partial, read_merged_batches(spark, wh, name), wh.merged_batches(name), MART_DAY, partial.select(BATCH_ID).distinct())
    behind = read_merged_batches(spark, wh, name).where(F.col(MART_DAY).isin(days))
    replace_days(as_compacted(merge_rows(behind, name), name), wh.mart(name), MART_DAY, days)


def merge_rows(rows: DataFrame, name: str) -> DataFrame:
    """Merged rows still in partial form (states kept, labels may be NULL)."""
    if name == marts.DAILY_SUMMARY_NAME:
        return marts.merge_daily_summary(rows)
    return marts.merge_mart(rows, {s.name: s for s in marts.SUMMED_MARTS}[name])


def read_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    """A mart as readers see it: one merged row per key."""
    rows = merge_rows(read_mart_rows(spark, wh, name), name)
    if name == marts.DAILY_SUMMARY_NAME:
        return marts.estimate_daily_summary(rows)
    return marts.finish_mart(rows, {s.name: s for s in marts.SUMMED_MARTS}[name])


def run_concurrently(actions: list[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs and wait for all of them."""
    if len(actions) == 1:
        actions[0]()
        return
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        for done in [pool.submit(a) for a in actions]:
            done.result()
