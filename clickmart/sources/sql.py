"""Ad-hoc SQL over the warehouse: register its tables, then run parameterised SQL."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from clickmart.functions import USER_SKETCH_LG_ENTRIES
from clickmart.operators import marts
from clickmart.sources.warehouse import (
    MART_NAMES, Warehouse, create_mart, read_mart, read_raw_events, read_rejects, register_raw_table,
)


def register_warehouse(spark: SparkSession, wh: Warehouse, marts_present: bool = True) -> None:
    """Expose the raw table, the quarantine and the merged marts as views.

    Views are ``raw_events``, ``quarantine`` and one per mart; the mart views
    always merge partial rows, so SQL never sees them.
    """
    read_raw_events(spark, wh.raw).createOrReplaceTempView("raw_events")
    read_rejects(spark, wh.quarantine).createOrReplaceTempView("quarantine")
    if marts_present:
        for name in MART_NAMES:
            read_mart(spark, wh, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, text: str, params: dict[str, Any] | None = None) -> DataFrame:
    """Run Spark SQL with named parameters (``:name`` markers), never by string pasting."""
    return spark.sql(text, args=params or {})


def mart_view_sql(wh: Warehouse, name: str) -> str:
    """A SELECT that merges a mart's partial rows, as readers should see them."""
    rows = f"SELECT * FROM parquet.`{wh.mart(name)}`"
    if name == marts.DAILY_SUMMARY_NAME:
        keys = ", ".join(marts.DAILY_SUMMARY_KEYS)
        return (f"SELECT {keys}, CAST(sum(event_count) AS BIGINT) AS event_count, "
                f"CAST(theta_sketch_estimate(theta_union_agg({marts.USERS_STATE}, "
                f"{USER_SKETCH_LG_ENTRIES})) AS DOUBLE) AS unique_users "
                f"FROM ({rows}) GROUP BY {keys}")
    spec = {m.name: m for m in marts.SUMMED_MARTS}[name]
    keys = ", ".join(spec.keys)
    sums = [f"CAST(sum({m}) AS BIGINT) AS {m}" for m, _ in spec.counts]
    if spec.revenue:
        sums.append(f"CAST(sum({spec.revenue}) AS DOUBLE) AS {spec.revenue}")
    label = [f"coalesce(min({spec.label}), '') AS {spec.label}"] if spec.label else []
    nonzero = " OR ".join(f"sum({m}) <> 0" for m in spec.measures)
    return (f"SELECT {keys}, {', '.join(label + sums)} FROM ({rows}) "
            f"GROUP BY {keys} HAVING {nonzero}")


def create_warehouse(spark: SparkSession, wh: Warehouse, raw_db: str = "dwh",
                     marts_db: str = "marts") -> None:
    """Create the two namespaces, the raw table and the merging mart views.

    Safe to repeat: what exists stays.  In a new warehouse all five are empty;
    whatever is written to their folders later shows without another call.
    Mart views merge partial rows in the query.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {raw_db}")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {marts_db}")
    register_raw_table(spark, f"{raw_db}.raw_events", wh.raw)
    for name in MART_NAMES:
        create_mart(spark, wh, name)
        spark.sql(f"CREATE VIEW IF NOT EXISTS {marts_db}.{name} AS {mart_view_sql(wh, name)}")
