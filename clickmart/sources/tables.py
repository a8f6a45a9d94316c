"""Reading the shop's Parquet tables by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickmart.schemas import CATALOG_SCHEMA, LOADED_EVENT_SCHEMA, METRIC_SCHEMA, WIRE_SCHEMA

# Each table is read with its declared schema, never an inferred one.
_SCHEMAS = {
    "wire_events": WIRE_SCHEMA,
    "stored_events": LOADED_EVENT_SCHEMA,
    "product_catalog": CATALOG_SCHEMA,
    "metric_samples": METRIC_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; known tables get their fixed schema."""
    path = table_path(tables_dir, name)
    schema = _SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.parquet(path)
    # Nullability in the files may be looser than the declared schema; keep the
    # declared column order and types without asserting non-null.
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
