"""Intermediate tables in the shared folder that every executor can reach."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.session import new_work_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and return the written table.

    Cuts the lineage: what follows reads the files, also after an executor is
    lost, and sees the same values of random or partition-dependent columns.
    """
    path = f"{new_work_dir(df.sparkSession, label)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, or a variant of it that no column of ``df`` has (in any case)."""
    taken = {c.lower() for c in df.columns}
    name = wanted
    while name.lower() in taken:
        name = f"_{name}"
    return name


# Keys that hold more than one in this many rows are joined by broadcast.
HEAVY_SHARE = 10_000


def join_counted(rows: DataFrame, counted: DataFrame, keys: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, where a few keys may hold most rows.

    ``counted`` has one row a key, with the number ``n`` of its rows out of
    ``total``.  At most ``HEAVY_SHARE`` keys can hold more than one in that many
    rows, so these are broadcast, and their rows stay where they are.
    """
    heavy = counted.where(F.col("n") * HEAVY_SHARE > total)
    light = counted.where(F.col("n") * HEAVY_SHARE <= total)
    rest = rows.join(F.broadcast(heavy.select(*keys)), keys, "left_anti").join(light, keys)
    return rows.join(F.broadcast(heavy), keys).unionByName(rest)
