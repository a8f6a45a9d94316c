"""Column expressions that several operators use."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, also where lambdas read it."""
    return F.transform(F.array(value), use)[0]


def row_identity(id_col: str, text_col: str) -> list[Column]:
    """128 bits that tell documents apart by id and text; equal rows are one document."""
    both = F.col(id_col), F.col(text_col)
    return [F.xxhash64(*both), F.xxhash64(F.lit(1), *both)]
