"""Text normalisation that Spark has no built-in for.

Unicode NFC normalisation and full Unicode lower-casing are not Spark SQL
functions, so they run as an Arrow-batched pandas UDF.  Callers apply it to
distinct texts after a partial aggregation, so Python sees far fewer rows
than there are events.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def normalize_search(text: str | None) -> str | None:
    """NFC, full lower case, outer white space removed, inner runs made one space."""
    if text is None:
        return None
    return " ".join(unicodedata.normalize("NFC", text).lower().split())


@F.pandas_udf(T.StringType())
def _normalize_batch(texts: pd.Series) -> pd.Series:
    return texts.map(normalize_search)


def normalize_search_text(c: Column) -> Column:
    """Column form of ``normalize_search``."""
    return _normalize_batch(c)
