"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``.

    Returns ``node, root`` for every node but the roots themselves.  Each round
    hangs a node's larger neighbours, then its smaller ones, on the smallest
    node it knows; the table never grows beyond the edges plus nodes, and the
    number of rounds grows with the logarithm of a component's diameter.  Null
    ends and loops are ignored; repeated edges count once.
    """
    a, b = F.col("a"), F.col("b")
    links = stored(
        edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(),
        "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(a, F.min("b")).alias("low"))
        larger = both.where(b > a).join(lowest, "a").select(b.alias("a"), F.col("low").alias("b"))
        larger = larger.where(a != b).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        links = stored(
            smaller.select(b.alias("a"), F.col("low").alias("b"))
            .union(lowest.select("a", F.col("low").alias("b")))
            .where(a != b).distinct(), "links")
