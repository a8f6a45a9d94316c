"""Uniform random order of a table in shards of exact size.

How many rows each input partition sends to each shard is drawn first, from the
distribution these counts have under a uniform shuffle: a table with fixed row
and column sums, filled by multivariate hypergeometric draws.  Each partition
then orders its rows at random and deals them out by those counts, and each
shard orders what it received at random again.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

# Rows of a shard that one task puts in order, on average.
ORDERED_AT_ONCE = 1_000_000
# Spark adds the partition's number to a seed; seeds this far apart never meet.
SEEDS_APART = 1 << 40


def communication_matrix(held: list[int], n_shards: int, seed: int) -> np.ndarray:
    """Rows each partition sends to each shard; shard sizes differ by one at most."""
    total = sum(held)
    left = np.full(n_shards, total // n_shards, dtype=np.int64)
    left[:total % n_shards] += 1
    draw = np.random.default_rng(seed)
    sent = np.zeros((len(held), n_shards), dtype=np.int64)
    for i, rows in enumerate(held):
        # One shard after the other: how many of this partition's rows fall into it.
        others = int(left.sum())
        for j in range(n_shards):
            others -= int(left[j])
            sent[i, j] = _hypergeometric(draw, int(left[j]), others, rows)
            rows -= int(sent[i, j])
        left -= sent[i]
    return sent


def _hypergeometric(draw: np.random.Generator, good: int, bad: int, taken: int) -> int:
    if not taken or not good:
        return 0
    if not bad:
        return taken
    if good + bad < 1_000_000_000:
        return int(draw.hypergeometric(good, bad, taken))
    # Beyond the generator's range: the distribution itself, from the ratios of
    # neighbouring counts, as far around its peak as a double can tell from 0.
    total = good + bad
    peak = (good + 1) * (taken + 1) // (total + 2)
    spread = (taken * (good / total) * (bad / total) * ((total - taken) / (total - 1))) ** 0.5
    reach = int(12 * spread) + 50
    counts = np.arange(max(0, taken - bad, peak - reach), min(good, taken, peak + reach) + 1, dtype=np.float64)
    k = counts[:-1]
    logs = np.r_[0.0, np.cumsum(np.log((good - k) / (k + 1)) + np.log((taken - k) / (bad - taken + k + 1)))]
    upto = np.cumsum(np.exp(logs - logs.max()))
    return int(counts[np.searchsorted(upto, draw.random() * upto[-1], side="right")])


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0,
                        shard: str = "shard", slot: str = "slot") -> DataFrame:
    """``rows`` with a shard number and a gapless position in the shard, from 0.

    Every assignment of rows to places is equally likely, shard sizes differ by
    one at most, and equal rows are placed apart from each other like any two
    rows.  Columns and nulls are kept; an empty table gives an empty result.
    The seed fixes the drawn counts; the rows' order also depends on how the
    input is partitioned.  Columns named like the two new ones are replaced.

    Only one count a partition and shard passes through the driver.
    """
    own = rows.drop(shard, slot)
    columns = [F.col(f"`{c}`") for c in own.columns]
    # Written once: a partition that is computed again would draw other numbers.
    dealt = stored(own.select(
        F.struct(*columns).alias("row"), F.spark_partition_id().alias("part"),
        F.rand(seed).alias("first"), F.rand(seed + SEEDS_APART).alias("second")), "shuffle")
    held = {r["part"]: r["count"] for r in dealt.groupBy("part").count().collect()}
    parts = sorted(held)
    upto = np.cumsum(communication_matrix([held[p] for p in parts], n_shards, seed), axis=1)
    spark = rows.sparkSession
    counts = spark.createDataFrame([(p, u) for p, u in zip(parts, upto.tolist())], "part int, upto array<long>")
    place = F.row_number().over(Window.partitionBy("part").orderBy("first", "second"))
    # Within a shard, rows with a similar second number form a piece of their own,
    # so that no task orders a whole shard.
    pieces = max(1, sum(held.values()) // n_shards // ORDERED_AT_ONCE)
    sent = stored(
        dealt.withColumn("place", place).join(F.broadcast(counts), "part")
        .select("row", "second", F.size(F.filter("upto", lambda u: u < F.col("place"))).alias("shard"),
                F.floor(F.col("second") * pieces).cast("int").alias("piece")), "shuffle")
    sizes = sent.groupBy("shard", "piece").count()
    before = F.coalesce(F.sum("count").over(
        Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("shard", "piece", before.alias("start"))
    inner = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("second"))
    return (sent.withColumn("inner", inner).join(F.broadcast(starts), ["shard", "piece"])
            .select("row.*", F.col("shard").alias(shard), (F.col("start") + F.col("inner") - 1).alias(slot)))
