"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Rows become leaves; the leaves of each group form a tree whose nodes join up to
``WIDTH`` neighbours, and the groups' roots form one more tree.  Builders work
on aligned stretches of ``BLOCK`` nodes apart from each other.  Each appends its
nodes in the order in which they are completed (postorder), so a node's place in
the builder's log follows from subtree sizes alone and proofs look up siblings
by place.  The tops of all stretches are the nodes of the next stretches.

A digest is the lowercase hexadecimal SHA-256 of what it covers, run together.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.storage import stored

WIDTH = 8
# Levels that one builder completes, and the nodes it starts from.
LEVELS = 3
BLOCK = WIDTH ** LEVELS

_PATH = "array<struct<left: string, right: string>>"
_TREE = ["tree", "block"]


def leaf_digest(*values: Column) -> Column:
    """The digest of a row: each value as its length in UTF-8 bytes, ``:`` and its text; null as ``-``."""
    framed = [F.coalesce(F.concat(F.octet_length(v.cast("string")).cast("string"), F.lit(":"), v.cast("string")),
                         F.lit("-")) for v in values]
    return F.sha2(F.concat(*framed), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def siblings_digest(path: Column) -> Column:
    """One digest over all siblings of a path, from the leaf's run to the root's."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def append_log(leaves: list[str], levels: int = LEVELS) -> list[str]:
    """All nodes over ``leaves`` in the order of their completion; the last is the top."""
    log: list[str] = []
    runs: list[list[str]] = [[] for _ in range(levels)]
    for done, node in enumerate(leaves, 1):
        for level, run in enumerate(runs):
            log.append(node)
            run.append(node)
            if done < len(leaves) and done % WIDTH ** (level + 1):
                break
            node = sha256("".join(run).encode()).hexdigest()
            run.clear()
        else:
            log.append(node)
    return log


def log_place(level: int, index: np.ndarray, leaves: int, levels: int = LEVELS) -> np.ndarray:
    """Where :func:`append_log` puts the ``index``-th node of a level.

    Before it come the nodes of its own and lower levels up to the end of its
    subtree, and the higher ones that end before its subtree starts.
    """
    inside = sum(np.minimum(-(-leaves // WIDTH ** low), (index + 1) * WIDTH ** (level - low)) for low in range(level + 1))
    return inside - 1 + sum(index // WIDTH ** (high - level) for high in range(level + 1, levels + 1))


def tree_levels(nodes: int) -> int:
    """Levels above ``nodes`` neighbours until one is left, at most those of a builder."""
    levels = 0
    while levels < LEVELS and nodes > WIDTH ** levels:
        levels += 1
    return levels


@dataclass(frozen=True)
class Manifest:
    """``rows`` has the kept columns, ``leaf``, and its ``tree`` and ``index``; ``logs`` the
    builders' logs, lowest first; ``tops`` each tree's root; ``crown`` the tree over these."""

    rows: DataFrame
    logs: list[DataFrame]
    tops: DataFrame
    crown: Manifest | None = None

    @property
    def root(self) -> str | None:
        """The digest of the whole dataset; null if it has no rows."""
        top = (self.crown or self).tops.first()
        return top and top["digest"]


def build_manifest(docs: DataFrame, leaf: Column, group: Column, order: Column, keep: list[str]) -> Manifest:
    """Build the manifest of ``docs``.

    Each row's ``leaf`` is a :func:`leaf_digest`.  Rows are grouped by the text of
    ``group`` (null is a group of its own, the first) and ordered by ``order``,
    nulls first; rows that share it by their digest.  Equal rows are leaves of
    their own.  The columns ``keep`` go along to the proofs.  A hot group is cut
    into stretches like any other.  An empty table has no root.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("kept")
    # A mark before the text keeps null apart from '' and first in byte order.
    tree = F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit("")).alias("tree")
    lower = _build(docs.select(tree, order.alias("order"), leaf.alias("digest"), kept))
    crown = _build(lower.tops.select(F.lit("").alias("tree"), F.col("tree").alias("order"), "digest",
                                     F.struct("tree").alias("kept")))
    return Manifest(lower.rows, lower.logs, lower.tops, crown)


def _build(leaves: DataFrame) -> Manifest:
    rows = stored(_numbered(stored(leaves, "leaves")), "leaves")
    most = rows.agg(F.max("size")).first()[0] or 0
    nodes, logs = rows.select("tree", "index", "size", "digest"), []
    while True:
        log = stored(nodes.withColumn("block", F.floor(F.col("index") / BLOCK)).groupBy(*_TREE).applyInArrow(
            _append_stretch, "tree string, block long, size long, nodes array<string>"), "log")
        logs.append(log)
        if most <= BLOCK:
            break
        most = -(-most // BLOCK)
        nodes = log.where(F.col("size") > BLOCK).select(
            "tree", F.col("block").alias("index"), F.ceil(F.col("size") / BLOCK).alias("size"),
            F.element_at("nodes", -1).alias("digest"))
    tops = [log.where(F.col("size") <= BLOCK).select("tree", F.element_at("nodes", -1).alias("digest")) for log in logs]
    union = tops[0]
    for top in tops[1:]:
        union = union.unionByName(top)
    return Manifest(rows, logs, union)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Add each leaf's ``index`` within its tree and the tree's ``size``.

    Rows are sorted in ranges; a row's index is its place in its range plus the
    number of its tree's rows in earlier ranges.
    """
    tie = "tie"  # spreads equal rows over ranges
    keys = ["tree", F.col("order").asc_nulls_first(), "digest", tie]
    placed = stored(
        leaves.withColumn(tie, F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
        .drop(tie, "order").withColumn("range", F.spark_partition_id()).withColumn("at", F.monotonically_increasing_id()),
        "leaves")
    ranges = placed.groupBy("tree", "range").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    ranges = ranges.select("tree", "range", F.sum("n").over(tree).alias("size"), (
        F.sum("n").over(tree.orderBy("range")) - F.col("n") - F.col("first")).alias("shift"))
    return placed.join(ranges, ["tree", "range"]).withColumn("index", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _append_stretch(key: tuple, nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("index")
    size = nodes["size"][0].as_py()
    log = append_log(nodes["digest"].to_pylist(), tree_levels(size))
    return pa.table({"tree": [key[0].as_py()], "block": pa.array([key[1].as_py()], pa.int64()),
                     "size": pa.array([size], pa.int64()), "nodes": pa.array([log], pa.list_(pa.string()))})


def prove_rows(manifest: Manifest) -> DataFrame:
    """Every row's kept columns, ``leaf``, ``subroot`` (its group's root) and ``path``.

    ``path`` has an entry per level up to the dataset's root, with the digests
    left and right of the row's own node, run together; see :func:`fold`.
    """
    crown = _paths(manifest.crown.rows, manifest.crown.logs, manifest.crown.tops.select(
        "tree", F.lit("").alias("subroot"), F.array().cast(_PATH).alias("above")))
    above = crown.select("kept.tree", F.col("digest").alias("subroot"), F.col("path").alias("above"))
    return _paths(manifest.rows, manifest.logs, above).select("kept.*", F.col("digest").alias("leaf"), "subroot", "path")


def _paths(rows: DataFrame, logs: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The path of each of ``rows``; ``tops`` has what lies above each tree."""
    above = None
    for level in range(len(logs) - 1, -1, -1):
        log = logs[level]
        ending = log.where(F.col("size") <= BLOCK).join(tops, "tree").select(*_TREE, "size", "nodes", "subroot", "above")
        if above is not None:
            ending = ending.unionByName(log.where(F.col("size") > BLOCK).join(above, _TREE))
        if level:
            wanted = logs[level - 1].where(F.col("size") > BLOCK).select(
                "tree", F.col("block").alias("index"), F.element_at("nodes", -1).alias("digest"),
                F.struct("block").alias("kept"))
        else:
            wanted = rows.select("tree", "index", "digest", "kept")
        kept = wanted.schema["kept"].dataType.simpleString()
        found = (wanted.withColumn("block", F.floor(F.col("index") / BLOCK)).groupBy(*_TREE)
                 .cogroup(ending.groupBy(*_TREE))
                 .applyInArrow(_stretch_paths, f"tree string, digest string, kept {kept}, subroot string, path {_PATH}"))
        if level:
            above = stored(found.select("tree", "kept.block", "subroot", F.col("path").alias("above")), "paths")
    return found


def _stretch_paths(rows: pa.Table, log: pa.Table) -> pa.Table:
    """Paths of a stretch's nodes, from its builder's log and the path above its top."""
    nodes, size = log["nodes"][0].as_py(), log["size"][0].as_py()
    above = log["above"][0].as_py()
    levels = tree_levels(size)
    count = min(size - rows["index"][0].as_py() // BLOCK * BLOCK, BLOCK)
    left, right, firsts = [], [], []
    for level in range(levels):
        firsts.append(len(left))
        width = -(-count // WIDTH ** level)
        layer = [nodes[i] for i in log_place(level, np.arange(width), count, levels)]
        for i in range(width):
            start = i - i % WIDTH
            left.append("".join(layer[start:i]))
            right.append("".join(layer[i + 1:start + WIDTH]))
    firsts += range(len(left), len(left) + len(above))
    left += [beside["left"] for beside in above]
    right += [beside["right"] for beside in above]
    own = rows["index"].to_numpy()[:, None] % BLOCK // WIDTH ** np.arange(levels)
    entries = np.array(firsts, dtype=np.int64) + np.pad(own, ((0, 0), (0, len(above))))
    beside = pa.StructArray.from_arrays([pa.array(side, pa.string()).take(pa.array(entries.ravel())) for side in (left, right)],
                                        names=["left", "right"])
    ends = np.arange(len(rows) + 1, dtype=np.int32) * len(firsts)
    return pa.table({"tree": rows["tree"], "digest": rows["digest"], "kept": rows["kept"],
                     "subroot": pa.array([log["subroot"][0].as_py()] * len(rows), pa.string()),
                     "path": pa.ListArray.from_arrays(pa.array(ends), beside)})
