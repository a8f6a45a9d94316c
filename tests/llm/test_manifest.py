"""Manifests against a plain tree over the same rows."""

from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickmart.llm import manifest


def _h(text):
    return sha256(text.encode()).hexdigest()


def _frame(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def _tree(nodes):
    """The root over ``nodes``, and each leaf's siblings level by level."""
    beside = [[] for _ in nodes]
    place = list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(place):
            start = at // 8 * 8
            beside[leaf].append(("".join(nodes[start:at]), "".join(nodes[at + 1:start + 8])))
            place[leaf] = at // 8
        nodes = [_h("".join(nodes[i:i + 8])) for i in range(0, len(nodes), 8)]
    return nodes[0], beside


@pytest.mark.parametrize("count", [1, 2, 8, 9, 64, 65, 73, 500, 511, 512])
def test_places_in_the_log(count):
    leaves = [str(i) for i in range(count)]
    levels = manifest.tree_levels(count)
    log = manifest.append_log(leaves, levels)
    layer = leaves
    seen = 0
    for level in range(levels + 1):
        places = manifest.log_place(level, np.arange(len(layer)), count, levels)
        assert [log[p] for p in places] == layer
        seen += len(layer)
        layer = [_h("".join(layer[i:i + 8])) for i in range(0, len(layer), 8)]
    assert seen == len(log) and places[-1] == len(log) - 1


def test_proofs_equal_a_plain_tree(spark):
    rows = [(i, f"text {i}", "big") for i in range(1300)] + [(7, "é", "one"), (1, "a", None), (2, None, None), (3, "", "")]
    rows += [(None, "no id", "big"), (5, "twice", "rep"), (5, "twice", "rep"), (5, "other", "rep")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tree string").repartition(7)
    leaf = manifest.leaf_digest(F.col("doc_id"), F.col("text"))
    made = manifest.build_manifest(docs, leaf, F.col("tree"), F.col("doc_id"), ["doc_id", "text", "tree"])
    got = manifest.prove_rows(made).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).withColumn(
        "siblings", manifest.siblings_digest(F.col("path"))).collect()

    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots, beside, expected = [], {}, []
    for group in groups:
        members = sorted((r for r in rows if r[2] == group), key=lambda r: (r[0] is not None, r[0] or 0, _h(_frame(r[0]) + _frame(r[1]))))
        subroot, beside[group] = _tree([_h(_frame(r[0]) + _frame(r[1])) for r in members])
        subroots.append(subroot)
        beside[group] = list(zip(members, beside[group]))
    root, above = _tree(subroots)
    for group, subroot, upper in zip(groups, subroots, above):
        for row, lower in beside[group]:
            expected.append((str(row), subroot, _h("".join(a + b for a, b in lower + upper))))
    assert made.root == root
    assert {r["folded"] for r in got} == {root}
    assert sorted((str((r["doc_id"], r["text"], r["tree"])), r["subroot"], r["siblings"]) for r in got) == sorted(expected)


def test_no_rows_have_no_root(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    made = manifest.build_manifest(docs, manifest.leaf_digest(F.col("text")), F.col("text"), F.col("doc_id"), ["doc_id"])
    assert made.root is None and manifest.prove_rows(made).count() == 0
