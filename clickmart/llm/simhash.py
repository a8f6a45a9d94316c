"""SimHash fingerprints and near-duplicate groups by a binary-trie self-join.

Two fingerprints are linked when they differ in few bits.  With the bits cut
into blocks, linked fingerprints agree on some of the blocks, so each choice of
blocks gives groups that can be searched apart.  In a group the fingerprints
form a binary trie (a sorted array, where a node is a range).  Pairs of nodes
are followed downwards together, each with the number of bits that differ so
far, and dropped as soon as that number exceeds the limit, or when everything
below both nodes is known to be connected already.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.columns import row_identity
from clickmart.llm.components import connected_components
from clickmart.llm.storage import free_name, join_counted, stored

BITS = 64
HASH_SEED = 42
# Fingerprints that a task searches at once (more only where one group is larger).
SEARCHED_AT_ONCE = 500_000
# Node pairs followed at once.
FOLLOWED_AT_ONCE = 1 << 18
# More blocks are used until a group of unrelated fingerprints is about this large.
GROUP_SIZE = 1024

_EIGHT = np.arange(8, dtype=np.uint64)[:, None]
_LOW_BITS = np.uint64(0x0101010101010101)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """A bit is set where over half of the shingles' XXH64 values have it set.

    Words are runs of anything but ASCII white space, A-Z count as a-z, and
    repeated shingles count each time.  A text with fewer words than a shingle
    is one shingle; one without words has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), HASH_SEED)
    count = len(words) - shingle_words + 1
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64, count)
    # Eight one-byte counters ride in each 64-bit sum of at most 255 values.
    padded = np.zeros(-(-count // 255) * 255, dtype=np.uint64)
    padded[:count] = hashes
    sums = ((padded >> _EIGHT) & _LOW_BITS).reshape(8, -1, 255).sum(axis=2)
    ones = sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1)  # [bit in byte, byte]
    return int.from_bytes(np.packbits(2 * ones.T > count, axis=1, bitorder="little").tobytes(), "little")


def add_fingerprints(docs: DataFrame, text_col: str, shingle_words: int, name: str) -> DataFrame:
    """``docs`` without its text, with the fingerprint as a signed 64-bit column."""
    kept = [c for c in docs.columns if c != text_col]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + [f"`{name}` long"])

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(len(kept))),
                                 np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(kept)], pa.array(prints.view(np.int64))],
                                             names=[*kept, name])

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col).cast("binary")).mapInArrow(compute, schema)


def _merge_roots(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Connect ``a[i]`` with ``b[i]``; ``root`` names the first member of each component."""
    while len(a):
        x, y = root[a], root[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
        while not np.array_equal(up := root[root], root):
            root = up
    return root


def linked_groups(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> np.ndarray:
    """For each fingerprint the first position connected with it in its group.

    ``prints`` are sorted and distinct within each of the consecutive ``groups``.
    """
    n = len(prints)
    root = np.arange(n)
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    ends = np.r_[starts[1:], n]
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    # ones[level][i]: how many of the first i fingerprints have that level's bit set
    ones: dict[int, np.ndarray] = {}
    changes = np.arange(n)  # rises where the component changes between neighbours
    todo = [(0, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while todo:
        level, pairs = todo.pop()
        if pairs.shape[1] > FOLLOWED_AT_ONCE:
            half = pairs.shape[1] // 2
            todo += [(level, pairs[:, half:]), (level, pairs[:, :half])]
            continue
        a0, a1, b0, b1, bits = pairs
        connected = (changes[a1 - 1] == changes[a0]) & (changes[b1 - 1] == changes[b0]) & (root[a0] == root[b0])
        a0, a1, b0, b1, bits = pairs = pairs[:, ~connected]
        single = (a1 - a0 == 1) & (b1 - b0 == 1)
        if single.any():
            a, b = a0[single], b0[single]
            near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
            if near.any():
                root = _merge_roots(root, a[near], b[near])
                changes = np.cumsum(np.r_[0, root[1:] != root[:-1]])
            a0, a1, b0, b1, bits = pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if level not in ones:
            bit = (prints >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.r_[0, np.cumsum(bit, dtype=np.int64)].astype(np.int32)
        count = ones[level]
        am, bm = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])
        same = a0 == b0
        below = np.concatenate([
            np.stack([a0, am, b0, bm, bits]), np.stack([am, a1, bm, b1, bits]),
            np.stack([a0, am, bm, b1, bits + 1]),
            np.stack([am, a1, b0, bm, bits + 1])[:, ~same]], axis=1)
        held = (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits)
        held &= ~((below[0] == below[2]) & (below[1] - below[0] == 1))  # a single one with itself
        todo.append((level + 1, below[:, held]))
    return root


def _block_masks(max_bits: int, count: int) -> list[int]:
    """Masks such that fingerprints within ``max_bits`` agree under one of them at least."""
    for blocks in range(max_bits + 1, max_bits + 5):
        kept_bits = BITS * (blocks - max_bits) // blocks
        if count >> kept_bits <= GROUP_SIZE:
            break
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    signed = [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in signed]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges ``a, b`` that connect what ``max_bits`` or fewer differing bits connect.

    ``prints`` has one column of distinct fingerprints.  Per group at most one
    edge a fingerprint is returned, however many of them are alike.
    """
    name = prints.columns[0]
    masks = _block_masks(max_bits, prints.count())
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("choice"), F.col(name).bitwiseAND(F.lit(m)).alias("key"))
        for i, m in enumerate(masks)]))
    # Unsigned order of a signed column: flip the highest bit.
    order = F.col("print").bitwiseXOR(F.lit(-(1 << (BITS - 1))))
    grouped = (prints.select(F.col(name).alias("print"), keys.alias("k")).select("k.choice", "k.key", "print")
               .repartition("choice", "key").sortWithinPartitions("choice", "key", order))

    def edges(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(parts)
        choice, key, value = (table.column(i).to_numpy() for i in range(3))
        groups = np.cumsum(np.r_[False, (choice[1:] != choice[:-1]) | (key[1:] != key[:-1])])
        root = linked_groups(groups, value.view(np.uint64), max_bits)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(value[linked]), pa.array(value[root[linked]])], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        rows = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if rows >= SEARCHED_AT_ONCE:
                # Search up to the last group that is surely complete.
                last = waiting[-1].slice(waiting[-1].num_rows - 1).to_pylist()[0]
                same = (batch.column(0).to_numpy() == last["choice"]) & (batch.column(1).to_numpy() == last["key"])
                end = batch.num_rows if same.all() else int(np.argmin(same))
                waiting.append(batch.slice(0, end))
                rows += end
                batch = batch.slice(end)
                if batch.num_rows:
                    yield edges([w for w in waiting if w.num_rows])
                    waiting, rows = [], 0
            if batch.num_rows:
                waiting.append(batch)
                rows += batch.num_rows
        if waiting:
            yield edges([w for w in waiting if w.num_rows])

    return grouped.mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    Returns the id column, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``: the smallest id reachable over links, the row's own
    included.  Null and blank texts share fingerprint zero and are linked like
    any other.  A null id gets the smallest non-null id of its group, if any.
    Repeated rows stay repeated; an empty table gives an empty result.

    Rows with equal fingerprints are merged before anything is joined, so a
    group of exact copies of any size costs one fingerprint.
    """
    if docs.schema[id_col].dataType.simpleString() not in ("bigint", "int"):
        raise TypeError("the id column must be an integer")
    ids = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    prints = stored(add_fingerprints(ids, "text", shingle_words, "print"), "fingerprints")
    first = stored(prints.groupBy("print").agg(F.min("id").alias("first_id"), F.count("*").alias("n")), "fingerprints")
    roots = connected_components(fingerprint_links(first.select("print"), max_bits))
    placed = stored(
        first.join(roots, first["print"] == roots["node"], "left")
        .select(first["print"], F.coalesce("root", "print").alias("root"), "first_id", "n"), "groups")
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = stored(placed.join(smallest, "root").select("print", "component_id", "n"), "groups")
    return (join_counted(prints, groups, ["print"], prints.count())
            .select(F.col("id").alias(id_col), _hex(F.col("print")).alias("fingerprint"), "component_id"))


def _hex(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns unchanged.

    The row with the smallest id stays; among rows that share it, and in groups
    without any id, the first by a hash of the content.
    """
    keys = [free_name(docs, "row_h1"), free_name(docs, "row_h2")]
    identity = [h.alias(k) for h, k in zip(row_identity(id_col, text_col), keys)]
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *identity)
    prints = stored(add_fingerprints(docs.select(place.alias("place"), F.col(text_col).alias("text")), "text",
                                     shingle_words, "print"), "fingerprints")
    first = prints.groupBy("print").agg(F.min("place").alias("place"))
    roots = connected_components(fingerprint_links(first.select("print"), max_bits))
    kept = (first.join(roots, first["print"] == roots["node"], "left")
            .groupBy(F.coalesce("root", "print")).agg(F.min("place").alias("place"))
            .select(*[f"place.{k}" for k in keys]))
    # Rows with equal id and text are still together after the join.
    return docs.select("*", *identity).join(kept, keys, "left_semi").dropDuplicates(keys).drop(*keys)
