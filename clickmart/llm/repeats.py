"""Removal of long byte strings that occur more than once in a corpus.

Each window of ``length`` bytes belongs to one of the short strings in it, the one
with the smallest hash, so equal windows meet under that string wherever they
stand.  Neighbouring windows of the same string form one fragment.  Fragments
that meet are searched together: from the Burrows-Wheeler transform of their text,
the lengths of common prefixes follow in increasing order, by extending the
intervals of the previous length backward, and what is left at ``length`` is
repeated.  Equal fragments are searched as two, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart.llm.columns import row_identity
from clickmart.llm.storage import join_counted, stored

LENGTH = 200
ANCHOR = 32  # bytes of the short strings; a power of two
# Windows of a fragment start within so many bytes; where too many different
# fragments meet, they are cut finer and meet by more of their text.
REACHES = (LENGTH - ANCHOR + 1, 13, 1)
# Different fragments that meet, at most, before they are cut finer: this many, or one in a million of all.
MEETING = 4_096
# Long texts are searched for windows in stretches of so many bytes.
STRETCH = 1 << 23
# Fragments are put into one transform up to this many bytes, which fit in a processor's cache.
BLOCK_BYTES = 1 << 16
# Fragments handed on at once.
ROWS_AT_ONCE = 10_000

_FRAGMENTS = "h1 long, h2 long, start int, stop int, key long, digest long"
_TABLE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)


def _anchors(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the short string at each place, and the chosen place of each window."""
    h, size = _TABLE[data], 1
    while size < ANCHOR:
        h = h[:-size] * (_ODD + np.uint64(2 * size)) + h[size:]
        size *= 2
    h = (h ^ (h >> np.uint64(31))) * _ODD
    h ^= h >> np.uint64(29)
    low = np.uint64((1 << 24) - 1)
    best, size = (h & ~low) | np.arange(len(h), dtype=np.uint64), 1
    while 2 * size <= REACHES[0]:
        best = np.minimum(best[:-size], best[size:])
        size *= 2
    rest = REACHES[0] - size
    best = np.minimum(best[:len(best) - rest], best[rest:])
    return h, (best & low).astype(np.int64)


def _digest(data: bytes, seed: int = 0) -> int:
    value = xxhash.xxh64_intdigest(data, seed)
    return value - (1 << 64) if value >> 63 else value


def fragments(text: bytes, crowded: list[np.ndarray]) -> Iterator[tuple[int, int, int, int]]:
    """First and last window start, key and digest of each fragment.

    ``crowded`` has, per reach but the last, the keys under which too many
    fragments meet; only fragments of the finest reach asked for are returned.
    """
    for offset in range(0, max(len(text) - LENGTH + 1, 0), STRETCH):
        part = text[offset:offset + STRETCH + LENGTH - 1]
        h, place = _anchors(np.frombuffer(part, np.uint8))
        starts = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
        stops = np.r_[starts[1:], len(place)] - 1
        at = place[starts]
        keys = h[at].view(np.int64)
        if crowded:
            chosen = np.isin(keys, crowded[0])
            starts, stops, at, keys = starts[chosen], stops[chosen], at[chosen], keys[chosen]
        found = list(zip(starts.tolist(), stops.tolist(), at.tolist(), keys.tolist()))
        for level in range(1, len(crowded) + 1):
            reach, finer = REACHES[level], []
            for start, stop, anchor, _ in found:
                for band in range((anchor - stop) // reach, (anchor - start) // reach + 1):
                    last = anchor - band * reach
                    key = _digest(part[last:last - reach + 1 + LENGTH], band * len(REACHES) + level)
                    finer.append((max(start, last - reach + 1), min(stop, last), anchor, key))
            found = finer
            if level < len(crowded):
                keys = np.array([f[3] for f in found], dtype=np.int64)
                found = [f for f, held in zip(found, np.isin(keys, crowded[level])) if held]
        for start, stop, _, key in found:
            yield offset + start, offset + stop, key, _digest(part[start:stop + LENGTH])


def _find_fragments(docs: DataFrame, crowded: list[np.ndarray]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(crowded)
    names = [c.split()[0] for c in _FRAGMENTS.split(", ")]

    def table(rows: list[tuple[int, ...]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, ...]] = []
        for batch in batches:
            for h1, h2, text in zip(*[c.to_pylist() for c in batch.columns[:2]], batch.column(2)):
                for fragment in fragments(text.as_py() or b"", shared.value):
                    rows.append((h1, h2, *fragment))
                    if len(rows) == ROWS_AT_ONCE:
                        yield table(rows)
                        rows = []
        if rows:
            yield table(rows)

    return docs.select("h1", "h2", "text").mapInArrow(find, _FRAGMENTS)


def _ranked(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of the keys, and each key's number among the different ones."""
    bits = len(keys).bit_length()
    if int(keys.max()) >> (63 - bits):
        order = np.argsort(keys)
        ordered = keys[order]
    else:
        # Sorting numbers that carry their place is several times faster than sorting places.
        ordered = np.sort(keys << bits | np.arange(len(keys)))
        order = ordered & ((1 << bits) - 1)
        ordered >>= bits
    rank = np.empty(len(keys), dtype=np.int64)
    rank[order] = np.cumsum(np.r_[False, ordered[1:] != ordered[:-1]])
    return order, rank


def common_prefixes(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of all texts in order, and whether each shares ``length`` bytes with the one before."""
    count = len(texts)
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes) - 1
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int64) + count
    symbols[ends] = np.arange(count)  # the ends differ from each other, so no prefix crosses one
    total = len(symbols)
    # As many symbols as fit in a number are compared at once, then twice as many each time.
    bits = int(symbols.max()).bit_length()
    size = max((63 - total.bit_length()) // bits, 1)
    keys = symbols.copy()
    for i in range(1, size):
        keys <<= bits
        keys[:-i] |= symbols[i:]
    order, rank = _ranked(keys)
    while rank[order[-1]] < total - 1:
        keys = rank * total
        keys[:-size] += rank[size:]
        order, rank = _ranked(keys)
        size *= 2
    before = rank[order - 1]  # the row of the suffix that the transform's symbol opens
    return order, _extend(symbols[order], before, length)


def _extend(first: np.ndarray, before: np.ndarray, length: int) -> np.ndarray:
    """Whether each row shares ``length`` symbols with the one above, by extending intervals backward.

    Rows that share fewer are the borders of intervals.  Two neighbouring rows with the
    same first symbol come from two rows further down or up the transform; the first border
    between those makes a border of the two, with a common prefix one symbol longer.
    """
    after = np.empty(len(before), dtype=np.int64)
    after[before] = np.arange(len(before))
    above = np.r_[0, after[:-1]]
    shared = np.r_[False, first[1:] == first[:-1]]
    borders = np.flatnonzero(~shared)
    # Most come from neighbours again: only a border at that very place can part them.
    near = shared & (above == after - 1)
    far = np.flatnonzero(shared & ~near)
    low, high = above[far], after[far]
    for _ in range(1, length):
        if not len(borders):
            break
        last = borders[np.searchsorted(borders, high, "right") - 1]
        parted = (low < last) & (last <= high)
        reached = before[borders]
        borders = np.sort(np.concatenate([reached[near[reached]], far[parted]]))
        shared[borders] = False
        far, low, high = far[~parted], low[~parted], high[~parted]
    return shared


def _search(texts: list[bytes], twice: list[bool]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The stretches of window starts that are repeated: number of the text, first and last start in it."""
    every = texts + [t for t, more in zip(texts, twice) if more]
    order, shared = common_prefixes(every, LENGTH)
    rows = np.flatnonzero(shared)
    marked = np.zeros(len(order), dtype=np.int8)
    marked[order[rows]] = marked[order[rows - 1]] = 1
    begins = np.cumsum([0, *[len(t) + 1 for t in texts]])
    # No window starts at the end of a text, so no stretch goes on into the next one.
    edges = np.flatnonzero(np.diff(np.r_[0, marked[:begins[-1]], 0]))
    text = np.searchsorted(begins, edges[::2], "right") - 1
    return text, edges[::2] - begins[text], edges[1::2] - 1 - begins[text]


def repeated_windows(docs: DataFrame) -> DataFrame:
    """``h1, h2, first, last``: stretches of window starts in ``docs(h1, h2, text)`` that occur elsewhere too."""
    parts, crowded = [], []
    while True:
        found = stored(_find_fragments(docs, crowded), "fragments")
        if len(crowded) == len(REACHES) - 1:
            parts.append(found)
            break
        limit = max(MEETING, found.count() // 1_000_000)
        different = found.select("key", "digest").distinct()
        keys = different.groupBy("key").count().where(F.col("count") > limit).select("key")
        many = np.sort(keys.toArrow()["key"].to_numpy())
        parts.append(found.join(F.broadcast(keys.sparkSession.createDataFrame([(int(k),) for k in many], "key long")), "key", "left_anti")
                     .select(*found.columns) if len(many) else found)
        if not len(many):
            break
        crowded = [*crowded, many]
    every = reduce(DataFrame.unionByName, parts)
    # Both ends travel as one number, as there are many more fragments than meet.
    ends = F.col("start").cast("long") * LENGTH + F.col("stop") - F.col("start")
    kinds = every.withColumn("ends", ends).groupBy("key", "digest").agg(
        F.count("*").alias("n"), *[F.first(c).alias(c) for c in ("h1", "h2", "ends")])
    meeting = kinds.withColumn("all", F.sum("n").over(Window.partitionBy("key"))).where(F.col("all") > 1).select(
        "key", "digest", "n", "h1", "h2", F.floor(F.col("ends") / LENGTH).cast("int").alias("start"), (F.col("ends") % LENGTH).cast("int").alias("more"))
    asked = meeting.groupBy("h1", "h2").agg(F.collect_list(F.struct("key", "digest", "n", "start", "more")).alias("asked"))
    texts = docs.join(asked, ["h1", "h2"]).dropDuplicates(["h1", "h2"]).select("asked", "text")
    cut = texts.select("text", F.explode("asked").alias("a")).select("a.key", "a.digest", "a.n", F.substring(
        "text", F.col("a.start") + 1, F.col("a.more") + LENGTH).alias("text"))
    repeated = stored(cut.repartition("key").sortWithinPartitions("key").mapInArrow(
        _search_blocks, "key long, digest long, n long, windows array<struct<first: int, last: int>>"), "repeats")
    placed = join_counted(every, repeated, ["key", "digest"], max(every.count(), 1))
    return placed.select("h1", "h2", F.explode("windows").alias("w"), "start").select(
        "h1", "h2", (F.col("start") + F.col("w.first")).alias("first"), (F.col("start") + F.col("w.last")).alias("last"))


def _search_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting: list[tuple[int, int, int, bytes]] = []
    size = 0

    def search() -> pa.RecordBatch:
        keys, digests, counts, texts = zip(*waiting)
        text, first, last = _search(list(texts), [n > 1 for n in counts])
        found, offsets = np.unique(text, return_index=True)
        windows = pa.StructArray.from_arrays([pa.array(first, pa.int32()), pa.array(last, pa.int32())], names=["first", "last"])
        return pa.RecordBatch.from_arrays(
            [*[pa.array(np.array(c, dtype=np.int64)[found]) for c in (keys, digests, counts)],
             pa.ListArray.from_arrays(pa.array(np.r_[offsets, len(text)], pa.int32()), windows)],
            names=["key", "digest", "n", "windows"])

    for batch in batches:
        for row in zip(*[c.to_pylist() for c in batch.columns]):
            if size >= BLOCK_BYTES and row[0] != waiting[-1][0]:
                yield search()
                waiting, size = [], 0
            waiting.append(row)
            size += len(row[3])
    if waiting:
        yield search()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut from each text every byte in a string of ``LENGTH`` bytes that also starts elsewhere.

    Per input row: the id column; ``n_bytes``; ``n_removed``; ``spans``, the removed
    stretches (first byte and the one behind the last); and ``kept``, the remaining
    bytes.  Strings are judged on the input and never cross texts; all occurrences
    go, also overlapping ones in the same text.  A null text is empty.  Equal rows
    are copies of each other.  Other columns are ignored; an empty table gives an
    empty result.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), *[h.alias(n) for h, n in zip(row_identity(id_col, text_col), ("h1", "h2"))])
    windows = repeated_windows(rows).groupBy("h1", "h2").agg(F.collect_list(F.struct("first", "last")).alias("windows"))
    kind = docs.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept = [], []
            for value, found in zip(batch.column(1), batch.column(2)):
                data, covered = value.as_py(), []
                for window in sorted((w["first"], w["last"] + LENGTH) for w in found.as_py() or []):
                    if covered and window[0] <= covered[-1][1]:
                        covered[-1][1] = max(covered[-1][1], window[1])
                    else:
                        covered.append(list(window))
                edges = [0, *[e for span in covered for e in span], len(data)]
                spans.append([{"start": a, "stop": b} for a, b in covered])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            kept_bytes = pa.array(kept, pa.binary())
            sizes = pc.binary_length(batch.column(1)).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), sizes, pc.subtract(sizes, pc.binary_length(kept_bytes).cast(pa.int64())),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))), kept_bytes],
                names=[id_col, "n_bytes", "n_removed", "spans", "kept"])

    return rows.join(windows, ["h1", "h2"], "left").select("id", "text", "windows").mapInArrow(
        cut, f"`{id_col}` {kind}, n_bytes long, n_removed long, spans array<struct<start: int, stop: int>>, kept binary")
