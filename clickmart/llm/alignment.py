"""Alignment of the tokens that two tokenizers give for the same texts.

The byte-level vocabulary reads a space and the text; the piece vocabulary puts
that space there itself.  So both spell the same bytes, and tokens can be laid
side by side by the bytes they end at.  All of it runs on Arrow columns: lists of
tokens are flattened, their ends come from running sums per document, hash joins
on document and end bring both sides together, and grouped counts of a batch are
merged by Spark.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rank_encoder import load_encoder
from clickmart.llm.storage import stored
from clickmart.llm.token_counts import KEPT_WORD_CHARS, MARK, load_counter

# Texts are worked on together up to this many bytes (a longer one alone).
SLICE_BYTES = 1 << 20
# Words whose tokens a Python worker keeps; it starts afresh when there are more.
KEPT_WORDS = 500_000
# Pairs with more than one in this many links go to every task; there are at most as many.
FREQUENT_SHARE = 1_000_000
# Piece ids fit below the ids of the other vocabulary.
ID_BITS = 20
# Places in a text fit below the number of the document.
END_BITS = 40

_SPACED = re.compile(r" *[^ ]+| +$")
_FIGURES = "n_a long, n_b long, n_groups long, n_links long, groups string"
_PAIRS = "pair array<long>, times array<long>"


class Vocabulary(NamedTuple):
    """``tokens`` gives the tokens of texts in lists, and the text of each list;
    ``spelled`` and ``names`` the bytes and the id of each token."""

    tokens: Callable[[list[str]], tuple[pa.ListArray, np.ndarray]]
    spelled: pa.BinaryArray
    names: pa.LargeStringArray


def _vocabulary(tokens: Callable, spelled: list[bytes]) -> Vocabulary:
    return Vocabulary(tokens, pa.array(spelled, pa.binary()), pa.array(map(str, range(len(spelled))), pa.large_string()))


@lru_cache(maxsize=2)
def byte_level_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a rank file, which reads a space before each text."""
    encoder = load_encoder(path)

    def tokens(texts: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        return pa.array([encoder.encode(" " + t) for t in texts], pa.list_(pa.int32())), np.arange(len(texts))

    return _vocabulary(tokens, encoder.bpe.token_bytes)


@lru_cache(maxsize=2)
def piece_vocabulary(path: str) -> Vocabulary:
    """The vocabulary of a ``sentencepiece`` file, where marks stand only at the start of a piece.

    So each word can be encoded alone, with the spaces before it.
    """
    model = load_counter(path).processor
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    spelled = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(MARK, " ").encode() for i, p in enumerate(pieces)]
    known = {"": [model.piece_to_id(MARK)]}

    def split(text: str) -> list[str]:
        text = text.replace(MARK, " ")  # the model cannot tell them apart
        found = text.split(" ")
        return found if "" not in found else [w[1:] for w in _SPACED.findall(" " + text)]

    def encode(words: list[str]) -> list[list[int]]:
        if len(known) > KEPT_WORDS:
            mark = known[""]
            known.clear()
            known[""] = mark
        new = [w for w in words if w not in known]
        known.update(zip(new, model.encode(new, num_threads=1)))
        found = [known[w] for w in words]
        for word in new:
            if len(word) > KEPT_WORD_CHARS:
                del known[word]
        return found

    def tokens(texts: list[str]) -> tuple[pa.ListArray, np.ndarray]:
        words = [split(text) for text in texts]
        flat = pa.array([w for ws in words for w in ws], pa.large_string()).dictionary_encode()
        lists = pa.array(encode(flat.dictionary.to_pylist()), pa.list_(pa.int32()))
        return lists.take(flat.indices), np.repeat(np.arange(len(texts)), [len(ws) for ws in words])

    return _vocabulary(tokens, spelled)


def _tokens(texts: list[str], vocabulary: Vocabulary) -> tuple[pa.Table, np.ndarray]:
    """Document, id and stop of each token; and which texts the tokens spell.

    A stop is the document and, below it, the byte of the text at which the token ends.
    """
    lists, list_doc = vocabulary.tokens(texts)
    ids = lists.flatten()
    doc = list_doc[pc.list_parent_indices(lists).to_numpy()]
    spelled = vocabulary.spelled.take(ids)
    ends = pc.cumulative_sum(pc.binary_length(spelled).cast(pa.int64())).to_numpy()
    stops = np.r_[0, ends][np.searchsorted(doc, np.arange(len(texts) + 1))]
    data = memoryview(spelled.buffers()[2]) if len(spelled) else b""
    right = np.array([bytes(data[lo:hi]) == b" " + text.encode() for text, lo, hi in zip(texts, stops, stops[1:])], dtype=bool)
    return pa.table({"doc": doc, "id": ids, "stop": (doc << END_BITS) | (ends - stops[doc])}), right


def _runs(values: pa.Array, stops: np.ndarray, separator: str) -> pa.Array:
    """Texts joined in runs that end at ``stops``."""
    runs = pa.LargeListArray.from_arrays(pa.array(np.r_[0, stops], pa.int64()), values)
    return pc.binary_join(runs, pa.scalar(separator, pa.large_string()))


def align_texts(texts: list[str], first: Vocabulary, second: Vocabulary) -> tuple[pa.Table, pa.Table]:
    """Align the tokens of non-empty texts.

    Returns per text the figures ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and
    ``groups`` (null where the tokens of one side don't spell the text), and
    per text and pair of ids the number of links (``doc, pair, times``).
    """
    (a, a_right), (b, b_right) = _tokens(texts, first), _tokens(texts, second)
    right = a_right & b_right
    a, b = (side.filter(pa.array(right[side["doc"].to_numpy()])) for side in (a, b))
    a = a.append_column("a", pa.array(np.arange(len(a))))
    b = b.append_column("b", pa.array(np.arange(len(b))))
    both = a.select(["stop", "a"]).join(b.select(["stop", "b"]), "stop", join_type="full outer", use_threads=False)
    both = both.sort_by("stop").combine_chunks()
    both = both.append_column("doc", pc.shift_right(both["stop"], END_BITS))
    # Between two neighbouring ends lies the overlap of exactly one pair of tokens.
    shared = both.filter(pc.and_(both["a"].is_valid(), both["b"].is_valid()))
    link_a, link_b = (side["id"].take(pc.fill_null_backward(both[name])) for side, name in ((a, "a"), (b, "b")))
    pair = pc.bit_wise_or(pc.shift_left(link_b.cast(pa.int64()), ID_BITS), link_a.cast(pa.int64()))
    links = pa.table({"doc": both["doc"], "pair": pair}).group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")])

    docs = np.arange(len(texts))
    n_a, n_b, n_groups, n_links = (np.bincount(t["doc"].to_numpy(), minlength=len(docs)) for t in (a, b, shared, both))
    sides = [_runs(v.names.take(side["id"].combine_chunks()), shared[name].to_numpy() + 1, ",")
             for v, side, name in ((first, a, "a"), (second, b, "b"))]
    groups = _runs(pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string())), np.cumsum(n_groups), ";")
    figures = pa.table({"n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": n_links,
                        "groups": pc.if_else(pa.array(right), groups, None).cast(pa.string())})
    return figures, links.rename_columns(["doc", "pair", "times"]).sort_by("doc")


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive stretches of bounded size."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy().astype(np.int64))
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + SLICE_BYTES, side="right")))
        yield texts.slice(start, stop - start)
        start = stop


def align_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_groups: bool = True,
                    byte_level_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """Align the tokens of every whole text and weigh the links by how common they are.

    Per input row: the id column; ``n_a`` and ``n_b`` (tokens of both sides);
    ``n_groups`` (stretches between bytes where both sides end a token);
    ``n_links`` (pairs of tokens that overlap); ``n_best`` (links whose pair of
    ids is the most frequent of its piece id, ties included); ``count_sum`` (each
    link's number of links with the same ids, summed up); ``groups_sha256``; and
    ``groups`` if kept, as ``a1,a2|b1;a3|b2,b3``.

    A null or empty text, and one that either side doesn't spell exactly, has no
    tokens: zeros, ``''`` and null groups.  Repeated rows stay repeated and count
    each time; other columns are ignored; an empty table gives an empty result.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (byte_level_file or os.path.join(folder, "byte_bpe_50k.tiktoken"),
             piece_file or os.path.join(folder, "piece_bpe_32k.model"))
    aligned = stored(_add_figures(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), files, keep_groups)
                     .withColumn("row", F.monotonically_increasing_id()), "aligned")
    counts = aligned.select("pair", "times").mapInArrow(_partial_counts, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("piece", F.shiftright("pair", ID_BITS)), "pairs")
    top = counts.groupBy("piece").agg(F.max("n").alias("top"))  # at most one row per piece of the vocabulary
    counts = counts.join(F.broadcast(top), "piece").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    total = F.lit(aligned.agg(F.sum("n_links")).first()[0] or 0)
    frequent = F.col("n") * FREQUENT_SHARE > total
    known = counts.where(frequent).toArrow().sort_by("pair")
    weighed = _weigh(aligned, known)
    rest = (weighed.select("row", F.explode(F.arrays_zip("pair", "times")).alias("p")).select("row", "p.*")
            .join(counts.where(~frequent), "pair").groupBy("row")
            .agg(F.sum(F.col("times") * F.col("n")).alias("more_sum"), F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best")))
    out = weighed.drop("pair", "times").join(rest, "row", "left")
    return out.select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links",
        (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
        (F.col("count_sum") + F.coalesce("more_sum", F.lit(0))).alias("count_sum"),
        "groups_sha256", *(["groups"] if keep_groups else []))


def _add_figures(docs: DataFrame, files: tuple[str, str], keep_groups: bool) -> DataFrame:
    schema = f"id {docs.schema['id'].dataType.simpleString()}, {_FIGURES}, groups_sha256 string, {_PAIRS}"

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_vocabulary(files[0]), piece_vocabulary(files[1])
        for batch in batches:
            done = 0
            for texts in _slices(batch.column(1)):
                ids = batch.column(0).slice(done, len(texts))
                done += len(texts)
                yield _figures(ids, texts, first, second, keep_groups)

    return docs.mapInArrow(compute, schema)


def _figures(ids: pa.Array, texts: pa.Array, first: Vocabulary, second: Vocabulary, keep_groups: bool) -> pa.RecordBatch:
    filled = np.flatnonzero(pc.fill_null(pc.binary_length(texts), 0).to_numpy())
    place = np.full(len(texts), -1)
    place[filled] = np.arange(len(filled))
    figures, links = align_texts(texts.take(pa.array(filled)).to_pylist(), first, second)
    at = pa.array(place, mask=place < 0)
    columns = {c: pc.fill_null(figures[c].take(at), 0).combine_chunks() for c in ("n_a", "n_b", "n_groups", "n_links")}
    groups = figures["groups"].take(at).to_pylist()
    stops = np.r_[0, np.searchsorted(links["doc"].to_numpy(), np.arange(len(filled)), side="right")]
    # Texts without tokens have an empty stretch of links.
    starts = pa.array(stops[np.r_[0, np.cumsum(place >= 0)]], pa.int32())
    columns |= {
        "groups": pa.array(groups if keep_groups else [None] * len(ids), pa.string()),
        "groups_sha256": pa.array(["" if g is None else sha256(g.encode()).hexdigest() for g in groups], pa.string()),
        **{c: pa.ListArray.from_arrays(starts, links[c].combine_chunks().cast(pa.int64())) for c in ("pair", "times")}}
    return pa.RecordBatch.from_pydict({"id": ids, **columns})


def _partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = pa.table({"pair": batch.column(0).flatten(), "n": batch.column(1).flatten()})
        yield from links.group_by("pair", use_threads=False).aggregate([("n", "sum")]).rename_columns(["pair", "n"]).to_batches()


def _weigh(aligned: DataFrame, known: pa.Table) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` over the ``known`` pairs and keep the other pairs of each row."""
    shared = aligned.sparkSession.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))
    kept = [c for c in aligned.columns if c not in ("pair", "times")]
    schema = ", ".join(f"{c} {aligned.schema[c].dataType.simpleString()}" for c in kept) + f", n_best long, count_sum long, {_PAIRS}"

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, totals, best = shared.value
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("pair"))
            pair, times = (batch.column(batch.schema.get_field_index(c)).flatten().to_numpy() for c in ("pair", "times"))
            row = pc.list_parent_indices(lists).to_numpy()
            at = np.minimum(np.searchsorted(pairs, pair), max(len(pairs) - 1, 0))
            found = pairs[at] == pair if len(pairs) else np.zeros(len(pair), dtype=bool)
            sums = np.zeros((2, batch.num_rows), dtype=np.int64)
            np.add.at(sums[0], row[found], times[found] * best[at[found]])
            np.add.at(sums[1], row[found], times[found] * totals[at[found]])
            stops = pa.array(np.r_[0, np.searchsorted(row[~found], np.arange(batch.num_rows), side="right")], pa.int32())
            rest = [pa.ListArray.from_arrays(stops, pa.array(v[~found])) for v in (pair, times)]
            yield pa.RecordBatch.from_arrays([batch.column(batch.schema.get_field_index(c)) for c in kept]
                                             + [pa.array(sums[0]), pa.array(sums[1]), *rest],
                                             names=[*kept, "n_best", "count_sum", "pair", "times"])

    return aligned.mapInArrow(weigh, schema)
