"""Byte-level BPE encoding and decoding by tree reduction.

Encodings of neighbouring byte strings combine with :meth:`ByteBpe.join`, an
associative operation with the empty encoding as its unit, so a string is
encoded by encoding its halves, their halves, and so on, and joining upwards.

Why a join is exact.  Call two tokens *stable* when merging the bytes of both
together gives the same two tokens again.  Merging always takes the pair of
lowest rank, leftmost first, so what happens inside two neighbouring tokens
does not depend on the bytes around them until some merge crosses a token
border.  Hence a token sequence is the encoding of its bytes exactly when all
its neighbours are stable.  A join therefore re-encodes a window around the
border and widens it until the window's first and last tokens are stable with
the untouched tokens beside it.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files: contractions, words, digits
# and symbols with one leading space, and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Encoded pieces kept per Python worker; the store starts afresh when full.
KEPT_PIECES = 700_000
KEPT_PIECE_CHARS = 64
# Byte strings up to this length are remembered as parts of longer ones.
KEPT_PART_BYTES = 12
# Up to this length a list of neighbours is searched for the next merge; longer
# strings keep their candidates in a heap.
LISTED_BYTES = 200
NO_RANK = 1 << 40


class ByteBpe:
    """Encoder and decoder for one rank table (token bytes to id)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.token_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.token_bytes[rank] = token
        self._borders: dict[tuple[int, int], tuple[int, ...]] = {}
        self._parts: dict[bytes, tuple[int, ...]] = {}
        self._pieces: dict[str, bytes] = {}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Plain merging: join the pair of lowest rank, leftmost first, until none is left."""
        ranks = self.ranks
        if len(data) <= LISTED_BYTES:
            few = [data[i:i + 1] for i in range(len(data))]
            pairs = [ranks.get(data[i:i + 2], NO_RANK) for i in range(len(data) - 1)]
            while pairs and (rank := min(pairs)) < NO_RANK:
                i = pairs.index(rank)
                joined = few[i] + few.pop(i + 1)
                few[i] = joined
                del pairs[i]
                if i < len(pairs):
                    pairs[i] = ranks.get(joined + few[i + 1], NO_RANK)
                if i:
                    pairs[i - 1] = ranks.get(few[i - 1] + joined, NO_RANK)
            return tuple([ranks[p] for p in few])
        parts: list[bytes | None] = [data[i:i + 1] for i in range(len(data))]
        after = list(range(1, len(parts) + 1))
        before = list(range(-1, len(parts) - 1))
        heap = [(rank, i, 2) for i in range(len(parts) - 1)
                if (rank := ranks.get(data[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, size = heapq.heappop(heap)
            j = after[i]
            if parts[i] is None or j >= len(parts) or len(parts[i]) + len(parts[j]) != size:
                continue  # one of the two has been merged since
            joined = parts[i] + parts[j]
            parts[i], parts[j] = joined, None
            after[i] = k = after[j]
            if k < len(parts):
                before[k] = i
                if (rank := ranks.get(joined + parts[k])) is not None:
                    heapq.heappush(heap, (rank, i, size + len(parts[k])))
            h = before[i]
            if h >= 0 and (rank := ranks.get(parts[h] + joined)) is not None:
                heapq.heappush(heap, (rank, h, len(parts[h]) + size))
        return tuple(ranks[p] for p in parts if p is not None)

    def around_border(self, left: int, right: int) -> tuple[int, ...]:
        """The encoding of two tokens' bytes together."""
        known = self._borders.get((left, right))
        if known is None:
            if len(self._borders) >= KEPT_PIECES:
                self._borders.clear()
            known = self.merge(self.token_bytes[left] + self.token_bytes[right])
            self._borders[left, right] = known
        return known

    def stable(self, left: int, right: int) -> bool:
        return self.around_border(left, right) == (left, right)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two neighbouring strings from the encoding of each."""
        if not left or not right:
            return left + right
        window = self.around_border(left[-1], right[0])
        if window == (left[-1], right[0]):
            return left + right
        a = b = 1
        while True:
            left_holds = a == len(left) or self.stable(left[-a - 1], window[0])
            right_holds = b == len(right) or self.stable(window[-1], right[b])
            if left_holds and right_holds:
                return left[:len(left) - a] + window + right[b:]
            if not left_holds:
                a = min(len(left), 2 * a)
            if not right_holds:
                b = min(len(right), 2 * b)
            inner = b"".join([self.token_bytes[t] for t in left[len(left) - a:] + right[:b]])
            window = self._parts.get(inner) or self.merge(inner)

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        """Encode the halves and join them."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        known = self._parts.get(data)
        if known is None:
            middle = len(data) // 2
            known = self.join(self.encode_bytes(data[:middle]), self.encode_bytes(data[middle:]))
            if len(data) <= KEPT_PART_BYTES:
                if len(self._parts) >= KEPT_PIECES:
                    self._parts.clear()
                self._parts[data] = known
        return known

    def encode_piece(self, piece: str) -> bytes:
        """One match of the split pattern; ids as little-endian unsigned 32-bit integers."""
        data = piece.encode()
        whole = self.ranks.get(data)  # a piece that is in the vocabulary is that token
        ids = (whole,) if whole is not None else self.encode_bytes(data)
        return pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str) -> bytes:
        """The whole text's ids as little-endian unsigned 32-bit integers."""
        pieces = _splitter().findall(text)
        known = self._pieces
        out = list(map(known.get, pieces))
        if None in out:
            if len(known) >= KEPT_PIECES:
                known.clear()
            for i, ids in enumerate(out):
                if ids is None:
                    piece = pieces[i]
                    out[i] = ids = known.get(piece) or self.encode_piece(piece)
                    if len(piece) <= KEPT_PIECE_CHARS:
                        known[piece] = ids
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The bytes behind little-endian unsigned 32-bit ids."""
        return b"".join(map(self.token_bytes.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


@lru_cache(maxsize=1)
def _splitter():
    return regex.compile(SPLIT_PATTERN)


@lru_cache(maxsize=2)
def load_ranks(path: str) -> ByteBpe:
    """Read a rank file: one base64 token and its id a line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return ByteBpe(ranks)


def default_rank_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def encode_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     rank_file: str | None = None, keep_ids: bool = True) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns one row per input row: the id column, ``n_tokens``, ``ids_sha256``
    (of the ids as little-endian unsigned 32-bit integers), ``decoded_sha256``
    (of the decoded bytes) and, with ``keep_ids``, ``token_ids`` (those integers
    as binary).  A null text counts as empty: no tokens.  Repeated rows stay
    repeated; other columns are ignored; an empty table gives an empty result.
    ``rank_file`` must be readable on every executor.
    """
    path = rank_file or default_rank_file()
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_tokens long, "
              "ids_sha256 string, decoded_sha256 string" + (", token_ids binary" if keep_ids else ""))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load_ranks(path)
        for batch in batches:
            counts, id_digests, text_digests, kept = [], [], [], []
            for value in batch.column(1):
                ids = bpe.encode(value.as_py() or "")
                counts.append(len(ids) // 4)
                id_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(bpe.decode(ids)).hexdigest())
                if keep_ids:
                    kept.append(ids)
            columns = [batch.column(0), pa.array(counts, pa.int64()), pa.array(id_digests, pa.string()),
                       pa.array(text_digests, pa.string())]
            names = [id_col, "n_tokens", "ids_sha256", "decoded_sha256"]
            if keep_ids:
                columns.append(pa.array(kept, pa.binary()))
                names.append("token_ids")
            yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(encode, schema)
