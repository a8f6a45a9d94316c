"""Chat transcripts as token ids with reserved turn marks and a loss mask.

Each text is encoded on its own, so nothing in it can turn into a reserved id;
the marks are ids above the vocabulary, spliced in between.  In the readable
form the marks are strings; where a text holds such a string, or the escape
sign itself, an escape sign is put in, which reading back removes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.rank_encoder import load_encoder

# Marks of the template, in the order of their ids, which follow the vocabulary.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
LEARNED_ROLE = "assistant"

# Control strings of common chat templates; none may stand unescaped in a text.
CONTROL_STRINGS = (*MARKS, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>",
                   "<|endoftext|>", "<|startoftext|>")
ESCAPE = "\\"
# The sign goes behind the first character, which breaks the control string.
_CONTROL = re.compile("|".join(re.escape(c) for c in CONTROL_STRINGS) + "|" + re.escape(ESCAPE))
_ESCAPED = re.compile(r"(.)\\", re.DOTALL)


def escape(text: str) -> str:
    return _CONTROL.sub(lambda m: m[0][0] + ESCAPE + m[0][1:], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


class ChatCodec:
    """Encodes turns; reserved ids start at ``first_mark``."""

    def __init__(self, rank_file: str):
        self.encoder = load_encoder(rank_file)
        self.first_mark = len(self.encoder.bpe.token_bytes)

    def encode_turn(self, role: str, text: str) -> tuple[list[int], int, int]:
        """Ids of one turn, and where its learned part begins and ends."""
        turn, body, end = range(self.first_mark, self.first_mark + 3)
        head = [turn, *self.encoder.encode(escape(role)), body]
        inner = self.encoder.encode(escape(text))
        learned = len(inner) if role == LEARNED_ROLE else 0
        return [*head, *inner, end], len(head), len(head) + learned

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.encoder.bpe.token_bytes.__getitem__, ids)).decode()

    def read_turn(self, ids: np.ndarray) -> tuple[str, str]:
        """Role and text of one turn's ids."""
        body = int(np.flatnonzero(ids == self.first_mark + 1)[0])
        return unescape(self.decode(ids[1:body].tolist())), unescape(self.decode(ids[body + 1:-1].tolist()))


@lru_cache(maxsize=2)
def load_codec(rank_file: str) -> ChatCodec:
    return ChatCodec(rank_file)


def loss_mask(lengths: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """1 for each learned token of turns laid end to end: the running sum of their borders."""
    starts = np.cumsum(lengths) - lengths
    borders = np.zeros(int(lengths.sum()) + 1, dtype=np.int64)
    np.add.at(borders, starts + begins, 1)
    np.add.at(borders, starts + ends, -1)
    return np.cumsum(borders)[:-1].astype(np.int8)


def format_turns(turns: DataFrame, rank_file: str | None = None) -> DataFrame:
    """One row per row of ``turns(conv_id, turn, role, text)``: its part of the transcript.

    Adds ``token_ids`` and ``loss_mask`` (arrays of equal length; only texts of
    the assistant are learned) and ``formatted``, the readable form.  A
    conversation is its parts in the order of turn, role and text, end to end.
    Null roles and texts count as empty.  Conversations of any length are fine:
    no turn needs the others.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema.fields}
    schema = (f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, token_ids array<int>, loss_mask array<tinyint>, "
              "formatted string")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            roles, texts = batch.column(2).to_pylist(), batch.column(3).to_pylist()
            if not roles:
                continue
            parts = [codec.encode_turn(r, t) for r, t in zip(roles, texts)]
            lengths = np.array([len(p[0]) for p in parts])
            mask = loss_mask(lengths, np.array([p[1] for p in parts]), np.array([p[2] for p in parts]))
            offsets = pa.array(np.r_[0, np.cumsum(lengths)].astype(np.int32))
            ids = np.concatenate([p[0] for p in parts]).astype(np.int32)
            readable = [f"{MARKS[0]}{escape(r)}{MARKS[1]}{escape(t)}{MARKS[2]}" for r, t in zip(roles, texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(offsets, pa.array(ids)),
                 pa.ListArray.from_arrays(offsets, pa.array(mask)), pa.array(readable, pa.string())],
                names=["conv_id", "turn", "token_ids", "loss_mask", "formatted"])

    filled = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")]
    return turns.select("conv_id", "turn", *filled).mapInArrow(encode, schema)


def read_back(formatted: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Digest of each conversation, recovered from its token ids and mask.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` (of all learned
    text) and ``formatted_chars``.  Turns stream through sorted by conversation,
    so a conversation of any length is read in constant memory.  Null ids form
    one conversation.
    """
    path = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    kind = formatted.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        current: object = digest  # no conversation yet
        state: list = []
        for batch in batches:
            done = []
            for conv, ids, mask, chars in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2),
                                              batch.column(3).to_pylist()):
                if conv != current:
                    if state:
                        done.append(state)
                    current, state = conv, [conv, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                tokens = ids.values.to_numpy()
                role, text = codec.read_turn(tokens)
                learned = unescape(codec.decode(tokens[mask.values.to_numpy() == 1].tolist()))
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
                state[3] += len(learned)
                state[4].update(learned.encode())
                state[5] += chars
            if done:
                yield _digests(done, batch.schema.field(0).type)
        if state:
            yield _digests([state], batch.schema.field(0).type)

    ordered = (formatted.select("conv_id", "token_ids", "loss_mask", F.length("formatted").alias("chars"), "turn",
                                "formatted")
               .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted"))
    return ordered.select("conv_id", "token_ids", "loss_mask", "chars").mapInArrow(
        digest, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                "formatted_chars long")


def _digests(done: list[list], id_type: pa.DataType) -> pa.RecordBatch:
    conv, turns, all_text, chars, learned, formatted = zip(*done)
    return pa.RecordBatch.from_arrays(
        [pa.array(conv, id_type), pa.array(turns, pa.int64()), pa.array([h.hexdigest() for h in all_text]),
         pa.array(chars, pa.int64()), pa.array([h.hexdigest() for h in learned]), pa.array(formatted, pa.int64())],
        names=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
