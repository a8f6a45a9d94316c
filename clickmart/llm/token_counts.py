"""Token counts of whole texts for a piece vocabulary with word-start marks.

The model turns each space into a mark, puts one mark before the text, and
merges characters into pieces.  In such a vocabulary marks stand only at the
start of a piece, which :func:`load_counter` verifies.  So no merge ever joins
the end of a word with the mark that follows it, and each word, with the marks
before it, can be counted alone.  Words that are one piece of the vocabulary,
and that the model indeed gives as one token, are counted without merging.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK = "▁"

# Merged words whose counts are kept per Python worker; starts afresh when full.
KEPT_WORDS = 1_000_000
KEPT_WORD_CHARS = 64

# A word with all spaces before it, or the spaces that end a text.
_SPACED = re.compile(r" *[^ ]+| +$")


class TokenCounter:
    """Counts tokens; ``whole`` holds the words proven to be one token each."""

    def __init__(self, processor):
        self.processor = processor
        pieces = [processor.id_to_piece(i) for i in range(processor.get_piece_size())]
        plain = [p for i, p in enumerate(pieces)
                 if not (processor.is_control(i) or processor.is_unknown(i) or processor.is_byte(i))]
        if any(MARK in p.lstrip(MARK) for p in plain):
            raise ValueError("a piece of this vocabulary spans a word border")
        if processor.encode("a  b ", out_type=str) != processor.encode("a", out_type=str) \
                + processor.encode(" b", out_type=str) + [MARK]:
            raise ValueError("this model changes white space")
        words = [p[1:] for p in plain if p.startswith(MARK) and len(p) > 1 and p[1] != MARK]
        encoded = processor.encode(words, num_threads=1)
        self.whole = {w: 1 for w, ids in zip(words, encoded) if len(ids) == 1}
        self.counts = dict(self.whole)

    def count(self, text: str) -> int:
        """Tokens of the whole text, without begin or end tokens."""
        if not text:
            return 0
        if MARK in text:
            text = text.replace(MARK, " ")  # the model cannot tell them apart
        words = text.split(" ")
        if "" in words:
            # Runs of spaces: keep them with the word they precede.  Each piece
            # starts with the space that stands for the mark.
            words = [w[1:] for w in _SPACED.findall(" " + text)]
        found = list(map(self.counts.get, words))
        if None in found:
            if len(self.counts) >= KEPT_WORDS:
                self.counts = dict(self.whole)
            rest = list({w for w, n in zip(words, found) if n is None})
            merged = dict(zip(rest, map(len, self.encode_rest(rest))))
            found = [merged[w] if n is None else n for w, n in zip(words, found)]
            self.counts.update((w, n) for w, n in merged.items() if len(w) <= KEPT_WORD_CHARS)
        return sum(found)

    def encode_rest(self, words: list[str]) -> list[list[int]]:
        """Merge words; one that is only a mark is given with the mark before it."""
        return [[0] if w == "" else ids
                for w, ids in zip(words, self.processor.encode(words, num_threads=1))]


@lru_cache(maxsize=2)
def load_counter(path: str) -> TokenCounter:
    from sentencepiece import SentencePieceProcessor

    return TokenCounter(SentencePieceProcessor(model_file=path))


def count_tokens(docs: DataFrame, limit: int, id_col: str = "doc_id", text_col: str = "text",
                 model_file: str | None = None) -> DataFrame:
    """Per input row: the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    A null or empty text has no bytes and no tokens.  Control strings inside a
    text are ordinary characters.  Repeated rows stay repeated; other columns
    are ignored; an empty table gives an empty result.  ``model_file`` must be
    readable on every executor.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    schema = (f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, n_bytes long, "
              "n_tokens long, over_limit boolean")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = load_counter(path)
        for batch in batches:
            tokens = [counter.count(value.as_py()) for value in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(tokens, pa.int64()),
                 pa.array([n > limit for n in tokens], pa.bool_())],
                names=[id_col, "n_bytes", "n_tokens", "over_limit"])

    n_bytes = F.coalesce(F.octet_length(F.col(text_col)), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col(id_col), F.col(text_col), n_bytes).mapInArrow(count, schema)
