"""Whole texts to byte-level BPE ids by the tiktoken library, of any length."""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np

from clickmart.llm.byte_bpe import SPLIT_PATTERN, load_ranks

# The library can't take a run of white space of about a million characters.
_LONG_GAP = re.compile(r"\s{50000}")


class RankEncoder:
    """Encodes by one rank file; no text is taken for a special token."""

    def __init__(self, path: str):
        import tiktoken

        self.bpe = load_ranks(path)
        self.library = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.bpe.ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        if len(text) >= 50_000 and _LONG_GAP.search(text):
            return np.frombuffer(self.bpe.encode(text), "<u4").tolist()
        return self.library.encode_ordinary(text)


@lru_cache(maxsize=2)
def load_encoder(path: str) -> RankEncoder:
    return RankEncoder(path)
