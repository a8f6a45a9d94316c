"""Removal of repeated strings against a plain count of all windows."""

import random
import time
from collections import Counter

import numpy as np
import pytest

from clickmart.llm import repeats

SIZE = repeats.LENGTH


def _plain(texts):
    counts = Counter(t[i:i + SIZE] for t in texts for i in range(len(t) - SIZE + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - SIZE + 1):
            if counts[t[i:i + SIZE]] > 1:
                gone[i:i + SIZE] = b"\1" * SIZE
        out.append(bytes(c for c, g in zip(t, gone) if not g))
    return out


def _texts():
    draw = random.Random(11)
    words = lambda n: " ".join(draw.choice(["the", "sea", "é", "runs", "a1", "low", "stone", "über", "x"]) + str(draw.randrange(40)) for _ in range(n))
    passage, line = words(80), words(25)[:150]
    texts = [words(draw.randrange(10, 200)) for _ in range(30)]
    texts += [words(30) + passage + words(30) for _ in range(5)] + [words(40) + line + words(40) for _ in range(40)]
    texts += [passage[:SIZE], passage[1:SIZE], passage[3:SIZE + 3], "a" * 500, "ab" * 300, "", None, words(90)]
    copy = words(120)
    return texts + [copy, copy, copy[:400] + "!" + copy[400:], copy[50:], texts[-1]]


@pytest.mark.parametrize("meeting", [repeats.MEETING, 6])
def test_repeats_equal_a_plain_count(spark, monkeypatch, meeting):
    monkeypatch.setattr(repeats, "MEETING", meeting)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 20_000)
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] + [(3, texts[3], "again")], "doc_id long, text string, h1 string").repartition(3)
    encoded = [(t or "").encode() for t in texts]
    expected = _plain([*encoded, encoded[3]])
    got = sorted((r["doc_id"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect())
    assert got == sorted([*enumerate(expected[:-1]), (3, expected[-1])])


def test_common_prefixes_of_a_few_texts():
    draw = random.Random(2)
    texts = [bytes(draw.choice(b"ab") for _ in range(draw.randrange(1, 60))) for _ in range(30)]
    for length in (1, 3, 8):
        order, shared = repeats.common_prefixes(texts, length)
        whole = b"\0".join(texts) + b"\0"
        suffixes = [whole[i:].split(b"\0")[0] for i in order]
        assert shared.tolist() == [i > 0 and len(s) >= length and s[:length] == suffixes[i - 1][:length] for i, s in enumerate(suffixes)]


def test_long_prefixes_cost_little_more_than_short_ones():
    draw = random.Random(5)
    passage = bytes(draw.choice(b"abcdefgh ") for _ in range(300))
    texts = [passage[:i % 290] + b"#" + passage[i % 290:] for i in range(400)]

    def seconds(length):
        runs = []
        for _ in range(3):
            start = time.process_time()
            repeats.common_prefixes(texts, length)
            runs.append(time.process_time() - start)
        return min(runs)

    assert seconds(SIZE) < 4 * seconds(2)


@pytest.mark.parametrize("largest", [50, 1 << 62])
def test_ranks_of_small_and_large_numbers(largest):
    keys = np.random.default_rng(3).integers(0, 40, 500) * (largest // 40)
    order, rank = repeats._ranked(keys)
    assert (np.diff(keys[order]) >= 0).all()
    assert rank.tolist() == np.unique(keys, return_inverse=True)[1].tolist()


def test_no_documents(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
