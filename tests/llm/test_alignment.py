"""Token alignment against the two libraries and a plain comparison of byte ranges."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from clickmart.llm import alignment

DRAW = random.Random(5)
TEXTS = [None, "", " ", "a", "Grüße,  Welt!\n\n it's 12 o'clock ", "<|endoftext|> </s> <s>", "a ▁ b", "漢字 and 😀\r\n\t\x00\x1c\x85x",
         " " * 60_000, "don't  stop   now    ", "the cat the cat the dog"] + [
    "".join(DRAW.choice(["th", "e", " ", "ß", "'s", "1", "\n", "😀", "!", "  ", " ", "\xa0"]) for _ in range(60)) for _ in range(100)]


@pytest.fixture(scope="module")
def plain():
    """Groups, links and figures of every text, straight from the libraries."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    spelled_a = alignment.byte_level_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken")).spelled
    spelled_b = alignment.piece_vocabulary(os.path.join(folder, "piece_bpe_32k.model")).spelled

    def ranges(ids, spelled):
        out, at = [], 0
        for i in ids:
            size = len(spelled[i].as_py())
            out.append((at, at + size, i))
            at += size
        return out

    found = []
    for text in TEXTS:
        a = ranges(a_model.encode(" " + (text or ""), add_special_tokens=False).ids, spelled_a)
        b = ranges(b_model.encode(text or ""), spelled_b)
        whole = (" " + (text or "")).encode()
        if not text or any(b"".join(s[i].as_py() for _, _, i in side) != whole for side, s in ((a, spelled_a), (b, spelled_b))):
            found.append(None)
            continue
        links = [(x[2], y[2]) for x in a for y in b if x[0] < y[1] and y[0] < x[1]]
        stops = sorted({x[1] for x in a} & {y[1] for y in b})
        groups, start = [], 0
        for stop in stops:
            groups.append("|".join(",".join(str(i) for lo, hi, i in side if start < hi <= stop) for side in (a, b)))
            start = stop
        found.append((len(a), len(b), groups, links))
    return found


@pytest.mark.parametrize("share", [alignment.FREQUENT_SHARE, 20])
def test_alignment_equals_a_plain_one(spark, plain, monkeypatch, share):
    monkeypatch.setattr(alignment, "FREQUENT_SHARE", share)
    order = [*range(len(TEXTS)), 10]  # one text twice
    docs = spark.createDataFrame([(i, TEXTS[i], "x") for i in order], "doc_id long, text string, id string").repartition(3)
    counts = Counter(link for i in order if plain[i] for link in plain[i][3])
    top = {}
    for (_, b), n in counts.items():
        top[b] = max(top.get(b, 0), n)
    expected = []
    for i in order:
        if plain[i] is None:
            expected.append((i, 0, 0, 0, 0, 0, 0, "", None))
            continue
        n_a, n_b, groups, links = plain[i]
        text = ";".join(groups)
        expected.append((i, n_a, n_b, len(groups), len(links), sum(counts[x] == top[x[1]] for x in links),
                         sum(counts[x] for x in links), sha256(text.encode()).hexdigest(), text))
    got = [tuple(r) for r in alignment.align_documents(docs).collect()]
    assert sorted(got, key=lambda r: r[0]) == sorted(expected, key=lambda r: r[0])


def test_both_files_of_the_byte_level_vocabulary_agree():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    vocabulary = alignment.byte_level_vocabulary(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    tokens = [t for t in (s.as_py().decode(errors="ignore") for s in vocabulary.spelled) if t]
    texts = tokens + ["".join(DRAW.choice(tokens) for _ in range(5)) for _ in range(20_000)]
    encodings = model.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
    assert vocabulary.tokens(texts)[0].to_pylist() == [e.ids for e in encodings]


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_documents(docs, keep_groups=False).count() == 0
