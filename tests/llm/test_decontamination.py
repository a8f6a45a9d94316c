"""Reworded and very short benchmark items, and the latent space against a plain decomposition."""

import random

import numpy as np
import pytest

from clickmart.llm import decontamination


def _words(draw, n, stem):
    return [f"{stem}{draw.randrange(3000)}" for _ in range(n)]


@pytest.fixture(scope="module")
def corpus(spark):
    """Items of one and of several sentences, each reworded by 30% in ten texts of its own; all text is made up."""
    draw = random.Random(4)
    items, texts, planted = [], [], set()
    for i in range(24):
        sentences = [_words(draw, 20, "w") for _ in range(1 if i % 2 else 3)]
        items.append((i, ". ".join(" ".join(s) for s in sentences) + "."))
        flat = [w for s in sentences for w in s]
        for _ in range(10):
            # The last sentence of longer items, their answer, stays nearly whole.
            rates = [0.3] * 20 if i % 2 else [0.35] * 40 + [0.05] * 20
            planted.add((len(texts), i))
            texts.append(_words(draw, 70, "w") + [draw.choice(texts or [["x"]])[0] if draw.random() < r else w for w, r in zip(flat, rates)]
                         + _words(draw, 90, "w"))
    texts += [_words(draw, 200, "w") for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    return docs, spark.createDataFrame(items, "item_id long, text string"), planted


def test_reworded_items_of_every_kind_are_found(corpus):
    docs, items, planted = corpus
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert not found - planted
    for single in (0, 1):
        kind = {p for p in planted if p[1] % 2 == single}
        assert len(found & kind) >= 0.9 * len(kind)


def test_short_items_must_stand_there_and_tell_something(spark):
    texts = [f"the answer is {i} and the rest follows" for i in range(50)] + ["a quick zebra jumps high", "zebra high quick a jumps"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(0, "the"), (1, "The answer is"), (2, "Quick zebra jumps!")], "item_id long, text string")
    assert [(r[0], r[1]) for r in decontamination.find_contamination(docs, items).collect()] == [(50, 2)]


def test_latent_space_equals_a_plain_decomposition(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "DIMENSIONS", 12)
    draw = np.random.default_rng(3)
    topics = [draw.choice(60, 12, replace=False) for _ in range(6)]
    rows = [draw.choice(topics[i % 6], 30).tolist() for i in range(300)] + [[]]
    weights = draw.uniform(0.5, 3, 60)
    passages = spark.createDataFrame([(r,) for r in rows], "numbers array<int>").repartition(5)
    space = decontamination.latent_space(passages, weights)
    matrix = np.array([np.bincount(r, minlength=60) * weights if r else np.zeros(60) for r in rows])
    strength = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(space.T @ space, np.eye(12), atol=1e-5)
    assert np.linalg.norm(matrix @ space) ** 2 >= 0.99 * (strength[:12] ** 2).sum()


def test_every_passage_of_every_text_counts(spark):
    """Against plain counts, with words that repeat within a passage."""
    draw = random.Random(5)
    texts = [" ".join(f"w{draw.randrange(40)}" for _ in range(draw.choice([0, 1, 31, 32, 33, 300]))) for _ in range(5000)]
    numbers = {f"w{i}".encode(): i for i in range(30)}  # the other words are in no benchmark
    docs = spark.createDataFrame([(t,) for t in [*texts, None]], "text string").repartition(3)
    want = np.zeros((30, 30), dtype=np.int64)
    for text in texts:
        words = text.encode().split()
        for at in range(0, len(words), decontamination.STEP):
            counts = np.bincount([numbers[w] for w in words[at:at + decontamination.STEP] if w in numbers], minlength=30)
            want += np.outer(counts, counts)
    got = np.zeros_like(want)
    counted = decontamination.count_words(docs, "text", numbers).collect()
    for r in counted:
        if r["other"] is not None:
            got[r["word"], r["other"]] = got[r["other"], r["word"]] = r["n"]
    assert (got == want).all()
    held = [sum(word in text.encode().split() for text in texts) for word in numbers]
    assert [r["n"] for r in sorted(counted, key=lambda r: r["word"]) if r["other"] is None] == held


def test_only_stretches_with_enough_of_an_items_words_are_compared_in_order(monkeypatch):
    class Everything:
        def candidates(self, texts):
            return ((i, 0, 0) for i in range(len(texts)))

    compared = []
    whole = decontamination.common_length
    monkeypatch.setattr(decontamination, "common_length", lambda item, text: compared.append(text) or whole(item, text))
    item = b"a b c d e f g h i j".split()
    texts = [b"a b c d x x x x x x".split(), b"x a b c d e f g h i j".split(), b"a a a a a a a a a a".split()]
    found = list(decontamination._matches(Everything(), [("one", item, item[-2:])], texts))
    assert found == [(1, 0, 1.0, 1.0)]
    assert all(text == texts[1] for text in compared)
