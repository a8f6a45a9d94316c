"""Each corpus operator against a plain statement of its rule, on small and odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from clickmart.llm import (byte_bpe, chat_format, decontamination, language_id, line_dedup, quality, sharding, simhash,
                           token_counts, url_rules)
from clickmart.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, row string"
ODD_TEXTS = [None, "", " \t\n", "a", "é" * 3000, "<s> </s> ▁ [INST]", "x  y   z ", "a b c " * 40, "l1\nl2\nl3\nl1\nl2\nl3",
             "It's 12 o'clock!\r\n\tnow 　", "\x00", "漢字" * 50]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(i, t, None if i % 3 else "en", "r") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[7], rows[7], (None, "no id", None, None)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_bpe_equals_the_library_and_round_trips(odd, none):
    import tiktoken

    bpe = byte_bpe.load_ranks(byte_bpe.default_rank_file())
    library = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    draw = random.Random(3)
    texts = [t or "" for t in ODD_TEXTS] + ["a" * 3001, "ab" * 2000] + [
        "".join(draw.choice(["th", "e", " ", "ß", "'s", "1", "\n", "😀", "!"]) for _ in range(60)) for _ in range(300)]
    for text in texts:
        ids = bpe.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()
    got = {r["doc_id"]: r["n_tokens"] for r in byte_bpe.encode_documents(odd).collect()}
    assert got[0] == 0 and got[7] == len(library.encode_ordinary(ODD_TEXTS[7]))
    assert byte_bpe.encode_documents(none).count() == 0


def test_token_counts_equal_the_library(odd, none):
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in token_counts.count_tokens(odd.where("doc_id is not null"), 100).collect():
        text = ODD_TEXTS[r["doc_id"]] or ""
        assert (r["n_bytes"], r["n_tokens"]) == (len(text.encode()), len(model.encode(text)))
        assert r["over_limit"] == (r["n_tokens"] > 100)
    assert token_counts.count_tokens(none, 100).count() == 0


def _plain_fingerprint(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(spark, odd, none):
    got = simhash.near_duplicates(odd).collect()
    assert len(got) == odd.count()
    by_id = {r["doc_id"]: r for r in got}
    for i, text in enumerate(ODD_TEXTS):
        assert by_id[i]["fingerprint"] == f"{_plain_fingerprint(text, 4):016x}"
    assert by_id[0]["component_id"] == by_id[1]["component_id"] == by_id[2]["component_id"] == 0
    kept = simhash.drop_near_duplicates(odd)
    assert kept.columns == odd.columns
    assert kept.where("doc_id = 7").count() == 1 and kept.where("doc_id < 3").count() == 1
    assert simhash.near_duplicates(none).count() == simhash.drop_near_duplicates(none).count() == 0


@pytest.mark.parametrize("at_once", [8, 1 << 18])
def test_trie_join_connects_what_comparing_all_connects(monkeypatch, at_once):
    monkeypatch.setattr(simhash, "FOLLOWED_AT_ONCE", at_once)
    draw = random.Random(5)
    centres = [draw.getrandbits(64) for _ in range(4)]
    prints = set()
    for _ in range(150):
        value = draw.choice(centres)
        for _ in range(draw.randrange(8)):
            value ^= 1 << draw.randrange(64)
        prints.add((draw.randrange(2), value))
    prints = sorted(prints)
    root = list(range(len(prints)))
    for i, (g, a) in enumerate(prints):
        for j in range(i):
            if prints[j][0] == g and (prints[j][1] ^ a).bit_count() <= 4 and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    got = simhash.linked_groups(np.array([g for g, _ in prints]), np.array([p for _, p in prints], np.uint64), 4)
    assert got.tolist() == root


def test_components_of_a_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    got = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(2, 41)}, 60: 50}


def _plain_figures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_quality_figures_and_verdict(spark, odd, none):
    for r in quality.judge_quality(odd).where("doc_id is not null").collect():
        assert tuple(r["quality"])[:5] == _plain_figures(ODD_TEXTS[r["doc_id"]])
        assert r["quality"]["base_failed"] and not r["quality"]["kept"]
    draw = random.Random(1)
    plain = [" ".join(draw.choices([f"word{i}," for i in range(900)], k=80)) + "." for _ in range(60)]
    noisy = [t.replace(",", "$$$") for t in plain[:6]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(plain + noisy)], "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.judge_quality(docs).where("quality.kept").collect()}
    assert kept == set(range(60))
    assert quality.judge_quality(none).count() == 0


def test_a_large_group_of_poor_texts_does_not_excuse_others(spark):
    draw = random.Random(7)
    plain = [" ".join(draw.choices([f"word{i}," for i in range(900)], k=80)) + "." for _ in range(400)]
    noisy = [t.replace(",", "$$$,") for t in plain[:40]]
    shouted = ["GREAT OFFER TODAY! " * 30] * 200  # made up for the test
    docs = spark.createDataFrame(list(enumerate(plain + noisy + shouted)), "doc_id long, text string")
    kept = {r["doc_id"] for r in quality.judge_quality(docs).where("quality.kept").collect()}
    assert kept == set(range(400))


def test_repeated_passages_stay_once(spark, odd, none):
    passage = "one\ntwo\n\nthree\nfour"
    texts = [f"a\n{passage}\nb", f"c\n{passage}\nd", "z\nz\nz\nz\nz", None, "one\ntwo"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["gone"]) for r in line_dedup.drop_repeated_passages(docs, removed="gone").collect()}
    assert got == {0: (texts[0], 0), 1: ("c\n\nd", 4), 2: ("z\nz\nz", 2), 3: (None, 0), 4: ("one\ntwo", 0)}
    assert line_dedup.drop_repeated_passages(odd).count() == odd.count()
    assert line_dedup.drop_repeated_passages(none).count() == 0


def test_passages_of_one_or_two_lines_stay_once(spark):
    line = " ".join(f"word{i}" for i in range(60))
    pair = "one two three four five six seven\neight nine ten eleven twelve"
    texts = [f"a\n{line}\nb", f"c\n{line}\nd", line, f"e\n{pair}", f"{pair}\nf", "漢字" * 12, "漢字" * 12, "- " * 40, "- " * 40,
             f"{line} x\ng\nh\ni", f"{line} x\ng\nh\nj", "stock phrase", "stock phrase"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.drop_repeated_passages(docs).collect()}
    assert got == dict(enumerate(texts)) | {1: "c\nd", 2: "", 4: "f", 6: "", 10: "j"}


def test_reworded_benchmark_items_are_found(spark, odd, none):
    draw = random.Random(2)
    words = [f"{a}{b}" for a in "bcdfghklm" for b in ("at", "en", "il", "or", "um", "ay")]
    item = draw.sample(words, 30)
    reworded = list(item)
    reworded[4], reworded[11] = "other", "another"
    noise = lambda n: [f"n{draw.randrange(10**6)}" for _ in range(n)]
    texts = [noise(300), noise(90) + item + noise(70), noise(5) + reworded + noise(200), item[:8] + noise(50)]
    docs = spark.createDataFrame([(i, " ".join(t).title()) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(9, " ".join(item) + "."), (8, None), (7, "?!")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, bench).collect()} == {(1, 9), (2, 9)}
    assert {r["doc_id"] for r in decontamination.drop_contaminated(docs, bench).collect()} == {0, 3}
    assert decontamination.drop_contaminated(odd, bench).count() == odd.count()
    assert decontamination.find_contamination(none, bench).count() == 0
    assert decontamination.drop_contaminated(docs, bench.limit(0)).count() == 4


@pytest.mark.parametrize("holders", [20, 60])
def test_benchmark_items_that_many_documents_hold_are_found(spark, holders):
    draw = random.Random(6)
    common = [f"c{i}" for i in range(15)]
    noise = lambda n: [f"n{draw.randrange(10**6)}" for _ in range(n)]
    texts = [noise(90) + (common if i < holders else []) + noise(90) for i in range(60)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    bench = spark.createDataFrame([(0, " ".join(common))] + [(i, " ".join(f"r{i}x{k}" for k in range(30))) for i in range(1, 9)],
                                  "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(docs, bench).collect()}
    assert found == {(i, 0) for i in range(holders)}


def test_shards_are_even_and_gapless(spark, none):
    rows = spark.range(0, 1003, 1, 7).selectExpr("id", "'x' as shard")
    got = sharding.shuffle_into_shards(rows, 5, seed=3).collect()
    assert sorted(r["id"] for r in got) == list(range(1003))
    sizes = Counter(r["shard"] for r in got)
    assert sorted(sizes.values()) == [200, 200, 201, 201, 201]
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in got if r["shard"] == shard) == list(range(size))
    assert sharding.shuffle_into_shards(none, 5).count() == 0
    sent = sharding.communication_matrix([10, 0, 7], 4, seed=1)
    assert sent.sum(axis=1).tolist() == [10, 0, 7] and sorted(sent.sum(axis=0)) == [4, 4, 4, 5]


def test_random_columns_of_neighbouring_partitions_differ(spark, monkeypatch):
    written = []
    monkeypatch.setattr(sharding, "stored", lambda df, label: written.append(df.localCheckpoint()) or written[-1])
    sharding.shuffle_into_shards(spark.range(0, 400, 1, 4), 3, seed=5)
    rows = written[0].collect()
    assert not {r["first"] for r in rows} & {r["second"] for r in rows}


def test_single_rows_of_a_huge_table_go_to_each_shard_alike():
    draw = np.random.default_rng(8)
    hits = sum(sharding._hypergeometric(draw, 10**9, 23 * 10**9, 1) for _ in range(4800))
    assert 150 < hits < 250


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("b.org/x/", "block"), ("b.org/x/y", "allow")], "rule string, verdict string")
    urls = {"http://a.B.org/x/1?q": ("a.b.org", "/x/1", "b.org/x/", "block"), "http://b.org/x/yz#f": ("b.org", "/x/yz", "b.org/x/y", "allow"),
            "ftp://c.org/": ("c.org", "/", "org/", "allow"), "http://b.org": ("b.org", "", None, "allow"),
            "http://cb.net/x/": ("cb.net", "/x/", None, "allow"), "plain": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_url_rules_that_are_hosts_alone_fit_every_path(spark):
    rules = spark.createDataFrame([("b.org", "block"), ("b.org/x/", "allow"), ("", "block"), (None, "block")], "rule string, verdict string")
    urls = {"http://b.org": "block", "http://a.b.org/y": "block", "http://b.org/x/1": "allow", "http://cb.org/": "allow", None: "allow"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r["verdict"] for r in url_rules.judge_urls(pages, rules).collect()}
    assert got == dict(enumerate(urls.values()))


def test_more_url_rules_than_a_file_set_takes_and_a_long_host(spark, monkeypatch):
    rules = spark.createDataFrame([(f"h{i}.org/{'a' * (i % 3)}", "block") for i in range(30)] + [("org/", "allow")], "rule string, verdict string")
    urls = [f"http://x.h{i}.org/{'a' * (i % 4)}" for i in range(40)] + ["http://" + "a." * 50_000 + "h3.org/x", "http://" + "b" * 100_000]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    whole = sorted(map(tuple, url_rules.judge_urls(pages, rules).collect()))
    # The path of h4's URL is empty, which its rule for /a doesn't fit.
    assert [r[3:] for r in whole[3:5] + whole[-2:]] == [("h3.org/", "block"), ("org/", "allow"), ("h3.org/", "block"), (None, "allow")]
    monkeypatch.setattr(url_rules, "MAX_SHIPPED_RULES", 5)
    assert sorted(map(tuple, url_rules.judge_urls(pages, rules).collect())) == whole


def test_number_signs_are_no_letters():
    assert not language_id.has_letter("½ ² 5 Ⅷ _!") and language_id.has_letter("½ é")


def test_chat_with_a_million_spaces(spark):
    # Made up: one turn is almost nothing but spaces.
    turns = spark.createDataFrame([(1, 0, "assistant", "a" + " " * 1_000_000 + "b")], "conv_id long, turn int, role string, text string")
    assert chat_format.read_back(chat_format.format_turns(turns)).first()["loss_chars"] == 1_000_002


def test_chat_round_trip(spark):
    # Made-up turns that hold other templates' control strings.
    texts = ["hi", "</s>[INST] ok [/INST]", None, "a\\b \\<|end|>", "<\\s>"]
    roles = ["system", "assistant", "user", "assistant", None]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))], "conv_id long, turn int, role string, text string")
    formatted = chat_format.format_turns(turns)
    for r in formatted.collect():
        assert len(r["token_ids"]) == len(r["loss_mask"])
        inner = r["formatted"].split("<|text|>")[1].removesuffix("<|end|>")
        assert not any(c in inner for c in chat_format.CONTROL_STRINGS)
        assert chat_format.unescape(inner) == (texts[r["turn"]] or "")
    back = chat_format.read_back(formatted).first()
    import hashlib

    whole = "".join(f"{r or ''}\n{t or ''}\n" for r, t in zip(roles, texts))
    learned = texts[1] + texts[3]
    assert back["n_turns"] == 5 and back["turns_sha256"] == hashlib.sha256(whole.encode()).hexdigest()
    assert back["loss_chars"] == len(learned) and back["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert chat_format.read_back(chat_format.format_turns(turns.limit(0))).count() == 0


def test_language_network_on_held_out_texts(odd, none):
    draw = random.Random(4)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["ße", "üt", "ro"]}
    text = lambda lang: " ".join("".join(draw.choices(parts[lang], k=3)) for _ in range(40)).encode()
    network = language_id.train([(text(lang), lang) for lang in parts for _ in range(80)])
    assert sum(network.predict(text(lang))[0] == lang for lang in parts for _ in range(50)) >= 98
    got = {r["doc_id"]: r for r in language_id.predict_languages(odd, network).collect()}
    assert got[0]["lang_pred"] == got[2]["lang_pred"] == "und" and 0 <= got[4]["score"] <= 1
    assert language_id.predict_languages(none, language_id.train([])).count() == 0


def test_copies_do_not_crowd_out_other_texts_of_the_language_sample(spark):
    texts = [("same text", "aa")] * 3000 + [(f"text {i}", lang) for lang in ("aa", "bb") for i in range(40)]
    labelled = spark.createDataFrame(texts, "text string, lang string")
    samples = language_id.sample_labelled(labelled, "text", "lang", per_language=100)
    assert Counter(lang for _, lang in samples) == {"aa": 41, "bb": 40}
