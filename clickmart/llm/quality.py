"""Quality filtering by weak supervision.

Each rule looks at one figure of a text and votes good or bad, or abstains.
No rule is trusted outright: expectation-maximisation over how often each
combination of votes occurs estimates how good texts and several kinds of poor
ones are voted on, and a text is judged by the probability that follows from all
votes together.  Each rule has a poor kind of its own, so that one large group of
poor texts does not set the idea of what poor is.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.columns import computed_once
from clickmart.llm.storage import free_name, stored

SPACE = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
KEPT_PROBABILITY = 0.5
GOOD, BAD = "g", "b"
ROUNDS = 100
# Where the estimates start, as shares of good and bad votes: good texts seldom get
# a bad vote; a poor text usually gets one from its kind's own rule and few others.
START_SHARE = 0.9
GOOD_TEXT, POOR_TEXT, OWN_RULE = (0.99, 0.01), (0.7, 0.3), (0.1, 0.9)
IMAGINED = 20


def _count(text: Column, chars: str) -> Column:
    return F.length(text) - F.length(F.translate(text, chars, ""))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more."""
    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        places = computed_once(placed, lambda s: F.transform(
            F.filter(s, lambda e, k: (F.get(s, k - 1)["h"] == e["h"]) | (F.coalesce(F.get(s, k + 1)["h"] == e["h"], F.lit(False)))),
            lambda e: e["i"]))
        # Windows overlap: each adds three words, or as many as lie before the next one.
        return computed_once(F.sort_array(places), lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0), lambda total, n: total + n))

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    return computed_once(hashes, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def text_figures(text: Column) -> dict[str, Column]:
    """What the rules look at.  A null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    plain = F.translate(text, SPACE, " " * len(SPACE))
    words = F.array_remove(F.split(plain, " ", -1), "")
    # A line has a word if anything is left of it without white space.
    lines = F.filter(F.split(text, "\n", -1), lambda line: F.translate(line, SPACE, "") != "")
    return {
        "words": computed_once(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"),
                                                _repeated_words(w).cast("long").alias("n_repeat_words"))),
        "lines": computed_once(lines, lambda x: F.struct(
            F.size(x).cast("long").alias("n_lines"),
            (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))),
        "word_chars": F.length(F.translate(text, SPACE, "")).cast("long"),
        "n_symbols": _count(text, SYMBOLS).cast("long"),
        "n_capitals": _count(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ").cast("long"),
        "n_shouts": _count(text, "!").cast("long"),
        "n_stops": _count(text, ".,;:?").cast("long"),
        "n_digits": _count(text, "0123456789").cast("long"),
    }


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_shouts",
           "n_stops", "n_digits")


def rules() -> dict[str, Column]:
    """Votes by name: good, bad, or null to abstain."""
    c = F.col
    words, chars = F.greatest(c("n_words"), F.lit(1)), F.greatest(c("word_chars"), F.lit(1))

    def vote(bad: Column, good: Column) -> Column:
        return F.when(bad, BAD).when(good, GOOD)

    return {
        "symbols_by_word": vote(c("n_symbols") > 0.1 * words, c("n_symbols") < 0.02 * words),
        "symbols_by_length": vote(c("n_symbols") > 0.04 * chars, c("n_symbols") < 0.01 * chars),
        "capitals": vote(c("n_capitals") > 0.3 * chars, c("n_capitals") < 0.1 * chars),
        "shouts": vote(c("n_shouts") > 0.1 * words, c("n_shouts") < 0.02 * words),
        "sentences": vote(c("n_stops") < 0.02 * words, c("n_stops") > 0.05 * words),
        "word_length": vote((chars < 2.5 * words) | (chars > 12 * words), (chars > 3.5 * words) & (chars < 9 * words)),
        "repeated_words": vote(c("n_repeat_words") > 0.4 * words, c("n_repeat_words") < 0.2 * words),
        "repeated_lines": vote(c("n_dup_lines") > 0.5 * c("n_lines"), c("n_dup_lines") < 0.2 * c("n_lines")),
        "digits": vote(c("n_digits") > 0.2 * chars, c("n_digits") < 0.05 * chars),
    }


def estimate(patterns: list[tuple[str, int]]) -> list[tuple[float, list[dict[str, float]]]]:
    """Expectation-maximisation over vote patterns (one character a rule) and their counts.

    Returns for each poor kind its log odds against a good text before any vote,
    and what each vote of each rule adds to them.  There are at most 3^rules
    patterns, whatever the size of the corpus.  A few imagined texts, voted on as
    at the start, keep every estimate off 0 and 1.
    """
    if not patterns:
        return []
    n_rules = len(patterns[0][0])
    given = np.array([[[v == GOOD, v == BAD] for v in votes] for votes, _ in patterns], dtype=float)
    counts = np.array([[count] for _, count in patterns], dtype=float)
    # Kind 0 is the good one; the others have a rule each.
    first_votes = np.array([[GOOD_TEXT] * n_rules] + [
        [OWN_RULE if rule == kind else POOR_TEXT for rule in range(n_rules)] for kind in range(n_rules)])
    first_shares = np.array([START_SHARE] + [(1 - START_SHARE) / n_rules] * n_rules)
    votes, shares = first_votes, first_shares
    for _ in range(ROUNDS):
        fit = np.log(shares) + np.einsum("prv,krv->pk", given, np.log(votes))
        belongs = np.exp(fit - fit.max(axis=1, keepdims=True))
        belongs *= counts / belongs.sum(axis=1, keepdims=True)
        seen = IMAGINED * first_votes + np.einsum("pk,prv->krv", belongs, given)
        votes = seen / seen.sum(axis=2, keepdims=True)
        before, shares = shares, IMAGINED * first_shares + belongs.sum(axis=0)
        shares = shares / shares.sum()
        if np.abs(before - shares).max() < 1e-9:
            break
    odds, added = np.log(shares[1:] / shares[0]), np.log(votes[1:] / votes[0])
    return [(float(o), [{GOOD: float(g), BAD: float(b)} for g, b in rule]) for o, rule in zip(odds, added)]


def judge_quality(docs: DataFrame, text_col: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` (default: all) with the texts' figures and verdict in ``quality``.

    ``quality`` is a struct of the figures, ``base_failed`` (fewer than 50 words,
    or over half of them in repeated three-word windows), ``good_probability``
    and ``kept``.  A null text has no words and fails.  Repeated rows stay
    repeated; an empty table gives an empty result.  A column that is called
    ``quality`` already is replaced.
    """
    columns = [c for c in (docs.columns if keep is None else keep) if c.lower() != "quality"]
    row = free_name(docs, "row")
    figures = text_figures(F.col(text_col))
    raw = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias(row), *[v.alias(k) for k, v in figures.items()])
    flat = raw.select(row, "words.*", "lines.*", *[k for k in figures if k not in ("words", "lines")])
    votes = F.concat(*[F.coalesce(v, F.lit("-")) for v in rules().values()])
    judged = stored(flat.select(row, *FIGURES, votes.alias("votes")), "figures")
    counts = [(r["votes"], r["count"]) for r in judged.groupBy("votes").count().orderBy("votes").collect()]
    poor = F.lit(0.0)
    for start, weights in estimate(counts):
        odds = F.lit(start)
        for i, weight in enumerate(weights):
            vote = F.substring("votes", i + 1, 1)
            odds = odds + F.when(vote == GOOD, weight[GOOD]).when(vote == BAD, weight[BAD]).otherwise(0.0)
        poor = poor + F.exp(odds)
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    good = 1 / (1 + poor)
    quality = F.struct(*FIGURES, base_failed.alias("base_failed"), good.alias("good_probability"),
                       (~base_failed & (good >= KEPT_PROBABILITY)).alias("kept"))
    return judged.select(*[F.col(f"{row}.`{c}`") for c in columns], quality.alias("quality"))
