"""Removal of passages that repeat across a corpus, by windows of lines.

Only lines with something in them count.  A window is three consecutive ones, or
one or two that have a dozen words: a paragraph on one line is a passage, a stock
phrase is not.  The lines of a window are hashed together; where it occurs again,
in the same text or another, the later occurrence is covered, and all covered
lines are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.llm.columns import computed_once, row_identity
from clickmart.llm.storage import free_name, join_counted, stored

WINDOW_LINES = 3
# Words that make a passage of fewer lines.
PASSAGE_WORDS = 12
# Scripts without spaces count two characters as a word.
WORD = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{2}|[\p{L}\p{M}\p{N}]+"


def _filled_lines(text: Column) -> Column:
    """Hash, line number and word count of each line that has more than white space."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(
        F.when(F.trim(F.translate(line, "\t\r\x0b\x0c", "    ")) != "", F.xxhash64(line)).alias("hash"), i.alias("line"),
        F.regexp_count(line, F.lit(WORD)).alias("words")))
    return F.filter(lines, lambda x: x["hash"].isNotNull())


def _window_sizes(words: list[Column]) -> Column:
    """Of how many lines the windows are that start at a line, from its words and the next two lines' (null: no line)."""
    one, other = (F.coalesce(w >= PASSAGE_WORDS, F.lit(False)) for w in words[:2])
    two, next_two = (F.coalesce(a + b >= PASSAGE_WORDS, F.lit(False)) for a, b in zip(words, words[1:]))
    # A window is left out where smaller ones cover all its lines.
    return F.array_compact(F.array(F.when(one, 1), F.when(two & ~(one & other), 2),
                                   F.when(words[2].isNotNull() & ~(two & next_two), 3)))


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           removed: str | None = None) -> DataFrame:
    """``docs`` with every repeat of a window of lines cut from its texts.

    Occurrences are ordered by id, then place; nulls come last.  The first one
    stays.  Where a window overlaps its own first occurrence, only the lines
    after that are removed, so a short line said ten times stays three times.
    Texts of one or two short lines, nulls and all other columns are unchanged.
    Rows with equal id and text count as one document and are treated alike.
    With ``removed``, a column of that name says how many lines went.
    """
    keys = [free_name(docs, "row_h1"), free_name(docs, "row_h2")]
    identity = [h.alias(k) for h, k in zip(row_identity(id_col, text_col), keys)]
    place = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), *identity)
    # Each filled line with the two after it: the array beside itself, moved by one and two.
    lines = docs.select(place.alias("doc"), _filled_lines(F.col(text_col)).alias("lines")).where(F.size("lines") > 0)
    moved = [F.slice("lines", i + 1, F.size("lines")).alias(f"l{i}") for i in range(WINDOW_LINES)]
    starts = lines.select("doc", F.posexplode(F.arrays_zip(*moved)).alias("at", "w"))
    windows = starts.select("doc", "at", "w", F.explode(
        _window_sizes([F.col(f"w.l{i}.words") for i in range(WINDOW_LINES)])).alias("size"))
    inside = [F.when(F.col("size") > i, F.col(f"w.l{i}")) for i in range(WINDOW_LINES)]
    hashes = [F.col("size"), *[line["hash"] for line in inside]]
    windows = stored(windows.select(
        F.xxhash64(*hashes).alias("h1"), F.xxhash64(F.lit(1), *hashes).alias("h2"), "doc", "at", "size",
        *[line["line"].alias(f"n{i}") for i, line in enumerate(inside)]), "windows")
    found = stored(
        windows.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(F.struct("doc", "at")).alias("first"))
        .where("n > 1"), "repeats")
    later = join_counted(windows, found, ["h1", "h2"], windows.count())
    same = F.col("doc") == F.col("first.doc")
    later = later.where(~same | (F.col("at") != F.col("first.at")))
    covered = F.array(*[F.when(~same | (F.col("at") + i > F.col("first.at") + F.col("size") - 1), F.col(f"n{i}"))
                        for i in range(WINDOW_LINES)])
    gone = free_name(docs, "gone_lines")
    cut = (later.select(*[F.col(f"doc.{k}") for k in keys], F.explode(covered).alias("line")).where("line is not null")
           .groupBy(*keys).agg(F.collect_set("line").alias(gone)))
    joined = docs.select("*", *identity).join(cut, keys, "left")
    kept = computed_once(F.split(F.col(text_col), "\n", -1), lambda lines: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col(gone)), lambda i: F.get(lines, i)), "\n"))
    text = F.when(F.col(gone).isNull(), F.col(text_col)).otherwise(kept)
    out = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    if removed:
        out.append(F.coalesce(F.size(gone), F.lit(0)).alias(removed))
    return joined.select(*out)
