"""Language identification by a small convolutional network over bytes.

A text's bytes are cut into windows of fixed length.  Filters of several widths
slide over each window, the strongest response of each filter is kept, and a
softmax layer turns these into language probabilities; a text's prediction is
the mean over its windows.  The input is one byte at a time out of 256, so a
filter is a table with one weight for each byte and place, and sliding it means
looking up and adding.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = 512
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
# Labelled texts per language that the network learns from, about.
TRAINED_TEXTS = 500
EPOCHS = 10
BATCH = 64
UNKNOWN = "und"

_WORD_SIGN = re.compile(r"[^\W\d_]")


def has_letter(text: str) -> bool:
    """Whether a text has a letter; fractions, raised digits and number signs are none."""
    return any(sign[0].isalpha() for sign in _WORD_SIGN.finditer(text))


@dataclass
class ByteNetwork:
    languages: list[str]
    tables: list[np.ndarray]  # one (width, 256, FILTERS) table a width
    dense: np.ndarray
    bias: np.ndarray

    @cached_property
    def pairs(self) -> list[list[np.ndarray]]:
        """The tables for two neighbouring bytes at once, which halves the looking up."""
        return [[(t[j][:, None] + t[j + 1][None, :]).reshape(-1, FILTERS) for j in range(0, w - 1, 2)]
                for w, t in zip(WIDTHS, self.tables)]

    def responses(self, windows: np.ndarray) -> np.ndarray:
        """Strongest response of each filter in each window."""
        pair = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        best = []
        for width, table, pairs in zip(WIDTHS, self.tables, self.pairs):
            length = windows.shape[1] - width + 1
            out = np.take(pairs[0], pair[:, :length], axis=0)
            for k, more in enumerate(pairs[1:], 1):
                out += np.take(more, pair[:, 2 * k:2 * k + length], axis=0)
            if width % 2:
                out += np.take(table[-1], windows[:, width - 1:], axis=0)
            best.append(out.max(axis=1))
        return np.concatenate(best, axis=1)

    def places(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The strongest responses with where each was, straight from the tables."""
        best, places = [], []
        for width, table in zip(WIDTHS, self.tables):
            length = windows.shape[1] - width + 1
            out = sum(np.take(table[j], windows[:, j:j + length], axis=0) for j in range(width))
            places.append(out.argmax(axis=1))
            best.append(out.max(axis=1))
        return np.concatenate(best, axis=1), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(np.maximum(self.responses(windows), 0) @ self.dense + self.bias)

    def predict(self, text: bytes) -> tuple[str, float]:
        """Language and probability of a whole text."""
        windows = cut(text)
        total = np.zeros(len(self.languages))
        for start in range(0, len(windows), 256):
            total += self.probabilities(windows[start:start + 256]).sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(min(1.0, total[best] / len(windows)))


def _softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def cut(text: bytes) -> np.ndarray:
    """All bytes in windows that overlap by a filter's width; the end is padded with zeros."""
    step = WINDOW - max(WIDTHS) + 1
    count = max(1, -(-(len(text) - max(WIDTHS) + 1) // step))
    padded = np.zeros(step * (count - 1) + WINDOW, dtype=np.uint8)
    padded[:len(text)] = np.frombuffer(text, dtype=np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)[::step]


def train(samples: list[tuple[bytes, str]], seed: int = 0) -> ByteNetwork | None:
    """Fit by stochastic gradient descent with Adam; None without samples."""
    if not samples:
        return None
    languages = sorted({lang for _, lang in samples})
    windows = np.stack([cut(text)[0] for text, _ in samples])
    target = np.array([languages.index(lang) for _, lang in samples])
    draw = np.random.default_rng(seed)
    tables = [draw.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
    dense = draw.normal(0, 0.2, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32)
    weights = [*tables, dense, np.zeros(len(languages), dtype=np.float32)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    step = 0
    for _ in range(EPOCHS):
        order = draw.permutation(len(windows))
        for start in range(0, len(order), BATCH):
            chosen = order[start:start + BATCH]
            x, y = windows[chosen], target[chosen]
            net = ByteNetwork(languages, weights[:-2], weights[-2], weights[-1])
            best, places = net.places(x)
            active = np.maximum(best, 0)
            error = _softmax(active @ net.dense + net.bias)
            error[np.arange(len(y)), y] -= 1
            error /= len(y)
            back = (error @ net.dense.T) * (best > 0)
            slopes = []
            for i, (width, place) in enumerate(zip(WIDTHS, places)):
                slope = np.zeros_like(weights[i])
                part = back[:, i * FILTERS:(i + 1) * FILTERS]
                for j in range(width):
                    seen = np.take_along_axis(x, place + j, axis=1)
                    np.add.at(slope[j], (seen, np.arange(FILTERS)[None, :]), part)
                slopes.append(slope)
            slopes += [active.T @ error, error.sum(axis=0)]
            step += 1
            for w, m, s, g in zip(weights, means, squares, slopes):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return ByteNetwork(languages, weights[:-2], weights[-2], weights[-1])


def sample_labelled(labelled: DataFrame, text_col: str, lang_col: str, per_language: int = TRAINED_TEXTS) -> list[tuple[bytes, str]]:
    """A random stretch of about ``per_language`` random texts of each language.

    Equal texts count as one, so that many copies do not crowd out the others.
    Only that many stretches, at most twice ``per_language`` each, reach the driver.
    """
    known = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0))
    counts = {r[0]: r[1] for r in known.groupBy(lang_col).agg(F.approx_count_distinct(text_col)).collect()}
    if not counts:
        return []
    share = F.coalesce(*[F.when(F.col(lang_col) == lang, min(1.0, per_language / max(1, n))) for lang, n in counts.items()])
    place = F.pmod(F.xxhash64(text_col, F.lit(1)), F.greatest(F.length(text_col) - WINDOW, F.lit(1))).cast("int") + 1
    rank = F.pmod(F.xxhash64(text_col), F.lit(1_000_000)) / 1_000_000
    drawn = known.where(rank < share).select(F.substring(F.col(text_col), place, F.lit(WINDOW)).alias("text"),
                                             F.col(lang_col).alias("lang"), F.xxhash64(text_col).alias("hash")).distinct()
    number = F.row_number().over(Window.partitionBy("lang").orderBy("hash", "text"))
    rows = (drawn.withColumn("number", number).where(F.col("number") <= 2 * per_language)
            .select(F.col("text").cast("binary").alias("text"), "lang").collect())
    return sorted((bytes(r["text"]), r["lang"]) for r in rows)


def predict_languages(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred`` and ``score`` of each whole text.

    ``und`` and 0 stand for a text that is null or has no letter, and for every
    text when there was nothing to learn from.  Repeated rows stay repeated; an
    empty table gives an empty result.
    """
    kept = [c for c in docs.columns if c not in (text_col, "lang_pred", "score")]
    schema = ", ".join([f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept] + ["lang_pred string, score double"])
    shared = docs.sparkSession.sparkContext.broadcast(network)  # a few hundred kilobytes

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for batch in batches:
            found = []
            for value in batch.column(len(kept)):
                text = value.as_py()
                found.append(net.predict(text.encode()) if net and text and has_letter(text) else (UNKNOWN, 0.0))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:len(kept)], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], names=[*kept, "lang_pred", "score"])

    return docs.select(*[F.col(f"`{c}`") for c in kept], F.col(text_col)).mapInArrow(predict, schema)
