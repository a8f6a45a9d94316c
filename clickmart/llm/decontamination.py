"""Finding benchmark passages in a corpus, also when they are reworded.

Passages are TF-IDF vectors, with each word's weight from how many corpus texts
have it.  A randomised singular value decomposition of all passages of the corpus
and the benchmark gives a latent space of far fewer dimensions than there are
words.  It needs only how often two words share a passage, which is counted in one
pass over the corpus; its products are spread over tasks.  Every stretch of every text is projected into
it and compared with all benchmark passages, by cosine and by how much of the
passage's own weight it holds: a passage that many texts hold has light words,
which the text around it outweighs in the cosine.  Where that hints at a match,
the longest common subsequence of words decides, for reworded passages together
with whether the item's answer is there too.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from clickmart.llm.storage import stored

# Words of a stretch, two of which are compared at a time as they overlap.
STEP = 32
WINDOW = 2 * STEP
# Dimensions of the latent space.
DIMENSIONS = 512
FIT_TASKS = 8
# Words whose rows one task multiplies at a time.
ROWS_AT_ONCE = 256
# Passages whose pairs of words are gathered at once, and pairs counted at once.
PASSAGES_AT_ONCE = 4096
PAIRS_AT_ONCE = 1 << 23
# Passages searched for in one pass over the corpus; a larger benchmark takes more passes.
PASSAGES_A_PASS = 6144
# Steps compared at once, and words gathered from short texts for it.
STEPS_AT_ONCE = 1024
WORDS_AT_ONCE = STEPS_AT_ONCE * STEP
# Steps projected at once; their sums fit in a processor's cache.
STEPS_IN_CACHE = 128
MIN_COSINE = 0.3
# Share of an item's words found in order: enough alone, or enough with the answer.
SURE_SHARE = 0.8
LIKELY_SHARE = 0.6
ANSWER_SHARE = 0.8
# The same for items without a separate answer, found within little more than their own length.
CLOSE_SHARE = 0.5
# Share of a passage's squared norm that makes a stretch worth checking, whatever
# else it holds: a passage may lie half in one stretch and half in the next.
MIN_HELD = LIKELY_SHARE / 2
# For words that nearly all texts have; at 0 a passage of such words would vanish.
LEAST_WEIGHT = 0.1
# Items of fewer words must stand there word for word.
SHORT = 8
LAST_SENTENCE = r"(?s)([^.!?]*\w[^.!?]*)[.!?\s]*$"

COUNTS = "word int, other int, n long"
_NO_WORD = bytes(c if chr(c).isalnum() or c > 127 else 32 for c in range(256))


def split_words(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode().translate(_NO_WORD).split()


def common_length(item: list[bytes], text: list[bytes]) -> int:
    """Length of the longest common subsequence, one word of the text at a time."""
    places: dict[bytes, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(item)) - 1
    free = full
    for word in text:
        if hit := places.get(word, 0) & free:
            free = ((free + hit) | (free - hit)) & full
    return len(item) - free.bit_count()


def close_share(item: list[bytes], text: list[bytes]) -> float:
    """Largest share of the item's words, in order, in any stretch a quarter longer than it."""
    size = len(item) + max(2, len(item) // 4)
    starts = range(0, max(1, len(text) - size + 1), max(1, len(item) // 8))
    return max(common_length(item, text[at:at + size]) for at in starts) / len(item)


def count_words(docs: DataFrame, text_col: str, numbers: dict[bytes, int]) -> DataFrame:
    """Where the words that have ``numbers`` occur in the whole corpus.

    Rows without an ``other`` say in how many texts ``word`` is.  The others are as
    in :func:`count_pairs`; a passage is every ``STEP`` words of a text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(numbers), dtype=np.int64)

        def passages() -> Iterator[pa.ListArray]:
            for batch in batches:
                texts, gathered = [], 0
                for row, value in enumerate(batch.column(0)):
                    texts.append(split_words(value.as_py()))
                    gathered += len(texts[-1])
                    if gathered >= WORDS_AT_ONCE or row == batch.num_rows - 1:
                        yield _passages(texts, gathered, shared.value, held)
                        texts, gathered = [], 0

        yield from _count(passages(), len(numbers))
        words = np.flatnonzero(held)
        yield _counts(words, pa.nulls(len(words), pa.int32()), held[words])

    return docs.select(F.col(text_col)).mapInArrow(count, COUNTS).groupBy("word", "other").agg(F.sum("n").alias("n"))


def _passages(texts: list[list[bytes]], total: int, numbers: dict[bytes, int], held: np.ndarray) -> pa.ListArray:
    """The passages of some texts with ``total`` words; each text's words are added to ``held``."""
    found = np.fromiter(map(numbers.get, chain.from_iterable(texts), repeat(-1)), np.int32, total)
    sizes = np.array([len(words) for words in texts])
    known = found >= 0
    text = np.repeat(np.arange(len(texts)), sizes)[known]
    held += np.bincount(np.unique(text * len(numbers) + found[known]) % len(numbers), minlength=len(numbers))
    steps = -(-sizes // STEP)
    # Each text's words are moved on by what earlier texts lack to whole steps.
    missing = np.cumsum(steps * STEP - sizes) - (steps * STEP - sizes)
    step = (np.arange(total) + np.repeat(missing, sizes))[known] // STEP
    lengths = np.bincount(step, minlength=steps.sum())
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(found[known]))


def count_pairs(passages: DataFrame, size: int) -> DataFrame:
    """How often two words share a passage: ``word`` <= ``other`` and ``n``.

    ``passages(numbers)`` has the numbers, below ``size``, of each passage's words.
    ``n`` is the product of the two words' counts in a passage, summed over all.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count((batch.column(0) for batch in batches), size)

    return passages.mapInArrow(count, COUNTS).groupBy("word", "other").agg(F.sum("n").alias("n"))


def _count(passages: Iterator[pa.ListArray], size: int) -> Iterator[pa.RecordBatch]:
    waiting, gathered = [], 0
    for some in passages:
        for at in range(0, len(some), PASSAGES_AT_ONCE):
            for pairs in _pairs(some.slice(at, PASSAGES_AT_ONCE), size):
                waiting.append(pairs)
                gathered += len(pairs)
            if gathered >= PAIRS_AT_ONCE:
                yield _counted(waiting, size)
                waiting, gathered = [], 0
    if gathered:
        yield _counted(waiting, size)


def _pairs(passages: pa.ListArray, size: int) -> Iterator[np.ndarray]:
    """Every pair of places in the same passage as one number, ``word * size + other``."""
    lengths = passages.value_lengths().to_numpy(zero_copy_only=False)
    longest = int(lengths.max(initial=0))
    words = np.full((len(lengths), longest), -1, dtype=np.int32 if size * size < 1 << 31 else np.int64)
    words[np.arange(longest) < lengths[:, None]] = passages.flatten().to_numpy()
    words = np.ascontiguousarray(np.sort(words, axis=1).T)  # what is no word comes first
    yield words[words >= 0] * (size + 1)
    for apart in range(1, longest):
        first, second = words[:-apart], words[apart:]
        there = first >= 0
        pairs = (first * size + second)[there]
        yield pairs
        # Two places with the same word are a pair in either order.
        yield pairs[(first == second)[there]]


def _counted(pairs: list[np.ndarray], size: int) -> pa.RecordBatch:
    found, n = np.unique(np.concatenate(pairs), return_counts=True)
    word, other = np.divmod(found, size)
    return _counts(word, other, n)


def _counts(word: np.ndarray, other: np.ndarray | pa.Array, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(word, pa.int32()), pa.array(other, pa.int32()), pa.array(n, pa.int64())],
                                      names=["word", "other", "n"])


def latent_space(passages: DataFrame, weights: np.ndarray, seed: int = 0, times: int = 1, counted: DataFrame | None = None) -> np.ndarray:
    """Leading right singular vectors of the weighted passages, one a column.

    ``passages(numbers)`` has the numbers of each passage's words; each counts
    ``times``.  ``counted`` has the pairs of words of further passages.  What comes
    back from the tasks is as large as the vocabulary times the dimensions, whatever
    the number of passages.
    """
    context = passages.sparkSession.sparkContext
    pairs = count_pairs(passages, len(weights)).withColumn("n", F.col("n") * times)
    if counted is not None:
        pairs = pairs.unionByName(counted).groupBy("word", "other").agg(F.sum("n").alias("n"))
    either = F.explode(F.when(F.col("word") == F.col("other"), F.array(F.struct("word", "other"))).otherwise(
        F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))))
    rows = pairs.select(either.alias("pair"), "n").select("pair.*", "n").repartition(FIT_TASKS, "word").groupBy("word").agg(
        F.collect_list(F.struct("other", "n")).alias("others"))
    rows = stored(rows, "pairs")

    def multiplied(basis: np.ndarray) -> np.ndarray:
        """The passages' products with ``basis``, multiplied by the passages again."""
        shared = context.broadcast((weights[:, None] * basis).astype(np.float32))

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                    words, others = (column.slice(at, ROWS_AT_ONCE) for column in batch.columns)
                    matrix = np.zeros((len(words), len(weights)), dtype=np.float32)
                    filled = np.repeat(np.arange(len(words)), others.value_lengths().to_numpy(zero_copy_only=False))
                    other, n = others.flatten().flatten()
                    matrix[filled, other.to_numpy()] = n.to_numpy()
                    products = (weights[words.to_numpy()][:, None] * (matrix @ shared.value)).astype(np.float32)
                    yield pa.RecordBatch.from_arrays([words, pa.array([p.tobytes() for p in products], pa.binary())], names=["word", "product"])

        product = np.zeros(basis.shape)
        for r in rows.mapInArrow(multiply, "word int, product binary").collect():  # a row for each word
            product[r["word"]] = np.frombuffer(r["product"], np.float32)
        shared.unpersist()
        return product

    size = min(DIMENSIONS, len(weights))
    basis = np.random.default_rng(seed).normal(size=(len(weights), size))
    for _ in range(3):
        basis, _ = np.linalg.qr(multiplied(basis))
    strength, turn = np.linalg.eigh(basis.T @ multiplied(basis))
    return basis @ turn[:, strength > 1e-6 * max(strength[-1], 1e-12)]


class Block:
    """Some benchmark passages in the latent space, and the words' places in it."""

    def __init__(self, passages: list[tuple[int, np.ndarray]], numbers: dict[bytes, int], weights: np.ndarray, space: np.ndarray):
        self.items = np.array([item for item, _ in passages])
        self.numbers = {w: n + 1 for w, n in numbers.items()}  # 0: any other word
        self.squares = np.r_[np.mean(weights), weights, 0.0] ** 2  # the last: no word at all
        nothing = np.zeros(space.shape[1])
        self.rows = np.vstack([nothing, weights[:, None] * space, nothing]).astype(np.float32)
        places = np.array([self.rows[words + 1].sum(axis=0) for _, words in passages])
        lengths = np.maximum(np.linalg.norm(places, axis=1), 1e-9)
        self.passages = (places / lengths[:, None]).T
        self.held = (MIN_HELD * lengths).astype(np.float32)

    def candidates(self, texts: list[list[bytes]]) -> Iterator[tuple[int, int, int]]:
        """Text, first word and item of each stretch that hints at a match."""
        # An empty step follows each text, so that no stretch reaches into the next one.
        ends = np.cumsum([-(-len(words) // STEP) + 1 for words in texts])
        starts = np.r_[0, ends[:-1]]
        numbers = np.full(ends[-1] * STEP, len(self.numbers) + 1, dtype=np.int32)
        for words, start in zip(texts, starts * STEP):
            numbers[start:start + len(words)] = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))
        steps = numbers.reshape(-1, STEP)
        for at in range(0, len(steps) - 1, STEPS_AT_ONCE):
            part = steps[at:at + STEPS_AT_ONCE + 1]
            sums = np.zeros((len(part), self.rows.shape[1]), dtype=np.float32)
            for first in range(0, len(part), STEPS_IN_CACHE):
                some = sums[first:first + STEPS_IN_CACHE]
                for column in part[first:first + STEPS_IN_CACHE].T:
                    some += self.rows[column]
            squares = self.squares[part].sum(axis=1)
            norms = np.sqrt(squares[:-1] + squares[1:])
            near = (sums[:-1] + sums[1:]) @ self.passages >= np.minimum(MIN_COSINE * norms[:, None], self.held)
            windows, passages = np.nonzero(near)
            inside = np.searchsorted(ends, at + windows, side="right")
            for step, text, item in zip((at + windows).tolist(), inside.tolist(), self.items[passages].tolist()):
                if step < ends[text] - 1:
                    yield text, (step - int(starts[text])) * STEP, item


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """Which benchmark items occur in which texts.

    Returns one row for each row of ``docs`` and item found in it: the id column,
    the item column, ``common_share`` (of the item's words, in order) and
    ``answer_share``.  The answer is ``answer_col``, or else the item's last
    sentence; for an item of one sentence (``answer_share`` 0) it counts instead how
    close together its words are.  Items of fewer than eight words must stand there
    word for word, and are ignored if so common that texts hold all their words by
    chance.  Texts that are null or match nothing give no row, nor do items without
    a word.  Repeated rows are found each.  The benchmark is a fixed
    query set that passes through the driver; every word of every text is searched.
    """
    items, passes = _prepare(docs, benchmark, text_col, item_col, item_text_col, answer_col)
    kind, item_kind = docs.schema[id_col].dataType.simpleString(), benchmark.schema[item_col].dataType
    schema = f"`{id_col}` {kind}, `{item_col}` {item_kind.simpleString()}, common_share double, answer_share double"
    if not passes:
        return docs.sparkSession.createDataFrame([], schema)
    found = None
    for shared in passes:
        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                hits = list(matches(block, items.value, batch.column(1)))
                rows, numbers, shares, answers = zip(*hits) if hits else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(rows, pa.int64())),
                     pa.array([items.value[i][0] for i in numbers], to_arrow_type(item_kind)),
                     pa.array(shares, pa.float64()), pa.array(answers, pa.float64())],
                    names=[id_col, item_col, "common_share", "answer_share"])

        part = docs.select(F.col(id_col), F.col(text_col)).mapInArrow(search, schema)
        found = part if found is None else found.union(part)
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", answer_col: str | None = None) -> DataFrame:
    """``docs`` without the rows in which :func:`find_contamination` finds an item."""
    items, passes = _prepare(docs, benchmark, text_col, item_col, item_text_col, answer_col)
    text_at = docs.columns.index(text_col)
    for shared in passes:
        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            block = shared.value
            for batch in batches:
                clean = np.ones(batch.num_rows, dtype=bool)
                for row, *_ in matches(block, items.value, batch.column(text_at)):
                    clean[row] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def _prepare(docs: DataFrame, benchmark: DataFrame, text_col: str, item_col: str, item_text_col: str,
             answer_col: str | None) -> tuple[Broadcast, list[Broadcast]]:
    """The items as (key, words, words of the answer), and the blocks of each pass over the corpus."""
    answer = F.col(answer_col) if answer_col else F.regexp_extract(item_text_col, LAST_SENTENCE, 1)
    rows = benchmark.where(F.col(item_text_col).isNotNull()).select(F.col(item_col), F.col(item_text_col), answer).collect()
    items = [(r[0], words, split_words(r[2])) for r in rows if (words := split_words(r[1]))]
    share = docs.sparkSession.sparkContext.broadcast
    total = docs.count()
    if not items or not total:
        return share([]), []
    numbers = {w: i for i, w in enumerate(sorted({w for _, words, _ in items for w in words}))}
    counted = stored(count_words(docs, text_col, numbers), "words")
    seen = {r["word"]: r["n"] for r in counted.where("other is null").collect()}  # no more rows than the benchmark has words
    known = {w: max(LEAST_WEIGHT, float(np.log((total + 2) / (seen.get(i, 0) + 1)))) for w, i in numbers.items()}
    # The weights' sum says how many texts have all words of an item by chance.
    items = [item for item in items if len(item[1]) >= SHORT or sum(known[w] for w in item[1]) > np.log(total + 2)]
    if not items:
        return share([]), []
    weights = np.array([known[w] for w in numbers])
    # Long items are compared by the window.
    passages = [(i, np.array([numbers[w] for w in words[at:at + WINDOW]])) for i, (_, words, _) in enumerate(items)
                for at in range(0, max(1, len(words) - STEP), WINDOW)]
    # All of them together count as much as a passage of each text would.
    own = docs.sparkSession.createDataFrame([(words.tolist(),) for _, words in passages], "numbers array<int>")
    space = latent_space(own, weights, times=-(-total // len(passages)), counted=counted.where("other is not null"))
    return share(items), [share(Block(passages[i:i + PASSAGES_A_PASS], numbers, weights, space))
                          for i in range(0, len(passages), PASSAGES_A_PASS)]


def matches(block: Block, items: list[tuple], texts: pa.Array) -> Iterator[tuple[int, int, float, float]]:
    """Row and item of each match, with the share of the item's words and of its answer."""
    rows: list[int] = []
    waiting: list[list[bytes]] = []
    gathered = 0
    for row, value in enumerate(texts):
        if words := split_words(value.as_py()):
            rows.append(row)
            waiting.append(words)
            gathered += len(words)
        if waiting and (gathered >= WORDS_AT_ONCE or row == len(texts) - 1):
            for text, *match in _matches(block, items, waiting):
                yield rows[text], *match
            rows, waiting, gathered = [], [], 0


def _matches(block: Block, items: list[tuple], texts: list[list[bytes]]) -> Iterator[tuple[int, int, float, float]]:
    best: dict[tuple[int, int], tuple[float, float]] = {}
    for text, start, item in block.candidates(texts):
        _, wanted, answer = items[item]
        # As much text on both sides as the item may reach beyond the stretch.
        beside = max(STEP, len(wanted))
        near = texts[text][max(0, start - beside):start + WINDOW + beside]
        if len(wanted) < SHORT:
            if any(near[at:at + len(wanted)] == wanted for at in range(len(near))):
                best[text, item] = 1.0, 1.0
            continue
        apart = answer and answer != wanted
        # No more of its words can be there in order than are there at all.
        if sum(map(set(near).__contains__, wanted)) / len(wanted) < (LIKELY_SHARE if apart else CLOSE_SHARE):
            continue
        share = common_length(wanted, near) / len(wanted)
        if apart:
            told = common_length(answer, near) / len(answer) if share >= LIKELY_SHARE else 0.0
            found = share >= SURE_SHARE or told >= ANSWER_SHARE
        else:
            told = 0.0
            found = share >= SURE_SHARE or share >= CLOSE_SHARE and close_share(wanted, near) >= CLOSE_SHARE
        if found and share > best.get((text, item), (0.0,))[0]:
            best[text, item] = share, told
    for (text, item), (share, told) in sorted(best.items()):
        yield text, item, share, told
