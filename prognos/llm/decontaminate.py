"""Find documents that contain benchmark items, also in reworded form.

Documents and items are compared as passages in a latent space. It comes from a
randomised singular value decomposition of the TF-IDF matrix of all passages of
the corpus: every task multiplies its own rows with a thin matrix, and only
sums of a fixed size are gathered. In that space a passage and an item that say
the same in partly other words still lie in the same direction.

Near passages are candidates only. A candidate is a leak if the item's words
occur in it in the same order for the most part, or for a good part together
with the item's answer, its last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.textblocks import LOWER, Block, blocks, owner, short_word_hashes, word_spans

# Hashed words, and dimensions of the latent space.
FEATURES = 1 << 13
RANK = 32

# Words of a passage, and how far apart passages start in a search; a passage
# is a whole number of steps.
PASSAGE = 24
STEP = 8

# Letters in lower case and digits stay; ASCII punctuation counts as white space.
PLAIN = LOWER.copy()
PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20

# Least cosine of a candidate, and the least part of its words that the item has.
NEAR = 0.5
COMMON = 0.4

# Shares of an item's words that must occur in order: alone, or with the answer.
ALONE = 0.8
WITH_ANSWER = 0.6
ANSWER_PART = 4

# Items searched for in one pass over the corpus.
ITEMS_AT_ONCE = 2_000

LEAKS = "doc_id long, item_id long, cosine double, overlap double"


@dataclass
class LatentSpace:
    """The weight of every hashed word, and its place in the latent space."""

    weights: np.ndarray
    basis: np.ndarray

    @property
    def table(self) -> np.ndarray:
        """The latent vector of every hashed word, and zeros for no word."""
        return np.vstack([self.basis * self.weights[:, None],
                          np.zeros(self.basis.shape[1])]).astype(np.float32)


@dataclass
class Item:
    item_id: int
    words: np.ndarray

    @cached_property
    def places(self) -> dict[int, int]:
        return places_of(self.words)

    @cached_property
    def counts(self) -> dict[int, int]:
        """How often the item has each of its words."""
        return {word: places.bit_count() for word, places in self.places.items()}

    @cached_property
    def answer(self) -> dict[int, int]:
        return places_of(self.words[-self.answer_length:])

    def may_be_in(self, words: set[int]) -> bool:
        """Whether a text of these words can be a leak, in whatever order they stand."""
        return sum(map(self.counts.__getitem__, self.counts.keys() & words)) >= WITH_ANSWER * len(self.words)

    @property
    def answer_length(self) -> int:
        return max(len(self.words) // ANSWER_PART, 1)


def _words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word without the punctuation around it, in lower case."""
    block = Block(block.first, PLAIN[block.data], block.offsets)
    starts, ends, bounds = word_spans(block)
    return short_word_hashes(block.data, starts, ends), bounds


def _feature(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint32(32 - FEATURES.bit_length() + 1)).astype(np.int64)


def _rows_of(features: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words of each text in rows of ``length``, the last filled up with
    FEATURES, and the index of each text's first row."""
    firsts = np.concatenate([[0], np.cumsum(-(-np.diff(bounds) // length))])
    text = owner(bounds)
    place = np.arange(len(features)) - bounds[text] + firsts[text] * length
    rows = np.full(firsts[-1] * length, FEATURES, dtype=np.int64)
    rows[place] = features
    return rows.reshape(-1, length), firsts


def _sum_words(table: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the table's lines for the words of each row."""
    total = table[rows[:, 0]]
    for column in rows.T[1:]:
        total += table[column]
    return total


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many passages hold each hashed word; the last feature counts them all."""
    counts = np.zeros(FEATURES + 1)
    for batch in batches:
        for block in blocks(batch.column("text")):
            words, bounds = _words(block)
            rows = np.sort(_rows_of(_feature(words), bounds, PASSAGE)[0].astype(np.int16), axis=1)
            rows[:, 1:][rows[:, 1:] == rows[:, :-1]] = FEATURES
            counts[:FEATURES] += np.bincount(rows.ravel(), minlength=FEATURES + 1)[:FEATURES]
            counts[FEATURES] += len(rows)
    yield _features(counts[:, None])


def _features(rows: np.ndarray) -> pa.RecordBatch:
    values = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1],
                                      pa.array(rows.ravel().astype(np.float64)))
    return pa.RecordBatch.from_arrays([pa.array(np.arange(len(rows), dtype=np.int32)), values],
                                      names=["feature", "sums"])


def _multiply(batches: Iterator[pa.RecordBatch], space: LatentSpace) -> Iterator[pa.RecordBatch]:
    """The task's share of AᵀA·basis, where A has a unit TF-IDF row per passage."""
    total = np.zeros((space.basis.shape[1], FEATURES + 1))
    table, weights = space.table, np.append(space.weights, 0.0).astype(np.float32)
    for batch in batches:
        for block in blocks(batch.column("text"), 1_000_000):
            words, bounds = _words(block)
            if not len(words):
                continue
            rows, _ = _rows_of(_feature(words), bounds, PASSAGE)
            norm = (weights[rows] ** 2).sum(axis=1)
            latent = (_sum_words(table, rows) / norm[:, None]).T.astype(np.float64)
            flat = rows.ravel()
            for k, values in enumerate(latent):
                total[k] += np.bincount(flat, weights=np.repeat(values, PASSAGE), minlength=FEATURES + 1)
    total = (total[:, :FEATURES] * space.weights).T
    yield _features(total)


def _gathered(docs: DataFrame, task) -> np.ndarray:
    """The sum of all tasks' rows per feature: a matrix of a fixed size."""
    rows = docs.select("text").mapInArrow(task, "feature int, sums array<double>") \
        .groupBy("feature").agg(vector_to_array(Summarizer.sum(array_to_vector("sums"))).alias("sums")) \
        .orderBy("feature").toArrow()
    if not len(rows):
        return np.zeros((0, 1))
    return rows.column("sums").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)


def fit_space(docs: DataFrame, rank: int = RANK) -> LatentSpace | None:
    """The latent space of all passages of ``text``; none if there are no words."""
    found = _gathered(docs, _frequencies)
    if not len(found) or not found[-1, 0]:
        return None
    weights = np.log((1 + found[-1, 0]) / (1 + found[:-1, 0])) + 0.1
    start = np.linalg.qr(np.random.default_rng(7).standard_normal((FEATURES, rank)))[0]
    space = LatentSpace(weights, start)
    return LatentSpace(weights, scaled_basis(start, _gathered(docs, lambda b: _multiply(b, space))))


def scaled_basis(start: np.ndarray, product: np.ndarray) -> np.ndarray:
    """Singular vectors of A, each divided by its singular value, from one
    product AᵀA·start with random orthonormal columns. A passage's coordinates
    are then its row of left singular vectors, and common words do not outweigh
    telling ones."""
    squares, turn = np.linalg.eigh(start.T @ product)
    kept = squares > squares.max() * 1e-9
    vectors, values, _ = np.linalg.svd(product @ turn[:, kept] / np.sqrt(squares[kept]), full_matrices=False)
    return vectors / values


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.sqrt((rows * rows).sum(axis=1, keepdims=True)), 1e-12)


def _item_passages(items: list[Item], space: LatentSpace) -> tuple[np.ndarray, np.ndarray]:
    """The direction of every passage of the items, and whose it is. An item's
    last passage ends with the item."""
    table, rows, whose = space.table, [], []
    for i, item in enumerate(items):
        last = max(len(item.words) - PASSAGE, 0)
        for start in sorted({*range(0, last, PASSAGE), last}):
            rows.append(table[_feature(item.words[start:start + PASSAGE])].sum(axis=0))
            whose.append(i)
    return _unit(np.array(rows)).astype(np.float32), np.array(whose)


def places_of(words: np.ndarray) -> dict[int, int]:
    """The places of every word, one bit each."""
    places: dict[int, int] = {}
    for i, word in enumerate(words.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    return places


def common_in_order(item: np.ndarray, text: np.ndarray) -> int:
    """Length of the longest common subsequence."""
    places = places_of(item)
    return _in_order([places[word] for word in text.tolist() if word in places], len(item))


def _in_order(matches: list[int], length: int) -> int:
    """The same from the places in the item of each word of the text."""
    full = (1 << length) - 1
    open_bits = full
    for places_of_word in matches:
        match = open_bits & places_of_word
        open_bits = (open_bits + match | open_bits - match) & full
    return length - open_bits.bit_count()


def _leak(item: Item, text: list[int]) -> float:
    """The share of the item's words that the text has in order, or 0 if that
    makes no leak."""
    length, places = len(item.words), item.places
    matches = [places[word] for word in text if word in places]
    if len(matches) < WITH_ANSWER * length:
        return 0.0
    share = _in_order(matches, length) / length
    if share >= ALONE:
        return share
    if share < WITH_ANSWER:
        return 0.0
    answer = [item.answer[word] for word in text if word in item.answer]
    return share if _in_order(answer, item.answer_length) >= WITH_ANSWER * item.answer_length else 0.0


def _search(batches: Iterator[pa.RecordBatch], space: LatentSpace, items: list[Item]
            ) -> Iterator[pa.RecordBatch]:
    directions, whose = _item_passages(items, space)
    table = space.table
    holds = np.zeros((FEATURES + 1, len(items)), dtype=np.uint8)
    for i, item in enumerate(items):
        holds[_feature(item.words), i] = 1
    lengths = np.array([min(len(item.words), PASSAGE) for item in items])
    for batch in batches:
        found: dict[tuple[int, int], tuple[float, float]] = {}
        for block in blocks(batch.column("text"), 1_000_000):
            words, bounds = _words(block)
            if not len(words):
                continue
            steps, firsts = _rows_of(_feature(words), bounds, STEP)
            sums, text = _sum_words(table, steps), owner(firsts)
            # A passage is a few steps of one text; the last ones are shorter.
            parts = [np.minimum(np.arange(len(steps)) + i, len(steps)) for i in range(PASSAGE // STEP)]
            steps = np.vstack([steps, np.full(STEP, FEATURES)])
            sums = np.vstack([sums, np.zeros(sums.shape[1], dtype=np.float32)])
            parts = [np.where(np.append(text, -1)[p] == text, p, len(text)) for p in parts]
            starts = bounds[text] + (np.arange(len(text)) - firsts[text]) * STEP
            for a in range(0, len(text), 8192):
                near_parts = [p[a:a + 8192] for p in parts]
                first = starts[a:a + 8192]
                row_of = text[a:a + 8192]
                cosine = _unit(sum(sums[p] for p in near_parts)) @ directions.T
                at, near = np.nonzero(cosine >= NEAR)
                item_of = whose[near]
                used = np.append(np.arange(a, min(a + 8192 + len(parts), len(text))), len(text))
                held = _sum_words(holds, steps[used])
                common = sum(held[np.where(p < len(text), p - a, len(used) - 1)] for p in near_parts)
                likely = common[at, item_of] >= COMMON * lengths[item_of]
                last = None
                for i, j in zip(at[likely].tolist(), near[likely].tolist()):
                    row, item = row_of[i], items[whose[j]]
                    key = (block.first + int(row), int(whose[j]))
                    if row != last:
                        last, whole = row, set(words[bounds[row]:bounds[row + 1]].tolist())
                    if found.get(key, (0, 0))[1] >= ALONE or not item.may_be_in(whole):
                        continue
                    reach = len(item.words)
                    around = words[max(first[i] - reach, bounds[row]):min(
                        first[i] + PASSAGE + reach, bounds[row + 1])]
                    share = _leak(item, around.tolist())
                    if share > found.get(key, (0, 0))[1]:
                        found[key] = float(cosine[i, j]), share
        ids = batch.column("doc_id").to_pylist()
        rows = [(ids[row], items[i].item_id, *scores) for (row, i), scores in sorted(found.items())]
        columns = list(zip(*rows)) if rows else [[]] * 4
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))],
            names=["doc_id", "item_id", "cosine", "overlap"])


def _items(benchmark: pa.Table) -> list[Item]:
    items = []
    for block in blocks(benchmark.column("text")):
        words, bounds = _words(block)
        items += [Item(benchmark.column("item_id")[block.first + i].as_py(), words[bounds[i]:bounds[i + 1]])
                  for i in range(len(block)) if bounds[i + 1] > bounds[i]]
    return items


def _searches(docs: DataFrame, benchmark: DataFrame) -> list:
    """One search function per part of the benchmark, each for Arrow batches
    with ``doc_id`` and ``text``."""
    passes = -(-benchmark.count() // ITEMS_AT_ONCE)
    space = fit_space(docs) if passes else None
    if space is None:
        return []
    searches = []
    for i in range(passes):
        part = benchmark.select(F.col("item_id").cast("long"), "text").where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i)
        if items := _items(part.toArrow()):
            searches.append(lambda batches, items=items: _search(batches, space, items))
    return searches


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain an item of ``benchmark(item_id, text)``.

    Returns ``doc_id, item_id, cosine, overlap``, one row per document and item
    found in it; ``overlap`` is the share of the item's words that the document
    has in order. Whole texts are searched. Case and punctuation do not count.
    Texts and items without words take no part. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for search in _searches(docs, benchmark):
        found = found.unionByName(docs.mapInArrow(search, LEAKS))
    return found


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows, with all their columns, that contain no benchmark item."""
    def clean(batches: Iterator[pa.RecordBatch], search) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = pa.array(np.arange(len(batch)))
            rows = pa.RecordBatch.from_arrays([places, batch.column("text")], names=["doc_id", "text"])
            kept = np.ones(len(batch), dtype=bool)
            for found in search(iter([rows])):
                kept[found.column("doc_id").to_numpy()] = False
            yield batch.filter(pa.array(kept))

    for search in _searches(docs, benchmark):
        docs = docs.mapInArrow(lambda batches, search=search: clean(batches, search), docs.schema)
    return docs
