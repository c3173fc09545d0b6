"""Score the quality of texts from the company that their words keep.

Every word has a fixed random index vector with a few entries of +1 or -1. The
vector of a word is the sum of the index vectors of its neighbours over the
whole corpus, so words used alike have similar vectors, without any training
and in one pass. A text is the mean of its words' vectors, and a small network
with one hidden layer tells good from bad ones. Networks are too sure of
themselves; dividing their output by a temperature, learnt on texts that the
network did not see, turns it into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.llm.textblocks import Block, blocks, short_word_hashes

# Words are hashed to this many numbers, which bounds the table of vectors
# whatever the size of the corpus. The last number stands for a repeated word.
WORDS = 1 << 14
REPEATED = WORDS

# Length of a vector, its non-zero entries in an index vector, and how many
# words to each side count as neighbours.
LENGTH = 64
ENTRIES = 4
REACH = 2

# Labelled rows that the network learns from, at most about; of these, one in
# CALIBRATING sets the temperature.
TRAINING_ROWS = 20_000
CALIBRATING = 5
HIDDEN = 32
STEPS = 600

# Spaces and control characters, digits, letters, and (each for itself) all other signs.
KINDS = np.arange(256, dtype=np.uint8)
KINDS[:0x21] = 0
KINDS[0x30:0x3A] = 1
KINDS[0x41:0x5B] = KINDS[0x61:0x7B] = KINDS[0x80:] = 2

TEXT_BYTES = 500_000


@dataclass
class QualityModel:
    """Word vectors, and the network's layers with the scaling of its input."""

    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        """The probability that a text is good, from its mean word vector."""
        return _sigmoid(_output(self.layers, (pooled - self.centre) / self.spread)[1] / self.temperature)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _output(layers: list[np.ndarray], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hidden layer's and the network's output."""
    hidden = np.maximum(x @ layers[0] + layers[1], 0)
    return hidden, hidden @ layers[2] + layers[3]


def word_numbers(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The number of every word of some texts, and the index of each text's
    first one. Words are runs of letters, of digits or of one other sign, in
    upper and lower case as written; one that repeats the word before it counts
    as REPEATED."""
    kinds = KINDS[block.data]
    begins = np.ones(len(kinds), dtype=bool)
    begins[1:] = kinds[1:] != kinds[:-1]
    begins[block.offsets[block.offsets < len(kinds)]] = True
    starts = np.flatnonzero(begins)
    ends = np.append(starts[1:], len(kinds))
    solid = kinds[starts] > 0
    starts, ends = starts[solid], ends[solid]
    hashed = short_word_hashes(block.data, starts, ends)
    first = np.searchsorted(starts, block.offsets)
    again = np.zeros(len(hashed), dtype=bool)
    again[1:] = hashed[1:] == hashed[:-1]
    again[first[first < len(hashed)]] = False
    return np.where(again, REPEATED, hashed % np.uint32(WORDS)).astype(np.int64), first


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the entries of every word's index vector."""
    rng = np.random.default_rng(0)
    return (rng.permuted(np.tile(np.arange(LENGTH), (WORDS + 1, 1)), axis=1)[:, :ENTRIES],
            rng.choice([-1.0, 1.0], (WORDS + 1, ENTRIES)))


def neighbour_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of the neighbours' index vectors for every word of a task."""
    places, signs = index_vectors()
    sums = np.zeros((WORDS + 1) * LENGTH)
    counts = np.zeros(WORDS + 1, dtype=np.int64)
    for batch in batches:
        for block in blocks(batch.column("text"), TEXT_BYTES):
            words, first = word_numbers(block)
            text = np.repeat(np.arange(len(block)), np.diff(first))
            counts += np.bincount(words, minlength=WORDS + 1)
            pairs = [np.zeros((0, 2), dtype=np.int64)]
            for step in range(1, REACH + 1):
                beside = np.column_stack([words[:-step], words[step:]])[text[step:] == text[:-step]]
                pairs += [beside, beside[:, ::-1]]
            word, neighbour = np.concatenate(pairs).T
            sums += np.bincount((word[:, None] * LENGTH + places[neighbour]).ravel(), signs[neighbour].ravel(),
                                minlength=len(sums))
    used = np.flatnonzero(counts)
    columns = sums.reshape(-1, LENGTH)[used].astype(np.int64).T
    yield pa.RecordBatch.from_arrays(
        [pa.array(used), pa.array(counts[used]), *map(pa.array, columns)],
        names=["word", "n", *(f"v{i}" for i in range(LENGTH))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """The vector of every word number, from the whole column ``text``: the mean
    over its neighbours, less that over the corpus, at length one. Words that
    do not occur have a zero vector."""
    names = [f"v{i}" for i in range(LENGTH)]
    sums = docs.select("text").mapInArrow(
        neighbour_sums, "word long, n long, " + ", ".join(f"{v} long" for v in names))
    total = sums.groupBy("word").agg(F.sum("n").alias("n"), *(F.sum(v).alias(v) for v in names)).toArrow()
    vectors = np.zeros((WORDS + 1, LENGTH))
    if not len(total):
        return vectors.astype(np.float32)
    found = np.column_stack([total.column(v).to_numpy() for v in names]).astype(float)
    counts = total.column("n").to_numpy()
    found = found / counts[:, None] - found.sum(axis=0) / counts.sum()
    vectors[total.column("word").to_numpy()] = found / np.maximum(np.linalg.norm(found, axis=1, keepdims=True), 1e-9)
    return vectors.astype(np.float32)


def pooled_texts(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of every text; zero for one without words."""
    pooled = []
    for block in blocks(texts, TEXT_BYTES):
        words, first = word_numbers(block)
        for a, b in zip(first, first[1:]):
            parts = [vectors[words[i:min(i + WORDS, b)]].sum(axis=0, dtype=float) for i in range(a, b, WORDS)]
            pooled.append(sum(parts, np.zeros(LENGTH)) / max(b - a, 1))
    return np.array(pooled).reshape(-1, LENGTH)


def train_network(x: np.ndarray, y: np.ndarray, seed: int = 0) -> list[np.ndarray]:
    """The weights of two layers that tell ``y`` = 1 from 0 (Adam over all rows,
    cross-entropy with a small penalty)."""
    rng = np.random.default_rng(seed)
    layers = [rng.standard_normal((x.shape[1], HIDDEN)) * np.sqrt(2 / x.shape[1]), np.zeros(HIDDEN),
              rng.standard_normal(HIDDEN) / np.sqrt(HIDDEN), np.zeros(1)]
    first, second = ([np.zeros_like(w) for w in layers] for _ in range(2))
    for step in range(1, STEPS + 1):
        hidden, out = _output(layers, x)
        error = (_sigmoid(out) - y) / len(y)
        back = np.outer(error, layers[2]) * (hidden > 0)
        slopes = [x.T @ back + 1e-4 * layers[0], back.sum(axis=0), hidden.T @ error + 1e-4 * layers[2],
                  error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i] = layers[i] - 0.01 * first[i] / (1 - 0.9 ** step) / (
                np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def best_temperature(output: np.ndarray, y: np.ndarray) -> float:
    """The divisor of the network's output with the smallest cross-entropy."""
    if not len(y):
        return 1.0
    tried = np.geomspace(0.2, 20, 200)
    p = np.clip(_sigmoid(output / tried[:, None]), 1e-12, 1 - 1e-12)
    return float(tried[np.argmin(-(y * np.log(p) + (1 - y) * np.log(1 - p)).mean(axis=1))])


def fit_quality(docs: DataFrame, labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> QualityModel:
    """Learn word vectors from the column ``text`` of all ``docs``, and the
    network from ``doc_id, text`` and ``quality`` (0 or 1) of ``labelled``.

    At most about ``training_rows`` labelled rows are used, chosen by a hash of
    ``doc_id``. Rows with a null label are left out; without any, every text
    scores 0.5."""
    vectors = word_vectors(docs)
    labelled = labelled.where("quality is not null").select("doc_id", "text", F.col("quality").cast("double"))
    share = training_rows / max(labelled.count(), training_rows)

    def pool(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pooled = pa.array(list(pooled_texts(batch.column("text"), vectors)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pooled], names=["drawn", "quality", "pooled"])

    sample = labelled.select(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)).alias("drawn"), "quality", "text") \
        .where(F.col("drawn") < share * 1_000_000) \
        .mapInArrow(pool, "drawn long, quality double, pooled array<double>").orderBy("drawn", "pooled").toArrow()
    if not len(sample):
        return QualityModel(vectors, np.zeros(LENGTH), np.ones(LENGTH),
                            [np.zeros((LENGTH, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 1.0)
    x = np.array(sample.column("pooled").to_pylist())
    y = sample.column("quality").to_numpy()
    aside = sample.column("drawn").to_numpy() % CALIBRATING == 0
    if aside.all():
        aside[:] = False
    centre, spread = x[~aside].mean(axis=0), x[~aside].std(axis=0) + 1e-6
    layers = train_network((x[~aside] - centre) / spread, y[~aside])
    temperature = best_temperature(_output(layers, (x[aside] - centre) / spread)[1], y[aside])
    return QualityModel(vectors, centre, spread, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and the probability ``score`` that its whole ``text`` is good,
    one row per input row. Null texts count as empty; an empty text scores as a
    text whose words tell nothing. Other columns are never read."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.score(pooled_texts(batch.column("text"), model.vectors)))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")
