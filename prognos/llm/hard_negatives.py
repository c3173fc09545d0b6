"""Mine hard negatives: for an anchor and a row of its label, rows of other
labels that score almost as high.

Scores are inner products of whole numbers, so they are exact. Most need not be
computed: every row stores its angles to a few reference directions. By the
triangle inequality, two rows whose angles to one reference differ by d are at
least d apart, and at most as far as both angles add up to. That bounds their
cosine, and with the norms their score. Rows are kept in tiles of similar
angles, and only tiles whose bounds overlap the scores that an anchor still
looks for are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prognos.session import pin

# Reference directions, and the rows from which they are chosen, at most about.
REFERENCES = 8
SAMPLE_ROWS = 2_000

# Rows and anchors that one task compares, and rows whose scores are bounded together.
TASK_ROWS = 5_000
TASK_ANCHORS = 10_000
TILE_ROWS = 128

# Covers the rounding of angles (in radians) and norms.
SLACK = 1e-6

MEASURED = "vec_id long, label long, vector array<double>, norm double, angles array<double>"
FOUND = "anchor_id long, positive_id long, positive_score long, found_id long, score long"


@dataclass
class Rows:
    """Vectors with their labels, norms and angles to the references."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> Rows:
        def matrix(name: str) -> np.ndarray:
            return table.column(name).combine_chunks().flatten().to_numpy().reshape(len(table), -1)

        return cls(*(table.column(c).to_numpy() for c in ("vec_id", "label")), matrix("vector"),
                   table.column("norm").to_numpy(), matrix("angles"))

    def take(self, at: np.ndarray | slice) -> Rows:
        return Rows(self.ids[at], self.labels[at], self.vectors[at], self.norms[at], self.angles[at])


@dataclass
class Wanted:
    """What is looked for: per entry an anchor (by its place) and the lowest and
    highest score."""

    anchor: np.ndarray
    low: np.ndarray
    high: np.ndarray


class Best:
    """The ``k`` highest scores per entry, ties to the smaller id."""

    def __init__(self, entries: int, k: int):
        self.k, self.least = k, np.full(entries, -np.inf)
        self.entry, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)

    def add(self, entry: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        entry, ids, scores = (np.concatenate(x) for x in (
            (self.entry, entry), (self.ids, ids), (self.scores, scores)))
        order = np.lexsort((ids, -scores, entry))
        entry, ids, scores = entry[order], ids[order], scores[order]
        place = np.arange(len(entry)) - np.searchsorted(entry, entry)
        last = place == self.k - 1
        self.least[entry[last]] = scores[last]
        kept = place < self.k
        self.entry, self.ids, self.scores = entry[kept], ids[kept], scores[kept]


def measure_angles(vectors: np.ndarray, references: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norms, and angles to unit vectors. A zero vector counts as orthogonal."""
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    return norms, np.arccos(np.clip(vectors @ references.T / np.maximum(norms, 1e-300)[:, None], -1, 1))


def score_bounds(anchors: Rows, tile: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Least and highest score that each anchor can reach with rows of the tile."""
    first, last = tile.angles.min(axis=0), tile.angles.max(axis=0)
    apart = np.maximum(anchors.angles - last, first - anchors.angles).max(axis=1)
    sums = anchors.angles + first, anchors.angles + last
    widest = np.where(sums[1] < np.pi, sums[1], np.where(sums[0] > np.pi, 2 * np.pi - sums[0], np.pi)).min(axis=1)
    highest = np.cos(np.maximum(apart - SLACK, 0))
    least = np.cos(np.minimum(widest + SLACK, np.pi))
    short, long = tile.norms.min() * (1 - SLACK), tile.norms.max() * (1 + SLACK)
    return (anchors.norms * np.where(least > 0, least * short, least * long) - 1,
            anchors.norms * np.where(highest > 0, highest * long, highest * short) + 1)


def best_scores(anchors: Rows, wanted: Wanted, stored: Rows, same_label: bool, k: int) -> Best:
    """For every entry of ``wanted`` the ``k`` highest scores within its limits,
    among rows of the anchor's label (but itself) or of all others."""
    nearest = stored.angles.argmin(axis=1)
    stored = stored.take(np.lexsort((stored.angles.min(axis=1), nearest, stored.labels)))
    best = Best(len(wanted.anchor), k)
    labels = anchors.labels[wanted.anchor]
    for start in range(0, len(stored.ids), TILE_ROWS):
        tile = stored.take(slice(start, start + TILE_ROWS))
        first, last = tile.labels[0], tile.labels[-1]
        fits = (labels >= first) & (labels <= last) if same_label else (labels != first) | (labels != last)
        least, highest = (x[wanted.anchor] for x in score_bounds(anchors, tile))
        open_ = np.flatnonzero(fits & (highest >= np.maximum(wanted.low, best.least)) & (least <= wanted.high))
        if not len(open_):
            continue
        used, place = np.unique(wanted.anchor[open_], return_inverse=True)
        scores = (anchors.vectors[used] @ tile.vectors.T)[place]
        right = (labels[open_, None] == tile.labels) == same_label
        right &= anchors.ids[wanted.anchor[open_], None] != tile.ids
        right &= (scores >= np.maximum(wanted.low, best.least)[open_, None]) & (scores <= wanted.high[open_, None])
        rows, columns = np.nonzero(right)
        if len(rows):
            best.add(open_[rows], tile.ids[columns], scores[rows, columns])
    return best


def whole_numbers(table: DataFrame, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                  label: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and the vector with every component x as
    floor(scale * x). Rows without an id, a label or a vector, or with a null or
    non-finite component, are left out, and repeated rows stand once."""
    limit = F.lit(float("inf"))
    return table.select(F.col(vec_id).cast("long").alias("vec_id"), F.col(label).cast("long").alias("label"),
                        F.col(vector).cast("array<double>").alias("vector")) \
        .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
               & F.col("vec_id").isNotNull() & F.col("label").isNotNull()) \
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x * scale).cast("double"))).distinct()


def _references(rows: DataFrame, count: int) -> np.ndarray:
    """Unit vectors that lie far apart, from a sample drawn by a hash of the id."""
    drawn = rows.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
                       < F.lit(1_000_000 * SAMPLE_ROWS / max(count, SAMPLE_ROWS)))
    sample = [r.vector for r in drawn.select("vec_id", "vector").orderBy("vec_id", "vector").collect()]
    sample = np.array(sample or [r.vector for r in rows.select("vector").limit(1).collect()])
    sample = sample / np.maximum(np.sqrt((sample * sample).sum(axis=1, keepdims=True)), 1e-300)
    chosen = [0]
    while len(chosen) < min(REFERENCES, len(sample)):
        chosen.append(int(np.argmin((sample @ sample[chosen].T).max(axis=1))))
    return sample[chosen]


def _with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(len(batch), -1)
            norms, angles = measure_angles(vectors, references)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(norms), pa.array(list(angles), pa.list_(pa.float64()))],
                names=["vec_id", "label", "vector", "norm", "angles"])

    return rows.select("vec_id", "label", "vector").mapInArrow(measure, MEASURED)


def _search(anchors: DataFrame, stored: DataFrame, parts: int, blocks: int, k: int, share: int | None) -> DataFrame:
    """The best ``k`` rows of each part for every anchor: of the same label, or,
    for each of its ``positives``, of other labels with at least ``share`` % of
    the positive's score."""
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        found = Best(0, k)
        ids = positive_ids = positive_scores = np.zeros(0, np.int64)
        if len(left) and len(right):
            rows = Rows.of(left)
            if share is None:
                at, positive_ids = np.arange(len(left)), np.full(len(left), -1)
                positive_scores = np.zeros(len(left), np.int64)
                wanted = Wanted(at, np.full(len(left), -np.inf), np.full(len(left), np.inf))
            else:
                positives = left.column("positives").combine_chunks()
                at = np.repeat(np.arange(len(left)), positives.value_lengths().to_numpy())
                positive_scores, positive_ids = (x.to_numpy() for x in positives.flatten().flatten())
                wanted = Wanted(at, -(-share * positive_scores // 100).astype(float), positive_scores.astype(float))
            found, ids = best_scores(rows, wanted, Rows.of(right), share is None, k), rows.ids[at]
        return pa.table({
            "anchor_id": ids[found.entry], "positive_id": positive_ids[found.entry],
            "positive_score": positive_scores[found.entry], "found_id": found.ids,
            "score": found.scores.astype(np.int64)})

    asked = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")) \
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    kept = stored.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = asked.groupBy("part", "block").cogroup(kept.groupBy("part", "block")).applyInArrow(compare, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   share: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive.

    ``rows`` and ``anchors`` hold ``vec_id, label, vector`` as whole numbers (see
    :func:`whole_numbers`). The score of two rows is their inner product, exact
    below 2^53. An anchor's positives are its ``positives`` best rows of the same
    label but another id; for each, the best ``negatives`` rows of other labels
    that score at least ``share`` % of the positive's score, and at most as much,
    are returned: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Higher scores come first, then smaller ids; fewer rows are
    returned where there are no more. Vectors of another length than most are
    left out. Empty tables give no rows.
    """
    spark = rows.sparkSession
    size = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if size is None or not size["size"]:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                         "positive_score long, negative_score long")
    right_size = F.size("vector") == size["size"]
    references = _references(rows.where(right_size), size["count"])
    stored = pin(_with_angles(rows.where(right_size), references))
    asked = pin(_with_angles(anchors.where(right_size), references))
    limits = -(-size["count"] // TASK_ROWS), max(1, -(-asked.count() // TASK_ANCHORS))
    near = pin(_search(asked, stored, *limits, positives, None))
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("score", "found_id")).alias("positives"))
    found = _search(asked.join(listed, "vec_id"), stored, *limits, negatives, share)
    return found.select("anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"),
                        "positive_score", F.col("score").alias("negative_score"))
