"""Approximate nearest neighbours over balanced posting lists.

A bounded sample is halved again and again at the median, which gives lists of
equal size and their centroids. Every vector goes to the list of its nearest
centroid, and a vector near a boundary to a few more. The centroids are few
enough for memory, and a graph that joins each to its nearest ones finds those
near a vector. A search reads the lists whose centroids are not much farther
away than the nearest one, so an easy query reads few lists and a hard one
more, and compares their vectors exactly. How many lists and how much farther
is learnt from the neighbours within the sample, so that a search finds as many
neighbours among thousands of lists as among a few.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prognos.session import pin

# Vectors that the centroids are fitted on, at most about.
SAMPLE_ROWS = 50_000
MOST_LISTS = 4096
ROWS_PER_LIST = 400

# Links of each centroid in the graph.
DEGREE = 16

# A vector is kept in up to COPIES lists whose centroids are at most NEAR times
# as far away as the nearest.
COPIES = 4
NEAR = 1.1

# A search reads up to PROBES lists whose centroids are at most FAR times as
# far away as the nearest, and the LEAST_PROBES nearest in any case. Both limits
# rise until each lets through FOUND_SHARE of the TRIAL_NEIGHBOURS nearest
# vectors of TRIALS vectors of the sample.
PROBES = 128
LEAST_PROBES = 16
FAR = 1.2
FOUND_SHARE = 0.97
TRIALS = 500
TRIAL_NEIGHBOURS = 10

# Vectors of a list compared in one task; longer lists are split.
TASK_ROWS = 20_000

POSTINGS = "list int, vec_id long, vector array<float>"
FOUND = "query_id long, vec_id long, score double"


@dataclass
class CentroidGraph:
    """Centroids, and for each the nearest others."""

    centroids: np.ndarray
    links: np.ndarray

    def nearest(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of every vector, nearest
        first, and their distances. The search walks the graph from a few
        spread centroids and always goes on from the nearest one not yet
        visited, for all vectors at once."""
        rows, total = len(vectors), len(self.centroids)
        width = min(width, total)
        if 8 * width > total:  # the walk would visit most centroids
            return self.ranked(vectors, width)
        at = np.arange(rows)[:, None]
        seen = np.zeros((rows, total), dtype=bool)
        entry = np.unique(np.linspace(0, total - 1, max(width, DEGREE)).astype(int))
        pool = np.tile(entry, (rows, 1))
        seen[:, entry] = True
        distance = self._distance(vectors, pool)
        done = np.zeros(pool.shape, dtype=bool)
        while True:
            order = np.argsort(distance, axis=1, kind="stable")[:, :width]
            pool, distance, done = pool[at, order], distance[at, order], done[at, order]
            step = np.argmin(done, axis=1)
            active = np.flatnonzero(~done[np.arange(rows), step])
            if not len(active):
                return pool, np.sqrt(distance)
            done[active, step[active]] = True
            new = self.links[pool[active, step[active]]]
            fresh = np.full((rows, new.shape[1]), np.inf)
            some = ~seen[active[:, None], new]
            seen[active[:, None], new] = True
            fresh[active] = np.where(some, self._distance(vectors[active], new), np.inf)
            added = np.zeros_like(fresh, dtype=int)
            added[active] = new
            pool, distance = np.hstack([pool, added]), np.hstack([distance, fresh])
            done = np.hstack([done, ~np.isfinite(fresh)])

    def ranked(self, vectors: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The same, exactly, by comparing every vector with all centroids."""
        centroids, vectors = self.centroids.astype(np.float64), vectors.astype(np.float64)
        square = (vectors ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * vectors @ centroids.T
        order = np.argsort(square, axis=1, kind="stable")[:, :width]
        return order, np.sqrt(np.maximum(np.take_along_axis(square, order, axis=1), 0))

    def _distance(self, vectors: np.ndarray, pool: np.ndarray) -> np.ndarray:
        gap = self.centroids[pool] - vectors[:, None, :]
        return np.einsum("ijk,ijk->ij", gap, gap).astype(np.float64)


@dataclass
class VectorIndex:
    """The centroids, the table of posting lists, and how many lists a search
    reads at most and up to which multiple of the nearest centroid's distance."""

    graph: CentroidGraph | None
    postings: DataFrame
    probes: int = PROBES
    far: float = FAR


def balanced_centroids(sample: np.ndarray, lists: int) -> np.ndarray:
    """Means of equal parts of the sample, split by two-means directions."""
    parts = [sample]
    while len(parts) < lists and min(map(len, parts)) >= 2:
        halves = []
        for part in parts:
            a, b = part[0], part[np.argmax(((part - part[0]) ** 2).sum(axis=1))]
            for _ in range(4):
                side = part @ (a - b) > (a + b) @ (a - b) / 2
                if side.all() or not side.any():
                    break
                a, b = part[side].mean(axis=0), part[~side].mean(axis=0)
            order = np.argsort(part @ (a - b), kind="stable")
            halves += [part[order[:len(part) // 2]], part[order[len(part) // 2:]]]
        parts = halves
    return np.array([p.mean(axis=0) for p in parts], dtype=np.float32)


def _graph(centroids: np.ndarray) -> CentroidGraph:
    square = (centroids.astype(np.float64) ** 2).sum(axis=1)
    gaps = square[:, None] + square - 2.0 * centroids @ centroids.T
    np.fill_diagonal(gaps, np.inf)
    return CentroidGraph(centroids, np.argsort(gaps, axis=1, kind="stable")[:, :min(
        DEGREE, max(len(centroids) - 1, 1))])


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1)


def _lists(vectors: np.ndarray, graph: CentroidGraph, width: int, ratio: float, least: int = 1
           ) -> tuple[np.ndarray, np.ndarray]:
    """Row and list of up to ``width`` lists per vector whose centroids are at
    most ``ratio`` times as far away as the nearest one, and ``least`` anyway."""
    pool, distance = graph.nearest(vectors, width)
    chosen = distance <= ratio * distance[:, :1]
    chosen[:, :least] = True
    rows, places = np.nonzero(chosen)
    return rows, pool[rows, places]


def search_limits(sample: np.ndarray, graph: CentroidGraph) -> tuple[int, float]:
    """How many lists, and lists up to which multiple of the nearest centroid's
    distance, hold FOUND_SHARE of the nearest vectors within the sample; PROBES
    and FAR at least. A larger table has nearer neighbours, which need less."""
    total = len(graph.centroids)
    if total <= LEAST_PROBES or len(sample) < 2:
        return PROBES, FAR
    stored = sample.astype(np.float64)
    square = (stored ** 2).sum(axis=1)
    trials = np.unique(np.linspace(0, len(sample) - 1, TRIALS).astype(int))
    count = min(TRIAL_NEIGHBOURS, len(sample) - 1)
    ranks, ratios = [], []
    for some in np.array_split(trials, -(-len(trials) // 50)):
        gaps = square - 2 * stored[some] @ stored.T
        gaps[np.arange(len(some)), some] = np.inf
        near = np.argpartition(gaps, count - 1, axis=1)[:, :count].ravel()
        order, distance = graph.ranked(sample[some], total)
        place = np.argsort(order, axis=1)
        rows, lists = _lists(sample[near], graph, COPIES, NEAR)
        first = np.full(len(near), total)
        np.minimum.at(first, rows, place[rows // count, lists])
        ranks.append(first + 1)
        ratios.append(distance[np.arange(len(near)) // count, first]
                      / np.maximum(np.repeat(distance[:, 0], count), 1e-12))
    probes, far = (np.quantile(np.concatenate(x), FOUND_SHARE, method="higher") for x in (ranks, ratios))
    return max(PROBES, int(probes)), max(FAR, float(far))


def _post(batches: Iterator[pa.RecordBatch], graph: CentroidGraph, width: int, ratio: float,
          least: int = 1) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 1000):
            part = batch.slice(start, 1000)
            rows, lists = _lists(_matrix(part.column("vector")), graph, width, ratio, least)
            taken = part.take(pa.array(rows))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.int32()), taken.column("vec_id"), taken.column("vector")],
                names=["list", "vec_id", "vector"])


def usable_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector`` of the rows that can be compared: not null or
    zero, and without null or non-finite components."""
    values = F.col(vector).cast("array<float>")
    limit = F.lit(float("inf"))
    return vectors.select(F.col(vec_id).cast("long").alias("vec_id"), values.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
        & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull())


def build_index(vectors: DataFrame, sample_rows: int = SAMPLE_ROWS) -> VectorIndex:
    """Index ``vec_id`` and ``vector`` of all rows. The centroids are fitted on
    about ``sample_rows`` rows, drawn by a hash of the id. All vectors need the
    length that most have; others are left out."""
    sizes = vectors.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return VectorIndex(None, vectors.sparkSession.createDataFrame([], POSTINGS))
    vectors = vectors.where(F.size("vector") == sizes["size"])
    rows = sizes["count"]
    drawn = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000))
                          < F.lit(1_000_000 * sample_rows / max(rows, sample_rows)))
    sample = drawn.orderBy("vec_id").select("vector").toArrow().column("vector")
    lists = min(MOST_LISTS, max(1, rows // ROWS_PER_LIST))
    graph = _graph(balanced_centroids(_matrix(sample), lists))
    return VectorIndex(graph, pin(vectors.mapInArrow(
        lambda b: _post(b, graph, COPIES, NEAR), POSTINGS)), *search_limits(_matrix(sample), graph))


def nearest_of_list(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` nearest of some vectors to each query, by exact distance."""
    ids = vectors.column("vec_id").to_numpy()
    order = np.argsort(ids, kind="stable")
    ids, stored = ids[order], _matrix(vectors.column("vector"))[order].astype(np.float64)
    found = []
    for query, vector in zip(queries.column("vec_id").to_pylist(),
                             _matrix(queries.column("vector")).astype(np.float64)):
        gap = stored - vector
        distance = np.sqrt((gap * gap).sum(axis=1))
        distance[ids == query] = np.inf
        if k < len(ids):
            limit = np.partition(distance, k - 1)[k - 1]
            near = np.flatnonzero(distance <= limit)
        else:
            near = np.arange(len(ids))
        near = near[np.argsort(distance[near], kind="stable")[:k]]
        near = near[np.isfinite(distance[near])]
        found.append((np.full(len(near), query), ids[near], distance[near]))
    query, vec, score = (np.concatenate(x) for x in zip(*found))
    return pa.table({"query_id": pa.array(query, pa.int64()), "vec_id": pa.array(vec, pa.int64()),
                     "score": pa.array(score, pa.float64())})


def search(queries: DataFrame, index: VectorIndex, k: int = 10) -> DataFrame:
    """The ``k`` nearest indexed vectors of every query but itself.

    Returns ``query_id, rank, vec_id, score``: rank from 1, nearest first, ties
    to the smaller id; the score is the Euclidean distance. Queries of another
    length than the indexed vectors find nothing.
    """
    if index.graph is None:
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    graph, width, far = index.graph, index.probes, index.far
    probes = queries.select("vec_id", "vector").where(F.size("vector") == graph.centroids.shape[1]) \
        .mapInArrow(lambda b: _post(b, graph, width, far, LEAST_PROBES), POSTINGS)
    parts = index.postings.groupBy("list").agg(F.ceil(F.count("*") / TASK_ROWS).cast("int").alias("parts"))
    stored = index.postings.join(F.broadcast(parts), "list").withColumn(
        "part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    asked = probes.join(F.broadcast(parts), "list").withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")

    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                             "score": pa.array([], pa.float64())})
        return nearest_of_list(left, right, k)

    found = asked.groupBy("list", "part").cogroup(stored.groupBy("list", "part")) \
        .applyInArrow(compare, FOUND)
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(
        F.collect_set(F.struct("score", "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "near")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "near.vec_id", "near.score")
