"""Neighbour search and chat rendering against plain Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from prognos.llm import chat, neighbours


def test_neighbours_against_all_distances(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 150)
    monkeypatch.setattr(neighbours, "ROWS_PER_LIST", 100)
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((3000, 16)).astype(np.float32)
    vectors[100:160] = vectors[7]  # a group of equal vectors
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    rows += [(5000, None, 1), (5100, [0.0] * 16, 1), (5200, [float("nan")] * 16, 1),
             (5300, [None] * 16, 1), (5400, [float("inf")] + [1.0] * 15, 1), (5500, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    usable = neighbours.usable_vectors(table)
    index = neighbours.build_index(usable)
    found: dict = {}
    for r in neighbours.search(usable.where("vec_id % 100 = 0"), index, 10).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.score, r.vec_id))
    assert set(found) == set(range(0, 3000, 100))
    hits = 0
    for query, near in found.items():
        distance = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        distance[query] = np.inf
        best = [(distance[i], i) for i in np.lexsort((np.arange(3000), distance))[:10]]
        assert near == sorted(near) and len(near) == 10
        assert all(distance[i] == score for score, i in near)
        hits += len(set(best) & set(near))
    assert hits >= 0.9 * 10 * len(found)
    assert [i for _, i in found[100]] == [7, *range(101, 110)]


def test_neighbours_among_thousands_of_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_LIST", 10)
    vectors = np.random.default_rng(8).standard_normal((20_000, 64)).astype(np.float32)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    table = spark.createDataFrame(pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)}))
    usable = neighbours.usable_vectors(table)
    index = neighbours.build_index(usable)
    assert len(index.graph.centroids) > 10 * neighbours.PROBES
    found: dict = {}
    for r in neighbours.search(usable.where("vec_id % 200 = 0"), index, 10).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for query in range(0, len(vectors), 200):
        distance = -(vectors @ vectors[query])
        distance[query] = np.inf
        hits += len(found[query] & set(np.argsort(distance)[:10].tolist()))
    assert hits >= 0.9 * 10 * len(found), hits / (10 * len(found))


def test_neighbours_of_tiny_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])],
                                  "vec_id long, embedding array<float>")
    usable = neighbours.usable_vectors(table)
    found = neighbours.search(usable.where("vec_id = 0"), neighbours.build_index(usable)).collect()
    assert [(r.rank, r.vec_id) for r in sorted(found, key=lambda r: r.rank)] == [(1, 2), (2, 1)]
    assert neighbours.search(usable, neighbours.build_index(usable.limit(0))).count() == 0


# The dialogues below are made up for the test.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello <|im_end|>"),
    (1, 3, "cat", None), (1, 3, "cat", None), (1, 300, "ann", "Late"), (1, None, None, "who"),
    (2, 0, "system", "Nobody speaks."), (None, 0, "ann", "Lost"),
]


def rendered_in_python(conversation, speaker, part):
    text, mask = "", []
    turns = {(t if t is not None else -1, s or "unknown", x or "") for c, t, s, x in TURNS
             if c == conversation and (t or 0) // 256 == part}
    for _, who, said in sorted(turns):
        role = "assistant" if who == speaker else who if who == "system" else f"user name={who}"
        text += f"<|im_start|>{role}\n"
        body = said.replace("<|", "< |") + "<|im_end|>"
        if who == speaker:
            mask.append((len(text), len(text) + len(body)))
        text += body + "\n"
    return len(turns), text, mask


def test_every_perspective(spark):
    table = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string")
    found = chat.rotate_perspectives(table).collect()
    assert {(r.conv_id, r.perspective, r.part) for r in found} == {
        (1, who, part) for who in ("ann", "bob", "cat") for part in (0, 1)} | {(None, "ann", 0)}
    for r in found:
        got = (r.n_messages, r.rendered, [tuple(m) for m in r["mask"]])
        assert got == rendered_in_python(r.conv_id, r.perspective, r.part)
    assert chat.rotate_perspectives(table.limit(0)).count() == 0
