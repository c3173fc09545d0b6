"""Hard negatives against a plain ranking of all scores."""

from __future__ import annotations

import math

import numpy as np
import pytest

from prognos.llm import hard_negatives as H

SCHEMA = "vec_id long, embedding array<float>, label int, norm string"


def expected(rows: list[tuple], anchors: set[int]) -> set[tuple]:
    usable = {(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in rows
              if i is not None and v and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    usable = [r for r in usable if len(r[1]) == 6]
    found = set()
    for i, v, label in usable:
        if i not in anchors:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in usable if j != i)
        for p, j, _ in [r for r in ranked if r[2] == label][:5]:
            near = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p]
            found |= {(i, j, rank + 1, n, -p, -s) for rank, (s, n, _) in enumerate(near[:5])}
    return found


@pytest.mark.parametrize("task_rows, tile_rows", [(5000, 128), (60, 7)])
def test_against_all_scores(spark, monkeypatch, task_rows, tile_rows):
    monkeypatch.setattr(H, "TASK_ROWS", task_rows)
    monkeypatch.setattr(H, "TASK_ANCHORS", task_rows // 10)
    monkeypatch.setattr(H, "TILE_ROWS", tile_rows)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((8, 6))
    rows = [(i, np.float32(centres[i % 8] + 0.4 * rng.standard_normal(6)).tolist(), int(rng.integers(4)), "x")
            for i in range(400)]
    rows += [(1000 + i, rows[20][1], i % 2, "x") for i in range(30)] + [(2000, [0.0] * 6, 1, "x")]
    rows += rows[:40] + [(None, [1.0] * 6, 1, None), (3000, None, 1, None), (3010, [1.0] * 6, None, None),
                         (3020, [float("nan")] * 6, 1, None), (3030, [None] * 6, 1, None), (3040, [1.0], 1, None),
                         (3050, [float("inf")] * 6, 1, None), (3060, [], 1, None)]
    table = H.whole_numbers(spark.createDataFrame(rows, SCHEMA))
    found = H.hard_negatives(table, table.where("vec_id % 10 = 0"))
    want = expected(rows, set(range(0, 4000, 10)))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert {tuple(r) for r in found.collect()} == want and len(want) > 500


def test_bounds_hold_and_close_tiles(spark):
    rng = np.random.default_rng(9)
    directions = rng.standard_normal((5, 12))
    references = directions / np.linalg.norm(directions, axis=1, keepdims=True)

    def rows(vectors: np.ndarray) -> H.Rows:
        at = np.arange(len(vectors))
        return H.Rows(at, at, vectors, *H.measure_angles(vectors, references))

    anchors = rows(np.floor(200 * rng.standard_normal((50, 12))))
    closed = 0
    for centre in directions:
        tile = rows(np.floor(200 * (centre + 0.05 * rng.standard_normal((30, 12)))))
        scores = anchors.vectors @ tile.vectors.T
        least, highest = H.score_bounds(anchors, tile)
        assert (least[:, None] <= scores).all() and (scores <= highest[:, None]).all()
        closed += (highest < 0.8 * anchors.norms * tile.norms.max()).sum()
    assert closed > 50


def test_no_rows(spark):
    table = H.whole_numbers(spark.createDataFrame([], SCHEMA))
    assert H.hard_negatives(table, table).count() == 0
