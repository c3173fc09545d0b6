"""Streaming jobs: the final table equals the batch result, across restarts."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from prognos.plans import evaluation as eval_jobs
from prognos.streaming import jobs
from tests.conftest import normalised_rows


def _write_chunks(src: str, dest: str, order_col: str, n: int) -> list[str]:
    """Split a table into ``n`` Parquet files in ``order_col`` order."""
    table = pq.read_table(src)
    table = table.take(pc.sort_indices(table, sort_keys=[(order_col, "ascending")]))
    size = -(-table.num_rows // n)
    paths = []
    for i in range(n):
        path = os.path.join(dest, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def test_score_stream_equals_batch_metrics(spark, sf, tmp_path):
    staging = tmp_path / "staging"
    staging.mkdir()
    source = tmp_path / "scores"
    source.mkdir()
    chunks = _write_chunks(os.path.join(sf, "model_scores.parquet"), str(staging), "scored_at", 3)
    os.link(chunks[0], source / os.path.basename(chunks[0]))
    root = str(tmp_path / "metrics")
    jobs.score_metrics_stream(spark, str(source), root)
    for p in chunks[1:]:
        os.link(p, source / os.path.basename(p))
    final = jobs.score_metrics_stream(spark, str(source), root, max_files_per_trigger=1)
    expected = eval_jobs.metric_block(spark, sf)
    assert final.columns == expected.columns
    assert normalised_rows(final.collect()) == normalised_rows(expected.collect())


@pytest.mark.parametrize("name", ["stream_cohort_upsert", "stream_score_metrics"])
def test_registered_stream_jobs_run(spark, sf, name):
    assert getattr(jobs, name)(spark, sf).count() > 0


def test_score_stream_equals_batch_on_odd_rows(spark, odd):
    streamed = jobs.stream_score_metrics(spark, odd)
    assert normalised_rows(streamed.collect()) == \
        normalised_rows(eval_jobs.metric_block(spark, odd).collect())
