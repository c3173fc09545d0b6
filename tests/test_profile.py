"""Profiling jobs against plain SQL, and edge cases on small built tables."""

from __future__ import annotations

import pytest

from prognos.operators import profile as ops
from prognos.plans import profile as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    ("table_shape", jobs.TABLE_SHAPE_SQL),
    ("null_counts", jobs.NULL_COUNTS_SQL),
    ("class_counts", jobs.CLASS_COUNTS_SQL),
    ("rate_by_marker", jobs.RATE_BY_MARKER_SQL),
    ("rate_by_marker_per_cohort", jobs.RATE_BY_MARKER_PER_COHORT_SQL),
    ("rate_pivot", jobs.RATE_PIVOT_SQL),
    ("count_pivot", jobs.COUNT_PIVOT_SQL),
    ("marker_crosstab", jobs.MARKER_CROSSTAB_SQL),
    ("missingness_ranking", jobs.MISSINGNESS_RANKING_SQL),
    ("class_weights", jobs.CLASS_WEIGHTS_SQL),
    ("sample_weights", jobs.SAMPLE_WEIGHTS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_profile_jobs_match_sql(spark, folder, name, sql, request):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(jobs, name)(spark, path), sql, path)


def test_missingness_placeholder(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "case_id string, tmb double")
    rows = ops.missingness_ranking(ops.null_counts(df)).collect()
    assert [tuple(r) for r in rows] == [(1, "(no missing values)", 0)]


def test_missingness_counts_nan(spark):
    df = spark.createDataFrame([("a", float("nan"), None), ("b", 2.0, None), ("c", None, "x")],
                               "case_id string, tmb double, m string")
    rows = [tuple(r) for r in ops.missingness_ranking(ops.null_counts(df)).collect()]
    assert rows == [(1, "m", 2), (2, "tmb", 2)]


def test_class_weights_sum_to_n(spark, sf):
    rows = jobs.class_weights(spark, sf).collect()
    total = sum(r.n for r in rows)
    assert abs(sum(r.n * r.weight for r in rows) - total) < 1e-9
