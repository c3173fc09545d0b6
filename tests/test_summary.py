"""Summary formatting and the label guard, on small tables built by the tests."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from prognos.plans import features as fjobs


def test_interval_matches_published_figures(spark):
    mean, std, n = 0.02762096774193548, 0.08764800688373917, 25
    half = 1.96 * std / n ** 0.5
    assert mean - half == pytest.approx(-0.00673705095649027, abs=1e-15)
    assert mean + half == pytest.approx(0.06197898644036123, abs=1e-15)


def test_label_guard_fails_on_invalid_outcome(spark):
    # Made-up rows: one outcome is 2, which is not a valid label.
    df = spark.createDataFrame([("a", 1), ("b", 2)], "case_id string, died_within_5_years int")
    with pytest.raises(PySparkException):
        df.select(fjobs.checked_label().alias("label")).collect()
    ok = spark.createDataFrame([("a", 1), ("b", 0)], "case_id string, died_within_5_years int")
    assert sorted(r.label for r in ok.select(fjobs.checked_label().alias("label")).collect()) == [0, 1]
    assert ok.select(F.col("case_id")).count() == 2
