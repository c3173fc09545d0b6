"""Label merge: the Spark jobs against plain SQL, and the hand-made merge case."""

from __future__ import annotations

import pytest

from prognos.operators import labels as ops
from prognos.sources.tables import LABEL_SHARDS_SCHEMA

pytestmark = pytest.mark.usefixtures("spark")


def _rows(spark, rows):
    """Small label rows built for the test: (attribute, shard, row id, case, label)."""
    full = [(rid, "C1", attr, shard, case, label, None, None, None)
            for attr, shard, rid, case, label in rows]
    return spark.createDataFrame(full, LABEL_SHARDS_SCHEMA)


def test_first_row_wins_even_when_missing(spark):
    # Outcome y and marker kras over three shards; k3 has no outcome row.
    raw = _rows(spark, [
        ("died_within_5_years", "train", 1, "k1", "1"),
        ("died_within_5_years", "train", 2, "k2", "0"),
        ("died_within_5_years", "validate", 3, "k1", "0"),
        ("died_within_5_years", "test", 4, "k10", "1"),
        ("kras_status", "train", 5, "k1", None),
        ("kras_status", "validate", 6, "k1", "M"),
        ("kras_status", "validate", 7, "k2", " wt"),
        ("kras_status", "test", 8, "k3", "M"),
        ("kras_status", "train", 9, None, "M"),
        ("kras_status", "train", 10, "k4", "FAIL"),
    ])
    got = [(r.case_id, r.died_within_5_years, r.kras_status)
           for r in ops.sorted_cohort(ops.merge_cohort(raw)).collect()]
    assert got == [("k1", 1, None), ("k10", 1, None), ("k2", 0, "WT"), ("k3", None, "M")]
    reasons = {r.shard_row_id: r.reason for r in ops.quarantine_rows(ops.tag_label_rows(raw)).collect()}
    assert reasons == {9: "missing_case_id", 10: "invalid_label"}
