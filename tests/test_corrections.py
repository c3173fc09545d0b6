"""Edge cases of label cleaning, stored tables, approximate AUC and training."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from prognos import session
from prognos.functions import labels as L
from prognos.models import mlp
from prognos.models.mlp import NetworkConfig
from prognos.operators import metrics as M
from prognos.plans import evaluation, models
from tests.conftest import assert_same_as_sql


def test_all_white_space_is_trimmed(spark):
    rows = [("a", "\tM\n", None), ("\t", "M", L.MISSING_CASE_ID), ("b", "\r\nwt\x0b", None),
            ("c", "W T", L.INVALID_LABEL), ("d", " na\f", None)]
    found = spark.createDataFrame(rows, "case_id string, label string, expected string").select(
        L.reject_reason(F.col("case_id"), F.lit("kras_status"), F.col("label")).alias("reason"), "expected")
    assert all(r.reason == r.expected for r in found.collect())


def test_output_folder_stays_the_same(spark):
    assert session.output_root(spark) == session.output_root(spark)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_auc_is_close_for_small_groups(spark, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    both = M.join_on_groups(evaluation.binned_auc(spark, path), evaluation.roc_auc(spark, path), M.SCORE_GROUP)
    assert both.where("abs(auc_approx - auc) > 0.01 or isnull(auc_approx) != isnull(auc)").count() == 0


def test_split_filter_reaches_the_scan(spark, sf):
    plan = evaluation.cv_summary(spark, sf)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(split,cv)" in plan


@pytest.mark.parametrize("shards", [1, 8])
def test_one_history_row_per_epoch_on_any_number_of_shards(spark, shards):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 2, (4000, 4)).astype(float)
    rows = [(i, x[i].tolist(), int(x[i, 0] != x[i, 1]), i % 7 == 0) for i in range(4000)]
    table = spark.createDataFrame(rows, "case_id long, features array<double>, label int, monitor boolean")
    config = NetworkConfig(hidden=(8,), max_epochs=40, batch_size=32, monitor="loss", learning_rate=0.02,
                           shards=shards)
    trained = mlp.train(table, config, 4, monitor_col="monitor")
    assert [h["epoch"] for h in trained.history] == list(range(1, trained.epochs_run[0] + 1))
    assert all(h["val_loss"] is not None for h in trained.history)
    scored = table.withColumn("score", mlp.score_column(trained.params[0], "features")).withColumn("g", F.lit(0))
    assert M.roc_auc(M.score_counts(scored, ["g"]), ["g"]).first().auc > 0.99


def test_epochs_and_stopping_of_the_study_networks(spark, sf):
    history = models.training_history(spark, sf).cache()
    for name, epochs, last, with_loss in history.groupBy("model").agg(
            F.count("*"), F.max("epoch"), F.count("val_loss")).collect():
        assert epochs == last == with_loss, name
    stopped = {r.model: r for r in models.early_stopping(spark, sf).collect()}
    assert all(r.epochs_run - r.best_epoch == r.patience or not r.stopped_early for r in stopped.values())


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql"), [
    (evaluation.calibration_table, evaluation.CALIBRATION_SQL),
    (evaluation.auc_difference, evaluation.AUC_DIFFERENCE_SQL),
    ])
def test_added_jobs_match_sql(spark, job, sql, folder):
    path = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_as_sql(job(spark, path), sql, path)
