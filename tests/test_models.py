"""Model fitting: exact logistic regression, network gradients, XOR, early
stopping and multi-network training, on small tables built by the tests."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prognos.models import mlp
from prognos.models.mlp import NetworkConfig
from prognos.plans import models as jobs
from tests.conftest import data_dir


def _newton_logistic(x, y, w, C=1.0, iters=50):
    """Minimiser of C * sum w * logloss + 0.5 * |b|^2 (intercept free)."""
    xa = np.hstack([np.ones((len(x), 1)), x])
    beta = np.zeros(xa.shape[1])
    reg = np.eye(xa.shape[1])
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ beta))
        grad = C * xa.T @ (w * (p - y)) + reg @ beta
        hess = C * (xa.T * (w * p * (1 - p))) @ xa + reg
        beta -= np.linalg.solve(hess, grad)
    return beta


@pytest.mark.parametrize("style", ["per_batch", "hidden_kernels"])
def test_network_gradients_match_finite_differences(style):
    rng = np.random.default_rng(3)
    cfg = NetworkConfig(hidden=(5, 4), l2=0.1, l2_style=style)
    params = mlp._init_params(3, cfg.hidden, rng)
    params = [p + rng.normal(scale=0.1, size=p.shape) for p in params]
    x, y, w = rng.normal(size=(7, 3)), rng.integers(0, 2, 7).astype(float), rng.uniform(0.5, 2, 7)
    _, grads, _ = mlp.loss_and_grads(params, x, y, w, cfg)
    eps = 1e-6
    for k, p in enumerate(params):
        for idx in np.ndindex(p.shape):
            up = [q.copy() for q in params]
            dn = [q.copy() for q in params]
            up[k][idx] += eps
            dn[k][idx] -= eps
            num = (mlp.loss_and_grads(up, x, y, w, cfg)[0] -
                   mlp.loss_and_grads(dn, x, y, w, cfg)[0]) / (2 * eps)
            assert abs(num - grads[k][idx]) < 1e-6


def _xor_rows(spark, n=400):
    """Made-up XOR table: label = a XOR b, features one-hot encoded."""
    rng = np.random.default_rng(11)
    a, b = rng.integers(0, 2, n), rng.integers(0, 2, n)
    rows = [(f"x{i}", [float(a[i]), float(1 - a[i]), float(b[i]), float(1 - b[i])],
             int(a[i] ^ b[i])) for i in range(n)]
    return spark.createDataFrame(rows, "case_id string, features array<double>, label int")


def test_early_stopping_restores_best_and_stops(spark):
    # Labels made random (independent of the features) so validation loss stalls.
    df = (_xor_rows(spark, 300).withColumn("label", (F.rand(5) > 0.5).cast("int"))
          .withColumn("monitor", F.col("case_id").endswith("7")))
    df = spark.createDataFrame(df.collect(), df.schema)
    cfg = NetworkConfig(hidden=(8,), l2=0.0, max_epochs=500, batch_size=32,
                        monitor="val_loss", patience=5, learning_rate=0.05)
    trained = mlp.train(df, cfg, 4, monitor_col="monitor")
    hist = trained.history
    assert trained.epochs_run[0] < cfg.max_epochs
    best = min(h["val_loss"] for h in hist if h["val_loss"] is not None)
    x = np.array([r.features for r in df.where("monitor").collect()])
    y = np.array([r.label for r in df.where("monitor").collect()], dtype=float)
    p = mlp.forward(trained.params[0], x)
    restored = float(np.mean(mlp._log_loss(p, y)))
    assert restored == pytest.approx(best, rel=1e-9, abs=1e-12)


def test_tasks_train_independently(spark):
    df = _xor_rows(spark, 200)
    both = df.withColumn("task", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("label", F.when(F.col("task") == 1, 1 - F.col("label")).otherwise(F.col("label")))
    cfg = NetworkConfig(hidden=(8,), l2=0.0, max_epochs=200, batch_size=32, monitor=None,
                        learning_rate=0.05)
    trained = mlp.train(both, cfg, 4, tasks=[0, 1], task_col="task")
    scored = both.withColumn("score", mlp.score_by_task(trained.params, "features", "task"))
    acc = scored.groupBy("task").agg(F.avg(((F.col("score") >= 0.5).cast("int") == F.col("label"))
                                           .cast("double")).alias("a")).collect()
    assert all(r.a > 0.95 for r in acc)


def test_results_document_matches_parts(spark, sf):
    from prognos.plans import evaluation, profile, splits, study
    doc = study.results_document(spark, sf).first()
    shape = profile.table_shape(spark, sf).first()
    assert (doc.n_rows, doc.n_columns) == (shape.n_rows, shape.n_columns)
    assert doc.class_counts == {str(r.label): r.n for r in profile.class_counts(spark, sf).collect()}
    assert doc.null_counts == {r.column: r.n_missing for r in profile.null_counts(spark, sf).collect()}
    assert doc.split_sizes == {r.split: r.n for r in splits.split_profile(spark, sf).collect()}
    cv = evaluation.cv_summary(spark, sf).orderBy("model", "metric").collect()
    assert [(c.model, c.metric, c.n) for c in doc.cv] == [(c.model, c.metric, c.n) for c in cv]
    assert [h.model for h in doc.holdout] == sorted(h.model for h in doc.holdout)


def test_loss_curve_runs_all_epochs(spark):
    rows = jobs.baseline_loss_curve(spark, data_dir("sf0.001"), epochs=12).orderBy("epoch").collect()
    assert [r.epoch for r in rows] == list(range(1, 13))
    assert all(r.loss > 0 and r.val_loss > 0 for r in rows) and rows[-1].loss < rows[0].loss


def test_faded_moments_become_zero():
    """Moments that shrink without end would reach the slow subnormal numbers."""
    net = mlp._Optimiser(np.array([0.5, 0.0]), np.array([1e-20, -0.1]), np.array([1e-30, 1e-9]), 7)
    after = net.copies(3).average()
    assert np.allclose(after.weights, [0.5, 0.0]) and after.step == 7
    assert after.mean[0] == 0 and after.square[0] == 0
    assert np.allclose(after.mean[1], -0.1) and np.isclose(after.square[1], 1e-9, atol=0)


def test_alike_rows_share_the_steps_of_a_large_network(spark, monkeypatch):
    """A network with more rows than MOST_ROWS trains on fewer, which stand for all of them."""
    monkeypatch.setattr(mlp, "MOST_ROWS", 500)
    counted = mlp._counted(spark.range(20_000).select(
        F.lit(0).alias("task"), (F.col("id") % 10 == 0).alias("monitor"), (F.col("id") % 3 == 0).cast("double").alias("label"),
        F.lit(2.0).alias("weight"), F.lit(1).alias("n"),
        F.array((F.col("id") % 7).cast("double"), F.col("id") * 1e-7).alias("features")), 2)
    rows, sizes = mlp._dealt_rows(counted)
    training, watched = (rows.where(F.col("monitor") == m) for m in (False, True))
    assert sizes == [training.count()] and 500 <= sizes[0] < 600
    whole = spark.range(20_000).where("id % 10 != 0")
    share = whole.where("id % 3 = 0").count() / whole.count()
    found = training.agg(F.sum("weight"), F.sum(F.col("weight") * F.col("label")),
                         F.sum(F.col("weight") * F.col("features")[1])).first()
    assert np.allclose(found, [2 * sizes[0], 2 * sizes[0] * share, 2 * sizes[0] * whole.agg(F.avg("id")).first()[0] * 1e-7])
    assert watched.agg(F.sum("weight")).first()[0] == 2 * 2_000


def test_loss_of_an_epoch_is_taken_once(monkeypatch):
    """The steps of an epoch need gradients only; its loss is that of all batches."""
    rng, cfg = np.random.default_rng(3), mlp.NetworkConfig(hidden=(4,), batch_size=10, learning_rate=0.0)
    x = rng.normal(size=(1_000, 3)).astype(np.float32)
    y, w = (x[:, 0] > 0).astype(np.float32), np.ones(1_000, np.float32)
    start = mlp._flat(mlp._init_params(3, cfg.hidden, rng))
    calls, log_loss = [], mlp._log_loss
    monkeypatch.setattr(mlp, "_log_loss", lambda p, y: calls.append(len(y)) or log_loss(p, y))
    _, sums = mlp._train_rows(mlp._Optimiser(start, 0 * start, 0 * start), x, y, w, cfg, 1, rng)
    assert calls == [1_000]
    params = mlp._shaped(start, 3, cfg.hidden)
    parts = [mlp.loss_and_grads(params, x[i:i + 10], y[i:i + 10], w[i:i + 10], cfg)[0] for i in range(0, 1_000, 10)]
    assert abs(sums[0] - 10 * sum(parts)) < 1e-2
