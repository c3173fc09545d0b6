"""Bootstrap limits against resampling cases by hand."""

from __future__ import annotations

import numpy as np

from prognos.operators import bootstrap
from prognos.plans import evaluation


def metrics(label, score):
    called = score >= 0.5
    tp, fp, fn = (called & (label == 1)).sum(), (called & (label == 0)).sum(), (~called & (label == 1)).sum()
    p, n = score[label == 1], score[label == 0]
    auc = ((p[:, None] > n).mean() + 0.5 * (p[:, None] == n).mean()) if len(p) and len(n) else np.nan
    return [(called == (label == 1)).mean(), tp / max(tp + fp, 1), tp / max(tp + fn, 1),
            2 * tp / max(2 * tp + fp + fn, 1), auc]


def test_limits_against_drawn_cases(spark):
    rng = np.random.default_rng(1)
    cases, folds = 300, 3
    label = rng.integers(0, 2, cases)
    rows, drawn = [], []
    for repeat in range(2):
        score = np.round(np.clip(0.5 + 0.15 * (label - 0.5) + 0.2 * rng.standard_normal(cases), 0, 1), 2)
        fold = rng.permutation(np.arange(cases) % folds)
        rows += [("m", repeat, int(fold[i]), f"c{i}", int(label[i]), float(score[i])) for i in range(cases)]
        drawn += [(score, fold == f) for f in range(folds)]
    table = spark.createDataFrame(rows, "model string, repeat int, fold int, case_id string, label int, score double")
    found = {r.metric: (r.ci_low, r.ci_high) for r in bootstrap.bootstrap_limits(table.repartition(5)).collect()}
    again = {r.metric: (r.ci_low, r.ci_high) for r in bootstrap.bootstrap_limits(table.orderBy("score")).collect()}
    assert set(found) == {"accuracy", "precision", "recall", "f1", "roc_auc"}
    assert all(np.allclose(found[m], again[m], atol=1e-12) for m in found)
    means = []
    for _ in range(1500):
        picked = rng.integers(0, cases, cases)
        means.append(np.nanmean([metrics(label[picked][inside[picked]], score[picked][inside[picked]])
                                 for score, inside in drawn], axis=0))
    for i, metric in enumerate(["accuracy", "precision", "recall", "f1", "roc_auc"]):
        low, high = np.percentile(np.array(means)[:, i], [2.5, 97.5])
        assert abs(found[metric][0] - low) < 0.15 * (high - low), metric
        assert abs(found[metric][1] - high) < 0.15 * (high - low), metric


def test_intervals_hold_the_mean(spark, sf):
    found = evaluation.bootstrap_intervals(spark, sf)
    assert found.columns == ["model", "metric", "mean", "ci_low", "ci_high"]
    assert found.count() == evaluation.cv_summary(spark, sf).count()
    assert found.where("ci_low < 0 or ci_high > 1 or ci_low > ci_high").count() == 0
    assert found.where("mean < ci_low or mean > ci_high").count() == 0
