"""Evaluation jobs against plain SQL, and metric edge cases on built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prognos.operators import metrics as M
from prognos.plans import evaluation as jobs
from tests.conftest import assert_same_as_sql

CASES = [
    ("confusion_matrix", jobs.CONFUSION_MATRIX_SQL),
    ("metric_block", jobs.METRIC_BLOCK_SQL),
    ("roc_auc", jobs.ROC_AUC_SQL),
    ("classification_report", jobs.CLASSIFICATION_REPORT_SQL),
    ("pr_curve", jobs.PR_CURVE_SQL),
    ("tune_threshold_f1", jobs.TUNED_F1_SQL),
    ("tune_threshold_youden", jobs.TUNED_YOUDEN_SQL),
    ("nearest_operating_point", jobs.NEAREST_POINT_SQL),
    ("apply_threshold", jobs.PREDICTIONS_SQL),
    ("fold_metrics", jobs.FOLD_METRICS_SQL),
    ("pooled_cv_auc", jobs.POOLED_CV_AUC_SQL),
    ("cv_summary", jobs.CV_SUMMARY_SQL),
    ("tuned_holdout", jobs.TUNED_HOLDOUT_SQL),
    ("model_comparison", jobs.MODEL_COMPARISON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_evaluation_jobs_match_sql(spark, folder, name, sql, request):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(jobs, name)(spark, path), sql, path)


def test_binned_auc_close_to_exact(spark, sf):
    exact = {tuple(r[:4]): r.auc for r in jobs.roc_auc(spark, sf).collect()}
    approx = {tuple(r[:4]): r.auc_approx for r in jobs.binned_auc(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        if v is None:
            assert approx[k] is None
        else:
            assert abs(approx[k] - v) <= 0.01


def _scored(spark, pairs):
    """Small scored rows built for the test: (label, score) in one group."""
    return spark.createDataFrame([("g", lab, s) for lab, s in pairs],
                                 "g string, label int, score double")


F4 = [(1, .9), (0, .8), (1, .8), (1, .6), (0, .5), (0, .5), (1, .3), (0, .1)]


def test_small_scored_table(spark):
    counts = M.score_counts(_scored(spark, F4), ["g"])
    assert M.roc_auc(counts, ["g"]).first().auc == pytest.approx(0.71875)
    assert M.tune_threshold(counts, ["g"], "f1").first().threshold == 0.6
    assert M.tune_threshold(counts, ["g"], "youden").first().threshold == 0.3
    curve = {r.threshold: (r.tp, r.fp) for r in M.pr_curve(counts, ["g"]).collect()}
    assert curve[0.3] == (4, 3) and curve[0.8] == (2, 1) and curve[None] == (0, 0)


def test_f1_tie_takes_lowest_threshold(spark):
    counts = M.score_counts(_scored(spark, [(1, .9), (0, .7), (0, .5), (1, .3)]), ["g"])
    best = M.tune_threshold(counts, ["g"], "f1").first()
    assert best.threshold == 0.3 and best.f1 == pytest.approx(2 / 3)


def test_unknown_criterion_raises(spark):
    counts = M.score_counts(_scored(spark, F4), ["g"])
    with pytest.raises(ValueError):
        M.tune_threshold(counts, ["g"], "gini")


def test_auc_edge_cases(spark):
    equal = M.score_counts(_scored(spark, [(1, .5), (0, .5), (0, .5)]), ["g"])
    assert M.roc_auc(equal, ["g"]).first().auc == 0.5
    one_class = M.score_counts(_scored(spark, [(1, .5), (1, .7)]), ["g"])
    assert M.roc_auc(one_class, ["g"]).first().auc is None


def test_no_predicted_positives(spark):
    counts = M.score_counts(_scored(spark, [(1, .1), (0, .2), (0, .3)]), ["g"])
    row = M.metric_block(counts, ["g"]).first()
    assert row.precision == 0.0 and row.f1 == 0.0 and row.recall == 0.0


@pytest.mark.parametrize("tn,fp,fn,tp,acc,prec,rec,f1,macro,weighted", [
    (40, 0, 24, 0, 0.625, 0, 0, 0, 0.384615, 0.480769),
    (25, 15, 15, 9, 0.53125, 0.375, 0.375, 0.375, 0.5, 0.53125),
    (0, 40, 0, 24, 0.375, 0.375, 1, 0.545455, 0.272727, 0.204545),
    (0, 40, 1, 23, 0.359375, 0.365079, 0.958333, 0.528736, 0.264368, 0.198276),
])
def test_confusion_goldens(spark, tn, fp, fn, tp, acc, prec, rec, f1, macro, weighted):
    cm = spark.createDataFrame([("g", tn, fp, fn, tp)], "g string, tn long, fp long, fn long, tp long")
    r = M.rates_from_confusion(cm).first()
    assert (r.accuracy, r.precision, r.recall, r.f1) == pytest.approx((acc, prec, rec, f1), abs=1e-6)
    rep = {x.entry: x for x in M.classification_report(cm, ["g"]).collect()}
    assert rep["macro avg"].f1 == pytest.approx(macro, abs=1e-6)
    assert rep["weighted avg"].f1 == pytest.approx(weighted, abs=1e-6)


def test_running_counts_independent_of_buckets(spark, sf):
    counts = M.score_counts(M.distinct_scores(
        spark.read.parquet(f"{sf}/model_scores.parquet")), M.SCORE_GROUP)
    one = {tuple(r[:4]): r.auc for r in M.roc_auc(counts, M.SCORE_GROUP, buckets=1).collect()}
    many = {tuple(r[:4]): r.auc for r in M.roc_auc(counts, M.SCORE_GROUP, buckets=4096).collect()}
    assert one.keys() == many.keys()
    for key, value in one.items():
        assert (value is None and many[key] is None) or abs(value - many[key]) < 1e-12
    assert counts.where(F.col("pos") + F.col("neg") <= 0).count() == 0
