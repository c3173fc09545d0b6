"""Study orchestration on small inputs: every case is scored once per repeat,
statistics are refitted per fold, and tuned twins share their twin's fit."""

from __future__ import annotations

from pyspark.sql import Row
from pyspark.sql import functions as F

from prognos.operators import features as FE
from prognos.operators.profile import distinct_cases
from prognos.operators import splits as SP
from prognos.plans import study
from prognos.session import pin
from tests.conftest import data_dir


def _config(**overrides):
    base = dict(config_id=1, name="lr", family="logistic", feature_set="onehot",
                balanced_weights=True, tuned_threshold=False, hidden_layers=None, l2=1.0,
                max_epochs=100, early_stopping=False, patience=None, n_trees=None,
                max_depth=None, learning_rate=None, dropout=None)
    base.update(overrides)
    return Row(**base)


def _cases(spark):
    return distinct_cases(spark.read.parquet(f"{data_dir('sf0.001')}/cohort_cases.parquet"))


def test_cv_scores_every_case_once_per_repeat(spark):
    cases = _cases(spark)
    configs = [_config(),
               _config(config_id=2, name="net", family="mlp", hidden_layers=[4], l2=1e-4,
                       max_epochs=5, balanced_weights=False),
               _config(config_id=3, name="net_thr", family="mlp", hidden_layers=[4], l2=1e-4,
                       max_epochs=5, balanced_weights=False, tuned_threshold=True)]
    scores, thresholds = study.cross_validation_scores(cases, configs, k=3, repeats=2)
    n = cases.count()
    per = scores.groupBy("model", "repeat").agg(F.count("*").alias("rows"),
                                                F.count_distinct("case_id").alias("cases"))
    assert all(r.rows == n and r.cases == n for r in per.collect())
    assert per.count() == 6
    twin = scores.where("model = 'net'").select("case_id", "repeat", F.col("score").alias("a")) \
        .join(scores.where("model = 'net_thr'").select("case_id", "repeat", F.col("score").alias("b")),
              ["case_id", "repeat"])
    assert twin.where("a != b").count() == 0
    assert thresholds.count() == 6
    long = study.cv_fold_metrics(scores, thresholds)
    assert long.select("metric").distinct().count() == 5


def test_trained_scores_feed_the_evaluation_jobs(spark):
    folder = data_dir("sf0.001")
    configs = [_config(name="logreg_bal"), _config(name="new", l2=0.1, tuned_threshold=True)]
    scores = study.model_scores_from_cv(spark, folder, configs, k=3, repeats=2)
    n = _cases(spark).count()
    assert scores.count() == scores.select("score_id").distinct().count() == 4 * n
    assert scores.select("model", "repeat", "case_id").distinct().count() == 4 * n
    assert scores.dropna().where("score between 0 and 1 and split = 'cv'").count() == 4 * n

    rows = {(r.model, r.metric): r for r in study.fold_metrics_of_trained(spark, folder, configs, 3, 2).collect()}
    both, new, old = rows["logreg_bal", "roc_auc"], rows["new", "f1"], rows["gbt200", "recall"]
    assert both.trained_n == 6 and both.difference == both.trained_mean - both.logged_mean
    assert (new.trained_n, new.logged_n, new.logged_mean, new.difference) == (6, 0, None, None)
    assert (old.trained_n, old.trained_mean, old.difference) == (0, None, None) and old.logged_n > 0


def test_details_of_holdout_models(spark):
    net = dict(family="mlp", hidden_layers=[4], l2=1e-4, max_epochs=3)
    split = pin(SP.train_val_test_split(_cases(spark)))
    configs = [_config(name="net", **net), _config(name="net_thr", tuned_threshold=True, **net),
               _config(name="lr", balanced_weights=False)]
    found = {r.model: r for r in study.model_details(split, configs).collect()}
    plain, tuned, logistic = found["net"], found["net_thr"], found["lr"]
    sizes = {r.split: r["count"] for r in split.groupBy("split").count().collect()}
    for r in found.values():
        assert r.n_train == sizes["train"] and r.n_test == sizes["test"] == r.tn + r.fp + r.fn + r.tp
        assert abs(r.accuracy - (r.tn + r.tp) / r.n_test) < 1e-12
        assert {e.entry: e.support for e in r.report}["1"] == r.fn + r.tp and len(r.report) == 4
    deaths = split.where("split = 'train' and died_within_5_years = 1").count()
    assert abs(plain.weight_1 - plain.n_train / (2 * deaths)) < 1e-12 and logistic.weight_1 is None
    assert (plain.epochs, tuned.epochs, logistic.epochs) == (3, 3, None)
    assert plain.roc_auc == tuned.roc_auc and plain.threshold == 0.5 != tuned.threshold


def test_fold_statistics_use_training_folds_only(spark):
    cases = _cases(spark)
    rows = study.cv_rows(cases, k=3, repeats=1)
    stats = FE.fit_statistics(rows.where("role = 'train'"), ["repeat", "fold"])
    n_train = {r.fold: r.n for r in stats.collect()}
    n = cases.count()
    sizes = {r.fold: r["count"] for r in rows.where("role = 'test'").groupBy("fold").count().collect()}
    assert all(n_train[f] == n - sizes[f] for f in sizes)


def test_held_out_rows_do_not_change_their_folds_statistics(spark):
    cases = _cases(spark)
    rows = study.cv_rows(cases, k=3, repeats=1)
    held = rows.where("role = 'test' AND fold = 0").select("case_id")
    held_ids = [r.case_id for r in held.collect()]
    # The held-out cases of fold 0 get made-up marker and tmb values.
    changed = cases.withColumn(
        "tmb", F.when(F.col("case_id").isin(held_ids), F.lit(999.0)).otherwise(F.col("tmb"))
    ).withColumn(
        "kras_status", F.when(F.col("case_id").isin(held_ids), F.lit("M")).otherwise(F.col("kras_status")))

    def fold0(frame):
        r = study.cv_rows(frame, k=3, repeats=1)
        s = FE.fit_statistics(r.where("role = 'train'"), ["repeat", "fold"]).where("fold = 0")
        return s.select("n", "kras_status_mode", "kras_status_vocab", "tmb_median",
                        "tmb_mean", "tmb_std").first()

    assert fold0(cases) == fold0(changed)


def test_alike_cases_are_counted_for_all_fits(spark):
    """Ten times the cases give the same counted rows, with ten times the numbers."""
    cases = _cases(spark).withColumn("tmb", F.when(F.col("case_id").endswith("3"), float("nan")).otherwise(F.col("tmb")))
    rows = study.cv_rows(cases, k=3, repeats=1).where("role = 'train'")
    once, often = (study.counted_cases(r) for r in (rows, rows.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(10))))))
    assert often.count() == once.count() < rows.count()
    assert often.agg(F.sum("cases")).first()[0] == 10 * rows.count()
    total = once.agg(F.sum(F.col("tmb") * F.col("cases"))).first()[0]
    assert abs(total / rows.where("not isnan(tmb)").agg(F.sum("tmb")).first()[0] - 1) < 1e-9
    parts = rows.groupBy("task", "inner").agg(F.avg(F.col("watched").cast("double")).alias("share")).collect()
    assert len(parts) == 6 and all(0.14 < r.share < 0.18 for r in parts)
