"""Evaluation jobs over logged scores (``model_scores``).

Rows equal in ``score_id`` are copies and count once; null scores are left
out. Groups are (model, split, repeat, fold), a null repeat or fold being a
group value of its own. Each ``*_SQL`` constant states the job's result in
plain SQL over a view ``model_scores`` (and ``model_configs``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.operators import bootstrap
from prognos.operators import metrics as M
from prognos.operators import summary as S
from prognos.sources import tables

G = M.SCORE_GROUP

# Shared SQL: distinct scored rows and per-(group, score) counts.
SCORE_COUNTS_SQL = """
s AS (SELECT DISTINCT score_id, model, split, "repeat", fold, label, score FROM model_scores WHERE score IS NOT NULL),
c AS (SELECT model, split, "repeat", fold, score, count(*) FILTER (WHERE label = 1) AS pos,
             count(*) FILTER (WHERE label <> 1) AS neg FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, split, "repeat", fold ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             coalesce(sum(pos) OVER (PARTITION BY model, split, "repeat", fold ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
             sum(pos) OVER (PARTITION BY model, split, "repeat", fold) AS P,
             sum(neg) OVER (PARTITION BY model, split, "repeat", fold) AS N FROM c),
auc AS (SELECT model, split, "repeat", fold,
          CASE WHEN any_value(P) > 0 AND any_value(N) > 0
               THEN sum(pos * (neg_below + neg * 0.5)) / (any_value(P) * any_value(N)) END AS auc
        FROM r GROUP BY ALL),
cm AS (SELECT model, split, "repeat", fold,
         CAST(sum(neg) FILTER (WHERE score < 0.5) AS BIGINT) AS tn0,
         CAST(sum(neg) FILTER (WHERE score >= 0.5) AS BIGINT) AS fp0,
         CAST(sum(pos) FILTER (WHERE score < 0.5) AS BIGINT) AS fn0,
         CAST(sum(pos) FILTER (WHERE score >= 0.5) AS BIGINT) AS tp0 FROM c GROUP BY ALL),
cm2 AS (SELECT model, split, "repeat", fold, coalesce(tn0, 0) AS tn, coalesce(fp0, 0) AS fp,
          coalesce(fn0, 0) AS fn, coalesce(tp0, 0) AS tp FROM cm),
mb AS (SELECT cm2.model, cm2.split, cm2."repeat", cm2.fold, CAST(tn + fp + fn + tp AS BIGINT) AS n,
         (tp + tn) / (tn + fp + fn + tp) AS accuracy,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision,
         coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
         coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1,
         auc.auc AS roc_auc
       FROM cm2 JOIN auc ON cm2.model = auc.model AND cm2.split = auc.split
         AND cm2."repeat" IS NOT DISTINCT FROM auc."repeat" AND cm2.fold IS NOT DISTINCT FROM auc.fold)
"""

CONFUSION_MATRIX_SQL = "WITH " + SCORE_COUNTS_SQL + """
SELECT model, split, "repeat", fold, tn, fp, fn, tp FROM cm2
"""

METRIC_BLOCK_SQL = "WITH " + SCORE_COUNTS_SQL + "SELECT * FROM mb"

ROC_AUC_SQL = "WITH " + SCORE_COUNTS_SQL + "SELECT * FROM auc"

PR_CURVE_SQL = "WITH " + SCORE_COUNTS_SQL + """
SELECT model, split, "repeat", fold, score AS threshold, CAST(P - pos_below AS BIGINT) AS tp,
  CAST(N - neg_below AS BIGINT) AS fp, (P - pos_below) / (P - pos_below + N - neg_below) AS precision,
  CASE WHEN P > 0 THEN (P - pos_below) / P ELSE 1.0 END AS recall FROM r
UNION ALL
SELECT DISTINCT model, split, "repeat", fold, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0, 0.0 FROM c
"""

TUNED_F1_SQL = "WITH " + SCORE_COUNTS_SQL + """,
f AS (SELECT model, split, "repeat", fold, score AS threshold,
        coalesce(2 * (P - pos_below) / nullif(2 * (P - pos_below) + (N - neg_below) + pos_below, 0), 0.0) AS f1 FROM r)
SELECT model, split, "repeat", fold, threshold, f1 FROM f
QUALIFY row_number() OVER (PARTITION BY model, split, "repeat", fold ORDER BY f1 DESC, threshold) = 1
"""

TUNED_YOUDEN_SQL = "WITH " + SCORE_COUNTS_SQL + """,
f AS (SELECT model, split, "repeat", fold, score AS threshold,
        (CASE WHEN P > 0 THEN (P - pos_below) / P ELSE 1.0 END)
        + (P - pos_below) / (P - pos_below + N - neg_below) - 1.0 AS j FROM r)
SELECT model, split, "repeat", fold, threshold, j FROM f
QUALIFY row_number() OVER (PARTITION BY model, split, "repeat", fold ORDER BY j DESC, threshold) = 1
"""

NEAREST_POINT_SQL = "WITH " + SCORE_COUNTS_SQL + """,
p AS (SELECT model, split, "repeat", fold, score AS threshold,
        (P - pos_below) / (P - pos_below + N - neg_below) AS precision,
        CASE WHEN P > 0 THEN (P - pos_below) / P ELSE 1.0 END AS recall FROM r)
SELECT * FROM p
QUALIFY row_number() OVER (PARTITION BY model, split, "repeat", fold ORDER BY abs(threshold - 0.5), threshold) = 1
"""

PREDICTIONS_SQL = """
SELECT DISTINCT score_id, CAST(CASE WHEN score IS NULL THEN NULL WHEN score >= 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM model_scores
"""

CLASSIFICATION_REPORT_SQL = "WITH " + SCORE_COUNTS_SQL + """,
k AS (SELECT model, split, "repeat", fold,
        coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
        coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
        tn + fp AS s0, tp + fn AS s1 FROM cm2),
k2 AS (SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0,
                 coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1 FROM k)
SELECT model, split, "repeat", fold, '0' AS entry, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM k2
UNION ALL SELECT model, split, "repeat", fold, '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM k2
UNION ALL SELECT model, split, "repeat", fold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(s0 + s1 AS BIGINT) FROM k2
UNION ALL SELECT model, split, "repeat", fold, 'weighted avg', (p0 * s0 + p1 * s1) / (s0 + s1),
  (r0 * s0 + r1 * s1) / (s0 + s1), (f0 * s0 + f1 * s1) / (s0 + s1), CAST(s0 + s1 AS BIGINT) FROM k2
"""

FOLD_METRICS_SQL = "WITH " + SCORE_COUNTS_SQL + """
SELECT model, "repeat", fold, metric, value FROM (
  SELECT model, "repeat", fold, 'accuracy' AS metric, accuracy AS value FROM mb WHERE split = 'cv'
  UNION ALL SELECT model, "repeat", fold, 'precision', precision FROM mb WHERE split = 'cv'
  UNION ALL SELECT model, "repeat", fold, 'recall', recall FROM mb WHERE split = 'cv'
  UNION ALL SELECT model, "repeat", fold, 'f1', f1 FROM mb WHERE split = 'cv'
  UNION ALL SELECT model, "repeat", fold, 'roc_auc', roc_auc FROM mb WHERE split = 'cv')
"""

CV_SUMMARY_SQL = "WITH fm AS (" + FOLD_METRICS_SQL + ")" + """
SELECT model, metric, CAST(count(value) AS BIGINT) AS n, avg(value) AS mean,
  CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std,
  avg(value) - CASE WHEN count(value) >= 2 THEN 1.96 * stddev_samp(value) / sqrt(count(value)) END AS ci_low,
  avg(value) + CASE WHEN count(value) >= 2 THEN 1.96 * stddev_samp(value) / sqrt(count(value)) END AS ci_high
FROM fm WHERE value IS NOT NULL GROUP BY model, metric
"""

POOLED_CV_AUC_SQL = """WITH
s AS (SELECT DISTINCT score_id, model, "repeat", label, score FROM model_scores WHERE split = 'cv' AND score IS NOT NULL),
c AS (SELECT model, "repeat", score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
      FROM s GROUP BY ALL),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model, "repeat" ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
             sum(pos) OVER (PARTITION BY model, "repeat") AS P, sum(neg) OVER (PARTITION BY model, "repeat") AS N FROM c)
SELECT model, "repeat", CAST(sum(pos + neg) AS BIGINT) AS n,
  CASE WHEN any_value(P) > 0 AND any_value(N) > 0
       THEN sum(pos * (neg_below + neg * 0.5)) / (any_value(P) * any_value(N)) END AS auc
FROM r GROUP BY model, "repeat"
"""


def _scores(spark: SparkSession, data_dir: str, where=None) -> DataFrame:
    """Logged scores without copies. Copies are equal in every column, so
    ``where`` is applied first and reaches the scan."""
    scores = tables.model_scores(spark, data_dir)
    return M.distinct_scores(scores if where is None else scores.where(where))


def _counts(spark: SparkSession, data_dir: str, group_cols: list[str] = G,
            where=None) -> DataFrame:
    return M.score_counts(_scores(spark, data_dir, where), group_cols)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """tn, fp, fn, tp per model, split, repeat and fold at threshold 0.5."""
    return M.confusion(_counts(spark, data_dir), G).select(*G, "tn", "fp", "fn", "tp")


def metric_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """n, accuracy, precision, recall, f1 and exact ROC AUC per group."""
    return M.metric_block(_counts(spark, data_dir), G)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact ROC AUC per group, ties counting one half."""
    return M.roc_auc(_counts(spark, data_dir), G)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted means."""
    return M.classification_report(M.confusion(_counts(spark, data_dir), G), G)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall at every distinct score, plus each group's end point."""
    return M.pr_curve(_counts(spark, data_dir), G)


def tune_threshold_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the F1-maximising threshold (lowest on ties) and its F1."""
    return M.tune_threshold(_counts(spark, data_dir), G, "f1")


def tune_threshold_youden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per group, the threshold maximising recall + precision - 1."""
    return M.tune_threshold(_counts(spark, data_dir), G, "youden")


def nearest_operating_point(spark: SparkSession, data_dir: str, target: float = 0.5) -> DataFrame:
    """Per group, the curve point whose threshold is nearest ``target``."""
    return M.nearest_operating_point(M.pr_curve(_counts(spark, data_dir), G), G, target)


def binned_auc(spark: SparkSession, data_dir: str, bins: int = M.AUC_BINS) -> DataFrame:
    """Approximate AUC per group from a fine score histogram, one pass."""
    return M.binned_auc(_scores(spark, data_dir), G, bins)


def apply_threshold(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """0/1 prediction per logged score at ``threshold`` (null for null scores)."""
    return M.apply_threshold(_scores(spark, data_dir), threshold).select("score_id", "prediction")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics per model, repeat and fold of the cross-validation scores."""
    cv = ["model", "repeat", "fold"]
    block = M.metric_block(_counts(spark, data_dir, cv, F.col("split") == "cv"), cv)
    return M.metrics_long(block, cv)


def pooled_cv_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUC of each model's out-of-fold scores per repeat, pooled over folds."""
    grp = ["model", "repeat"]
    counts = _counts(spark, data_dir, grp, F.col("split") == "cv")
    n = counts.groupBy(*grp).agg(F.sum(F.col("pos") + F.col("neg")).cast("bigint").alias("n"))
    return M.join_on_groups(n, M.roc_auc(counts, grp), grp).select(*grp, "n", "auc")


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, sample std, normal interval and count per model and metric."""
    return S.cv_summary(fold_metrics(spark, data_dir)).select(
        "model", "metric", "n", "mean", "std", "ci_low", "ci_high")


def bootstrap_intervals(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Mean of each model's cross-validated metrics with the limits between
    which 95 % of its bootstrap values lie. Cases are resampled, with all their
    rows, because the folds of a cross-validation share them."""
    scores = _scores(spark, data_dir, F.col("split") == "cv").where("score is not null")
    limits = bootstrap.bootstrap_limits(scores, seed)
    return cv_summary(spark, data_dir).select("model", "metric", "mean").join(limits, ["model", "metric"])


def cv_interval_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, F1 and AUC means with interval arm lengths per model."""
    return S.cv_interval_table(cv_summary(spark, data_dir))


def cv_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """One text row per model: ``mean+/-std`` of each metric to three decimals."""
    return S.cv_leaderboard(cv_summary(spark, data_dir))


def _holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _counts(spark, data_dir, ["model", "split"],
                   F.col("split").isin("validation", "test"))


def tuned_thresholds(counts: DataFrame) -> DataFrame:
    """F1-tuned threshold per model from its validation counts."""
    val = counts.where(F.col("split") == "validation").drop("split")
    return M.tune_threshold(val, ["model"], "f1").select("model", "threshold")


def tuned_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: tune the threshold on validation by F1, then report test
    metrics at that (unrounded) threshold."""
    counts = _holdout_counts(spark, data_dir)
    thr = tuned_thresholds(counts)
    test = counts.where(F.col("split") == "test").drop("split")
    test_t = test.join(thr, "model")
    block = M.metric_block(test_t, ["model", "threshold"], F.col("threshold"))
    return block.select("model", "threshold", *M.METRIC_NAMES)


def holdout_test_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics per model: at the tuned threshold for configurations that
    tune one, else at 0.5."""
    counts = _holdout_counts(spark, data_dir)
    configs = tables.model_configs(spark, data_dir).select(
        F.col("name").alias("model"), "tuned_threshold")
    thr = tuned_thresholds(counts)
    test = (counts.where(F.col("split") == "test").drop("split")
            .join(F.broadcast(configs), "model", "left")
            .join(thr, "model", "left"))
    t = F.when(F.col("tuned_threshold"), F.col("threshold")).otherwise(F.lit(0.5))
    test = test.withColumn("_t", t)
    return M.metric_block(test, ["model", "_t"], F.col("_t")).drop("_t")


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics side by side: one row per metric, one column per model
    with test rows (models in configuration order)."""
    block = holdout_test_metrics(spark, data_dir)
    models = _test_models(spark, data_dir)
    return S.pivot_metrics_by_model(block, models)


def _test_models(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of models with test rows, in configuration order (a list as
    short as the configuration table)."""
    present = (tables.model_scores(spark, data_dir).where(F.col("split") == "test")
               .select(F.col("model").alias("name")).distinct())
    configs = tables.model_configs(spark, data_dir).select("name", "config_id")
    rows = present.join(configs, "name", "left").orderBy(
        F.col("config_id").asc_nulls_last(), "name").collect()
    return [r.name for r in rows]


# Holdout results: F1-tuned validation threshold per model, then test metrics.
_HOLDOUT_SQL = """
s AS (SELECT DISTINCT score_id, model, split, label, score FROM model_scores
      WHERE score IS NOT NULL AND split IN ('validation', 'test')),
vc AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM s WHERE split = 'validation' GROUP BY ALL),
vr AS (SELECT *, coalesce(sum(pos) OVER (PARTITION BY model ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pos_below,
              coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
              sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM vc),
thr AS (SELECT model, score AS threshold FROM vr
        QUALIFY row_number() OVER (PARTITION BY model ORDER BY
          coalesce(2 * (P - pos_below) / nullif(2 * (P - pos_below) + (N - neg_below) + pos_below, 0), 0.0) DESC,
          score) = 1),
cfg AS (SELECT name AS model, tuned_threshold FROM model_configs),
t AS (SELECT s.model, thr.threshold AS tuned, CASE WHEN cfg.tuned_threshold THEN thr.threshold ELSE 0.5 END AS used,
             s.label, s.score FROM s LEFT JOIN thr USING (model) LEFT JOIN cfg USING (model) WHERE s.split = 'test'),
tc AS (SELECT model, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM t GROUP BY ALL),
tr AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below,
              sum(pos) OVER (PARTITION BY model) AS P, sum(neg) OVER (PARTITION BY model) AS N FROM tc),
tauc AS (SELECT model, CASE WHEN any_value(P) > 0 AND any_value(N) > 0
           THEN sum(pos * (neg_below + neg * 0.5)) / (any_value(P) * any_value(N)) END AS roc_auc FROM tr GROUP BY model),
cm AS (SELECT model, any_value(tuned) AS tuned, any_value(used) AS used,
         count(*) FILTER (WHERE label <> 1 AND score < {thr}) AS tn, count(*) FILTER (WHERE label <> 1 AND score >= {thr}) AS fp,
         count(*) FILTER (WHERE label = 1 AND score < {thr}) AS fn, count(*) FILTER (WHERE label = 1 AND score >= {thr}) AS tp
       FROM t GROUP BY model),
res AS (SELECT cm.model, cm.tuned AS threshold, (tp + tn) / (tp + tn + fp + fn) AS accuracy,
          coalesce(tp / nullif(tp + fp, 0), 0.0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0.0) AS recall,
          coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0.0) AS f1, tauc.roc_auc
        FROM cm JOIN tauc USING (model))
"""

TUNED_HOLDOUT_SQL = "WITH " + _HOLDOUT_SQL.format(thr="tuned") + """
SELECT * FROM res WHERE threshold IS NOT NULL
"""

MODEL_COMPARISON_SQL = "WITH " + _HOLDOUT_SQL.format(thr="used") + """,
long AS (
  SELECT model, 'accuracy' AS metric, accuracy AS value FROM res
  UNION ALL SELECT model, 'precision', precision FROM res
  UNION ALL SELECT model, 'recall', recall FROM res
  UNION ALL SELECT model, 'f1', f1 FROM res
  UNION ALL SELECT model, 'roc_auc', roc_auc FROM res)
SELECT metric,
  max(value) FILTER (WHERE model = 'net16') AS net16,
  max(value) FILTER (WHERE model = 'net32_16_l2') AS net32_16_l2,
  max(value) FILTER (WHERE model = 'net32_16_l2_bal') AS net32_16_l2_bal,
  max(value) FILTER (WHERE model = 'net32_16_l2_thr') AS net32_16_l2_thr,
  max(value) FILTER (WHERE model = 'net32_16_l2_bal_thr') AS net32_16_l2_bal_thr
FROM long GROUP BY metric
"""


CALIBRATION_SQL = """WITH
s AS (SELECT DISTINCT score_id, model, split, label, score FROM model_scores
      WHERE score IS NOT NULL AND NOT isnan(score)),
d AS (SELECT *, 1 + (10 * (rank() OVER (PARTITION BY model, split ORDER BY score) - 1))
                    // count(*) OVER (PARTITION BY model, split) AS decile FROM s)
SELECT model, split, CAST(decile AS INTEGER) AS decile, count(*) AS n, avg(score) AS mean_score,
  avg(CASE WHEN label = 1 THEN 1.0 ELSE 0.0 END) AS observed_rate
FROM d GROUP BY ALL
"""


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed outcome rate against mean score per score decile, for each
    model and split. Equal scores share a decile."""
    groups = ["model", "split"]
    counts = _counts(spark, data_dir, groups, ~F.isnan("score"))
    run = M.with_running_counts(counts, groups)
    n = F.col("pos") + F.col("neg")
    decile = F.expr("cast(1 + 10 * (pos_below + neg_below) div (P + N) as int)")
    return run.groupBy(*groups, decile.alias("decile")).agg(
        F.sum(n).cast("bigint").alias("n"), (F.sum(F.col("score") * n) / F.sum(n)).alias("mean_score"),
        (F.sum("pos") / F.sum(n)).alias("observed_rate"))


AUC_DIFFERENCE_SQL = """WITH
s AS (SELECT model, case_id, label, score FROM (SELECT DISTINCT * FROM model_scores)
      WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score)
      QUALIFY row_number() OVER (PARTITION BY model, case_id ORDER BY score_id DESC) = 1),
c AS (SELECT a.model AS model_a, b.model AS model_b, a.case_id, a.label, a.score AS sa, b.score AS sb
      FROM s a JOIN s b ON a.case_id = b.case_id AND a.label = b.label AND a.model < b.model),
r AS (SELECT *,
        count(*) OVER (PARTITION BY model_a, model_b, label) AS same,
        count(*) OVER (PARTITION BY model_a, model_b) AS total,
        rank() OVER (PARTITION BY model_a, model_b ORDER BY sa)
          + (count(*) OVER (PARTITION BY model_a, model_b, sa) - 1) / 2.0 AS ra,
        rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sa)
          + (count(*) OVER (PARTITION BY model_a, model_b, label, sa) - 1) / 2.0 AS la,
        rank() OVER (PARTITION BY model_a, model_b ORDER BY sb)
          + (count(*) OVER (PARTITION BY model_a, model_b, sb) - 1) / 2.0 AS rb,
        rank() OVER (PARTITION BY model_a, model_b, label ORDER BY sb)
          + (count(*) OVER (PARTITION BY model_a, model_b, label, sb) - 1) / 2.0 AS lb
      FROM c),
u AS (SELECT *, CASE WHEN label = 1 THEN (ra - la) / nullif(total - same, 0)
                     ELSE 1 - (ra - la) / nullif(total - same, 0) END AS ua,
             CASE WHEN label = 1 THEN (rb - lb) / nullif(total - same, 0)
                  ELSE 1 - (rb - lb) / nullif(total - same, 0) END AS ub FROM r)
SELECT model_a, model_b, count(*) AS n, avg(ua) FILTER (WHERE label = 1) AS auc_a,
  avg(ub) FILTER (WHERE label = 1) AS auc_b, avg(ua - ub) FILTER (WHERE label = 1) AS difference,
  sqrt(var_samp(ua - ub) FILTER (WHERE label = 1) / nullif(count(*) FILTER (WHERE label = 1), 0)
     + var_samp(ua - ub) FILTER (WHERE label <> 1) / nullif(count(*) FILTER (WHERE label <> 1), 0)) AS std_error
FROM u GROUP BY model_a, model_b
"""


def auc_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test AUC difference between each two models on the cases both scored,
    with its standard error, to tell real gains from noise.

    A case's placement is the share of the other class that its score ranks on
    the right side of, ties counting half. The mean placement of the positives
    is the AUC, and the spread of the placements' differences gives the error.
    """
    latest = M.distinct_scores(
        tables.model_scores(spark, data_dir).where("split = 'test' and score is not null and not isnan(score)"),
        ["score_id", "model", "case_id", "label", "score"]).groupBy("model", "case_id").agg(
        F.max_by(F.struct("label", "score"), "score_id").alias("s"))
    a, b = (latest.select(F.col("model").alias(f"model_{x}"), "case_id", "s.label",
                          F.col("s.score").alias(f"score_{x}")) for x in "ab")
    pairs = ["model_a", "model_b"]
    rows = a.join(b, ["case_id", "label"]).where("model_a < model_b")
    for x in "ab":
        counts = M.score_counts(rows.withColumn("score", F.col(f"score_{x}")), pairs)
        placed = M.with_running_counts(counts, pairs).select(
            *pairs, F.col("score").alias(f"score_{x}"),
            ((F.col("neg_below") + F.col("neg") / 2) / F.nullif("N", F.lit(0))).alias(f"positive_{x}"),
            (1 - (F.col("pos_below") + F.col("pos") / 2) / F.nullif("P", F.lit(0))).alias(f"negative_{x}"))
        rows = rows.join(placed, [*pairs, f"score_{x}"]).withColumn(
            f"u_{x}", F.when(F.col("label") == 1, F.col(f"positive_{x}")).otherwise(F.col(f"negative_{x}")))
    positive, gap = F.col("label") == 1, F.col("u_a") - F.col("u_b")

    def error(of):
        """Sample variance over the count; null below two rows."""
        return F.var_samp(F.when(of, gap)) / F.nullif(F.count_if(of), F.lit(0))

    return rows.groupBy(*pairs).agg(
        F.count("*").alias("n"), F.avg(F.when(positive, F.col("u_a"))).alias("auc_a"),
        F.avg(F.when(positive, F.col("u_b"))).alias("auc_b"),
        F.avg(F.when(positive, gap)).alias("difference"), F.sqrt(error(positive) + error(~positive)).alias("std_error"))
