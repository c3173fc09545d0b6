"""Whole studies: holdout experiments, repeated cross-validation with nested
threshold tuning, the results document and the full study.

Configurations come from ``model_configs``. Configurations that differ only
in ``tuned_threshold`` share one fit: the tuned variant reuses its twin's
scores and only adds a threshold tuned by F1 on validation rows (holdout) or
on an inner 20 % of the training rows (cross-validation).
"""

from __future__ import annotations

import json
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prognos.functions import labels as L
from prognos.models import logistic, mlp, presets, trees
from prognos.operators import features as FE
from prognos.operators import metrics as M
from prognos.operators import profile as P
from prognos.operators import splits as SP
from prognos.operators import summary as S
from prognos.operators.ranking import double_bucket
from prognos.plans import cohort as cohort_jobs
from prognos.plans import evaluation as eval_jobs
from prognos.plans import models as model_jobs
from prognos.plans.clinical import cases_with_outcome
from prognos.session import new_run_path, pin, spread
from prognos.sources import sinks, tables

log = logging.getLogger(__name__)

# Distinct configurations cross-validated at the same time.
GROUP_THREADS = 4

# Numeric values of alike cases agree in so many bits after the first: to 1 part in 64.
NUMERIC_BITS = 6

_SIGNATURE_FIELDS = ["family", "feature_set", "balanced_weights", "hidden_layers", "l2",
                     "max_epochs", "early_stopping", "patience", "n_trees", "max_depth",
                     "learning_rate", "dropout"]


def load_configs(spark: SparkSession, data_dir: str, names: list[str] | None = None,
                 with_dropout: bool = True) -> list[Row]:
    """Configuration rows in ``config_id`` order (the table is a handful of rows)."""
    rows = tables.model_configs(spark, data_dir).orderBy("config_id").collect()
    if names is not None:
        rows = [r for r in rows if r.name in names]
    if not with_dropout:
        rows = [r for r in rows if not r.dropout]
    return rows


def signature(row: Row) -> str:
    """Everything that determines a fit: all settings but name and threshold tuning."""
    return json.dumps([row[f] if not isinstance(row[f], list) else list(row[f])
                       for f in _SIGNATURE_FIELDS], default=str)


def _by_signature(configs: list[Row]) -> dict[str, list[Row]]:
    groups: dict[str, list[Row]] = {}
    for r in configs:
        groups.setdefault(signature(r), []).append(r)
    return groups


# -------------------------------------------------------------- holdout

def _holdout_fit_scores(feats: DataFrame, width: int, row: Row) -> DataFrame:
    """Fit one configuration on the training split and score every row;
    ``epochs`` is the number run, null for models without epochs."""
    feats = feats.withColumn("epochs", F.lit(None).cast("int"))
    train_filter = F.col("split") == "train"
    if row.family == "logistic":
        weighted = model_jobs.with_balanced_weights(feats, train_filter) if row.balanced_weights \
            else feats.withColumn("weight", F.lit(1.0))
        fits = logistic.fit_all(weighted.where(train_filter).withColumn("task", F.lit(0)), [0], width,
                                C=row.l2 or 1.0)
        return feats.withColumn("score", logistic.score_column(fits))
    if row.family == "boosted_trees":
        return model_jobs.boosted_tree_scores(feats, row.n_trees or 200, row.max_depth or 3,
                                              row.learning_rate or 0.05)
    cfg = presets.network_config(row)
    trained = model_jobs.fit_network(feats, width, cfg, weighted=bool(row.balanced_weights))
    return feats.withColumns({"score": mlp.score_column(trained.params[0], "features"),
                              "epochs": F.lit(trained.epochs_run.get(0)).cast("int")})


def holdout_scores(split: DataFrame, configs: list[Row]) -> DataFrame:
    """(model, epochs, case_id, split, label, score) of every configuration on every
    row, each distinct fit trained once on the training split."""
    prepared = {}
    out = None
    for group in _by_signature(configs).values():
        first = group[0]
        if first.feature_set not in prepared:
            interactions = first.feature_set == "onehot_interactions"
            prepared[first.feature_set] = model_jobs.prepared_features(
                split, numeric=not interactions, interactions=interactions)
        feats, width = prepared[first.feature_set]
        scored = pin(_holdout_fit_scores(feats, width, first).select(
            "epochs", "case_id", "split", "label", "score"))
        for row in group:
            part = scored.withColumn("model", F.lit(row.name))
            out = part if out is None else out.unionByName(part)
    return out


def holdout_metrics(scores: DataFrame, configs: list[Row]) -> DataFrame:
    """Validation and test metrics per model; configurations that tune a
    threshold use the F1-best threshold of their validation scores."""
    counts = M.score_counts(scores, ["model", "split"])
    tuned_names = [r.name for r in configs if r.tuned_threshold]
    val = counts.where((F.col("split") == "validation") & F.col("model").isin(tuned_names)).drop("split")
    thr = M.tune_threshold(val, ["model"], "f1").select("model", F.col("threshold").alias("_t"))
    ev = counts.where(F.col("split").isin("validation", "test")).join(thr, "model", "left") \
        .withColumn("threshold", F.coalesce(F.col("_t"), F.lit(0.5))).drop("_t")
    return M.metric_block(ev, ["model", "split", "threshold"], F.col("threshold"))


def holdout_experiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split once, fit every configuration on the training split, score the
    validation and test splits, and report metrics per model and split."""
    split = model_jobs.split_cases(spark, data_dir)
    configs = load_configs(spark, data_dir)
    return holdout_metrics(holdout_scores(split, configs), configs)


def model_details(split: DataFrame, configs: list[Row]) -> DataFrame:
    """Fit every configuration on the training split and describe it in full:
    case numbers, class weights, epochs run, threshold (tuned on the validation
    split or 0.5), and on the test split the confusion counts, the five metrics
    and the ``report`` per class."""
    scores = holdout_scores(split, configs)
    group = ["model", "epochs"]
    counts = pin(M.score_counts(scores.where("split != 'train'"), [*group, "split"]))
    tuned = [r.name for r in configs if r.tuned_threshold]
    validation = counts.where((F.col("split") == "validation") & F.col("model").isin(tuned))
    thresholds = M.tune_threshold(validation, ["model"], "f1").select("model", F.col("threshold").alias("_t"))
    group.append("threshold")
    test = counts.where("split = 'test'").join(thresholds, "model", "left") \
        .withColumn("threshold", F.coalesce("_t", F.lit(0.5)))
    confusion = M.confusion(test, group, F.col("threshold"))
    report = M.classification_report(confusion, ["model"]).groupBy("model").agg(
        F.array_sort(F.collect_list(F.struct("entry", "precision", "recall", "f1", "support"))).alias("report"))

    train = split.where("split = 'train'")
    weights = {r.label: r.weight for r in P.class_weights(train).collect()}
    n_train = train.count()
    fits = split.sparkSession.createDataFrame(
        [(r.name, n_train, *(weights.get(c) if r.balanced_weights else None for c in (0, 1))) for r in configs],
        "model string, n_train bigint, weight_0 double, weight_1 double")
    return fits.join(M.rates_from_confusion(confusion), "model") \
        .join(M.roc_auc(test, ["model"], out_col="roc_auc"), "model").join(report, "model").select(
            "model", "n_train", F.col("n").alias("n_test"), "weight_0", "weight_1", "epochs", "threshold",
            "tn", "fp", "fn", "tp", *M.METRIC_NAMES, "report")


def study_on_built_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The networks of the holdout study on the cases of the label files and
    their clinical values. All details are saved as one JSON document."""
    configs = [r for r in load_configs(spark, data_dir, with_dropout=False)
               if r.family == "mlp" and r.feature_set == "onehot"]
    cases = cases_with_outcome(spark, data_dir).select("case_id", L.TARGET, *L.MARKERS, FE.NUMERIC)
    details = model_details(pin(SP.train_val_test_split(cases)), configs)
    document = details.agg(F.collect_list(F.struct(*details.columns)).alias("models"))
    path = new_run_path(spark, "study_on_built_table")
    document.write.json(path)
    return spark.read.schema(document.schema).json(path).select(F.inline("models")).drop("report")


def dropout_holdout_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second study: the baseline network and the two dropout networks
    fitted on the training split, scored at 0.5 on validation and test; the
    metrics are also saved as JSON."""
    split = model_jobs.split_cases(spark, data_dir)
    configs = [r for r in load_configs(spark, data_dir) if r.dropout or r.name == "net16"]
    untuned = [r.asDict() | {"tuned_threshold": False} for r in configs]
    rows = [Row(**d) for d in untuned]
    metrics = holdout_metrics(holdout_scores(split, rows), rows)
    metrics.coalesce(1).write.mode("overwrite").json(new_run_path(spark, "dropout_study"))
    return metrics


# ---------------------------------------------------- cross-validation

def cv_rows(cases: DataFrame, k: int = 5, repeats: int = 5, seed: int = SP.SEED) -> DataFrame:
    """Every case once per (repeat, fold) of the fold assignment: ``role``
    'test' in its own fold and 'train' in the other k - 1; ``task`` numbers
    the (repeat, fold) pairs.

    ``inner`` is 'tune' for 20 % of the cases, and 15 % of both parts are
    ``watched`` by early stopping. Both are drawn inside each fold, stratified, so
    they are the same shares of any training set made of whole folds.
    """
    folds = pin(spread(SP.repeated_stratified_kfold(cases, k, repeats, seed), "case_id", "repeat"))
    folds = pin(SP.inner_validation_split(folds, k, seed))
    folds = pin(SP.stratified_split(folds, presets.EARLY_STOP_FRACTION, purpose="early_stop",
                                    group_cols=["repeat", "fold", "inner"], out_col="_part")
                .withColumn("watched", F.col("_part") == "holdout").drop("_part"))
    test = folds.withColumn("role", F.lit("test"))
    train = SP.training_rows(folds, k).withColumn("role", F.lit("train"))
    both = test.unionByName(train)
    return both.withColumn("task", (F.col("repeat") * k + F.col("fold")).cast("int"))


def counted_cases(train: DataFrame) -> DataFrame:
    """Training rows of :func:`cv_rows` with alike cases as one row, and their
    number ``cases``. They agree in markers, outcome and use, and nearly in the numeric
    value, whose mean is kept. However many cases there are, a fold has a
    bounded number of such rows."""
    value = F.when(~F.isnan(FE.NUMERIC), F.col(FE.NUMERIC))
    level = F.when(value.isNotNull(), double_bucket(value, NUMERIC_BITS))
    return train.groupBy("task", "repeat", "fold", "inner", "watched", L.TARGET, *L.MARKERS, level.alias("_level")) \
        .agg(F.avg(value).alias(FE.NUMERIC), F.count(F.lit(1)).alias("cases")).drop("_level")


def _fold_statistics(train: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Preprocessing statistics and balanced class weights per (repeat, fold)."""
    groups = ["repeat", "fold"]
    return pin(FE.fit_statistics(train, groups)), pin(P.class_weights(train, L.TARGET, groups).select(
        *groups, F.col("label").alias(L.TARGET), F.col("weight").alias("balanced")))


def _cv_fit_scores(counted: DataFrame, scoring: DataFrame, fitted: tuple[DataFrame, DataFrame], row: Row,
                   tasks: list[int]) -> DataFrame:
    """Fit ``row`` once per task on the ``counted`` cases; score the ``scoring``
    rows of the same task. The models of all tasks are fitted together."""
    stats, weights = fitted
    interactions = row.feature_set == "onehot_interactions"
    numeric = None if interactions else FE.NUMERIC
    width = model_jobs.feature_width(stats, numeric is not None, interactions)

    def features(df: DataFrame) -> DataFrame:
        base = FE.interaction_features(df) if interactions else df
        return FE.assemble(base, stats, ["repeat", "fold"], numeric=numeric, interactions=interactions) \
            .withColumn("label", F.col(L.TARGET).cast("int"))

    scoring = features(scoring)
    train = features(counted).join(F.broadcast(weights), ["repeat", "fold", L.TARGET]) \
        .withColumn("weight", F.col("balanced") if row.balanced_weights else F.lit(1.0))
    if row.family == "mlp":
        # The networks train side by side, so none has to be dealt to several shards.
        cfg = replace(presets.network_config(row), shards=1)
        train = train.withColumn("monitor", F.col("watched") & F.lit(cfg.monitor == "val_accuracy"))
        trained = mlp.train(train, cfg, width, tasks=tasks, task_col="task", weight_col="weight",
                            monitor_col="monitor", count_col="cases")
        return scoring.withColumn("score", mlp.score_by_task(trained.params, "features", "task"))
    if row.family == "logistic":
        fits = logistic.fit_all(train.withColumn("weight", F.col("weight") * F.col("cases")), tasks, width, C=row.l2 or 1.0)
        return scoring.withColumn("score", logistic.score_column(fits, task="task"))
    return trees.fit_and_score_all(train, scoring, n_trees=row.n_trees or 200, max_depth=row.max_depth or 3,
                                   learning_rate=row.learning_rate or 0.05, count_col="cases")


def cross_validation_scores(cases: DataFrame, configs: list[Row], k: int = 5, repeats: int = 5,
                            seed: int = SP.SEED) -> tuple[DataFrame, DataFrame]:
    """Out-of-fold scores of every configuration, and per-fold thresholds of
    the configurations that tune one. Preprocessing, class weights and models
    are refitted on the training folds of each (repeat, fold).

    Distinct fits are independent, so they are submitted concurrently from a
    small thread pool; the total time approaches that of the slowest fit.
    """
    rows = cv_rows(cases.select("case_id", L.TARGET, *L.MARKERS, FE.NUMERIC), k, repeats, seed)
    train, test = rows.where("role = 'train'"), rows.where("role = 'test'")
    tasks = list(range(k * repeats))
    groups = list(_by_signature(configs).values())
    counted, fitted = pin(counted_cases(train)), _fold_statistics(train)
    if any(r.tuned_threshold for r in configs):
        fitted_inside = _fold_statistics(train.where("inner = 'fit'"))

    def nested_thresholds(row: Row) -> DataFrame:
        """Per (repeat, fold): fit on the inner 80 % of the training rows, tune
        the threshold by F1 on the inner 20 %."""
        scored = _cv_fit_scores(counted.where("inner = 'fit'"), train.where("inner = 'tune'"), fitted_inside, row, tasks)
        counts = M.score_counts(scored, ["repeat", "fold"])
        return M.tune_threshold(counts, ["repeat", "fold"], "f1").select(
            "repeat", "fold", F.col("threshold").alias("_t"))

    def run_group(group: list[Row]) -> tuple[list[DataFrame], list[DataFrame]]:
        first = group[0]
        log.info("cross-validating %s", [r.name for r in group])
        scored = pin(_cv_fit_scores(counted, test, fitted, first, tasks).select(
            "repeat", "fold", "case_id", "label", "score"))
        score_parts, threshold_parts = [], []
        nested = None
        for row in group:
            score_parts.append(scored.withColumn("model", F.lit(row.name)))
            if row.tuned_threshold:
                if nested is None:
                    nested = pin(nested_thresholds(first))
                threshold_parts.append(nested.withColumn("model", F.lit(row.name)))
        return score_parts, threshold_parts

    with ThreadPoolExecutor(max_workers=max(1, min(GROUP_THREADS, len(groups)))) as pool:
        results = list(pool.map(run_group, groups))
    score_parts = [p for sp, _ in results for p in sp]
    threshold_parts = [p for _, tp in results for p in tp]
    scores = score_parts[0]
    for p in score_parts[1:]:
        scores = scores.unionByName(p)
    thresholds = None
    for p in threshold_parts:
        thresholds = p if thresholds is None else thresholds.unionByName(p)
    return scores, thresholds


def cv_fold_metrics(scores: DataFrame, thresholds: DataFrame | None) -> DataFrame:
    """Long fold metrics (model, repeat, fold, metric, value); tuned
    configurations are scored at their fold's tuned threshold."""
    grp = ["model", "repeat", "fold"]
    counts = M.score_counts(scores, grp)
    if thresholds is not None:
        counts = counts.join(thresholds, grp, "left")
    else:
        counts = counts.withColumn("_t", F.lit(None).cast("double"))
    counts = counts.withColumn("threshold", F.coalesce(F.col("_t"), F.lit(0.5))).drop("_t")
    block = M.metric_block(counts, grp + ["threshold"], F.col("threshold")).drop("threshold", "n")
    return M.metrics_long(block.select(*grp, *M.METRIC_NAMES), grp)


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 x 5 repeated stratified cross-validation of every configuration
    without dropout, five test metrics per model, repeat and fold."""
    cases = P.distinct_cases(tables.cohort_cases(spark, data_dir))
    configs = load_configs(spark, data_dir, with_dropout=False)
    scores, thresholds = cross_validation_scores(cases, configs)
    return cv_fold_metrics(scores, thresholds)


def model_scores_from_cv(spark: SparkSession, data_dir: str, configs: list[Row] | None = None,
                         k: int = 5, repeats: int = 5) -> DataFrame:
    """Out-of-fold scores of every configuration without dropout, or of
    ``configs``. They are written as the ``model_scores`` table of a new data
    folder, on which the evaluation jobs can run."""
    return tables.model_scores(spark, _write_cv_scores(spark, data_dir, configs, k, repeats))


def _write_cv_scores(spark: SparkSession, data_dir: str, configs: list[Row] | None, k: int, repeats: int) -> str:
    """Write the scores; returns the new data folder."""
    cases = P.distinct_cases(tables.cohort_cases(spark, data_dir))
    # Tuned thresholds do not change scores.
    untuned = [Row(**(r.asDict() | {"tuned_threshold": False}))
               for r in configs or load_configs(spark, data_dir, with_dropout=False)]
    scores, _ = cross_validation_scores(cases, untuned, k, repeats)
    folder = new_run_path(spark, "cv_scores")
    sinks.write_parquet(scores.select(
        F.monotonically_increasing_id().alias("score_id"), "model", "repeat", "fold", F.lit("cv").alias("split"),
        "case_id", "label", "score", F.current_timestamp().alias("scored_at")), tables.table_path(folder, "model_scores"))
    return folder


def fold_metrics_of_trained(spark: SparkSession, data_dir: str, configs: list[Row] | None = None,
                            k: int = 5, repeats: int = 5) -> DataFrame:
    """Cross-validated metrics of models trained here beside those of the logged
    scores, all at threshold 0.5. The metrics per fold are also written."""
    path = new_run_path(spark, "trained_fold_metrics")
    sinks.write_parquet(eval_jobs.fold_metrics(spark, _write_cv_scores(spark, data_dir, configs, k, repeats)), path)
    trained, logged = (
        S.cv_summary(folds).select("model", "metric", *(F.col(c).alias(f"{side}_{c}") for c in ("n", "mean", "std")))
        for side, folds in (("trained", spark.read.parquet(path)), ("logged", eval_jobs.fold_metrics(spark, data_dir))))
    return trained.join(logged, ["model", "metric"], "full") \
        .fillna(0, ["trained_n", "logged_n"]).withColumn("difference", F.col("trained_mean") - F.col("logged_mean"))


def nested_threshold_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validation of the threshold-tuning configurations: per fold,
    fit on an inner 80 %, tune on the inner 20 %, apply that threshold to the
    outer refit's test-fold scores. Fold metrics plus the thresholds used."""
    cases = P.distinct_cases(tables.cohort_cases(spark, data_dir))
    configs = [r for r in load_configs(spark, data_dir, with_dropout=False) if r.tuned_threshold]
    scores, thresholds = cross_validation_scores(cases, configs)
    metrics = cv_fold_metrics(scores, thresholds)
    return metrics.join(thresholds.withColumnRenamed("_t", "threshold"),
                        ["model", "repeat", "fold"], "left")


# ------------------------------------------------------ results document

_CV_STRUCT = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("metric", T.StringType()),
    T.StructField("n", T.LongType()), T.StructField("mean", T.DoubleType()),
    T.StructField("std", T.DoubleType()), T.StructField("ci_low", T.DoubleType()),
    T.StructField("ci_high", T.DoubleType())])
_HOLDOUT_STRUCT = T.StructType([
    T.StructField("model", T.StringType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()), T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()), T.StructField("roc_auc", T.DoubleType())])


def results_document_of(cases: DataFrame, cv: DataFrame, holdout: DataFrame) -> DataFrame:
    """One row nesting the study summary.

    ``cases``: distinct case rows; ``cv``: a cv_summary table; ``holdout``:
    test metrics per model (model, accuracy, precision, recall, f1, roc_auc).
    Every part becomes rows of one long table, folded by a single global
    aggregation (no joins between the parts).
    """
    null_struct_cv = F.lit(None).cast(_CV_STRUCT)
    null_struct_ho = F.lit(None).cast(_HOLDOUT_STRUCT)

    def entry(part: str, key, value) -> list:
        return [F.lit(part).alias("part"), key.cast("string").alias("key"),
                value.cast("bigint").alias("value")]

    shape = P.table_shape(cases)
    parts = [
        shape.select(*entry("n_rows", F.lit(None), F.col("n_rows")), null_struct_cv.alias("cv"),
                     null_struct_ho.alias("holdout")),
        shape.select(*entry("n_columns", F.lit(None), F.col("n_columns")),
                     null_struct_cv.alias("cv"), null_struct_ho.alias("holdout")),
        P.class_counts(cases).select(*entry("class", F.col("label"), F.col("n")),
                                     null_struct_cv.alias("cv"), null_struct_ho.alias("holdout")),
        P.null_counts(cases).select(*entry("null", F.col("column"), F.col("n_missing")),
                                    null_struct_cv.alias("cv"), null_struct_ho.alias("holdout")),
        SP.split_sizes(cases).select(*entry("split", F.col("split"), F.col("n")),
                                     null_struct_cv.alias("cv"), null_struct_ho.alias("holdout")),
        cv.select(*entry("cv", F.lit(None), F.lit(None)),
                  F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in _CV_STRUCT]).alias("cv"),
                  null_struct_ho.alias("holdout")),
        holdout.select(*entry("holdout", F.lit(None), F.lit(None)), null_struct_cv.alias("cv"),
                       F.struct(*[F.col(f.name).cast(f.dataType).alias(f.name)
                                  for f in _HOLDOUT_STRUCT]).alias("holdout")),
    ]
    long = parts[0]
    for p in parts[1:]:
        long = long.unionByName(p)

    def pairs(part: str):
        return F.map_from_entries(F.collect_list(
            F.when(F.col("part") == part, F.struct(F.col("key"), F.col("value")))))

    return long.agg(
        F.max(F.when(F.col("part") == "n_rows", F.col("value"))).alias("n_rows"),
        F.max(F.when(F.col("part") == "n_columns", F.col("value"))).cast("int").alias("n_columns"),
        pairs("class").alias("class_counts"),
        pairs("null").alias("null_counts"),
        pairs("split").alias("split_sizes"),
        F.array_sort(F.collect_list(F.col("cv"))).alias("cv"),
        F.array_sort(F.collect_list(F.col("holdout"))).alias("holdout"))


def results_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """The study summary from logged scores, saved as one nested JSON
    document and returned as one row."""
    cases = P.distinct_cases(tables.cohort_cases(spark, data_dir))
    cv = eval_jobs.cv_summary(spark, data_dir)
    holdout = eval_jobs.holdout_test_metrics(spark, data_dir).select(
        "model", *M.METRIC_NAMES)
    doc = results_document_of(cases, cv, holdout)
    path = new_run_path(spark, "results_document")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)


def full_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole study: load or build the merged case table from the label
    shards (logging its profile), then on the delivered case table: add
    interactions, profile, split, fit and tune every configuration, run the
    repeated cross-validation and save the results document."""
    built = cohort_jobs.load_or_build_cohort(spark, data_dir)
    log.info("case table built from label shards: %s rows", built.count())
    cases = P.distinct_cases(tables.cohort_cases(spark, data_dir))
    log.info("profile: %s", P.null_counts(FE.interaction_features(cases)).collect())
    split = model_jobs.split_cases(spark, data_dir)
    configs = load_configs(spark, data_dir)
    holdout = holdout_metrics(holdout_scores(split, configs), configs)
    test = holdout.where(F.col("split") == "test").select("model", *M.METRIC_NAMES)
    cv_configs = [r for r in configs if not r.dropout]
    scores, thresholds = cross_validation_scores(cases, cv_configs)
    cv = S.cv_summary(cv_fold_metrics(scores, thresholds)).select(
        "model", "metric", "n", "mean", "std", "ci_low", "ci_high")
    doc = results_document_of(cases, cv, test)
    path = new_run_path(spark, "full_study")
    doc.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(doc.schema).json(path)
