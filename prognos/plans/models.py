"""Model jobs: fit on the training split, score every case.

Cases are the distinct rows of ``cohort_cases``, split 70/15/15 as
``train_val_test_split``. Preprocessing statistics and class weights are
fitted on training rows only and applied unchanged to all rows.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.models import logistic, mlp, presets, trees
from prognos.models.mlp import NetworkConfig
from prognos.operators import features as FE
from prognos.operators import metrics as M
from prognos.operators import splits as SP
from prognos.operators.profile import class_weights, distinct_cases
from prognos.session import new_run_path, pin, spread
from prognos.sources import tables


def split_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cases with their ``split``, checkpointed because every model
    job reads it several times."""
    cases = pin(spread(distinct_cases(tables.cohort_cases(spark, data_dir)), "case_id"))
    return pin(SP.train_val_test_split(cases))


def feature_width(stats: DataFrame, numeric: int, interactions: bool, markers: list[str] | None = None) -> int:
    """Length of the longest feature vector implied by fitted statistics (one
    row per fit; folds may see different categories), with ``numeric`` numbers."""
    first, *others = markers or L.MARKERS
    total = sum((F.size(f"{m}_vocab") for m in others), F.size(f"{first}_vocab"))
    widest = stats.agg(F.max(total).alias("w")).first().w or 0
    return int(numeric) + int(widest) + (len(FE.INTERACTION_NAMES) if interactions else 0)


def prepared_features(split: DataFrame, numeric: bool = True, interactions: bool = False,
                      fit_filter=None) -> tuple[DataFrame, int]:
    """Features for every row, with statistics fitted on ``fit_filter`` rows
    (default: the training split). Returns the frame and the feature width."""
    fit_filter = fit_filter if fit_filter is not None else (F.col("split") == "train")
    base = FE.interaction_features(split) if interactions else split
    stats = FE.fit_statistics(base.where(fit_filter), numeric=FE.NUMERIC if numeric else None)
    stats = stats.persist(StorageLevel.MEMORY_AND_DISK)
    width = feature_width(stats, numeric, interactions)
    feats = FE.assemble(base, stats, numeric=FE.NUMERIC if numeric else None,
                        interactions=interactions)
    return pin(feats.withColumn("label", F.col(L.TARGET).cast("int"))), width


def with_balanced_weights(df: DataFrame, fit_filter, label_col: str = "label",
                          out_col: str = "weight") -> DataFrame:
    """Add the balanced class weight of each row's label, fitted on the
    ``fit_filter`` rows (a two-row table, broadcast)."""
    w = class_weights(df.where(fit_filter), label_col).select(
        F.col("label").alias("_wl"), F.col("weight").alias(out_col))
    return df.join(F.broadcast(w), F.col(label_col) == F.col("_wl"), "left").drop("_wl")


def fit_balanced_logistic(feats: DataFrame, width: int, fit_filter=None, C: float = 1.0) -> dict:
    """Class-balanced logistic regression fitted on the ``fit_filter`` rows
    (default: all). Returns the one fit as {0: intercept and coefficients}."""
    train = with_balanced_weights(feats, F.lit(True) if fit_filter is None else fit_filter)
    train = train if fit_filter is None else train.where(fit_filter)
    return logistic.fit_all(train.withColumn("task", F.lit(0)), [0], width, C)


def balanced_logistic_scores(fitting: DataFrame, scoring: DataFrame, numeric: str | list[str] | None = FE.NUMERIC,
                             markers: list[str] | None = None, C: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Many balanced logistic regressions at once, applied to other rows.

    Both frames name in ``task`` the fit that a row belongs to; preprocessing,
    class weights and coefficients come from the task's ``fitting`` rows alone.
    Returns ``scoring`` with ``score``, and the statistics of every fit, in which
    ``weight_0`` or ``weight_1`` is null if the fit lacked that class.
    """
    stats = pin(FE.fit_statistics(fitting, ["task"], markers, numeric, label_col=L.TARGET))
    width = feature_width(stats, len(FE.numeric_columns(numeric)), False, markers)
    weights = stats.select("task", F.col("weight_0").alias("_w0"), F.col("weight_1").alias("_w1"))
    label = F.col(L.TARGET).cast("int")
    train, rest = (FE.assemble(rows, stats, ["task"], numeric, markers=markers) for rows in (fitting, scoring))
    train = FE.apply_statistics(train, weights, ["task"]).select(
        "task", "features", label.alias("label"),
        F.when(label == 1, F.col("_w1")).otherwise(F.col("_w0")).alias("weight"))
    tasks = [r.task for r in stats.select("task").collect()]
    if not tasks:
        return scoring.withColumn("score", F.lit(None).cast("double")), stats
    fits = logistic.fit_all(train, tasks, width, C)
    return rest.withColumn("score", logistic.score_column(fits, task="task")).drop("features"), stats


def logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    """Class-balanced, L2-penalised logistic regression fitted on all
    distinct cases (features and weights fitted on the same rows); the fitted
    probability of class 1 for every case."""
    cases = distinct_cases(tables.cohort_cases(spark, data_dir)).withColumn("split", F.lit("all"))
    feats, width = prepared_features(cases, fit_filter=F.lit(True))
    return feats.select("case_id", logistic.score_column(fit_balanced_logistic(feats, width, C=C)).alias("score"))


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit preprocessing and balanced logistic regression on the training
    split, then apply both to every case: the probability of class 1."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    fits = fit_balanced_logistic(feats, width, F.col("split") == "train")
    return feats.select("case_id", "split", logistic.score_column(fits).alias("score"))


def boosted_tree_scores(feats: DataFrame, n_trees: int = 200, max_depth: int = 3,
                        learning_rate: float = 0.05) -> DataFrame:
    """``feats`` with the ``score`` of boosted trees fitted on the training split."""
    rows = feats.withColumn("task", F.lit(0))
    return trees.fit_and_score_all(rows.where(F.col("split") == "train"), rows, n_trees, max_depth,
                                   learning_rate).drop("task")


def gradient_boosted_trees(spark: SparkSession, data_dir: str, n_trees: int = 200,
                           max_depth: int = 3, learning_rate: float = 0.05) -> DataFrame:
    """Boosted trees (log-loss, unweighted) fitted on the training split."""
    feats, _ = prepared_features(split_cases(spark, data_dir))
    return boosted_tree_scores(feats, n_trees, max_depth, learning_rate).select("case_id", "split", "score")


def _monitor_rows(feats: DataFrame, cfg: NetworkConfig) -> DataFrame:
    """Training rows, and rows that only measure each epoch, flagged
    ``monitor``: 15 % of the training rows (stratified) for accuracy-based
    stopping, else the validation split."""
    if cfg.monitor == "val_accuracy":
        held = SP.stratified_split(feats.where(F.col("split") == "train"), presets.EARLY_STOP_FRACTION,
                                   purpose="early_stop", label_col="label", out_col="_part")
        return held.withColumn("monitor", F.col("_part") == "holdout").drop("_part")
    return feats.where(F.col("split").isin("train", "validation")) \
        .withColumn("monitor", F.col("split") == "validation")


def fit_network(feats: DataFrame, width: int, cfg: NetworkConfig, weighted: bool = False,
                names: dict[int, str] | None = None) -> mlp.TrainedNetworks:
    """Train one network on the training split of ``feats``."""
    rows = _monitor_rows(feats, cfg)
    if weighted:
        rows = with_balanced_weights(rows, F.col("split") == "train")
    return mlp.train(rows, cfg, width, weight_col="weight" if weighted else None,
                     monitor_col="monitor")


def _score_all(feats: DataFrame, trained: mlp.TrainedNetworks, task: int = 0) -> DataFrame:
    return feats.withColumn("score", mlp.score_column(trained.params[task], "features")) \
        .select("case_id", "split", "score")


def mlp_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Network with one hidden layer of 16, trained on the training split."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    return _score_all(feats, fit_network(feats, width, presets.BASELINE))


def mlp_l2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layers 32 and 16, L2 1e-2, early stopping on held-aside accuracy."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    return _score_all(feats, fit_network(feats, width, presets.DEEP_L2))


def mlp_class_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deeper L2 network with balanced class weights from training rows."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    return _score_all(feats, fit_network(feats, width, presets.DEEP_L2, weighted=True))


def mlp_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class-weighted deeper network on one-hot markers plus the five
    interaction columns (no numeric block)."""
    feats, width = prepared_features(split_cases(spark, data_dir), numeric=False, interactions=True)
    return _score_all(feats, fit_network(feats, width, presets.DEEP_L2, weighted=True))


def dropout_networks(feats: DataFrame, width: int, cfg: NetworkConfig = presets.DROPOUT
                     ) -> mlp.TrainedNetworks:
    """The dropout network trained twice in one stage: task 0 unweighted,
    task 1 with balanced class weights from the training rows."""
    rows = _monitor_rows(feats, cfg)
    rows = with_balanced_weights(rows, F.col("split") == "train", out_col="_bw")
    both = rows.withColumn("task", F.explode(F.array(F.lit(0), F.lit(1)))) \
        .withColumn("weight", F.when(F.col("task") == 1, F.col("_bw")).otherwise(F.lit(1.0)))
    return mlp.train(both, cfg, width, tasks=[0, 1], weight_col="weight",
                     monitor_col="monitor", task_col="task")


def mlp_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropout network, unweighted and class-weighted, stopping on
    validation loss; one row per case and variant."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    trained = dropout_networks(feats, width)
    out = None
    for task, weighted in ((0, False), (1, True)):
        part = feats.select("case_id", F.lit(weighted).alias("weighted"), "split",
                            mlp.score_column(trained.params[task], "features").alias("score"))
        out = part if out is None else out.unionByName(part)
    return out


def _history_rows(spark: SparkSession, trained: mlp.TrainedNetworks, names: dict[int, str]) -> DataFrame:
    return mlp.history_frame(spark, trained, names)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training and validation loss per epoch, and epochs run, for the
    baseline, the deeper L2 network and its class-weighted variant."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    frames = []
    for name, cfg, weighted in (("net16", presets.BASELINE, False),
                                ("net32_16_l2", presets.DEEP_L2, False),
                                ("net32_16_l2_bal", presets.DEEP_L2, True)):
        trained = fit_network(feats, width, cfg, weighted)
        frames.append(_history_rows(spark, trained, {0: name}))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select("model", "epoch", "loss", "val_loss", "val_accuracy", "epochs_run")


def baseline_loss_curve(spark: SparkSession, data_dir: str, epochs: int = presets.PLAIN.max_epochs) -> DataFrame:
    """Training and validation loss per epoch of the plain network, which runs
    all its epochs. Its metrics and confusion counts on the test split at
    threshold 0.5 are saved as JSON."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    trained = fit_network(feats, width, replace(presets.PLAIN, max_epochs=epochs))
    test = feats.where("split = 'test'").select(
        "split", "label", mlp.score_column(trained.params[0], "features").alias("score"))
    counts = pin(M.score_counts(test, ["split"]))
    M.metric_block(counts, ["split"]).join(M.confusion(counts, ["split"]), "split") \
        .coalesce(1).write.json(new_run_path(spark, "plain_network"))
    return _history_rows(spark, trained, {}).select("epoch", "loss", "val_loss")


def epoch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per epoch of the two dropout networks: training loss, accuracy,
    precision, recall and the 200-threshold AUC, gathered in the same pass
    as the loss, plus the validation loss."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    trained = dropout_networks(feats, width)
    hist = _history_rows(spark, trained, {0: "net32_16_drop", 1: "net32_16_drop_bal"})
    return hist.select("model", "epoch", "loss", "accuracy", "precision", "recall",
                       "auc_200", "val_loss")


def early_stopping(spark: SparkSession, data_dir: str) -> DataFrame:
    """How early stopping ended each stopping network: epochs run, the best
    epoch of the monitored quantity and its value (best weights restored)."""
    feats, width = prepared_features(split_cases(spark, data_dir))
    runs = [("net32_16_l2", fit_network(feats, width, presets.DEEP_L2), 0),
            ("net32_16_drop", dropout_networks(feats, width), 0)]
    frames = []
    for name, trained, task in runs:
        cfg = trained.config
        hist = _history_rows(spark, trained, {task: name}).where(F.col("task") == task)
        value = F.col("val_accuracy") if cfg.monitor == "val_accuracy" else F.col("val_loss")
        order = F.struct(-value, F.col("epoch")) if cfg.monitor == "val_accuracy" else \
            F.struct(value, F.col("epoch"))
        frames.append(hist.groupBy("model").agg(
            F.lit(cfg.monitor).alias("monitor"), F.lit(cfg.patience).alias("patience"),
            F.max("epochs_run").alias("epochs_run"),
            F.min_by("epoch", order).alias("best_epoch"),
            F.min_by(value, order).alias("best_value"),
            F.lit(cfg.max_epochs).alias("max_epochs")))
    return frames[0].unionByName(frames[1]).withColumn(
        "stopped_early", F.col("epochs_run") < F.col("max_epochs"))
