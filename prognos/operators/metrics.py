"""Evaluation of scored rows, grouped, in as few passes as possible.

Every metric starts from the score counts table ``(group..., score, pos,
neg)``: one row per group and distinct score, built by one map-side combined
aggregation. Ties in score are handled there once, and the table is as small
as the number of distinct scores, so the curve and AUC steps that follow never
touch row-level data.

Running sums over scores (for AUC and the precision-recall curve) must not put
a whole group into one task, so scores are cut into a fixed grid of buckets
(monotone in score): per-bucket totals are prefix-summed in a table of at most
``groups x buckets`` rows, and the running sum inside a bucket is a window
over ``(group, bucket)``. The result is exact; the buckets only spread work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions.ratios import ratio_or_zero

# Groups of the logged scores: one evaluation per model, split, repeat and fold.
SCORE_GROUP = ["model", "split", "repeat", "fold"]

# Metric names of the five-metric block, in report order.
METRIC_NAMES = ["accuracy", "precision", "recall", "f1", "roc_auc"]

DEFAULT_BUCKETS = 1024

# Bins of the approximate AUC. Pairs within one bin count one half, which in a
# small group shifts the result noticeably unless bins are narrow.
AUC_BINS = 10_000


def join_on_groups(left: DataFrame, right: DataFrame, cols: list[str],
                   how: str = "inner") -> DataFrame:
    """Join on group columns where null matches null (null repeat and fold
    are a group value of their own)."""
    if not cols:
        raise ValueError("join_on_groups needs at least one group column")
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_r_{c}"))
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])


# Columns of logged scores the evaluation jobs read.
SCORE_COLUMNS = ["score_id", "model", "repeat", "fold", "split", "case_id", "label", "score"]


def distinct_scores(scores: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per logged score: rows equal in ``score_id`` are copies. Only
    the needed columns are read, and copies are removed by key (measured
    faster than a ``distinct`` over all columns)."""
    return scores.select(*(columns or SCORE_COLUMNS)).dropDuplicates(["score_id"])


def score_counts(scored: DataFrame, group_cols: list[str], label_col: str = "label",
                 score_col: str = "score") -> DataFrame:
    """``(group..., score, pos, neg)``; rows with a null score are left out."""
    return (scored.where(F.col(score_col).isNotNull())
            .groupBy(*group_cols, F.col(score_col).alias("score"))
            .agg(F.count_if(F.col(label_col) == 1).cast("bigint").alias("pos"),
                 F.count_if(F.col(label_col) != 1).cast("bigint").alias("neg")))


def _bucket(score: Column, buckets: int) -> Column:
    b = F.floor(score * F.lit(float(buckets)))
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1)).cast("int")


def with_running_counts(counts: DataFrame, group_cols: list[str],
                        buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``pos_below``/``neg_below`` (rows of the group with a strictly lower
    score) and the group totals ``P``/``N`` to a score counts table."""
    counted = counts.withColumn("_b", _bucket(F.col("score"), buckets))
    per_bucket = (counted.groupBy(*group_cols, "_b")
                  .agg(F.sum("pos").alias("_bpos"), F.sum("neg").alias("_bneg")))
    gw = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    ow = gw.orderBy("_b")
    prefix = per_bucket.select(
        *group_cols, "_b",
        (F.sum("_bpos").over(ow) - F.col("_bpos")).alias("_ppos"),
        (F.sum("_bneg").over(ow) - F.col("_bneg")).alias("_pneg"),
        F.sum("_bpos").over(gw).alias("P"),
        F.sum("_bneg").over(gw).alias("N"))
    inner = (Window.partitionBy(*group_cols, "_b").orderBy("score")
             .rowsBetween(Window.unboundedPreceding, -1))
    local = counted.withColumns({
        "_lpos": F.coalesce(F.sum("pos").over(inner), F.lit(0)),
        "_lneg": F.coalesce(F.sum("neg").over(inner), F.lit(0)),
    })
    joined = join_on_groups(local, prefix, group_cols + ["_b"]) if group_cols else \
        local.join(prefix, "_b")
    return (joined
            .withColumn("pos_below", (F.col("_ppos") + F.col("_lpos")).cast("bigint"))
            .withColumn("neg_below", (F.col("_pneg") + F.col("_lneg")).cast("bigint"))
            .withColumn("P", F.col("P").cast("bigint"))
            .withColumn("N", F.col("N").cast("bigint"))
            .drop("_b", "_ppos", "_pneg", "_lpos", "_lneg"))


def roc_auc(counts: DataFrame, group_cols: list[str], buckets: int = DEFAULT_BUCKETS,
            out_col: str = "auc") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half; null when the
    group lacks a class."""
    run = with_running_counts(counts, group_cols, buckets)
    part = (run.groupBy(*group_cols)
            .agg(F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * 0.5)).alias("_u"),
                 F.first("P").alias("P"), F.first("N").alias("N")))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_u") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return part.select(*group_cols, auc.alias(out_col))


def confusion(counts: DataFrame, group_cols: list[str], threshold: float | Column = 0.5) -> DataFrame:
    """tn, fp, fn, tp per group when ``score >= threshold`` predicts 1.

    ``threshold`` may be a column (a per-group threshold joined beforehand).
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    hit = F.col("score") >= t
    return (counts.groupBy(*group_cols)
            .agg(F.sum(F.when(~hit, F.col("neg")).otherwise(0)).cast("bigint").alias("tn"),
                 F.sum(F.when(hit, F.col("neg")).otherwise(0)).cast("bigint").alias("fp"),
                 F.sum(F.when(~hit, F.col("pos")).otherwise(0)).cast("bigint").alias("fn"),
                 F.sum(F.when(hit, F.col("pos")).otherwise(0)).cast("bigint").alias("tp")))


def rates_from_confusion(cm: DataFrame) -> DataFrame:
    """Add n, accuracy, precision, recall and f1 (0 when undefined)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return cm.withColumns({
        "n": (tp + fp + fn + tn).cast("bigint"),
        "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
    })


def metric_block(counts: DataFrame, group_cols: list[str], threshold: float | Column = 0.5,
                 buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """n, accuracy, precision, recall, f1 and exact roc_auc per group."""
    if not group_cols:
        block = metric_block(counts.withColumn("_all", F.lit(0)), ["_all"], threshold, buckets)
        return block.drop("_all")
    rates = rates_from_confusion(confusion(counts, group_cols, threshold))
    auc = roc_auc(counts, group_cols, buckets, "roc_auc")
    joined = join_on_groups(rates, auc, group_cols, "left")
    return joined.select(*group_cols, "n", *METRIC_NAMES)


def metrics_long(block: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group and metric name: ``metric``, ``value``."""
    return block.unpivot(group_cols, METRIC_NAMES, "metric", "value")


def classification_report(cm: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per class ('0', '1'), then 'macro avg' and 'weighted avg': precision,
    recall, f1 and support, each ratio 0 when undefined."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def f1(p: Column, r: Column) -> Column:
        return ratio_or_zero(2 * p * r, p + r)

    p1, r1 = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    p0, r0 = ratio_or_zero(tn, tn + fn), ratio_or_zero(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    base = cm.withColumns({"_p1": p1, "_r1": r1, "_p0": p0, "_r0": r0,
                           "_s1": s1.cast("bigint"), "_s0": s0.cast("bigint")})
    base = base.withColumns({"_f1": f1(F.col("_p1"), F.col("_r1")),
                             "_f0": f1(F.col("_p0"), F.col("_r0"))})
    n = F.col("_s0") + F.col("_s1")

    def weighted(a: str, b: str) -> Column:
        return ratio_or_zero(F.col(a) * F.col("_s0") + F.col(b) * F.col("_s1"), n)

    def entry(name: str, p: Column, r: Column, f: Column, support: Column) -> Column:
        return F.struct(F.lit(name).alias("entry"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        support.cast("bigint").alias("support"))

    entries = F.array(
        entry("0", F.col("_p0"), F.col("_r0"), F.col("_f0"), F.col("_s0")),
        entry("1", F.col("_p1"), F.col("_r1"), F.col("_f1"), F.col("_s1")),
        entry("macro avg", (F.col("_p0") + F.col("_p1")) / 2, (F.col("_r0") + F.col("_r1")) / 2,
              (F.col("_f0") + F.col("_f1")) / 2, n),
        entry("weighted avg", weighted("_p0", "_p1"), weighted("_r0", "_r1"),
              weighted("_f0", "_f1"), n),
    )
    return base.select(*group_cols, F.inline(entries))


def pr_curve(counts: DataFrame, group_cols: list[str],
             buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Precision and recall of ``score >= s`` at every distinct score ``s``,
    plus one end row per group (null threshold, precision 1, recall 0)."""
    run = with_running_counts(counts, group_cols, buckets)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    points = run.select(
        *group_cols, F.col("score").alias("threshold"),
        tp.cast("bigint").alias("tp"), fp.cast("bigint").alias("fp"),
        (tp / (tp + fp)).cast("double").alias("precision"),
        F.when(F.col("P") > 0, tp / F.col("P")).otherwise(F.lit(1.0)).cast("double").alias("recall"))
    ends = counts.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"),
        F.lit(0).cast("bigint").alias("tp"), F.lit(0).cast("bigint").alias("fp"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def tune_threshold(counts: DataFrame, group_cols: list[str], criterion: str = "f1",
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, the threshold (a distinct score, as on the precision-recall
    curve without its end row) with the best criterion; the lowest threshold
    wins ties.

    ``"f1"`` maximises F1, computed as the exact ratio of counts
    2tp / (2tp + fp + fn) so true ties stay ties. ``"youden"`` maximises
    recall + precision - 1, a stand-in that is not the true Youden J (which
    uses specificity). Any other name is an error.
    """
    if criterion not in ("f1", "youden"):
        raise ValueError(f"unknown tuning criterion: {criterion!r}")
    run = with_running_counts(counts, group_cols, buckets)
    tp = F.col("P") - F.col("pos_below")
    fp = F.col("N") - F.col("neg_below")
    fn = F.col("pos_below")
    if criterion == "f1":
        value = ratio_or_zero(2 * tp, 2 * tp + fp + fn)
        name = "f1"
    else:
        recall = F.when(F.col("P") > 0, tp / F.col("P")).otherwise(F.lit(1.0))
        value = recall + tp / (tp + fp) - F.lit(1.0)
        name = "j"
    scored = run.select(*group_cols, F.col("score").alias("threshold"),
                        value.cast("double").alias(name))
    best = (scored.groupBy(*group_cols)
            .agg(F.min_by(F.struct(F.col("threshold"), F.col(name)),
                          F.struct(-F.col(name), F.col("threshold"))).alias("_best")))
    return best.select(*group_cols, F.col("_best.threshold").alias("threshold"),
                       F.col(f"_best.{name}").alias(name))


def nearest_operating_point(curve: DataFrame, group_cols: list[str],
                            target: float = 0.5) -> DataFrame:
    """Per group, the curve point whose threshold is closest to ``target``;
    the lower threshold wins ties. The end row is excluded."""
    points = curve.where(F.col("threshold").isNotNull())
    dist = F.abs(F.col("threshold") - F.lit(float(target)))
    best = (points.groupBy(*group_cols)
            .agg(F.min_by(F.struct("threshold", "precision", "recall"),
                          F.struct(dist, F.col("threshold"))).alias("_p")))
    return best.select(*group_cols, "_p.threshold", "_p.precision", "_p.recall")


def binned_auc(scored: DataFrame, group_cols: list[str], bins: int = AUC_BINS,
               label_col: str = "label", score_col: str = "score") -> DataFrame:
    """Approximate ROC AUC from a histogram of ``bins`` equal-width score bins
    on [0, 1], built in one aggregation pass; pairs in the same bin count one
    half. Null for groups lacking a class."""
    hist = (scored.where(F.col(score_col).isNotNull())
            .groupBy(*group_cols, _bucket(F.col(score_col), bins).alias("_b"))
            .agg(F.count_if(F.col(label_col) == 1).alias("pos"),
                 F.count_if(F.col(label_col) != 1).alias("neg")))
    gw = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    ow = gw.orderBy("_b")
    run = hist.select(*group_cols, "pos", "neg",
                      (F.sum("neg").over(ow) - F.col("neg")).alias("_below"),
                      F.sum("pos").over(gw).alias("P"), F.sum("neg").over(gw).alias("N"))
    part = (run.groupBy(*group_cols)
            .agg(F.sum(F.col("pos") * (F.col("_below") + F.col("neg") * 0.5)).alias("_u"),
                 F.first("P").alias("P"), F.first("N").alias("N")))
    auc = F.when((F.col("P") > 0) & (F.col("N") > 0),
                 F.col("_u") / (F.col("P").cast("double") * F.col("N").cast("double")))
    return part.select(*group_cols, auc.alias("auc_approx"))


def apply_threshold(scored: DataFrame, threshold: float | Column = 0.5,
                    score_col: str = "score", out_col: str = "prediction") -> DataFrame:
    """0/1 prediction: 1 when ``score >= threshold``, null for a null score."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return scored.withColumn(
        out_col, F.when(F.col(score_col).isNotNull(), (F.col(score_col) >= t).cast("int")))
