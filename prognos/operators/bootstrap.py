"""Bootstrap intervals of cross-validated metrics.

Cases are resampled, not rows: the folds of one cross-validation share their
cases, so rows are not independent. Each case gets a random weight per resample,
drawn from the Poisson distribution with mean 1 by a hash of its id. For many
cases that is drawing as many with replacement, and it needs no exchange
between tasks: the same case has the same weights wherever its rows are.

The metrics need no single rows either. Weights are summed per fold, outcome and
score bin, which Spark combines before its only large shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Resamples, and how many of them are handled together.
RESAMPLES = 600
BLOCK = 100

# Score bins; the threshold 0.5 is a bin's edge. Scores of one bin count as ties.
BINS = 512

# P(weight <= 0), P(weight <= 1), ... for a mean of 1.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 12)]))


def case_weights(keys: np.ndarray, first: int, count: int) -> np.ndarray:
    """The weights of cases (given by a 64-bit hash) in ``count`` resamples."""
    mixed = keys.astype(np.uint64)[:, None] + np.arange(first + 1, first + count + 1, dtype=np.uint64) \
        * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_POISSON, ((mixed ^ (mixed >> np.uint64(31))) >> np.uint64(11)) / 2.0 ** 53, side="right")


def _weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of weights per group, block, outcome and bin within a batch."""
    for batch in batches:
        for start in range(0, len(batch), 10_000):
            part = pa.Table.from_batches([batch.slice(start, 10_000)])
            names = part.column_names[1:]
            numbered = part.append_column("row", pa.array(np.arange(len(part))))
            same = numbered.group_by(names).aggregate([("row", "list")])
            rows = same.column("row_list").combine_chunks()
            order, sizes = rows.flatten().to_numpy(), rows.value_lengths().to_numpy()
            keys, block = part.column("key").to_numpy()[order], part.column("block").to_numpy()[order]
            weights = np.empty((len(order), BLOCK), dtype=np.int64)
            for b in np.unique(block):
                weights[block == b] = case_weights(keys[block == b], int(b) * BLOCK, BLOCK)
            sums = np.add.reduceat(weights, np.cumsum(sizes) - sizes, axis=0)
            yield pa.RecordBatch.from_arrays(
                [*(same.column(n).combine_chunks() for n in names), *map(pa.array, sums.T.copy())],
                names=[*names, *(f"w{i}" for i in range(BLOCK))])


def fold_metrics_per_resample(label: np.ndarray, bins: np.ndarray, weights: np.ndarray) -> dict[str, np.ndarray]:
    """The five metrics of one fold in every resample (column of ``weights``),
    NaN where the resample has no rows, or for AUC lacks a class."""
    order = np.argsort(bins, kind="stable")
    label, bins, weights = label[order], bins[order], weights[order].astype(float)
    positive, negative = weights * (label == 1)[:, None], weights * (label == 0)[:, None]
    above = (bins >= BINS // 2)[:, None]
    tp, fp = (positive * above).sum(axis=0), (negative * above).sum(axis=0)
    p, n = positive.sum(axis=0), negative.sum(axis=0)
    edges = np.flatnonzero(np.append(True, bins[1:] != bins[:-1]))
    positive, negative = np.add.reduceat(positive, edges), np.add.reduceat(negative, edges)
    wins = (positive * (np.cumsum(negative, axis=0) - negative / 2)).sum(axis=0)
    with np.errstate(divide="ignore", invalid="ignore"):
        found = {"accuracy": (tp + n - fp) / (p + n),
                 "precision": np.where(tp + fp > 0, tp / (tp + fp), 0.0), "recall": np.where(p > 0, tp / p, 0.0),
                 "f1": np.where(p + tp + fp > 0, 2 * tp / (p + tp + fp), 0.0),
                 "roc_auc": np.where((p > 0) & (n > 0), wins / (p * n), np.nan)}
    return {name: np.where(p + n > 0, values, np.nan) for name, values in found.items()}


def bootstrap_limits(scores: DataFrame, seed: int = 42) -> DataFrame:
    """``model, metric, ci_low, ci_high``: the 2.5th and 97.5th percentile, over
    resamples of the cases, of each metric's mean over the folds.

    ``scores`` has one row per ``model, repeat, fold, case_id`` with ``label``
    and ``score``. The result depends on the seed and the data only.
    """
    fold = ["model", "repeat", "fold"]
    rows = scores.select(
        F.xxhash64(F.lit(seed), "case_id").alias("key"), *fold, "label",
        F.least(F.floor(F.col("score") * BINS), F.lit(BINS - 1)).cast("int").alias("bin"),
        F.explode(F.sequence(F.lit(0), F.lit(RESAMPLES // BLOCK - 1))).alias("block"))
    names = [f"w{i}" for i in range(BLOCK)]
    cell = "model string, repeat int, fold int, label int, bin int, block int, "
    weighed = rows.mapInArrow(_weigh, cell + ", ".join(f"{w} long" for w in names)) \
        .groupBy(*fold, "block", "label", "bin").agg(*(F.sum(w).alias(w) for w in names)) \
        .select(*fold, "block", "label", "bin", F.array(*names).alias("weights"))

    def judge(group: pa.Table) -> pa.Table:
        found = fold_metrics_per_resample(group.column("label").to_numpy(), group.column("bin").to_numpy(),
                                          group.column("weights").combine_chunks().flatten().to_numpy()
                                          .reshape(len(group), BLOCK))
        resample = group.column("block")[0].as_py() * BLOCK + np.arange(BLOCK)
        return pa.table({"model": [group.column("model")[0].as_py()] * BLOCK * len(found),
                         "metric": np.repeat(list(found), BLOCK), "resample": np.tile(resample, len(found)),
                         "value": np.concatenate(list(found.values()))})

    means = weighed.groupBy(*fold, "block").applyInArrow(
        judge, "model string, metric string, resample long, value double") \
        .where(~F.isnan("value")).groupBy("model", "metric", "resample").agg(F.avg("value").alias("value"))
    limits = F.percentile("value", F.array(F.lit(0.025), F.lit(0.975)))
    return means.groupBy("model", "metric").agg(limits.alias("limits")).select(
        "model", "metric", F.col("limits")[0].alias("ci_low"), F.col("limits")[1].alias("ci_high"))
