"""Training of small feed-forward networks on Spark.

MLlib's perceptron has no ReLU, Adam, L2 penalty, row weights, dropout or
early stopping, so networks are trained here. Rows that agree in everything, in
their features to 1 / LEVELS, are first counted. A network of up to ``MOST_ROWS``
rows takes each of them by itself; with more rows, each stands for several alike
ones, with their number as its weight and their mean as its features. Every row
counts, and an epoch takes about as long for millions of rows as for thousands.

The rows of a network are dealt once to shards, at least ``NetworkConfig.shards`` of them and more when a shard
would hold over ``SHARD_ROWS`` rows. Training goes in rounds, each one Spark job:

1. Every shard starts from the common weights and takes mini-batch Adam steps
   over its own rows for a few epochs. In a small shard the mini-batches are its
   part of ``batch_size``, so an epoch has as many steps as it would have in one
   place; a shard with rows enough takes whole ones, and several side by side,
   from copies of the weights that are averaged after each epoch. The work of an
   epoch then grows with the rows, not with rows times shards.
2. The weights of the shards after each epoch are averaged by their numbers of
   rows. The next round judges these averages on the watched rows, applies the
   stopping rule epoch by epoch, and goes on from the last of them.

Many networks (the folds of
cross-validation, a weighted and an unweighted variant) train in the same jobs:
each row carries the ``task`` id of its network, and large networks do not
share shards. Randomness comes from (seed, task, epoch, shard) and the shards are
checkpointed, so a shard that Spark runs again after losing an executor takes the
same steps.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from prognos.session import pin

# Thresholds of the per-epoch approximate AUC: 200 evenly spaced on [0, 1].
EPOCH_AUC_THRESHOLDS = 200
# With more training rows than this, a network takes alike ones together.
MOST_ROWS = 30_000
# Features of alike rows agree when rounded to this part of 1. Scaled features
# have a deviation of 1.
LEVELS = 64
# Most rows of a shard on average; they stay in its memory for a round.
SHARD_ROWS = 100_000
# Shards of several networks share a Spark task up to about this many rows.
TASK_ROWS = 20_000
# Steps per epoch that a shard keeps before its mini-batches grow to full size
# and, after that, before it takes several at a time, of STEP_ROWS rows together.
EPOCH_STEPS = 100
STEP_ROWS = 1024
_EPS = 1e-7
# Weights and Adam moments below these change nothing; an epoch of a few hundred
# steps does not take them from here into the subnormal range.
_FADED = 1e-15, 1e-15, 1e-24
# Largest exponent of the sigmoid; its result is finite in single precision too.
_MOST = 80.0


@dataclass
class NetworkConfig:
    """Architecture and training settings of one network.

    ``l2_style`` ``"per_batch"`` adds ``0.5 * l2 * |W|^2 / batch_rows`` over
    all weight matrices (the convention of scikit-learn's ``alpha``);
    ``"hidden_kernels"`` adds ``l2 * |W|^2`` over the hidden layers only (the
    convention of a Keras kernel regulariser).

    ``monitor`` picks the stopping rule: ``"loss"`` stops when the training
    loss has not improved by ``tol`` for more than ``patience`` epochs and
    keeps the last weights; ``"val_accuracy"`` and ``"val_loss"`` stop after
    ``patience`` epochs without improvement on the validation rows and restore
    the best weights; ``None`` runs all epochs.

    ``shards`` parts of the rows train side by side, and their weights are
    averaged every ``round_epochs`` epochs.
    """

    hidden: tuple[int, ...] = (16,)
    l2: float = 1e-4
    l2_style: str = "per_batch"
    dropout: tuple[float, ...] = ()
    learning_rate: float = 1e-3
    max_epochs: int = 400
    batch_size: int = 200
    monitor: str | None = "loss"
    patience: int = 10
    tol: float = 1e-4
    seed: int = 42
    shards: int = 4
    round_epochs: int = 10


@dataclass
class TrainedNetworks:
    """Result of :func:`train`: parameters and history per task."""

    config: NetworkConfig
    params: dict[int, list[np.ndarray]]
    history: list[dict] = field(default_factory=list)
    epochs_run: dict[int, int] = field(default_factory=dict)


# ---------------------------------------------------------------- numerics

def _init_params(n_in: int, hidden: tuple[int, ...], rng: np.random.Generator) -> list[np.ndarray]:
    sizes = [n_in, *hidden, 1]
    params = []
    for a, b in zip(sizes[:-1], sizes[1:]):
        limit = math.sqrt(6.0 / (a + b))
        params.append(rng.uniform(-limit, limit, size=(a, b)))
        params.append(np.zeros(b))
    return params


def forward(params: list[np.ndarray], x: np.ndarray) -> np.ndarray:
    """Probability of class 1 for each row of ``x`` (no dropout). Rows
    shorter than the network's input are right-padded with zeros, as in
    training."""
    width = params[0].shape[0]
    if x.ndim == 2 and x.shape[1] < width:
        x = np.hstack([x, np.zeros((x.shape[0], width - x.shape[1]))])
    h = x
    n_layers = len(params) // 2
    for i in range(n_layers):
        z = h @ params[2 * i] + params[2 * i + 1]
        h = np.maximum(z, 0.0) if i < n_layers - 1 else z
    return 1.0 / (1.0 + np.exp(-np.clip(h[:, 0], -_MOST, _MOST)))


def _log_loss(p: np.ndarray, y: np.ndarray) -> np.ndarray:
    p = np.clip(p, _EPS, 1 - _EPS)
    return -(y * np.log(p) + (1 - y) * np.log(1 - p))


def _penalty(params: list[np.ndarray], cfg: NetworkConfig, batch: int) -> tuple[float, list]:
    """L2 term and its gradient for each parameter array (0 where none)."""
    n_layers = len(params) // 2
    grads, total = [0.0] * len(params), 0.0
    if cfg.l2 <= 0:
        return total, grads
    for i in range(n_layers):
        w = params[2 * i]
        if cfg.l2_style == "per_batch":
            scale = 0.5 * cfg.l2 / batch
        elif i < n_layers - 1:
            scale = cfg.l2
        else:
            continue
        total = total + scale * np.einsum("...ij,...ij->...", w, w)
        grads[2 * i] = 2.0 * scale * w
    return total, grads


def loss_and_grads(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, w: np.ndarray,
                   cfg: NetworkConfig, rng: np.random.Generator | None = None, parts: float = 1
                   ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Batch loss (weighted cross-entropy summed / batch rows, plus L2), its
    gradients, and the batch's predicted probabilities (before the update).

    The other arguments are those of :func:`gradients`.
    """
    penalty, grads, p = gradients(params, x, y, w, cfg, rng, parts)
    return np.sum(w * _log_loss(p, y), axis=-1) / x.shape[-2] + penalty, grads, p


def gradients(params: list[np.ndarray], x: np.ndarray, y: np.ndarray, w: np.ndarray, cfg: NetworkConfig,
              rng: np.random.Generator | None = None, parts: float = 1
              ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """The L2 term of a batch's loss, the gradients of the whole loss, and the
    predicted probabilities.

    ``rng`` switches dropout on (training); without it the network is exact.
    The rows are one of ``parts`` equal parts of a batch. All arrays may have a
    leading axis, for several copies of the network with a batch each.
    """
    n = x.shape[-2]
    n_layers = len(params) // 2
    acts, passes, h = [x], [], x
    for i in range(n_layers - 1):
        h = h @ params[2 * i]
        h += params[2 * i + 1]
        # What a unit passes on, forwards and back: nothing if inactive or dropped.
        active = h > 0
        rate = cfg.dropout[i] if rng is not None and i < len(cfg.dropout) else 0.0
        if rate > 0:
            active &= _kept(rng, h.shape, rate)
        passes.append(active.astype(h.dtype))
        if rate > 0:
            passes[-1] *= 1.0 / (1.0 - rate)
        h *= passes[-1]
        acts.append(h)
    z_out = h @ params[-2] + params[-1]
    p = 1.0 / (1.0 + np.exp(-np.minimum(np.maximum(z_out[..., 0], -_MOST), _MOST)))
    pen, grads = _penalty(params, cfg, n * parts)
    delta, ones = ((p - y) * w / n)[..., None], np.ones(n, x.dtype)
    for i in range(n_layers - 1, -1, -1):
        grads[2 * i] = grads[2 * i] + acts[i].swapaxes(-1, -2) @ delta
        grads[2 * i + 1] = (ones @ delta).reshape(params[2 * i + 1].shape)
        if i > 0:
            back = np.ascontiguousarray(params[2 * i].swapaxes(-1, -2))
            # The output layer has one unit, so its product is an outer one.
            delta = delta * back if i == n_layers - 1 else delta @ back
            delta *= passes[i - 1]
    return pen, grads, p


def _kept(rng: np.random.Generator, shape: tuple[int, ...], rate: float) -> np.ndarray:
    """Which units stay, each dropped with probability ``rate`` (to 1/65,536)."""
    size = math.prod(shape)
    drawn = rng.bit_generator.random_raw(-(-size // 4)).view(np.uint16)[:size]
    return (drawn >= round(rate * 65_536)).reshape(shape)


def _flat(arrays: list[np.ndarray], copies: tuple[int, ...] = ()) -> np.ndarray:
    return np.concatenate([a.reshape(*copies, -1) for a in arrays], axis=-1)


def _shaped(flat: np.ndarray, n_in: int, hidden: tuple[int, ...]) -> list[np.ndarray]:
    """The parameter arrays as views of one flat vector, or of one per copy."""
    sizes, at, out, copies = [n_in, *hidden, 1], 0, [], flat.shape[:-1]
    for a, b in zip(sizes[:-1], sizes[1:]):
        out += [flat[..., at:at + a * b].reshape(*copies, a, b),
                flat[..., at + a * b:at + (a + 1) * b].reshape(*copies, *(1 for _ in copies), b)]
        at += (a + 1) * b
    return out


@dataclass
class _Optimiser:
    """Weights and Adam moments of one network, as flat vectors."""

    weights: np.ndarray
    mean: np.ndarray
    square: np.ndarray
    step: float = 0.0

    def copies(self, n: int) -> _Optimiser:
        """Copies to take steps with, in single precision."""
        return _Optimiser(*(np.tile(v.astype(np.float32), (n, 1)) for v in (self.weights, self.mean, self.square)),
                          self.step)

    def average(self) -> _Optimiser:
        """The mean of all copies. What has faded to next to nothing becomes 0:
        the moments of units that no longer learn would otherwise shrink into
        the range of subnormal numbers, which are many times slower."""
        found = (v.mean(axis=0, dtype=np.float64) for v in (self.weights, self.mean, self.square))
        return _Optimiser(*(np.where(np.abs(v) < least, 0.0, v) for v, least in zip(found, _FADED)), self.step)

    def update(self, grads: np.ndarray, rate: float) -> None:
        """One Adam step; overwrites ``grads``."""
        self.step += 1
        self.mean *= 0.9
        self.mean += 0.1 * grads
        self.square *= 0.999
        grads *= grads
        grads *= 0.001
        self.square += grads
        unbiased = math.sqrt(1 - 0.999 ** self.step)
        change = np.sqrt(self.square, out=grads)
        change += 1e-8 * unbiased
        np.divide(self.mean, change, out=change)
        change *= rate * unbiased / (1 - 0.9 ** self.step)
        self.weights -= change


# ------------------------------------------------------------ serialisation

def params_to_json(params: list[np.ndarray]) -> str:
    return json.dumps([[list(p.shape), p.ravel().tolist()] for p in params])


def params_from_json(text: str) -> list[np.ndarray]:
    return [np.asarray(flat, dtype=np.float64).reshape(shape) for shape, flat in json.loads(text)]


# ------------------------------------------------------------- the trainer

_STATS = 4 + 2 * EPOCH_AUC_THRESHOLDS
_ROUND_COLUMNS = ["task", "rows", "marks", "path", "moments"]


def _epoch_stats(p: np.ndarray, y: np.ndarray, w: np.ndarray) -> np.ndarray:
    """tp, fp, fn, tn at 0.5, then positive and negative counts per AUC bin."""
    pred = p >= 0.5
    cm = np.array([np.sum(w * (pred & (y == 1))), np.sum(w * (pred & (y == 0))),
                   np.sum(w * (~pred & (y == 1))), np.sum(w * (~pred & (y == 0)))])
    bins = np.minimum((p * EPOCH_AUC_THRESHOLDS).astype(int), EPOCH_AUC_THRESHOLDS - 1)
    pos = np.bincount(bins, weights=w * (y == 1), minlength=EPOCH_AUC_THRESHOLDS)
    neg = np.bincount(bins, weights=w * (y == 0), minlength=EPOCH_AUC_THRESHOLDS)
    return np.concatenate([cm, pos, neg])


def _epoch_metrics(stats: np.ndarray) -> dict:
    tp, fp, fn, tn = stats[:4]
    pos, neg = stats[4:4 + EPOCH_AUC_THRESHOLDS], stats[4 + EPOCH_AUC_THRESHOLDS:]
    n = tp + fp + fn + tn
    below = np.cumsum(neg) - neg
    P, N = pos.sum(), neg.sum()
    auc = float(np.sum(pos * (below + 0.5 * neg)) / (P * N)) if P > 0 and N > 0 else None
    return {"accuracy": float((tp + tn) / n) if n else 0.0,
            "precision": float(tp / (tp + fp)) if tp + fp else 0.0,
            "recall": float(tp / (tp + fn)) if tp + fn else 0.0,
            "auc_200": auc}


def _batches(rows: int, shards: int, cfg: NetworkConfig) -> tuple[int, int]:
    """Rows of a shard's mini-batches, and how many it takes side by side."""
    size = min(cfg.batch_size, max(1, cfg.batch_size // shards, rows // EPOCH_STEPS))
    return size, max(1, min(STEP_ROWS // size, rows // (EPOCH_STEPS * cfg.batch_size)))


def _train_rows(net: _Optimiser, x: np.ndarray, y: np.ndarray, w: np.ndarray, cfg: NetworkConfig,
                shards: int, rng: np.random.Generator) -> tuple[_Optimiser, np.ndarray]:
    """One epoch over a shard's rows: the network after it, and the rows' summed
    loss and metric sums."""
    n, (size, copies) = len(y), _batches(len(y), shards, cfg)
    order = rng.permutation(n)
    # Rows of weight 0 make the last batches of all copies equally long.
    order = np.append(order, order[:-n % copies])
    x, y, w = (v.astype(np.float32, copy=False)[order] for v in (x, y, w))
    w[n:] = 0.0
    nets, loss_sum, seen = net.copies(copies), 0.0, np.empty(len(y), np.float32)
    params = _shaped(nets.weights, x.shape[1], cfg.hidden)
    for start in range(0, len(y), size * copies):
        now = slice(start, start + size * copies)
        penalty, grads, p = gradients(params, x[now].reshape(copies, -1, x.shape[1]), y[now].reshape(copies, -1),
                                      w[now].reshape(copies, -1), cfg, rng if cfg.dropout else None,
                                      cfg.batch_size / size)
        nets.update(_flat(grads, (copies,)), cfg.learning_rate)
        loss_sum += np.sum(penalty) * p.shape[1]
        seen[now] = p.ravel()
    loss_sum += np.sum(w * _log_loss(seen, y), dtype=np.float64)
    return nets.average(), np.concatenate([[loss_sum], _epoch_stats(seen, y, w)])


def _judge(weights: np.ndarray, x: np.ndarray, y: np.ndarray, w: np.ndarray, cfg: NetworkConfig) -> np.ndarray:
    """Weight of the rows, their summed loss, and the weight of those judged right."""
    p = forward(_shaped(weights, x.shape[1], cfg.hidden), x)
    return np.array([w.sum(), np.sum(w * _log_loss(p, y)), np.sum(w * ((p >= 0.5) == (y == 1)))])


def _shard_round(batches: Iterator[pa.RecordBatch], nets: dict[int, _Optimiser], judged: dict[int, np.ndarray],
                 cfg: NetworkConfig, shards: int, n_features: int, epochs: range) -> Iterator[pa.RecordBatch]:
    """One round of the shards of a Spark task. Per shard: its training rows, how the weights
    in ``judged`` do on the watched rows, and for every epoch the sums of
    :func:`_train_rows` and the new weights. Weights and moments come
    multiplied by the number of rows, so that sums over shards give averages."""
    batches = list(batches)
    if not batches:
        return
    table, out = pa.Table.from_batches(batches), []
    places, labels, weights, watched = (table.column(c).to_numpy() for c in ("shard", "label", "weight", "monitor"))
    features = table.column("features").combine_chunks().flatten().to_numpy().reshape(-1, n_features)
    for place in np.unique(places).tolist():
        task, shard = divmod(place, shards)
        if task not in nets:
            continue
        held, own = (places == place) & watched, (places == place) & ~watched
        x, y, w = features[held], labels[held], weights[held]
        marks = [_judge(v, x, y, w, cfg) for v in judged.get(task, [])]
        x, y, w = (v[own].astype(np.float32) for v in (features, labels, weights))
        net, path = nets[task], []
        for epoch in epochs if len(y) else ():
            net, sums = _train_rows(net, x, y, w, cfg, shards, np.random.default_rng([cfg.seed, task, epoch, shard]))
            path.append(np.concatenate([sums, len(y) * net.weights]))
        if not path:
            path = [np.zeros(1 + _STATS + len(net.weights))] * len(epochs)
        moments = len(y) * np.concatenate([net.mean, net.square, [net.step]])
        out.append((task, float(len(y)), *(np.array(v, dtype=float).tobytes() for v in (marks, path, moments))))
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (
            pa.int32(), pa.float64(), pa.binary(), pa.binary(), pa.binary()))], names=_ROUND_COLUMNS)


def _should_stop(state: dict, cfg: NetworkConfig, weights: np.ndarray, loss, val_loss, val_accuracy) -> bool:
    """Apply the stopping rule to the weights after an epoch; keep the best."""
    value = {"loss": loss, "val_loss": val_loss,
             "val_accuracy": None if val_accuracy is None else -val_accuracy}.get(cfg.monitor)
    if value is None:
        return False
    best = state["best"]
    stalled = best is not None and (value > best - cfg.tol if cfg.monitor == "loss" else value >= best)
    state["bad"] = state["bad"] + 1 if stalled else 0
    if best is None or value < best:
        state["best"] = value
        if cfg.monitor != "loss":
            state["best_weights"] = weights
    return state["bad"] > cfg.patience if cfg.monitor == "loss" else state["bad"] >= cfg.patience


def _padded(features: Column, width: int) -> Column:
    """Right-pad with zeros to ``width``: fits whose training rows lack a
    category have shorter vectors; within a task the layout is unchanged."""
    missing = F.greatest(F.lit(width) - F.size(features), F.lit(0))
    return F.concat(features, F.array_repeat(F.lit(0.0), missing))


def _counted(rows: DataFrame, n_features: int) -> DataFrame:
    """Alike rows as one, with their number ``n`` and mean features."""
    means = (F.sum(F.col("n") * F.get("features", F.lit(i))) / F.sum("n") for i in range(n_features))
    return rows.groupBy("task", "monitor", "label", "weight",
                        F.transform("features", lambda x: F.rint(x * LEVELS)).alias("levels")) \
        .agg(F.array(*means).cast("array<double>").alias("features"), F.sum("n").alias("n"))


def _dealt_rows(counted: DataFrame) -> tuple[DataFrame, list[int]]:
    """The rows to train on, and their number per network. Counted rows are
    dealt out again, in rows of about equal weight, 1 on average. A watched row
    is only judged, so it stays one row with the weight of all its cases."""
    training = counted.where(~F.col("monitor")).groupBy("task")
    most = max((r.n for r in training.agg(F.sum("n").alias("n")).collect()), default=0)
    parts = F.ceil(F.col("n") / F.lit(max(1.0, most / MOST_ROWS)))
    sizes = training.agg(F.sum(parts).alias("rows"), F.sum("n").alias("n")).collect()
    each = F.create_map(*(F.lit(v) for r in sizes for v in (r.task, r.rows / r.n)))[F.col("task")] if sizes else F.lit(1.0)
    parts = F.when(F.col("monitor"), 1).otherwise(parts)
    rows = counted.withColumn("weight", F.col("weight") * F.col("n") / parts * F.when(F.col("monitor"), 1.0).otherwise(each)) \
        .withColumn("part", F.explode(F.sequence(F.lit(1), parts.cast("int"))))
    return rows.select("task", "features", "label", "weight", "monitor",
                       F.xxhash64("levels", "label", "part").alias("key")), [r.rows for r in sizes]


def train(rows: DataFrame, cfg: NetworkConfig, n_features: int, tasks: list[int] | None = None,
          features_col: str = "features", label_col: str = "label",
          weight_col: str | None = None, monitor_col: str | None = None,
          task_col: str | None = None, count_col: str | None = None) -> TrainedNetworks:
    """Train one network per task on ``rows`` and return their parameters.

    ``rows`` holds training rows and, when ``monitor_col`` is true, the rows
    the stopping rule watches. ``weight_col`` gives row weights (default 1),
    ``count_col`` the number of cases that a row stands for (default 1). ``tasks``
    are numbers from 0. A task without training rows keeps its initial parameters.

    The driver receives the weights of every shard and network each round.
    """
    tasks = tasks or [0]
    rows = rows.select(
        (F.col(task_col) if task_col else F.lit(0)).cast("int").alias("task"),
        _padded(F.col(features_col).cast("array<double>"), n_features).alias("features"),
        F.col(label_col).cast("double").alias("label"),
        (F.col(weight_col) if weight_col else F.lit(1.0)).cast("double").alias("weight"),
        (F.coalesce(F.col(monitor_col), F.lit(False)) if monitor_col else F.lit(False)).alias("monitor"),
        (F.col(count_col) if count_col else F.lit(1)).cast("long").alias("n"))
    rows, sizes = _dealt_rows(pin(_counted(rows, n_features)))
    shards = max(cfg.shards, math.ceil(max(sizes, default=0) / SHARD_ROWS))
    # Shard s of task t has the number t * shards + s.
    partitions = shards * min(len(tasks), math.ceil(max(1, sum(sizes)) / (shards * TASK_ROWS)))
    rows = rows.withColumn("shard", F.col("task") * shards + F.pmod(F.hash("key"), F.lit(shards))).drop("task")
    rows = pin(rows.repartitionById(partitions, F.col("shard") % partitions)
               .sortWithinPartitions("shard", "key").drop("key"))

    active, judged, pending = {}, {}, {}
    for t in tasks:
        start = _flat(_init_params(n_features, cfg.hidden, np.random.default_rng([cfg.seed, t])))
        active[t] = _Optimiser(start, np.zeros_like(start), np.zeros_like(start))
    final = {t: net.weights for t, net in active.items()}
    states = {t: {"best": None, "best_weights": None, "bad": 0} for t in tasks}
    trained, done = TrainedNetworks(config=cfg, params={}), 0
    while active:
        epochs = range(done, min(done + cfg.round_epochs, cfg.max_epochs))
        found = _run_round(rows, active, judged, cfg, shards, n_features, epochs)
        for t in list(active):
            n, marks, path, moments = found.get(t, (0.0, None, None, None))
            stopped = False
            for i, row in enumerate(pending.pop(t, [])):
                weight, loss, right = marks[3 * i:3 * i + 3]
                if weight:
                    row |= {"val_loss": float(loss / weight), "val_accuracy": float(right / weight)}
                trained.history.append(row)
                trained.epochs_run[t], final[t] = row["epoch"], judged[t][i]
                stopped = _should_stop(states[t], cfg, final[t], row["loss"], row["val_loss"], row["val_accuracy"])
                if stopped:
                    break
            if stopped or not n or not epochs:
                del active[t]
                continue
            path = path.reshape(len(epochs), -1) / n
            judged[t] = path[:, 1 + _STATS:]
            pending[t] = [{"task": t, "epoch": e + 1, "loss": float(sums[0]), "val_loss": None, "val_accuracy": None}
                          | _epoch_metrics(n * sums[1:1 + _STATS]) for e, sums in zip(epochs, path)]
            mean, square = np.split(moments[:-1] / n, 2)
            active[t] = _Optimiser(judged[t][-1], mean, square, moments[-1] / n)
        done += len(epochs)
    for t in tasks:
        best = states[t]["best_weights"]
        trained.params[t] = _shaped(final[t] if best is None else best, n_features, cfg.hidden)
    return trained


def _run_round(rows: DataFrame, nets: dict[int, _Optimiser], judged: dict[int, np.ndarray], cfg: NetworkConfig,
               shards: int, n_features: int, epochs: range) -> dict[int, list]:
    """Run one round on all shards and add up what they report per network."""
    found = rows.mapInArrow(lambda b: _shard_round(b, nets, judged, cfg, shards, n_features, epochs),
                            "task int, rows double, marks binary, path binary, moments binary")
    total = {}
    for task, n, *packed in found.collect():
        parts = [n, *(np.frombuffer(v) for v in packed)]
        total[task] = [a + b for a, b in zip(total[task], parts)] if task in total else parts
    return total


def _stacked(features: pd.Series) -> np.ndarray:
    """Feature vectors of equal length as the rows of one array."""
    return np.concatenate(features.to_numpy()).astype(np.float64, copy=False).reshape(len(features), -1)


def score_column(params: list[np.ndarray], features: Column | str) -> Column:
    """A column with the network's probability of class 1, computed in
    Arrow batches by a pandas UDF (the weights travel inside the UDF)."""
    packed = params_to_json(params)

    @pandas_udf(T.DoubleType())
    def _score(feats: pd.Series) -> pd.Series:
        weights = params_from_json(packed)
        if len(feats) == 0:
            return pd.Series([], dtype=float)
        return pd.Series(forward(weights, _stacked(feats)))

    col = F.col(features) if isinstance(features, str) else features
    return _score(col)


def history_frame(spark, trained: TrainedNetworks, names: dict[int, str] | None = None) -> DataFrame:
    """Per-epoch history as a DataFrame (one row per task and epoch)."""
    schema = T.StructType([
        T.StructField("task", T.IntegerType()), T.StructField("model", T.StringType()),
        T.StructField("epoch", T.IntegerType()), T.StructField("loss", T.DoubleType()),
        T.StructField("val_loss", T.DoubleType()), T.StructField("val_accuracy", T.DoubleType()),
        T.StructField("accuracy", T.DoubleType()), T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()), T.StructField("auc_200", T.DoubleType()),
        T.StructField("epochs_run", T.IntegerType()),
    ])
    names = names or {}
    rows = [(h["task"], names.get(h["task"]), h["epoch"], h["loss"], h["val_loss"],
             h["val_accuracy"], h["accuracy"], h["precision"], h["recall"], h["auc_200"],
             trained.epochs_run.get(h["task"])) for h in trained.history]
    return spark.createDataFrame(rows, schema)


def score_by_task(params: dict[int, list[np.ndarray]], features: Column | str,
                  task: Column | str) -> Column:
    """Probability of class 1 from the network of each row's task (many
    networks scored in one pass; rows of unknown tasks get null)."""
    packed = {int(t): params_to_json(p) for t, p in params.items()}

    @pandas_udf(T.DoubleType())
    def _score(feats: pd.Series, tasks: pd.Series) -> pd.Series:
        out = np.full(len(feats), np.nan)
        if len(feats) == 0:
            return pd.Series(out)
        cache = {}
        task_arr = tasks.to_numpy()
        for t in np.unique(task_arr):
            if int(t) not in packed:
                continue
            idx = np.nonzero(task_arr == t)[0]
            weights = cache.setdefault(int(t), params_from_json(packed[int(t)]))
            out[idx] = forward(weights, _stacked(feats.iloc[idx]))
        return pd.Series(out)

    f = F.col(features) if isinstance(features, str) else features
    t = F.col(task) if isinstance(task, str) else task
    s = _score(f, t)
    return F.when(~F.isnan(s), s)
