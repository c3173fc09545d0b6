"""Seeded, exact, class-stratified splits and repeated k-fold assignment.

``randomSplit`` and ``sampleBy`` are approximate and depend on partitioning.
Here every row gets a seeded hash key ``md5(seed:purpose:id)``; the first rows of
a class in the order of this key are held out, as many as its quota says. Quotas
come from counts only, so split sizes are exact and membership depends on nothing
but the seed and the ids - not on partitioning or row order. Only the key of the
last row held out has to be found, so the table itself is neither sorted nor
shuffled. Folds need the rank of every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators.ranking import hex_prefix_bucket, join_null_safe, ordered_rank
from prognos.session import pin

SEED = 42
TEST_FRACTION = 0.15
VALIDATION_FRACTION = 0.15 / 0.85

# Hex digits of the hash key used as ranking bucket: 16**3 = 4096 buckets per
# class, so each ranking window holds about n / 4096 rows.
HASH_BUCKET_DIGITS = 3


def hash_key(seed: int | Column, purpose: str, *parts: str | Column) -> Column:
    """md5 of ``seed:purpose:part...`` as text; the shuffle key of a split."""
    seed_col = seed if isinstance(seed, Column) else F.lit(str(seed))
    cols = [seed_col.cast("string"), F.lit(purpose)] + \
        [(F.col(p) if isinstance(p, str) else p).cast("string") for p in parts]
    return F.md5(F.concat_ws(":", *cols))


def round_half_down(x: Column) -> Column:
    """Round to nearest, an exact half rounding down."""
    return F.ceil(x - F.lit(0.5))


def holdout_quota(n: Column, positives: Column, fraction: float) -> tuple[Column, Column]:
    """(held-out rows, held-out positives): ceil(f * n) rows, in double
    precision, and that size times positives / n rounded half down."""
    h = F.ceil(F.lit(float(fraction)) * n.cast("double"))
    hp = round_half_down(h.cast("double") * positives.cast("double") / n.cast("double"))
    return h.cast("bigint"), hp.cast("bigint")


def stratified_split(df: DataFrame, fraction: float, seed: int | Column = SEED,
                     purpose: str = "holdout", id_col: str = "case_id",
                     label_col: str = L.TARGET, group_cols: list[str] | None = None,
                     out_col: str = "part", held: str = "holdout", rest: str = "train") -> DataFrame:
    """Add ``out_col``: ``held`` for ceil(f * N) rows with a stratified number
    of positives, ``rest`` otherwise; independently within each group.

    ``seed`` may be a column, for a different seed per group.
    """
    group_cols = list(group_cols or [])
    keyed = df.withColumn("_order", F.struct(hash_key(seed, purpose, id_col).alias("key"), F.col(id_col).alias("id")))
    last = pin(_last_held(keyed, group_cols, label_col, fraction))
    marked = join_null_safe(keyed, F.broadcast(last), [*group_cols, label_col], "left")
    held_rows = F.col("_order") < F.col("_last")
    at_last = F.coalesce(F.col("_order") == F.col("_last"), F.lit(False))
    if last.where("_room < _same").isEmpty():
        held_rows = held_rows | at_last
    else:
        # Rows with one id tie, and only some of them fit into the quota.
        place = F.row_number().over(Window.partitionBy(*group_cols, label_col).orderBy("_order"))
        marked = marked.where(~at_last).withColumn("_place", F.lit(None).cast("int")) \
            .unionByName(marked.where(at_last).withColumn("_place", place))
        held_rows = held_rows | F.coalesce(F.col("_place") <= F.col("_room"), F.lit(False))
    return marked.withColumn(out_col, F.when(held_rows, F.lit(held)).otherwise(F.lit(rest))) \
        .drop("_order", "_last", "_room", "_same", "_place")


def _last_held(keyed: DataFrame, group_cols: list[str], label_col: str, fraction: float) -> DataFrame:
    """The last row, by ``_order``, that each class of each group holds out:
    ``_last``, the number of rows ``_same`` as it, and for how many of these there
    is ``_room``. Counts per bucket of the key tell where it lies, so only the rows
    of that bucket are put in order. A class that holds out no row is left out."""
    classes = [*group_cols, label_col]
    keyed = keyed.withColumn("_bkt", hex_prefix_bucket("_order.key", HASH_BUCKET_DIGITS))
    whole, own = Window.partitionBy(*group_cols), Window.partitionBy(*classes)
    counts = keyed.groupBy(*classes, "_bkt").agg(F.count(F.lit(1)).alias("_n")).withColumns({
        "_all": F.sum("_n").over(whole),
        "_positives": F.sum(F.when(F.col(label_col) == 1, F.col("_n")).otherwise(0)).over(whole),
        "_class": F.sum("_n").over(own), "_end": F.sum("_n").over(own.orderBy("_bkt"))})
    size, positives = holdout_quota(F.col("_all"), F.col("_positives"), fraction)
    quota = F.least(F.when(F.col(label_col) == 1, positives).otherwise(size - positives), F.col("_class"))
    place = quota - (F.col("_end") - F.col("_n"))
    holding = counts.select(*classes, "_bkt", place.alias("_rows"), "_n").where("_rows between 1 and _n").drop("_n")
    ordered = join_null_safe(keyed.select(*classes, "_bkt", "_order"), F.broadcast(holding), [*classes, "_bkt"]) \
        .groupBy(*classes, "_rows", F.col("_order").alias("_last")).agg(F.count(F.lit(1)).alias("_same")) \
        .withColumn("_room", F.col("_rows") - F.sum("_same").over(own.orderBy("_last")) + F.col("_same"))
    return ordered.where("_room between 1 and _same").drop("_rows")


def train_val_test_split(df: DataFrame, seed: int = SEED, id_col: str = "case_id",
                         label_col: str = L.TARGET, out_col: str = "split") -> DataFrame:
    """70/15/15: test drawn first (f = 0.15), then validation from the rest
    (f = 0.15 / 0.85); the remainder is train."""
    first = stratified_split(df, TEST_FRACTION, seed, "test", id_col, label_col,
                             out_col="_p1", held="test", rest="rest")
    test = first.where(F.col("_p1") == "test").withColumn(out_col, F.lit("test")).drop("_p1")
    rest = first.where(F.col("_p1") == "rest").drop("_p1")
    second = stratified_split(rest, VALIDATION_FRACTION, seed, "validation", id_col, label_col,
                              out_col=out_col, held="validation", rest="train")
    return second.unionByName(test)


def split_sizes(df: DataFrame, label_col: str = L.TARGET) -> DataFrame:
    """Rows and positives per part of :func:`train_val_test_split`, computed
    from the class counts alone (one aggregation, no ranking)."""
    totals = df.agg(F.count(F.lit(1)).alias("N"), F.count_if(F.col(label_col) == 1).alias("P"))
    t, tp = holdout_quota(F.col("N"), F.col("P"), TEST_FRACTION)
    step = totals.select("N", "P", t.alias("t"), tp.alias("tp"))
    r, q = F.col("N") - F.col("t"), F.col("P") - F.col("tp")
    v, vp = holdout_quota(r, q, VALIDATION_FRACTION)
    step = step.select("N", "P", "t", "tp", v.alias("v"), vp.alias("vp"))
    def part(name: str, n: Column, positives: Column) -> Column:
        return F.struct(F.lit(name).alias("split"), n.cast("bigint").alias("n"),
                        positives.cast("bigint").alias("positives"))

    rows = F.array(
        part("train", F.col("N") - F.col("t") - F.col("v"), F.col("P") - F.col("tp") - F.col("vp")),
        part("validation", F.col("v"), F.col("vp")),
        part("test", F.col("t"), F.col("tp")),
    )
    out = step.select(F.inline(rows))
    return out.withColumn("positive_rate", F.try_divide(F.col("positives").cast("double"),
                                                        F.col("n").cast("double")))


def repeated_stratified_kfold(df: DataFrame, k: int = 5, repeats: int = 5, seed: int = SEED,
                              id_col: str = "case_id", label_col: str = L.TARGET) -> DataFrame:
    """One row per (row, repeat) with ``fold`` in 0..k-1.

    Within each repeat, rows are ranked by (label, seeded hash, id) and dealt
    round-robin: fold = rank mod k. Class counts per fold and fold sizes then
    differ by at most one, and repeats are shuffled independently.
    """
    exploded = df.withColumn("repeat", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    keyed = exploded.withColumn("_key", hash_key(seed, "fold", "repeat", id_col))
    bucket = F.coalesce(F.col(label_col).cast("long"), F.lit(-1)) * F.lit(16 ** HASH_BUCKET_DIGITS) \
        + hex_prefix_bucket("_key", HASH_BUCKET_DIGITS)
    ranked = ordered_rank(keyed, ["repeat"], [label_col, "_key", id_col], "_rank", bucket=bucket)
    return ranked.withColumn("fold", (F.col("_rank") % k).cast("int")).drop("_key", "_rank")


def training_rows(folds: DataFrame, k: int = 5, fold_col: str = "fold",
                  id_col: str = "case_id") -> DataFrame:
    """For each (repeat, fold) the training rows: the rows of the other folds
    of that repeat. Input has one row per (row, repeat) with its test fold."""
    others = F.filter(F.sequence(F.lit(0), F.lit(k - 1)), lambda f: f != F.col(fold_col))
    return folds.withColumn("_test_fold", F.explode(others)) \
        .drop(fold_col).withColumnRenamed("_test_fold", fold_col)


def inner_validation_split(train_rows: DataFrame, k: int = 5, seed: int = SEED,
                           fraction: float = 0.2, id_col: str = "case_id",
                           label_col: str = L.TARGET) -> DataFrame:
    """Within each (repeat, fold) split its training rows into 'fit' and
    'tune' (ceil(0.2 * M) rows, stratified), seeded by seed + running fold
    index (repeat * k + fold)."""
    fold_seed = F.lit(seed) + F.col("repeat") * F.lit(k) + F.col("fold")
    return stratified_split(train_rows, fraction, fold_seed, "inner", id_col, label_col,
                            group_cols=["repeat", "fold"], out_col="inner",
                            held="tune", rest="fit")
