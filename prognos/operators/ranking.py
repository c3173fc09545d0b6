"""Exact ranks within large groups, without a single-partition window.

``Window.partitionBy(g).orderBy(o)`` sends each group to one task, and a
window without ``partitionBy`` sends the whole table to one task. Splits and
folds rank rows inside a handful of huge groups (the two outcome classes), so
those windows would not scale. Instead each row also gets a *bucket*: a
deterministic value that never decreases along the sort order (a prefix of a
hash key, or a coarse code of a number). Then:

1. ``row_number`` runs over ``Window.partitionBy(group, bucket)`` - many
   small windows spread over all tasks;
2. rows per ``(group, bucket)`` are counted - a table of at most
   ``groups x buckets`` rows - and prefix-summed per group;
3. the offsets are joined back (adaptive execution broadcasts them when the
   measured size allows, else it shuffles) and added to the local rank.

Everything depends only on the data, never on partitioning or the order rows
arrive in, so recomputing a lost partition gives the same ranks.

Without a bucket column the rows are range-partitioned instead; the tagged
table is then pinned with a reliable ``checkpoint()`` (in the shared folder
named by ``spark.checkpoint.dir``) so that both uses read the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.session import checkpoint_root

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1

# Offset that keeps exponent codes of doubles positive (exponents lie in
# [-1075, 1024]).
_EXPONENT_OFFSET = 1100


def hex_prefix_bucket(hex_col: Column | str, digits: int = 3) -> Column:
    """Bucket from the first ``digits`` hex characters of a hex string (such
    as an md5 key): uniform, and monotone in the string order of the key."""
    c = F.col(hex_col) if isinstance(hex_col, str) else hex_col
    return F.conv(F.substring(c, 1, digits), 16, 10).cast("long")


def double_bucket(value: Column | str, mantissa_bits: int = 10) -> Column:
    """A long that never decreases as the double grows: the binary exponent
    and the top ``mantissa_bits`` bits of the mantissa, mirrored for
    negative numbers, 0 for zero. Buckets spread over the value's binary
    magnitude, so skewed distributions still split into many buckets."""
    v = F.col(value) if isinstance(value, str) else value
    scale = 1 << mantissa_bits
    top = (2 * _EXPONENT_OFFSET + 2) * scale
    a = F.abs(v)
    e = F.floor(F.log2(a))
    m = a / F.pow(F.lit(2.0), e)
    code = (e + F.lit(_EXPONENT_OFFSET)) * F.lit(scale) + F.floor((m - F.lit(1.0)) * F.lit(scale))
    return (F.when(v == F.lit(float("inf")), F.lit(top))
            .when(v == F.lit(float("-inf")), F.lit(-top))
            .when(v > 0, code).when(v < 0, -code).otherwise(F.lit(0))).cast("long")


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Join on ``cols``, where null matches null."""
    r = right.select(*[F.col(c).alias(f"_o_{c}") for c in cols],
                     *[c for c in right.columns if c not in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_o_{c}"))
    return left.join(r, cond, how).drop(*[f"_o_{c}" for c in cols])


def ordered_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                 rank_col: str = "rank", bucket: Column | None = None,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: the 0-based position of each row inside its group
    when rows are sorted by ``order_cols``.

    ``bucket`` must never decrease along ``order_cols`` within a group. Rows
    that tie on ``order_cols`` get distinct ranks among themselves in an
    arbitrary order (which matters only when the caller reads other columns).
    Group values may be null.
    """
    if bucket is None:
        return _range_rank(df, group_cols, order_cols, rank_col, num_partitions)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    withb = df.withColumn("_bkt", bucket)
    keys = group_cols + ["_bkt"]
    local_w = Window.partitionBy(*[F.col(c) for c in keys]).orderBy(*order)
    local = withb.withColumn("_local", F.row_number().over(local_w) - 1)
    counts = withb.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    gw = (Window.partitionBy(*[F.col(c) for c in group_cols]) if group_cols
          else Window.partitionBy()).orderBy("_bkt")
    offsets = counts.withColumn("_offset", F.sum("_n").over(gw) - F.col("_n")).drop("_n")
    joined = join_null_safe(local, offsets, keys)
    return (joined.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("long"))
            .drop("_bkt", "_local", "_offset"))


def _range_rank(df: DataFrame, group_cols: list[str], order_cols: list[Column | str],
                rank_col: str, num_partitions: int | None) -> DataFrame:
    """Rank by range partitioning; the partitioned table is checkpointed so
    that partition ids and local positions are read once and stay fixed."""
    n = _partitions(df, num_partitions)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    keys = [F.col(c) for c in group_cols] + order
    checkpoint_root(df.sparkSession)
    tagged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOCAL_MASK))))
    counts = (tagged.groupBy("_pid", *group_cols)
              .agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")))
    w = (Window.partitionBy(*[F.col(c) for c in group_cols]) if group_cols
         else Window.partitionBy()).orderBy("_pid")
    offsets = counts.withColumn("_offset", F.sum("_n").over(w) - F.col("_n")).drop("_n")
    joined = join_null_safe(tagged, offsets, ["_pid", *group_cols])
    return (joined.withColumn(rank_col, F.col("_offset") + F.col("_local") - F.col("_first"))
            .drop("_mid", "_pid", "_local", "_offset", "_first"))


def dense_positions(df: DataFrame, order_col: str, position_col: str = "position",
                    num_partitions: int | None = None) -> DataFrame:
    """Number rows 0..n-1 by ascending ``order_col`` (unique values)."""
    return ordered_rank(df, [], [order_col], position_col, num_partitions=num_partitions)


def exact_quantiles(df: DataFrame, value_col: str, group_cols: list[str],
                    quantiles: dict[str, float]) -> DataFrame:
    """Exact quantiles per group, one column for each name in ``quantiles``,
    interpolated linearly between neighbouring ranks. Null and NaN are left out;
    a group without other values has no row.

    Equal values are counted before the shuffle, so a value that half of all
    rows share is one row. Counts per bucket then tell which buckets hold the
    wanted ranks, and only the values of those are put in order.
    """
    value = F.col(value_col).cast("double")
    counts = df.where(value.isNotNull() & ~F.isnan(value)) \
        .groupBy(*group_cols, value.alias("_v")).agg(F.count(F.lit(1)).alias("_n")) \
        .withColumn("_bkt", double_bucket("_v"))
    group = Window.partitionBy(*group_cols)
    buckets = counts.groupBy(*group_cols, "_bkt").agg(F.sum("_n").alias("_n")).withColumns({
        "_end": F.sum("_n").over(group.orderBy("_bkt")), "_total": F.sum("_n").over(group)})

    def wanted(name: str, fraction: float) -> list[Column]:
        """The ranks on both sides of a quantile, with their shares in it."""
        place = F.lit(float(fraction)) * (F.col("_total") - 1)
        low = F.floor(place)
        return [F.struct(F.lit(name).alias("name"), rank.alias("rank"), share.alias("share"))
                for rank, share in ((low, 1 - (place - low)), (low + 1, place - low))]

    start = F.col("_end") - F.col("_n")
    ranks = F.filter(F.array(*(r for q in quantiles.items() for r in wanted(*q))),
                     lambda r: (r["share"] > 0) & (r["rank"] >= start) & (r["rank"] < F.col("_end")))
    holding = buckets.select(*group_cols, "_bkt", start.alias("_start"), ranks.alias("_ranks")) \
        .where(F.size("_ranks") > 0)
    inside = Window.partitionBy(*group_cols, "_bkt").orderBy("_v")
    placed = join_null_safe(counts, holding, [*group_cols, "_bkt"]) \
        .withColumn("_end", F.col("_start") + F.sum("_n").over(inside))
    found = placed.select(*group_cols, "_v", F.explode(F.filter(
        "_ranks", lambda r: (r["rank"] >= F.col("_end") - F.col("_n")) & (r["rank"] < F.col("_end")))).alias("_r"))
    return found.groupBy(*group_cols).agg(*(
        F.sum(F.when(F.col("_r.name") == name, F.col("_v") * F.col("_r.share"))).alias(name) for name in quantiles))
