"""Feature preparation fitted on training rows only, for one fit or many.

Fitted statistics (modes, category vocabularies, the exact median, mean and
population deviation) are computed as a DataFrame with one row per *fit
group*. A single fit is the group of all rows; cross-validation fits one group
per (repeat, fold) in the same passes. Applying the statistics is a join on
the group (broadcast: one small row per group) followed by column
expressions, so nothing is collected to the driver and the per-fold fits
cannot leak into each other.

Feature vectors are ``ARRAY<DOUBLE>``: the scaled numeric block (optional),
then one indicator per fitted category of each marker in marker order
(categories sorted ascending, numerically for integer markers; an unseen
category gives zeros), then the optional interaction block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators.ranking import exact_quantiles

NUMERIC = "tmb"

# The five 0/1 interaction columns, in feature order, with their definitions:
# (name, [(column, value), ...] all of which must hold) - or any_of for the last.
INTERACTIONS = [
    ("braf_M_kras_WT", [("braf_status", "M"), ("kras_status", "WT")]),
    ("braf_M_msi_pos", [("braf_status", "M"), ("msi_status", 1)]),
    ("braf_M_msi_neg", [("braf_status", "M"), ("msi_status", 0)]),
    ("kras_M_nras_M", [("kras_status", "M"), ("nras_status", "M")]),
]
ANY_RAS_PATHWAY = ("any_ras_pathway_M", ["kras_status", "nras_status", "braf_status"])
INTERACTION_NAMES = [n for n, _ in INTERACTIONS] + [ANY_RAS_PATHWAY[0]]


def interaction_features(df: DataFrame) -> DataFrame:
    """Add the five 0/1 interaction columns from the raw (not imputed) values.

    A test involving a null is false (null-safe equality), so no result is null.
    """
    cols = {}
    for name, terms in INTERACTIONS:
        test = None
        for column, value in terms:
            t = F.col(column).eqNullSafe(F.lit(value))
            test = t if test is None else test & t
        cols[name] = test.cast("int")
    any_name, any_cols = ANY_RAS_PATHWAY
    test = None
    for column in any_cols:
        t = F.col(column).eqNullSafe(F.lit("M"))
        test = t if test is None else test | t
    cols[any_name] = test.cast("int")
    return df.withColumns(cols)


def _missing_numeric(c: Column) -> Column:
    return c.isNull() | F.isnan(c)


def exact_median(df: DataFrame, value_col: str, group_cols: list[str]) -> DataFrame:
    """Exact median of the non-missing values (null and NaN are missing) per
    group; an even count averages the two middle values."""
    return exact_quantiles(df, value_col, group_cols, {"median": 0.5})


def _join_groups(left: DataFrame, right: DataFrame, group_cols: list[str],
                 how: str = "inner", broadcast: bool = True) -> DataFrame:
    """Join on fit-group columns (null matches null); ``right`` is small."""
    r = right.select(*[F.col(c).alias(f"_g_{c}") for c in group_cols],
                     *[c for c in right.columns if c not in group_cols])
    if broadcast:
        r = F.broadcast(r)
    cond = F.lit(True)
    for c in group_cols:
        cond = cond & F.col(c).eqNullSafe(F.col(f"_g_{c}"))
    return left.join(r, cond, how).drop(*[f"_g_{c}" for c in group_cols])


def numeric_columns(numeric: str | list[str] | None) -> list[str]:
    """The numeric features as a list: one name, several or none."""
    return [numeric] if isinstance(numeric, str) else list(numeric or [])


def fit_statistics(train: DataFrame, group_cols: list[str] | None = None,
                   markers: list[str] | None = None, numeric: str | list[str] | None = NUMERIC,
                   label_col: str | None = None) -> DataFrame:
    """Fit imputation, one-hot and scaling statistics per fit group.

    Columns: the group columns, ``n`` rows, per marker ``<m>_mode`` and
    ``<m>_vocab`` (sorted array of the values seen), and for each ``numeric``
    column ``<numeric>_median``, ``<numeric>_mean`` and ``<numeric>_std`` (of
    the median-imputed column, population deviation). With ``label_col``,
    also the balanced class weights ``weight_0`` and ``weight_1``.

    Every group is one row, so the result is as small as the number of fits.
    """
    group_cols = list(group_cols or [])
    markers = markers or L.MARKERS
    g = group_cols or ["_fit"]
    base = train if group_cols else train.withColumn("_fit", F.lit(0))
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n")]
    for m in markers:
        aggs.append(F.mode(F.col(m), deterministic=True).alias(f"{m}_mode"))
        aggs.append(F.array_sort(F.collect_set(F.col(m))).alias(f"{m}_vocab"))
    if label_col:
        for c in (0, 1):
            aggs.append(F.count_if(F.col(label_col) == c).alias(f"_n{c}"))
    stats = base.groupBy(*g).agg(*aggs)
    if label_col:
        stats = stats.withColumns({
            f"weight_{c}": F.when(F.col(f"_n{c}") > 0,
                                  F.col("n").cast("double") / (2.0 * F.col(f"_n{c}")))
            for c in (0, 1)}).drop("_n0", "_n1")
    numeric = numeric_columns(numeric)
    if numeric:
        filled, moments = base.select(*g, *numeric), []
        for c in numeric:
            med = exact_median(base, c, g).withColumnRenamed("median", f"{c}_median")
            stats = _join_groups(stats, med, g, "left", broadcast=False)
            filled = _join_groups(filled, med, g, "left")
            moments += [F.avg(imputed_numeric(c)).alias(f"{c}_mean"),
                        F.stddev_pop(imputed_numeric(c)).alias(f"{c}_std")]
        stats = _join_groups(stats, filled.groupBy(*g).agg(*moments), g, "left", broadcast=False)
    return stats


def imputed_marker(m: str) -> Column:
    """Marker value with nulls replaced by the fitted mode (needs the stats joined)."""
    return F.coalesce(F.col(m), F.col(f"{m}_mode"))


def imputed_numeric(numeric: str = NUMERIC) -> Column:
    """Numeric value with null and NaN replaced by the fitted median."""
    return F.when(_missing_numeric(F.col(numeric)), F.col(f"{numeric}_median")) \
        .otherwise(F.col(numeric))


def scaled_numeric(numeric: str = NUMERIC) -> Column:
    """(imputed - mean) / population deviation; 0 when the deviation is 0."""
    std = F.col(f"{numeric}_std")
    return F.when(std > 0, (imputed_numeric(numeric) - F.col(f"{numeric}_mean")) / std) \
        .otherwise(F.lit(0.0))


def one_hot_block(markers: list[str] | None = None) -> Column:
    """Concatenated indicators of each imputed marker over its fitted vocabulary."""
    markers = markers or L.MARKERS
    return F.concat(*[_indicators(m) for m in markers])


def _indicators(m: str) -> Column:
    """1.0 / 0.0 per fitted category of marker ``m`` (array transform)."""
    value = imputed_marker(m)

    def hit(category: Column) -> Column:
        return F.coalesce((value == category).cast("double"), F.lit(0.0))

    return F.transform(F.col(f"{m}_vocab"), hit)


def feature_vector(numeric: str | list[str] | None = NUMERIC, interactions: bool = False,
                   markers: list[str] | None = None) -> Column:
    """The model input: [scaled numeric] + one-hot block [+ interactions]."""
    parts = [F.array(*map(scaled_numeric, numeric_columns(numeric)))] if numeric else []
    parts.append(one_hot_block(markers))
    if interactions:
        parts.append(F.array(*[F.col(n).cast("double") for n in INTERACTION_NAMES]))
    return F.concat(*parts)


def apply_statistics(df: DataFrame, stats: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Join each row to its fit group's statistics (a broadcast of one row per
    group). Rows outside the fitting rows use the same statistics."""
    group_cols = list(group_cols or [])
    if not group_cols:
        return _join_groups(df.withColumn("_fit", F.lit(0)), stats, ["_fit"]).drop("_fit")
    return _join_groups(df, stats, group_cols)


def stat_columns(stats: DataFrame, group_cols: list[str] | None = None) -> list[str]:
    keep = set(group_cols or [])
    return [c for c in stats.columns if c not in keep and c != "_fit"]


def assemble(df: DataFrame, stats: DataFrame, group_cols: list[str] | None = None,
             numeric: str | list[str] | None = NUMERIC, interactions: bool = False,
             out_col: str = "features", markers: list[str] | None = None) -> DataFrame:
    """Add ``out_col`` (ARRAY<DOUBLE>) from fitted statistics; interaction
    columns must already be present when ``interactions`` is set."""
    joined = apply_statistics(df, stats, group_cols)
    out = joined.withColumn(out_col, feature_vector(numeric, interactions, markers))
    return out.drop(*stat_columns(stats, group_cols))


def to_vector(df: DataFrame, array_col: str = "features", out_col: str = "features_vec") -> DataFrame:
    """ARRAY<DOUBLE> to an MLlib vector column (for MLlib estimators)."""
    from pyspark.ml.functions import array_to_vector
    return df.withColumn(out_col, array_to_vector(F.col(array_col)))
