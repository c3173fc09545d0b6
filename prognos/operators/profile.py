"""Profiling of a case table: shape, missing values, outcome rates, pivots.

Every operator is one aggregation pass. Per-marker statistics are computed as
conditional aggregates in a single ``agg`` (map-side combined), then turned
into rows from the small aggregated result, instead of one pass per marker.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prognos.functions import labels as L

# Value that marks a marker's positive group, compared as text.
POSITIVE_VALUES = {"msi_status": "1", "kras_status": "M", "ras_status": "M",
                   "nras_status": "M", "braf_status": "M"}

# Placeholder row of missingness_ranking when no column has a missing value.
NO_MISSING_LABEL = "(no missing values)"


def distinct_cases(df: DataFrame, key: str = "case_id") -> DataFrame:
    """One row per case: rows equal in ``case_id`` are exact copies."""
    return df.dropDuplicates([key])


def display_name(marker: str) -> str:
    """Marker column name without ``_status``, upper-cased (``kras_status`` -> ``KRAS``)."""
    return marker.replace("_status", "").upper()


def _missing(df: DataFrame, column: str) -> Column:
    c = F.col(column)
    dtype = dict(df.dtypes)[column]
    if dtype in ("double", "float"):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def table_shape(cases: DataFrame) -> DataFrame:
    """One row: ``n_rows`` and ``n_columns``."""
    return cases.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows"),
                     F.lit(len(cases.columns)).cast("int").alias("n_columns"))


def null_counts(cases: DataFrame) -> DataFrame:
    """One row per column: ``column`` and ``n_missing`` (NaN counts as missing)."""
    wide = cases.agg(*[F.count_if(_missing(cases, c)).cast("bigint").alias(c)
                       for c in cases.columns])
    return wide.unpivot([], cases.columns, "column", "n_missing")


def class_counts(cases: DataFrame, target: str = L.TARGET) -> DataFrame:
    """One row per outcome value that occurs: ``label`` and ``n``."""
    return (cases.groupBy(F.col(target).alias("label"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("n")))


def rate_by_marker(cases: DataFrame, markers: list[str] | None = None,
                   target: str = L.TARGET, group_cols: list[str] | None = None,
                   positive_values: dict[str, str] | None = None) -> DataFrame:
    """Outcome rate in each marker's positive and negative group.

    Rows with a null marker are left out for that marker only; every non-null
    value other than the positive one (``FAIL`` included) is negative.
    ``group_cols`` computes the same table within each group (e.g. cohort).
    """
    markers = markers or L.MARKERS
    group_cols = group_cols or []
    positive_values = positive_values or POSITIVE_VALUES
    died = F.col(target) == F.lit(1)
    aggs, entries = [], []
    for i, m in enumerate(markers):
        present = F.col(m).isNotNull()
        pos = F.col(m).cast("string") == F.lit(positive_values[m])
        for flag, test in ((True, present & pos), (False, present & ~pos)):
            n, d = f"_n{i}{int(flag)}", f"_d{i}{int(flag)}"
            aggs += [F.count_if(test).alias(n), F.count_if(test & died).alias(d)]
            entries.append(F.struct(F.lit(display_name(m)).alias("marker"),
                                    F.lit(flag).alias("positive"),
                                    F.col(n).cast("bigint").alias("n"),
                                    F.col(d).cast("bigint").alias("deaths")))
    wide = cases.groupBy(*group_cols).agg(*aggs)
    rows = wide.select(*group_cols, F.inline(F.array(*entries)))
    return (rows.where(F.col("n") > 0)
            .withColumn("rate_pct", F.lit(100.0) * F.col("deaths") / F.col("n")))


def _pivot_rows(cases: DataFrame, row_col: str, col_col: str,
                col_values: list[str]) -> DataFrame:
    return cases.where(F.col(row_col).isNotNull() & F.col(col_col).isin(col_values))


def rate_pivot(cases: DataFrame, row_col: str = "kras_status", col_col: str = "braf_status",
               col_values: list[str] | None = None, target: str = L.TARGET) -> DataFrame:
    """100 x mean outcome per (row value, column value); empty cells are null.

    Rows with a null row value are dropped and only ``col_values`` columns
    are kept (``FAIL`` is removed from the default BRAF columns).
    """
    col_values = col_values or ["M", "WT"]
    kept = _pivot_rows(cases, row_col, col_col, col_values)
    aggs = [(F.avg(F.when(F.col(col_col) == F.lit(v), F.col(target))) * 100.0)
            .alias(f"braf_{v}" if col_col == "braf_status" else f"{col_col}_{v}")
            for v in col_values]
    return kept.groupBy(row_col).agg(*aggs)


def count_pivot(cases: DataFrame, row_col: str = "kras_status", col_col: str = "braf_status",
                col_values: list[str] | None = None, target: str = L.TARGET) -> DataFrame:
    """Non-null outcome counts per (row value, column value); a cell with no
    rows is null, not 0. The basis of :func:`rate_pivot`."""
    col_values = col_values or ["M", "WT"]
    kept = _pivot_rows(cases, row_col, col_col, col_values)
    aggs = []
    for v in col_values:
        in_cell = F.col(col_col) == F.lit(v)
        name = f"braf_{v}" if col_col == "braf_status" else f"{col_col}_{v}"
        aggs.append(F.when(F.count_if(in_cell) > 0,
                           F.count(F.when(in_cell, F.col(target)))).cast("bigint").alias(name))
    return kept.groupBy(row_col).agg(*aggs)


def marker_crosstab(cases: DataFrame, markers: list[str] | None = None,
                    target: str = L.TARGET) -> DataFrame:
    """Per marker and value (null as ``'missing'``): counts per outcome."""
    markers = markers or L.MARKERS
    long = (cases.select(target, *[F.col(m).cast("string").alias(m) for m in markers])
            .unpivot([target], markers, "marker", "value")
            .withColumn("value", F.coalesce(F.col("value"), F.lit("missing"))))
    return (long.groupBy("marker", "value")
            .agg(F.count_if(F.col(target) == 0).cast("bigint").alias("n_alive"),
                 F.count_if(F.col(target) == 1).cast("bigint").alias("n_died")))


def missingness_ranking(counts: DataFrame) -> DataFrame:
    """Columns with missing values, fewest first (ties by name), 1-based
    ``position``; one placeholder row when nothing is missing.

    ``counts`` is the output of :func:`null_counts`: one row per column, so
    the ranking window runs over a table as small as the schema.
    """
    missing = counts.where(F.col("n_missing") > 0)
    ranked = missing.select(
        F.row_number().over(Window.orderBy("n_missing", "column")).cast("int").alias("position"),
        "column", "n_missing")
    placeholder = (counts.agg(F.count_if(F.col("n_missing") > 0).alias("k"))
                   .where(F.col("k") == 0)
                   .select(F.lit(1).cast("int").alias("position"),
                           F.lit(NO_MISSING_LABEL).alias("column"),
                           F.lit(0).cast("bigint").alias("n_missing")))
    return ranked.unionByName(placeholder)


def class_weights(cases: DataFrame, label_col: str = L.TARGET,
                  group_cols: list[str] | None = None) -> DataFrame:
    """Balanced weight per class: ``N / (2 * n_c)``; ``group_cols`` fits one
    set of weights per group (e.g. per fold)."""
    group_cols = group_cols or []
    counts = cases.groupBy(*group_cols, F.col(label_col).alias("label")) \
        .agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    w = Window.partitionBy(*group_cols) if group_cols else Window.partitionBy()
    return counts.withColumn(
        "weight", F.sum("n").over(w).cast("double") / (F.lit(2.0) * F.col("n")))


def sample_weights(cases: DataFrame, label_col: str = L.TARGET,
                   weights: DataFrame | None = None) -> DataFrame:
    """Each row gets its class's balanced weight (broadcast: one row per class)."""
    weights = weights if weights is not None else class_weights(cases, label_col)
    small = weights.select(F.col("label").alias("_wl"), F.col("weight"))
    return cases.join(F.broadcast(small), F.col(label_col) == F.col("_wl"), "left").drop("_wl")

