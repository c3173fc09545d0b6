"""Feature jobs over the distinct rows of ``cohort_cases``.

All statistics here are fitted on all distinct rows (the modelling jobs fit
them on training rows only). Each ``*_SQL`` constant states the result in
plain SQL over a view ``cohort_cases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators import features as FE
from prognos.operators.profile import distinct_cases
from prognos.sources import tables

_CASES = "cases AS (SELECT DISTINCT * FROM cohort_cases)"

_MODES = """modes AS (SELECT
  (SELECT msi_status FROM cases WHERE msi_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS msi_m,
  (SELECT kras_status FROM cases WHERE kras_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS kras_m,
  (SELECT ras_status FROM cases WHERE ras_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS ras_m,
  (SELECT nras_status FROM cases WHERE nras_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS nras_m,
  (SELECT braf_status FROM cases WHERE braf_status IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS braf_m)"""

_IMPUTED = """imputed AS (SELECT c.*, coalesce(msi_status, msi_m) AS msi_i, coalesce(kras_status, kras_m) AS kras_i,
  coalesce(ras_status, ras_m) AS ras_i, coalesce(nras_status, nras_m) AS nras_i,
  coalesce(braf_status, braf_m) AS braf_i FROM cases c, modes)"""

_VOCAB = """vocab AS (SELECT list_sort(list(DISTINCT msi_i)) AS v_msi, list_sort(list(DISTINCT kras_i)) AS v_kras,
  list_sort(list(DISTINCT ras_i)) AS v_ras, list_sort(list(DISTINCT nras_i)) AS v_nras,
  list_sort(list(DISTINCT braf_i)) AS v_braf FROM imputed)"""

_ONE_HOT_EXPR = """list_concat(
    list_transform(v_msi, lambda x: CAST(coalesce(msi_i = x, false) AS DOUBLE)),
    list_transform(v_kras, lambda x: CAST(coalesce(kras_i = x, false) AS DOUBLE)),
    list_transform(v_ras, lambda x: CAST(coalesce(ras_i = x, false) AS DOUBLE)),
    list_transform(v_nras, lambda x: CAST(coalesce(nras_i = x, false) AS DOUBLE)),
    list_transform(v_braf, lambda x: CAST(coalesce(braf_i = x, false) AS DOUBLE)))"""

_SCALED = """med AS (SELECT median(tmb) AS m FROM cases WHERE tmb IS NOT NULL AND NOT isnan(tmb)),
tmb_i AS (SELECT case_id, CASE WHEN tmb IS NULL OR isnan(tmb) THEN m ELSE tmb END AS t FROM cases, med),
mom AS (SELECT avg(t) AS mu, stddev_pop(t) AS sd FROM tmb_i),
scaled AS (SELECT case_id, CASE WHEN sd > 0 THEN (t - mu) / sd ELSE 0.0 END AS tmb_scaled FROM tmb_i, mom)"""

_INTERACT = """inter AS (SELECT case_id,
  CAST(coalesce(braf_status = 'M' AND kras_status = 'WT', false) AS INTEGER) AS braf_M_kras_WT,
  CAST(coalesce(braf_status = 'M' AND msi_status = 1, false) AS INTEGER) AS braf_M_msi_pos,
  CAST(coalesce(braf_status = 'M' AND msi_status = 0, false) AS INTEGER) AS braf_M_msi_neg,
  CAST(coalesce(kras_status = 'M' AND nras_status = 'M', false) AS INTEGER) AS kras_M_nras_M,
  CAST(coalesce(kras_status = 'M', false) OR coalesce(nras_status = 'M', false)
       OR coalesce(braf_status = 'M', false) AS INTEGER) AS any_ras_pathway_M FROM cases)"""

INTERACTIONS_SQL = f"WITH {_CASES}, {_INTERACT} SELECT * FROM inter"

MODE_IMPUTED_SQL = f"""WITH {_CASES}, {_MODES}, {_IMPUTED}
SELECT case_id, msi_i AS msi_status, kras_i AS kras_status, ras_i AS ras_status,
  nras_i AS nras_status, braf_i AS braf_status FROM imputed
"""

MEDIAN_IMPUTED_SQL = f"""WITH {_CASES}, {_SCALED}
SELECT case_id, t AS tmb FROM tmb_i
"""

ONE_HOT_SQL = f"""WITH {_CASES}, {_MODES}, {_IMPUTED}, {_VOCAB}
SELECT case_id, {_ONE_HOT_EXPR} AS features FROM imputed, vocab
"""

STANDARD_SCALED_SQL = f"""WITH {_CASES}, {_SCALED}
SELECT case_id, tmb_scaled FROM scaled
"""

ASSEMBLED_SQL = f"""WITH {_CASES}, {_MODES}, {_IMPUTED}, {_VOCAB}, {_SCALED}
SELECT i.case_id, i.died_within_5_years AS label,
  list_concat([s.tmb_scaled], {_ONE_HOT_EXPR}) AS features
FROM imputed i JOIN scaled s USING (case_id), vocab
"""

ASSEMBLED_WITH_INTERACTIONS_SQL = f"""WITH {_CASES}, {_MODES}, {_IMPUTED}, {_VOCAB}, {_INTERACT}
SELECT i.case_id, i.died_within_5_years AS label,
  list_concat({_ONE_HOT_EXPR}, [CAST(braf_M_kras_WT AS DOUBLE), CAST(braf_M_msi_pos AS DOUBLE),
    CAST(braf_M_msi_neg AS DOUBLE), CAST(kras_M_nras_M AS DOUBLE), CAST(any_ras_pathway_M AS DOUBLE)]) AS features
FROM imputed i JOIN inter USING (case_id), vocab
"""

FEATURE_LABEL_SQL = f"""WITH {_CASES}
SELECT case_id, died_within_5_years AS label, msi_status, kras_status, ras_status, nras_status,
  braf_status, tmb FROM cases
"""


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_cases(tables.cohort_cases(spark, data_dir))


def _fitted(spark: SparkSession, data_dir: str, numeric: bool = True) -> tuple[DataFrame, DataFrame]:
    cases = _cases(spark, data_dir)
    stats = FE.fit_statistics(cases, numeric=FE.NUMERIC if numeric else None)
    return cases, stats


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five 0/1 marker interaction columns per case, from raw values."""
    return FE.interaction_features(_cases(spark, data_dir)).select("case_id", *FE.INTERACTION_NAMES)


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers with nulls replaced by each marker's most frequent value."""
    cases, stats = _fitted(spark, data_dir, numeric=False)
    joined = FE.apply_statistics(cases, stats)
    return joined.select("case_id", *[FE.imputed_marker(m).alias(m) for m in L.MARKERS])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """tmb with null and NaN replaced by its exact median."""
    cases, stats = _fitted(spark, data_dir)
    joined = FE.apply_statistics(cases, stats)
    return joined.select("case_id", FE.imputed_numeric().alias("tmb"))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-imputed tmb scaled to mean 0 and unit population deviation."""
    cases, stats = _fitted(spark, data_dir)
    joined = FE.apply_statistics(cases, stats)
    return joined.select("case_id", FE.scaled_numeric().alias("tmb_scaled"))


def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mode-imputed markers as indicators over the categories seen when fitting."""
    cases, stats = _fitted(spark, data_dir, numeric=False)
    joined = FE.apply_statistics(cases, stats)
    return joined.select("case_id", FE.one_hot_block().alias("features"))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model input per case: [scaled tmb] + one-hot markers, with the label."""
    cases, stats = _fitted(spark, data_dir)
    out = FE.assemble(cases, stats)
    return out.select("case_id", F.col(L.TARGET).alias("label"), "features")


def assemble_with_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternative input: one-hot markers + the five interaction columns."""
    cases = FE.interaction_features(_cases(spark, data_dir))
    stats = FE.fit_statistics(cases, numeric=None)
    out = FE.assemble(cases, stats, numeric=None, interactions=True)
    return out.select("case_id", F.col(L.TARGET).alias("label"), "features")


def checked_label(label: str = L.TARGET) -> F.Column:
    """The outcome as INT; evaluating a null or non-0/1 value fails the job."""
    ok = F.col(label).isin(0, 1)
    return F.when(ok, F.col(label)).otherwise(
        F.raise_error(F.concat(F.lit("invalid outcome label: "),
                               F.coalesce(F.col(label).cast("string"), F.lit("null"))))).cast("int")


def feature_label_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers, tmb and the integer label per case; fails on a missing or
    invalid label."""
    cases = _cases(spark, data_dir)
    return cases.select("case_id", checked_label().alias("label"), *L.MARKERS, "tmb")
