"""Profiling jobs over the delivered case table (``cohort_cases``).

Rows equal in ``case_id`` are exact copies and count once. Each ``*_SQL``
constant states the job's result in plain SQL over a view ``cohort_cases``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators import profile as ops
from prognos.sources import tables

DISTINCT_CASES_SQL = "cases AS (SELECT DISTINCT * FROM cohort_cases)"

TABLE_SHAPE_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT CAST(count(*) AS BIGINT) AS n_rows, CAST(9 AS INTEGER) AS n_columns FROM cases
"""

NULL_COUNTS_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT 'case_id' AS "column", CAST(count(*) FILTER (WHERE case_id IS NULL) AS BIGINT) AS n_missing FROM cases
UNION ALL SELECT 'cohort', count(*) FILTER (WHERE cohort IS NULL) FROM cases
UNION ALL SELECT 'died_within_5_years', count(*) FILTER (WHERE died_within_5_years IS NULL) FROM cases
UNION ALL SELECT 'msi_status', count(*) FILTER (WHERE msi_status IS NULL) FROM cases
UNION ALL SELECT 'kras_status', count(*) FILTER (WHERE kras_status IS NULL) FROM cases
UNION ALL SELECT 'ras_status', count(*) FILTER (WHERE ras_status IS NULL) FROM cases
UNION ALL SELECT 'nras_status', count(*) FILTER (WHERE nras_status IS NULL) FROM cases
UNION ALL SELECT 'braf_status', count(*) FILTER (WHERE braf_status IS NULL) FROM cases
UNION ALL SELECT 'tmb', count(*) FILTER (WHERE tmb IS NULL OR isnan(tmb)) FROM cases
"""

CLASS_COUNTS_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT died_within_5_years AS label, CAST(count(*) AS BIGINT) AS n FROM cases GROUP BY 1
"""

_MARKER_LONG_SQL = """long AS (
  SELECT 'MSI' AS marker, msi_status = 1 AS positive, died_within_5_years AS y{g} FROM cases WHERE msi_status IS NOT NULL
  UNION ALL SELECT 'KRAS', kras_status = 'M', died_within_5_years{g} FROM cases WHERE kras_status IS NOT NULL
  UNION ALL SELECT 'RAS', ras_status = 'M', died_within_5_years{g} FROM cases WHERE ras_status IS NOT NULL
  UNION ALL SELECT 'NRAS', nras_status = 'M', died_within_5_years{g} FROM cases WHERE nras_status IS NOT NULL
  UNION ALL SELECT 'BRAF', braf_status = 'M', died_within_5_years{g} FROM cases WHERE braf_status IS NOT NULL
)"""

RATE_BY_MARKER_SQL = f"""WITH {DISTINCT_CASES_SQL}, {_MARKER_LONG_SQL.format(g='')}
SELECT marker, positive, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS deaths,
  100.0 * count(*) FILTER (WHERE y = 1) / count(*) AS rate_pct
FROM long GROUP BY marker, positive
"""

RATE_BY_MARKER_PER_COHORT_SQL = f"""WITH {DISTINCT_CASES_SQL}, {_MARKER_LONG_SQL.format(g=', cohort')}
SELECT cohort, marker, positive, CAST(count(*) AS BIGINT) AS n,
  CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS deaths,
  100.0 * count(*) FILTER (WHERE y = 1) / count(*) AS rate_pct
FROM long GROUP BY cohort, marker, positive
"""

RATE_PIVOT_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT kras_status,
  100.0 * avg(died_within_5_years) FILTER (WHERE braf_status = 'M') AS braf_M,
  100.0 * avg(died_within_5_years) FILTER (WHERE braf_status = 'WT') AS braf_WT
FROM cases WHERE kras_status IS NOT NULL AND braf_status IN ('M', 'WT')
GROUP BY kras_status
"""

COUNT_PIVOT_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT kras_status,
  CAST(CASE WHEN count(*) FILTER (WHERE braf_status = 'M') > 0
       THEN count(died_within_5_years) FILTER (WHERE braf_status = 'M') END AS BIGINT) AS braf_M,
  CAST(CASE WHEN count(*) FILTER (WHERE braf_status = 'WT') > 0
       THEN count(died_within_5_years) FILTER (WHERE braf_status = 'WT') END AS BIGINT) AS braf_WT
FROM cases WHERE kras_status IS NOT NULL AND braf_status IN ('M', 'WT')
GROUP BY kras_status
"""

MARKER_CROSSTAB_SQL = f"""WITH {DISTINCT_CASES_SQL},
long AS (
  SELECT 'msi_status' AS marker, coalesce(CAST(msi_status AS VARCHAR), 'missing') AS value, died_within_5_years AS y FROM cases
  UNION ALL SELECT 'kras_status', coalesce(kras_status, 'missing'), died_within_5_years FROM cases
  UNION ALL SELECT 'ras_status', coalesce(ras_status, 'missing'), died_within_5_years FROM cases
  UNION ALL SELECT 'nras_status', coalesce(nras_status, 'missing'), died_within_5_years FROM cases
  UNION ALL SELECT 'braf_status', coalesce(braf_status, 'missing'), died_within_5_years FROM cases
)
SELECT marker, value, CAST(count(*) FILTER (WHERE y = 0) AS BIGINT) AS n_alive,
  CAST(count(*) FILTER (WHERE y = 1) AS BIGINT) AS n_died
FROM long GROUP BY marker, value
"""

MISSINGNESS_RANKING_SQL = f"""WITH {DISTINCT_CASES_SQL},
counts AS (
  SELECT 'case_id' AS "column", CAST(count(*) FILTER (WHERE case_id IS NULL) AS BIGINT) AS n_missing FROM cases
  UNION ALL SELECT 'cohort', count(*) FILTER (WHERE cohort IS NULL) FROM cases
  UNION ALL SELECT 'died_within_5_years', count(*) FILTER (WHERE died_within_5_years IS NULL) FROM cases
  UNION ALL SELECT 'msi_status', count(*) FILTER (WHERE msi_status IS NULL) FROM cases
  UNION ALL SELECT 'kras_status', count(*) FILTER (WHERE kras_status IS NULL) FROM cases
  UNION ALL SELECT 'ras_status', count(*) FILTER (WHERE ras_status IS NULL) FROM cases
  UNION ALL SELECT 'nras_status', count(*) FILTER (WHERE nras_status IS NULL) FROM cases
  UNION ALL SELECT 'braf_status', count(*) FILTER (WHERE braf_status IS NULL) FROM cases
  UNION ALL SELECT 'tmb', count(*) FILTER (WHERE tmb IS NULL OR isnan(tmb)) FROM cases
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY n_missing, "column") AS INTEGER) AS position, "column", n_missing
  FROM counts WHERE n_missing > 0
)
SELECT * FROM ranked
UNION ALL SELECT 1, '(no missing values)', CAST(0 AS BIGINT) WHERE NOT EXISTS (SELECT 1 FROM ranked)
"""

CLASS_WEIGHTS_SQL = f"""WITH {DISTINCT_CASES_SQL}
SELECT died_within_5_years AS label, CAST(count(*) AS BIGINT) AS n,
  (SELECT count(*) FROM cases) / (2.0 * count(*)) AS weight
FROM cases GROUP BY 1
"""

SAMPLE_WEIGHTS_SQL = f"""WITH {DISTINCT_CASES_SQL},
w AS (SELECT died_within_5_years AS label, (SELECT count(*) FROM cases) / (2.0 * count(*)) AS weight
      FROM cases GROUP BY 1)
SELECT c.case_id, c.died_within_5_years AS label, w.weight FROM cases c JOIN w ON c.died_within_5_years = w.label
"""


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.distinct_cases(tables.cohort_cases(spark, data_dir))


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows and column count of the case table."""
    return ops.table_shape(_cases(spark, data_dir))


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column, zeros included; NaN in tmb counts."""
    return ops.null_counts(_cases(spark, data_dir))


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per outcome value."""
    return ops.class_counts(_cases(spark, data_dir))


def rate_by_marker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rate in the positive and negative group of each marker."""
    return ops.rate_by_marker(_cases(spark, data_dir))


def rate_by_marker_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marker outcome-rate table within every cohort, in one pass."""
    out = ops.rate_by_marker(_cases(spark, data_dir), group_cols=["cohort"])
    return out.select("cohort", "marker", "positive", "n", "deaths", "rate_pct")


def rate_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome rate (percent) by KRAS value and BRAF value (M, WT)."""
    return ops.rate_pivot(_cases(spark, data_dir))


def count_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case counts by KRAS value and BRAF value (M, WT)."""
    return ops.count_pivot(_cases(spark, data_dir))


def marker_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per marker and value (missing as its own level), counts per outcome."""
    return ops.marker_crosstab(_cases(spark, data_dir))


def missingness_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with missing values, fewest first, or one placeholder row."""
    return ops.missingness_ranking(ops.null_counts(_cases(spark, data_dir)))


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weight of each outcome class."""
    return ops.class_weights(_cases(spark, data_dir))


def sample_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case with its outcome and its class's balanced weight."""
    cases = _cases(spark, data_dir)
    out = ops.sample_weights(cases)
    return out.select("case_id", F.col(L.TARGET).alias("label"), "weight")
