"""Split and fold jobs over the distinct rows of ``cohort_cases``.

Membership is fixed by seed 42 and the case ids through ``md5(seed:purpose:
...:case_id)``; the ``*_SQL`` constants reproduce it in plain SQL over a view
``cohort_cases`` (and ``model_scores`` for the fold statistics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators import features as FE
from prognos.operators import splits as SP
from prognos.operators.metrics import distinct_scores
from prognos.operators.profile import distinct_cases
from prognos.sources import tables

_CASES = "cases AS (SELECT DISTINCT * FROM cohort_cases)"

# Quota expressions shared by the split SQL below.
_QUOTA = """q AS (SELECT count(*) AS n, count(*) FILTER (WHERE died_within_5_years = 1) AS p,
                CAST(ceil({f} * count(*)) AS BIGINT) AS h FROM {src}),
qq AS (SELECT n, p, h, CAST(ceil(h * p / n - 0.5) AS BIGINT) AS hp FROM q)"""

STRATIFIED_SPLIT_SQL = f"""WITH {_CASES}, {_QUOTA.format(f=0.15, src='cases')},
ranked AS (SELECT case_id, died_within_5_years AS y, row_number() OVER (PARTITION BY died_within_5_years
             ORDER BY md5(concat_ws(':', 42, 'holdout', case_id)), case_id) - 1 AS rk FROM cases)
SELECT case_id, CASE WHEN rk < CASE WHEN y = 1 THEN hp ELSE h - hp END THEN 'holdout' ELSE 'train' END AS part
FROM ranked, qq
"""

TRAIN_VAL_TEST_SQL = f"""WITH {_CASES}, {_QUOTA.format(f=0.15, src='cases')},
r1 AS (SELECT *, row_number() OVER (PARTITION BY died_within_5_years
         ORDER BY md5(concat_ws(':', 42, 'test', case_id)), case_id) - 1 AS rk FROM cases),
t1 AS (SELECT r1.*, rk < CASE WHEN died_within_5_years = 1 THEN hp ELSE h - hp END AS is_test FROM r1, qq),
rest AS (SELECT * EXCLUDE (rk, is_test) FROM t1 WHERE NOT is_test),
q2 AS (SELECT count(*) AS n, count(*) FILTER (WHERE died_within_5_years = 1) AS p,
         CAST(ceil((0.15 / 0.85) * count(*)) AS BIGINT) AS h FROM rest),
qq2 AS (SELECT n, p, h, CAST(ceil(h * p / n - 0.5) AS BIGINT) AS hp FROM q2),
r2 AS (SELECT *, row_number() OVER (PARTITION BY died_within_5_years
         ORDER BY md5(concat_ws(':', 42, 'validation', case_id)), case_id) - 1 AS rk FROM rest)
SELECT case_id, CASE WHEN rk < CASE WHEN died_within_5_years = 1 THEN hp ELSE h - hp END
  THEN 'validation' ELSE 'train' END AS split FROM r2, qq2
UNION ALL SELECT case_id, 'test' FROM t1 WHERE is_test
"""

SPLIT_PROFILE_SQL = f"""WITH {_CASES}, {_QUOTA.format(f=0.15, src='cases')},
s2 AS (SELECT n - h AS r, p - hp AS q, h AS t, hp AS tp FROM qq),
s3 AS (SELECT *, CAST(ceil((0.15 / 0.85) * r) AS BIGINT) AS v FROM s2),
s4 AS (SELECT *, CAST(ceil(v * q / r - 0.5) AS BIGINT) AS vp FROM s3)
SELECT 'train' AS split, CAST(r - v AS BIGINT) AS n, CAST(q - vp AS BIGINT) AS positives,
  (q - vp) / (r - v) AS positive_rate FROM s4
UNION ALL SELECT 'validation', v, vp, vp / v FROM s4
UNION ALL SELECT 'test', t, tp, tp / t FROM s4
"""

KFOLD_SQL = f"""WITH {_CASES},
rep AS (SELECT * FROM range(5) t(r)),
ranked AS (SELECT case_id, CAST(r AS INTEGER) AS "repeat", row_number() OVER (PARTITION BY r
             ORDER BY died_within_5_years, md5(concat_ws(':', 42, 'fold', r, case_id)), case_id) - 1 AS rk
           FROM cases, rep)
SELECT case_id, "repeat", CAST(rk % 5 AS INTEGER) AS fold FROM ranked
"""

INNER_SPLIT_SQL = f"""WITH folds AS ({KFOLD_SQL}),
labels AS (SELECT DISTINCT case_id, died_within_5_years AS y FROM cohort_cases),
tr AS (SELECT f."repeat", CAST(o.k AS INTEGER) AS fold, f.case_id, l.y FROM folds f
       JOIN labels l USING (case_id), range(5) o(k) WHERE o.k <> f.fold),
q AS (SELECT "repeat", fold, count(*) AS m, count(*) FILTER (WHERE y = 1) AS p,
        CAST(ceil(0.2 * count(*)) AS BIGINT) AS h FROM tr GROUP BY ALL),
qq AS (SELECT *, CAST(ceil(h * p / m - 0.5) AS BIGINT) AS hp FROM q),
ranked AS (SELECT tr.*, row_number() OVER (PARTITION BY tr."repeat", tr.fold, y
             ORDER BY md5(concat_ws(':', 42 + tr."repeat" * 5 + tr.fold, 'inner', case_id)), case_id) - 1 AS rk
           FROM tr)
SELECT r."repeat", r.fold, r.case_id,
  CASE WHEN rk < CASE WHEN y = 1 THEN hp ELSE h - hp END THEN 'tune' ELSE 'fit' END AS inner
FROM ranked r JOIN qq ON r."repeat" = qq."repeat" AND r.fold = qq.fold
"""

FOLD_STATS_SQL = f"""WITH {_CASES},
a AS (SELECT DISTINCT "repeat", fold, case_id FROM (SELECT DISTINCT score_id, "repeat", fold, case_id
        FROM model_scores WHERE split = 'cv' AND model = 'logreg_bal')),
fl AS (SELECT DISTINCT "repeat", fold FROM a),
tr AS (SELECT fl."repeat", fl.fold, c.* FROM a JOIN fl ON a."repeat" IS NOT DISTINCT FROM fl."repeat"
         AND a.fold IS DISTINCT FROM fl.fold JOIN cases c ON c.case_id = a.case_id),
g AS (SELECT "repeat", fold, CAST(count(*) AS BIGINT) AS n_train,
        count(*) / (2.0 * count(*) FILTER (WHERE died_within_5_years = 0)) AS weight_0,
        count(*) / (2.0 * count(*) FILTER (WHERE died_within_5_years = 1)) AS weight_1,
        median(tmb) FILTER (WHERE tmb IS NOT NULL AND NOT isnan(tmb)) AS tmb_median
      FROM tr GROUP BY ALL),
mm AS (SELECT "repeat", fold, msi_status AS v FROM tr WHERE msi_status IS NOT NULL GROUP BY "repeat", fold, msi_status
       QUALIFY row_number() OVER (PARTITION BY "repeat", fold ORDER BY count(*) DESC, msi_status) = 1),
km AS (SELECT "repeat", fold, kras_status AS v FROM tr WHERE kras_status IS NOT NULL GROUP BY "repeat", fold, kras_status
       QUALIFY row_number() OVER (PARTITION BY "repeat", fold ORDER BY count(*) DESC, kras_status) = 1),
bm AS (SELECT "repeat", fold, braf_status AS v FROM tr WHERE braf_status IS NOT NULL GROUP BY "repeat", fold, braf_status
       QUALIFY row_number() OVER (PARTITION BY "repeat", fold ORDER BY count(*) DESC, braf_status) = 1)
SELECT g."repeat", g.fold, n_train, weight_0, weight_1, mm.v AS msi_mode, km.v AS kras_mode,
  bm.v AS braf_mode, tmb_median
FROM g
LEFT JOIN mm ON g."repeat" IS NOT DISTINCT FROM mm."repeat" AND g.fold IS NOT DISTINCT FROM mm.fold
LEFT JOIN km ON g."repeat" IS NOT DISTINCT FROM km."repeat" AND g.fold IS NOT DISTINCT FROM km.fold
LEFT JOIN bm ON g."repeat" IS NOT DISTINCT FROM bm."repeat" AND g.fold IS NOT DISTINCT FROM bm.fold
"""


def _cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_cases(tables.cohort_cases(spark, data_dir))


def stratified_split(spark: SparkSession, data_dir: str, fraction: float = 0.15,
                     seed: int = SP.SEED) -> DataFrame:
    """Seeded two-way split: 'holdout' holds ceil(f * N) cases, stratified."""
    return SP.stratified_split(_cases(spark, data_dir), fraction, seed).select("case_id", "part")


def train_val_test_split(spark: SparkSession, data_dir: str, seed: int = SP.SEED) -> DataFrame:
    """Seeded 70/15/15 stratified split into train, validation and test."""
    return SP.train_val_test_split(_cases(spark, data_dir), seed).select("case_id", "split")


def split_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, positives and positive rate of each part of the 70/15/15 split."""
    return SP.split_sizes(_cases(spark, data_dir))


def repeated_stratified_kfold(spark: SparkSession, data_dir: str, k: int = 5,
                              repeats: int = 5, seed: int = SP.SEED) -> DataFrame:
    """Fold of every case in each of ``repeats`` stratified k-fold reshuffles."""
    folds = SP.repeated_stratified_kfold(_cases(spark, data_dir), k, repeats, seed)
    return folds.select("case_id", "repeat", "fold")


def inner_validation_split(spark: SparkSession, data_dir: str, k: int = 5,
                           repeats: int = 5, seed: int = SP.SEED) -> DataFrame:
    """Within each fold, the outer training cases split 80/20 into fit/tune."""
    folds = SP.repeated_stratified_kfold(_cases(spark, data_dir), k, repeats, seed)
    train = SP.training_rows(folds.select("case_id", "repeat", "fold", L.TARGET), k)
    inner = SP.inner_validation_split(train, k, seed)
    return inner.select("repeat", "fold", "case_id", "inner")


def fold_preprocessing_stats(spark: SparkSession, data_dir: str,
                             model: str = "logreg_bal") -> DataFrame:
    """Preprocessing statistics of every logged cross-validation fold, each
    fitted on that fold's training cases only, all folds in the same passes.

    Folds come from the logged cross-validation scores of ``model``; the
    training cases of (repeat, fold) are the cases scored in another fold of
    the same repeat.
    """
    logged = tables.model_scores(spark, data_dir).where((F.col("split") == "cv") & (F.col("model") == model))
    assign = (distinct_scores(logged)
              .select("repeat", F.col("fold").alias("_case_fold"), "case_id").distinct())
    fold_list = assign.select(F.col("repeat").alias("_r"), F.col("_case_fold").alias("fold")).distinct()
    train_keys = assign.join(
        F.broadcast(fold_list),
        F.col("repeat").eqNullSafe(F.col("_r")) & ~F.col("_case_fold").eqNullSafe(F.col("fold")))
    train = train_keys.select("repeat", "fold", "case_id").join(_cases(spark, data_dir), "case_id")
    stats = FE.fit_statistics(train, ["repeat", "fold"], label_col=L.TARGET)
    return stats.select(
        "repeat", "fold", F.col("n").alias("n_train"), "weight_0", "weight_1",
        F.col("msi_status_mode").cast("int").alias("msi_mode"),
        F.col("kras_status_mode").alias("kras_mode"), F.col("braf_status_mode").alias("braf_mode"),
        F.col("tmb_median"))
