"""Feature and split jobs against plain SQL, plus edge cases on built tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prognos.operators import features as FE
from prognos.operators import splits as SP
from prognos.plans import features as fjobs
from prognos.plans import splits as sjobs
from tests.conftest import assert_same_as_sql

FEATURE_CASES = [
    ("interaction_features", fjobs.INTERACTIONS_SQL),
    ("impute_mode", fjobs.MODE_IMPUTED_SQL),
    ("impute_median", fjobs.MEDIAN_IMPUTED_SQL),
    ("one_hot", fjobs.ONE_HOT_SQL),
    ("standard_scale", fjobs.STANDARD_SCALED_SQL),
    ("assemble_features", fjobs.ASSEMBLED_SQL),
    ("assemble_with_interactions", fjobs.ASSEMBLED_WITH_INTERACTIONS_SQL),
    ("feature_label_frame", fjobs.FEATURE_LABEL_SQL),
]

SPLIT_CASES = [
    ("stratified_split", sjobs.STRATIFIED_SPLIT_SQL),
    ("train_val_test_split", sjobs.TRAIN_VAL_TEST_SQL),
    ("split_profile", sjobs.SPLIT_PROFILE_SQL),
    ("repeated_stratified_kfold", sjobs.KFOLD_SQL),
    ("inner_validation_split", sjobs.INNER_SPLIT_SQL),
    ("fold_preprocessing_stats", sjobs.FOLD_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", FEATURE_CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_feature_jobs_match_sql(spark, folder, name, sql, request):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(fjobs, name)(spark, path), sql, path)


@pytest.mark.parametrize("name,sql", SPLIT_CASES)
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_split_jobs_match_sql(spark, folder, name, sql, request):
    path = request.getfixturevalue(folder)
    assert_same_as_sql(getattr(sjobs, name)(spark, path), sql, path)


def _cases(spark, rows):
    """Small case rows built for the test: (case_id, label, msi, kras, tmb)."""
    return spark.createDataFrame(rows, "case_id string, died_within_5_years int, "
                                       "msi_status int, kras_status string, tmb double")


def test_mode_tie_takes_smallest_and_median_interpolates(spark):
    df = _cases(spark, [("a", 0, 1, "b", 1.0), ("b", 1, 1, "b", 2.0), ("c", 0, 0, "a", 3.0),
                        ("d", 1, 0, "a", 10.0), ("e", 0, None, None, None)])
    stats = FE.fit_statistics(df, markers=["msi_status", "kras_status"]).first()
    assert stats.msi_status_mode == 0 and stats.kras_status_mode == "a"
    assert stats.tmb_median == 2.5


def test_constant_numeric_scales_to_zero_and_unseen_category_is_zero(spark):
    train = _cases(spark, [("a", 0, 0, "M", 5.0), ("b", 1, 1, "WT", 5.0)])
    other = _cases(spark, [("z", 0, 0, "FAIL", 7.0)])
    stats = FE.fit_statistics(train, markers=["msi_status", "kras_status"])
    out = other.join(F.broadcast(stats.withColumn("_k", F.lit(1))), F.lit(1) == F.col("_k"))
    row = out.select(FE.scaled_numeric().alias("s"),
                     FE.one_hot_block(["msi_status", "kras_status"]).alias("f")).first()
    assert row.s == 0.0 and row.f == [1.0, 0.0, 0.0, 0.0]


def test_interactions_treat_null_as_false(spark):
    df = spark.createDataFrame([("a", None, "M", None, None), ("b", 1, "M", "WT", "WT")],
                               "case_id string, msi_status int, braf_status string, "
                               "kras_status string, nras_status string")
    rows = {r.case_id: r for r in FE.interaction_features(df).collect()}
    assert [rows["a"][n] for n in FE.INTERACTION_NAMES] == [0, 0, 0, 0, 1]
    assert [rows["b"][n] for n in FE.INTERACTION_NAMES] == [1, 1, 0, 0, 1]


def test_split_sizes_match_the_study_table(spark):
    # 423 made-up cases with 159 positives.
    rows = [(f"k{i}", 1 if i < 159 else 0) for i in range(423)]
    df = spark.createDataFrame(rows, "case_id string, died_within_5_years int")
    sizes = {r.split: (r.n, r.positives) for r in SP.split_sizes(df).collect()}
    assert sizes == {"train": (295, 111), "validation": (64, 24), "test": (64, 24)}
    split = SP.train_val_test_split(df)
    got = {r.split: (r.n, r.p) for r in split.groupBy("split").agg(
        F.count("*").alias("n"), F.sum("died_within_5_years").alias("p")).collect()}
    assert got == sizes


def test_split_ignores_partitioning(spark, sf):
    cases = spark.read.parquet(f"{sf}/cohort_cases.parquet").dropDuplicates(["case_id"])
    a = {r.case_id: r.split for r in SP.train_val_test_split(cases.repartition(3)).collect()}
    b = {r.case_id: r.split for r in SP.train_val_test_split(cases.repartition(17)).collect()}
    assert a == b


def test_folds_are_balanced(spark, sf):
    cases = spark.read.parquet(f"{sf}/cohort_cases.parquet").dropDuplicates(["case_id"])
    folds = SP.repeated_stratified_kfold(cases)
    per = folds.groupBy("repeat", "fold").agg(
        F.count("*").alias("n"), F.sum("died_within_5_years").alias("p"))
    spread = per.groupBy("repeat").agg((F.max("n") - F.min("n")).alias("dn"),
                                       (F.max("p") - F.min("p")).alias("dp")).collect()
    assert len(spread) == 5 and all(r.dn <= 1 and r.dp <= 1 for r in spread)
    assert folds.groupBy("case_id", "repeat").count().where("count > 1").count() == 0


def test_folds_ignore_partitioning(spark, sf):
    cases = spark.read.parquet(f"{sf}/cohort_cases.parquet").dropDuplicates(["case_id"])
    a = {(r.case_id, r.repeat): r.fold for r in SP.repeated_stratified_kfold(cases.repartition(2)).collect()}
    b = {(r.case_id, r.repeat): r.fold for r in SP.repeated_stratified_kfold(cases.repartition(13)).collect()}
    assert a == b


def test_split_neither_sorts_nor_shuffles_the_table(spark):
    """Only the last row held out is looked for; sizes stay exact where ids repeat."""
    cases = spark.range(400).select(F.concat(F.lit("C"), F.col("id") % 3).alias("case_id"),
                                    (F.col("id") % 4 == 0).cast("int").alias("died_within_5_years"))
    for frame in (cases, cases.withColumn("case_id", F.monotonically_increasing_id().cast("string"))):
        parts = SP.stratified_split(frame, 0.15)
        found = {tuple(r) for r in parts.groupBy("part", "died_within_5_years").count().collect()}
        assert found == {("holdout", 1, 15), ("holdout", 0, 45), ("train", 1, 85), ("train", 0, 255)}
    plan = parts._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange hashpartitioning" not in plan
