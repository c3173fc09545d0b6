"""The saved risk model against a computation by hand, and label files."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from prognos.operators.profile import distinct_cases
from prognos.plans import deploy, models
from prognos.sources import tables
from prognos.sources.label_files import read_label_files


def test_saved_model_scores_new_cases(spark, sf, tmp_path):
    cases = distinct_cases(tables.cohort_cases(spark, sf))
    model = deploy.RiskModel.load(spark, deploy.fit_risk_model(cases).save(str(tmp_path / "model")))
    known = model.score(cases).select("case_id", "score").join(
        models.logistic_regression(spark, sf).withColumnRenamed("score", "again"), "case_id")
    assert known.where("abs(score - again) < 1e-8").count() == cases.count()

    odds = {r.feature: r.odds_ratio for r in model.odds().collect()}
    stats = model.fitted.first()
    new = spark.createDataFrame(
        [("a", 1, "M", "WT", None, "WT", None), ("b", None, "unseen", "M", "M", "M", float("nan")),
         ("c", 0, "WT", "WT", "WT", "FAIL", 12.5)],
        "case_id string, msi_status int, kras_status string, ras_status string, nras_status string, "
        "braf_status string, tmb double")
    for row in model.score(new).collect():
        tmb = row.tmb if row.tmb is not None and not math.isnan(row.tmb) else stats.tmb_median
        chance = odds["intercept"] * odds["tmb"] ** ((tmb - stats.tmb_mean) / stats.tmb_std)
        for marker in ("msi_status", "kras_status", "ras_status", "nras_status", "braf_status"):
            value = row[marker] if row[marker] is not None else stats[f"{marker}_mode"]
            chance *= odds.get(f"{marker}={value}", 1.0)
        assert abs(row.score - chance / (1 + chance)) < 1e-9


def test_odds_of_a_marker_multiply_to_one(spark, sf):
    odds = deploy.risk_factor_odds(spark, sf).where("feature like '%=%'")
    per_marker = odds.groupBy(F.split("feature", "=")[0]).agg(F.product("odds_ratio").alias("p")).collect()
    assert len(per_marker) == 5 and all(abs(r.p - 1) < 1e-6 for r in per_marker)


def test_rows_of_label_files(spark, tmp_path):
    """The files are made up: quotes, line breaks and white space stay."""
    (tmp_path / "CRC001_kras_status_train.csv").write_text(
        'note,case_id,label\n"a\nb, ""c""",T1, M \n,,NA\nx,T1," "\n,"T,\n""2""",\n')
    (tmp_path / "QC-CTRL_msi_status_test.csv").write_text("note,case_id,label\n,T9,1\n")
    assert {tuple(r) for r in read_label_files(spark, str(tmp_path)).collect()} == {
        ("CRC001", "kras_status", "train", 1, "T1", " M "), ("CRC001", "kras_status", "train", 2, None, "NA"),
        ("CRC001", "kras_status", "train", 3, "T1", " "), ("CRC001", "kras_status", "train", 4, 'T,\n"2"', None),
        ("QC-CTRL", "msi_status", "test", 1, "T9", "1")}
