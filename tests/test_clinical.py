"""Exact quantiles against numpy, and the clinical reports against SQL, a model
fitted separately, and made-up cases with a known answer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from prognos.operators.profile import distinct_cases
from prognos.operators.ranking import exact_quantiles
from prognos.plans import clinical, deploy
from prognos.sources import tables
from tests.conftest import assert_same_as_sql, data_dir


def test_quantiles_match_numpy(spark):
    """Half of a group's values are equal; null, NaN and a null group occur."""
    rng = np.random.default_rng(7)
    groups = {"a": np.concatenate([np.full(500, 2.0), rng.normal(2, 50, 501)]), None: rng.normal(-3, 1, 40),
              "one": np.array([-0.5]), "four": np.array([10.0, 1.0, 3.0, 2.0])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows + [("a", None), ("a", float("nan")), ("none", None)], "g string, v double")
    wanted = {"low": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "high": 1.0}
    found = {r.g: [r[q] for q in wanted] for r in exact_quantiles(df, "v", ["g"], wanted).collect()}
    assert found.keys() == groups.keys()
    for g, values in groups.items():
        assert np.allclose(found[g], np.quantile(values, list(wanted.values())), rtol=1e-12, atol=1e-12)


def test_characteristics_match_sql(spark, odd):
    assert_same_as_sql(clinical.baseline_characteristics(spark, odd), clinical.BASELINE_CHARACTERISTICS_SQL, odd)


def test_characteristics_without_cases(spark, odd):
    empty = clinical.characteristics(clinical.cases_with_outcome(spark, odd).where("false"))
    rows = [tuple(r) for r in empty.collect()]
    assert len(rows) == 18
    assert all(r[2:] == ((0.0, 0.0) if r[1] == "missing" else (None, None)) for r in rows)


def test_a_telling_measure_lifts_the_auc(spark):
    """Made-up cases: age alone decides the outcome, the markers say nothing."""
    cases = spark.range(400).select(
        F.col("id").cast("string").alias("case_id"), (F.col("id") % 2).cast("int").alias("died_within_5_years"),
        F.lit(1).alias("msi_status"), *(F.lit("WT").alias(f"{g}_status") for g in ("kras", "ras", "nras", "braf")),
        F.lit("II").alias("ajcc_stage"), F.expr("if(id % 9 = 0, null, 40 + 30 * (id % 2) + id % 7)").alias("age"),
        F.lit(None).cast("int").alias("lymph_nodes"), F.lit(1.5).alias("tmb"))
    sets = {"markers": (clinical.L.MARKERS, []), "all": (clinical.CATEGORIES, clinical.MEASURES)}
    found = {r.feature_set: r for r in clinical.feature_lift(
        cases.where("id % 4 < 2"), cases.where("id % 4 >= 2"), sets).collect()}
    assert found["markers"].roc_auc == 0.5 and found["all"].roc_auc > 0.9
    assert all((r.n_fit, r.n_test) == (200, 200) for r in found.values())


def test_a_site_is_scored_by_the_model_of_the_others(spark):
    cases = distinct_cases(tables.cohort_cases(spark, data_dir("sf0.001"))).withColumn(
        "cohort", F.concat(F.lit("site"), F.crc32("cohort") % 3))
    scored, stats = clinical.held_out_sites(cases)
    others = deploy.fit_risk_model(cases.where("cohort != 'site1'"))
    again = others.score(cases.where("cohort = 'site1'")).select("case_id", F.col("score").alias("again"))
    both = scored.where("cohort = 'site1'").join(again, "case_id")
    assert scored.count() == cases.count() and {r.cohort for r in stats.collect()} == {"site0", "site1", "site2"}
    assert both.count() == again.count() == both.where("abs(score - again) < 1e-8").count() > 0


def test_reports_on_delivered_tables(spark, odd):
    sites = clinical.cross_site_validation(spark, odd).collect()
    cases = distinct_cases(tables.cohort_cases(spark, odd))
    assert {r.n + r.n_fit for r in sites} == {cases.count()}
    assert len(sites) == cases.select("cohort").distinct().count()
    lift = clinical.clinical_feature_lift(spark, odd).collect()
    assert {r.feature_set for r in lift} == {"markers", "markers_clinical"}
    assert len({(r.n_fit, r.n_test) for r in lift}) == 1 and all(0 <= r.roc_auc <= 1 for r in lift)
