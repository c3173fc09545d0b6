"""Clinical reports: how the two outcomes differ, whether clinical values add to
the markers, and how well the risk model carries over to a new site."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.operators import features as FE
from prognos.operators import metrics as M
from prognos.operators.profile import distinct_cases
from prognos.operators.ranking import exact_quantiles
from prognos.plans.cohort import CASE_FEATURES_SQL, case_feature_table, load_label_shards
from prognos.plans.models import balanced_logistic_scores
from prognos.session import pin
from prognos.sources import tables

CATEGORIES = [*L.MARKERS, "ajcc_stage"]
MEASURES = ["age", "lymph_nodes", "tmb"]
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

BASELINE_CHARACTERISTICS_SQL = f"""
WITH cases AS (SELECT *, died_within_5_years AS y FROM ({CASE_FEATURES_SQL}) WHERE died_within_5_years IS NOT NULL),
categories AS (
  SELECT y, unnest(['msi_status', 'kras_status', 'ras_status', 'nras_status', 'braf_status', 'ajcc_stage']) AS variable,
    unnest([msi_status::VARCHAR, kras_status, ras_status, nras_status, braf_status, ajcc_stage::VARCHAR]) AS level
  FROM cases),
measures AS (
  SELECT y, unnest(['age', 'lymph_nodes', 'tmb']) AS variable,
    unnest([age::DOUBLE, lymph_nodes::DOUBLE, tmb::DOUBLE]) AS value FROM cases),
everything AS (SELECT * FROM categories UNION ALL SELECT y, variable, value::VARCHAR FROM measures)
SELECT variable, level, (count(*) FILTER (y = 0))::DOUBLE AS survived, (count(*) FILTER (y = 1))::DOUBLE AS died
FROM categories WHERE level IS NOT NULL GROUP BY ALL
UNION ALL
SELECT variable, 'missing', (count(*) FILTER (y = 0 AND level IS NULL))::DOUBLE,
  (count(*) FILTER (y = 1 AND level IS NULL))::DOUBLE
FROM everything GROUP BY variable
UNION ALL
SELECT variable, 'q1', quantile_cont(value, 0.25) FILTER (y = 0), quantile_cont(value, 0.25) FILTER (y = 1)
FROM measures GROUP BY variable
UNION ALL
SELECT variable, 'median', quantile_cont(value, 0.5) FILTER (y = 0), quantile_cont(value, 0.5) FILTER (y = 1)
FROM measures GROUP BY variable
UNION ALL
SELECT variable, 'q3', quantile_cont(value, 0.75) FILTER (y = 0), quantile_cont(value, 0.75) FILTER (y = 1)
FROM measures GROUP BY variable
"""


def cases_with_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases of the label files with their clinical values and a known outcome."""
    return case_feature_table(spark, data_dir).where(F.col(L.TARGET).isNotNull())


def characteristics(cases: DataFrame) -> DataFrame:
    """``variable, level, survived, died``: the number of cases per category, the
    quartiles of each measure, and for all variables the level ``missing``."""
    outcome = F.col(L.TARGET)

    def row(variable: str, level, **more):
        return F.struct(F.lit(variable).alias("variable"), level.alias("level"), *(c.alias(n) for n, c in more.items()))

    def missing(variable: str, value: int):
        return F.count_if(F.col(variable).isNull() & (outcome == value)).cast("double")

    levels = cases.select(L.TARGET, F.inline(F.array(*(row(c, F.col(c).cast("string")) for c in CATEGORIES)))) \
        .where("level is not null").groupBy("variable", "level").agg(
            F.count_if(outcome == 0).cast("double").alias("survived"),
            F.count_if(outcome == 1).cast("double").alias("died"))
    gaps = cases.agg(F.array(*(row(c, F.lit("missing"), survived=missing(c, 0), died=missing(c, 1))
                               for c in CATEGORIES + MEASURES)).alias("rows")).select(F.inline("rows"))
    values = cases.select(L.TARGET, F.inline(F.array(*(
        F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in MEASURES))))
    quartiles = exact_quantiles(values, "value", ["variable", L.TARGET], QUARTILES) \
        .unpivot(["variable", L.TARGET], list(QUARTILES), "level", "value").groupBy("variable", "level").agg(
            F.max(F.when(outcome == 0, F.col("value"))).alias("survived"),
            F.max(F.when(outcome == 1, F.col("value"))).alias("died"))
    wanted = cases.sparkSession.createDataFrame(
        [(c, q) for c in MEASURES for q in QUARTILES], "variable string, level string")
    return levels.unionByName(gaps).unionByName(wanted.join(quartiles, ["variable", "level"], "left"))


def baseline_characteristics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markers, stage, age, lymph nodes and mutational burden of the cases that
    died within five years against those that survived."""
    return characteristics(pin(cases_with_outcome(spark, data_dir)))


def feature_lift(fitting: DataFrame, test: DataFrame,
                 feature_sets: dict[str, tuple[list[str], list[str]]]) -> DataFrame:
    """The test AUC of a logistic model per feature set, each given as its
    categories and its numbers: ``feature_set, n_fit, n_test, roc_auc``. The AUC
    is null if the test cases lack an outcome."""
    aucs, n_fit, n_test = None, fitting.count(), test.count()
    fitting, test = (rows.withColumn("task", F.lit(0)) for rows in (fitting, test))
    for name, (categories, numbers) in feature_sets.items():
        scored, _ = balanced_logistic_scores(fitting, test, numbers, categories)
        named = scored.select(F.lit(name).alias("feature_set"), F.col(L.TARGET).alias("label"), "score")
        auc = M.roc_auc(M.score_counts(named, ["feature_set"]), ["feature_set"], out_col="roc_auc")
        aucs = auc if aucs is None else aucs.unionByName(auc)
    sizes = test.sparkSession.createDataFrame(
        [(name, n_fit, n_test) for name in feature_sets], "feature_set string, n_fit bigint, n_test bigint")
    return sizes.join(aucs, "feature_set", "left")


def clinical_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much age, stage, lymph nodes and mutational burden add to the five
    markers. Cases whose outcome stands in the test shard are held out."""
    outcomes = load_label_shards(spark, data_dir).where(F.col("attribute") == L.TARGET).select("case_id", "shard")
    cases = pin(cases_with_outcome(spark, data_dir).join(outcomes, "case_id"))
    return feature_lift(cases.where("shard != 'test'"), cases.where("shard = 'test'"),
                        {"markers": (L.MARKERS, []), "markers_clinical": (CATEGORIES, MEASURES)})


def held_out_sites(cases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``cases`` with the ``score`` that a model fitted on all other cohorts gives
    them, and the statistics of each cohort's model. A case without a cohort
    helps to fit every model and is not scored. The number of cohorts must be
    small: a case is fitted on once for each of them."""
    known = cases.where("cohort is not null").select("cohort").distinct()
    sites = [r.cohort for r in known.orderBy("cohort").collect()]
    names = F.array(*map(F.lit, sites)).cast("array<string>")
    own = F.array_position(names, F.col("cohort")).cast("int") - 1
    tasks = F.array(*map(F.lit, range(len(sites)))).cast("array<int>")
    numbered = pin(cases.withColumn("_own", own))
    fitting = numbered.withColumn("task", F.explode(F.filter(tasks, lambda t: ~t.eqNullSafe(F.col("_own")))))
    scored, stats = balanced_logistic_scores(
        fitting.drop("_own"), numbered.where("_own is not null").withColumnRenamed("_own", "task"))
    return scored, stats.withColumn("cohort", F.element_at(names, F.col("task") + 1))


def cross_site_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metrics of the risk model at each cohort when it is fitted on the others
    only; null where those lack an outcome class."""
    cases = distinct_cases(tables.cohort_cases(spark, data_dir))
    scored, stats = held_out_sites(cases)
    scored = pin(scored.select("cohort", F.col(L.TARGET).alias("label"), "score"))
    block = M.metric_block(M.score_counts(scored, ["cohort"]), ["cohort"]).drop("n")
    fits = stats.select("cohort", F.col("n").alias("n_fit"),
                        (F.col("weight_0") + F.col("weight_1")).isNotNull().alias("_both"))
    sizes = cases.where("cohort is not null").groupBy("cohort").agg(F.count(F.lit(1)).alias("n"))
    return sizes.join(fits, "cohort", "left").join(block, "cohort", "left").select(
        "cohort", F.coalesce("n_fit", F.lit(0)).cast("bigint").alias("n_fit"), "n",
        *(F.when(F.col("_both"), F.col(m)).alias(m) for m in M.METRIC_NAMES))
