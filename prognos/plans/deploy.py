"""The recommended risk model as something to save, load and apply elsewhere.

A fitted model is one row: the preprocessing statistics and the coefficients of
the logistic regression. It is stored as a small Parquet table, so whatever
reads Parquet can apply it, and applying it is a broadcast of that row followed
by column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.functions import labels as L
from prognos.models import logistic
from prognos.operators import features as FE
from prognos.operators.profile import distinct_cases
from prognos.plans.cohort import case_feature_table
from prognos.plans.models import feature_width, fit_balanced_logistic
from prognos.session import new_run_path, pin
from prognos.sources import tables
from prognos.sources.sinks import write_parquet


@dataclass
class RiskModel:
    """``fitted``: one row with the statistics and ``coefficients``, the
    intercept first."""

    fitted: DataFrame

    def save(self, path: str) -> str:
        """Write the model to a new folder."""
        return write_parquet(self.fitted.coalesce(1), path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        return cls(spark.read.parquet(path))

    def score(self, cases: DataFrame) -> DataFrame:
        """Add ``score``, the probability of class 1, from a case's own markers
        and ``tmb``. Missing values take the fitted mode or median; a category
        that was not seen in fitting counts as none of the known ones."""
        weights = self.fitted.first()["coefficients"]
        rows = FE.assemble(cases, self.fitted.drop("coefficients"), out_col="_features")
        return rows.withColumn("score", logistic.score_column({0: weights}, "_features")).drop("_features")

    def odds(self) -> DataFrame:
        """``feature`` and ``odds_ratio``: the factor by which the odds of class 1
        change with each marker value and with one standard deviation of
        ``tmb``; for ``intercept``, the odds when all features are 0."""
        names = F.concat(F.array(F.lit("intercept"), F.lit(FE.NUMERIC)), *map(_names, L.MARKERS))
        return self.fitted.select(F.inline(F.arrays_zip(names.alias("feature"), F.col("coefficients").alias("b")))) \
            .toDF("feature", "b").select("feature", F.exp("b").alias("odds_ratio"))


def _names(marker: str) -> Column:
    """The names of a marker's indicator features, in their order."""
    return F.transform(f"{marker}_vocab", lambda value: F.concat(F.lit(f"{marker}="), value.cast("string")))


def fit_risk_model(cases: DataFrame, C: float = 1.0) -> RiskModel:
    """Class-balanced, L2-penalised logistic regression on the five markers and
    ``tmb``; statistics, weights and coefficients come from all ``cases``."""
    stats = pin(FE.fit_statistics(cases, numeric=FE.NUMERIC))
    width = feature_width(stats, numeric=True, interactions=False)
    feats = FE.assemble(cases, stats).withColumn("label", F.col(L.TARGET).cast("int"))
    weights = fit_balanced_logistic(pin(feats.select("features", "label")), width, C=C)[0]
    return RiskModel(stats.withColumn("coefficients", F.array(*map(F.lit, weights.tolist()))))


def deploy_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on the delivered cases, save it, and let the loaded copy
    score every case of the table built from the label files."""
    path = fit_risk_model(distinct_cases(tables.cohort_cases(spark, data_dir))).save(
        new_run_path(spark, "risk_model"))
    return RiskModel.load(spark, path).score(case_feature_table(spark, data_dir)).select(
        "case_id", L.TARGET, "score")


def risk_factor_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The odds ratios of the model fitted on the delivered cases."""
    return fit_risk_model(distinct_cases(tables.cohort_cases(spark, data_dir))).odds()
