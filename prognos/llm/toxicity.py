"""Predict harmful categories of texts with a chain of linear models.

Categories depend on each other, so they are predicted one after another, and
the probability of each is a feature of all later ones. A model's output on
its own training rows is too sure of itself; a later model that learnt from it
would trust it too much. The probabilities used for training therefore come
from models that did not see the row.

A text counts as its words and their beginnings. Insults form compounds and
endings that may each occur once only, but begin alike.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler, VectorSlicer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows that the models learn from, at most about.
TRAINING_ROWS = 20_000
FOLDS = 2
FEATURES = 1 << 16

# A longer word also counts by its first letters, so many of them.
BEGINNINGS = (5, 6, 7)

# Words and beginnings per category that tell its values apart best; the rest
# only adds noise.
TELLING = 100

# The sample is small, so few tasks keep the many short training steps cheap.
TRAINING_TASKS = 3


@dataclass
class CategoryChain:
    """The model of each category in order. A category of one value has that
    value in place of a model."""

    models: dict[str, PipelineModel | float] = field(default_factory=dict)


def with_words(rows: DataFrame) -> DataFrame:
    """Add how often each word and each beginning stands in ``text``, as a
    hashed vector ``words``."""
    tokens = F.split(F.lower("text"), r"\P{L}+")

    def begun(letters: int) -> Column:
        longer = F.filter("tokens", lambda word: F.length(word) > letters)
        return F.transform(longer, lambda word: F.concat(F.left(word, F.lit(letters)), F.lit("-")))

    parts = rows.withColumn("tokens", F.array_remove(tokens, "")).withColumn("parts", F.concat("tokens", *map(begun, BEGINNINGS)))
    return HashingTF(inputCol="parts", outputCol="words", numFeatures=FEATURES).transform(parts) \
        .drop("tokens", "parts")


def _probability(category: str) -> str:
    return f"p_{category}"


def _apply(rows: DataFrame, model: PipelineModel | float) -> DataFrame:
    if isinstance(model, float):
        return rows.withColumn("p", F.lit(model))
    return model.transform(rows).withColumn("p", vector_to_array("probability")[1]).drop(
        "telling", "features", "rawPrediction", "probability", "prediction")


def _fit(rows: DataFrame, category: str, earlier: list[str]) -> PipelineModel | float:
    """A model of one category, or its only value if the rows have just one."""
    labelled = rows.where(F.col(category).isNotNull())
    found = labelled.agg(F.avg(category), F.min(category), F.max(category)).first()
    if found[0] is None or found[1] == found[2]:
        return float(found[0] or 0.0)
    label = f"{category}_label"
    labelled = labelled.withColumn(label, F.col(category).cast("double"))
    # By the statistic itself: in a large sample many p-values are all 0.
    telling = ChiSquareTest.test(labelled, "words", label, flatten=True) \
        .orderBy(F.desc("statistic"), "featureIndex").limit(TELLING).collect()
    words = VectorSlicer(inputCol="words", outputCol="telling", indices=sorted(r.featureIndex for r in telling))
    inputs = VectorAssembler(inputCols=["telling", *map(_probability, earlier)], outputCol="features")
    learner = LogisticRegression(labelCol=label, maxIter=40, regParam=0.0001, standardization=False)
    return Pipeline(stages=[words, inputs, learner]).fit(labelled)


def fit_chain(labelled: DataFrame, categories: list[str], training_rows: int = TRAINING_ROWS
              ) -> CategoryChain:
    """Learn the 0/1 columns ``categories``, in this order, from ``text``.

    At most about ``training_rows`` rows are used, chosen by a hash of
    ``doc_id``. A null label leaves the row out for that category. A category
    with one value only is always predicted as that value, and as 0 if it has
    no labels.
    """
    chain = CategoryChain()
    labelled = labelled.where(F.col("text").isNotNull()).select("doc_id", "text", *categories)
    share = training_rows / max(labelled.count(), training_rows)
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    rows = with_words(drawn).select(
        "words", F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).alias("fold"), *categories) \
        .repartition(TRAINING_TASKS).persist()
    kept = [rows]
    try:
        for i, category in enumerate(categories):
            earlier = categories[:i]
            chain.models[category] = _fit(rows, category, earlier)
            if category == categories[-1]:
                break
            folds = [_apply(rows.where(F.col("fold") == f),
                            _fit(rows.where(F.col("fold") != f), category, earlier))
                     for f in range(FOLDS)]
            unseen = folds[0]
            for other in folds[1:]:
                unseen = unseen.unionByName(other)
            rows = unseen.withColumnRenamed("p", _probability(category)).persist()
            kept.append(rows)
    finally:
        for frame in kept:
            frame.unpersist()
    return chain


def predict_categories(docs: DataFrame, chain: CategoryChain) -> DataFrame:
    """``doc_id`` and the probability ``p_<category>`` of every category, one
    row per input row, from the whole text. A null text counts as empty. Other
    columns are ignored."""
    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    rows = with_words(rows).select("doc_id", "words")
    for category, model in chain.models.items():
        rows = _apply(rows, model).withColumnRenamed("p", _probability(category))
    return rows.drop("words")
