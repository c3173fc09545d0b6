"""Readers for the study's tables, each with an explicit schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Reading with a fixed schema avoids a schema-inference pass over large inputs
and fails early when a column changes type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Raw lines of the per-attribute label files, as they land.
LABEL_SHARDS_SCHEMA = T.StructType([
    T.StructField("shard_row_id", T.LongType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("attribute", T.StringType()),
    T.StructField("shard", T.StringType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("note", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
])

# Wide case tables delivered by study sites, one row per case.
COHORT_CASES_SCHEMA = T.StructType([
    T.StructField("case_id", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("died_within_5_years", T.IntegerType()),
    T.StructField("msi_status", T.IntegerType()),
    T.StructField("kras_status", T.StringType()),
    T.StructField("ras_status", T.StringType()),
    T.StructField("nras_status", T.StringType()),
    T.StructField("braf_status", T.StringType()),
    T.StructField("tmb", T.DoubleType()),
])

# Logged predicted probabilities of earlier experiment runs.
MODEL_SCORES_SCHEMA = T.StructType([
    T.StructField("score_id", T.LongType()),
    T.StructField("model", T.StringType()),
    T.StructField("repeat", T.IntegerType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("split", T.StringType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("scored_at", T.TimestampType()),
])

# The compared model configurations.
MODEL_CONFIGS_SCHEMA = T.StructType([
    T.StructField("config_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("feature_set", T.StringType()),
    T.StructField("balanced_weights", T.BooleanType()),
    T.StructField("tuned_threshold", T.BooleanType()),
    T.StructField("hidden_layers", T.ArrayType(T.IntegerType())),
    T.StructField("l2", T.DoubleType()),
    T.StructField("max_epochs", T.IntegerType()),
    T.StructField("early_stopping", T.BooleanType()),
    T.StructField("patience", T.IntegerType()),
    T.StructField("n_trees", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("dropout", T.ArrayType(T.DoubleType())),
])

# One row per label attribute: role, valid values and display name.
MARKER_DICTIONARY_SCHEMA = T.StructType([
    T.StructField("attribute", T.StringType()),
    T.StructField("role", T.StringType()),
    T.StructField("allowed", T.ArrayType(T.StringType())),
    T.StructField("positive_value", T.StringType()),
    T.StructField("display_name", T.StringType()),
])

# Clinical values of the label_shards cases. A case can have several records.
CLINICAL_RECORDS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("case_id", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("ajcc_stage", T.StringType()),
    T.StructField("lymph_nodes", T.IntegerType()),
    T.StructField("tmb", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

SCHEMAS = {
    "clinical_records": CLINICAL_RECORDS_SCHEMA,
    "label_shards": LABEL_SHARDS_SCHEMA,
    "cohort_cases": COHORT_CASES_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "model_configs": MODEL_CONFIGS_SCHEMA,
    "marker_dictionary": MARKER_DICTIONARY_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, with its fixed schema when known."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def label_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "label_shards")


def clinical_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "clinical_records")


def cohort_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cohort_cases")


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_scores")


def model_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_configs")


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read CSV with a header row; an empty field is null.

    Pass ``schema`` for production inputs; without it the types are inferred,
    which costs an extra pass over the data.
    """
    reader = spark.read.option("header", True).option("nullValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)
