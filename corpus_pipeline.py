"""Turn a table of documents into token ids for training a language model.

The stages run one after another, and each works on what the one before kept.
All but the last return the columns of ``documents``. Between stages the rows
are written to the shared folder, so a lost executor costs no more than the
stage that it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import bpe, decontaminate, jaccard, language, secret_scan
from prognos.session import new_run_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without any language: no text, or no letters in it. If no
    document says its language, nothing else is dropped either."""
    return language.keep_identified(docs, language.fit_languages(docs))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same text keep the one with the smallest id.
    Documents without an id cannot be compared, so all of them stay."""
    kept = jaccard.jaccard_components(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(kept, "doc_id", "left_semi").select(docs.columns).unionByName(docs.where("doc_id is null"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item of the table ``benchmark``."""
    return decontaminate.remove_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return secret_scan.redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to."""
    return bpe.encode_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_of_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = new_run_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
