"""The subpackage's operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.llm import (
    bpe,
    byte_repeats,
    chat,
    decontaminate,
    jaccard,
    language,
    neighbours,
    quality,
    secret_scan,
    toxicity,
    word_repeats,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Byte-pair encode and decode every document."""
    return bpe.encoding_digests(table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, among all others."""
    vectors = neighbours.usable_vectors(table(spark, data_dir, "embeddings"))
    return neighbours.search(vectors.where("vec_id % 100 = 0"), neighbours.build_index(vectors), k=10)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents whose word shingles are nearly the same."""
    return jaccard.jaccard_components(table(spark, data_dir, "documents"))


def remove_corpus_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    cleaned = word_repeats.remove_repeated_passages(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def remove_corpus_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long byte strings that already occur earlier in the corpus."""
    cleaned = byte_repeats.remove_repeated_strings(table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans",
                          F.sha2("kept", 256).alias("kept_sha256"))


def identify_corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model learnt from the labelled
    documents that are not held out."""
    docs = table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~language.held_out()))
    return language.identify_languages(docs, model).select(
        "doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def scan_corpus_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the secrets in every document."""
    return secret_scan.secret_report(table(spark, data_dir, "documents"))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render every conversation from each participant's side."""
    return chat.rotate_perspectives(table(spark, data_dir, "conversations"))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that contain benchmark items."""
    return decontaminate.find_leaks(table(spark, data_dir, "documents"),
                                    table(spark, data_dir, "benchmark"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that are more likely toxic than not, with the probability
    of every category. Quality comes first in the chain."""
    docs = table(spark, data_dir, "documents")
    labelled = docs.select("doc_id", "text").join(table(spark, data_dir, "labels"), "doc_id")
    chain = toxicity.fit_chain(labelled, ["quality", "toxic"])
    return toxicity.predict_categories(docs, chain).where("p_toxic > 0.5")


def score_corpus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a model learnt from the labelled
    documents that are not held out. Documents from 0.7 on are kept as good."""
    docs = table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labelled = docs.where(~held_out).select("doc_id", "text").join(
        table(spark, data_dir, "labels").select("doc_id", "quality"), "doc_id")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labelled))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))
