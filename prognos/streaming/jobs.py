"""Streaming jobs: the case table and evaluation metrics kept current.

Both jobs read their table as a file stream, apply each micro-batch in a
``foreachBatch`` sink to a :class:`VersionedTable`, and record progress in a
checkpoint folder (inside the shared ``spark.checkpoint.dir`` by default).
Stopping and restarting with the same folders resumes where the last
committed batch ended. The registered form runs until all available input is
processed (``availableNow``) and returns the current table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prognos.operators import labels as ops
from prognos.operators import metrics as M
from prognos.session import new_run_path
from prognos.sources import tables
from prognos.streaming.versioned import VersionedTable, empty_like, null_safe_anti_join


def _stream_source(spark: SparkSession, path: str, name: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(tables.SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A stream reads folders or patterns. This pattern matches the path alone,
    # be it a single file or a folder of part files.
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def cohort_upsert_stream(spark: SparkSession, source: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream label rows from ``source`` into the case table kept under
    ``root``; returns the table after all available input is applied.

    Per micro-batch: bad rows go to ``root/quarantine/batch=<id>``; good rows
    are merged into the stored wide table with the first-row rule (an earlier
    row by shard and ``shard_row_id`` replaces a stored value, a later one
    does not; new cases are inserted). No row is dropped for lateness.
    """
    table = VersionedTable(spark, f"{root}/table")
    empty_wide = ops.merge_wide(ops.good_rows(ops.tag_label_rows(
        empty_like(spark, tables.LABEL_SHARDS_SCHEMA))))

    def apply(batch: DataFrame, batch_id: int) -> None:
        # Read twice rather than kept: whole rows take far more memory than the
        # few columns that each step reads.
        tagged = ops.tag_label_rows(batch)
        ops.quarantine_rows(tagged).write.mode("overwrite").parquet(
            f"{root}/quarantine/batch={batch_id:012d}")
        updates = ops.merge_wide(ops.good_rows(tagged))
        previous = table.latest_before(batch_id)
        stored = table.read(previous) if previous is not None else empty_wide
        table.write(ops.upsert_wide(stored, updates), batch_id)

    stream = _stream_source(spark, source, "label_shards", max_files_per_trigger)
    _run(stream.writeStream.foreachBatch(apply), f"{root}/_checkpoint")
    latest = table.read_latest()
    wide = latest if latest is not None else empty_wide
    return ops.sorted_cohort(ops.public_cohort(wide))


def score_metrics_stream(spark: SparkSession, source: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream logged scores from ``source`` and keep the metric block of
    every group current under ``root``; returns the metrics after all
    available input is applied.

    State: the set of seen ``score_id`` (a repeated id is ignored wherever
    its copy falls) and positive/negative counts per group and distinct
    score, both in Spark's checkpointed state store. Each micro-batch's
    changed counts replace the stored ones, and the metrics of the stored
    counts are written as a new version.
    """
    counts_table = VersionedTable(spark, f"{root}/counts")
    metrics_table = VersionedTable(spark, f"{root}/metrics")
    keys = M.SCORE_GROUP + ["score"]
    empty_counts = M.score_counts(empty_like(spark, tables.MODEL_SCORES_SCHEMA), M.SCORE_GROUP)

    def apply(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        previous = counts_table.latest_before(batch_id)
        stored = counts_table.read(previous) if previous is not None else empty_counts
        current = null_safe_anti_join(stored, updates, keys).unionByName(updates)
        counts_table.write(current, batch_id)
        metrics_table.write(M.metric_block(counts_table.read(batch_id), M.SCORE_GROUP), batch_id)
        updates.unpersist()

    stream = (_stream_source(spark, source, "model_scores", max_files_per_trigger)
              .dropDuplicates(["score_id"]))
    counted = M.score_counts(stream, M.SCORE_GROUP)
    _run(counted.writeStream.outputMode("update").foreachBatch(apply), f"{root}/_checkpoint")
    latest = metrics_table.read_latest()
    if latest is None:
        return M.metric_block(empty_counts, M.SCORE_GROUP)
    return latest


def stream_cohort_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``label_shards`` of a data folder into a fresh case table."""
    return cohort_upsert_stream(spark, tables.table_path(data_dir, "label_shards"),
                                new_run_path(spark, "cohort_stream"))


def stream_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream ``model_scores`` of a data folder into fresh per-group metrics."""
    return score_metrics_stream(spark, tables.table_path(data_dir, "model_scores"),
                                new_run_path(spark, "score_metrics_stream"))
