"""Label files as sites deliver them: one CSV per cohort, attribute and shard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prognos.session import new_run_path
from prognos.sources.sinks import write_parquet

# Cohort, attribute and shard within a path such as .../CRC001_kras_status_train.csv
ORIGIN = r"([^/=_]+)_([^/]+)_(train|validate|test)(?=[./])"

# Text is read as written: quotes are doubled within quoted fields, and white
# space counts.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "multiLine": True,
               "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
               "nullValue": "", "emptyValue": ""}


def read_label_files(spark: SparkSession, folder: str, origin: str = ORIGIN) -> DataFrame:
    """The rows of all CSV files below ``folder``: ``cohort, attribute, shard,
    row_number, case_id, label``.

    The origin comes from a file's path by the three groups of ``origin``. Rows
    are numbered from 1 within their file, the header not counted. No value is
    cleaned; an empty field is null. Other columns than ``case_id`` and
    ``label`` are ignored.

    Fields may hold line breaks, so a file is read by one task, and Spark's row
    ids rise by one from row to row. A row's number is how far its id is from the
    first of its file. The ids are written down first: a task that runs again
    could number other rows alike.
    """
    rows = spark.read.options(recursiveFileLookup=True, pathGlobFilter="*.csv", **CSV_OPTIONS).csv(folder)
    path = write_parquet(rows.select(F.col("_metadata.file_path").alias("file"),
                                     F.monotonically_increasing_id().alias("id"), "case_id", "label"),
                         new_run_path(spark, "label_file_rows"))
    rows = spark.read.parquet(path)
    # What holds for a whole file is found once per file.
    files = rows.groupBy("file").agg(F.min("id").alias("first")).select("file", "first", *(
        F.regexp_extract("file", origin, i + 1).alias(name) for i, name in enumerate(["cohort", "attribute", "shard"])))
    return rows.join(F.broadcast(files), "file").select(
        "cohort", "attribute", "shard", (F.col("id") - F.col("first") + 1).alias("row_number"),
        *(F.when(F.col(c) != "", F.col(c)).alias(c) for c in ("case_id", "label")))
