"""A table kept as numbered versions plus a commit log, for streaming sinks.

Micro-batch ``b`` reads the newest committed version older than ``b``,
writes version ``b`` and then commits it. A batch replayed after a failure
rewrites the same version from the same input, so nothing is applied twice,
and readers only ever see committed versions.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType())])


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _version_path(self, version: int) -> str:
        return f"{self.root}/versions/v={version:012d}"

    def committed(self) -> list[int]:
        """Committed version numbers (a listing of small commit files)."""
        try:
            rows = self.spark.read.schema(_COMMIT_SCHEMA).json(f"{self.root}/commits").collect()
        except AnalysisException:
            return []
        return sorted({r.version for r in rows if r.version is not None})

    def latest_before(self, version: int) -> int | None:
        older = [v for v in self.committed() if v < version]
        return older[-1] if older else None

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self._version_path(version))

    def read_latest(self) -> DataFrame | None:
        versions = self.committed()
        return self.read(versions[-1]) if versions else None

    def write(self, df: DataFrame, version: int) -> None:
        """Write version ``version`` (replacing a partial earlier attempt of
        the same version) and commit it."""
        df.write.mode("overwrite").parquet(self._version_path(version))
        (self.spark.createDataFrame([(version,)], _COMMIT_SCHEMA).coalesce(1)
         .write.mode("overwrite").json(f"{self.root}/commits/c={version:012d}"))


def empty_like(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def null_safe_anti_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose key (null matching null) is not in ``right``."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys])
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).eqNullSafe(F.col(f"_r_{k}"))
    return left.join(r, cond, "left_anti")
