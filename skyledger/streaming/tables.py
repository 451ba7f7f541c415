"""Exactly-once outputs for ``foreachBatch`` sinks on plain Parquet.

Structured Streaming replays a micro-batch after a failure with the same
batch id and the same input. Both outputs below are written as a pure
function of (batch id, input, previously committed output), into a folder
named after the batch id and overwritten on replay, so a replay rewrites
identical files and nothing is lost or counted twice.

* :class:`EpochLog` appends one folder per micro-batch (a change log).
* :class:`SnapshotTable` keeps a whole table current: every micro-batch
  writes the next snapshot from the previous committed one and records it
  in a small manifest; readers use the newest snapshot in the manifest.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _readable(spark: SparkSession, path: str, schema: str) -> bool:
    try:
        spark.read.schema(schema).parquet(path).limit(0).collect()
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


class EpochLog:
    """An append-only log with one Parquet folder per micro-batch."""

    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = schema

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"epoch={epoch}"))

    def read(self, spark: SparkSession) -> DataFrame:
        """All logged rows with their ``epoch`` (empty before the first batch)."""
        schema = f"{self.schema}, epoch bigint"
        if not _readable(spark, self.root, schema):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(self.root)


class SnapshotTable:
    """A table rewritten per micro-batch as ``<root>/epoch=<n>``, committed in a manifest."""

    MANIFEST_SCHEMA = "epoch bigint"

    def __init__(self, root: str, schema: str):
        self.root = root
        self.schema = schema

    def _manifest(self) -> str:
        return os.path.join(self.root, "_manifest")

    def committed_epoch(self, spark: SparkSession, before: int | None = None) -> int | None:
        if not _readable(spark, self._manifest(), self.MANIFEST_SCHEMA):
            return None
        epochs = spark.read.schema(self.MANIFEST_SCHEMA).parquet(self._manifest())
        if before is not None:
            epochs = epochs.where(F.col("epoch") < before)
        return epochs.agg(F.max("epoch")).first()[0]

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The newest committed snapshot (older than ``before`` if given)."""
        epoch = self.committed_epoch(spark, before)
        if epoch is None:
            return spark.createDataFrame([], self.schema)
        return spark.read.schema(self.schema).parquet(os.path.join(self.root, f"epoch={epoch}"))

    def write(self, df: DataFrame, epoch: int) -> None:
        df.write.mode("overwrite").parquet(os.path.join(self.root, f"epoch={epoch}"))
        spark = df.sparkSession
        spark.createDataFrame([(epoch,)], self.MANIFEST_SCHEMA).coalesce(1) \
            .write.mode("append").parquet(self._manifest())
