"""Tables that an operator stores between its steps."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from skyledger.session import new_work_dir, shuffle_files_removed


class StoredSteps:
    """A new folder in the session's shared one, for one run of an operator.

    Storing a step cuts its lineage, so a lost executor never repeats earlier
    steps. A step that nothing reads any more can be dropped.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = new_work_dir(spark, purpose)
        self._written: set[str] = set()

    def write(self, rows: DataFrame, name: str) -> DataFrame:
        path = f"{self._folder}/{name}"
        with shuffle_files_removed(self._spark):
            rows.write.parquet(path)
        self._written.add(name)
        return self._spark.read.schema(rows.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Remove steps that this run has written."""
        for name in self._written.intersection(names):
            files, path = fs.FileSystem.from_uri(f"{self._folder}/{name}")
            files.delete_dir(path)
            self._written.remove(name)
