"""Reading the landing tables.

Each landing table is a Parquet dataset named ``<table>.parquet`` under the
landing folder. Reads always pass the declared schema, so column pruning and
filter pushdown reach the scan and a missing optional column reads as null
instead of changing the plan.

A :class:`Landing` is such a folder with part of its deliveries left out. Every
job that takes a landing folder takes one of these too.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.model import COLLECTION_FEEDS, FEED_SCHEMAS


@dataclass(frozen=True)
class Landing:
    """A landing folder (or view of one) whose feed rows and raw responses are filtered.

    ``keep`` gets those rows with a column ``_collection`` that names their
    collection, and returns the rows to keep.
    """
    folder: "str | Landing"
    keep: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class LandedTables:
    """Landing tables given as DataFrames, such as the rows of one micro-batch."""
    tables: dict[str, DataFrame]


def table_path(data_dir: str, table: str) -> str:
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str | Landing | LandedTables, table: str) -> DataFrame:
    """Read one landing table by name with its declared schema."""
    if isinstance(data_dir, LandedTables):
        return data_dir.tables[table]
    if isinstance(data_dir, Landing):
        rows = read_table(spark, data_dir.folder, table)
        collections = {feed: F.lit(name) for name, feed in COLLECTION_FEEDS.items()}
        collections["raw_responses"] = F.col("endpoint")
        if table not in collections:
            return rows
        return data_dir.keep(rows.withColumn("_collection", collections[table])).select(rows.columns)
    schema = FEED_SCHEMAS.get(table)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, table))


def landed_before(data_dir: str | Landing, instant: dt.datetime) -> Landing:
    """What had landed before ``instant`` (with its time zone)."""
    micros = int(instant.timestamp() * 1_000_000)
    return Landing(data_dir, lambda rows: rows.where(
        F.col("landed_at") < F.timestamp_micros(F.lit(micros))))


def only_fetches(data_dir: str | Landing, fetches: DataFrame) -> Landing:
    """Deliveries of the given fetches: rows of (collection, fetch_id)."""
    wanted = fetches.select(F.col("collection").alias("_collection"), "fetch_id")
    return Landing(data_dir, lambda rows: rows.join(wanted, ["_collection", "fetch_id"], "left_semi"))


def run_fetches(spark: SparkSession, data_dir: str | Landing, run_id: int) -> DataFrame:
    """Ids of all fetches of a run."""
    return read_table(spark, data_dir, "fetch_log").where(F.col("run_id") == run_id).select("fetch_id")


def newest_run(spark: SparkSession, data_dir: str | Landing) -> int | None:
    """The run of the newest launches fetch; None when there is none."""
    log = read_table(spark, data_dir, "fetch_log").where(F.col("endpoint") == "launches")
    return log.agg(F.max(F.struct("started_at", "fetch_id", "run_id")).alias("f")).select("f.run_id").first()[0]


def only_run(spark: SparkSession, data_dir: str | Landing, run_id: int) -> Landing:
    fetches = run_fetches(spark, data_dir, run_id)
    return Landing(data_dir, lambda rows: rows.join(fetches, "fetch_id", "left_semi"))


def without_run(spark: SparkSession, data_dir: str | Landing, run_id: int) -> Landing:
    fetches = run_fetches(spark, data_dir, run_id)
    return Landing(data_dir, lambda rows: rows.join(fetches, "fetch_id", "left_anti"))
