"""Structured Streaming jobs over the landing tables.

Feeds are read as file streams in arrival order. Each job keeps its state in
Spark's fault-tolerant state store, checkpoints its progress, and writes
through the exactly-once outputs of :mod:`skyledger.streaming.tables`, so a
job stopped at any point and restarted with the same checkpoint resumes
after the last committed micro-batch without losing or doubling rows.

* latest launches: a keyed aggregation keeps the newest version per id (a
  late, older delivery never wins) and each micro-batch upserts the changed
  ids into the latest-values table;
* yearly report: the newest version per id is kept in the state store;
  each micro-batch withdraws the old contribution of every replaced record
  and adds the new one to the running per-year counts;
* landing volume: per (fetch day, id) row counts in the state store, late
  rows counted in the day they were fetched;
* failure alerts: one alert per id, on its first failed delivery, decided
  in the state store;
* raw page parsing: each landed page parsed once, bad ones set aside.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions.columns import MICROS_PER_HOUR, date_prefix, pct_half_up, utc_day
from skyledger.operators import merge
from skyledger.operators.latest import latest_per_key
from skyledger.plans.star import FACT_COLUMNS, normalize_launches, parse_launch_responses
from skyledger.sources import raw as rawsrc
from skyledger.streaming.tables import EpochLog, SnapshotTable

FACT_DDL = model.ddl(model.FACT_LAUNCH)
VALUES = [c for c in FACT_COLUMNS if c != "id"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its checkpoint and its outputs."""
    root: str

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")

    def output(self, name: str) -> str:
        return os.path.join(self.root, name)


def landing_stream(spark: SparkSession, landing_dir: str, table: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing table read as a file stream, files in arrival order.

    The table is any number of files or folders of files in ``landing_dir``
    whose names are ``<table>*.parquet``.
    """
    reader = spark.readStream.schema(model.FEED_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(landing_dir, f"{table}*.parquet"))


def _run(stream_writer, paths: StreamPaths) -> None:
    query = (stream_writer.option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# --- latest-values launch table ---------------------------------------------

def latest_launches_table(paths: StreamPaths) -> SnapshotTable:
    return SnapshotTable(paths.output("launches"), FACT_DDL)


def run_launch_upserts(launch_stream: DataFrame, paths: StreamPaths) -> None:
    """Keep ``paths``' latest-values launch table current from a launch-feed stream."""
    rows = normalize_launches(launch_stream)
    newest = latest_per_key(rows, ["id"], model.VERSION_COLUMNS, VALUES).select(*FACT_COLUMNS)
    table = latest_launches_table(paths)

    def upsert_batch(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        current = table.read(spark, before=epoch)
        table.write(merge.upsert(current, changed, "id"), epoch)

    _run(newest.writeStream.outputMode("update").foreachBatch(upsert_batch), paths)


def read_latest_launches(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return latest_launches_table(paths).read(spark)


# --- yearly report with withdrawals -------------------------------------------

CONTRIBUTION_DDL = "id string, fetched_at timestamp, fetch_id bigint, Year string, success int"
YEAR_COUNTS_DDL = "Year string, TotalLaunches bigint, Successes bigint"


def _year_counts(rows: DataFrame, sign: int) -> DataFrame:
    return rows.groupBy("Year").agg(
        (F.count(F.lit(1)) * sign).cast("bigint").alias("TotalLaunches"),
        (F.count_if(F.col("success") == 1) * sign).cast("bigint").alias("Successes"))


def run_launches_per_year(launch_stream: DataFrame, paths: StreamPaths) -> None:
    """Maintain the yearly launch report while launch records keep changing.

    A keyed aggregation in the state store keeps each id's newest version
    (a late, older delivery never wins) and emits the ids it changed. Each
    micro-batch then withdraws those ids' previous contributions, read from
    the compact per-id contribution table, adds the new ones, and commits the
    next snapshot of both tables. Everything stays in the JVM.
    """
    rows = launch_stream.select(
        "id", "fetched_at", "fetch_id", date_prefix("date_utc", 4).alias("Year"),
        F.col("success").cast("int").alias("success"))
    newest = latest_per_key(rows, ["id"], model.VERSION_COLUMNS, ["Year", "success"])
    contributions = SnapshotTable(paths.output("contributions"), CONTRIBUTION_DDL)
    counts = SnapshotTable(paths.output("year_counts"), YEAR_COUNTS_DDL)

    def apply_batch(changed: DataFrame, epoch: int) -> None:
        spark = changed.sparkSession
        changed = changed.select("id", "fetched_at", "fetch_id", "Year", "success").persist()
        before = contributions.read(spark, before=epoch)
        withdrawn = before.join(changed.select("id"), on="id", how="left_semi")
        delta = _year_counts(changed, 1).unionByName(_year_counts(withdrawn, -1))
        totals = (counts.read(spark, before=epoch).unionByName(delta)
                  .groupBy("Year").agg(F.sum("TotalLaunches").cast("bigint").alias("TotalLaunches"),
                                       F.sum("Successes").cast("bigint").alias("Successes")))
        counts.write(totals.coalesce(1), epoch)
        contributions.write(merge.upsert(before, changed, "id"), epoch)
        changed.unpersist()

    _run(newest.writeStream.outputMode("update").foreachBatch(apply_batch), paths)


def read_launches_per_year(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    totals = SnapshotTable(paths.output("year_counts"), YEAR_COUNTS_DDL).read(spark)
    return (totals.where(F.col("TotalLaunches") > 0)
            .select("Year", "TotalLaunches", "Successes",
                    pct_half_up("Successes", "TotalLaunches").alias("SuccessRatePct")))


# --- landing volume per fetch day -------------------------------------------

VOLUME_SCHEMA = "Day date, id string, rows long, late_rows long"


def run_landing_volume(launch_stream: DataFrame, paths: StreamPaths,
                       late_after_hours: int = 1) -> None:
    """Per (UTC fetch day, launch id): rows and late rows, kept in the state store."""
    late = F.unix_micros("landed_at") - F.unix_micros("fetched_at") > late_after_hours * MICROS_PER_HOUR
    counts = (launch_stream.select(utc_day("fetched_at").alias("Day"), "id", late.alias("late"))
              .groupBy("Day", "id")
              .agg(F.count(F.lit(1)).alias("rows"), F.count_if("late").alias("late_rows")))
    log = EpochLog(paths.output("volume"), VOLUME_SCHEMA)
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(lambda batch, epoch: log.write(batch, epoch)), paths)


def read_landing_volume(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The newest totals per (day, id), summed per day."""
    log = EpochLog(paths.output("volume"), VOLUME_SCHEMA).read(spark)
    current = latest_per_key(log, ["Day", "id"], ["epoch"], ["rows", "late_rows"])
    return (current.groupBy("Day")
            .agg(F.sum("rows").cast("bigint").alias("RowCount"),
                 F.count(F.lit(1)).alias("Launches"),
                 F.sum("late_rows").cast("bigint").alias("LateRows")))


# --- failure alerts --------------------------------------------------------

ALERT_SCHEMA = ("id string, name string, rocket string, fetch_id long, fetched_at timestamp,"
                " landed_at timestamp")


def run_failure_alerts(launch_stream: DataFrame, paths: StreamPaths) -> None:
    """Emit one alert per launch id, on its first delivery marked as failed.

    A keyed aggregation in the state store keeps, per id, its earliest failed
    row in arrival order (smallest landed_at, fetched_at, fetch_id) and the
    first and last micro-batch in which the id was seen failing. In a stream,
    ``current_timestamp`` is the micro-batch's own time, fixed in the offset
    log and restored on replay, so an id touched by this batch is new exactly
    when its first and last batch times are equal; only those rows become
    alerts, so no id alerts twice, also across restarts.
    """
    failed = (launch_stream.where(F.col("success") == F.lit(False))
              .withColumn("_seen", F.current_timestamp()))
    firsts = failed.groupBy("id").agg(
        F.min(F.struct("landed_at", "fetched_at", "fetch_id", "name", "rocket")).alias("_first"),
        F.min("_seen").alias("_first_seen"), F.max("_seen").alias("_last_seen"))
    log = EpochLog(paths.output("alerts"), ALERT_SCHEMA)

    def write_new_alerts(touched: DataFrame, epoch: int) -> None:
        new = touched.where(F.col("_first_seen") == F.col("_last_seen"))
        log.write(new.select("id", "_first.name", "_first.rocket", "_first.fetch_id",
                             "_first.fetched_at", "_first.landed_at"), epoch)

    _run(firsts.writeStream.outputMode("update").foreachBatch(write_new_alerts), paths)


def read_failure_alerts(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochLog(paths.output("alerts"), ALERT_SCHEMA).read(spark).drop("epoch")


# --- raw page parsing ------------------------------------------------------

PARSED_SCHEMA = ("response_id bigint, fetch_id bigint, fetched_at timestamp, record_index int, "
                 + FACT_DDL)
QUARANTINE_SCHEMA = ("response_id bigint, fetch_id bigint, endpoint string, record_index int,"
                     " reason string")


def run_raw_response_parse(raw_stream: DataFrame, paths: StreamPaths) -> None:
    """Parse launch pages as they land; set bad responses and records aside."""
    parsed_log = EpochLog(paths.output("parsed"), PARSED_SCHEMA)
    quarantine_log = EpochLog(paths.output("quarantine"), QUARANTINE_SCHEMA)

    def parse_batch(pages: DataFrame, epoch: int) -> None:
        pages = pages.persist()
        parsed_log.write(parse_launch_responses(pages), epoch)
        quarantine_log.write(rawsrc.quarantine(pages), epoch)
        pages.unpersist()

    _run(raw_stream.writeStream.foreachBatch(parse_batch), paths)


def read_parsed_responses(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochLog(paths.output("parsed"), PARSED_SCHEMA).read(spark).drop("epoch")


def read_quarantined_responses(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return EpochLog(paths.output("quarantine"), QUARANTINE_SCHEMA).read(spark).drop("epoch")


__all__ = ["StreamPaths", "landing_stream", "run_launch_upserts", "read_latest_launches",
           "run_launches_per_year", "read_launches_per_year", "run_landing_volume",
           "read_landing_volume", "run_failure_alerts", "read_failure_alerts",
           "run_raw_response_parse", "read_parsed_responses", "read_quarantined_responses"]
