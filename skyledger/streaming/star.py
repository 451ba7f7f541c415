"""The whole star kept current as feeds and raw pages land.

One stream reads all five landing tables. Every micro-batch is merged into the
stored tables of :mod:`skyledger.plans.warehouse` and published by one commit,
numbered after the micro-batch. A batch that is run again after a stop starts
from the tables as they were before it, so no row is lost or doubled.

A launch enters the fact once the rocket, payload and launchpad it names have
landed. Until then its newest record waits, and the fact keeps the one before.
Beside the star, three tables are kept for this:

* ``_first_landed``: when each rocket, payload and launchpad id first landed,
* ``_latest_launches``: references and landing time of each launch's newest record,
* ``_held_launches``: the records that wait.

A batch rewrites only the buckets that its ids fall in, and the records that
wait. If one fetch delivers differing records for an id, the greatest by value
counts; the batch loads refuse such fetches, but a stream has to go on.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.operators.latest import latest_per_key
from skyledger.plans import warehouse
from skyledger.plans.star import DELIVERED
from skyledger.sources import raw as rawsrc
from skyledger.sources.feeds import LandedTables
from skyledger.streaming.launches import StreamPaths, landing_stream

FIRST_LANDED = "_first_landed"
LATEST_LAUNCHES = "_latest_launches"
HELD_LAUNCHES = "_held_launches"
LINEAGE = model.names(warehouse.LINEAGE)
REFERENCES = list(model.FACT_REFERENCES)
SCHEMAS = {
    FIRST_LANDED: "table_name string, id string, landed_at timestamp",
    LATEST_LAUNCHES: model.ddl([("id", "string"), *((c, "string") for c in REFERENCES),
                                ("landed_at", "timestamp"), *warehouse.LINEAGE]),
    HELD_LAUNCHES: warehouse.stored_schema("FactLaunch"),
} | {table: warehouse.stored_schema(table) for table in model.STAR_TABLES}
# Buckets of the three tables beside the star.
BUCKETS = 16


def _landings(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    """All landing tables as one stream, each row in the column named for its table.

    Feed columns that the star has no use for are not read.
    """
    parts = []
    for table in [*model.COLLECTION_FEEDS.values(), "raw_responses"]:
        rows = landing_stream(spark, landing_dir, table, max_files_per_trigger)
        if table != "raw_responses":
            star_table = next(t for t, c in model.STAR_SOURCES.items() if model.COLLECTION_FEEDS[c] == table)
            used = {*model.names(model.STAR_TABLES[star_table]), "payloads", "customers",
                    "fetch_id", "fetched_at", "landed_at"}
            rows = rows.select(*[c for c in rows.columns if c in used])
        parts.append(rows.select(F.struct("*").alias(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def _newest(rows: DataFrame) -> DataFrame:
    """The newest record of each id, whole."""
    return latest_per_key(rows, ["id"], LINEAGE).select(rows.columns)


def _newest_landing(rows: DataFrame) -> DataFrame:
    """The newest record of each launch, with the time at which it first landed."""
    # The greatest row wins, so the earliest time has to be the greatest.
    reverse = rows.withColumn("landed_at", -F.unix_micros("landed_at"))
    newest = latest_per_key(reverse, ["id"], LINEAGE, [*REFERENCES, "landed_at"])
    return newest.withColumn("landed_at", F.timestamp_micros(-F.col("landed_at"))).select(rows.columns)


def _earliest(rows: DataFrame) -> DataFrame:
    return rows.groupBy("table_name", "id").agg(F.min("landed_at").alias("landed_at"))


def _named(launches: DataFrame) -> DataFrame:
    """One row per launch and non-null reference: launch, table_name, id."""
    named = F.array(*[F.struct(F.lit(table).alias("table_name"), F.col(column).alias("id"))
                      for column, table in model.FACT_REFERENCES.items()])
    return (launches.select(F.col("id").alias("launch"), F.inline(named))
            .where(F.col("id").isNotNull()))


def merge_batch(spark: SparkSession, landed: LandedTables, root: str, batch: int) -> None:
    """Merge what landed in one micro-batch into the star at ``root``."""
    tables = warehouse.committed(spark, root, snapshot=batch)
    snapshot = batch + 1
    written: dict[str, warehouse.TableState] = {}

    def update(table: str, fresh: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the buckets of ``fresh`` with their stored rows and these combined."""
        count = tables[table].buckets if table in tables else BUCKETS
        touched = [r["b"] for r in fresh.select(warehouse.bucket_of(count).alias("b")).distinct().collect()]
        if touched:
            stored = warehouse.read_files(spark, root, table, SCHEMAS[table], tables, touched)
            written[table] = warehouse.write_buckets(
                combine(stored.unionByName(fresh.select(stored.columns))), root, table, count, touched, snapshot)

    rows = {table: delivered(spark, landed, ("landed_at",)).withColumnsRenamed(
                {"fetched_at": "_fetched_at", "fetch_id": "_fetch_id"})
            for table, delivered in DELIVERED.items()}
    # Kept with those that have no id, so that pages are parsed once for both.
    cached = [r.persist() for r in rows.values()]
    # Records without an id have no place in the star.
    unusable = [r.where("id is null").select(
                    F.lit(None).cast("bigint").alias("response_id"), F.col("_fetch_id").alias("fetch_id"),
                    F.lit(model.STAR_SOURCES[table]).alias("endpoint"),
                    F.lit(None).cast("int").alias("record_index"), F.lit("bad_record").alias("reason"))
                for table, r in rows.items()]
    rows = {table: r.where("id is not null") for table, r in rows.items()}
    try:
        dimensions = list(model.FACT_REFERENCES.values())
        for table in dimensions:
            update(table, rows[table].drop("landed_at"), _newest)
        update(FIRST_LANDED, reduce(DataFrame.unionByName, [
            rows[t].select(F.lit(t).alias("table_name"), "id", "landed_at") for t in dimensions]), _earliest)
        launches = rows["FactLaunch"]
        update(LATEST_LAUNCHES, launches, _newest_landing)

        before = tables[FIRST_LANDED].files if FIRST_LANDED in tables else {}
        now = written[FIRST_LANDED].files if FIRST_LANDED in written else {}
        known = warehouse.read_files(spark, root, FIRST_LANDED, SCHEMAS[FIRST_LANDED],
                                     {FIRST_LANDED: warehouse.TableState(BUCKETS, before | now)})
        held = warehouse.read_files(spark, root, HELD_LAUNCHES, SCHEMAS[HELD_LAUNCHES], tables)
        waiting = _newest(held.unionByName(launches.select(held.columns)))
        lacking = (_named(waiting).join(known, ["table_name", "id"], "left_anti")
                   .select(F.col("launch").alias("id"), F.lit(True).alias("_lacking")).distinct())
        waiting = waiting.join(lacking, "id", "left").persist()
        cached.append(waiting)
        update("FactLaunch", waiting.where("_lacking is null").drop("_lacking"), _newest)
        written[HELD_LAUNCHES] = warehouse.write_buckets(
            waiting.where("_lacking").drop("_lacking"), root, HELD_LAUNCHES, BUCKETS, range(BUCKETS), snapshot)

        written[warehouse.SET_ASIDE] = warehouse.write_log(
            reduce(DataFrame.unionByName, unusable, rawsrc.quarantine(landed.tables["raw_responses"])),
            root, warehouse.SET_ASIDE, snapshot, snapshot)
        warehouse.commit(spark, root, written)
    finally:
        for df in cached:
            df.unpersist()


def run_star(spark: SparkSession, landing_dir: str, paths: StreamPaths,
             max_files_per_trigger: int | None = None) -> None:
    """Merge all that has landed since the last run into the star at ``paths.output("star")``."""
    root = paths.output("star")
    warehouse.create_star_tables(spark, root)

    def merge(rows: DataFrame, batch: int) -> None:
        rows = rows.persist()
        merge_batch(rows.sparkSession, LandedTables({
            table: rows.where(F.col(table).isNotNull()).select(f"{table}.*") for table in rows.columns}),
            root, batch)
        rows.unpersist()

    (_landings(spark, landing_dir, max_files_per_trigger).writeStream.foreachBatch(merge)
     .option("checkpointLocation", paths.checkpoint).trigger(availableNow=True).start().awaitTermination())


def launch_readiness(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Per launch: its newest record's fetch, when that landed, and when it could enter the fact.

    ``ready_at`` is null while a reference has not landed.
    """
    root = paths.output("star")
    tables = warehouse.committed(spark, root)
    latest, first = (warehouse.read_files(spark, root, t, SCHEMAS[t], tables)
                     for t in (LATEST_LAUNCHES, FIRST_LANDED))
    waits = (_named(latest).join(first, ["table_name", "id"], "left").groupBy(F.col("launch").alias("id"))
             .agg(F.max("landed_at").alias("_last"), F.count_if(F.col("landed_at").isNull()).alias("_lacking")))
    return latest.join(waits, "id", "left").select(
        F.col("id").alias("launch_id"), F.col("_fetch_id").alias("fetch_id"), "landed_at",
        F.when(F.col("_lacking") > 0, None).otherwise(F.greatest("landed_at", "_last")).alias("ready_at"))


def read_quarantined(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Responses and records that could not be used, with the reason."""
    root = paths.output("star")
    return warehouse.read_files(spark, root, warehouse.SET_ASIDE, warehouse.SET_ASIDE_SCHEMA,
                                warehouse.committed(spark, root))
