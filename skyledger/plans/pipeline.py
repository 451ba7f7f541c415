"""The whole ingest and the report run.

``merge_landed`` merges every fetch of the four collections that is new, or of
which more has landed since it was merged, into the stored star. All checks run
before anything is written: conflicting or null ids within a fetch refuse the
load, and so does a fact reference that would match no dimension row after it.
Only the buckets with ids that these fetches deliver are rewritten. Tables,
fetch ledger and set-aside rows are published together by one commit, so a
stopped load leaves the previous star current, and a restart merges exactly the
fetches not yet committed. The latest delivery per id wins, so reruns and late,
older fetches never change the result.

``withdraw_run`` takes a fetch run back out. ``run_reports`` runs the catalog
over a loaded star, going on past failures, and ``export_reports`` writes each
non-empty result.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import OrderedDict
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.operators.latest import latest_per_key
from skyledger.operators.quality import dangling_references
from skyledger.plans import integrity, star as starplan, warehouse
from skyledger.plans.reports import CATALOG
from skyledger.sources import raw as rawsrc
from skyledger.sources.feeds import Landing, only_fetches, read_table, run_fetches, without_run

MERGE_SCHEMA = ("table_name string, rows_before bigint, rows_inserted bigint, rows_updated bigint,"
                " rows_after bigint")


class LoadRefused(RuntimeError):
    """A load that would break a key; no table was written."""


def _describe(rows, columns) -> str:
    return "; ".join(", ".join(f"{c}={r[c]!r}" for c in columns) for r in rows)


def _refuse_if_any(violations: DataFrame, root: str, what: str) -> None:
    """Store all violations under ``root`` and raise, naming their number, place
    and a few examples. Nothing happens when there are none."""
    path = os.path.join(root, "_refused", uuid.uuid4().hex)
    violations.write.parquet(path)
    stored = violations.sparkSession.read.schema(violations.schema).parquet(path)
    total = stored.count()
    if total:
        raise LoadRefused(f"{what} ({total} in {path}): " + _describe(stored.take(20), stored.columns))


def _landed_fetches(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Feed rows and raw responses landed per (collection, fetch_id); no body is parsed."""
    parts = [read_table(spark, landing, table).select(F.lit(collection).alias("collection"), "fetch_id")
             for collection, table in model.COLLECTION_FEEDS.items()]
    parts.append(read_table(spark, landing, "raw_responses")
                 .select(F.col("endpoint").alias("collection"), "fetch_id"))
    return (reduce(DataFrame.unionByName, parts).groupBy("collection", "fetch_id")
            .agg(F.count(F.lit(1)).alias("landed")))


def _values(table: str) -> list[str]:
    return [c for c in model.names(model.STAR_TABLES[table]) if c != "id"]


def _stored_columns(table: str) -> list[str | Column]:
    return ["id", *_values(table), F.col("fetched_at").alias("_fetched_at"),
            F.col("fetch_id").alias("_fetch_id")]


def _touched(rows: DataFrame, buckets: int) -> list[int]:
    return [r["b"] for r in rows.select(warehouse.bucket_of(buckets).alias("b")).distinct().collect()]


def _merged(stored: DataFrame | None, fresh: DataFrame, table: str) -> DataFrame:
    """The newest of stored and fresh rows per id; ``_before`` has the stored values."""
    values = _values(table)
    before = F.struct(*values)
    if stored is None:
        return fresh.withColumn("_before", F.when(F.lit(False), before))
    both = (stored.withColumnsRenamed({"_fetched_at": "fetched_at", "_fetch_id": "fetch_id"})
            .withColumn("_before", before))
    both = both.unionByName(fresh.select("id", *values, *model.VERSION_COLUMNS), allowMissingColumns=True)
    return both.groupBy("id").agg(
        F.max(F.struct(*model.VERSION_COLUMNS, *values)).alias("_best"),
        F.max("_before").alias("_before")).select("id", "_best.*", "_before")


def merge_landed(spark: SparkSession, landing: str | Landing, root: str,
                 check_references: bool = True) -> DataFrame:
    """Merge every fetch in ``landing`` that is new or has grown into the star at ``root``.

    Returns a row per star table: its rows before and after, the ids inserted
    and the earlier rows with a changed value. When a check fails, the violations
    are stored under ``root``, :class:`LoadRefused` is raised and no table is
    written. Without ``check_references``, facts may refer to rows that a later
    load brings.
    """
    tables = warehouse.create_star_tables(spark, root)
    merged = warehouse.ledger(spark, root, tables)
    snapshot = warehouse.newest_snapshot(tables) + 1
    # A failed page may be fetched again after its fetch was merged; more has
    # then landed than the ledger says, and the fetch is merged as a whole.
    fetches = _landed_fetches(spark, landing).join(
        merged.select("collection", "fetch_id", "landed"),
        on=["collection", "fetch_id", "landed"], how="left_anti").persist()
    cached = [fetches]
    try:
        if fetches.isEmpty():  # the committed star is current
            return _merge_report(spark, tables, tables, {})
        new = only_fetches(landing, fetches)
        _refuse_if_any(integrity.check_primary_key(spark, new).select("collection", "fetch_id", "id"),
                       root, "fetches deliver null or conflicting ids")

        rows: dict[str, DataFrame] = {}
        touched: dict[str, list[int]] = {}
        after: dict[str, DataFrame] = {}
        for table in model.STAR_SOURCES:
            fresh = latest_per_key(starplan.DELIVERED[table](spark, new), ["id"], model.VERSION_COLUMNS,
                                   _values(table)).persist()
            # Computed once: the key check, the counts and the write all read it.
            touched[table] = _touched(fresh, tables[table].buckets)
            cached.append(fresh)
            if tables[table].row_count:
                stored = warehouse.read_stored(spark, root, table, tables, touched[table])
                rows[table] = _merged(stored, fresh, table).persist()
                cached.append(rows[table])
            else:
                rows[table] = _merged(None, fresh, table)
            rest = set(tables[table].files) - set(touched[table])
            after[table] = rows[table].drop("_before").unionByName(
                warehouse.read_stored(spark, root, table, tables, rest).withColumnsRenamed(
                    {"_fetched_at": "fetched_at", "_fetch_id": "fetch_id"}))
        if check_references:
            dims = {column: starplan.for_joins(table, after[table]) for column, table in model.FACT_REFERENCES.items()}
            _refuse_if_any(dangling_references(after["FactLaunch"], "id", dims), root,
                           "fact references match no dimension row")

        written, changes = {}, {}
        for table in model.STAR_SOURCES:  # dimensions first, then the fact
            changed = ~F.col("_before").eqNullSafe(F.struct(*_values(table)))
            changes[table] = rows[table].agg(
                F.count_if(F.col("_before").isNull()),
                F.count_if(F.col("_before").isNotNull() & changed)).first()
            if touched[table]:
                written[table] = warehouse.write_buckets(
                    rows[table].select(*_stored_columns(table)), root, table, tables[table].buckets,
                    touched[table], snapshot)
        _write_ledger(merged.join(fetches, on=["collection", "fetch_id"], how="left_anti").unionByName(
            fetches.withColumn("snapshot", F.lit(snapshot).cast("bigint"))), root, snapshot, written)
        written[warehouse.SET_ASIDE] = warehouse.write_log(
            rawsrc.quarantine(read_table(spark, new, "raw_responses")), root, warehouse.SET_ASIDE,
            snapshot, snapshot)
        warehouse.commit(spark, root, written)
        return _merge_report(spark, tables, warehouse.committed(spark, root), changes)
    finally:
        for df in cached:
            df.unpersist()


def _write_ledger(fetches: DataFrame, root: str, snapshot: int, written: dict) -> None:
    written[warehouse.LEDGER] = warehouse.write_log(
        fetches.select("collection", "fetch_id", "snapshot", "landed").coalesce(1), root,
        warehouse.LEDGER, 0, snapshot)


def _merge_report(spark: SparkSession, before: dict, after: dict, changes: dict) -> DataFrame:
    return spark.createDataFrame(
        [(t, before[t].row_count, *changes.get(t, (0, 0)), after[t].row_count)
         for t in model.STAR_SOURCES], MERGE_SCHEMA)


def load_star(spark: SparkSession, landing: str | Landing, root: str) -> DataFrame:
    """Merge all landed fetches; returns ``(table_name, row_count)`` of the committed tables."""
    return merge_landed(spark, landing, root).select("table_name", F.col("rows_after").alias("row_count"))


def withdraw_run(spark: SparkSession, landing: str | Landing, root: str, run_id: int) -> DataFrame:
    """Take all fetches of a run back out of the star at ``root``.

    Rows that the run brought fall back to the newest delivery of other runs
    that ``landing`` holds, or go when there is none. Returns ``table_name``,
    ``id`` and ``action``: ``removed``, or ``reverted`` if a value differs.
    Facts may be left with unresolved references. The run is also struck from
    the ledger, so the next load merges it again and restores the star.
    """
    tables = warehouse.create_star_tables(spark, root)
    run = run_fetches(spark, landing, run_id).withColumnRenamed("fetch_id", "_fetch_id")
    others = without_run(spark, landing, run_id)
    snapshot = warehouse.newest_snapshot(tables) + 1
    work = os.path.join(root, "_withdrawn", uuid.uuid4().hex)
    written, parts = {}, []
    for table in model.STAR_SOURCES:
        values, count = _values(table), tables[table].buckets
        brought = (warehouse.read_stored(spark, root, table, tables).join(run, "_fetch_id", "left_semi")
                   .select("id", F.struct(*values).alias("_before")))
        left = starplan.DELIVERED[table](spark, others).join(brought.select("id"), "id", "left_semi")
        older = latest_per_key(left, ["id"], model.VERSION_COLUMNS, values).withColumn("_found", F.lit(True))
        action = (F.when(F.col("_found").isNull(), "removed")
                  .when(~F.col("_before").eqNullSafe(F.struct(*values)), "reverted"))
        changes = brought.join(older, "id", "left").withColumn("action", action).drop("_before")
        # Stored once: the new files and the report are made from the same rows.
        changes.write.parquet(os.path.join(work, table))
        changes = spark.read.schema(changes.schema).parquet(os.path.join(work, table))
        touched = _touched(changes, count)
        if touched:
            kept = warehouse.read_stored(spark, root, table, tables, touched).join(
                changes.select("id"), "id", "left_anti")
            written[table] = warehouse.write_buckets(
                kept.unionByName(changes.where("_found").select(*_stored_columns(table))),
                root, table, count, touched, snapshot)
        parts.append(changes.where(F.col("action").isNotNull())
                     .select(F.lit(table).alias("table_name"), "id", "action"))
    _write_ledger(warehouse.ledger(spark, root, tables).join(
        run.withColumnRenamed("_fetch_id", "fetch_id"), "fetch_id", "left_anti"), root, snapshot, written)
    warehouse.commit(spark, root, written)
    return reduce(DataFrame.unionByName, parts)


def stored_star(spark: SparkSession, root: str) -> starplan.Star:
    """The committed star at ``root``."""
    return starplan.Star(*(warehouse.read_table(spark, root, t)
                           for t in ("FactLaunch", "DimRocket", "DimPayload", "DimLaunchpad")))


@dataclass
class ReportRun:
    """Outcome of a catalog run: per-report status rows, the kept results and the errors."""

    status: DataFrame
    results: "OrderedDict[str, DataFrame]" = field(default_factory=OrderedDict)
    errors: dict[str, str] = field(default_factory=dict)  # why a report failed


ORDERED_REPORTS = {"launches_per_year", "top_rockets", "payload_mass_by_rocket", "orbit_mix",
                   "launchpad_reliability", "monthly_trend", "recent_failures",
                   "heaviest_payloads", "payload_mass_by_year"}


def run_reports(spark: SparkSession, star: starplan.Star) -> ReportRun:
    """Run every catalog report in order, recording failures and going on.

    Each result is computed once and kept (persisted) so its count and any
    later export read the same rows. Only non-empty results are kept.
    """
    rows, errors = [], {}
    kept: "OrderedDict[str, DataFrame]" = OrderedDict()
    for name, (_title, report) in CATALOG.items():
        try:
            result = report(star).persist()
            count = result.count()
            if name in ORDERED_REPORTS:
                # Ordered results are bounded (years, months, rockets, pads, top-k);
                # one partition keeps their row order through storage. Only kept rows
                # are put together: a task that also sorted all partitions would hold
                # the memory of every sort at once.
                result = result.coalesce(1)
        except Exception as exc:  # a failing report must not stop the rest
            rows.append((name, "failed", None))
            errors[name] = f"{type(exc).__name__}: {exc}"
            continue
        rows.append((name, "ok" if count > 0 else "empty", count))
        if count > 0:
            kept[name] = result
    status = spark.createDataFrame(rows, "report string, state string, row_count bigint")
    return ReportRun(status, kept, errors)


# Characters not allowed in exported dataset names, each replaced by a space,
# and the longest allowed name.
FORBIDDEN_NAME_CHARS = ["\\", "/", "*", "?", ":", "[", "]"]
MAX_NAME_LENGTH = 31


def dataset_name(title: str) -> str:
    """A report title made safe as a dataset name."""
    for ch in FORBIDDEN_NAME_CHARS:
        title = title.replace(ch, " ")
    return title[:MAX_NAME_LENGTH]


def export_reports(spark: SparkSession, run: ReportRun, out_dir: str,
                   stamp: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write each kept result to ``<out_dir>/<stamp>/<dataset name>``.

    Colliding dataset names are refused before anything is written. Returns
    ``(report, row_count)`` with counts read back from what was written.
    """
    stamp = stamp or dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M")
    names = {report: dataset_name(CATALOG[report][0]) for report in run.results}
    seen: dict[str, str] = {}
    for report, name in names.items():
        if name in seen:
            raise ValueError(f"reports {seen[name]!r} and {report!r} share dataset name {name!r}")
        seen[name] = report
    written = []
    for report, df in run.results.items():
        path = os.path.join(out_dir, stamp, names[report])
        writer = df.write.mode("overwrite")
        if fmt == "csv":
            writer.option("header", True).csv(path)
            back = spark.read.option("header", True).schema(df.schema).csv(path)
        else:
            writer.parquet(path)
            back = spark.read.parquet(path)
        written.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                       .select(F.lit(report).alias("report"), "row_count"))
    if not written:
        return spark.createDataFrame([], "report string, row_count bigint")
    return reduce(DataFrame.unionByName, written)
