"""Merging newer launch deliveries into an older launch table.

The target is the latest normalized launch per id among deliveries fetched
before a cutoff instant, and the batch the latest per id among deliveries
fetched at or after it. Merging the batch into the target therefore yields
the same table as taking the latest delivery per id over the whole feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.operators import merge
from skyledger.operators.latest import latest_per_key
from skyledger.plans.star import FACT_COLUMNS, VERSION, normalize_launches
from skyledger.sources.feeds import read_table

DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def _cutoff_literal(cutoff: dt.datetime):
    micros = int(cutoff.timestamp() * 1_000_000)
    return F.timestamp_micros(F.lit(micros))


def split_launches(spark: SparkSession, data_dir: str,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """(target, batch): latest normalized launch per id before / from ``cutoff``."""
    rows = normalize_launches(read_table(spark, data_dir, "launch_feed"))
    at = _cutoff_literal(cutoff)
    values = [c for c in FACT_COLUMNS if c != "id"]
    target = latest_per_key(rows.where(F.col("fetched_at") < at), ["id"], VERSION, values)
    batch = latest_per_key(rows.where(F.col("fetched_at") >= at), ["id"], VERSION, values)
    return target.select(*FACT_COLUMNS), batch.select(*FACT_COLUMNS)


def update_matched(spark: SparkSession, data_dir: str,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    target, batch = split_launches(spark, data_dir, cutoff)
    return merge.update_matched(target, batch, "id")


def insert_missing(spark: SparkSession, data_dir: str,
                   cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    target, batch = split_launches(spark, data_dir, cutoff)
    return merge.insert_missing(target, batch, "id")


def upsert_launches(spark: SparkSession, data_dir: str,
                    cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Merge the newer batch; refuse it if a launch's latest fetch has two differing rows."""
    target, _ = split_launches(spark, data_dir, cutoff)
    rows = (normalize_launches(read_table(spark, data_dir, "launch_feed"))
            .where(F.col("fetched_at") >= _cutoff_literal(cutoff)))
    latest = rows.groupBy("id").agg(F.max(F.struct(*VERSION)).alias("latest")).select(
        "id", *(F.col(f"latest.{c}").alias(c) for c in VERSION))
    # Null ids stay in the batch, so that the merge refuses it.
    latest = latest.select(*[F.col(c).alias(f"latest_{c}") for c in latest.columns])
    newest = [F.col(c).eqNullSafe(F.col(f"latest_{c}")) for c in ("id", *VERSION)]
    batch = rows.join(latest, newest, how="left_semi")
    return merge.upsert(target, batch.select(*FACT_COLUMNS), "id")
