"""Delivery history of launches: what changed when, versioned history, and
checks on the latest delivered records.

Windows here are partitioned by launch id over its distinct deliveries.
Exact repeats within a fetch are removed first, so an id has at most one
row per fetch: the window size is bounded by the number of fetches, never
by the volume of data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.model import FACT_VALUE_COLUMNS
from skyledger.operators.joins import join_dimension, prefixed
from skyledger.operators.latest import latest_per_key
from skyledger.plans.star import (VERSION, Star, latest_launches, launch_deliveries,
                                  payload_deliveries)


def distinct_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Launch deliveries as fact values, exact repeats within a fetch counted once."""
    return launch_deliveries(spark, data_dir).dropDuplicates()


def _ordered(df: DataFrame) -> Window:
    return Window.partitionBy("id").orderBy("fetched_at", "fetch_id")


def _changes(deliveries: DataFrame) -> DataFrame:
    """Each delivery with the list of fact columns that differ from the previous one."""
    w = _ordered(deliveries)
    prev = {c: F.lag(c).over(w) for c in FACT_VALUE_COLUMNS}
    with_prev = deliveries.select("*", F.row_number().over(w).alias("_seq"),
                                  *[v.alias(f"_prev_{c}") for c, v in prev.items()])
    diff = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")), F.lit(c)) for c in FACT_VALUE_COLUMNS]))
    return with_prev.withColumn("changed_columns", diff)


def launch_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries after an id's first that changed its fact values, and which columns."""
    changes = _changes(distinct_deliveries(spark, data_dir))
    return (changes.where((F.col("_seq") > 1) & (F.size("changed_columns") > 0))
            .select("id", "fetch_id", "fetched_at", "changed_columns"))


def launch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each launch with its validity interval.

    A version starts at a delivery whose values differ from the previous
    delivery (or at the first); ``valid_to`` is the start of the next
    version, null for the current one.
    """
    changes = _changes(distinct_deliveries(spark, data_dir))
    starts = changes.where((F.col("_seq") == 1) | (F.size("changed_columns") > 0))
    w = Window.partitionBy("id").orderBy("fetched_at", "fetch_id")
    versions = starts.withColumn("valid_to", F.lead("fetched_at").over(w))
    return versions.select("id", F.col("fetched_at").alias("valid_from"), "valid_to",
                           *FACT_VALUE_COLUMNS)


def upcoming_launches(spark: SparkSession, data_dir: str, star: Star) -> DataFrame:
    """Launches whose latest record was still upcoming, with rocket and pad names."""
    latest = latest_launches(spark, data_dir, "id", "name", "date_utc", "rocket", "launchpad",
                             "upcoming", "date_precision")
    ahead = latest.where(F.coalesce(F.col("upcoming"), F.lit(False)))
    joined = join_dimension(ahead, prefixed(star.columns("DimRocket", "id", "name"), "r"),
                            "rocket", "r_id", "left")
    joined = join_dimension(joined, prefixed(star.columns("DimLaunchpad", "id", "name"), "lp"),
                            "launchpad", "lp_id", "left")
    return joined.select("id", "name", "date_utc", "date_precision",
                         F.col("r_name").alias("RocketName"), F.col("lp_name").alias("Launchpad"))


def payload_launch_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads whose own launch field disagrees with the launches' payload lists."""
    payloads = latest_per_key(payload_deliveries(spark, data_dir, ("launch",)), ["id"], VERSION,
                              ["launch"])
    launches = latest_launches(spark, data_dir, "id", "payloads").select(
        F.col("id").alias("_launch_id"), F.col("payloads").alias("_payloads"))
    claimed = payloads.where(F.col("launch").isNotNull())
    joined = claimed.join(launches, claimed["launch"] == launches["_launch_id"], "left")
    listed = F.coalesce(F.array_contains("_payloads", F.col("id")), F.lit(False))
    issue = (F.when(F.col("_launch_id").isNull(), F.lit("unknown_launch"))
             .when(~listed, F.lit("not_listed")))
    return (joined.withColumn("Issue", issue).where(F.col("Issue").isNotNull())
            .select(F.col("id").alias("PayloadId"), F.col("launch").alias("LaunchId"), "Issue"))
