"""Reports over each rocket's launches in date order: rolling success rate and
failure streaks. Both use the skew-safe positions of
:mod:`skyledger.operators.sequence`, so a rocket that flies a large share of
all launches is spread over many tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import pct_half_up
from skyledger.operators.joins import join_dimension, prefixed
from skyledger.operators.sequence import positions, rolling
from skyledger.plans.star import Star

ORDER = ["date_utc", "id"]


def _rocket_launches(star: Star) -> DataFrame:
    fact = star.columns("FactLaunch", "id", "date_utc", "rocket", "success").where(
        F.col("date_utc").isNotNull())
    joined = join_dimension(fact, prefixed(star.columns("DimRocket", "id", "name"), "r"), "rocket", "r_id")
    return joined.select("id", "date_utc", F.col("r_id").alias("rocket_id"),
                         F.col("r_name").alias("rocket_name"), "success")


def rolling_rocket_success(star: Star, frame: int = 10) -> DataFrame:
    """Per launch: its rocket's success rate over that launch and the ``frame - 1`` before."""
    launches = positions(_rocket_launches(star), ["rocket_id"], ORDER)
    rolled = rolling(launches, ["rocket_id"], "pos", frame, {
        "WindowLaunches": F.count(F.lit(1)),
        "WindowSuccesses": F.count_if(F.col("success") == 1),
    })
    return rolled.select(F.col("id").alias("LaunchID"), F.col("rocket_id").alias("RocketId"),
                         F.col("date_utc").alias("DateUtc"), "WindowLaunches", "WindowSuccesses",
                         pct_half_up("WindowSuccesses", "WindowLaunches").alias("WindowRatePct"))


def failure_streaks(star: Star) -> DataFrame:
    """Longest and current runs of consecutive failures per rocket.

    Launches with an unknown outcome are skipped and do not break a run. A run
    is found without any per-rocket window: among known outcomes in order, a
    failure's position minus its position among failures alone is constant
    along a run of consecutive failures (gaps and islands).
    """
    known = _rocket_launches(star).where(F.col("success").isNotNull())
    placed = positions(known, ["rocket_id"], ORDER)
    totals = (placed.groupBy("rocket_id", "rocket_name")
              .agg(F.count(F.lit(1)).alias("Launches"),
                   F.count_if(F.col("success") == 0).alias("Failures"),
                   F.max("pos").alias("_last")))
    failures = positions(placed.where(F.col("success") == 0), ["rocket_id"], ORDER, name="fpos")
    runs = (failures.groupBy("rocket_id", (F.col("pos") - F.col("fpos")).alias("_island"))
            .agg(F.count(F.lit(1)).alias("_length"), F.max("pos").alias("_end")))
    per_rocket = (runs.join(totals.select("rocket_id", "_last"), on="rocket_id")
                  .groupBy("rocket_id")
                  .agg(F.max("_length").alias("LongestFailureStreak"),
                       F.max(F.when(F.col("_end") == F.col("_last"), F.col("_length")))
                       .alias("CurrentFailureStreak")))
    joined = totals.join(per_rocket, on="rocket_id", how="left")
    return joined.select(
        F.col("rocket_id").alias("RocketId"), F.col("rocket_name").alias("RocketName"),
        "Launches", "Failures",
        F.coalesce("LongestFailureStreak", F.lit(0)).cast("bigint").alias("LongestFailureStreak"),
        F.coalesce("CurrentFailureStreak", F.lit(0)).cast("bigint").alias("CurrentFailureStreak"))
