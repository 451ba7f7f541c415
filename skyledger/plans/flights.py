"""What launches carried, who booked it, and how boosters and rockets were used.

The star keeps a launch's first payload and a payload's first customer. These
reports go back to the latest delivered records, which list all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import date_prefix
from skyledger.operators.latest import latest_per_key
from skyledger.operators.sequence import positions, rolling
from skyledger.plans.star import VERSION, Star, latest_launches, payload_deliveries
from skyledger.sources.feeds import Landing, read_table

DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])"


def stripped(text: Column) -> Column:
    """A text without outer white space of any script; null when nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), F.lit(""))


def _texts(items: str) -> Column:
    """The distinct non-null texts of a list."""
    return F.array_distinct(F.array_compact(items))


def booster_flight_log(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Each booster's flights in order, with the days since the one before.

    Launches that are still ahead, or have no valid date, are not flights. A
    booster's flights are numbered over ranges, so one that flies a large share
    of all launches is spread over many tasks.
    """
    flown = (latest_launches(spark, landing, "id", "date_utc", "success", "upcoming", "cores")
             .where(~F.coalesce("upcoming", F.lit(False)) & F.col("date_utc").rlike(DATE_PATTERN))
             .withColumn("day", F.to_date(F.try_to_timestamp(date_prefix("date_utc", 10), F.lit("yyyy-MM-dd"))))
             .where(F.col("day").isNotNull()))
    flights = flown.select(F.explode(_texts("cores")).alias("Booster"), F.col("id").alias("LaunchID"),
                           "date_utc", "day", "success")
    numbered = positions(flights, ["Booster"], ["date_utc", "LaunchID"])
    placed = rolling(numbered, ["Booster"], "pos", 2, {"_first_day": F.first("day")})
    since = F.when(F.col("pos") > 0, F.datediff("day", "_first_day").cast("bigint"))
    return placed.select("Booster", "LaunchID", (F.col("pos") + 1).alias("FlightNo"),
                         date_prefix("date_utc", 10).alias("LaunchDate"), since.alias("DaysSincePrevious"),
                         F.col("success").alias("Success"))


def launch_manifest(spark: SparkSession, landing: str | Landing, star: Star) -> DataFrame:
    """One row per payload that a launch lists, in the list's order."""
    listed = (latest_launches(spark, landing, "id", "payloads")
              .select(F.col("id").alias("LaunchID"), F.posexplode("payloads").alias("place", "PayloadId"))
              .where(F.col("PayloadId").isNotNull()))
    payloads = star.columns("DimPayload", "id", "name", "customer", "orbit", "mass_kg")
    return listed.join(payloads, listed["PayloadId"] == payloads["id"], "left").select(
        "LaunchID", (F.col("place") + 1).alias("Position"), "PayloadId", F.col("name").alias("PayloadName"),
        F.col("customer").alias("Customer"), F.col("orbit").alias("Orbit"), F.col("mass_kg").alias("PayloadKg"))


def failure_reasons(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Failed launches per stated reason, most frequent first.

    Reasons are compared without case, outer white space and numbers: each run
    of digits reads ``#``. Failures without a reason form one null group.
    """
    failed = latest_launches(spark, landing, "id", "date_utc", "success", "rocket", "failures").where("success = 0")
    template = lambda text: F.regexp_replace(F.lower(stripped(text)), "[0-9]+", "#")
    reasons = F.array_distinct(F.array_compact(F.transform("failures", template)))
    cases = failed.select("rocket", date_prefix("date_utc", 10).alias("day"), F.explode_outer(reasons).alias("Reason"))
    # A reason may cover most failures; rockets are few, so counting per pair first spreads it.
    pairs = cases.groupBy("Reason", "rocket").agg(F.count(F.lit(1)).alias("n"), F.max("day").alias("day"))
    return (pairs.groupBy("Reason").agg(F.sum("n").alias("Launches"), F.count("rocket").alias("Rockets"),
                                        F.max("day").alias("LastLaunchDate"))
            .orderBy(F.col("Launches").desc(), F.col("Reason").asc_nulls_first()))


def rocket_cadence(star: Star) -> DataFrame:
    """Launches per rocket and quarter, beside the rocket's stored cost and stages."""
    quarter = F.when(F.col("date_utc").rlike(MONTH_PATTERN), F.concat(
        date_prefix("date_utc", 4), F.lit("-Q"),
        F.ceil(F.substring("date_utc", 6, 2).cast("int") / 3).cast("string")))
    counts = (star.columns("FactLaunch", "rocket", "date_utc").where(F.col("rocket").isNotNull())
              .groupBy("rocket", quarter.alias("Quarter")).agg(F.count(F.lit(1)).alias("Launches")))
    rockets = star.columns("DimRocket", "id", "name", "cost_per_launch", "stages")
    return counts.join(rockets, counts["rocket"] == rockets["id"]).select(
        F.col("id").alias("RocketId"), F.col("name").alias("RocketName"), "Quarter", "Launches",
        F.col("cost_per_launch").alias("CostPerLaunch"), F.col("stages").alias("Stages"))


def launch_cost_per_kg(spark: SparkSession, landing: str | Landing, star: Star) -> DataFrame:
    """Cost of a kilogram per rocket, over launches whose whole load has a known mass."""
    launches = (latest_launches(spark, landing, "id", "rocket", "upcoming", "payloads")
                .where(~F.coalesce("upcoming", F.lit(False)) & F.col("rocket").isNotNull()))
    carried = launches.select("id", "rocket", F.explode(_texts("payloads")).alias("payload"))
    masses = star.columns("DimPayload", "id", "mass_kg").withColumnRenamed("id", "payload")
    loads = (carried.join(masses, "payload", "left").groupBy("id", "rocket")
             .agg(F.sum("mass_kg").alias("kg"), F.count_if(F.col("mass_kg").isNull()).alias("unknown"))
             .where("unknown = 0"))
    totals = loads.groupBy("rocket").agg(F.count(F.lit(1)).alias("Launches"), F.sum("kg").alias("TotalPayloadKg"))
    rockets = star.columns("DimRocket", "id", "name", "cost_per_launch")
    cost = F.col("cost_per_launch") * F.col("Launches") / F.nullif(F.col("TotalPayloadKg"), F.lit(0.0))
    return totals.join(rockets, totals["rocket"] == rockets["id"]).select(
        F.col("id").alias("RocketId"), F.col("name").alias("RocketName"), F.col("cost_per_launch").alias("CostPerLaunch"),
        "Launches", "TotalPayloadKg", cost.alias("CostPerKg"))


def customer_directory(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Each customer once, whatever the spelling, with all payloads and launches booked."""
    payloads = latest_per_key(payload_deliveries(spark, landing, ("customers",)), ["id"], VERSION,
                              ["mass_kg", "customers"])
    spelled = (payloads.select(F.col("id").alias("payload"), "mass_kg", F.explode("customers").alias("text"))
               .withColumn("Customer", stripped(F.col("text"))).where(F.col("Customer").isNotNull())
               .withColumn("CustomerKey", F.regexp_replace(F.lower("Customer"), r"(?U)\s+", " "))
               .select("CustomerKey", "Customer", "payload", "mass_kg").distinct())
    spellings = spelled.groupBy("CustomerKey", "Customer").agg(F.count(F.lit(1)).alias("n"))
    names = spellings.groupBy("CustomerKey").agg(
        F.min(F.struct((-F.col("n")).alias("n"), "Customer"))["Customer"].alias("Customer"),
        F.count(F.lit(1)).alias("Spellings"))
    booked = spelled.select("CustomerKey", "payload", "mass_kg").distinct()
    loads = booked.groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("Payloads"),
                                              F.sum("mass_kg").alias("TotalPayloadKg"))
    carried = latest_launches(spark, landing, "id", "payloads").select(
        "id", F.explode(_texts("payloads")).alias("payload"))
    launches = (booked.join(carried, "payload").select("CustomerKey", "id").distinct()
                .groupBy("CustomerKey").agg(F.count(F.lit(1)).alias("Launches")))
    joined = reduce(lambda a, b: a.join(b, "CustomerKey", "left"), [names, loads, launches])
    return joined.select("CustomerKey", "Customer", "Spellings", "Payloads",
                         F.coalesce("Launches", F.lit(0)).cast("bigint").alias("Launches"), "TotalPayloadKg")


def fetch_duplicate_pages(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Raw pages that landed again in the same fetch, and whether they match the first landing.

    Bodies are only read for pages with a repeat.
    """
    page = ["endpoint", "fetch_id", "page"]
    good = read_table(spark, landing, "raw_responses").where("http_status = 200")
    firsts = (good.groupBy(*page).agg(F.count(F.lit(1)).alias("n"),
                                      F.min(F.struct("landed_at", "response_id"))["response_id"].alias("first_response_id"))
              .where("n > 1").drop("n"))
    landings = good.select(*page, "response_id", "body").join(firsts, page)
    first = F.col("response_id") == F.col("first_response_id")
    original = landings.where(first).select(F.col("response_id").alias("first_response_id"), F.col("body").alias("_first"))
    return landings.where(~first).join(original, "first_response_id").select(
        "response_id", "fetch_id", "endpoint", "page", "first_response_id",
        (F.col("body") == F.col("_first")).alias("matches_first"))
