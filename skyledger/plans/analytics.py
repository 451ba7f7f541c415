"""Further reports over the launch star: breakdowns, drift against stored
figures, unused dimension rows, growth, name clashes, estimates and date
sanity checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import count_successes, date_prefix, pct_half_up, round2
from skyledger.operators.joins import join_dimension, prefixed
from skyledger.plans.star import Star


def success_rate_by_rocket_year(star: Star) -> DataFrame:
    """Launches, successes and rate per rocket and launch year."""
    joined = join_dimension(star.columns("FactLaunch", "rocket", "date_utc", "success"),
                            prefixed(star.columns("DimRocket", "id", "name"), "r"), "rocket", "r_id")
    return (joined
            .groupBy(F.col("r_id").alias("RocketId"), F.col("r_name").alias("RocketName"),
                     date_prefix("date_utc", 4).alias("Year"))
            .agg(F.count(F.lit(1)).alias("Launches"), count_successes().alias("Successes"))
            .withColumn("SuccessRatePct", pct_half_up("Successes", "Launches")))


def launchpad_monthly_activity(star: Star) -> DataFrame:
    """Launches and successes per launchpad and month."""
    joined = join_dimension(star.columns("FactLaunch", "launchpad", "date_utc", "success"),
                            prefixed(star.columns("DimLaunchpad", "id", "name", "region"), "lp"),
                            "launchpad", "lp_id")
    return (joined
            .groupBy(F.col("lp_id").alias("LaunchpadId"), F.col("lp_name").alias("Launchpad"),
                     F.col("lp_region").alias("Region"),
                     date_prefix("date_utc", 7).alias("YearMonth"))
            .agg(F.count(F.lit(1)).alias("Launches"), count_successes().alias("Successes")))


def payload_mass_by_orbit(star: Star) -> DataFrame:
    """Per stored orbit text of the first payload: launches and mass statistics."""
    joined = join_dimension(star.columns("FactLaunch", "payload_id"),
                            prefixed(star.columns("DimPayload", "id", "orbit", "mass_kg"), "p"),
                            "payload_id", "p_id")
    return (joined.groupBy(F.col("p_orbit").alias("Orbit"))
            .agg(F.count(F.lit(1)).alias("Launches"),
                 F.count("p_mass_kg").alias("MassKnown"),
                 round2(F.avg("p_mass_kg")).alias("AvgPayloadKg"),
                 F.max("p_mass_kg").alias("MaxPayloadKg")))


def customer_launch_counts(star: Star) -> DataFrame:
    """Per first customer of the first payload: launches, outcomes and known mass."""
    payloads = prefixed(star.columns("DimPayload", "id", "customer", "mass_kg")
                        .where(F.col("customer").isNotNull()), "p")
    joined = join_dimension(star.columns("FactLaunch", "payload_id", "success"), payloads,
                            "payload_id", "p_id")
    return (joined.groupBy(F.col("p_customer").alias("Customer"))
            .agg(F.count(F.lit(1)).alias("Launches"), count_successes().alias("Successes"),
                 F.sum("p_mass_kg").alias("TotalPayloadKg"))
            .select("Customer", "Launches", "Successes",
                    pct_half_up("Successes", "Launches").alias("SuccessRatePct"),
                    "TotalPayloadKg"))


def _launch_counts(star: Star, column: str) -> DataFrame:
    return (star.columns("FactLaunch", column, "success").where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("_ref"))
            .agg(F.count(F.lit(1)).alias("_launches"), count_successes().alias("_successes")))


def rocket_rate_drift(star: Star) -> DataFrame:
    """Each rocket's stored success rate against the rate recomputed from its launches."""
    counts = _launch_counts(star, "rocket")
    rockets = star.columns("DimRocket", "id", "name", "success_rate_pct")
    joined = rockets.join(counts, rockets["id"] == counts["_ref"], "left")
    launches = F.coalesce("_launches", F.lit(0))
    computed = pct_half_up(F.coalesce("_successes", F.lit(0)), launches)
    return joined.select(
        F.col("id").alias("RocketId"), F.col("name").alias("RocketName"),
        F.col("success_rate_pct").alias("StoredRatePct"),
        launches.cast("bigint").alias("Launches"),
        computed.alias("ComputedRatePct"),
        # Both sides have at most two decimals, so rounding gives the exact difference.
        round2(computed - F.col("success_rate_pct")).alias("Drift"))


def launchpad_count_drift(star: Star) -> DataFrame:
    """Each launchpad's stored counters against counts recomputed from the launches."""
    counts = _launch_counts(star, "launchpad")
    pads = star.columns("DimLaunchpad", "id", "name", "launch_attempts", "launch_successes")
    joined = pads.join(counts, pads["id"] == counts["_ref"], "left")
    launches = F.coalesce("_launches", F.lit(0)).cast("bigint")
    successes = F.coalesce("_successes", F.lit(0)).cast("bigint")
    return joined.select(
        F.col("id").alias("LaunchpadId"), F.col("name").alias("Launchpad"),
        F.col("launch_attempts").alias("StoredAttempts"), launches.alias("Launches"),
        (launches - F.col("launch_attempts")).alias("AttemptsGap"),
        F.col("launch_successes").alias("StoredSuccesses"), successes.alias("Successes"),
        (successes - F.col("launch_successes")).alias("SuccessesGap"))


def unused_dimension_rows(star: Star) -> DataFrame:
    """Dimension rows that no launch refers to (only the single payload_id counts)."""
    parts = []
    for label, table, column in (("rocket", "DimRocket", "rocket"),
                                 ("payload", "DimPayload", "payload_id"),
                                 ("launchpad", "DimLaunchpad", "launchpad")):
        dim = star.columns(table, "id", "name")
        refs = star.columns("FactLaunch", column).where(F.col(column).isNotNull()).select(F.col(column).alias("id")).distinct()
        unused = dim.select("id", "name").join(refs, on="id", how="left_anti")
        parts.append(unused.select(F.lit(label).alias("dimension"), "id", "name"))
    return reduce(DataFrame.unionByName, parts)


def year_over_year_growth(star: Star) -> DataFrame:
    """Launches per year against the numerically preceding year."""
    year = date_prefix("date_utc", 4)
    yearly = (star.columns("FactLaunch", "date_utc").select(year.alias("Year"))
              .where(F.col("Year").rlike("^[0-9]{4}$"))
              .groupBy("Year").agg(F.count(F.lit(1)).alias("Launches"))
              .withColumn("_n", F.col("Year").cast("int")))
    prev = yearly.select((F.col("_n") + 1).alias("_n"), F.col("Launches").alias("PrevLaunches"))
    joined = yearly.join(prev, on="_n", how="left")
    return joined.select("Year", "Launches", "PrevLaunches",
                         pct_half_up(F.col("Launches") - F.col("PrevLaunches"),
                                     "PrevLaunches").alias("GrowthPct"))


def region_orbit_matrix(star: Star) -> DataFrame:
    """Launches and successes per (launch region, first-payload orbit) pair."""
    joined = join_dimension(star.columns("FactLaunch", "id", "launchpad", "payload_id", "success"),
                            prefixed(star.columns("DimLaunchpad", "id", "region"), "lp"),
                            "launchpad", "lp_id", "left")
    joined = join_dimension(joined, prefixed(star.columns("DimPayload", "id", "orbit"), "p"),
                            "payload_id", "p_id", "left")
    return (joined.groupBy(F.col("lp_region").alias("Region"), F.col("p_orbit").alias("Orbit"))
            .agg(F.count(F.lit(1)).alias("Launches"), count_successes().alias("Successes")))


def name_key(c: str = "name") -> F.Column:
    """A name with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))


def duplicate_launch_names(star: Star) -> DataFrame:
    """Mission names held by two or more launches, ignoring case and outer spaces."""
    named = (star.columns("FactLaunch", "id", "name").where(F.col("name").isNotNull())
             .withColumn("NameKey", name_key()))
    return (named.groupBy("NameKey")
            .agg(F.count_distinct("id").alias("Launches"),
                 F.count_distinct("name").alias("Variants"))
            .where(F.col("Launches") >= 2))


def approx_distinct_customers_per_year(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct first customers per launch year (HyperLogLog++)."""
    joined = join_dimension(star.columns("FactLaunch", "date_utc", "payload_id"),
                            prefixed(star.columns("DimPayload", "id", "customer"), "p"),
                            "payload_id", "p_id", "left")
    return (joined.groupBy(date_prefix("date_utc", 4).alias("Year"))
            .agg(F.count(F.lit(1)).alias("Launches"),
                 F.approx_count_distinct("p_customer", rsd).cast("double")
                 .alias("CustomersEstimate")))


def approx_payload_mass_quantiles(star: Star, accuracy: int = 10000) -> DataFrame:
    """Estimated median and 90th percentile of payload mass per stored orbit text."""
    known = star.columns("DimPayload", "orbit", "mass_kg").where(F.col("mass_kg").isNotNull())
    q = F.percentile_approx("mass_kg", [0.5, 0.9], accuracy)
    return (known.groupBy(F.col("orbit").alias("Orbit"))
            .agg(F.count(F.lit(1)).alias("Payloads"), q.alias("_q"))
            .select("Orbit", "Payloads", F.col("_q")[0].alias("MedianKg"),
                    F.col("_q")[1].alias("P90Kg")))


def first_flight_check(star: Star) -> DataFrame:
    """Each rocket's stored first-flight date against its earliest recorded launch."""
    first = (star.columns("FactLaunch", "date_utc", "rocket")
             .where(F.col("date_utc").isNotNull() & F.col("rocket").isNotNull())
             .groupBy(F.col("rocket").alias("_ref"))
             .agg(F.min(date_prefix("date_utc", 10)).alias("FirstLaunchDate")))
    rockets = star.columns("DimRocket", "id", "name", "first_flight")
    joined = rockets.join(first, rockets["id"] == first["_ref"], "left")
    status = (F.when(F.col("FirstLaunchDate").isNull(), F.lit("no_launches"))
              .when(F.col("first_flight").isNull(), F.lit("missing"))
              .when(F.col("first_flight") > F.col("FirstLaunchDate"), F.lit("after_first_launch"))
              .otherwise(F.lit("ok")))
    return joined.select(F.col("id").alias("RocketId"), F.col("name").alias("RocketName"),
                         F.col("first_flight").alias("StoredFirstFlight"), "FirstLaunchDate",
                         status.alias("Status"))


def pad_launch_gaps(star: Star) -> DataFrame:
    """Shortest, longest and mean gap in days between a pad's distinct launch dates.

    Only the calendar date prefix of ``date_utc`` is used, when it is a valid
    date. After taking distinct (pad, date) pairs a pad has at most one row
    per calendar day, so the per-pad window below is bounded by the length
    of the calendar, not by the number of launches.
    """
    text = date_prefix("date_utc", 10)
    parsed = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    dated = (star.columns("FactLaunch", "date_utc", "launchpad").where(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
             .select("launchpad", parsed.alias("day"))
             .where(F.col("day").isNotNull()))
    joined = join_dimension(dated, prefixed(star.columns("DimLaunchpad", "id", "name"), "lp"),
                            "launchpad", "lp_id")
    days = joined.select("lp_id", "lp_name", "day").distinct()
    w = Window.partitionBy("lp_id").orderBy("day")
    gaps = days.withColumn("gap", F.datediff("day", F.lag("day").over(w)))
    return (gaps.groupBy(F.col("lp_id").alias("LaunchpadId"), F.col("lp_name").alias("Launchpad"))
            .agg(F.count(F.lit(1)).alias("LaunchDays"),
                 F.min("gap").cast("bigint").alias("MinGapDays"),
                 F.max("gap").cast("bigint").alias("MaxGapDays"),
                 round2(F.avg("gap")).alias("AvgGapDays"))
            .where(F.col("LaunchDays") >= 2))


def customer_retention(star: Star, within_days: int = 365) -> DataFrame:
    """Per cohort (year of a customer's first launch): customers, and how many
    fly again within ``within_days`` of their first launch.

    Customers whose first launch is less than that before the last recorded one
    don't count yet. Customers are the first customers of first payloads, compared exactly.
    Only launches whose date text starts with a valid calendar date count.
    After distinct (customer, day) pairs a customer has at most one row per
    calendar day, so the per-customer window is bounded by the calendar.
    """
    text = date_prefix("date_utc", 10)
    day = F.to_date(F.try_to_timestamp(text, F.lit("yyyy-MM-dd")))
    dated = (star.columns("FactLaunch", "date_utc", "payload_id").where(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"))
             .select("payload_id", day.alias("day")).where(F.col("day").isNotNull()))
    payloads = prefixed(star.columns("DimPayload", "id", "customer")
                        .where(F.col("customer").isNotNull()), "p")
    days = (join_dimension(dated, payloads, "payload_id", "p_id")
            .select(F.col("p_customer").alias("customer"), "day").distinct())
    last_day = days.agg(F.max("day")).first()[0]
    w = Window.partitionBy("customer").orderBy("day")
    firsts = (days.withColumn("n", F.row_number().over(w))
              .withColumn("next_day", F.lead("day").over(w))
              .where((F.col("n") == 1) & (F.date_add("day", within_days) <= F.lit(last_day))))
    returned = F.coalesce(F.datediff("next_day", "day") <= within_days, F.lit(False))
    cohorts = (firsts.groupBy(F.year("day").cast("string").alias("Cohort"))
               .agg(F.count(F.lit(1)).alias("Customers"),
                    F.count_if(returned).alias("Returning")))
    return cohorts.select("Cohort", "Customers", "Returning",
                          pct_half_up("Returning", "Customers").alias("RetentionPct"))
