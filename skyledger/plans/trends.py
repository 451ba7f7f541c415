"""Uses of the monthly trend: a forecast, anomaly flags, and a launch outcome model.

The monthly series is computed from the fact with one distributed
aggregation; it has one row per calendar month, so its size is bounded by
the calendar, not by the data. Gaps are filled with zero months. Fits use
Spark's aggregate functions and MLlib, never a driver-side loop over rows.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import count_successes, date_prefix
from skyledger.operators.joins import join_dimension, prefixed
from skyledger.plans.star import Star
from skyledger.sources.feeds import read_table

FORECAST_SCHEMA = ("YearMonth string, MonthsAhead int, ForecastLaunches double, "
                   "LowerLaunches double, UpperLaunches double")
MONTH_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def _month_text(idx: F.Column) -> F.Column:
    year = F.floor(idx / 12).cast("int")
    month = (idx % 12 + 1).cast("int")
    return F.format_string("%04d-%02d", year, month)


def last_full_month(spark: SparkSession, data_dir: str) -> str | None:
    """The last month (``YYYY-MM``) that was over when the newest launches were
    fetched; None if nothing was fetched."""
    feed = read_table(spark, data_dir, "launch_feed").select("fetched_at")
    pages = read_table(spark, data_dir, "raw_responses").where("endpoint = 'launches'")
    return (feed.unionByName(pages.select("fetched_at"))
            .agg(F.date_format(F.add_months(F.max("fetched_at"), -1), "yyyy-MM")).first()[0])


def monthly_series(star: Star, last_month: str | None = None) -> DataFrame:
    """Every calendar month from the first with launches to ``last_month``, or
    else to the last with launches: ``idx`` (months since year 0),
    ``YearMonth``, ``TotalLaunches``, ``Successes``."""
    ym = date_prefix("date_utc", 7)
    counted = (star.columns("FactLaunch", "date_utc", "success").where(ym.rlike(MONTH_PATTERN))
               .where(F.lit(True) if last_month is None else ym <= last_month)
               .groupBy(ym.alias("YearMonth"))
               .agg(F.count(F.lit(1)).alias("TotalLaunches"), count_successes().alias("Successes"))
               .withColumn("idx", F.substring("YearMonth", 1, 4).cast("int") * 12
                           + F.substring("YearMonth", 6, 2).cast("int") - 1))
    span = counted.agg(F.min("idx").alias("lo"), F.max("idx").alias("hi"))
    if last_month is not None:
        year, month = map(int, last_month.split("-"))
        span = span.withColumn("hi", F.lit(year * 12 + month - 1))
    months = span.select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    filled = months.join(counted.drop("YearMonth"), on="idx", how="left")
    return filled.select("idx", _month_text(F.col("idx")).alias("YearMonth"),
                         F.coalesce("TotalLaunches", F.lit(0)).cast("bigint").alias("TotalLaunches"),
                         F.coalesce("Successes", F.lit(0)).cast("bigint").alias("Successes"))


def monthly_launch_forecast(star: Star, horizon: int = 12,
                            last_month: str | None = None) -> DataFrame:
    """Launches per month for the ``horizon`` months after the history ends.

    Model: a linear trend over the whole series plus a
    month-of-year effect (the mean residual of that calendar month), with an
    approximate 95% band from the residual spread. ``last_month``
    (``YYYY-MM``) ends the history, so that a month still under way, or held
    back for a test, takes no part.
    """
    series = monthly_series(star, last_month)
    # One row per calendar month; kept in memory while the fit reads it.
    series = series.persist()
    # The fit reduces to a handful of scalars (end month, intercept, slope,
    # residual spread); they are fetched as literals rather than joined.
    end = series.agg(F.max("idx")).first()[0]
    spark = series.sparkSession
    if end is None:
        return spark.createDataFrame([], FORECAST_SCHEMA)
    window = series
    a, b = window.agg(F.regr_intercept("TotalLaunches", "idx"),
                      F.regr_slope("TotalLaunches", "idx")).first()
    if b is None:
        a, b = window.agg(F.avg("TotalLaunches")).first()[0], 0.0
    trend = F.lit(a) + F.lit(b) * F.col("idx")
    fitted = window.withColumn("resid", F.col("TotalLaunches") - trend) \
        .withColumn("moy", F.col("idx") % 12)
    seasonal = fitted.groupBy("moy").agg(F.avg("resid").alias("s"))  # at most 12 rows
    sigma = (fitted.join(seasonal, on="moy")
             .agg(F.stddev_samp(F.col("resid") - F.col("s"))).first()[0]) or 0.0
    ahead = spark.range(1, horizon + 1).select(F.col("id").cast("int").alias("MonthsAhead"))
    ahead = ahead.withColumn("idx", F.lit(end) + F.col("MonthsAhead")) \
        .withColumn("moy", F.col("idx") % 12)
    ahead = ahead.join(F.broadcast(seasonal), on="moy", how="left")
    point = trend + F.coalesce("s", F.lit(0.0))
    band = F.lit(1.96 * sigma)
    return ahead.orderBy("MonthsAhead").select(
        _month_text(F.col("idx")).alias("YearMonth"), "MonthsAhead",
        F.greatest(point, F.lit(0.0)).alias("ForecastLaunches"),
        F.greatest(point - band, F.lit(0.0)).alias("LowerLaunches"),
        F.greatest(point + band, F.lit(0.0)).alias("UpperLaunches"))


def monthly_anomaly_flags(star: Star, window: int = 12, threshold: float = 3.5,
                          min_history: int = 6, last_month: str | None = None) -> DataFrame:
    """Months whose launch or success count departs from the preceding months.

    Each month is compared with the median of the ``window`` months before
    it, on the scale of their median absolute deviation (times 1.4826, the
    normal-consistent factor), floored by the Poisson spread ``sqrt(median)``
    and by 1. Median and MAD are robust: one earlier spike does not hide the
    next anomaly. A month is flagged when either count is more than
    ``threshold`` scales away, once at least ``min_history`` earlier months
    exist. The lookback is an equi-join on month index with ``window``
    offsets per month, so no step gathers the series into one task. Months
    after ``last_month`` (``YYYY-MM``) are left out.
    """
    series = monthly_series(star, last_month)
    lookback = series.select(
        F.col("idx").alias("target"),
        F.explode(F.sequence(F.lit(1), F.lit(window))).alias("k"))
    history = lookback.join(
        series.select(F.col("idx").alias("src"), F.col("TotalLaunches").alias("hl"),
                      F.col("Successes").alias("hs")),
        F.col("src") == F.col("target") - F.col("k"))
    centre = history.groupBy("target").agg(F.count(F.lit(1)).alias("History"),
                                           F.median("hl").alias("ExpectedLaunches"),
                                           F.median("hs").alias("ExpectedSuccesses"))
    spread = (history.join(centre, on="target")
              .groupBy("target")
              .agg(F.median(F.abs(F.col("hl") - F.col("ExpectedLaunches"))).alias("_ml"),
                   F.median(F.abs(F.col("hs") - F.col("ExpectedSuccesses"))).alias("_ms")))
    stats = centre.join(spread, on="target")
    joined = series.join(stats, series["idx"] == stats["target"], "left")

    def z(actual: str, expected: str, mad: str) -> F.Column:
        scale = F.greatest(F.lit(1.4826) * F.col(mad), F.sqrt(F.col(expected)), F.lit(1.0))
        return (F.col(actual) - F.col(expected)) / scale

    enough = F.coalesce(F.col("History") >= min_history, F.lit(False))
    out = joined.select(
        "idx", "YearMonth", "TotalLaunches", "Successes",
        F.when(enough, F.col("ExpectedLaunches")).alias("ExpectedLaunches"),
        F.when(enough, z("TotalLaunches", "ExpectedLaunches", "_ml")).alias("LaunchesZ"),
        F.when(enough, F.col("ExpectedSuccesses")).alias("ExpectedSuccesses"),
        F.when(enough, z("Successes", "ExpectedSuccesses", "_ms")).alias("SuccessesZ"))
    flag = F.coalesce((F.abs("LaunchesZ") > threshold) | (F.abs("SuccessesZ") > threshold),
                      F.lit(False))
    return out.withColumn("Anomaly", flag).orderBy("idx").drop("idx")


def outcome_features(star: Star) -> DataFrame:
    """One row per launch with the model's inputs and its known outcome."""
    fact = star.columns("FactLaunch", "id", "rocket", "launchpad", "payload_id", "date_utc", "success")
    joined = join_dimension(fact, prefixed(star.columns("DimPayload", "id", "orbit", "mass_kg"), "p"),
                            "payload_id", "p_id", "left")
    year = date_prefix("date_utc", 4)
    month = F.substring("date_utc", 6, 2)
    return joined.select(
        "id",
        F.coalesce("rocket", F.lit("(none)")).alias("rocket_key"),
        F.coalesce("launchpad", F.lit("(none)")).alias("pad_key"),
        F.coalesce("p_orbit", F.lit("(none)")).alias("orbit_key"),
        F.col("p_mass_kg").alias("mass_kg"),
        F.when(year.rlike("^[0-9]{4}$"), year.cast("double")).alias("year"),
        F.when(month.rlike("^(0[1-9]|1[0-2])$"), month.cast("double")).alias("month"),
        F.col("success").cast("double").alias("label"))


def launch_outcome_model(star: Star, holdout_share: int = 5, reg: float = 0.05) -> DataFrame:
    """Chance of success per launch, from a logistic model trained on known outcomes.

    Categorical inputs (rocket, launchpad, orbit) are one-hot encoded, with
    unseen values mapped to their own slot; mass enters as log mass plus a
    missing flag, and the date as centred year and month. Launches with a
    known outcome are split by a hash of their id: one in ``holdout_share``
    is held out for evaluation, the rest train. Every launch is scored.
    Columns: id, Outcome (1, 0 or null), Split (train, holdout, unknown),
    SuccessProbability.
    """
    feats = outcome_features(star)
    mean_log_mass, mean_year = feats.agg(F.avg(F.log1p("mass_kg")), F.avg("year")).first()
    feats = feats.select(
        "*",
        F.coalesce(F.log1p("mass_kg"), F.lit(mean_log_mass or 0.0)).alias("log_mass"),
        F.col("mass_kg").isNull().cast("double").alias("mass_missing"),
        F.coalesce(F.col("year") - F.lit(mean_year or 0.0), F.lit(0.0)).alias("year_c"),
        F.coalesce(F.col("month"), F.lit(6.5)).alias("month_v"))
    split = (F.when(F.col("label").isNull(), F.lit("unknown"))
             .when(F.pmod(F.xxhash64("id"), F.lit(holdout_share)) == 0, F.lit("holdout"))
             .otherwise(F.lit("train")))
    # Fitting the indexers and the model reads the features several times.
    feats = feats.withColumn("Split", split).persist()

    cats = ["rocket_key", "pad_key", "orbit_key"]
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[f"{c}_ix" for c in cats],
                            outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[f"{c}_oh" for c in cats] + ["log_mass", "mass_missing", "year_c", "month_v"],
        outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg,
                               elasticNetParam=0.0, maxIter=50)
    fitted = Pipeline(stages=[*indexers, encoder, assembler, model]).fit(
        feats.where(F.col("Split") == "train"))
    scored = fitted.transform(feats)
    return scored.select("id", F.col("label").cast("int").alias("Outcome"), "Split",
                         vector_to_array("probability")[1].alias("SuccessProbability"))
