"""The launch star: one fact (FactLaunch) and three dimensions.

Every delivered record of a collection, whether it landed as a typed feed
row or inside a raw JSON page, is first reshaped to its star table's columns
plus its delivery version (``fetched_at``, ``fetch_id``). A star table is
then the latest version per id over all deliveries: the newest record wins
whole, nulls included, and an id once delivered never disappears.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions.columns import first_element, outcome_flag
from skyledger.operators.latest import latest_per_key
from skyledger.sources import raw as rawsrc
from skyledger.sources.feeds import Landing, read_table

VERSION = model.VERSION_COLUMNS
FACT_COLUMNS = model.names(model.FACT_LAUNCH)
ROCKET_COLUMNS = model.names(model.DIM_ROCKET)
PAYLOAD_COLUMNS = model.names(model.DIM_PAYLOAD)
LAUNCHPAD_COLUMNS = model.names(model.DIM_LAUNCHPAD)


# ---------------------------------------------------------------------------
# Feed rows reshaped to star columns (one output row per input row)


def normalize_launches(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Launch feed rows as fact columns plus ``fetch_id``, ``fetched_at``.

    ``payload_id`` is the first listed payload and ``success`` is 1, 0 or null.
    ``extra`` keeps further delivered columns (such as ``upcoming`` or the
    whole ``payloads`` list) after the fact columns.
    """
    cols = {
        "id": F.col("id"), "name": F.col("name"), "date_utc": F.col("date_utc"),
        "success": outcome_flag("success"), "rocket": F.col("rocket"),
        "payload_id": first_element("payloads"), "launchpad": F.col("launchpad"),
        "details": F.col("details"), "flight_number": F.col("flight_number"),
    }
    return feed.select(*[c.alias(n) for n, c in cols.items()], *extra,
                       "fetch_id", "fetched_at")


def normalize_rockets(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return feed.select(*ROCKET_COLUMNS, *extra, "fetch_id", "fetched_at")


def normalize_payloads(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Payload feed rows as dimension columns; ``customer`` is the first customer."""
    cols = [F.col(c) for c in PAYLOAD_COLUMNS if c != "customer"]
    return feed.select(*cols, first_element("customers").alias("customer"), *extra,
                       "fetch_id", "fetched_at")


def normalize_launchpads(feed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    return feed.select(*LAUNCHPAD_COLUMNS, *extra, "fetch_id", "fetched_at")


# ---------------------------------------------------------------------------
# Raw pages reshaped to the same columns (one row per loadable record)


def _text_list(record, name: str, member: str | None = None):
    """A JSON array field as a list of its text elements (others read null).

    With ``member``, the elements are objects, and the texts are that field's.
    """
    items = F.try_variant_get(F.try_variant_get(record, f"$.{name}", "variant"),
                              "$", "array<variant>")
    if member:
        items = F.transform(items, lambda v: F.try_variant_get(v, f"$.{member}", "variant"))
    return F.transform(items, lambda v: F.when(F.schema_of_variant(v) == "STRING",
                                               F.try_variant_get(v, "$", "string")))


# Lists that can be kept whole, and the field that holds each text where a raw
# record lists objects.
LAUNCH_LISTS = {"payloads": None, "cores": "core", "failures": "reason"}


def parse_launch_responses(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Launch records of usable raw pages, read with a fixed schema.

    Columns: response_id, fetch_id, fetched_at, record_index, then the fact
    columns, then ``extra`` (``upcoming``, ``date_precision``, or one of
    ``payloads``, ``cores`` and ``failures`` as the whole list of texts).
    """
    recs = rawsrc.records(raw, "launches")
    recs = rawsrc.read_fields(recs, {k: v for k, v in rawsrc.LAUNCH_FIELDS.items()
                                     if k not in ("payloads",)})
    recs = recs.withColumn("payload_id", rawsrc.read_first_text(F.col("record"), "payloads"))
    for name in LAUNCH_LISTS.keys() & extra:
        recs = recs.withColumn(name, _text_list(F.col("record"), name, LAUNCH_LISTS[name]))
    recs = recs.withColumn("success", outcome_flag("success"))
    return recs.select("response_id", "fetch_id", "fetched_at", "record_index",
                       *FACT_COLUMNS, *extra)


def parse_payload_responses(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Payload records of usable raw pages, read with a fixed schema.

    ``extra`` may name ``launch``, or ``customers`` for the whole list of texts.
    """
    recs = rawsrc.records(raw, "payloads")
    recs = rawsrc.read_fields(recs, rawsrc.PAYLOAD_FIELDS)
    recs = recs.withColumnRenamed("customers", "customer")
    if "customers" in extra:
        recs = recs.withColumn("customers", _text_list(F.col("record"), "customers"))
    return recs.select("response_id", "fetch_id", "fetched_at", "record_index",
                       *PAYLOAD_COLUMNS, *extra)


def parse_rocket_responses(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    recs = rawsrc.read_fields(rawsrc.records(raw, "rockets"), rawsrc.ROCKET_FIELDS)
    return recs.select("response_id", "fetch_id", "fetched_at", "record_index", *ROCKET_COLUMNS,
                       *extra)


def parse_launchpad_responses(raw: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    recs = rawsrc.read_fields(rawsrc.records(raw, "launchpads"), rawsrc.LAUNCHPAD_FIELDS)
    return recs.select("response_id", "fetch_id", "fetched_at", "record_index",
                       *LAUNCHPAD_COLUMNS, *extra)


# ---------------------------------------------------------------------------
# All deliveries of a collection, then the star tables


def launch_deliveries(spark: SparkSession, data_dir: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Every delivered launch record, from feed rows and raw pages alike."""
    feed = normalize_launches(read_table(spark, data_dir, "launch_feed"), extra)
    pages = parse_launch_responses(read_table(spark, data_dir, "raw_responses"), extra)
    return feed.unionByName(pages.drop("response_id", "record_index"))


def payload_deliveries(spark: SparkSession, data_dir: str,
                       extra: tuple[str, ...] = ()) -> DataFrame:
    feed = normalize_payloads(read_table(spark, data_dir, "payload_feed"), extra)
    pages = parse_payload_responses(read_table(spark, data_dir, "raw_responses"), extra)
    return feed.unionByName(pages.drop("response_id", "record_index"))


def rocket_deliveries(spark: SparkSession, data_dir: str,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    feed = normalize_rockets(read_table(spark, data_dir, "rocket_feed"), extra)
    pages = parse_rocket_responses(read_table(spark, data_dir, "raw_responses"), extra)
    return feed.unionByName(pages.drop("response_id", "record_index"))


def launchpad_deliveries(spark: SparkSession, data_dir: str,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    feed = normalize_launchpads(read_table(spark, data_dir, "launchpad_feed"), extra)
    pages = parse_launchpad_responses(read_table(spark, data_dir, "raw_responses"), extra)
    return feed.unionByName(pages.drop("response_id", "record_index"))


def current(deliveries: DataFrame, columns: list[str]) -> DataFrame:
    """The latest delivery per id, projected to ``columns``."""
    values = [c for c in columns if c != "id"]
    return latest_per_key(deliveries, ["id"], VERSION, values).select(*columns)


def fact_launch(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(launch_deliveries(spark, data_dir), FACT_COLUMNS)


def dim_rocket(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(rocket_deliveries(spark, data_dir), ROCKET_COLUMNS)


def dim_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(payload_deliveries(spark, data_dir), PAYLOAD_COLUMNS)


def dim_launchpad(spark: SparkSession, data_dir: str) -> DataFrame:
    return current(launchpad_deliveries(spark, data_dir), LAUNCHPAD_COLUMNS)


DELIVERED = {
    "FactLaunch": launch_deliveries, "DimRocket": rocket_deliveries,
    "DimPayload": payload_deliveries, "DimLaunchpad": launchpad_deliveries,
}


# Dimensions that grow with the fact. Spark judges a table by its compressed size,
# so it would copy one that fills hundreds of megabytes of memory to every executor.
# Joins sort these instead, at any size.
GROWING_DIMENSIONS = {"DimPayload"}


def for_joins(name: str, rows: DataFrame) -> DataFrame:
    """Rows of a star table as the dimension of a join."""
    return rows.hint("merge") if name in GROWING_DIMENSIONS else rows


@dataclass(frozen=True)
class Star:
    """The four star tables as DataFrames."""
    fact: DataFrame
    rockets: DataFrame
    payloads: DataFrame
    launchpads: DataFrame

    def table(self, name: str) -> DataFrame:
        return {"FactLaunch": self.fact, "DimRocket": self.rockets,
                "DimPayload": self.payloads, "DimLaunchpad": self.launchpads}[name]

    def columns(self, name: str, *columns: str) -> DataFrame:
        """Some columns of a table; a job should ask for no more than it uses."""
        return for_joins(name, self.table(name).select(*columns))


@dataclass(frozen=True)
class LandedStar(Star):
    """The star defined over landed deliveries.

    A row is the newest delivery as a whole, so Spark can't tell which of its
    columns a report needs. Building the table from those columns alone keeps
    the others out of the scan and the shuffle.
    """
    spark: SparkSession
    landing: str | Landing
    flown_only: bool = False

    def columns(self, name: str, *columns: str) -> DataFrame:
        if name == "FactLaunch" and self.flown_only:
            return _flown(self.spark, self.landing, list(columns))
        return for_joins(name, current(DELIVERED[name](self.spark, self.landing), list(columns)))


def latest_launches(spark: SparkSession, landing: str | Landing, *columns: str) -> DataFrame:
    """The latest record per launch: fact columns, ``upcoming``, ``date_precision``, or whole lists."""
    extra = tuple(c for c in columns if c not in FACT_COLUMNS)
    return current(launch_deliveries(spark, landing, extra), list(columns))


def _flown(spark: SparkSession, landing: str | Landing, columns: list[str]) -> DataFrame:
    latest = latest_launches(spark, landing, *columns, "upcoming")
    return latest.where(~F.coalesce("upcoming", F.lit(False))).drop("upcoming")


def flown_star(spark: SparkSession, data_dir: str | Landing) -> LandedStar:
    """The star without launches that were still ahead when last delivered.

    They have no outcome yet, so they would look like failures to a trend.
    """
    return replace(build_star(spark, data_dir), fact=_flown(spark, data_dir, FACT_COLUMNS), flown_only=True)


def build_star(spark: SparkSession, data_dir: str | Landing) -> LandedStar:
    """The star defined over every landed delivery under ``data_dir`` (lazy)."""
    return LandedStar(fact_launch(spark, data_dir), dim_rocket(spark, data_dir),
                      dim_payload(spark, data_dir), dim_launchpad(spark, data_dir), spark, data_dir)
