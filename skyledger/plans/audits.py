"""What each load did to the star, and what the star and the raw records hold.

Replays order a collection's fetches by the time their last row landed, which
is when a load takes them in, and compare each delivery of an id with the
newest one taken in before it. Windows run over the deliveries of one id, at
most one per fetch, so their size is bounded by the number of fetches.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger import model
from skyledger.functions.columns import date_prefix
from skyledger.operators.quality import fingerprint
from skyledger.plans.star import DELIVERED, Star, launch_deliveries
from skyledger.sources import raw as rawsrc
from skyledger.sources.feeds import Landing, read_table


def fetch_loads(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """When each (endpoint, fetch_id) was loaded: its latest ``landed_at``, usable or not."""
    parts = [read_table(spark, landing, table)
             .select(F.lit(collection).alias("endpoint"), "fetch_id", "landed_at")
             for collection, table in model.COLLECTION_FEEDS.items()]
    parts.append(read_table(spark, landing, "raw_responses").select("endpoint", "fetch_id", "landed_at"))
    return (reduce(DataFrame.unionByName, parts).groupBy("endpoint", "fetch_id")
            .agg(F.max("landed_at").alias("loaded_at")))


def _replayed(records: DataFrame, loads: DataFrame, state: Column) -> DataFrame:
    """One row per endpoint, fetch and id, with its state and the newest state before it.

    ``newest`` is null for an id's first delivery; ``outdated`` marks deliveries
    that arrive after a newer one.
    """
    version = [F.col("fetched_at"), F.col("fetch_id")]
    once = (records.select("endpoint", "fetch_id", "id", F.struct(*version, state.alias("state")).alias("own"))
            .groupBy("endpoint", "fetch_id", "id").agg(F.max("own").alias("own")))
    earlier = (Window.partitionBy("endpoint", "id").orderBy("loaded_at", "fetch_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    placed = once.join(loads, ["endpoint", "fetch_id"]).withColumn("newest", F.max("own").over(earlier))
    age = lambda c: F.struct(F.col(f"{c}.fetched_at"), F.col(f"{c}.fetch_id"))
    return placed.withColumn("outdated", F.col("newest").isNotNull() & (age("newest") > age("own")))


def load_ledger(spark: SparkSession, landing: str | Landing, out_dir: str) -> DataFrame:
    """What became of each landed fetch's records, counting each id once.

    Unusable responses and records are written to ``<out_dir>/set_aside`` with
    their reason, and counted from there.
    """
    loads = fetch_loads(spark, landing)
    parts = []
    for table, collection in model.STAR_SOURCES.items():
        values = [c for c in model.names(model.STAR_TABLES[table]) if c != "id"]
        parts.append(DELIVERED[table](spark, landing).select(
            F.lit(collection).alias("endpoint"), "fetch_id", "fetched_at", "id",
            fingerprint(values).alias("values")))
    steps = _replayed(reduce(DataFrame.unionByName, parts), loads, F.col("values"))
    first, same = F.col("newest").isNull(), F.col("newest.state") == F.col("own.state")
    counts = steps.groupBy("endpoint", "fetch_id").agg(
        F.count_if(first).alias("records_added"),
        F.count_if(~first & ~F.col("outdated") & ~same).alias("records_changed"),
        F.count_if(~first & ~F.col("outdated") & same).alias("records_unchanged"),
        F.count_if(F.col("outdated")).alias("records_outdated"))
    path = os.path.join(out_dir, "set_aside")
    bad = rawsrc.quarantine(read_table(spark, landing, "raw_responses"))
    bad.write.parquet(path)
    set_aside = (spark.read.schema(bad.schema).parquet(path)
                 .groupBy("endpoint", "fetch_id").agg(F.count(F.lit(1)).alias("set_aside")))
    return (loads.drop("loaded_at").join(counts, ["endpoint", "fetch_id"], "left")
            .join(set_aside, ["endpoint", "fetch_id"], "left").fillna(0))


def yearly_report_restatements(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Figures of the yearly launch report before and after each load that changed them."""
    records = launch_deliveries(spark, landing).withColumn("endpoint", F.lit("launches"))
    state = F.struct(date_prefix("date_utc", 4).alias("Year"),
                     F.coalesce(F.col("success"), F.lit(0)).alias("success"))
    steps = _replayed(records, fetch_loads(spark, landing), state).where(~F.col("outdated"))
    # A newer record takes the launch out of its old year and puts it in its new one.
    moves = F.array(F.struct(F.lit(1).alias("sign"), F.col("own.state").alias("s")),
                    F.struct(F.lit(-1).alias("sign"), F.col("newest.state").alias("s")))
    deltas = (steps.select("fetch_id", "loaded_at", "newest", F.explode(moves).alias("m"))
              .where((F.col("m.sign") == 1) | F.col("newest").isNotNull())
              .groupBy("fetch_id", "loaded_at", F.col("m.s.Year").alias("Year"))
              .agg(F.sum("m.sign").alias("more_launches"),
                   F.sum(F.col("m.sign") * F.col("m.s.success")).alias("more_successes"))
              .where((F.col("more_launches") != 0) | (F.col("more_successes") != 0)))
    so_far = Window.partitionBy("Year").orderBy("loaded_at", "fetch_id").rowsBetween(
        Window.unboundedPreceding, 0)
    totals = (deltas.withColumn("TotalLaunches", F.sum("more_launches").over(so_far))
              .withColumn("Successes", F.sum("more_successes").over(so_far)))
    return totals.select(
        "fetch_id", "Year", (F.col("TotalLaunches") - F.col("more_launches")).alias("PrevTotalLaunches"),
        "TotalLaunches", (F.col("Successes") - F.col("more_successes")).alias("PrevSuccesses"), "Successes")


# Longer texts are counted by a digest, so that they aren't shuffled whole.
LONG_TEXT = 64


def _distinct_values(rows: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """One row with the number of distinct known values of each column, as ``<name>_distinct``.

    All columns' values are put below each other and grouped as short texts, so
    no row holds more than one of them.
    """
    values = []
    for number, (name, kind) in enumerate(columns):
        value = F.col(name)
        if kind == "string":
            value = F.when(F.length(name) > LONG_TEXT, F.concat(F.lit("\0"), F.sha2(name, 256))).otherwise(value)
        elif kind == "double":
            value = value + F.lit(0.0)  # minus zero is zero
        values.append(F.struct(F.lit(number).alias("number"), value.cast("string").alias("value")))
    found = rows.select(F.inline(F.array(*values))).where("value is not null").distinct()
    return found.agg(*[F.count_if(F.col("number") == number).alias(f"{name}_distinct")
                       for number, (name, _) in enumerate(columns)])


def profile_star(star: Star) -> DataFrame:
    """Nulls, exact distinct values, and least and greatest value of every star column.

    Distinct values are counted apart from the rest: grouped together with it,
    Spark would sort a copy of every row for each column.
    """
    parts = []
    for table, columns in model.STAR_TABLES.items():
        measures = [F.count(F.lit(1)).alias("rows")]
        for name, _ in columns:
            measures += [F.count(name).alias(f"{name}_known"),
                         F.min(name).alias(f"{name}_min"), F.max(name).alias(f"{name}_max")]
        rows = star.table(table)
        row = rows.agg(*measures).crossJoin(_distinct_values(rows, columns))
        profiles = []
        for name, kind in columns:
            ends = [F.col(f"{name}_{end}") for end in ("min", "max")]
            texts, numbers = (ends, [F.lit(None)] * 2) if kind == "string" else ([F.lit(None)] * 2, ends)
            profiles.append(F.struct(
                F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"{name}_known")).alias("null_count"),
                F.col(f"{name}_distinct").alias("distinct_count"),
                *[c.cast("string").alias(f"{end}_text") for c, end in zip(texts, ("min", "max"))],
                *[c.cast("double").alias(f"{end}_number") for c, end in zip(numbers, ("min", "max"))]))
        parts.append(row.select(F.inline(F.array(*profiles))))
    return reduce(DataFrame.unionByName, parts)


# Levels of nested objects that one pass over the records opens.
LEVELS = 4


def _kind(value: Column) -> Column:
    """JSON type of a VARIANT value."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("ARRAY"), "array").when(kind.startswith("OBJECT"), "object").otherwise("number"))


def _members(value: Column) -> Column:
    """An object's fields and values; none for any other value."""
    fields = F.when(_kind(value) == "object", F.try_variant_get(value, "$", "map<string, variant>"))
    return F.map_entries(fields)


def _opened(fields: str) -> Column:
    """Replace each object among the (name, value) pairs by its own fields."""
    def members(pair: Column) -> Column:
        inside = F.transform(_members(pair["value"]), lambda e: F.struct(
            F.concat(pair["name"], F.lit("_"), e["key"]).alias("name"), e["value"].alias("value")))
        return F.when(_kind(pair["value"]) == "object", inside).otherwise(F.array(pair))
    return F.flatten(F.transform(fields, members))


def raw_field_inventory(spark: SparkSession, landing: str | Landing) -> DataFrame:
    """Fields that raw records carry, with their JSON types, and needed fields that none carries.

    Nested objects are named ``parent_child``, at any depth; lists stay whole. Two
    paths that give one name are one field, and a record counts once for it.
    """
    needed = {}
    for table, collection in model.STAR_SOURCES.items():
        renamed = {"payload_id": "payloads"} if table == "FactLaunch" else {"customer": "customers"}
        needed[collection] = [renamed.get(c, c) for c in model.names(model.STAR_TABLES[table])]
    records = rawsrc.records(read_table(spark, landing, "raw_responses"))
    named = records.select("endpoint", F.transform(_members(F.col("record")), lambda e: F.struct(
        e["key"].alias("name"), e["value"].alias("value"))).alias("fields"))
    while True:
        for _ in range(LEVELS):
            named = named.withColumn("fields", _opened("fields"))
        if named.where(F.exists("fields", lambda p: _kind(p["value"]) == "object")).isEmpty():
            break
    kinds = F.array_distinct(F.transform("fields", lambda p: F.struct(
        p["name"].alias("field"), _kind(p["value"]).alias("kind"))))
    # The first entry of a name stands for the record.
    places = named.select("endpoint", kinds.alias("kinds")).select(
        "endpoint", F.inline(F.transform("kinds", lambda k, i: F.struct(
            k["field"].alias("field"), k["kind"].alias("kind"),
            (F.array_position(F.transform("kinds", lambda o: o["field"]), k["field"]) == i + 1).alias("first")))))
    found = places.groupBy("endpoint", "field").agg(
        F.count_if("first").alias("present"), F.count_if(F.col("kind") == "null").alias("nulls"),
        F.array_sort(F.collect_set(F.when(F.col("kind") != "null", F.col("kind")))).alias("types"))
    totals = records.groupBy("endpoint").agg(F.count(F.lit(1)).alias("records"))
    wanted = F.create_map(*[x for name, fields in needed.items()
                            for x in (F.lit(name), F.array(*map(F.lit, fields)))])
    expected = totals.select("endpoint", F.explode(wanted[F.col("endpoint")]).alias("field"), F.lit(True).alias("needed"))
    return (found.join(expected, ["endpoint", "field"], "full").join(totals, "endpoint").select(
        "endpoint", "field", F.coalesce("needed", F.lit(False)).alias("needed"), "records",
        F.coalesce("present", F.lit(0)).cast("bigint").alias("present"),
        F.coalesce("nulls", F.lit(0)).cast("bigint").alias("nulls"),
        F.coalesce("types", F.array().cast("array<string>")).alias("types")))
