"""Landed JSON response files: one collection's records from a folder of pages.

Each file holds one response body, a JSON array of records, as a registry
endpoint returns it. Files are read whole and in parallel (one task per
file), parsed into VARIANT, and read with the same strict field rules as raw
pages in the lake. Unreadable input fails the read, so a bad landing never
reaches a load, and a required field that no record carries is an error
(an explicit schema would otherwise silently read it as null).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.sources import raw as rawsrc

FIELDS = {
    "launches": rawsrc.LAUNCH_FIELDS,
    "payloads": rawsrc.PAYLOAD_FIELDS,
    "rockets": rawsrc.ROCKET_FIELDS,
    "launchpads": rawsrc.LAUNCHPAD_FIELDS,
}


class UnreadableInput(ValueError):
    """A landed file that is not a JSON array."""


def read_json_collection(spark: SparkSession, path: str, collection: str,
                         required: list[str] | None = None, sample: int = 20) -> DataFrame:
    """Records of ``collection`` from the JSON files under ``path``.

    Columns: ``file``, ``record_index``, ``id``, then the collection's fields
    (list fields read as their first text element). Raises
    :class:`UnreadableInput` when a file is not a JSON array, and
    ``KeyError`` when a ``required`` field is absent from every record. An
    empty collection (only ``[]`` files) is not an error.
    """
    fields = FIELDS[collection]
    pages = (spark.read.text(path, wholetext=True)
             .select(F.col("_metadata.file_path").alias("file"), F.col("value").alias("body"),
                     F.lit(200).alias("http_status")))
    parsed = rawsrc.parsed_pages(pages)
    bad = (parsed.where(F.col("items").isNull())
           .select("file").limit(sample).collect())
    if bad:
        raise UnreadableInput("not a JSON array: " + ", ".join(r["file"] for r in bad))
    recs = rawsrc.records(pages.withColumn("endpoint", F.lit(collection)))
    if required:
        present = recs.agg(F.count(F.lit(1)).alias("_records"), *[
            F.count_if(F.try_variant_get("record", f"$.{name}", "variant").isNotNull()).alias(name)
            for name in required]).first()
        missing = [name for name in required if present["_records"] and present[name] == 0]
        if missing:
            raise KeyError(f"fields absent from every {collection} record: {missing}")
    out = rawsrc.read_fields(recs, fields)
    return out.select("file", "record_index", "id", *fields)
