"""Build small landing folders from hand-written rows.

Rows are dicts; every column a dict leaves out is null. Tables are written
with the declared landing schemas, so the jobs read them exactly as they
read real landings.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import SparkSession

from skyledger.model import FEED_SCHEMAS

T0 = dt.datetime(2025, 1, 1, 0, 0, 0)


def rows_for(spark: SparkSession, table: str, rows: list[dict]):
    schema = spark.createDataFrame([], FEED_SCHEMAS[table]).schema
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def write_landing(spark: SparkSession, folder: str, **tables: list[dict]) -> str:
    """Write each given table (by name) as ``<folder>/<table>.parquet``; missing ones empty."""
    for table in FEED_SCHEMAS:
        rows_for(spark, table, tables.get(table, [])).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def delivered(rows: list[dict], fetch_id: int, fetched_at: dt.datetime = T0,
              landed_at: dt.datetime | None = None) -> list[dict]:
    """Stamp rows with one fetch's delivery columns."""
    landed_at = landed_at or fetched_at + dt.timedelta(minutes=5)
    return [{**r, "fetch_id": fetch_id, "fetched_at": fetched_at, "landed_at": landed_at}
            for r in rows]


def raw_page(response_id: int, fetch_id: int, endpoint: str, body, page: int = 1,
             status: int = 200, fetched_at: dt.datetime = T0) -> dict:
    """One raw response row; ``body`` is JSON-encoded unless it is already text."""
    text = body if isinstance(body, str) else json.dumps(body)
    return {"response_id": response_id, "run_id": 1, "fetch_id": fetch_id, "endpoint": endpoint,
            "page": page, "fetched_at": fetched_at, "requested_at": fetched_at,
            "landed_at": fetched_at + dt.timedelta(minutes=1), "http_status": status,
            "content_type": "application/json", "body": text}
