"""Latest version per key.

Change-log feeds deliver the same key many times; the current state of a key
is its record with the greatest version. This is one aggregation, not a
window: partial aggregation runs before the shuffle, so a key delivered many
times sends at most one row per map partition and a hot key cannot pile up
in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[str],
                   values: list[str] | None = None) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple wins whole.

    Its nulls replace older values. Ties on ``order`` (only possible between
    conflicting records of one delivery) resolve deterministically by the
    values themselves. Output columns are ``keys + values + order``.
    """
    if values is None:
        values = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + values])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col("_best").getField(c).alias(c) for c in values + order])
