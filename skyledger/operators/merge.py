"""Merging a batch into a target table by key.

All three merges are single join plans: the target and the batch are each
shuffled once by key, so the cost grows with the table and never with the
number of columns. Matched rows take the batch's values column by column,
nulls included, through an explicit match marker (never ``coalesce``, which
would keep an old value where the batch sends null). Columns the batch does
not carry are left as they are. Nothing is ever deleted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.quality import fingerprint

MATCH = "_batch_matched"


class BatchRefused(ValueError):
    """A batch that cannot be merged without breaking the target's key."""


def _check_columns(target: DataFrame, batch: DataFrame, key: str) -> None:
    if key not in batch.columns:
        raise ValueError(f"expected key column {key!r} in batch; got {batch.columns}")
    unknown = [c for c in batch.columns if c not in target.columns]
    if unknown:
        raise BatchRefused(f"batch columns absent from the target: {unknown}")


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Keys that are null or carry two or more differing rows.

    Columns: the key and ``versions`` (distinct rows for it). Exact repeats of
    a row are one version and are not violations.
    """
    versions = (df.select(F.col(key), fingerprint(df.columns).alias("_fp"))
                .groupBy(key).agg(F.count_distinct("_fp").alias("versions")))
    return versions.where(F.col(key).isNull() | (F.col("versions") > 1))


def require_unique_keys(batch: DataFrame, key: str, sample: int = 20) -> DataFrame:
    """Refuse a batch with null or conflicting keys; else return it deduplicated."""
    bad = key_violations(batch, key).limit(sample).collect()
    if bad:
        shown = ", ".join(f"{r[key]!r} ({r['versions']} versions)" for r in bad)
        raise BatchRefused(f"batch has null or conflicting keys: {shown}")
    return batch.dropDuplicates([key])


def _batch_side(batch: DataFrame, key: str) -> DataFrame:
    return batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns],
                        F.lit(True).alias(MATCH))


def _take(column: str, batch_columns: list[str]) -> F.Column:
    if column in batch_columns:
        return F.when(F.col(MATCH), F.col(f"_b_{column}")).otherwise(F.col(column)).alias(column)
    return F.col(column)


def update_matched(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Overwrite target rows whose key is in the batch; add nothing.

    ``batch`` must have unique keys (see :func:`require_unique_keys`).
    """
    _check_columns(target, batch, key)
    b = _batch_side(batch, key)
    joined = target.join(b, target[key] == b[f"_b_{key}"], "left")
    joined = joined.withColumn(MATCH, F.coalesce(F.col(MATCH), F.lit(False)))
    return joined.select(*[_take(c, batch.columns) if c != key else F.col(key)
                           for c in target.columns])


def insert_missing(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Append batch rows whose key the target lacks; existing rows stay as they are.

    Target columns the batch does not carry are null on the appended rows.
    """
    _check_columns(target, batch, key)
    new = batch.join(target.select(key), on=key, how="left_anti")
    return target.unionByName(new, allowMissingColumns=True).select(*target.columns)


def upsert(target: DataFrame, batch: DataFrame, key: str = "id") -> DataFrame:
    """Update matched keys with the batch's values and insert new keys.

    An empty batch (no rows) leaves the target as it is. A batch without the
    key column raises ``ValueError``; one with columns the target lacks, or
    with null or conflicting keys, is refused before anything is computed
    from it. The result is idempotent: merging the same batch again changes
    nothing.
    """
    if batch.isEmpty():
        return target
    _check_columns(target, batch, key)
    batch = require_unique_keys(batch, key)
    b = _batch_side(batch, key)
    joined = target.join(b, target[key] == b[f"_b_{key}"], "full_outer")
    joined = joined.withColumn(MATCH, F.coalesce(F.col(MATCH), F.lit(False)))
    cols = []
    for c in target.columns:
        if c == key:
            cols.append(F.coalesce(F.col(f"_b_{key}"), F.col(key)).alias(key))
        else:
            cols.append(_take(c, batch.columns))
    return joined.select(*cols)
