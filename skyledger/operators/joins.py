"""Fact-to-dimension joins.

No broadcast is forced here. With adaptive execution on, Spark measures each
side's materialized size at run time and turns a sort-merge join into a
broadcast hash join only when that measured size is under
``spark.sql.adaptive.autoBroadcastJoinThreshold``; larger sides stay
sort-merge joins, whose skewed partitions adaptive execution splits. Small
fixed dimensions (rockets, launchpads) are broadcast that way, while the
payload dimension, which grows with the fact, carries a hint against it.

Outer joins spread null keys over the shuffle: every null key would hash to
the same reducer, so when many facts lack a reference that one task would
receive all of them. A null key is replaced, for the join only, by a salt
derived from the row (a control-character prefix plus a hash of its values),
which spreads those rows over all partitions and can never equal a real id,
so they come back unmatched exactly as nulls would. The plan stays one join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

JOIN_KEY = "_join_key"
# Prefix of the stand-in for a null join key: a control character no
# registry id starts with.
NULL_KEY_PREFIX = "\u0001null:"


def prefixed(dim: DataFrame, prefix: str, columns: list[str] | None = None) -> DataFrame:
    """The dimension's columns renamed ``<prefix>_<column>``."""
    columns = columns or dim.columns
    return dim.select(*[F.col(c).alias(f"{prefix}_{c}") for c in columns])


def join_dimension(fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                   how: str = "inner") -> DataFrame:
    """Join ``fact[fact_key] == dim[dim_key]``; ``how`` is ``inner`` or ``left``.

    ``dim`` must have unique ``dim_key`` values and column names distinct from
    the fact's (see :func:`prefixed`), so the fact's grain never changes.
    """
    if how == "inner":
        return fact.join(dim, fact[fact_key] == dim[dim_key], "inner")
    if how != "left":
        raise ValueError(f"unsupported join type: {how}")
    salt = F.concat(F.lit(NULL_KEY_PREFIX),
                    F.xxhash64(*[F.col(c) for c in fact.columns]).cast("string"))
    keyed = fact.withColumn(JOIN_KEY, F.coalesce(F.col(fact_key).cast("string"), salt))
    joined = keyed.join(dim, keyed[JOIN_KEY] == dim[dim_key], "left")
    return joined.drop(JOIN_KEY)
