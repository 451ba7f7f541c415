"""Reshaping nested records into flat, typed columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _flat_columns(dtype: T.StructType, path: list[str], sep: str) -> list[Column]:
    out: list[Column] = []
    for field in dtype.fields:
        here = path + [field.name]
        if isinstance(field.dataType, T.StructType) and field.dataType.fields:
            out.extend(_flat_columns(field.dataType, here, sep))
        else:
            expr = F.col(here[0])
            for name in here[1:]:
                expr = expr.getField(name)
            out.append(expr.alias(sep.join(here)))
    return out


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Turn nested structs into ``parent_child`` columns in one projection.

    Arrays stay whole and no row is added or dropped; a null struct gives
    null in each of its child columns.
    """
    return df.select(*_flat_columns(df.schema, [], sep))

