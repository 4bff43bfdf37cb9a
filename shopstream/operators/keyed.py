"""Keeping one row per key: the earliest, or the latest version.

Both are plain aggregates over a struct, so Spark combines them map-side
before the shuffle and a hot key never gathers its rows in one place.
Struct comparison is field by field with NULL first, which gives the
tie-breaks for free.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """The whole row with the lowest ``order`` tuple per key.

    Ties on the first order column go to the remaining ``order`` columns,
    NULL first.  Equal to ``row_number() == 1`` over
    ``partitionBy(keys).orderBy(order)`` without a sort of each group.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    best = F.min(F.struct(*order, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in order + rest])


def last_per_key(df: DataFrame, keys: list[str], version: list[str]) -> DataFrame:
    """The whole row with the greatest ``version`` tuple per key."""
    rest = [c for c in df.columns if c not in keys and c not in version]
    best = F.max(F.struct(*version, *rest)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in version + rest])
