"""Keyed de-duplication.

"Latest wins" is an aggregate, not a window: ``max(struct(order, ...))`` per
key is combined map-side before the shuffle, so a key holding a large share
of the rows never lands whole in one task, and ties resolve the same way on
every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, keys: Sequence[str], order: str = "fetched_at",
                  keep_order: bool = True) -> DataFrame:
    """One row per key: the row with the largest ``order`` value.

    Ties on ``order`` are broken by the remaining columns, which makes the
    result deterministic. ``keep_order`` keeps the ordering column.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.max(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_r")
    out = df.groupBy(*keys).agg(packed)
    cols = []
    for c in df.columns:
        if c in keys:
            cols.append(F.col(c))
        elif c == order:
            if keep_order:
                cols.append(F.col("_r._o").alias(order))
        else:
            cols.append(F.col(f"_r.{c}").alias(c))
    return out.select(*cols)


def first_by_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per key: the row with the smallest ``order`` value (ties by the other columns)."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != order]
    packed = F.min(F.struct(F.col(order).alias("_o"), *[F.col(c) for c in rest])).alias("_r")
    out = df.groupBy(*keys).agg(packed)
    return out.select(*[F.col(c) if c in keys else F.col("_r._o").alias(c) if c == order
                        else F.col(f"_r.{c}").alias(c) for c in df.columns])


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct key tuples (a partial aggregate before the shuffle)."""
    return df.select(*keys).distinct()
