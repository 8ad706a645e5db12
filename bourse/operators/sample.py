"""Bounded samples of rows per group.

A sample of the first ``k`` rows of a group must not gather the whole group:
a rule may fire on a large share of a day's rows. Rows are first de-duplicated
(exact copies collapse map-side), then ranked within hash buckets of the
group, and only the best ``k`` of each bucket meet for the final ranking. The
result equals the first ``k`` rows of the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_rows(df: DataFrame, groups: Sequence[str], order: Sequence[str], k: int = 5,
               buckets: int = 64, name: str = "sample") -> DataFrame:
    """Per group, an array of the first ``k`` distinct rows by ``order`` (as structs)."""
    groups = list(groups)
    payload = [c for c in df.columns if c not in groups]
    rows = df.distinct()
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in payload]), F.lit(buckets))
    rows = rows.withColumn("_b", bucket)
    sort_keys = [F.col(c).asc_nulls_last() for c in order] + [F.col(c).asc_nulls_last() for c in payload
                                                               if c not in order]
    local = Window.partitionBy(*groups, "_b").orderBy(*sort_keys)
    rows = rows.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy(*groups).orderBy(*sort_keys)
    rows = rows.withColumn("_r", F.row_number().over(final)).where(F.col("_r") <= k)
    packed = F.struct(F.col("_r"), F.struct(*[F.col(c) for c in payload]).alias("row"))
    return rows.groupBy(*groups).agg(
        F.transform(F.array_sort(F.collect_list(packed)), lambda x: x["row"]).alias(name)
    )
