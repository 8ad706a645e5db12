"""As-of joins of days to periodic snapshots.

Each snapshot is valid from its date until the next snapshot of the same key.
The snapshot list (keys x snapshot dates) is small and bounded by the calendar,
so it is spread over the days it covers; days and members then join by equality.
Dates are ``YYYYMMDD`` text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_date(day) -> Column:
    return F.try_to_timestamp(day, F.lit("yyyyMMdd")).cast("date")


def snapshot_intervals(snapshots: DataFrame, key: str, date: str = "trade_date") -> DataFrame:
    """``(key, snapshot_date, next_date)`` from the distinct snapshot dates of each key."""
    dates = snapshots.select(key, F.col(date).alias("snapshot_date")).distinct()
    w = Window.partitionBy(key).orderBy("snapshot_date")
    return dates.withColumn("next_date", F.lead("snapshot_date").over(w))


def latest_snapshot_per_day(snapshots: DataFrame, days: DataFrame, key: str, date: str = "trade_date",
                            day: str = "trade_date") -> DataFrame:
    """``(key, day, snapshot_date)``: the latest snapshot of each key on or before each day."""
    first, last = days.agg(F.min(day), F.max(day)).first()
    if first is None:
        return snapshot_intervals(snapshots, key, date).select(
            key, F.col("snapshot_date").alias(day), "snapshot_date").limit(0)
    # Each interval becomes its days inside the range, so that the days join by equality.
    begin = F.greatest(_as_date("snapshot_date"), _as_date(F.lit(first)))
    end = F.least(F.date_sub(_as_date("next_date"), 1), _as_date(F.lit(last)))
    iv = snapshot_intervals(snapshots, key, date).withColumns({"_begin": begin, "_end": end}).where("_begin <= _end")
    covered = iv.select(key, "snapshot_date", F.explode(F.sequence("_begin", "_end")).alias("_day"))
    return covered.select(key, F.date_format("_day", "yyyyMMdd").alias(day), "snapshot_date").join(
        F.broadcast(days.select(day).distinct()), day, "left_semi").select(key, day, "snapshot_date")


def members_asof(snapshots: DataFrame, days: DataFrame, key: str, member: str, date: str = "trade_date",
                 extra=()) -> DataFrame:
    """All members of each key's latest snapshot on or before each day."""
    picks = latest_snapshot_per_day(snapshots, days, key, date)
    rows = snapshots.select(key, F.col(date).alias("snapshot_date"), member, *extra).distinct()
    return picks.join(rows, [key, "snapshot_date"], "inner")
