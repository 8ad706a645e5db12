"""Rolling statistics over a stock's own bars, carried to days without a bar.

The last-N-bars statistic is a bounded frame (``rowsBetween(-(N-1), 0)``)
over each stock's bars; carrying it to a calendar day is a union of day rows
with bar rows and one running ``last(ignorenulls)`` per stock. Both steps are
linear in the rows; no day is joined against a range of bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bourse.functions.dates import to_date


def last_n_bars(bars: DataFrame, value: str, n: int, code: str = "ts_code", date: str = "trade_date") -> DataFrame:
    """Per bar: mean of ``value`` over the stock's last ``n`` bars, rows and non-null values counted,
    and the date of the oldest bar in the frame."""
    w = Window.partitionBy(code).orderBy(date).rowsBetween(-(n - 1), Window.currentRow)
    return bars.select(
        code, date,
        F.avg(value).over(w).alias("_avg"),
        F.count(F.lit(1)).over(w).alias("_rows"),
        F.count(value).over(w).alias("_values"),
        F.min(date).over(w).alias("_oldest"),
    )


def carry_to_days(stats: DataFrame, days: DataFrame, code: str = "ts_code", date: str = "trade_date") -> DataFrame:
    """As-of the latest row on or before each ``(code, date)`` of ``days``.

    ``stats`` rows and ``days`` rows are stacked per stock in date order (a bar
    before a day row of the same date), and the last non-null stat struct is
    carried forward to every day row.
    """
    payload = [c for c in stats.columns if c not in (code, date)]
    bar_rows = stats.select(code, date, F.lit(0).alias("_kind"), F.struct(*payload).alias("_s"))
    day_rows = days.select(code, date, F.lit(1).alias("_kind"), F.lit(None).cast(bar_rows.schema["_s"].dataType)
                           .alias("_s"))
    w = Window.partitionBy(code).orderBy(date, "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stacked = bar_rows.unionByName(day_rows)
    carried = stacked.select(code, date, "_kind", F.last("_s", ignorenulls=True).over(w).alias("_s"))
    return carried.where(F.col("_kind") == 1).select(code, date, *[F.col(f"_s.{c}").alias(c) for c in payload])


def rolling_mean_within(bars: DataFrame, days: DataFrame, value: str = "amount", n: int = 20,
                        max_age_days: int = 90, code: str = "ts_code", date: str = "trade_date") -> DataFrame:
    """Per ``(code, day)``: mean ``value`` of the stock's last ``n`` bars dated in ``[day - max_age_days, day]``.

    Null unless there are ``n`` such bars and all ``n`` values are non-null.
    """
    stats = last_n_bars(bars, value, n, code, date)
    carried = carry_to_days(stats, days, code, date)
    oldest_ok = to_date("_oldest") >= F.date_sub(to_date(date), max_age_days)
    ok = (F.col("_rows") == n) & (F.col("_values") == n) & oldest_ok
    return carried.select(code, date, F.when(F.coalesce(ok, F.lit(False)), F.col("_avg")).alias(f"avg_{value}_{n}d"))
