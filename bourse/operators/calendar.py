"""Trading-calendar operators.

The calendar is a fixed-size dimension (exchanges x natural days), so the day
sets derived from it are bounded by the length of a date range, never by the
size of the market; those sets are the only sides these jobs broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.functions.dates import check_compact, compact, to_date
from bourse.functions.flags import parse_is_open
from bourse.operators.dedupe import latest_by_key

CAL_KEY = ["exchange", "cal_date"]

# Exchanges whose open days a market's checks expect.
MARKET_EXCHANGES = {
    "stock": ["SSE", "SZSE"],
    "index": ["SSE", "SZSE"],
    "etf": ["SSE", "SZSE"],
    "futures": ["SHFE", "DCE", "CZCE", "CFFEX", "INE", "GFEX"],
    "option": None,  # every exchange in the calendar
}


def merge_calendar(fetched: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Upsert fetched calendar rows: per (exchange, cal_date) the latest ``fetched_at`` wins.

    Open flags become booleans. The result keeps ``fetched_at`` so that a later
    merge can be ordered against it; merging the same rows again changes nothing.
    """
    rows = fetched.select(
        "exchange", "cal_date", parse_is_open("is_open").alias("is_open"), "pretrade_date", "fetched_at"
    )
    if existing is not None:
        rows = existing.select("exchange", "cal_date", "is_open", "pretrade_date", "fetched_at").unionByName(rows)
    return latest_by_key(rows, CAL_KEY, "fetched_at")


def open_days(calendar: DataFrame, exchanges: Sequence[str] | None = None, start_date=None,
              end_date=None) -> DataFrame:
    """``(cal_date)`` open on any of ``exchanges`` (all when None) within an inclusive range."""
    start_date = check_compact(start_date, "start_date")
    end_date = check_compact(end_date, "end_date")
    cal = calendar.where(F.col("is_open"))
    if exchanges is not None:
        cal = cal.where(F.col("exchange").isin(list(exchanges)))
    if start_date is not None:
        cal = cal.where(F.col("cal_date") >= start_date)
    if end_date is not None:
        cal = cal.where(F.col("cal_date") <= end_date)
    return cal.select("cal_date").distinct()


def trading_days(calendar: DataFrame, exchange: str = "SSE", start_date=None, end_date=None) -> DataFrame:
    """Open days of one exchange in an inclusive range."""
    return open_days(calendar, [exchange], start_date, end_date)


def natural_days(spark: SparkSession, start_date: str, end_date: str, name: str = "cal_date") -> DataFrame:
    """Every natural day from ``start_date`` to ``end_date`` inclusive, as ``YYYYMMDD``."""
    start_date = check_compact(start_date, "start_date")
    end_date = check_compact(end_date, "end_date")
    if start_date > end_date:
        raise ValueError("start_date is after end_date")
    bounds = spark.range(1).select(
        F.to_date(F.lit(start_date), "yyyyMMdd").alias("s"), F.to_date(F.lit(end_date), "yyyyMMdd").alias("e")
    )
    return bounds.select(F.explode(F.sequence("s", "e")).alias("_d")).select(compact("_d").alias(name))


def days_between(df: DataFrame, start_col: str, end_col: str, name: str = "day") -> DataFrame:
    """Explode each row's inclusive ``[start_col, end_col]`` range into one row per natural day."""
    seq = F.sequence(to_date(start_col), to_date(end_col))
    cols = df.columns
    return df.select("*", F.explode(seq).alias("_d")).select(*cols, compact("_d").alias(name))


def is_trading_day(calendar: DataFrame, dates: DataFrame, exchange: str = "SSE") -> DataFrame:
    """Flag each date in ``dates.cal_date``; a date the calendar lacks counts as open, a stored null stays null."""
    cal = calendar.where(F.col("exchange") == exchange).select(
        "cal_date", F.col("is_open").alias("_open"), F.lit(True).alias("_known"))
    joined = dates.join(cal, "cal_date", "left")
    return joined.select("cal_date", F.when(F.col("_known"), F.col("_open")).otherwise(True).alias("is_open"))


def period_end_trading_days(calendar: DataFrame, period: str, exchange: str = "SSE", start_date=None,
                            end_date=None) -> DataFrame:
    """Last open day of each ISO week (``period='week'``) or month within the range.

    A range that ends inside a period yields that partial period's last open day.
    """
    if period not in ("week", "month"):
        raise ValueError("period must be 'week' or 'month'")
    days = trading_days(calendar, exchange, start_date, end_date)
    bucket = F.date_trunc(period, to_date("cal_date"))
    return days.groupBy(bucket.alias("_p")).agg(F.max("cal_date").alias("cal_date")).select("cal_date")


def market_trading_dates(calendar: DataFrame, market: str, start_date=None, end_date=None) -> DataFrame:
    """Days open on any exchange of a market: the expected days of its quality checks.

    Without any calendar row for these exchanges, every natural day of a closed range is expected.
    """
    if market not in MARKET_EXCHANGES:
        raise ValueError(f"unknown market {market!r}")
    exchanges = MARKET_EXCHANGES[market]
    known = calendar if exchanges is None else calendar.where(F.col("exchange").isin(exchanges))
    if start_date and end_date and known.isEmpty():
        days = natural_days(calendar.sparkSession, start_date, end_date)
    else:
        days = open_days(calendar, exchanges, start_date, end_date)
    return days.select(F.lit(market).alias("market"), "cal_date")


def coverage_frontier(calendar: DataFrame) -> DataFrame:
    """The earliest among the exchanges' last covered days, and the number of exchanges."""
    last = calendar.groupBy("exchange").agg(F.max("cal_date").alias("last"))
    return last.agg(F.min("last").alias("frontier"), F.count(F.lit(1)).alias("exchanges"))


def week_ranges(spark: SparkSession, start_date: str, end_date: str) -> DataFrame:
    """``(week, monday)`` for every ISO week touching the range, stepping from its Monday.

    ``week`` is ``YYYYWW`` using the ISO week-numbering year.
    """
    start = F.date_trunc("week", F.to_date(F.lit(check_compact(start_date, "start_date")), "yyyyMMdd"))
    end = F.to_date(F.lit(check_compact(end_date, "end_date")), "yyyyMMdd")
    mondays = spark.range(1).select(
        F.explode(F.sequence(F.to_date(start), end, F.expr("INTERVAL 7 DAYS"))).alias("m")
    )
    week = F.format_string("%04d%02d", F.extract(F.lit("YEAROFWEEK"), "m"), F.weekofyear("m"))
    return mondays.select(week.alias("week"), compact("m").alias("monday"))


def month_ranges(spark: SparkSession, start_date: str, end_date: str) -> DataFrame:
    """Cut a range into calendar months, clipped at both ends: ``(start, end)`` per month."""
    s = F.to_date(F.lit(check_compact(start_date, "start_date")), "yyyyMMdd")
    e = F.to_date(F.lit(check_compact(end_date, "end_date")), "yyyyMMdd")
    months = spark.range(1).select(
        s.alias("s"), e.alias("e"),
        F.explode(F.sequence(F.trunc(s, "month"), F.trunc(e, "month"), F.expr("INTERVAL 1 MONTH"))).alias("m"),
    )
    return months.select(
        compact(F.greatest("m", "s")).alias("start"), compact(F.least(F.last_day("m"), "e")).alias("end")
    )
