"""Calendar jobs: the merged calendar table and the day sets derived from it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import catalog
from bourse.operators import calendar as cal
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import read_landed

STORED_CALENDAR = T.StructType(list(catalog.TRADE_CAL.fields) + [T.StructField("fetched_at", catalog.TS)])


def merged_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """The landed calendar fetches merged: newest row per exchange and day, boolean flags."""
    return cal.merge_calendar(read_landed(spark, source_dir, "trade_cal"))


def upsert_calendar(spark: SparkSession, fetched: DataFrame, lake_dir: str) -> DataFrame:
    """Merge fetched rows into the stored calendar at ``lake_dir`` and rewrite it by exchange.

    Also records each exchange's last covered day in the ledger. Returns the
    stored calendar read back.
    """
    path = f"{lake_dir}/trade_cal"
    existing = store.read_table(spark, path, STORED_CALENDAR)
    merged = cal.merge_calendar(fetched, existing)
    staged = f"{lake_dir}/_staging/trade_cal-{uuid.uuid4().hex[:12]}"
    # Stage first: the merge reads the table it replaces.
    merged.write.mode("overwrite").parquet(staged)
    store.write_partitions(spark.read.parquet(staged), path, ["exchange"])
    out = store.read_table(spark, path, STORED_CALENDAR)
    last = out.groupBy(F.col("exchange").alias("day")).agg(F.max("cal_date").alias("_last"))
    store.append_ledger(
        spark, f"{lake_dir}/_ledger",
        last.select(F.lit("trade_cal").alias("table_name"), F.concat_ws("=", "day", "_last").alias("day"),
                    F.lit(1).alias("n_rows"), F.lit("covered").alias("status")),
    )
    return out


def trade_calendar_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert every landed calendar fetch into a fresh calendar store; the stored rows."""
    lake = fresh_dir(spark, "calendar")
    out = upsert_calendar(spark, read_landed(spark, source_dir, "trade_cal"), lake)
    return out.select(*catalog.columns(catalog.TRADE_CAL))


def trading_days_job(spark: SparkSession, source_dir: str, exchange: str = "SSE", start_date: str = "20240101",
                     end_date: str = "20241231") -> DataFrame:
    """Open days of one exchange over a range (the year 2024 on SSE by default)."""
    return cal.trading_days(merged_calendar(spark, source_dir), exchange, start_date, end_date)


def is_trading_day_job(spark: SparkSession, source_dir: str, start_date: str = "20211220",
                       end_date: str = "20260110", exchange: str = "SSE") -> DataFrame:
    """Open flag of every natural day in a range; days the calendar lacks count as open."""
    days = cal.natural_days(spark, start_date, end_date)
    return cal.is_trading_day(merged_calendar(spark, source_dir), days, exchange)


def week_end_trading_days_job(spark: SparkSession, source_dir: str, start_date: str = "20240103",
                              end_date: str = "20241225", exchange: str = "SSE") -> DataFrame:
    """Last open day of each ISO week in the range."""
    return cal.period_end_trading_days(merged_calendar(spark, source_dir), "week", exchange, start_date, end_date)


def month_end_trading_days_job(spark: SparkSession, source_dir: str, start_date: str = "20230115",
                               end_date: str = "20241215", exchange: str = "SSE") -> DataFrame:
    """Last open day of each month in the range."""
    return cal.period_end_trading_days(merged_calendar(spark, source_dir), "month", exchange, start_date, end_date)


def market_trading_dates_job(spark: SparkSession, source_dir: str, markets=("stock", "option"),
                             start_date: str = "20220101", end_date: str = "20251231") -> DataFrame:
    """Expected check days per market, tagged by market."""
    merged = merged_calendar(spark, source_dir)
    out = None
    for m in markets:
        part = cal.market_trading_dates(merged, m, start_date, end_date)
        out = part if out is None else out.unionByName(part)
    return out


def calendar_coverage_frontier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Coverage frontier of the landed calendar."""
    return cal.coverage_frontier(read_landed(spark, source_dir, "trade_cal"))


# ---- reference SQL ----------------------------------------------------------------------------

_MERGED_SQL = """
WITH merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_open)) IN ('0', 'false') THEN false END AS is_open,
    pretrade_date
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
)"""

# The merged calendar: newest fetch per exchange and day.
TRADE_CALENDAR_UPSERT_SQL = _MERGED_SQL + "\nSELECT * FROM merged ORDER BY exchange, cal_date\n"

# SSE open days of 2024.
TRADING_DAYS_SQL = _MERGED_SQL + """
SELECT cal_date FROM merged WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '20240101' AND '20241231'
ORDER BY cal_date
"""

# Open flag of every natural day from 2021-12-20 to 2026-01-10, unknown days open.
IS_TRADING_DAY_SQL = _MERGED_SQL + """,
days AS (SELECT strftime(d, '%Y%m%d') AS cal_date
         FROM generate_series(DATE '2021-12-20', DATE '2026-01-10', INTERVAL 1 DAY) t(d))
SELECT days.cal_date, coalesce(m.is_open, true) AS is_open
FROM days LEFT JOIN (SELECT * FROM merged WHERE exchange = 'SSE') m USING (cal_date)
ORDER BY cal_date
"""

# Last SSE open day of each ISO week from 2024-01-03 to 2024-12-25.
WEEK_END_TRADING_DAYS_SQL = _MERGED_SQL + """
SELECT max(cal_date) AS cal_date FROM merged
WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '20240103' AND '20241225'
GROUP BY date_trunc('week', strptime(cal_date, '%Y%m%d')) ORDER BY 1
"""

# Last SSE open day of each month from 2023-01-15 to 2024-12-15.
MONTH_END_TRADING_DAYS_SQL = _MERGED_SQL + """
SELECT max(cal_date) AS cal_date FROM merged
WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '20230115' AND '20241215'
GROUP BY substr(cal_date, 1, 6) ORDER BY 1
"""

# Expected days for stock (SSE, SZSE) and option (all exchanges) checks, 2022 to 2025.
MARKET_TRADING_DATES_SQL = _MERGED_SQL + """
SELECT DISTINCT 'stock' AS market, cal_date FROM merged
WHERE exchange IN ('SSE', 'SZSE') AND is_open AND cal_date BETWEEN '20220101' AND '20251231'
UNION ALL
SELECT DISTINCT 'option' AS market, cal_date FROM merged
WHERE is_open AND cal_date BETWEEN '20220101' AND '20251231'
ORDER BY 1, 2
"""

# Earliest of the exchanges' last calendar days.
CALENDAR_COVERAGE_FRONTIER_SQL = """
SELECT min(last) AS frontier, count(*) AS exchanges
FROM (SELECT exchange, max(cal_date) AS last FROM trade_cal GROUP BY exchange)
"""
