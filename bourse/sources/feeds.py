"""Tables that arrive together in one feed.

A feed holds the rows of several vendor calls; ``api`` names the call. Reading one call's table is a filter on
``api``, which the scan uses to skip row groups, and a choice of columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators.dedupe import latest_by_key
from bourse.sources.landed import nan_to_null, read_raw

INDEX_TABLES = ("index_daily", "sw_daily", "idx_anns", "sw_classify")
ETF_TABLES = ("etf_basic", "etf_index", "fund_daily", "fund_adj", "etf_share_size", "etf_sh_cons")
FUTURES_TABLES = ("fut_basic", "fut_daily", "fut_holding", "fut_wsr", "fut_settle", "fut_mapping", "ft_limit",
                  "fut_weekly", "fut_monthly", "fut_index_daily", "fut_weekly_detail")
OPTION_TABLES = ("opt_basic", "opt_daily")
MEMBER_TABLES = ("sw_member", "ci_member")
STATEMENT_TABLES = ("balancesheet", "cashflow", "dividend", "forecast", "express", "fina_indicator", "fina_audit",
                    "fina_mainbz", "disclosure_date")

# The feed of each table that isn't in the report feed.
MARKET_TABLES = ("fund_daily", "fund_adj", "etf_share_size", "fut_daily", "fut_settle", "ft_limit", "fut_mapping",
                 "fut_weekly", "fut_monthly", "fut_index_daily", "opt_daily", "index_daily", "sw_daily",
                 "minute_instruments")
FEED_TABLES = frozenset(INDEX_TABLES + ETF_TABLES + FUTURES_TABLES + OPTION_TABLES + MEMBER_TABLES + STATEMENT_TABLES
                        + ("minute_instruments", "stk_holdertrade"))


def feed_rows(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table's rows as landed, repeats included, with every column of its feed."""
    if table not in FEED_TABLES:
        raise ValueError(f"{table} is in no feed")
    feed = "member_feed" if table in MEMBER_TABLES else "market_feed" if table in MARKET_TABLES else "report_feed"
    return nan_to_null(read_raw(spark, source_dir, feed).where(F.col("api") == table))


def feed_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One table as a load stores it.

    Daily tables keep one row per code and day, memberships the last fetched row per stock, level-3 code and entry
    date, and holder trades lose identical rows. Other tables stay as landed.
    """
    rows = feed_rows(spark, source_dir, table).drop("api")
    if table in MEMBER_TABLES:
        return latest_by_key(rows, ["ts_code", "l3_code", "in_date"], "fetched_at", keep_order=False)
    if table in MARKET_TABLES:
        return rows.dropDuplicates(["ts_code", "trade_date"])
    return rows.distinct() if table == "stk_holdertrade" else rows
