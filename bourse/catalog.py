"""Declared schemas of the landed vendor tables and of the stored lake tables.

Column names and order are part of the published table layout that downstream users rely on;
types are declared here so that no read depends on schema inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
D = T.DoubleType()
L = T.LongType()
B = T.BooleanType()
TS = T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


def _names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]


# Stock list columns, in declared order.
STOCK_BASIC_COLUMNS = [
    "ts_code", "symbol", "name", "area", "industry", "fullname", "enname", "cnspell", "market",
    "exchange", "curr_type", "list_status", "list_date", "delist_date", "is_hs", "act_name", "act_ent_type",
]
STOCK_BASIC = _schema(*[(c, S) for c in STOCK_BASIC_COLUMNS])

TRADE_CAL_LANDED = _schema(
    ("exchange", S), ("cal_date", S), ("is_open", S), ("pretrade_date", S), ("fetched_at", TS)
)
TRADE_CAL = _schema(("exchange", S), ("cal_date", S), ("is_open", B), ("pretrade_date", S))

BAR_PRICE_COLUMNS = ["open", "high", "low", "close", "pre_close"]
DAILY_BAR_COLUMNS = [
    "ts_code", "trade_date", "open", "high", "low", "close", "pre_close", "change", "pct_chg", "vol", "amount",
]
DAILY_BAR = _schema(*[(c, S if c in ("ts_code", "trade_date") else D) for c in DAILY_BAR_COLUMNS])
DAILY_KLINE_LANDED = _schema(*[(f.name, f.dataType) for f in DAILY_BAR.fields], ("fetched_at", TS))

ADJ_FACTOR = _schema(("ts_code", S), ("trade_date", S), ("adj_factor", D))

DAILY_BASIC_COLUMNS = [
    "ts_code", "trade_date", "close", "turnover_rate", "turnover_rate_f", "volume_ratio", "pe", "pe_ttm",
    "pb", "ps", "ps_ttm", "dv_ratio", "dv_ttm", "total_share", "float_share", "free_share", "total_mv",
    "circ_mv", "limit_status",
]
DAILY_BASIC = _schema(
    *[(c, S if c in ("ts_code", "trade_date", "limit_status") else D) for c in DAILY_BASIC_COLUMNS]
)

STOCK_ST = _schema(("ts_code", S), ("name", S), ("trade_date", S), ("type", S), ("type_name", S))
SUSPEND_D = _schema(("ts_code", S), ("trade_date", S), ("suspend_timing", S), ("suspend_type", S))
STK_LIMIT = _schema(("trade_date", S), ("ts_code", S), ("pre_close", D), ("up_limit", D), ("down_limit", D))
INDEX_WEIGHT = _schema(("index_code", S), ("con_code", S), ("trade_date", S), ("weight", D))

MINUTE_BAR_COLUMNS = [
    "order_book_id", "datetime", "open", "close", "high", "low", "limit_up", "limit_down",
    "total_turnover", "volume", "num_trades", "prev_close", "trade_date",
]
MINUTE_BAR = _schema(
    *[(c, S if c in ("order_book_id", "trade_date") else TS if c == "datetime" else D) for c in MINUTE_BAR_COLUMNS]
)

NEWS_FEED = _schema(
    ("api", S), ("src", S), ("fetched_at", TS), ("win_start", S), ("win_end", S), ("pub_time", S),
    ("datetime", S), ("title", S), ("content", S), ("channels", S),
)

INCOME_STRING_COLUMNS = [
    "ts_code", "ann_date", "f_ann_date", "end_date", "report_type", "comp_type", "end_type", "update_flag",
]
INCOME_NUMBER_COLUMNS = [
    "basic_eps", "diluted_eps", "total_revenue", "revenue", "oper_cost", "sell_exp", "admin_exp", "fin_exp",
    "operate_profit", "total_profit", "income_tax", "n_income", "n_income_attr_p", "minority_gain", "ebit",
    "ebitda",
]
INCOME = _schema(*[(c, S) for c in INCOME_STRING_COLUMNS], *[(c, D) for c in INCOME_NUMBER_COLUMNS])
INCOME_LANDED = _schema(
    *[(f.name, f.dataType) for f in INCOME.fields],
    ("source_extension", S), ("win_start", S), ("win_end", S), ("fetched_at", TS),
)

UNIVERSE = _schema(("trade_date", S), ("universe", S), ("ts_code", S))

FINDING = _schema(
    ("table", S), ("date", S), ("severity", S), ("rule", S), ("count", L), ("message", S), ("sample", S)
)
SUMMARY = _schema(
    ("table", S), ("market", S), ("partitions", L), ("rows", L), ("pass", L), ("warn", L), ("fail", L)
)

LANDED = {
    "stock_basic": STOCK_BASIC,
    "trade_cal": TRADE_CAL_LANDED,
    "daily_kline": DAILY_KLINE_LANDED,
    "adj_factor": ADJ_FACTOR,
    "daily_basic": DAILY_BASIC,
    "stock_st": STOCK_ST,
    "suspend_d": SUSPEND_D,
    "stk_limit": STK_LIMIT,
    "index_weight": INDEX_WEIGHT,
    "stock_minute": MINUTE_BAR,
    "news_feed": NEWS_FEED,
    "income": INCOME_LANDED,
}


def columns(schema: T.StructType) -> list[str]:
    """Column names of a declared schema, in order."""
    return _names(schema)
