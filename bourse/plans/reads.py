"""Table reads: one declarative spec per query method over a shared reader.

Each read is ``scan -> where -> orderBy -> offset -> limit -> select`` on a
table of the lake. Date bounds are plain comparisons on the table's date
column, which is also its partition column, so they prune folders; code
lists become ``isin`` filters pushed to the Parquet scan. Results sort nulls
last in both directions.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.dates import normalise_date
from bourse.functions.flags import is_open_value, is_valid_finance_code
from bourse.operators.select import and_all, date_filter, eq_filters, in_filter, spec_read
from bourse.sources import store
from bourse.sources.feeds import (ETF_TABLES, FEED_TABLES, FUTURES_TABLES, INDEX_TABLES, OPTION_TABLES, STATEMENT_TABLES,
                                 feed_table)
from bourse.sources.landed import read_landed

FIRST_DAY = "19900101"  # before any listing: an open start for reads that need a bound
BAR = tuple(catalog.DAILY_BAR_COLUMNS)
CODE_DATE = ("ts_code", "trade_date")


@dataclass(frozen=True)
class TableSpec:
    """What one query method reads and how it filters and sorts."""

    name: str
    columns: tuple[str, ...]
    order: tuple[str, ...] = CODE_DATE
    date_column: str | None = "trade_date"
    code_column: str | None = "ts_code"
    require_date: bool = True
    eq_columns: tuple[str, ...] = ()
    in_columns: tuple[str, ...] = ()
    aliases: dict = field(default_factory=dict)
    table: str | None = None

    @property
    def path_name(self) -> str:
        return self.table or self.name


def _daily(name, cols, table=None, eq=(), order=CODE_DATE, date_column="trade_date", require_date=True,
           aliases=None):
    return TableSpec(name, tuple(cols), order, date_column, "ts_code", require_date, tuple(eq), (),
                     aliases or {}, table)


def _snapshot(name, cols, order=("ts_code",), eq=(), code_column="ts_code", table=None, aliases=None):
    return TableSpec(name, tuple(cols), order, None, code_column, False, tuple(eq), (), aliases or {}, table)


FUT_DAILY = ("ts_code", "trade_date", "pre_close", "pre_settle", "open", "high", "low", "close", "settle",
             "change1", "change2", "vol", "amount", "oi", "oi_chg", "delv_settle")
FUT_PERIOD = ("ts_code", "trade_date", "freq", "open", "high", "low", "close", "pre_close", "settle", "pre_settle",
              "vol", "amount", "oi", "oi_chg", "exchange", "change1", "change2")
MEMBER = ("l1_code", "l1_name", "l2_code", "l2_name", "l3_code", "l3_name", "ts_code", "name", "in_date",
          "out_date", "is_new")

SPECS: dict[str, TableSpec] = {s.name: s for s in [
    TableSpec("trade_cal", ("exchange", "cal_date", "is_open", "pretrade_date"), ("exchange", "cal_date"),
              "cal_date", None, False, ("exchange", "is_open")),
    _snapshot("stock_basic", catalog.STOCK_BASIC_COLUMNS,
              eq=("ts_code", "name", "market", "list_status", "exchange", "is_hs"), code_column=None),
    _daily("daily", BAR, table="daily_kline"),
    _daily("adj_factor", ("ts_code", "trade_date", "adj_factor")),
    _daily("daily_basic", catalog.DAILY_BASIC_COLUMNS),
    _daily("stock_st", ("ts_code", "name", "trade_date", "type", "type_name")),
    _daily("suspend_d", ("ts_code", "trade_date", "suspend_timing", "suspend_type")),
    _daily("stk_holdertrade", ("ts_code", "ann_date", "holder_name", "holder_type", "in_de", "change_vol",
                               "change_ratio", "after_share", "after_ratio", "avg_price", "total_share"),
           eq=("holder_type", "in_de"), order=("ann_date desc", "ts_code", "holder_name"),
           date_column="ann_date", aliases={"trade_type": "in_de"}),
    _daily("stk_limit", ("trade_date", "ts_code", "pre_close", "up_limit", "down_limit")),
    TableSpec("universe", ("universe", "ts_code", "trade_date"), ("universe", "ts_code", "trade_date"),
              "trade_date", "ts_code", False, ("universe",)),
    _daily("index_daily", BAR),
    TableSpec("index_weight", ("index_code", "con_code", "trade_date", "weight"),
              ("index_code", "con_code", "trade_date"), "trade_date", None, False, ("index_code",)),
    _daily("sw_daily", ("ts_code", "trade_date", "name", "open", "high", "low", "close", "change", "pct_change",
                        "vol", "amount", "pe", "pb", "float_mv", "total_mv")),
    TableSpec("idx_anns", ("ann_date", "title", "url", "source", "type"), ("ann_date desc", "source", "title"),
              "ann_date", None, True, ("source",), (), {"src": "source"}),
    _snapshot("index_classify", ("index_code", "industry_name", "level", "parent_code", "industry_code", "is_pub",
                                 "src"), order=("industry_code",), eq=("index_code", "level", "src", "parent_code"),
              code_column=None, table="sw_classify"),
    _snapshot("index_member_all", MEMBER, order=("ts_code", "l1_code"), eq=("l1_code", "l2_code", "l3_code", "is_new"),
              table="sw_member"),
    _snapshot("ci_index_member", MEMBER, order=("ts_code", "l1_code"), eq=("l1_code", "l2_code", "l3_code", "is_new"),
              table="ci_member"),
    _snapshot("etf_basic", ("ts_code", "csname", "extname", "cname", "index_code", "index_name", "setup_date",
                            "list_date", "list_status", "exchange", "mgr_name", "custod_name", "mgt_fee", "etf_type"),
              eq=("index_code", "list_date", "list_status", "exchange", "mgr_name"), aliases={"mgr": "mgr_name"}),
    _snapshot("etf_index", ("ts_code", "indx_name", "indx_csname", "pub_party_name", "pub_date", "base_date", "bp",
                            "adj_circle"), eq=("pub_date", "base_date")),
    _daily("fund_daily", BAR),
    _daily("fund_adj", ("ts_code", "trade_date", "adj_factor", "discount_rate")),
    _daily("etf_share_size", ("trade_date", "ts_code", "etf_name", "total_share", "total_size", "nav", "close",
                              "exchange"), eq=("exchange",)),
    _daily("etf_sh_cons", ("trade_date", "ts_code", "con_code", "con_name", "qty", "sub_flag", "cpr", "rdr", "sca",
                           "exchange"), eq=("con_code",), order=("ts_code", "trade_date", "con_code")),
    _snapshot("fut_basic", ("ts_code", "symbol", "exchange", "name", "fut_code", "multiplier", "trade_unit",
                            "per_unit", "quote_unit", "quote_unit_desc", "d_mode_desc", "list_date", "delist_date",
                            "d_month", "last_ddate", "trade_time_desc"), eq=("exchange", "fut_code")),
    _daily("fut_daily", FUT_DAILY),
    TableSpec("fut_holding", ("trade_date", "symbol", "broker", "vol", "vol_chg", "long_hld", "long_chg", "short_hld",
                              "short_chg", "exchange"), ("trade_date", "symbol", "broker"), "trade_date", None, True,
              ("symbol", "exchange")),
    TableSpec("fut_wsr", ("trade_date", "symbol", "fut_name", "warehouse", "wh_id", "pre_vol", "vol", "vol_chg",
                          "area", "year", "grade", "brand", "place", "pd", "is_ct", "unit", "exchange"),
              ("trade_date", "symbol", "warehouse"), "trade_date", None, True, ("symbol", "exchange")),
    _daily("fut_settle", ("ts_code", "trade_date", "settle", "trading_fee_rate", "trading_fee", "delivery_fee",
                          "b_hedging_margin_rate", "s_hedging_margin_rate", "long_margin_rate", "short_margin_rate",
                          "offset_today_fee", "exchange"), eq=("exchange",)),
    _daily("fut_mapping", ("ts_code", "trade_date", "mapping_ts_code")),
    _daily("ft_limit", ("trade_date", "ts_code", "name", "up_limit", "down_limit", "m_ratio", "cont", "exchange"),
           eq=("exchange",)),
    _daily("fut_weekly", FUT_PERIOD, eq=("exchange",)),
    _daily("fut_monthly", FUT_PERIOD, eq=("exchange",)),
    _daily("fut_index_daily", ("ts_code", "trade_date", "close", "open", "high", "low", "pre_close", "change",
                               "pct_chg", "vol", "amount")),
    TableSpec("fut_weekly_detail", ("exchange", "prd", "name", "vol", "vol_yoy", "amount", "amout_yoy", "cumvol",
                                    "cumvol_yoy", "cumamt", "cumamt_yoy", "open_interest", "interest_wow", "mc_close",
                                    "close_wow", "week", "week_date"), ("week_date", "exchange", "prd"), "week_date",
              None, True, ("exchange", "prd")),
    _snapshot("opt_basic", ("ts_code", "symbol", "exchange", "name", "per_unit", "opt_code", "opt_type", "call_put",
                            "exercise_type", "exercise_price", "s_month", "maturity_date", "list_price", "list_date",
                            "delist_date", "last_edate", "last_ddate", "quote_unit", "min_price_chg"),
              eq=("exchange", "opt_code", "call_put", "name", "list_date")),
    _daily("opt_daily", ("ts_code", "trade_date", "exchange", "pre_settle", "pre_close", "open", "high", "low", "close",
                         "settle", "vol", "amount", "oi"), eq=("exchange",)),
]}

# Alternative names accepted by the dispatcher.
ALIASES = {"sw_classify": "index_classify", "sw_member": "index_member_all", "ci_member": "ci_index_member"}

# Arguments accepted and ignored, for call compatibility.
IGNORED_ARGUMENTS = {"fut_basic": ("fut_type",)}


def read_spec(df: DataFrame, spec: TableSpec, codes=None, trade_date=None, start_date=None, end_date=None,
              fields=None, order_by=None, offset=None, limit=None, **filters) -> DataFrame:
    """Apply one spec to a DataFrame holding its table."""
    for ignored in IGNORED_ARGUMENTS.get(spec.name, ()):
        filters.pop(ignored, None)
    for alias, target in spec.aliases.items():
        if alias in filters:
            value = filters.pop(alias)
            if value is not None and filters.get(target) not in (None, value):
                raise ValueError(f"{alias} and {target} disagree")
            if value is not None:
                filters[target] = value
    if spec.date_column in filters:  # the day under its own column's name
        day = filters.pop(spec.date_column)
        if None not in (day, trade_date) and day != trade_date:
            raise ValueError(f"{spec.date_column} and trade_date disagree")
        trade_date = trade_date if day is None else day
    unknown = [k for k in filters if k not in spec.eq_columns]
    if unknown:
        raise ValueError(f"{spec.name}: unknown arguments {', '.join(unknown)}")
    if spec.name == "trade_cal" and filters.get("is_open") is not None:
        filters["is_open"] = is_open_value(filters["is_open"])
    conds = [eq_filters(spec.columns, **filters)]
    if codes is not None:
        if spec.code_column is None:
            raise ValueError(f"{spec.name} takes no code list")
        conds.append(in_filter(spec.code_column, codes))
    if spec.date_column is not None:
        conds.append(date_filter(spec.date_column, trade_date, start_date, end_date, spec.require_date))
    elif trade_date or start_date or end_date:
        raise ValueError(f"{spec.name} takes no dates")
    return spec_read(df, spec.columns, and_all(conds), order_by or list(spec.order), fields, offset, limit)


class Lake:
    """Query facade over a lake folder: ``Lake(spark, root).query("daily", ts_code=..., ...)``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> DataFrame:
        path = f"{self.root}/{spec.path_name}"
        if not store.exists(self.spark, path):
            raise FileNotFoundError(path)
        return store.read_open(self.spark, path, [spec.date_column] if spec.date_column else [])

    def query(self, api_name: str, **kwargs) -> DataFrame:
        """Dispatch a named read with keyword arguments; an unknown name raises."""
        name = ALIASES.get(api_name, api_name)
        if name not in SPECS:
            raise ValueError(f"unknown query {api_name!r}")
        spec = SPECS[name]
        codes = kwargs.pop(spec.code_column, None) if spec.code_column and spec.name != "stock_basic" else None
        if spec.name == "trade_cal":
            kwargs.setdefault("exchange", "SSE")
        if spec.name == "stock_basic":
            kwargs.setdefault("list_status", "L")
        return read_spec(self.table(spec), spec, codes=codes, **kwargs)


# ---- jobs over the landed tables -------------------------------------------------------------


def daily_table_read_job(spark: SparkSession, source_dir: str, table: str = "daily_kline", ts_code=None,
                         trade_date=None, start_date="20240101", end_date="20240131", fields=None, order_by=None,
                         offset=None, limit=None) -> DataFrame:
    """Filtered, ordered, paged read of one daily stock table (January 2024 of the bars by default)."""
    spec = {"daily_kline": SPECS["daily"]}.get(table) or SPECS[table]
    if table not in ("daily_kline", "adj_factor", "daily_basic", "stock_st", "suspend_d", "stk_limit"):
        raise ValueError(f"{table} is not a daily stock table")
    df = read_landed(spark, source_dir, table)
    return read_spec(df, spec, ts_code, trade_date, start_date, end_date, fields, order_by, offset, limit)


def stock_list_read_job(spark: SparkSession, source_dir: str, ts_code=None, name=None, market=None,
                        list_status="L", exchange=None, is_hs=None, fields=None, order_by=None, offset=None,
                        limit=None) -> DataFrame:
    """The stock list by exact equalities, listed stocks only by default."""
    df = read_landed(spark, source_dir, "stock_basic")
    return read_spec(df, SPECS["stock_basic"], None, None, None, None, fields, order_by, offset, limit,
                     ts_code=ts_code, name=name, market=market, list_status=list_status, exchange=exchange,
                     is_hs=is_hs)


def index_weight_read_job(spark: SparkSession, source_dir: str, index_code="399300.SZ", trade_date=None,
                          start_date="20240101", end_date="20241231", fields=None, offset=None,
                          limit=None) -> DataFrame:
    """Constituent weights of one index over a range."""
    df = read_landed(spark, source_dir, "index_weight")
    return read_spec(df, SPECS["index_weight"], None, trade_date, start_date, end_date, fields, None, offset, limit,
                     index_code=index_code)


def trade_cal_read_job(spark: SparkSession, source_dir: str, exchange="SSE", start_date="20240101",
                       end_date="20241231", is_open="1", fields=None, offset=None, limit=None) -> DataFrame:
    """One exchange's merged calendar over a range, optionally only open or closed days."""
    from bourse.plans.calendar import merged_calendar

    df = merged_calendar(spark, source_dir)
    return read_spec(df, SPECS["trade_cal"], None, None, start_date, end_date, fields, None, offset, limit,
                     exchange=exchange, is_open=is_open)


def category_counts(stock_basic: DataFrame) -> DataFrame:
    """Stock counts per exchange/status and per market board, in long form."""
    by_status = stock_basic.groupBy(
        F.lit("exchange_status").alias("dimension"),
        F.concat(F.col("exchange"), F.lit("/"), F.col("list_status")).alias("value"),
    ).agg(F.count(F.lit(1)).alias("n"))
    by_market = stock_basic.groupBy(F.lit("market").alias("dimension"), F.col("market").alias("value")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return by_status.unionByName(by_market)


def stock_category_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of the stock list by exchange and status and by market board."""
    return category_counts(read_landed(spark, source_dir, "stock_basic"))


def date_normalisation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock list's listing and delisting dates as ``YYYYMMDD`` (unparseable ones null)."""
    df = read_landed(spark, source_dir, "stock_basic")
    return df.select("ts_code", normalise_date("list_date").alias("list_date"),
                     normalise_date("delist_date").alias("delist_date"))


def finance_code_validation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every landed finance code checked against the store's partition pattern."""
    df = read_landed(spark, source_dir, "income")
    return df.groupBy("ts_code").agg(F.count(F.lit(1)).alias("rows")).select(
        "ts_code", is_valid_finance_code("ts_code").alias("valid"), "rows"
    )


def query_dispatch_job(spark: SparkSession, source_dir: str, api_name: str = "daily", **kwargs) -> DataFrame:
    """Dispatch a named read over the landed tables; only the caller's arguments filter.

    Bars of ``pro_bar`` are plain, or adjusted if ``adj`` is ``qfq`` or ``hfq``. ``news`` and ``major_news`` need a
    start_date and an end_date. Lists of stocks and the calendar take listed stocks and SSE unless told otherwise.
    """
    from bourse.plans import adjust, finance, news, universe

    name = ALIASES.get(api_name, api_name)
    if name == "pro_bar":
        adj = kwargs.pop("adj", None)
        if adj is not None:
            return adjust.adjusted_read(spark, source_dir, adj, **kwargs)
        name = "daily"
    if name == "income":
        return finance.statement_read(finance.income_store(spark, source_dir), **kwargs)
    if name in ("news", "major_news"):
        return news.news_read(news.normalise(read_landed(spark, source_dir, "news_feed")), name, **kwargs)
    if name == "universe":
        return universe.read_built(spark, source_dir, **kwargs)
    if name in STATEMENT_TABLES:
        return finance.finance_statement_reads_job(spark, source_dir, name, **kwargs)
    if name not in SPECS:
        raise ValueError(f"unknown query {api_name!r}")
    spec = SPECS[name]
    if name == "daily" and not kwargs:
        kwargs["start_date"] = FIRST_DAY
    if name == "trade_cal":
        from bourse.plans.calendar import merged_calendar

        df = merged_calendar(spark, source_dir)
        kwargs.setdefault("exchange", "SSE")
    elif spec.path_name in FEED_TABLES:
        df = feed_table(spark, source_dir, spec.path_name)
    else:
        df = read_landed(spark, source_dir, spec.path_name)
    codes = kwargs.pop(spec.code_column, None) if spec.code_column and name != "stock_basic" else None
    if name == "stock_basic":
        kwargs.setdefault("list_status", "L")
    return read_spec(df, spec, codes=codes, **kwargs)


def table_group(spark: SparkSession, source_dir: str, tables, table: str | None, **kwargs) -> DataFrame:
    """One table of a group by its own read, or, without a name, all rows of all of them under ``table_name``."""
    if table is not None:
        if table not in tables:
            raise ValueError(f"{table} is none of {', '.join(tables)}")
        return query_dispatch_job(spark, source_dir, table, **kwargs)
    if kwargs:
        raise ValueError("filters need a table")
    out = None
    for name in tables:
        columns = SPECS[ALIASES.get(name, name)].columns
        rows = feed_table(spark, source_dir, name).select(F.lit(name).alias("table_name"), *columns)
        out = rows if out is None else out.unionByName(rows, allowMissingColumns=True)
    return out


def etf_table_reads_job(spark: SparkSession, source_dir: str, table: str | None = None, **kwargs) -> DataFrame:
    """ETF lists, tracked indices, bars, factors, share sizes and baskets."""
    return table_group(spark, source_dir, ETF_TABLES, table, **kwargs)


def futures_table_reads_job(spark: SparkSession, source_dir: str, table: str | None = None, **kwargs) -> DataFrame:
    """Futures contracts, bars, holdings, receipts, settlement, main contracts, limits and weekly statistics."""
    return table_group(spark, source_dir, FUTURES_TABLES, table, **kwargs)


def option_table_reads_job(spark: SparkSession, source_dir: str, table: str | None = None, **kwargs) -> DataFrame:
    """Option contracts and daily bars."""
    return table_group(spark, source_dir, OPTION_TABLES, table, **kwargs)


def index_table_reads_job(spark: SparkSession, source_dir: str, table: str | None = None, **kwargs) -> DataFrame:
    """Index announcements, index and industry-index bars, and the industry tree."""
    return table_group(spark, source_dir, INDEX_TABLES, table, **kwargs)


def industry_member_latest_job(spark: SparkSession, source_dir: str, system: str | None = None, ts_code=None,
                               **filters) -> DataFrame:
    """Industry members of both classifications (``sw``, ``ci``), the last fetched row per stock, industry and entry."""
    out = None
    for name, table in (("sw", "sw_member"), ("ci", "ci_member")):
        if system in (None, name):
            rows = read_spec(feed_table(spark, source_dir, table), SPECS[ALIASES[table]], ts_code, **filters)
            rows = rows.select(F.lit(name).alias("system"), "*")
            out = rows if out is None else out.unionByName(rows)
    if out is None:
        raise ValueError(f"unknown classification {system!r}")
    return out


def holder_trade_read_job(spark: SparkSession, source_dir: str, ts_code=None, start_date: str = FIRST_DAY,
                          **kwargs) -> DataFrame:
    """Holder trades without identical rows, newest announcement first."""
    if "ann_date" in kwargs and start_date == FIRST_DAY:
        start_date = None
    return read_spec(feed_table(spark, source_dir, "stk_holdertrade"), SPECS["stk_holdertrade"], ts_code,
                     start_date=start_date, **kwargs)


# ---- reference SQL ----------------------------------------------------------------------------

# Landed bars of January 2024 in code and date order, without the landing time.
DAILY_TABLE_READ_SQL = """
SELECT ts_code, trade_date, open, high, low, close, pre_close, change, pct_chg, vol, amount
FROM daily_kline WHERE trade_date >= '20240101' AND trade_date <= '20240131'
ORDER BY ts_code ASC NULLS LAST, trade_date ASC NULLS LAST
"""

# Listed stocks, all columns, by code.
STOCK_LIST_READ_SQL = """
SELECT * FROM stock_basic WHERE list_status = 'L' ORDER BY ts_code ASC NULLS LAST
"""

# CSI 300 weights during 2024.
INDEX_WEIGHT_READ_SQL = """
SELECT index_code, con_code, trade_date, weight FROM index_weight
WHERE index_code = '399300.SZ' AND trade_date >= '20240101' AND trade_date <= '20241231'
ORDER BY index_code, con_code, trade_date
"""

# SSE open days of 2024 from the merged calendar.
TRADE_CAL_READ_SQL = """
WITH merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_open)) IN ('0', 'false') THEN false END AS is_open,
    pretrade_date
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
)
SELECT * FROM merged WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '20240101' AND '20241231'
ORDER BY exchange, cal_date
"""

# Stock counts by exchange/status and by board.
STOCK_CATEGORY_COUNTS_SQL = """
SELECT 'exchange_status' AS dimension, exchange || '/' || list_status AS value, count(*) AS n
FROM stock_basic GROUP BY 2
UNION ALL
SELECT 'market' AS dimension, market AS value, count(*) AS n FROM stock_basic GROUP BY 2
"""

# Listing and delisting dates normalised to YYYYMMDD.
DATE_NORMALISATION_SQL = """
SELECT ts_code,
  strftime(CASE WHEN regexp_full_match(list_date, '[0-9]{8}') THEN try_strptime(list_date, '%Y%m%d')
                WHEN regexp_full_match(list_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(list_date, '%Y-%m-%d')
           END, '%Y%m%d') AS list_date,
  strftime(CASE WHEN regexp_full_match(delist_date, '[0-9]{8}') THEN try_strptime(delist_date, '%Y%m%d')
                WHEN regexp_full_match(delist_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN try_strptime(delist_date, '%Y-%m-%d')
           END, '%Y%m%d') AS delist_date
FROM stock_basic
"""

# Landed finance codes against the partition pattern.
FINANCE_CODE_VALIDATION_SQL = """
SELECT ts_code, coalesce(regexp_full_match(ts_code, 'T?[0-9]{6}\\.[A-Z]+'), false) AS valid, count(*) AS rows
FROM income GROUP BY ts_code
"""
