"""Daily stock universes: eligibility flags, the six pools and their incremental build.

One plan covers every day of a range: no loop over days. Stock x day rows
come from exploding each stock's row over the natural days of the range and
keeping the open days (an equi-join to the bounded day list). Liquidity is a
per-stock window carried to each day; market-cap cuts are per-day ranks; index
membership is an as-of match of days to constituent snapshots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.dates import check_compact, compact, parse_date, shift_compact, to_date
from bourse.functions.flags import is_a_share_common, is_one_price_limit
from bourse.operators import calendar as cal
from bourse.operators.asof import members_asof
from bourse.operators.ranking import bottom_cut
from bourse.operators.rolling import rolling_mean_within
from bourse.plans.adjust import latest_bars
from bourse.plans.calendar import merged_calendar
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import read_landed

# Index pools: pool name and the index whose constituents it keeps.
INDEX_POOLS = {"univ_trade_hs300": "399300.SZ", "univ_trade_zz500": "000905.SH", "univ_trade_zz1000": "000852.SH"}
POOLS = ["univ_research_base", "univ_trade_base", "univ_trade_smallcap", *INDEX_POOLS]

RESEARCH_MV_PCT = 0.02
TRADE_MV_PCT = 0.05
SMALLCAP_PCT = 0.2
MIN_AMOUNT = 10000.0  # thousands of yuan
MIN_LISTED_DAYS = 183
LIQUIDITY_BARS = 20
LIQUIDITY_MAX_AGE = 90
DEFAULT_FIRST_DATE = "20160101"

FLAG_COLUMNS = [
    "trade_date", "ts_code", "is_a_share_common", "is_listed", "is_not_delisted", "is_old_enough", "is_st",
    "is_suspended", "avg_amount_20d", "has_amount_liquidity", "passes_research_mv", "passes_trade_mv",
    "is_one_price_up_limit", "is_one_price_down_limit", "in_research_base", "in_trade_base",
]


class Sources:
    """The landed inputs of a universe build."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.basic = read_landed(spark, source_dir, "stock_basic")
        self.kline = read_landed(spark, source_dir, "daily_kline")
        self.daily_basic = read_landed(spark, source_dir, "daily_basic")
        self.stock_st = read_landed(spark, source_dir, "stock_st")
        self.suspend = read_landed(spark, source_dir, "suspend_d")
        self.limit = read_landed(spark, source_dir, "stk_limit")
        self.weights = read_landed(spark, source_dir, "index_weight")
        self.calendar = merged_calendar(spark, source_dir)


def open_days(src: Sources, start_date: str, end_date: str) -> DataFrame:
    return cal.trading_days(src.calendar, "SSE", start_date, end_date).select(F.col("cal_date").alias("trade_date"))


def stock_days(basic: DataFrame, days: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Every stock-list row on every open day of the range."""
    seq = F.sequence(F.to_date(F.lit(start_date), "yyyyMMdd"), F.to_date(F.lit(end_date), "yyyyMMdd"))
    exploded = basic.select("*", F.explode(seq).alias("_d")).withColumn("trade_date", compact("_d")).drop("_d")
    # The open-day list is bounded by the range length.
    return exploded.join(F.broadcast(days), "trade_date", "inner")


def check_sources_cover(src: Sources, days: DataFrame) -> None:
    """A day missing from the bars, valuations or price limits is an error (one job for all three)."""
    tables = (("daily_kline", src.kline), ("daily_basic", src.daily_basic), ("stk_limit", src.limit))
    wanted = None
    for name, df in tables:
        gaps = days.join(df.select("trade_date").distinct(), "trade_date", "left_anti").select(
            F.lit(name).alias("table_name"), "trade_date")
        wanted = gaps if wanted is None else wanted.unionByName(gaps)
    missing = wanted.groupBy("table_name").agg(F.count("*").alias("n"), F.min("trade_date").alias("first"),
                                               F.max("trade_date").alias("last")).orderBy("table_name").collect()
    if missing:
        raise ValueError("missing partitions: " + ", ".join(
            f"{r['table_name']} {r['n']} days from {r['first']} to {r['last']}" for r in missing))


def liquidity(src: Sources, days: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """``(ts_code, trade_date, avg_amount_20d)`` for stock-list stocks on open days."""
    lead_in = shift_compact(start_date, -LIQUIDITY_MAX_AGE)
    bars = latest_bars(src.kline.where(F.col("trade_date").between(lead_in, end_date))).select(
        "ts_code", "trade_date", "amount")
    codes = src.basic.select("ts_code").distinct()
    grid = stock_days(codes, days, start_date, end_date)
    return rolling_mean_within(bars, grid, "amount", LIQUIDITY_BARS, LIQUIDITY_MAX_AGE)


def detail_flags(src: Sources, start_date: str, end_date: str, check: bool = True) -> DataFrame:
    """One row per stock-list row and open day with every eligibility flag."""
    start_date = check_compact(start_date, "start_date")
    end_date = check_compact(end_date, "end_date")
    days = open_days(src, start_date, end_date)
    if check:
        check_sources_cover(src, days)
    grid = stock_days(src.basic.select("ts_code", "symbol", "market", "list_date", "delist_date"), days,
                      start_date, end_date)
    d = to_date("trade_date")
    listed_on = parse_date("list_date")
    delisted_on = parse_date("delist_date")
    grid = grid.select(
        "trade_date", "ts_code",
        is_a_share_common().alias("is_a_share_common"),
        F.coalesce(listed_on <= d, F.lit(False)).alias("is_listed"),
        F.coalesce(delisted_on.isNull() | (delisted_on > d), F.lit(False)).alias("is_not_delisted"),
        F.coalesce(listed_on <= F.date_sub(d, MIN_LISTED_DAYS), F.lit(False)).alias("is_old_enough"),
    )
    key = ["ts_code", "trade_date"]
    st = src.stock_st.select(*key).distinct().withColumn("is_st", F.lit(True))
    susp = src.suspend.where(F.col("suspend_type") == "S").select(*key).distinct().withColumn("is_suspended", F.lit(True))
    mv = src.daily_basic.groupBy(*key).agg(F.max("total_mv").alias("total_mv"))
    bars = latest_bars(src.kline.where(F.col("trade_date").between(start_date, end_date))).select(
        *key, "open", "high", "low", "close")
    lim = src.limit.groupBy(*key).agg(F.max("up_limit").alias("up_limit"), F.max("down_limit").alias("down_limit"))
    liq = liquidity(src, days, start_date, end_date)
    rows = (grid.join(st, key, "left").join(susp, key, "left").join(mv, key, "left").join(bars, key, "left")
            .join(lim, key, "left").join(liq, key, "left"))
    by_day = Window.partitionBy("trade_date")
    cap_rank = F.row_number().over(Window.partitionBy("trade_date", F.col("total_mv").isNull())
                                   .orderBy(F.col("total_mv").asc(), F.col("ts_code").asc()))
    n_caps = F.count("total_mv").over(by_day)
    rows = rows.select("*", cap_rank.alias("_rank"), n_caps.alias("_n"))
    has_cap = F.col("total_mv").isNotNull()
    rows = rows.select(
        "trade_date", "ts_code", "is_a_share_common", "is_listed", "is_not_delisted", "is_old_enough",
        F.coalesce("is_st", F.lit(False)).alias("is_st"),
        F.coalesce("is_suspended", F.lit(False)).alias("is_suspended"),
        "avg_amount_20d",
        F.coalesce(F.col("avg_amount_20d") >= MIN_AMOUNT, F.lit(False)).alias("has_amount_liquidity"),
        (has_cap & (F.col("_rank") > F.floor(F.col("_n") * RESEARCH_MV_PCT))).alias("passes_research_mv"),
        (has_cap & (F.col("_rank") > F.floor(F.col("_n") * TRADE_MV_PCT))).alias("passes_trade_mv"),
        is_one_price_limit("up_limit").alias("is_one_price_up_limit"),
        is_one_price_limit("down_limit").alias("is_one_price_down_limit"),
        "total_mv",
    )
    research = (F.col("is_a_share_common") & F.col("is_listed") & F.col("is_not_delisted") & ~F.col("is_st")
                & F.col("is_old_enough") & F.col("has_amount_liquidity") & F.col("passes_research_mv"))
    rows = rows.withColumn("in_research_base", research)
    trade = (F.col("in_research_base") & ~F.col("is_suspended") & ~F.col("is_one_price_up_limit")
             & ~F.col("is_one_price_down_limit") & F.col("passes_trade_mv"))
    return rows.withColumn("in_trade_base", trade)


def smallcap(flags: DataFrame) -> DataFrame:
    """Bottom share by cap, ranked within the day's trade pool."""
    pool = flags.where(F.col("in_trade_base")).select("trade_date", "ts_code", "total_mv")
    return bottom_cut(pool, "total_mv", SMALLCAP_PCT).where("in_bottom").select("trade_date", "ts_code")


def index_members(src: Sources, days: DataFrame, index_codes=None) -> DataFrame:
    """Constituents per index and day from the latest snapshot on or before the day."""
    w = src.weights
    if index_codes is not None:
        w = w.where(F.col("index_code").isin(list(index_codes)))
    return members_asof(w, days, "index_code", "con_code", extra=("weight",))


def pools(src: Sources, start_date: str, end_date: str, check: bool = True) -> DataFrame:
    """The six pools in long form: ``(trade_date, universe, ts_code)``."""
    return pools_of(src, detail_flags(src, start_date, end_date, check), start_date, end_date)


def pools_of(src: Sources, flags: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """The six pools from the range's eligibility flags, which are read three times."""
    research = flags.where("in_research_base").select("trade_date", F.lit("univ_research_base").alias("universe"),
                                                       "ts_code")
    trade = flags.where("in_trade_base").select("trade_date", F.lit("univ_trade_base").alias("universe"), "ts_code")
    small = smallcap(flags).select("trade_date", F.lit("univ_trade_smallcap").alias("universe"), "ts_code")
    return research.unionByName(trade).unionByName(small).unionByName(index_pools(src, flags, start_date, end_date))


def index_pools(src: Sources, flags: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Trade-pool members of each index pool: ``(trade_date, universe, ts_code)``."""
    mapping = src.spark.createDataFrame(list(INDEX_POOLS.items()), "universe string, index_code string")
    members = index_members(src, open_days(src, start_date, end_date), INDEX_POOLS.values()).join(
        F.broadcast(mapping), "index_code")
    return members.select("trade_date", "universe", F.col("con_code").alias("ts_code")).join(
        flags.where("in_trade_base").select("trade_date", "ts_code"), ["trade_date", "ts_code"], "left_semi").select(
        "trade_date", "universe", "ts_code")


def complete_source_dates(src: Sources) -> DataFrame:
    """The first and the latest date present in all five daily sources (a universe build's default range)."""
    sets = [df.select("trade_date").distinct() for df in (src.kline, src.daily_basic, src.limit)]
    for df in (src.stock_st, src.suspend):
        span = df.agg(F.min("trade_date").alias("s"), F.max("trade_date").alias("e"))
        sets.append(cal.days_between(span.where(F.col("s").isNotNull()), "s", "e", "trade_date").select("trade_date"))
    common = sets[0]
    for s in sets[1:]:
        common = common.intersect(s)
    return common.agg(F.min("trade_date").alias("first_date"), F.max("trade_date").alias("latest_date"))


def require_complete_dates(src: Sources) -> tuple[str, str]:
    """The first and the latest complete date; an error if there is none."""
    first, latest = complete_source_dates(src).first()
    if latest is None:
        raise ValueError("no date is present in all five sources")
    return first, latest


def require_latest_date(src: Sources) -> str:
    return require_complete_dates(src)[1]


def build_pools(spark: SparkSession, src: Sources, lake_dir: str, start_date: str | None = None,
                end_date: str | None = None) -> dict:
    """Build and write the six pools for the open days of a range, skipping days already built.

    Pools are written partitioned by ``universe`` and ``trade_date``; built days
    go to the ledger (so an empty pool still counts as built) after the data.
    Returns the range, the number of its trading days and the built days.
    """
    table = f"{lake_dir}/universe"
    ledger_path = f"{lake_dir}/_ledger"
    ledger = store.latest_ledger(store.read_ledger(spark, ledger_path)).where(
        F.col("table_name").startswith("universe/") & (F.col("status") == "built"))
    built_days = ledger.where(F.substring_index("table_name", "/", -1).isin(POOLS)).groupBy(
        F.col("day").alias("trade_date")).agg(F.countDistinct("table_name").alias("_n")).where(
        F.col("_n") == len(POOLS)).select("trade_date")
    if end_date is None:
        end_date = require_latest_date(src)
    if start_date is None:
        last = built_days.agg(F.max("trade_date")).first()[0]
        if last is None:
            start_date = DEFAULT_FIRST_DATE
        else:
            nxt = cal.trading_days(src.calendar, "SSE", shift_compact(last, 1), None).agg(F.min("cal_date")).first()[0]
            start_date = nxt or shift_compact(last, 1)
    days = open_days(src, start_date, end_date)
    todo = days.join(built_days, "trade_date", "left_anti")
    todo_list = [r.trade_date for r in todo.orderBy("trade_date").collect()]
    n_trading = days.count()
    if todo_list:
        lo, hi = todo_list[0], todo_list[-1]
        flags = detail_flags(src, lo, hi).persist()
        rows = pools_of(src, flags, lo, hi).join(F.broadcast(todo), "trade_date", "left_semi")
        store.write_partitions(rows.select("universe", "trade_date", "ts_code"), table, ["universe", "trade_date"])
        flags.unpersist()
        marks = todo.select("trade_date", F.explode(F.array(*[F.lit(p) for p in POOLS])).alias("pool"))
        store.append_ledger(spark, ledger_path, marks.select(
            F.concat(F.lit("universe/"), "pool").alias("table_name"), F.col("trade_date").alias("day"),
            F.lit(0).alias("n_rows"), F.lit("built").alias("status")))
    return {"start_date": start_date, "end_date": end_date, "trading_days": n_trading, "built": todo_list}


def build_range(spark: SparkSession, src: Sources, lake_dir: str, start_date: str | None = None,
                end_date: str | None = None) -> dict:
    """Build the pools of a range and add the run summary: members per pool, trading, built and skipped days."""
    run = build_pools(spark, src, lake_dir, start_date, end_date)
    stored = read_pools(spark, lake_dir).where(F.col("trade_date").between(run["start_date"], run["end_date"]))
    members = stored.groupBy("universe").count()
    names = spark.createDataFrame([(p,) for p in POOLS], "universe string")
    per_pool = names.join(members, "universe", "left").select(
        "universe", F.coalesce("count", F.lit(0)).cast("long").alias("members"),
        F.lit(run["trading_days"]).cast("long").alias("trading_days"),
        F.lit(len(run["built"])).cast("long").alias("built_days"),
        F.lit(run["trading_days"] - len(run["built"])).cast("long").alias("skipped_days"),
    )
    return {**run, "summary": per_pool}


UNIVERSE_STORED = catalog.UNIVERSE


def read_pools(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Stored pools with dates normalised to ``YYYYMMDD`` whatever their stored form."""
    df = store.read_table(spark, f"{lake_dir}/universe", UNIVERSE_STORED)
    return df.select(F.coalesce(parse_date("trade_date"), F.to_date("trade_date")).alias("_d"), "universe",
                     "ts_code").select(compact("_d").alias("trade_date"), "universe", "ts_code")


# ---- jobs over the landed tables -------------------------------------------------------------

POOL_START, POOL_END = "20230601", "20241231"


def universe_detail_flags_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                              end_date: str = POOL_END) -> DataFrame:
    """Eligibility flags for every stock and open day of the range."""
    return detail_flags(Sources(spark, source_dir), start_date, end_date).select(*FLAG_COLUMNS)


def universe_research_pool_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                               end_date: str = POOL_END) -> DataFrame:
    """Daily research pool members."""
    return detail_flags(Sources(spark, source_dir), start_date, end_date).where("in_research_base").select(
        "trade_date", "ts_code")


def universe_trade_pool_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                            end_date: str = POOL_END) -> DataFrame:
    """Daily trade pool members."""
    return detail_flags(Sources(spark, source_dir), start_date, end_date).where("in_trade_base").select(
        "trade_date", "ts_code")


def universe_smallcap_pool_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                               end_date: str = POOL_END) -> DataFrame:
    """Daily small-cap pool members."""
    return smallcap(detail_flags(Sources(spark, source_dir), start_date, end_date))


def universe_index_pools_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                             end_date: str = POOL_END) -> DataFrame:
    """Daily trade-pool members of each index pool."""
    src = Sources(spark, source_dir)
    return index_pools(src, detail_flags(src, start_date, end_date), start_date, end_date).select(
        "universe", "trade_date", "ts_code")


def universe_build_range_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                             end_date: str = POOL_END) -> DataFrame:
    """Build the six pools into a fresh store; the stored rows."""
    lake = fresh_dir(spark, "universe")
    run = build_pools(spark, Sources(spark, source_dir), lake, start_date, end_date)
    return read_pools(spark, lake).where(F.col("trade_date").between(run["start_date"], run["end_date"])).select(
        "trade_date", "universe", "ts_code")


def universe_run_summary_job(spark: SparkSession, source_dir: str, start_date: str = POOL_START,
                             end_date: str = POOL_END) -> DataFrame:
    """Summary of a fresh build over the range."""
    lake = fresh_dir(spark, "universe")
    return build_range(spark, Sources(spark, source_dir), lake, start_date, end_date)["summary"]


def read_built(spark: SparkSession, source_dir: str, universe=None, ts_code=None, trade_date=None, start_date=None,
               end_date=None, fields=None, offset=None, limit=None) -> DataFrame:
    """Build all pools from the landed tables and read them by any of the arguments, in pool, code, date order."""
    from bourse.plans.reads import SPECS, read_spec

    lake = fresh_dir(spark, "universe")
    build_pools(spark, Sources(spark, source_dir), lake, POOL_START, POOL_END)
    return read_spec(read_pools(spark, lake), SPECS["universe"], ts_code, trade_date, start_date, end_date, fields,
                     None, offset, limit, universe=universe)


def universe_read_job(spark: SparkSession, source_dir: str, universe: str = "univ_trade_base",
                      start_date: str = "20240101", end_date: str = "20240331", **kwargs) -> DataFrame:
    """Read built pools by name, codes and dates, in pool, code, date order."""
    return read_built(spark, source_dir, universe, start_date=start_date, end_date=end_date, **kwargs)


def rolling_amount_20d_job(spark: SparkSession, source_dir: str, start_date: str = "20230103",
                           end_date: str = "20241231") -> DataFrame:
    """Mean amount of the last 20 bars within 90 days, per stock and open day, where defined."""
    src = Sources(spark, source_dir)
    days = open_days(src, start_date, end_date)
    return liquidity(src, days, start_date, end_date).where(F.col("avg_amount_20d").isNotNull())


def market_cap_bottom_cut_job(spark: SparkSession, source_dir: str, pct: float = 0.05) -> DataFrame:
    """Per open day, market-cap ranks and the bottom-share flag."""
    src = Sources(spark, source_dir)
    days = cal.trading_days(src.calendar, "SSE").select(F.col("cal_date").alias("trade_date"))
    mv = src.daily_basic.groupBy("ts_code", "trade_date").agg(F.max("total_mv").alias("total_mv"))
    mv = mv.join(F.broadcast(days), "trade_date", "left_semi")
    return bottom_cut(mv, "total_mv", pct).select("trade_date", "ts_code", "cap_rank", "n", "in_bottom")


def index_members_asof_job(spark: SparkSession, source_dir: str, start_date: str = "20230103",
                           end_date: str = "20241231") -> DataFrame:
    """Constituents of each index on each open day from its latest snapshot."""
    src = Sources(spark, source_dir)
    out = index_members(src, open_days(src, start_date, end_date))
    return out.select("index_code", "trade_date", "con_code", "snapshot_date", "weight")


def latest_complete_source_date_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest date present in all five daily sources."""
    return spark.createDataFrame([(require_latest_date(Sources(spark, source_dir)),)], "latest_date string")


# ---- reference SQL ----------------------------------------------------------------------------


def _nn(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


def _flags_sql(start: str, end: str) -> str:
    lead_in = shift_compact(start, -LIQUIDITY_MAX_AGE)
    return f"""
WITH merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true WHEN lower(trim(is_open)) IN ('0', 'false') THEN false
    END AS is_open
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
),
days AS (SELECT cal_date AS trade_date FROM merged
         WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '{start}' AND '{end}'),
bars AS (
  SELECT ts_code, trade_date, {_nn('open')} AS open, {_nn('high')} AS high, {_nn('low')} AS low,
         {_nn('close')} AS close, {_nn('amount')} AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC,
          {_nn('open')} DESC NULLS LAST, {_nn('high')} DESC NULLS LAST, {_nn('low')} DESC NULLS LAST,
          {_nn('close')} DESC NULLS LAST, {_nn('pre_close')} DESC NULLS LAST, {_nn('change')} DESC NULLS LAST,
          {_nn('pct_chg')} DESC NULLS LAST, {_nn('vol')} DESC NULLS LAST, {_nn('amount')} DESC NULLS LAST) AS rn
        FROM daily_kline)
  WHERE rn = 1
),
lb AS (
  SELECT ts_code, trade_date, avg(amount) OVER w AS a, count(*) OVER w AS n, count(amount) OVER w AS nn,
         min(trade_date) OVER w AS oldest
  FROM bars WHERE trade_date BETWEEN '{lead_in}' AND '{end}'
  WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date ROWS BETWEEN {LIQUIDITY_BARS - 1} PRECEDING AND CURRENT ROW)
),
grid AS (SELECT d.trade_date, b.ts_code, b.symbol, b.market, b.list_date, b.delist_date
         FROM stock_basic b, days d),
liq AS (
  SELECT g.ts_code, g.trade_date,
    CASE WHEN lb.n = {LIQUIDITY_BARS} AND lb.nn = {LIQUIDITY_BARS}
          AND strptime(lb.oldest, '%Y%m%d') >= strptime(g.trade_date, '%Y%m%d') - INTERVAL {LIQUIDITY_MAX_AGE} DAY
         THEN lb.a END AS avg_amount_20d
  FROM (SELECT DISTINCT ts_code, trade_date FROM grid) g
  ASOF LEFT JOIN lb ON g.ts_code = lb.ts_code AND g.trade_date >= lb.trade_date
),
mv AS (SELECT ts_code, trade_date, max({_nn('total_mv')}) AS total_mv FROM daily_basic GROUP BY ALL),
lim AS (SELECT ts_code, trade_date, max(up_limit) AS up_limit, max(down_limit) AS down_limit FROM stk_limit
        GROUP BY ALL),
st AS (SELECT DISTINCT ts_code, trade_date FROM stock_st),
sp AS (SELECT DISTINCT ts_code, trade_date FROM suspend_d WHERE suspend_type = 'S'),
j AS (
  SELECT g.*, strptime(g.trade_date, '%Y%m%d')::DATE AS d,
    CASE WHEN regexp_full_match(list_date, '[0-9]{{8}}') THEN try_strptime(list_date, '%Y%m%d')::DATE
         WHEN regexp_full_match(list_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN try_strptime(list_date, '%Y-%m-%d')::DATE
    END AS ld,
    CASE WHEN regexp_full_match(delist_date, '[0-9]{{8}}') THEN try_strptime(delist_date, '%Y%m%d')::DATE
         WHEN regexp_full_match(delist_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
         THEN try_strptime(delist_date, '%Y-%m-%d')::DATE
    END AS dd,
    st.ts_code IS NOT NULL AS is_st, sp.ts_code IS NOT NULL AS is_suspended, liq.avg_amount_20d, mv.total_mv,
    b.open, b.high, b.low, b.close, lim.up_limit, lim.down_limit
  FROM grid g
  LEFT JOIN st USING (ts_code, trade_date) LEFT JOIN sp USING (ts_code, trade_date)
  LEFT JOIN liq USING (ts_code, trade_date) LEFT JOIN mv USING (ts_code, trade_date)
  LEFT JOIN (SELECT * FROM bars WHERE trade_date BETWEEN '{start}' AND '{end}') b USING (ts_code, trade_date)
  LEFT JOIN lim USING (ts_code, trade_date)
),
r AS (
  SELECT *,
    row_number() OVER (PARTITION BY trade_date, total_mv IS NULL ORDER BY total_mv, ts_code) AS rk,
    count(total_mv) OVER (PARTITION BY trade_date) AS ncap
  FROM j
),
f AS (
  SELECT trade_date, ts_code,
    coalesce(regexp_matches(ts_code, '\\.(SH|SZ|BJ)$')
             AND coalesce(NOT (symbol LIKE '200%' OR symbol LIKE '900%'), true)
             AND upper(market) IS DISTINCT FROM 'CDR', false) AS is_a_share_common,
    coalesce(ld <= d, false) AS is_listed,
    coalesce(dd IS NULL OR dd > d, false) AS is_not_delisted,
    coalesce(ld <= d - INTERVAL {MIN_LISTED_DAYS} DAY, false) AS is_old_enough,
    is_st, is_suspended, avg_amount_20d,
    coalesce(avg_amount_20d >= {MIN_AMOUNT}, false) AS has_amount_liquidity,
    total_mv IS NOT NULL AND rk > floor(ncap * {RESEARCH_MV_PCT}) AS passes_research_mv,
    total_mv IS NOT NULL AND rk > floor(ncap * {TRADE_MV_PCT}) AS passes_trade_mv,
    coalesce(open = high AND high = low AND low = close AND abs(close - up_limit) < 0.01, false)
      AS is_one_price_up_limit,
    coalesce(open = high AND high = low AND low = close AND abs(close - down_limit) < 0.01, false)
      AS is_one_price_down_limit,
    total_mv
  FROM r
),
flags AS (
  SELECT *, is_a_share_common AND is_listed AND is_not_delisted AND NOT is_st AND is_old_enough
            AND has_amount_liquidity AND passes_research_mv AS in_research_base
  FROM f
),
fl AS (
  SELECT *, in_research_base AND NOT is_suspended AND NOT is_one_price_up_limit AND NOT is_one_price_down_limit
            AND passes_trade_mv AS in_trade_base
  FROM flags
),
small AS (
  SELECT trade_date, ts_code FROM (
    SELECT trade_date, ts_code, row_number() OVER (PARTITION BY trade_date ORDER BY total_mv, ts_code) AS rk,
           count(*) OVER (PARTITION BY trade_date) AS n
    FROM fl WHERE in_trade_base AND total_mv IS NOT NULL)
  WHERE rk <= floor(n * {SMALLCAP_PCT})
),
snaps AS (SELECT DISTINCT index_code, trade_date AS snapshot_date FROM index_weight),
idx_days AS (SELECT i.index_code, d.trade_date FROM (SELECT DISTINCT index_code FROM index_weight) i, days d),
picked AS (
  SELECT x.index_code, x.trade_date, s.snapshot_date FROM idx_days x
  ASOF JOIN snaps s ON x.index_code = s.index_code AND x.trade_date >= s.snapshot_date
),
members AS (
  SELECT p.index_code, p.trade_date, w.con_code, p.snapshot_date, w.weight
  FROM picked p JOIN (SELECT DISTINCT index_code, con_code, trade_date, weight FROM index_weight) w
    ON w.index_code = p.index_code AND w.trade_date = p.snapshot_date
),
pool_map AS (
  SELECT * FROM (VALUES ('univ_trade_hs300', '399300.SZ'), ('univ_trade_zz500', '000905.SH'),
                        ('univ_trade_zz1000', '000852.SH')) t(universe, index_code)
),
idx_pools AS (
  SELECT m.universe, x.trade_date, x.con_code AS ts_code
  FROM members x JOIN pool_map m USING (index_code)
  WHERE (x.trade_date, x.con_code) IN (SELECT (trade_date, ts_code) FROM fl WHERE in_trade_base)
),
all_pools AS (
  SELECT trade_date, 'univ_research_base' AS universe, ts_code FROM fl WHERE in_research_base
  UNION ALL SELECT trade_date, 'univ_trade_base', ts_code FROM fl WHERE in_trade_base
  UNION ALL SELECT trade_date, 'univ_trade_smallcap', ts_code FROM small
  UNION ALL SELECT trade_date, universe, ts_code FROM idx_pools
)"""


_POOL_FLAGS = _flags_sql(POOL_START, POOL_END)

# Eligibility flags for every stock and SSE open day from 2023-06-01 to 2024-12-31.
UNIVERSE_DETAIL_FLAGS_SQL = _POOL_FLAGS + "\nSELECT " + ", ".join(FLAG_COLUMNS) + " FROM fl\n"

# Research pool members per day over the same range.
UNIVERSE_RESEARCH_POOL_SQL = _POOL_FLAGS + "\nSELECT trade_date, ts_code FROM fl WHERE in_research_base\n"

# Trade pool members per day over the same range.
UNIVERSE_TRADE_POOL_SQL = _POOL_FLAGS + "\nSELECT trade_date, ts_code FROM fl WHERE in_trade_base\n"

# Small-cap pool members per day over the same range.
UNIVERSE_SMALLCAP_POOL_SQL = _POOL_FLAGS + "\nSELECT trade_date, ts_code FROM small\n"

# Index pool members per day over the same range.
UNIVERSE_INDEX_POOLS_SQL = _POOL_FLAGS + "\nSELECT universe, trade_date, ts_code FROM idx_pools\n"

# All six pools in long form over the same range.
UNIVERSE_BUILD_RANGE_SQL = _POOL_FLAGS + "\nSELECT trade_date, universe, ts_code FROM all_pools\n"

# Members per pool of a fresh build over the same range.
UNIVERSE_RUN_SUMMARY_SQL = _POOL_FLAGS + """,
names AS (SELECT * FROM (VALUES ('univ_research_base'), ('univ_trade_base'), ('univ_trade_smallcap'),
          ('univ_trade_hs300'), ('univ_trade_zz500'), ('univ_trade_zz1000')) t(universe)),
nd AS (SELECT count(*) AS n FROM days)
SELECT names.universe, coalesce(c.members, 0)::BIGINT AS members, nd.n AS trading_days, nd.n AS built_days,
       0::BIGINT AS skipped_days
FROM names LEFT JOIN (SELECT universe, count(*) AS members FROM all_pools GROUP BY universe) c USING (universe), nd
"""

# Trade pool members of 2024-01-01 to 2024-03-31 in code and date order.
UNIVERSE_READ_SQL = _POOL_FLAGS + """
SELECT universe, ts_code, trade_date FROM all_pools
WHERE universe = 'univ_trade_base' AND trade_date BETWEEN '20240101' AND '20240331'
ORDER BY universe, ts_code, trade_date
"""

_ROLLING_FLAGS = _flags_sql("20230103", "20241231")

# Mean amount of the last 20 bars within 90 days per stock and SSE open day of 2023-2024, where defined.
ROLLING_AMOUNT_20D_SQL = _ROLLING_FLAGS + """
SELECT ts_code, trade_date, avg_amount_20d FROM liq WHERE avg_amount_20d IS NOT NULL
"""

# Constituents per index and SSE open day of 2023-2024 from the latest snapshot.
INDEX_MEMBERS_ASOF_SQL = _ROLLING_FLAGS + """
SELECT index_code, trade_date, con_code, snapshot_date, weight FROM members
"""

# Per SSE open day, market-cap ranks and the bottom 5% flag.
MARKET_CAP_BOTTOM_CUT_SQL = """
WITH merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true WHEN lower(trim(is_open)) IN ('0', 'false') THEN false
    END AS is_open
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
),
mv AS (SELECT ts_code, trade_date, max(CASE WHEN CAST(total_mv AS VARCHAR) IN ('nan', '-nan') THEN NULL
                                         ELSE total_mv END) AS total_mv
       FROM daily_basic WHERE trade_date IN (SELECT cal_date FROM merged WHERE exchange = 'SSE' AND is_open)
       GROUP BY ALL),
r AS (SELECT trade_date, ts_code, row_number() OVER (PARTITION BY trade_date ORDER BY total_mv, ts_code) AS cap_rank,
             count(*) OVER (PARTITION BY trade_date) AS n
      FROM mv WHERE total_mv IS NOT NULL)
SELECT trade_date, ts_code, cap_rank, n, cap_rank <= floor(n * 0.05) AS in_bottom FROM r
"""

# The latest date present in all five daily sources.
LATEST_COMPLETE_SOURCE_DATE_SQL = """
WITH k AS (SELECT DISTINCT trade_date FROM daily_kline),
b AS (SELECT DISTINCT trade_date FROM daily_basic),
l AS (SELECT DISTINCT trade_date FROM stk_limit),
s AS (SELECT strftime(d, '%Y%m%d') AS trade_date FROM (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM stock_st),
      generate_series(strptime(lo, '%Y%m%d'), strptime(hi, '%Y%m%d'), INTERVAL 1 DAY) t(d)),
p AS (SELECT strftime(d, '%Y%m%d') AS trade_date FROM (SELECT min(trade_date) AS lo, max(trade_date) AS hi FROM suspend_d),
      generate_series(strptime(lo, '%Y%m%d'), strptime(hi, '%Y%m%d'), INTERVAL 1 DAY) t(d))
SELECT max(trade_date) AS latest_date FROM (
  SELECT trade_date FROM k INTERSECT SELECT trade_date FROM b INTERSECT SELECT trade_date FROM l
  INTERSECT SELECT trade_date FROM s INTERSECT SELECT trade_date FROM p)
"""
