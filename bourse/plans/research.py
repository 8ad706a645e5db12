"""Research series built on the stored tables: pool returns, reports as known on a day, industry returns and
continuous futures.

Every series walks its own stock, product or pool in date order with running windows, so a window partition is as
long as the calendar, not as the market is wide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.plans import finance, universe
from bourse.plans.adjust import latest_bars
from bourse.sources.feeds import feed_table
from bourse.sources.landed import read_landed

REPORT_FIGURES = ["end_date", "ann_date", "n_income_attr_p", "revenue", "total_revenue"]


def reports_as_known(bars: DataFrame, reports: DataFrame) -> DataFrame:
    """Per stock and bar day, the newest report announced before the day.

    The newest is the one with the latest period, then the latest announcement, then the largest figures.
    """
    rank = F.struct(*REPORT_FIGURES)
    known = reports.groupBy("ts_code", F.col("ann_date").alias("day")).agg(F.max(rank).alias("report"))
    days = bars.select("ts_code", F.col("trade_date").alias("day")).distinct()
    rows = days.withColumn("is_bar", F.lit(True)).unionByName(known.withColumn("is_bar", F.lit(False)),
                                                              allowMissingColumns=True)
    # a report counts from the day after its announcement: on one day, bars come first
    w = Window.partitionBy("ts_code").orderBy("day", F.desc("is_bar")).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.select("ts_code", "day", "is_bar", F.max("report").over(w).alias("r")).where("is_bar")
    return rows.select("ts_code", F.col("day").alias("trade_date"), "r.end_date", "r.ann_date", "r.total_revenue",
                       "r.revenue", "r.n_income_attr_p")


def industry_returns(members: DataFrame, bars: DataFrame, daily_basic: DataFrame) -> DataFrame:
    """Daily return of each level-1 industry: plain mean of its stocks, and weighted by float value before the move."""
    values = daily_basic.groupBy("ts_code", "trade_date").agg(F.max("circ_mv").alias("circ_mv"))
    stocks = latest_bars(bars.select("ts_code", "trade_date", "close", "pre_close", "fetched_at")).join(
        values, ["ts_code", "trade_date"]).where("close > 0 AND pre_close > 0 AND circ_mv > 0")
    stocks = stocks.select("ts_code", "trade_date", (F.col("close") / F.col("pre_close") - 1).alias("ret"),
                           (F.col("circ_mv") * F.col("pre_close") / F.col("close")).alias("weight"))
    spans = members.select("ts_code", "l1_code", "l1_name", "in_date", "out_date")
    held = ((F.col("in_date") <= F.col("trade_date"))
            & (F.col("out_date").isNull() | (F.col("out_date") == "") | (F.col("out_date") > F.col("trade_date"))))
    # a stock with two entries in one industry counts once
    rows = stocks.join(spans, "ts_code").where(held).groupBy("trade_date", "l1_code", "ts_code").agg(
        F.max("l1_name").alias("l1_name"), F.max("ret").alias("ret"), F.max("weight").alias("weight"))
    return rows.groupBy("trade_date", "l1_code").agg(
        F.max("l1_name").alias("l1_name"), F.count(F.lit(1)).alias("stocks"), F.avg("ret").alias("mean_ret"),
        (F.sum(F.col("weight") * F.col("ret")) / F.sum("weight")).alias("cap_ret"))


def main_series(mapping: DataFrame, bars: DataFrame) -> DataFrame:
    """The main contract's bar per product and day, with closes scaled over the price gap of each later roll."""
    fields = ["open", "high", "low", "close", "settle", "vol", "oi"]
    by_day = Window.partitionBy("ts_code").orderBy("trade_date")
    days = mapping.where(F.col("mapping_ts_code").isNotNull()).select(
        "ts_code", "trade_date", F.col("mapping_ts_code").alias("contract"))
    days = days.select("*", F.lag("contract").over(by_day).alias("old"), F.lag("trade_date").over(by_day).alias("eve"))
    bar = bars.select(F.col("ts_code").alias("contract"), "trade_date", *fields)
    close = bars.select("ts_code", "trade_date", "close")
    rows = days.join(bar, ["contract", "trade_date"], "left")
    for code, name in (("old", "old_close"), ("contract", "new_close")):
        rows = rows.join(close.select(F.col("ts_code").alias(code), F.col("trade_date").alias("eve"),
                                      F.col("close").alias(name)), [code, "eve"], "left")
    rolled = F.coalesce(F.col("contract") != F.col("old"), F.lit(False))
    ratio = F.when(rolled & (F.col("old_close") > 0) & (F.col("new_close") > 0),
                   F.col("new_close") / F.col("old_close")).otherwise(1.0)
    later = Window.partitionBy("ts_code").orderBy(F.desc("trade_date")).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("rolled", rolled).withColumn("ratio", ratio)
    rows = rows.withColumn("factor", F.coalesce(F.product("ratio").over(later), F.lit(1.0)))
    return rows.select("ts_code", "trade_date", "contract", *fields, "rolled", "factor",
                       (F.col("close") * F.col("factor")).alias("adj_close"))


def backtest(pools: DataFrame, days: DataFrame, bars: DataFrame) -> DataFrame:
    """Hold each open day's pool members at equal weight until the next open day.

    Returns one row per pool and open day but the first, for pools without members too. Members without a usable bar
    return 0. An empty pool has return and turnover 0.
    """
    # one row per open day of the range
    in_order = Window.orderBy("trade_date")
    steps = days.select(F.col("trade_date").alias("held"), F.lead("trade_date").over(in_order).alias("trade_date"),
                        F.lag("trade_date").over(in_order).alias("before")).where(F.col("trade_date").isNotNull())
    steps = F.broadcast(steps)
    returns = latest_bars(bars.select("ts_code", "trade_date", "close", "pre_close", "fetched_at")).where(
        "close > 0 AND pre_close > 0").select("ts_code", "trade_date",
                                              (F.col("close") / F.col("pre_close") - 1).alias("r"))
    held = pools.withColumnRenamed("trade_date", "held").join(steps, "held")
    earlier = pools.select("universe", "ts_code", F.col("trade_date").alias("before"), F.lit(True).alias("kept"))
    per_pool = (held.join(returns, ["ts_code", "trade_date"], "left")
                .join(earlier, ["universe", "ts_code", "before"], "left").groupBy("universe", "trade_date")
                .agg(F.count(F.lit(1)).alias("members"), F.avg(F.coalesce("r", F.lit(0.0))).alias("ret"),
                     F.avg(F.when(F.col("kept"), 0.0).otherwise(1.0)).alias("turnover")))
    grid = steps.select("trade_date", F.explode(F.array(*[F.lit(p) for p in universe.POOLS])).alias("universe"))
    rows = grid.join(per_pool, ["universe", "trade_date"], "left").fillna(0, ["members", "ret", "turnover"])
    so_far = Window.partitionBy("universe").orderBy("trade_date").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select("universe", "trade_date", "members", "ret", "turnover",
                       F.product(F.col("ret") + 1).over(so_far).alias("nav"))


# ---- jobs over the landed tables -------------------------------------------------------------


def point_in_time_fundamentals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every stock and bar day, the newest consolidated income report that was public before the day."""
    reports = finance.finance_window_replace_job(spark, source_dir).where("report_type = '1'")
    return reports_as_known(read_landed(spark, source_dir, "daily_kline"), reports)


def industry_daily_returns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily returns of the level-1 industries over every landed bar."""
    return industry_returns(feed_table(spark, source_dir, "sw_member"), read_landed(spark, source_dir, "daily_kline"),
                            read_landed(spark, source_dir, "daily_basic"))


def futures_main_series_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The continuous series of every futures product."""
    return main_series(feed_table(spark, source_dir, "fut_mapping"), feed_table(spark, source_dir, "fut_daily"))


def pool_backtest_job(spark: SparkSession, source_dir: str, start_date: str = universe.POOL_START,
                      end_date: str = universe.POOL_END) -> DataFrame:
    """Build the six stock pools for the range and report their daily return, turnover and net value."""
    src = universe.Sources(spark, source_dir)
    pools = universe.universe_build_range_job(spark, source_dir, start_date, end_date)
    return backtest(pools, universe.open_days(src, start_date, end_date), src.kline)


# ---- reference SQL ----------------------------------------------------------------------------

# Bars with their newest report announced before the day.
POINT_IN_TIME_FUNDAMENTALS_SQL = finance.ACCEPTED_SQL + """,
days AS (SELECT DISTINCT ts_code, trade_date FROM daily_kline),
known AS (
  SELECT d.ts_code, d.trade_date, s.end_date, s.ann_date, s.total_revenue, s.revenue, s.n_income_attr_p,
    row_number() OVER (PARTITION BY d.ts_code, d.trade_date ORDER BY s.end_date DESC NULLS LAST,
      s.ann_date DESC NULLS LAST, s.n_income_attr_p DESC NULLS LAST, s.revenue DESC NULLS LAST,
      s.total_revenue DESC NULLS LAST) AS rn
  FROM days d LEFT JOIN store s ON s.ts_code = d.ts_code AND s.ann_date < d.trade_date AND s.report_type = '1'
)
SELECT * EXCLUDE (rn) FROM known WHERE rn = 1
"""


def _positive(c: str) -> str:
    return f"({c} > 0 AND CAST({c} AS VARCHAR) NOT IN ('nan', '-nan'))"


# Of bars landed together, the one with the largest prices counts, a missing price last.
_LATEST = "fetched_at DESC, " + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END DESC NULLS LAST" for c in ("close", "pre_close"))

# Level-1 industry returns from the latest bars and the memberships valid on the day.
INDUSTRY_DAILY_RETURNS_SQL = f"""
WITH m AS (SELECT * FROM member_feed WHERE api = 'sw_member'
           QUALIFY row_number() OVER (PARTITION BY ts_code, l3_code, in_date ORDER BY fetched_at DESC) = 1),
k AS (SELECT * FROM daily_kline QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY {_LATEST}) = 1),
b AS (SELECT DISTINCT ts_code, trade_date, circ_mv FROM daily_basic WHERE {_positive('circ_mv')}),
s AS (SELECT ts_code, trade_date, k.close / k.pre_close - 1 AS ret, circ_mv * k.pre_close / k.close AS weight
      FROM k JOIN b USING (ts_code, trade_date) WHERE {_positive('k.close')} AND {_positive('k.pre_close')}),
r AS (SELECT DISTINCT s.*, l1_code FROM s JOIN m ON m.ts_code = s.ts_code AND in_date <= trade_date
      AND (out_date IS NULL OR out_date = '' OR out_date > trade_date)),
n AS (SELECT l1_code, max(l1_name) AS l1_name FROM m GROUP BY 1)
SELECT trade_date, l1_code, l1_name, count(*) AS stocks, avg(ret) AS mean_ret,
       sum(weight * ret) / sum(weight) AS cap_ret
FROM r JOIN n USING (l1_code) GROUP BY ALL
"""


def _nn(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) NOT IN ('nan', '-nan') THEN {c} END AS {c}"


# Main-contract bars with the product of the price ratios of all later rolls.
FUTURES_MAIN_SERIES_SQL = f"""
WITH m AS (SELECT DISTINCT ts_code, trade_date, mapping_ts_code AS contract FROM market_feed
           WHERE api = 'fut_mapping' AND mapping_ts_code IS NOT NULL),
b AS (SELECT DISTINCT ts_code AS contract, trade_date,
        {', '.join(_nn(c) for c in ('open', 'high', 'low', 'close', 'settle', 'vol', 'oi'))}
      FROM market_feed WHERE api = 'fut_daily'),
l AS (SELECT *, lag(contract) OVER w AS old, lag(trade_date) OVER w AS eve FROM m
      WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date)),
r AS (SELECT l.*, coalesce(l.contract <> old, false) AS rolled,
        CASE WHEN l.contract <> old AND o.close > 0 AND n.close > 0 THEN n.close / o.close ELSE 1 END AS ratio
      FROM l LEFT JOIN b o ON o.contract = old AND o.trade_date = eve
             LEFT JOIN b n ON n.contract = l.contract AND n.trade_date = eve),
f AS (SELECT *, coalesce(product(ratio) OVER (PARTITION BY ts_code ORDER BY trade_date
        ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING), 1) AS factor FROM r)
SELECT f.ts_code, f.trade_date, f.contract, open, high, low, close, settle, vol, oi, rolled, factor,
       close * factor AS adj_close
FROM f LEFT JOIN b ON b.contract = f.contract AND b.trade_date = f.trade_date
"""

# Equal-weight returns of the six pools, held from one open day to the next.
POOL_BACKTEST_SQL = universe.UNIVERSE_BUILD_RANGE_SQL.rsplit("SELECT", 1)[0].rstrip() + f""",
steps AS (SELECT trade_date AS held, lead(trade_date) OVER (ORDER BY trade_date) AS day,
                 lag(trade_date) OVER (ORDER BY trade_date) AS before FROM days),
k1 AS (SELECT * FROM daily_kline
       QUALIFY row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY {_LATEST}) = 1),
ret AS (SELECT ts_code, trade_date, close / pre_close - 1 AS r FROM k1
        WHERE {_positive('close')} AND {_positive('pre_close')}),
pool_days AS (SELECT p.universe, s.day, count(*) AS members, avg(coalesce(r, 0)) AS ret,
             avg(CASE WHEN q.ts_code IS NULL THEN 1 ELSE 0 END) AS turnover
      FROM all_pools p JOIN steps s ON s.held = p.trade_date AND day IS NOT NULL
      LEFT JOIN ret ON ret.ts_code = p.ts_code AND ret.trade_date = s.day
      LEFT JOIN all_pools q ON q.universe = p.universe AND q.ts_code = p.ts_code AND q.trade_date = s.before
      GROUP BY ALL),
pool_names AS (SELECT unnest([{', '.join(f"'{p}'" for p in universe.POOLS)}]) AS universe),
pool_grid AS (SELECT universe, day, coalesce(members, 0) AS members, coalesce(ret, 0) AS ret,
                coalesce(turnover, 0) AS turnover
         FROM pool_names CROSS JOIN (SELECT day FROM steps WHERE day IS NOT NULL)
         LEFT JOIN pool_days USING (universe, day))
SELECT universe, day AS trade_date, members, ret, turnover,
       product(1 + ret) OVER (PARTITION BY universe ORDER BY day) AS nav
FROM pool_grid
"""
