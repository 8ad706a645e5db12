"""Split- and dividend-adjusted daily bars, and factor reconciliation.

Forward adjustment scales every price by ``factor / base`` where ``base`` is
the factor of the stock's last bar in the queried range, so the result depends
on the range; paging comes after adjustment. Back adjustment multiplies by the
factor itself. Missing factors take the stock's next later factor among its
bars (a back-fill), and bars still without one are dropped.

All work is per stock (``Window.partitionBy("ts_code")``); a stock's series is
one row per day after key de-duplication, so a window partition is bounded by
the calendar length, not by the size of the market.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.dates import check_compact
from bourse.functions.numeric import rint_cents
from bourse.operators.dedupe import latest_by_key
from bourse.operators.select import and_all, check_paging, date_filter, in_filter, parse_fields
from bourse.sources.landed import read_landed

PRICE_COLUMNS = catalog.BAR_PRICE_COLUMNS
KEY = ["ts_code", "trade_date"]


def latest_bars(daily_kline: DataFrame) -> DataFrame:
    """One bar per (ts_code, trade_date): the latest landing wins; ``fetched_at`` dropped."""
    return latest_by_key(daily_kline, KEY, "fetched_at", keep_order=False)


def _range_filter(ts_codes, start_date, end_date):
    return and_all([in_filter("ts_code", ts_codes), date_filter("trade_date", None, start_date, end_date)])


def adjusted_bars(daily_kline: DataFrame, adj_factor: DataFrame, how: str = "qfq", ts_codes=None,
                  start_date=None, end_date=None, offset=None, limit=None) -> DataFrame:
    """Forward (``qfq``) or back (``hfq``) adjusted bars in ``ts_code, trade_date`` order.

    Prices are rounded to cents half to even; ``change`` and ``pct_chg`` are
    recomputed from the rounded prices; ``vol`` and ``amount`` are unchanged.
    """
    if how not in ("qfq", "hfq"):
        raise ValueError(f"adj must be 'qfq' or 'hfq', got {how!r}")
    check_compact(start_date, "start_date")
    check_compact(end_date, "end_date")
    check_paging(offset, limit)
    cond = _range_filter(ts_codes, start_date, end_date)
    bars = daily_kline if cond is None else daily_kline.where(cond)
    factors = adj_factor if cond is None else adj_factor.where(cond)
    bars = latest_bars(bars)
    # Repeated factor rows for one key are copies; one per key.
    factors = factors.groupBy(*KEY).agg(F.max("adj_factor").alias("adj_factor"))
    joined = bars.join(factors, KEY, "left")

    later_first = Window.partitionBy("ts_code").orderBy(F.col("trade_date").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = joined.select(
        "*",
        F.last("adj_factor", ignorenulls=True).over(later_first).alias("_factor"),
        F.first("adj_factor", ignorenulls=True).over(later_first).alias("_base"),
    ).where(F.col("_factor").isNotNull())

    if how == "qfq":
        mult = F.when(F.col("_base") != 0, F.col("_factor") / F.col("_base"))
    else:
        mult = F.col("_factor")
    prices = [rint_cents(F.lit(100.0) * F.col(p) * mult).alias(p) for p in PRICE_COLUMNS]
    adj = filled.select("ts_code", "trade_date", *prices, "vol", "amount")
    change = rint_cents(F.lit(100.0) * (F.col("close") - F.col("pre_close")))
    adj = adj.withColumn("change", change)
    pct = F.when(
        F.col("pre_close") != 0,
        rint_cents(F.lit(100.0) * F.col("change") / F.col("pre_close") * F.lit(100.0)),
    )
    adj = adj.withColumn("pct_chg", pct)
    out = adj.select(*catalog.DAILY_BAR_COLUMNS).orderBy("ts_code", "trade_date")
    if offset:
        out = out.offset(int(offset))
    if limit is not None:
        out = out.limit(int(limit))
    return out


def derived_factor(daily_kline: DataFrame) -> DataFrame:
    """Cumulative factor from the bars alone: running product of previous close / pre-close.

    The first bar's ratio, and any null, infinite or undefined ratio, counts as 1.
    """
    bars = latest_bars(daily_kline).select("ts_code", "trade_date", "close", "pre_close")
    w = Window.partitionBy("ts_code").orderBy("trade_date")
    prev_close = F.lag("close").over(w)
    raw = F.when((F.col("pre_close") != 0) & prev_close.isNotNull(), prev_close / F.col("pre_close"))
    ratio = F.when(raw.isNull() | (F.abs(raw) == F.lit(float("inf"))), F.lit(1.0)).otherwise(raw)
    stepped = bars.select("ts_code", "trade_date", ratio.alias("_ratio"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stepped.select("ts_code", "trade_date", F.product("_ratio").over(running).alias("calc_factor"))


def reconcile_factors(daily_kline: DataFrame, adj_factor: DataFrame, threshold_pct: float = 0.01) -> DataFrame:
    """Per stock, compare derived and vendor factors rebased to their first common day."""
    calc = derived_factor(daily_kline)
    vendor = (
        adj_factor.where(F.col("adj_factor") > 0)
        .groupBy(*KEY)
        .agg(F.max("adj_factor").alias("vendor"))
    )
    pairs = calc.join(vendor, KEY, "inner")
    w = Window.partitionBy("ts_code").orderBy("trade_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    rebased = pairs.select(
        "ts_code",
        F.when(F.first("calc_factor").over(w) != 0, F.col("calc_factor") / F.first("calc_factor").over(w)).alias("c"),
        (F.col("vendor") / F.first("vendor").over(w)).alias("v"),
    )
    diff = rebased.select("ts_code", (F.abs(F.col("c") - F.col("v")) / F.col("v") * F.lit(100.0)).alias("d"))
    return diff.groupBy("ts_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.max("d").alias("max_diff_pct"),
        F.avg("d").alias("mean_diff_pct"),
        F.count_if(F.col("d") > F.lit(threshold_pct)).alias("rows_over"),
    )


# ---- jobs over a folder of landed tables ---------------------------------------------------------


def forward_adjusted_bars_job(spark: SparkSession, source_dir: str, ts_codes=None, start_date=None,
                              end_date=None, offset=None, limit=None) -> DataFrame:
    """Forward-adjusted bars over the landed bar and factor tables."""
    return adjusted_bars(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"),
                         "qfq", ts_codes, start_date, end_date, offset, limit)


def back_adjusted_bars_job(spark: SparkSession, source_dir: str, ts_codes=None, start_date=None,
                           end_date=None, offset=None, limit=None) -> DataFrame:
    """Back-adjusted bars over the landed bar and factor tables."""
    return adjusted_bars(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"),
                         "hfq", ts_codes, start_date, end_date, offset, limit)


def adjusted_read(spark: SparkSession, source_dir: str, adj: str, ts_code=None, start_date=None, end_date=None,
                  trade_date=None, fields=None, offset=None, limit=None) -> DataFrame:
    """Adjusted landed bars of one or more codes, of a day or a range; a single day is adjusted by its own factor."""
    if trade_date is not None:
        if start_date or end_date:
            raise ValueError("give either trade_date or a start_date/end_date range, not both")
        start_date = end_date = trade_date
    found = adjusted_bars(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"), adj,
                          ts_code, start_date, end_date, offset, limit)
    return found.select(*parse_fields(fields, found.columns))


def derived_adj_factor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived cumulative factor for every stock and bar."""
    return derived_factor(read_landed(spark, source_dir, "daily_kline"))


def adj_factor_reconciliation_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derived against vendor factor, one row per stock."""
    return reconcile_factors(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"))


# ---- reference SQL (DuckDB, over the landed tables as views) -------------------------------------

_LATEST_BARS_SQL = """
bars AS (
  SELECT ts_code, trade_date,
         CASE WHEN (CAST(open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE open END AS open,
         CASE WHEN (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE high END AS high,
         CASE WHEN (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE low END AS low,
         CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
         CASE WHEN (CAST(pre_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pre_close END AS pre_close,
         CASE WHEN (CAST(vol AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE vol END AS vol,
         CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END AS amount
  FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC,
               open DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST, close DESC NULLS LAST,
               pre_close DESC NULLS LAST, change DESC NULLS LAST, pct_chg DESC NULLS LAST,
               vol DESC NULLS LAST, amount DESC NULLS LAST) AS rn
        FROM (SELECT * REPLACE (
                CASE WHEN (CAST(open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE open END AS open,
                CASE WHEN (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE high END AS high,
                CASE WHEN (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE low END AS low,
                CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
                CASE WHEN (CAST(pre_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pre_close END AS pre_close,
                CASE WHEN (CAST(change AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE change END AS change,
                CASE WHEN (CAST(pct_chg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pct_chg END AS pct_chg,
                CASE WHEN (CAST(vol AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE vol END AS vol,
                CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END AS amount)
              FROM daily_kline))
  WHERE rn = 1
)"""

_ADJUSTED_SQL = (
    "WITH" + _LATEST_BARS_SQL + """,
f AS (SELECT ts_code, trade_date, max(CASE WHEN (CAST(adj_factor AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE adj_factor END) AS adj_factor
      FROM adj_factor GROUP BY ts_code, trade_date),
j AS (SELECT b.*, f.adj_factor FROM bars b LEFT JOIN f USING (ts_code, trade_date)),
filled AS (
  SELECT *,
    last(adj_factor IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fac,
    first(adj_factor IGNORE NULLS) OVER (PARTITION BY ts_code ORDER BY trade_date DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS base
  FROM j
),
m AS (SELECT *, {mult} AS mult FROM filled WHERE fac IS NOT NULL),
p AS (
  SELECT ts_code, trade_date,
    round_even(100.0 * open * mult, 0) / 100 AS open,
    round_even(100.0 * high * mult, 0) / 100 AS high,
    round_even(100.0 * low * mult, 0) / 100 AS low,
    round_even(100.0 * close * mult, 0) / 100 AS close,
    round_even(100.0 * pre_close * mult, 0) / 100 AS pre_close,
    vol, amount
  FROM m
),
c AS (SELECT *, round_even(100.0 * (close - pre_close), 0) / 100 AS change FROM p)
SELECT ts_code, trade_date, open, high, low, close, pre_close, change,
  CASE WHEN pre_close <> 0 THEN round_even(100.0 * change / pre_close * 100.0, 0) / 100 END AS pct_chg,
  vol, amount
FROM c ORDER BY ts_code, trade_date
"""
)

# Forward-adjusted bars over the whole landed history.
FORWARD_ADJUSTED_BARS_SQL = _ADJUSTED_SQL.replace("{mult}", "CASE WHEN base <> 0 THEN fac / base END")

# Back-adjusted bars over the whole landed history.
BACK_ADJUSTED_BARS_SQL = _ADJUSTED_SQL.replace("{mult}", "fac")

_DERIVED_SQL = (
    "WITH" + _LATEST_BARS_SQL + """,
r AS (
  SELECT ts_code, trade_date,
    CASE WHEN pre_close <> 0 AND lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) IS NOT NULL
         AND NOT isinf(lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) / pre_close)
         THEN lag(close) OVER (PARTITION BY ts_code ORDER BY trade_date) / pre_close ELSE 1.0 END AS ratio
  FROM bars
),
d AS (
  SELECT ts_code, trade_date, product(ratio) OVER (PARTITION BY ts_code ORDER BY trade_date
      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS calc_factor
  FROM r
)"""
)

# Derived cumulative factor for every stock and bar.
DERIVED_ADJ_FACTOR_SQL = _DERIVED_SQL + "\nSELECT * FROM d ORDER BY ts_code, trade_date\n"

# Per-stock reconciliation of derived against vendor factors.
ADJ_FACTOR_RECONCILIATION_SQL = _DERIVED_SQL + """,
v AS (SELECT ts_code, trade_date, max(adj_factor) AS vendor FROM adj_factor
      WHERE adj_factor > 0 AND NOT (CAST(adj_factor AS VARCHAR) IN ('nan', '-nan')) GROUP BY ts_code, trade_date),
p AS (SELECT d.ts_code, d.trade_date, d.calc_factor, v.vendor FROM d JOIN v USING (ts_code, trade_date)),
rb AS (
  SELECT ts_code,
    calc_factor / first(calc_factor) OVER (PARTITION BY ts_code ORDER BY trade_date) AS c,
    vendor / first(vendor) OVER (PARTITION BY ts_code ORDER BY trade_date) AS v
  FROM p
),
df AS (SELECT ts_code, abs(c - v) / v * 100.0 AS d FROM rb)
SELECT ts_code, count(*) AS rows, max(d) AS max_diff_pct, avg(d) AS mean_diff_pct,
       count(*) FILTER (WHERE d > 0.01) AS rows_over
FROM df GROUP BY ts_code ORDER BY ts_code
"""
