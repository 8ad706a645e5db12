"""The timed daily run: load new open days of every daily table, build pools for new days, check, report.

Each step is one of the incremental jobs, so a second run on the same input
writes nothing new; findings never stop the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.plans import loads, quality, universe
from bourse.plans.calendar import upsert_calendar
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import read_landed, read_raw

TRADING_DAY_TABLES = ("adj_factor", "daily_basic", "stk_limit")


def load_trading_days(spark: SparkSession, rows: DataFrame, table: str, calendar: DataFrame, lake_dir: str,
                      today: str) -> None:
    """Write each SSE open day up to ``today`` not yet in the ledger, rows as landed."""
    days = calendar.where((F.col("exchange") == "SSE") & F.col("is_open") & (F.col("cal_date") <= today)).select(
        F.col("cal_date").alias("trade_date"))
    todo = rows.join(F.broadcast(days), "trade_date", "left_semi").join(
        loads.loaded_days(spark, lake_dir, table), "trade_date", "left_anti").persist()
    store.write_partitions(todo, f"{lake_dir}/{table}", ["trade_date"])
    store.append_ledger(spark, f"{lake_dir}/_ledger", todo.groupBy("trade_date").count().select(
        F.lit(table).alias("table_name"), F.col("trade_date").alias("day"), F.col("count").alias("n_rows"),
        F.lit("loaded").alias("status")))
    todo.unpersist()


def daily_refresh(spark: SparkSession, source_dir: str, lake_dir: str, today: str = "20241231",
                  pool_start: str | None = None) -> DataFrame:
    """Run every step and return the report: one row per table or step with days, last day and status."""
    calendar = upsert_calendar(spark, read_landed(spark, source_dir, "trade_cal"), lake_dir).select(
        *catalog.columns(catalog.TRADE_CAL))
    calendar = calendar.persist()
    loads.load_daily_bars(spark, read_landed(spark, source_dir, "daily_kline"), calendar, lake_dir, today)
    for table in TRADING_DAY_TABLES:
        load_trading_days(spark, read_landed(spark, source_dir, table), table, calendar, lake_dir, today)
    first = read_landed(spark, source_dir, "daily_kline").agg(F.min("trade_date")).first()[0]
    loads.load_natural_days(spark, read_landed(spark, source_dir, "stock_st"), "stock_st", lake_dir, first, today)
    suspend = read_landed(spark, source_dir, "suspend_d").where(F.col("suspend_type") == "S")
    loads.load_natural_days(spark, suspend, "suspend_d", lake_dir, first, today)
    loads.load_index_weights(spark, read_landed(spark, source_dir, "index_weight"), lake_dir)
    loads.refresh_stock_list(spark, read_raw(spark, source_dir, "stock_basic"), lake_dir)
    src = universe.Sources(spark, source_dir)
    first_complete, latest_complete = universe.require_complete_dates(src)
    end = min(latest_complete, today)
    run = universe.build_pools(spark, src, lake_dir, pool_start or first_complete, end)
    bars = loads.read_daily_bars(spark, f"{lake_dir}/daily_kline")
    newest = bars.agg(F.max("trade_date")).first()[0]
    factors = store.read_table(spark, f"{lake_dir}/adj_factor", catalog.ADJ_FACTOR)
    findings = quality.daily_run_findings(bars, factors, calendar, newest)
    report_dir = f"{lake_dir}/_reports/{newest}"
    meta = quality.write_report(spark, findings, quality.summary(findings, {
        "daily_kline": bars.where(F.col("trade_date") == newest),
        "adj_factor": factors.where(F.col("trade_date") == newest)}), report_dir,
        {"mode": "daily", "date": newest})
    led = store.latest_ledger(store.read_ledger(spark, f"{lake_dir}/_ledger"))
    per_table = led.where(~F.col("table_name").startswith("index_weight/") & (F.col("table_name") != "trade_cal")) \
        .groupBy("table_name").agg(F.countDistinct("day").alias("days"), F.max("day").alias("last_day"))
    per_table = per_table.select("table_name", F.col("days").cast("long"), "last_day",
                                 F.lit("loaded").alias("status"))
    extra = spark.createDataFrame(
        [("quality", int(meta["findings"]), newest, meta["status"]),
         ("universe_build", len(run["built"]), run["end_date"], "built")],
        "table_name string, days long, last_day string, status string")
    calendar.unpersist()
    return per_table.unionByName(extra)


def scheduled_daily_refresh_job(spark: SparkSession, source_dir: str, today: str = "20241231") -> DataFrame:
    """One timed daily run into a fresh lake, with pools from the first day that all sources cover; the run report."""
    return daily_refresh(spark, source_dir, fresh_dir(spark, "daily-refresh"), today)
