"""Quality runs over all targets, against the runs of single tables and small cases."""

import json

from pyspark.sql import functions as F

from bourse.operators import calendar as cal
from bourse.plans import quality, quality_run

BAR = ("ts_code string, trade_date string, open double, high double, low double, close double, pre_close double, "
       "pct_chg double, vol double, amount double")
CALENDAR = "exchange string, cal_date string, is_open boolean"


def counts(df, *tables):
    return sorted(((row["table"], row["date"] or "", row["rule"], row["severity"], row["count"]) for row in df.collect()
                   if not tables or row["table"] in tables))


def test_stock_rows_equal_the_stock_run(spark, sf001):
    everything = quality_run.quality_run_all_job(spark, sf001)
    stock = counts(everything, "daily_kline", "adj_factor")
    assert stock == counts(quality.quality_run_full_job(spark, sf001)) and stock
    tables = {row[0] for row in everything.select("table").distinct().collect()}
    assert tables <= {target.table for target in quality_run.TARGETS} and len(tables) > 4
    assert counts(quality_run.quality_run_all_job(spark, sf001, market="etf")) == counts(everything, "fund_daily", "fund_adj")


def test_jumps_missing_days_and_absent_tables(spark, tmp_path):
    def bar(code, day, close):
        return code, day, close, close, close, close, None, None, 1.0, 1.0

    bars = spark.createDataFrame([bar("1.SH", "20240102", 10.0), bar("1.SH", "20240103", 14.0), bar("1.SH", "20240105", 22.0)],
                                 BAR)
    factors = bars.select("ts_code", "trade_date", F.lit(1.0).alias("adj_factor"))
    calendar = spark.createDataFrame([("SSE", f"2024010{k}", k != 1) for k in range(1, 6)], CALENDAR)
    tables = {target.table: bars.limit(0) for target in quality_run.TARGETS} | {"fund_daily": bars, "fund_adj": factors}
    found = {}
    for name, choice in {"etf": {"market": "etf"}, "index": {"table": "index_daily"}}.items():
        report = quality_run.run_quality(spark, tables, calendar, f"{tmp_path}/{name}", "20240101", "20240105", **choice)
        found[name] = counts(spark.read.parquet(f"{tmp_path}/{name}/findings"))
        assert report["status"] == ("passed" if name == "etf" else "failed")
        stored = json.loads(spark.read.text(f"{tmp_path}/{name}/metadata_json").first()[0])
        assert stored == report
    assert found["etf"] == [
        ("fund_adj", "20240104", "missing_partition", "warn", 1), ("fund_adj", "20240105", "adjusted_return_jump", "warn", 1),
        ("fund_daily", "20240104", "missing_partition", "warn", 1)]
    assert found["index"] == [("index_daily", "", "table_directory_exists", "fail", 1)]


def test_without_a_calendar_every_day_is_expected(spark):
    calendar = spark.createDataFrame([("SHFE", "20240102", True)], CALENDAR)
    days = {market: cal.market_trading_dates(calendar, market, "20240101", "20240107").count()
            for market in ("stock", "futures", "option")}
    assert days == {"stock": 7, "futures": 1, "option": 1}


def test_stored_files_without_rows_or_too_small(spark, tmp_path):
    rows = spark.createDataFrame([(f"{k:06d}.SH", float(k)) for k in range(2000)], "ts_code string, close double").coalesce(1)
    rows.write.parquet(f"{tmp_path}/bars/trade_date=20240102")
    rows.limit(0).write.parquet(f"{tmp_path}/bars/trade_date=20240103")
    found = counts(quality_run.stored_file_findings(spark, f"{tmp_path}/bars", "daily_kline"))
    assert found == [("daily_kline", "20240103", "empty_partition", "warn", 1),
                     ("daily_kline", "20240103", "small_file", "fail", 1)]
