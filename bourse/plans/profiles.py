"""Stored daily profiles of large tables, and monthly and total figures from them alone.

A profile holds a day's row count, a mergeable sketch of its distinct codes, and the files that held the day. Figures of
any span are merged from profiles, so years of rows are read once. A later run reads only days whose files have changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import read_raw

# The code column of each profiled table.
PROFILED = {"daily_kline": "ts_code", "adj_factor": "ts_code", "daily_basic": "ts_code", "stk_limit": "ts_code",
            "stock_minute": "order_book_id"}
# 2^14 buckets keep a sketch's usual error below 1 %.
SKETCH_BITS = 14


def day_files(rows: DataFrame) -> DataFrame:
    """Per trade_date: the bytes of the files that hold its rows, and a ``version`` that changes with them."""
    per_file = rows.select("trade_date", "_metadata.file_path", "_metadata.file_size",
                           "_metadata.file_modification_time").distinct()
    return per_file.groupBy("trade_date").agg(
        F.sum("file_size").alias("bytes"),
        F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time")).alias("version"))


def update_profiles(rows: DataFrame, table: str, code: str, path: str) -> int:
    """Profile the days of a table that are new or changed since the last run; how many days were read.

    ``rows`` comes straight from files. A day that has vanished gets a profile without rows. Profiles are only added; the
    latest one of a day counts.
    """
    spark = rows.sparkSession
    found = day_files(rows)
    if store.exists(spark, path):
        known = latest_profiles(spark, path).where(F.col("table") == table).select(
            "trade_date", F.col("version").alias("known"))
        found = found.join(known, "trade_date", "full").where(~F.col("version").eqNullSafe(F.col("known"))).drop("known")
    todo_path = fresh_dir(spark, "profile-days")
    found.write.parquet(todo_path)
    todo = spark.read.parquet(todo_path)
    counted = rows.join(todo.select("trade_date"), "trade_date", "left_semi").groupBy("trade_date").agg(
        F.count("*").alias("rows"), F.hll_sketch_agg(code, F.lit(SKETCH_BITS)).alias("codes"))
    (todo.join(counted, "trade_date", "left").select(
        F.lit(table).alias("table"), "trade_date", F.coalesce("rows", F.lit(0)).alias("rows"), "codes", "bytes", "version",
        F.current_timestamp().alias("profiled_at")).write.mode("append").parquet(path))
    return todo.count()


def latest_profiles(spark: SparkSession, path: str) -> DataFrame:
    """The newest profile of every table and day."""
    own = F.struct("rows", "codes", "bytes", "version")
    return spark.read.parquet(path).groupBy("table", "trade_date").agg(
        F.max_by(own, "profiled_at").alias("own")).select("table", "trade_date", "own.*")


def table_profile(profiles: DataFrame) -> DataFrame:
    """Figures per table and month, and per table as month ``all``, from daily profiles.

    ``codes`` estimates the distinct codes and is usually less than 1 % off; ``exact_codes`` counts them.
    """
    months = profiles.where("rows > 0").withColumn(
        "month", F.explode(F.array(F.substring("trade_date", 1, 6), F.lit("all"))))
    return months.groupBy("table", "month").agg(
        F.sum("rows").alias("rows"), F.count("*").alias("days"), F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
        F.hll_sketch_estimate(F.hll_union_agg("codes")).cast("double").alias("codes"))


def exact_codes(rows: DataFrame, code: str) -> DataFrame:
    """The exact number of distinct codes per month and as month ``all``, from the rows themselves."""
    months = rows.select(code, F.explode(F.array(F.substring("trade_date", 1, 6), F.lit("all"))).alias("month"))
    return months.groupBy("month").agg(F.countDistinct(code).alias("codes"))


def table_profile_by_month_job(spark: SparkSession, source_dir: str, profile_dir: str | None = None) -> DataFrame:
    """Bring the daily profiles of five landed tables up to date (in a new store by default); their monthly figures."""
    path = profile_dir or fresh_dir(spark, "profiles")
    for table, code in PROFILED.items():
        update_profiles(read_raw(spark, source_dir, table), table, code, path)
    return table_profile(latest_profiles(spark, path))


# Monthly and total figures counted from the rows.
TABLE_PROFILE_BY_MONTH_SQL = """
WITH rows AS (
""" + " UNION ALL ".join(f"SELECT '{table}' AS \"table\", trade_date, {code} AS code FROM {table}"
                         for table, code in PROFILED.items()) + """
), months AS (SELECT *, unnest([substr(trade_date, 1, 6), 'all']) AS month FROM rows)
SELECT "table", month, count(*) AS rows, count(DISTINCT trade_date) AS days, min(trade_date) AS first_date,
       max(trade_date) AS last_date, count(DISTINCT code)::DOUBLE AS codes
FROM months GROUP BY ALL
"""
