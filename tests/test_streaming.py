import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from bourse import catalog
from bourse.plans import loads, news, quality
from bourse.plans.calendar import merged_calendar
from bourse.sources.landed import read_landed
from bourse.streaming import ingest, monitor
from tests.oracle import assert_same


def _split(df, folder, key, parts):
    """Write ``df`` as several files under ``folder``, one per bucket of ``key``, in a scrambled order."""
    buckets = df.withColumn("_b", F.pmod(F.xxhash64(key), F.lit(parts)))
    for b in reversed(range(parts)):
        buckets.where(F.col("_b") == b).drop("_b").coalesce(1).write.mode("overwrite").parquet(f"{folder}/f{b}")


def test_daily_stream_equals_batch_and_restart_changes_nothing(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landed = read_landed(spark, sf001, "daily_kline")
    _split(landed, f"{work}/landed", "fetched_at", 4)
    cal = merged_calendar(spark, sf001)
    path = ingest.stream_daily_bars(spark, f"{work}/landed/*", cal, f"{work}/lake", f"{work}/ck", max_files=1)
    batch = loads.read_daily_bars(spark, loads.load_daily_bars(spark, landed, cal, f"{work}/batch"))
    assert_same(loads.read_daily_bars(spark, path), batch.toPandas())
    ingest.stream_daily_bars(spark, f"{work}/landed/*", cal, f"{work}/lake", f"{work}/ck", max_files=1)
    assert_same(loads.read_daily_bars(spark, path), batch.toPandas())


def test_load_then_check_equals_batch_findings(spark, sf001):
    out = ingest.load_then_check_stream_job(spark, sf001).select("table", "date", "severity", "rule", "count")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = loads.load_daily_bars(spark, read_landed(spark, sf001, "daily_kline"), merged_calendar(spark, sf001), work)
    expected = quality.bar_findings(loads.read_daily_bars(spark, path)).select("table", "date", "severity", "rule",
                                                                                "count")
    assert_same(out, expected.toPandas())


def test_news_stream_equals_batch(spark, sf001):
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    feed = read_landed(spark, sf001, "news_feed")
    _split(feed, f"{work}/landed", "fetched_at", 3)
    ingest.stream_news(spark, f"{work}/landed/*", f"{work}/lake", f"{work}/ck", max_files=1)
    got = spark.read.parquet(f"{work}/lake/news_item").select(*news.ITEM_COLUMNS)
    assert_same(got, news.upsert_items(news.normalise(feed)).select(*news.ITEM_COLUMNS).toPandas())
    revs = spark.read.parquet(f"{work}/lake/news_revision").select("news_id", "content", "content_hash", "replaced_at")
    assert_same(revs, news.revisions(news.normalise(feed)).toPandas())


def test_return_monitor_equals_batch_jumps(spark, sf001):
    got = monitor.return_monitor_stream_job(spark, sf001)
    expected = quality.adjusted_return_jumps_job(spark, sf001)
    assert_same(got, expected.toPandas())


def test_minute_stream_equals_batch(spark, sf001):
    from bourse.plans import minute

    got = ingest.minute_stream_ingest_job(spark, sf001)
    assert_same(got, minute.minute_bar_load_job(spark, sf001).toPandas())
