"""Jobs cover every landed day and item, whatever its date."""

import pytest
from pyspark.sql import functions as F

from bourse.operators import calendar as cal
from bourse.plans import news, quality
from bourse.streaming import ingest


def test_news_stream_equals_batch_on_odd_rows(spark, odd):
    streamed, batch = ingest.news_stream_dedupe_job(spark, odd), news.news_item_upsert_job(spark, odd)
    assert streamed.count() == batch.count()
    assert streamed.select("news_id").exceptAll(batch.select("news_id")).count() == 0


def test_a_stored_null_flag_stays_null(spark):
    calendar = spark.createDataFrame([("SSE", "20240102", None), ("SSE", "20240103", False)],
                                     "exchange string, cal_date string, is_open boolean")
    dates = spark.createDataFrame([("20240102",), ("20240103",), ("20240104",)], "cal_date string")
    flags = {row["cal_date"]: row["is_open"] for row in cal.is_trading_day(calendar, dates).collect()}
    assert flags == {"20240102": None, "20240103": False, "20240104": True}


def test_summary_counts_rows_outside_the_expected_range(spark, sf0001):
    columns = [name for name in quality.quality_summary_job(spark, sf0001).columns if "row" in name]
    if not columns:
        pytest.fail("the summary must say how many rows it scanned")
    narrow = quality.quality_summary_job(spark, sf0001, "20240102", "20240131").agg(F.sum(columns[0])).first()[0]
    assert narrow == quality.quality_summary_job(spark, sf0001).agg(F.sum(columns[0])).first()[0]
