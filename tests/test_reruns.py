"""Loads that run again, batches in any order, and reads by name."""

import datetime as dt
import tempfile

import pytest

from bourse.operators.asof import latest_snapshot_per_day
from bourse.plans import minute, news, reads
from bourse.plans.finance import FINANCE_WINDOW_REPLACE_SQL
from tests.oracle import duck

BARS = "order_book_id string, datetime timestamp_ntz, trade_date string, volume double, vendor_note string"
CALENDAR = "exchange string, cal_date string, is_open boolean"


def _lake() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_minute_load_twice_changes_nothing_and_reports_open_days_without_rows(spark):
    # made-up bars: one without an id, none on the open day between the two others
    bars = spark.createDataFrame([
        ("600001.XSHG", dt.datetime(2024, 1, 2, 9, 31), "20240102", 1.0, "a"),
        ("600001.XSHG", dt.datetime(2024, 1, 4, 9, 31), "20240103", 2.0, None),
        (None, dt.datetime(2024, 1, 4, 9, 32), "20240104", 3.0, None)], BARS)
    calendar = spark.createDataFrame([("SSE", f"2024010{day}", True) for day in (2, 3, 4)], CALENDAR)
    lake = _lake()
    for _ in range(2):
        run = minute.load_minute(spark, bars, calendar, lake)
        stored = minute.read_stored_minute(spark, run["table"])
        assert dict(stored.dtypes)["trade_date"] == "string"
        assert sorted((r.trade_date, r.volume, r.vendor_note) for r in stored.collect()) == [
            ("20240102", 1.0, "a"), ("20240104", 2.0, None)]
        assert spark.read.parquet(run["quarantine"]).count() == 1
        assert [tuple(r) for r in run["errors"].collect()] == [("20240103", "no rows")]
        ledger = spark.read.parquet(f"{lake}/_ledger")
        assert sorted((str(r.day), r.status) for r in ledger.collect()) == [
            ("20240102", "loaded"), ("20240103", "no_rows"), ("20240104", "loaded")]


def test_minute_day_without_rows_loads_once_they_arrive(spark):
    rows = [("600001.XSHG", dt.datetime(2024, 1, day, 9, 31), f"2024010{day}", 1.0, None) for day in (2, 3, 4)]
    calendar = spark.createDataFrame([("SSE", f"2024010{day}", True) for day in (2, 3, 4)], CALENDAR)
    lake = _lake()
    minute.load_minute(spark, spark.createDataFrame([rows[0], rows[2]], BARS), calendar, lake)
    run = minute.load_minute(spark, spark.createDataFrame(rows, BARS), calendar, lake)
    assert minute.read_stored_minute(spark, run["table"]).count() == 3
    assert run["errors"].count() == 0


def test_news_content_does_not_depend_on_batches(spark):
    # made-up fetches of one item: its content changes, then comes back without any
    fetches = [("old", 1), ("new", 3), (None, 5)]
    rows = [("major_news", "wire", "2024-01-02 09:00:00", None, "Title", content, None, dt.datetime(2024, 1, 2, hour))
            for content, hour in fetches]
    feed = spark.createDataFrame(rows, "api string, src string, pub_time string, datetime string, title string, "
                                       "content string, channels string, fetched_at timestamp_ntz")
    records = news.normalise(feed)
    whole = news.upsert_items(records).collect()
    assert whole[0].content == "new"
    late = records.where("content = 'new'")
    assert news.upsert_items(late, news.upsert_items(records.where("content is null or content = 'old'"))).collect() == whole
    assert news.upsert_items(records, news.upsert_items(records)).collect() == whole


def test_latest_snapshot_per_day(spark):
    snapshots = spark.createDataFrame([("i", "20240102"), ("i", "20240105"), ("j", "20240104")],
                                      "key string, trade_date string")
    days = spark.createDataFrame([("20240103",), ("20240105",), ("20240108",)], "trade_date string")
    found = latest_snapshot_per_day(snapshots, days, "key")
    assert sorted(tuple(r) for r in found.collect()) == [
        ("i", "20240103", "20240102"), ("i", "20240105", "20240105"), ("i", "20240108", "20240105"),
        ("j", "20240105", "20240104"), ("j", "20240108", "20240104")]
    assert latest_snapshot_per_day(snapshots, days.limit(0), "key").count() == 0


NOVEMBER = {"start_date": "20241101", "end_date": "20241130"}
NEWS_COUNT = """SELECT count(DISTINCT (src, time, CASE WHEN title IN ('', 'None') OR title IS NULL THEN left(content, 200) ELSE title END))
FROM (SELECT *, left(coalesce(CASE api WHEN 'news' THEN datetime ELSE pub_time END, '') || ':00', 19) AS time FROM news_feed)
WHERE api = '{}' AND time >= '2024-11-01' AND time < '2024-12-01'"""


@pytest.mark.parametrize("name, arguments, count", [
    ("daily", {}, "SELECT count(*) FROM daily_kline"),
    ("pro_bar", {"trade_date": "20240618"}, "SELECT count(*) FROM daily_kline WHERE trade_date = '20240618'"),
    ("pro_bar", {"adj": "hfq", "ts_code": "600001.SH"},
     "SELECT count(DISTINCT trade_date) FROM daily_kline WHERE ts_code = '600001.SH'"),
    ("stock_basic", {}, "SELECT count(*) FROM stock_basic WHERE list_status = 'L'"),
    ("income", {}, f"SELECT count(*) FROM ({FINANCE_WINDOW_REPLACE_SQL})"),
    ("income", {"period": "20230331"}, f"SELECT count(*) FROM ({FINANCE_WINDOW_REPLACE_SQL}) WHERE end_date = '20230331'"),
    ("news", NOVEMBER, NEWS_COUNT.format("news")), ("major_news", NOVEMBER, NEWS_COUNT.format("major_news"))])
def test_reads_by_name_return_every_stored_row(spark, sf001, name, arguments, count):
    found = reads.query_dispatch_job(spark, sf001, name, **arguments).count()
    assert found == duck(sf001, count).iloc[0, 0] and found


def test_fields_of_news_and_pools_by_name(spark, sf001):
    found = reads.query_dispatch_job(spark, sf001, "news", **NOVEMBER, fields="content,src", limit=3)
    assert found.columns == ["content", "src"] and found.count() == 3
    pools = reads.query_dispatch_job(spark, sf001, "universe", trade_date="20240618")
    assert {row[0] for row in pools.select("universe").distinct().collect()} > {"univ_trade_base", "univ_research_base"}


def test_unknown_name_raises(spark, sf001):
    with pytest.raises(ValueError, match="unknown query"):
        reads.query_dispatch_job(spark, sf001, "no_such_table")


def test_announcement_day_selects_rows(spark):
    spec = reads.SPECS["idx_anns"]
    # made-up announcements
    rows = spark.createDataFrame([("20240102", "a", "u", "s", "t"), ("20240103", "b", "u", "s", "t")], list(spec.columns))
    assert [r.title for r in reads.read_spec(rows, spec, ann_date="20240103").collect()] == ["b"]
