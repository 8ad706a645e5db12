"""Statement stores on fetches made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from bourse.plans import finance, loads, minute, news, reads
from bourse.session import fresh_dir

FETCH = "api string, ts_code string, win_start string, win_end string, fetched_at timestamp_ntz, error string"
ROW = "api string, ts_code string, win_start string, win_end string, fetched_at timestamp_ntz, ann_date string, " \
      "end_date string, figure double"


def at(hour):
    return dt.datetime(2024, 6, 1, hour)


def fetch(code, start, end, hour, error=None):
    return ("forecast", code, start, end, at(hour), error)


def row(f, ann_date, figure):
    return (*f[:5], ann_date, "20231231", figure)


def stored(spark, path):
    return sorted((r.ts_code, r.ann_date, r.figure) for r in finance.read_store(spark, path).collect())


def test_fetches_replace_delete_and_reapply(spark):
    code = "600001.SH"
    full = fetch(code, "20000101", "20231231", 1)
    again = fetch(code, "20230101", "20230630", 2)
    empty = fetch(code, "20230701", "20231231", 3)
    failed = fetch(code, "20000101", "20231231", 4, "timeout")
    outside = fetch(code, "20240101", "20240131", 5)
    bad_code = fetch("60001.SH", "20000101", "20231231", 6)
    rows = spark.createDataFrame([
        row(full, "20220401", 1.0), row(full, "20230401", 2.0), row(full, "20230801", 3.0), row(again, "20230402", 4.0),
        row(again, "20230402", 4.0), row(outside, "20240201", 5.0), row(bad_code, "20230401", 6.0)], ROW)
    fetches = spark.createDataFrame([full, again, empty, failed, outside, bad_code], FETCH)
    expected = [(code, "20220401", 1.0), (code, "20230402", 4.0), (code, "20230402", 4.0)]
    whole = fresh_dir(spark, "store")
    finance.refresh_store(spark, rows, fetches, whole)
    assert stored(spark, whole) == expected
    assert {r.reason for r in finance.read_rejected(spark, whole).collect()} == {
        "fetch failed: timeout", "date null or outside window", "malformed ts_code"}
    assert sorted(r.figure for r in spark.read.parquet(f"{whole}/rejected").collect()) == [5.0, 6.0]
    # applied in parts, the later fetches first, and then all of them once more
    parts = fresh_dir(spark, "store")
    early = F.col("fetched_at") < F.lit(at(2))
    finance.refresh_store(spark, rows.where(~early), fetches.where(~early), parts)
    finance.refresh_store(spark, rows.where(early), fetches.where(early), parts)
    assert stored(spark, parts) == expected
    finance.refresh_store(spark, rows, fetches, parts)
    assert stored(spark, parts) == expected


def test_a_fetch_rewrites_only_the_part_of_its_stock(spark):
    path = fresh_dir(spark, "store")
    first = [fetch(f"{code}.SH", "20000101", "20231231", 1) for code in range(600001, 600030)]

    def files():
        return {row[0] for row in spark.read.parquet(f"{path}/rows").select("_metadata.file_path").distinct().collect()}

    finance.refresh_store(spark, spark.createDataFrame([row(f, "20220401", 1.0) for f in first], ROW),
                          spark.createDataFrame(first, FETCH), path)
    before, empty = files(), spark.createDataFrame([fetch("600001.SH", "20220101", "20231231", 2)], FETCH)
    finance.refresh_store(spark, spark.createDataFrame([], ROW), empty, path)
    after = files()
    assert len(before - after) == 1 and len(after - before) == 1
    assert len(stored(spark, path)) == 28
    finance.refresh_store(spark, spark.createDataFrame([], ROW), empty, path)
    assert files() == after


def test_cursor_moves_over_contiguous_fetches_only(spark):
    judged = spark.createDataFrame([
        ("A", "20000101", "20230131", at(1), True), ("A", "20230301", "20230331", at(2), True),
        ("A", "20230201", "20230228", at(3), True), ("A", "20230301", "20230401", at(4), False),
        ("B", "20010101", "20230131", at(1), True)],
        "ts_code string, win_start string, win_end string, fetched_at timestamp_ntz, accepted boolean")
    assert {tuple(r) for r in finance.resume_cursors(judged).collect()} == {
        ("A", "20230228", "20230301"), ("B", None, "20000101")}


def test_capped_news_windows_are_halved_down_to_a_minute(spark):
    def log(*windows):
        return news.fetch_log(spark.createDataFrame(
            [("news", "wire", s, e, at(1)) for s, e, n in windows for _ in range(n)],
            "api string, src string, win_start string, win_end string, fetched_at timestamp_ntz"), {"news": 3})

    day = ("2024-05-01 00:00:00", "2024-05-01 23:59:59", 3)
    halves = {(r.win_start, r.win_end) for r in news.windows_to_fetch(log(day)).collect()}
    assert halves == {("2024-05-01 00:00:00", "2024-05-01 11:59:59"), ("2024-05-01 12:00:00", "2024-05-01 23:59:59")}
    fetched = log(day, *[(s, e, 1) for s, e in halves])
    assert news.windows_to_fetch(fetched).count() == 0
    assert news.days_done(log(day), "20240601").count() == 0
    assert news.days_done(fetched, "20240601").count() == 1 and news.days_done(fetched, "20240501").count() == 0
    assert news.windows_to_fetch(log(("2024-05-01 00:00:00", "2024-05-01 00:00:59", 3))).count() == 0


def test_finished_news_days_are_skipped(spark):
    feed = spark.createDataFrame([("news", "wire", "2024-05-01 00:00:00", "2024-05-01 23:59:59", at(1))],
                                 "api string, src string, win_start string, win_end string, fetched_at timestamp_ntz")
    path = fresh_dir(spark, "marks")
    for refresh, marks in ((False, 1), (False, 1), (True, 2)):
        assert news.mark_days_done(spark, feed, path, "20240601", refresh).count() == 1
        assert spark.read.parquet(path).count() == marks


def test_weekly_load_takes_each_week_once(spark):
    rows = spark.createDataFrame([("DCE", "20241213"), ("DCE", "20240930"), ("SHFE", "20241210")],
                                 "exchange string, week_date string")
    lake = fresh_dir(spark, "weekly")
    for _ in range(2):
        loads.load_weekly(spark, rows, lake)
        stored_rows = spark.read.parquet(f"{lake}/fut_weekly_detail")
        assert {(str(r.monday), r.exchange) for r in stored_rows.collect()} == {
            ("20241209", "DCE"), ("20241209", "SHFE"), ("20240930", "DCE")}
    assert spark.read.parquet(f"{lake}/_ledger").count() == 2


def test_every_table_of_a_group_reads_by_name(spark, sf0001):
    groups = [(reads.etf_table_reads_job, reads.ETF_TABLES), (reads.futures_table_reads_job, reads.FUTURES_TABLES),
              (reads.option_table_reads_job, reads.OPTION_TABLES), (reads.index_table_reads_job, reads.INDEX_TABLES)]
    for job, tables in groups:
        counts = {r.table_name: r["count"] for r in job(spark, sf0001).groupBy("table_name").count().collect()}
        assert set(counts) == set(tables)
        for table in tables:
            spec = reads.SPECS[reads.ALIASES.get(table, table)]
            dates = {"start_date": reads.FIRST_DAY} if spec.date_column else {}
            read = job(spark, sf0001, table, **dates)
            assert tuple(read.columns) == spec.columns and read.count() == counts[table]


def test_instrument_and_trade_reads(spark, sf0001):
    every = minute.minute_instrument_read_job(spark, sf0001)
    assert every.where("type = 'ETF'").count() == minute.minute_instrument_read_job(spark, sf0001, "ETF").count() > 0
    trades = [r.ann_date for r in reads.holder_trade_read_job(spark, sf0001, trade_type="IN").collect()]
    assert trades and trades == sorted(trades, reverse=True)
    members = reads.industry_member_latest_job(spark, sf0001)
    assert members.groupBy("system", "ts_code", "l3_code", "in_date").count().where("count > 1").count() == 0
