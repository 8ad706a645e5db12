"""Stored news: counts of merged batches, days left alone, and the title index against a scan."""

import datetime as dt

import pytest

from bourse.plans import news, news_store
from bourse.session import fresh_dir
from tests.oracle import assert_same, duck

FEED = ("api string, src string, fetched_at timestamp_ntz, win_start string, win_end string, pub_time string, "
        "datetime string, title string, content string, channels string")


def item(hour, day, title, content):
    # made-up flash news
    window = f"2024-05-{day:02d} 00:00:00"
    return ("news", "wire", dt.datetime(2024, 6, 1, hour), window, window, None, f"2024-05-{day:02d} 10:00:00", title, content,
            None)


def test_batches_are_counted_and_touch_only_their_days(spark):
    path = fresh_dir(spark, "news")

    def merge(*rows):
        return tuple(news_store.merge_batch(spark, news.normalise(spark.createDataFrame(rows, FEED)), path).values())

    def files():
        return {row[0] for row in news_store.read_items(spark, path).select("_metadata.file_path").distinct().collect()}

    first = item(1, 1, "An ETF", "old"), item(2, 1, "An ETF", "new"), item(1, 2, "Other", None)
    assert merge(*first) == (2, 1, 1)
    before = files()
    assert merge(item(3, 1, "An ETF", "newer"), item(3, 1, "An ETF", None), item(3, 3, "Third", "x")) == (2 - 1, 2, 1)
    assert len(files() & before) == 1
    whole = news_store.read_items(spark, path).orderBy("news_id").collect()
    assert merge(*first)[0] == 0
    assert news_store.read_items(spark, path).orderBy("news_id").collect() == whole
    assert [row["title"] for row in news_store.search_titles(spark, path, "n eTf").collect()] == ["An ETF"]
    assert news_store.search_titles(spark, path, "An ETF", start_date="20240502").count() == 0
    assert spark.read.parquet(f"{path}/runs").count() == 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_title_index_finds_what_a_scan_finds(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(news_store.news_title_search_job(spark, source), duck(source, news_store.NEWS_TITLE_SEARCH_SQL))


def test_archive_takes_each_fetch_once(spark):
    path, rows = fresh_dir(spark, "archive"), [item(1, 1, "a", "b"), item(1, 1, "a", "b")]
    for more, count in (([], 2), ([item(2, 1, "a", None)], 3), ([], 3)):
        news.archive_append(spark.createDataFrame(rows + more, FEED), path)
        assert news.archive_read(spark, path).count() == count
