"""The stored news items: merged batch by batch, and found by their titles.

Items lie in folders by publication day. A batch only reads and rewrites the days that its records belong to. The title
index lists, for every three neighbouring characters of a title, the items that hold them; it is sorted by them, so a
search reads little more than the lists of its keyword.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.operators.select import and_all
from bourse.plans.news import MIN_KEYWORD, ascii_lower, normalise, revisions, upsert_items
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import read_landed

DAY = "pub_day"


def pub_day() -> Column:
    """The day of a record's or item's publication; part of what its id is made from."""
    return F.coalesce(F.regexp_replace(F.substring("pub_time", 1, 10), "-", ""), F.lit("none"))


def batch_counts(records: DataFrame, items: DataFrame) -> DataFrame:
    """One row: records of ``new`` items, records of items ``seen`` before, and changes of content (``revised``)."""
    known = items.select("news_id", F.lit(True).alias("known"))
    per_id = records.groupBy("news_id").count().join(known, "news_id", "left")
    before = items.where(F.col("content").isNotNull()).select(
        "news_id", "content", "content_hash", F.col("content_at").alias("fetched_at"))
    changes = revisions(records.select(*before.columns).unionByName(
        before.join(records.select("news_id").distinct(), "news_id", "left_semi")).distinct())
    return (per_id.select(F.col("known").isNull().cast("long").alias("new"),
                          (F.col("count") - F.col("known").isNull().cast("long")).alias("seen"), F.lit(0).alias("revised"))
            .unionByName(changes.select(F.lit(0).alias("new"), F.lit(0).alias("seen"), F.lit(1).alias("revised")))
            .agg(*[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in ("new", "seen", "revised")]))


def merge_batch(spark: SparkSession, records: DataFrame, path: str) -> dict[str, int]:
    """Merge normalised records into the items at ``path``; how many were new, seen before and revised.

    The counts are also stored under ``runs``. Applying a batch again leaves the items as they are.
    """
    work = fresh_dir(spark, "news-batch")
    records.withColumn(DAY, pub_day()).write.parquet(f"{work}/records")
    records = spark.read.parquet(f"{work}/records")
    days = [row[0] for row in records.select(DAY).distinct().collect()]
    known = read_items(spark, path)
    # one name per calendar day at most
    known = upsert_items(records.limit(0)) if known is None else known.where(F.col(DAY).isin(days)).drop(DAY)
    batch_counts(records, known).withColumn("merged_at", F.current_timestamp()).write.parquet(f"{work}/counts")
    upsert_items(records, known).withColumn(DAY, pub_day()).write.parquet(f"{work}/items")
    store.write_partitions(spark.read.parquet(f"{work}/items"), f"{path}/items", [DAY], large=True)
    _index_titles(spark.read.parquet(f"{work}/items"), f"{path}/titles")
    counts = spark.read.parquet(f"{work}/counts")
    counts.write.mode("append").parquet(f"{path}/runs")
    return counts.select("new", "seen", "revised").first().asDict()


def read_items(spark: SparkSession, path: str) -> DataFrame | None:
    """All stored items, or None before the first batch."""
    return store.read_open(spark, f"{path}/items", [DAY]) if store.exists(spark, f"{path}/items") else None


def _grams(text: Column) -> Column:
    places = F.sequence(F.lit(1), F.length(text) - (MIN_KEYWORD - 1))
    return F.array_distinct(F.transform(places, lambda place: F.substr(text, place, F.lit(MIN_KEYWORD))))


def _index_titles(items: DataFrame, path: str) -> None:
    """Rewrite the index of the items' days, sorted so that files can be read by a few of its keys."""
    title = ascii_lower(F.col("title"))
    entries = items.where(F.length("title") >= MIN_KEYWORD).select(DAY, F.explode(_grams(title)).alias("gram"), "news_id")
    # a day without titles still replaces what was there
    days = items.select(DAY, F.lit("").alias("gram"), F.lit(None).cast("string").alias("news_id")).distinct()
    (entries.unionByName(days).hint("rebalance", DAY).sortWithinPartitions(DAY, "gram").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(path))


def search_titles(spark: SparkSession, path: str, keyword: str, api: str | None = None, start_date: str | None = None,
                  end_date: str | None = None, src: str | None = None) -> DataFrame:
    """Stored items whose title holds ``keyword``, A-Z in either case, newest first.

    Only items in the lists of all of the keyword's three-character pieces are read and compared.
    """
    if len(keyword) < MIN_KEYWORD:
        raise ValueError(f"keyword must have at least {MIN_KEYWORD} characters")
    text = "".join(c.lower() if c.isascii() else c for c in keyword)
    pieces = sorted({text[k:k + MIN_KEYWORD] for k in range(len(text) - MIN_KEYWORD + 1)})
    span = and_all([None if start_date is None else F.col(DAY) >= start_date,
                    None if end_date is None else F.col(DAY) <= end_date, F.col(DAY) != "none"])
    lists = store.read_open(spark, f"{path}/titles", [DAY]).where(span & F.col("gram").isin(pieces))
    found = lists.groupBy(DAY, "news_id").agg(F.countDistinct("gram").alias("pieces")).where(F.col("pieces") == len(pieces))
    items = read_items(spark, path).where(span).join(found.select(DAY, "news_id"), [DAY, "news_id"], "left_semi")
    for name, value in (("api", api), ("src", src)):
        items = items if value is None else items.where(F.col(name) == value)
    return (items.where(ascii_lower(F.col("title")).contains(text)).drop(DAY)
            .orderBy(F.col("pub_time").desc_nulls_last(), "news_id"))


def news_title_search_job(spark: SparkSession, source_dir: str, keyword: str = "etf", **choice) -> DataFrame:
    """Store all landed news and look a keyword up in the title index; the items found, of any kind, source and day."""
    path = fresh_dir(spark, "news-store")
    merge_batch(spark, normalise(read_landed(spark, source_dir, "news_feed", catalog.NEWS_FEED)), path)
    return search_titles(spark, path, keyword, **choice).select("news_id", "api", "src", "pub_time", "title")


# Titled items that hold "etf" in any case.
NEWS_TITLE_SEARCH_SQL = """
WITH r AS (SELECT *, coalesce(CASE api WHEN 'major_news' THEN pub_time ELSE datetime END, '') AS t FROM news_feed),
n AS (SELECT api, src, CASE WHEN length(t) = 16 THEN t || ':00' ELSE t END AS pub_time, title FROM r
      WHERE title IS NOT NULL AND title NOT IN ('', 'None') AND t != '')
SELECT DISTINCT left(sha1(concat_ws('|', api, src, pub_time, title)), 16) AS news_id, api, src, pub_time, title
FROM n WHERE contains(translate(title, 'ETF', 'etf'), 'etf')
"""
