"""News: normalised records, the de-duplicated item table, revisions, search and the raw archive.

Every landed fetch row becomes a record with a stable id (a SHA-1 prefix of
api, source, time and title). The item table is one aggregate per id, so the
result does not depend on batching or arrival order: first-seen fields by
the earliest fetch, content by the latest non-null fetch. Revisions come from
a window per id in ``fetched_at`` order. A hot source shares no key with the
rest; ids are spread evenly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.flags import blank_to_null
from bourse.operators.dedupe import latest_by_key
from bourse.operators.select import check_paging, parse_fields
from bourse.session import fresh_dir
from bourse.sources.landed import read_landed
from bourse.sources.store import exists

ITEM_COLUMNS = ["news_id", "api", "src", "pub_time", "title", "content", "channels", "content_hash",
                "first_seen_at", "last_seen_at"]
RECORD_COLUMNS = ["news_id", "api", "src", "pub_time", "title", "content", "channels", "content_hash", "fetched_at"]
ROW_CAPS = {"major_news": 400, "news": 1500}  # rows per request before the vendor truncates
WINDOW = ["api", "src", "win_start", "win_end"]
MIN_KEYWORD = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: Column) -> Column:
    """Lower-case ASCII letters only; other characters are left as they are."""
    return F.translate(c, UPPER, LOWER)


def news_time(api: Column, pub_time: Column, dt: Column) -> Column:
    t = F.when(api == "major_news", pub_time).otherwise(dt)
    return F.when(F.length(t) == 16, F.concat(t, F.lit(":00"))).otherwise(t)


def news_id(api: Column, src: Column, pub_time: Column, title: Column, content: Column) -> Column:
    """First 16 hex digits of SHA-1 over ``api|src|time|key``; key is the title, else 200 content characters."""
    key = F.when(title != "", title).otherwise(F.coalesce(F.substring(content, 1, 200), F.lit("")))
    text = F.concat_ws("|", api, src, F.coalesce(pub_time, F.lit("")), key)
    return F.substring(F.sha1(F.encode(text, "UTF-8")), 1, 16)


def normalise(feed: DataFrame) -> DataFrame:
    """One record per landed row: time, cleaned text, id and content hash."""
    t = news_time(F.col("api"), F.col("pub_time"), F.col("datetime"))
    title = F.coalesce(blank_to_null("title"), F.lit(""))
    content = blank_to_null("content")
    rec = feed.select("api", "src", t.alias("pub_time"), title.alias("title"), content.alias("content"),
                      blank_to_null("channels").alias("channels"), "fetched_at")
    rec = rec.withColumn("news_id", news_id(F.col("api"), F.col("src"), F.col("pub_time"), F.col("title"),
                                            F.col("content")))
    rec = rec.withColumn("content_hash", F.when(F.col("content").isNotNull(), F.sha1(F.encode("content", "UTF-8"))))
    return rec.select(*RECORD_COLUMNS)


def upsert_items(records: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """The item table: one row per id, first-seen fields, latest non-null content and channels.

    ``existing`` items (from an earlier run) merge in with the times at which their
    content and channels were fetched, so neither batching nor arrival order matters
    and applying the same rows again changes nothing.
    """
    fetched = F.col("fetched_at")
    rows = records.select("news_id", "api", "src", "pub_time", "title", "content", "channels", fetched.alias("_first"),
                          fetched.alias("_last"), fetched.alias("content_at"), fetched.alias("channels_at"))
    if existing is not None:
        rows = existing.select("news_id", "api", "src", "pub_time", "title", "content", "channels",
                               F.col("first_seen_at").alias("_first"), F.col("last_seen_at").alias("_last"),
                               "content_at", "channels_at").unionByName(rows)
    first = F.min(F.struct("_first", "api", "src", "pub_time", "title"))
    last_content = F.max(F.when(F.col("content").isNotNull(), F.struct("content_at", "content")))
    last_channels = F.max(F.when(F.col("channels").isNotNull(), F.struct("channels_at", "channels")))
    items = rows.groupBy("news_id").agg(first.alias("f"), last_content.alias("c"), last_channels.alias("h"),
                                        F.min("_first").alias("first_seen_at"), F.max("_last").alias("last_seen_at"))
    return items.select(
        "news_id", "f.api", "f.src", "f.pub_time", "f.title", F.col("c.content").alias("content"),
        F.col("h.channels").alias("channels"),
        F.when(F.col("c.content").isNotNull(), F.sha1(F.encode("c.content", "UTF-8"))).alias("content_hash"),
        "first_seen_at", "last_seen_at", F.col("c.content_at").alias("content_at"),
        F.col("h.channels_at").alias("channels_at"),
    )


def revisions(records: DataFrame) -> DataFrame:
    """Replaced contents: when a non-null hash differs from the last non-null hash seen before it."""
    w = Window.partitionBy("news_id").orderBy("fetched_at", "content_hash").rowsBetween(
        Window.unboundedPreceding, -1)
    rec = records.select("news_id", "content", "content_hash", "fetched_at")
    prev = F.last(F.when(F.col("content_hash").isNotNull(), F.struct("content", "content_hash")),
                  ignorenulls=True).over(w)
    rec = rec.withColumn("_p", prev)
    changed = (F.col("content_hash").isNotNull() & F.col("_p").isNotNull()
               & (F.col("content_hash") != F.col("_p.content_hash")))
    return rec.where(changed).select("news_id", F.col("_p.content").alias("content"),
                                     F.col("_p.content_hash").alias("content_hash"),
                                     F.col("fetched_at").alias("replaced_at"))


def search(records: DataFrame, api: str, start_date: str, end_date: str, src=None, keyword=None) -> DataFrame:
    """Items of ``api`` published between the two days (inclusive), optional source and title keyword.

    Source, time and title belong to an item's id, so records are filtered before they are merged into items.
    """
    if not start_date or not end_date:
        raise ValueError("start_date and end_date are required")
    if keyword is not None and len(keyword) < MIN_KEYWORD:
        raise ValueError(f"keyword must have at least {MIN_KEYWORD} characters")
    lo = f"{start_date[:4]}-{start_date[4:6]}-{start_date[6:]} 00:00:00"
    hi = f"{end_date[:4]}-{end_date[4:6]}-{end_date[6:]} 23:59:59"
    df = records.where((F.col("api") == api) & (F.col("pub_time") >= lo) & (F.col("pub_time") <= hi))
    if src is not None:
        df = df.where(F.col("src") == src)
    if keyword is not None:
        df = df.where(F.col("title") != "").where(ascii_lower(F.col("title")).contains(ascii_lower(F.lit(keyword))))
    return upsert_items(df).orderBy(F.col("pub_time").desc_nulls_last(), F.col("news_id"))


# What a read of each kind of news returns, the content of long items only on request.
READ_COLUMNS = {"news": ["datetime", "title", "content", "src", "news_id"],
                "major_news": ["title", "pub_time", "src", "news_id"]}


def news_read(records: DataFrame, api: str, start_date: str, end_date: str, src=None, keyword=None, fields=None,
              offset=None, limit=None) -> DataFrame:
    """Items of one kind published in a range, newest first; ``fields`` picks any columns of an item."""
    check_paging(offset, limit)
    found = search(records, api, start_date, end_date, src, keyword).withColumn("datetime", F.col("pub_time"))
    if offset:
        found = found.offset(int(offset))
    if limit is not None:
        found = found.limit(int(limit))
    return found.select(*(parse_fields(fields, found.columns) if fields else READ_COLUMNS[api]))


def archive_append(feed: DataFrame, path: str) -> None:
    """Append landed rows as gzip JSON lines under ``api``, ``src`` and ``day`` (the window start's date).

    Fetches that the archive has are left out, so a rerun appends nothing.
    """
    if exists(feed.sparkSession, path):
        fetch = [*WINDOW, "fetched_at"]
        feed = feed.join(archive_read(feed.sparkSession, path).select(*fetch).distinct(), fetch, "left_anti")
    day = F.date_format(F.to_timestamp("win_start", "yyyy-MM-dd HH:mm:ss"), "yyyyMMdd")
    time = F.when(F.col("api") == "major_news", F.col("pub_time")).otherwise(F.col("datetime"))
    env = feed.select(
        "api", "src", day.alias("day"), F.date_format("fetched_at", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("fetched_at"),
        "win_start", "win_end",
        F.struct(time.alias("time"), "title", "content", "channels").alias("row"),
    )
    (env.write.mode("append").option("compression", "gzip").option("ignoreNullFields", "false")
     .partitionBy("api", "src", "day").json(path))


ARCHIVE_SCHEMA = "fetched_at string, win_start string, win_end string, " \
                 "row struct<time: string, title: string, content: string, channels: string>, " \
                 "api string, src string, day string"


def archive_read(spark: SparkSession, path: str) -> DataFrame:
    """Replay the archive as landed rows."""
    df = spark.read.schema(ARCHIVE_SCHEMA).option("basePath", path).json(path)
    return df.select("api", "src", "day", F.to_timestamp_ntz("fetched_at").alias("fetched_at"), "win_start", "win_end",
                     F.col("row.time").alias("time"), F.col("row.title").alias("title"),
                     F.col("row.content").alias("content"), F.col("row.channels").alias("channels"))


def fetch_log(feed: DataFrame, caps: dict[str, int] = ROW_CAPS) -> DataFrame:
    """One row per requested window, with its day, its largest row count and whether it hit the vendor's cap."""
    cap = F.create_map(*[F.lit(x) for pair in caps.items() for x in pair])
    fetches = feed.groupBy(*WINDOW, "fetched_at").agg(F.count(F.lit(1)).alias("n_rows"))
    log = fetches.groupBy(*WINDOW).agg(F.max("n_rows").alias("n_rows"), F.max("fetched_at").alias("fetched_at"))
    return log.select(*WINDOW, F.regexp_replace(F.substring("win_start", 1, 10), "-", "").alias("day"), "n_rows",
                      "fetched_at", (F.col("n_rows") >= cap[F.col("api")]).alias("capped"))


def windows_to_fetch(log: DataFrame) -> DataFrame:
    """Halves of capped windows that nobody has fetched yet.

    Once these have landed, the next call halves those that hit the cap again. Windows of a minute or less can't be
    halved; they stay as they are. Nothing to fetch means that every row that can be had is there.
    """
    start, end = (F.unix_timestamp(c, "yyyy-MM-dd HH:mm:ss") for c in ("win_start", "win_end"))
    middle = F.floor((start + end + 1) / 2)
    halves = log.where("capped").where(end - start + 1 > 60).select("api", "src", "day", F.explode(F.array(
        F.struct(F.col("win_start"), F.from_unixtime(middle - 1).alias("win_end")),
        F.struct(F.from_unixtime(middle).alias("win_start"), F.col("win_end")))).alias("half"))
    return halves.select("api", "src", "day", "half.*").join(log, WINDOW, "left_anti")


def days_done(log: DataFrame, today: str) -> DataFrame:
    """Days before ``today`` of which no window is left to fetch, per source."""
    per_day = log.groupBy("api", "src", "day").agg(F.sum("n_rows").alias("n_rows"),
                                                   F.max("fetched_at").alias("finished_at"))
    return per_day.where(F.col("day") < today).join(windows_to_fetch(log), ["api", "src", "day"], "left_anti")


def mark_days_done(spark: SparkSession, feed: DataFrame, path: str, today: str, refresh: bool = False) -> DataFrame:
    """Add the finished days of a feed to the marks at ``path``, skipping marked days unless refreshed; all marks."""
    log = fetch_log(feed)
    if exists(spark, path) and not refresh:
        log = log.join(spark.read.parquet(path), ["api", "src", "day"], "left_anti")
    days_done(log, today).write.mode("append").parquet(path)
    return latest_by_key(spark.read.parquet(path), ["api", "src", "day"], "finished_at")


def stock_mentions(items: DataFrame, stocks: DataFrame) -> DataFrame:
    """Per stock and day, the items whose title or content holds the stock's six-digit code as a number of its own."""
    text = F.concat_ws(" ", "title", "content")
    codes = F.array_distinct(F.regexp_extract_all(text, F.lit("(?<![0-9])[0-9]{6}(?![0-9])"), F.lit(0)))
    named = items.where(F.col("pub_time").isNotNull()).select(
        "api", "src", F.regexp_replace(F.substring("pub_time", 1, 10), "-", "").alias("day"),
        F.explode(codes).alias("symbol"))
    return named.join(stocks.select("ts_code", "symbol").distinct(), "symbol").groupBy("ts_code", "day").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(F.col("api") == "major_news").alias("major_items"),
        F.countDistinct("src").alias("sources"))


# ---- jobs over the landed tables -------------------------------------------------------------


def news_id_normalise_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Normalised records of every landed news row."""
    return normalise(read_landed(spark, source_dir, "news_feed"))


def news_item_upsert_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all landed fetches into a fresh store of items by publication day, with its counts; the stored items."""
    from bourse.plans.news_store import merge_batch, read_items

    path = fresh_dir(spark, "news-items")
    merge_batch(spark, normalise(read_landed(spark, source_dir, "news_feed")), path)
    return read_items(spark, path).select(*ITEM_COLUMNS)


def news_revision_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append every content revision of every item to a fresh revision table; the stored rows."""
    path = fresh_dir(spark, "news-revisions")
    revisions(normalise(read_landed(spark, source_dir, "news_feed"))).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def news_flash_search_job(spark: SparkSession, source_dir: str, start_date: str = "20241101",
                          end_date: str = "20241130", src=None, keyword="etf") -> DataFrame:
    """Flash items of November 2024 whose title holds 'etf', newest first."""
    records = normalise(read_landed(spark, source_dir, "news_feed"))
    return search(records, "news", start_date, end_date, src, keyword).select(
        F.col("pub_time").alias("datetime"), "title", "content", "src", "news_id")


def major_news_search_job(spark: SparkSession, source_dir: str, start_date: str = "20241008",
                          end_date: str = "20241231", src="tickerwire", keyword="ETF") -> DataFrame:
    """Long-form items from one source whose title holds 'ETF', newest first, without content."""
    records = normalise(read_landed(spark, source_dir, "news_feed"))
    return search(records, "major_news", start_date, end_date, src, keyword).select("title", "pub_time", "src", "news_id")


def news_raw_archive_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append all landed rows to a fresh archive and replay it."""
    path = fresh_dir(spark, "news-archive")
    archive_append(read_landed(spark, source_dir, "news_feed", catalog.NEWS_FEED), path)
    return archive_read(spark, path)


def news_day_done_job(spark: SparkSession, source_dir: str, today: str = "20250101") -> DataFrame:
    """Mark the source-days before ``today`` that are fetched to the end; the marks."""
    return mark_days_done(spark, read_landed(spark, source_dir, "news_feed"), fresh_dir(spark, "news-days"), today)


def news_window_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Halves of capped fetch windows that are still to be fetched."""
    return windows_to_fetch(fetch_log(read_landed(spark, source_dir, "news_feed")))


def news_stock_mentions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many items and sources name each stock on each day."""
    items = upsert_items(normalise(read_landed(spark, source_dir, "news_feed")))
    return stock_mentions(items, read_landed(spark, source_dir, "stock_basic"))


# ---- reference SQL ----------------------------------------------------------------------------

_RECORDS_SQL = """
WITH c AS (
  SELECT api, src, fetched_at,
    CASE WHEN api = 'major_news' THEN pub_time ELSE datetime END AS t,
    coalesce(CASE WHEN title IN ('', 'None') THEN NULL ELSE title END, '') AS title,
    CASE WHEN content IN ('', 'None') THEN NULL ELSE content END AS content,
    CASE WHEN channels IN ('', 'None') THEN NULL ELSE channels END AS channels
  FROM news_feed
),
r AS (
  SELECT substr(sha1(api || '|' || src || '|' || coalesce(pt, '') || '|' ||
                     CASE WHEN title <> '' THEN title ELSE coalesce(substr(content, 1, 200), '') END), 1, 16) AS news_id,
         api, src, pt AS pub_time, title, content, channels,
         CASE WHEN content IS NOT NULL THEN sha1(content) END AS content_hash, fetched_at
  FROM (SELECT *, CASE WHEN length(t) = 16 THEN t || ':00' ELSE t END AS pt FROM c)
)"""

# Normalised records of every landed row.
NEWS_ID_NORMALISE_SQL = _RECORDS_SQL + "\nSELECT * FROM r\n"

_ITEMS_SQL = _RECORDS_SQL + """,
items AS (
  SELECT news_id,
    arg_min(api, fetched_at) AS api, arg_min(src, fetched_at) AS src, arg_min(pub_time, fetched_at) AS pub_time,
    arg_min(title, fetched_at) AS title,
    arg_max(content, fetched_at) FILTER (WHERE content IS NOT NULL) AS content,
    arg_max(channels, fetched_at) FILTER (WHERE channels IS NOT NULL) AS channels,
    min(fetched_at) AS first_seen_at, max(fetched_at) AS last_seen_at
  FROM r GROUP BY news_id
),
it AS (SELECT news_id, api, src, pub_time, title, content, channels,
              CASE WHEN content IS NOT NULL THEN sha1(content) END AS content_hash, first_seen_at, last_seen_at
       FROM items)"""

# The de-duplicated item table.
NEWS_ITEM_UPSERT_SQL = _ITEMS_SQL + "\nSELECT * FROM it\n"

# Every content revision in landing order.
NEWS_REVISION_LOG_SQL = _RECORDS_SQL + """,
w AS (
  SELECT news_id, content_hash, fetched_at,
    last_value(CASE WHEN content_hash IS NOT NULL THEN struct_pack(c := content, h := content_hash) END IGNORE NULLS)
      OVER (PARTITION BY news_id ORDER BY fetched_at, content_hash ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS p
  FROM r
)
SELECT news_id, p.c AS content, p.h AS content_hash, fetched_at AS replaced_at
FROM w WHERE content_hash IS NOT NULL AND p IS NOT NULL AND content_hash <> p.h
"""

# Flash items of November 2024 whose title holds 'etf' (ASCII case ignored), newest first.
NEWS_FLASH_SEARCH_SQL = _ITEMS_SQL + """
SELECT pub_time AS datetime, title, content, src, news_id FROM it
WHERE api = 'news' AND pub_time >= '2024-11-01 00:00:00' AND pub_time <= '2024-11-30 23:59:59'
  AND title <> '' AND contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'etf')
ORDER BY pub_time DESC, news_id
"""

# Long-form items of one source whose title holds 'ETF', newest first.
MAJOR_NEWS_SEARCH_SQL = _ITEMS_SQL + """
SELECT title, pub_time, src, news_id FROM it
WHERE api = 'major_news' AND pub_time >= '2024-10-08 00:00:00' AND pub_time <= '2024-12-31 23:59:59'
  AND src = 'tickerwire'
  AND title <> '' AND contains(translate(title, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), 'etf')
ORDER BY pub_time DESC, news_id
"""

# The raw archive replayed: every landed row with its window and envelope.
NEWS_RAW_ARCHIVE_SQL = """
SELECT api, src, strftime(strptime(win_start, '%Y-%m-%d %H:%M:%S'), '%Y%m%d') AS day, fetched_at, win_start, win_end,
       CASE WHEN api = 'major_news' THEN pub_time ELSE datetime END AS time, title, content, channels
FROM news_feed
"""

# Items and sources per stock and day that name the stock's code with no digit beside it.
NEWS_STOCK_MENTIONS_SQL = _ITEMS_SQL + """,
codes AS (SELECT DISTINCT news_id, api, src, replace(substr(pub_time, 1, 10), '-', '') AS day, unnest(
            regexp_extract_all(regexp_replace(concat_ws(' ', title, content), '[^0-9]+', '  ', 'g'),
                               '(?:^| )([0-9]{6})(?: |$)', 1)) AS symbol
          FROM it WHERE pub_time IS NOT NULL)
SELECT ts_code, day, count(*) AS items, count(*) FILTER (api = 'major_news') AS major_items,
       count(DISTINCT src) AS sources
FROM codes JOIN stock_basic USING (symbol) GROUP BY ALL
"""
