"""Structured Streaming forms of the loads.

Landed files arrive over time in a folder. Each stream runs with
``trigger(availableNow=True)`` and a checkpoint, so a run takes only files it
has not seen, and a restart resumes from the checkpoint. Every micro-batch:

1. stages its rows by epoch and month (overwriting that epoch, so a replayed
   batch cannot double rows, and later batches read only the months they touch);
2. rewrites, from all staged rows, only the day partitions the batch touched
   (dynamic overwrite), so a late first landing replaces what an earlier batch
   wrote and the final table equals the batch load;
3. appends the touched days to the ledger.

There is no event-time watermark: late rows must still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bourse import catalog
from bourse.plans import loads, minute, news, quality
from bourse.plans.calendar import merged_calendar
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.landed import nan_to_null


def watch_path(spark: SparkSession, path: str) -> str:
    """A folder is watched as is; a single landed file is watched through a glob of its own name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return path[:-1] + f"[{path[-1]}]"
    return path


def run_stream(spark: SparkSession, source: str, schema: T.StructType, checkpoint: str,
               batch: Callable[[DataFrame, int], None], max_files: int | None = None, fmt: str = "parquet") -> None:
    """Process every file not yet seen, micro-batch by micro-batch, then stop."""
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    stream = nan_to_null(reader.load(watch_path(spark, source)))
    query = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def stage(batch: DataFrame, path: str, epoch: int, day: str) -> list[str | None]:
    """Keep a micro-batch's rows by epoch and month, a replay overwriting them; the days it touches."""
    rows = batch.withColumn("_epoch", F.lit(int(epoch))).withColumn("_month", F.substring(day, 1, 6))
    store.write_partitions(rows, path, ["_epoch", "_month"], large=True)
    # at most one entry per calendar day
    return [r[0] for r in batch.select(day).distinct().collect()]


def staged(spark: SparkSession, path: str, schema: T.StructType, day: str, days: list[str | None]) -> DataFrame:
    """All staged rows of some days, null included; the scan skips the folders of other months."""
    full = T.StructType([*schema.fields, T.StructField("_epoch", T.LongType()), T.StructField("_month", T.StringType())])
    dated = [d for d in days if d is not None]
    wanted = F.col("_month").isin(sorted({d[:6] for d in dated})) & F.col(day).isin(dated)
    if None in days:
        wanted = wanted | (F.col("_month").isNull() & F.col(day).isNull())
    return store.read_table(spark, path, full).where(wanted).drop("_epoch", "_month")


# ---- daily bars ------------------------------------------------------------------------------


def daily_bar_batch(spark: SparkSession, lake_dir: str, calendar: DataFrame, today: str,
                    after: Callable[[DataFrame], None] | None = None):
    """The micro-batch function of the daily bar stream."""
    stage_path = f"{lake_dir}/_staging/daily_kline"
    table = f"{lake_dir}/daily_kline"
    days = calendar.where((F.col("exchange") == "SSE") & F.col("is_open") & (F.col("cal_date") <= today)).select(
        F.col("cal_date").alias("trade_date"))

    def handle(batch: DataFrame, epoch: int) -> None:
        touched = stage(batch, stage_path, epoch, "trade_date")
        rows = staged(spark, stage_path, catalog.DAILY_KLINE_LANDED, "trade_date", touched).join(
            F.broadcast(days), "trade_date", "left_semi")
        rows = loads.first_landing(rows).select(*loads.BAR_COLUMNS).persist()
        store.write_partitions(rows, table, ["trade_date"])
        counts = rows.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_rows"))
        store.append_ledger(spark, f"{lake_dir}/_ledger", counts.select(
            F.lit("daily_kline").alias("table_name"), F.col("trade_date").alias("day"), "n_rows",
            F.lit("loaded").alias("status")))
        if after is not None:
            after(rows)
        rows.unpersist()

    return handle


def stream_daily_bars(spark: SparkSession, landed: str, calendar: DataFrame, lake_dir: str, checkpoint: str,
                      today: str = "20241231", max_files: int | None = None,
                      after: Callable[[DataFrame], None] | None = None) -> str:
    """Run the daily bar stream over the landed folder; returns the table path."""
    handle = daily_bar_batch(spark, lake_dir, calendar, today, after)
    run_stream(spark, landed, catalog.DAILY_KLINE_LANDED, checkpoint, handle, max_files)
    return f"{lake_dir}/daily_kline"


def daily_bar_stream_ingest_job(spark: SparkSession, source_dir: str, today: str = "20241231") -> DataFrame:
    """Stream the landed bars into a fresh store; the stored rows."""
    lake = fresh_dir(spark, "daily-stream")
    path = stream_daily_bars(spark, f"{source_dir.rstrip('/')}/daily_kline.parquet", merged_calendar(spark, source_dir),
                             lake, f"{lake}/_checkpoint", today)
    return loads.read_daily_bars(spark, path)


# ---- load, then check ------------------------------------------------------------------------


def findings_after_load(spark: SparkSession, lake_dir: str):
    """After a batch, recompute the bar findings of the days it wrote; findings never stop the load."""
    path = f"{lake_dir}/findings"

    def after(rows: DataFrame) -> None:
        days = rows.select("trade_date").distinct()
        table = loads.read_daily_bars(spark, f"{lake_dir}/daily_kline").join(days, "trade_date", "left_semi")
        found = quality.bar_findings(table).withColumn("finding_date", F.col("date"))
        # One marker row per checked day, so a day whose findings cleared is rewritten too.
        markers = days.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in catalog.FINDING.fields],
                              F.col("trade_date").alias("finding_date"))
        try:
            store.write_partitions(found.unionByName(markers), path, ["finding_date"])
        except Exception as exc:  # a failed check is recorded, and the load goes on
            spark.createDataFrame([(str(exc),)], "error string").write.mode("append").json(
                f"{lake_dir}/_check_errors")

    return after


def read_findings(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Current findings: for each checked day, the findings of its latest check."""
    schema = T.StructType(list(catalog.FINDING.fields) + [T.StructField("finding_date", T.StringType())])
    df = store.read_table(spark, f"{lake_dir}/findings", schema)
    return df.where(F.col("rule").isNotNull()).select(*quality.FINDING_COLUMNS)


def load_then_check_stream_job(spark: SparkSession, source_dir: str, today: str = "20241231") -> DataFrame:
    """Stream the landed bars into a fresh store, checking each batch's days; the findings."""
    lake = fresh_dir(spark, "load-check")
    stream_daily_bars(spark, f"{source_dir.rstrip('/')}/daily_kline.parquet", merged_calendar(spark, source_dir),
                      lake, f"{lake}/_checkpoint", today, after=findings_after_load(spark, lake))
    return read_findings(spark, lake)


# ---- minute bars -----------------------------------------------------------------------------


def stream_minute(spark: SparkSession, landed: str, lake_dir: str, checkpoint: str, schema: T.StructType | None = None,
                  max_files: int | None = None) -> str:
    """Run the minute stream: quarantine, re-derive the day, rewrite touched days from staged rows."""
    schema = schema or catalog.MINUTE_BAR
    stage_path = f"{lake_dir}/_staging/stock_minute"
    table = f"{lake_dir}/stock_minute"

    def handle(batch: DataFrame, epoch: int) -> None:
        kept, bad = minute.normalise(batch)
        bad.withColumn("_epoch", F.lit(int(epoch))).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("_epoch").parquet(f"{lake_dir}/_quarantine/stock_minute")
        rows = staged(spark, stage_path, schema, "trade_date", stage(kept, stage_path, epoch, "trade_date"))
        store.write_partitions(rows, table, ["trade_date"], large=True)
        store.append_ledger(spark, f"{lake_dir}/_ledger", rows.groupBy("trade_date").count().select(
            F.lit("stock_minute").alias("table_name"), F.col("trade_date").alias("day"),
            F.col("count").alias("n_rows"), F.lit("loaded").alias("status")))

    run_stream(spark, landed, schema, checkpoint, handle, max_files)
    return table


def minute_errors(spark: SparkSession, table: str, calendar: DataFrame) -> DataFrame:
    """Open days in the stored span without rows, once all input is in."""
    return minute.missing_open_days(minute.read_stored_minute(spark, table), calendar)


def minute_stream_ingest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed minute bars into a fresh store; the stored rows."""
    lake = fresh_dir(spark, "minute-stream")
    # the files' own schema, so that columns no schema declares are kept
    table = stream_minute(spark, f"{source_dir.rstrip('/')}/stock_minute.parquet", lake, f"{lake}/_checkpoint",
                          minute.read_minute(spark, source_dir).schema)
    missing = minute_errors(spark, table, merged_calendar(spark, source_dir))
    store.append_ledger(spark, f"{lake}/_ledger", missing.select(
        F.lit("stock_minute").alias("table_name"), F.col("trade_date").alias("day"), F.lit(0).alias("n_rows"),
        F.lit("no_rows").alias("status")))
    return minute.read_stored_minute(spark, table)


# ---- news ------------------------------------------------------------------------------------


def stream_news(spark: SparkSession, landed: str, lake_dir: str, checkpoint: str, max_files: int | None = None) -> None:
    """Keep the item table and revision log current: touched publication days are rebuilt from staged records."""
    stage_path = f"{lake_dir}/_staging/news_records"
    rec_schema = T.StructType([T.StructField(c, T.TimestampNTZType() if c == "fetched_at" else T.StringType())
                               for c in news.RECORD_COLUMNS] + [T.StructField("pub_day", T.StringType())])
    day = F.regexp_replace(F.substring("pub_time", 1, 10), "-", "")

    def handle(batch: DataFrame, epoch: int) -> None:
        records = news.normalise(batch).withColumn("pub_day", day)
        allrec = staged(spark, stage_path, rec_schema, "pub_day", stage(records, stage_path, epoch, "pub_day")).drop(
            "pub_day")
        items = news.upsert_items(allrec).withColumn("pub_day", day)
        store.write_partitions(items, f"{lake_dir}/news_item", ["pub_day"], large=True)
        revs = news.revisions(allrec).join(allrec.select("news_id", "pub_time").distinct(), "news_id")
        store.write_partitions(revs.withColumn("pub_day", day).drop("pub_time"), f"{lake_dir}/news_revision",
                               ["pub_day"])

    run_stream(spark, landed, catalog.NEWS_FEED, checkpoint, handle, max_files)


ITEM_SCHEMA = T.StructType([T.StructField(c, T.TimestampNTZType() if c.endswith("_at") else T.StringType())
                            for c in news.ITEM_COLUMNS] + [T.StructField("pub_day", T.StringType())])


def news_stream_dedupe_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the landed news fetches into a fresh item table; the items."""
    lake = fresh_dir(spark, "news-stream")
    stream_news(spark, f"{source_dir.rstrip('/')}/news_feed.parquet", lake, f"{lake}/_checkpoint")
    return store.read_table(spark, f"{lake}/news_item", ITEM_SCHEMA).select(*news.ITEM_COLUMNS)
