"""Minute bars: normalisation, the per-day load, daily sums, profiles and audits.

Minute bars are the large fact table. They are stored partitioned by the
trade day derived from the bar time, so every per-day audit is a grouped
aggregate over one scan, and reads by day prune folders. Vendor columns the
schema does not declare are kept (open schema).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.dates import day_of
from bourse.operators import calendar as cal
from bourse.operators.dedupe import latest_by_key
from bourse.operators.select import check_paging, in_filter, parse_fields, parse_list
from bourse.plans.calendar import merged_calendar
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.feeds import feed_table
from bourse.sources.inventory import partition_inventory
from bourse.sources.landed import nan_to_null, table_path

DECLARED = catalog.MINUTE_BAR_COLUMNS
SESSION_START, SESSION_END = "09:31:00", "15:00:00"
ROW_FLOOR = 100_000


def read_minute(spark: SparkSession, source_dir: str, table: str = "stock_minute") -> DataFrame:
    """Landed minute bars with every vendor column (schemas of all files merged)."""
    return nan_to_null(spark.read.option("mergeSchema", True).parquet(table_path(source_dir, table)))


def normalise(bars: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(kept, quarantined)``: rows need an id and a time; ``trade_date`` is re-derived from the time."""
    ok = F.col("order_book_id").isNotNull() & F.col("datetime").isNotNull()
    kept = bars.where(ok).withColumn("trade_date", day_of("datetime"))
    declared = [c for c in DECLARED if c in kept.columns]
    extra = [c for c in kept.columns if c not in DECLARED]
    return kept.select(*declared, *extra), bars.where(~ok)


def load_minute(spark: SparkSession, bars: DataFrame, calendar: DataFrame, lake_dir: str,
                table: str = "stock_minute") -> dict:
    """Write one partition per derived trade day; report open days in the span that have no rows.

    Days in the ledger aren't written again, and a rejected row is quarantined once, so a rerun changes nothing.
    Open days without rows get a ledger entry with status ``no_rows`` and are loaded when their rows arrive.

    Returns ``{"table", "quarantine", "errors"}``: the stored table path, the
    quarantine path and a DataFrame of ``(trade_date, error)`` rows.
    """
    kept, bad = normalise(bars)
    path, qpath, ledger = f"{lake_dir}/{table}", f"{lake_dir}/_quarantine/{table}", f"{lake_dir}/_ledger"
    quarantine(spark, bad, qpath)
    known = store.latest_ledger(store.read_ledger(spark, ledger)).where(F.col("table_name") == table).select(
        F.col("day").alias("trade_date"), "status")
    # one row per calendar day at most
    days = [r.trade_date for r in kept.select("trade_date").distinct().join(
        known.where("status = 'loaded'"), "trade_date", "left_anti").collect()]
    if days:
        store.write_partitions(kept.where(F.col("trade_date").isin(days)), path, ["trade_date"], large=True)
        written = store.read_open(spark, path).where(F.col("trade_date").isin(days)).groupBy("trade_date").count()
        store.append_ledger(spark, ledger, written.select(
            F.lit(table).alias("table_name"), F.col("trade_date").alias("day"), F.col("count").alias("n_rows"),
            F.lit("loaded").alias("status")))
    errors = missing_open_days(kept, calendar).select("trade_date", F.lit("no rows").alias("error"))
    store.append_ledger(spark, ledger, errors.join(known, "trade_date", "left_anti").select(
        F.lit(table).alias("table_name"), F.col("trade_date").alias("day"), F.lit(0).alias("n_rows"),
        F.lit("no_rows").alias("status")))
    return {"table": path, "quarantine": qpath, "errors": errors}


def quarantine(spark: SparkSession, bad: DataFrame, path: str) -> None:
    """Append rejected rows that the quarantine folder doesn't hold yet."""
    row_hash = F.sha2(F.to_json(F.struct(*sorted(bad.columns))), 256)
    rows = bad.withColumn("reason", F.lit("missing order_book_id or datetime")).withColumn("row_hash", row_hash)
    if store.exists(spark, path):
        rows = rows.join(spark.read.parquet(path).select("row_hash").distinct(), "row_hash", "left_anti")
    rows.write.mode("append").parquet(path)


def read_stored_minute(spark: SparkSession, path: str) -> DataFrame:
    """Stored minute bars: declared columns first, then any others; ``trade_date`` is text."""
    df = store.read_open(spark, path)
    declared = [c for c in DECLARED if c in df.columns]
    return df.select(*declared, *[c for c in df.columns if c not in DECLARED])


def daily_sum(bars: DataFrame, fields, order_book_ids=None, start_date=None, end_date=None) -> DataFrame:
    """Sum of each chosen field per instrument and derived trade day, under the same names."""
    kept, _ = normalise(bars)
    names = parse_list(fields)
    if not names:
        raise ValueError("fields are required")
    for n in names:
        if n not in kept.columns or n in ("order_book_id", "datetime", "trade_date"):
            raise ValueError(f"unknown field {n}")
    cond = in_filter("order_book_id", order_book_ids)
    if cond is not None:
        kept = kept.where(cond)
    # a range of the stored time itself, which the scan can skip row groups by
    time_type = bars.schema["datetime"].dataType
    if start_date:
        kept = kept.where(F.col("datetime") >= F.to_date(F.lit(start_date), "yyyyMMdd").cast(time_type))
    if end_date:
        kept = kept.where(F.col("datetime") < F.date_add(F.to_date(F.lit(end_date), "yyyyMMdd"), 1).cast(time_type))
    return kept.groupBy("order_book_id", "trade_date").agg(*[F.sum(n).alias(n) for n in names]).orderBy(
        "order_book_id", "trade_date")


def table_profile(bars: DataFrame) -> DataFrame:
    """One row: time span, landed-date span, rows, distinct days and distinct instruments."""
    return bars.agg(
        F.min("datetime").alias("min_time"), F.max("datetime").alias("max_time"),
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date"),
        F.count(F.lit(1)).alias("rows"), F.countDistinct("trade_date").alias("days"),
        F.countDistinct("order_book_id").alias("symbols"),
    )


def content_audit(bars: DataFrame) -> DataFrame:
    """Per landed trade day: rows, symbols and content errors."""
    t = F.date_format("datetime", "HH:mm:ss")
    return bars.groupBy("trade_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("order_book_id").alias("symbols"),
        F.count_if(day_of("datetime") != F.col("trade_date")).alias("date_mismatch"),
        F.count_if(F.col("order_book_id").isNull() | F.col("datetime").isNull()).alias("null_key"),
        F.count_if((t < SESSION_START) | (t > SESSION_END)).alias("out_of_session"),
        F.min("datetime").alias("min_time"), F.max("datetime").alias("max_time"),
    )


def row_floor(bars: DataFrame, floor: int = ROW_FLOOR) -> DataFrame:
    """Days whose landed row count is below ``floor``."""
    return bars.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") < floor)


def missing_open_days(bars: DataFrame, calendar: DataFrame, exchange: str = "SSE") -> DataFrame:
    """Open days inside the table's landed-date span with no rows."""
    present = bars.select("trade_date").distinct()
    span = bars.agg(F.min("trade_date").alias("s"), F.max("trade_date").alias("e"))
    days = calendar.where((F.col("exchange") == exchange) & F.col("is_open")).select(
        F.col("cal_date").alias("trade_date"))
    in_span = days.join(F.broadcast(span), F.col("trade_date").between(F.col("s"), F.col("e"))).select("trade_date")
    return in_span.join(present, "trade_date", "left_anti")


def price_read(stored: DataFrame, order_book_ids, start_date=None, end_date=None, fields=None,
               frequency: str = "1m", adjust_type: str = "none", market: str = "cn", time_slice=None,
               offset=None, limit=None) -> DataFrame:
    """Raw 1-minute bars for instruments and an optional day range, in instrument, time order."""
    if frequency != "1m":
        raise ValueError("only frequency '1m' is stored")
    if adjust_type != "none":
        raise ValueError("only adjust_type 'none' is stored")
    if market != "cn":
        raise ValueError("only market 'cn' is stored")
    if time_slice is not None:
        raise ValueError("time_slice is not supported")
    check_paging(offset, limit)
    cols = parse_fields(fields, stored.columns)
    df = stored
    cond = in_filter("order_book_id", order_book_ids)
    if cond is not None:
        df = df.where(cond)
    if start_date:
        df = df.where(F.col("trade_date") >= start_date)
    if end_date:
        df = df.where(F.col("trade_date") <= end_date)
    df = df.orderBy(F.col("order_book_id").asc_nulls_last(), F.col("datetime").asc_nulls_last())
    if offset:
        df = df.offset(int(offset))
    if limit is not None:
        df = df.limit(int(limit))
    return df.select(*cols)


def resample(bars: DataFrame, minutes: int = 5) -> DataFrame:
    """Longer bars, each named by its end: a time falls into the next multiple of ``minutes`` past the hour."""
    if minutes < 1 or 60 % minutes:
        raise ValueError("minutes must divide 60")
    t = F.col("datetime")
    past = F.minute(t) * 60 + F.extract(F.lit("SECOND"), t)
    to_end = F.ceil(past / (60 * minutes)) * (60 * minutes) - past
    rows = normalise(bars)[0].distinct().withColumn("bar_end", t + F.make_dt_interval(secs=to_end))
    first = F.min(F.when(F.col("open").isNotNull(), F.struct("datetime", "open")))
    last = F.max(F.when(F.col("close").isNotNull(), F.struct("datetime", "close")))
    return rows.groupBy("order_book_id", F.col("bar_end")).agg(
        first["open"].alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        last["close"].alias("close"), *[F.sum(c).alias(c) for c in ("volume", "total_turnover", "num_trades")],
    ).withColumnRenamed("bar_end", "datetime")


def instrument_list(rows: DataFrame, type: str | None = None, date: str | None = None, market: str = "cn") -> DataFrame:
    """The vendor's latest instrument list, of one type (``CS`` stocks, ``ETF``) or all, in id order."""
    if date is not None:
        raise ValueError("only the latest list is stored")
    if market != "cn":
        raise ValueError("only market 'cn' is stored")
    latest = latest_by_key(rows.select(F.col("ts_code").alias("order_book_id"), "trade_date", "symbol", "type",
                                       "market", "status", "listed_date", "round_lot", "board_type"),
                           ["order_book_id"], "trade_date", keep_order=False)
    if type is not None:
        latest = latest.where(F.col("type") == type)
    return latest.orderBy("order_book_id")


def active_bars(bars: DataFrame, instruments: DataFrame) -> DataFrame:
    """Keep bars of instruments whose ``status`` is ``Active`` (all listed ids when there is no status)."""
    inst = instruments.where(F.col("order_book_id").isNotNull())
    if "status" in inst.columns:
        inst = inst.where(F.col("status") == "Active")
    return bars.join(inst.select("order_book_id").distinct(), "order_book_id", "left_semi")


def layout_audit(spark: SparkSession, path: str, calendar: DataFrame, first_day: str | None = None,
                 last_day: str | None = None, required=DECLARED) -> DataFrame:
    """Problems of a stored minute folder as ``(severity, check, trade_date, detail)`` rows.

    Errors: unexpected first or last day, zero-byte files, open days without a
    partition, files lacking declared columns. Warning: malformed folder names.
    """
    inv = partition_inventory(spark, path, "trade_date")
    good = inv.where(~F.col("malformed"))
    parts = good.groupBy("trade_date").agg(F.sum("length").alias("bytes"), F.count(F.lit(1)).alias("files"),
                                           F.min("length").alias("smallest"))
    span = parts.agg(F.min("trade_date").alias("s"), F.max("trade_date").alias("e"))
    rows = []
    if first_day is not None:
        rows.append(span.where(F.col("s") != first_day).select(
            F.lit("error").alias("severity"), F.lit("first_day").alias("check"), F.col("s").alias("trade_date"),
            F.format_string("expected %s", F.lit(first_day)).alias("detail")))
    if last_day is not None:
        rows.append(span.where(F.col("e") != last_day).select(
            F.lit("error").alias("severity"), F.lit("last_day").alias("check"), F.col("e").alias("trade_date"),
            F.format_string("expected %s", F.lit(last_day)).alias("detail")))
    rows.append(parts.where(F.col("smallest") == 0).select(
        F.lit("error").alias("severity"), F.lit("zero_byte_file").alias("check"), "trade_date",
        F.format_string("%d files", F.col("files")).alias("detail")))
    days = calendar.where((F.col("exchange") == "SSE") & F.col("is_open")).select(F.col("cal_date").alias("trade_date"))
    in_span = days.join(F.broadcast(span), F.col("trade_date").between(F.col("s"), F.col("e"))).select("trade_date")
    rows.append(in_span.join(parts, "trade_date", "left_anti").select(
        F.lit("error").alias("severity"), F.lit("missing_open_day").alias("check"), "trade_date",
        F.lit("no partition").alias("detail")))
    rows.append(inv.where("malformed").select(
        F.lit("warn").alias("severity"), F.lit("malformed_directory").alias("check"),
        F.lit(None).cast("string").alias("trade_date"), F.col("path").alias("detail")))
    from bourse.sources.inventory import missing_columns

    req = [c for c in required if c != "trade_date"]
    rows.append(missing_columns(spark, good, req).select(
        F.lit("error").alias("severity"), F.lit("missing_columns").alias("check"), "trade_date",
        F.concat_ws(",", "missing").alias("detail")))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


# ---- jobs over the landed tables -------------------------------------------------------------


def minute_bar_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed minute bars into a fresh store; the stored rows."""
    lake = fresh_dir(spark, "minute")
    run = load_minute(spark, read_minute(spark, source_dir), merged_calendar(spark, source_dir), lake)
    return read_stored_minute(spark, run["table"])


def minute_daily_sum_job(spark: SparkSession, source_dir: str, fields=("volume", "total_turnover", "num_trades"),
                         order_book_ids=None, start_date=None, end_date=None) -> DataFrame:
    """Daily sums of volume, turnover and trade counts per instrument."""
    return daily_sum(read_minute(spark, source_dir), fields, order_book_ids, start_date, end_date)


def minute_table_profile_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of the whole landed minute table."""
    return table_profile(read_minute(spark, source_dir))


def minute_content_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed day content checks of the minute table."""
    return content_audit(read_minute(spark, source_dir))


def minute_row_floor_job(spark: SparkSession, source_dir: str, floor: int = ROW_FLOOR) -> DataFrame:
    """Minute days below the row floor."""
    return row_floor(read_minute(spark, source_dir), floor)


def minute_missing_open_days_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open SSE days in the minute table's span without rows."""
    return missing_open_days(read_minute(spark, source_dir), merged_calendar(spark, source_dir))


def minute_price_read_job(spark: SparkSession, source_dir: str, order_book_ids=None, start_date: str = "20241220",
                          end_date: str = "20241231", top: int = 2) -> DataFrame:
    """Raw bars from the loaded minute store; by default the two busiest instruments of the last days."""
    lake = fresh_dir(spark, "minute")
    run = load_minute(spark, read_minute(spark, source_dir), merged_calendar(spark, source_dir), lake)
    stored = read_stored_minute(spark, run["table"])
    if order_book_ids is None:
        busiest = stored.groupBy("order_book_id").count().orderBy(F.desc("count"), F.asc("order_book_id"))
        order_book_ids = [r.order_book_id for r in busiest.limit(top).collect()]
    return price_read(stored, order_book_ids, start_date, end_date)


def minute_bar_resample_job(spark: SparkSession, source_dir: str, minutes: int = 5) -> DataFrame:
    """All landed 1-minute bars combined into 5-minute bars."""
    return resample(read_minute(spark, source_dir), minutes)


def minute_instrument_read_job(spark: SparkSession, source_dir: str, type: str | None = None, date: str | None = None,
                               market: str = "cn") -> DataFrame:
    """The minute vendor's stocks and ETFs."""
    return instrument_list(feed_table(spark, source_dir, "minute_instruments"), type, date, market)


def active_instrument_filter_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed minute bars of the instruments that the vendor lists as active."""
    return active_bars(read_minute(spark, source_dir), minute_instrument_read_job(spark, source_dir))


def minute_layout_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Layout problems of a freshly loaded minute store."""
    lake = fresh_dir(spark, "minute")
    calendar = merged_calendar(spark, source_dir)
    run = load_minute(spark, read_minute(spark, source_dir), calendar, lake)
    span = normalise(read_minute(spark, source_dir))[0].agg(F.min("trade_date"), F.max("trade_date")).first()
    return layout_audit(spark, run["table"], calendar, *span)


# ---- reference SQL ----------------------------------------------------------------------------

_KEPT = """
kept AS (SELECT * REPLACE (strftime(datetime, '%Y%m%d') AS trade_date) FROM stock_minute
         WHERE order_book_id IS NOT NULL AND datetime IS NOT NULL)"""


def _nn(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


# Rows the minute load stores: id and time present, day re-derived from the time.
MINUTE_BAR_LOAD_SQL = "WITH" + _KEPT + "\nSELECT " + ", ".join(
    c if c in ("order_book_id", "datetime", "trade_date") else f"{_nn(c)} AS {c}" for c in DECLARED) + " FROM kept\n"

# Daily sums of volume, turnover and trade counts per instrument.
MINUTE_DAILY_SUM_SQL = "WITH" + _KEPT + f"""
SELECT order_book_id, trade_date, sum({_nn('volume')}) AS volume, sum({_nn('total_turnover')}) AS total_turnover,
       sum({_nn('num_trades')}) AS num_trades
FROM kept GROUP BY order_book_id, trade_date ORDER BY order_book_id, trade_date
"""

# Profile of the whole minute table.
MINUTE_TABLE_PROFILE_SQL = """
SELECT min(datetime) AS min_time, max(datetime) AS max_time, min(trade_date) AS min_date, max(trade_date) AS max_date,
       count(*) AS rows, count(DISTINCT trade_date) AS days, count(DISTINCT order_book_id) AS symbols
FROM stock_minute
"""

# Per landed day content checks.
MINUTE_CONTENT_AUDIT_SQL = """
SELECT trade_date, count(*) AS rows, count(DISTINCT order_book_id) AS symbols,
  count(*) FILTER (WHERE strftime(datetime, '%Y%m%d') <> trade_date) AS date_mismatch,
  count(*) FILTER (WHERE order_book_id IS NULL OR datetime IS NULL) AS null_key,
  count(*) FILTER (WHERE strftime(datetime, '%H:%M:%S') < '09:31:00' OR strftime(datetime, '%H:%M:%S') > '15:00:00')
    AS out_of_session,
  min(datetime) AS min_time, max(datetime) AS max_time
FROM stock_minute GROUP BY trade_date ORDER BY trade_date
"""

# Minute days below 100,000 rows.
MINUTE_ROW_FLOOR_SQL = """
SELECT trade_date, count(*) AS rows FROM stock_minute GROUP BY trade_date HAVING count(*) < 100000 ORDER BY 1
"""

# Open SSE days inside the minute span without rows.
MINUTE_MISSING_OPEN_DAYS_SQL = """
WITH merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true WHEN lower(trim(is_open)) IN ('0', 'false') THEN false
    END AS is_open
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
)
SELECT cal_date AS trade_date FROM merged
WHERE exchange = 'SSE' AND is_open
  AND cal_date BETWEEN (SELECT min(trade_date) FROM stock_minute) AND (SELECT max(trade_date) FROM stock_minute)
  AND cal_date NOT IN (SELECT DISTINCT trade_date FROM stock_minute)
ORDER BY 1
"""

# The two busiest instruments' stored bars from 2024-12-20 to 2024-12-31.
MINUTE_PRICE_READ_SQL = "WITH" + _KEPT + """,
top AS (SELECT order_book_id FROM kept GROUP BY 1 ORDER BY count(*) DESC, order_book_id LIMIT 2)
SELECT """ + ", ".join(c if c in ("order_book_id", "datetime", "trade_date") else f"{_nn(c)} AS {c}" for c in DECLARED) + """
FROM kept WHERE order_book_id IN (SELECT order_book_id FROM top) AND trade_date BETWEEN '20241220' AND '20241231'
ORDER BY order_book_id, datetime
"""

# Bars of five minutes, named by their end.
MINUTE_BAR_RESAMPLE_SQL = "WITH" + _KEPT + """,
r AS (SELECT DISTINCT order_book_id, datetime, """ + ", ".join(f"{_nn(c)} AS {c}" for c in (
    "open", "high", "low", "close", "volume", "total_turnover", "num_trades")) + """,
        time_bucket(INTERVAL 5 MINUTE, datetime - INTERVAL 1 MICROSECOND) + INTERVAL 5 MINUTE AS bar_end,
        """ + ", ".join(f"{_nn(c)} AS x_{c}" for c in ("limit_up", "limit_down", "prev_close")) + """
      FROM kept)
SELECT order_book_id, bar_end AS datetime,
  first(open ORDER BY datetime, open) FILTER (open IS NOT NULL) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY datetime, close) FILTER (close IS NOT NULL) AS close,
  sum(volume) AS volume, sum(total_turnover) AS total_turnover, sum(num_trades) AS num_trades
FROM r GROUP BY order_book_id, bar_end
"""
