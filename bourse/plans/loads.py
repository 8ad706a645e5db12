"""Incremental, idempotent table loads driven by the trading calendar.

Input is a DataFrame of landed vendor rows. A load decides the days to write
with an anti-join against the ledger, writes all of them in one partitioned
write (dynamic overwrite replaces only those partitions), and appends the
written days to the ledger afterwards. A rerun finds every day in the ledger
and writes nothing; a stop between data and ledger makes the next run rewrite
the same partitions with the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.flags import is_open_text
from bourse.operators import calendar as cal
from bourse.operators.dedupe import latest_by_key
from bourse.plans.calendar import merged_calendar
from bourse.plans.reads import SPECS
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.feeds import feed_table
from bourse.sources.landed import read_landed, read_raw

BAR_COLUMNS = catalog.DAILY_BAR_COLUMNS


def loaded_days(spark: SparkSession, lake_dir: str, table: str) -> DataFrame:
    """Days of ``table`` the ledger records as done (loaded or empty)."""
    led = store.latest_ledger(store.read_ledger(spark, f"{lake_dir}/_ledger"))
    return led.where((F.col("table_name") == table) & F.col("status").isin("loaded", "empty")).select(
        F.col("day").alias("trade_date"))


def first_landing(rows: DataFrame) -> DataFrame:
    """Rows landed on the calendar date of their trade day's earliest landing."""
    first = rows.groupBy("trade_date").agg(F.to_date(F.min("fetched_at")).alias("_first"))
    return rows.join(first, "trade_date").where(F.to_date("fetched_at") == F.col("_first")).drop("_first")


def load_daily_bars(spark: SparkSession, landed: DataFrame, calendar: DataFrame, lake_dir: str,
                    today: str = "20241231", table: str = "daily_kline") -> str:
    """Write each SSE open day up to ``today`` once, from its first landing; returns the table path."""
    days = cal.trading_days(calendar, "SSE", None, today).select(F.col("cal_date").alias("trade_date"))
    rows = first_landing(landed).join(F.broadcast(days), "trade_date", "left_semi")
    todo = rows.join(loaded_days(spark, lake_dir, table), "trade_date", "left_anti").select(*BAR_COLUMNS)
    path = f"{lake_dir}/{table}"
    staged = todo.persist()
    counts = staged.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n_rows"))
    store.write_partitions(staged, path, ["trade_date"])
    store.append_ledger(spark, f"{lake_dir}/_ledger", counts.select(
        F.lit(table).alias("table_name"), F.col("trade_date").alias("day"), "n_rows", F.lit("loaded").alias("status")))
    staged.unpersist()
    return path


def read_daily_bars(spark: SparkSession, path: str) -> DataFrame:
    return store.read_table(spark, path, catalog.DAILY_BAR).select(*BAR_COLUMNS)


def load_natural_days(spark: SparkSession, rows: DataFrame, table: str, lake_dir: str, start_date: str,
                      end_date: str) -> None:
    """Load every natural day of the range, recording days without rows as ``empty``."""
    days = cal.natural_days(spark, start_date, end_date, "trade_date")
    todo_days = days.join(loaded_days(spark, lake_dir, table), "trade_date", "left_anti")
    todo = rows.join(F.broadcast(todo_days), "trade_date", "left_semi").persist()
    store.write_partitions(todo, f"{lake_dir}/{table}", ["trade_date"])
    counts = todo.groupBy("trade_date").agg(F.count(F.lit(1)).alias("n"))
    marks = todo_days.join(counts, "trade_date", "left").select(
        F.lit(table).alias("table_name"), F.col("trade_date").alias("day"),
        F.coalesce("n", F.lit(0)).alias("n_rows"),
        F.when(F.col("n").isNull(), "empty").otherwise("loaded").alias("status"))
    store.append_ledger(spark, f"{lake_dir}/_ledger", marks)
    todo.unpersist()


def ledger_view(spark: SparkSession, lake_dir: str, tables) -> DataFrame:
    led = store.latest_ledger(store.read_ledger(spark, f"{lake_dir}/_ledger"))
    return led.where(F.col("table_name").isin(list(tables))).select("table_name", "day", "n_rows", "status")


def load_index_weights(spark: SparkSession, weights: DataFrame, lake_dir: str) -> DataFrame:
    """Write one partition per (index, snapshot date), skipping written ones; per-index cursors."""
    led = store.latest_ledger(store.read_ledger(spark, f"{lake_dir}/_ledger")).where(
        F.col("table_name").startswith("index_weight/"))
    done = led.select(F.substring_index("table_name", "/", -1).alias("index_code"), F.col("day").alias("trade_date"))
    todo = weights.join(done, ["index_code", "trade_date"], "left_anti").persist()
    store.write_partitions(todo, f"{lake_dir}/index_weight", ["index_code", "trade_date"])
    counts = todo.groupBy("index_code", "trade_date").agg(F.count(F.lit(1)).alias("n_rows"))
    store.append_ledger(spark, f"{lake_dir}/_ledger", counts.select(
        F.concat(F.lit("index_weight/"), "index_code").alias("table_name"), F.col("trade_date").alias("day"),
        "n_rows", F.lit("loaded").alias("status")))
    todo.unpersist()
    return index_weight_cursors(spark, lake_dir)


def index_weight_cursors(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Per index: the cursor (largest loaded snapshot date; it never moves back), snapshots and rows."""
    led = store.latest_ledger(store.read_ledger(spark, f"{lake_dir}/_ledger")).where(
        F.col("table_name").startswith("index_weight/"))
    return led.groupBy(F.substring_index("table_name", "/", -1).alias("index_code")).agg(
        F.max("day").alias("last_date"), F.countDistinct("day").alias("snapshots"),
        F.sum("n_rows").cast("long").alias("n_rows"))


def conform(df: DataFrame, columns, types=None) -> DataFrame:
    """Declared columns in order (absent ones as typed nulls); extra columns dropped."""
    types = types or {}
    cols = []
    for c in columns:
        t = types.get(c, "string")
        cols.append(F.col(c).cast(t).alias(c) if c in df.columns else F.lit(None).cast(t).alias(c))
    return df.select(*cols)


def refresh_stock_list(spark: SparkSession, landed: DataFrame, lake_dir: str) -> DataFrame:
    """Replace the stock-list snapshot whole with the landed list, conformed to its 17 columns."""
    path = f"{lake_dir}/stock_basic"
    store.write_snapshot(conform(landed, catalog.STOCK_BASIC_COLUMNS), path)
    return spark.read.schema(catalog.STOCK_BASIC).parquet(path)


def load_weekly(spark: SparkSession, landed: DataFrame, lake_dir: str, table: str = "fut_weekly_detail") -> str:
    """Write weekly statistics, one partition per ISO week under its Monday; returns the table path.

    Loaded weeks stay as they are. A week without rows gets no ledger entry, so the load's last week doesn't move past
    it and a later run takes its rows.
    """
    monday = F.date_format(F.date_trunc("week", F.to_date("week_date", "yyyyMMdd")), "yyyyMMdd")
    rows = landed.where(F.col("week_date").isNotNull()).withColumn("monday", monday)
    # one entry per calendar week at most
    todo = [r.monday for r in rows.select("monday").distinct().join(
        loaded_days(spark, lake_dir, table), F.col("monday") == F.col("trade_date"), "left_anti").collect()]
    path = f"{lake_dir}/{table}"
    if todo:
        rows = rows.where(F.col("monday").isin(todo))
        store.write_partitions(rows, path, ["monday"])
        store.append_ledger(spark, f"{lake_dir}/_ledger", rows.groupBy("monday").count().select(
            F.lit(table).alias("table_name"), F.col("monday").alias("day"), F.col("count").alias("n_rows"),
            F.lit("loaded").alias("status")))
    return path


def ledger_status(tables: dict[str, DataFrame], trade_cal: DataFrame) -> DataFrame:
    """Per table: last loaded date, loaded days, and SSE open days inside its span without rows."""
    present = None
    for name, df in tables.items():
        d = df.select(F.lit(name).alias("table_name"), "trade_date").distinct()
        present = d if present is None else present.unionByName(d)
    spans = present.groupBy("table_name").agg(F.min("trade_date").alias("s"), F.max("trade_date").alias("e"),
                                               F.count(F.lit(1)).alias("loaded_days"))
    latest = latest_by_key(trade_cal.select("exchange", "cal_date", "is_open", "fetched_at"),
                           ["exchange", "cal_date"], "fetched_at")
    open_days = latest.where((F.col("exchange") == "SSE") & is_open_text("is_open")).select(
        F.col("cal_date").alias("trade_date"))
    # One span row per table: a tiny side.
    in_span = open_days.join(F.broadcast(spans.select("table_name", "s", "e")),
                             F.col("trade_date").between(F.col("s"), F.col("e")))
    missing = in_span.select("table_name", "trade_date").join(present, ["table_name", "trade_date"], "left_anti")
    per_table = missing.groupBy("table_name").agg(F.count(F.lit(1)).alias("open_days_missing"))
    return spans.join(per_table, "table_name", "left").select(
        "table_name", F.col("e").alias("last_date"), "loaded_days",
        F.coalesce("open_days_missing", F.lit(0)).cast("long").alias("open_days_missing"))


# ---- jobs over the landed tables -------------------------------------------------------------


def daily_bar_load_job(spark: SparkSession, source_dir: str, today: str = "20241231") -> DataFrame:
    """Load the landed bars into a fresh store; the stored rows."""
    lake = fresh_dir(spark, "daily")
    path = load_daily_bars(spark, read_landed(spark, source_dir, "daily_kline"), merged_calendar(spark, source_dir),
                           lake, today)
    return read_daily_bars(spark, path)


def st_suspend_day_load_job(spark: SparkSession, source_dir: str, start_date: str = "20230103",
                            end_date: str = "20241231") -> DataFrame:
    """Natural-day loads of ST flags and suspensions into a fresh store; the ledger."""
    lake = fresh_dir(spark, "st-suspend")
    load_natural_days(spark, read_landed(spark, source_dir, "stock_st"), "stock_st", lake, start_date, end_date)
    suspend = read_landed(spark, source_dir, "suspend_d").where(F.col("suspend_type") == "S")
    load_natural_days(spark, suspend, "suspend_d", lake, start_date, end_date)
    return ledger_view(spark, lake, ["stock_st", "suspend_d"])


def index_weight_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load index-weight snapshots into a fresh store; the per-index cursors."""
    lake = fresh_dir(spark, "index-weight")
    return load_index_weights(spark, read_landed(spark, source_dir, "index_weight"), lake)


def stock_list_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh a fresh stock-list snapshot from the landed list; the stored snapshot."""
    lake = fresh_dir(spark, "stock-list")
    return refresh_stock_list(spark, read_raw(spark, source_dir, "stock_basic"), lake)


def load_ledger_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load status of the six daily tables, each taken as loaded from its landed rows."""
    tables = {t: read_landed(spark, source_dir, t) for t in
              ("daily_kline", "adj_factor", "daily_basic", "stk_limit", "stock_st", "suspend_d")}
    return ledger_status(tables, read_landed(spark, source_dir, "trade_cal"))


def weekly_report_load_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the landed weekly futures statistics into a fresh store; the stored rows with their week's Monday."""
    path = load_weekly(spark, feed_table(spark, source_dir, "fut_weekly_detail").select(
        *SPECS["fut_weekly_detail"].columns), fresh_dir(spark, "weekly"))
    return store.read_open(spark, path, ["monday"])


# ---- reference SQL ----------------------------------------------------------------------------

_MERGED = """
merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true WHEN lower(trim(is_open)) IN ('0', 'false') THEN false
    END AS is_open
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
)"""


def _nn(c: str) -> str:
    return f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END"


# Bars of each SSE open day up to 2024-12-31 from the day's first landing date.
DAILY_BAR_LOAD_SQL = "WITH" + _MERGED + """,
first AS (SELECT trade_date, CAST(min(fetched_at) AS DATE) AS d FROM daily_kline GROUP BY trade_date)
SELECT """ + ", ".join(c if c in ("ts_code", "trade_date") else f"{_nn(c)} AS {c}" for c in BAR_COLUMNS) + """
FROM daily_kline k JOIN first f USING (trade_date)
WHERE CAST(k.fetched_at AS DATE) = f.d
  AND trade_date IN (SELECT cal_date FROM merged WHERE exchange = 'SSE' AND is_open AND cal_date <= '20241231')
"""

# Ledger of the natural-day ST and suspension loads from 2023-01-03 to 2024-12-31.
ST_SUSPEND_DAY_LOAD_SQL = """
WITH days AS (SELECT strftime(d, '%Y%m%d') AS day
              FROM generate_series(DATE '2023-01-03', DATE '2024-12-31', INTERVAL 1 DAY) t(d)),
st AS (SELECT trade_date AS day, count(*) AS n FROM stock_st GROUP BY 1),
sp AS (SELECT trade_date AS day, count(*) AS n FROM suspend_d WHERE suspend_type = 'S' GROUP BY 1)
SELECT 'stock_st' AS table_name, day, coalesce(n, 0)::BIGINT AS n_rows,
       CASE WHEN n IS NULL THEN 'empty' ELSE 'loaded' END AS status
FROM days LEFT JOIN st USING (day)
UNION ALL
SELECT 'suspend_d', day, coalesce(n, 0)::BIGINT, CASE WHEN n IS NULL THEN 'empty' ELSE 'loaded' END
FROM days LEFT JOIN sp USING (day)
"""

# Per-index cursors after loading every landed snapshot.
INDEX_WEIGHT_LOAD_SQL = """
SELECT index_code, max(trade_date) AS last_date, count(DISTINCT trade_date) AS snapshots, count(*) AS n_rows
FROM index_weight GROUP BY index_code
"""

# The stock-list snapshot: the landed list as is.
STOCK_LIST_REFRESH_SQL = """
SELECT ts_code, symbol, name, area, industry, fullname, enname, cnspell, market, exchange, curr_type, list_status,
       list_date, delist_date, is_hs, act_name, act_ent_type
FROM stock_basic
"""

_STATUS_TABLES = ("daily_kline", "adj_factor", "daily_basic", "stk_limit", "stock_st", "suspend_d")

# Load status of the six daily tables.
LOAD_LEDGER_STATUS_SQL = """
WITH present AS (""" + "\n  UNION ".join(
    f"SELECT DISTINCT '{t}' AS table_name, trade_date FROM {t}" for t in _STATUS_TABLES) + """),
cal AS (
  SELECT cal_date FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn
                        FROM trade_cal)
  WHERE rn = 1 AND exchange = 'SSE' AND is_open IN ('1', 'true')
),
spans AS (SELECT table_name, min(trade_date) AS s, max(trade_date) AS e, count(*) AS loaded_days
          FROM present GROUP BY 1),
missing AS (
  SELECT sp.table_name, count(*) AS n FROM spans sp JOIN cal ON cal.cal_date BETWEEN sp.s AND sp.e
  WHERE (sp.table_name, cal.cal_date) NOT IN (SELECT (table_name, trade_date) FROM present)
  GROUP BY 1
)
SELECT spans.table_name, e AS last_date, loaded_days, coalesce(n, 0)::BIGINT AS open_days_missing
FROM spans LEFT JOIN missing USING (table_name)
"""


def partition_inventory_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data files of a freshly loaded daily bar table: path, bytes, partition day, malformed folder flag."""
    from bourse.sources.inventory import partition_inventory

    lake = fresh_dir(spark, "inventory")
    path = load_daily_bars(spark, read_landed(spark, source_dir, "daily_kline"), merged_calendar(spark, source_dir),
                           lake)
    return partition_inventory(spark, path, "trade_date")
