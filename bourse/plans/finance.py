"""Financial statements: window replacement, fetch cursors and reads.

A fetch asks for one stock's rows in a window and may find none. Applying fetches in the order of ``fetched_at``,
``win_start``, ``win_end``, each accepted fetch deletes the stock's stored rows inside its window and inserts its own.
The final store is therefore declarative: a row survives unless a later accepted fetch of the same stock covers its
date. That is one anti-join per stock against its (few) later windows, not a loop over fetches.

A store is a folder with the rows, in parts by stock and table, and the log of all fetches with the reasons of rejected
ones. New fetches join the log first, so it matters neither in which order they arrive nor whether they are applied
twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse import catalog
from bourse.functions.flags import is_valid_finance_code
from bourse.session import fresh_dir
from bourse.sources import store
from bourse.sources.feeds import STATEMENT_TABLES
from bourse.sources.landed import nan_to_null, read_landed, read_raw

FETCH_KEY = ["api", "ts_code", "win_start", "win_end", "fetched_at"]
STORED_COLUMNS = catalog.columns(catalog.INCOME) + ["source_extension"]
FIRST_START = "20000101"
# Parts of a store, each with the stocks whose codes' hashes fall in it.
BUCKETS = 16

# Range column of each statement table.
STATEMENT_RANGE_COLUMNS = {
    "income": "ann_date", "balancesheet": "ann_date", "cashflow": "ann_date", "dividend": "end_date",
    "forecast": "ann_date", "express": "ann_date", "fina_indicator": "end_date", "fina_audit": "ann_date",
    "fina_mainbz": "end_date", "disclosure_date": "end_date",
}


def range_value() -> Column:
    """The date of a row that its table's fetch windows bound."""
    by_period = [api for api, column in STATEMENT_RANGE_COLUMNS.items() if column == "end_date"]
    return F.when(F.col("api").isin(by_period), F.col("end_date")).otherwise(F.col("ann_date"))


def judge_fetches(rows: DataFrame, fetches: DataFrame) -> DataFrame:
    """One row per fetch: row count, acceptance and the reason for a rejection."""
    date = range_value()
    outside = date.isNull() | (date < F.col("win_start")) | (date > F.col("win_end"))
    found = rows.groupBy(*FETCH_KEY).agg(F.count(F.lit(1)).alias("n_rows"), F.max(outside).alias("outside"))
    reason = (F.when(F.col("error").isNotNull(), F.concat(F.lit("fetch failed: "), "error"))
              .when(~is_valid_finance_code("ts_code"), "malformed ts_code")
              .when(F.col("outside"), "date null or outside window"))
    return fetches.select(*FETCH_KEY, "error").join(found, FETCH_KEY, "left").select(
        *FETCH_KEY, F.coalesce("n_rows", F.lit(0)).alias("n_rows"), reason.isNull().alias("accepted"),
        reason.alias("reason"))


def surviving_rows(rows: DataFrame, judged: DataFrame) -> DataFrame:
    """Rows of accepted fetches that no later accepted fetch replaces."""
    accepted = judged.where("accepted").select(*FETCH_KEY)
    later = accepted.select(*[F.col(c).alias(f"later_{c}") for c in FETCH_KEY])
    order = ("fetched_at", "win_start", "win_end")
    replaced = ((F.col("api") == F.col("later_api")) & (F.col("ts_code") == F.col("later_ts_code"))
                & (F.struct(*[F.col(f"later_{c}").alias(c) for c in order]) > F.struct(*order))
                & range_value().between(F.col("later_win_start"), F.col("later_win_end")))
    return rows.join(accepted, FETCH_KEY, "left_semi").join(later, replaced, "left_anti")


def code_bucket() -> Column:
    """The part of a store that a stock's rows and fetches lie in."""
    return F.pmod(F.xxhash64("ts_code"), F.lit(BUCKETS)).cast("int")


def refresh_store(spark: SparkSession, rows: DataFrame, fetches: DataFrame, path: str) -> None:
    """Apply fetches to the store at ``path``, rewriting only the parts of the stocks that they ask for.

    ``rows`` without a fetch are ignored, a fetch without rows only deletes, and fetches that the store has seen
    change nothing. Columns that no schema declares are kept. Rows of rejected fetches go to ``rejected``. The log of
    fetches is written last, so a run that stopped in between is simply repeated.
    """
    work = fresh_dir(spark, "refresh")
    rows = rows.join(fetches.select(*FETCH_KEY), FETCH_KEY, "left_semi")
    judged = judge_fetches(rows, fetches).withColumn("bucket", code_bucket())
    log = spark.read.parquet(f"{path}/fetches") if store.exists(spark, f"{path}/fetches") else None
    if log is not None:
        judged = judged.join(log, FETCH_KEY, "left_anti")
    judged.write.parquet(f"{work}/judged")
    judged = fresh = spark.read.parquet(f"{work}/judged")
    touched = [row[0] for row in fresh.select("bucket").distinct().collect()]  # BUCKETS at most
    if not touched:
        return
    rows = rows.join(fresh.select(*FETCH_KEY), FETCH_KEY, "left_semi")
    rows.join(fresh.where(~F.col("accepted")).select(*FETCH_KEY, "reason"), FETCH_KEY).write.mode("append").parquet(
        f"{path}/rejected")
    if log is not None:
        log = log.where(F.col("bucket").cast("int").isin(touched)).withColumn("bucket", code_bucket())
        known = read_store(spark, path, touched).join(log.select(*FETCH_KEY), FETCH_KEY, "left_semi")
        judged, rows = fresh.unionByName(log), rows.unionByName(known, allowMissingColumns=True)
    judged.write.parquet(f"{work}/fetches")
    judged = spark.read.parquet(f"{work}/fetches")
    # a part that loses its last row still has to be replaced
    marks = judged.select("bucket", "api").distinct()
    kept = surviving_rows(rows, judged).withColumn("bucket", code_bucket()).unionByName(marks, allowMissingColumns=True)
    kept.write.parquet(f"{work}/rows")
    store.write_partitions(spark.read.parquet(f"{work}/rows"), f"{path}/rows", ["bucket", "api"], large=True)
    store.write_partitions(judged, f"{path}/fetches", ["bucket"])


def read_store(spark: SparkSession, path: str, buckets: list[int] | None = None) -> DataFrame:
    """Stored rows with the fetch that brought them and every vendor column."""
    rows = store.read_open(spark, f"{path}/rows", ["api"]).where(F.col("ts_code").isNotNull())
    return (rows if buckets is None else rows.where(F.col("bucket").cast("int").isin(buckets))).drop("bucket")


def read_rejected(spark: SparkSession, path: str) -> DataFrame:
    """Fetches that the store didn't take, with the reason."""
    return spark.read.parquet(f"{path}/fetches").where(~F.col("accepted"))


def next_cursor(cursor: Column, fetch: Column) -> Column:
    """Move a cursor to a fetch's end if the fetch continues the covered span and ends later."""
    next_day = F.date_format(F.date_add(F.to_date(cursor, "yyyyMMdd"), 1), "yyyyMMdd")
    continues = F.when(cursor.isNull(), fetch["win_start"] <= FIRST_START).otherwise(fetch["win_start"] <= next_day)
    return F.when(continues & (cursor.isNull() | (fetch["win_end"] > cursor)), fetch["win_end"]).otherwise(cursor)


def resume_cursors(judged: DataFrame) -> DataFrame:
    """Per stock code: the cursor after all fetches and the start of its next incremental fetch."""
    # a stock's list holds one entry per fetch, not per row
    fetch = F.when(F.col("accepted"), F.struct("fetched_at", "win_start", "win_end"))
    walked = judged.groupBy("ts_code").agg(F.array_sort(F.collect_list(fetch)).alias("fetches"))
    cursors = walked.select("ts_code", F.aggregate("fetches", F.lit(None).cast("string"), next_cursor).alias("cursor"))
    nxt = F.date_format(F.date_add(F.to_date("cursor", "yyyyMMdd"), 1), "yyyyMMdd")
    return cursors.select("ts_code", "cursor", F.coalesce(nxt, F.lit(FIRST_START)).alias("next_start"))


def statement_read(store: DataFrame, ts_code=None, ann_date=None, start_date=None, end_date=None, period=None,
                   range_column: str = "ann_date", fields=None, offset=None, limit=None, **filters) -> DataFrame:
    """Read stored statements: code list, a day or range on ``range_column``, period, any IN filters."""
    from bourse.operators.select import and_all, check_paging, date_filter, in_filter, parse_fields

    check_paging(offset, limit)
    if ann_date is not None and range_column == "ann_date" and (start_date or end_date):
        raise ValueError("give either ann_date or a start_date/end_date range, not both")
    conds = [in_filter("ts_code", ts_code)]
    if range_column == "ann_date":
        conds.append(date_filter("ann_date", ann_date, start_date, end_date))
    else:
        conds.append(date_filter(range_column, None, start_date, end_date))
        if ann_date is not None:
            conds.append(F.col("ann_date") == ann_date)
    if period is not None:
        conds.append(F.col("end_date") == period)
    for name, values in filters.items():
        if name not in store.columns:
            raise ValueError(f"unknown filter column {name}")
        conds.append(in_filter(name, values if not isinstance(values, str) else values))
    cols = parse_fields(fields, store.columns)
    df = store
    cond = and_all(conds)
    if cond is not None:
        df = df.where(cond)
    df = df.orderBy(F.col("ts_code").asc_nulls_last(), F.col(range_column).asc_nulls_last())
    if offset:
        df = df.offset(int(offset))
    if limit is not None:
        df = df.limit(int(limit))
    return df.select(*cols)


# ---- jobs over the landed tables -------------------------------------------------------------


def income_fetches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Landed income rows and their fetches, which no log lists: each is known by its rows."""
    raw = nan_to_null(read_raw(spark, source_dir, "income"))
    types = {f.name: f.dataType for f in catalog.INCOME.fields}
    rows = raw.select(F.lit("income").alias("api"),
                      *[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in raw.columns])
    return rows, rows.select(*FETCH_KEY, F.lit(None).cast("string").alias("error")).distinct()


def income_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """The income statements after every landed fetch: declared columns first, then any others."""
    path = fresh_dir(spark, "income")
    refresh_store(spark, *income_fetches(spark, source_dir), path)
    rows = read_store(spark, path)
    extra = [c for c in rows.columns if c not in STORED_COLUMNS + FETCH_KEY]
    return rows.select(*STORED_COLUMNS, *extra)


def finance_window_replace_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply every landed income fetch to a fresh store; the stored rows."""
    return income_store(spark, source_dir)


def finance_resume_cursor_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per stock, the finance cursor and the next fetch start."""
    return resume_cursors(judge_fetches(*income_fetches(spark, source_dir)))


def income_read_job(spark: SparkSession, source_dir: str, ts_code=None, ann_date=None, start_date: str = "20240101",
                    end_date: str = "20241231", period=None, fields=None, offset=None, limit=None,
                    **filters) -> DataFrame:
    """Stored income statements announced in 2024 (by default), in code and date order; other columns filter too."""
    if ann_date is not None and (start_date, end_date) == ("20240101", "20241231"):
        start_date = end_date = None
    return statement_read(income_store(spark, source_dir), ts_code, ann_date, start_date, end_date, period, "ann_date",
                          fields, offset, limit, **filters)


def statement_store(spark: SparkSession, source_dir: str) -> str:
    """Apply every landed fetch of the nine other statement tables to a fresh store; its path."""
    path = fresh_dir(spark, "statements")
    fetches = read_raw(spark, source_dir, "finance_fetch").where(F.col("api").isin(*STATEMENT_TABLES)).distinct()
    refresh_store(spark, nan_to_null(read_raw(spark, source_dir, "report_feed")), fetches, path)
    return path


def finance_store_refresh_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Refresh the nine statement tables; per table and stock, the fetches taken and the rows then stored."""
    path = statement_store(spark, source_dir)
    key = ["api", "ts_code"]
    fetches = spark.read.parquet(f"{path}/fetches").groupBy(*key).agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected"))
    stored = read_store(spark, path).withColumn("day", range_value()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("stored_rows"), F.min("day").alias("first_date"), F.max("day").alias("last_date"))
    return fetches.join(stored, key, "left").fillna(0, ["stored_rows"])


def finance_statement_reads_job(spark: SparkSession, source_dir: str, table: str | None = None, **kwargs) -> DataFrame:
    """Read one stored statement table by codes, range, period or any column; without a name, the rows of all nine.

    Business segments take ``type`` as a filter of their kind of split (``bz_code``).
    """
    if table is not None and table not in STATEMENT_TABLES:
        raise ValueError(f"{table} is not a statement table")
    rows = read_store(spark, statement_store(spark, source_dir)).drop("win_start", "win_end", "fetched_at")
    if table is None:
        return rows
    if table == "fina_mainbz" and "type" in kwargs:
        kwargs["bz_code"] = kwargs.pop("type")
    return statement_read(rows.where(F.col("api") == table).drop("api"),
                          range_column=STATEMENT_RANGE_COLUMNS[table], **kwargs)


# ---- reference SQL ----------------------------------------------------------------------------

ACCEPTED_SQL = """
WITH inc AS (SELECT * REPLACE (""" + ", ".join(
    f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE {c} END AS {c}"
    for c in catalog.INCOME_NUMBER_COLUMNS) + """) FROM income),
f AS (
  SELECT ts_code, win_start, win_end, fetched_at,
    bool_or(NOT coalesce(regexp_full_match(ts_code, 'T?[0-9]{6}\\.[A-Z]+'), false)
            OR ann_date IS NULL OR ann_date < win_start OR ann_date > win_end) AS bad
  FROM inc GROUP BY ALL
),
ok AS (SELECT * FROM f WHERE NOT bad),
rows AS (SELECT inc.* FROM inc JOIN ok USING (ts_code, win_start, win_end, fetched_at)),
store AS (
  SELECT r.* FROM rows r
  WHERE NOT EXISTS (SELECT 1 FROM ok l WHERE l.ts_code = r.ts_code AND l.fetched_at > r.fetched_at
                    AND r.ann_date BETWEEN l.win_start AND l.win_end)
)"""

# The statement store after applying every landed fetch in landing order.
FINANCE_WINDOW_REPLACE_SQL = ACCEPTED_SQL + "\nSELECT " + ", ".join(STORED_COLUMNS) + " FROM store\n"

# Stored income statements announced in 2024, by code and announcement date.
INCOME_READ_SQL = ACCEPTED_SQL + "\nSELECT " + ", ".join(STORED_COLUMNS) + """ FROM store
WHERE ann_date >= '20240101' AND ann_date <= '20241231'
ORDER BY ts_code ASC NULLS LAST, ann_date ASC NULLS LAST
"""

# Fetches taken and rows stored per statement table and stock.
FINANCE_STORE_REFRESH_SQL = """
WITH r AS (SELECT *, CASE WHEN api IN ('dividend', 'fina_indicator', 'fina_mainbz', 'disclosure_date')
                          THEN end_date ELSE ann_date END AS day FROM report_feed),
bad AS (SELECT DISTINCT api, ts_code, win_start, win_end, fetched_at FROM r
        WHERE day IS NULL OR day NOT BETWEEN win_start AND win_end),
f AS (SELECT f.*, error IS NULL AND regexp_full_match(ts_code, 'T?[0-9]{6}\\.[A-Z]+') AND NOT EXISTS (
        SELECT 1 FROM bad b WHERE (b.api, b.ts_code, b.win_start, b.win_end, b.fetched_at)
                                = (f.api, f.ts_code, f.win_start, f.win_end, f.fetched_at)) AS ok
      FROM finance_fetch f),
s AS (SELECT r.* FROM r JOIN f USING (api, ts_code, win_start, win_end, fetched_at) WHERE ok AND NOT EXISTS (
        SELECT 1 FROM f l WHERE l.ok AND l.api = r.api AND l.ts_code = r.ts_code
          AND (l.fetched_at, l.win_start, l.win_end) > (r.fetched_at, r.win_start, r.win_end)
          AND r.day BETWEEN l.win_start AND l.win_end)),
n AS (SELECT api, ts_code, count(*) AS stored_rows, min(day) AS first_date, max(day) AS last_date FROM s GROUP BY ALL)
SELECT api, ts_code, count(*) FILTER (ok) AS accepted, count(*) FILTER (NOT ok) AS rejected,
       coalesce(any_value(stored_rows), 0) AS stored_rows, any_value(first_date) AS first_date,
       any_value(last_date) AS last_date
FROM f LEFT JOIN n USING (api, ts_code) GROUP BY ALL
"""
