"""Plan which date windows of the statement tables must be fetched again.

The vendor cuts long answers off at a row limit, so a fetch that reaches the limit may lack rows: it never counts as
complete, and what it asked for is asked again in halves. The plan is worked out per table and stock from the fetches'
first and last days alone. These days split the calendar into steps; a step is covered or not as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse.functions.dates import compact, to_date
from bourse.plans.finance import FIRST_START
from bourse.session import fresh_dir
from bourse.sources.landed import read_raw

# Most rows of one answer per statement table; other tables take the default.
ROW_LIMITS = {"forecast": 3500}
DEFAULT_ROW_LIMIT = 100
# Tables that the vendor doesn't serve by date.
UNDATED_TABLES = ("dividend", "disclosure_date")
KEY = ["api", "ts_code"]


def judged_fetches(fetches: DataFrame, row_limit: int | None = None) -> DataFrame:
    """Usable fetches with their first and last ``day`` and whether they are ``capped``; failed ones are left out."""
    limit = F.lit(row_limit) if row_limit else F.lit(DEFAULT_ROW_LIMIT)
    if not row_limit:
        for api, own in ROW_LIMITS.items():
            limit = F.when(F.col("api") == api, own).otherwise(limit)
    return (fetches.where(F.col("error").isNull() & F.col("n_rows").isNotNull())
            .select(*KEY, to_date("win_start").alias("first"), to_date("win_end").alias("last"),
                    (F.col("n_rows") >= limit).alias("capped"))
            .where(F.col("first") <= F.col("last")))


def _mark(day: Column, cover: int = 0, cut: bool = False, single: bool = False) -> Column:
    return F.struct(day.alias("day"), F.lit(cover).alias("cover"), F.lit(cut).alias("cut"), F.lit(single).alias("single"))


def windows_to_fetch(fetches: DataFrame, end_date: str, start_date: str = FIRST_START,
                     row_limit: int | None = None) -> DataFrame:
    """One row per window to fetch: api, ts_code, win_start, win_end and saturated.

    ``fetches`` lists api, ts_code, win_start, win_end, n_rows and error. Days from ``start_date`` to ``end_date`` that no
    complete fetch covers are open. Neighbouring open days form a window, cut where a capped fetch begins, ends and has
    its middle. ``saturated`` marks single days that were capped already and can't be halved further.
    """
    dated = fetches.where(~F.col("api").isin(*UNDATED_TABLES))
    begin, end = (F.to_date(F.lit(day), "yyyyMMdd") for day in (start_date, end_date))
    after = F.date_add(end, 1)
    first, last = F.col("first"), F.col("last")
    half = F.date_add(first, F.floor(F.datediff(last, first) / 2).cast("int") + 1)
    one_day = F.col("capped") & (first == last)
    marks = F.when(F.col("capped"), F.array(
        F.struct(first.alias("day"), F.lit(0).alias("cover"), F.lit(True).alias("cut"), one_day.alias("single")),
        _mark(F.date_add(last, 1), cut=True), _mark(half, cut=True))).otherwise(F.array(
            _mark(F.greatest(first, begin), 1), _mark(F.greatest(F.date_add(last, 1), begin), -1)))
    span = dated.select(*KEY).distinct().select(*KEY, F.explode(F.array(_mark(begin), _mark(after))).alias("mark"))
    steps = (judged_fetches(dated, row_limit).select(*KEY, F.explode(marks).alias("mark")).unionByName(span)
             .select(*KEY, "mark.*").where(F.col("day").between(begin, after))
             # at most one row per stock and day from here on, however often it was fetched
             .groupBy(*KEY, "day").agg(F.sum("cover").alias("cover"), F.max("cut").alias("cut"), F.max("single").alias("single")))
    by_day = Window.partitionBy(*KEY).orderBy("day")
    steps = steps.withColumns({"covered": F.sum("cover").over(by_day) > 0, "until": F.lead("day").over(by_day)})
    fresh = F.col("cut") | F.coalesce(F.lag("covered").over(by_day), F.lit(True))
    steps = steps.withColumn("fresh", fresh).where(~F.col("covered") & F.col("until").isNotNull())
    windows = steps.withColumn("window", F.sum(F.col("fresh").cast("int")).over(by_day)).groupBy(*KEY, "window").agg(
        F.min("day").alias("first"), F.date_sub(F.max("until"), 1).alias("last"), F.max("single").alias("single"))
    return windows.select(*KEY, compact("first").alias("win_start"), compact("last").alias("win_end"),
                          (F.col("single") & (F.col("first") == F.col("last"))).alias("saturated"))


def write_work_list(plan: DataFrame, path: str) -> DataFrame:
    """Store a plan: windows for the next run under ``windows``, days that can't be halved under ``errors``."""
    plan.write.parquet(f"{path}/plan")
    stored = plan.sparkSession.read.parquet(f"{path}/plan")
    stored.where(~F.col("saturated")).drop("saturated").write.parquet(f"{path}/windows")
    stored.where("saturated").select(*KEY, F.col("win_start").alias("day"), F.lit(
        "a single day reaches the row limit").alias("error")).write.parquet(f"{path}/errors")
    return stored


def finance_refetch_plan_job(spark: SparkSession, source_dir: str, end_date: str = "20241231",
                             row_limit: int | None = 10) -> DataFrame:
    """Write the work list that the landed fetch log leaves; all its windows."""
    plan = windows_to_fetch(read_raw(spark, source_dir, "finance_fetch"), end_date, row_limit=row_limit)
    return write_work_list(plan, fresh_dir(spark, "refetch"))


# Windows to fetch again, worked out day by day.
FINANCE_REFETCH_PLAN_SQL = """
WITH f AS (
  SELECT api, ts_code, n_rows >= 10 AS capped, try_strptime(win_start, '%Y%m%d')::DATE AS s,
         try_strptime(win_end, '%Y%m%d')::DATE AS e
  FROM finance_fetch WHERE error IS NULL AND n_rows IS NOT NULL AND api NOT IN ('dividend', 'disclosure_date')),
ok AS (SELECT * FROM f WHERE s <= e),
days AS (SELECT unnest(generate_series(DATE '2000-01-01', DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS day),
keys AS (SELECT DISTINCT api, ts_code FROM finance_fetch WHERE api NOT IN ('dividend', 'disclosure_date')),
covered AS (SELECT DISTINCT api, ts_code, unnest(generate_series(s, e, INTERVAL 1 DAY))::DATE AS day FROM ok WHERE NOT capped),
cuts AS (SELECT DISTINCT api, ts_code, unnest([s, e + 1, s + ((e - s) // 2 + 1)::INT]) AS day FROM ok WHERE capped),
open AS (
  SELECT k.api, k.ts_code, d.day, c.day IS NOT NULL AS cut FROM keys k CROSS JOIN days d
  LEFT JOIN cuts c ON (c.api, c.ts_code, c.day) = (k.api, k.ts_code, d.day)
  WHERE NOT EXISTS (SELECT 1 FROM covered o WHERE (o.api, o.ts_code, o.day) = (k.api, k.ts_code, d.day))),
fresh AS (
  SELECT *, cut OR coalesce(lag(day) OVER w, DATE '1900-01-01') < day - 1 AS fresh FROM open
  WINDOW w AS (PARTITION BY api, ts_code ORDER BY day)),
numbered AS (SELECT *, sum(fresh::INT) OVER (PARTITION BY api, ts_code ORDER BY day) AS n FROM fresh),
windows AS (SELECT api, ts_code, min(day) AS s, max(day) AS e FROM numbered GROUP BY api, ts_code, n)
SELECT w.api, w.ts_code, strftime(w.s, '%Y%m%d') AS win_start, strftime(w.e, '%Y%m%d') AS win_end,
  w.s = w.e AND EXISTS (SELECT 1 FROM ok WHERE capped AND (ok.api, ok.ts_code, ok.s, ok.e) = (w.api, w.ts_code, w.s, w.e))
  AS saturated
FROM windows w
"""
