"""Data-quality rules, findings, summaries and reports.

A finding is ``(table, date, severity, rule, count, message, sample)``: one
per rule and partition (trade day) where the rule fires. All row rules of a
table run in one scan: every row yields the array of rules it violates, which
is exploded and counted per ``(date, rule)``. Duplicate keys are found by
counting keys (an aggregate, combined map-side), not by a window over rows.
Samples hold at most five offending rows and never gather a whole group.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bourse import catalog
from bourse.operators import calendar as cal
from bourse.operators.sample import first_rows
from bourse.plans.adjust import latest_bars
from bourse.plans.calendar import merged_calendar
from bourse.session import fresh_dir
from bourse.sources.feeds import feed_rows
from bourse.sources.landed import read_landed

FINDING_COLUMNS = catalog.columns(catalog.FINDING)
SUMMARY_COLUMNS = catalog.columns(catalog.SUMMARY)
KEY = ["ts_code", "trade_date"]
NO_SAMPLE_TEXT = "[]"


def _null_or_nonpositive(c: str) -> Column:
    return F.col(c).isNull() | (F.col(c) <= 0)


def bar_rules() -> list[tuple[str, str, Column]]:
    """Row rules of a daily bar table: ``(rule, severity, fires)``; null comparisons never fire."""
    o, h, lo, c = F.col("open"), F.col("high"), F.col("low"), F.col("close")
    ohlc = (h < F.greatest(o, c)) | (lo > F.least(o, c)) | (h < lo)
    pct = F.when(F.col("pre_close") > 0,
                 F.abs((c / F.col("pre_close") - F.lit(1.0)) * F.lit(100.0) - F.col("pct_chg")) > F.lit(0.01))
    return [
        ("positive_prices", "fail", _null_or_nonpositive("open") | _null_or_nonpositive("high")
         | _null_or_nonpositive("low") | _null_or_nonpositive("close")),
        ("ohlc_relationship", "fail", F.coalesce(ohlc, F.lit(False))),
        ("positive_vol", "warn", _null_or_nonpositive("vol")),
        ("positive_amount", "warn", _null_or_nonpositive("amount")),
        ("pct_chg_consistency", "fail", F.coalesce(pct, F.lit(False))),
    ]


def factor_rules() -> list[tuple[str, str, Column]]:
    return [("positive_adj_factor", "fail", _null_or_nonpositive("adj_factor"))]


def _finish(counts: DataFrame, table: str, samples: DataFrame | None) -> DataFrame:
    """``(date, rule, severity, count)`` plus optional ``(date, rule, sample)`` to findings."""
    if samples is not None:
        counts = counts.join(samples, ["date", "rule"], "left")
        sample = F.coalesce(F.to_json(F.col("sample"), {"ignoreNullFields": "false"}), F.lit(NO_SAMPLE_TEXT))
    else:
        sample = F.lit(NO_SAMPLE_TEXT)
    message = F.format_string("%d rows fail %s", F.col("count"), F.col("rule"))
    return counts.select(F.lit(table).alias("table"), F.coalesce(F.col("date"), F.lit("")).alias("date"),
                         "severity", "rule", F.col("count").cast("long"), message.alias("message"),
                         sample.alias("sample"))


def row_rule_findings(df: DataFrame, table: str, rules, sample_columns) -> DataFrame:
    """Findings of per-row rules, one per (trade day, rule) that fires."""
    severities = F.create_map(*[x for r, s, _ in rules for x in (F.lit(r), F.lit(s))])
    fired = F.filter(F.array(*[F.when(cond, F.lit(rule)) for rule, _, cond in rules]), lambda x: x.isNotNull())
    hits = df.select(F.col("trade_date").alias("date"), F.explode(fired).alias("rule"), *sample_columns)
    counts = hits.groupBy("date", "rule").agg(F.count(F.lit(1)).alias("count"))
    counts = counts.withColumn("severity", severities[F.col("rule")])
    samples = first_rows(hits, ["date", "rule"], list(sample_columns), 5)
    return _finish(counts, table, samples)


def duplicate_key_findings(df: DataFrame, table: str, keys=KEY) -> DataFrame:
    """``duplicate_key`` (fail): rows whose key occurs more than once, all of them counted."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    counts = per_key.groupBy(F.col("trade_date").alias("date")).agg(F.sum("n").alias("count")).select(
        "date", F.lit("duplicate_key").alias("rule"), F.lit("fail").alias("severity"), "count"
    )
    samples = first_rows(per_key.select(F.col("trade_date").alias("date"), F.lit("duplicate_key").alias("rule"),
                                        *[k for k in keys if k != "trade_date"], "n"),
                         ["date", "rule"], [k for k in keys if k != "trade_date"], 5)
    return _finish(counts, table, samples)


def bar_findings(bars: DataFrame, table: str = "daily_kline") -> DataFrame:
    """Per-day findings of a bar table: duplicate keys and the five value rules."""
    cols = ["ts_code", "open", "high", "low", "close", "pre_close", "pct_chg", "vol", "amount"]
    return duplicate_key_findings(bars, table).unionByName(row_rule_findings(bars, table, bar_rules(), cols))


def factor_jumps(adj_factor: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Factor jumps over the whole range: previous factor > 0 and ``abs(f / prev - 1) > threshold``."""
    rows = adj_factor.select("ts_code", "trade_date", "adj_factor").distinct()
    w = Window.partitionBy("ts_code").orderBy("trade_date")
    prev = F.lag("adj_factor").over(w)
    jump = (prev > 0) & (F.abs(F.col("adj_factor") / prev - F.lit(1.0)) > F.lit(threshold))
    return rows.select("ts_code", "trade_date", "adj_factor", prev.alias("prev_factor"),
                       F.coalesce(jump, F.lit(False)).alias("_jump")).where("_jump").drop("_jump")


def factor_jump_findings(adj_factor: DataFrame, table: str = "adj_factor", threshold: float = 0.5) -> DataFrame:
    """One ``adj_factor_jump`` (warn) finding: number of jumps, dated by the first in code, date order."""
    jumps = factor_jumps(adj_factor, threshold)
    counts = jumps.agg(F.count(F.lit(1)).alias("count"), F.min(F.struct("ts_code", "trade_date")).alias("_f"))
    counts = counts.where(F.col("count") > 0).select(
        F.col("_f.trade_date").alias("date"), F.lit("adj_factor_jump").alias("rule"),
        F.lit("warn").alias("severity"), "count",
    )
    hits = jumps.select(F.lit("adj_factor_jump").alias("rule"), "ts_code", "trade_date", "adj_factor", "prev_factor")
    samples = first_rows(hits, ["rule"], ["ts_code", "trade_date"], 5).join(counts.select("date", "rule"), "rule")
    return _finish(counts, table, samples)


def factor_findings(adj_factor: DataFrame, table: str = "adj_factor", with_jumps: bool = True,
                    threshold: float = 0.5) -> DataFrame:
    """Findings of a factor table: per-day duplicate keys and non-positive factors, and range-wide jumps."""
    out = duplicate_key_findings(adj_factor, table).unionByName(
        row_rule_findings(adj_factor, table, factor_rules(), ["ts_code", "adj_factor"])
    )
    if with_jumps:
        out = out.unionByName(factor_jump_findings(adj_factor, table, threshold))
    return out


def coverage_findings(bars: DataFrame, adj_factor: DataFrame, min_ratio: float = 0.95,
                      table: str = "adj_factor") -> DataFrame:
    """Warn on days when under ``min_ratio`` of the day's bar codes have a factor row."""
    market = bars.select("ts_code", "trade_date").distinct()
    factor_codes = adj_factor.select("ts_code", "trade_date").distinct().withColumn("_f", F.lit(True))
    factor_days = adj_factor.select("trade_date").distinct()
    joined = market.join(factor_days, "trade_date", "left_semi").join(factor_codes, KEY, "left")
    per_day = joined.groupBy(F.col("trade_date").alias("date")).agg(
        F.count(F.lit(1)).alias("market"), F.count("_f").alias("covered")
    )
    low = per_day.where(F.col("covered") / F.col("market") < F.lit(min_ratio)).select(
        "date", F.lit("adjustment_market_coverage").alias("rule"), F.lit("warn").alias("severity"),
        (F.col("market") - F.col("covered")).alias("count"),
    )
    missing = joined.where(F.col("_f").isNull()).select(
        F.col("trade_date").alias("date"), F.lit("adjustment_market_coverage").alias("rule"), "ts_code"
    )
    return _finish(low, table, first_rows(missing, ["date", "rule"], ["ts_code"], 5))


def return_jumps(bars: DataFrame, adj_factor: DataFrame, threshold: float = 0.35) -> DataFrame:
    """Adjusted-close moves beyond ``threshold`` against the previous valid row of the stock.

    ``.BJ`` codes and non-positive adjusted closes are removed first.
    """
    b = latest_bars(bars).select("ts_code", "trade_date", "close")
    f = adj_factor.groupBy(*KEY).agg(F.max("adj_factor").alias("adj_factor"))
    rows = b.join(f, KEY, "inner").where(~F.col("ts_code").endswith(".BJ"))
    rows = rows.select("ts_code", "trade_date", (F.col("close") * F.col("adj_factor")).alias("adj_close"))
    rows = rows.where(F.col("adj_close") > 0)
    w = Window.partitionBy("ts_code").orderBy("trade_date")
    out = rows.select(
        "ts_code", "trade_date", F.lag("trade_date").over(w).alias("prev_trade_date"), "adj_close",
        F.lag("adj_close").over(w).alias("prev_adj_close"),
    )
    ret = F.col("adj_close") / F.col("prev_adj_close") - F.lit(1.0)
    out = out.where(F.col("prev_adj_close").isNotNull()).withColumn("ret", F.round(ret, 6))
    return out.where(F.abs(ret) > F.lit(threshold))


def return_jump_findings(jumps: DataFrame, table: str = "adj_factor") -> DataFrame:
    counts = jumps.groupBy(F.col("trade_date").alias("date")).agg(F.count(F.lit(1)).alias("count")).select(
        "date", F.lit("adjusted_return_jump").alias("rule"), F.lit("warn").alias("severity"), "count"
    )
    sample = first_rows(jumps.select(F.col("trade_date").alias("date"), F.lit("adjusted_return_jump").alias("rule"),
                                     "ts_code", "prev_trade_date", "adj_close", "prev_adj_close", "ret"),
                        ["date", "rule"], ["ts_code"], 5)
    return _finish(counts, table, sample)


def missing_partitions(expected_days: DataFrame, table_df: DataFrame, table: str) -> DataFrame:
    """``missing_partition`` (warn), count 1, for each expected day without rows."""
    present = table_df.select(F.col("trade_date").alias("cal_date")).distinct()
    missing = expected_days.join(present, "cal_date", "left_anti")
    return missing.select(F.lit(table).alias("table"), F.col("cal_date").alias("date"), F.lit("warn").alias("severity"),
                          F.lit("missing_partition").alias("rule"), F.lit(1).cast("long").alias("count"))


def _with_text(findings: DataFrame) -> DataFrame:
    return findings.select(
        "*", F.format_string("no rows stored for %s", F.col("date")).alias("message"), F.lit(NO_SAMPLE_TEXT).alias("sample")
    )


def summary(findings: DataFrame, scanned: dict[str, DataFrame], market: str = "stock") -> DataFrame:
    """Per checked table: partitions and rows scanned, pass flag, warn and fail finding counts."""
    per_table = findings.groupBy("table").agg(
        F.count_if(F.col("severity") == "warn").alias("warn"), F.count_if(F.col("severity") == "fail").alias("fail")
    )
    stats = None
    for name, df in scanned.items():
        s = df.agg(F.countDistinct("trade_date").alias("partitions"), F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table"), "partitions", "rows"
        )
        stats = s if stats is None else stats.unionByName(s)
    out = stats.join(per_table, "table", "left").select(
        "table", F.lit(market).alias("market"), "partitions", "rows",
        F.coalesce("warn", F.lit(0)).cast("long").alias("warn"), F.coalesce("fail", F.lit(0)).cast("long").alias("fail"),
    )
    passed = ((F.col("warn") + F.col("fail")) == 0) & (F.col("partitions") > 0)
    return out.select("table", "market", "partitions", "rows", F.when(passed, 1).otherwise(0).cast("long").alias("pass"),
                      "warn", "fail")


def full_run_findings(bars: DataFrame, adj_factor: DataFrame, calendar: DataFrame, start_date: str,
                      end_date: str, market: str = "stock") -> DataFrame:
    """All findings of a full-range run over stock bars and factors."""
    b = bars.where(F.col("trade_date").between(start_date, end_date))
    f = adj_factor.where(F.col("trade_date").between(start_date, end_date))
    expected = cal.market_trading_dates(calendar, market, start_date, end_date).select("cal_date")
    return (
        bar_findings(b, "daily_kline")
        .unionByName(_with_text(missing_partitions(expected, b, "daily_kline")))
        .unionByName(_with_text(missing_partitions(expected, f, "adj_factor")))
        .unionByName(factor_findings(f, "adj_factor"))
        .unionByName(coverage_findings(b, f))
        .unionByName(return_jump_findings(return_jumps(b, f)))
    )


def daily_run_findings(bars: DataFrame, adj_factor: DataFrame, calendar: DataFrame, date: str,
                       market: str = "stock") -> DataFrame:
    """A one-day run: only that day's partitions, so range-wide jump rules have no prior state."""
    b = bars.where(F.col("trade_date") == date)
    f = adj_factor.where(F.col("trade_date") == date)
    expected = cal.market_trading_dates(calendar, market, date, date).select("cal_date")
    return (
        bar_findings(b, "daily_kline")
        .unionByName(_with_text(missing_partitions(expected, b, "daily_kline")))
        .unionByName(_with_text(missing_partitions(expected, f, "adj_factor")))
        .unionByName(factor_findings(f, "adj_factor", with_jumps=False))
        .unionByName(coverage_findings(b, f))
    )


def write_report(spark: SparkSession, findings: DataFrame, summary_df: DataFrame, report_dir: str,
                 run_info: dict) -> dict:
    """Write a run folder: findings table (Parquet), summary and findings CSV, metadata JSON.

    Returns the metadata, whose ``status`` is ``failed`` when any fail finding exists.
    """
    findings.write.mode("overwrite").parquet(f"{report_dir}/findings")
    stored = spark.read.parquet(f"{report_dir}/findings")
    summary_df.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{report_dir}/summary_csv")
    stored.coalesce(1).write.mode("overwrite").option("header", True).csv(f"{report_dir}/findings_csv")
    counts = stored.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("severity") == "fail").alias("fail"),
                        F.count_if(F.col("severity") == "warn").alias("warn")).first()
    meta = dict(run_info)
    meta.update({"findings": counts["n"], "fail": counts["fail"], "warn": counts["warn"],
                 "status": "failed" if counts["fail"] else "passed"})
    spark.createDataFrame([(json.dumps(meta, sort_keys=True),)], "value string").coalesce(1).write.mode(
        "overwrite").text(f"{report_dir}/metadata_json")
    return meta


def disk_integrity(open_days: DataFrame, data_days: DataFrame) -> DataFrame:
    """Days in exactly one of the open set and the data set: ``missing`` or ``off_calendar``."""
    o = open_days.select(F.col("cal_date").alias("trade_date"), F.lit(True).alias("_o"))
    d = data_days.select("trade_date", F.lit(True).alias("_d"))
    j = o.join(d, "trade_date", "full_outer")
    return j.where(F.col("_o").isNull() | F.col("_d").isNull()).select(
        "trade_date", F.when(F.col("_d").isNull(), "missing").otherwise("off_calendar").alias("problem")
    )


def integrity_failed(problems: DataFrame, max_missing: int = 10) -> bool:
    """Overall verdict: more than ``max_missing`` missing days or any off-calendar day."""
    r = problems.agg(F.count_if(F.col("problem") == "missing").alias("m"),
                     F.count_if(F.col("problem") == "off_calendar").alias("o")).first()
    return bool(r["m"] > max_missing or r["o"] > 0)


def row_count_drop(bars: DataFrame) -> DataFrame:
    """Per year: rows on its first trading day against the previous year's; a drop below half is flagged."""
    per_day = bars.groupBy("trade_date").agg(F.count(F.lit(1)).alias("rows"))
    per_year = per_day.groupBy(F.substring("trade_date", 1, 4).alias("year")).agg(
        F.min_by(F.struct("trade_date", "rows"), "trade_date").alias("f")
    )
    # One row per calendar year: a tiny, bounded frame, so an unpartitioned window is harmless here.
    w = Window.orderBy("year")
    out = per_year.select("year", F.col("f.trade_date").alias("first_date"), F.col("f.rows").alias("rows"))
    out = out.withColumn("prev_rows", F.lag("rows").over(w))
    return out.withColumn("dropped", F.coalesce(F.col("prev_rows").isNotNull() & (F.col("rows") < F.col("prev_rows") / 2),
                                                F.lit(False)))


def latest_day_nulls(bars: DataFrame, columns=catalog.DAILY_BAR_COLUMNS) -> DataFrame:
    """On the latest day, null counts of every required column (absent columns reported as such)."""
    last = bars.agg(F.max("trade_date").alias("trade_date"))
    day = bars.join(F.broadcast(last), "trade_date", "left_semi")
    present = [c for c in columns if c in bars.columns]
    counts = day.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in present])
    long = counts.unpivot([], present, "column_name", "nulls").select(
        "column_name", F.lit(True).alias("present"), F.col("nulls").cast("long")
    )
    absent = [c for c in columns if c not in bars.columns]
    if absent:
        spark = bars.sparkSession
        long = long.unionByName(spark.createDataFrame([(c, False, None) for c in absent],
                                                      "column_name string, present boolean, nulls long"))
    return long


# ---- jobs over the landed tables -------------------------------------------------------------

RUN_START, RUN_END = "20230103", "20241231"


def daily_bar_findings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bar findings per rule and trade day over every landed bar."""
    return bar_findings(read_landed(spark, source_dir, "daily_kline"))


def adj_factor_findings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Factor findings: per-day keys and values, range-wide jumps."""
    return factor_findings(read_landed(spark, source_dir, "adj_factor"))


def factor_coverage_findings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days when under 95% of trading codes have a factor."""
    return coverage_findings(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"))


def adjusted_return_jumps_job(spark: SparkSession, source_dir: str, threshold: float = 0.35) -> DataFrame:
    """Adjusted-close jumps beyond 35% for every stock."""
    return return_jumps(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"),
                        threshold)


def missing_partition_findings_job(spark: SparkSession, source_dir: str, start_date: str = RUN_START,
                                   end_date: str = RUN_END) -> DataFrame:
    """Expected stock trading days without stored bars."""
    expected = cal.market_trading_dates(merged_calendar(spark, source_dir), "stock", start_date, end_date)
    return missing_partitions(expected.select("cal_date"), read_landed(spark, source_dir, "daily_kline"), "daily_kline")


def _scanned(spark, source_dir, start_date, end_date):
    b = read_landed(spark, source_dir, "daily_kline").where(F.col("trade_date").between(start_date, end_date))
    f = read_landed(spark, source_dir, "adj_factor").where(F.col("trade_date").between(start_date, end_date))
    return b, f


def quality_summary_job(spark: SparkSession, source_dir: str, start_date: str = RUN_START,
                        end_date: str = RUN_END) -> DataFrame:
    """Summary of the stock bar and factor checks over whole tables; missing days are looked for in the range."""
    b, f = read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor")
    expected = cal.market_trading_dates(merged_calendar(spark, source_dir), "stock", start_date, end_date)
    findings = (
        bar_findings(b).select("table", "severity")
        .unionByName(missing_partitions(expected.select("cal_date"), b, "daily_kline").select("table", "severity"))
        .unionByName(factor_findings(f).select("table", "severity"))
        .unionByName(coverage_findings(b, f).select("table", "severity"))
    )
    return summary(findings, {"daily_kline": b, "adj_factor": f})


def quality_run_full_job(spark: SparkSession, source_dir: str, start_date: str = RUN_START,
                         end_date: str = RUN_END) -> DataFrame:
    """Full-range run: writes findings, summary and a report folder; returns the stored findings."""
    b, f = _scanned(spark, source_dir, start_date, end_date)
    findings = full_run_findings(b, f, merged_calendar(spark, source_dir), start_date, end_date)
    report_dir = fresh_dir(spark, "quality-report")
    findings.write.parquet(f"{report_dir}/findings_table")
    stored = spark.read.parquet(f"{report_dir}/findings_table")
    # the summary leaves out return jumps and days without factors, which only the findings list
    factor_day = (F.col("rule") == "missing_partition") & (F.col("table") == "adj_factor")
    counted = stored.where(~(factor_day | (F.col("rule") == "adjusted_return_jump")))
    write_report(spark, stored, summary(counted, {"daily_kline": b, "adj_factor": f}), report_dir,
                 {"mode": "full", "start_date": start_date, "end_date": end_date, "market": "stock"})
    return stored


def quality_daily_mode_job(spark: SparkSession, source_dir: str, date: str = "20240618") -> DataFrame:
    """One-day run for a single trade day."""
    return daily_run_findings(read_landed(spark, source_dir, "daily_kline"), read_landed(spark, source_dir, "adj_factor"),
                              merged_calendar(spark, source_dir), date)


def calendar_disk_integrity_job(spark: SparkSession, source_dir: str, start_date: str = RUN_START,
                                end_date: str = RUN_END) -> DataFrame:
    """Open SSE days without bars and bar days that are not open; the verdict is written beside the stored rows."""
    open_days = cal.trading_days(merged_calendar(spark, source_dir), "SSE", start_date, end_date)
    data_days = read_landed(spark, source_dir, "daily_kline").where(
        F.col("trade_date").between(start_date, end_date)).select("trade_date").distinct()
    report_dir = fresh_dir(spark, "calendar-integrity")
    disk_integrity(open_days, data_days).write.parquet(f"{report_dir}/problems")
    stored = spark.read.parquet(f"{report_dir}/problems")
    status = "failed" if integrity_failed(stored) else "passed"
    spark.createDataFrame([(status,)], "status string").write.json(f"{report_dir}/status")
    return stored


# Bar tables beside the stock bars that the same rules check.
OTHER_BAR_TABLES = {"index_daily": "index", "fund_daily": "etf", "fut_daily": "futures", "opt_daily": "option"}


def index_bar_quality_targets_job(spark: SparkSession, source_dir: str, threshold: float = 0.5) -> DataFrame:
    """Findings of index, ETF, futures and option bars, and of ETF factors that move by more than 50 %."""
    out = factor_findings(feed_rows(spark, source_dir, "fund_adj"), "fund_adj", threshold=threshold).select(
        F.lit("etf").alias("market"), "*")
    for table, market in OTHER_BAR_TABLES.items():
        found = bar_findings(feed_rows(spark, source_dir, table), table)
        out = out.unionByName(found.select(F.lit(market).alias("market"), "*"))
    return out


def row_count_drop_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """First-day row counts per year with drop flags."""
    return row_count_drop(read_landed(spark, source_dir, "daily_kline"))


def latest_day_nulls_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Null counts of the bar columns on the latest landed day."""
    return latest_day_nulls(read_landed(spark, source_dir, "daily_kline"))


# ---- reference SQL ----------------------------------------------------------------------------

_MERGED_CAL = """
merged AS (
  SELECT exchange, cal_date,
    CASE WHEN lower(trim(is_open)) IN ('1', 'true') THEN true
         WHEN lower(trim(is_open)) IN ('0', 'false') THEN false END AS is_open
  FROM (SELECT *, row_number() OVER (PARTITION BY exchange, cal_date ORDER BY fetched_at DESC) AS rn FROM trade_cal)
  WHERE rn = 1
)"""

# Expected stock trading days of 2023-2024 without any landed bar.
MISSING_PARTITION_FINDINGS_SQL = "WITH" + _MERGED_CAL + """
SELECT 'daily_kline' AS "table", cal_date AS date, 'warn' AS severity, 'missing_partition' AS rule,
       CAST(1 AS BIGINT) AS count
FROM (SELECT DISTINCT cal_date FROM merged
      WHERE exchange IN ('SSE', 'SZSE') AND is_open AND cal_date BETWEEN '20230103' AND '20241231')
WHERE cal_date NOT IN (SELECT DISTINCT trade_date FROM daily_kline)
ORDER BY date
"""

# Adjusted-close jumps beyond 35% against the stock's previous valid row.
ADJUSTED_RETURN_JUMPS_SQL = """
WITH bars AS (
  SELECT ts_code, trade_date, CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS close
  FROM (SELECT *, row_number() OVER (PARTITION BY ts_code, trade_date ORDER BY fetched_at DESC,
          CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END DESC NULLS LAST) AS rn FROM daily_kline)
  WHERE rn = 1
),
f AS (SELECT ts_code, trade_date, max(CASE WHEN (CAST(adj_factor AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE adj_factor END) AS adj_factor
      FROM adj_factor GROUP BY ALL),
r AS (SELECT ts_code, trade_date, close * adj_factor AS adj_close FROM bars JOIN f USING (ts_code, trade_date)
      WHERE NOT ts_code LIKE '%.BJ'),
v AS (SELECT * FROM r WHERE adj_close > 0),
l AS (SELECT ts_code, trade_date, lag(trade_date) OVER w AS prev_trade_date, adj_close,
             lag(adj_close) OVER w AS prev_adj_close
      FROM v WINDOW w AS (PARTITION BY ts_code ORDER BY trade_date))
SELECT ts_code, trade_date, prev_trade_date, adj_close, prev_adj_close,
       round(adj_close / prev_adj_close - 1, 6) AS ret
FROM l WHERE prev_adj_close IS NOT NULL AND abs(adj_close / prev_adj_close - 1) > 0.35
ORDER BY ts_code, trade_date
"""

# Open SSE days of 2023-2024 without bars, and bar days that are not open.
CALENDAR_DISK_INTEGRITY_SQL = "WITH" + _MERGED_CAL + """,
o AS (SELECT cal_date AS trade_date FROM merged
      WHERE exchange = 'SSE' AND is_open AND cal_date BETWEEN '20230103' AND '20241231'),
d AS (SELECT DISTINCT trade_date FROM daily_kline WHERE trade_date BETWEEN '20230103' AND '20241231')
SELECT trade_date, 'missing' AS problem FROM o WHERE trade_date NOT IN (SELECT trade_date FROM d)
UNION ALL
SELECT trade_date, 'off_calendar' AS problem FROM d WHERE trade_date NOT IN (SELECT trade_date FROM o)
ORDER BY trade_date
"""

# First-day row counts per year and drops below half of the previous year.
ROW_COUNT_DROP_SQL = """
WITH per_day AS (SELECT trade_date, count(*) AS rows FROM daily_kline GROUP BY trade_date),
y AS (SELECT substr(trade_date, 1, 4) AS year, min(trade_date) AS first_date FROM per_day GROUP BY 1),
j AS (SELECT y.year, y.first_date, p.rows FROM y JOIN per_day p ON p.trade_date = y.first_date)
SELECT year, first_date, rows, lag(rows) OVER (ORDER BY year) AS prev_rows,
  coalesce(lag(rows) OVER (ORDER BY year) IS NOT NULL AND rows < lag(rows) OVER (ORDER BY year) / 2, false) AS dropped
FROM j ORDER BY year
"""

# Null counts of the bar columns on the latest landed day.
LATEST_DAY_NULLS_SQL = """
WITH day AS (SELECT * FROM daily_kline WHERE trade_date = (SELECT max(trade_date) FROM daily_kline))
SELECT column_name, true AS present, nulls FROM (
  SELECT 'ts_code' AS column_name, count(*) FILTER (WHERE ts_code IS NULL) AS nulls, 1 AS o FROM day
  UNION ALL SELECT 'trade_date', count(*) FILTER (WHERE trade_date IS NULL), 2 FROM day
  UNION ALL SELECT 'open', count(*) FILTER (WHERE open IS NULL OR (CAST(open AS VARCHAR) IN ('nan', '-nan'))), 3 FROM day
  UNION ALL SELECT 'high', count(*) FILTER (WHERE high IS NULL OR (CAST(high AS VARCHAR) IN ('nan', '-nan'))), 4 FROM day
  UNION ALL SELECT 'low', count(*) FILTER (WHERE low IS NULL OR (CAST(low AS VARCHAR) IN ('nan', '-nan'))), 5 FROM day
  UNION ALL SELECT 'close', count(*) FILTER (WHERE close IS NULL OR (CAST(close AS VARCHAR) IN ('nan', '-nan'))), 6 FROM day
  UNION ALL SELECT 'pre_close', count(*) FILTER (WHERE pre_close IS NULL OR (CAST(pre_close AS VARCHAR) IN ('nan', '-nan'))), 7 FROM day
  UNION ALL SELECT 'change', count(*) FILTER (WHERE change IS NULL OR (CAST(change AS VARCHAR) IN ('nan', '-nan'))), 8 FROM day
  UNION ALL SELECT 'pct_chg', count(*) FILTER (WHERE pct_chg IS NULL OR (CAST(pct_chg AS VARCHAR) IN ('nan', '-nan'))), 9 FROM day
  UNION ALL SELECT 'vol', count(*) FILTER (WHERE vol IS NULL OR (CAST(vol AS VARCHAR) IN ('nan', '-nan'))), 10 FROM day
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE amount IS NULL OR (CAST(amount AS VARCHAR) IN ('nan', '-nan'))), 11 FROM day
) ORDER BY o
"""

# Per-day counts of the bar rules (the key columns of the bar findings, without free text).
DAILY_BAR_FINDING_COUNTS_SQL = """
WITH b AS (SELECT * REPLACE (
    CASE WHEN (CAST(open AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE open END AS open, CASE WHEN (CAST(high AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE high END AS high,
    CASE WHEN (CAST(low AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE low END AS low, CASE WHEN (CAST(close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE close END AS close,
    CASE WHEN (CAST(pre_close AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pre_close END AS pre_close,
    CASE WHEN (CAST(pct_chg AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE pct_chg END AS pct_chg,
    CASE WHEN (CAST(vol AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE vol END AS vol, CASE WHEN (CAST(amount AS VARCHAR) IN ('nan', '-nan')) THEN NULL ELSE amount END AS amount)
  FROM daily_kline),
k AS (SELECT trade_date, count(*) AS n FROM b GROUP BY ts_code, trade_date HAVING count(*) > 1),
rules AS (
  SELECT trade_date AS date, 'duplicate_key' AS rule, 'fail' AS severity, sum(n) AS count FROM k GROUP BY 1
  UNION ALL SELECT trade_date, 'positive_prices', 'fail', count(*) FROM b
    WHERE coalesce(open <= 0, true) OR coalesce(high <= 0, true) OR coalesce(low <= 0, true)
       OR coalesce(close <= 0, true) GROUP BY 1
  UNION ALL SELECT trade_date, 'ohlc_relationship', 'fail', count(*) FROM b
    WHERE coalesce(high < greatest(open, close) OR low > least(open, close) OR high < low, false) GROUP BY 1
  UNION ALL SELECT trade_date, 'positive_vol', 'warn', count(*) FROM b WHERE coalesce(vol <= 0, true) GROUP BY 1
  UNION ALL SELECT trade_date, 'positive_amount', 'warn', count(*) FROM b WHERE coalesce(amount <= 0, true) GROUP BY 1
  UNION ALL SELECT trade_date, 'pct_chg_consistency', 'fail', count(*) FROM b
    WHERE pre_close > 0 AND coalesce(abs((close / pre_close - 1) * 100 - pct_chg) > 0.01, false) GROUP BY 1
)
SELECT 'daily_kline' AS "table", date, severity, rule, CAST(count AS BIGINT) AS count FROM rules ORDER BY date, rule
"""


# ---- per-file checks of a stored table -------------------------------------------------------


def required_column_findings(spark: SparkSession, path: str, required=None, table: str = "daily_kline",
                             key: str = "trade_date") -> DataFrame:
    """``required_columns`` (fail) per day whose file lacks declared columns; count = columns missing.

    Each file is checked on its own footer, so a merged schema cannot hide a gap.
    The partition key lives in the folder name and is not required in the file.
    """
    from bourse.sources.inventory import missing_columns, partition_inventory

    required = [c for c in (required or catalog.DAILY_BAR_COLUMNS) if c != key]
    files = partition_inventory(spark, path, key).where(~F.col("malformed"))
    gaps = missing_columns(spark, files, required, key)
    per_day = gaps.groupBy(F.col(key).alias("date")).agg(F.max(F.size("missing")).alias("count"))
    return per_day.select(F.lit(table).alias("table"), "date", F.lit("fail").alias("severity"),
                          F.lit("required_columns").alias("rule"), F.col("count").cast("long"))


def readable_parquet_findings(spark: SparkSession, path: str, table: str = "daily_kline",
                              key: str = "trade_date") -> DataFrame:
    """``readable_parquet`` (fail) per day with files whose footer cannot be read; the run goes on."""
    from bourse.sources.inventory import partition_inventory, unreadable_files

    files = partition_inventory(spark, path, key).where(~F.col("malformed"))
    bad = unreadable_files(files, key)
    per_day = bad.groupBy(F.col(key).alias("date")).agg(F.count(F.lit(1)).alias("count"),
                                                         F.min("error").alias("error"))
    return per_day.select(F.lit(table).alias("table"), "date", F.lit("fail").alias("severity"),
                          F.lit("readable_parquet").alias("rule"), F.col("count").cast("long"),
                          F.concat(F.lit("unreadable: "), F.col("error")).alias("message"))
