"""One quality run over any choice of bar and factor tables.

``TARGETS`` says which table belongs to which market, what it holds and which bars its factors adjust. A run takes the
rules from there, so a new table needs one line and no code.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bourse.operators import calendar as cal
from bourse.plans import quality
from bourse.plans.calendar import merged_calendar
from bourse.session import fresh_dir
from bourse.sources.feeds import MARKET_TABLES, feed_rows
from bourse.sources.inventory import partition_inventory, probe_files
from bourse.sources.landed import read_landed

# Files below this many bytes can't hold a day's rows.
SMALLEST_FILE = 1000


class Target(NamedTuple):
    """A table to check. A factor table names its bars and the adjusted return that counts as a jump."""

    table: str
    market: str
    bars: str | None = None
    return_jump: float | None = None


TARGETS = (
    Target("daily_kline", "stock"),
    Target("adj_factor", "stock", bars="daily_kline", return_jump=0.35),
    Target("index_daily", "index"),
    Target("fund_daily", "etf"),
    Target("fund_adj", "etf", bars="fund_daily", return_jump=0.5),
    Target("fut_daily", "futures"),
    Target("opt_daily", "option"),
)


def choose_targets(table: str | None = None, market: str | None = None) -> list[Target]:
    """The targets of one table, one market or, without either, all."""
    found = [t for t in TARGETS if table in (None, t.table) and market in (None, t.market)]
    if not found:
        raise ValueError(f"no target for table {table!r} and market {market!r}")
    return found


def target_findings(target: Target, rows: DataFrame, bars: DataFrame | None, expected: DataFrame) -> DataFrame:
    """All findings of one table's ``rows``; ``expected`` lists the days (cal_date) that must have some."""
    if rows.isEmpty():
        return rows.sparkSession.range(1).select(
            F.lit(target.table).alias("table"), F.lit(None).cast("string").alias("date"), F.lit("fail").alias("severity"),
            F.lit("table_directory_exists").alias("rule"), F.lit(1).cast("long").alias("count"),
            F.lit("the table has no rows").alias("message"), F.lit(quality.NO_SAMPLE_TEXT).alias("sample"))
    missing = quality.missing_partitions(expected, rows, target.table).select(
        "*", F.format_string("no rows stored for %s", F.col("date")).alias("message"),
        F.lit(quality.NO_SAMPLE_TEXT).alias("sample"))
    if target.bars is None:
        return quality.bar_findings(rows, target.table).unionByName(missing)
    if "fetched_at" not in bars.columns:
        bars = bars.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    jumps = quality.return_jumps(bars, rows, target.return_jump)
    return (quality.factor_findings(rows, target.table).unionByName(missing)
            .unionByName(quality.coverage_findings(bars, rows, table=target.table))
            .unionByName(quality.return_jump_findings(jumps, target.table)))


def stored_file_findings(spark: SparkSession, path: str, table: str, smallest: int = SMALLEST_FILE) -> DataFrame:
    """Stored days whose files hold no rows (``empty_partition``) and files below ``smallest`` bytes (``small_file``).

    ``path`` is a table stored by day. Row counts come from the files' footers; unreadable files have none.
    """
    files = partition_inventory(spark, path)
    rows = probe_files(files).where("readable").join(files.select("path", "trade_date"), "path")
    empty = rows.groupBy(F.col("trade_date").alias("date")).agg(F.sum("rows").alias("rows")).where("rows = 0").select(
        "date", F.lit("warn").alias("severity"), F.lit("empty_partition").alias("rule"), F.lit(1).cast("long").alias("count"),
        F.lit("stored without rows").alias("message"))
    small = files.where(F.col("length") < smallest).groupBy(F.col("trade_date").alias("date")).agg(
        F.count("*").alias("count"), F.min("length").alias("least")).select(
        "date", F.lit("fail").alias("severity"), F.lit("small_file").alias("rule"), "count",
        F.format_string("smallest file has %d bytes", F.col("least")).alias("message"))
    return empty.unionByName(small).select(F.lit(table).alias("table"), "*", F.lit(quality.NO_SAMPLE_TEXT).alias("sample"))


def run_quality(spark: SparkSession, tables: dict[str, DataFrame], calendar: DataFrame, report_dir: str, start_date: str,
                end_date: str, table: str | None = None, market: str | None = None,
                stored: dict[str, str] | None = None) -> dict:
    """Check one table, one market or all, and write one report; its metadata, with ``status`` failed on any fail finding.

    ``tables`` has the rows of every target and of the bars that factors belong to. ``stored`` gives the paths of tables
    whose files are checked too. Findings, one summary row per target and the metadata lie under ``report_dir``.
    """
    chosen, findings = choose_targets(table, market), []
    rows = {name: df.where(F.col("trade_date").between(start_date, end_date)) for name, df in tables.items()}
    for target in chosen:
        expected = cal.market_trading_dates(calendar, target.market, start_date, end_date).select("cal_date")
        findings.append(target_findings(target, rows[target.table], rows.get(target.bars), expected))
        if target.table in (stored or {}):
            findings.append(stored_file_findings(spark, stored[target.table], target.table))
    every = findings[0]
    for own in findings[1:]:
        every = every.unionByName(own)
    every.select(*quality.FINDING_COLUMNS).write.parquet(f"{report_dir}/run")
    found, summaries = spark.read.parquet(f"{report_dir}/run"), None
    for name in dict.fromkeys(target.market for target in chosen):
        own = quality.summary(found, {t.table: rows[t.table] for t in chosen if t.market == name}, name)
        summaries = own if summaries is None else summaries.unionByName(own)
    return quality.write_report(spark, found, summaries, report_dir, {
        "mode": "full", "start_date": start_date, "end_date": end_date, "market": market or "all", "table": table or "all"})


def quality_run_all_job(spark: SparkSession, source_dir: str, start_date: str = quality.RUN_START,
                        end_date: str = quality.RUN_END, table: str | None = None, market: str | None = None) -> DataFrame:
    """Check the landed bars and factors of all markets, one market or one table; the stored findings."""
    needed = {name for target in choose_targets(table, market) for name in (target.table, target.bars) if name}
    tables = {name: feed_rows(spark, source_dir, name) if name in MARKET_TABLES else read_landed(spark, source_dir, name)
              for name in needed}
    report_dir = fresh_dir(spark, "quality-run")
    run_quality(spark, tables, merged_calendar(spark, source_dir), report_dir, start_date, end_date, table, market)
    return spark.read.parquet(f"{report_dir}/findings")
