import datetime as dt
import json

import pytest

from bourse import catalog
from bourse.plans import quality
from tests.oracle import assert_same, duck

TS = dt.datetime(2024, 1, 10)


def bars(spark, rows):
    return spark.createDataFrame([r + (TS,) for r in rows], catalog.DAILY_KLINE_LANDED)


def rules_of(df):
    return {(r.date, r.rule): r["count"] for r in df.collect()}


def test_duplicate_key_counts_every_row(spark):
    b = bars(spark, [("A.SZ", "20240102", 10.0, 11.0, 9.0, 10.0, 10.0, 0.0, 0.0, 1.0, 1.0)] * 2)
    assert rules_of(quality.bar_findings(b)) == {("20240102", "duplicate_key"): 2}


def test_bad_bar_fires_four_rules(spark):
    b = bars(spark, [("A.SZ", "20240102", 0.0, 9.5, 9.0, 10.0, 9.0, 1.0, 99.0, 0.0, 100.0)])
    got = rules_of(quality.bar_findings(b))
    assert got == {("20240102", r): 1 for r in
                   ("positive_prices", "ohlc_relationship", "positive_vol", "pct_chg_consistency")}


def test_null_pct_chg_does_not_fire(spark):
    b = bars(spark, [("A.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 5.0, None, None, 1.0, 1.0)])
    assert rules_of(quality.bar_findings(b)) == {}


def test_sample_is_bounded_json(spark):
    rows = [(f"{i:06d}.SZ", "20240102", 0.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0, 1.0) for i in range(40)]
    f = quality.bar_findings(bars(spark, rows)).where("rule = 'positive_prices'").collect()[0]
    assert f["count"] == 40
    sample = json.loads(f.sample)
    assert [s["ts_code"] for s in sample] == [f"{i:06d}.SZ" for i in range(5)]


def test_factor_rules(spark):
    f = spark.createDataFrame([("A.SZ", "20240102", 0.0), ("B.SZ", "20240102", 1.0), ("B.SZ", "20240103", 1.8)],
                              catalog.ADJ_FACTOR)
    got = rules_of(quality.factor_findings(f))
    assert got == {("20240102", "positive_adj_factor"): 1, ("20240103", "adj_factor_jump"): 1}


def test_daily_mode_never_sees_jumps(spark):
    f = spark.createDataFrame([("B.SZ", "20240102", 1.0), ("B.SZ", "20240103", 1.8)], catalog.ADJ_FACTOR)
    assert rules_of(quality.factor_findings(f.where("trade_date = '20240103'"), with_jumps=False)) == {}


def test_coverage(spark):
    b = bars(spark, [(c, "20240102", 1.0, 1.0, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0, 1.0) for c in ("1.SZ", "3.SZ")])
    f = spark.createDataFrame([("1.SZ", "20240102", 1.0), ("2.SZ", "20240102", 1.0)], catalog.ADJ_FACTOR)
    got = quality.coverage_findings(b, f).collect()
    assert [(r.date, r.rule, r["count"], r.table) for r in got] == [
        ("20240102", "adjustment_market_coverage", 1, "adj_factor")]


def test_return_jumps(spark):
    b = bars(spark, [("A.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 10.0, 0.0, 0.0, 1.0, 1.0),
                     ("A.SZ", "20240103", 15.0, 15.0, 15.0, 15.0, 10.0, 0.0, 0.0, 1.0, 1.0),
                     ("B.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 10.0, 0.0, 0.0, 1.0, 1.0),
                     ("B.SZ", "20240103", 5.0, 5.0, 5.0, 5.0, 10.0, 0.0, 0.0, 1.0, 1.0),
                     ("C.BJ", "20240102", 10.0, 10.0, 10.0, 10.0, 10.0, 0.0, 0.0, 1.0, 1.0),
                     ("C.BJ", "20240103", 20.0, 20.0, 20.0, 20.0, 10.0, 0.0, 0.0, 1.0, 1.0)])
    f = spark.createDataFrame([("A.SZ", "20240102", 1.0), ("A.SZ", "20240103", 1.0), ("B.SZ", "20240102", 1.0),
                               ("B.SZ", "20240103", 2.0), ("C.BJ", "20240102", 1.0), ("C.BJ", "20240103", 1.0)],
                              catalog.ADJ_FACTOR)
    got = [(r.ts_code, r.trade_date, r.ret) for r in quality.return_jumps(b, f).collect()]
    assert got == [("A.SZ", "20240103", 0.5)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_bar_finding_counts_match_sql(spark, request, folder):
    src = request.getfixturevalue(folder)
    got = quality.daily_bar_findings_job(spark, src).select("table", "date", "severity", "rule", "count")
    assert_same(got, duck(src, quality.DAILY_BAR_FINDING_COUNTS_SQL))


@pytest.mark.parametrize("name", ["missing_partition_findings", "adjusted_return_jumps", "calendar_disk_integrity",
                                  "row_count_drop", "latest_day_nulls"])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, name, folder):
    src = request.getfixturevalue(folder)
    job = getattr(quality, f"{name}_job")
    sql = getattr(quality, f"{name.upper()}_SQL")
    assert_same(job(spark, src), duck(src, sql))


def test_full_run_writes_report_and_summary(spark, sf001):
    findings = quality.quality_run_full_job(spark, sf001)
    assert findings.columns == quality.FINDING_COLUMNS
    rules = {r.rule for r in findings.select("rule").distinct().collect()}
    assert "missing_partition" in rules or "duplicate_key" in rules
    s = quality.quality_summary_job(spark, sf001).collect()
    assert {r.table for r in s} == {"daily_kline", "adj_factor"}
    for r in s:
        assert r["pass"] == (1 if r.warn + r.fail == 0 and r.partitions > 0 else 0)
    daily = quality.quality_daily_mode_job(spark, sf001).collect()
    assert all(r.date == "20240618" for r in daily)
    assert not any(r.rule in ("adj_factor_jump", "adjusted_return_jump") for r in daily)
