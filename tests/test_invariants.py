import tempfile

from pyspark.sql import functions as F

from bourse.plans import loads, reads, universe
from bourse.plans.calendar import merged_calendar
from bourse.sources import store
from bourse.sources.landed import read_landed
from tests.oracle import assert_same


def _fresh():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def test_daily_load_rerun_changes_nothing(spark, sf001):
    lake = _fresh()
    landed, cal = read_landed(spark, sf001, "daily_kline"), merged_calendar(spark, sf001)
    path = loads.load_daily_bars(spark, landed, cal, lake)
    first = loads.read_daily_bars(spark, path).toPandas()
    ledger = loads.ledger_view(spark, lake, ["daily_kline"]).count()
    loads.load_daily_bars(spark, landed, cal, lake)
    assert_same(loads.read_daily_bars(spark, path), first)
    assert loads.ledger_view(spark, lake, ["daily_kline"]).count() == ledger


def test_natural_day_load_records_empty_days_once(spark, sf001):
    lake = _fresh()
    rows = read_landed(spark, sf001, "suspend_d").where("suspend_type = 'S'")
    loads.load_natural_days(spark, rows, "suspend_d", lake, "20240101", "20240131")
    before = loads.ledger_view(spark, lake, ["suspend_d"]).toPandas()
    assert len(before) == 31 and set(before.status) <= {"loaded", "empty"}
    loads.load_natural_days(spark, rows, "suspend_d", lake, "20240101", "20240131")
    assert_same(loads.ledger_view(spark, lake, ["suspend_d"]), before)


def test_pools_nest(spark, sf001):
    src = universe.Sources(spark, sf001)
    p = universe.pools(src, "20240101", "20240331")
    def members(name):
        return p.where(F.col("universe") == name).select("trade_date", "ts_code")
    assert members("univ_trade_base").subtract(members("univ_research_base")).count() == 0
    assert members("univ_trade_smallcap").subtract(members("univ_trade_base")).count() == 0
    for idx in universe.INDEX_POOLS:
        assert members(idx).subtract(members("univ_trade_base")).count() == 0


def test_incremental_build_equals_full(spark, sf001):
    src = universe.Sources(spark, sf001)
    lake = _fresh()
    first = universe.build_range(spark, src, lake, "20240102", "20240131")
    second = universe.build_range(spark, src, lake, "20240102", "20240229")
    assert second["built"] and not set(first["built"]) & set(second["built"])
    full = universe.build_range(spark, src, _fresh(), "20240102", "20240229")
    got = universe.read_pools(spark, lake).where(F.col("trade_date").between("20240102", "20240229"))
    want = universe.pools(src, "20240102", "20240229").select("trade_date", "universe", "ts_code")
    assert_same(got.select("trade_date", "universe", "ts_code"), want.toPandas())
    assert full["summary"].where("skipped_days > 0").count() == 0


def test_date_bounds_prune_partitions(spark, sf001):
    lake = _fresh()
    loads.load_daily_bars(spark, read_landed(spark, sf001, "daily_kline"), merged_calendar(spark, sf001), lake)
    df = reads.Lake(spark, lake).query("daily", ts_code="000001.SZ,600001.SH", start_date="20240101",
                                       end_date="20240131")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(trade_date" in plan
    assert "PushedFilters: [In(ts_code" in plan
    assert df.count() > 0


def test_building_pools_never_lists_the_stored_ones(spark, sf001, monkeypatch):
    listed, lake, read = [], _fresh(), store.read_table
    monkeypatch.setattr(store, "read_table", lambda spark, path, schema: listed.append(path) or read(spark, path, schema))
    run = universe.build_pools(spark, universe.Sources(spark, sf001), lake, "20240102", "20240110")
    assert len(run["built"]) == run["trading_days"] > 0
    assert listed and not [path for path in listed if path.endswith("/universe")]
    assert universe.read_pools(spark, lake).count() > 0
