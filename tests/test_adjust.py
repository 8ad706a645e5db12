import datetime as dt

import pytest

from bourse import catalog
from bourse.plans import adjust
from tests.oracle import assert_same, duck


def _bars(spark, rows):
    ts = dt.datetime(2024, 1, 10)
    data = [(c, d, o, h, lo, cl, pc, None, None, 1.0, 2.0, ts) for c, d, o, h, lo, cl, pc in rows]
    return spark.createDataFrame(data, catalog.DAILY_KLINE_LANDED)


def _factors(spark, rows):
    return spark.createDataFrame(rows, catalog.ADJ_FACTOR)


def test_forward_adjusted_two_days(spark):
    bars = _bars(spark, [("000001.SZ", "20240102", 10.0, 12.0, 9.0, 11.0, 10.0),
                         ("000001.SZ", "20240103", 20.0, 22.0, 19.0, 21.0, 11.0)])
    f = _factors(spark, [("000001.SZ", "20240102", 2.0), ("000001.SZ", "20240103", 4.0)])
    out = adjust.adjusted_bars(bars, f, "qfq").collect()
    assert [(r.open, r.high, r.low, r.close, r.pre_close) for r in out] == [
        (5.0, 6.0, 4.5, 5.5, 5.0), (20.0, 22.0, 19.0, 21.0, 11.0)]
    assert (out[0].change, out[0].pct_chg) == (0.5, 10.0)
    assert (out[1].change, out[1].pct_chg) == (10.0, 90.91)


def test_back_adjusted_and_rounding(spark):
    bars = _bars(spark, [("000001.SZ", "20240102", 10.0, 12.0, 9.0, 11.0, 10.0),
                         ("000002.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 10.0)])
    f = _factors(spark, [("000001.SZ", "20240102", 2.0), ("000002.SZ", "20240102", 1.234)])
    out = {r.ts_code: r for r in adjust.adjusted_bars(bars, f, "hfq").collect()}
    r = out["000001.SZ"]
    assert (r.open, r.high, r.low, r.close, r.pre_close) == (20.0, 24.0, 18.0, 22.0, 20.0)
    assert out["000002.SZ"].close == 12.34


def test_base_is_per_stock(spark):
    bars = _bars(spark, [("A.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 10.0),
                         ("A.SZ", "20240103", 12.0, 12.0, 12.0, 12.0, 10.0),
                         ("B.SZ", "20240102", 20.0, 20.0, 20.0, 20.0, 20.0),
                         ("B.SZ", "20240103", 22.0, 22.0, 22.0, 22.0, 20.0)])
    f = _factors(spark, [("A.SZ", "20240102", 1.0), ("A.SZ", "20240103", 2.0),
                         ("B.SZ", "20240102", 10.0), ("B.SZ", "20240103", 20.0)])
    out = [(r.ts_code, r.close) for r in adjust.adjusted_bars(bars, f, "qfq").collect()]
    assert out == [("A.SZ", 5.0), ("A.SZ", 12.0), ("B.SZ", 10.0), ("B.SZ", 22.0)]


def test_missing_factors_fill_backwards_and_trailing_drop(spark):
    bars = _bars(spark, [("A.SZ", d, 10.0, 10.0, 10.0, 10.0, 10.0)
                         for d in ("20240102", "20240103", "20240104", "20240105")])
    # middle day missing, last day missing: middle takes the next factor, last is dropped
    f = _factors(spark, [("A.SZ", "20240102", 1.0), ("A.SZ", "20240104", 2.0)])
    out = [(r.trade_date, r.close) for r in adjust.adjusted_bars(bars, f, "qfq").collect()]
    assert out == [("20240102", 5.0), ("20240103", 10.0), ("20240104", 10.0)]
    none = adjust.adjusted_bars(bars, _factors(spark, [("X.SZ", "20240102", 1.0)]), "qfq")
    assert none.count() == 0


def test_zero_pre_close_gives_null_return(spark):
    bars = _bars(spark, [("A.SZ", "20240102", 10.0, 10.0, 10.0, 10.125, 0.0)])
    f = _factors(spark, [("A.SZ", "20240102", 1.0)])
    r = adjust.adjusted_bars(bars, f, "hfq").collect()[0]
    assert r.pct_chg is None
    assert r.close == 10.12  # 1012.5 is an exact half and rounds to even


def test_paging_after_adjustment(spark):
    bars = _bars(spark, [("A.SZ", d, 10.0, 10.0, 10.0, 10.0, 10.0) for d in ("20240102", "20240103", "20240104")])
    f = _factors(spark, [("A.SZ", "20240102", 1.0), ("A.SZ", "20240103", 1.0), ("A.SZ", "20240104", 2.0)])
    out = adjust.adjusted_bars(bars, f, "qfq", offset=1, limit=1).collect()
    assert [(r.trade_date, r.close) for r in out] == [("20240103", 5.0)]


def test_derived_factor(spark):
    bars = _bars(spark, [("A.SZ", "20240102", 10.0, 10.0, 10.0, 10.0, 9.0),
                         ("A.SZ", "20240103", 5.0, 5.0, 5.0, 5.0, 5.0),
                         ("A.SZ", "20240104", 5.0, 5.0, 5.0, 5.0, 0.0)])
    out = [r.calc_factor for r in adjust.derived_factor(bars).orderBy("trade_date").collect()]
    assert out == [1.0, 2.0, 2.0]


@pytest.mark.parametrize("name,job,sql", [
    ("forward", adjust.forward_adjusted_bars_job, adjust.FORWARD_ADJUSTED_BARS_SQL),
    ("back", adjust.back_adjusted_bars_job, adjust.BACK_ADJUSTED_BARS_SQL),
    ("derived", adjust.derived_adj_factor_job, adjust.DERIVED_ADJ_FACTOR_SQL),
    ("reconcile", adjust.adj_factor_reconciliation_job, adjust.ADJ_FACTOR_RECONCILIATION_SQL),
])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_against_reference_sql(spark, request, name, job, sql, folder):
    src = request.getfixturevalue(folder)
    assert_same(job(spark, src), duck(src, sql))
