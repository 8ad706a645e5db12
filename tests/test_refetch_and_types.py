"""Windows to fetch again, typed statement rows and stored daily profiles."""

import pytest

from bourse.functions.flags import is_valid_finance_code
from bourse.operators.conform import typed_rows
from bourse.plans import profiles, refetch, typed_load
from tests.oracle import assert_same, duck

FETCH = "api string, ts_code string, win_start string, win_end string, n_rows bigint, error string"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_refetch_plan_matches_days_one_by_one(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same(refetch.finance_refetch_plan_job(spark, source), duck(source, refetch.FINANCE_REFETCH_PLAN_SQL))


def plan(spark, *fetches):
    rows = [("income", "1", start, end, n_rows, error) for start, end, n_rows, error in fetches]
    found = refetch.windows_to_fetch(spark.createDataFrame(rows, FETCH), "20240110", "20240101", row_limit=5)
    return [tuple(row)[2:] for row in found.orderBy("win_start").collect()]


def test_capped_windows_are_halved_and_never_complete(spark):
    assert plan(spark, ("20240101", "20240110", 5, None)) == [
        ("20240101", "20240105", False), ("20240106", "20240110", False)]
    halves = [("20240101", "20240105", 4, None), ("20240106", "20240110", 9, None), ("20240101", "20240110", 5, None)]
    assert plan(spark, *halves) == [("20240106", "20240108", False), ("20240109", "20240110", False)]
    assert plan(spark, *reversed(halves), *halves) == plan(spark, *halves)


def test_days_at_the_limit_are_errors_and_failures_stay_open(spark):
    assert plan(spark, ("20231201", "20240104", 0, None), ("20240105", "20240105", 5, None),
                ("20240106", "20240109", None, "timeout"), ("20240110", "20240106", 1, None)) == [
        ("20240105", "20240105", True), ("20240106", "20240110", False)]


def test_rows_take_declared_types_and_name_what_does_not_fit(spark):
    rows = spark.createDataFrame([("a", "1.5", "2024-01-05", "x"), ("b", "n/a", "20240230", "y"), ("c", " ", None, None)],
                                 "code string, price string, day string, extra string")
    found = typed_rows(rows, {"code": "string", "day": "day", "size": "bigint", "price": "double"})
    assert found.dtypes[:5] == [("code", "string"), ("day", "string"), ("size", "bigint"), ("price", "double"),
                                ("extra", "string")]
    assert [(*row[:5], [tuple(pair) for pair in row[5]]) for row in found.collect()] == [
        ("a", "20240105", None, 1.5, "x", []), ("b", None, None, None, "y", [("day", "20240230"), ("price", "n/a")]),
        ("c", None, None, None, None, [])]


def test_rows_that_do_not_fit_are_quarantined(spark, tmp_path):
    rows = spark.createDataFrame([("t", "7"), ("t", "seven"), ("u", None)], "api string, n string")
    kept = typed_load.load_typed(rows, {"api": "string", "n": "bigint"}, f"{tmp_path}/load", "api")
    assert sorted((row["api"], row["n"]) for row in kept.collect()) == [("t", 7), ("u", None)]
    assert spark.read.parquet(f"{tmp_path}/load/quarantine").first()["unreadable"][0]["value"] == "seven"


def test_all_landed_statements_are_loaded(spark, sf001):
    found = typed_load.finance_typed_load_job(spark, sf001)
    expected = duck(sf001, """SELECT count(*) AS n FROM (SELECT ts_code FROM income UNION ALL SELECT ts_code FROM report_feed
                              WHERE win_start IS NOT NULL)""")
    assert found.count() == expected["n"][0]
    assert "source_extension" in found.columns


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_profiles_match_counts_of_rows(spark, request, folder):
    source = request.getfixturevalue(folder)
    found, expected = (df.set_index(["table", "month"]).sort_index() for df in (
        profiles.table_profile_by_month_job(spark, source).toPandas(), duck(source, profiles.TABLE_PROFILE_BY_MONTH_SQL)))
    exact = ["rows", "days", "first_date", "last_date"]
    assert found[exact].astype(str).equals(expected[exact].astype(str))
    assert ((found["codes"] - expected["codes"]).abs() <= 0.05 * expected["codes"]).all()


def test_only_new_and_changed_days_are_profiled_again(spark, tmp_path):
    def store_days(days, mode="append"):
        spark.createDataFrame(days, "ts_code string, trade_date string").write.mode(mode).partitionBy(
            "trade_date").parquet(f"{tmp_path}/bars")

    def update():
        rows = spark.read.schema("ts_code string, trade_date string").parquet(f"{tmp_path}/bars")
        return profiles.update_profiles(rows, "bars", "ts_code", f"{tmp_path}/profiles")

    store_days([("a", "20240102"), ("b", "20240102"), ("a", "20240103")])
    assert (update(), update()) == (2, 0)
    store_days([("c", "20240103"), ("a", "20240201")])
    assert update() == 2
    found = profiles.table_profile(profiles.latest_profiles(spark, f"{tmp_path}/profiles")).orderBy("month").collect()
    assert [(row["month"], row["rows"], row["days"], row["codes"]) for row in found] == [
        ("202401", 4, 2, 3.0), ("202402", 1, 1, 1.0), ("all", 5, 3, 3.0)]


def test_codes_with_a_line_break_are_invalid(spark):
    codes = spark.createDataFrame([("600001.SH",), ("600001.SH\n",), ("x600001.SH",), (None,)], "ts_code string")
    assert [row[0] for row in codes.select(is_valid_finance_code()).collect()] == [True, False, False, False]
