"""Every job that has reference SQL must match it on the sf0.01 and odd tables."""

import pytest

from bourse.plans import calendar, reads
from tests.oracle import assert_same, duck

CASES = [
    ("trade_calendar_upsert", calendar.trade_calendar_upsert_job, calendar.TRADE_CALENDAR_UPSERT_SQL),
    ("trading_days", calendar.trading_days_job, calendar.TRADING_DAYS_SQL),
    ("is_trading_day", calendar.is_trading_day_job, calendar.IS_TRADING_DAY_SQL),
    ("week_end_trading_days", calendar.week_end_trading_days_job, calendar.WEEK_END_TRADING_DAYS_SQL),
    ("month_end_trading_days", calendar.month_end_trading_days_job, calendar.MONTH_END_TRADING_DAYS_SQL),
    ("market_trading_dates", calendar.market_trading_dates_job, calendar.MARKET_TRADING_DATES_SQL),
    ("calendar_coverage_frontier", calendar.calendar_coverage_frontier_job, calendar.CALENDAR_COVERAGE_FRONTIER_SQL),
    ("daily_table_read", reads.daily_table_read_job, reads.DAILY_TABLE_READ_SQL),
    ("stock_list_read", reads.stock_list_read_job, reads.STOCK_LIST_READ_SQL),
    ("index_weight_read", reads.index_weight_read_job, reads.INDEX_WEIGHT_READ_SQL),
    ("trade_cal_read", reads.trade_cal_read_job, reads.TRADE_CAL_READ_SQL),
    ("stock_category_counts", reads.stock_category_counts_job, reads.STOCK_CATEGORY_COUNTS_SQL),
    ("date_normalisation", reads.date_normalisation_job, reads.DATE_NORMALISATION_SQL),
    ("finance_code_validation", reads.finance_code_validation_job, reads.FINANCE_CODE_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, name, job, sql, folder):
    src = request.getfixturevalue(folder)
    assert_same(job(spark, src), duck(src, sql))
