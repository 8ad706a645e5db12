import pytest

from bourse.plans import finance, loads, minute, news, quality, reads, research
from tests.oracle import assert_same, duck

CASES = [
    (finance, "finance_store_refresh"), (minute, "minute_bar_resample"), (news, "news_stock_mentions"),
    (research, "point_in_time_fundamentals"), (research, "industry_daily_returns"), (research, "futures_main_series"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, module, name, folder):
    src = request.getfixturevalue(folder)
    assert_same(getattr(module, f"{name}_job")(spark, src), duck(src, getattr(module, f"{name.upper()}_SQL")))


def test_pool_backtest_matches_sql(spark, sf0001):
    assert_same(research.pool_backtest_job(spark, sf0001), duck(sf0001, research.POOL_BACKTEST_SQL))
