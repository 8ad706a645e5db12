import pytest

from bourse.plans import universe
from tests.oracle import assert_same, duck

NAMES = ["rolling_amount_20d", "market_cap_bottom_cut", "index_members_asof", "latest_complete_source_date",
         "universe_detail_flags", "universe_research_pool", "universe_trade_pool", "universe_smallcap_pool",
         "universe_index_pools", "universe_build_range", "universe_run_summary", "universe_read"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_universe_jobs_match_sql(spark, request, name, folder):
    src = request.getfixturevalue(folder)
    job = getattr(universe, f"{name}_job")
    sql = getattr(universe, f"{name.upper()}_SQL")
    assert_same(job(spark, src), duck(src, sql))
