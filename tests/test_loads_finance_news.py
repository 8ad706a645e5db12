import pytest

from bourse.plans import finance, loads, news
from tests.oracle import assert_same, duck

CASES = [
    (loads, "daily_bar_load"), (loads, "st_suspend_day_load"), (loads, "index_weight_load"),
    (loads, "stock_list_refresh"), (loads, "load_ledger_status"),
    (finance, "finance_window_replace"), (finance, "income_read"),
    (news, "news_id_normalise"), (news, "news_item_upsert"), (news, "news_revision_log"),
    (news, "news_flash_search"), (news, "major_news_search"), (news, "news_raw_archive"),
]


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_match_sql(spark, request, module, name, folder):
    src = request.getfixturevalue(folder)
    job = getattr(module, f"{name}_job")
    sql = getattr(module, f"{name.upper()}_SQL")
    assert_same(job(spark, src), duck(src, sql))
