import pytest

from bourse.plans import minute
from tests.oracle import assert_same, duck

NAMES = ["minute_bar_load", "minute_daily_sum", "minute_table_profile", "minute_content_audit", "minute_row_floor",
         "minute_missing_open_days", "minute_price_read"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_minute_jobs_match_sql(spark, request, name, folder):
    src = request.getfixturevalue(folder)
    job = getattr(minute, f"{name}_job")
    sql = getattr(minute, f"{name.upper()}_SQL")
    assert_same(job(spark, src), duck(src, sql))


def test_layout_audit_runs_on_a_fresh_store(spark, sf001):
    rows = minute.minute_layout_audit_job(spark, sf001).collect()
    assert all(r.severity in ("error", "warn") for r in rows)
    assert not [r for r in rows if r.check in ("missing_columns", "zero_byte_file", "malformed_directory")]
