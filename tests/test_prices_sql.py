"""Price jobs against the same results stated in SQL (run by DuckDB)."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tickerlake.plans import prices

CASES = [
    (prices.tracked_bars, prices.TRACKED_BARS_SQL),
    (prices.untracked_bar_tickers, prices.UNTRACKED_BAR_TICKERS_SQL),
    (prices.daily_closes, prices.DAILY_CLOSES_SQL),
    (prices.daily_price_changes, prices.DAILY_PRICE_CHANGES_SQL),
    (prices.daily_price_changes_keep_nan, prices.DAILY_PRICE_CHANGES_KEEP_NAN_SQL),
    (prices.price_changes_continuous, prices.PRICE_CHANGES_CONTINUOUS_SQL),
    (prices.monthly_price_summary, prices.MONTHLY_PRICE_SUMMARY_SQL),
    (prices.top_daily_movers, prices.TOP_DAILY_MOVERS_SQL),
    (prices.bar_quality_report, prices.BAR_QUALITY_REPORT_SQL),
    (prices.missing_bar_days, prices.MISSING_BAR_DAYS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_price_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
