"""Message jobs against the same results stated in SQL (DuckDB JSON functions)."""

import pytest

from tests.compare import assert_same_rows, duckdb_result
from tickerlake.plans import messages, streams

CASES = [
    (messages.parse_quote_messages, messages.PARSE_QUOTE_MESSAGES_SQL),
    (messages.quote_message_rejects, messages.QUOTE_MESSAGE_REJECTS_SQL),
    (messages.parse_sentiment_messages, messages.PARSE_SENTIMENT_MESSAGES_SQL),
    (messages.quote_replay_report, messages.QUOTE_REPLAY_REPORT_SQL),
    (messages.sentiment_revision_report, messages.SENTIMENT_REVISION_REPORT_SQL),
    (messages.late_quote_arrivals, messages.LATE_QUOTE_ARRIVALS_SQL),
    (streams.quote_latest_upsert, messages.QUOTE_LATEST_UPSERT_SQL),
    (streams.sentiment_latest_upsert, messages.SENTIMENT_LATEST_UPSERT_SQL),
    (streams.stock_day_board, messages.STOCK_DAY_BOARD_SQL),
    (streams.quotes_to_sql, messages.QUOTES_TO_SQL_SQL),
    (streams.sentiment_to_stores, messages.SENTIMENT_TO_STORES_SQL),
    (streams.quotes_sql_replay_safe_load, messages.QUOTES_SQL_REPLAY_SAFE_LOAD_SQL),
    (streams.sentiment_replay_safe_load, messages.SENTIMENT_REPLAY_SAFE_LOAD_SQL),
    (streams.lake_table_profile, messages.LAKE_TABLE_PROFILE_SQL),
    (messages.quote_bar_reconciliation, messages.QUOTE_BAR_RECONCILIATION_SQL),
    (streams.quotes_to_lake, messages.QUOTES_TO_LAKE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_message_job_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duckdb_result(data_dir, sql))
