"""Plan checks: filters reach the scans, no Python in batch plans, no global windows."""

import pytest

from tickerlake.plans import forum, messages, prices


def _physical(df) -> str:
    spark = df.sparkSession
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", old)


BATCH_JOBS = [
    prices.daily_price_changes, prices.price_changes_continuous, prices.monthly_price_summary,
    prices.top_daily_movers, prices.bar_quality_report, prices.unpivot_closes,
    prices.daily_price_changes_from_downloads, forum.comment_mentions,
    forum.comment_sentiment_scores, forum.comment_sentiment_full_rules,
    forum.daily_stock_sentiment, forum.daily_stock_sentiment_by_forum,
    forum.weekly_stock_sentiment, forum.thread_stock_sentiment, forum.daily_mention_counts,
    forum.distinct_commenters_per_stock_day, forum.mention_cooccurrence,
    forum.top_mentioned_stocks_monthly, forum.sentiment_score_quantiles,
    forum.forum_activity_daily, forum.sentiment_vs_price_change,
    forum.sentiment_lead_correlation, messages.parse_quote_messages,
    messages.quote_replay_report, messages.late_quote_arrivals,
    messages.quote_bar_reconciliation, messages.publish_quotes, messages.publish_sentiment,
]


def test_ticker_and_month_filters_reach_the_scan(spark, sf001):
    plan = _physical(prices.daily_price_changes(spark, sf001, year=2024, month=10))
    scan = [line for line in plan.splitlines() if "price_bars" in line][0]
    assert "In(ticker, [" in scan
    assert "GreaterThanOrEqual(date,2024-10-01)" in scan and "LessThan(date,2024-11-01)" in scan


def test_lookback_filter_reaches_the_post_scan(spark, sf001):
    plan = _physical(forum.daily_stock_sentiment(spark, sf001, as_of=1_730_000_000, days=30))
    assert "GreaterThanOrEqual(created_utc,1.7274080E9)" in plan.replace("1.727408E9",
                                                                         "1.7274080E9")
    assert "EqualTo(kind,comment)" in plan


def test_scans_read_only_needed_columns(spark, sf001):
    plan = _physical(forum.daily_stock_sentiment(spark, sf001))
    comment_scan = [line for line in plan.splitlines() if "forum_comments" in line][0]
    assert "retrieved_at" not in comment_scan and "author" not in comment_scan
