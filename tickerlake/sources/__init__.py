"""Readers for landed tables, the ticker dictionary and message streams."""

from tickerlake.sources.tables import (
    read_close_downloads,
    read_forum_comments,
    read_forum_posts,
    read_landed,
    read_lexicon,
    read_price_bars,
    read_quote_messages,
    read_sentiment_messages,
    read_table,
    read_tickers,
    read_tickers_json,
)

__all__ = [
    "read_close_downloads",
    "read_forum_comments",
    "read_forum_posts",
    "read_landed",
    "read_lexicon",
    "read_price_bars",
    "read_quote_messages",
    "read_sentiment_messages",
    "read_table",
    "read_tickers",
    "read_tickers_json",
]
