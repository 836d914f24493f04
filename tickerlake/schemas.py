"""Schemas of the landed tables, the wire payloads and the stored outputs."""

from pyspark.sql.types import (
    BinaryType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


TICKERS = _struct(("ord", IntegerType()), ("ticker", StringType()),
                  ("company", StringType()))

LEXICON = _struct(("token", StringType()), ("valence", DoubleType()))

PRICE_BARS = _struct(
    ("ticker", StringType()), ("date", DateType()), ("seq", LongType()),
    ("open", DoubleType()), ("high", DoubleType()), ("low", DoubleType()),
    ("close", DoubleType()), ("volume", LongType()))

FORUM_POSTS = _struct(
    ("post_id", LongType()), ("forum", StringType()),
    ("created_utc", DoubleType()), ("author", StringType()),
    ("title", StringType()), ("selftext", StringType()),
    ("score", LongType()), ("num_comments", LongType()),
    ("retrieved_at", TimestampNTZType()))

FORUM_COMMENTS = _struct(
    ("comment_id", LongType()), ("post_id", LongType()),
    ("parent_id", LongType()), ("kind", StringType()),
    ("created_utc", DoubleType()), ("author", StringType()),
    ("body", StringType()), ("score", LongType()),
    ("retrieved_at", TimestampNTZType()))

# A message as a broker source delivers it (the Kafka source's columns).
MESSAGE_ENVELOPE = _struct(
    ("key", BinaryType()), ("value", BinaryType()), ("topic", StringType()),
    ("partition", IntegerType()), ("offset", LongType()),
    ("timestamp", TimestampNTZType()), ("timestampType", IntegerType()))

# Quote payload, as published: field names are the wire names.  Prices are
# parsed as doubles so that 226.21 stays 226.21.
QUOTE_PAYLOAD = _struct(
    ("Ticker", StringType()), ("Current Price", DoubleType()),
    ("Change", DoubleType()), ("Change (%)", DoubleType()),
    ("Date", StringType()))

SENTIMENT_PAYLOAD = _struct(
    ("stock", StringType()), ("date", StringType()),
    ("average_sentiment", DoubleType()), ("comment_count", IntegerType()))

# The quote lake as stored: wire names plus the Year/Month partition strings.
QUOTE_LAKE = _struct(
    ("Ticker", StringType()), ("Current Price", DoubleType()),
    ("Change", DoubleType()), ("Change (%)", DoubleType()),
    ("Date", StringType()), ("Year", StringType()), ("Month", StringType()))

# Rows of the quote serving table (SQL column names).
QUOTE_ROW = _struct(
    ("ticker", StringType()), ("current_price", DoubleType()),
    ("change", DoubleType()), ("change_percent", DoubleType()),
    ("date", DateType()))

SENTIMENT_ROW = _struct(
    ("date", StringType()), ("stock", StringType()),
    ("average_sentiment", DoubleType()), ("comment_count", IntegerType()))
