"""Streaming jobs run to completion over a landed topic or table.

Each job reads its input as a stream, runs the loader with an
``availableNow`` trigger (everything present, in micro-batches, then stop),
and returns the resulting store read back as a DataFrame.  Working folders
(checkpoints, tables, rejects) are created fresh under the session's
checkpoint root; pass ``work_dir`` to reuse one, e.g. to resume after a
restart.  Stream loaders that should run continuously are in
``tickerlake.streaming.loaders``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.operators.profile import table_profile
from tickerlake.session import fresh_work_dir
from tickerlake.sources import read_forum_posts, read_lexicon, read_tickers
from tickerlake.streaming import loaders
from tickerlake.streaming import stateful
from tickerlake.streaming.sinks import CatalogTable, UpsertTable
from tickerlake.streaming.sources import folder_stream, landed_topic_stream, table_stream
from tickerlake.streaming.supervision import run_together

AVAILABLE_NOW = {"availableNow": True}


def _work(spark: SparkSession, label: str, work_dir: str | None) -> str:
    return work_dir.rstrip("/") if work_dir else fresh_work_dir(spark, label)


def _table_name(label: str) -> str:
    return f"{label}_{uuid.uuid4().hex[:10]}"


def quotes_to_lake(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Build the Parquet quote lake (by Year/Month) from the quote topic; read it back."""
    work = _work(spark, "quotes_to_lake", work_dir)
    stream = landed_topic_stream(spark, data_dir, "quote_messages")
    run_together(spark, *loaders.start_quotes_to_lake(
        stream, f"{work}/lake", f"{work}/checkpoints", rejects_path=f"{work}/rejects",
        trigger=AVAILABLE_NOW))
    return loaders.read_lake(spark, f"{work}/lake")


def lake_table_profile(spark: SparkSession, data_dir: str,
                       work_dir: str | None = None) -> DataFrame:
    """Column names, types and row count of the quote lake, read back whole."""
    return table_profile(quotes_to_lake(spark, data_dir, work_dir))


def quotes_to_sql(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Stream valid quotes into the SQL serving table; return the table."""
    work = _work(spark, "quotes_to_sql", work_dir)
    table = CatalogTable(_table_name("stock_quotes"), f"{work}/table", loaders.QUOTES_TABLE_DDL)
    stream = landed_topic_stream(spark, data_dir, "quote_messages")
    run_together(spark, *loaders.start_quotes_to_sql(
        stream, table, f"{work}/rejects", f"{work}/checkpoints", trigger=AVAILABLE_NOW))
    return table.read(spark).select(
        F.col("ticker").cast("string").alias("ticker"), "current_price", "change",
        "change_percent", "date")


def sentiment_to_stores(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Stream the sentiment topic into an SQL table and a Parquet folder.

    Returns the SQL table; the Parquet folder ``<work>/parquet`` holds the
    same rows.
    """
    work = _work(spark, "sentiment_to_stores", work_dir)
    table = CatalogTable(_table_name("stock_sentiment"), f"{work}/table",
                         loaders.SENTIMENT_TABLE_DDL)
    stream = landed_topic_stream(spark, data_dir, "sentiment_messages")
    run_together(spark, *loaders.start_sentiment_to_stores(
        stream, table, f"{work}/parquet", f"{work}/rejects", f"{work}/checkpoints",
        trigger=AVAILABLE_NOW))
    return table.read(spark).select("date", "stock", "average_sentiment", "comment_count")


def quote_latest_upsert(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Merge the quote topic into one current quote per (ticker, date)."""
    work = _work(spark, "quote_latest_upsert", work_dir)
    table = UpsertTable(f"{work}/table", ["ticker", "date"],
                        "ticker string, date date, current_price double, change double, "
                        "change_percent double, versions bigint")
    stream = landed_topic_stream(spark, data_dir, "quote_messages")
    run_together(spark, loaders.start_quote_latest_upsert(
        stream, table, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return table.read(spark)


def sentiment_latest_upsert(spark: SparkSession, data_dir: str,
                            work_dir: str | None = None) -> DataFrame:
    """Merge the sentiment topic into one current row per (date, stock)."""
    work = _work(spark, "sentiment_latest_upsert", work_dir)
    table = UpsertTable(f"{work}/table", ["date", "stock"],
                        "date date, stock string, average_sentiment double, comment_count int, "
                        "versions bigint")
    stream = landed_topic_stream(spark, data_dir, "sentiment_messages")
    run_together(spark, loaders.start_sentiment_latest_upsert(
        stream, table, f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    return table.read(spark)


def stock_day_board(spark: SparkSession, data_dir: str,
                    work_dir: str | None = None) -> DataFrame:
    """Latest price change beside latest sentiment, per stock and day, from both topics."""
    work = _work(spark, "stock_day_board", work_dir)
    table = UpsertTable(f"{work}/table", ["date", "stock"],
                        "date date, stock string, current_price double, change double, "
                        "change_percent double, average_sentiment double, comment_count int")
    run_together(spark, *loaders.start_stock_day_board(
        landed_topic_stream(spark, data_dir, "quote_messages"),
        landed_topic_stream(spark, data_dir, "sentiment_messages"),
        table, f"{work}/rejects", f"{work}/checkpoints", trigger=AVAILABLE_NOW))
    return table.read(spark)


def quotes_sql_replay_safe_load(spark: SparkSession, data_dir: str,
                                work_dir: str | None = None) -> DataFrame:
    """Append valid quotes so that replays add no duplicate rows; return the table."""
    work = _work(spark, "quotes_replay_safe", work_dir)
    stream = landed_topic_stream(spark, data_dir, "quote_messages")
    run_together(spark, *loaders.start_quotes_replay_safe_load(
        stream, f"{work}/table", f"{work}/rejects", f"{work}/checkpoints", trigger=AVAILABLE_NOW))
    return loaders.read_parquet_table(spark, f"{work}/table", schemas.QUOTE_ROW)


def sentiment_replay_safe_load(spark: SparkSession, data_dir: str,
                               work_dir: str | None = None) -> DataFrame:
    """Append sentiment rows so that replays add nothing; return the table."""
    work = _work(spark, "sentiment_replay_safe", work_dir)
    stream = landed_topic_stream(spark, data_dir, "sentiment_messages")
    run_together(spark, loaders.start_sentiment_replay_safe_load(
        stream, f"{work}/table", f"{work}/checkpoints", trigger=AVAILABLE_NOW))
    return loaders.read_parquet_table(spark, f"{work}/table", schemas.SENTIMENT_ROW)


def stream_price_change(spark: SparkSession, data_dir: str,
                        work_dir: str | None = None) -> DataFrame:
    """Daily price change kept per ticker as bars stream in; newest quote per day.

    The landed bars are read as a stream in their file order; the result does
    not depend on that order (late bars revise their day and the rest of its
    month).  Columns are those of the batch quotes plus ``last_seq``, the bar
    that set the close.
    """
    work = _work(spark, "stream_price_change", work_dir)
    dictionary = TickerDictionary.load(read_tickers(spark, data_dir))
    bars = table_stream(spark, data_dir, "price_bars", schemas.PRICE_BARS)
    run_together(spark, stateful.start_price_change_stream(
        bars, dictionary, f"{work}/emitted", f"{work}/checkpoint", trigger=AVAILABLE_NOW))
    emitted = spark.read.schema(stateful.PRICE_CHANGE_SCHEMA).parquet(f"{work}/emitted")
    return stateful.latest_price_changes(emitted)


def stream_daily_stock_sentiment(spark: SparkSession, data_dir: str, forum: str = "stocks",
                                 work_dir: str | None = None) -> DataFrame:
    """Daily stock sentiment maintained as comments stream in (no look-back).

    One stream scores the comments, a second one keeps the sums of what the first has
    stored.  Here they run one after the other; left running, both run side by side.
    """
    work = _work(spark, "stream_daily_sentiment", work_dir)
    comments = table_stream(spark, data_dir, "forum_comments", schemas.FORUM_COMMENTS)
    run_together(spark, stateful.start_scored_mentions(
        comments, read_forum_posts(spark, data_dir), read_tickers(spark, data_dir),
        read_lexicon(spark, data_dir), f"{work}/scored", f"{work}/checkpoints/scored",
        forum=forum, trigger=AVAILABLE_NOW))
    table = UpsertTable(f"{work}/table", ["date", "stock"],
                        "date date, stock string, average_sentiment double, comment_count int")
    scored = folder_stream(spark, f"{work}/scored", stateful.SCORED_MENTIONS)
    run_together(spark, stateful.start_daily_sentiment_stream(
        scored, table, f"{work}/checkpoints/table", trigger=AVAILABLE_NOW))
    return table.read(spark)
