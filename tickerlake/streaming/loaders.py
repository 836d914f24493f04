"""Streaming loaders from the two message topics into lake and serving tables.

Each ``start_*`` function takes a stream of message envelopes (from Kafka or
any other source), starts one or more streaming queries and returns them.
Every query has its own checkpoint folder, so each store restarts on its own
and a restart resumes after the last committed micro-batch.  ``trigger`` is
passed to ``DataStreamWriter.trigger`` (e.g. ``{"availableNow": True}`` for
a bounded catch-up run); None keeps the default micro-batch trigger.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.streaming import StreamingQuery

from tickerlake import schemas
from tickerlake.functions.json import iso_date
from tickerlake.operators import messages as mops
from tickerlake.session import keep_stream_state_on_disk
from tickerlake.streaming.sinks import CatalogTable, JdbcTable, UpsertTable

# Column definitions of the quote serving table: the ticker may be missing
# but never longer than ten characters; the other columns are required.
QUOTES_TABLE_DDL = ("ticker VARCHAR(10), current_price DOUBLE NOT NULL, "
                    "change DOUBLE NOT NULL, change_percent DOUBLE NOT NULL, "
                    "date DATE NOT NULL")

# Column definitions of the sentiment serving table (date kept as text).
SENTIMENT_TABLE_DDL = ("date STRING, stock STRING, average_sentiment DOUBLE, "
                       "comment_count INT")

# The same tables in an external database.  Each row keeps the place of its message in the
# topic, by which a repeated batch finds what is stored; sentiment rows get an id from the
# database.
QUOTES_JDBC_CREATE = (
    "CREATE TABLE IF NOT EXISTS {table} (ticker VARCHAR(10), "
    "current_price DOUBLE PRECISION NOT NULL, change DOUBLE PRECISION NOT NULL, "
    "change_percent DOUBLE PRECISION NOT NULL, date DATE NOT NULL, "
    "source_partition INTEGER, source_offset BIGINT)")
SENTIMENT_JDBC_CREATE = (
    "CREATE TABLE IF NOT EXISTS {table} (id SERIAL PRIMARY KEY, date TEXT, stock TEXT, "
    "average_sentiment DOUBLE PRECISION, comment_count INTEGER, "
    "source_partition INTEGER, source_offset BIGINT)")


def _writer(df: DataFrame, checkpoint: str, trigger: dict | None, mode: str = "append"):
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    return w


def _start_table(parsed: DataFrame, rows: DataFrame, table: CatalogTable | JdbcTable,
                 create_statement: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    """Append ``rows``, a selection of columns of ``parsed`` messages, to an SQL table."""
    spark = parsed.sparkSession
    if isinstance(table, CatalogTable):
        table.ensure(spark)
        return _writer(rows, checkpoint, trigger).toTable(table.name)
    table.ensure(spark, create_statement)
    placed = parsed.select(*rows.columns, F.col("partition").alias("source_partition"),
                           F.col("offset").alias("source_offset"))
    return (_writer(placed, checkpoint, trigger)
            .foreachBatch(lambda df, _id: table.append_missing(df)).start())


def start_upsert(rows: DataFrame, table: UpsertTable, checkpoint: str,
                  trigger: dict | None) -> StreamingQuery:
    """Merge the changed rows of a streaming aggregation into ``table``."""
    table.ensure(rows.sparkSession)
    keep_stream_state_on_disk(rows.sparkSession)
    return (_writer(rows, checkpoint, trigger, mode="update").foreachBatch(
        lambda df, batch_id: table.merge(df, batch_id, f"{checkpoint}-merges")).start())


def lake_rows(messages: DataFrame) -> DataFrame:
    """Parsed quotes with wire names plus ``Year`` and zero-padded ``Month``.

    Malformed messages are left out (they go to rejects); a quote whose Date
    is not a real date keeps null partition values.
    """
    parsed = mops.parse_quotes(messages).where(~F.col("malformed"))
    return parsed.select(
        F.col("ticker").alias("Ticker"),
        F.col("current_price").alias("Current Price"),
        F.col("change").alias("Change"),
        F.col("change_percent").alias("Change (%)"),
        F.col("date_text").alias("Date"),
        F.date_format("date", "yyyy").alias("Year"),
        F.date_format("date", "MM").alias("Month"))


def malformed_quotes(messages: DataFrame) -> DataFrame:
    return (mops.parse_quotes(messages).where(F.col("malformed"))
            .select("partition", "offset", "raw"))


def start_quotes_to_lake(messages: DataFrame, lake_path: str, checkpoint_dir: str,
                         rejects_path: str | None = None,
                         trigger: dict | None = None) -> list[StreamingQuery]:
    """Quote stream -> Parquet lake partitioned by ``Year``/``Month``.

    The file sink's commit log makes every micro-batch land exactly once.
    Keep ``checkpoint_dir`` on the same durable storage as the lake: a fresh
    checkpoint over an old lake would silently skip batch ids already there.
    """
    queries = [_writer(lake_rows(messages), f"{checkpoint_dir}/lake", trigger)
               .format("parquet").partitionBy("Year", "Month")
               .option("path", lake_path).start()]
    if rejects_path:
        queries.append(_writer(malformed_quotes(messages), f"{checkpoint_dir}/rejects", trigger)
                       .format("parquet").option("path", rejects_path).start())
    return queries


def read_lake(spark, lake_path: str, first: dt.date | None = None,
              last: dt.date | None = None) -> DataFrame:
    """The quote lake with its fixed schema (partitions as text).

    With ``first`` or ``last``, only quotes of the days from the one to the other, both
    included; only the folders of their months are opened.  Quotes without a real date
    are then left out.
    """
    lake = spark.read.schema(schemas.QUOTE_LAKE).parquet(lake_path)
    month = F.concat_ws("-", "Year", "Month")
    if first or last:
        lake = lake.where(F.col("Year").isNotNull())
    if first:
        lake = lake.where((month >= first.isoformat()[:7]) & (F.col("Date") >= first.isoformat()))
    if last:
        lake = lake.where((month <= last.isoformat()[:7]) & (F.col("Date") <= last.isoformat()))
    return lake


def start_quotes_to_sql(messages: DataFrame, table: CatalogTable | JdbcTable,
                        rejects_path: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> list[StreamingQuery]:
    """Valid quotes -> SQL serving table; refused quotes -> rejects with reason.

    Bad rows are filtered out before the write, so one bad message never
    costs the others their batch, and a write error fails the query instead
    of being swallowed.  Valid rows and rejects are two queries with their
    own checkpoints.
    """
    checked = mops.validate_quotes(messages)
    valid = checked.where(F.col("reason").isNull())
    rejects = checked.where(F.col("reason").isNotNull()) \
        .select("partition", "offset", "reason", "raw")
    main = _start_table(valid, mops.quote_rows(valid), table, QUOTES_JDBC_CREATE,
                        f"{checkpoint_dir}/table", trigger)
    side = (_writer(rejects, f"{checkpoint_dir}/rejects", trigger)
            .format("parquet").option("path", rejects_path).start())
    return [main, side]


def start_sentiment_to_stores(messages: DataFrame, table: CatalogTable | JdbcTable,
                              parquet_path: str, rejects_path: str, checkpoint_dir: str,
                              trigger: dict | None = None) -> list[StreamingQuery]:
    """Sentiment stream -> SQL table and unpartitioned Parquet, independently.

    Malformed messages go to rejects; every other message is stored, repeats
    kept and fields possibly null.
    """
    parsed = mops.parse_sentiment(messages)
    rows = mops.sentiment_rows(parsed.where(~F.col("malformed")))
    rejects = parsed.where(F.col("malformed")).select("partition", "offset", "raw")
    sql = _start_table(parsed.where(~F.col("malformed")), rows, table, SENTIMENT_JDBC_CREATE,
                       f"{checkpoint_dir}/table", trigger)
    lake = (_writer(rows, f"{checkpoint_dir}/parquet", trigger)
            .format("parquet").option("path", parquet_path).start())
    bad = (_writer(rejects, f"{checkpoint_dir}/rejects", trigger)
           .format("parquet").option("path", rejects_path).start())
    return [sql, lake, bad]


def start_quote_latest_upsert(messages: DataFrame, table: UpsertTable, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Merge the quote topic into one current row per (ticker, date).

    A streaming aggregation keeps, per key, the newest version (broker time,
    then partition, then offset) and the number of versions in its state
    store; each micro-batch writes the keys it changed.  The result does not
    depend on message order or batching.
    """
    current = mops.latest_quotes(mops.valid_quotes(messages)).drop("version")
    return start_upsert(current, table, checkpoint, trigger)


def start_sentiment_latest_upsert(messages: DataFrame, table: UpsertTable,
                                  checkpoint: str,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Merge the sentiment topic into one current row per (date, stock)."""
    current = mops.latest_sentiment(mops.parse_sentiment(messages)).drop("version")
    return start_upsert(current, table, checkpoint, trigger)


def start_stock_day_board(quotes: DataFrame, sentiment: DataFrame, table: UpsertTable,
                          rejects_path: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> list[StreamingQuery]:
    """Keep one row per (date, stock) with the latest quote and the latest sentiment.

    ``quotes`` and ``sentiment`` are the two topics.  Either one updates the rows it
    touches.  Messages that give no row go to ``rejects_path`` with their topic.
    """
    parsed = mops.parse_sentiment(sentiment)
    board = mops.stock_days(mops.valid_quotes(quotes), mops.real_sentiment(parsed))
    no_row = (F.col("malformed") | F.col("stock").isNull()
              | iso_date(F.col("date")).isNull())
    reason = F.when(F.col("malformed"), "malformed").otherwise("no stock or real date")
    rejects = mops.quote_rejects(quotes).withColumn("topic", F.lit("quotes")).unionByName(
        parsed.where(no_row).select("partition", "offset", reason.alias("reason"), "raw",
                                    F.lit("sentiment").alias("topic")))
    main = start_upsert(board, table, f"{checkpoint_dir}/table", trigger)
    side = (_writer(rejects, f"{checkpoint_dir}/rejects", trigger)
            .format("parquet").option("path", rejects_path).start())
    return [main, side]


# Partition column of the replay-safe tables: the month of the row's date
# ("yyyy-MM"), so each micro-batch touches few folders and reads back only
# the months it writes.
PART_COL = "month"


def _month_of(date_col: str, schema) -> Column:
    """Month of a real date; null for anything else, so that folders stay few."""
    date = F.col(date_col)
    if schema[date_col].dataType.simpleString() != "date":
        date = iso_date(date)
    return F.date_format(date, "yyyy-MM")


def append_new_rows(rows: DataFrame, table_path: str, columns: list[str],
                    schema, date_col: str = "date") -> None:
    """Append the rows of ``rows`` not yet stored in the Parquet table.

    Rows are compared on all columns, null equal to null and NaN equal to
    NaN.  The table is partitioned by the month of ``date_col``; only the
    months from the batch's first to its last, and rows without a real date, are
    read for the comparison; Spark prunes the other folders.
    """
    spark = rows.sparkSession
    fresh = rows.select(*columns).distinct().withColumn(PART_COL, _month_of(date_col, schema))
    stored = read_parquet_table(spark, table_path, schema, with_partition=True)
    first, last = fresh.agg(F.min(PART_COL), F.max(PART_COL)).first()
    stored = stored.where(F.col(PART_COL).isNull() | F.col(PART_COL).between(first, last))
    cond = [fresh[c].eqNullSafe(stored[c]) for c in columns]
    (fresh.join(stored, cond, "left_anti")
     .write.mode("append").partitionBy(PART_COL).parquet(table_path))


def append_new_rows_jdbc(rows: DataFrame, table: JdbcTable, columns: list[str],
                         date_col: str = "date") -> None:
    """As ``append_new_rows``, for a table in an external database.

    The stored rows compared with the batch are read through JDBC with the
    range of the batch's dates as a pushed-down filter.
    """
    spark = rows.sparkSession
    fresh = rows.select(*columns).distinct()
    stored = table.read(spark).select(*columns)
    first, last = fresh.agg(F.min(date_col), F.max(date_col)).first()
    stored = stored.where(F.col(date_col).isNull() | F.col(date_col).between(first, last))
    cond = [fresh[c].eqNullSafe(stored[c]) for c in columns]
    table.append(fresh.join(stored, cond, "left_anti"))


def read_parquet_table(spark, path: str, schema, with_partition: bool = False) -> DataFrame:
    """A replay-safe table read back with its columns in schema order."""
    full = StructType(schema.fields + [StructField(PART_COL, StringType())])
    df = spark.read.schema(full).parquet(path)
    names = [f.name for f in schema.fields] + ([PART_COL] if with_partition else [])
    return df.select(*names)


def _create_parquet_table(spark, path: str, schema) -> None:
    full = StructType(schema.fields + [StructField(PART_COL, StringType())])
    spark.createDataFrame([], full).write.mode("append").partitionBy(PART_COL).parquet(path)


def _replay_safe_writer(table: str | JdbcTable, schema):
    """The foreachBatch function appending only new rows to ``table``.

    ``table`` is a Parquet folder (created when missing) or a JDBC table.
    """
    columns = [f.name for f in schema.fields]
    if isinstance(table, JdbcTable):
        return lambda df, _id: append_new_rows_jdbc(df, table, columns)
    return lambda df, _id: append_new_rows(df, table, columns, schema)


def start_quotes_replay_safe_load(messages: DataFrame, table: str | JdbcTable,
                                  rejects_path: str, checkpoint_dir: str,
                                  trigger: dict | None = None) -> list[StreamingQuery]:
    """Append valid quotes, skipping any row already stored on all columns.

    Replaying the topic, retrying a batch or restarting on a fresh checkpoint
    adds nothing; a revised value for a (ticker, date) is a new row.
    ``table`` is a Parquet folder or a ``JdbcTable``.
    """
    spark = messages.sparkSession
    if isinstance(table, JdbcTable):
        table.ensure(spark, QUOTES_JDBC_CREATE)
    else:
        _create_parquet_table(spark, table, schemas.QUOTE_ROW)
    checked = mops.validate_quotes(messages)
    valid = mops.quote_rows(checked.where(F.col("reason").isNull()))
    rejects = checked.where(F.col("reason").isNotNull()) \
        .select("partition", "offset", "reason", "raw")
    main = (_writer(valid, f"{checkpoint_dir}/table", trigger)
            .foreachBatch(_replay_safe_writer(table, schemas.QUOTE_ROW))
            .start())
    side = (_writer(rejects, f"{checkpoint_dir}/rejects", trigger)
            .format("parquet").option("path", rejects_path).start())
    return [main, side]


def start_sentiment_replay_safe_load(messages: DataFrame, table: str | JdbcTable,
                                     checkpoint_dir: str,
                                     trigger: dict | None = None) -> StreamingQuery:
    """Append sentiment rows, skipping any row already stored on all columns.

    ``table`` is a Parquet folder or a ``JdbcTable``.
    """
    spark = messages.sparkSession
    if isinstance(table, JdbcTable):
        table.ensure(spark, SENTIMENT_JDBC_CREATE)
    else:
        _create_parquet_table(spark, table, schemas.SENTIMENT_ROW)
    parsed = mops.parse_sentiment(messages)
    rows = mops.sentiment_rows(parsed.where(~F.col("malformed")))
    return (_writer(rows, f"{checkpoint_dir}/table", trigger)
            .foreachBatch(_replay_safe_writer(table, schemas.SENTIMENT_ROW))
            .start())


def start_preview(df: DataFrame, rows: int = 20, trigger: dict | None = None) -> StreamingQuery:
    """Print each micro-batch of a stream (for a person watching a console).

    Opt-in only: it prints from the driver, so keep it off production loaders.
    """
    w = df.writeStream.format("console").option("numRows", str(rows)).option("truncate", "false")
    if trigger:
        w = w.trigger(**trigger)
    return w.start()
