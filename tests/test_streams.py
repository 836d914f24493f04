"""Streaming loaders: final stores equal the batch results, restarts add nothing."""

import math
import os

import pyarrow.parquet as pq
import pytest

from tests import brute_messages as bm
from tickerlake import schemas
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.plans import forum, messages, prices, streams
from tickerlake.sources import read_forum_posts, read_lexicon, read_tickers
from tickerlake.streaming import stateful
from tickerlake.streaming.sinks import JdbcTable, UpsertTable
from tickerlake.streaming.sources import folder_stream
from tickerlake.streaming.supervision import run_together


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(a, b, rel_tol=1e-12)
    return a == b


def _rows(df, cols):
    return sorted((tuple(getattr(r, c) for c in cols) for r in df.collect()),
                  key=lambda t: tuple(str(v) for v in t))


def test_quotes_to_sql_equals_valid_messages_and_restart_adds_nothing(spark, sf001, scratch_dir):
    cols = ["ticker", "current_price", "change", "change_percent", "date"]
    want = [r for r in bm.quotes(sf001) if r["reason"] is None]
    first = streams.quotes_to_sql(spark, sf001, work_dir=scratch_dir)
    got = _rows(first, cols)
    assert len(got) == len(want)
    again = streams.quotes_to_sql(spark, sf001, work_dir=scratch_dir)
    assert str(_rows(again, cols)) == str(got)
    rejects = spark.read.parquet(os.path.join(scratch_dir, "rejects"))
    assert rejects.count() == len(bm.quotes(sf001)) - len(want)


def test_sentiment_to_stores_both_stores_hold_every_message(spark, sf001, scratch_dir):
    want = [r for r in bm.sentiments(sf001) if not r["malformed"]]
    table = streams.sentiment_to_stores(spark, sf001, work_dir=scratch_dir)
    assert table.count() == len(want)
    lake = spark.read.schema(schemas.SENTIMENT_ROW).parquet(os.path.join(scratch_dir, "parquet"))
    cols = ["date", "stock", "average_sentiment", "comment_count"]
    assert _rows(lake, cols) == _rows(table, cols)
    streams.sentiment_to_stores(spark, sf001, work_dir=scratch_dir)
    assert spark.read.parquet(os.path.join(scratch_dir, "parquet")).count() == len(want)


def test_quote_upsert_equals_batch_latest(spark, sf001, scratch_dir):
    cols = ["ticker", "date", "current_price", "change", "change_percent", "versions"]
    streamed = _rows(streams.quote_latest_upsert(spark, sf001, work_dir=scratch_dir), cols)
    batch = _rows(messages.latest_quotes(spark, sf001), cols)
    assert len(streamed) == len(batch)
    assert all(all(_eq(a, b) for a, b in zip(x, y)) for x, y in zip(streamed, batch))
    again = _rows(streams.quote_latest_upsert(spark, sf001, work_dir=scratch_dir), cols)
    assert str(again) == str(streamed)


def test_sentiment_upsert_equals_batch_latest(spark, sf001, scratch_dir):
    cols = ["date", "stock", "average_sentiment", "comment_count", "versions"]
    streamed = _rows(streams.sentiment_latest_upsert(spark, sf001, work_dir=scratch_dir), cols)
    batch = _rows(messages.latest_sentiment(spark, sf001), cols)
    assert streamed == batch


def test_replay_safe_loads_hold_distinct_rows(spark, sf001, scratch_dir):
    q = streams.quotes_sql_replay_safe_load(spark, sf001, work_dir=scratch_dir)
    distinct = {tuple("nan" if isinstance(v, float) and math.isnan(v) else v
                      for v in (r["ticker"], r["current_price"], r["change"],
                                r["change_percent"], r["date"]))
                for r in bm.quotes(sf001) if r["reason"] is None}
    assert q.count() == len(distinct)
    # A replay of the whole topic on a fresh checkpoint adds nothing.
    from tickerlake.streaming import loaders
    from tickerlake.streaming.sources import landed_topic_stream
    stream = landed_topic_stream(spark, sf001, "quote_messages")
    for query in loaders.start_quotes_replay_safe_load(
            stream, os.path.join(scratch_dir, "table"), os.path.join(scratch_dir, "rejects2"),
            os.path.join(scratch_dir, "fresh_checkpoints"), trigger={"availableNow": True}):
        query.awaitTermination()
    assert spark.read.parquet(os.path.join(scratch_dir, "table")).count() == len(distinct)


def test_sentiment_replay_safe_load(spark, sf001, scratch_dir):
    rows = streams.sentiment_replay_safe_load(spark, sf001, work_dir=scratch_dir)
    distinct = {(r["date"], r["stock"], r["average_sentiment"], r["comment_count"])
                for r in bm.sentiments(sf001) if not r["malformed"]}
    assert rows.count() == len(distinct)


def _disk_state(checkpoint: str) -> bool:
    """Whether the checkpoint holds the changes of a RocksDB state store."""
    return any(name.endswith(".changelog") for _, _, names in os.walk(checkpoint) for name in names)


def _split_table(src: str, name: str, out_dir: str, parts: int, reverse: bool = False):
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    n = table.num_rows
    order = list(range(n))[::-1] if reverse else list(range(n))
    table = table.take(order)
    size = math.ceil(n / parts)
    os.makedirs(out_dir, exist_ok=True)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(out_dir, f"part-{i:03d}.parquet"))


def test_stream_daily_sentiment_any_order_and_batches(spark, sf001, scratch_dir):
    comments_dir = os.path.join(scratch_dir, "comments")
    _split_table(sf001, "forum_comments", comments_dir, parts=5, reverse=True)
    # Deliver the first part twice: repeats across batches must count once.
    import shutil
    shutil.copy(os.path.join(comments_dir, "part-000.parquet"),
                os.path.join(comments_dir, "part-999.parquet"))
    stream = folder_stream(spark, comments_dir, schemas.FORUM_COMMENTS, max_files_per_trigger=1)
    scored = os.path.join(scratch_dir, "scored")
    # Made-up tokens lengthen the lexicon; they stand in no comment.
    lexicon = read_lexicon(spark, sf001).select("token", "valence").unionByName(
        spark.range(10_000).selectExpr("concat('zzq', id) token", "1D valence"))
    run_together(spark, stateful.start_scored_mentions(
        stream, read_forum_posts(spark, sf001), read_tickers(spark, sf001), lexicon, scored,
        os.path.join(scratch_dir, "scoring"), trigger={"availableNow": True}))
    table = UpsertTable(
        os.path.join(scratch_dir, "table"), ["date", "stock"],
        "date date, stock string, average_sentiment double, comment_count int")
    files = folder_stream(spark, scored, stateful.SCORED_MENTIONS, max_files_per_trigger=3)
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    run_together(spark, stateful.start_daily_sentiment_stream(
        files, table, checkpoint, trigger={"availableNow": True}))
    assert _disk_state(checkpoint)
    cols = ["date", "stock", "average_sentiment", "comment_count"]
    got = _rows(table.read(spark), cols)
    batch = forum.daily_stock_sentiment(spark, sf001, as_of=4e9, days=1e6)
    want = _rows(batch, cols)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g[0] == w[0] and g[1] == w[1] and g[3] == w[3]
        assert math.isclose(g[2], w[2], rel_tol=1e-12, abs_tol=1e-12)


def _price_stream_result(spark, sf001, scratch_dir, parts):
    out = os.path.join(scratch_dir, "bars")
    os.makedirs(out)
    for i, part in enumerate(parts):
        pq.write_table(part, os.path.join(out, f"part-{i:03d}.parquet"))
    stream = folder_stream(spark, out, schemas.PRICE_BARS, max_files_per_trigger=1)
    q = stateful.start_price_change_stream(stream, TickerDictionary.load(read_tickers(spark, sf001)),
                                           os.path.join(scratch_dir, "emitted"),
                                           os.path.join(scratch_dir, "checkpoint"),
                                           trigger={"availableNow": True})
    q.awaitTermination()
    assert _disk_state(os.path.join(scratch_dir, "checkpoint"))
    emitted = spark.read.schema(stateful.PRICE_CHANGE_SCHEMA).parquet(
        os.path.join(scratch_dir, "emitted"))
    return stateful.latest_price_changes(emitted)


PRICE_COLS = ["ticker", "date", "current_price", "change", "change_percent"]


@pytest.mark.parametrize("order", ["arrival", "reversed", "shuffled"])
def test_stream_price_change_equals_batch_in_any_order(spark, sf001, scratch_dir, order):
    # Bars delivered in several batches: by arrival (seq) order, which holds
    # bars that come late by up to years, fully reversed, or shuffled.
    import random
    bars = pq.read_table(os.path.join(sf001, "price_bars.parquet"))
    idx = list(range(bars.num_rows))
    if order == "arrival":
        idx.sort(key=lambda i: bars.column("seq")[i].as_py())
    elif order == "reversed":
        idx.sort(key=lambda i: bars.column("seq")[i].as_py(), reverse=True)
    else:
        random.Random(7).shuffle(idx)
    bars = bars.take(idx)
    size = math.ceil(bars.num_rows / 5)
    parts = [bars.slice(i * size, size) for i in range(5)]
    latest = _price_stream_result(spark, sf001, scratch_dir, parts)
    assert _rows(latest, PRICE_COLS) == _rows(prices.daily_price_changes(spark, sf001), PRICE_COLS)


def test_lake_profile(spark, sf001):
    rows = streams.lake_table_profile(spark, sf001).orderBy("position").collect()
    assert [r.column_name for r in rows] == ["Ticker", "Current Price", "Change", "Change (%)",
                                             "Date", "Year", "Month"]
    assert [r.data_type for r in rows] == ["string", "double", "double", "double", "string",
                                           "string", "string"]
    want = sum(1 for r in bm.quotes(sf001) if not r["malformed"])
    assert {r.row_count for r in rows} == {want}


def test_registered_price_stream_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, duckdb_result
    assert_same_rows(streams.stream_price_change(spark, sf001),
                     duckdb_result(sf001, prices.STREAM_PRICE_CHANGE_SQL))


def test_registered_sentiment_stream_matches_sql(spark, sf001):
    from tests.compare import assert_same_rows, duckdb_result
    assert_same_rows(streams.stream_daily_stock_sentiment(spark, sf001),
                     duckdb_result(sf001, forum.STREAM_DAILY_STOCK_SENTIMENT_SQL),
                     rel=1e-7, abs_tol=1e-9)


def test_replay_safe_logic_for_database_tables(spark, scratch_dir):
    # A stand-in for a database table (made-up URL): rows live in a Parquet folder.
    from tickerlake.streaming.loaders import append_new_rows_jdbc

    class FolderTable(JdbcTable):
        def read(self, spark):
            return spark.read.schema(schemas.SENTIMENT_ROW).parquet(self.table)

        def append(self, df):
            df.write.mode("append").parquet(self.table)

    path = os.path.join(scratch_dir, "t")
    spark.createDataFrame([], schemas.SENTIMENT_ROW).write.parquet(path)
    table = FolderTable("jdbc:made-up://nowhere", path)
    cols = [f.name for f in schemas.SENTIMENT_ROW.fields]
    batch = spark.createDataFrame(
        [("2024-06-01", "QRVX", 0.5, 3), ("2024-06-01", "QRVX", 0.5, 3),
         (None, "QRVX", float("nan"), None), ("2024-06-02", "HLMN", 0.1, 1)],
        schemas.SENTIMENT_ROW)
    append_new_rows_jdbc(batch, table, cols)
    append_new_rows_jdbc(batch, table, cols)
    revised = spark.createDataFrame([("2024-06-01", "QRVX", 0.6, 2)], schemas.SENTIMENT_ROW)
    append_new_rows_jdbc(revised, table, cols)
    assert table.read(spark).count() == 4


def test_upserts_in_many_batches_leave_one_stored_row_per_key(spark, sf001, scratch_dir):
    from tickerlake.streaming import loaders
    cols = ["ticker", "date", "current_price", "change", "change_percent", "versions"]
    msgs = os.path.join(scratch_dir, "msgs")
    _split_table(sf001, "quote_messages", msgs, parts=4)
    stream = folder_stream(spark, msgs, schemas.MESSAGE_ENVELOPE, max_files_per_trigger=1)
    table = UpsertTable(os.path.join(scratch_dir, "table"), ["ticker", "date"],
                        "ticker string, date date, current_price double, change double, "
                        "change_percent double, versions bigint")
    loaders.start_quote_latest_upsert(stream, table, os.path.join(scratch_dir, "ckpt"),
                                      trigger={"availableNow": True}).awaitTermination()
    got = _rows(spark.read.parquet(table.path), cols)
    want = _rows(messages.latest_quotes(spark, sf001), cols)
    assert len(got) == len(want)
    assert all(all(_eq(a, b) for a, b in zip(x, y)) for x, y in zip(got, want))


def test_upsert_survives_a_batch_that_failed_while_replacing_months(spark, scratch_dir):
    import datetime as dt
    ddl = "date date, stock string, value int"
    staging = os.path.join(scratch_dir, "staging")
    table = UpsertTable(os.path.join(scratch_dir, "table"), ["date", "stock"], ddl)
    table.ensure(spark)
    assert table.read(spark).count() == 0
    may, june = dt.date(2024, 5, 31), dt.date(2024, 6, 1)

    def rows(*values):
        return spark.createDataFrame(list(values), ddl)

    table.merge(rows((may, "A", 1), (june, "A", 1), (june, "B", 1)), 0, staging)
    change = rows((june, "A", 2), (june, "C", 2))
    want = [(may, "A", 1), (june, "A", 2), (june, "B", 1), (june, "C", 2)]
    for _ in range(2):  # the second time changes nothing
        table.merge(change, 1, staging)
        assert sorted(map(tuple, table.read(spark).collect())) == want
    # A failed run has merged batch 2 and then lost June from the table.
    merged = rows((june, "A", 3), (june, "B", 1), (june, "C", 2)).selectExpr("*", "'2024-06' month")
    merged.write.parquet(os.path.join(staging, "2", "merged"))
    lost = UpsertTable(os.path.join(scratch_dir, "lost"), ["date", "stock"], ddl)
    lost.ensure(spark)
    lost.merge(rows((may, "A", 1)), 0, staging)
    lost.merge(rows((june, "A", 3)), 2, staging)
    assert sorted(map(tuple, lost.read(spark).collect())) == [
        (may, "A", 1), (june, "A", 3), (june, "B", 1), (june, "C", 2)]


def test_database_loads_store_a_repeated_batch_once(spark, sf001, scratch_dir):
    # A stand-in for a database table (made-up URL): rows live in a Parquet folder.
    from tickerlake.streaming import loaders
    from tickerlake.streaming.sources import landed_topic_stream
    statements, kinds = [], "ticker string, current_price double, change double, " \
        "change_percent double, date date, source_partition int, source_offset bigint"

    class FolderTable(JdbcTable):
        def ensure(self, spark, create_statement):
            statements.append(create_statement.format(table="quotes"))
            spark.createDataFrame([], kinds).write.mode("append").parquet(self.table)

        def read(self, spark):
            return spark.read.schema(kinds).parquet(self.table)

        def append(self, df):
            df.write.mode("append").parquet(self.table)

    table = FolderTable("jdbc:made-up://nowhere", os.path.join(scratch_dir, "quotes"))
    for run in ("first", "again"):  # a fresh checkpoint delivers every message once more
        for query in loaders.start_quotes_to_sql(
                landed_topic_stream(spark, sf001, "quote_messages"), table,
                os.path.join(scratch_dir, run, "rejects"), os.path.join(scratch_dir, run),
                trigger={"availableNow": True}):
            query.awaitTermination()
    places = {(r["partition"], r["offset"]) for r in bm.quotes(sf001) if r["reason"] is None}
    stored = [(r.source_partition, r.source_offset) for r in table.read(spark).collect()]
    assert len(stored) == len(places) and set(stored) == places
    assert statements[0].startswith("CREATE TABLE IF NOT EXISTS quotes (ticker VARCHAR(10)")
    assert "id SERIAL PRIMARY KEY" in loaders.SENTIMENT_JDBC_CREATE
