"""Stateful streaming operators: price change and daily sentiment kept live."""

from __future__ import annotations

import datetime as dt
import sys
from typing import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickerlake.functions.numeric import is_usable_double, round_half_even
from tickerlake.functions.text import ascii_lower_text
from tickerlake.functions.time import utc_date
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.operators.forum import forum_key
from tickerlake.operators.mentions import real_comments
from tickerlake.operators.sentiment import scored_mentions, weighted_sentiment
from tickerlake.session import keep_stream_state_on_disk
from tickerlake.streaming.loaders import start_upsert
from tickerlake.streaming.sinks import UpsertTable

PRICE_CHANGE_SCHEMA = ("ticker string, date date, close double, previous double, "
                       "change double, change_percent double, last_seq long, version long")
PRICE_STATE_SCHEMA = "days array<int>, seqs array<long>, closes array<double>, version long"

_EPOCH = dt.date(1970, 1, 1).toordinal()


def _day_number(day) -> int:
    return day.toordinal() - _EPOCH


def _day(number: int) -> dt.date:
    return dt.date.fromordinal(number + _EPOCH)


def carry_daily_closes(key: tuple, batches: Iterator[pd.DataFrame],
                       state: GroupState) -> Iterator[pd.DataFrame]:
    """Advance one ticker's daily closes of one month with the bars of a micro-batch.

    State holds, for each trading day of the month, the close of its highest ``seq``:
    31 days at most.  A bar that changes a day's close (a new day, a later bar of the
    open day, or one arriving late for an old day) re-emits that day and the following
    days, whose previous close it is; a month's first day has none, and a zero one
    counts as missing.  Every emission carries the next ``version``, so the newest
    version per (ticker, date) is the current quote whatever the order and batching of
    the bars.

    The bars arrive as a stream of Arrow batches; each is reduced at once to its last
    bar per day.
    """
    ticker = key[0]
    series: dict[int, tuple[int, float]] = {}
    version = 0
    if state.exists:
        days, seqs, closes, version = state.get
        series = {int(d): (int(q), float(c)) for d, q, c in zip(days, seqs, closes)}
    changed = []
    for chunk in batches:
        if chunk.empty:
            continue
        last = chunk.loc[chunk.groupby("date")["seq"].idxmax(), ["date", "seq", "close"]]
        for day, seq, close in last.itertuples(index=False):
            n = _day_number(day)
            if n not in series or int(seq) > series[n][0]:
                series[n] = (int(seq), float(close))
                changed.append(n)
    if not changed:
        return
    version += 1
    ordered = sorted(series)
    out, previous_close = [], None
    for n in ordered:
        seq, close = series[n]
        if n >= min(changed):
            previous = previous_close or close
            change = close - previous
            pct = 0.0 if previous == 0.0 else change / previous * 100.0
            out.append((ticker, _day(n), close, previous, change, pct, seq, version))
        previous_close = close
    state.update((ordered, [series[n][0] for n in ordered],
                  [series[n][1] for n in ordered], version))
    yield pd.DataFrame(out, columns=["ticker", "date", "close", "previous", "change",
                                     "change_percent", "last_seq", "version"])


BAR_SCHEMA = "ticker string, date date, seq long, close double"


def last_bar_per_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Reduce each Arrow batch to its highest-``seq`` bar per (ticker, day).

    Runs before the shuffle by ticker, so a ticker with a large share of the
    bars sends at most one row per day and batch to its state task.
    """
    for chunk in batches:
        if chunk.empty:
            continue
        yield chunk.loc[chunk.groupby(["ticker", "date"])["seq"].idxmax()]


def price_change_stream(bars: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Quotes emitted as bars of dictionary tickers arrive, keyed by ticker and month."""
    # Ship this module's functions to the Python workers by value, so the
    # workers need only pandas, not this package on their path.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    usable = (bars.where(F.col("ticker").isin(dictionary.symbols) & is_usable_double("close"))
              .select("ticker", "date", "seq", "close"))
    reduced = usable.mapInPandas(last_bar_per_day, BAR_SCHEMA)
    monthly = reduced.withColumn("month", F.trunc("date", "month"))
    return monthly.groupBy("ticker", "month").applyInPandasWithState(
        carry_daily_closes, PRICE_CHANGE_SCHEMA, PRICE_STATE_SCHEMA, "append",
        GroupStateTimeout.NoTimeout)


def start_price_change_stream(bars: DataFrame, dictionary: TickerDictionary,
                              output_path: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    keep_stream_state_on_disk(bars.sparkSession)
    w = (price_change_stream(bars, dictionary).writeStream.outputMode("append")
         .format("parquet").option("path", output_path)
         .option("checkpointLocation", checkpoint))
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def latest_price_changes(emitted: DataFrame) -> DataFrame:
    """The newest emitted quote per (ticker, date), rounded like the batch job."""
    latest = (emitted.groupBy("ticker", "date")
              .agg(F.max_by(F.struct("close", "change", "change_percent", "last_seq"),
                            "version").alias("q")))
    return latest.select("ticker", "date",
                         round_half_even("q.close").alias("current_price"),
                         round_half_even("q.change").alias("change"),
                         round_half_even("q.change_percent").alias("change_percent"),
                         F.col("q.last_seq").alias("last_seq"))


SCORED_MENTIONS = "comment_id long, date date, stock string, mentions int, score double"


def start_scored_mentions(comments: DataFrame, posts: DataFrame, tickers: DataFrame,
                          lexicon: DataFrame, path: str, checkpoint: str,
                          forum: str = "stocks", trigger: dict | None = None) -> StreamingQuery:
    """Append the scored mentions of arriving comments in threads of ``forum`` to ``path``.

    Within a micro-batch the comments are an ordinary table, so their words are joined
    with the lexicon and the ticker dictionary, of any length.  Comments delivered again,
    and batches tried again, repeat their rows.
    """
    columns = [name.split()[0] for name in SCORED_MENTIONS.split(", ")]
    threads = (posts.where(forum_key() == F.lit(ascii_lower_text(forum)))
               .select("post_id").distinct())

    def append_scored(batch: DataFrame, _id: int) -> None:
        dated = real_comments(batch).withColumn("date", utc_date("created_utc"))
        rows = scored_mentions(dated, tickers, lexicon, ["comment_id", "post_id", "date"])
        (rows.join(threads, "post_id", "left_semi").select(*columns)
         .write.mode("append").parquet(path))

    comments.sparkSession.createDataFrame([], SCORED_MENTIONS).write.mode("append").parquet(path)
    w = comments.writeStream.option("checkpointLocation", checkpoint).foreachBatch(append_scored)
    if trigger:
        w = w.trigger(**trigger)
    return w.start()


def daily_sentiment_stream(scored: DataFrame) -> DataFrame:
    """Running mention-weighted sentiment per (date, stock) over a stream of scored mentions.

    Repeated rows are dropped with streaming de-duplication on (comment_id, stock), then
    a streaming aggregation keeps exact integer sums per (date, stock).
    """
    rows = scored.dropDuplicates(["comment_id", "stock"])
    return weighted_sentiment(rows, ["date", "stock"]).drop("mentions")


def start_daily_sentiment_stream(scored: DataFrame, table: UpsertTable, checkpoint: str,
                                 trigger: dict | None = None) -> StreamingQuery:
    """Keep ``table`` at the daily sentiment of what ``start_scored_mentions`` has stored."""
    return start_upsert(daily_sentiment_stream(scored), table, checkpoint, trigger)
