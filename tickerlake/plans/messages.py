"""Batch jobs over the landed message topics, and the two producer jobs.

The producers turn computed rows into wire messages; ``publish`` writes them
to a Kafka topic when a broker is given.  The other jobs parse, validate and
report on the raw topics exactly as the streaming loaders do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import messages as mops
from tickerlake.operators import prices as pops
from tickerlake.plans import forum as forum_jobs
from tickerlake.plans.prices import DAILY_PRICE_CHANGES_SQL, _dictionary
from tickerlake.sources import (
    read_price_bars,
    read_quote_messages,
    read_sentiment_messages,
)

# Producer settings of the quote topic: acknowledged by all in-sync replicas,
# five retries, ten-second request timeout.
QUOTE_PRODUCER_OPTIONS = {
    "kafka.acks": "all",
    "kafka.retries": "5",
    "kafka.request.timeout.ms": "10000",
}


def publish(messages: DataFrame, bootstrap_servers: str, topic: str,
            options: dict[str, str] | None = None) -> None:
    """Write ``(key, value)`` messages to a Kafka topic from the executors."""
    writer = (messages.write.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic))
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def publish_quotes(spark: SparkSession, data_dir: str, year: int | None = None,
                   month: int | None = None, servers: str | None = None,
                   topic: str = "stock-quotes") -> DataFrame:
    """Daily quote messages (no key, JSON payload) from the landed bars.

    With broker ``servers`` they are also sent to ``topic``.
    """
    quotes = pops.daily_price_changes(read_price_bars(spark, data_dir),
                                      _dictionary(spark, data_dir), year, month)
    messages = mops.encode_quotes(quotes)
    if servers:
        publish(messages, servers, topic, QUOTE_PRODUCER_OPTIONS)
    return messages


def publish_sentiment(spark: SparkSession, data_dir: str, forum: str = "stocks",
                      as_of: float | None = None, days: float = 30,
                      servers: str | None = None, topic: str = "stock-sentiment") -> DataFrame:
    """Daily sentiment messages keyed by stock from posts and comments.

    With broker ``servers`` they are also sent to ``topic``.
    """
    rows = forum_jobs.daily_stock_sentiment(spark, data_dir, forum, as_of, days)
    messages = mops.encode_sentiment(rows)
    if servers:
        publish(messages, servers, topic)
    return messages


def parse_quote_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw quote message as typed columns, malformed ones flagged."""
    parsed = mops.parse_quotes(read_quote_messages(spark, data_dir))
    return parsed.select("partition", "offset", "ticker", "current_price", "change",
                         "change_percent", "date", "malformed")


def quote_message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote messages the SQL serving table would refuse, with the first reason."""
    return mops.quote_rejects(read_quote_messages(spark, data_dir))


def parse_sentiment_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw sentiment message as typed columns, malformed ones flagged."""
    parsed = mops.parse_sentiment(read_sentiment_messages(spark, data_dir))
    return parsed.select("partition", "offset", "message_key", "date", "stock",
                         "average_sentiment", "comment_count", "malformed")


def quote_replay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each ticker-day quote was republished, and with how many values."""
    return mops.quote_replay_report(mops.valid_quotes(read_quote_messages(spark, data_dir)))


def sentiment_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of each stock's daily sentiment across republished runs."""
    return mops.sentiment_revision_report(
        mops.parse_sentiment(read_sentiment_messages(spark, data_dir)))


def late_quote_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes arriving after a later day of the same ticker on their partition."""
    return mops.late_quote_arrivals(mops.valid_quotes(read_quote_messages(spark, data_dir)))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current quote per (ticker, date) over the whole landed topic."""
    return mops.latest_quotes(mops.valid_quotes(read_quote_messages(spark, data_dir))) \
        .drop("version")


def latest_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current sentiment row per (date, stock) over the whole landed topic."""
    return mops.latest_sentiment(mops.parse_sentiment(read_sentiment_messages(spark, data_dir))) \
        .drop("version")


def quote_bar_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic quotes against quotes recomputed from bars, per ticker and day.

    status is 'only_topic', 'only_bars', 'match' (all three values equal, NaN
    equal to NaN) or 'differs'.  Both sides hold one row per key, so the full
    outer join moves two small aggregates.
    """
    dictionary = _dictionary(spark, data_dir)
    topic = (latest_quotes(spark, data_dir)
             .where(F.col("ticker").isin(dictionary.symbols))
             .select("ticker", "date", F.lit(True).alias("_in_topic"),
                     F.col("current_price").alias("t_price"),
                     F.col("change").alias("t_change"),
                     F.col("change_percent").alias("t_pct")))
    bars = (pops.daily_price_changes(read_price_bars(spark, data_dir), dictionary)
            .select("ticker", "date", F.lit(True).alias("_in_bars"),
                    F.col("current_price").alias("b_price"),
                    F.col("change").alias("b_change"),
                    F.col("change_percent").alias("b_pct")))
    joined = topic.join(bars, ["ticker", "date"], "full_outer")
    in_topic = F.coalesce(F.col("_in_topic"), F.lit(False))
    in_bars = F.coalesce(F.col("_in_bars"), F.lit(False))
    same = (F.col("t_price").eqNullSafe(F.col("b_price"))
            & F.col("t_change").eqNullSafe(F.col("b_change"))
            & F.col("t_pct").eqNullSafe(F.col("b_pct")))
    status = (F.when(~in_bars, F.lit("only_topic"))
              .when(~in_topic, F.lit("only_bars"))
              .when(same, F.lit("match"))
              .otherwise(F.lit("differs")))
    return joined.select("ticker", "date", status.alias("status"),
                         F.col("t_price").alias("topic_price"),
                         F.col("b_price").alias("bars_price"))


# The message rules in plain SQL (DuckDB's JSON functions, which accept a
# bare NaN): a payload must be one JSON object, and each field counts only
# when its JSON type fits its column.
def _json_field(path: str, kind: str) -> str:
    if kind == "text":
        return (f"CASE WHEN malformed THEN NULL WHEN json_type(raw, '{path}') = 'VARCHAR' "
                f"THEN json_extract_string(raw, '{path}') END")
    if kind == "int":
        return (f"CASE WHEN malformed THEN NULL WHEN json_type(raw, '{path}') IN ('BIGINT', "
                f"'UBIGINT') THEN TRY_CAST(json_extract_string(raw, '{path}') AS INTEGER) END")
    return (f"CASE WHEN malformed THEN NULL WHEN json_type(raw, '{path}') IN ('DOUBLE', 'BIGINT', "
            f"'UBIGINT') THEN CAST(json_extract_string(raw, '{path}') AS DOUBLE) END")


def _envelope_sql(table: str, key: bool = False) -> str:
    key_col = "CASE WHEN key IS NULL THEN NULL ELSE decode(key) END AS message_key, " if key else ""
    return (
        f"m AS (SELECT partition, \"offset\", timestamp, {key_col}"
        f"CASE WHEN value IS NULL THEN NULL ELSE decode(value) END AS raw FROM {table}),\n"
        "e AS (SELECT *, CASE WHEN raw IS NULL OR NOT coalesce(json_valid(raw), FALSE) THEN TRUE\n"
        "                     ELSE json_type(raw) <> 'OBJECT' END AS malformed FROM m)")


_ISO_DATE_SQL = ("CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                 "THEN TRY_CAST({0} AS DATE) END")

_QUOTES_CTE = (
    _envelope_sql("quote_messages") + ",\n"
    "p AS (SELECT partition, \"offset\", timestamp, raw, malformed,\n"
    f"  {_json_field('$.Ticker', 'text')} AS ticker,\n"
    f"  {_json_field('$.\"Current Price\"', 'num')} AS current_price,\n"
    f"  {_json_field('$.Change', 'num')} AS change,\n"
    f"  {_json_field('$.\"Change (%)\"', 'num')} AS change_percent,\n"
    f"  {_json_field('$.Date', 'text')} AS date_text FROM e),\n"
    f"q AS (SELECT *, {_ISO_DATE_SQL.format('date_text')} AS date FROM p),\n"
    "v AS (SELECT *, CASE WHEN malformed THEN 'malformed'\n"
    "  WHEN current_price IS NULL THEN 'current_price' WHEN change IS NULL THEN 'change'\n"
    "  WHEN change_percent IS NULL THEN 'change_percent' WHEN date IS NULL THEN 'date'\n"
    "  WHEN length(ticker) > 10 THEN 'ticker_length' END AS reason FROM q)")

_SENTIMENT_CTE = (
    _envelope_sql("sentiment_messages", key=True) + ",\n"
    "s AS (SELECT partition, \"offset\", timestamp, message_key, raw, malformed,\n"
    f"  {_json_field('$.date', 'text')} AS date,\n"
    f"  {_json_field('$.stock', 'text')} AS stock,\n"
    f"  {_json_field('$.average_sentiment', 'num')} AS average_sentiment,\n"
    f"  {_json_field('$.comment_count', 'int')} AS comment_count FROM e)")

PARSE_QUOTE_MESSAGES_SQL = f"""
WITH {_QUOTES_CTE}
SELECT partition, "offset" AS offset, ticker, current_price, change, change_percent, date, malformed
FROM v
"""

QUOTE_MESSAGE_REJECTS_SQL = f"""
WITH {_QUOTES_CTE}
SELECT partition, "offset" AS offset, reason, raw FROM v WHERE reason IS NOT NULL
"""

PARSE_SENTIMENT_MESSAGES_SQL = f"""
WITH {_SENTIMENT_CTE}
SELECT partition, "offset" AS offset, message_key, date, stock, average_sentiment,
       comment_count, malformed
FROM s
"""

QUOTE_REPLAY_REPORT_SQL = f"""
WITH {_QUOTES_CTE}
SELECT ticker, date, count(*) AS messages,
       count(DISTINCT (current_price + 0.0, change + 0.0, change_percent + 0.0)) AS distinct_values,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM v WHERE reason IS NULL AND ticker IS NOT NULL GROUP BY ticker, date
"""

SENTIMENT_REVISION_REPORT_SQL = f"""
WITH {_SENTIMENT_CTE}
SELECT date, stock, count(*) AS messages,
       count(DISTINCT (average_sentiment, comment_count)) AS versions,
       min(comment_count) AS min_comment_count, max(comment_count) AS max_comment_count,
       arg_max({{'v': comment_count}}, (timestamp, partition, "offset")).v AS latest_comment_count
FROM s WHERE NOT malformed AND date IS NOT NULL AND stock IS NOT NULL
GROUP BY date, stock
"""

LATE_QUOTE_ARRIVALS_SQL = f"""
WITH {_QUOTES_CTE},
w AS (SELECT partition, "offset", ticker, date,
             max(date) OVER (PARTITION BY partition, ticker ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_date
      FROM v WHERE reason IS NULL AND ticker IS NOT NULL)
SELECT partition, "offset" AS offset, ticker, date, max_seen_date FROM w WHERE date < max_seen_date
"""

QUOTE_LATEST_UPSERT_SQL = f"""
WITH {_QUOTES_CTE}
SELECT ticker, date,
       arg_max(current_price, (timestamp, partition, "offset")) AS current_price,
       arg_max(change, (timestamp, partition, "offset")) AS change,
       arg_max(change_percent, (timestamp, partition, "offset")) AS change_percent,
       count(*) AS versions
FROM v WHERE reason IS NULL AND ticker IS NOT NULL GROUP BY ticker, date
"""

SENTIMENT_LATEST_UPSERT_SQL = f"""
WITH {_SENTIMENT_CTE},
d AS (SELECT *, {_ISO_DATE_SQL.format('date')} AS day FROM s)
SELECT day AS date, stock,
       arg_max({{'v': average_sentiment}}, (timestamp, partition, "offset")).v AS average_sentiment,
       arg_max({{'v': comment_count}}, (timestamp, partition, "offset")).v AS comment_count,
       count(*) AS versions
FROM d WHERE NOT malformed AND stock IS NOT NULL AND day IS NOT NULL GROUP BY day, stock
"""

STOCK_DAY_BOARD_SQL = f"""
WITH q AS ({QUOTE_LATEST_UPSERT_SQL}), s AS ({SENTIMENT_LATEST_UPSERT_SQL})
SELECT coalesce(q.date, s.date) AS date, coalesce(q.ticker, s.stock) AS stock,
       q.current_price, q.change, q.change_percent, s.average_sentiment, s.comment_count
FROM q FULL OUTER JOIN s ON q.ticker = s.stock AND q.date = s.date
"""

QUOTES_TO_SQL_SQL = f"""
WITH {_QUOTES_CTE}
SELECT ticker, current_price, change, change_percent, date FROM v WHERE reason IS NULL
"""

SENTIMENT_TO_STORES_SQL = f"""
WITH {_SENTIMENT_CTE}
SELECT date, stock, average_sentiment, comment_count FROM s WHERE NOT malformed
"""

QUOTES_SQL_REPLAY_SAFE_LOAD_SQL = f"""
WITH {_QUOTES_CTE}
SELECT DISTINCT ticker, current_price, change, change_percent, date FROM v WHERE reason IS NULL
"""

SENTIMENT_REPLAY_SAFE_LOAD_SQL = f"""
WITH {_SENTIMENT_CTE}
SELECT DISTINCT date, stock, average_sentiment, comment_count FROM s WHERE NOT malformed
"""

LAKE_TABLE_PROFILE_SQL = f"""
WITH {_QUOTES_CTE},
n AS (SELECT count(*) AS row_count FROM v WHERE NOT malformed)
SELECT c.position, c.column_name, c.data_type, n.row_count
FROM (VALUES (1, 'Ticker', 'string'), (2, 'Current Price', 'double'), (3, 'Change', 'double'),
             (4, 'Change (%)', 'double'), (5, 'Date', 'string'), (6, 'Year', 'string'),
             (7, 'Month', 'string')) AS c(position, column_name, data_type), n
"""

QUOTE_BAR_RECONCILIATION_SQL = f"""
WITH t AS (SELECT * FROM ({QUOTE_LATEST_UPSERT_SQL}) u WHERE ticker IN (SELECT ticker FROM tickers)),
b AS ({DAILY_PRICE_CHANGES_SQL})
SELECT coalesce(t.ticker, b.ticker) AS ticker, coalesce(t.date, b.date) AS date,
       CASE WHEN b.ticker IS NULL THEN 'only_topic' WHEN t.ticker IS NULL THEN 'only_bars'
            WHEN t.current_price IS NOT DISTINCT FROM b.current_price
             AND t.change IS NOT DISTINCT FROM b.change
             AND t.change_percent IS NOT DISTINCT FROM b.change_percent THEN 'match'
            ELSE 'differs' END AS status,
       t.current_price AS topic_price, b.current_price AS bars_price
FROM t FULL OUTER JOIN b ON t.ticker = b.ticker AND t.date = b.date
"""

QUOTES_TO_LAKE_SQL = f"""
WITH {_QUOTES_CTE}
SELECT ticker AS "Ticker", current_price AS "Current Price", change AS "Change",
       change_percent AS "Change (%)", date_text AS "Date",
       strftime(date, '%Y') AS "Year", strftime(date, '%m') AS "Month"
FROM v WHERE NOT malformed
"""
