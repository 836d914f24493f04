"""Message operators: decode, parse, validate and report on the two topics.

A message is the broker envelope ``(key, value, topic, partition, offset,
timestamp, timestampType)``.  Every operator here is stateless per row or a
plain aggregation, so the same code serves batch reads of a landed topic and
streaming micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlake import schemas
from tickerlake.functions.json import is_json_object, iso_date, parse_payload, strict_fields
from tickerlake.functions.time import as_utc

QUOTE_MAX_TICKER_LENGTH = 10

# Reasons a quote is refused by the serving table, in the order checked.
QUOTE_REJECT_REASONS = ("malformed", "current_price", "change", "change_percent",
                        "date", "ticker_length")

# Ordering of message versions: the newest broker time wins, then the higher
# partition, then the higher offset.
def _version_order() -> Column:
    return F.struct("timestamp", "partition", "offset")


def _parsed_once(raw: Column, schema, name: str) -> Column:
    """Parse a payload into column ``name`` plus ``malformed``, exactly once.

    The parse is emitted through a one-row generator.  Filters on its output
    (valid rows only, a ticker present, ...) then stay above it; pushed below
    a plain projection they would repeat the JSON parse for every condition.
    """
    return F.inline(F.array(F.struct(
        parse_payload(raw, schema).alias(name),
        (~F.coalesce(is_json_object(raw), F.lit(False))).alias("malformed"))))


def _checked_once(parsed: DataFrame, name: str, schema) -> DataFrame:
    """Replace struct ``name`` by its type-checked fields, computed once.

    Also emitted through a one-row generator, so that filters on the checked
    fields are not rewritten into repeated evaluations of the check.
    """
    others = [c for c in parsed.columns if c != name]
    checked = F.struct(strict_fields(F.col("raw"), F.col(name), schema).alias(name))
    return parsed.select(*others, F.inline(F.array(checked)))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """One typed row per quote message, malformed ones flagged, none lost.

    Columns: partition, offset, timestamp, raw, ticker, current_price, change,
    change_percent, date_text, date, malformed.
    """
    raw = F.col("value").cast("string")
    decoded = messages.select("partition", "offset", "timestamp", raw.alias("raw"))
    parsed = decoded.select("partition", "offset", "timestamp", "raw",
                            _parsed_once(F.col("raw"), schemas.QUOTE_PAYLOAD, "q"))
    parsed = _checked_once(parsed, "q", schemas.QUOTE_PAYLOAD)
    ok = ~F.col("malformed")
    date_text = F.when(ok, F.col("q.Date"))
    return parsed.select(
        "partition", "offset", "timestamp", "raw",
        F.when(ok, F.col("q.Ticker")).alias("ticker"),
        F.when(ok, F.col("q.`Current Price`")).alias("current_price"),
        F.when(ok, F.col("q.Change")).alias("change"),
        F.when(ok, F.col("q.`Change (%)`")).alias("change_percent"),
        date_text.alias("date_text"),
        iso_date(date_text).alias("date"),
        "malformed")


def quote_reject_reason(parsed: DataFrame) -> Column:
    """The first failed check of a parsed quote, or null when it is valid.

    Valid: not malformed; price, change and percent present (NaN allowed);
    Date a real ``yyyy-MM-dd`` date; ticker null or at most ten code points.
    """
    return (F.when(F.col("malformed"), F.lit("malformed"))
            .when(F.col("current_price").isNull(), F.lit("current_price"))
            .when(F.col("change").isNull(), F.lit("change"))
            .when(F.col("change_percent").isNull(), F.lit("change_percent"))
            .when(F.col("date").isNull(), F.lit("date"))
            .when(F.length("ticker") > F.lit(QUOTE_MAX_TICKER_LENGTH), F.lit("ticker_length")))


def validate_quotes(messages: DataFrame) -> DataFrame:
    """Parsed quotes with ``reason`` (null for valid ones)."""
    parsed = parse_quotes(messages)
    return parsed.withColumn("reason", quote_reject_reason(parsed))


def valid_quotes(messages: DataFrame) -> DataFrame:
    return validate_quotes(messages).where(F.col("reason").isNull())


def quote_rows(valid: DataFrame) -> DataFrame:
    """Serving-table rows of valid quotes: SQL column names and types."""
    return valid.select("ticker", "current_price", "change", "change_percent", "date")


def quote_rejects(messages: DataFrame) -> DataFrame:
    """Quotes the serving table would refuse, with the first reason and raw text."""
    return (validate_quotes(messages).where(F.col("reason").isNotNull())
            .select("partition", "offset", "reason", "raw"))


def parse_sentiment(messages: DataFrame) -> DataFrame:
    """One typed row per sentiment message, malformed ones flagged."""
    raw = F.col("value").cast("string")
    decoded = messages.select("partition", "offset", "timestamp",
                              F.col("key").cast("string").alias("message_key"),
                              raw.alias("raw"))
    parsed = decoded.select("partition", "offset", "timestamp", "message_key", "raw",
                            _parsed_once(F.col("raw"), schemas.SENTIMENT_PAYLOAD, "s"))
    parsed = _checked_once(parsed, "s", schemas.SENTIMENT_PAYLOAD)
    ok = ~F.col("malformed")
    return parsed.select(
        "partition", "offset", "timestamp", "message_key", "raw",
        F.when(ok, F.col("s.date")).alias("date"),
        F.when(ok, F.col("s.stock")).alias("stock"),
        F.when(ok, F.col("s.average_sentiment")).alias("average_sentiment"),
        F.when(ok, F.col("s.comment_count")).alias("comment_count"),
        "malformed")


def sentiment_rows(parsed: DataFrame) -> DataFrame:
    return parsed.select("date", "stock", "average_sentiment", "comment_count")


def latest_quotes(valid: DataFrame) -> DataFrame:
    """One current quote per (ticker, date) with the number of versions seen.

    Only quotes with a ticker count.  ``max_by`` over the version order is an
    ordinary partial aggregate, so replays of one hot key merge map-side.
    """
    keyed = valid.where(F.col("ticker").isNotNull())
    values = F.struct("current_price", "change", "change_percent")
    out = (keyed.groupBy("ticker", "date")
           .agg(F.max_by(values, _version_order()).alias("v"),
                F.max(_version_order()).alias("version"),
                F.count(F.lit(1)).alias("versions")))
    return out.select("ticker", "date", "v.current_price", "v.change",
                      "v.change_percent", "versions", "version")


def latest_sentiment(parsed: DataFrame) -> DataFrame:
    """One current sentiment row per (date, stock) with the number of versions."""
    values = F.struct("average_sentiment", "comment_count")
    out = (real_sentiment(parsed).groupBy("date", "stock")
           .agg(F.max_by(values, _version_order()).alias("v"),
                F.max(_version_order()).alias("version"),
                F.count(F.lit(1)).alias("versions")))
    return out.select("date", "stock", "v.average_sentiment", "v.comment_count",
                      "versions", "version")


def real_sentiment(parsed: DataFrame) -> DataFrame:
    """Sentiment rows with a stock and a real date, the ``date`` as a date."""
    return (parsed.where(~F.col("malformed") & F.col("stock").isNotNull())
            .withColumn("date", iso_date(F.col("date"))).where(F.col("date").isNotNull()))


def stock_days(valid_quotes: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Latest quote beside latest sentiment per (date, stock).

    Both sides are stacked and grouped once, so that one aggregation state serves both
    topics, whichever runs ahead.  ``max_by`` passes over rows of the other side, whose
    version is null.
    """
    quote = F.struct("current_price", "change", "change_percent")
    mood = F.struct("average_sentiment", "comment_count")
    rows = (valid_quotes.where(F.col("ticker").isNotNull())
            .select("date", F.col("ticker").alias("stock"), quote.alias("quote"),
                    _version_order().alias("quote_version"))
            .unionByName(sentiment.select("date", "stock", mood.alias("mood"),
                                          _version_order().alias("mood_version")),
                         allowMissingColumns=True))
    latest = rows.groupBy("date", "stock").agg(
        F.max_by("quote", "quote_version").alias("quote"),
        F.max_by("mood", "mood_version").alias("mood"))
    return latest.select("date", "stock", "quote.*", "mood.*")


def quote_replay_report(valid: DataFrame) -> DataFrame:
    """Republication counts and disagreeing values per (ticker, date)."""
    keyed = valid.where(F.col("ticker").isNotNull())
    return (keyed.groupBy("ticker", "date")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("current_price", "change", "change_percent")
                 .alias("distinct_values"),
                 as_utc(F.min("timestamp")).alias("first_seen"),
                 as_utc(F.max("timestamp")).alias("last_seen")))


def sentiment_revision_report(parsed: DataFrame) -> DataFrame:
    """How the daily sentiment of each stock was revised across runs."""
    counted = parsed.where(~F.col("malformed") & F.col("date").isNotNull()
                           & F.col("stock").isNotNull())
    return (counted.groupBy("date", "stock")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct(F.struct("average_sentiment", "comment_count"))
                 .alias("versions"),
                 F.min("comment_count").alias("min_comment_count"),
                 F.max("comment_count").alias("max_comment_count"),
                 F.max_by("comment_count", _version_order()).alias("latest_comment_count")))


def late_quote_arrivals(valid: DataFrame, chunk_size: int = 1_000_000) -> DataFrame:
    """Quotes published after a later day of the same ticker on their partition.

    The running maximum of earlier dates is a prefix scan per (partition,
    ticker).  To keep one hot ticker from landing in a single task, offsets are
    cut into chunks of ``chunk_size``: the maximum of every chunk is taken with
    a plain aggregation, a window over the (few) chunk maxima gives the carry
    into each chunk, and the scan inside a chunk starts from that carry.
    """
    keyed = (valid.where(F.col("ticker").isNotNull())
             .select("partition", "offset", "ticker", "date",
                     F.expr(f"`offset` div {int(chunk_size)}").alias("_chunk")))
    chunk_max = keyed.groupBy("partition", "ticker", "_chunk").agg(F.max("date").alias("_cmax"))
    before = Window.partitionBy("partition", "ticker").orderBy("_chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = chunk_max.select("partition", "ticker", "_chunk",
                             F.max("_cmax").over(before).alias("_carry"))
    inside = Window.partitionBy("partition", "ticker", "_chunk").orderBy("offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    scanned = keyed.withColumn("_inner", F.max("date").over(inside))
    joined = scanned.join(carry, ["partition", "ticker", "_chunk"], "left")
    seen = F.greatest("_inner", "_carry")
    return (joined.withColumn("max_seen_date", seen)
            .where(F.col("date") < F.col("max_seen_date"))
            .select("partition", "offset", "ticker", "date", "max_seen_date"))


def encode_quotes(quotes: DataFrame) -> DataFrame:
    """Quote rows -> unkeyed messages with the JSON wire payload."""
    payload = F.struct(
        F.col("ticker").alias("Ticker"),
        F.col("current_price").alias("Current Price"),
        F.col("change").alias("Change"),
        F.col("change_percent").alias("Change (%)"),
        F.date_format("date", "yyyy-MM-dd").alias("Date"))
    return quotes.select(F.lit(None).cast("binary").alias("key"),
                         F.to_json(payload).cast("binary").alias("value"))


def encode_sentiment(rows: DataFrame) -> DataFrame:
    """Daily sentiment rows -> messages keyed by stock with the JSON payload."""
    payload = F.struct(
        F.col("stock").alias("stock"),
        F.date_format("date", "yyyy-MM-dd").alias("date"),
        F.col("average_sentiment").alias("average_sentiment"),
        F.col("comment_count").alias("comment_count"))
    return rows.select(F.col("stock").cast("binary").alias("key"),
                       F.to_json(payload).cast("binary").alias("value"))
