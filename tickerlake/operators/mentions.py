"""Ticker and company mentions in comment bodies.

Symbols match case-sensitively and company names ignoring case, each as a
literal whole word (not touching a Unicode letter, digit or underscore).
Each kind is scanned left to right without overlap; where several entries
match at one position the lowest ord wins.  A matched name counts for the
lowest-ord ticker bearing it.

``with_mentions`` finds them within each row, by patterns made of a dictionary held on
the driver: the way of streams and of short dictionaries.  ``mention_rows`` also takes
long ones, whose entries are looked up by a join with the words of the comments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import fold_case
from tickerlake.functions.time import utc_date
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.operators.phrases import phrase_matches


#: Patterns of up to so many entries are faster than looking up every word.
PATTERN_ENTRIES = 1000


def real_comments(comments: DataFrame, require_body: bool = True) -> DataFrame:
    """Rows of kind 'comment' ("load more" placeholders dropped)."""
    cond = F.col("kind") == F.lit("comment")
    if require_body:
        cond = cond & F.col("body").isNotNull()
    return comments.where(cond)


def mentioned_stocks(body: Column, dictionary: TickerDictionary) -> Column:
    """Every mention in ``body`` as the ticker it counts for, in match order."""
    symbols = F.regexp_extract_all(body, F.lit(dictionary.symbol_pattern()), 0)
    names = F.regexp_extract_all(body, F.lit(dictionary.company_pattern()), 0)
    name_map = dictionary.company_map()
    resolved = F.transform(names, lambda n: F.try_element_at(name_map, fold_case(n)))
    return F.concat(symbols, F.filter(resolved, lambda t: t.isNotNull()))


def mention_counts(all_mentions: Column) -> Column:
    """``array<struct<stock, mentions>>``: one entry per distinct stock."""
    return F.transform(
        F.array_distinct(all_mentions),
        lambda s: F.struct(
            s.alias("stock"),
            F.size(F.filter(all_mentions, lambda x: x == s)).alias("mentions")))


def with_mentions(comments: DataFrame, dictionary: TickerDictionary,
                  body: str = "body") -> DataFrame:
    """Add ``_mentions`` (all matches, as tickers) to every comment row.

    They come through a one-row generator: filters on them then stay above it, instead
    of being pushed below and running the patterns once more.
    """
    found = mentioned_stocks(F.col(body), dictionary).alias("_mentions")
    return comments.select("*", F.inline(F.array(F.struct(found))))


def explode_mentions(df: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (comment row, mentioned stock) with its mention count.

    Rows without mentions disappear (``inline`` of an empty array).
    """
    return df.select(*keep, F.inline(mention_counts(F.col("_mentions"))))


def ticker_phrases(tickers: DataFrame) -> DataFrame:
    """Symbols (exact) and company names (any case) as phrases that stand for a ticker."""
    symbols = tickers.select(F.lit(0).alias("kind"), F.col("ticker").alias("phrase"),
                             F.lit(False).alias("fold"), F.col("ord").alias("rank"),
                             F.col("ticker").alias("value"))
    names = tickers.groupBy(fold_case("company").alias("phrase")).agg(
        F.min("ord").alias("rank"), F.min_by("ticker", "ord").alias("value"))
    return symbols.unionByName(names.select(
        F.lit(1).alias("kind"), "phrase", F.lit(True).alias("fold"), "rank", "value"))


def mention_rows(comments: DataFrame, tickers: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct (comment, mentioned stock) rows: ``keep``, ``stock`` and ``mentions``.

    ``tickers`` is the dictionary table, of any length: a short one is made into patterns,
    the entries of a long one are looked up.  Repeated deliveries of a comment are
    identical rows and count once; no comment body is shuffled.
    """
    if tickers.count() <= PATTERN_ENTRIES:
        found = with_mentions(comments, TickerDictionary.load(tickers))
        return explode_mentions(found, keep).withColumn(
            "mentions", F.col("mentions").cast("int")).distinct()
    found = phrase_matches(comments, keep, "body", ticker_phrases(tickers))
    return (found.select(*keep, F.inline(mention_counts(F.col("values"))))
            .withColumn("mentions", F.col("mentions").cast("int")))


def comment_mentions(comments: DataFrame, tickers: DataFrame) -> DataFrame:
    """Distinct (comment_id, stock) rows with mention counts and UTC day."""
    dated = real_comments(comments).withColumn("comment_date", utc_date("created_utc"))
    return mention_rows(dated, tickers, ["comment_id", "comment_date"]).select(
        "comment_id", "stock", "mentions", "comment_date")


def stock_pairs(rows: DataFrame, tickers: DataFrame, keep: list[str]) -> DataFrame:
    """``keep, stock_a, stock_b`` of every two stocks of a comment, lower ord first."""
    placed = rows.join(tickers.select(F.col("ticker").alias("stock"), "ord"), "stock")
    one = placed.select(*keep, F.col("stock").alias("stock_a"), F.col("ord").alias("ord_a"))
    two = placed.select(*keep, F.col("stock").alias("stock_b"), F.col("ord").alias("ord_b"))
    return one.join(two, keep).filter("ord_a < ord_b").select(*keep, "stock_a", "stock_b")
