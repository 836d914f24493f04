"""Lexicon sentiment scores and mention-weighted aggregates.

Score of a text: ``s = sum of valences of its tokens found in the lexicon``
(repeats count), then ``s / sqrt(s^2 + 15)`` rounded to four decimals, half
to even.  Tokens are maximal runs of ASCII letters, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.numeric import round_half_even
from tickerlake.functions.text import lexicon_tokens
from tickerlake.operators.mentions import mention_rows

# Normalisation constant of the compound score: s / sqrt(s^2 + ALPHA).
ALPHA = 15.0


def normalize_score(s: Column) -> Column:
    return round_half_even(s / F.sqrt(s * s + F.lit(ALPHA)), 4)


def lexicon_sums(texts: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """Sum of valences ``_s`` per ``key``, for texts with a token of the lexicon.

    Tokens are joined with the lexicon table, whatever its size.  ``texts`` may hold
    identical repeats of a row: each token position counts once.
    """
    tokens = texts.select(key, F.posexplode(lexicon_tokens(F.col(text))).alias("pos", "token"))
    hits = (tokens.join(lexicon.select("token", "valence"), "token")
            .select(key, "pos", "valence").distinct())
    return hits.groupBy(key).agg(
        F.sum(F.col("valence").cast("decimal(30,10)")).cast("double").alias("_s"))


def lexicon_scores(texts: DataFrame, key: str, text: str, lexicon: DataFrame) -> DataFrame:
    """``key, score`` of every text; without a token of the lexicon the score is 0."""
    sums = lexicon_sums(texts, key, text, lexicon)
    return (texts.select(key).distinct().join(sums, key, "left")
            .select(key, normalize_score(F.coalesce("_s", F.lit(0.0))).alias("score")))


def scored_mentions(comments: DataFrame, tickers: DataFrame,
                    lexicon: DataFrame, keep: list[str]) -> DataFrame:
    """Distinct (comment, stock) rows with ``mentions`` and the comment's ``score``.

    ``comments`` must already be restricted to real comments with a body, and
    ``keep`` must name ``comment_id``.
    """
    rows = mention_rows(comments, tickers, keep)
    sums = lexicon_sums(comments, "comment_id", "body", lexicon)
    return (rows.join(sums, "comment_id", "left")
            .withColumn("score", normalize_score(F.coalesce("_s", F.lit(0.0)))).drop("_s"))


def weighted_sentiment(rows: DataFrame, keys: list[str],
                       extra: list[Column] | None = None) -> DataFrame:
    """Mention-weighted average score and comment count per group.

    ``rows`` holds one row per (comment, stock) with ``score`` and
    ``mentions``.  ``average_sentiment = sum(score * mentions) /
    sum(mentions)`` -- one term per mention, not a per-comment mean.  Scores
    carry four decimals, so the sum is taken exactly in integer units and
    divided once, which makes the result independent of partitioning.
    Partial aggregation happens before the shuffle, so a hot stock or day
    costs one row per task.
    """
    units = F.rint(F.col("score") * F.lit(10000.0)).cast("long")
    aggs = [
        F.sum(units * F.col("mentions")).alias("_units"),
        F.sum("mentions").alias("_mentions"),
        F.count(F.lit(1)).alias("_comments"),
    ] + list(extra or [])
    out = rows.groupBy(*keys).agg(*aggs)
    avg = F.col("_units").cast("double") / (F.col("_mentions").cast("double") * F.lit(10000.0))
    extra_names = [c for c in out.columns if c not in set(keys) | {"_units", "_mentions", "_comments"}]
    return out.select(*keys, avg.alias("average_sentiment"),
                      F.col("_comments").cast("int").alias("comment_count"),
                      F.col("_mentions").alias("mentions"), *extra_names)
