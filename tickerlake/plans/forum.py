"""Forum jobs: mentions, sentiment and activity over landed posts and comments.

Plan shape of the sentiment jobs: the post selection and comment filters
reach the scans; the words of comments are joined with the ticker dictionary and
with the lexicon where they are read; only the small (comment, stock) rows are
then de-duplicated (repeated deliveries), joined with the selected threads and
aggregated, so no comment body crosses the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlake.functions.text import ascii_lower_text
from tickerlake.functions.time import iso_week_start, utc_date
from tickerlake.operators import forum as fops
from tickerlake.operators import mentions as mops
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.operators.dictionary import company_name_lookup as _company_name_lookup
from tickerlake.operators.sentiment import (
    lexicon_scores,
    scored_mentions,
    weighted_sentiment,
)
from tickerlake.operators.sentiment_rules import rule_scores
from tickerlake.plans.prices import DAILY_PRICE_CHANGES_SQL
from tickerlake.sources import (
    read_forum_comments,
    read_forum_posts,
    read_lexicon,
    read_tickers,
)


def _dictionary(spark: SparkSession, data_dir: str) -> TickerDictionary:
    return TickerDictionary.load(read_tickers(spark, data_dir))


def _real_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Real comments with a body."""
    return mops.real_comments(read_forum_comments(spark, data_dir))


def _as_of(posts: DataFrame, as_of: float | None) -> float:
    return float(as_of) if as_of is not None else fops.snapshot_as_of(posts)


def _selected_mentions(spark: SparkSession, data_dir: str, forum: str, as_of: float | None,
                       days: float, keep: dict[str, Column]) -> DataFrame:
    """``scored_mentions`` of the comments of recent posts, with the columns ``keep``."""
    posts = read_forum_posts(spark, data_dir)
    selected = fops.recent_posts(posts, forum, _as_of(posts, as_of), days)
    comments = _real_comments(spark, data_dir).withColumns(keep)
    rows = scored_mentions(comments, read_tickers(spark, data_dir), read_lexicon(spark, data_dir),
                           keep=["comment_id", *({"post_id": None} | keep)])
    return fops.comments_of_posts(rows, selected)


def recent_forum_posts(spark: SparkSession, data_dir: str, forum: str = "stocks",
                       as_of: float | None = None, days: float = 30) -> DataFrame:
    """Posts of one forum created within the look-back window before ``as_of``."""
    posts = read_forum_posts(spark, data_dir)
    selected = fops.recent_posts(posts, forum, _as_of(posts, as_of), days)
    return selected.select("post_id", "forum", "created_utc", "title").distinct()


def recent_post_comments(spark: SparkSession, data_dir: str, forum: str = "stocks",
                         as_of: float | None = None, days: float = 30) -> DataFrame:
    """All real comments, at any depth, of the recent posts of one forum."""
    posts = read_forum_posts(spark, data_dir)
    selected = fops.recent_posts(posts, forum, _as_of(posts, as_of), days)
    comments = mops.real_comments(read_forum_comments(spark, data_dir), require_body=False)
    return (fops.comments_of_posts(comments, selected)
            .select("comment_id", "post_id", "parent_id", "created_utc", "author", "body")
            .distinct())


def company_name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each dictionary company name, case ignored, with the ticker it counts for."""
    return _company_name_lookup(read_tickers(spark, data_dir))


COMPANY_NAME_LOOKUP_SQL = """
SELECT lower(company) AS company_key, arg_min(ticker, ord) AS ticker, min(ord) AS ord
FROM tickers GROUP BY lower(company)
"""

# The default look-back instant in SQL: the end of the newest post's UTC day.
_AS_OF_SQL = "(SELECT (floor(max(created_utc) / 86400) + 1) * 86400 FROM forum_posts)"
_ASCII_LOWER_SQL = "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

RECENT_FORUM_POSTS_SQL = f"""
SELECT DISTINCT post_id, forum, created_utc, title FROM forum_posts
WHERE {_ASCII_LOWER_SQL.format('forum')} = 'stocks'
  AND created_utc >= {_AS_OF_SQL} - 30 * 86400
"""

RECENT_POST_COMMENTS_SQL = f"""
SELECT DISTINCT comment_id, post_id, parent_id, created_utc, author, body
FROM forum_comments
WHERE kind = 'comment'
  AND post_id IN (SELECT post_id FROM ({RECENT_FORUM_POSTS_SQL}))
"""


# Mentions in plain SQL for engines whose regular expressions have no
# look-behind: every character that is not a letter, digit or underscore is
# doubled in the bodies and in the entries, so a match may consume one
# boundary character on each side and still leave one for its neighbour.
_NON_WORD = r"[^\p{L}\p{N}_]"
_RE_META = r"([.^$|()\[\]{}*+?\\])"


def _mention_sql_ctes(comment_filter: str = "TRUE") -> str:
    w = _NON_WORD
    return (
        "dict AS (\n"
        "  SELECT ord, ticker,\n"
        f"         regexp_replace(ticker, '({w})', '\\1\\1', 'g') AS sym2,\n"
        f"         lower(regexp_replace(company, '({w})', '\\1\\1', 'g')) AS name2\n"
        "  FROM tickers),\n"
        "names AS (SELECT name2, arg_min(ticker, ord) AS ticker FROM dict GROUP BY name2),\n"
        "c AS (\n"
        "  SELECT DISTINCT comment_id, post_id, created_utc, author, body,\n"
        "         DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date,\n"
        f"         regexp_replace(body, '({w})', '\\1\\1', 'g') AS b2\n"
        "  FROM forum_comments\n"
        f"  WHERE kind = 'comment' AND body IS NOT NULL AND ({comment_filter})),\n"
        "hits AS (\n"
        "  SELECT x.comment_id, d.ticker AS stock\n"
        "  FROM (SELECT comment_id, unnest(regexp_extract_all(b2,\n"
        f"          (SELECT '(?:^|{w})(' || string_agg(regexp_replace(sym2, '{_RE_META}', '\\\\\\1', 'g'),"
        f" '|' ORDER BY ord) || ')(?:{w}|$)' FROM dict), 1)) AS m\n"
        "        FROM c) x JOIN dict d ON d.sym2 = x.m\n"
        "  UNION ALL\n"
        "  SELECT x.comment_id, n.ticker\n"
        "  FROM (SELECT comment_id, unnest(regexp_extract_all(b2,\n"
        f"          (SELECT '(?i)(?:^|{w})(' || string_agg(regexp_replace(name2, '{_RE_META}', '\\\\\\1', 'g'),"
        f" '|' ORDER BY ord) || ')(?:{w}|$)' FROM dict), 1)) AS m\n"
        "        FROM c) x JOIN names n ON n.name2 = lower(x.m)),\n"
        "mentions AS (\n"
        "  SELECT comment_id, stock, CAST(count(*) AS INTEGER) AS mentions\n"
        "  FROM hits GROUP BY comment_id, stock)"
    )


def _scored_sql_ctes() -> str:
    lower = _ASCII_LOWER_SQL.format("c.body")
    return (
        "toks AS (\n"
        f"  SELECT c.comment_id, unnest(regexp_extract_all({lower}, '[a-z]+')) AS token\n"
        "  FROM c WHERE c.comment_id IN (SELECT comment_id FROM mentions)),\n"
        "sums AS (\n"
        "  SELECT t.comment_id, sum(l.valence) AS s FROM toks t JOIN lexicon l ON l.token = t.token\n"
        "  GROUP BY t.comment_id),\n"
        "scored AS (\n"
        "  SELECT m.comment_id, m.stock, m.mentions, c.date, c.post_id, c.created_utc, c.author,\n"
        "         round_even(coalesce(s.s, 0.0) / sqrt(coalesce(s.s, 0.0) * coalesce(s.s, 0.0) + 15)"
        " * 10000, 0) / 10000 AS score\n"
        "  FROM mentions m JOIN c ON c.comment_id = m.comment_id\n"
        "  LEFT JOIN sums s ON s.comment_id = m.comment_id)"
    )


def _recent_post_filter(forum: str | None) -> str:
    cond = f"created_utc >= {_AS_OF_SQL} - 30 * 86400"
    if forum is not None:
        cond += f" AND {_ASCII_LOWER_SQL.format('forum')} = '{forum}'"
    return f"post_id IN (SELECT post_id FROM forum_posts WHERE {cond})"


COMMENT_MENTIONS_SQL = f"""
WITH {_mention_sql_ctes()}
SELECT m.comment_id, m.stock, m.mentions, c.date AS comment_date
FROM mentions m JOIN c ON c.comment_id = m.comment_id
"""

DAILY_MENTION_COUNTS_SQL = f"""
WITH {_mention_sql_ctes()}
SELECT c.date, m.stock, count(*) AS comment_count, sum(m.mentions) AS mention_count
FROM mentions m JOIN c ON c.comment_id = m.comment_id
GROUP BY c.date, m.stock
"""

MENTION_COOCCURRENCE_SQL = f"""
WITH {_mention_sql_ctes()},
o AS (SELECT m.comment_id, m.stock, d.ord, c.date FROM mentions m
      JOIN dict d ON d.ticker = m.stock JOIN c ON c.comment_id = m.comment_id)
SELECT a.date, a.stock AS stock_a, b.stock AS stock_b, count(*) AS comments
FROM o a JOIN o b ON a.comment_id = b.comment_id AND a.ord < b.ord
GROUP BY a.date, a.stock, b.stock
"""

TOP_MENTIONED_STOCKS_MONTHLY_SQL = f"""
WITH {_mention_sql_ctes()},
n AS (SELECT CAST(year(c.date) AS INTEGER) AS year, CAST(month(c.date) AS INTEGER) AS month,
             m.stock, count(*) AS comment_count
      FROM mentions m JOIN c ON c.comment_id = m.comment_id GROUP BY 1, 2, 3),
r AS (SELECT n.*, row_number() OVER (PARTITION BY year, month
                                     ORDER BY comment_count DESC, d.ord) AS rank
      FROM n JOIN dict d ON d.ticker = n.stock)
SELECT year, month, CAST(rank AS INTEGER) AS rank, stock, comment_count FROM r WHERE rank <= 5
"""

LOOKBACK_EXCLUDED_MENTIONS_SQL = f"""
WITH {_mention_sql_ctes(
    f"created_utc >= {_AS_OF_SQL} - 30 * 86400 AND post_id IN (SELECT post_id FROM forum_posts "
    f"WHERE created_utc < {_AS_OF_SQL} - 30 * 86400 "
    f"AND {_ASCII_LOWER_SQL.format('forum')} = 'stocks')")}
SELECT c.date, m.stock, count(*) AS comments, sum(m.mentions) AS mentions
FROM mentions m JOIN c ON c.comment_id = m.comment_id
GROUP BY c.date, m.stock
"""

DAILY_STOCK_SENTIMENT_SQL = f"""
WITH {_mention_sql_ctes(_recent_post_filter("stocks"))},
{_scored_sql_ctes()}
SELECT date, stock, sum(score * mentions) / sum(mentions) AS average_sentiment,
       CAST(count(*) AS INTEGER) AS comment_count
FROM scored GROUP BY date, stock
"""

# The streamed daily sentiment ends equal to the daily sentiment of every
# post of the forum, whatever its age.
STREAM_DAILY_STOCK_SENTIMENT_SQL = f"""
WITH {_mention_sql_ctes(
    "post_id IN (SELECT post_id FROM forum_posts "
    f"WHERE {_ASCII_LOWER_SQL.format('forum')} = 'stocks')")},
{_scored_sql_ctes()}
SELECT date, stock, sum(score * mentions) / sum(mentions) AS average_sentiment,
       CAST(count(*) AS INTEGER) AS comment_count
FROM scored GROUP BY date, stock
"""

DAILY_STOCK_SENTIMENT_BY_FORUM_SQL = f"""
WITH {_mention_sql_ctes(_recent_post_filter(None))},
{_scored_sql_ctes()},
pf AS (SELECT DISTINCT post_id, {_ASCII_LOWER_SQL.format('forum')} AS forum FROM forum_posts)
SELECT pf.forum, s.date, s.stock,
       sum(s.score * s.mentions) / sum(s.mentions) AS average_sentiment,
       CAST(count(*) AS INTEGER) AS comment_count
FROM scored s JOIN pf ON pf.post_id = s.post_id
GROUP BY pf.forum, s.date, s.stock
"""

WEEKLY_STOCK_SENTIMENT_SQL = f"""
WITH {_mention_sql_ctes(_recent_post_filter("stocks"))},
{_scored_sql_ctes()}
SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, stock,
       sum(score * mentions) / sum(mentions) AS average_sentiment,
       CAST(count(*) AS INTEGER) AS comment_count
FROM scored GROUP BY 1, stock
"""

THREAD_STOCK_SENTIMENT_SQL = f"""
WITH {_mention_sql_ctes(_recent_post_filter("stocks"))},
{_scored_sql_ctes()}
SELECT post_id, stock, CAST(count(*) AS INTEGER) AS comment_count, sum(mentions) AS mentions,
       sum(score * mentions) / sum(mentions) AS average_sentiment,
       min(created_utc) AS first_comment_utc, max(created_utc) AS last_comment_utc
FROM scored GROUP BY post_id, stock
"""


SENTIMENT_VS_PRICE_CHANGE_SQL = f"""
WITH s AS ({DAILY_STOCK_SENTIMENT_SQL}),
q AS ({DAILY_PRICE_CHANGES_SQL})
SELECT s.date, s.stock AS ticker, s.average_sentiment, s.comment_count,
       q.current_price, q.change_percent
FROM s JOIN q ON q.ticker = s.stock AND q.date = s.date
"""

SENTIMENT_LEAD_CORRELATION_SQL = f"""
WITH s AS ({DAILY_STOCK_SENTIMENT_SQL}),
q AS ({DAILY_PRICE_CHANGES_SQL}),
p AS (
  SELECT s.stock, s.average_sentiment AS x,
         (SELECT q.change_percent FROM q WHERE q.ticker = s.stock AND q.date > s.date
          ORDER BY q.date LIMIT 1) AS y
  FROM s)
SELECT stock, count(*) AS pairs,
       CASE WHEN count(*) < 3 OR min(x) = max(x) OR min(y) = max(y) THEN NULL
            ELSE corr(x, y) END AS correlation
FROM p WHERE y IS NOT NULL GROUP BY stock
"""


def comment_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which dictionary stocks each comment mentions, and how often."""
    return mops.comment_mentions(_real_comments(spark, data_dir), read_tickers(spark, data_dir))


def comment_sentiment_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon score in [-1, 1] of every comment's whole body."""
    return lexicon_scores(_real_comments(spark, data_dir), "comment_id", "body",
                          read_lexicon(spark, data_dir))


COMMENT_SENTIMENT_SCORES_SQL = f"""
WITH c AS (
  SELECT DISTINCT comment_id, body FROM forum_comments
  WHERE kind = 'comment' AND body IS NOT NULL),
t AS (
  SELECT comment_id,
         unnest(regexp_extract_all({_ASCII_LOWER_SQL.format('body')}, '[a-z]+')) AS token
  FROM c),
s AS (
  SELECT t.comment_id, sum(l.valence) AS s FROM t JOIN lexicon l ON l.token = t.token
  GROUP BY t.comment_id),
r AS (SELECT c.comment_id, coalesce(s.s, 0.0) AS s FROM c LEFT JOIN s USING (comment_id))
SELECT comment_id, round_even(s / sqrt(s * s + 15) * 10000, 0) / 10000 + 0.0 AS score FROM r
"""


def daily_stock_sentiment(spark: SparkSession, data_dir: str, forum: str = "stocks",
                          as_of: float | None = None, days: float = 30) -> DataFrame:
    """Mention-weighted sentiment and comment count per UTC day and stock.

    Posts of ``forum`` created in the ``days`` before ``as_of`` select the
    threads; their comments are dated by their own UTC day.
    """
    rows = _selected_mentions(spark, data_dir, forum, as_of, days,
                              {"date": utc_date("created_utc")})
    return weighted_sentiment(rows, ["date", "stock"]).drop("mentions")


def daily_stock_sentiment_by_forum(spark: SparkSession, data_dir: str,
                                   as_of: float | None = None,
                                   days: float = 30) -> DataFrame:
    """Daily stock sentiment for every forum at once (forum lower-cased)."""
    posts = read_forum_posts(spark, data_dir)
    selected = fops.post_forums(fops.recent_posts(posts, None, _as_of(posts, as_of), days))
    dated = _real_comments(spark, data_dir).withColumn("date", utc_date("created_utc"))
    rows = scored_mentions(dated, read_tickers(spark, data_dir), read_lexicon(spark, data_dir),
                           keep=["comment_id", "post_id", "date"])
    return weighted_sentiment(rows.join(selected, "post_id"),
                              ["forum", "date", "stock"]).drop("mentions")


def weekly_stock_sentiment(spark: SparkSession, data_dir: str, forum: str = "stocks",
                           as_of: float | None = None, days: float = 30) -> DataFrame:
    """Mention-weighted sentiment per ISO week (Monday start) and stock."""
    rows = _selected_mentions(spark, data_dir, forum, as_of, days,
                              {"week_start": iso_week_start(utc_date("created_utc"))})
    return weighted_sentiment(rows, ["week_start", "stock"]).drop("mentions")


def thread_stock_sentiment(spark: SparkSession, data_dir: str, forum: str = "stocks",
                           as_of: float | None = None, days: float = 30) -> DataFrame:
    """Mention-weighted sentiment per thread and stock, with the comment time span."""
    rows = _selected_mentions(spark, data_dir, forum, as_of, days,
                              {"created_utc": F.col("created_utc")})
    out = weighted_sentiment(rows, ["post_id", "stock"],
                             extra=[F.min("created_utc").alias("first_comment_utc"),
                                    F.max("created_utc").alias("last_comment_utc")])
    return out.select("post_id", "stock", "comment_count", "mentions",
                      "average_sentiment", "first_comment_utc", "last_comment_utc")


def _all_mention_rows(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    dated = _real_comments(spark, data_dir).withColumn("date", utc_date("created_utc"))
    return mops.mention_rows(dated, read_tickers(spark, data_dir), keep)


def daily_mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentioning comments and mentions per UTC day and stock, all forums."""
    rows = _all_mention_rows(spark, data_dir, ["comment_id", "date"])
    return (rows.groupBy("date", "stock")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.sum("mentions").cast("long").alias("mention_count")))


def distinct_commenters_per_stock_day(spark: SparkSession, data_dir: str,
                                      rsd: float = 0.02) -> DataFrame:
    """Exact mentioning comments and approximate distinct authors per day and stock.

    Authors are counted with HyperLogLog++ (relative standard deviation
    ``rsd``), whose fixed-size sketches merge map-side, so a stock with a
    huge following costs one sketch per task.
    """
    rows = _all_mention_rows(spark, data_dir, ["comment_id", "date", "author"])
    return (rows.groupBy("date", "stock")
            .agg(F.count(F.lit(1)).alias("comment_count"),
                 F.approx_count_distinct("author", rsd).alias("approx_authors")))


def mention_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments mentioning both of two stocks, per UTC day (lower ord first)."""
    keys = ["comment_id", "date"]
    pairs = mops.stock_pairs(_all_mention_rows(spark, data_dir, keys), read_tickers(spark, data_dir), keys)
    return pairs.groupBy("date", "stock_a", "stock_b").agg(F.count(F.lit(1)).alias("comments"))


def top_mentioned_stocks_monthly(spark: SparkSession, data_dir: str,
                                 top: int = 5) -> DataFrame:
    """The ``top`` stocks per UTC month by distinct mentioning comments."""
    dictionary = _dictionary(spark, data_dir)
    rows = _all_mention_rows(spark, data_dir, ["comment_id", "date"])
    counts = (rows.groupBy(F.year("date").alias("year"), F.month("date").alias("month"),
                           "stock")
              .agg(F.count(F.lit(1)).alias("comment_count")))
    ranked = counts.withColumn("_ord", F.element_at(dictionary.ord_map(), F.col("stock")))
    w = Window.partitionBy("year", "month").orderBy(F.col("comment_count").desc(),
                                                     F.col("_ord").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select(F.col("year").cast("int"), F.col("month").cast("int"),
                    F.col("rank").cast("int"), "stock", "comment_count"))


def sentiment_score_quantiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of comment scores per mentioned stock.

    ``percentile_approx`` keeps a mergeable sketch per group, built map-side,
    so a dominant stock does not gather its scores in one task.
    """
    rows = scored_mentions(_real_comments(spark, data_dir), read_tickers(spark, data_dir),
                           read_lexicon(spark, data_dir), keep=["comment_id"])
    q = F.percentile_approx("score", [0.25, 0.5, 0.75], accuracy)
    out = rows.groupBy("stock").agg(F.count(F.lit(1)).alias("comments"), q.alias("_q"))
    return out.select("stock", "comments", F.col("_q")[0].alias("p25"),
                      F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))


FORUM_ACTIVITY_DAILY_SQL = f"""
WITH c AS (
  SELECT DISTINCT comment_id, post_id, author,
         DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER) AS date
  FROM forum_comments WHERE kind = 'comment'),
p AS (SELECT DISTINCT post_id, {_ASCII_LOWER_SQL.format('forum')} AS forum FROM forum_posts)
SELECT p.forum, c.date, count(*) AS comments, count(DISTINCT c.author) AS commenters,
       count(DISTINCT c.post_id) AS threads
FROM c LEFT JOIN p ON p.post_id = c.post_id
GROUP BY p.forum, c.date
"""


def forum_activity_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comments, distinct commenters and active threads per forum and UTC day."""
    return fops.forum_activity_daily(read_forum_comments(spark, data_dir),
                                     read_forum_posts(spark, data_dir))


def lookback_excluded_mentions(spark: SparkSession, data_dir: str, forum: str = "stocks",
                               as_of: float | None = None, days: float = 30) -> DataFrame:
    """Mentioning comments inside the window whose thread is older than the window."""
    posts = read_forum_posts(spark, data_dir)
    as_of = _as_of(posts, as_of)
    start = as_of - float(days) * 86400
    old_posts = posts.where((F.col("created_utc") < F.lit(start))
                            & (fops.forum_key() == F.lit(ascii_lower_text(forum))))
    comments = _real_comments(spark, data_dir).where(F.col("created_utc") >= F.lit(start))
    dated = comments.withColumn("date", utc_date("created_utc"))
    rows = mops.mention_rows(dated, read_tickers(spark, data_dir), ["comment_id", "post_id", "date"])
    rows = fops.comments_of_posts(rows, old_posts)
    return (rows.groupBy("date", "stock")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.sum("mentions").cast("long").alias("mentions")))


def sentiment_vs_price_change(spark: SparkSession, data_dir: str, forum: str = "stocks",
                              as_of: float | None = None, days: float = 30) -> DataFrame:
    """Each stock's daily sentiment beside that day's price change.

    Both sides are small per-day aggregates; the inner join on (date, ticker)
    keeps days present on both sides.
    """
    from tickerlake.plans.prices import daily_price_changes
    sentiment = daily_stock_sentiment(spark, data_dir, forum, as_of, days)
    quotes = daily_price_changes(spark, data_dir)
    return (sentiment.withColumnRenamed("stock", "ticker")
            .join(quotes, ["date", "ticker"])
            .select("date", "ticker", "average_sentiment", "comment_count",
                    "current_price", "change_percent"))


def sentiment_lead_correlation(spark: SparkSession, data_dir: str, forum: str = "stocks",
                               as_of: float | None = None, days: float = 30) -> DataFrame:
    """Per stock, correlation of daily sentiment with the next trading day's move.

    The next trading day is found as-of style without a range join: sentiment
    and quote rows of a ticker are unioned, ordered by date (quotes first on
    equal dates), and each sentiment row takes the first quote that follows
    it.  A ticker's rows are bounded by the calendar, so the window stays
    small however large the forum grows.
    """
    from tickerlake.plans.prices import daily_price_changes
    sentiment = daily_stock_sentiment(spark, data_dir, forum, as_of, days)
    quotes = daily_price_changes(spark, data_dir)
    left = sentiment.select(F.col("stock").alias("ticker"), "date",
                            F.lit(1).alias("_side"), "average_sentiment",
                            F.lit(None).cast("double").alias("change_percent"))
    right = quotes.select("ticker", "date", F.lit(0).alias("_side"),
                          F.lit(None).cast("double").alias("average_sentiment"),
                          "change_percent")
    w = (Window.partitionBy("ticker").orderBy("date", "_side")
         .rowsBetween(1, Window.unboundedFollowing))
    nxt = F.first(F.when(F.col("_side") == 0, F.col("change_percent")), ignorenulls=True).over(w)
    pairs = (left.unionByName(right).withColumn("_next", nxt)
             .where((F.col("_side") == 1) & F.col("_next").isNotNull()))
    stats = pairs.groupBy(F.col("ticker").alias("stock")).agg(
        F.count(F.lit(1)).alias("pairs"),
        # Pearson r as covariance over the product of standard deviations;
        # try_divide keeps a zero-variance group from failing the job.
        F.try_divide(F.covar_samp("average_sentiment", "_next"),
                     F.stddev_samp("average_sentiment") * F.stddev_samp("_next")).alias("_r"),
        (F.min("average_sentiment") == F.max("average_sentiment")).alias("_flat_x"),
        (F.min("_next") == F.max("_next")).alias("_flat_y"))
    valid = (F.col("pairs") >= 3) & ~F.col("_flat_x") & ~F.col("_flat_y")
    return stats.select("stock", "pairs", F.when(valid, F.col("_r")).alias("correlation"))


# Thread depth in SQL: every comment walks up its parents one step at a time
# (bounded by the number of comments, which ends loops).
COMMENT_THREAD_DEPTH_SQL = """
WITH RECURSIVE n AS (SELECT DISTINCT comment_id, post_id, parent_id FROM forum_comments),
total AS (SELECT count(*) AS c FROM n),
walk(comment_id, cur, parent, steps) AS (
  SELECT comment_id, comment_id, parent_id, 1 FROM n
  UNION ALL
  SELECT w.comment_id, p.comment_id, p.parent_id, w.steps + 1
  FROM walk w JOIN n p ON p.comment_id = w.parent
  WHERE w.parent IS NOT NULL AND w.steps <= (SELECT c FROM total)),
ends AS (
  SELECT comment_id, arg_max({'cur': cur, 'parent': parent}, steps) AS last,
         max(steps) AS steps
  FROM walk GROUP BY comment_id)
SELECT n.comment_id, n.post_id,
       CASE WHEN e.last.parent IS NULL THEN CAST(e.steps AS INTEGER) END AS depth,
       CASE WHEN e.last.parent IS NULL THEN e.last.cur END AS root_comment_id
FROM n JOIN ends e ON e.comment_id = n.comment_id
"""


def comment_thread_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Depth and top-level ancestor of every comment (placeholders included).

    Runs an iterative distributed resolution; see
    ``tickerlake.operators.forum.comment_thread_depth``.
    """
    return fops.comment_thread_depth(read_forum_comments(spark, data_dir))


def comment_sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compound score of every comment with the full rule-based heuristics.

    Boosters, negations, idioms, capitals, a contrastive "but" and punctuation adjust the
    valences of the rated words; emoji count by their names.
    """
    def table(name: str) -> DataFrame:
        return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")

    return rule_scores(_real_comments(spark, data_dir), "comment_id", "body",
                       table("rated_words"), table("rule_words"), table("emoji_names"))
