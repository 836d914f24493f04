"""Price jobs over landed bars and wide close downloads.

Each ``*_SQL`` constant states the same result in plain SQL over the landed
tables (registered as views under their own names); the test suite runs it
with DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.operators import prices as ops
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.sources import (
    read_close_downloads,
    read_price_bars,
    read_tickers,
)


def _dictionary(spark: SparkSession, data_dir: str) -> TickerDictionary:
    return TickerDictionary.load(read_tickers(spark, data_dir))


def tracked_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed bar of a dictionary ticker, unchanged, repeats kept."""
    return ops.tracked_bars(read_price_bars(spark, data_dir), _dictionary(spark, data_dir))


TRACKED_BARS_SQL = """
SELECT b.* FROM price_bars b WHERE b.ticker IN (SELECT ticker FROM tickers)
"""


def untracked_bar_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed ticker strings outside the dictionary, to catch vendor drift."""
    return ops.untracked_bar_tickers(read_price_bars(spark, data_dir),
                                     _dictionary(spark, data_dir))


UNTRACKED_BAR_TICKERS_SQL = """
WITH u AS (
  SELECT ticker, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
  FROM price_bars WHERE ticker NOT IN (SELECT ticker FROM tickers) GROUP BY ticker)
SELECT u.ticker, u.rows, u.first_date, u.last_date, t.ticker AS nearest_ticker
FROM u LEFT JOIN tickers t
  ON t.ticker = translate(regexp_replace(u.ticker, '^\\s+|\\s+$', '', 'g'),
                          'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
"""


def daily_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last usable close of every landed (ticker, date), tracked or not."""
    return ops.daily_closes(read_price_bars(spark, data_dir))


DAILY_CLOSES_SQL = """
SELECT ticker, date, arg_max(close, seq) AS close, max(seq) AS last_seq,
       count(DISTINCT seq) AS bars
FROM price_bars WHERE close IS NOT NULL AND NOT isnan(close)
GROUP BY ticker, date
"""


def daily_price_changes(spark: SparkSession, data_dir: str,
                        year: int | None = None, month: int | None = None) -> DataFrame:
    """Daily quotes of dictionary tickers with the previous close reset monthly."""
    return ops.daily_price_changes(read_price_bars(spark, data_dir),
                                   _dictionary(spark, data_dir), year, month)


def daily_price_changes_keep_nan(spark: SparkSession, data_dir: str,
                                 year: int | None = None,
                                 month: int | None = None) -> DataFrame:
    """As daily_price_changes, but NaN closes are observations and propagate."""
    return ops.daily_price_changes(read_price_bars(spark, data_dir),
                                   _dictionary(spark, data_dir), year, month,
                                   keep_nan=True)


def price_changes_continuous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily quotes carrying the previous close across month boundaries."""
    return ops.daily_price_changes(read_price_bars(spark, data_dir),
                                   _dictionary(spark, data_dir), reset=None)


def _price_change_sql(usable: str, partition: str, closes: str | None = None) -> str:
    closes = closes or f"""
  SELECT ticker, date, arg_max(close, seq) AS close
  FROM price_bars
  WHERE ticker IN (SELECT ticker FROM tickers) AND {usable}
  GROUP BY ticker, date"""
    return f"""
WITH closes AS ({closes}),
prev AS (
  SELECT ticker, date, close,
         lag(close) OVER (PARTITION BY {partition} ORDER BY date) AS p
  FROM closes),
base AS (
  SELECT ticker, date, close,
         CASE WHEN p IS NULL OR p = 0 THEN close ELSE p END AS prev
  FROM prev)
SELECT ticker, date,
       round_even(close * 100, 0) / 100 + 0.0 AS current_price,
       round_even((close - prev) * 100, 0) / 100 + 0.0 AS change,
       round_even(CASE WHEN prev = 0 THEN 0.0 ELSE (close - prev) / prev * 100 END * 100, 0)
         / 100 + 0.0 AS change_percent
FROM base
"""


DAILY_PRICE_CHANGES_SQL = _price_change_sql(
    "close IS NOT NULL AND NOT isnan(close)", "ticker, date_trunc('month', date)")
DAILY_PRICE_CHANGES_KEEP_NAN_SQL = _price_change_sql(
    "close IS NOT NULL", "ticker, date_trunc('month', date)")
PRICE_CHANGES_CONTINUOUS_SQL = _price_change_sql(
    "close IS NOT NULL AND NOT isnan(close)", "ticker")


def monthly_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary ticker and month: first, last, extremes and day count."""
    return ops.monthly_price_summary(read_price_bars(spark, data_dir),
                                     _dictionary(spark, data_dir))


MONTHLY_PRICE_SUMMARY_SQL = """
WITH closes AS (
  SELECT ticker, date, arg_max(close, seq) AS close FROM price_bars
  WHERE ticker IN (SELECT ticker FROM tickers) AND close IS NOT NULL AND NOT isnan(close)
  GROUP BY ticker, date)
SELECT ticker, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
       min(close) AS min_close, max(close) AS max_close, count(*) AS trading_days,
       CASE WHEN arg_min(close, date) = 0 THEN NULL
            ELSE (arg_max(close, date) - arg_min(close, date)) / arg_min(close, date) * 100
       END AS month_change_percent
FROM closes GROUP BY ticker, year(date), month(date)
"""


def top_daily_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three dictionary tickers with the largest absolute move per date."""
    dictionary = _dictionary(spark, data_dir)
    quotes = ops.daily_price_changes(read_price_bars(spark, data_dir), dictionary)
    return ops.top_daily_movers(quotes, dictionary)


TOP_DAILY_MOVERS_SQL = f"""
WITH q AS ({DAILY_PRICE_CHANGES_SQL}),
r AS (
  SELECT q.date, q.ticker, q.change_percent,
         row_number() OVER (PARTITION BY q.date ORDER BY abs(q.change_percent) DESC, t.ord)
           AS rank
  FROM q JOIN tickers t ON t.ticker = q.ticker)
SELECT date, CAST(rank AS INTEGER) AS rank, ticker, change_percent FROM r WHERE rank <= 3
"""


def bar_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, NaN, zeros and repeated deliveries per landed (ticker, date)."""
    return ops.bar_quality_report(read_price_bars(spark, data_dir),
                                  _dictionary(spark, data_dir))


BAR_QUALITY_REPORT_SQL = """
SELECT ticker, date, count(*) AS rows, count(*) - count(DISTINCT seq) AS repeats,
       count(*) FILTER (WHERE close IS NULL) AS null_close,
       count(*) FILTER (WHERE isnan(close)) AS nan_close,
       count(*) FILTER (WHERE close = 0) AS zero_close,
       CAST(max(CASE WHEN close IS NOT NULL AND NOT isnan(close) THEN 1 ELSE 0 END) AS INTEGER)
         AS usable,
       ticker IN (SELECT ticker FROM tickers) AS tracked
FROM price_bars GROUP BY ticker, date
"""


def missing_bar_days(spark: SparkSession, data_dir: str,
                     year: int | None = None, month: int = 10) -> DataFrame:
    """Calendar days of one month on which a dictionary ticker had no usable bar.

    Without ``year``, the month of the newest landed bar's year is reported.
    """
    bars = read_price_bars(spark, data_dir)
    if year is None:
        latest = bars.agg(F.max("date")).first()[0]
        if latest is None:
            raise ValueError("no bars have landed: name the year")
        year = latest.year
    return ops.missing_bar_days(bars, _dictionary(spark, data_dir), year, month)


MISSING_BAR_DAYS_SQL = """
WITH m AS (SELECT make_date(year(max(date)), 10, 1) AS start FROM price_bars),
days AS (
  SELECT CAST(d AS DATE) AS date FROM m,
         range(m.start, m.start + INTERVAL 1 MONTH, INTERVAL 1 DAY) AS r(d))
SELECT t.ticker, t.ord, days.date FROM tickers t, days
WHERE NOT EXISTS (
  SELECT 1 FROM price_bars b
  WHERE b.ticker = t.ticker AND b.date = days.date
    AND b.close IS NOT NULL AND NOT isnan(b.close))
"""


def unpivot_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide close downloads as one row per download and dictionary ticker."""
    return ops.unpivot_closes(read_close_downloads(spark, data_dir),
                              _dictionary(spark, data_dir))


def daily_price_changes_from_downloads(spark: SparkSession, data_dir: str,
                                       year: int | None = None,
                                       month: int | None = None) -> DataFrame:
    """Daily quotes computed from the wide close downloads, monthly reset."""
    return ops.daily_price_changes_from_downloads(
        read_close_downloads(spark, data_dir), _dictionary(spark, data_dir), year, month)


# The streaming price change ends with the batch quotes plus the seq of the
# bar that set each close.
STREAM_PRICE_CHANGE_SQL = f"""
WITH q AS ({DAILY_PRICE_CHANGES_SQL}),
s AS (
  SELECT ticker, date, max(seq) AS last_seq FROM price_bars
  WHERE ticker IN (SELECT ticker FROM tickers) AND close IS NOT NULL AND NOT isnan(close)
  GROUP BY ticker, date)
SELECT q.*, s.last_seq FROM q JOIN s USING (ticker, date)
"""

UNPIVOT_CLOSES_SQL = """
WITH u AS (UNPIVOT close_downloads ON COLUMNS('^close_') INTO NAME col VALUE close)
SELECT u.download_id, u.date, t.ticker, t.ord, u.close
FROM u JOIN tickers t
  ON u.col = 'close_' || regexp_replace(lower(t.ticker), '[^a-z0-9]', '_', 'g')
"""

DAILY_PRICE_CHANGES_FROM_DOWNLOADS_SQL = _price_change_sql(
    "", "ticker, date_trunc('month', date)",
    closes=f"""
  SELECT ticker, date, arg_max(close, download_id) AS close
  FROM ({UNPIVOT_CLOSES_SQL}) u WHERE NOT isnan(close)
  GROUP BY ticker, date""")
