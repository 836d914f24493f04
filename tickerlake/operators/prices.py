"""Price operators: from landed bars to daily closes, changes and reports.

Plan shape of the price-change jobs: filter bars (pushed into the scan) ->
partial + final aggregation to one close per ticker-day -> a window over the
tiny daily series.  The expensive shuffle moves partial aggregates only, so a
ticker holding a large share of the bars costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlake.functions.numeric import is_usable_double, round_half_even
from tickerlake.functions.text import ascii_upper, strip_whitespace
from tickerlake.functions.time import in_month, month_start
from tickerlake.operators.dictionary import TickerDictionary


def tracked_bars(bars: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Bars whose ticker equals a dictionary symbol exactly (case and spaces count).

    The symbols become an ``IN`` list, which Spark pushes into the Parquet
    scan; no join is needed.
    """
    return bars.where(F.col("ticker").isin(dictionary.symbols))


def untracked_bar_tickers(bars: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Landed ticker strings outside the dictionary, with the symbol they resemble.

    ``nearest_ticker`` is the dictionary symbol equal to the string after
    trimming white space and upper-casing ASCII letters, or null.
    """
    untracked = bars.where(~F.col("ticker").isin(dictionary.symbols))
    report = (untracked.groupBy("ticker")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.min("date").alias("first_date"),
                   F.max("date").alias("last_date")))
    symbols = F.array(*[F.lit(s) for s in dictionary.symbols]) \
        if dictionary.symbols else F.array().cast("array<string>")
    canon = ascii_upper(strip_whitespace(F.col("ticker")))
    nearest = F.when(F.array_contains(symbols, canon), canon)
    return report.select("ticker", "rows", "first_date", "last_date",
                         nearest.alias("nearest_ticker"))


def daily_closes(bars: DataFrame, keep_nan: bool = False) -> DataFrame:
    """Last usable close per (ticker as landed, date).

    A bar is usable when its close is present and, unless ``keep_nan``, not
    NaN.  The close of the bar with the largest ``seq`` wins; ``bars`` counts
    distinct ``seq`` values, so repeated deliveries count once.
    """
    usable = bars.where(is_usable_double("close", keep_nan))
    return (usable.groupBy("ticker", "date")
            .agg(F.max_by("close", "seq").alias("close"),
                 F.max("seq").alias("last_seq"),
                 F.count_distinct("seq").alias("bars")))


def price_changes(closes: DataFrame, reset: str | None = "month") -> DataFrame:
    """Change against the previous observed close, per ticker.

    ``closes`` holds one ``close`` per (ticker, date).  The previous close is
    that of the ticker's latest earlier date -- within the same calendar month
    when ``reset == "month"``, over all history when ``reset`` is None.  A
    missing or zero previous close falls back to today's close, giving a zero
    change.  Arithmetic is unrounded; a NaN previous close propagates.
    Returns ticker, date, close, previous, change and change_percent.
    """
    if reset not in ("month", None):
        raise ValueError("reset must be 'month' or None")
    keys = ["ticker"]
    frame = closes
    if reset == "month":
        frame = frame.withColumn("_month", month_start("date"))
        keys.append("_month")
    w = Window.partitionBy(*keys).orderBy("date")
    prev = F.lag("close").over(w)
    previous = F.when(prev.isNull() | (prev == F.lit(0.0)), F.col("close")).otherwise(prev)
    out = frame.withColumn("previous", previous)
    change = F.col("close") - F.col("previous")
    percent = F.when(F.col("previous") == F.lit(0.0), F.lit(0.0)) \
        .otherwise(change / F.col("previous") * F.lit(100.0))
    return out.select("ticker", "date", "close", "previous",
                      change.alias("change"), percent.alias("change_percent"))


def rounded_quotes(changes: DataFrame) -> DataFrame:
    """Quote rows with the three values rounded to cents, half to even."""
    return changes.select(
        "ticker", "date",
        round_half_even("close").alias("current_price"),
        round_half_even("change").alias("change"),
        round_half_even("change_percent").alias("change_percent"))


def daily_price_changes(bars: DataFrame, dictionary: TickerDictionary,
                        year: int | None = None, month: int | None = None,
                        reset: str | None = "month",
                        keep_nan: bool = False) -> DataFrame:
    """Daily quotes of dictionary tickers: close, change and percent change.

    Optional ``year``/``month`` keep one calendar month (the filter reaches the
    scan).  Days without a usable bar emit nothing and the chain bridges them.
    """
    selected = tracked_bars(bars, dictionary)
    month_filter = in_month("date", year, month)
    if month_filter is not None:
        selected = selected.where(month_filter)
    closes = daily_closes(selected, keep_nan=keep_nan)
    return rounded_quotes(price_changes(closes, reset=reset))


def monthly_price_summary(bars: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Per dictionary ticker and month: first/last close, extremes, day count."""
    closes = daily_closes(tracked_bars(bars, dictionary))
    summary = (closes
               .groupBy("ticker", F.year("date").alias("year"),
                        F.month("date").alias("month"))
               .agg(F.min_by("close", "date").alias("first_close"),
                    F.max_by("close", "date").alias("last_close"),
                    F.min("close").alias("min_close"),
                    F.max("close").alias("max_close"),
                    F.count(F.lit(1)).alias("trading_days")))
    first, last = F.col("first_close"), F.col("last_close")
    change = F.when(first == F.lit(0.0), F.lit(None).cast("double")) \
        .otherwise((last - first) / first * F.lit(100.0))
    return summary.withColumn("month_change_percent", change)


def top_daily_movers(quotes: DataFrame, dictionary: TickerDictionary,
                     top: int = 3) -> DataFrame:
    """The ``top`` tickers per date by absolute percent change.

    Ties go to the smaller dictionary ord.  Each date holds at most one row
    per dictionary ticker, so the per-date window is bounded by the
    dictionary size.
    """
    ranked = quotes.withColumn(
        "_ord", F.element_at(dictionary.ord_map(), F.col("ticker")))
    w = Window.partitionBy("date").orderBy(
        F.abs("change_percent").desc(), F.col("_ord").asc())
    return (ranked.withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= top)
            .select("date", F.col("rank").cast("int").alias("rank"),
                    "ticker", "change_percent"))


def bar_quality_report(bars: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Data-quality counts per (ticker as landed, date)."""
    close = F.col("close")
    is_nan = F.isnan(close)
    report = (bars.groupBy("ticker", "date")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("seq").alias("_seqs"),
                   F.count_if(close.isNull()).alias("null_close"),
                   F.count_if(close.isNotNull() & is_nan).alias("nan_close"),
                   F.count_if(close == F.lit(0.0)).alias("zero_close"),
                   F.max(F.when(close.isNotNull() & ~is_nan, 1).otherwise(0))
                   .alias("usable")))
    return report.select(
        "ticker", "date", "rows",
        (F.col("rows") - F.col("_seqs")).alias("repeats"),
        "null_close", "nan_close", "zero_close",
        F.col("usable").cast("int").alias("usable"),
        F.col("ticker").isin(dictionary.symbols).alias("tracked"))


def missing_bar_days(bars: DataFrame, dictionary: TickerDictionary,
                     year: int, month: int) -> DataFrame:
    """Every (calendar day of the month, dictionary ticker) without a usable bar.

    The expected pairs are generated from the dictionary by exploding the
    month's day sequence (a generator, not a join); the usable bars of the
    month are reduced to distinct (ticker, date) keys before the anti join.
    """
    start_end = in_month("date", year, month)
    spark = bars.sparkSession
    start = F.make_date(F.lit(int(year)), F.lit(int(month)), F.lit(1))
    expected = (dictionary.to_df(spark)
                .select("ticker", "ord",
                        F.explode(F.sequence(start, F.last_day(start))).alias("date")))
    present = (tracked_bars(bars, dictionary)
               .where(start_end & is_usable_double("close"))
               .select("ticker", "date").distinct())
    return expected.join(present, ["ticker", "date"], "left_anti") \
        .select("ticker", "ord", "date")


def close_column_name(ticker: str) -> str:
    """Column of a ticker in the wide downloads: ``close_`` + normalised symbol."""
    return "close_" + "".join(ch if ch.isalnum() else "_" for ch in ticker.lower())


def unpivot_closes(downloads: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Wide downloads -> one row per download and dictionary ticker with a value.

    Columns of tickers outside the dictionary are ignored.  The unpivot is a
    generator over a literal array of (ticker, ord, value) structs, so it runs
    inside the scan stage without a join or shuffle.
    """
    present = set(downloads.columns)
    cells = [F.struct(F.lit(t).alias("ticker"), F.lit(o).alias("ord"),
                      F.col(f"`{close_column_name(t)}`").cast("double").alias("close"))
             for o, t, _ in dictionary.entries if close_column_name(t) in present]
    if not cells:
        return downloads.sparkSession.createDataFrame(
            [], "download_id bigint, date date, ticker string, ord int, close double")
    return (downloads
            .select("download_id", "date", F.inline(F.array(*cells)))
            .where(F.col("close").isNotNull())
            .select("download_id", "date", "ticker",
                    F.col("ord").cast("int").alias("ord"), "close"))


def download_closes(long_closes: DataFrame) -> DataFrame:
    """Daily close per ticker: the usable value of the latest download of the date."""
    usable = long_closes.where(is_usable_double("close"))
    return (usable.groupBy("ticker", "date")
            .agg(F.max_by("close", "download_id").alias("close")))


def daily_price_changes_from_downloads(downloads: DataFrame,
                                       dictionary: TickerDictionary,
                                       year: int | None = None,
                                       month: int | None = None) -> DataFrame:
    """Daily quotes computed from the wide downloads, monthly reset."""
    month_filter = in_month("date", year, month)
    if month_filter is not None:
        downloads = downloads.where(month_filter)
    closes = download_closes(unpivot_closes(downloads, dictionary))
    return rounded_quotes(price_changes(closes, reset="month"))


def order_quotes(quotes: DataFrame, dictionary: TickerDictionary) -> DataFrame:
    """Quotes by date, then dictionary order (the order they are published in)."""
    return (quotes.withColumn("_ord", F.element_at(dictionary.ord_map(), F.col("ticker")))
            .orderBy("date", "_ord").drop("_ord"))
