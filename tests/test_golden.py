"""Worked cases with small hand-built rows: prices, mentions, messages, look-back."""

import datetime as dt
import math

import pytest

from tickerlake.operators import messages as mops
from tickerlake.operators import prices as pops
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.operators.sentiment import weighted_sentiment
from tickerlake.operators import mentions as mentions_ops
from tickerlake.operators import forum as fops
from tickerlake.functions.time import utc_date

D = dt.date

# A made-up ten-entry dictionary in the shape of the landed one.
TICKERS = [(0, "AAPL", "Apple"), (1, "META", "Facebook"), (2, "GOOGL", "Google"),
           (3, "NFLX", "Netflix"), (4, "NVDA", "Nvidia"), (5, "AMZN", "Amazon"),
           (6, "TSLA", "Tesla"), (7, "MSFT", "Microsoft"), (8, "INTC", "Intel"),
           (9, "BRK-B", "Berkshire Hathaway")]


@pytest.fixture(scope="module")
def dictionary(spark):
    df = spark.createDataFrame(TICKERS, "ord int, ticker string, company string")
    return TickerDictionary.load(df)


BARS = [
    ("AAPL", D(2024, 10, 1), 100.0), ("AAPL", D(2024, 10, 2), 110.0),
    ("AAPL", D(2024, 10, 4), 99.0), ("AAPL", D(2024, 11, 1), 120.0),
    ("INTC", D(2024, 10, 1), 5.0), ("INTC", D(2024, 10, 2), 0.0), ("INTC", D(2024, 10, 3), 7.0),
    ("META", D(2024, 10, 1), 0.0),
    ("NFLX", D(2024, 10, 1), 10.004), ("NFLX", D(2024, 10, 2), 10.006),
    ("TSLA", D(2024, 10, 1), 1.015),
    ("NVDA", D(2024, 10, 1), 50.0), ("NVDA", D(2024, 10, 2), float("nan")),
    ("NVDA", D(2024, 10, 3), 60.0), ("NVDA", D(2024, 10, 4), 66.0),
]


def _bars(spark):
    rows = [(t, d, i, c) for i, (t, d, c) in enumerate(BARS)]
    # An earlier, superseded bar for one day and an untracked near-miss symbol.
    rows += [("AAPL", D(2024, 10, 2), -1, 999.0), ("aapl", D(2024, 10, 2), 99, 1.0)]
    return spark.createDataFrame(rows, "ticker string, date date, seq long, close double")


def _quotes(df):
    return {(r.ticker, r.date): (r.current_price, r.change, r.change_percent) for r in df.collect()}


def test_price_changes_golden(spark, dictionary):
    got = _quotes(pops.daily_price_changes(_bars(spark), dictionary))
    want = {
        ("AAPL", D(2024, 10, 1)): (100.0, 0.0, 0.0), ("AAPL", D(2024, 10, 2)): (110.0, 10.0, 10.0),
        ("AAPL", D(2024, 10, 4)): (99.0, -11.0, -10.0), ("AAPL", D(2024, 11, 1)): (120.0, 0.0, 0.0),
        ("INTC", D(2024, 10, 1)): (5.0, 0.0, 0.0), ("INTC", D(2024, 10, 2)): (0.0, -5.0, -100.0),
        ("INTC", D(2024, 10, 3)): (7.0, 0.0, 0.0), ("META", D(2024, 10, 1)): (0.0, 0.0, 0.0),
        ("NFLX", D(2024, 10, 1)): (10.0, 0.0, 0.0), ("NFLX", D(2024, 10, 2)): (10.01, 0.0, 0.02),
        ("TSLA", D(2024, 10, 1)): (1.01, 0.0, 0.0),
        ("NVDA", D(2024, 10, 1)): (50.0, 0.0, 0.0), ("NVDA", D(2024, 10, 3)): (60.0, 10.0, 20.0),
        ("NVDA", D(2024, 10, 4)): (66.0, 6.0, 10.0),
    }
    assert got == want
    for v in got.values():
        assert all(math.copysign(1, x) > 0 for x in v if x == 0)  # no negative zero


def test_price_changes_keep_nan_golden(spark, dictionary):
    got = _quotes(pops.daily_price_changes(_bars(spark), dictionary, keep_nan=True))
    nan2 = got[("NVDA", D(2024, 10, 2))]
    nan3 = got[("NVDA", D(2024, 10, 3))]
    assert all(math.isnan(x) for x in nan2)
    assert nan3[0] == 60.0 and math.isnan(nan3[1]) and math.isnan(nan3[2])
    assert got[("NVDA", D(2024, 10, 4))] == (66.0, 6.0, 10.0)


def test_month_filter_and_continuous(spark, dictionary):
    october = _quotes(pops.daily_price_changes(_bars(spark), dictionary, year=2024, month=10))
    assert ("AAPL", D(2024, 11, 1)) not in october and ("AAPL", D(2024, 10, 4)) in october
    cont = _quotes(pops.daily_price_changes(_bars(spark), dictionary, reset=None))
    assert cont[("AAPL", D(2024, 11, 1))] == (120.0, 21.0, 21.21)


# Made-up comment bodies covering whole-word rules and case handling.
COMMENTS = [
    (1, 1727740800.0, "AAPL AAPL and apple", 0.5),
    (2, 1727827199.0, "Apple vs $TSLA", -0.5),
    (3, 1727827200.0, "BRK-B, berkshire hathaway", 0.25),
    (4, 1727827300.0, "aapl Meta GOOG BRK.B pineapple intelligence AAPL_x éAAPL", 0.9),
    (5, 1727827400.0, "META and Facebook's", 0.0),
]


def test_mentions_and_daily_sentiment_golden(spark, dictionary):
    df = spark.createDataFrame(
        [(cid, 7, "comment", t, body, s) for cid, t, body, s in COMMENTS],
        "comment_id long, post_id long, kind string, created_utc double, body string, score double")
    rows = (mentions_ops.explode_mentions(
        mentions_ops.with_mentions(df.withColumn("date", utc_date("created_utc")), dictionary),
        keep=["comment_id", "date", "score"]).distinct())
    counts = {(r.comment_id, r.stock): r.mentions for r in rows.collect()}
    assert counts == {(1, "AAPL"): 3, (2, "AAPL"): 1, (2, "TSLA"): 1, (3, "BRK-B"): 2,
                      (5, "META"): 2}
    daily = {(r.date, r.stock): (r.average_sentiment, r.comment_count)
             for r in weighted_sentiment(rows, ["date", "stock"]).collect()}
    assert daily == {(D(2024, 10, 1), "AAPL"): (0.25, 2), (D(2024, 10, 1), "TSLA"): (-0.5, 1),
                     (D(2024, 10, 2), "BRK-B"): (0.25, 1), (D(2024, 10, 2), "META"): (0.0, 1)}


def test_shared_company_name_counts_for_lowest_ord(spark):
    # Made-up dictionary where two symbols share one company name.
    df = spark.createDataFrame([(0, "ORBX", "Orbix"), (1, "ORBX-W", "Orbix"), (2, "VLT.A", "Veltaro")],
                               "ord int, ticker string, company string")
    d = TickerDictionary.load(df)
    bodies = spark.createDataFrame(
        [(1, "ORBX-W and orbix's plan"), (2, "VLTXA VLT.A veltaro"), (3, "ORBIXES")],
        "comment_id long, body string")
    got = {(r.comment_id, r.stock): r.mentions for r in mentions_ops.explode_mentions(
        mentions_ops.with_mentions(bodies, d), keep=["comment_id"]).collect()}
    assert got == {(1, "ORBX"): 2, (2, "VLT.A"): 2}


def test_lookback_boundary(spark):
    as_of = 1_730_000_000.0
    posts = spark.createDataFrame(
        [(1, "stocks", as_of - 30 * 86400), (2, "Stocks", as_of - 30 * 86400 - 1),
         (3, "investing", as_of), (1, "stocks", as_of - 30 * 86400)],
        "post_id long, forum string, created_utc double")
    kept = {r.post_id for r in fops.recent_posts(posts, "stocks", as_of, 30).collect()}
    assert kept == {1}


# Made-up quote payloads: valid, malformed and each kind of refusal.
MESSAGES = [
    '{"Ticker": "AAPL", "Current Price": 110.0, "Change": 10.0, "Change (%)": 10.0, "Date": "2024-10-02"}',
    '{"Ticker": "AAPL", "Current Price": 226.21, "Change": 1, "Change (%)": NaN, "Date": "2024-10-02", "x": {"y": 1}}',
    "not json", "", None, "[]", "null",
    '{"Ticker": "AAPL", "Current Price": "abc", "Change": 1.0, "Change (%)": 1.0, "Date": "2024-10-02"}',
    '{"Ticker": "AAPL", "Current Price": 1.0, "Change": 1.0, "Change (%)": "2.6", "Date": "2024-10-02"}',
    '{"Ticker": "AAPL", "Current Price": 1.0, "Change": 1.0, "Change (%)": 1.0, "Date": "2024-02-30"}',
    '{"Ticker": "AAPL", "Current Price": 1.0, "Change": 1.0, "Change (%)": 1.0, "Date": "2024/10/02"}',
    '{"ticker": "AAPL", "Current Price": 1.0, "Change": 1.0, "Change (%)": 1.0, "Date": "2024-10-02"}',
    '{"Ticker": "AAPL-EXTENDED", "Current Price": 1.0, "Change": 1.0, "Change (%)": 1.0, "Date": "2024-10-02"}',
    '{"Ticker": " aapl", "Current Price": 1.0, "Change": 1.0, "Change (%)": 1.0, "Date": "2024-10-02"}',
]


def test_quote_validation_golden(spark):
    rows = [(None if m is None else bytearray(m.encode()), "quotes", 0, i,
             dt.datetime(2024, 10, 3), 0) for i, m in enumerate(MESSAGES)]
    env = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long, "
                                      "timestamp timestamp_ntz, timestampType int")
    got = {r.offset: (r.reason, r.current_price, r.ticker)
           for r in mops.validate_quotes(env).collect()}
    assert got[0] == (None, 110.0, "AAPL")
    assert got[1][0] is None and got[1][1] == 226.21
    assert [got[i][0] for i in range(2, 7)] == ["malformed"] * 5
    assert got[7][0] == "current_price" and got[8][0] == "change_percent"
    assert got[9][0] == "date" and got[10][0] == "date"
    assert got[11] == (None, 1.0, None)
    assert got[12][0] == "ticker_length"
    assert got[13] == (None, 1.0, " aapl")


def test_fields_of_the_wrong_json_type_are_null(spark):
    # Made-up payloads whose fields carry the wrong JSON types.
    payloads = [
        '{"Ticker": 12, "Current Price": "NaN", "Change": 1, "Change (%)": 2.5, "Date": "2024-01-02"}',
        '{"Ticker": true, "Current Price": 1e3, "Change": 1, "Change (%)": "1", "Date": 20240102}',
        '{"Ticker": {"x": 1}, "Current Price": 5, "Change": -1, "Change (%)": [1], "Date": "2024-01-02"}',
        '{"Ticker": "123", "Current Price": NaN, "Change": 1, "Change (%)": 2.5, "Date": "2024-01-02"}',
    ]
    env = spark.createDataFrame(
        [(bytearray(p.encode()), 0, i, None) for i, p in enumerate(payloads)],
        "value binary, partition int, offset long, timestamp timestamp_ntz")
    got = {r.offset: (r.ticker, r.current_price, r.change_percent, r.date_text)
           for r in mops.parse_quotes(env).collect()}
    assert got[0] == (None, None, 2.5, "2024-01-02")
    assert got[1] == (None, 1000.0, None, None)
    assert got[2] == (None, 5.0, None, "2024-01-02")
    assert got[3][0] == "123" and math.isnan(got[3][1])
    sentiment = spark.createDataFrame(
        [(None, bytearray(b'{"stock": 5, "date": 7, "average_sentiment": "0.5", "comment_count": 2.0}'),
          0, 0, None)],
        "key binary, value binary, partition int, offset long, timestamp timestamp_ntz")
    r = mops.parse_sentiment(sentiment).collect()[0]
    assert (r.stock, r.date, r.average_sentiment, r.comment_count, r.malformed) == \
        (None, None, None, None, False)
