"""Properties: JSON round trips, bounded scores, partitioning independence."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tickerlake.operators import messages as mops
from tickerlake.operators.sentiment import lexicon_scores
from tickerlake.operators.sentiment_rules import rule_scores
from tickerlake.plans import forum

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

finite = st.floats(min_value=-1e9, max_value=1e9, allow_nan=False, allow_infinity=False)
quote = st.tuples(
    st.one_of(st.none(), st.text(min_size=0, max_size=10)),
    finite, finite, finite,
    st.dates(min_value=dt.date(1970, 1, 1), max_value=dt.date(2999, 12, 31)))


@SETTINGS
@given(st.lists(quote, min_size=1, max_size=40))
def test_quote_messages_round_trip(spark, rows):
    df = spark.createDataFrame(
        rows, "ticker string, current_price double, change double, change_percent double, "
              "date date")
    encoded = mops.encode_quotes(df)
    envelopes = encoded.selectExpr("value", "0 AS partition",
                                   "monotonically_increasing_id() AS offset",
                                   "TIMESTAMP_NTZ'2024-01-01 00:00:00' AS timestamp")
    parsed = mops.validate_quotes(envelopes).collect()
    assert all(r.reason is None and not r.malformed for r in parsed)
    got = sorted(((r.ticker, r.current_price, r.change, r.change_percent, r.date) for r in parsed),
                 key=repr)
    assert got == sorted(rows, key=repr)


words = st.sampled_from(["good", "bad", "GOOD", "not", "very", "but", "never", "so", "hate",
                         "love", "!", "?", "kind", "of", "least", "no", "x", "Good!!"])


@SETTINGS
@given(st.lists(st.lists(words, max_size=30).map(" ".join), min_size=1, max_size=30))
def test_scores_are_bounded(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, body string")
    rated = spark.createDataFrame([("good", 1.9), ("bad", -2.5), ("hate", -3.4), ("love", 3.4)],
                                  "token string, valence double")
    plain = lexicon_scores(df, "id", "body", rated).collect()
    assert len(plain) == len(texts) and all(-1 < r.score < 1 for r in plain)
    rules = spark.createDataFrame(
        [("very", "booster", 0.293), ("not", "negation", -0.74), ("kind of", "idiom", 0.5)],
        "term string, role string, value double")
    emoji = spark.createDataFrame([], "emoji string, name string")
    scores = rule_scores(df, "id", "body", rated, rules, emoji).collect()
    assert len(scores) == len(texts) and all(-1 <= r.score <= 1 for r in scores)


def test_daily_sentiment_independent_of_partitioning(spark, sf001):
    cols = ["date", "stock", "average_sentiment", "comment_count"]
    results = []
    for parts in ("1", "3", "17"):
        spark.conf.set("spark.sql.shuffle.partitions", parts)
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        rows = forum.daily_stock_sentiment(spark, sf001).collect()
        results.append(sorted(tuple(r[c] for c in cols) for r in rows))
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert results[0] == results[1] == results[2]


def test_daily_sentiment_independent_of_session_time_zone(spark, sf001):
    base = sorted(forum.daily_stock_sentiment(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = sorted(forum.daily_stock_sentiment(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert base == shifted


# Made-up dictionary with the awkward shapes of real symbols and names.
_DICT = [(0, "QRVX", "Quorvex"), (1, "ORBX", "Orbix"), (2, "ORBX-W", "Orbix"),
         (3, "VLT.A", "Veltaro"), (4, "HF", "Hale & Finch"), (5, "OSK", "Öresund Kraft"),
         (6, "ZEN", "Zenora")]
_PIECES = ["QRVX", "qrvx", "$QRVX", "QRVX_x", "éQRVX", "ORBX-W", "ORBXW", "VLT.A", "VLTXA",
           "orbix's", "ORBIXES", "hale & finch", "HALE  & FINCH", "öresund kraft", "ÖRESUND KRAFT",
           "ZEN", "Zenora", "zenoras", "HF", "hf", "2HF", " ", "  ", ",", "!", "\n", "\t", "🙂", "x",
           "Quorvex.", "(QRVX)"]


@SETTINGS
@given(st.lists(st.lists(st.sampled_from(_PIECES), max_size=12).map("".join),
                min_size=1, max_size=25))
def test_mentions_match_a_plain_regex_scan(spark, bodies):
    import regex
    from tickerlake.operators import mentions as mops
    from tickerlake.operators.dictionary import TickerDictionary
    d = TickerDictionary.load(spark.createDataFrame(_DICT, "ord int, ticker string, company string"))
    word = r"[\p{L}\p{N}_]"
    sym = regex.compile(rf"(?<!{word})(?:{'|'.join(regex.escape(t) for _, t, _ in _DICT)})(?!{word})")
    name = regex.compile(rf"(?<!{word})(?:{'|'.join(regex.escape(c) for _, _, c in _DICT)})(?!{word})",
                         regex.IGNORECASE)
    first = {}
    for _, t, c in _DICT:
        first.setdefault(c.lower(), t)
    want = {}
    for i, body in enumerate(bodies):
        counts = {}
        for m in sym.findall(body):
            counts[m] = counts.get(m, 0) + 1
        for m in name.findall(body):
            t = first.get(m.lower())
            if t:
                counts[t] = counts.get(t, 0) + 1
        for t, n in counts.items():
            want[(i, t)] = n
    df = spark.createDataFrame(list(enumerate(bodies)), "comment_id long, body string")
    got = {(r.comment_id, r.stock): r.mentions for r in mops.explode_mentions(
        mops.with_mentions(df, d), keep=["comment_id"]).collect()}
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 60),
                          st.one_of(st.just(0.0), st.floats(0.01, 1000, allow_nan=False))),
                min_size=1, max_size=40))
def test_price_changes_match_a_plain_loop(spark, days):
    import datetime as dt
    from tickerlake.operators import prices as pops
    from tickerlake.operators.dictionary import TickerDictionary
    d = TickerDictionary.load(spark.createDataFrame([(0, "T", "t")], "ord int, ticker string, company string"))
    start = dt.date(2024, 1, 20)
    closes = {}
    for offset, close in days:
        closes[start + dt.timedelta(days=offset)] = close
    rows = [("T", day, i, c) for i, (day, c) in enumerate(sorted(closes.items()))]
    bars = spark.createDataFrame(rows, "ticker string, date date, seq long, close double")
    want = {}
    prev = None
    for day, close in sorted(closes.items()):
        p = prev[1] if prev and (prev[0].year, prev[0].month) == (day.year, day.month) else None
        previous = close if p is None or p == 0.0 else p
        change = close - previous
        pct = 0.0 if previous == 0.0 else change / previous * 100
        want[day] = tuple(round(x * 100) / 100 + 0.0 for x in (close, change, pct))
        prev = (day, close)
    got = {r.date: (r.current_price, r.change, r.change_percent)
           for r in pops.daily_price_changes(bars, d).collect()}
    assert got == want
