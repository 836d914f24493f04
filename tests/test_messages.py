"""Message jobs against plain-Python parsing of the landed topics."""

import math
from collections import defaultdict

import pytest

from tests import brute_messages as bm
from tickerlake.plans import messages as jobs


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _eq(a, b):
    if isinstance(a, float) and isinstance(b, float) and math.isnan(a):
        return math.isnan(b)
    return a == b


def test_parse_quote_messages(spark, data_dir):
    want = {(r["partition"], r["offset"]): r for r in bm.quotes(data_dir)}
    rows = jobs.parse_quote_messages(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[(r.partition, r.offset)]
        for c in ("ticker", "current_price", "change", "change_percent", "date", "malformed"):
            assert _eq(getattr(r, c), w[c]), (c, r, w)


def test_quote_message_rejects(spark, data_dir):
    want = {(r["partition"], r["offset"]): (r["reason"], r["raw"])
            for r in bm.quotes(data_dir) if r["reason"]}
    got = {(r.partition, r.offset): (r.reason, r.raw)
           for r in jobs.quote_message_rejects(spark, data_dir).collect()}
    assert got == want


def test_parse_sentiment_messages(spark, data_dir):
    want = {(r["partition"], r["offset"]): r for r in bm.sentiments(data_dir)}
    rows = jobs.parse_sentiment_messages(spark, data_dir).collect()
    assert len(rows) == len(want)
    for r in rows:
        w = want[(r.partition, r.offset)]
        for c in ("message_key", "date", "stock", "average_sentiment", "comment_count",
                  "malformed"):
            assert _eq(getattr(r, c), w[c]), (c, r, w)


def _valid_keyed(data_dir):
    return [r for r in bm.quotes(data_dir) if r["reason"] is None and r["ticker"] is not None]


def test_quote_replay_report(spark, data_dir):
    groups = defaultdict(list)
    for r in _valid_keyed(data_dir):
        groups[(r["ticker"], r["date"])].append(r)
    want = {}
    for k, rs in groups.items():
        triples = {tuple("nan" if math.isnan(x) else x + 0.0
                         for x in (r["current_price"], r["change"], r["change_percent"]))
                   for r in rs}
        want[k] = (len(rs), len(triples), min(r["timestamp"] for r in rs),
                   max(r["timestamp"] for r in rs))
    got = {(r.ticker, r.date): (r.messages, r.distinct_values, r.first_seen, r.last_seen)
           for r in jobs.quote_replay_report(spark, data_dir).collect()}
    assert got == want


def test_latest_quotes(spark, data_dir):
    groups = defaultdict(list)
    for r in _valid_keyed(data_dir):
        groups[(r["ticker"], r["date"])].append(r)
    rows = jobs.latest_quotes(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        rs = groups[(r.ticker, r.date)]
        latest = max(rs, key=bm.version)
        assert r.versions == len(rs)
        for c in ("current_price", "change", "change_percent"):
            assert _eq(getattr(r, c), latest[c])


def test_sentiment_revision_report(spark, data_dir):
    groups = defaultdict(list)
    for r in bm.sentiments(data_dir):
        if not r["malformed"] and r["date"] is not None and r["stock"] is not None:
            groups[(r["date"], r["stock"])].append(r)
    want = {}
    for k, rs in groups.items():
        counts = [r["comment_count"] for r in rs if r["comment_count"] is not None]
        want[k] = (len(rs), len({(r["average_sentiment"], r["comment_count"]) for r in rs}),
                   min(counts) if counts else None, max(counts) if counts else None,
                   max(rs, key=bm.version)["comment_count"])
    got = {(r.date, r.stock): (r.messages, r.versions, r.min_comment_count,
                               r.max_comment_count, r.latest_comment_count)
           for r in jobs.sentiment_revision_report(spark, data_dir).collect()}
    assert got == want


def test_latest_sentiment(spark, data_dir):
    groups = defaultdict(list)
    for r in bm.sentiments(data_dir):
        d = bm.iso_date(r["date"])
        if not r["malformed"] and r["stock"] is not None and d is not None:
            groups[(d, r["stock"])].append(r)
    rows = jobs.latest_sentiment(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for r in rows:
        rs = groups[(r.date, r.stock)]
        latest = max(rs, key=bm.version)
        assert r.versions == len(rs)
        assert _eq(r.average_sentiment, latest["average_sentiment"])
        assert r.comment_count == latest["comment_count"]


@pytest.mark.parametrize("chunk", [1_000_000, 7])
def test_late_quote_arrivals(spark, data_dir, chunk):
    from tickerlake.operators import messages as ops
    from tickerlake.sources import read_quote_messages
    by_part = defaultdict(list)
    for r in _valid_keyed(data_dir):
        by_part[r["partition"]].append(r)
    want = {}
    for part, rs in by_part.items():
        seen = {}
        for r in sorted(rs, key=lambda x: x["offset"]):
            m = seen.get(r["ticker"])
            if m is not None and r["date"] < m:
                want[(part, r["offset"])] = (r["ticker"], r["date"], m)
            if m is None or r["date"] > m:
                seen[r["ticker"]] = r["date"]
    df = ops.late_quote_arrivals(ops.valid_quotes(read_quote_messages(spark, data_dir)),
                                 chunk_size=chunk)
    got = {(r.partition, r.offset): (r.ticker, r.date, r.max_seen_date) for r in df.collect()}
    assert got == want


def test_publish_quotes_round_trip(spark, data_dir):
    import json
    from tickerlake.plans import prices
    rows = jobs.publish_quotes(spark, data_dir).collect()
    quotes = {(r.ticker, r.date.isoformat()): r
              for r in prices.daily_price_changes(spark, data_dir).collect()}
    assert len(rows) == len(quotes)
    for r in rows:
        assert r.key is None
        o = json.loads(bytes(r.value).decode("utf-8"))
        assert set(o) == {"Ticker", "Current Price", "Change", "Change (%)", "Date"}
        q = quotes[(o["Ticker"], o["Date"])]
        assert (o["Current Price"], o["Change"], o["Change (%)"]) == \
            (q.current_price, q.change, q.change_percent)


def test_publish_sentiment_round_trip(spark, data_dir):
    import json
    from tickerlake.plans import forum
    rows = jobs.publish_sentiment(spark, data_dir).collect()
    daily = {(r.stock, r.date.isoformat()): r
             for r in forum.daily_stock_sentiment(spark, data_dir).collect()}
    assert len(rows) == len(daily)
    for r in rows:
        o = json.loads(bytes(r.value).decode("utf-8"))
        assert set(o) == {"stock", "date", "average_sentiment", "comment_count"}
        assert bytes(r.key).decode("utf-8") == o["stock"]
        d = daily[(o["stock"], o["date"])]
        assert o["comment_count"] == d.comment_count
        assert math.isclose(o["average_sentiment"], d.average_sentiment, rel_tol=1e-9)


def test_quote_bar_reconciliation_statuses(spark, data_dir):
    rows = jobs.quote_bar_reconciliation(spark, data_dir).collect()
    keys = [(r.ticker, r.date) for r in rows]
    assert len(keys) == len(set(keys))
    for r in rows:
        if r.status == "only_topic":
            assert r.bars_price is None and r.topic_price is not None
        elif r.status == "only_bars":
            assert r.topic_price is None and r.bars_price is not None
        else:
            assert r.status in ("match", "differs")
            if r.status == "match":
                assert _eq(r.topic_price, r.bars_price)
