"""Phrases looked up in a table against the patterns that streams use."""

import random
import time

import pytest

from tickerlake.operators import mentions as mops
from tickerlake.operators import phrases as pops
from tickerlake.operators.dictionary import TickerDictionary
from tickerlake.plans import forum

# A made-up dictionary: entries within others, marks at the ends, shared names, cases.
ENTRIES = [(0, "AB", "Alpha Beta"), (1, "AB.C", "Beta"), (2, "C-D", "Alpha"), (3, "D", "Öre & Co."),
           (4, "E_F", "Yippee!"), (5, "G", "ΟΔΟΣ"), (6, "H", "alpha beta"), (7, "$I", "(Hat) Shop"),
           (8, "J", "Beta Alpha Beta"), (9, "C", "!Yo")]
PARTS = ["AB", "AB.C", "C-D", "C", "D", "E_F", "E", "G", "$I", "I", "H", "alpha", "BETA", "Alpha",
         "öre & co", "ÖRE & Co.", "yippee!", "yippee", "οδος", "(hat) shop", "hat", "!yo", "J",
         " ", " ", " ", "  ", "\n", ".", "!", "!!", "-", "_", "&", "x", "é", "7", "\U0001f600", "("]


def _bodies(count):
    rng = random.Random(3)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 30))) for _ in range(count)]


@pytest.mark.parametrize("broadcast", [0, 1_000_000])
def test_lookup_equals_patterns(spark, monkeypatch, broadcast):
    monkeypatch.setattr(pops, "BROADCAST_PHRASES", broadcast)
    monkeypatch.setattr(mops, "PATTERN_ENTRIES", 0)
    tickers = spark.createDataFrame(ENTRIES, "ord int, ticker string, company string")
    rows = list(enumerate(_bodies(3000)))
    comments = spark.createDataFrame(rows + rows[:500], "comment_id long, body string")
    got = {(r.comment_id, r.stock): r.mentions
           for r in mops.mention_rows(comments, tickers, ["comment_id"]).collect()}
    by_pattern = mops.explode_mentions(mops.with_mentions(comments, TickerDictionary.load(tickers)),
                                       ["comment_id"]).distinct().collect()
    want = {(r.comment_id, r.stock): r.mentions for r in by_pattern}
    wrong = {k: (got.get(k), want.get(k), rows[k[0]][1]) for k in got.keys() | want.keys()
             if got.get(k) != want.get(k)}
    assert not wrong and len(want) > 3000


def test_time_hardly_grows_with_the_dictionary(spark, monkeypatch):
    monkeypatch.setattr(mops, "PATTERN_ENTRIES", 0)
    comments = spark.createDataFrame(list(enumerate(_bodies(20_000))), "comment_id long, body string")
    small = spark.createDataFrame(ENTRIES, "ord int, ticker string, company string")
    more = spark.range(100, 100_000).selectExpr(
        "cast(id AS int) AS ord", "concat('Q', id) AS ticker", "concat('Firm ', id, ' Ltd') AS company")
    seconds, results = [], []
    for tickers in (small, small, small.union(more)):
        start = time.perf_counter()
        results.append(sorted(mops.mention_rows(comments, tickers, ["comment_id"]).collect()))
        seconds.append(time.perf_counter() - start)
    assert results[1] == results[2]
    assert seconds[2] < 5 * seconds[1] + 5


def test_sentiment_matches_each_comment_once(spark, sf001):
    plan = forum.daily_stock_sentiment(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("(?iu)") == 1
