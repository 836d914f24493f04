"""Rule-based compound score against sums of valences worked out by hand."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tickerlake.operators.sentiment_rules import _bare_words, _words, contrasted, rule_scores
from tickerlake.plans import forum

RATED = [("good", 1.9), ("great", 3.1), ("bad", -2.5), ("love", 3.2), ("no", -1.2), ("fire", -1.4),
         ("half", 0.95)]
RULES = [("very", "booster", 0.293), ("so", "booster", 0.293), ("hardly", "booster", -0.293),
         ("not", "negation", -0.74), ("never", "negation", -0.74), ("without", "negation", -0.74),
         ("on fire", "idiom", 2.5), ("good grief now", "idiom", -1.0)]
EMOJI = [("\U0001F600", "great smile")]

# Made-up sentences, each with the sum its rules give before it is scaled to [-1, 1].
SENTENCES = {
    "This is good": 1.9,
    "This is VERY good": 1.9 + 0.293 + 0.733,
    "This is very GOOD indeed": 1.9 + 0.733 + 0.293,
    "ALL GOOD": 1.9,                                     # nothing but capitals: no emphasis
    "very much good": 1.9 + 0.293 * 0.95,
    "very much more good": 1.9 + 0.293 * 0.9,
    "hardly good": 1.9 - 0.293,
    "very bad": -2.5 - 0.293,
    "not good": 1.9 * -0.74,
    "isn't good": 1.9 * -0.74,
    "never so good": (1.9 + 0.293) * 1.25,
    "without doubt good": 1.9,
    "no good": 0.0 + 1.9 * -0.74,
    "least good": 1.9 * -0.74,
    "at least good": 1.9,
    "he is really on fire": 2.5,                         # an idiom replaces the valence
    "on fire": -1.4,                                     # ... but not within the first three words
    "well that is good grief now": -1.0,
    "good but bad": 1.9 * 0.5 - 2.5 * 1.5,
    "good, but BAD!!!": 1.9 * 0.5 - (2.5 + 0.733) * 1.5 - 3 * 0.292,
    # Halving 1.9 gives 0.95; the later 0.95 then changes that first entry, not itself.
    "good thing that is but we have half": 1.9 * 0.5 * 0.5 + 0.95,
    "Is it good?": 1.9,
    "Is it good??": 1.9 + 2 * 0.18,
    "Is it good????": 1.9 + 0.96,
    "Good!!!!!!": 1.9 + 4 * 0.292,
    "nice\U0001F600": 3.1,
    "nothing rated here!!": 0.0,
    "": 0.0,
    "   ": 0.0,
}


def _scaled(total: float) -> float:
    return round(total / math.sqrt(total * total + 15), 4)


@pytest.fixture(scope="module")
def tables(spark):
    return (spark.createDataFrame(RATED, "token string, valence double"),
            spark.createDataFrame(RULES, "term string, role string, value double"),
            spark.createDataFrame(EMOJI, "emoji string, name string"))


def test_each_rule_by_hand(spark, tables):
    texts = spark.createDataFrame([(s, s) for s in SENTENCES] * 2 + [("null", None)],
                                  "id string, body string")
    got = {row.id: row.score for row in rule_scores(texts, "id", "body", *tables).collect()}
    assert got.pop("null") == 0
    want = {text: _scaled(total) for text, total in SENTENCES.items()}
    assert {t: (got[t], w) for t, w in want.items() if abs(got[t] - w) > 1e-9} == {}


def test_each_value_around_but_changes_the_first_equal_one():
    draw = random.Random(5)
    values = [draw.choice([1.9, 0.95, 0.475, 1.425, -2.5, 0.0]) for _ in range(1000)]
    places = list(range(0, 2000, 2))
    for but_at in (0, 700, 701, 1999):
        want = list(values)
        for index in range(len(want)):
            first = want.index(want[index])
            if places[first] != but_at:
                want[first] *= 0.5 if places[first] < but_at else 1.5
        assert contrasted(values, places, but_at) == want


def test_long_text_with_but_takes_time_by_its_length(spark, tables):
    # Made up: thousands of rated words on both sides of a "but".
    text = "good half " * 3000 + "but " + "great good " * 3000
    texts = spark.createDataFrame([(1, text)], "id long, body string")
    assert [tuple(row) for row in rule_scores(texts, "id", "body", *tables).collect()] == [(1, 1.0)]


def test_every_landed_comment_has_one_score(spark, sf001):
    scores = forum.comment_sentiment_full_rules(spark, sf001)
    plain = forum.comment_sentiment_scores(spark, sf001)
    rows = scores.collect()
    assert len(rows) == len({r.comment_id for r in rows}) == plain.count()
    assert all(-1 <= r.score <= 1 for r in rows) and any(r.score for r in rows)


def test_words_keep_their_end_punctuation_when_little_else_is_left(spark):
    # Made-up texts with odd ends of words, and what is left of each word.
    texts = {'  (great!) ...ok... :) d\'oh! --a-b--\u00a0"end" ':
             ["great", "...ok...", ":)", "d'oh", "a-b", "end"],
             "x" * 50_000 + "!": ["x" * 50_000], "!" * 50_000: ["!" * 50_000]}
    df = spark.createDataFrame([(text,) for text in texts], "body string")
    for row in df.select("body", _words(_bare_words(F.col("body"))).alias("words")).collect():
        assert row.words == texts[row.body]
