"""Rule-based compound sentiment score with the heuristics of Hutto & Gilbert.

"VADER: A Parsimonious Rule-based Model for Sentiment Analysis of Social Media
Text" (ICWSM 2014) adjusts the valences of rated words by what stands around them:
degree modifiers ("very", "barely"), capitals, negation in the three preceding words,
idioms, the contrastive "but", and exclamation and question marks.

Words are joined with the table of rated words, whatever its size.  The places of the hits
then meet their text again, where the rules read the few words around each.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from functools import reduce
from heapq import heappop, heappush

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.operators.sentiment import normalize_score

# Constants of the published scorer: capitalisation increment, negation scalar.
C_INCR = 0.733
N_SCALAR = -0.74

# Characters stripped from the ends of a word (Python's string.punctuation).
_PUNCT = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_`{|}~]"""


def _bare_words(text: Column) -> Column:
    """The text with end punctuation taken off each word that keeps three characters or more."""
    word = rf"(?U)(?<!\S){_PUNCT}*+((?!{_PUNCT})\S\S\S+(?<!{_PUNCT})){_PUNCT}*+(?!\S)"
    return F.regexp_replace(text, word, "$1")


def _words(text: Column) -> Column:
    """Whitespace-separated words."""
    return F.split(F.regexp_replace(text, r"(?U)^\s+|\s+$", ""), r"(?U)\s+")


def _let(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.aggregate(F.array(F.lit(0)), value, lambda kept, _: kept, body)


def name_emoji(text: Column, emoji_names: DataFrame) -> Column:
    """The text with every emoji of the table as a blank and its name."""
    return reduce(lambda out, row: F.replace(out, F.lit(row["emoji"]), F.lit(" " + row["name"])),
                  emoji_names.select("emoji", "name").orderBy("emoji").collect(), text)


def rated_words(texts: DataFrame, key: str, text: str, rated: DataFrame) -> DataFrame:
    """The rated words of each text, in order: ``key, hits, capitals, but_at, emphasis``.

    A hit has its place, its valence, the three words before it, itself and the two words
    after (``near``, lower case), and whether the first four are in capitals (``caps``).
    ``capitals`` says whether some but not all words of the text are, ``but_at`` where its
    first "but" stands.  Texts without a rated word are left out; identical repeats of a
    row give identical rows.
    """
    bare = texts.select(key, text, _bare_words(F.col(text)).alias("bare"))
    lower = _words(F.lower("bare"))
    spoken = bare.select(key, F.posexplode(lower).alias("at", "word"))
    places = (spoken.join(rated.select("token", "valence"), F.col("word") == F.col("token"))
              .groupBy(key).agg(F.sort_array(F.collect_set(F.struct("at", "valence"))).alias("places")))
    # Only now, for the hits alone, are neighbours read.
    bangs = F.least(F.regexp_count(F.col(text), F.lit("!")), F.lit(4))
    asks = F.regexp_count(F.col(text), F.lit(r"\?"))
    emphasis = (bangs * F.lit(0.292)
                + F.when(asks > 3, 0.96).when(asks > 1, asks * F.lit(0.18)).otherwise(0.0))
    split = (bare.join(places, key)
             .select(key, "places", emphasis.alias("emphasis"), _words(F.col("bare")).alias("words"),
                     lower.alias("lower"), _words(F.upper("bare")).alias("raised"))
             .withColumn("upper", F.transform("words", lambda word, at: (
                 word == F.get("raised", at)) & (word != F.get("lower", at)))))
    in_capitals = F.size(F.filter("upper", lambda up: up))
    hits = F.transform("places", lambda hit: F.struct(
        hit["at"].alias("at"), hit["valence"].alias("valence"),
        F.array(*(F.get("lower", hit["at"] + step) for step in range(-3, 3))).alias("near"),
        F.array(*(F.get("upper", hit["at"] + step) for step in range(-3, 1))).alias("caps")))
    return split.select(
        key, hits.alias("hits"), "emphasis",
        in_capitals.between(1, F.size("words") - 1).alias("capitals"),
        (F.nullif(F.array_position("lower", F.lit("but")), F.lit(0)) - 1).alias("but_at"))


class Rules:
    """What boosters, negations and idioms do to the valence of a word near them."""

    def __init__(self, rule_words: DataFrame) -> None:
        """``rule_words`` (term, role, value) lists function words and phrases: a short table."""
        rows = rule_words.select("term", "role", "value").collect()
        self.values = {role: {row["term"]: float(row["value"]) for row in rows
                              if row["role"] == role} for role in ("booster", "negation", "idiom")}

    def _value(self, role: str, term: Column) -> Column:
        values = self.values[role]
        if not values:
            return F.lit(None).cast("double")
        return F.try_element_at(F.create_map(*(F.lit(x) for item in values.items() for x in item)),
                                term)

    def _negation(self, word: Column) -> Column:
        """What the word multiplies a valence by: 1 unless it negates."""
        return F.coalesce(self._value("negation", word),
                          F.when(word.contains("n't"), N_SCALAR), F.lit(1.0))

    def valence(self, hits: Column, hit: Column, index: Column, capitals: Column) -> Column:
        """Valence of one of the ``hits`` of a text, given its neighbours."""
        def word(back: int) -> Column:
            return F.get(hit["near"], F.lit(3 - back))

        def is_rated(back: int) -> Column:
            step = 1 if back > 0 else -1
            return reduce(Column.__or__, (
                F.coalesce(F.get(hits, index - k * step)["at"] == hit["at"] - back, F.lit(False))
                for k in range(1, abs(back) + 1)))

        def louder(value: Column, sign: Column, back: int) -> Column:
            return F.when(F.get(hit["caps"], F.lit(3 - back)) & capitals,
                          value + F.when(sign > 0, C_INCR).otherwise(-C_INCR)).otherwise(value)

        def boosted(value: Column, back: int) -> Column:
            boost = self._value("booster", word(back))
            return value + F.coalesce(_let(
                F.when(value < 0, -boost).otherwise(boost),
                lambda b: louder(b, value, back) * F.lit((1.0, 0.95, 0.9)[back - 1])), F.lit(0.0))

        def negated(value: Column, back: int) -> Column:
            plain = value * self._negation(word(back))
            if back == 1:
                return plain
            stressed = (word(back) == "never") & word(back - 1).isin("so", "this")
            sure = (word(back) == "without") & (word(1) == "doubt")
            if back == 3:
                stressed = stressed | word(1).isin("so", "this")
                sure = sure | ((word(3) == "without") & (word(2) == "doubt"))
            return F.when(stressed, value * 1.25).when(sure, value).otherwise(plain)

        def in_idiom(value: Column) -> Column:
            def idiom(*back: int) -> Column:
                phrase = reduce(lambda a, b: F.concat(a, F.lit(" "), b), map(word, back))
                return self._value("idiom", phrase)
            # Phrases that go on behind the word win over those that end at or before it.
            return F.coalesce(idiom(0, -1, -2), idiom(0, -1), idiom(1, 0), idiom(2, 1, 0),
                              idiom(2, 1), idiom(3, 2, 1), idiom(3, 2), idiom(3, 2, 1, 0), value)

        def look_back(back: int):
            def adjusted(value: Column) -> Column:
                out = negated(value, back)
                return _let(out, in_idiom) if back == 3 else out
            return lambda value: F.when(word(back).isNotNull() & ~is_rated(back), _let(
                boosted(value, back), adjusted)).otherwise(value)

        after_no = F.coalesce(word(1) == "no", F.lit(False)) | F.coalesce(
            word(2) == "no", F.lit(False)) | ((word(3) == "no") & word(1).isin("or", "nor"))
        value = (F.when(after_no, hit["valence"] * N_SCALAR)
                 .when((word(0) == "no") & is_rated(-1), 0.0).otherwise(hit["valence"]))
        value = _let(value, lambda v: louder(v, v, 0))
        for back in (1, 2, 3):
            value = _let(value, look_back(back))
        least = (word(1) == "least") & ~is_rated(1) & ~F.coalesce(
            word(2).isin("at", "very"), F.lit(False))
        silent = self._value("booster", word(0)).isNotNull() | (
            (word(0) == "kind") & (word(-1) == "of"))
        return F.when(silent, 0.0).otherwise(
            value * F.when(least, N_SCALAR).otherwise(1.0))


def contrasted(values, places, but_at):
    """Valences halved before the first "but" and raised by half after it.

    As in the published scorer, each value in turn changes the first entry equal to it,
    which need not be its own.
    """
    if values is None:
        return None
    out, where = list(values), defaultdict(list)     # the entries so far that have a value
    for index, value in enumerate(values):
        heappush(where[value], index)
        first = heappop(where[value])
        if places[first] != but_at:
            out[first] = value * (0.5 if places[first] < but_at else 1.5)
        heappush(where[out[first]], first)
    return out


def rule_scores(texts: DataFrame, key: str, text: str, rated: DataFrame,
                rule_words: DataFrame, emoji_names: DataFrame) -> DataFrame:
    """``key, score`` of every text: the compound score in [-1, 1], four decimals.

    ``rated`` (token, valence) may be of any size.  Null texts and texts without a rated
    word score 0.
    """
    rules = Rules(rule_words)
    named = texts.select(key, name_emoji(F.col(text), emoji_names).alias(text))
    hits = rated_words(named, key, text, rated)
    valued = hits.withColumn("values", F.transform(
        "hits", lambda hit, index: rules.valence(F.col("hits"), hit, index, F.col("capitals"))))
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have it
    around_but = F.udf(contrasted, "array<double>")(*(
        F.when(F.col("but_at").isNotNull(), F.col(c)) for c in ("values", "hits.at", "but_at")))
    total = F.aggregate(F.coalesce(around_but, "values"), F.lit(0.0), lambda a, b: a + b)
    sums = (valued.select(key, "emphasis", total.alias("total"))
            .select(key, (F.col("total") + F.signum("total") * F.col("emphasis")).alias("total"))
            .distinct())
    return (texts.select(key).distinct().join(sums, key, "left")
            .select(key, normalize_score(F.coalesce("total", F.lit(0.0))).alias("score")))
