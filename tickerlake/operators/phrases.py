"""Phrases found as whole words in texts, from a table of any number of phrases.

Texts and phrases are cut into pieces, in turn a word and what stands between words.
Each word of a text is looked up among the first words of the phrases by a join, and the
few hits are compared in full.  So the work follows the length of the texts, and hardly
the number of phrases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import WORD_CHAR, fold_case

#: Up to so many phrases (about 100 bytes each) are broadcast to the texts.
BROADCAST_PHRASES = 1_000_000

_PIECES = WORD_CHAR + "+|" + WORD_CHAR.replace("[", "[^", 1) + "+"


def _pieces(text: str) -> Column:
    return F.regexp_extract_all(F.col(text), F.lit(_PIECES), F.lit(0))


def _is_word(piece: Column) -> Column:
    return piece.rlike("^" + WORD_CHAR)


def phrase_table(phrases: DataFrame) -> DataFrame:
    """``phrases`` (``kind, phrase, fold, rank, value``) as the join needs them.

    ``before`` and ``after`` are the marks a phrase has outside its first and last word.
    Phrases without a letter, digit or underscore are left out: they are no words.
    """
    cut = phrases.withColumn("p", _pieces("phrase")).filter(F.exists("p", _is_word))
    lead = F.when(_is_word(F.get("p", F.lit(0))), "").otherwise(F.get("p", F.lit(0)))
    tail = F.when(_is_word(F.element_at("p", -1)), "").otherwise(F.element_at("p", -1))
    cut = cut.withColumns({"before": lead, "after": tail})
    first = (F.col("before") != "").cast("int")
    size = F.size("p") - first - (F.col("after") != "").cast("int")
    core = F.array_join(F.slice("p", first + 1, size), "")
    return cut.select("kind", "fold", "rank", "value", "before", "after", size.alias("size"),
                      fold_case(F.get("p", first)).alias("first"),
                      F.when(F.col("fold"), fold_case(core)).otherwise(core).alias("core"))


def _without_overlaps(found: Column) -> Column:
    """Values of the matches left when each kind is read from left to right.

    ``found`` is in order of kind, start and rank; a match that begins before the last
    one taken ends is passed over.
    """
    def step(state: Column, match: Column) -> Column:
        free = (match["kind"] != state["kind"]) | (match["start"] >= state["end"])
        return F.when(free, F.struct(
            match["kind"].alias("kind"), match["end"].alias("end"),
            F.concat(state["values"], F.array(match["value"])).alias("values"))).otherwise(state)

    none = F.struct(F.lit(-1).alias("kind"), F.struct(F.lit(0).alias("piece"), F.lit(0).alias("char"))
                    .alias("end"), F.array().cast("array<string>").alias("values"))
    return F.aggregate(found, none, step, lambda state: state["values"])


def phrase_matches(texts: DataFrame, keep: list[str], text: str, phrases: DataFrame) -> DataFrame:
    """Phrases in each text as whole words: ``keep`` and the array ``values``.

    ``phrases`` has a row per phrase: ``kind int, phrase string, fold boolean`` (ignore
    case), ``rank`` and ``value string``.  Matches of one kind do not overlap: the leftmost
    is taken, of those at one place the one of lowest rank.  ``keep`` names what identifies
    a text; rows that repeat a text count once, and texts without a match have no row.
    """
    table = phrase_table(phrases)
    size = table.agg(F.count("*").alias("phrases"), F.coalesce(F.max("size"), F.lit(0)).alias("longest")
                     ).first()
    # Each word takes along as much of its text as the longest phrase needs, not all of it.
    cut = texts.select(*keep, _pieces(text).alias("pieces")).withColumns({
        "length": F.size("pieces"), "begin": F.when(_is_word(F.get("pieces", F.lit(0))), 0).otherwise(1)})
    # Texts without a word have no places; a filter would be pushed down and cut them again.
    places = F.when(F.col("length") > F.col("begin"), F.sequence("begin", F.col("length") - 1, F.lit(2)))
    words = cut.select(*keep, "length", F.inline(F.transform(
        places, lambda at: F.struct(
            at.alias("place"), F.get("pieces", at).alias("first"),
            F.slice("pieces", F.greatest(at, F.lit(1)), F.lit(size["longest"] + 2)).alias("pieces"))))
        ).withColumn("first", fold_case("first"))
    if size["phrases"] <= BROADCAST_PHRASES:
        table = F.broadcast(table)
    at = F.least("place", F.lit(1))
    hits = words.join(table, "first").withColumns({
        "here": F.array_join(F.slice("pieces", at + 1, F.col("size")), ""),
        "left": F.coalesce(F.get("pieces", at - 1), F.lit("")),
        "right": F.coalesce(F.get("pieces", at + F.col("size")), F.lit(""))})
    # Beyond the phrase's own marks there must be another mark or the end of the text.
    before = (F.col("before") == "") | (F.endswith("left", "before") & (
        (F.col("left") != F.col("before")) | (F.col("place") == 1)))
    after = (F.col("after") == "") | (F.startswith("right", "after") & (
        (F.col("right") != F.col("after")) | (F.col("place") + F.col("size") + 1 == F.col("length"))))
    same = F.when(F.col("fold"), fold_case("here")).otherwise(F.col("here")) == F.col("core")
    bare = F.col("before") == ""
    start = F.struct(F.when(bare, F.col("place")).otherwise(F.col("place") - 1).alias("piece"),
                     F.when(bare, 0).otherwise(F.length("left") - F.length("before")).alias("char"))
    end = F.struct((F.col("place") + F.col("size")).alias("piece"), F.length("after").alias("char"))
    return (hits.filter(same & before & after).groupBy(*keep)
            .agg(F.array_sort(F.collect_set(F.struct(
                "kind", start.alias("start"), "rank", end.alias("end"), "value"))).alias("found"))
            .select(*keep, _without_overlaps(F.col("found")).alias("values")))
