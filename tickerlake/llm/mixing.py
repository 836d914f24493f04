"""Sampling of documents so that sources, languages and topics reach target shares.

Iterative proportional fitting rakes one factor per source, language and topic until
the tokens expected in the sample match every target; a document's chance is the
product of its three factors, at most 1.  Only sums per combination of the three take
part in the fitting.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table

KEEP_SHARE = 0.5
TEMPER = 0.7
TOLERANCE = 0.01
MAX_ROUNDS = 20
DIMENSIONS = ("source", "lang", "topic")

#: Topic of a text: the first of which it has a phrase and the pattern; others are general.
#: Phrases are quick to find in the lower-cased text, so most texts never meet a pattern;
#: whatever a pattern matches has one of its phrases.
TOPICS = {
    "legal": (("license", "licence", "copyright", "rights reserved", "warranty"),
              r"(?i)\b(licen[sc]ed?|copyright|rights reserved|warranty)\b"),
    "contact": (("@", "+"), r"[\w.+-]@[\w-]+\.\w|\+\d[\d ().-]{7,}"),
    "tabular": (("|",), r"\|[^|\n]*\|[^|\n]*\|"),
}


def topic(text: Column) -> Column:
    """Topic of a text by ``TOPICS``; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    return F.coalesce(*(
        F.when(reduce(Column.__or__, map(F.lower(text).contains, phrases)) & text.rlike(pattern),
               name)
        for name, (phrases, pattern) in TOPICS.items()), F.lit("general"))


def tokens(text: Column) -> Column:
    """Number of words of a text; at least 1, so that every row has a weight."""
    return F.greatest(F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")),
                      F.lit(1)).cast("double")


def tempered_targets(cells: DataFrame, name: str, temper: float = TEMPER) -> DataFrame:
    """Target share of each value: its token share to the power ``temper``, rescaled.

    Below 1 this lifts small sources and languages at the cost of the largest.
    """
    sums = cells.groupBy(name).agg(F.pow(F.sum("tokens"), F.lit(temper)).alias("size"))
    total = sums.agg(F.coalesce(F.sum("size"), F.lit(1.0))).first()[0]
    return sums.select(name, (F.col("size") / total).alias("share"))


def _chance(names: tuple[str, ...]) -> Column:
    """Product of a cell's factors, at most 1."""
    return F.least(F.lit(1.0), reduce(lambda a, b: a * b, (F.col(f"{n}_factor") for n in names)))


def reachable_goals(values: DataFrame, total: float) -> DataFrame:
    """Goals that add up to ``total`` for values with a ``share`` and the tokens ``there``.

    A value with too few tokens for its share gives all it has; what it lacks is spread
    over the others by their shares.  Each turn finds further values that fall short.
    """
    scale = total
    while True:
        short = F.col("there") < F.col("share") * scale
        sums = values.agg(F.sum(F.when(short, F.col("there"))).alias("there"),
                          F.sum(F.when(~short, F.col("share"))).alias("share")).first()
        next_scale = (total - (sums["there"] or 0.0)) / sums["share"] if sums["share"] else scale
        if next_scale <= scale * (1 + 1e-9):
            return values.withColumn("goal", F.least(F.col("share") * scale, "there"))
        scale = next_scale


def rake(cells: DataFrame, targets: dict[str, DataFrame], work: Workspace,
         keep_share: float = KEEP_SHARE) -> DataFrame:
    """Fit a sampling chance to each cell (the target names, ``tokens``).

    ``targets`` maps each name to its (value, share).  The sample is to hold
    ``keep_share`` of all tokens, split by the shares as far as there are tokens for
    them.  Ends when a round moves no chance by more than ``TOLERANCE`` of itself.
    Targets that contradict each other never settle; after ``MAX_ROUNDS`` the last chances
    stand, which meet the last target best.
    """
    names = tuple(targets)
    total = cells.agg(F.coalesce(F.sum("tokens"), F.lit(0.0))).first()[0]
    fitted = cells.select(*names, "tokens", *(F.lit(1.0).alias(f"{n}_factor") for n in names))
    for name, share in targets.items():
        values = work.keep(cells.groupBy(name).agg(F.sum("tokens").alias("there")).join(share, name),
                           f"values-{name}")
        goals = reachable_goals(values, total * keep_share)
        fitted = fitted.join(goals.select(name, F.col("goal").alias(f"{name}_goal")), name)
    fitted = work.keep(fitted, "start")
    for step in range(MAX_ROUNDS):
        fitted = fitted.withColumn("before", _chance(names))
        for name in names:
            # Merged, as hundreds of small broadcasts would pile up on the driver.
            ratio = fitted.groupBy(name).agg(
                (F.max(f"{name}_goal") / F.sum(F.col("tokens") * _chance(names))).alias("ratio"))
            fitted = work.keep(fitted.join(ratio.hint("merge"), name).withColumn(
                f"{name}_factor", F.col(f"{name}_factor") * F.col("ratio")).drop("ratio"),
                f"round-{step}-{name}")
        moved = fitted.agg(F.max(F.abs(_chance(names) / F.col("before") - 1))).first()[0]
        if moved is None or moved <= TOLERANCE:
            break
    return fitted.select(*names, _chance(names).alias("chance"))


def _facts(docs: DataFrame) -> list[Column]:
    """Source, language and topic by which a document is mixed."""
    return [F.coalesce(docs["source"].cast("string"), F.lit("unknown")).alias("source"),
            F.coalesce(docs["lang"].cast("string"), F.lit("unknown")).alias("lang"),
            topic(docs["text"]).alias("topic")]


def _draw(doc_id: Column, seed: int) -> Column:
    """A number in [0, 1) that follows from the id and the seed: 52 bits of their hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), doc_id), 12) / F.lit(float(1 << 52))


def _fit(facts: DataFrame, work: Workspace, keep_share: float) -> DataFrame:
    cells = work.keep(facts.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "cells")
    return rake(cells, {name: tempered_targets(cells, name) for name in DIMENSIONS},
                work, keep_share)


def mix(docs: DataFrame, seed: int = 0, keep_share: float = KEEP_SHARE) -> DataFrame:
    """Sampling chance of each document.

    Returns ``doc_id, source, lang, topic, tokens, chance, weight`` (1 / chance) and
    ``sampled``, a row per input row.  Whether a document is sampled follows from its
    ``doc_id`` and the seed alone.  A null source or language is a value of its own,
    named ``unknown``; texts without words weigh one token.
    """
    work = Workspace(docs.sparkSession, "mixing")
    facts = work.keep(docs.select("doc_id", *_facts(docs), tokens(docs["text"]).alias("tokens")),
                      "facts")
    return (facts.join(_fit(facts, work, keep_share), list(DIMENSIONS))
            .select("doc_id", *DIMENSIONS, "tokens", "chance", (1 / F.col("chance")).alias("weight"),
                    (_draw(F.col("doc_id"), seed) < F.col("chance")).alias("sampled")))


def sampled(docs: DataFrame, seed: int = 0, keep_share: float = KEEP_SHARE) -> DataFrame:
    """The documents that ``mix`` samples, with the columns of ``docs``."""
    work = Workspace(docs.sparkSession, "mixing")
    chances = _fit(docs.select(*_facts(docs), tokens(docs["text"]).alias("tokens")), work,
                   keep_share).select(F.struct(*DIMENSIONS).alias("cell"), "chance")
    return (docs.join(chances, (F.struct(*_facts(docs)) == chances["cell"])
                      & (_draw(docs["doc_id"], seed) < chances["chance"]))
            .select(*(docs[name] for name in docs.columns)))


def corpus_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling chance, weight and draw of every document for the target mixture."""
    return mix(read_table(spark, data_dir, "documents"))
