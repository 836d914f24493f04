"""Spelling variants: words one edit apart, each led to its most frequent near word.

Words one edit apart agree in their first or in their second half.  So words are put in
blocks by length and half, where a word also visits the blocks of the next length.
Within a block, the product of the matrix of letter counts with itself gives the squared
distance of every pair: at most two for words one edit apart.  Pairs that near are then
verified letter by letter.  A pair agreeing in both halves is taken in the first alone.

Blocks of many words are split into parts, and every two parts are compared in a task.
"""

from __future__ import annotations

from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace

LETTERS = r"[A-Za-zÀ-ÿ]+"
SHORTEST = 7
LEAST = 2
#: How many times as frequent as a word its form has to be.
RATIO = 10
#: Words of a block compared at once with as many others.
PART_WORDS = 2048
#: Words that one task takes from many small blocks.
TASK_WORDS = 50_000
#: Small blocks are multiplied together, up to so many words.
RUN_WORDS = 256

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word`` of every run of letters in every text; A-Z in lower case."""
    text = F.translate("text", _UPPER, _UPPER.lower())
    return docs.select("doc_id", F.explode(
        F.regexp_extract_all(text, F.lit(LETTERS), F.lit(0))).alias("word"))


def letter_counts(words: list[str]) -> np.ndarray:
    """A row per word with the number of each letter.

    Letters beyond ASCII share 64 columns; sharing can only bring words nearer.
    """
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    code = np.frombuffer("".join(words).encode("utf-32-le"), dtype="<u4").astype(np.int64)
    column = np.where(code < 128, code % 26, 26 + code % 64)
    place = np.repeat(np.arange(len(words)), lengths) * 90 + column
    counts = np.bincount(place, minlength=len(words) * 90).reshape(-1, 90)
    # Products stay exact: 32 bits hold whole numbers up to 2 ** 24.
    return counts.astype(np.float32 if lengths.max(initial=0) < 4096 else np.float64)


def edit_place(longer: str, shorter: str) -> int:
    """Place of the one edit between two different words, or -1 if it takes more."""
    place = next((i for i, (a, b) in enumerate(zip(longer, shorter)) if a != b), len(shorter))
    same_length = len(longer) == len(shorter)
    return place if longer[place + 1:] == shorter[place + same_length:] else -1


def _runs(task: np.ndarray) -> list[tuple[int, int]]:
    """Ranges of rows sorted by task: whole tasks, joined while they are small."""
    ends = np.append(np.flatnonzero(task[1:] != task[:-1]) + 1, len(task))
    runs, begin, last = [], 0, 0
    for end in ends.tolist():
        if end - begin > RUN_WORDS and last > begin:
            runs.append((begin, last))
            begin = last
        last = end
    return [*runs, (begin, last)]


def near_pairs(table: pa.Table) -> list[tuple[int, int]]:
    """Rows of words one edit apart, each pair once among all blocks.

    Rows have ``word``, the ``length`` and ``side`` of their block, their ``part`` of it
    and the ``task``, in whose order they come; ``mixed`` tasks compare two parts.
    """
    words = table["word"].to_pylist()
    task, part, length, side, mixed = (
        table[name].to_numpy() for name in ("task", "part", "length", "side", "mixed"))
    is_long = np.fromiter(map(len, words), dtype=np.int64, count=len(words)) == length
    pairs = []
    for begin, end in _runs(task):
        if end - begin < 2:
            continue
        counts = letter_counts(words[begin:end])
        square = (counts * counts).sum(axis=1)
        apart = square[:, None] + square - 2 * (counts @ counts.T)
        one, two = np.nonzero((apart <= 2) & (task[begin:end, None] == task[begin:end]))
        one, two = one[one < two] + begin, two[one < two] + begin
        compared = (is_long[one] | is_long[two]) & (~mixed[one] | (part[one] != part[two]))
        for a, b in zip(one[compared].tolist(), two[compared].tolist()):
            long, short = (words[a], words[b]) if is_long[a] else (words[b], words[a])
            place = edit_place(long, short)
            if place >= 0 and (place < length[a] // 2) == (side[a] == 1):
                pairs.append((a, b))
    return pairs


def _best_near(table: pa.Table) -> pa.Table:
    """Per row with a near word: their number and the most frequent one."""
    table = table.sort_by([("task", "ascending"), ("word", "ascending")])
    words, n = table["word"].to_pylist(), table["n"].to_pylist()
    found: dict[int, list] = {}
    for pair in near_pairs(table):
        for a, b in (pair, pair[::-1]):
            rank = -n[b], words[b]
            if a in found:
                found[a][0] += 1
                found[a][1] = min(found[a][1], rank)
            else:
                found[a] = [1, rank]
    return pa.table({"word": pa.array([words[a] for a in found], pa.string()),
                     "n_near": pa.array([near for near, _ in found.values()], pa.int64()),
                     "form_n": pa.array([-best[0] for _, best in found.values()], pa.int64()),
                     "form": pa.array([best[1] for _, best in found.values()], pa.string())})


def _blocks(words: DataFrame) -> DataFrame:
    """Each word in the blocks of its own and of the next length: a row per block and task."""
    def half(length: Column, side: int) -> Column:
        cut = F.floor(length / 2).cast("int")
        text = F.substring("word", F.lit(1), cut) if side == 0 else F.right("word", length - cut)
        return F.struct(length.alias("length"), F.lit(side).alias("side"), text.alias("half"))

    own = F.char_length("word")
    rows = words.select("word", "n", F.explode(F.array(
        *(half(own + more, side) for more in (0, 1) for side in (0, 1)))).alias("block"))
    rows = rows.select("word", "n", "block.length", "block.side", F.xxhash64("block").alias("block"))
    large = rows.groupBy("block").count().filter(F.col("count") > PART_WORDS).select(
        "block", F.ceil(F.col("count") / PART_WORDS).alias("parts"))
    last = F.coalesce("parts", F.lit(1)) - 1
    rows = rows.join(large, "block", "left").withColumn("last", last).withColumn(
        "part", F.pmod(F.xxhash64("word"), F.col("last") + 1))
    return rows.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), "last"))).select(
        "word", "n", "length", "side", "part", (F.col("part") != F.col("other")).alias("mixed"),
        F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("task"))


def _roots(forms: DataFrame, most: int, work: Workspace) -> DataFrame:
    """Last word on the way from form to form: ``word, root`` of words with a form.

    Every step leads to a word ``RATIO`` times as frequent, which bounds their number;
    each round doubles the steps taken.
    """
    steps = int(log(max(most, 1), RATIO)) + 1
    roots = forms.select("word", F.col("form").alias("root"))
    for turn in range((steps - 1).bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = work.keep(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
    return roots


def spelling_variants(words: DataFrame) -> DataFrame:
    """Near words, form and root of every word of a column ``word``, a row per occurrence.

    Words of ``SHORTEST`` letters and more that occur ``LEAST`` times take part.  Returns
    ``word, form, root, n, n_near, form_n``: the number of occurrences and of words one
    inserted, deleted or replaced letter away.  Of these, the most frequent one (then the
    first in code-point order) is the form, if it occurs ``RATIO`` times as often.  The root
    follows forms to the last, and is the word itself without one.  Null words are left out.
    """
    work = Workspace(words.sparkSession, "spellings")
    counted = work.keep(
        words.filter(F.char_length("word") >= SHORTEST).groupBy("word")
        .agg(F.count("*").alias("n")).filter(F.col("n") >= LEAST), "words")
    size = counted.agg(F.count("*").alias("words"), F.max("n").alias("most")).first()
    tasks = 4 * size["words"] // TASK_WORDS + 1
    near = (_blocks(counted).groupBy(F.pmod("task", F.lit(tasks)).alias("group")).applyInArrow(
        _best_near, "word string, n_near long, form_n long, form string"))
    best = near.groupBy("word").agg(
        F.sum("n_near").alias("n_near"),
        F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best"))
    is_form = -F.col("best.rank") >= RATIO * F.col("n")
    found = work.keep(counted.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best.form")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "found")
    roots = _roots(found.filter("form is not null"), size["most"] or 0, work)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
