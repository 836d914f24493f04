"""Document quality from labelled lines.

A linear-chain conditional random field marks every line of a text as content or
boilerplate: Viterbi decoding finds the best labels of all lines together, so a line
is judged with its neighbours.  A document stays when enough of its words lie in
content lines and it breaks none of the fixed rules.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.shape import Shape
from tickerlake.llm.store import read_table
from tickerlake.llm.words import blocks

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
#: About so many labelled documents of each class are read to train the field.
SAMPLE = 1000
EPOCHS = 12
RATE = 0.1

#: Steps at which the shares of a line (symbols, capitals, digits, words that repeat the
#: last one, words in repeated windows) turn a feature on.
SHARE_STEPS = (0.1, 0.3, 0.7)
#: Numbers of words up to which a line counts as short.
SHORT_LINES = (1, 3, 8)

_RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
           "n_repeat_words long, content_share double, base_failed boolean, kept boolean")


@dataclass
class LineField:
    """Weights of the field: of each feature, and of each pair of neighbouring labels."""

    features: np.ndarray
    pairs: list[list[float]]


def line_features(shape: Shape) -> np.ndarray:
    """Features of each line, 0 or 1; the last is always on."""
    return np.column_stack(
        [shape.line_shares > step for step in SHARE_STEPS]
        + [shape.line_words <= most for most in SHORT_LINES]
        + [shape.line_repeated, np.ones(len(shape.line_words), dtype=bool)]).astype(float)


def _log_sum(a: float, b: float) -> float:
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high))


def _expected(scores: list[float], pairs: list[list[float]]) -> tuple[list[float], list[list[float]]]:
    """Chance that each line is content, and expected number of each pair of labels.

    ``scores`` holds the score of content against boilerplate (0) for each line.
    """
    ahead = [(0.0, scores[0])]
    for score in scores[1:]:
        x, y = ahead[-1]
        ahead.append((_log_sum(x + pairs[0][0], y + pairs[1][0]),
                      _log_sum(x + pairs[0][1], y + pairs[1][1]) + score))
    total = _log_sum(*ahead[-1])
    back, chance, count = (0.0, 0.0), [0.0] * len(scores), [[0.0, 0.0], [0.0, 0.0]]
    for i in range(len(scores) - 1, -1, -1):
        chance[i] = exp(ahead[i][1] + back[1] - total)
        if i:
            after = back[0], back[1] + scores[i]
            for a in (0, 1):
                for b in (0, 1):
                    count[a][b] += exp(ahead[i - 1][a] + pairs[a][b] + after[b] - total)
            back = (_log_sum(pairs[0][0] + after[0], pairs[0][1] + after[1]),
                    _log_sum(pairs[1][0] + after[0], pairs[1][1] + after[1]))
    return chance, count


def train(examples: list[tuple[np.ndarray, int]]) -> LineField:
    """Fit the field to texts given as (features of their lines, label of the text).

    Lines of a good text are content; those of a bad one are boilerplate, except that a
    line without any feature is content there too.  Stochastic gradient ascent on the
    conditional log-likelihood.
    """
    width = len(SHARE_STEPS) * 5 + len(SHORT_LINES) + 2
    weights, pairs = np.zeros(width), [[0.0, 0.0], [0.0, 0.0]]
    weights[-1] = 1.0  # without evidence a line is content
    order = np.random.Generator(np.random.PCG64(5))
    for epoch in range(EPOCHS if examples else 0):
        rate = RATE / (1 + epoch)
        for i in order.permutation(len(examples)):
            features, good = examples[i]
            labels = good | ~features[:, :-1].any(axis=1)
            chance, count = _expected((features @ weights).tolist(), pairs)
            weights += rate / len(features) * ((labels - np.array(chance)) @ features)
            for a in (0, 1):
                for b in (0, 1):
                    seen = int(((labels[:-1] == a) & (labels[1:] == b)).sum())
                    pairs[a][b] += rate / len(features) * (seen - count[a][b])
    return LineField(weights, pairs)


def decode(scores: list[float], pairs: list[list[float]]) -> list[bool]:
    """The best labels of a text's lines (true: content), by the Viterbi algorithm."""
    (stay0, turn1), (turn0, stay1) = pairs
    low, high, steps = 0.0, scores[0], []
    for score in scores[1:]:
        to_low = high + turn0 > low + stay0
        to_high = high + stay1 >= low + turn1
        steps.append((to_low, to_high))
        low, high = (high + turn0 if to_low else low + stay0,
                     (high + stay1 if to_high else low + turn1) + score)
    label = high >= low
    labels = [label]
    for to_low, to_high in reversed(steps):
        label = to_high if label else to_low
        labels.append(label)
    return labels[::-1]


def _judge(texts: pa.Array, field: LineField) -> dict[str, np.ndarray]:
    shape = Shape(texts)
    scores, first = (line_features(shape) @ field.features).tolist(), shape.lines.first
    content = np.zeros(len(scores))
    for i in np.flatnonzero(np.diff(first)):
        content[first[i]:first[i + 1]] = decode(scores[first[i]:first[i + 1]], field.pairs)
    inside = np.append(0, np.cumsum(content * shape.line_words))[first]
    share = np.diff(inside) / np.maximum(shape.n_words, 1)
    failed = ((shape.n_words < MIN_WORDS)
              | (100 * shape.n_repeat_words > MAX_REPEAT_PERCENT * shape.n_words))
    return {"n_words": shape.n_words, "word_chars": shape.word_chars,
            "n_symbols": shape.n_symbols, "n_dup_lines": shape.n_dup_lines,
            "n_repeat_words": shape.n_repeat_words, "content_share": share,
            "base_failed": failed, "kept": ~failed & (share >= MIN_CONTENT_SHARE)}


def learn_field(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> LineField:
    """Train on the lines of documents labelled good (content) or bad (boilerplate).

    Reads about ``sample`` labelled documents of each class, chosen by the hash of
    their id.
    """
    known = labels.filter("quality is not null").select("doc_id", "quality")
    sizes = known.groupBy("quality").agg(F.count("*").alias("rows"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / F.lit(float(1 << 30))
    chosen = known.join(F.broadcast(sizes), "quality").filter(draw * F.col("rows") < sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                shape = Shape(part.column("text"))
                lines, first = line_features(shape), shape.lines.first
                values = pa.array(lines.astype(bool).ravel())
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("quality").cast(pa.int32()),
                     pa.ListArray.from_arrays(pa.array((first * lines.shape[1]).astype(np.int32)),
                                              values)],
                    names=["doc_id", "quality", "features"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "text", "quality")
            .mapInArrow(features, "doc_id long, quality int, features array<boolean>")
            .filter(F.size("features") > 0).orderBy("doc_id").collect())
    width = len(SHARE_STEPS) * 5 + len(SHORT_LINES) + 2
    return train([(np.array(row["features"], dtype=float).reshape(-1, width),
                   int(row["quality"] > 0)) for row in rows])


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """Counts, share of words in content lines and verdict of each whole text.

    Null texts and texts without words have zero counts and fail the fixed rules, as do
    texts under ``MIN_WORDS`` words or with over ``MAX_REPEAT_PERCENT`` percent of their
    words in repeated five-word windows.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                found = _judge(part.column("text"), field)
                yield pa.record_batch([part.column("doc_id"), *map(pa.array, found.values())],
                                      names=["doc_id", *found])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, _RESULT)


def good_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """The documents that the verdict keeps, with the columns of ``docs``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in blocks(batch):
                yield part.filter(pa.array(_judge(part.column("text"), field)["kept"]))

    return docs.mapInArrow(run, docs.schema)


def corpus_line_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_documents(docs, learn_field(docs, read_table(spark, data_dir, "labels"))).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "content_share")
