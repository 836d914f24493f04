"""Personal data in texts, by weak supervision.

Fixed patterns find e-mail and IP addresses, card and phone numbers.  Looser patterns
propose further spans: phone numbers without a country code, numbers of identity papers,
and access tokens and passwords.  Three labelers vote on each proposal: a *pattern*
labeler on its exact form, a *gazetteer* labeler on the word before it, and a *context*
labeler on the characters around it.  No proposal has a true label; expectation
maximisation estimates how reliable each labeler is from how they agree over the whole
corpus.  Its verdicts train the final classifier, which decides on the votes together
with the length and the mix of characters.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlake.llm.store import Workspace, read_table

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "id", "secret")
ACCEPT_FROM = 0.5
ROUNDS = 50

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs cheap.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HAS_DIGIT = re.compile("[0-9]")

_PROPOSALS = (
    ("phone", re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])")),
    ("id", re.compile(r"(?<![0-9-])[0-9]{3}[- ][0-9]{2}[- ][0-9]{4}(?![0-9-])")),
    ("secret", re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{12,}")),
)

#: Words that announce personal data of a kind.
CUES = {
    "phone": {"phone", "tel", "telephone", "call", "mobile", "fax", "telefon", "cell"},
    "id": {"ssn", "social", "security", "id", "passport", "number", "no"},
    "secret": {"password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key",
               "access_key", "credential", "auth"},
}
#: Words after which a value without digits can be a secret as well.
_PASSWORD_CUES = {"password", "passwd", "pwd"}
_CUE = re.compile(r"([A-Za-z_]{2,20})[\s:=\"'#.]{0,4}$")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of the e-mail pattern, found from each @ outwards."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def _luhn(digits: str) -> bool:
    total = 0
    for i, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + i % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the fixed patterns as (kind, start, end), in order of start and kind."""
    found = [("email", *span) for span in _emails(text)] if "@" in text else []
    if _HAS_DIGIT.search(text):
        for match in _IP.finditer(text):
            parts = [part.lstrip("0") for part in match[0].split(".")]
            if all(len(part) <= 3 and int(part or "0") <= 255 for part in parts):
                found.append(("ip", *match.span()))
        for match in _CARD.finditer(text):
            digits = match[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and _luhn(digits):
                found.append(("card", *match.span()))
        for match in _PHONE.finditer(text):
            if 9 <= sum("0" <= c <= "9" for c in match[0]) <= 15:
                found.append(("phone", *match.span()))
    return sorted(found, key=lambda span: (span[1], KINDS.index(span[0])))


def _votes(kind: str, text: str, start: int, end: int) -> str:
    """Votes of the pattern, gazetteer and context labelers: + for, - against, 0 none."""
    value = text[start:end]
    cue = _CUE.search(text, max(0, start - 26), start)
    before, after = text[max(0, start - 1):start], text[end:end + 1]
    if kind == "secret":
        digits = sum("0" <= c <= "9" for c in value)
        switches = sum(("0" <= a <= "9") != ("0" <= b <= "9") for a, b in zip(value, value[1:]))
        pattern = "+" if switches >= 4 and digits >= 3 else "-"
        context = "+" if before and before in "=\"':" else "-"
    else:
        pattern = "+" if len(set(re.sub("[^0-9]", "", value))) > 2 else "-"
        context = "-" if (before and before in "=/$€£.,") or (after and after in "%/$€£") else "+"
    gazetteer = "0" if not cue else "+" if cue[1].lower() in CUES[kind] else "0"
    return pattern + gazetteer + context


def _may_be_secret(text: str, start: int, end: int) -> bool:
    """Whether a run of characters has a digit or follows a word for a password."""
    if _HAS_DIGIT.search(text, start, end):
        return True
    cue = _CUE.search(text, max(0, start - 26), start)
    return bool(cue) and cue[1].lower() in _PASSWORD_CUES


def proposals(text: str, base: list[tuple[str, int, int]]) -> list[tuple[str, int, int, str]]:
    """Further spans as (kind, start, end, features), none over a base or earlier span."""
    taken, found = sorted(span[1:] for span in base), []
    for kind, pattern in _PROPOSALS:
        free = []
        for match in pattern.finditer(text):
            start, end = match.span()
            if kind == "secret" and not _may_be_secret(text, start, end):
                continue
            near = bisect_left(taken, (end, 0))
            if not near or taken[near - 1][1] <= start:
                free.append((start, end))
        taken = sorted(taken + free)
        found += [(kind, *span) for span in free]
    out = []
    for kind, start, end in found:
        value = text[start:end]
        mix = ("a" if re.search("[a-z]", value) else "") + ("A" if re.search("[A-Z]", value) else "")
        out.append((kind, start, end, f"{_votes(kind, text, start, end)}|{min(len(value) // 8, 5)}{mix}"))
    return out


_SPAN = "struct<kind: string, start: int, stop: int, features: string>"
_FOUND = f"doc_id long, base array<{_SPAN}>, more array<{_SPAN}>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()),
                                 ("stop", pa.int32()), ("features", pa.string())]))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(spans: list[tuple]) -> list[dict]:
        return [{"kind": s[0], "start": s[1], "stop": s[2], "features": s[3] if len(s) > 3 else None}
                for s in spans]

    for batch in batches:
        base, more = [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            spans = base_spans(text)
            base.append(rows(spans))
            more.append(rows(proposals(text, spans)))
        yield pa.record_batch([batch.column("doc_id"), pa.array(base, _SPAN_TYPE),
                               pa.array(more, _SPAN_TYPE)], names=["doc_id", "base", "more"])


def estimate(votes: list[str], counts: np.ndarray) -> np.ndarray:
    """Chance that proposals with each pattern of votes are real.

    Expectation maximisation over labelers that err independently: the chances give
    each labeler's rate of votes on real and on false spans, and these the chances.
    """
    vote = np.array([["-0+".index(v) for v in pattern] for pattern in votes])
    chance = np.clip(0.5 + 0.2 * (vote - 1).sum(axis=1), 0.05, 0.95)
    for _ in range(ROUNDS):
        # One real and one false proposal are added, split by the starting belief that
        # labelers are right more often than wrong.
        score = np.log((counts @ chance + 1) / (counts @ (1 - chance) + 1)) * np.ones(len(votes))
        for labeler in vote.T:
            real = np.array([(counts * chance)[labeler == v].sum() for v in range(3)])
            false = np.array([(counts * (1 - chance))[labeler == v].sum() for v in range(3)])
            real, false = real + [0.2, 0.4, 0.8], false + [0.8, 0.4, 0.2]
            score += np.log(real / real.sum() / (false / false.sum()))[labeler]
        chance = 1 / (1 + np.exp(-np.clip(score, -30, 30)))
    return chance


def _inputs(features: str) -> list[float]:
    votes, form = features.split("|")
    return [1.0, *(float("-0+".index(v) - 1) for v in votes), int(form[0]) / 5,
            float("a" in form), float("A" in form)]


def accepted(counts: dict[tuple[str, str], int]) -> list[str]:
    """The ``kind:features`` that the final classifier takes for personal data.

    ``counts`` holds the number of proposals of each kind and features.
    """
    taken = []
    for kind in sorted({kind for kind, _ in counts}):
        features = sorted(f for k, f in counts if k == kind)
        count = np.array([counts[kind, f] for f in features], dtype=float)
        patterns = sorted({f.split("|")[0] for f in features})
        by_pattern = np.array([sum(n for f, n in zip(features, count) if f.startswith(p + "|"))
                               for p in patterns])
        real = dict(zip(patterns, estimate(patterns, by_pattern)))
        target = np.array([real[f.split("|")[0]] for f in features])
        x, weights = np.array([_inputs(f) for f in features]), np.zeros(7)
        for _ in range(30):  # logistic regression on the estimated chances
            chance = 1 / (1 + np.exp(-x @ weights))
            slope = x.T @ (count * (target - chance)) - 0.1 * weights
            curve = (x.T * (count * chance * (1 - chance))) @ x + 0.1 * np.eye(7)
            weights = weights + np.linalg.solve(curve, slope)
        chance = 1 / (1 + np.exp(-x @ weights))
        taken += [f"{kind}:{f}" for f, p in zip(features, chance) if p >= ACCEPT_FROM]
    return taken


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in each whole text: ``doc_id, base, spans``.

    Both are arrays of (kind, start, stop) in order of start, then kind as in ``KINDS``;
    places count code points.  ``spans`` holds the base spans and the accepted proposals.
    Null and empty texts have none.
    """
    work = Workspace(docs.sparkSession, "personal-data")
    found = work.keep(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_find, _FOUND),
                      "found")
    counts = (found.select(F.explode("more").alias("it")).groupBy("it.kind", "it.features")
              .count().collect())
    real = F.array(*map(F.lit, accepted({(r["kind"], r["features"]): r["count"] for r in counts}))) \
        .cast("array<string>")
    more = F.filter("more", lambda s: F.array_contains(
        real, F.concat(s["kind"], F.lit(":"), s["features"])))
    kinds = F.array(*map(F.lit, KINDS))

    def in_order(spans: Column) -> Column:
        keyed = F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"),
            s["stop"].alias("stop"), s["kind"].alias("kind")))
        return F.transform(F.array_sort(keyed), lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["stop"].alias("stop")))

    return found.select("doc_id", in_order(F.col("base")).alias("base"),
                        in_order(F.concat("base", more)).alias("spans"))


def corpus_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts and digest of the fixed patterns, all spans."""
    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"], s["stop"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *map(number, BASE_KINDS), F.sha2(written("base"), 256).alias("base_sha256"),
        written("spans").alias("spans"))
