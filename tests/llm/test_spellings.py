"""Spelling variants against a comparison of every pair of words."""

import random
from collections import Counter

import pytest

from tickerlake.llm import spellings


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def plain_variants(occurrences):
    n = {w: c for w, c in Counter(occurrences).items() if w and len(w) >= 7 and c >= 2}
    near = {w: sorted((v for v in n if one_edit(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: v[0] if v and n[v[0]] >= 10 * n[w] else None for w, v in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def made_up_words():
    rng = random.Random(8)
    words = [None, "", "short", *["x" * 5000 + "y"] * 2, *["x" * 5000 + "z"] * 40]
    # Letters that repeat, halves that many words share, and letters beyond ASCII.
    for base in ["aaaaaaa", "abababab", "relation", "éclatant", "überaus", "commonhalf"] * 3:
        changed = base
        for times in (300, 30, 3, 2):
            words += [changed] * times
            for _ in range(6):
                at = rng.randrange(len(changed) + 1)
                words += [changed[:at] + rng.choice("abé") + changed[at + rng.randint(0, 1):]] * 2
            at = rng.randrange(len(changed))
            changed = changed[:at] + rng.choice("abé") + changed[at + 1:]
    return words


@pytest.mark.parametrize("part_words", [7, 2048])
def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch, part_words):
    monkeypatch.setattr(spellings, "PART_WORDS", part_words)
    words = made_up_words()
    df = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(5)
    rows = spellings.spelling_variants(df).collect()
    want = plain_variants(words)
    assert len(rows) == len(want) > 100
    assert {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in rows} == want
    assert any(r.root != (r.form or r.word) for r in rows)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "Don't STOP, ÉCLAT-x Łódź a1b"), (2, None), (None, "B")], "doc_id long, text string")
    got = [tuple(r) for r in spellings.letter_runs(docs).collect()]
    assert got == [(1, w) for w in ["don", "t", "stop", "Éclat", "x", "ód", "a", "b"]] + [(None, "b")]


def test_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "word string")).count() == 0
