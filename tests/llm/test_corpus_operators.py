"""Training-data operators against brute-force versions, on small made-up documents."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.compare import assert_same_rows, duckdb_result
from tickerlake.llm import (exact_copies, languages, line_rules, mixing, near_copies, packing,
                            personal_data, repeats, shards, site_quality)
from tickerlake.llm.store import Workspace

SCHEMA = "doc_id long, text string, lang string, source string, copies string, place int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_rows():
    """Prose of random syllables with copies, shared passages, nulls and odd texts."""
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("aeioustrnl", k=rng.randint(1, 7))) for _ in range(300)]
    prose = [rng.choices(vocabulary, k=rng.randint(5, 150)) for _ in range(40)]
    passage = rng.choices(vocabulary, k=30)
    texts = [" ".join(words) for words in prose]
    texts += [texts[1], texts[1].replace(" ", "\n "), texts[2].upper(), " ".join(prose[3][1:])]
    texts += [" ".join(words[:40] + passage + words[40:]) for words in prose[4:9]]
    for _ in range(12):  # near copies of one text, some nearer to each other than to it
        near = list(prose[10] + prose[11])
        for _ in range(rng.randint(0, 6)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    texts += [None, None, "", " \t\n", "one", "one two three", "ONE two three", "a " * 60,
              "x" * 50_000, " ".join(passage * 40), "éß \U0001f600   İ"]
    return [(i * 7 % 1000, text, rng.choice(["en", "fr", None]), rng.choice(["a", "b", None]),
             "other", i) for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_repeats_match_a_scan_of_all_windows(docs, rows, none):
    found, seen = by_id(repeats.remove_repeats(docs)), set()
    for doc_id, text, *_ in sorted(rows, key=lambda row: row[0]):
        words = WORD.findall(text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        kept = " ".join(word for word, lost in zip(words, gone) if not lost)
        assert found[doc_id][1:] == (len(words), sum(gone), kept)
    assert repeats.remove_repeats(none).count() == 0


@pytest.mark.parametrize("size", [4, 5])
def test_near_copies_match_all_pairs(docs, rows, none, size):
    sets, label = {}, {}
    for doc_id, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} \
            if words else set()
        label[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {doc: low if at == high else at for doc, at in label.items()}
    found = by_id(near_copies.near_copies(docs, size))
    assert {doc: tuple(row)[1:] for doc, row in found.items()} == {
        doc: (len(sets[doc]), label[doc], label[doc] == doc) for doc in sets}
    assert near_copies.near_copies(none, size).count() == 0
    stay = near_copies.without_near_copies(docs, size)
    assert stay.columns == docs.columns
    assert {row["doc_id"] for row in stay.collect()} == {d for d in sets if label[d] == d}


def test_exact_copies(spark, docs, rows, none):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    found = exact_copies.find_copies(docs)
    assert found.columns[:-1] == docs.columns
    marks = {row["doc_id"]: row[-1] for row in found.collect()}
    for text, ids in groups.items():
        for doc_id in ids:
            assert marks[doc_id] == (min(ids), len(ids), doc_id == min(ids),
                                     hashlib.sha256(text.encode()).hexdigest())
    assert exact_copies.without_copies(docs).count() == len(groups)
    assert exact_copies.find_copies(none).count() == 0


def test_overfull_buckets_split(spark):
    entries = spark.range(1000).selectExpr("xxhash64(id) as key")
    slots, depth = exact_copies.directory(entries, capacity=50)
    assert 5 <= depth <= 8
    sizes = (entries.withColumn("slot", exact_copies._slot(depth)).join(slots, "slot")
             .groupBy("bucket").count().collect())
    assert sum(row["count"] for row in sizes) == 1000
    assert max(row["count"] for row in sizes) <= 50


def test_exact_copies_match_sql(spark, sf001):
    assert_same_rows(exact_copies.corpus_exact_copies(spark, sf001),
                     duckdb_result(sf001, exact_copies.CORPUS_EXACT_COPIES_SQL))


def test_mixture_reaches_its_targets(spark, docs, none):
    cells = spark.createDataFrame(
        [("a", "en", 600.0), ("a", "fr", 100.0), ("b", "en", 100.0), ("b", "fr", 200.0)],
        "source string, lang string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.5), ("b", 0.5)], "source string, share double"),
               "lang": spark.createDataFrame([("en", 0.6), ("fr", 0.4)], "lang string, share double")}
    fitted = mixing.rake(cells, targets, Workspace(spark, "test"), keep_share=0.3)
    rows = cells.join(fitted, ["source", "lang"]).collect()
    for name, value, goal in (("source", "a", 150), ("source", "b", 150), ("lang", "en", 180),
                              ("lang", "fr", 120)):
        total = sum(r["tokens"] * r["chance"] for r in rows if r[name] == value)
        assert total == pytest.approx(goal, rel=0.05)
    mixed = by_id(mixing.mix(docs))
    assert len(mixed) == docs.count() and all(0 < row["chance"] <= 1 for row in mixed.values())
    kept = mixing.sampled(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {d for d, r in mixed.items() if r["sampled"]}
    assert mixing.mix(none).count() == 0 and mixing.sampled(none).count() == 0


def test_small_chances_reach_their_targets(spark):
    cells = spark.createDataFrame(
        [("a", "en", 600.0), ("a", "fr", 100.0), ("b", "en", 100.0), ("b", "fr", 200.0)],
        "source string, lang string, tokens double")
    targets = {"source": spark.createDataFrame([("a", 0.2), ("b", 0.8)], "source string, share double"),
               "lang": spark.createDataFrame([("en", 0.7), ("fr", 0.3)], "lang string, share double")}
    fitted = mixing.rake(cells, targets, Workspace(spark, "test"), keep_share=0.01)
    rows = cells.join(fitted, ["source", "lang"]).collect()
    for value, goal in (("a", 2), ("b", 8)):
        total = sum(r["tokens"] * r["chance"] for r in rows if r["source"] == value)
        assert total == pytest.approx(goal, rel=0.01)


def test_every_target_of_a_corpus_is_met(spark, sf001):
    """Also those of values with too few tokens for their share, which others make up for."""
    rows = mixing.corpus_mixture(spark, sf001).select(*mixing.DIMENSIONS, "tokens", "chance").collect()
    total = sum(r.tokens for r in rows)
    for name in mixing.DIMENSIONS:
        there, got = Counter(), Counter()
        for r in rows:
            there[r[name]] += r.tokens
            got[r[name]] += r.tokens * r.chance
        low, high = 0.0, 1e9  # the common scale of the shares, found by halving
        for _ in range(200):
            scale = (low + high) / 2
            goal = {v: min(n, scale * n ** mixing.TEMPER) for v, n in there.items()}
            low, high = (scale, high) if sum(goal.values()) < total * mixing.KEEP_SHARE else (low, scale)
        assert all(got[v] == pytest.approx(goal[v], rel=0.01) for v in goal), name


def test_topics_in_any_case_and_spelling(spark):
    # Made-up notices and addresses.
    texts = {"legal": ["MIT LICENSE", "under licence from", "Licenced to you", "COPYRIGHT 2020 | a | b |",
                       "ALL RIGHTS RESERVED", "Some Rights Reserved", "NO WARRANTY", "a@b.example license"],
             "contact": ["write to a@b.example", "j.@b.example", "+1 (555) 010-9999"],
             "tabular": ["| a | b |"], "general": ["licentious copyrights", "a @ b", "", None]}
    rows = [(text, name) for name, some in texts.items() for text in some]
    found = spark.createDataFrame(rows, "text string, name string")
    assert found.filter(mixing.topic(found["text"]) != found["name"]).collect() == []


def test_shards_are_even_and_whole(docs, rows, none):
    placed = shards.shard_by_bytes(docs.filter("length(text) < 9000 or text is null"), 4)
    assert placed.columns[:-1] == docs.columns
    places = [row[-1] for row in placed.collect()]
    sizes = Counter()
    for place in places:
        sizes[place["shard"]] += place["size"]
    assert set(sizes) == set(range(4))
    largest = max(place["size"] for place in places)
    assert max(sizes.values()) - min(sizes.values()) <= 2 * largest
    for shard in range(4):
        slots = sorted(p["slot"] for p in places if p["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert shards.shard_by_bytes(none, 4).count() == 0


def test_one_text_can_fill_several_shards(spark):
    same = spark.range(400).selectExpr("id as doc_id", "'the same text' as text")
    counts = shards.shard_by_bytes(same, 4).groupBy("place.shard").count().collect()
    assert sorted(row["count"] for row in counts) == [100, 100, 100, 100]


def test_packing_places_every_word_once_without_conflicts(docs, rows, none):
    source = {row[0]: row[3] for row in rows}
    pieces, sequences = {}, {}
    for row in packing.pack(docs, capacity=200).collect():
        pieces.setdefault(row["doc_id"], []).append((row["start"], row["length"]))
        sequences.setdefault(row["sequence"], []).append(row)
    for doc_id, text, *_ in rows:
        at = 0
        for start, length in sorted(pieces[doc_id]):
            assert start == at
            at += length
        assert at == len(WORD.findall(text or ""))
    for placed in sequences.values():
        assert len({source[row["doc_id"]] for row in placed}) == len(placed)
        at = 0
        for row in sorted(placed, key=lambda row: (row["at"], row["length"])):
            assert row["at"] == at
            at += row["length"]
        assert at <= 200
    assert packing.pack(none).count() == 0


def test_near_copies_are_packed_apart(spark, none):
    words = [f"word{i}" for i in range(100)]
    rows = [(None if i > 3 else i, " ".join(words[:-1] + [f"end{i}"]), f"s{i}") for i in range(6)]
    rows += [(10, "quite another text", "s10"), (11, "", "s11"), (12, None, "s12")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    placed = packing.pack(docs, shingle_words=5).collect()
    assert len(placed) == len(rows)
    assert len({row["sequence"] for row in placed if row["length"] == 100}) == 6
    assert packing.pack(none, shingle_words=5).count() == 0


def test_equal_rows_are_spread_over_batches(spark, monkeypatch):
    monkeypatch.setattr(packing, "BATCH_ROWS", 500)
    same = spark.range(4950).selectExpr("cast(null as long) as doc_id", "'same text' as text",
                                        "'a' as source")
    sizes = Counter(row["sequence"].split("-")[0] for row in packing.pack(same).collect())
    assert sum(sizes.values()) == 4950 and max(sizes.values()) <= 500


def test_best_fit_takes_the_tightest_room_without_conflict():
    # Rooms left after the first two: 4 and 2. The last fits the tighter one, but its
    # source is there already.
    placed = packing.pack_batch([8, 6, 2], ["a", "b", "a"], [1, 2, 3], capacity=10)
    assert [row[4] for row in placed] == [0, 1, 1]


def test_languages_of_held_out_documents(spark, sf001, docs, none):
    truth = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{sf001}/documents.parquet")
             .select("doc_id", "lang").collect()}
    held_out = [r for r in languages.corpus_languages(spark, sf001).collect() if r["held_out"]]
    right = sum(row["lang_pred"] == truth[row["doc_id"]] for row in held_out)
    assert right >= 0.97 * len(held_out) > 0
    profiles = languages.learn_profiles(docs)
    odd = by_id(languages.identify_languages(docs, profiles))
    assert all(0 <= row["score"] <= 1 for row in odd.values())
    assert {odd[i * 7]["lang_pred"] for i in range(61, 65)} == {"und"}  # null and empty texts
    assert languages.learn_profiles(none) == {}


def test_base_spans_match_plain_patterns():
    # Made-up addresses and numbers.
    texts = ["a.b@x.example.com, b@@c.de d@e f+g@h-i.co.uk@j.k", "1.2.3.4 1.2.3.256 1.2.3.4.5.6",
             "4111 1111 1111 1111 and 4111-1111-1111-1112", "+1 (555) 010-9999 ext +12 34",
             "éé x@y.zz \U0001f600 +44 20 7946 0000", "@" * 50 + "a" * 20_000, "1" * 20_000]
    for text in texts:
        expected = [(m.start(), "email", m.end()) for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text[:3000])]
        expected += [(m.start(), "ip", m.end()) for m in re.finditer(
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text[:3000])
            if max(map(int, m[0].split("."))) <= 255]
        found = [(a, kind, b) for kind, a, b in personal_data.base_spans(text)]
        assert sorted(s for s in found if s[1] in ("email", "ip")) == sorted(expected)
    assert personal_data.base_spans("1.2.3." + "0" * 5000) == [("ip", 0, 5006)]
    assert personal_data.base_spans("1.2.3.256" + "0" * 5000) == []
    assert personal_data.base_spans(texts[2]) == [("card", 0, 19)]
    assert personal_data.base_spans(texts[3]) == [("phone", 0, 17)]


def test_secrets_with_late_or_no_digits_are_proposed():
    # Made-up credentials.
    late, plain = "abcdefghij" * 5 + "12", "correcthorsebattery"
    for text, value in ((f'token = "{late}"', late), (f"password: {plain}", plain)):
        start = text.index(value)
        assert [s[:3] for s in personal_data.proposals(text, [])] == [
            ("secret", start, start + len(value))]
    assert personal_data.proposals("an internationalisation of words", []) == []


def test_weak_labels_add_secrets(spark, docs, none):
    # Made-up credentials.
    rng = random.Random(1)
    made_up = [(i, f'some words token = "{rng.getrandbits(160):040x}" more words')
               for i in range(30)] + [(100, "see A320-200neo-family2 for more")]
    spans = by_id(personal_data.find_personal_data(spark.createDataFrame(
        made_up, "doc_id long, text string")))
    assert all([tuple(s) for s in spans[i]["spans"]] == [("secret", 20, 60)] for i in range(30))
    assert spans[100]["spans"] == []
    assert personal_data.find_personal_data(docs).count() == docs.count()
    assert personal_data.find_personal_data(none).count() == 0


def test_line_rules_count_like_plain_python(spark, docs, rows, none):
    field = line_rules.train([])
    found = by_id(line_rules.judge_documents(docs, field))
    for doc_id, text, *_ in rows:
        words, lines, again = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            if WORD.search(line):
                again += line in lines
                lines.add(line)
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        marked = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1
                  for j in range(i, i + 5)}
        failed = len(words) < 10 or 100 * len(marked) > 20 * len(words)
        row = found[doc_id]
        assert row[1:6] == (len(words), sum(map(len, words)),
                            len(re.findall(r"[#*$%&|<>]", text or "")), again, len(marked))
        assert row["base_failed"] == failed and row["kept"] == (not failed)
    assert line_rules.good_documents(docs, field).columns == docs.columns
    assert line_rules.judge_documents(none, field).count() == 0


def test_viterbi_finds_the_best_of_all_labellings():
    rng = random.Random(2)
    for _ in range(50):
        scores = [rng.uniform(-2, 2) for _ in range(7)]
        pairs = [[rng.uniform(-1, 1) for _ in range(2)] for _ in range(2)]

        def total(labels):
            return (sum(s for s, label in zip(scores, labels) if label)
                    + sum(pairs[a][b] for a, b in zip(labels, labels[1:])))
        best = max(([bool(n >> i & 1) for i in range(7)] for n in range(128)), key=total)
        assert line_rules.decode(scores, pairs) == best


@pytest.mark.parametrize("job", [line_rules.corpus_line_rules, site_quality.corpus_site_quality])
def test_quality_agrees_with_labels(spark, sf001, job):
    labels = {r["doc_id"]: r["quality"] for r in
              spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    rows = [r for r in job(spark, sf001).collect() if r["doc_id"] in labels]
    right = sum(r["kept"] == (labels[r["doc_id"]] == 1) for r in rows)
    assert right >= 0.93 * len(rows) > 0


def test_small_sites_are_pulled_to_the_whole(spark, docs, none):
    weights = site_quality.fit(site_quality.text_features(
        pa.array(["a b c d", "x| y| z|"] * 5)),
        np.array([True, False] * 5))
    found = site_quality.site_quality(docs, docs["source"], docs["lang"], weights)
    assert found.count() == docs.count()
    assert found.filter("quality is null or quality < 0 or quality > 1").count() == 0
    assert site_quality.site_quality(none, none["source"], none["lang"], weights).count() == 0
