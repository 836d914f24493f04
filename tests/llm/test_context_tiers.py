"""Packing into several context sizes: an exact round trip of all token ids."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tickerlake.llm import context_tiers as tiers


@pytest.fixture(scope="module")
def model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


# Made-up texts with every kind of white space, marks at word ends and odd letters.
TEXTS = [None, "", " \t\n", "It's 12 o'clock,\x0bisn't it?\x0c  Yes!", "a b c\u0085d",
         "x́ ́y İstanbul ΣΣ", "<|endoftext|>end <|startoftext|>",
         "WE'LL (see) #Über-ÇA! --a--b 3.5% *** ÿ×Ø= x\u00adº", "\x1cq\x1fr", "a\x01b \x01 c",
         "word " * 3000, "z" * 30_000, *("some words of text " * n for n in range(1, 60)),
         *["again and again"] * 50]


def test_ids_equal_those_of_whole_texts(model):
    texts = [text or "" for text in TEXTS]
    want = Tokenizer.from_str(model).encode_batch(texts, add_special_tokens=False)
    got = tiers.Encoder(model)([text.encode() for text in texts])
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [it.ids for it in want]


@pytest.mark.parametrize("lot", [50, 1 << 22])
def test_sequences_hold_every_id_once_without_padding(spark, model, lot):
    rows = [(i, text, "x") for i, text in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, window string").repartition(3)
    pieces = tiers.pack_tokens(docs, model, lot_tokens=lot).collect()
    found, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        found[p.doc_id].append((p.start, p.doc_tokens, ids))
        sequences[p.sequence_id].append((p.offset, p.length, p.window, p.step))
    plain = Tokenizer.from_str(model)
    for i, text, _ in rows:
        want = plain.encode(text or "", add_special_tokens=False).ids + [tiers.END_ID]
        at = 0
        for start, tokens, ids in sorted(found[i]):
            assert start == at and tokens == len(want) and ids == want[at:at + len(ids)]
            at += len(ids)
        assert at == len(want)
    for parts in sequences.values():
        at = 0
        for offset, length, window, _ in sorted(parts):
            assert offset == at
            at += length
        assert at == window <= 2048 and window & (window - 1) == 0


def test_gaps_are_filled_from_shorter_tiers():
    windows = tiers.pack_lot([1500, 548, 300, 212, 5000])
    assert (2048, [(0, 0, 1500), (1, 0, 548)]) in windows
    assert [size for size, _ in windows].count(2048) >= 3
    assert sum(size for size, _ in windows) == 1500 + 548 + 300 + 212 + 5000
    assert tiers.pack_lot([]) == []


def test_step_groups_have_equal_tokens_and_like_work():
    rng = np.random.default_rng(2)
    windows = tiers.pack_lot(rng.integers(1, 2500, 3000).tolist())
    tokens, work = defaultdict(int), defaultdict(int)
    for (size, parts), group in zip(windows, tiers.step_groups(windows, 16_384)):
        tokens[size, group] += size
        work[size, group] += sum(length ** 2 for _, _, length in parts)
    full = [key for key, n in tokens.items() if key[0] == 2048 and n == 16_384]
    assert len(full) > 50 and max(tokens.values()) <= 16_384
    values = [work[key] for key in full]
    assert max(values) < 1.5 * min(values)


def test_no_documents(spark, model):
    assert tiers.pack_tokens(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
