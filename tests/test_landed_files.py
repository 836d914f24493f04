"""Loading landed price files and nested comment threads."""

import datetime as dt
import json
import os

import pyarrow as pa
import pytest

from tickerlake.operators.comment_trees import _walk, comments_of, deep_json, flatten_comment_trees
from tickerlake.sources.bar_files import bar_rejects, load_bar_files, load_report, loaded_bars

GOOD = ['{"ticker": "QRVX ", "date": "2024-01-02", "seq": 1, "open": 1, "close": 2.5, "volume": 7}',
        ' {"seq": 2, "extra": {"a": [1]}} ', "{}", '{"close": null, "volume": 5}']
# Lines broken on purpose, each in one way.
BROKEN = ["", "null", "[]", '{"seq": 3', '{"seq": 4} {"seq": 5}', '{"close": "n/a"}',
          '{"close": "1.5"}', '{"close": "NaN"}', '{"seq": 1.5}', '{"volume": "7"}', '{"ticker": 7}',
          '{"ticker": {"a": 1}}', '{"date": "2024-02-30"}', '{"date": "02/01/2024"}', "seq,close"]


def _land(folder, day, lines):
    os.makedirs(f"{folder}/day={day}")
    with open(f"{folder}/day={day}/bars.txt", "w", encoding="utf-8") as f:
        f.write("".join(line + "\n" for line in lines))


def test_broken_json_lines_are_set_aside(spark, scratch_dir):
    _land(f"{scratch_dir}/in", "2024-01-02", GOOD + BROKEN)
    _land(f"{scratch_dir}/in", "2024-01-03", BROKEN[:4] * 2)
    load_bar_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    bars, rejects = loaded_bars(spark, f"{scratch_dir}/out"), bar_rejects(spark, f"{scratch_dir}/out")
    day, next_day = dt.date(2024, 1, 2), dt.date(2024, 1, 3)
    assert sorted((r.line, r.day) for r in rejects.collect()) == sorted(
        [(line, day) for line in BROKEN] + [(line, next_day) for line in BROKEN[:4] * 2])
    rows = {r.seq: r for r in bars.filter("seq is not null").collect()}
    assert bars.count() == len(GOOD) and set(rows) == {1, 2}
    first = rows[1]
    assert (first.ticker, first.date, first.open, first.close, first.volume, first.day) == \
        ("QRVX ", day, 1.0, 2.5, 7, day)
    assert sorted(tuple(r) for r in load_report(bars, rejects).collect()) == [
        (day, len(GOOD + BROKEN), len(GOOD), len(BROKEN), 12), (next_day, 8, 0, 8, None)]


def test_broken_csv_lines_are_set_aside(spark, scratch_dir):
    header = "ticker,date,seq,open,high,low,close,volume"
    good = [" A,2024-01-02,1,1.0,,,2.5,7", "B-B,2024-01-02,2,,,,,"]
    broken = ["A,2024-01-02,3,x,,,,", "A,2024-01-02", "A,2024-13-02,4,,,,,", "A,2024-01-02,1.5,,,,,"]
    _land(f"{scratch_dir}/in", "2024-01-02", [header, *good, *broken])
    load_bar_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/out", fmt="csv")
    assert sorted((r.ticker, r.seq, r.close) for r in loaded_bars(spark, f"{scratch_dir}/out").collect()) \
        == [(" A", 1, 2.5), ("B-B", 2, None)]
    assert sorted(r.line for r in bar_rejects(spark, f"{scratch_dir}/out").collect()) == sorted(broken)


def _comment(i, parent, replies, kind="comment", body="made-up text"):
    return {"comment_id": i, "post_id": 1, "parent_id": parent, "kind": kind, "created_utc": 1.0,
            "author": None, "body": body, "replies": replies}


def test_threads_of_any_depth(spark):
    small = _comment(1, None, [_comment(2, 1, [_comment(3, 2, [], body="")], kind="more", body=None),
                               _comment(4, 1, None, body='é "\n\t\\ {"comment_id": 9}')])
    levels = 30_000
    deep = "".join(json.dumps(_comment(10 + i, 9 + i if i else None, []))[:-2] for i in range(levels))
    documents = spark.createDataFrame(
        [(json.dumps(small),), (None,), (deep + "]}" * levels,), ('{"kind": "more"}',)], "value string")
    rows = {r.comment_id: r for r in flatten_comment_trees(documents).collect()}
    assert len(rows) == levels + 3
    assert [(rows[i].depth, rows[i].parent_id, rows[i].body) for i in (1, 3, 4)] == [
        (1, None, "made-up text"), (3, 2, ""), (2, 1, 'é "\n\t\\ {"comment_id": 9}')]
    assert rows[9 + levels].depth == levels


def test_short_threads_leave_together():
    documents = [json.dumps(_comment(i, None, [_comment(-i, i, [])])) for i in range(1, 1201)]
    batches = [pa.RecordBatch.from_pydict({"value": documents[at:at + 400]}) for at in (0, 400, 800)]
    found = list(_walk(iter(batches)))
    assert len(found) <= 3
    assert sorted(i for batch in found for i in batch["comment_id"].to_pylist()) == [
        i for i in range(-1200, 1201) if i]


@pytest.mark.parametrize("text", ['{"a": 1', '{"a" 1}', "[1,]", "[1 2]", '{"a": 1}}', "", "{,}", "[nul]"])
def test_broken_documents_are_refused(text):
    for read in (deep_json, comments_of):
        with pytest.raises(ValueError):
            read(text)
