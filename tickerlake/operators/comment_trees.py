"""Nested comment threads, as the forum delivers them, as one row per comment.

A document is a JSON object: a top-level comment with its fields and the list of its
``replies``, each with replies of its own.  How deep they go is known only once the
document is read, and Spark's JSON functions need a fixed schema or give up at a thousand
levels.  So each document is walked where it lies, without a shuffle and in time
proportional to its length.
"""

from __future__ import annotations

import json
import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMMENT_ROW = ("comment_id long, post_id long, parent_id long, depth int, created_utc double, "
               "author string, body string")

_FIELDS = {"comment_id": pa.int64(), "post_id": pa.int64(), "parent_id": pa.int64(),
           "depth": pa.int32(), "created_utc": pa.float64(), "author": pa.string(),
           "body": pa.string()}
_BATCH_ROWS = 1000
_TOKEN = re.compile(r'[ \t\r\n]*([][{},:]|"(?:[^"\\]|\\.)*"|[^][{},:"\s]+)[ \t\r\n]*', re.DOTALL)


def deep_json(text: str):
    """The value of a JSON text, nested to any depth."""
    outer, at = [], 0            # open containers, each with the key it waits for a value of
    holder, key, value = None, None, None
    state = "value"
    while at < len(text) or state != "end":
        token = _TOKEN.match(text, at)
        if token is None or state == "end":
            raise ValueError(f"no JSON at character {at}")
        at, mark = token.end(), token[1]
        if state in ("value", "first") and mark in ("{", "["):
            outer.append((holder, key))
            holder, state = ({}, "key or end") if mark == "{" else ([], "first")
            continue
        closing = {"}": dict, "]": list}.get(mark)
        if closing and state in ("first", "key or end", "next") and type(holder) is closing:
            value, (holder, key) = holder, outer.pop()
        elif state in ("value", "first") and mark not in "]},:":
            value = json.loads(mark)
        elif state in ("key", "key or end") and mark[0] == '"':
            key, state = json.loads(mark), "colon"
            continue
        elif (state, mark) in (("colon", ":"), ("next", ",")):
            state = "value" if mark == ":" or type(holder) is list else "key"
            continue
        else:
            raise ValueError(f"unexpected {mark[:20]} before character {at}")
        if type(holder) is dict:
            holder[key] = value
        elif type(holder) is list:
            holder.append(value)
        state = "next" if holder is not None else "end"
    return value


def comments_of(document: str) -> list[dict]:
    """Comments of a thread document with their ``depth``, placeholders included."""
    try:
        top = json.loads(document)
    except RecursionError:
        top = deep_json(document)
    found, open_ = [], [(top, 1)]
    while open_:
        comment, depth = open_.pop()
        open_ += [(reply, depth + 1) for reply in comment.pop("replies", None) or ()]
        found.append(comment | {"depth": depth})
    return found


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(list(_FIELDS.items()))
    found = []                   # of several documents, as most hold few comments
    for batch in batches:
        for document in batch.column(0):
            if document.is_valid:
                found += [c for c in comments_of(document.as_py()) if c.get("kind") == "comment"]
            if len(found) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(found, schema)
                found = []
    if found:
        yield pa.RecordBatch.from_pylist(found, schema)


def flatten_comment_trees(documents: DataFrame, column: str = "value") -> DataFrame:
    """One row per comment of the thread documents, at any depth.

    Top-level comments have depth 1.  "Load more" placeholders give no row, but count as
    a level for the replies below them.  Null documents are passed over; a document that
    is no JSON fails the job, as its comments would be lost.
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])  # workers need not have it
    return documents.select(F.col(column)).mapInArrow(_walk, COMMENT_ROW)
