"""Plain-Python versions of the forum jobs, written straight from their rules.

They load the small test tables into Python lists and loop, so they are slow
but obviously right; the Spark jobs must agree with them.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict

import pyarrow.parquet as pq
import regex

WORD = r"[\p{L}\p{N}_]"


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(data_dir, f"{name}.parquet")).to_pylist()


class Forum:
    def __init__(self, data_dir: str):
        self.tickers = sorted(load(data_dir, "tickers"), key=lambda r: r["ord"])
        self.lexicon = {r["token"]: r["valence"] for r in load(data_dir, "lexicon")}
        self.posts = load(data_dir, "forum_posts")
        self.comments = load(data_dir, "forum_comments")
        syms = "|".join(regex.escape(t["ticker"]) for t in self.tickers)
        names = "|".join(regex.escape(t["company"]) for t in self.tickers)
        self.sym_re = regex.compile(rf"(?<!{WORD})(?:{syms})(?!{WORD})")
        self.name_re = regex.compile(rf"(?<!{WORD})(?:{names})(?!{WORD})", regex.IGNORECASE)
        self.name_to_ticker = {}
        for t in self.tickers:
            self.name_to_ticker.setdefault(t["company"].lower(), t["ticker"])
        self.ord = {t["ticker"]: t["ord"] for t in self.tickers}
        newest = max(p["created_utc"] for p in self.posts)
        self.default_as_of = (math.floor(newest / 86400) + 1) * 86400.0

    def real_comments(self) -> dict[int, dict]:
        out = {}
        for c in self.comments:
            if c["kind"] == "comment" and c["body"] is not None:
                out[c["comment_id"]] = c
        return out

    def mentions(self, body: str) -> dict[str, int]:
        counts: dict[str, int] = defaultdict(int)
        for m in self.sym_re.findall(body):
            counts[m] += 1
        for m in self.name_re.findall(body):
            t = self.name_to_ticker.get(m.lower())
            if t is not None:
                counts[t] += 1
        return dict(counts)

    def score(self, body: str) -> float:
        lowered = "".join(chr(ord(ch) + 32) if "A" <= ch <= "Z" else ch for ch in body)
        s = 0.0
        for tok in regex.findall(r"[a-z]+", lowered):
            s += self.lexicon.get(tok, 0.0)
        x = s / math.sqrt(s * s + 15)
        return round(x * 10000) / 10000 + 0.0

    @staticmethod
    def utc_day(t: float) -> dt.date:
        return dt.datetime.fromtimestamp(t, tz=dt.timezone.utc).date()

    def selected_posts(self, forum: str | None, as_of: float, days: float) -> dict[int, str]:
        start = as_of - days * 86400
        out = {}
        for p in self.posts:
            f = p["forum"].translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ",
                                                   "abcdefghijklmnopqrstuvwxyz"))
            if p["created_utc"] >= start and (forum is None or f == forum.lower()):
                out[p["post_id"]] = f
        return out

    def daily_sentiment(self, key_fn, forum="stocks", as_of=None, days=30):
        as_of = self.default_as_of if as_of is None else as_of
        posts = self.selected_posts(forum, as_of, days)
        groups = defaultdict(lambda: [0.0, 0, 0])
        for c in self.real_comments().values():
            if c["post_id"] not in posts:
                continue
            m = self.mentions(c["body"])
            if not m:
                continue
            sc = self.score(c["body"])
            for stock, n in m.items():
                g = groups[key_fn(c, posts[c["post_id"]]) + (stock,)]
                g[0] += sc * n
                g[1] += n
                g[2] += 1
        return {k: (v[0] / v[1], v[2], v[1]) for k, v in groups.items()}
