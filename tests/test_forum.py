"""Forum jobs against plain-Python versions of their rules."""

import math
from collections import defaultdict

import pytest

from tests.brute import Forum
from tickerlake.plans import forum as jobs


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def case(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, Forum(data_dir)


def _close(a, b, tol=1e-9):
    return math.isclose(a, b, rel_tol=tol, abs_tol=tol)


def test_comment_mentions(spark, case):
    data_dir, ref = case
    got = {(r.comment_id, r.stock): (r.mentions, r.comment_date)
           for r in jobs.comment_mentions(spark, data_dir).collect()}
    want = {}
    for cid, c in ref.real_comments().items():
        for stock, n in ref.mentions(c["body"]).items():
            want[(cid, stock)] = (n, ref.utc_day(c["created_utc"]))
    assert got == want


def test_comment_sentiment_scores(spark, case):
    data_dir, ref = case
    rows = jobs.comment_sentiment_scores(spark, data_dir).collect()
    got = {r.comment_id: r.score for r in rows}
    assert len(got) == len(rows)
    want = {cid: ref.score(c["body"]) for cid, c in ref.real_comments().items()}
    assert got.keys() == want.keys()
    for k in want:
        assert _close(got[k], want[k], 1e-12), (k, got[k], want[k])
        assert abs(got[k]) < 1


def _compare_sentiment(got_rows, want, key_cols):
    got = {tuple(getattr(r, k) for k in key_cols): (r.average_sentiment, r.comment_count)
           for r in got_rows}
    assert got.keys() == want.keys()
    for k, (avg, n, _) in want.items():
        assert got[k][1] == n, k
        assert _close(got[k][0], avg), (k, got[k], avg)


def test_daily_stock_sentiment(spark, case):
    data_dir, ref = case
    want = ref.daily_sentiment(lambda c, f: (ref.utc_day(c["created_utc"]),))
    _compare_sentiment(jobs.daily_stock_sentiment(spark, data_dir).collect(), want,
                       ["date", "stock"])


def test_daily_stock_sentiment_long_lookback(spark, case):
    data_dir, ref = case
    as_of = ref.default_as_of
    want = ref.daily_sentiment(lambda c, f: (ref.utc_day(c["created_utc"]),),
                               as_of=as_of, days=400)
    _compare_sentiment(jobs.daily_stock_sentiment(spark, data_dir, as_of=as_of,
                                                  days=400).collect(), want, ["date", "stock"])


def test_daily_stock_sentiment_by_forum(spark, case):
    data_dir, ref = case
    want = ref.daily_sentiment(lambda c, f: (f, ref.utc_day(c["created_utc"])), forum=None)
    _compare_sentiment(jobs.daily_stock_sentiment_by_forum(spark, data_dir).collect(), want,
                       ["forum", "date", "stock"])


def test_weekly_stock_sentiment(spark, case):
    data_dir, ref = case

    def week(c, f):
        d = ref.utc_day(c["created_utc"])
        return (d - __import__("datetime").timedelta(days=d.weekday()),)
    want = ref.daily_sentiment(week)
    _compare_sentiment(jobs.weekly_stock_sentiment(spark, data_dir).collect(), want,
                       ["week_start", "stock"])


def test_thread_stock_sentiment(spark, case):
    data_dir, ref = case
    want = ref.daily_sentiment(lambda c, f: (c["post_id"],))
    rows = jobs.thread_stock_sentiment(spark, data_dir).collect()
    _compare_sentiment(rows, want, ["post_id", "stock"])
    for r in rows:
        assert r.mentions == want[(r.post_id, r.stock)][2]
        assert r.first_comment_utc <= r.last_comment_utc


def _mention_rows(ref):
    for cid, c in ref.real_comments().items():
        m = ref.mentions(c["body"])
        if m:
            yield cid, c, m


def test_daily_mention_counts(spark, case):
    data_dir, ref = case
    want = defaultdict(lambda: [0, 0])
    for _, c, m in _mention_rows(ref):
        for s, n in m.items():
            g = want[(ref.utc_day(c["created_utc"]), s)]
            g[0] += 1
            g[1] += n
    got = {(r.date, r.stock): [r.comment_count, r.mention_count]
           for r in jobs.daily_mention_counts(spark, data_dir).collect()}
    assert got == dict(want)


def test_mention_cooccurrence(spark, case):
    data_dir, ref = case
    want = defaultdict(int)
    for _, c, m in _mention_rows(ref):
        stocks = sorted(m, key=lambda s: ref.ord[s])
        for i, a in enumerate(stocks):
            for b in stocks[i + 1:]:
                want[(ref.utc_day(c["created_utc"]), a, b)] += 1
    got = {(r.date, r.stock_a, r.stock_b): r.comments
           for r in jobs.mention_cooccurrence(spark, data_dir).collect()}
    assert got == dict(want)


def test_top_mentioned_stocks_monthly(spark, case):
    data_dir, ref = case
    counts = defaultdict(int)
    for _, c, m in _mention_rows(ref):
        d = ref.utc_day(c["created_utc"])
        for s in m:
            counts[(d.year, d.month, s)] += 1
    by_month = defaultdict(list)
    for (y, mo, s), n in counts.items():
        by_month[(y, mo)].append((-n, ref.ord[s], s, n))
    want = {}
    for (y, mo), lst in by_month.items():
        for rank, (_, _, s, n) in enumerate(sorted(lst)[:5], start=1):
            want[(y, mo, rank)] = (s, n)
    got = {(r.year, r.month, r.rank): (r.stock, r.comment_count)
           for r in jobs.top_mentioned_stocks_monthly(spark, data_dir).collect()}
    assert got == want


def test_distinct_commenters_within_error(spark, case):
    data_dir, ref = case
    exact = defaultdict(set)
    counts = defaultdict(int)
    for _, c, m in _mention_rows(ref):
        for s in m:
            key = (ref.utc_day(c["created_utc"]), s)
            counts[key] += 1
            if c["author"] is not None:
                exact[key].add(c["author"])
    rows = jobs.distinct_commenters_per_stock_day(spark, data_dir).collect()
    assert {(r.date, r.stock) for r in rows} == set(counts)
    rel = []
    for r in rows:
        key = (r.date, r.stock)
        assert r.comment_count == counts[key]
        true = len(exact[key])
        assert abs(r.approx_authors - true) <= max(1, 0.1 * true), (key, r, true)
        if true:
            rel.append(abs(r.approx_authors - true) / true)
    assert sum(rel) / max(1, len(rel)) <= 0.03


def test_sentiment_score_quantiles_within_rank_error(spark, case):
    data_dir, ref = case
    scores = defaultdict(list)
    for _, c, m in _mention_rows(ref):
        sc = ref.score(c["body"])
        for s in m:
            scores[s].append(sc)
    rows = jobs.sentiment_score_quantiles(spark, data_dir).collect()
    assert {r.stock for r in rows} == set(scores)
    for r in rows:
        vals = sorted(scores[r.stock])
        n = len(vals)
        assert r.comments == n
        slack = math.ceil(0.01 * n)
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if math.isclose(x, v, abs_tol=1e-12)]
            assert ranks, (r.stock, q, v)
            assert min(abs(k - target) for k in ranks) <= slack, (r.stock, q, v)


def test_lookback_excluded_mentions(spark, case):
    data_dir, ref = case
    start = ref.default_as_of - 30 * 86400
    old = {p["post_id"] for p in ref.posts
           if p["created_utc"] < start and p["forum"].lower() == "stocks"}
    want = defaultdict(lambda: [0, 0])
    for _, c, m in _mention_rows(ref):
        if c["post_id"] in old and c["created_utc"] >= start:
            for s, n in m.items():
                g = want[(ref.utc_day(c["created_utc"]), s)]
                g[0] += 1
                g[1] += n
    got = {(r.date, r.stock): [r.comments, r.mentions]
           for r in jobs.lookback_excluded_mentions(spark, data_dir).collect()}
    assert got == dict(want)


def test_comment_thread_depth(spark, case):
    data_dir, ref = case
    parent = {}
    post = {}
    for c in ref.comments:
        parent[c["comment_id"]] = c["parent_id"]
        post[c["comment_id"]] = c["post_id"]
    want = {}
    for cid in parent:
        seen, cur, depth = set(), cid, 1
        root = None
        while True:
            if cur in seen:
                depth = None
                break
            seen.add(cur)
            p = parent[cur]
            if p is None:
                root = cur
                break
            if p not in parent:
                depth = None
                break
            cur, depth = p, depth + 1
        want[cid] = (post[cid], depth, root if depth is not None else None)
    got = {r.comment_id: (r.post_id, r.depth, r.root_comment_id)
           for r in jobs.comment_thread_depth(spark, data_dir).collect()}
    assert got == want


def test_comment_thread_depth_cycles_and_orphans(spark):
    # Made-up reply tree: a chain, a two-comment loop, a self-loop and an orphan.
    from tickerlake.operators.forum import comment_thread_depth
    rows = [(1, 9, None), (2, 9, 1), (3, 9, 2), (4, 9, 3), (5, 9, 4),
            (10, 9, 11), (11, 9, 10), (12, 9, 12), (20, 9, 999), (21, 9, 20),
            (3, 9, 2)]
    df = spark.createDataFrame(rows, "comment_id bigint, post_id bigint, parent_id bigint")
    got = {r.comment_id: (r.depth, r.root_comment_id)
           for r in comment_thread_depth(df).collect()}
    assert got == {1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (4, 1), 5: (5, 1),
                   10: (None, None), 11: (None, None), 12: (None, None),
                   20: (None, None), 21: (None, None)}


def test_sentiment_lead_correlation(spark, case):
    data_dir, ref = case
    from tickerlake.plans import prices
    daily = {(r.date, r.stock): r.average_sentiment
             for r in jobs.daily_stock_sentiment(spark, data_dir).collect()}
    quotes = defaultdict(list)
    for r in prices.daily_price_changes(spark, data_dir).collect():
        quotes[r.ticker].append((r.date, r.change_percent))
    pairs = defaultdict(list)
    for (d, s), avg in daily.items():
        later = sorted(q for q in quotes.get(s, []) if q[0] > d)
        if later:
            pairs[s].append((avg, later[0][1]))
    got = {r.stock: (r.pairs, r.correlation)
           for r in jobs.sentiment_lead_correlation(spark, data_dir).collect()}
    assert set(got) == set(pairs)
    for s, ps in pairs.items():
        n, corr = got[s]
        assert n == len(ps)
        xs, ys = [p[0] for p in ps], [p[1] for p in ps]
        if n < 3 or len(set(xs)) == 1 or len(set(ys)) == 1:
            assert corr is None
        else:
            mx, my = sum(xs) / n, sum(ys) / n
            sxy = sum((x - mx) * (y - my) for x, y in ps)
            sxx = sum((x - mx) ** 2 for x in xs)
            syy = sum((y - my) ** 2 for y in ys)
            assert _close(corr, sxy / math.sqrt(sxx * syy), 1e-6)


def test_sentiment_vs_price_change(spark, case):
    data_dir, ref = case
    from tickerlake.plans import prices
    daily = {(r.date, r.stock): (r.average_sentiment, r.comment_count)
             for r in jobs.daily_stock_sentiment(spark, data_dir).collect()}
    quotes = {(r.date, r.ticker): (r.current_price, r.change_percent)
              for r in prices.daily_price_changes(spark, data_dir).collect()}
    want = {k: daily[k] + quotes[k] for k in daily.keys() & quotes.keys()}
    got = {(r.date, r.ticker): (r.average_sentiment, r.comment_count, r.current_price,
                                r.change_percent)
           for r in jobs.sentiment_vs_price_change(spark, data_dir).collect()}
    assert got == want
