"""Forum operators: post selection, comment trees and activity counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlake.functions.text import ascii_lower, ascii_lower_text
from tickerlake.functions.time import SECONDS_PER_DAY, utc_date


def snapshot_as_of(posts: DataFrame) -> float:
    """End of the UTC day of the newest landed post, in epoch seconds.

    Used as the "now" of a look-back when the caller gives none: a daily job
    run just after midnight following the last landed post.  One aggregate
    row reaches the driver.
    """
    newest = posts.agg(F.max("created_utc").alias("m")).first().m
    if newest is None:
        return 0.0
    return float((math.floor(newest / SECONDS_PER_DAY) + 1) * SECONDS_PER_DAY)


def forum_key(col: str = "forum"):
    """Forum name compared ignoring ASCII case ('Stocks' is 'stocks')."""
    return ascii_lower(F.col(col))


def recent_posts(posts: DataFrame, forum: str | None, as_of: float,
                 days: float = 30) -> DataFrame:
    """Posts created at or after ``as_of - days`` (no upper bound).

    With ``forum`` set, only posts of that forum (ASCII case ignored).  A post
    fetched several times appears once.  The time bound compares the raw
    column with a literal, so it reaches the Parquet scan.
    """
    since = float(as_of) - float(days) * SECONDS_PER_DAY
    cond = F.col("created_utc") >= F.lit(since)
    if forum is not None:
        cond = cond & (forum_key() == F.lit(ascii_lower_text(forum)))
    return posts.where(cond)


def post_forums(posts: DataFrame) -> DataFrame:
    """Distinct ``(post_id, forum)`` with the forum lower-cased (ASCII)."""
    return posts.select("post_id", forum_key().alias("forum")).distinct()


def comments_of_posts(comments: DataFrame, post_ids: DataFrame) -> DataFrame:
    """Comments whose thread is among ``post_ids`` (a left semi join).

    Adaptive execution broadcasts the post side when it is small at run time
    and splits a hot thread into several tasks otherwise.
    """
    return comments.join(post_ids.select("post_id"), "post_id", "left_semi")


def forum_activity_daily(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Comments, distinct commenters and active threads per forum and UTC day."""
    rows = (comments.where(F.col("kind") == F.lit("comment"))
            .select("comment_id", "post_id", "author",
                    utc_date("created_utc").alias("date"))
            .distinct())
    joined = rows.join(post_forums(posts), "post_id", "left")
    return (joined.groupBy("forum", "date")
            .agg(F.count(F.lit(1)).alias("comments"),
                 F.count_distinct("author").alias("commenters"),
                 F.count_distinct("post_id").alias("threads")))


def comment_thread_depth(comments: DataFrame) -> DataFrame:
    """Depth and top-level ancestor of every comment in its reply tree.

    A comment without ``parent_id`` has depth 1 and is its own root.  The tree
    is resolved by pointer jumping: every unresolved comment points at an
    ancestor ``hops`` levels up, and each round it adopts its ancestor's
    pointer (doubling the jump) or, when that ancestor is resolved, its root
    and depth.  A chain of length L resolves in about log2(L) rounds, each a
    distributed join; no tree is ever gathered in one task.  A chain that
    reaches a missing comment, or loops (its jump outgrows the number of
    comments), gets null depth and root.  Each round's pending comments are
    checkpointed to the session's checkpoint folder to cut the lineage;
    resolved ones are not rewritten.
    """
    from tickerlake.session import checkpoint_root
    checkpoint_root(comments.sparkSession)
    nodes = comments.select("comment_id", "post_id", "parent_id").distinct()
    top = F.col("parent_id").isNull()
    state = nodes.select(
        "comment_id", "post_id",
        F.col("parent_id").alias("ptr"),
        F.lit(1).cast("long").alias("hops"),
        F.when(top, F.col("comment_id")).alias("root"),
        F.when(top, F.lit(1).cast("long")).alias("depth"),
        top.alias("done")).checkpoint()
    total = state.count()
    # Resolved comments are written once, by the round that resolves them;
    # only the still pending ones are rewritten by later rounds.
    resolved_parts = [state.where(F.col("done"))]
    pending = state.where(~F.col("done"))
    while pending.limit(1).count() > 0:
        known = resolved_parts[0]
        for part in resolved_parts[1:]:
            known = known.unionByName(part)
        target = known.unionByName(pending).select(
            F.col("comment_id").alias("t_id"), F.col("ptr").alias("t_ptr"),
            F.col("hops").alias("t_hops"), F.col("root").alias("t_root"),
            F.col("depth").alias("t_depth"), F.col("done").alias("t_done"))
        j = pending.join(target, F.col("ptr") == F.col("t_id"), "left")
        missing = F.col("t_id").isNull()
        resolved = ~missing & F.col("t_done")
        hops = F.col("hops") + F.col("t_hops")
        looping = ~missing & ~F.col("t_done") & (hops > F.lit(total))
        advanced = j.select(
            "comment_id", "post_id",
            F.when(missing | resolved | looping, F.lit(None).cast("long"))
            .otherwise(F.col("t_ptr")).alias("ptr"),
            F.when(missing | resolved | looping, F.col("hops")).otherwise(hops).alias("hops"),
            F.when(resolved, F.col("t_root")).alias("root"),
            F.when(resolved, F.col("t_depth") + F.col("hops")).alias("depth"),
            (missing | resolved | looping).alias("done")).checkpoint()
        resolved_parts.append(advanced.where(F.col("done")))
        pending = advanced.where(~F.col("done"))
    state = resolved_parts[0]
    for part in resolved_parts[1:]:
        state = state.unionByName(part)
    return state.select("comment_id", "post_id", F.col("depth").cast("int").alias("depth"),
                        F.col("root").alias("root_comment_id"))
