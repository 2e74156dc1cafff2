"""What posts are about and who comes back: engagement per term, related words, author retention.

All reports work on kept posts (one per community, week and exact title) or on
distinct (author, week) pairs, so repeated captures change nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmill.config import MIN_DOC_FREQ
from postmill.functions.time import week_start_of_epoch
from postmill.operators.records import exclude_bots

GROUP = ("subreddit", "window_start")


def term_engagement(posts: DataFrame, min_posts: int = MIN_DOC_FREQ) -> DataFrame:
    """Per community, week and term in at least ``min_posts`` posts: these posts, their
    comments and awards, and ``lift``, their comments per post over those of all posts
    there (null if nobody commented). Needs ``terms``, ``num_comments`` and
    ``total_awards_received``; nulls count as 0."""
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    posts = posts.select(*GROUP, "terms", count("num_comments"), count("total_awards_received"))
    usual = posts.groupBy(*GROUP).agg((F.sum("num_comments") / F.count(F.lit(1))).alias("_usual"))
    each = posts.withColumn("word", F.explode(F.array_distinct("terms"))).groupBy(*GROUP, "word").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("num_comments").alias("comments"), F.sum("total_awards_received").alias("awards")
    )
    lift = F.when(F.col("_usual") > 0, F.col("comments") / F.col("posts") / F.col("_usual"))
    joined = each.filter(F.col("posts") >= min_posts).join(usual, list(GROUP))
    return joined.select(*GROUP, "word", "posts", "comments", "awards", lift.alias("lift"))


def related_words(posts: DataFrame, words: str, key: str = "id", min_posts: int = MIN_DOC_FREQ) -> DataFrame:
    """Pairs of words that at least ``min_posts`` posts of a community and week share, with
    ``posts`` and ``lift``: how much more often they come together than by chance.

    A pair can't be more frequent than its words, so rare words are dropped before
    pairs are made; the long tail never forms any.
    """
    group = list(GROUP)
    each = posts.select(*group, key, F.explode(F.array_distinct(words)).alias("word"))
    counts = each.groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_posts)
    often = each.join(counts.select(*group, "word"), [*group, "word"], "left_semi")
    # A post has a title's worth of words.
    titles = often.groupBy(*group, key).agg(F.array_sort(F.collect_list("word")).alias("_w"))
    later = lambda i: F.slice("_w", i + 2, F.size("_w"))
    pairs = F.flatten(F.transform("_w", lambda a, i: F.transform(later(i), lambda b: F.struct(a.alias("word_a"), b.alias("word_b")))))
    both = titles.select(*group, F.explode(pairs).alias("p")).groupBy(*group, "p.word_a", "p.word_b").agg(F.count(F.lit(1)).alias("posts"))
    both = both.filter(F.col("posts") >= min_posts)
    for side in ("word_a", "word_b"):
        both = both.join(counts.select(*group, F.col("word").alias(side), F.col("n").alias(f"_{side}")), [*group, side])
    total = posts.groupBy(*group).agg(F.count(F.lit(1)).alias("_all"))
    lift = F.col("posts").cast("double") * F.col("_all") / (F.col("_word_a").cast("double") * F.col("_word_b"))
    return both.join(total, group).select(*group, "word_a", "word_b", "posts", lift.alias("lift"))


def author_retention(records: Sequence[DataFrame], deleted: str = "[deleted]") -> DataFrame:
    """Per community and week, the authors first seen then who are active again some weeks later.

    ``authors`` were active ``weeks_later`` weeks after ``first_week``; ``share`` is
    their part of all authors first seen in that week. Deleted accounts and bots
    are no authors. An author's weeks are few, so they meet in one row.
    """
    active = None
    for rows in records:
        own = exclude_bots(rows).filter(F.col("author") != deleted).select(
            F.lower("subreddit").alias("subreddit"), "author", week_start_of_epoch("created_utc").alias("week")
        )
        active = own if active is None else active.unionByName(own)
    weeks = active.groupBy("subreddit", "author").agg(F.collect_set("week").alias("weeks"))
    later = weeks.select("subreddit", F.array_min("weeks").alias("first_week"), F.explode("weeks").alias("week"))
    later = later.withColumn("weeks_later", (F.datediff("week", "first_week") / 7).cast("int"))
    counts = later.groupBy("subreddit", "first_week", "weeks_later").agg(F.count(F.lit(1)).alias("authors"))
    # Everyone is active in their first week, so its row has the number of all.
    all_of = F.max(F.when(F.col("weeks_later") == 0, F.col("authors"))).over(Window.partitionBy("subreddit", "first_week"))
    return counts.select("subreddit", "first_week", "weeks_later", "authors", (F.col("authors") / all_of).alias("share"))
