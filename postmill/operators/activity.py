"""Activity reports per community and day, and per thread.

Distinct counts are two combinable aggregations (first per author, then per
group) instead of one COUNT DISTINCT, whose second stage would send every
(group, author) pair of a hot community or megathread to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.config import BOT_MARKER
from postmill.functions.time import utc_date
from postmill.operators.records import current_captures


def counted_author(author: Column | str = "author") -> Column:
    """An author that counts as a person's name: not null and not '[deleted]'."""
    a = F.col(author) if isinstance(author, str) else author
    return a.isNotNull() & (a != "[deleted]")


def daily_post_activity(submissions: DataFrame) -> DataFrame:
    cur = current_captures(
        submissions.select("id", "subreddit", "author", "created_utc", "num_comments", "total_awards_received", "retrieved_utc"),
        columns=["subreddit", "author", "created_utc", "num_comments", "total_awards_received"],
    )
    rows = cur.select(
        F.lower("subreddit").alias("subreddit"),
        utc_date("created_utc").alias("day"),
        "author",
        F.coalesce(F.col("author").contains(BOT_MARKER), F.lit(False)).cast("long").alias("bot"),
        F.coalesce("num_comments", F.lit(0)).alias("nc"),
        F.coalesce("total_awards_received", F.lit(0)).alias("aw"),
    )
    per_author = rows.groupBy("subreddit", "day", "author").agg(
        F.count(F.lit(1)).alias("posts"), F.sum("bot").alias("bot"), F.sum("nc").alias("nc"), F.sum("aw").alias("aw")
    )
    out = per_author.groupBy("subreddit", "day").agg(
        F.sum("posts").alias("posts"),
        F.count(F.when(counted_author(), 1)).alias("authors"),
        F.sum("bot").alias("bot_posts"),
        F.sum("nc").alias("comments_reported"),
        F.sum("aw").alias("awards"),
    )
    return out.select("subreddit", "day", *[F.col(c).cast("long").alias(c) for c in ("posts", "authors", "bot_posts", "comments_reported", "awards")])


def daily_comment_activity(comments: DataFrame) -> DataFrame:
    """Per community and day: comments, distinct threads, distinct counted
    authors, removed comments and top-level replies, from current captures.

    One scan: each comment emits a thread row and an author row; the first
    aggregation is keyed by (community, day, kind, key), which spreads a hot
    day over many tasks, and the second counts keys per day.
    """
    cur = current_captures(
        comments.select("id", "link_id", "parent_id", "subreddit", "author", "body", "created_utc", "retrieved_utc"),
        columns=["link_id", "parent_id", "subreddit", "author", "body", "created_utc"],
    )
    removed = F.coalesce(F.col("body").isin("[deleted]", "[removed]"), F.lit(False)).cast("long")
    top = F.coalesce(F.col("parent_id").startswith("t3_"), F.lit(False)).cast("long")
    one, zero = F.lit(1).cast("long"), F.lit(0).cast("long")
    keyed = F.array(
        F.struct(F.lit("thread").alias("kind"), F.col("link_id").alias("key"), one.alias("n"), removed.alias("removed"), top.alias("top")),
        F.struct(F.lit("author").alias("kind"), F.when(counted_author(), F.col("author")).alias("key"), zero.alias("n"), zero.alias("removed"), zero.alias("top")),
    )
    rows = cur.select(
        F.lower("subreddit").alias("subreddit"), utc_date("created_utc").alias("day"), F.explode(keyed).alias("e")
    ).select("subreddit", "day", "e.*")
    per_key = rows.groupBy("subreddit", "day", "kind", "key").agg(
        F.sum("n").alias("n"), F.sum("removed").alias("removed"), F.sum("top").alias("top")
    )
    has_key = F.col("key").isNotNull()
    out = per_key.groupBy("subreddit", "day").agg(
        F.sum("n").alias("comments"),
        F.count(F.when((F.col("kind") == "thread") & has_key, 1)).alias("threads"),
        F.count(F.when((F.col("kind") == "author") & has_key, 1)).alias("authors"),
        F.sum("removed").alias("removed"),
        F.sum("top").alias("top_level"),
    )
    return out.select("subreddit", "day", *[F.col(c).cast("long").alias(c) for c in ("comments", "threads", "authors", "removed", "top_level")])


def comments_per_thread(comments: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per link_id: comments, first and last created_utc, distinct authors and
    the num_comments the post's current capture reports (null without post)."""
    cur = current_captures(
        comments.select("id", "link_id", "author", "created_utc", "retrieved_utc"),
        columns=["link_id", "author", "created_utc"],
    )
    per_author = cur.groupBy("link_id", "author").agg(
        F.count(F.lit(1)).alias("n"), F.min("created_utc").alias("lo"), F.max("created_utc").alias("hi")
    )
    threads = per_author.groupBy("link_id").agg(
        F.sum("n").cast("long").alias("comments"),
        F.min("lo").alias("first_utc"),
        F.max("hi").alias("last_utc"),
        F.count(F.when(counted_author(), 1)).cast("long").alias("authors"),
    )
    posts = current_captures(
        submissions.select("id", "num_comments", "retrieved_utc"), columns=["num_comments"]
    ).select(F.concat(F.lit("t3_"), "id").alias("link_id"), F.col("num_comments").alias("reported"))
    return threads.join(posts, "link_id", "left").select(
        "link_id", "comments", "first_utc", "last_utc", "authors", "reported"
    )


def approx_daily_authors(comments: DataFrame, relative_sd: float = 0.02) -> DataFrame:
    """Approximate distinct counted authors per community and day over every
    comment row. HyperLogLog++ sketches merge map-side, so a hot day costs
    one small sketch per task, never a list of its authors. A relative
    standard deviation of 2% keeps 95% of estimates within 5% (small counts
    are nearly exact) with a sketch small enough for compiled aggregation."""
    rows = comments.select(
        F.lower("subreddit").alias("subreddit"),
        utc_date("created_utc").alias("day"),
        F.when(counted_author(), F.col("author")).alias("author"),
    )
    return rows.groupBy("subreddit", "day").agg(
        F.approx_count_distinct("author", relative_sd).cast("long").alias("authors_est")
    )


# A cashtag: '$' then one to five letters and no further letter. Exchanges list no longer symbols.
CASHTAG = r"\$([A-Za-z]{1,5})(?![A-Za-z])"


def ticker_mentions_by_day(submissions: DataFrame) -> DataFrame:
    """Per community, UTC day and ticker: mentions of '$TICKER' cashtags in the
    current titles of posts by people (bots excluded), and the number of posts
    mentioning it. Tickers compare upper-cased; '$45.20' is no ticker."""
    cur = current_captures(
        submissions.select("id", "subreddit", "author", "title", "created_utc", "retrieved_utc"),
        columns=["subreddit", "author", "title", "created_utc"],
    )
    people = cur.filter(F.col("author").isNotNull() & ~F.col("author").contains(BOT_MARKER))
    tags = people.select(
        "id",
        F.lower("subreddit").alias("subreddit"),
        utc_date("created_utc").alias("day"),
        F.explode(F.regexp_extract_all(F.coalesce("title", F.lit("")), F.lit(CASHTAG), 1)).alias("ticker"),
    ).withColumn("ticker", F.upper("ticker"))
    per_post = tags.groupBy("subreddit", "day", "ticker", "id").agg(F.count(F.lit(1)).alias("n"))
    out = per_post.groupBy("subreddit", "day", "ticker").agg(
        F.sum("n").cast("long").alias("mentions"), F.count(F.lit(1)).cast("long").alias("posts")
    )
    return out
