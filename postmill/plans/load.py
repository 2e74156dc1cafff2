"""Warehouse loads: posts, comments and term tables, one window at a time.

Each load writes its batch to new files, checks it against the window, points the
batch's days to the files and drops the window's other days, so a rerun changes
nothing and a failed step never leaves counts appended on top of old ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import COMMENT, SUBMISSION, Window, date_column
from postmill.functions.time import utc_date
from postmill.operators.records import current_captures, project_comments_table, project_warehouse
from postmill.operators.text import Lexicon
from postmill.operators.windows import feed_span
from postmill.plans.ingest import window_batch
from postmill.plans.wordcount import wordcount_by_date
from postmill.session import materialize
from postmill.sources import tables
from postmill.sources.layout import cluster_for_write

POSTS_DDL = "id STRING, title STRING, author STRING, num_comments BIGINT, total_awards_received BIGINT, submission_date DATE"
POSTS_DDL_COLUMNS = ("id", "title", "author", "num_comments", "total_awards_received", "submission_date")
COMMENTS_DDL = "id STRING, author STRING, body STRING, total_awards_received BIGINT, comment_date DATE"


def wordcount_ddl(mode: str) -> str:
    return f"word STRING, wordcount BIGINT, {date_column(mode)} DATE"


def load_posts_window(
    spark: SparkSession, table: str, submissions: DataFrame, community: str, window: Window
) -> None:
    """Replace the window's days of the posts table with its current submissions."""
    tables.create_partitioned_table(spark, table, POSTS_DDL, "submission_date")
    batch = project_warehouse(window_batch(submissions, community, SUBMISSION, window))
    tables.replace_window(spark, table, batch, "submission_date", window)


def load_comments_window(
    spark: SparkSession, table: str, comments: DataFrame, community: str, window: Window
) -> None:
    """Replace the window's days of the comments table with its current comments."""
    tables.create_partitioned_table(spark, table, COMMENTS_DDL, "comment_date")
    batch = project_comments_table(window_batch(comments, community, COMMENT, window))
    tables.replace_window(spark, table, batch, "comment_date", window)


def refresh_wordcount_window(
    spark: SparkSession,
    table: str,
    records: DataFrame,
    lexicon: Lexicon,
    community: str,
    window: Window,
    mode: str = SUBMISSION,
) -> None:
    """Recompute a window's daily term counts and replace them in the term table."""
    day = date_column(mode)
    tables.create_partitioned_table(spark, table, wordcount_ddl(mode), day)
    counts = wordcount_by_date(records, lexicon, community, window, mode)
    tables.replace_window(spark, table, counts, day, window)


def append_wordcount(spark: SparkSession, table: str, counts: DataFrame, mode: str = SUBMISSION) -> None:
    """Append counts to the term table by position, creating it if absent."""
    day = date_column(mode)
    tables.create_partitioned_table(spark, table, wordcount_ddl(mode), day)
    tables.append(spark, table, counts.select("word", F.col("wordcount").cast("long"), day))


def load_posts_batch(spark: SparkSession, table: str, batch: DataFrame, window: Window) -> None:
    """Replace a window (any number of weeks) of a posts table with ``batch``.

    Weeks never share a day, so loading a range at once equals loading its
    weeks one by one, in any order or repeatedly.
    """
    tables.create_partitioned_table(spark, table, POSTS_DDL, "submission_date")
    tables.replace_window(spark, table, batch, "submission_date", window)


def erase_deleted_posts(spark: SparkSession, table: str, submissions: DataFrame) -> DataFrame:
    """Remove every row of posts whose current capture says that the author deleted them.

    Only days that lose a row are rewritten. Returns these days with the number of
    rows ``erased``. Posts that the archive lacks stay; running again changes nothing.
    """
    cur = current_captures(submissions.select("id", "author", "retrieved_utc"), columns=["author"])
    gone = materialize(cur.filter(F.col("author") == "[deleted]").select("id"))
    rows = spark.table(table)
    report = materialize(rows.join(gone, "id", "left_semi").groupBy("submission_date").agg(F.count(F.lit(1)).alias("erased")))
    days = [r.submission_date for r in report.collect()]  # one row per day
    if days:
        left = rows.filter(F.col("submission_date").isin(days)).join(gone, "id", "left_anti")
        tables.replace_partitions(spark, table, left, ["submission_date"], [(d,) for d in days])
    return report


def feed_post_batches(submissions: DataFrame, feeds: DataFrame, stage: str) -> DataFrame:
    """Posts-table rows of every feed over its whole range, from one scan.

    Records join their feed by community (feeds are a small table) and range;
    the current capture is taken per (feed, id). The result is written once,
    partitioned by feed, and returned read back.
    """
    f = feeds.select("feed_id", F.lower("subreddit").alias("_key"), "start_date", "end_date")
    r = submissions.select(
        "id", F.lower("subreddit").alias("_key"), "title", "author", "created_utc", "num_comments",
        "total_awards_received", "retrieved_utc",
    )
    start, end = F.unix_date("start_date").cast("long") * 86400, F.unix_date("end_date").cast("long") * 86400
    tagged = r.filter(feed_span(feeds)).join(f, (r["_key"] == f["_key"]) & (r["created_utc"] >= start) & (r["created_utc"] < end))
    cur = current_captures(
        tagged.select("feed_id", "id", "title", "author", "created_utc", "num_comments", "total_awards_received", "retrieved_utc"),
        columns=["title", "author", "created_utc", "num_comments", "total_awards_received"],
        key=["feed_id", "id"],
    )
    batch = cur.select(
        "feed_id", "id", "title", "author", "num_comments", "total_awards_received",
        utc_date("created_utc").alias("submission_date"),
    )
    cluster_for_write(batch, ["feed_id"], ["submission_date", "id"]).write.partitionBy("feed_id").mode(
        "overwrite"
    ).parquet(stage)
    return batch.sparkSession.read.schema(
        "id STRING, title STRING, author STRING, num_comments BIGINT, total_awards_received BIGINT, "
        "submission_date DATE, feed_id BIGINT"
    ).parquet(stage)
