"""Feed windows: the control table of backfills and each window's parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.config import epoch_of_day
from postmill.functions.time import epoch_of_date, epoch_to_day_string, utc_date


def feed_window_list(feeds: DataFrame) -> DataFrame:
    """One row per feed and weekly window: start_date, then every 7 days while
    the start is before end_date; empty windows included."""
    starts = F.when(
        F.col("start_date") < F.col("end_date"),
        F.sequence("start_date", F.date_sub("end_date", 1), F.expr("INTERVAL 7 DAYS")),
    ).otherwise(F.array().cast("array<date>"))
    return feeds.select(
        "feed_id", "subreddit", "mode", "start_date", "end_date", F.explode(starts).alias("window_start")
    ).withColumn("window_end", F.date_add("window_start", 7))


def feed_span(feeds: DataFrame) -> Column:
    """Whether ``created_utc`` lies between the first and last second of any feed: two
    constants, taken from the feeds table, that reach the records' scan."""
    first, last = feeds.filter("start_date < end_date").agg(F.min("start_date"), F.max("end_date")).first()
    if first is None:
        return F.lit(False)
    # The last week may go on after the feed's end.
    return F.col("created_utc").between(epoch_of_day(first), epoch_of_day(last) + 6 * 86400 - 1)


def in_feed_weeks(records: DataFrame, feeds: DataFrame, mode: str) -> DataFrame:
    """Records of the communities and days that feeds of ``mode`` cover, with ``feed_id``,
    ``feed_subreddit`` (as the feed spells it) and ``window_start``.

    Each record meets its community's feeds only; the week follows from the number
    of days since the feed's start. Feeds are a small table, which Spark broadcasts
    by its size.
    """
    own = feeds.filter((F.col("mode") == mode) & (F.col("start_date") < F.col("end_date")))
    weeks = F.ceil(F.datediff("end_date", "start_date") / 7).cast("int")
    own_weeks = own.select(
        "feed_id", F.col("subreddit").alias("feed_subreddit"), F.lower("subreddit").alias("_feed_key"),
        F.col("start_date").alias("_first"), F.date_add("start_date", weeks * 7).alias("_end"),
    )
    day = utc_date("created_utc")
    inside = (F.lower("subreddit") == F.col("_feed_key")) & (day >= F.col("_first")) & (day < F.col("_end"))
    tagged = records.filter(feed_span(own)).join(own_weeks, inside)
    week = F.floor(F.datediff(day, "_first") / 7).cast("int")
    return tagged.withColumn("window_start", F.date_add("_first", week * 7)).drop("_feed_key", "_first", "_end")


def window_labels(feeds: DataFrame) -> DataFrame:
    """Per feed window: last day, bounds in Unix seconds and lake key."""
    start = epoch_of_date("window_start")
    return feed_window_list(feeds).select(
        "feed_id",
        "window_start",
        F.date_add("window_start", 6).alias("window_last_day"),
        start.alias("start_utc"),
        epoch_of_date("window_end").alias("end_utc"),
        F.concat_ws("/", F.lower("subreddit"), "mode", epoch_to_day_string(start)).alias("lake_key"),
    )


def feed_windows(feeds: DataFrame, submissions: DataFrame, comments: DataFrame) -> DataFrame:
    """Every feed window with its number of distinct record ids."""
    w = feed_window_list(feeds)

    def counts(records: DataFrame, mode: str) -> DataFrame:
        tagged = in_feed_weeks(records.select("id", "subreddit", "created_utc"), feeds, mode)
        return tagged.groupBy("feed_id", "window_start", "id").count().groupBy("feed_id", "window_start").agg(F.count(F.lit(1)).alias("records"))

    n = counts(submissions, "submission").unionByName(counts(comments, "comment"))
    out = w.join(n, ["feed_id", "window_start"], "left")
    return out.select(
        "feed_id", "subreddit", "mode", "window_start", "window_end",
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
    )
