"""Audits of loaded tables against the archive, and late-data detection."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import Window as Ordered
from pyspark.sql import functions as F

from postmill.functions.time import epoch_of_date, utc_date, week_start_of_epoch
from postmill.config import Window
from postmill.operators.records import community_is, current_captures, in_window

WEEK_SECONDS = 7 * 86400


def posts_table_reconcile(posts_table: DataFrame, submissions: DataFrame, community: str) -> DataFrame:
    """Per id in the posts table or the source: in_table, table and source
    num_comments and a status: extra, missing, duplicate, stale or ok.

    The source is the community's current captures on the table's days. The
    set of days is one row per calendar day, so the planner can broadcast it.
    """
    days = posts_table.select(F.col("submission_date").alias("_day")).distinct()
    # The table's first and last day bound the source scan (two values), so
    # the archive is read only over the table's span.
    first, last = posts_table.agg(F.min("submission_date"), F.max("submission_date")).first()
    if first is None:
        first = last = dt.date(1970, 1, 1)
    span = Window.of_dates(first, last + dt.timedelta(days=1))
    source = current_captures(
        submissions.filter(in_window(span)).filter(community_is(community)).select(
            "id", "created_utc", "num_comments", "retrieved_utc"
        ),
        columns=["created_utc", "num_comments"],
    ).withColumn("_day", utc_date("created_utc"))
    source = source.join(F.broadcast(days), "_day", "left_semi").select(
        "id", F.col("num_comments").alias("source_num_comments"), F.lit(True).alias("_in_source")
    )
    table = posts_table.groupBy("id").agg(
        F.count(F.lit(1)).alias("in_table"), F.max("num_comments").alias("table_num_comments")
    )
    both = table.join(source, "id", "full_outer")
    in_table = F.coalesce("in_table", F.lit(0)).cast("long")
    status = (
        F.when(F.col("_in_source").isNull(), "extra")
        .when(in_table == 0, "missing")
        .when(in_table > 1, "duplicate")
        .when(~F.col("table_num_comments").eqNullSafe(F.col("source_num_comments")), "stale")
        .otherwise("ok")
    )
    return both.select("id", in_table.alias("in_table"), "table_num_comments", "source_num_comments", status.alias("status"))


def wordcount_duplicates(wordcounts: DataFrame, day_col: str = "submission_date") -> DataFrame:
    """Days where the same word was written more than once."""
    g = wordcounts.groupBy("word", day_col).agg(
        F.count(F.lit(1)).alias("copies"), F.min("wordcount").alias("min_count"), F.max("wordcount").alias("max_count")
    )
    return g.filter(F.col("copies") > 1).select("word", day_col, F.col("copies").cast("long").alias("copies"), "min_count", "max_count")


def windows_to_rerun(records: DataFrame, grace_seconds: int = 86400) -> DataFrame:
    """Weeks touched by captures retrieved at least ``grace_seconds`` after the
    week's end: late rows, their distinct ids and the latest retrieval."""
    ws = week_start_of_epoch("created_utc")
    end = (F.unix_date(F.date_add(ws, 7)).cast("long")) * F.lit(86400)
    late = records.select(
        F.lower("subreddit").alias("subreddit"), ws.alias("window_start"), "id", "retrieved_utc", end.alias("_end")
    ).filter(F.col("retrieved_utc") >= F.col("_end") + grace_seconds)
    per_id = late.groupBy("subreddit", "window_start", "id").agg(
        F.count(F.lit(1)).alias("n"), F.max("retrieved_utc").alias("r")
    )
    out = per_id.groupBy("subreddit", "window_start").agg(
        F.sum("n").cast("long").alias("late_rows"),
        F.count(F.lit(1)).cast("long").alias("ids"),
        F.max("r").alias("max_retrieved_utc"),
    )
    return out


def landing_quality(classified: DataFrame) -> DataFrame:
    """Per landed community, mode and week: lines by status, repeated ids, records outside
    the week and the longest time without any record.

    ``classified`` are lines with status and fields. Times are reduced to distinct
    seconds first, of which a week has a fixed number, so no window is too large
    to be put in order.
    """
    window = ["subreddit", "mode", "window_start"]
    lines = classified.withColumn("subreddit", F.lower("community"))
    start = epoch_of_date("window_start")
    inside = F.coalesce((F.col("created_utc") >= start) & (F.col("created_utc") < start + WEEK_SECONDS), F.lit(False))
    ok = F.col("status") == "ok"
    counts = lines.groupBy(*window).agg(
        F.count(F.lit(1)).alias("lines"),
        *[F.count_if(F.col("status") == s).alias(s) for s in ("malformed", "missing_key", "ok")],
        F.count_if(ok & ~inside).alias("outside"),
    )
    ids = lines.filter(ok & F.col("id").isNotNull()).groupBy(*window, "id").agg((F.count(F.lit(1)) - 1).alias("again"))
    repeats = ids.groupBy(*window).agg(F.sum("again").alias("repeated"))
    seconds = lines.filter(ok & inside).select(*window, "created_utc").distinct()
    before = F.lag("created_utc").over(Ordered.partitionBy(*window).orderBy("created_utc"))
    gaps = seconds.withColumn("gap", F.col("created_utc") - F.coalesce(before, start)).groupBy(*window).agg(
        F.max("gap").alias("gap"), F.max("created_utc").alias("last")
    )
    out = counts
    for part in (repeats, gaps):  # null-safe: a path may lack a date
        same = [out[c].eqNullSafe(part[c]) for c in window]
        out = out.join(part, same, "left").select(*[out[c] for c in out.columns], *[part[c] for c in part.columns if c not in window])
    longest = F.coalesce(F.greatest("gap", start + WEEK_SECONDS - F.col("last")), F.lit(WEEK_SECONDS))
    return out.select(
        *window, "lines", "malformed", "missing_key", "ok", F.coalesce("repeated", F.lit(0)).alias("repeated"), "outside", longest.cast("long").alias("longest_gap")
    )
