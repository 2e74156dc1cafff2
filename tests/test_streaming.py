"""Streams over hand-made file drops: each id once across restarts, late data
handled by the watermark, recounted weeks equal to a batch run."""

import datetime as dt
import uuid


from postmill.config import SUBMISSIONS_SCHEMA
from postmill.operators.text import Lexicon
from postmill.plans import wordcount
from postmill.streaming import ingest, watermark
from postmill.streaming import wordcount as stream_wc

D0 = 1646524800  # Sunday 2022-03-06 00:00 UTC
DAY = 86400


def sub(i, created, retrieved, title="stock market news", author="u", community="tt"):
    return (i, community, author, title, "", created, retrieved, 1, 1, 0, None)


def drop(spark, folder, rows):
    spark.createDataFrame(rows, SUBMISSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_ingest_lands_each_id_once_across_restarts(spark, scratch):
    arrivals, lake_root, ckpt = f"{scratch}/in", f"{scratch}/lake", f"{scratch}/ckpt"
    cols = ingest.SUBMISSION_LAKE_COLUMNS

    def run():
        ingest.start_ingest(ingest.arriving_files(spark, arrivals, SUBMISSIONS_SCHEMA), lake_root, ckpt, cols).awaitTermination()

    # made up for the test: captures of four posts, re-captured and copied
    drop(spark, arrivals, [sub("a", D0 + 1, D0 + 10, "first"), sub("b", D0 + 2, D0 + 20), sub("a", D0 + 1, D0 + 10, "first")])
    drop(spark, arrivals, [sub("a", D0 + 1, D0 + 99, "moved"), sub("c", D0 + 3, D0 + 30)])
    run()
    drop(spark, arrivals, [sub("b", D0 + 2, D0 + 999, "later"), sub("d", D0 - 30 * DAY, D0 + 40, "late first capture")])
    run()
    run()
    got = sorted((r.id, r.title, r.window_start) for r in ingest.read_landed(spark, lake_root, SUBMISSIONS_SCHEMA, cols).collect())
    assert got == [
        ("a", "first", dt.date(2022, 3, 6)),
        ("b", "stock market news", dt.date(2022, 3, 6)),
        ("c", "stock market news", dt.date(2022, 3, 6)),
        ("d", "late first capture", dt.date(2022, 1, 30)),
    ]


def test_watermark_closes_days_and_drops_late_captures(spark, scratch):
    arrivals, out, ckpt = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt"

    def run():
        counts = watermark.daily_post_counts(ingest.arriving_files(spark, arrivals, SUBMISSIONS_SCHEMA), "1 day")
        watermark.start_append(counts, out, ckpt).awaitTermination()

    # made up for the test: two posts on day 0, then time moves four days on
    drop(spark, arrivals, [sub("a", D0 + 10, D0 + 11), sub("b", D0 + 20, D0 + 21)])
    run()
    drop(spark, arrivals, [sub("c", D0 + 4 * DAY, D0 + 4 * DAY + 1)])
    run()
    drop(spark, arrivals, [sub("late", D0 + 30, D0 + 5 * DAY), sub("e", D0 + 6 * DAY, D0 + 6 * DAY + 1)])
    run()
    drop(spark, arrivals, [sub("f", D0 + 9 * DAY, D0 + 9 * DAY + 1)])
    run()
    got = {(r.day, r.posts) for r in spark.read.parquet(out).collect()}
    assert (dt.date(2022, 3, 6), 2) in got
    assert (dt.date(2022, 3, 10), 1) in got
    assert all(p == 2 for d, p in got if d == dt.date(2022, 3, 6))


def test_recounted_weeks_equal_a_batch_backfill(spark, scratch):
    arrivals, captures, ckpt = f"{scratch}/in", f"{scratch}/cap", f"{scratch}/ckpt"
    db = f"s_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/wh'")
    table = f"{db}.counts"
    feeds = spark.createDataFrame(
        [(1, "tt", "submission", dt.date(2022, 3, 6), dt.date(2022, 3, 20))],
        "feed_id long, subreddit string, mode string, start_date date, end_date date",
    )
    lex = Lexicon(spark.createDataFrame([("stocks", "stock")], "form string, lemma string"), None)
    # made up for the test: titles over two weeks, with a late re-capture
    first = [sub(f"p{i}", D0 + i * 3600, D0 + i * 3600 + 5, f"stocks up {i}") for i in range(6)]
    second = [sub(f"q{i}", D0 + 7 * DAY + i, D0 + 7 * DAY + 9, f"market stocks up {i}") for i in range(4)]
    recapture = [sub("p0", D0, D0 + 9 * DAY, "quiet day", author="AutoModerator")]

    def run():
        stream_wc.start_wordcount_stream(
            ingest.arriving_files(spark, arrivals, SUBMISSIONS_SCHEMA), captures, ckpt, feeds, lex, table
        ).awaitTermination()

    drop(spark, arrivals, first)
    run()
    drop(spark, arrivals, second)
    drop(spark, arrivals, recapture)
    run()
    everything = spark.createDataFrame(first + second + recapture, SUBMISSIONS_SCHEMA)
    expect = sorted(map(tuple, wordcount.backfill_wordcount(everything, feeds, lex).collect()))
    got = sorted(map(tuple, spark.table(table).select("subreddit", "window_start", "word", "wordcount", "submission_date").collect()))
    assert got == expect and got
