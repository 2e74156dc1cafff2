"""The command line runs each window job and reruns change nothing."""

import datetime as dt
import os
import uuid

from postmill.__main__ import run
from postmill.config import Window
from postmill.sources import lake, tables


def test_commands(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    db = f"cli_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{scratch}/wh")
    week = ["--subreddit", "tickertalk", "--week", "2022-03-06"]
    run(["ingest", "--input", root, "--lake", f"{scratch}/lake", "--mode", "submission", *week], spark)
    assert lake.read_lake(spark, f"{scratch}/lake", "submission").count() > 0
    for _ in range(2):
        run(["load", "--input", root, "--table", f"{db}.posts", *week], spark)
        run(["load", "--input", root, "--table", f"{db}.comments", "--mode", "comment", *week], spark)
        run(["wordcount", "--input", root, "--table", f"{db}.wordcount", *week], spark)
    posts = spark.table(f"{db}.posts").count()
    counts = sorted(map(tuple, spark.table(f"{db}.wordcount").collect()))
    run(["load", "--input", root, "--table", f"{db}.posts", *week], spark)
    assert spark.table(f"{db}.posts").count() == posts and posts > 0
    assert spark.table(f"{db}.comments").count() > 0
    assert sorted(map(tuple, spark.table(f"{db}.wordcount").collect())) == counts
    run(["backfill", "--input", root, "--output", f"{scratch}/bf"], spark)
    assert spark.read.parquet(f"{scratch}/bf").count() > 0


def test_feed_commands(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    db = f"cli_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{scratch}/wh")
    run(["catch-up", "--input", root, "--database", db, "--folder", f"{scratch}/landed", "--join-dictionaries"], spark)
    names = {t.name for t in spark.catalog.listTables(db)}
    assert {"optionsdesk_submission_all", "optionsdesk_comment_wordcount"} <= names
    run(["replay", "--input", root, "--lake", f"{scratch}/replayed"], spark)
    assert spark.read.parquet(f"{scratch}/replayed/records").count() > 0
    run(["export", "--input", root, "--store", f"{scratch}/out", "--format", "csv", "--option", "header=true"], spark)
    assert os.path.exists(f"{scratch}/out/tickertalk_submission_wordcount")


def test_a_backfill_clears_emptied_days(spark, scratch):
    start = dt.date(2022, 3, 6)
    feeds = [(1, "talk", "submission", start, start + dt.timedelta(7))]
    spark.createDataFrame(feeds, "feed_id long, subreddit string, mode string, start_date date, end_date date").write.parquet(f"{scratch}/in/feeds.parquet")
    for name, columns in (("lemmas", "form string, lemma string"), ("stopwords", "word string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/in/{name}.parquet")
    for day in (1, 2):
        rows = [(f"a{i}", "talk", "someone", f"moon {'x' * i}", Window.week(start).start + day * 86400, 9) for i in range(3)]
        posts = spark.createDataFrame(rows, "id string, subreddit string, author string, title string, created_utc long, retrieved_utc long")
        posts.write.mode("overwrite").parquet(f"{scratch}/in/submissions.parquet")
        run(["backfill", "--input", f"{scratch}/in", "--output", f"{scratch}/out"], spark)
        got = spark.read.schema("word string, submission_date date").parquet(f"{scratch}/out").collect()
        assert [tuple(r) for r in got] == [("moon", start + dt.timedelta(day))]
