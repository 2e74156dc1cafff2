"""Warehouse loads and exports: reruns change nothing; ingest replaces its key."""

import uuid


from postmill.config import Window
from postmill.operators.text import Lexicon
from postmill.plans import ingest, load
from postmill.sources import lake, tables
from postmill.sources.archive import read_table

WEEK = Window.week("2022-03-06")


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def database(spark, scratch):
    name = f"loads_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, name, f"{scratch}/wh")
    return name


def test_posts_load_is_idempotent(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    table = f"{database(spark, scratch)}.posts"
    subs = read_table(spark, root, "submissions")
    load.load_posts_window(spark, table, subs, "tickertalk", WEEK)
    once = rows(spark.table(table))
    load.load_posts_window(spark, table, subs, "tickertalk", WEEK)
    assert rows(spark.table(table)) == once and once


def test_refresh_twice_equals_once(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    table = f"{database(spark, scratch)}.wordcount"
    subs = read_table(spark, root, "submissions")
    lex = Lexicon(read_table(spark, root, "lemmas"), read_table(spark, root, "stopwords"))
    load.append_wordcount(spark, table, read_table(spark, root, "wordcount_loaded"))
    load.refresh_wordcount_window(spark, table, subs, lex, "tickertalk", WEEK)
    once = rows(spark.table(table))
    load.refresh_wordcount_window(spark, table, subs, lex, "tickertalk", WEEK)
    assert rows(spark.table(table)) == once


def test_ingest_rerun_replaces_its_window_only(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    subs = read_table(spark, root, "submissions")
    path = f"{scratch}/lake"
    first = rows(ingest.ingest_window(spark, subs, path, "tickertalk", "submission", WEEK))
    other = Window.week("2022-03-13")
    ingest.ingest_window(spark, subs, path, "tickertalk", "submission", other)
    again = rows(ingest.ingest_window(spark, subs, path, "tickertalk", "submission", WEEK))
    assert again == first
    assert lake.read_lake(spark, path, "submission").select("window_start").distinct().count() == 2


def test_empty_window_lands_schema(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    subs = read_table(spark, root, "submissions")
    out = ingest.ingest_window(spark, subs, f"{scratch}/lake", "tickertalk", "submission", Window.week("2021-01-03"))
    assert out.count() == 0
    assert out.columns == [
        "subreddit", "mode", "window_start", "id", "title", "author", "created_utc", "num_comments", "total_awards_received"
    ]


def test_publish_week_refuses_partial_weeks(spark, data_dir, scratch):
    import pytest

    subs = read_table(spark, f"{data_dir}/odd", "submissions")
    with pytest.raises(ValueError):
        ingest.publish_week(subs, f"{scratch}/lake", "tickertalk", "submission", Window.of_dates("2022-03-07", "2022-03-14"))
