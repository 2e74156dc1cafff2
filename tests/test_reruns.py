"""Reruns and overlapping loads leave exactly the rows they should."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from postmill.config import Window
from postmill.operators import activity, pages
from postmill.plans import ingest
from postmill.session import run_suffix
from postmill.sources import lake, tables

NIGHT = dt.date(2022, 3, 6)


def test_overlapping_window_loads_keep_every_other_day(spark, scratch):
    db = f"overlap_{run_suffix()}"
    tables.create_database(spark, db, scratch)
    table = f"{db}.posts"
    tables.create_partitioned_table(spark, table, "id STRING, day DATE", "day")
    day = lambda i: NIGHT + dt.timedelta(days=i)
    rows = lambda name, days: spark.createDataFrame([(f"{name}{i}", day(i)) for i in days], "id string, day date")
    tables.append(spark, table, rows("old", range(21)))

    def load(week: int) -> None:
        start = day(7 * week)
        tables.replace_window(spark, table, rows("new", range(7 * week, 7 * week + 6)), "day", Window.of_dates(start, start + dt.timedelta(days=7)))

    with ThreadPoolExecutor(2) as pool:
        list(pool.map(load, [0, 1]))
    got = {r.id for r in spark.table(table).collect()}
    assert got == {f"new{i}" for i in [*range(6), *range(7, 13)]} | {f"old{i}" for i in range(14, 21)}


def test_republishing_an_emptied_week_clears_it(spark, scratch):
    week = Window.week(NIGHT.isoformat())
    row = ("a", "tickertalk", "someone", "a title", "", week.start + 5, week.start + 9, 1, 1, None, None)
    subs = spark.createDataFrame([row], "id string, subreddit string, author string, title string, selftext string, created_utc long, retrieved_utc long, num_comments long, score long, total_awards_received long, link_flair_text string")
    ingest.publish_week(subs, scratch + "/lake", "tickertalk", "submission", week)
    assert lake.read_lake(spark, scratch + "/lake", "submission").count() == 1
    ingest.publish_week(subs.limit(0), scratch + "/lake", "tickertalk", "submission", week)
    assert lake.read_lake(spark, scratch + "/lake", "submission").count() == 0


def test_republishing_everything_clears_a_week_that_a_post_left(spark, scratch):
    week = Window.week(NIGHT.isoformat())
    schema = "id string, subreddit string, author string, title string, created_utc long, retrieved_utc long, num_comments long, total_awards_received long"
    for moved in (0, 7):
        subs = spark.createDataFrame([("a", "talk", "someone", "t", week.start + moved * 86400, moved, 1, 1)], schema)
        ingest.publish_records(subs, scratch + "/lake", "submission")
        got = lake.read_lake(spark, scratch + "/lake", "submission").collect()
        assert [r.window_start for r in got] == [NIGHT + dt.timedelta(days=moved)]


PAGE = "page_id long, run_id long, subreddit string, mode string, after_utc long, before_utc long, page int, status int, body string"


def _page(spark, *bodies):
    rows = [(i, 1, "tickertalk", "submission", 0, 1000, i, 200, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, PAGE)


def test_response_bodies_with_unusual_values(spark):
    bodies = _page(spark, '{"data":[{"id":"a","created_utc":5.0,"title":"t"}]}', '{"data":[1,2]}', "{'data':[]}", '{"data":[{"created_utc":2000}]}')
    got = {(r.page_id, r.usable) for r in pages.parse_pages(bodies).collect()}
    assert got == {(0, True), (1, True), (2, False), (3, True)}
    assert [r.created_utc for r in pages.unwrap_pages(bodies).filter("id = 'a'").collect()] == [5]
    assert pages.run_report(bodies).first().outside_window == 0


def test_landing_again_clears_emptied_keys(spark, scratch):
    ingest.land_pages(spark, _page(spark, '{"data":[{"id":"a","created_utc":5,"title":"t"}]}'), scratch + "/out")
    back, _ = ingest.land_pages(spark, _page(spark, '{"data":[]}'), scratch + "/out")
    assert back.count() == 0


def test_adjacent_cashtags_count_apart(spark):
    row = ("a", "tickertalk", "someone", "$AAPL$MSFT $TOOLONG", 5, 9)
    subs = spark.createDataFrame([row], "id string, subreddit string, author string, title string, created_utc long, retrieved_utc long")
    assert {r.ticker for r in activity.ticker_mentions_by_day(subs).collect()} == {"AAPL", "MSFT"}
