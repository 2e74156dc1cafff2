"""Catching up landed weeks, replaying runs, delivering and correcting term counts."""

import datetime as dt
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postmill.config import epoch_of_day
from postmill.operators.text import Lexicon
from postmill.plans import catch_up, corrections, export, ingest, wordcount
from postmill.session import run_suffix
from postmill.sources import tables

SUNDAY = dt.date(2022, 3, 6)
START = epoch_of_day(SUNDAY)
DAY = 86400


@pytest.fixture()
def database(spark, scratch):
    name = f"runs_{run_suffix()}"
    tables.create_database(spark, name, f"{scratch}/warehouse")
    return name


def rows(frame):
    return Counter(map(tuple, frame.collect()))


# Landed files, made up for the test.


def landed(spark, records):
    """Lines of (path, record or text), numbered in order."""
    lines = [(i, f"landing/{path}/part.json", i, r if isinstance(r, str) else json.dumps(r)) for i, (path, r) in enumerate(records)]
    return spark.createDataFrame(lines, "line_id long, file string, line_no long, line string")


def post(name, title, at, author="someone"):
    return {"id": name, "title": title, "author": author, "created_utc": at, "num_comments": 1, "total_awards_received": 0, "subreddit": "x"}


def week_of(start, words, day=0):
    path = f"TickerTalk/submission/{start}"
    return [(path, post(f"{start.day}{w}{i}", f"{w} {'x' * (i + 1)}", epoch_of_day(start) + (day + i % 2) * DAY)) for w in words for i in range(3)]


def test_catching_up_again_replaces_weeks_and_emptied_days(spark, scratch, database):
    second = SUNDAY + dt.timedelta(days=7)
    first = week_of(SUNDAY, ["moon", "rocket"])
    wrong = [
        (f"TickerTalk/submission/{SUNDAY}", "{cut"),
        (f"TickerTalk/submission/{SUNDAY}", post(None, "moon a", START)),
        (f"TickerTalk/submission/{SUNDAY}", post("late", "moon b", START + 7 * DAY)),
        (f"TickerTalk/submission/{SUNDAY}", post("when", "moon c", None)),
    ]
    run = lambda records, **given: catch_up.catch_up(spark, landed(spark, records), Lexicon(), database, scratch + "/landed", **given)
    counts, aside = run(first + first[:3] + wrong + week_of(second, ["stonk"]))
    assert Counter(r.reason for r in aside.collect()) == {"malformed": 1, "no_id": 1, "outside_week": 1, "no_time": 1}
    want = {("moon", 2, SUNDAY), ("moon", 1, SUNDAY + dt.timedelta(1)), ("rocket", 2, SUNDAY), ("rocket", 1, SUNDAY + dt.timedelta(1))}
    later = {("stonk", 2, second), ("stonk", 1, second + dt.timedelta(1))}
    assert {(r.word, r.wordcount, r.day) for r in counts.collect()} == want | later
    terms, posts = spark.table(f"{database}.tickertalk_submission_wordcount"), spark.table(f"{database}.tickertalk_submission_all")
    assert terms.columns == ["word", "wordcount", "submission_date"] and posts.count() == 9
    assert rows(terms) == Counter(want | later)

    # The first week again: its second day has no posts any more, the other week stays.
    moved = [(path, r | {"created_utc": START + 3 * DAY}) for path, r in week_of(SUNDAY, ["moon"])]
    for _ in range(2):
        run(moved + week_of(second, ["ignored"]), first=SUNDAY, last=SUNDAY)
        assert rows(spark.table(f"{database}.tickertalk_submission_wordcount")) == Counter({("moon", 3, SUNDAY + dt.timedelta(3)), *later})
        held = spark.table(f"{database}.tickertalk_submission_all").groupBy("submission_date").count()
        assert rows(held) == Counter([(SUNDAY + dt.timedelta(3), 3), (second, 2), (second + dt.timedelta(1), 1)])
    run([(f"TickerTalk/submission/{SUNDAY}", "")])
    assert rows(spark.table(f"{database}.tickertalk_submission_wordcount")) == Counter(later)


def test_a_table_keeps_its_days_until_new_files_are_there(spark, scratch, database):
    table = f"{database}.t"
    tables.create_partitioned_table(spark, table, "id STRING, day DATE", "day", location=f"{scratch}/t")
    for name in "ab":
        spark.createDataFrame([(name, SUNDAY)], "id string, day date").write.partitionBy("day").parquet(f"{scratch}/{name}")
    folder = lambda name: {SUNDAY: f"{scratch}/{name}/day={SUNDAY}"}
    tables.switch_days(spark, table, "day", folder("a"), [SUNDAY])
    assert spark.table(table).first().id == "a"
    tables.switch_days(spark, table, "day", folder("b"), [SUNDAY])
    # Queries that already run go on reading the old files.
    assert spark.table(table).first().id == "b" and os.path.exists(f"{scratch}/a/day={SUNDAY}")
    with pytest.raises(ValueError):
        tables.switch_days(spark, table, "day", folder("a"), [])
    tables.switch_days(spark, table, "day", {}, [SUNDAY])
    assert spark.table(table).count() == 0 and os.path.exists(f"{scratch}/b/day={SUNDAY}")


# Responses, made up for the test.


def responses(spark, *runs):
    """Pages of (run, community, finished, bodies); a body of None is a refused request."""
    page, found = 0, []
    for run, community, finished, bodies in runs:
        for body in bodies:
            said = "" if body is None else body if isinstance(body, str) else json.dumps({"data": [post(i, i, START + 5) for i in body]})
            found.append((page, run, community, "submission", START, START + DAY, page, 429 if body is None else 200, finished, said))
            page += 1
    schema = "page_id long, run_id long, subreddit string, mode string, after_utc long, before_utc long, page int, status int, fetched_at int, body string"
    return spark.createDataFrame(found, schema).withColumn("fetched_at", F.timestamp_seconds("fetched_at"))


def test_the_last_good_run_of_each_window_wins(spark, scratch):
    pages = responses(
        spark,
        (1, "A", 10, [["old"]]), (2, "a", 20, [None, ["new"], []]), (3, "a", 30, [["half"], '{"data": [']), (4, "a", 40, [None]),
        (5, "b", 10, [["gone"]]), (6, "b", 20, [[]]), (8, "c", 10, [["tie"]]), (7, "c", 10, [["loses"]]),
    )
    for _ in range(2):
        records, runs = ingest.replay_runs(spark, pages, scratch + "/lake")
        assert {(r.subreddit, r.id, r.run_id) for r in records.collect()} == {("a", "new", 2), ("c", "tie", 8)}
        outcomes = {r.run_id: r.outcome for r in runs.collect()}
        assert outcomes == {1: "replaced", 2: "published", 3: "failed", 4: "failed", 5: "replaced", 6: "published", 7: "replaced", 8: "published"}
    ingest.replay_runs(spark, responses(spark, (9, "A", 50, [[]])), scratch + "/lake")
    left = spark.read.schema(ingest.REPLAYED_SCHEMA).parquet(scratch + "/lake/records")
    assert {(r.subreddit, r.id) for r in left.collect()} == {("c", "tie")}


COUNTS = "subreddit string, window_start date, word string, wordcount long, submission_date date"


def test_counts_are_delivered_in_any_format(spark, scratch):
    words = ["moon", "a+b", "null", "é_ü", "NaN"]
    counts = spark.createDataFrame([(s, SUNDAY, w, 2, SUNDAY) for s in ("Ab", "c") for w in words], COUNTS)
    want = Counter((w, 2, SUNDAY, f"{s}_submission_wordcount") for s in ("Ab", "c") for w in words)
    for format, options in [("parquet", {}), ("csv", {"header": "true", "sep": "\t"}), ("json", {}), ("orc", {})]:
        store = f"{scratch}/{format}"
        names = export.deliver_wordcounts(counts, store, format, options)
        assert rows(export.read_wordcounts(spark, store, names, format, options).select("word", "wordcount", "submission_date", "dataset")) == want
    export.deliver_wordcounts(counts, f"{scratch}/parquet")
    assert export.read_wordcounts(spark, f"{scratch}/parquet", names).count() == 2 * len(want)
    assert os.path.exists(f"{scratch}/parquet/Ab_submission_wordcount/submission_date={SUNDAY}")
    with pytest.raises(ValueError):
        export.deliver_wordcounts(counts, f"{scratch}/none", "no-such-format")
    assert not os.path.exists(f"{scratch}/none")


RECORDS = "id string, subreddit string, author string, title string, created_utc long, retrieved_utc long"


def test_late_captures_correct_only_what_they_change(spark, scratch, database):
    feeds = spark.createDataFrame([(1, "Talk", "submission", SUNDAY, SUNDAY + dt.timedelta(14))], "feed_id long, subreddit string, mode string, start_date date, end_date date")
    in_time, late = START + 7 * DAY, START + 9 * DAY
    seen = [(f"{w}{i}", "talk", "a", f"{w} {w[0] * (i + 2)}", START + i * DAY, in_time) for w in ("moon", "rocket", "stonk") for i in range(3)]
    seen += [(f"low{i}", "talk", "a", f"low {'y' * (i + 1)}", START + 4 * DAY, in_time) for i in range(2)]
    seen += [(f"calm{i}", "talk", "a", f"calm {'z' * (i + 1)}", START + 6 * DAY, in_time) for i in range(3)]
    more = [
        ("low2", "talk", "a", "low yyy", START + 5 * DAY, late),  # lifts a term over the threshold
        ("moon0", "talk", "a", "changed", START, late),  # takes another below it
        ("aa", "talk", "a", "stonk sss", START, late),  # the same title earlier: moves it to another day
    ]
    records = spark.createDataFrame(seen + more, RECORDS)
    corrections.publish_weekly(spark, records, feeds, Lexicon(), database, scratch + "/state")
    table = corrections.term_table(database, 1)
    day = lambda i: SUNDAY + dt.timedelta(days=i)
    old = Counter((w, 1, day(i)) for w in ("moon", "rocket", "stonk") for i in range(3))
    assert rows(spark.table(table)) == old + Counter([("calm", 3, day(6))])
    files = lambda: {r[0]: r[1] for r in spark.table(table).select("submission_date", "_metadata.file_path").distinct().collect()}
    before = files()
    got = corrections.correct(spark, records, feeds, Lexicon(), database, scratch + "/state")
    assert {(r.word, r.submission_date, r.old_count, r.new_count) for r in got.collect()} == {
        ("low", day(4), 0, 2), ("low", day(5), 0, 1), ("moon", day(0), 1, 0), ("moon", day(1), 1, 0), ("moon", day(2), 1, 0),
        ("stonk", day(0), 1, 2), ("stonk", day(1), 1, 0),
    }
    want = wordcount.backfill_wordcount(records, feeds, Lexicon()).select("word", "wordcount", "submission_date")
    assert rows(spark.table(table)) == rows(want)
    held = files()
    assert {d for d in before if before[d] == held.get(d)} == {day(6)}
    assert corrections.correct(spark, records, feeds, Lexicon(), database, scratch + "/state").count() == 0
    assert files() == held
