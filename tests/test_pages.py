"""Response pages: unwrapping, overlap removal and the high-water rule."""

import json

from postmill.operators import pages as pg

SCHEMA = (
    "page_id long, run_id long, subreddit string, mode string, after_utc long, before_utc long, "
    "page int, status int, body string"
)


def body(ids):
    return json.dumps({"data": [{"id": i, "created_utc": 100 + n, "author": "u", "title": "t", "extra": 1} for n, i in enumerate(ids)]})


def pages(spark):
    # made up for the test: two overlapping pages, a failure and a cut body
    rows = [
        (1, 7, "c", "submission", 0, 1000, 1, 200, body(["10", "z", "12"])),
        (2, 7, "c", "submission", 0, 1000, 2, 200, body(["12", "11", "13"])),
        (3, 7, "c", "submission", 0, 1000, 3, 429, ""),
        (4, 7, "c", "submission", 0, 1000, 4, 200, body(["14"])[:-5]),
        (5, 7, "c", "submission", 0, 1000, 5, 200, '{"data": []}'),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_high_water_rule(spark):
    kept = pg.high_water_filter(pg.unwrap_pages(pages(spark)))
    assert sorted(r.id for r in kept.collect()) == sorted(["z", "10", "12", "13"])


def test_extract_runs_dedups_by_id(spark):
    recs = pg.extract_runs(pg.unwrap_pages(pages(spark))).collect()
    assert sorted(r.id for r in recs) == sorted(["10", "z", "12", "11", "13"])
    twelve = [r for r in recs if r.id == "12"][0]
    assert (twelve.page, twelve.pos) == (1, 3)


def test_report_and_skips(spark):
    r = pg.run_report(pages(spark)).first()
    assert (r.requests, r.failed, r.broken, r.records, r.distinct_ids, r.repeated) == (5, 1, 1, 6, 5, 1)
    assert (r.kept_high_water, r.lost_high_water) == (4, 1)
    skipped = {(s.page_id, s.reason) for s in pg.skipped_pages(pages(spark)).collect()}
    assert skipped == {(3, "failed"), (4, "broken")}


def test_bodies_must_be_exactly_one_object(spark):
    # made up for the test: bodies with trailing text, two objects, wrong shapes
    bodies = [body(["a"]) + " tail", body(["a"]) + body(["b"]), '{"data": {"id": "a"}}', "[1]", " ", body(["c"])]
    rows = [(i, 1, "c", "submission", 0, 1000, i, 200, b) for i, b in enumerate(bodies)]
    usable = {r.page_id: r.usable for r in pg.parse_pages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert usable == {0: False, 1: False, 2: False, 3: False, 4: False, 5: True}
