"""Landed JSON Lines: status of each line and typed values."""

from postmill.operators import lines as ln

# made up for the test: landed lines with the usual kinds of dirt
LINES = [
    (1, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "a", "title": "t\\u00e9", "author": null, "created_utc": 5, "num_comments": "12", "total_awards_received": 0, "x": 1}'),
    (2, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "b", "title": "t", "author": "u", "created_utc": 5, "num_comments": 1'),
    (3, "landing/c/submission/2022-03-06/a.jsonl", ""),
    (4, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "c", "author": "u", "created_utc": 5, "num_comments": 1, "total_awards_received": 0}'),
    (5, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "d", "title": "t", "author": "u", "created_utc": 5.5, "num_comments": 1, "total_awards_received": 0}'),
    (6, "landing/c/comment/2022-03-06/b.jsonl", '{"id": "e", "body": "b", "author": "u", "created_utc": 5, "total_awards_received": 0, "title": "ignored"}'),
    (7, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "a", "title": "t\\u00e9", "author": null, "created_utc": 5, "num_comments": "12", "total_awards_received": 0, "x": 1}'),
    (8, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "f"} trailing'),
    (10, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "h"}{"id": "i"}'),
    (11, "landing/c/submission/2022-03-06/a.jsonl", '{"id": "h", "title": "t", "author": "u", "created_utc": 5, "num_comments": 1, "total_awards_received": 0}, 7'),
    (9, "stray.jsonl", '{"id": "g", "author": "u", "created_utc": 5, "body": "b", "total_awards_received": 0}'),
]


def test_statuses_and_values(spark):
    df = spark.createDataFrame(LINES, "line_id long, file string, line string")
    got = {r.line_id: r for r in ln.classify_lines(df).collect()}
    assert {k: v.status for k, v in got.items()} == {
        1: "ok", 2: "malformed", 3: "malformed", 4: "missing_key", 5: "malformed", 6: "ok", 7: "ok", 8: "malformed",
        9: "malformed", 10: "malformed", 11: "malformed",
    }
    assert (got[1].title, got[1].num_comments, got[1].author, got[1].body) == ("té", 12, None, None)
    assert (got[6].body, got[6].title, got[6].mode) == ("b", None, "comment")
    firsts = ln.first_valid_records(ln.classify_lines(df)).collect()
    assert sorted((r.mode, r.id, r.line_id) for r in firsts) == [("comment", "e", 6), ("submission", "a", 1)]


def test_what_counts_as_a_number(spark):
    # numbers made up for the test, as JSON text
    values = {'5.0': 5, '"5"': 5, '"5\\n"': None, '"12345678901234567890"': None, '12345678901234567890': None, '5.5': None, 'true': None, '"x"': None, '1e300': None}
    line = '{{"id": "a", "body": "b", "author": "u", "created_utc": {}, "total_awards_received": 0}}'
    rows = [(i, "landing/c/comment/2022-03-06/b.jsonl", line.format(v)) for i, v in enumerate(values)]
    got = {r.line_id: r for r in ln.classify_lines(spark.createDataFrame(rows, "line_id long, file string, line string")).collect()}
    assert [got[i].created_utc for i in range(len(rows))] == list(values.values())
    assert [got[i].status for i in range(len(rows))] == ["malformed" if v is None else "ok" for v in values.values()]
