"""Activity reports on hand-made rows: cashtags, removed comments, threads."""

import datetime as dt

from postmill.config import COMMENTS_SCHEMA, SUBMISSIONS_SCHEMA
from postmill.operators import activity


def test_cashtags(spark):
    # made up for the test: titles with tickers, prices and a bot post
    rows = [
        ("a", "tt", "u1", "$TSLA and $tsla to $45.20!", 1646524801),
        ("b", "tt", "u2", "$AAPL,$MSFT? $TOOLONG", 1646524802),
        ("c", "tt", "AutoModerator", "$TSLA thread", 1646524803),
        ("d", "TT", "u3", None, 1646524804),
    ]
    df = spark.createDataFrame(
        [(i, s, a, t, "", c, c, 0, 0, 0, None) for i, s, a, t, c in rows], SUBMISSIONS_SCHEMA
    )
    got = {(r.ticker, r.mentions, r.posts) for r in activity.ticker_mentions_by_day(df).collect()}
    assert got == {("TSLA", 2, 1), ("AAPL", 1, 1), ("MSFT", 1, 1)}


def test_daily_comment_activity_counts(spark):
    # made up for the test: one day of comments in two threads, one re-captured
    d = 1646524800
    rows = [
        ("c1", "t3_p1", "t3_p1", "tt", "u1", "[removed]", d + 1, d + 5, 0, 0),
        ("c1", "t3_p1", "t3_p1", "tt", "u1", "[removed]", d + 1, d + 5, 0, 0),
        ("c2", "t3_p1", "t1_c1", "tt", "[deleted]", "x", d + 2, d + 6, 0, 0),
        ("c3", "t3_p2", "t3_p2", "TT", None, "[deleted]", d + 3, d + 7, 0, 0),
        ("c3", "t3_p2", "t3_p2", "TT", "u2", "y", d + 3, d + 9, 0, 0),
    ]
    df = spark.createDataFrame(rows, COMMENTS_SCHEMA)
    r = activity.daily_comment_activity(df).collect()
    assert [tuple(x) for x in r] == [("tt", dt.date(2022, 3, 6), 3, 2, 2, 1, 2)]
