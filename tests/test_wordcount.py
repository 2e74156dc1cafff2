"""Daily term counts on a hand-made week, against the rules and an ML model."""

import datetime as dt

from pyspark.sql import functions as F

from postmill.config import SUBMISSIONS_SCHEMA, Window
from postmill.operators import terms as tm
from postmill.operators.text import Lexicon
from postmill.plans import wordcount

# made up for the test: ten posts of one week and a tiny dictionary
POSTS = [
    ("a1", "Stocks are falling!", "u1", 1646524801),
    ("a2", "Why the stock fell: stock tips", "u2", 1646611199),
    ("a3", "Stocks are falling!", "u3", 1646611200),
    ("a4", "Daily stock thread", "AutoModerator", 1646611300),
    ("a5", "$TSLA stock falls 10% (stock split)", "u4", 1646611400),
    ("a6", "Buy buy buy", "u5", 1646697600),
    ("a7", "stock market", None, 1646697700),
    ("a8", "2022", "u6", 1646697800),
    ("a9", "Market falls", "automoderator", 1646697900),
    ("aa", "Stock news", "xAutoModerator2", 1646698000),
]
LEMMAS = [("stocks", "stock"), ("falling", "fall"), ("fell", "fall"), ("falls", "fall"), ("are", "be"), ("tips", "tip")]
STOPWORDS = ["be", "the", "why", "a", "are"]
WEEK = Window.week("2022-03-06")


def submissions(spark, posts=POSTS, subreddit="tickertalk"):
    rows = [(i, subreddit, a, t, "", c, c + 10, 1, 1, 0, None) for i, t, a, c in posts]
    return spark.createDataFrame(rows, SUBMISSIONS_SCHEMA)


def lexicon(spark):
    return Lexicon(
        spark.createDataFrame(LEMMAS, "form string, lemma string"),
        spark.createDataFrame([(w,) for w in STOPWORDS], "word string"),
    )


def test_golden_week(spark):
    got = wordcount.wordcount_by_date(submissions(spark), lexicon(spark), "tickertalk", WEEK)
    d = dt.date
    assert sorted(got.collect()) == sorted(
        [
            ("stock", 3, d(2022, 3, 6)),
            ("fall", 2, d(2022, 3, 6)),
            ("stock_fall", 2, d(2022, 3, 6)),
            ("stock", 2, d(2022, 3, 7)),
            ("fall", 1, d(2022, 3, 7)),
            ("stock_fall", 1, d(2022, 3, 7)),
            ("fall", 1, d(2022, 3, 8)),
        ]
    )
    assert got.schema.simpleString() == "struct<word:string,wordcount:bigint,submission_date:date>"


def test_other_communities_and_weeks_do_not_leak(spark):
    # made up for the test: the same posts in another community and a week later
    later = [(i + "x", t, a, c + 7 * 86400) for i, t, a, c in POSTS]
    subs = submissions(spark).unionByName(submissions(spark, later)).unionByName(submissions(spark, POSTS, "other"))
    a = wordcount.wordcount_by_date(submissions(spark), lexicon(spark), "tickertalk", WEEK).collect()
    b = wordcount.wordcount_by_date(subs, lexicon(spark), "TickerTalk", WEEK).collect()
    assert sorted(a) == sorted(b)


def test_backfill_equals_single_weeks(spark):
    later = [(i + "x", t + " again", a, c + 7 * 86400) for i, t, a, c in POSTS]
    subs = submissions(spark).unionByName(submissions(spark, later))
    feeds = spark.createDataFrame(
        [(1, "tickertalk", "submission", dt.date(2022, 3, 6), dt.date(2022, 3, 27))],
        "feed_id long, subreddit string, mode string, start_date date, end_date date",
    )
    back = wordcount.backfill_wordcount(subs, feeds, lexicon(spark))
    singles = []
    for ws in ("2022-03-06", "2022-03-13", "2022-03-20"):
        w = Window.week(ws)
        for r in wordcount.wordcount_by_date(subs, lexicon(spark), "tickertalk", w).collect():
            singles.append(("tickertalk", w.first_day, r.word, r.wordcount, r.submission_date))
    assert sorted(tuple(r) for r in back.collect()) == sorted(singles)


def test_vocabulary_cap_matches_brute_force(spark):
    import random

    rnd = random.Random(7)
    rows = [("w", f"t{i}", rnd.randint(1, 6), rnd.randint(3, 9)) for i in range(60)]
    vocab = spark.createDataFrame(rows, "window_start string, word string, term_freq long, doc_freq long")
    for k in (1, 5, 17, 59, 60, 100):
        expect = sorted(rows, key=lambda r: (-r[2], r[1]))[:k]
        got = tm.limit_vocabulary(vocab, ["window_start"], k).collect()
        assert sorted(r.word for r in got) == sorted(r[1] for r in expect)
        ranked = tm.rank_vocabulary(vocab, ["window_start"], k).collect()
        assert sorted((r.rank, r.word) for r in ranked) == [(i + 1, r[1]) for i, r in enumerate(expect)]


def test_long_window_takes_the_general_path(spark):
    # Windows longer than a month aggregate per (term, day); results match.
    window = Window.of_dates("2022-03-06", "2022-05-01")
    a = wordcount.wordcount_by_date(submissions(spark), lexicon(spark), "tickertalk", window).collect()
    b = wordcount.wordcount_by_date(submissions(spark), lexicon(spark), "tickertalk", WEEK).collect()
    assert sorted(a) == sorted(b)


def test_counts_agree_with_count_vectorizer(spark, data_dir):
    """Vocabulary and daily counts equal a fitted CountVectorizer decoded by index."""
    from pyspark.ml.feature import CountVectorizer

    from postmill.plans import jobs

    root = f"{data_dir}/sf0.01"
    t = wordcount.window_terms(jobs._subs(spark, root), jobs.lexicon(spark, root), "tickertalk", WEEK)
    model = CountVectorizer(inputCol="terms", outputCol="v", minDF=3.0).fit(t)
    vocab = model.vocabulary
    per_day = t.groupBy("day").agg(F.flatten(F.collect_list("terms")).alias("terms"))
    expect = set()
    for r in model.transform(per_day).select("day", "v").collect():
        for i, c in zip(r.v.indices, r.v.values):
            expect.add((vocab[int(i)], int(c), r.day))
    got = {tuple(r) for r in jobs.wordcount_by_date(spark, root).collect()}
    assert got == expect


def test_joined_dictionaries_match_inlined_ones(spark):
    from dataclasses import replace

    repeated = spark.createDataFrame([("stocks", "stock"), ("stocks", "share")], "form string, lemma string")
    small = lexicon(spark)
    small = replace(small, lemmas=small.lemmas.select("form", "lemma").union(repeated))
    inline = wordcount.wordcount_by_date(submissions(spark), small, "tickertalk", WEEK).collect()
    joined = wordcount.wordcount_by_date(submissions(spark), replace(small, inline=False), "tickertalk", WEEK).collect()
    assert inline and sorted(inline) == sorted(joined)
