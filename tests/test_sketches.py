"""Frequent-term sketch: estimates bounded by the truth and the stated error."""

import datetime as dt
import random
from collections import Counter


from postmill.operators import sketches
from postmill.plans import jobs

WEEKS = [dt.date(2022, 3, 6), dt.date(2022, 3, 13)]


def exact(rows):
    f, n = Counter(), Counter()
    for week, terms in rows:
        n[week] += 1
        for w in set(terms):
            f[(week, w)] += 1
    return f, n


def check(got, f, n, eps, min_df):
    for (week, w), est in got.items():
        assert est >= min_df
        assert f[(week, w)] <= est <= f[(week, w)] + eps * n[week]
    for (week, w), c in f.items():
        if c >= min_df + eps * n[week]:
            assert (week, w) in got


def test_bounds_hold_when_partitions_truncate(spark):
    rnd = random.Random(11)
    # made up for the test: Zipf-like terms over two weeks, many partitions
    vocab = [f"t{i}" for i in range(400)]
    weights = [1.0 / (i + 1) for i in range(400)]
    rows = [(rnd.choice(WEEKS), rnd.choices(vocab, weights, k=rnd.randint(0, 12))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "window_start date, terms array<string>").repartition(7)
    eps = 0.02
    got = {(r.window_start, r.word): r.doc_freq_est for r in sketches.frequent_terms(df, eps=eps, min_doc_freq=3).collect()}
    f, n = exact(rows)
    check(got, f, n, eps, 3)
    assert len(got) < len(f)


def test_archive_weeks_within_bounds(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = jobs._week_terms(spark, root, None).select("window_start", "terms")
    rows = [(r.window_start, list(r.terms)) for r in t.collect()]
    got = {(r.window_start, r.word): r.doc_freq_est for r in jobs.approx_vocabulary(spark, root).collect()}
    f, n = exact(rows)
    check(got, f, n, 0.001, 3)
