"""Properties of the text stages and count vectors.

The Spark text stages are compared with a plain Python statement of the same
rules on generated titles, and count vectors are decoded back into the daily
counts they encode.
"""

import datetime as dt
import re
import unicodedata

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postmill.functions import text as tx
from postmill.functions.time import iso_to_epoch, parse_day, epoch_to_day_string
from postmill.operators import terms as tm
from postmill.plans import jobs, wordcount

LEMMAS = {"stocks": "stock", "are": "be", "fell": "fall", "été": "être"}
STOPS = ["be", "the", "Don't", "a"]
ALPHABET = st.sampled_from(list("abcXYZ $%+.,!?'-é😀ΣΟΤ\t\n\x0b\x0c") + ["stocks", "are", "fell", "the", "été", "don't"])


def python_terms(title):
    pieces = [p for p in re.split("[ \t\n\r\f\x0b]+", title or "") if p]
    norm = []
    for p in pieces:
        kept = "".join(c for c in p.lower() if unicodedata.category(c).startswith("L") or c == "+")
        if kept:
            norm.append(kept)
    lem = [LEMMAS.get(t, t) for t in norm]
    stops = {s.lower() for s in STOPS}
    clean = [t for t in lem if t.lower() not in stops]
    return clean + [f"{a}_{b}" for a, b in zip(clean, clean[1:])]


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=20))
def test_text_stages_match_python(spark, titles):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(titles)], "id int, title string")
    stages = tx.ngrams(tx.remove_stopwords(tx.lemmatize(tx.normalize(tx.whitespace_pieces("title")), tx.lemma_map(LEMMAS)), STOPS))
    got = {r.id: r.terms for r in df.select("id", stages.alias("terms")).collect()}
    assert got == {i: python_terms(t) for i, t in enumerate(titles)}


def test_count_vectors_decode_to_daily_counts(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    t = wordcount.window_terms(jobs._subs(spark, root), jobs.lexicon(spark, root), "tickertalk", jobs.WEEK)
    stats = tm.term_stats(t, ["window_start"], "day", 7)
    ranked = tm.rank_vocabulary(tm.vocabulary(stats), ["window_start"])
    vectors = jobs.count_vectors_by_date(spark, root).withColumn("window_start", F.lit(jobs.WEEK.first_day))
    decoded = tm.vector_rows(vectors, ranked, ["window_start"], "submission_date").drop("window_start")
    assert sorted(map(tuple, decoded.collect())) == sorted(map(tuple, jobs.wordcount_by_date(spark, root).collect()))


def test_union_daily_counts(spark):
    a = spark.createDataFrame([("x", 1), ("y", 2)], "word string, wordcount int")
    b = spark.createDataFrame([("x", 1)], "word string, wordcount int")
    out = tm.union_daily_counts({dt.date(2022, 3, 7): b, dt.date(2022, 3, 6): a}, "submission_date")
    assert sorted(map(tuple, out.collect())) == [
        ("x", 1, dt.date(2022, 3, 6)), ("x", 1, dt.date(2022, 3, 7)), ("y", 2, dt.date(2022, 3, 6))
    ]


def test_iso_and_day_strings(spark):
    df = spark.createDataFrame([("2022-03-06T00:00:00+00:00", 1646611199), ("2022-03-06T01:00:00+01:00", 0)], "s string, t long")
    got = df.select(iso_to_epoch("s").alias("e"), epoch_to_day_string("t").alias("d"), parse_day(epoch_to_day_string("t")).alias("p")).collect()
    assert [r.e for r in got] == [1646524800, 1646524800]
    assert got[0].d == "2022-03-06" and got[0].p == dt.date(2022, 3, 6) and got[1].d == "1970-01-01"
