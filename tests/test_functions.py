"""Column functions: base-36 ids, UTC days and weeks, text stages."""

import datetime as dt


from postmill.functions import text as tx
from postmill.functions.ids import base36_to_long, base36_valid
from postmill.functions.time import utc_date, week_start_of_epoch


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


def test_base36(spark):
    rows = spark.createDataFrame(
        [("z",), ("10",), ("ZZ",), ("ab_c",), ("",), (None,), ("zzzzzzzzzzzz",), ("0000000000000",)], "id string"
    )
    got = {r.id: (r.n, r.ok) for r in rows.select("id", base36_to_long("id").alias("n"), base36_valid("id").alias("ok")).collect()}
    assert got["z"] == (35, True)
    assert got["10"] == (36, True)
    assert got["ZZ"] == (1295, True)
    assert got["ab_c"] == (None, False)
    assert got[""] == (None, False)
    assert got[None] == (None, False)
    assert got["zzzzzzzzzzzz"] == (36**12 - 1, True)
    assert got["0000000000000"] == (None, False)


def test_utc_day_and_week_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1646611199,), (1646611200,), (1646524800,), (1646524799,)], "t long")
        got = {r.t: (r.d, r.w) for r in df.select("t", utc_date("t").alias("d"), week_start_of_epoch("t").alias("w")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got[1646611199][0] == dt.date(2022, 3, 6)
    assert got[1646611200][0] == dt.date(2022, 3, 7)
    assert got[1646524800][1] == dt.date(2022, 3, 6)
    assert got[1646524799][1] == dt.date(2022, 2, 27)


def test_tokenize_detaches_punctuation(spark):
    assert one(spark, tx.tokenize("v"), "(stock split)") == ["(", "stock", "split", ")"]
    assert one(spark, tx.tokenize("v"), "10%!") == ["10", "%", "!"]
    assert one(spark, tx.tokenize("v"), "C++ $TSLA") == ["C++", "$TSLA"]
    assert one(spark, tx.tokenize("v"), " \t...\n") == [".", ".", "."]
    assert one(spark, tx.tokenize("v"), None) == []


def test_normalize(spark):
    got = one(spark, tx.normalize(tx.tokenize("v")), "$TSLA 10% 🚀 don't C++ Café ΣΤΟΧΟΣ")
    assert got == ["tsla", "dont", "c++", "café", "στοχος"]


def test_normalize_law_matches_plain_pieces(spark):
    # made up for the test: titles mixing punctuation, symbols and scripts
    titles = ["(stock split)", "Why the stock fell: stock tips", "!!!", "a-b c.d,", "«Größe» ¿qué?", ""]
    df = spark.createDataFrame([(t,) for t in titles], "v string")
    rows = df.select(
        tx.normalize(tx.tokenize("v")).alias("a"), tx.normalize(tx.whitespace_pieces("v")).alias("b")
    ).collect()
    assert all(r.a == r.b for r in rows)


def test_lemmas_stopwords_and_ngrams(spark):
    lem = tx.lemma_map({"stocks": "stock", "are": "be", "falling": "fall"})
    toks = tx.remove_stopwords(tx.lemmatize(tx.normalize(tx.whitespace_pieces("v")), lem), ["be", "the", "Don't"])
    assert one(spark, tx.ngrams(toks), "Stocks are falling!") == ["stock", "fall", "stock_fall"]
    assert one(spark, tx.ngrams(toks), "the") == []
    assert one(spark, tx.ngrams(toks), "a b c") == ["a", "b", "c", "a_b", "b_c"]
    assert one(spark, tx.ngrams(toks, n=3), "a b c") == ["a", "b", "c", "a_b", "b_c", "a_b_c"]


def test_base36_matches_python_on_generated_ids(spark):
    import random
    import re

    rnd = random.Random(5)
    alphabet = "0123456789abcdefghijklmnopqrstuvwxyzABCZ_-"
    # made up for the test: random ids, some malformed, some too long
    ids = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 14))) for _ in range(500)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r.id: r.n for r in df.select("id", base36_to_long("id").alias("n")).collect()}
    for i in ids:
        expect = int(i, 36) if re.fullmatch("[0-9A-Za-z]{1,12}", i) else None
        assert got[i] == expect, i
