"""File round trips: CSV, JSON Lines, Parquet conversion and the lake."""

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import types as T

from postmill.config import SUBMISSIONS_SCHEMA, flat_schema
from postmill.sources import files, lake

# made up for the test: awkward titles and ids
TITLES = ['a,"b"', "line\nbreak", "  padded  ", "c:\\d", "é😀", "", None, "x" * 300, "\\N"]
IDS = ["123456", "1e5", "abc", "0001", "z", "zz", "zzz", "10", "11"]


def flat_rows(spark):
    rows = [(i, t, "u", 1646524800 + n, n, None if n % 2 else n) for n, (i, t) in enumerate(zip(IDS, TITLES))]
    return spark.createDataFrame(rows, flat_schema("submission"))


def test_csv_round_trip(spark, scratch):
    df = flat_rows(spark)
    path = f"{scratch}/w.csv"
    files.write_csv(df, path, df.columns)
    back = files.read_csv(spark, path, flat_schema("submission"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open(sorted(glob.glob(f"{path}/part-*"))[0], encoding="utf-8").readline().strip()
    assert header == "id,title,author,created_utc,num_comments,total_awards_received"


def test_csv_to_parquet_fixed_schema(spark, scratch):
    df = flat_rows(spark).filter("id rlike '^[0-9]+$'")
    files.write_csv(df, f"{scratch}/digits.csv", df.columns)
    out = files.csv_to_parquet(spark, f"{scratch}/digits.csv", f"{scratch}/p", "submission")
    assert out.schema == flat_schema("submission")
    assert sorted(r.id for r in out.collect()) == sorted(r.id for r in df.collect())
    empty = flat_rows(spark).limit(0)
    files.write_csv(empty, f"{scratch}/empty.csv", empty.columns)
    out = files.csv_to_parquet(spark, f"{scratch}/empty.csv", f"{scratch}/pe", "submission")
    assert out.count() == 0 and out.schema == flat_schema("submission")


def test_csv_to_parquet_rejects_bad_input(spark, scratch):
    with pytest.raises(ValueError):
        files.csv_to_parquet(spark, f"{scratch}/x.json", f"{scratch}/out1", "submission")
    with pytest.raises(ValueError):
        files.csv_to_parquet(spark, f"{scratch}/x.csv", f"{scratch}/out2", "poll")
    assert not os.path.exists(f"{scratch}/out1") and not os.path.exists(f"{scratch}/out2")


def test_json_lines_round_trip_and_rerun(spark, scratch):
    rows = [
        (i, "tickertalk", "u", t, t, 1646524800, 1646524900, 1, 2, None, None)
        for i, t in zip(IDS, TITLES)
    ]
    df = spark.createDataFrame(rows, SUBMISSIONS_SCHEMA)
    path = f"{scratch}/j"
    files.write_json_lines(df, path)
    files.write_json_lines(df, path)
    text = "".join(open(p, encoding="utf-8").read() for p in glob.glob(f"{path}/part-*"))
    first = text.splitlines()[0]
    assert first.startswith('{"author":') and all(ord(c) < 128 for c in text)
    assert '"link_flair_text":null' in first
    back = files.read_json_lines(spark, path, SUBMISSIONS_SCHEMA)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_lake_republish_replaces_only_its_key(spark, scratch):
    schema = lake.lake_schema("submission")
    d1, d2 = dt.date(2022, 3, 6), dt.date(2022, 3, 13)
    a = spark.createDataFrame(
        [("c", "submission", d1, "a", "t", "u", 1, 1, 1), ("c", "submission", d2, "b", "t", "u", 1, 1, 1)], schema
    )
    root = f"{scratch}/lake"
    lake.publish(a, root)
    lake.publish(spark.createDataFrame([("c", "submission", d1, "x", "t", "u", 1, 1, 1)], schema), root)
    got = sorted((r.window_start, r.id) for r in lake.read_lake(spark, root, "submission").collect())
    assert got == [(d1, "x"), (d2, "b")]
    name = lake.register_key_view(spark, root, "c", "submission", d1, "run1")
    assert [r.id for r in spark.table(name).collect()] == ["x"]


def test_json_lines_reader_checks_required_keys(spark, scratch):
    schema = T.StructType([T.StructField("id", T.StringType()), T.StructField("n", T.LongType())])
    good, missing, broken = f"{scratch}/good", f"{scratch}/missing", f"{scratch}/broken"
    for path, text in ((good, '{"id": "a", "n": 1, "x": 2}\n{"id": "b", "n": null}\n'),
                       (missing, '{"id": "a", "n": 1}\n{"id": "b"}\n'),
                       (broken, '{"id": "a", "n": 1}\n{"id": "b", "n": \n')):
        os.makedirs(path)
        with open(f"{path}/part-0.jsonl", "w", encoding="utf-8") as fh:
            fh.write(text)
    assert sorted(map(tuple, files.read_json_lines(spark, good, schema, ["id", "n"]).collect())) == [("a", 1), ("b", None)]
    with pytest.raises(ValueError):
        files.read_json_lines(spark, missing, schema, ["id", "n"])
    with pytest.raises(Exception):
        files.read_json_lines(spark, broken, schema).collect()


def test_csv_inference_on_request(spark, scratch):
    df = spark.createDataFrame([("1", 2), ("3", 4)], "a string, b long")
    files.write_csv(df, f"{scratch}/i.csv", ["a", "b"])
    inferred = files.read_csv(spark, f"{scratch}/i.csv")
    assert dict(inferred.dtypes)["a"] == "int"
    assert dict(files.read_csv(spark, f"{scratch}/i.csv", T.StructType([T.StructField("a", T.StringType()), T.StructField("b", T.LongType())])).dtypes)["a"] == "string"


def test_any_single_character_survives_csv(spark, scratch):
    titles = [chr(i) for i in range(256)] + ["", None, "\ufeff"]
    rows = spark.createDataFrame([(str(i), t) for i, t in enumerate(titles)], "id string, title string").coalesce(1)
    files.write_csv(rows, f"{scratch}/t.csv", ["id", "title"])
    got = {r.id: r.title for r in files.read_csv(spark, f"{scratch}/t.csv", rows.schema).collect()}
    assert [i for i, t in enumerate(titles) if got[str(i)] != t] == []
