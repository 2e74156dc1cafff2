"""Day-partitioned tables: window replacement, deletes and appends."""

import datetime as dt
import uuid

import pytest

from postmill.config import Window
from postmill.sources import tables

DDL = "id STRING, v BIGINT, d DATE"


def table(spark, scratch):
    db = f"t_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{scratch}/wh")
    name = f"{db}.posts"
    tables.create_partitioned_table(spark, name, DDL, "d")
    return name


def rows(spark, items):
    return spark.createDataFrame([(i, v, dt.date.fromisoformat(d)) for i, v, d in items], DDL)


def content(spark, name):
    return sorted((r.id, r.v, r.d.isoformat()) for r in spark.table(name).collect())


BEFORE = [("a", 1, "2022-03-05"), ("b", 2, "2022-03-06"), ("c", 3, "2022-03-07"), ("d", 4, "2022-03-13")]
WEEK = Window.of_dates("2022-03-06", "2022-03-13")


def test_replace_window_clears_days_without_rows(spark, scratch):
    name = table(spark, scratch)
    tables.append(spark, name, rows(spark, BEFORE))
    batch = rows(spark, [("x", 9, "2022-03-06")])
    tables.replace_window(spark, name, batch, "d", WEEK)
    after = [("a", 1, "2022-03-05"), ("d", 4, "2022-03-13"), ("x", 9, "2022-03-06")]
    assert content(spark, name) == sorted(after)
    tables.replace_window(spark, name, batch, "d", WEEK)
    assert content(spark, name) == sorted(after)
    tables.replace_window(spark, name, rows(spark, []), "d", WEEK)
    assert content(spark, name) == sorted([("a", 1, "2022-03-05"), ("d", 4, "2022-03-13")])


def test_out_of_window_batch_is_rejected_before_writing(spark, scratch):
    name = table(spark, scratch)
    tables.append(spark, name, rows(spark, BEFORE))
    with pytest.raises(ValueError):
        tables.replace_window(spark, name, rows(spark, [("x", 9, "2022-03-06"), ("y", 9, "2022-03-13")]), "d", WEEK)
    assert content(spark, name) == sorted(BEFORE)


def test_window_bounds_are_half_open():
    assert WEEK.start == 1646524800 and WEEK.end == 1647129600
    assert WEEK.first_day == dt.date(2022, 3, 6) and WEEK.last_day == dt.date(2022, 3, 12)


def test_delete_range_and_append(spark, scratch):
    name = table(spark, scratch)
    tables.append(spark, name, rows(spark, BEFORE + BEFORE[:1]))
    tables.delete_date_range(spark, name, "d", dt.date(2022, 3, 6), dt.date(2022, 3, 12))
    expect = sorted([BEFORE[0], BEFORE[0], BEFORE[3]])
    assert content(spark, name) == sorted((i, v, d) for i, v, d in expect)
    tables.delete_date_range(spark, name, "d", dt.date(2022, 3, 6), dt.date(2022, 3, 12))
    assert len(content(spark, name)) == 3


def test_files_of_replaced_days_outlive_a_load(spark, scratch):
    name = table(spark, scratch)
    tables.append(spark, name, rows(spark, BEFORE[1:2]))
    for version in range(2):
        files = spark.table(name).inputFiles()  # what a query planned before the load reads
        old = content(spark, name)
        tables.replace_window(spark, name, rows(spark, [("x", version, "2022-03-06")]), "d", WEEK)
        assert content(spark, name) == [("x", version, "2022-03-06")]
        assert [(r.id, r.v) for r in spark.read.parquet(*files).collect()] == [r[:2] for r in old]
    tables.append(spark, name, rows(spark, [("y", 5, "2022-03-06")]))
    assert len(content(spark, name)) == 2


def test_partitions_of_a_loaded_window_can_be_replaced(spark, scratch):
    name = table(spark, scratch)
    tables.replace_window(spark, name, rows(spark, BEFORE[1:3]), "d", WEEK)
    tables.replace_partitions(spark, name, rows(spark, [("z", 7, "2022-03-06")]), ["d"], [(dt.date(2022, 3, d),) for d in (6, 7)])
    assert content(spark, name) == [("z", 7, "2022-03-06")]
