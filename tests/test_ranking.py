"""Global ranks, keyset pages and paged extraction against brute force."""

import random

from postmill.operators import ranking


def candidates(spark, n=2500, seed=3):
    rnd = random.Random(seed)
    # made up for the test: many records sharing a few seconds
    rows = [(f"id{i}", i, 1000 + rnd.randint(0, 40), "u", "t") for i in range(n)]
    return rows, spark.createDataFrame(rows, "id string, id_num long, created_utc long, author string, title string")


def test_global_rank_matches_sort(spark):
    rows, df = candidates(spark)
    got = {r.id: r.rank for r in ranking.global_rank(df, ["created_utc", "id_num"], "rank", partitions=5).collect()}
    order = sorted(rows, key=lambda r: (r[2], r[1]))
    assert got == {r[0]: i + 1 for i, r in enumerate(order)}


def test_paged_walk_equals_cursor_loop(spark):
    rows, df = candidates(spark)
    got = {r.id: (r.page, r.pos) for r in ranking.paged_extraction(df, 1000).collect()}
    walk, cursor, page = {}, (0, 0), 1
    while True:
        batch = ranking.keyset_page(df, cursor, 1000).orderBy("rank").collect()
        if not batch:
            break
        for r in batch:
            walk[r.id] = (page, r.rank)
        cursor, page = (batch[-1].created_utc, batch[-1].id_num), page + 1
    assert got == walk and len(walk) == len(rows)
