"""Reply trees of long chains, loops and missing parents against brute force."""

import random

from postmill.operators import threads

COMMENTS = "id string, link_id string, parent_id string, retrieved_utc long, depth string"


def brute(parents):
    """(depth, top_id, replies, descendants) of every comment by walking each chain."""
    out = {i: [None, None, 0, 0] for i in parents}
    for i in parents:
        seen, at = [i], i
        while (up := parents[at]).startswith("t1_") and up[3:] in parents and up[3:] not in seen:
            at = up[3:]
            seen.append(at)
        if up.startswith("t3_"):
            out[i][:2] = len(seen), at
        for other in seen[1:]:
            out[other][3] += 1
        if parents[i].startswith("t1_") and parents[i][3:] in parents and parents[i][3:] != i:
            out[parents[i][3:]][2] += 1
    return {i: tuple(v) for i, v in out.items()}


def trees(spark, parents):
    rows = [(i, "t3_p", up, 5, "x") for i, up in parents.items()]
    rows += [(i, "t3_p", "t3_old", 1, "x") for i in list(parents)[::7]]  # an earlier capture elsewhere
    got = threads.reply_trees(spark.createDataFrame(rows, COMMENTS)).collect()
    assert len(got) == len(parents)
    return {r.id: tuple(r)[2:] for r in got}


def test_random_threads_match_brute_force(spark):
    rng = random.Random(3)
    parents = {f"c{i}": rng.choice(["t3_p", "t1_gone", "x", *[f"t1_c{rng.randrange(max(i, 1))}"] * 9]) for i in range(300)}
    # Loops of several lengths with replies below them, and a comment that replies to itself.
    parents |= {f"l{i}": f"t1_l{(i + 1) % 5}" for i in range(5)} | {"m0": "t1_m1", "m1": "t1_m0", "self": "t1_self", "C1": "t1_c1"}
    parents |= {f"n{i}": f"t1_{'l2' if i == 0 else f'n{i - 1}'}" for i in range(20)} | {"s1": "t1_self", "s2": "t1_s1"}
    assert trees(spark, parents) == brute(parents)


def test_rounds_grow_with_the_logarithm_of_the_longest_chain(spark, monkeypatch):
    rounds, doubled = [], threads._doubled
    monkeypatch.setattr(threads, "_doubled", lambda chains: rounds.append(1) or doubled(chains))
    parents = {"c0": "t3_p"} | {f"c{i}": f"t1_c{i - 1}" for i in range(1, 200)}
    assert trees(spark, parents) == {f"c{i}": (i + 1, "c0", int(i < 199), 199 - i) for i in range(200)}
    assert len(rounds) == 8


def test_no_comments(spark):
    assert threads.reply_trees(spark.createDataFrame([], COMMENTS)).count() == 0
