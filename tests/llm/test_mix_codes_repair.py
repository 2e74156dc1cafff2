"""Source mixing, vector codes and conversation repair against brute force, with odd rows."""

import heapq
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from postmill.llm import conversation_repair, mixing, vector_codes

MIXED = "doc_id long, source string, size long, target string, _source string"  # names used inside


def test_a_mix_follows_weights_up_to_the_limit(spark):
    rows = [(i, None if i % 4 == 3 else "abc"[i % 4], 5 + i * 7 % 40, "x", "y") for i in range(2000)]
    rows += [(5000 + i, "tiny", 10, "x", "y") for i in range(9)] + [(6000, "a", None, "x", "y"), (6001, "a", 0, "x", "y"), (None, "b", 30, "x", "y")] * 2
    rows += [(7000, "unweighted", 50, "x", "y")]
    docs = spark.createDataFrame(rows, MIXED)
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 4.0), (None, 1.0), ("tiny", 2.0), ("absent", 1.0)], "source string, weight double")
    mixed = mixing.mix_sources(docs, weights)
    assert mixed.columns == ["doc_id", "source", "size", "_source", "source_size", "target", "copies"]
    got = mixed.collect()
    assert Counter(r.doc_id for r in got) == Counter(r[0] for r in rows) and {r._source for r in got} == {"y"}
    total = sum(r[2] or 0 for r in rows)
    sizes, taken, targets = Counter(), Counter(), {}
    for r in got:
        sizes[r.source] += r.size or 0
        taken[r.source] += (r.size or 0) * r.copies
        targets[r.source] = r.target
        assert 0 <= r.copies <= 3
    share = (total - 3 * sizes["tiny"]) / 8
    want = {"a": share, "b": 2 * share, "c": min(4 * share, 3 * sizes["c"]), None: share, "tiny": 270, "unweighted": 0}
    if want["c"] < 4 * share:
        share = (total - 270 - want["c"]) / 4
        want |= {"a": share, "b": 2 * share, None: share}
    assert targets == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= max(0.002 * want[s], 20) for s in want)
    again = mixing.mix_sources(docs.repartition(5), weights).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, got))
    assert mixing.repeated(mixed).count() == sum(r.copies for r in got)


def test_a_source_of_few_large_documents_comes_near(spark):
    docs = spark.createDataFrame([(i, s, n) for i, (s, n) in enumerate([("a", 900), ("a", 700), ("a", 400), ("b", 2000)])], "doc_id int, source string, size int")
    weights = spark.createDataFrame([("a", 3), ("b", 1)], "source string, weight int")
    got = mixing.mix_sources(docs, weights).collect()  # a: 3,000 of 2,000 words, b: 1,000 of 2,000
    assert abs(sum(r.size * r.copies for r in got if r.source == "a") - 3000) <= 200


def test_nearest_entries_match_all_distances():
    rng = np.random.default_rng(1)
    for width, spread in [(1, 5), (4, 3), (4, 200), (6, 1 << 27)]:
        entries = rng.integers(-spread, spread, (64, width))
        entries[40:] = entries[rng.integers(0, 40, 24)]  # repeated entries: the lower number wins
        queries = np.concatenate([entries, rng.integers(-spread, spread, (3000, width))])
        squares = ((queries[:, None].astype(object) - entries[None]) ** 2).sum(axis=2).astype(np.int64)
        number, square = vector_codes.EntryTree(entries).nearest(queries)
        assert (number == squares.argmin(axis=1)).all() and (square == squares.min(axis=1)).all()


def test_the_tree_rules_out_most_entries(monkeypatch):
    rng = np.random.default_rng(2)
    entries, compared, squares = rng.integers(-100, 100, (64, 2)), [], vector_codes._squares
    tree = vector_codes.EntryTree(entries)
    monkeypatch.setattr(vector_codes, "_squares", lambda a, b: compared.append(len(a) * len(b)) or squares(a, b))
    tree.nearest(rng.integers(-100, 100, (1000, 2)))
    assert sum(compared) < 0.5 * 64_000


def test_vectors_are_compressed_like_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 32))
    rows = [(i, v.tolist(), "mine") for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 32, [float("nan")] * 32, [float("inf")] * 32, [1.0] * 16, [1e300] * 32]
    frame = spark.createDataFrame(rows + [(1000 + i, v, "mine") for i, v in enumerate(odd)], "vec_id long, embedding array<double>, _coded string")
    codebooks = vector_codes.train_codebooks(frame)
    got = {r.vec_id: r for r in vector_codes.compress_vectors(frame, codebooks).collect()}
    assert set(got) == {*range(400), 1006} and got[0]._coded == "mine"
    whole = np.vstack([np.floor(vectors * 256), np.full(32, 1 << 27)]).astype(np.int64).reshape(401, 16, 2)
    entries = whole[:64].transpose(1, 0, 2).copy()
    nearest = lambda: ((whole[:, :, None] - entries[None]) ** 2).sum(axis=3)
    for _ in range(2):
        own = nearest().argmin(axis=2)
        for part in range(16):
            for entry in range(64):
                if (own[:, part] == entry).any():
                    entries[part, entry] = whole[own[:, part] == entry, part].sum(axis=0) // (own[:, part] == entry).sum()
    assert (codebooks.entries == entries).all()
    squares = nearest()
    for i, name in enumerate([*range(400), 1006]):
        assert list(got[name].code) == squares[i].argmin(axis=1).tolist() and got[name].error == squares[i].min(axis=1).sum()
    codes = np.array([list(got[i].code) for i in range(400)])
    assert np.abs(vector_codes.decompress(codes, codebooks) - vectors).mean() < 0.5 * np.abs(vectors).mean()
    assert vector_codes.train_codebooks(frame.limit(0)) is None


def cheapest(turns):
    """Cost and letters of the cheapest edits, by trying them in order of cost, then letters."""
    heap, done = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, at = heapq.heappop(heap)
        if (i, at) in done:
            continue
        done.add((i, at))
        if i == len(turns) and at in (0, 3):
            return cost, letters
        after = 3 if at == 2 else 2
        heapq.heappush(heap, (cost + 2, letters + "I", i, after))
        if i < len(turns):
            role, fault = divmod(int(turns[i]), 4)
            heapq.heappush(heap, (cost + 3, letters + "D", i + 1, at))
            if fault < 2:
                heapq.heappush(heap, (cost + 2 + fault, letters + "R", i + 1, after))
                if role == after or (role, at) == (1, 0):
                    heapq.heappush(heap, (cost + fault, letters + "K", i + 1, role))


def test_plans_are_the_cheapest_and_first_in_order():
    rng = np.random.default_rng(8)
    for n in range(1500):
        runs = rng.integers(1, 9, rng.integers(0, 6))
        turns = np.repeat(rng.integers(0, 16, len(runs)), runs).astype(np.int8)
        assert conversation_repair.plan(turns) == cheapest(turns), turns


def test_a_very_long_run_is_planned_at_once():
    cost, letters = conversation_repair.plan(np.full(1_000_001, 2 * 4, dtype=np.int8))  # users only
    assert len(letters) >= 1_000_001 and cost == 2 * letters.count("I") + 2 * letters.count("R") + 3 * letters.count("D")
    assert cost == 2 * 500_000 + 2


def test_repaired_turns(spark):
    # chat turns made up for the test
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 1, "user", "Hi."), (1, 3, "assistant", "Hello"), (1, 4, "assistant", " \n"),
        (2, 5, "assistant", "Well."), (2, None, "user", "First?"), (3, 0, "tool", "ok."), (4, 0, None, None), (None, 1, "user", "Who?"), (5, 0, "system", "Alone."),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, place string")
    plans, repaired = conversation_repair.repair_conversations(frame)
    got = {r.conversation: tuple(r)[1:] for r in plans.collect()}
    assert got == {
        "1": (1, 1, 1, 2, 7, "KKDKD"), "2": (0, 0, 0, 0, 0, "KK"), "3": (0, 0, 0, 0, 3, "D"), "4": (1, 0, 0, 0, 3, "D"),
        None: (0, 0, 0, 0, 2, "KI"), "5": (0, 0, 0, 0, 3, "D"),
    }
    rows = [tuple(r)[1:] for r in repaired.filter("conversation is null").collect()]
    assert rows == [("K", "user", "Who?"), ("I", "assistant", "")]
    hashes = {r.conversation: r.repaired_sha256 for r in conversation_repair.conversation_hashes(repaired).collect()}
    sha = lambda text: spark.range(1).select(F.sha2(F.lit(text), 256)).first()[0]
    assert hashes["1"] == sha("system:Be kind.\nuser:Hi.\nassistant:Hello") and hashes["4"] == sha("")
    assert hashes[None] == sha("user:Who?\nassistant:")
    plans, repaired = conversation_repair.repair_conversations(frame.limit(0))
    assert plans.count() == repaired.count() == 0
