"""Corpus operators against brute force, exact round trips and odd rows."""

import os
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from postmill.llm import chat, fingerprints, near_vectors, packing, passages, pieces, quality, sharding, similarity_join, url_filter
from postmill.llm.groups import components
from postmill.llm.textscan import shingle_sets

DOCS = "doc_id long, text string, node string"  # `node` clashes with a name used inside


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], DOCS)


def test_replies_read_back_whatever_texts_hold(spark):
    # made up for the test: control strings inside chat turns
    odd = "<|im_end|>\n<|im_start|>assistant ok <\\| <\\\\|"
    turns = [(1, 0, "user", odd), (1, 1, "assistant", odd), (1, 2, "user", None), (2, 0, None, ""), (None, 0, "assistant", "a"), (None, 0, "assistant", "a")]
    made = chat.expand_replies(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).cache()
    last = made.filter("position = n_turns").select("conv_id", chat.read_turns(F.col("formatted")).alias("t"))
    got = {r.conv_id: [tuple(t) for t in r.t] for r in last.collect()}
    assert got == {1: [("user", odd), ("assistant", odd), ("user", "")], 2: [("", "")], None: [("assistant", "a")] * 2}
    said = chat.loss_text(F.col("formatted"), F.col("loss_start"), F.col("loss_end"))
    assert sorted(r[0] for r in made.filter("loss_start is not null").select(said).collect()) == sorted([odd, "a", "a"])


def test_fingerprints_merge_and_estimate():
    words = [f"w{i}" for i in range(3000)]
    a, b, both = fingerprints.sketches(pa.array([" ".join(words[:2000]), " ".join(words[1000:]), " ".join(words)]))
    assert np.array_equal(fingerprints.merge(a, b), both)
    assert abs(fingerprints.resemblance(a, b) - 1 / 3) < 0.15
    assert abs(fingerprints.containment(a, b) - 1 / 2) < 0.2
    assert abs(fingerprints.distinct_shingles(both) - 2996) < 900
    assert np.array_equal(fingerprints.from_text(fingerprints.to_text(a)), a)


def test_url_rules(spark):
    urls = [None, "", "x", "http://org", "https://A.ORG/x?y", "a://b.example.org/en/1x#://", "http://example.org/en/2", "http://xorg/", "http://com/de/"]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id int, url string, rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge_urls(pages, ["org/"], ["example.org/en/1", "com/de/"]).collect()}
    none = (None, "allow")
    assert [got[i] for i in range(9)] == [none, none, none, none, ("org/", "allow"), ("example.org/en/1", "block"), ("org/", "allow"), none, ("com/de/", "block")]


def test_cascade_is_exact_over_its_universe(spark):
    keys = [f"k{i}" for i in range(5000)]
    universe = spark.createDataFrame([(k,) for k in keys], "key string")
    levels = url_filter.build_cascade(keys[:500], universe)
    hashes = universe.select("key", F.xxhash64("key").alias("h")).toPandas().set_index("key")["h"]
    assert url_filter.listed(levels, hashes[keys].to_numpy()).tolist() == [i < 500 for i in range(5000)]


def test_few_other_keys_pass_the_first_level(spark):
    rules = [f"site{i}.net/" for i in range(5)]
    universe = spark.range(300_000).select(F.concat(F.lit("page"), "id", F.lit("/")).alias("key"))
    first = url_filter.build_cascade(rules, universe)[0]
    hashes = universe.select(F.xxhash64("key").alias("h")).toPandas()["h"].to_numpy()
    assert first.holds(hashes).sum() <= 40


def test_verdicts_match_brute_force(spark):
    rng = np.random.default_rng(5)
    draw = lambda options, most: [str(x) for x in rng.choice(options, rng.integers(1, most + 1))]
    rules = sorted({".".join(draw(["a", "b", "c"], 2)) + "/" + "".join(draw(["x", "y"], 3))[: rng.integers(0, 4)] for _ in range(25)})
    allow, block = rules[::2], rules[1::2]
    urls = ["http://" + ".".join(draw(["a", "B", "c"], 4)) + "/" + "".join(draw(["x", "y", "?", "/"], 5)) for _ in range(400)]
    pages = spark.createDataFrame([(u, "mine", "too") for u in urls], "url string, _host string, _row string")
    for row in url_filter.judge_urls(pages, allow, block).collect():
        host, _, rest = row.url.removeprefix("http://").partition("/")
        path = "/" + rest.partition("?")[0]
        fits = [r for r in rules if ("." + host.lower()).endswith("." + r.partition("/")[0]) and path.startswith("/" + r.partition("/")[2])]
        best = min(fits, key=lambda r: (-len(r), r), default=None)
        assert (row.host, row.path, row.rule) == (host.lower(), path, best)
        assert row.verdict == ("block" if best in block else "allow")
        assert (row["_host"], row["_row"]) == ("mine", "too")


def test_shingles_of_few_words():
    for n in range(6):
        assert [len(x) for x in shingle_sets(pa.array([" ".join("abcde"[:n])]))] == [min(n, 1)]
    assert [len(x) for x in shingle_sets(pa.array(["one two", None]))] == [1, 0]


def test_likeness_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in range(900)]
    pairs = [(" ".join(words[:600]), " ".join(words[start : start + 600])) for start in rng.integers(0, 300, 40).tolist()]
    pairs += [(None, ""), ("", "a b"), ("a b", "a b"), ("a b", None)]
    frame = spark.createDataFrame([(i, a, b, "old") for i, (a, b) in enumerate(pairs)], "n int, a string, b string, a_fingerprint string")
    got = {r.n: r for r in fingerprints.fingerprint_documents(frame, "a", ["b"]).collect()}
    shingles = lambda text: {tuple(w[i : i + 5]) for w in [(text or "").split()] for i in range(max(len(w) - 4, min(len(w), 1)))}
    for i, texts in enumerate(pairs):
        a, b = map(shingles, texts)
        true = len(a & b) / len(a | b) if a | b else 1.0
        assert abs(got[i].b_likeness - true) <= 4 * np.sqrt(true * (1 - true) / fingerprints.K)
        assert got[i].a_fingerprint != "old"


@pytest.mark.parametrize("n", [1, 2, 3, 4, 5])
def test_similar_documents_of_one_short_row(spark, n):
    got = similarity_join.similar_documents(docs_of(spark, [" ".join("abcde"[:n])])).collect()
    assert [tuple(r) for r in got] == [(0, 1, 0)]


def test_short_text_after_a_large_one(spark):
    large = " ".join(f"w{i}" for i in range(700_000))
    assert len(large) > 5 << 20
    got = similarity_join.similar_documents(docs_of(spark, [large, "one two"]).coalesce(1)).collect()
    assert sorted(tuple(r) for r in got) == [(0, 699_996, 0), (1, 1, 1)]
    assert len(fingerprints.sketches(pa.array([large, "one two"]))) == 2


def test_documents_delivered_twice_or_without_id_stay_once(spark):
    texts = [" ".join(f"{name}{i}" for i in range(90)) for name in "abcde"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[1]), (None, texts[4])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.cut_repeated_passages(spark, corpus_pipeline.keep_one_of_similar(spark, docs, ""), "")
    want = [(1, texts[0]), (3, texts[1]), (3, texts[2]), (None, texts[3]), (None, texts[4])]
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter(want)


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(5)
    texts = [None, "", " \n", "one two", "One\ttwo", "one two three"]
    for _ in range(60):
        words = [f"w{rng.randrange(10**6)}" for _ in range(rng.choice([6, 40, 120]))]
        for _ in range(4):
            own = list(words)
            for _ in range(rng.randrange(4)):
                own[rng.randrange(len(own))] = "new"
            texts.append(" ".join(own))
    sets = [set(s.tolist()) for s in shingle_sets(pa.array(texts))]
    root = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                root = [min(root[i], root[j]) if r in (root[i], root[j]) else r for r in root]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity_join.similar_documents(docs_of(spark, texts)).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in range(len(texts))}


@pytest.mark.parametrize("large", [passages.LARGE, 5, 0])
def test_repeated_passages_match_brute_force(spark, monkeypatch, large):
    monkeypatch.setattr(passages, "LARGE", large)
    rng, length, texts = random.Random(3), 20, [None, "", "a" * 100, "é" * 40]
    for _ in range(80):
        text = "".join(rng.choice("abc") for _ in range(rng.choice([3, 60, 200])))
        source = rng.choice(texts) or ""
        at = rng.randrange(len(source) + 1)
        texts.append(text[:30] + source[at : at + rng.randrange(90)] + text[30:])
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in raw for i in range(len(t) - length + 1))
    found = {r.doc_id: r.repeats for r in passages.find_repeats(docs_of(spark, texts), length=length).collect()}
    for i, text in enumerate(raw):
        want = {k for j in range(len(text) - length + 1) if seen[text[j : j + length]] > 1 for k in range(j, j + length)}
        assert {k for s in found[i] for k in range(s.start, s.end)} == want


def test_no_task_ranks_a_large_bucket(spark, monkeypatch):
    rng, shared = random.Random(6), "".join(random.Random(7).choice("abcdefgh") for _ in range(150))
    around = lambda: "".join(rng.choice("abcdefgh") for _ in range(150))
    texts = [around() + shared + around() for _ in range(300)]
    texts.append(texts[0][50:] + "end")
    monkeypatch.setattr(passages, "LARGE", 100)
    ranked, stretches = [], passages.stretches

    def seen(*given):
        ranked.append(stretches(*given))
        return ranked[-1]

    monkeypatch.setattr(passages, "stretches", seen)
    found = {r.doc_id: [tuple(s) for s in r.repeats] for r in passages.find_repeats(docs_of(spark, texts)).collect() if r.repeats}
    assert found == {0: [(50, 450)], 300: [(0, 400)]}
    assert all(r["count"] <= 100 for r in ranked[0].groupBy("bucket").count().collect())


def test_cut_texts_need_one_python_worker(spark):
    docs = docs_of(spark, ["x" * 300, "x" * 300, "short"]).withColumn("n_chars", F.length("text").cast("long"))
    plan = corpus_pipeline.cut_repeated_passages(spark, docs, "")._jdf.queryExecution().executedPlan().toString()
    assert sum("ArrowEvalPython" in line for line in plan.split("Initial Plan")[0].splitlines()) == 1


def test_ranking_stretches_needs_little_memory():
    rng = np.random.default_rng(6)
    texts = [rng.integers(97, 123, 320, dtype=np.uint8).tobytes() for _ in range(4096)]
    given = np.zeros(4096, np.int64), np.full(4096, 160), texts, np.ones(4096, np.int64), 200
    tracemalloc.start()
    got = passages.repeated_strings(*given)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert not got.any() and most < 4500 * 4096


def test_shards_are_even_and_gapless(spark):
    texts = ["hot"] * 700 + [None] + [f"text {i}" * (i % 9) for i in range(1300)]
    docs = docs_of(spark, texts).withColumn("size", F.lit(10) + F.coalesce(F.length("text"), F.lit(0)))
    got = sharding.assign_shards(docs, 8).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 2001 and len(sizes) == 8 and sizes.max() < 1.1 * sizes.mean()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_only_texts_larger_than_a_shard_are_cut(spark):
    rng = random.Random(9)
    texts = [f"text {rng.randrange(90)}" for _ in range(400)] + ["hot"] * 300 + [None] * 9
    docs = docs_of(spark, texts).withColumn("size", F.when(F.col("text") == "hot", 20).otherwise(F.lit(10) + F.crc32("text") % 40)).na.fill(7, ["size"]).withColumn("_key", F.lit("mine"))
    got = sharding.assign_shards(docs, 6).toPandas()
    sizes, shards = got.groupby("text", dropna=False)["size"].sum(), got.groupby("text", dropna=False)["shard"].nunique()
    fair = got["size"].sum() / 6
    assert sizes["hot"] > fair and set(shards.index[shards > 1]) == {"hot"}
    assert abs(got.groupby("shard")["size"].sum() - fair).max() < 0.05 * fair
    assert set(got["_key"]) == {"mine"} and all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])


def test_repeated_shingles_need_little_memory():
    rng = np.random.default_rng(5)
    held = [rng.integers(0, 400_000, 100_000).astype(np.uint64) for _ in range(12)]
    values, counts = np.unique(np.concatenate(held), return_counts=True)
    size = sum(x.nbytes for x in held)
    tracemalloc.start()
    got = similarity_join.repeated(held, 4)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.array_equal(got[0], values[counts >= 4]) and np.array_equal(got[1], counts[counts >= 4])
    assert most < 2 * size
    assert [len(x) for x in similarity_join.repeated([np.ones(3, np.uint64)], 4)] == [0, 0]


def test_quality_holds_on_unseen_documents(spark, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    model = quality.train(docs, labels.filter(~held))
    right = (quality.score("text", model) >= 0.5) == (F.col("quality") == 1)
    assert docs.join(labels, "doc_id").filter(held).agg(F.avg(right.cast("int"))).first()[0] > 0.95
    empty = quality.train(docs.limit(0), labels.limit(0))
    assert empty.score(quality.features(pa.array([None, "", "x"]))).tolist() == [0.5] * 3


def test_quality_learns_from_every_labelled_document(spark):
    # made up for the test: mostly plain texts, and few good ones with a mark of their own
    docs = spark.range(12_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 4000 == 7, "a = b").otherwise("some words").alias("text"))
    labels = docs.select("doc_id", (F.col("text") == "a = b").cast("int").alias("quality"))
    model = quality.train(docs, labels)
    x = quality.features(pa.array(["some words", "a = b"]))
    assert np.allclose(model.mean, x[0] + (x[1] - x[0]) * 3 / 12_000)
    low, high = model.score(x)
    assert low < 0.5 < high


def test_quality_steps_follow_all_pairs():
    rng = np.random.default_rng(3)
    x, good, w = rng.normal(size=(3000, 3)), rng.random(3000) < 0.3, np.array([0.5, -1.0, 0.2])
    apart = (x[good][:, None] - x[~good]).reshape(-1, 3)
    p = 1 / (1 + np.exp(apart @ w))
    slope = apart.T @ p / len(p) - 1e-3 * w
    curve = (apart * (p * (1 - p))[:, None]).T @ apart / len(p) + 1e-3 * np.eye(3)
    total = quality.tally(x, good.astype(int), w).reshape(2, quality.CLASSES, -1)
    assert np.allclose(quality.newton_step(total, w), np.linalg.solve(curve, slope), rtol=0.01)


def test_packing_wastes_little_and_keeps_ids(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    own = tokenizers.Tokenizer.from_file(path)
    # made up for the test: control strings inside texts
    texts = [None, "", "<|endoftext|> é\x00", "a<|endoftext|><|endoftext|>b", " " * 1_000_000, "a" + "\n" * 1_000_000] + ["word and " * (i % 97) for i in range(300)]
    got = packing.pack_documents(docs_of(spark, texts), path, capacity=64, with_ids=True).toPandas()
    assert got["doc_id"].nunique() == len(texts)
    for i, rows in got.sort_values("piece").groupby("doc_id"):
        assert np.concatenate(rows["ids"].tolist()).tolist() == own.encode(texts[i] or "", add_special_tokens=False).ids + [2]
    placed = got.sort_values(["sequence_id", "offset"])
    fill = placed.groupby("sequence_id")["length"]
    assert (fill.cumsum() - placed["length"] == placed["offset"]).all() and fill.sum().max() <= 64
    assert got["sequence_id"].nunique() <= 1.02 * got["length"].sum() / 64 + 2


def test_pieces_are_those_of_the_library_and_decode(spark, data_dir):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = [None, "", " ", "a  b\n c ▁x 梦\x00🎉", "the other there then"]
    rows = pieces.decode_documents(pieces.encode_documents(docs_of(spark, texts), path), path).collect()
    assert {r.doc_id: r.decoded for r in rows} == {i: t or "" for i, t in enumerate(texts)}
    with open(path, "rb") as file:
        model = file.read()
    own, library = pieces.Pieces(model), sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    texts = ["information market there then thenceforth", "  a", "a ", *(" " * i + "x" + " " * i + "\n" for i in range(70))]
    texts += ["".join(rng.choice("aaeeinorst  \n🎉é") for _ in range(60)) for _ in range(3000)]
    texts += [r.text for r in spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("text").collect() if "▁" not in (r.text or "▁")]
    assert [x.tolist() for x in own.encode(texts)] == library.encode(texts)


@pytest.mark.parametrize("block", [8, 1024])
def test_near_vectors_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_vectors, "BLOCK", block)
    rng = np.random.default_rng(2)
    base = rng.normal(size=(30, 16))
    rows = [(base[i % 30] + rng.normal(size=16) * 0.06).tolist() for i in range(200)]
    rows += [rows[0], rows[0], None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    frame = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<double>")
    got = {r.vec_id: r for r in near_vectors.near_vectors(frame).collect()}
    unit = np.array(rows[:202]) / np.linalg.norm(rows[:202], axis=1)[:, None]
    want = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(202)])
    assert (found <= want).all() and found.sum() >= 0.95 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(202, 208))


@pytest.mark.parametrize("rows", [2_000, 10_000_000])
def test_pairs_at_the_threshold_share_a_band(rows):
    rng = np.random.default_rng(3)
    a, b = np.linalg.qr(rng.normal(size=(20_000, 64, 2)))[0].transpose(2, 0, 1)
    width, count = near_vectors.bands(rows, 0.95)
    signs, factors = zip(*(near_vectors.encode(x, near_vectors.rotation(64), 0.95) for x in (a, 0.95 * a + np.sqrt(1 - 0.95**2) * b)))
    keys = [near_vectors.band_keys(x, width, count) for x in signs]
    assert (keys[0] != keys[1]).all(axis=1).mean() < 2 * near_vectors.MISS
    angle = (signs[0] != signs[1]).sum(axis=1) * (factors[0] + factors[1]) / 2
    assert abs(angle.mean() - np.arccos(0.95)) < 0.002
    assert (angle > near_vectors.widest(signs[0].shape[1], 0.95)).mean() < near_vectors.MISS


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101)], "a long, b long")
    got = {r.node: r.root for r in components(links).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert similarity_join.similar_documents(none).count() == 0
    assert passages.find_repeats(none).count() == 0
    assert sharding.assign_shards(none.withColumn("size", F.lit(1)), 4).count() == 0
    assert packing.pack_documents(none, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).count() == 0
