"""Link documents whose sets of word shingles are similar, without loss.

The set of a document holds its distinct 5-word shingles. Two documents link
when the Jaccard similarity of their sets reaches a threshold; the result names
each document's connected component. Work is done in these steps:

1. Documents with equal sets collapse to one node (a combinable aggregation),
   so groups of exact copies cost nothing later.
2. Two sets as similar as asked must share a shingle among the first
   ``n - ceil(t n) + 1`` of each, in any order all documents agree on. Frequent
   shingles come last in that order, so shared boilerplate makes few candidates.
3. Nodes that share such a shingle meet in the tile of the smallest of them,
   cut into bands of similar set size and into blocks of bounded size.
4. Within a tile, bit counts of hashed bitmap signatures bound each overlap from
   above. Only nodes with a partner left get their sorted shingle arrays, and
   these are intersected exactly.

Tiles return a spanning forest of their links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.llm.groups import Forest, components, first_of_key, in_blocks, map_groups
from postmill.llm.textscan import mix, parts, shingle_sets
from postmill.session import materialize

# Shingles placed last in the order: at most this many, as one broadcast array of 8 bytes each.
FREQUENT_SHINGLES = 1 << 17
# A task reports shingles that this many of a batch's texts hold.
LOCAL_REPEATS = 4
BLOCK = 2048


def node_key(values: np.ndarray) -> int:
    """One 64-bit key for a whole shingle set."""
    total = mix(values).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(values))
    return int(mix(total).view(np.int64)[0])


def signature(values: np.ndarray) -> np.ndarray:
    """A bitmap with one hashed bit per shingle, four to eight bits wide for each."""
    words = 1 << max(0, math.ceil(math.log2(max(len(values), 1) / 16)))
    bits = np.zeros(words * 64, dtype=np.uint8)
    bits[(values & np.uint64(words * 64 - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").view(np.uint64)


def fold(bits: np.ndarray, words: int) -> np.ndarray:
    """The same bitmap at a smaller power-of-two width."""
    return np.bitwise_or.reduce(bits.reshape(-1, words), axis=0)


def repeated(held: list[np.ndarray], times: int) -> tuple[np.ndarray, np.ndarray]:
    """Values that the arrays hold at least ``times`` times in all, and how often.

    Empties ``held`` and sorts in place, so that little more than one copy is in memory.
    """
    values = np.empty(sum(map(len, held)), dtype=np.uint64)
    end = len(values)
    while held:
        last = held.pop()
        values[end - len(last) : end] = last
        end -= len(last)
    values.sort()
    later = values[times - 1 :]
    often = np.unique(later[later == values[: len(later)]])
    return often, np.searchsorted(values, often, side="right") - np.searchsorted(values, often)


def frequent_shingles(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """Shingles many documents hold, counted over all texts; at most ``FREQUENT_SHINGLES``.

    They only steer the order of shingles, so a missing one costs time, never a link.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.concatenate([np.empty(0, np.uint64), *shingle_sets(part.column(0), size)]) for part in parts(batch, 0)]
            values, counts = repeated(held, LOCAL_REPEATS)
            yield pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], ["shingle", "docs"])

    counts = docs.select(text).mapInArrow(count, "shingle long, docs long").groupBy("shingle").agg(F.sum("docs").alias("docs"))
    top = counts.orderBy(F.desc("docs"), "shingle").limit(FREQUENT_SHINGLES).select("shingle").collect()
    return np.sort(np.array([r.shingle for r in top], dtype=np.int64).view(np.uint64))


def describe(docs: DataFrame, key: str, text: str, size: int) -> DataFrame:
    """Per document: its key, set size, node and bitmap signature."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, 1)):
            sets = shingle_sets(batch.column(1), size)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([node_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.array([signature(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["id", "n", "node", "bits"],
            )

    return docs.select(F.col(key).cast("long"), text).mapInArrow(run, "id long, n long, node long, bits binary")


def prefix_shingles(docs: DataFrame, text: str, size: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """(shingle, node) for the leading shingles of every set, frequent ones last."""
    held = docs.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = held.value
        for batch in (part for whole in batches for part in parts(whole, 0)):
            keys, rows = [], []
            for own in shingle_sets(batch.column(0), size):
                if not len(own):
                    continue
                take = len(own) - (percent * len(own) + 99) // 100 + 1
                often = np.zeros(len(own), dtype=bool)
                if len(last):
                    often = last[np.minimum(np.searchsorted(last, own), len(last) - 1)] == own
                rare = own[~often]
                lead = rare[:take] if len(rare) >= take else np.concatenate([rare, own[often][: take - len(rare)]])
                keys.append(lead)
                rows.append(np.full(len(lead), node_key(own), dtype=np.int64))
            if keys:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(rows))], ["shingle", "node"]
                )

    return docs.select(text).mapInArrow(run, "shingle long, node long")


def _passing(group: pa.Table, percent: int) -> tuple[list[int], Iterator[tuple[int, np.ndarray]]]:
    """Rows of a tile by set size, and for each the later ones whose overlap may suffice."""
    n = group["n"].to_numpy()
    order = np.argsort(n, kind="stable")
    n = n[order]
    block = group["block"].to_numpy()[order]
    a, b = group["block_a"][0].as_py(), group["block_b"][0].as_py()
    if "bits" in group.column_names:
        own, packed = group["own_band"].to_numpy()[order], group["bits"].to_pylist()
        packed = [np.frombuffer(packed[i], dtype=np.uint64) for i in order]
    else:
        own, sets = np.ones(len(n), dtype=bool), group["shingles"].combine_chunks()
        packed = [signature(sets[i].values.to_numpy().view(np.uint64)) for i in order]
    words = min(map(len, packed))
    bits = np.stack([fold(x, words) for x in packed])
    ends = np.searchsorted(n * percent, n * 100, side="right")

    def later() -> Iterator[tuple[int, np.ndarray]]:
        for i in range(len(n)):
            rest = slice(i + 1, ends[i])
            if not own[i] or i + 1 >= ends[i]:
                continue
            apart = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum((n[i] + n[rest] - apart) // 2, n[i])
            fits = (100 + percent) * most >= percent * (n[i] + n[rest])
            if a != b:
                fits &= block[rest] != block[i]
            if fits.any():
                yield i, np.flatnonzero(fits) + i + 1

    return order.tolist(), later()


def tile_survivors(groups: Iterator[pa.Table], percent: int) -> Iterator[pa.RecordBatch]:
    """What bit counts leave of each tile: sets of nodes connected by possible links.

    A set is named after its members, so the same one from several tiles is one.
    """
    for group in groups:
        order, later = _passing(group, percent)
        label = np.arange(len(order))
        for i, js in later:
            met = np.unique(np.append(label[js], label[i]))
            if len(met) > 1:
                label[np.isin(label, met)] = met[0]
        nodes = group["node"].to_numpy()[order]
        by = np.argsort(label, kind="stable")
        for own in np.split(by, np.flatnonzero(np.diff(label[by])) + 1):
            if len(own) > 1:
                members = np.sort(nodes[own])
                name = np.full(len(own), node_key(members.view(np.uint64)))
                yield pa.RecordBatch.from_arrays([pa.array(name), pa.array(members)], ["center", "node"])


def tile_links(groups: Iterator[pa.Table], percent: int) -> Iterator[pa.RecordBatch]:
    """A spanning forest of the links of each tile, by exact intersection of sorted arrays."""
    for group in groups:
        order, later = _passing(group, percent)
        nodes = group["node"].to_numpy()[order]
        sets = group["shingles"].combine_chunks()
        sets = [sets[i].values.to_numpy() for i in order]
        known, links = Forest(len(order)), []
        for i, js in later:
            for j in js.tolist():
                if known.root(i) == known.root(j):
                    continue
                shared = len(sets[i]) + len(sets[j]) - len(np.union1d(sets[i], sets[j]))
                if (100 + percent) * shared >= percent * (len(sets[i]) + len(sets[j])):
                    known.join(i, j)
                    links.append((nodes[i], nodes[j]))
        if links:
            a, b = np.array(links, dtype=np.int64).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])


def _tiles(members: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Members by (center, band, block pair). A node is in its own size band and
    in the one below, whose members it may link with."""
    width = -math.log(percent / 100)
    band = F.floor(F.log("n") / F.lit(width) + F.lit(1e-9)).cast("int")
    banded = members.join(sizes, "node").withColumn("_band", band).withColumn("band", F.explode(F.array("_band", F.col("_band") - 1)))
    banded = banded.withColumn("own_band", F.col("band") == F.col("_band")).drop("_band")
    return in_blocks(banded, ["center", "band"], "node", BLOCK)


def shingle_links(docs: DataFrame, described: DataFrame, key: str, text: str, size: int, percent: int) -> DataFrame:
    """Links (``a``, ``b``) between nodes that connect whatever is similar enough."""
    frequent = frequent_shingles(docs, text, size)
    nodes = materialize(
        described.filter("node is not null").groupBy("node").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.first("bits").alias("bits"))
    )
    met = first_of_key(prefix_shingles(docs, text, size, percent, frequent), "shingle", "node", "center")
    met = materialize(met.filter("node <> center").select("center", "node").distinct())
    met = met.union(met.select("center", F.col("center").alias("node")).distinct())
    tiles = _tiles(met, nodes.select("node", "n"), percent).join(nodes.select("node", "bits"), "node")
    keys = ["center", "band", "block_a", "block_b"]
    left = materialize(map_groups(tiles, keys, lambda g: tile_survivors(g, percent), "center long, node long").distinct())

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in parts(whole, 0)):
            own = [s for s in shingle_sets(batch.column(0), size) if len(s)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([node_key(s) for s in own], pa.int64()), pa.array([s.view(np.int64) for s in own], pa.list_(pa.int64()))],
                ["node", "shingles"],
            )

    wanted = left.select("node").distinct().join(nodes, "node").select(F.col("id").alias(key))
    texts = docs.select(key, text).join(wanted, key, "left_semi").select(text)
    arrays = texts.mapInArrow(sets, "node long, shingles array<long>").dropDuplicates(["node"])
    tiles = in_blocks(left, ["center"], "node", BLOCK).join(arrays.withColumn("n", F.size("shingles")), "node")
    return map_groups(tiles, ["center", "block_a", "block_b"], lambda g: tile_links(g, percent), "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key
    reachable through links of at least ``percent`` percent similarity.

    A null or wordless text has an empty set and is its own component. Repeated
    rows are returned as often as they come. A row without a key links with
    nothing and gets a null component. Other columns are ignored.
    """
    keyed = docs.filter(F.col(key).isNotNull())
    described = materialize(describe(keyed, key, text, size))
    links = materialize(shingle_links(keyed, described, key, text, size, percent))
    roots = components(links)
    classes = described.select("id", "n", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = classes.filter("root is not null").groupBy("root").agg(F.min("id").alias("component_id"))
    found = classes.join(least, "root", "left").select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
    loose = describe(docs.filter(F.col(key).isNull()), key, text, size)
    return found.union(loose.select("id", "n", F.lit(None).cast("long")))
