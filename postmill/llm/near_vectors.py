"""Link near-duplicate embeddings by binary codes with known error.

Every unit vector is turned by one random rotation into at least ``LEAST_BITS``
coordinates. Its code keeps their signs. Its correction factor is the angle that one
differing bit stands for, as seen from this vector: coordinates near zero flip
first. Differing bits times the two vectors' mean factor is an unbiased estimate
of the angle, and so of the inner product, of a pair near the threshold. Only pairs
whose error bound reaches the threshold have their cosine recomputed from the
vectors, in double precision.

Candidates meet in buckets: bands of code bits, of which a pair at the threshold
shares at least one with a chance of ``1 - MISS``. Only ids, codes and factors go to
the buckets; vectors are fetched for the members of undecided pairs. Equal vectors
collapse first, and large buckets are cut into blocks. Links are counted where a pair
first meets and never listed: blocks return counts and a spanning forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import count as numbers

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.llm.groups import Forest, components, in_blocks, whole_groups
from postmill.session import materialize

MISS = 1e-3
LEAST_BITS = 256  # of a code
SPREAD = 4.0  # standard errors that the bound allows for
BUCKET = 128  # random vectors in a bucket, about
BLOCK = 1024

_STEPS = np.linspace(0, 8, 8001)
_TAILS = np.array([math.erfc(x / math.sqrt(2)) / 2 for x in _STEPS])  # of the normal distribution


def rotation(size: int) -> np.ndarray:
    """A fixed random map of ``size`` dimensions to at least ``LEAST_BITS`` that keeps inner products."""
    bits = max(LEAST_BITS, -(-size // 64) * 64)
    return np.linalg.qr(np.random.default_rng(size).normal(size=(bits, size)))[0]


def encode(vectors: np.ndarray, turn: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Signs of the unit ``vectors`` after the rotation ``turn``, and their correction factors.

    A vector at the threshold flips a coordinate with the chance that its random part
    outweighs it. The sum of these chances is the number of bits expected to differ.
    """
    turned = vectors @ turn.T
    reach = math.sqrt(len(turn) / max(1 - threshold**2, 1e-12)) * threshold
    flips = np.interp(np.abs(turned) * reach, _STEPS, _TAILS).sum(axis=1)
    return turned >= 0, math.acos(threshold) / np.maximum(flips, 1e-9)


def widest(bits: int, threshold: float) -> float:
    """The largest estimate of an angle that the threshold is still within the error of."""
    angle = math.acos(threshold)
    return angle + SPREAD * math.sqrt(angle * (math.pi - angle) / bits) + 1e-9


def bands(rows: int, threshold: float) -> tuple[int, int]:
    """Bits per band and number of bands: buckets of random vectors hold about ``BUCKET`` rows.

    All bands draw from one code, so a pair with many differing bits may miss all of
    them. The chance of that is averaged over how many bits of a pair at the threshold differ.
    """
    width = max(6, round(math.log2(max(rows, 1) / BUCKET)))
    apart = math.acos(threshold) / math.pi
    differ = np.arange(LEAST_BITS + 1)
    chance = np.array([math.comb(LEAST_BITS, d) * apart**d * (1 - apart) ** (LEAST_BITS - d) for d in differ.tolist()])
    same = np.prod([(LEAST_BITS - differ - i).clip(0) / (LEAST_BITS - i) for i in range(width)], axis=0)
    count = 1
    while chance @ (1 - same) ** count > MISS:
        count += 1
    return width, count


def band_bits(bits: int, width: int, count: int) -> np.ndarray:
    """Which bits of a code make up each band."""
    return np.random.default_rng(width).permuted(np.tile(np.arange(bits), (count, 1)), axis=1)[:, :width]


def band_keys(signs: np.ndarray, width: int, count: int) -> np.ndarray:
    """The key of each code in each band."""
    weights = 1 << np.arange(width, dtype=np.int64)
    return np.stack([signs[:, own] @ weights for own in band_bits(signs.shape[1], width, count)], axis=1)


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    raw = np.asarray(flat.flatten().to_numpy(zero_copy_only=False), dtype=np.float64).reshape(len(flat), -1)
    raw = raw / np.abs(raw).max(axis=1, keepdims=True)
    return raw / np.linalg.norm(raw, axis=1, keepdims=True)


def _codes(classes: DataFrame, threshold: float, width: int, count: int) -> DataFrame:
    """The id, code and correction factor of every vector, in every band's bucket."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            sizes = batch.column(1).value_lengths().to_numpy()
            for size in np.unique(sizes).tolist():
                turns = turns if size in turns else {size: rotation(size)}
                rows = pa.Table.from_batches([batch]).take(np.flatnonzero(sizes == size))
                signs, factors = encode(_unit(rows["vector"]), turns[size], threshold)
                codes = pa.array([x.tobytes() for x in np.packbits(signs, axis=1)])
                for band, keys in enumerate(band_keys(signs, width, count).T):
                    same = (pa.array(np.full(len(keys), x, dtype=np.int32)) for x in (size, band))
                    columns = [rows["id"].combine_chunks(), codes, pa.array(factors), *same, pa.array(keys)]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "code", "factor", "size", "band", "key"])

    return classes.select("id", "vector").mapInArrow(run, "id long, code binary, factor double, size int, band int, key long")


def undecided(rows: pa.Table, ends: np.ndarray, threshold: float, width: int, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of rows of one bucket that may reach the threshold by their codes, where they first meet.

    ``ends`` are the ends of the rows' buckets. Each pair of arrays holds a row at most once.
    """
    codes = np.frombuffer(b"".join(rows["code"].to_pylist()), np.uint64).reshape(len(ends), -1)
    factor, band, block, a, b = (rows[c].to_numpy() for c in ("factor", "band", "block", "block_a", "block_b"))
    bits = codes.shape[1] * 64
    marks = np.zeros((count, bits), dtype=bool)
    np.put_along_axis(marks, band_bits(bits, width, count), True, axis=1)
    masks = np.packbits(marks, axis=1).view(np.uint64)
    limit = widest(bits, threshold)
    i = np.arange(len(ends))
    for step in numbers(1):
        i = i[i + step < ends[i]]
        if not len(i):
            return
        j = i + step
        differ = codes[i] ^ codes[j]
        angle = np.bitwise_count(differ).sum(axis=1) * (factor[i] + factor[j]) / 2
        near = (angle <= limit) & ((a[i] == b[i]) | (block[i] != block[j]))
        i_near, differ = i[near], differ[near]
        for earlier in range(band[i_near].max(initial=0)):
            new = (band[i_near] <= earlier) | (differ & masks[earlier]).any(axis=1)
            i_near, differ = i_near[new], differ[new]
        if len(i_near):
            yield i_near, i_near + step


def _links(rows: pa.Table, pairs: Iterable[tuple[np.ndarray, np.ndarray]], threshold: float) -> pa.RecordBatch:
    """(``id``, null, links) counts and (``id``, ``other``, 0) tree edges of the ``pairs`` that reach the threshold."""
    ids, copies, unit = rows["id"].to_numpy(), rows["copies"].to_numpy(), _unit(rows["vector"])
    links = np.zeros(len(ids), dtype=np.int64)
    known, tree = Forest(len(ids)), []
    for i, j in pairs:
        exact = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
        i, j = i[exact], j[exact]
        links[i] += copies[j]
        links[j] += copies[i]
        new = known.up[i] != known.up[j]
        tree += [(p, q) for p, q in zip(i[new].tolist(), j[new].tolist()) if known.join(p, q)]
    some = np.flatnonzero(links)
    left, right = np.array(tree, dtype=np.int64).reshape(-1, 2).T
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.concatenate([ids[some], ids[left]])),
            pa.concat_arrays([pa.nulls(len(some), pa.int64()), pa.array(ids[right])]),
            pa.array(np.concatenate([links[some], np.zeros(len(left), np.int64)])),
        ],
        ["id", "other", "links"],
    )


def _found(classes: DataFrame, threshold: float) -> DataFrame:
    """Link counts and tree edges of all distinct vectors."""
    width, count = bands(classes.count(), threshold)
    keys = ["size", "band", "key", "block_a", "block_b"]

    def select(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in whole_groups(batches, keys):
            open_ = np.zeros(len(ends), dtype=bool)
            for i, j in undecided(rows, ends, threshold, width, count):
                open_[i] = open_[j] = True
            yield from rows.filter(pa.array(open_)).to_batches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, ends in whole_groups(batches, keys):
            yield _links(rows, undecided(rows, ends, threshold, width, count), threshold)

    members = in_blocks(_codes(classes, threshold, width, count), keys[:3], "id", BLOCK)
    shape = ", ".join(f"{name} {kind}" for name, kind in members.dtypes)
    chosen = members.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(select, shape)
    fetched = materialize(chosen).join(classes, "id")
    return fetched.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(compare, "id long, other long, links long")


def near_vectors(vectors: DataFrame, threshold: float = 0.95, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Per row: ``key``, ``n_links`` (other rows with a cosine of ``threshold`` or more),
    ``component_id`` (the smallest key reachable by links) and ``kept`` (it is the row's own).

    A vector that is null, empty, all zero or has a null or non-finite part links
    with nothing; so do vectors of different length. Equal vectors link with each
    other. Rows that repeat a key count as rows of their own. Other columns are
    ignored.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0), F.lit(False))
    rows = rows.withColumn("vector", F.when(usable, F.col("vector")))
    classes = materialize(rows.filter("vector is not null").groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "vector"))
    found = materialize(_found(classes, threshold))
    roots = components(found.filter("other is not null"), "id", "other")
    sums = found.groupBy("id").agg(F.sum("links").alias("links"))
    solved = classes.join(sums, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    solved = solved.select("vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("root", "id").alias("root"))
    joined = rows.join(solved, "vector", "left")
    component = F.coalesce("root", "id")
    return joined.select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept")
    )
