"""Work on whole groups of rows inside Spark tasks, and connected components.

Groups are brought together by a shuffle on their key and arrive sorted, so a
task holds one group at a time. Groups that could grow with the data are first
cut into blocks (:func:`in_blocks`), so that the size of a group in one task has
a fixed bound and a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmill.session import materialize


def runs(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """The runs of rows with equal integer ``keys`` in sorted batches, one at a time."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        values = np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in keys], axis=1)
        cuts = [0, *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(), len(values)]
        if held and tuple(values[0]) != last:
            yield pa.concat_tables(held)
            held = []
        for a, b in zip(cuts[:-2], cuts[1:-1]):
            yield pa.concat_tables([*held, table.slice(a, b - a)])
            held = []
        held.append(table.slice(cuts[-2], cuts[-1] - cuts[-2]))
        last = tuple(values[-1])
    if held:
        yield pa.concat_tables(held)


def whole_groups(batches: Iterable[pa.RecordBatch], keys: Sequence[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Sorted batches cut anew so that no run of equal integer ``keys`` is split.

    Each table comes with the end of every row's run in it. All its rows share the
    first key. Small runs stay together, so that one pass of numpy serves many.
    """

    def cut(table: pa.Table, values: np.ndarray) -> Iterator[tuple[pa.Table, np.ndarray]]:
        for at in np.split(np.arange(len(values)), np.flatnonzero(np.diff(values[:, 0])) + 1):
            own = values[at]
            stops = np.append(np.flatnonzero((own[1:] != own[:-1]).any(axis=1)) + 1, len(own))
            yield table.slice(at[0], len(at)), np.repeat(stops, np.diff(stops, prepend=0))

    held: pa.Table | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        held = table if held is None else pa.concat_tables([held, table])
        values = np.stack([held[k].to_numpy() for k in keys], axis=1)
        changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
        if len(changes):
            yield from cut(held.slice(0, changes[-1]), values[: changes[-1]])
            held = held.slice(changes[-1])
    if held is not None:
        yield from cut(held, np.stack([held[k].to_numpy() for k in keys], axis=1))


def map_groups(df: DataFrame, keys: Sequence[str], function: Callable[[Iterator[pa.Table]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``function`` over the groups of ``df`` by integer ``keys``, each group whole."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(runs(batches, keys))

    return df.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def in_blocks(members: DataFrame, keys: Sequence[str], item: str, size: int) -> DataFrame:
    """Deal the members of every group to blocks of about ``size`` and pair the blocks.

    Each row is repeated for every pair of blocks (``block_a`` <= ``block_b``)
    its own ``block`` is part of, so two members of a group always meet in
    exactly one pair of blocks and none of these is larger than two blocks.
    """
    counts = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("_members"))
    blocks = F.ceil(F.col("_members") / F.lit(size)).cast("int")
    dealt = (
        members.join(counts.filter("_members > 1"), list(keys))
        .withColumn("_blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64(item), F.col("_blocks")).cast("int"))
        .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    )
    return dealt.select(
        *members.columns,
        "block",
        F.least("block", "_other").alias("block_a"),
        F.greatest("block", "_other").alias("block_b"),
    )


class Forest:
    """Which members of one block are known to be connected."""

    def __init__(self, n: int) -> None:
        self.up = np.arange(n)

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        """Connect two members; False if they were connected already."""
        a, b = self.root(i), self.root(j)
        self.up[max(a, b)] = min(a, b)
        return a != b


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and the smallest node it is connected with (``root``), for every linked node.

    Alternates two steps until nothing changes: every node's larger neighbours
    are linked to its smallest neighbour, then its smaller ones are. Each
    round's links are checkpointed; there are about as many rounds as the
    logarithm of the longest chain. No step gathers a component in one place:
    smallest neighbours are a combinable aggregation, followed by a join.
    """

    def hook(edges: DataFrame, smaller: bool) -> DataFrame:
        # edges: (u, v) with u > v
        both = edges if smaller else edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        joined = both.join(least, "u")
        moved = joined.filter("v <> m" if smaller else "v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        if smaller:
            moved = moved.union(least.select("u", F.col("m").alias("v")))
        return moved.filter("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()

    def state(edges: DataFrame) -> tuple:
        row = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        return row[0], row[1]

    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    edges = materialize(edges)
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = materialize(hook(hook(edges, smaller=False), smaller=True))
    nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.union(edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def first_of_key(df: DataFrame, key: str, order: str, name: str) -> DataFrame:
    """Add the smallest ``order`` of each row's ``key``; rows stream through sorted."""
    w = Window.partitionBy(key).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(name, F.first(order).over(w))
