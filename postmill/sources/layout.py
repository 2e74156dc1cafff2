"""File layout of partitioned writes.

A partitioned write from hash-shuffled data makes every task write a file into
every partition folder it holds rows for: tasks x keys small files. Range
partitioning on (partition keys, tie-break column) gives each task a
contiguous run of keys instead, so a key's rows land in few files; a key
holding a third of all rows still spans many tasks, because the ranges cut
inside it on the tie-break column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def cluster_for_write(df: DataFrame, keys: Sequence[str], tiebreak: Sequence[str] = ()) -> DataFrame:
    """Range-partition by (keys, tiebreak) before a write partitioned by keys."""
    cols = [*keys, *tiebreak]
    return df.repartitionByRange(*cols) if cols else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``min_partitions`` tasks (default: the
    cluster's parallelism) before CPU-heavy per-row work, when the input
    arrives in fewer splits than that. Large inputs already have many splits
    and pass through unchanged."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)
