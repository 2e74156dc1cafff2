"""Shards of near-equal size by sampled splitters.

Rows are ordered by a hash of their text, so that equal texts lie together.
Keys are sampled with a chance in proportion to row size, and the sample's
quantiles cut the order into many small ranges of near-equal size. A text that
fills several of them is a range of its own; only if its rows are larger than a
whole shard is it cut, by a hash of the row's id. The exact sizes of all ranges
then decide which of them make up a shard: the largest first, each to the shard
that holds least.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Ranges per shard, if no text is larger.
RANGES = 64
SAMPLES_PER_RANGE = 24


def splitters(rows: DataFrame, shards: int, total: int) -> np.ndarray:
    """Lower ends (key, part) of the ranges after the first, ascending. The sample
    has ``shards * RANGES * SAMPLES_PER_RANGE`` keys of 16 bytes on average."""
    wanted = shards * RANGES * SAMPLES_PER_RANGE
    draw = F.pmod(F.xxhash64("_part", F.lit(41)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    sample = rows.filter(draw * F.lit(float(total)) < F.col("_size") * F.lit(float(wanted))).select("_key", "_part").toPandas()
    sample = sample.sort_values(["_key", "_part"]).to_numpy(dtype=np.int64).reshape(-1, 2)
    ends = sample[np.unique(np.arange(1, shards * RANGES) * len(sample) // (shards * RANGES))] if len(sample) else sample
    keys, cuts = np.unique(ends[:, 0], return_counts=True)
    # About RANGES cuts lie in a text as large as a shard; exact sizes decide. At most two texts per shard come in question.
    may_be = F.col("_key").isin(keys[cuts >= RANGES // 2].tolist())
    sizes = rows.filter(may_be).groupBy("_key").agg(F.sum("_size").alias("bytes")).filter(F.col("bytes") * shards > total)
    larger = np.isin(ends[:, 0], [r[0] for r in sizes.collect()]) if (cuts >= RANGES // 2).any() else np.zeros(len(ends), dtype=bool)
    starts = np.concatenate([keys, keys[(cuts > 1) & (keys < np.iinfo(np.int64).max)] + 1])
    whole = np.stack([starts, np.full(len(starts), np.iinfo(np.int64).min)], axis=1)
    return np.unique(np.concatenate([ends[larger], whole]), axis=0)


def deal(sizes: np.ndarray, shards: int) -> np.ndarray:
    """A shard for each range: the largest first, each to the shard that holds least."""
    held, out = [(0, i) for i in range(shards)], np.zeros(len(sizes), dtype=np.int64)
    for i in np.argsort(-sizes, kind="stable").tolist():
        size, shard = held[0]
        out[i] = shard
        heapq.heapreplace(held, (size + int(sizes[i]), shard))
    return out


def assign_shards(docs: DataFrame, shards: int, size: str = "size", key: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (the place in it, gapless from 0).

    Shards hold near-equal sums of ``size`` (positive). Equal texts share a shard
    unless they alone are larger than one; null texts count as one text.
    Repeated rows each get their own slot. Existing columns of these names are
    replaced; all others stay.
    """
    docs = docs.drop("shard", "slot")
    row = F.struct(*docs.columns).alias("_row")  # keeps any names apart from those used here
    hashed = docs.select(row, F.xxhash64(text).alias("_key"), F.xxhash64(key).alias("_part"), F.col(size).cast("long").alias("_size"))
    total = hashed.agg(F.sum("_size")).first()[0] or 0
    ends = splitters(hashed, shards, total)

    @F.pandas_udf("int")
    def range_of(keys: pd.Series, parts: pd.Series) -> pd.Series:
        low = np.searchsorted(ends[:, 0], keys, side="left")
        high = np.searchsorted(ends[:, 0], keys, side="right")
        out = high.copy()
        for i in np.flatnonzero(high > low):  # rows of a text that has cuts of its own
            out[i] = low[i] + np.searchsorted(ends[low[i] : high[i], 1], parts[i], side="right")
        return pd.Series(out)

    ranged = hashed.withColumn("_range", range_of("_key", "_part"))
    sizes = ranged.groupBy("_range").agg(F.sum("_size").alias("bytes"), F.count(F.lit(1)).alias("rows")).toPandas()
    sizes = sizes.rename(columns={"_range": "range"}).sort_values("range")
    sizes["shard"] = deal(sizes["bytes"].to_numpy(dtype=np.int64), shards)
    sizes["first"] = sizes.groupby("shard")["rows"].cumsum() - sizes["rows"]
    plan = docs.sparkSession.createDataFrame(
        list(sizes[["range", "shard", "first"]].astype(int).itertuples(index=False, name=None)), "_range int, shard int, _first long"
    )
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_part")) - 1
    placed = ranged.join(F.broadcast(plan), "_range")
    return placed.select("_row.*", "shard", (F.col("_first") + place).cast("long").alias("slot"))
