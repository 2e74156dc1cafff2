"""URL rules in a cascade of Bloom filters, exact for a whole corpus and without a join.

A rule is a host and the start of a path; it holds for that host and all its
subdomains. The first filter of a cascade encodes the listed keys; the second
encodes those other keys of the corpus that the first lets through; the third
the listed keys that the second lets through, and so on until a level has no
false positives. Since the corpus's complete key universe was tried, a key's
membership is then exact: it is decided by the first level that rejects it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.llm.textscan import mix
from postmill.session import materialize

PROBES = 7  # of a level, at least: one other key in 128 gets through
# A cascade is sent to every executor; larger rule lists are refused rather than sent.
MOST_KEYS = 50_000_000


@dataclass(frozen=True)
class Level:
    """One Bloom filter. Each level hashes anew, so keys that clash in one part in another."""

    bits: np.ndarray
    seed: int
    probes: int

    @classmethod
    def of(cls, keys: np.ndarray, seed: int, probes: int = PROBES) -> Level:
        """A filter that one other key in ``2 ** probes`` gets through."""
        level = cls(np.zeros(8 * math.ceil((len(keys) + 1) * probes / math.log(2) / 64), dtype=np.uint8), seed, probes)
        for at in level.places(keys):
            np.bitwise_or.at(level.bits, at >> 3, (1 << (at & 7)).astype(np.uint8))
        return level

    def places(self, keys: np.ndarray) -> Iterator[np.ndarray]:
        """The bit of every key, probe by probe. Probes are independent, as small filters need."""
        keys = keys.astype(np.int64).view(np.uint64)
        for probe in range(self.probes):
            start = mix(np.array([self.seed * 64 + probe + 1], dtype=np.uint64))
            yield (mix(keys ^ start) % np.uint64(len(self.bits) * 8)).astype(np.int64)

    def holds(self, keys: np.ndarray) -> np.ndarray:
        out = np.ones(len(keys), dtype=bool)
        for at in self.places(keys):
            out &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1
        return out


def listed(levels: Sequence[Level], keys: np.ndarray) -> np.ndarray:
    """Exact membership of corpus keys: a key's first rejecting level decides."""
    out = np.full(len(keys), len(levels) % 2 == 1)
    open_ = np.ones(len(keys), dtype=bool)
    for i, level in enumerate(levels):
        stopped = open_ & ~level.holds(keys)
        out[stopped] = i % 2 == 1
        open_ &= ~stopped
    return out


def build_cascade(rules: Sequence[str], universe: DataFrame) -> list[Level]:
    """Levels that tell ``rules`` from every other string in ``universe`` (column ``key``).

    The first level is sized by both: it lets about as many other keys through as
    there are rules, however large the universe is. So the deeper levels, which the
    driver builds from these keys, grow with the rules alone.
    """
    if len(rules) > MOST_KEYS:
        raise ValueError(f"{len(rules)} rules; a cascade holds {MOST_KEYS} at most")
    spark = universe.sparkSession
    own = np.array([r[0] for r in spark.createDataFrame([(r,) for r in rules], "key string").select(F.xxhash64("key")).collect()], dtype=np.int64)
    tried = universe.select(F.approx_count_distinct("key")).first()[0]
    first = Level.of(own, 0, max(PROBES, math.ceil(math.log2((tried + 1) / (len(own) + 1)))))

    @F.pandas_udf("boolean")
    def passes(keys: pd.Series) -> pd.Series:
        return pd.Series(first.holds(keys.to_numpy()))

    found = universe.select(F.xxhash64("key").alias("hash")).filter(passes("hash")).distinct().toPandas()["hash"].to_numpy()
    levels, inside, outside = [first], own, np.setdiff1d(found, own)
    while len(outside):
        levels.append(Level.of(outside, len(levels)))
        inside, outside = outside, inside[levels[-1].holds(inside)]
    return levels


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _shapes(rules: Sequence[str]) -> list[tuple[int, int]]:
    """(labels of the host, characters of the path) of the rules, longest path and host first."""
    split = [r.partition("/") for r in rules]
    return sorted({(h.count(".") + 1, len(s + p)) for h, s, p in split}, reverse=True)


def judge_urls(pages: DataFrame, allow: Sequence[str], block: Sequence[str], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``.

    Of all rules that fit a URL the longest wins, and of equally long ones the
    first in alphabetical order. A URL that no rule fits has a null rule; it is
    on no list, so its verdict is ``allow``. A null URL or one without ``://``
    has an empty host and path. Columns of these names that ``pages`` has
    already are replaced; all others stay.
    """
    if both := set(allow) & set(block):
        raise ValueError(f"rules both allowed and blocked: {sorted(both)}")
    others = [pages[c] for c in pages.columns if c not in ("host", "path", "rule", "verdict")]
    pages = pages.select(F.struct(*others).alias("_row"), host_of(F.col(url)).alias("_host"), path_of(F.col(url)).alias("_path"))
    labels = F.size(F.split("_host", r"\."))
    keys = [
        F.when((labels >= n) & (F.length("_path") >= size), F.concat(F.substring_index("_host", ".", -n), F.substring("_path", 1, size)))
        for n, size in _shapes([*allow, *block])
    ]
    if not keys:
        return pages.select("_row.*", F.col("_host").alias("host"), F.col("_path").alias("path"), F.lit(None).cast("string").alias("rule"), F.lit("allow").alias("verdict"))
    candidates = F.array_distinct(F.array_compact(F.array(*keys)))
    hosts = materialize(pages.select(F.explode(candidates).alias("key")).distinct())
    allowed, blocked = build_cascade(allow, hosts), build_cascade(block, hosts)

    def members(levels: list[Level]) -> Column:
        @F.pandas_udf("array<boolean>")
        def run(keys: pd.Series) -> pd.Series:
            sizes = np.array([len(k) for k in keys], dtype=np.int64)
            flat = np.concatenate([np.empty(0, np.int64), *keys]).astype(np.int64)
            return pd.Series(np.split(listed(levels, flat), np.cumsum(sizes)[:-1]) if len(sizes) else [])

        return run(F.transform("_keys", lambda k: F.xxhash64(k)))

    tried = pages.withColumn("_keys", candidates).withColumns({"_allow": members(allowed), "_block": members(blocked)})
    fits = F.transform(
        F.arrays_zip("_keys", "_allow", "_block"),
        lambda x: F.when(x["_allow"] | x["_block"], F.struct((-F.length(x["_keys"])).alias("order"), x["_keys"].alias("rule"), x["_block"].alias("block"))),
    )
    best = F.array_min(F.array_compact(fits))
    return tried.withColumn("_best", best).select(
        "_row.*",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("_best.rule").alias("rule"),
        F.when(F.col("_best.block"), "block").otherwise("allow").alias("verdict"),
    )
