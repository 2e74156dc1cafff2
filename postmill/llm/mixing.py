"""Mix sources to target weights without repeating any of them too often.

The budget is shared out by weight like water: a source whose share exceeds its
``max_epochs`` repetitions is held there, and what it can't take rises over the
others until none is above its limit. A source then gives all its documents as
often as its share holds it whole, and for the rest the documents whose seeded
hashes come first.

Only built-in functions run here. Sources are never gathered: each round of
sharing is one aggregation, and the place where a partial repetition ends is
found by sums over ranges of hashes, then inside the one range that holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postmill.session import materialize

# Ranges of hashes per source: the upper 12 bits.
RANGE_SHIFT = 52
# Stop filling a source once it lacks no more than this share of its target.
NEAR = 0.002


def water_level(sources: DataFrame, budget: float, max_epochs: float) -> float:
    """Words per unit of weight at which the sources take up ``budget``.

    ``sources`` has ``source_size`` and a positive ``weight``. Every round holds
    the sources that are full at the level so far and shares what is left among
    the others; the level only rises. Infinite if all sources are full.
    """
    limit = F.col("source_size") * F.lit(float(max_epochs))
    level, known = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        held = sources.agg(
            F.count_if(full).alias("full"),
            F.coalesce(F.sum(F.when(full, limit)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if not held.weight:
            return float("inf")
        if held.full == known:
            return level
        level, known = (budget - held.taken) / held.weight, held.full


def _ends(open_docs: DataFrame) -> DataFrame:
    """Per ``_source``, the hash up to which its documents in ``open_docs`` fit into its ``_gap``."""
    in_range = F.shiftright("_draw", RANGE_SHIFT)
    sums = open_docs.groupBy("_source", in_range.alias("_range")).agg(F.sum("size").alias("_words"), F.first("_gap").alias("_gap"))
    so_far = Window.partitionBy("_source").orderBy("_range")
    sums = sums.withColumn("_upto", F.sum("_words").over(so_far))
    over = F.when(F.col("_upto") > F.col("_gap"), F.struct("_range", (F.col("_upto") - F.col("_words")).alias("before")))
    ends = sums.groupBy("_source").agg(F.min(over).alias("_over"))
    split = ends.filter("_over is not null").select("_source", F.col("_over._range").alias("_range"), F.col("_over.before").alias("_before"))
    inside = open_docs.withColumn("_range", in_range).join(split, ["_source", "_range"])
    by_hash = Window.partitionBy("_source").orderBy("_draw").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    fits = inside.withColumn("_upto", F.col("_before") + F.sum("size").over(by_hash)).filter("_upto <= _gap")
    last = fits.groupBy("_source").agg(F.max("_draw").alias("_last"))
    below = F.shiftleft(F.col("_over._range"), RANGE_SHIFT) - 1
    everything = F.when(F.col("_over").isNull(), F.lit((1 << 63) - 1))
    # Where the very first range is cut before its first document, nothing fits.
    lowest = F.col("_over._range") == -(1 << (63 - RANGE_SHIFT))
    return ends.join(last, "_source", "left").select(
        "_source", F.coalesce("_last", everything, F.when(~lowest, below)).alias("_until")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, max_epochs: int = 3, budget: int | None = None, seed: int = 0, key: str = "doc_id", source: str = "source"
) -> DataFrame:
    """How often the mix takes every document: ``docs`` with ``source_size``, ``target`` and ``copies``.

    ``docs`` has a whole number ``size`` and is read several times. ``weights``
    has one row per ``source`` (null is a source too) with its ``weight``; a
    source without a positive weight gives nothing. ``budget`` is the size of the
    mix, by default that of all documents; it is not reached if all sources are
    full. ``copies`` is at most ``max_epochs``. The choice depends on ``seed``,
    ``key`` and source only, so that reruns agree; rows that repeat a key are
    taken together. A source misses its target by 0.2% or by half its smallest
    document left out, at most. Documents of size 0 or null are in every whole
    repetition. Columns named like the new ones are replaced.
    """
    docs = docs.drop("source_size", "target", "copies")
    named = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit(""))
    sized = docs.select(F.col(key).alias("_key"), named.alias("_source"), F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    sizes = sized.groupBy("_source").agg(F.sum("size").alias("source_size"))
    sources = materialize(sizes.join(weights.select(named.alias("_source"), F.col("weight").cast("double").alias("weight")), "_source", "left"))
    share = sources.filter("weight > 0")
    if budget is None:
        budget = sources.agg(F.sum("source_size")).first()[0] or 0
    level = water_level(share, float(budget), max_epochs)
    target = F.when(F.col("weight") > 0, F.least(F.col("source_size") * F.lit(float(max_epochs)), F.col("weight") * F.lit(level)))
    sources = sources.withColumn("target", F.when(F.col("source_size") > 0, target)).na.fill(0.0, ["target"])
    whole = F.coalesce(F.floor(F.col("target") / F.col("source_size")), F.lit(0)).cast("int")
    sources = sources.withColumn("_whole", whole).withColumn("_rest", F.col("target") - F.col("_whole") * F.col("source_size"))
    sources = materialize(sources.select("_source", "source_size", "target", "_whole", "_rest"))

    # One row per key: repeated rows are taken together.
    draw = F.xxhash64("_source", "_key", F.lit(seed))
    items = sized.groupBy("_source", "_key").agg(F.sum("size").alias("size")).withColumn("_draw", draw)
    items = items.join(sources.filter("_rest > 0").select("_source", F.col("_rest").alias("_gap"), "target"), "_source")
    left, taken = materialize(items.filter("size > 0")), []
    while True:
        # Another turn only where a smaller document still fits into a gap that matters.
        fitting = left.filter("size <= _gap")
        if fitting.isEmpty():
            break
        fits = F.coalesce((F.col("size") <= F.col("_gap")) & (F.col("_draw") <= F.col("_until")), F.lit(False))
        tried = materialize(left.join(_ends(fitting), "_source", "left").withColumn("_taken", fits).drop("_until"))
        taken.append(tried.filter("_taken"))
        given = taken[-1].groupBy("_source").agg(F.sum("size").alias("_given"))
        still = tried.filter("not _taken").join(given, "_source", "left").withColumn("_gap", F.col("_gap") - F.coalesce("_given", F.lit(0)))
        left = materialize(still.filter(F.col("_gap") > F.lit(NEAR) * F.col("target")).drop("_given", "_taken"))
    # Where one more document comes nearer to the target than none, the smallest goes in.
    last = left.filter("size < 2 * _gap").groupBy("_source").agg(F.min(F.struct("size", "_draw", "_key"))["_key"].alias("_key"))
    chosen = last.select("_source", "_key")
    for some in taken:
        chosen = chosen.union(some.select("_source", "_key"))
    extra = chosen.select(F.col("_source").alias("_from"), F.col("_key").alias("_of"), F.lit(1).alias("_extra"))
    rows = docs.select(F.struct(*docs.columns).alias("_row"), named.alias("_source"), F.col(key).alias("_key"))
    counted = rows.join(extra, (F.col("_source") == F.col("_from")) & F.col("_key").eqNullSafe(F.col("_of")), "left")
    copies = (F.col("_whole") + F.coalesce("_extra", F.lit(0))).cast("int")
    return counted.join(sources, "_source").select("_row.*", "source_size", "target", copies.alias("copies"))


def repeated(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document as often as ``copies`` says, numbered by ``epoch`` from 1."""
    return mixed.filter("copies > 0").withColumn("epoch", F.explode(F.sequence(F.lit(1), F.col("copies"))))
