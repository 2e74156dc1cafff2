"""Reply trees: where a comment sits in its discussion and how much it started.

Parents are followed by pointer doubling. After round k every comment points to
its ancestor 2**k steps up, or knows where its chain ends; it also knows how
many comments reach it in fewer than 2**k steps. A round joins each pointer with
the pointer of the comment it leads to, so the number of rounds grows with the
logarithm of the longest chain, and no thread is ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.operators.records import current_captures
from postmill.session import materialize

TOP_LEVEL, REPLY = "t3_", "t1_"


def _doubled(chains: DataFrame) -> DataFrame:
    """One round: ``up`` leads twice as far, or ``root`` is known; ``size`` follows."""
    # Only unfinished chains are joined: finished ones have no pointer to follow.
    ahead = chains.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("root").alias("_root"), F.col("hops").alias("_hops"))
    climbing = chains.filter("up is not null").join(ahead, "up")
    climbing = climbing.select("id", F.col("_up").alias("up"), F.col("_root").alias("root"), (F.col("hops") + F.col("_hops")).alias("hops"), "size")
    reached = chains.filter("up is not null").groupBy(F.col("up").alias("id")).agg(F.sum("size").alias("_more"))
    moved = chains.filter("up is null").select(climbing.columns).union(climbing).join(reached, "id", "left")
    return moved.withColumn("size", F.col("size") + F.coalesce("_more", F.lit(0))).drop("_more")


def _loops(lost: DataFrame, parents: DataFrame) -> DataFrame:
    """Members of loops and the number of comments whose chain leads into their loop.

    ``lost`` are chains without an end whose pointers all lie on loops. There, a
    pointer takes every member to another one, so the members are the pointers.
    """
    members = lost.select(F.col("up").alias("id")).distinct().join(parents.select("id", F.col("parent").alias("up")), "id")
    names = materialize(members.withColumn("name", F.col("id")))
    steps, count = 1, names.count()
    while steps < count:  # a loop has no more members than that
        ahead = names.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("name").alias("_name"))
        names = materialize(names.join(ahead, "up").select("id", F.col("_up").alias("up"), F.least("name", "_name").alias("name")))
        steps *= 2
    loop = names.select(F.col("id").alias("up"), "name")
    sizes = lost.join(loop, "up").groupBy("name").agg(F.count(F.lit(1)).alias("reach"))
    return names.join(sizes, "name").select("id", "reach")


def reply_trees(comments: DataFrame) -> DataFrame:
    """One row per comment id: ``link_id``, ``depth`` (1 for a comment on the post),
    ``top_id`` (the comment on the post that its chain of parents ends in),
    ``replies`` (other comments directly below it) and ``descendants`` (all others below it).

    The current capture of each id counts, removed comments included. Where the
    chain meets a comment that is missing, another kind of parent or a loop, depth
    and top comment are null. In a loop every member lies below every other.
    """
    cur = current_captures(comments.select("id", "link_id", "parent_id", "retrieved_utc"), columns=["link_id", "parent_id"])
    named = cur.select(
        "id", "link_id", F.col("parent_id").startswith(TOP_LEVEL).alias("top"),
        F.when(F.col("parent_id").startswith(REPLY), F.substring("parent_id", len(REPLY) + 1, 1 << 30)).alias("wanted"),
    )
    named = materialize(named)
    known = named.select(F.col("id").alias("wanted"), F.col("id").alias("parent"))
    replies = named.filter("wanted is not null").join(known, "wanted").select("id", "parent")
    parents = materialize(replies)
    direct = parents.filter("id <> parent").groupBy(F.col("parent").alias("id")).agg(F.count(F.lit(1)).alias("replies"))

    start = named.select("id").join(parents, "id", "left")
    chains = materialize(
        start.select(
            "id", F.col("parent").alias("up"), F.when(F.col("parent").isNull(), F.col("id")).alias("root"),
            F.when(F.col("parent").isNull(), 0).otherwise(1).cast("long").alias("hops"), F.lit(1).cast("long").alias("size"),
        )
    )
    before = None
    while True:
        climbing = chains.filter("up is not null")
        # How many still climb, and to how many places. Chains of every length up to
        # the longest exist, so a round that ends none leaves loops only; once the
        # places stay as many too, all of them lie on loops.
        left = climbing.groupBy("up").count().agg(F.sum("count"), F.count(F.lit(1))).first()
        if not left[1] or left == before:
            break
        before = left
        chains = materialize(_doubled(chains))
    out = named.join(chains, "id").join(direct, "id", "left")
    below = F.col("size") - 1
    if left[1]:
        out = out.join(_loops(chains.filter("up is not null"), parents), "id", "left")
        below = F.coalesce(F.col("reach") - 1, below)
    tops = named.filter("top").select(F.col("id").alias("root"), F.lit(True).alias("_found"))
    out = out.join(tops, "root", "left")
    return out.select(
        "id",
        "link_id",
        F.when(F.col("_found"), F.col("hops") + 1).alias("depth"),
        F.when(F.col("_found"), F.col("root")).alias("top_id"),
        F.coalesce("replies", F.lit(0)).cast("long").alias("replies"),
        below.cast("long").alias("descendants"),
    )
