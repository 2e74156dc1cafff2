"""Ordering records: global ranks, keyset pages and resume cursors.

A global rank over a large table cannot use an unpartitioned window (that is
one task). :func:`global_rank` range-partitions and sorts the rows, numbers
them within each partition, and adds the sizes of all earlier partitions,
taken from a table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postmill.functions.ids import base36_to_long
from postmill.session import materialize


def global_rank(df: DataFrame, order: Sequence[str], rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based rank by ``order`` (ties broken arbitrarily but once).

    The sorted, numbered rows are checkpointed to the shared checkpoint folder
    first, so the partition sizes and the rows they offset come from the same
    data even if a task is retried.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    numbered = materialize(
        sorted_rows.select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_mono"))
    )
    # monotonically_increasing_id is (partition << 33) + row index within the partition.
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33) + F.lit(1)
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    ranked = numbered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, (F.col("_offset") + local).cast("long")).drop("_part", "_mono", "_offset")


def after_cursor(created_utc: int, id_num: int) -> Column:
    """Strictly after the composite cursor (created_utc, id_num)."""
    t, n = F.col("created_utc"), F.col("id_num")
    return (t > F.lit(created_utc)) | ((t == F.lit(created_utc)) & (n > F.lit(id_num)))


def keyset_page(candidates: DataFrame, cursor: tuple[int, int], size: int = 1000) -> DataFrame:
    """The first ``size`` candidates after ``cursor`` by (created_utc, id_num),
    with ``rank`` 1..size. Planned as a distributed top-k, not a full sort."""
    page = candidates.filter(after_cursor(*cursor)).orderBy("created_utc", "id_num").limit(size)
    w = Window.orderBy("created_utc", "id_num")
    return page.withColumn("rank", F.row_number().over(w).cast("int"))


def paged_extraction(candidates: DataFrame, page_size: int = 1000) -> DataFrame:
    """Every candidate once, with the page and position a cursor walk of
    ``page_size`` pages from the window start would return it at.

    With a strictly increasing composite cursor, page p holds ranks
    (p-1)*size+1 .. p*size, so the walk is the global rank cut in pages; the
    walk ends at the first empty page.
    """
    ranked = global_rank(candidates, ["created_utc", "id_num"], "_r")
    r = F.col("_r")
    page = F.floor((r - 1) / F.lit(page_size)) + 1
    return ranked.withColumn("page", page.cast("int")).withColumn(
        "pos", (r - (F.col("page") - 1) * F.lit(page_size)).cast("int")
    ).drop("_r")


def ingest_cursors(records: DataFrame, mode: str) -> DataFrame:
    """Per community (lower case): greatest id value, latest created_utc, the
    second the next read starts after (one earlier) and distinct ids.

    Distinct ids are counted in two combinable steps (per id, then per
    community), so a community holding most rows is spread over many tasks.
    """
    per_id = records.select(
        F.lower("subreddit").alias("subreddit"), "id", "created_utc"
    ).groupBy("subreddit", "id").agg(F.max("created_utc").alias("created_utc"))
    per_id = per_id.withColumn("id_num", base36_to_long("id"))
    out = per_id.groupBy("subreddit").agg(
        F.max("id_num").alias("max_id_num"),
        F.max("created_utc").alias("last_utc"),
        F.count(F.lit(1)).alias("records"),
    )
    return out.select(
        "subreddit",
        F.lit(mode).alias("mode"),
        "max_id_num",
        "last_utc",
        (F.col("last_utc") - 1).alias("next_after"),
        F.col("records").cast("long").alias("records"),
    )
