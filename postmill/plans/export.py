"""Deliver daily term counts to a store outside the catalog, in the caller's format."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import SUBMISSION, date_column
from postmill.session import materialize

# Formats that write one table without folders for its parts.
UNPARTITIONED = ("jdbc",)
# Datasets written at the same time.
WRITERS = 8


def check_format(spark: SparkSession, format: str) -> None:
    """Raise ValueError if Spark knows no data source of this name; nothing is read or written."""
    try:
        spark.read.format(format).load([])
    except Exception as error:  # a known source may well refuse to load nothing
        if "DATA_SOURCE_NOT_FOUND" in str(error):
            raise ValueError(f"unknown format {format!r}") from None


def deliver_wordcounts(
    counts: DataFrame, store: str, format: str = "parquet", options: Mapping[str, str] | None = None, mode: str = SUBMISSION
) -> list[str]:
    """Append ``counts`` (subreddit, word, wordcount, day) to ``store``, one dataset per
    community named ``<subreddit>_<mode>_wordcount``; return the datasets' names.

    ``format`` and ``options`` go to Spark's writer. File formats are partitioned
    by day. An unknown format is an error before anything is written. Delivering
    again adds the rows again.
    """
    check_format(counts.sparkSession, format)
    day = date_column(mode)
    rows = materialize(counts.select("subreddit", "word", "wordcount", day))

    def write(community: str) -> str:
        own = rows.filter(F.col("subreddit") == community).drop("subreddit")
        writer = own.repartition(day).write.format(format).mode("append").options(**(options or {}))
        name = f"{community}_{mode}_wordcount"
        if format in UNPARTITIONED:
            writer.option("dbtable", name).save()
        else:
            writer.partitionBy(day).save(f"{store}/{name}")
        return name

    # One dataset per configured feed; each is too small to keep a cluster busy by itself.
    communities = [r[0] for r in rows.select("subreddit").distinct().collect()]
    with ThreadPoolExecutor(WRITERS) as pool:
        return list(pool.map(write, sorted(communities)))


def read_wordcounts(
    spark: SparkSession, store: str, datasets: Sequence[str], format: str = "parquet", options: Mapping[str, str] | None = None, mode: str = SUBMISSION
) -> DataFrame:
    """Datasets of a file store side by side, each row with its ``dataset``."""
    schema = f"word STRING, wordcount BIGINT, {date_column(mode)} DATE"
    out = spark.createDataFrame([], f"dataset STRING, {schema}")
    for name in datasets:
        own = spark.read.format(format).options(**(options or {})).schema(schema).load(f"{store}/{name}")
        out = out.unionByName(own.withColumn("dataset", F.lit(name)))
    return out
