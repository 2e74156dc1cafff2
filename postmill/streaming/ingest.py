"""Continuous ingest of arriving record files into the lake.

Each micro-batch keeps, per id, its earliest capture in the batch, drops ids
the lake already holds, and appends the rest partitioned by week. The lake is
the dedup state: nothing grows in the state store, a hot thread costs no more
than any other, and replaying a batch after a failure writes nothing twice
(its ids are already there). Only the weeks a batch touches are read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postmill.functions.time import week_start_of_epoch

SUBMISSION_LAKE_COLUMNS = ("id", "subreddit", "author", "title", "created_utc", "num_comments", "total_awards_received")
COMMENT_LAKE_COLUMNS = ("id", "link_id", "subreddit", "author", "body", "created_utc", "total_awards_received")


def arriving_files(spark: SparkSession, folder: str, schema: T.StructType, files_per_batch: int = 1) -> DataFrame:
    """Stream of Parquet record files dropped into ``folder``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", "false")
        .parquet(folder)
    )


def first_captures(batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per id, the batch's capture with the smallest retrieved_utc, plus its week."""
    cols = [c for c in columns if c != "id"]
    firsts = batch.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("retrieved_utc")).alias("_f"))
    out = firsts.select("id", *[F.col(f"_f.{c}").alias(c) for c in cols])
    return out.withColumn("window_start", week_start_of_epoch("created_utc"))


def _lake_schema(batch: DataFrame, columns: Sequence[str]) -> T.StructType:
    fields = {f.name: f for f in batch.schema.fields}
    return T.StructType([fields[c] for c in columns] + [T.StructField("window_start", T.DateType())])


def land_first_captures(batch: DataFrame, lake_root: str, columns: Sequence[str]) -> None:
    """Append the batch's ids that the lake does not hold yet.

    The lake is scanned only for the weeks the batch touches and only for its
    id column. What comes back is the few ids already landed. The batch is cached,
    so Spark knows its size and broadcasts its ids into that scan where they fit.
    """
    spark = batch.sparkSession
    firsts = first_captures(batch, columns).persist()
    try:
        weeks = [r[0] for r in firsts.select("window_start").distinct().collect()]
        if not weeks:
            return
        landed = (
            spark.read.schema(_lake_schema(batch, columns))
            .parquet(lake_root)
            .filter(F.col("window_start").isin(weeks))
            .select("id")
        )
        firsts.count()  # fills the cache
        seen = landed.join(firsts.select("id"), "id", "left_semi")
        new = firsts.join(seen, "id", "left_anti")
        new.select(*columns, "window_start").write.mode("append").partitionBy("window_start").parquet(lake_root)
    finally:
        firsts.unpersist()


def start_ingest(
    stream: DataFrame, lake_root: str, checkpoint: str, columns: Sequence[str]
) -> StreamingQuery:
    """Consume the files available now, land them, and stop. Progress is kept
    in ``checkpoint``; a restart resumes after the last committed batch."""
    spark = stream.sparkSession
    empty = spark.createDataFrame([], _lake_schema(stream, columns))
    empty.write.mode("append").partitionBy("window_start").parquet(lake_root)
    return (
        stream.writeStream.foreachBatch(lambda df, _id: land_first_captures(df, lake_root, columns))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_landed(spark: SparkSession, lake_root: str, schema: T.StructType, columns: Sequence[str]) -> DataFrame:
    """The lake's rows: ``columns`` typed as in ``schema``, plus window_start."""
    fields = {f.name: f for f in schema.fields}
    lake = T.StructType([fields[c] for c in columns] + [T.StructField("window_start", T.DateType())])
    return spark.read.schema(lake).parquet(lake_root)
