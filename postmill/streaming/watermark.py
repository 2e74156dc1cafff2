"""Watermarked streams: bounded state at the price of dropping late captures.

Event time is the record's creation time. The watermark trails the latest
event time seen by a fixed delay; state for older ids and days is dropped,
and captures older than the watermark are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postmill.functions.time import utc_date


def with_event_time(stream: DataFrame, delay: str) -> DataFrame:
    return stream.withColumn("event_time", F.timestamp_seconds("created_utc")).withWatermark("event_time", delay)


def dedup_within_watermark(stream: DataFrame, delay: str = "7 days") -> DataFrame:
    """Each id once while it is within the watermark delay; later repeats pass
    again only after the id's state has expired."""
    return with_event_time(stream, delay).dropDuplicatesWithinWatermark(["id"])


def daily_post_counts(stream: DataFrame, delay: str = "1 day") -> DataFrame:
    """Posts per community and UTC day; a day is emitted once the watermark
    passes its end, and captures arriving after that are dropped. The last days of
    a stream that has ended stay open, since nothing moves the watermark past them."""
    deduped = dedup_within_watermark(stream, delay)
    counted = deduped.groupBy(F.window("event_time", "1 day"), F.lower("subreddit").alias("subreddit")).agg(
        F.count(F.lit(1)).alias("posts")
    )
    return counted.select(
        "subreddit", utc_date(F.col("window.start").cast("long")).alias("day"), F.col("posts").cast("long").alias("posts")
    )


def start_append(stream: DataFrame, path: str, checkpoint: str, partition_by: tuple[str, ...] = ()) -> StreamingQuery:
    """Append the stream's finished rows to Parquet at ``path``, consuming the
    files available now."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.trigger(availableNow=True).start()
