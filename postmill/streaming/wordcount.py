"""Daily term counts kept current while captures stream in.

A week's vocabulary is only known once the week is complete, and a late
capture can change any week, so incremental counting is a recount: each
micro-batch lands its captures, then recounts every feed week the batch
touches from all captures landed so far and replaces those weeks' counts.
Landing writes one folder per (week, batch), so replaying a batch overwrites
its own folder instead of appending twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from postmill.config import SUBMISSION, SUBMISSIONS_SCHEMA
from postmill.functions.time import week_start_of_epoch
from postmill.operators.text import Lexicon
from postmill.plans.wordcount import backfill_wordcount, feed_weeks_of_records
from postmill.sources import tables

COUNTS_DDL = "word STRING, wordcount BIGINT, submission_date DATE, subreddit STRING, window_start DATE"


def land_captures(batch: DataFrame, batch_id: int, captures_root: str) -> None:
    """Write every capture of the batch under (week, batch id), replacing a replay."""
    keyed = batch.withColumn("week", week_start_of_epoch("created_utc")).withColumn("batch_id", F.lit(batch_id))
    keyed.write.partitionBy("week", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        captures_root
    )


def landed_captures(spark: SparkSession, captures_root: str) -> DataFrame:
    schema = T.StructType(
        list(SUBMISSIONS_SCHEMA.fields) + [T.StructField("week", T.DateType()), T.StructField("batch_id", T.LongType())]
    )
    return spark.read.schema(schema).parquet(captures_root)


def _landing_weeks(touched) -> list:
    """Sunday weeks (the landing partitions) overlapping each touched feed week."""
    weeks = set()
    for r in touched:
        sunday = r.window_start - dt.timedelta(days=(r.window_start.weekday() + 1) % 7)
        weeks.add(sunday)
        if sunday != r.window_start:
            weeks.add(sunday + dt.timedelta(days=7))
    return sorted(weeks)


def recount_touched_weeks(
    batch: DataFrame, captures_root: str, feeds: DataFrame, lexicon: Lexicon, counts_table: str
) -> None:
    """Recount the feed weeks the batch touches and replace them in the table."""
    spark = batch.sparkSession
    touched = (
        feed_weeks_of_records(batch, feeds, SUBMISSION, "title")
        .select("subreddit", "window_start")
        .distinct()
        .collect()
    )
    if not touched:
        return
    captured = landed_captures(spark, captures_root).filter(F.col("week").isin(_landing_weeks(touched)))
    captured = captured.drop("week", "batch_id")
    counts = backfill_wordcount(captured, feeds, lexicon)
    keys = {(r.subreddit, r.window_start) for r in touched}
    key_filter = F.lit(False)
    for sub, ws in keys:
        key_filter = key_filter | ((F.col("subreddit") == sub) & (F.col("window_start") == F.lit(ws)))
    counts = counts.filter(key_filter)
    tables.replace_partitions(
        spark,
        counts_table,
        counts.select("word", "wordcount", "submission_date", "subreddit", "window_start"),
        ["subreddit", "window_start"],
        sorted(keys),
    )


def start_wordcount_stream(
    stream: DataFrame,
    captures_root: str,
    checkpoint: str,
    feeds: DataFrame,
    lexicon: Lexicon,
    counts_table: str,
) -> StreamingQuery:
    """Consume available files: land captures, then recount touched weeks."""
    spark = stream.sparkSession
    tables.create_partitioned_table(spark, counts_table, COUNTS_DDL, "subreddit, window_start")
    lexicon = lexicon.resolve()

    def on_batch(df: DataFrame, batch_id: int) -> None:
        land_captures(df, batch_id, captures_root)
        recount_touched_weeks(df, captures_root, feeds, lexicon, counts_table)

    return (
        stream.writeStream.foreachBatch(on_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )

