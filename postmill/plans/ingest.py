"""Landing jobs: archived records, response pages and JSON Lines into the lake.

Each lands one window (or every window) as typed Parquet keyed by community,
mode and window start; a rerun replaces exactly its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import Window, flat_schema, mode_fields
from postmill.functions.time import utc_date, week_start_of_epoch
from postmill.operators import lines as ln
from postmill.operators import pages as pg
from postmill.operators.records import current_captures, window_extract
from postmill.session import materialize
from postmill.sources import lake
from postmill.sources.layout import cluster_for_write, spread


def window_batch(records: DataFrame, community: str, mode: str, window: Window) -> DataFrame:
    """One row per id of a community's window: its current capture, flat fields."""
    fields = list(mode_fields(mode))
    selected = window_extract(records, community, window).select(*fields, "retrieved_utc")
    cur = current_captures(selected, columns=fields)
    return cur.select(*[F.col(f).cast(t.dataType) for f, t in zip(fields, flat_schema(mode).fields)])


def ingest_window(
    spark: SparkSession, records: DataFrame, lake_root: str, community: str, mode: str, window: Window
) -> DataFrame:
    """Land one window under its key (replacing it) and return the key's rows
    read back, key columns first. An empty window still writes the schema."""
    key = community.lower()
    lake.write_key(window_batch(records, community, mode, window), lake_root, key, mode, window.first_day)
    rows = lake.read_key(spark, lake_root, key, mode, window.first_day)
    return rows.select(
        F.lit(key).alias("subreddit"), F.lit(mode).alias("mode"), F.lit(window.first_day).alias("window_start"), *rows.columns
    )


def weekly_lake_rows(records: DataFrame, mode: str) -> DataFrame:
    """Every record's current capture with its lake key: lower-case community,
    mode and the Sunday starting its week."""
    fields = list(mode_fields(mode))
    cur = current_captures(records.select("subreddit", *fields, "retrieved_utc"), columns=["subreddit", *fields])
    return cur.select(
        F.lower("subreddit").alias("subreddit"),
        F.lit(mode).alias("mode"),
        week_start_of_epoch("created_utc").alias("window_start"),
        *fields,
    )


def publish_records(records: DataFrame, lake_root: str, mode: str) -> None:
    """Publish every community and week of ``mode`` in one job. Keys that the lake holds
    and the records no longer have are emptied."""
    rows = weekly_lake_rows(records, mode)
    held = lake.held_keys(records.sparkSession, lake_root, "subreddit STRING, mode STRING, window_start DATE")
    lake.publish(rows, lake_root)
    if held is not None:
        lake.clear_emptied(rows, held.filter(F.col("mode") == mode), lake_root, lake.LAKE_KEYS)


def publish_week(records: DataFrame, lake_root: str, community: str, mode: str, week: Window) -> None:
    """Republish one key: only the community's records created in the week are
    read (the filters reach the scan), then the key's folder is replaced.
    The window must be exactly one lake week, else it would replace two keys
    with part of their rows."""
    if week.end - week.start != 7 * 86400 or week.first_day.isoweekday() != 7 or week.start % 86400:
        raise ValueError(f"not a Sunday-to-Sunday week: {week}")
    rows = weekly_lake_rows(window_extract(records, community, week), mode)
    lake.write_key(rows.drop(*lake.LAKE_KEYS), lake_root, community.lower(), mode, week.first_day)


def land_pages(spark: SparkSession, pages: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Rebuild runs from response pages; write the records keyed by community,
    mode and window start and the skipped pages beside them. Returns both,
    read back."""
    # Parse every body once; records and skipped pages both read the result.
    parsed = materialize(pg.parse_pages(spread(pages)))
    records = pg.extract_runs(pg.unwrap_pages(parsed))
    keyed = records.withColumn("window_start", utc_date("after_utc")).drop("after_utc")
    keys = ["subreddit", "mode", "window_start"]
    scope = pages.withColumn("window_start", utc_date("after_utc"))
    cluster_for_write(keyed, keys, ["run_id", "id"]).write.partitionBy(*keys).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(f"{out_root}/records")
    lake.clear_emptied(keyed, scope, f"{out_root}/records", keys)
    pg.skipped_pages(parsed).write.mode("overwrite").parquet(f"{out_root}/skipped")
    schema = (
        "run_id BIGINT, page INT, pos INT, id STRING, id_num BIGINT, created_utc BIGINT, author STRING, "
        "text STRING, num_comments BIGINT, total_awards_received BIGINT, subreddit STRING, mode STRING, window_start DATE"
    )
    back = spark.read.schema(schema).parquet(f"{out_root}/records")
    return back, spark.read.parquet(f"{out_root}/skipped")


REPLAYED_SCHEMA = (
    "id STRING, run_id BIGINT, created_utc BIGINT, author STRING, text STRING, num_comments BIGINT, "
    "total_awards_received BIGINT, subreddit STRING, mode STRING, after_utc BIGINT"
)


def replay_runs(spark: SparkSession, pages: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Publish extraction runs as if one after the other, in the order they finished.

    Every run replaces what its community, mode and window start held, even if it
    found nothing; a run with a broken page, or without any page, has failed and
    changes nothing. Since a later run replaces an earlier one whole, only the last
    good run of each key is written. Returns the records of the lake and every
    run's outcome (``published``, ``replaced`` or ``failed``), both read back.
    """
    parsed = materialize(pg.parse_pages(spread(pages)).withColumn("subreddit", F.lower("subreddit")))
    keys = ["subreddit", "mode", "after_utc"]
    answered = F.col("status") == 200
    runs = parsed.groupBy("run_id", *keys).agg(
        F.max("fetched_at").alias("finished"),
        (F.count_if(answered & F.col("usable")) > 0).alias("_some"),
        (F.count_if(answered & ~F.col("usable")) > 0).alias("_broken"),
    )
    runs = materialize(runs.select("run_id", *keys, "finished", (F.col("_some") & ~F.col("_broken")).alias("good")))
    last = runs.filter("good").groupBy(*keys).agg(F.max(F.struct("finished", "run_id"))["run_id"].alias("run_id"))
    last = materialize(last)
    outcome = F.when(~F.col("good"), "failed").when(F.col("_last").isNotNull(), "published").otherwise("replaced")
    report = runs.join(last.select(*keys, "run_id", F.lit(1).alias("_last")), [*keys, "run_id"], "left")
    report.select("run_id", *keys, "finished", outcome.alias("outcome")).write.mode("overwrite").parquet(f"{out_root}/runs")

    chosen = parsed.join(last, [*keys, "run_id"], "left_semi")
    records = materialize(pg.extract_runs(pg.unwrap_pages(chosen)).drop("page", "pos", "id_num"))
    lake_root = f"{out_root}/records"
    cluster_for_write(records, keys, ["id"]).write.partitionBy(*keys).mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).parquet(lake_root)
    lake.clear_emptied(records, last, lake_root, keys)
    return spark.read.schema(REPLAYED_SCHEMA).parquet(lake_root), spark.read.parquet(f"{out_root}/runs")


def landed_schema(mode: str) -> str:
    """Landed rows of a mode: the line id, the record's community as written,
    the mode's fields, then the path keys."""
    fields = ", ".join(f"{f} {flat_schema(mode)[f].dataType.simpleString().upper()}" for f in mode_fields(mode))
    return f"line_id BIGINT, subreddit STRING, {fields}, community STRING, window_start DATE"


def land_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> tuple[DataFrame, DataFrame]:
    """Validate landed JSON Lines, quarantine bad lines with their reason and
    land one typed row per (mode, id), each mode with its own schema under
    ``<out_root>/records/<mode>/community=../window_start=..``. Returns the
    records of both modes (fields outside a mode null) and the quarantine,
    read back."""
    # Classify once: both outputs read the checkpointed result, so no line is parsed twice.
    classified = materialize(ln.classify_lines(spread(lines)))
    ln.quarantine(classified).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    firsts = materialize(ln.first_valid_records(classified))
    keys = ["community", "window_start"]
    out = None
    for mode in ("submission", "comment"):
        path = f"{out_root}/records/{mode}"
        rows = firsts.filter(F.col("mode") == mode).select("line_id", "subreddit", *mode_fields(mode), *keys)
        cluster_for_write(rows, keys, ["id"]).write.partitionBy(*keys).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(path)
        lake.clear_emptied(rows, classified.filter(F.col("mode") == mode), path, keys)
        back = spark.read.schema(landed_schema(mode)).parquet(path)
        back = back.select(
            F.lit(mode).alias("mode"), "window_start", "community", "subreddit", "line_id",
            *[F.col(c) if c in back.columns else F.lit(None).cast(t).alias(c) for c, t in _LANDED_FIELDS],
        )
        out = back if out is None else out.unionByName(back)
    return out, spark.read.parquet(f"{out_root}/quarantine")


_LANDED_FIELDS = [
    ("id", "string"), ("author", "string"), ("created_utc", "bigint"), ("title", "string"), ("body", "string"),
    ("num_comments", "bigint"), ("total_awards_received", "bigint"),
]
