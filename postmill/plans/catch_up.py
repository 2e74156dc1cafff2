"""Catch up landed weeks in one run: validate files, load posts, count terms.

All communities, modes and weeks are handled together, so the number of Spark
jobs doesn't grow with them. Posts and term counts of the run are written to new
files first. Then each table's days are pointed to them, and days that have no
rows any more are taken out: a query that is planned meanwhile sees whole days,
old or new, and a failed run changes no table. Files that no table points to any
more stay where they are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import COMMENT, MODES, SUBMISSION, date_column
from postmill.functions.time import epoch_of_date, utc_date
from postmill.operators import lines as ln
from postmill.operators import terms as tm
from postmill.operators.records import exclude_bots, with_id_num
from postmill.operators.text import Lexicon, text_terms
from postmill.plans.load import COMMENTS_DDL, POSTS_DDL, wordcount_ddl
from postmill.session import materialize, run_suffix
from postmill.sources import tables
from postmill.sources.layout import cluster_for_write, spread

KEYS = ["name", "mode", "window_start", "day"]
TERMS_SCHEMA = "subreddit STRING, word STRING, wordcount BIGINT, name STRING, mode STRING, window_start DATE, day DATE"


def landed_weeks(lines: DataFrame, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Every line with its status, typed fields, community in lower case (``subreddit``),
    ``name`` (the same, fit for a table's name) and week. ``reason`` says why a line is
    not loaded: ``malformed``, ``missing_key``, ``no_id``, ``no_time`` or ``outside_week``.
    Only weeks starting from ``first`` to ``last``, if given.
    """
    found = ln.classify_lines(spread(lines)).withColumn("subreddit", F.lower("community"))
    if first is not None:
        found = found.filter(F.col("window_start") >= F.lit(first))
    if last is not None:
        found = found.filter(F.col("window_start") <= F.lit(last))
    start = epoch_of_date("window_start")
    inside = (F.col("created_utc") >= start) & (F.col("created_utc") < start + 7 * 86400)
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("id").isNull(), "no_id")
        .when(F.col("created_utc").isNull(), "no_time")
        .when(~F.coalesce(inside, F.lit(False)), "outside_week")
    )
    plain = F.regexp_replace("subreddit", "[^0-9a-z_]", "_")
    name = F.when(plain == F.col("subreddit"), plain).otherwise(F.concat(plain, F.lit("_"), F.substring(F.md5("subreddit"), 1, 8)))
    return found.withColumn("reason", reason).withColumn("name", name)


def first_records(weeks: DataFrame) -> DataFrame:
    """One record per community, mode, week and id: that of the smallest line."""
    keys = ["subreddit", "name", "mode", "window_start", "id"]
    carry = ["author", "created_utc", "title", "body", "num_comments", "total_awards_received"]
    first = weeks.filter("reason is null").groupBy(*keys).agg(F.min(F.struct("line_id", *carry)).alias("f"))
    return first.select(*keys, *[F.col(f"f.{c}").alias(c) for c in carry]).withColumn("day", utc_date("created_utc"))


def weekly_counts(records: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Daily counts of the terms in at least three texts of their community, mode and week."""
    group = ["subreddit", "name", "mode", "window_start"]
    texts = records.withColumn("text", F.when(F.col("mode") == SUBMISSION, F.col("title")).otherwise(F.col("body")))
    kept = tm.dedup_texts(with_id_num(exclude_bots(texts)), group, "text")
    terms = text_terms(kept, "text", lexicon, key_cols=[*group, "id"]).withColumn("day", utc_date("created_utc"))
    return tm.count_terms_by_day(terms, group, "day", 7, "day")


def _write(rows: DataFrame, folder: str, tiebreak: str) -> list:
    """Write ``rows`` by :data:`KEYS` and return the keys written: one per table and day."""
    cluster_for_write(rows, KEYS, [tiebreak]).write.partitionBy(*KEYS).parquet(folder)
    keys = rows.sparkSession.read.schema("name STRING, mode STRING, window_start DATE, day DATE").parquet(folder)
    return keys.distinct().collect()


def catch_up(
    spark: SparkSession, lines: DataFrame, lexicon: Lexicon, database: str, folder: str,
    first: dt.date | None = None, last: dt.date | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Load the landed weeks into the tables of ``database``; return the run's term counts
    and the lines set aside with their reason, both read back.

    Each community and mode has a posts table ``<name>_<mode>_all`` and a term table
    ``<name>_<mode>_wordcount``, partitioned by day. Weeks with landed lines are
    replaced, whatever is left of them; running again, or week by week, gives the
    same tables. Files go to a new folder under ``folder``. Weeks don't overlap.
    """
    run = f"{folder}/run-{run_suffix()}"
    weeks = materialize(landed_weeks(lines, first, last))
    aside = weeks.filter("reason is not null").select("line_id", "subreddit", "mode", "window_start", "reason")
    aside.write.parquet(f"{run}/set_aside")
    records = materialize(first_records(weeks))
    shapes = {
        SUBMISSION: ("id", "title", "author", "num_comments", "total_awards_received"),
        COMMENT: ("id", "author", "body", "total_awards_received"),
    }
    written = {}
    for mode, columns in shapes.items():
        path = f"{run}/{mode}"
        written[mode, "all"] = path, _write(records.filter(F.col("mode") == mode).select(*columns, *KEYS), path, "id")
    path = f"{run}/wordcount"
    keys = _write(weekly_counts(records, lexicon).select("subreddit", "word", "wordcount", *KEYS), path, "word")
    for mode in MODES:
        written[mode, "wordcount"] = path, [k for k in keys if k.mode == mode]

    # One row per community, mode and week: the days that this run answers for.
    scope: dict[tuple[str, str], set[dt.date]] = {}
    for week in weeks.filter(F.col("mode").isin(*MODES)).select("name", "mode", "window_start").dropna().distinct().collect():
        days = scope.setdefault((week.name, week.mode), set())
        days.update(week.window_start + dt.timedelta(days=i) for i in range(7))
    for (name, mode), days in scope.items():
        ddl = {"all": POSTS_DDL if mode == SUBMISSION else COMMENTS_DDL, "wordcount": wordcount_ddl(mode)}
        for kind, columns in ddl.items():
            table, day = f"{database}.{name}_{mode}_{kind}", date_column(mode)
            tables.create_partitioned_table(spark, table, columns, day, location=f"{folder}/tables/{name}_{mode}_{kind}")
            path, keys = written[mode, kind]
            new = {k.day: f"{path}/name={name}/mode={mode}/window_start={k.window_start}/day={k.day}" for k in keys if k.name == name}
            tables.switch_days(spark, table, day, new, days)
    counts = spark.read.schema(TERMS_SCHEMA).parquet(f"{run}/wordcount").drop("name")
    return counts, spark.read.schema("line_id BIGINT, subreddit STRING, mode STRING, window_start DATE, reason STRING").parquet(f"{run}/set_aside")
