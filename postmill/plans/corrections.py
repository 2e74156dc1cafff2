"""Keep published term counts right when posts arrive or change after their week was counted.

Beside the term tables, each week's counted texts and statistics are kept: per term
the number of texts with it and its count on every day, rare terms included. These
add up, so a correction only reads terms from texts that a late capture brought,
took away or moved to another day, and adds what they change. Other texts aren't
counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import SUBMISSION, date_column, text_column
from postmill.functions.time import epoch_of_date, utc_date
from postmill.operators import terms as tm
from postmill.operators.text import Lexicon, text_terms
from postmill.plans.load import wordcount_ddl
from postmill.plans.wordcount import feed_weeks_of_records, kept_texts
from postmill.session import materialize, run_suffix
from postmill.sources import tables
from postmill.sources.layout import cluster_for_write

GROUP = ["subreddit", "window_start"]
DAY = date_column(SUBMISSION)
TEXT = text_column(SUBMISSION)
# A week is counted this long after it ends.
DELAY = 86400
TEXTS_SCHEMA = f"{TEXT} STRING, day DATE, subreddit STRING, window_start DATE"
STATS_SCHEMA = "word STRING, doc_freq BIGINT, term_freq BIGINT, daily ARRAY<BIGINT>, subreddit STRING, window_start DATE"


def term_table(database: str, feed_id: int) -> str:
    return f"{database}.feed_{feed_id}_{SUBMISSION}_wordcount"


def _in_time() -> F.Column:
    """Captures that the week's own run saw."""
    return F.col("retrieved_utc") < epoch_of_date("window_start") + 7 * 86400 + DELAY


def _texts(records: DataFrame) -> DataFrame:
    """The texts counted for each feed week, with their day."""
    kept = kept_texts(records, GROUP, TEXT, capture_key=[*GROUP, "id"])
    return kept.select(*GROUP, "id", TEXT, utc_date("created_utc").alias("day"))


def _rows(stats: DataFrame) -> DataFrame:
    """Daily counts that statistics stand for: terms in enough texts only."""
    vocabulary = tm.limit_vocabulary(tm.vocabulary(stats), GROUP)
    return tm.daily_rows(vocabulary, GROUP, DAY).select(*GROUP, "word", "wordcount", DAY)


def _keep(rows: DataFrame, folder: str) -> None:
    """Replace the weeks that ``rows`` holds."""
    rows.repartition(*GROUP).write.partitionBy(*GROUP).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(folder)


def _publish(spark: SparkSession, rows: DataFrame, database: str, state: str, days: dict[int, set]) -> None:
    """Point ``days`` of each feed's term table to its ``rows`` (with ``feed_id``), which one job writes for all feeds."""
    folder = f"{state}/counts-{run_suffix()}"
    keys = ["feed_id", DAY]
    cluster_for_write(rows.select("word", "wordcount", *keys), keys, ["word"]).write.partitionBy(*keys).parquet(folder)
    written = spark.read.schema(f"feed_id BIGINT, {DAY} DATE").parquet(folder).distinct().collect()  # one row per table and day
    for feed, own in days.items():
        new = {day: f"{folder}/feed_id={feed}/{DAY}={day}" for name, day in written if name == feed}
        table = term_table(database, feed)
        tables.create_partitioned_table(spark, table, wordcount_ddl(SUBMISSION), DAY, location=f"{state}/tables/{feed}")
        tables.switch_days(spark, table, DAY, new, own | set(new))


def _feeds(feeds: DataFrame) -> DataFrame:
    return feeds.filter(F.col("mode") == SUBMISSION).select("feed_id", "subreddit")


def publish_weekly(spark: SparkSession, records: DataFrame, feeds: DataFrame, lexicon: Lexicon, database: str, state: str) -> None:
    """Count every feed week as its own run did, from the captures archived by then,
    into one term table per feed; keep the statistics under ``state``."""
    seen = feed_weeks_of_records(records, feeds, SUBMISSION, TEXT).filter(_in_time())
    texts = materialize(_texts(seen))
    _keep(texts.drop("id"), f"{state}/texts")
    stats = materialize(tm.term_stats(text_terms(texts, TEXT, lexicon, key_cols=[*GROUP, "id"]), GROUP, "day", 7))
    _keep(stats, f"{state}/stats")
    _publish(spark, _rows(stats).join(_feeds(feeds), "subreddit"), database, state, {f: set() for (f,) in _feeds(feeds).select("feed_id").collect()})


def correct(spark: SparkSession, records: DataFrame, feeds: DataFrame, lexicon: Lexicon, database: str, state: str) -> DataFrame:
    """Bring the term tables to what all captures give; return the counts that changed:
    ``feed_id``, ``subreddit``, ``window_start``, ``word``, day, ``old_count`` and ``new_count``
    (0 for no row).

    Only weeks with late captures are looked at, only days with a change rewritten.
    Running again changes nothing and returns no row.
    """
    tagged = feed_weeks_of_records(records, feeds, SUBMISSION, TEXT)
    late = materialize(tagged.filter(~_in_time()).select(*GROUP).distinct())
    now = materialize(_texts(tagged.join(late, GROUP, "left_semi")).select(*GROUP, TEXT, "day"))
    before = spark.read.schema(TEXTS_SCHEMA).parquet(f"{state}/texts").join(late, GROUP, "left_semi").select(now.columns)
    # Texts counted now, less those counted before: what stays on its day cancels out.
    signed = now.withColumn("sign", F.lit(1)).union(before.withColumn("sign", F.lit(-1)))
    changed = signed.groupBy(*GROUP, TEXT, "day").agg(F.sum("sign").cast("int").alias("sign")).filter("sign <> 0")
    changed = materialize(changed.withColumn("id", F.monotonically_increasing_id()))
    changes = tm.term_stats(text_terms(changed, TEXT, lexicon, key_cols=["id"]), GROUP, "day", 7, sign="sign")

    stats = spark.read.schema(STATS_SCHEMA).parquet(f"{state}/stats").join(late, GROUP, "left_semi")
    merged = materialize(tm.merge_stats(stats, changes, GROUP, 7))
    old, new = _rows(stats).withColumnRenamed("wordcount", "old"), materialize(_rows(merged)).withColumnRenamed("wordcount", "new")
    both = old.join(new, [*GROUP, "word", DAY], "full").na.fill(0, ["old", "new"]).filter("old <> new")
    differ = both.join(_feeds(feeds), "subreddit").select(
        "feed_id", "subreddit", "window_start", "word", DAY, F.col("old").alias("old_count"), F.col("new").alias("new_count")
    )
    differ = materialize(differ)

    days: dict[int, set] = {}
    changed_days = differ.select("feed_id", DAY).distinct()
    for feed, day in changed_days.collect():  # one row per table and changed day
        days.setdefault(feed, set()).add(day)
    if days:
        rows = new.withColumnRenamed("new", "wordcount").join(_feeds(feeds), "subreddit").join(changed_days, ["feed_id", DAY], "left_semi")
        _publish(spark, rows, database, state, days)
    _keep(merged, f"{state}/stats")
    _keep(now, f"{state}/texts")
    return differ
