"""Daily term counts: the flagship job and its per-week, per-feed variants.

A window's counts come from its current captures, without bots, one row per
exact text (the earliest), turned into unigram and bigram terms; only terms
found in at least three kept texts of the window are counted, per UTC day.

Plan shape: a pruned, filtered scan; one shuffle by id (current capture,
combined map-side); one by (window, text) for the dedup; the text stages run
inside those rows; one shuffle by (window, word) gathers vocabulary and daily
counts together. Nothing is collected except the small dictionaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmill.config import (
    MIN_DOC_FREQ,
    SUBMISSION,
    VOCAB_SIZE,
    Window,
    date_column,
    text_column,
)
from postmill.functions.time import utc_date
from postmill.operators import terms as tm
from postmill.operators.records import (
    community_is,
    current_captures,
    exclude_bots,
    in_window,
    with_id_num,
)
from postmill.operators.text import Lexicon, text_terms
from postmill.operators.windows import feed_window_list, in_feed_weeks
from postmill.session import materialize
from postmill.sources import lake


def kept_texts(
    records: DataFrame,
    group_cols: Sequence[str],
    text_col: str,
    capture_key: Sequence[str] = ("id",),
) -> DataFrame:
    """Current capture per id, bots dropped, one row per group and exact text.

    ``records`` already carries ``group_cols``; the bot filter runs before the
    dedup so a title posted by the bot and later by a person keeps the person.
    """
    group = list(group_cols)
    cur = current_captures(
        records.select(*group, *[k for k in capture_key if k not in group], "author", text_col, "created_utc", "retrieved_utc"),
        columns=[*group, "author", text_col, "created_utc"],
        key=list(capture_key),
    )
    humans = with_id_num(exclude_bots(cur))
    return tm.dedup_texts(humans, group, text_col)


def window_texts(records: DataFrame, community: str, window: Window, mode: str = SUBMISSION) -> DataFrame:
    """Kept texts of one community's window, with ``window_start`` its first day."""
    text = text_column(mode)
    selected = (
        records.select("id", "subreddit", "author", text, "created_utc", "retrieved_utc")
        .filter(in_window(window))
        .filter(community_is(community))
        .withColumn("window_start", F.lit(window.first_day))
    )
    return kept_texts(selected, ["window_start"], text)


def window_terms(
    records: DataFrame, lexicon: Lexicon, community: str, window: Window, mode: str = SUBMISSION
) -> DataFrame:
    """Kept texts with their ``terms`` and UTC ``day``."""
    text = text_column(mode)
    kept = window_texts(records, community, window, mode)
    with_terms = text_terms(kept, text, lexicon, key_cols=["window_start", "id"])
    return with_terms.withColumn("day", utc_date("created_utc"))


def wordcount_by_date(
    records: DataFrame,
    lexicon: Lexicon,
    community: str,
    window: Window,
    mode: str = SUBMISSION,
    min_doc_freq: int = MIN_DOC_FREQ,
    vocab_size: int = VOCAB_SIZE,
) -> DataFrame:
    """(word, wordcount, {mode}_date) for one community's window."""
    day_out = date_column(mode)
    terms = window_terms(records, lexicon, community, window, mode)
    rows = tm.count_terms_by_day(
        terms, ["window_start"], "day", len(window.days), day_out, min_doc_freq, vocab_size
    )
    return rows.select("word", "wordcount", day_out)


def window_vocabulary(
    records: DataFrame,
    lexicon: Lexicon,
    community: str,
    window: Window,
    mode: str = SUBMISSION,
    min_doc_freq: int = MIN_DOC_FREQ,
) -> DataFrame:
    """(window_start, word, doc_freq, term_freq, daily) of one window's vocabulary."""
    terms = window_terms(records, lexicon, community, window, mode)
    stats = tm.term_stats(terms, ["window_start"], "day", len(window.days))
    return tm.vocabulary(stats, min_doc_freq)


def feed_weeks_of_records(records: DataFrame, feeds: DataFrame, mode: str, text_col: str) -> DataFrame:
    """Each record in the feeds of ``mode`` with the feed's community and week.

    The records are never shuffled for this step; the feeds' time range and the
    columns needed reach their scan.
    """
    r = records.select("id", "subreddit", "author", text_col, "created_utc", "retrieved_utc")
    tagged = in_feed_weeks(r, feeds, mode)
    return tagged.select(F.col("feed_subreddit").alias("subreddit"), "window_start", "id", "author", text_col, "created_utc", "retrieved_utc")


def backfill_terms(records: DataFrame, feeds: DataFrame, lexicon: Lexicon, mode: str = SUBMISSION) -> DataFrame:
    """Kept texts with terms and day for every feed week of ``mode``."""
    text = text_column(mode)
    tagged = feed_weeks_of_records(records, feeds, mode, text)
    group = ["subreddit", "window_start"]
    kept = kept_texts(tagged, group, text, capture_key=("subreddit", "window_start", "id"))
    with_terms = text_terms(kept, text, lexicon, key_cols=[*group, "id"])
    return with_terms.withColumn("day", utc_date("created_utc"))


def backfill_wordcount(
    records: DataFrame,
    feeds: DataFrame,
    lexicon: Lexicon,
    mode: str = SUBMISSION,
    min_doc_freq: int = MIN_DOC_FREQ,
    vocab_size: int = VOCAB_SIZE,
) -> DataFrame:
    """(subreddit, window_start, word, wordcount, {mode}_date) for every week of
    every feed of ``mode``; each week has its own dedup and vocabulary, so the
    result equals the union of single-week runs."""
    day_out = date_column(mode)
    terms = backfill_terms(records, feeds, lexicon, mode)
    rows = tm.count_terms_by_day(terms, ["subreddit", "window_start"], "day", 7, day_out, min_doc_freq, vocab_size)
    return rows.select("subreddit", "window_start", "word", "wordcount", day_out)


def write_backfill(rows: DataFrame, feeds: DataFrame, output: str, mode: str = SUBMISSION) -> None:
    """Replace the days of all feeds in ``output`` with a backfill's rows, emptied days included."""
    day = date_column(mode)
    held = lake.held_keys(rows.sparkSession, output, f"{day} DATE")
    rows = materialize(rows) if held is not None else rows
    # A day holds at most the capped vocabulary of each feed, so hashing by day
    # gives bounded tasks and one file per day without a sampling pass.
    rows.repartition(day).write.partitionBy(day).mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(output)
    if held is not None:
        weeks = feed_window_list(feeds.filter(F.col("mode") == mode))
        days = weeks.select(F.explode(F.sequence("window_start", F.date_add("window_start", 6))).alias(day)).distinct()
        lake.clear_emptied(rows, held.join(days, day, "left_semi"), output, [day])
