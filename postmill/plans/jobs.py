"""Ready-to-run jobs over an archive folder, one per report or load.

Each function takes a session and the folder holding the archive's Parquet
tables, runs with the standard parameters (community 'tickertalk', the week
starting Sunday 2022-03-06, feeds from the ``feeds`` table) and returns a
DataFrame. Jobs that write (lake, tables, files) write under a fresh folder of
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import (
    COMMENT,
    DEFAULT_COMMUNITY,
    DEFAULT_WINDOW,
    SUBMISSION,
    SUBMISSION_FIELDS,
    SUBMISSIONS_SCHEMA,
    Window,
    flat_schema,
)
from postmill.functions import text as tx
from postmill.functions.ids import base36_to_long, base36_valid
from postmill.functions.time import utc_date, week_start_of_epoch
from postmill.operators import activity, audit, engagement, lines, pages, ranking, records, sketches, terms, threads, windows
from postmill.operators.text import Lexicon, text_terms
from postmill.plans import catch_up, corrections, export, ingest, load, wordcount
from postmill.session import materialize, run_folder, run_suffix
from postmill.sources import files, lake, tables
from postmill.sources.archive import read_table
from postmill.sources.layout import spread

COMMUNITY = DEFAULT_COMMUNITY
WEEK = DEFAULT_WINDOW
LOAD_WEEK = Window.week("2022-04-03")
DELETE_WEEK = Window.week("2022-03-20")
PAGE_CURSOR = (1646697600, 0)


class Workspace:
    """A fresh folder and catalog database for one run of a writing job."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = run_folder(spark, label)
        self.database = f"postmill_{label}_{run_suffix()}"
        tables.create_database(spark, self.database, f"{self.root}/warehouse")

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def lexicon(spark: SparkSession, root: str) -> Lexicon:
    return Lexicon(read_table(spark, root, "lemmas"), read_table(spark, root, "stopwords"))


def _subs(spark, root):
    return read_table(spark, root, "submissions")


def _comments(spark, root):
    return read_table(spark, root, "comments")


# Selection, shaping and captures.


def window_extract(spark: SparkSession, root: str) -> DataFrame:
    """The standard community's archived submissions created in the standard week, every capture and copy kept: the first step of extraction."""
    return records.window_extract(_subs(spark, root), COMMUNITY, WEEK)


def exclude_bots(spark: SparkSession, root: str) -> DataFrame:
    """Every submission row except those by the moderation bot (author containing 'AutoModerator', with case) or by a null author."""
    return records.exclude_bots(_subs(spark, root))


def project_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """Every submission row in the posts-table shape, created_utc replaced by its UTC date."""
    return records.project_warehouse(_subs(spark, root))


def latest_captures(spark: SparkSession, root: str) -> DataFrame:
    """One current row per submission id (latest retrieval) with the number of captures the archive holds for it."""
    return records.current_captures(_subs(spark, root), count_as="captures")


def assign_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Every submission row with the Sunday-to-Saturday UTC week holding its creation time."""
    return records.assign_weeks(_subs(spark, root))


def decode_ids(spark: SparkSession, root: str) -> DataFrame:
    """Distinct submission and comment ids with their base-36 values and a validity flag."""
    def ids(df: DataFrame, source: str) -> DataFrame:
        return df.select("id").distinct().select(
            F.lit(source).alias("source"), "id", base36_to_long("id").alias("id_num"), base36_valid("id").alias("valid")
        )

    return ids(_subs(spark, root), SUBMISSION).unionByName(ids(_comments(spark, root), COMMENT))


def dedup_titles(spark: SparkSession, root: str) -> DataFrame:
    """The titles term counting keeps: per community and week, one row per exact title (the earliest), after current captures and the bot filter."""
    kept = _all_kept_titles(spark, root, community=None)
    return kept.select("subreddit", "window_start", "id", "title", "author", "created_utc")


def _all_kept_titles(spark: SparkSession, root: str, community: str | None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Kept titles of every (community, week): current capture, no bots, one per exact title; with columns ``carry``."""
    subs = _subs(spark, root)
    if community is not None:
        subs = subs.filter(records.community_is(community))
    cur = records.current_captures(
        subs.select("id", "subreddit", "author", "title", "created_utc", "retrieved_utc", *carry),
        columns=["subreddit", "author", "title", "created_utc", *carry],
    )
    humans = records.with_id_num(records.exclude_bots(cur))
    humans = humans.withColumn("subreddit", F.lower("subreddit")).withColumn(
        "window_start", week_start_of_epoch("created_utc")
    )
    return terms.dedup_texts(humans, ["subreddit", "window_start"], "title", carry=["author", *carry])


# Term counts.


def wordcount_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: daily unigram and bigram counts of the standard community's week, for terms in at least three kept titles."""
    return wordcount.wordcount_by_date(_subs(spark, root), lexicon(spark, root), COMMUNITY, WEEK)


def wordcount_comments_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The flagship rules applied to comment bodies of the standard community's week."""
    return wordcount.wordcount_by_date(_comments(spark, root), lexicon(spark, root), COMMUNITY, WEEK, mode=COMMENT)


def backfill_wordcount(spark: SparkSession, root: str) -> DataFrame:
    """Counts for every submission feed week, written partitioned by day."""
    ws = Workspace(spark, "backfill_wordcount")
    feeds = read_table(spark, root, "feeds")
    rows = wordcount.backfill_wordcount(_subs(spark, root), feeds, lexicon(spark, root))
    wordcount.write_backfill(rows, feeds, ws.path("wordcount"))
    back = spark.read.schema(
        "subreddit STRING, window_start DATE, word STRING, wordcount BIGINT, submission_date DATE"
    ).parquet(ws.path("wordcount"))
    return back.select("subreddit", "window_start", "word", "wordcount", "submission_date")


def export_wordcount(spark: SparkSession, root: str) -> DataFrame:
    """Every submission feed's daily term counts delivered twice, as Parquet and as
    tab-separated CSV, each to an empty store; both stores read back."""
    ws = Workspace(spark, "export_wordcount")
    feeds = read_table(spark, root, "feeds")
    counts = materialize(wordcount.backfill_wordcount(_subs(spark, root), feeds, lexicon(spark, root)))
    tabs = {"header": "true", "sep": "\t"}
    out = None
    for format, options in (("parquet", {}), ("csv", tabs)):
        names = export.deliver_wordcounts(counts, ws.path(format), format, options)
        back = export.read_wordcounts(spark, ws.path(format), names, format, options).withColumn("format", F.lit(format))
        out = back if out is None else out.unionByName(back)
    return out.select("format", "dataset", "word", "wordcount", "submission_date")


def correct_wordcount(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's term table as its weekly runs left it, then corrected for posts
    that arrived or changed later; the counts that differed."""
    ws = Workspace(spark, "correct_wordcount")
    feeds, lex = read_table(spark, root, "feeds"), lexicon(spark, root)
    corrections.publish_weekly(spark, _subs(spark, root), feeds, lex, ws.database, ws.path("state"))
    return corrections.correct(spark, _subs(spark, root), feeds, lex, ws.database, ws.path("state"))


def _week_terms(spark: SparkSession, root: str, community: str | None) -> DataFrame:
    kept = _all_kept_titles(spark, root, community)
    with_terms = text_terms(kept, "title", lexicon(spark, root), key_cols=["subreddit", "window_start", "id"])
    return with_terms.withColumn("day", utc_date("created_utc"))


def term_engagement_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per community, week and term: the posts naming it, the comments and awards they drew, and how far above usual."""
    kept = _all_kept_titles(spark, root, None, carry=("num_comments", "total_awards_received"))
    return engagement.term_engagement(text_terms(kept, "title", lexicon(spark, root), key_cols=["subreddit", "window_start", "id"]))


def related_words_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per community and week, pairs of words that titles mention together, and how much more often than by chance."""
    kept = _all_kept_titles(spark, root, None)
    staged = text_terms(kept, "title", lexicon(spark, root), key_cols=["subreddit", "window_start", "id"], keep_stages=True)
    return engagement.related_words(materialize(staged.select("subreddit", "window_start", "id", "text_cleaned")), "text_cleaned")


def vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per week of the standard community, terms in at least three kept titles with document and term frequencies."""
    stats = terms.term_stats(_week_terms(spark, root, COMMUNITY), ["subreddit", "window_start"], "day", 7)
    return terms.vocabulary(stats).select("window_start", "word", "doc_freq", "term_freq")


def approx_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Per week, over every community's kept titles, estimated document
    frequencies of the frequent terms: each estimate is at most 0.1% of the
    week's titles above the truth, every term in at least 3 titles plus that
    margin is reported, and none estimated below 3. Partitions summarize their
    own titles first, so the long tail of rare terms never crosses the network."""
    t = _week_terms(spark, root, None)
    return sketches.frequent_terms(t.select("window_start", "terms"), eps=0.001, min_doc_freq=3)


def term_counts_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Daily counts of every title term per community, with per-week title dedup and no vocabulary threshold."""
    t = _week_terms(spark, root, None)
    occ = t.select("subreddit", "day", F.explode("terms").alias("word"))
    out = occ.groupBy("subreddit", "word", "day").agg(F.count(F.lit(1)).cast("long").alias("wordcount"))
    return out.select("subreddit", "word", "wordcount", F.col("day").alias("submission_date"))


def _week_vocab(spark: SparkSession, root: str) -> DataFrame:
    return wordcount.window_vocabulary(_subs(spark, root), lexicon(spark, root), COMMUNITY, WEEK)


def vocabulary_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's vocabulary ranked by occurrences (ties by word) and capped at 262,144 terms."""
    ranked = terms.rank_vocabulary(_week_vocab(spark, root), ["window_start"])
    return ranked.select("rank", "word", "term_freq", "doc_freq")


def vocabulary_filter(spark: SparkSession, root: str) -> DataFrame:
    """Term occurrences of the standard week's kept titles that belong to its vocabulary, with their original positions."""
    t = materialize(wordcount.window_terms(_subs(spark, root), lexicon(spark, root), COMMUNITY, WEEK))
    occ = t.select("window_start", "id", F.posexplode("terms").alias("_p", "word"))
    # The vocabulary is far smaller than the occurrences; adaptive execution
    # broadcasts it when its measured size allows, else it is a shuffled semi-join.
    vocab = terms.vocabulary(terms.term_stats(t, ["window_start"], "day", len(WEEK.days))).select("window_start", "word")
    kept = occ.join(vocab, ["window_start", "word"], "left_semi")
    return kept.select("id", (F.col("_p") + 1).cast("int").alias("pos"), "word")


def count_vectors_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the standard week, the sparse count vector over the ranked vocabulary (index = rank - 1)."""
    t = materialize(wordcount.window_terms(_subs(spark, root), lexicon(spark, root), COMMUNITY, WEEK))
    stats = materialize(terms.term_stats(t, ["window_start"], "day", len(WEEK.days)))
    ranked = terms.rank_vocabulary(terms.vocabulary(stats), ["window_start"])
    day_rows = terms.daily_rows(stats, ["window_start"], "submission_date")
    days = t.select("window_start", F.col("day").alias("submission_date")).distinct()
    vec = terms.count_vectors(ranked, day_rows, days, ["window_start"], "submission_date")
    return vec.select("submission_date", "size", "indices", "counts")


def top_terms_by_day(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequent vocabulary terms of each day of the standard week."""
    rows = wordcount_by_date(spark, root)
    return terms.top_terms(rows, ["submission_date"], 10).select("submission_date", "rank", "word", "wordcount")


def tokens_by_date(spark: SparkSession, root: str) -> DataFrame:
    """Per day of the standard week, every term of its kept titles in one sorted list, repeats kept."""
    t = wordcount.window_terms(_subs(spark, root), lexicon(spark, root), COMMUNITY, WEEK)
    out = terms.terms_by_day(t, ["window_start"], "day")
    return out.select(F.col("day").alias("submission_date"), "terms")


def term_trend_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Weekly totals of each term for the standard community's submission feed, with the change from the week before."""
    feeds = read_table(spark, root, "feeds")
    feed = feeds.filter((F.col("mode") == SUBMISSION) & (F.col("subreddit") == COMMUNITY))
    rows = wordcount.backfill_wordcount(_subs(spark, root), feed, lexicon(spark, root))
    weekly = materialize(rows.groupBy("subreddit", "window_start", "word").agg(F.sum("wordcount").cast("long").alias("weekly_count")))
    prev = weekly.select(
        "subreddit", F.date_add("window_start", 7).alias("window_start"), "word", F.col("weekly_count").alias("_prev")
    )
    out = weekly.join(prev, ["subreddit", "window_start", "word"], "left").join(
        feed.groupBy("subreddit").agg(F.min("start_date").alias("_start")), "subreddit"
    )
    prev_count = F.when(F.date_sub("window_start", 7) < F.col("_start"), F.lit(None).cast("long")).otherwise(
        F.coalesce("_prev", F.lit(0)).cast("long")
    )
    out = out.withColumn("prev_count", prev_count)
    return out.filter(F.col("weekly_count") > 0).select(
        "window_start", "word", "weekly_count", "prev_count", (F.col("weekly_count") - F.col("prev_count")).alias("change")
    )


# Text stages, one row per id's current title.


def _current_titles(spark: SparkSession, root: str) -> DataFrame:
    return records.current_captures(
        _subs(spark, root).select("id", "title", "created_utc", "retrieved_utc"), columns=["title", "created_utc"]
    )


def _stage(spark: SparkSession, root: str, upto: str) -> DataFrame:
    cur = _current_titles(spark, root)
    toks = tx.tokenize("title")
    if upto == "tokenize":
        return cur.select("id", toks.alias("tokens"))
    norm = tx.normalize(toks)
    if upto == "normalize":
        return cur.select("id", norm.alias("tokens"))
    lex = lexicon(spark, root)
    staged = text_terms(cur, "title", lex, key_cols=["id"], keep_stages=True)
    if upto == "lemmatize":
        return staged.select("id", F.col("text_lemmas").alias("tokens"))
    if upto == "stopwords":
        return staged.select("id", F.col("text_cleaned").alias("tokens"))
    if upto == "ngrams":
        return staged.select("id", "terms")
    return staged.select("id", "created_utc", "terms")


def text_tokenize(spark: SparkSession, root: str) -> DataFrame:
    """Each post's current title as tokens, punctuation at either end of a piece split off mark by mark."""
    return _stage(spark, root, "tokenize")


def text_normalize(spark: SparkSession, root: str) -> DataFrame:
    """Each post's current title as lower-cased tokens of letters and '+'."""
    return _stage(spark, root, "normalize")


def text_lemmatize(spark: SparkSession, root: str) -> DataFrame:
    """Each post's normalized title tokens replaced by their dictionary lemmas."""
    return _stage(spark, root, "lemmatize")


def text_stopwords(spark: SparkSession, root: str) -> DataFrame:
    """Each post's lemmatized title tokens without stop words."""
    return _stage(spark, root, "stopwords")


def text_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Each post's title terms: the remaining tokens, then adjacent pairs joined by '_'."""
    return _stage(spark, root, "ngrams")


def text_terms_job(spark: SparkSession, root: str) -> DataFrame:
    """Each post's current title turned into its unigram and bigram terms, with its creation time."""
    return _stage(spark, root, "terms")


def lemmatize_pretrained(spark: SparkSession, root: str) -> DataFrame:
    """Normalized title tokens lemmatized with the pretrained English model, the
    table ``lemma_model``; too large to inline, it is joined to the tokens."""
    cur = _current_titles(spark, root)
    lex = Lexicon(read_table(spark, root, "lemma_model"), None, inline=False)
    staged = text_terms(cur, "title", lex, key_cols=["id"], keep_stages=True)
    return staged.select("id", F.col("text_lemmas").alias("tokens"))


# Extraction order and paging.


def _window_candidates(spark: SparkSession, root: str) -> DataFrame:
    sel = records.window_extract(_subs(spark, root), COMMUNITY, WEEK).select(
        "id", "author", "title", "created_utc", "retrieved_utc"
    )
    cur = records.current_captures(sel, columns=["author", "title", "created_utc"])
    return records.with_id_num(cur)


def keyset_page(spark: SparkSession, root: str) -> DataFrame:
    """One extraction page: the first 1000 candidates of the standard week after a (created_utc, id) cursor."""
    page = ranking.keyset_page(_window_candidates(spark, root), PAGE_CURSOR, 1000)
    return page.select("rank", "id", "id_num", "created_utc", "author", "title")


def paged_extraction(spark: SparkSession, root: str) -> DataFrame:
    """The whole standard week as a walk of 1000-record cursor pages, with page and position of every record."""
    out = ranking.paged_extraction(_window_candidates(spark, root), 1000)
    return out.select("page", "pos", "id", "id_num", "created_utc", "author", "title")


def sort_by_id(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's current posts ranked by the numeric value of their base-36 ids."""
    ranked = ranking.global_rank(_window_candidates(spark, root), ["id_num"], "rank")
    return ranked.select(F.col("rank").cast("int").alias("rank"), "id", "id_num", "created_utc")


def ingest_cursor(spark: SparkSession, root: str) -> DataFrame:
    """Resume points per community and mode, stored as a checkpoint table
    partitioned by (subreddit, mode); each run replaces only its feeds."""
    ws = Workspace(spark, "ingest_cursor")
    cur = ranking.ingest_cursors(_subs(spark, root), SUBMISSION).unionByName(
        ranking.ingest_cursors(_comments(spark, root), COMMENT)
    )
    path = ws.path("cursors")
    cur.write.partitionBy("subreddit", "mode").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(path)
    back = spark.read.schema(
        "max_id_num BIGINT, last_utc BIGINT, next_after BIGINT, records BIGINT, subreddit STRING, mode STRING"
    ).parquet(path)
    return back.select("subreddit", "mode", "max_id_num", "last_utc", "next_after", "records")


# Response pages.


def _pages(spark: SparkSession, root: str) -> DataFrame:
    # Parsing bodies is per-row CPU work: spread a few large files over all cores.
    return spread(read_table(spark, root, "response_pages"))


def unwrap_pages(spark: SparkSession, root: str) -> DataFrame:
    """One row per record of every usable search response, with page and array position."""
    return pages.unwrap_pages(_pages(spark, root)).select(
        "page_id", "run_id", "page", "pos", "id", "created_utc", "author", "text"
    )


def high_water_filter(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction run, the records the high-water rule keeps (ids above every id seen before)."""
    return pages.high_water_filter(pages.unwrap_pages(_pages(spark, root)))


def extraction_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per extraction run: requests, failures, broken bodies, records, overlap and records the high-water rule loses."""
    return pages.run_report(_pages(spark, root))


def extract_from_pages(spark: SparkSession, root: str) -> DataFrame:
    """Each run's records rebuilt from response pages, once per id, inside the requested window, landed per community, mode and window."""
    ws = Workspace(spark, "extract_from_pages")
    recs, _skipped = ingest.land_pages(spark, _pages(spark, root), ws.path("pages"))
    return recs.select(
        "run_id", "subreddit", "mode", "page", "pos", "id", "id_num", "created_utc", "author", "text",
        "num_comments", "total_awards_received",
    )


# Landed JSON Lines.


def jsonl_parse(spark: SparkSession, root: str) -> DataFrame:
    """Every landed JSON line with its mode, status (ok, malformed, missing_key) and typed fields."""
    out = lines.classify_lines(spread(read_table(spark, root, "record_lines")))
    return out.select(
        "line_id", "mode", "status", "id", "author", "created_utc", "title", "body", "num_comments", "total_awards_received"
    )


def land_json_lines(spark: SparkSession, root: str) -> DataFrame:
    """Valid landed records, one per mode and id, landed as typed Parquet per community, mode and window; bad lines quarantined."""
    ws = Workspace(spark, "land_json_lines")
    recs, _quarantined = ingest.land_lines(spark, read_table(spark, root, "record_lines"), ws.path("landing"))
    return recs.select(
        "mode", "window_start", "subreddit", "id", "author", "created_utc", "title", "body", "num_comments",
        "total_awards_received",
    )


def landing_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed window: lines by status, repeats, stray records and the longest time without any record."""
    return audit.landing_quality(materialize(lines.classify_lines(spread(read_table(spark, root, "record_lines")))))


def catch_up_from_landing(spark: SparkSession, root: str) -> DataFrame:
    """Every landed community, mode and week loaded into its posts and term tables in one run; the term counts."""
    ws = Workspace(spark, "catch_up")
    counts, _aside = catch_up.catch_up(spark, read_table(spark, root, "record_lines"), lexicon(spark, root), ws.database, ws.path("landed"))
    return counts.select("subreddit", "mode", "window_start", "word", "wordcount", "day")


def replay_extraction_runs(spark: SparkSession, root: str) -> DataFrame:
    """The lake after publishing every extraction run in the order the runs finished."""
    ws = Workspace(spark, "replay_runs")
    recs, _runs = ingest.replay_runs(spark, read_table(spark, root, "response_pages"), ws.path("lake"))
    return recs.select(
        "subreddit", "mode", "after_utc", "id", "run_id", "created_utc", "author", "text", "num_comments", "total_awards_received"
    )


# Files and lake.


def jsonl_export(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's raw submissions written as JSON Lines (sorted keys, escaped non-ASCII) and read back."""
    ws = Workspace(spark, "jsonl_export")
    rows = records.window_extract(_subs(spark, root), COMMUNITY, WEEK)
    path = ws.path(f"jsonl/{lake.lake_key(COMMUNITY, SUBMISSION, WEEK.first_day)}")
    files.write_json_lines(rows, path)
    back = files.read_json_lines(spark, path, SUBMISSIONS_SCHEMA, SUBMISSIONS_SCHEMA.fieldNames())
    return back.select(*SUBMISSIONS_SCHEMA.fieldNames())


def _csv_path(ws: Workspace, window: Window) -> str:
    return ws.path(f"csv/{COMMUNITY}_{SUBMISSION}_{window.first_day.isoformat()}.csv")


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's six submission fields written as headed CSV and read back losslessly."""
    ws = Workspace(spark, "csv_export")
    path = _csv_path(ws, WEEK)
    files.write_csv(records.window_extract(_subs(spark, root), COMMUNITY, WEEK), path, SUBMISSION_FIELDS)
    return files.read_csv(spark, path, flat_schema(SUBMISSION))


EMPTY_WEEK = Window.week("2021-01-03")


def csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    """CSV files of the standard week and of an empty week, each converted to
    Parquet with the fixed schema; the union of both read back."""
    ws = Workspace(spark, "csv_to_parquet")
    out = None
    for window in (WEEK, EMPTY_WEEK):
        path = _csv_path(ws, window)
        files.write_csv(records.window_extract(_subs(spark, root), COMMUNITY, window), path, SUBMISSION_FIELDS)
        back = files.csv_to_parquet(spark, path, ws.path(f"parquet/{window.first_day.isoformat()}"), SUBMISSION)
        out = back if out is None else out.unionByName(back)
    return out


def lake_publish(spark: SparkSession, root: str) -> DataFrame:
    """Current submissions of every community and week published to the lake, then one key republished; the lake read back."""
    ws = Workspace(spark, "lake_publish")
    subs = _subs(spark, root)
    path = ws.path("lake")
    ingest.publish_records(subs, path, SUBMISSION)
    ingest.publish_week(subs, path, COMMUNITY, SUBMISSION, WEEK)
    return lake.read_lake(spark, path, SUBMISSION).select(*lake.lake_schema(SUBMISSION).fieldNames())


def external_table_view(spark: SparkSession, root: str) -> DataFrame:
    """One lake key exposed under a per-run SQL name without copying, queried after a second run registers another key."""
    ws = Workspace(spark, "external_table_view")
    path = ws.path("lake")
    ingest.publish_records(_subs(spark, root), path, SUBMISSION)
    first = lake.register_key_view(spark, path, COMMUNITY, SUBMISSION, WEEK.first_day, run_suffix())
    lake.register_key_view(spark, path, COMMUNITY, SUBMISSION, dt.date(2022, 3, 13), run_suffix())
    return spark.table(first).select(*SUBMISSION_FIELDS)


def ingest_submissions_window(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's current submissions landed under their lake key and read back."""
    ws = Workspace(spark, "ingest_submissions")
    return ingest.ingest_window(spark, _subs(spark, root), ws.path("lake"), COMMUNITY, SUBMISSION, WEEK)


def ingest_comments_window(spark: SparkSession, root: str) -> DataFrame:
    """The standard week's current comments (five comment fields) landed under their lake key and read back."""
    ws = Workspace(spark, "ingest_comments")
    return ingest.ingest_window(spark, _comments(spark, root), ws.path("lake"), COMMUNITY, COMMENT, WEEK)


# Warehouse tables.


def _posts_table(spark: SparkSession, root: str, ws: Workspace) -> str:
    table = ws.table("tickertalk_submission_all")
    tables.create_partitioned_table_as(spark, table, read_table(spark, root, "posts_loaded"), "submission_date")
    return table


def _wordcount_table(spark: SparkSession, root: str, ws: Workspace) -> str:
    table = ws.table("tickertalk_submission_wordcount")
    tables.create_partitioned_table(spark, table, load.wordcount_ddl(SUBMISSION), "submission_date")
    tables.append(spark, table, read_table(spark, root, "wordcount_loaded").select("word", "wordcount", "submission_date"))
    return table


def delete_date_range(spark: SparkSession, root: str) -> DataFrame:
    """The posts table after deleting the days of the week of 2022-03-20."""
    ws = Workspace(spark, "delete_date_range")
    table = _posts_table(spark, root, ws)
    tables.delete_window(spark, table, "submission_date", DELETE_WEEK)
    return spark.table(table).select(*load.POSTS_DDL_COLUMNS)


def load_posts_window(spark: SparkSession, root: str) -> DataFrame:
    """The posts table after replacing the week of 2022-04-03 with that week's current submissions."""
    ws = Workspace(spark, "load_posts_window")
    table = _posts_table(spark, root, ws)
    load.load_posts_window(spark, table, _subs(spark, root), COMMUNITY, LOAD_WEEK)
    return spark.table(table).select(*load.POSTS_DDL_COLUMNS)


def load_comments_window(spark: SparkSession, root: str) -> DataFrame:
    """A new comments table after loading the standard week's current comments."""
    ws = Workspace(spark, "load_comments_window")
    table = ws.table("tickertalk_comment_all")
    load.load_comments_window(spark, table, _comments(spark, root), COMMUNITY, WEEK)
    return spark.table(table).select("id", "author", "body", "total_awards_received", "comment_date")


def erase_deleted_posts(spark: SparkSession, root: str) -> DataFrame:
    """The posts table after erasing the posts that their authors deleted."""
    ws = Workspace(spark, "erase_deleted_posts")
    table = _posts_table(spark, root, ws)
    load.erase_deleted_posts(spark, table, _subs(spark, root))
    return spark.table(table).select(*load.POSTS_DDL_COLUMNS)


def append_wordcount(spark: SparkSession, root: str) -> DataFrame:
    """The term table after appending the flagship's counts by position."""
    ws = Workspace(spark, "append_wordcount")
    table = _wordcount_table(spark, root, ws)
    load.append_wordcount(spark, table, wordcount_by_date(spark, root))
    return spark.table(table).select("word", "wordcount", "submission_date")


def refresh_wordcount_window(spark: SparkSession, root: str) -> DataFrame:
    """The term table after recounting and replacing the week of 2022-04-03."""
    ws = Workspace(spark, "refresh_wordcount")
    table = _wordcount_table(spark, root, ws)
    load.refresh_wordcount_window(spark, table, _subs(spark, root), lexicon(spark, root), COMMUNITY, LOAD_WEEK)
    return spark.table(table).select("word", "wordcount", "submission_date")


def backfill_posts(spark: SparkSession, root: str) -> DataFrame:
    """One posts table per submission feed, each loaded over the feed's range.

    Every feed's batch comes from one scan of the archive, staged once; each
    feed's table is then replaced from its slice of the stage.
    """
    ws = Workspace(spark, "backfill_posts")
    feeds = read_table(spark, root, "feeds").filter((F.col("mode") == SUBMISSION) & (F.col("start_date") < F.col("end_date")))
    staged = load.feed_post_batches(_subs(spark, root), feeds, ws.path("stage"))
    out = None
    # The feeds table is configuration: a handful of rows, one table each.
    for f in feeds.select("feed_id", "subreddit", "start_date", "end_date").collect():
        table = ws.table(f"posts_feed_{f.feed_id}")
        batch = staged.filter(F.col("feed_id") == f.feed_id).drop("feed_id")
        load.load_posts_batch(spark, table, batch, Window.of_dates(f.start_date, f.end_date))
        rows = spark.table(table).select(F.lit(f.subreddit).alias("subreddit"), *load.POSTS_DDL_COLUMNS)
        out = rows if out is None else out.unionByName(rows)
    return out


# Reports.


def daily_post_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per community and day: posts, distinct authors, bot posts, reported comments and awards."""
    return activity.daily_post_activity(_subs(spark, root))


def daily_comment_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per community and day: comments, threads, distinct authors, removed comments and top-level replies."""
    return activity.daily_comment_activity(_comments(spark, root))


def comment_reply_trees(spark: SparkSession, root: str) -> DataFrame:
    """Every comment's depth, its comment on the post, and the replies and discussion below it."""
    return threads.reply_trees(_comments(spark, root))


def comments_per_thread(spark: SparkSession, root: str) -> DataFrame:
    """Per thread: counted comments, their time span, distinct authors and the count the post reports."""
    return activity.comments_per_thread(_comments(spark, root), _subs(spark, root))


def author_retention_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Per community and week, how many of the authors first seen then are active again later."""
    named = [r.select("subreddit", "author", "created_utc") for r in (_subs(spark, root), _comments(spark, root))]
    return engagement.author_retention(named)


def ticker_mentions_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Per community, day and ticker: cashtag mentions in current titles by people and the posts naming it."""
    return activity.ticker_mentions_by_day(_subs(spark, root))


def approx_daily_authors(spark: SparkSession, root: str) -> DataFrame:
    """Per community and day, the approximate number of distinct comment authors."""
    return activity.approx_daily_authors(_comments(spark, root))


def posts_table_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Per post id, the posts table audited against the archive: duplicate, missing, extra or stale rows."""
    return audit.posts_table_reconcile(read_table(spark, root, "posts_loaded"), _subs(spark, root), COMMUNITY)


def wordcount_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Term-table days where a word was written more than once."""
    return audit.wordcount_duplicates(read_table(spark, root, "wordcount_loaded"))


def windows_to_rerun(spark: SparkSession, root: str) -> DataFrame:
    """Per community and week, the late captures that make the week due for reloading and recounting."""
    return audit.windows_to_rerun(_subs(spark, root))


def feed_windows(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly window of every feed, empty ones included, with its number of records."""
    return windows.feed_windows(read_table(spark, root, "feeds"), _subs(spark, root), _comments(spark, root))


def window_labels(spark: SparkSession, root: str) -> DataFrame:
    """Every feed window's bounds in Unix seconds, last day and lake key."""
    return windows.window_labels(read_table(spark, root, "feeds"))
