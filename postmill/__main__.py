"""Command line: run one window job, as a scheduler would.

    python -m postmill ingest    --input /data/archive --lake /data/lake --subreddit tickertalk --mode submission --week 2022-03-06
    python -m postmill load      --input /data/archive --table dw.tickertalk_submission_all --subreddit tickertalk --week 2022-03-06
    python -m postmill wordcount --input /data/archive --table dw.tickertalk_submission_wordcount --subreddit tickertalk --week 2022-03-06
    python -m postmill backfill  --input /data/archive --output /data/wordcount
    python -m postmill catch-up  --input /data/archive --database dw --folder /data/dw --from 2022-03-06 --to 2022-03-27
    python -m postmill replay    --input /data/archive --lake /data/extracted
    python -m postmill export    --input /data/archive --store /data/out --format csv --option header=true --option "sep=\\t"
    python -m postmill correct   --input /data/archive --database dw --state /data/counted [--first]

On a cluster: ``spark-submit --py-files postmill.zip postmill/__main__.py <command> ...``.

``--input`` is a folder holding the archive's Parquet tables (submissions,
comments, record_lines, response_pages, lemmas, stopwords, feeds). Every command
but ``export``, which appends, is idempotent: rerunning a window replaces that
window and nothing else. ``--join-dictionaries`` is for dictionaries of more than
a thousand lemmas.
"""

from __future__ import annotations

import argparse
import sys

from postmill.config import Window, as_date
from postmill.operators.text import Lexicon
from postmill.plans import catch_up, corrections, export, ingest, load, wordcount
from postmill.session import build_session
from postmill.sources.archive import read_table, records_of_mode


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="postmill", description="Forum archive jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    def window_args(q, with_mode=True):
        q.add_argument("--input", required=True, help="folder of the archive's Parquet tables")
        q.add_argument("--subreddit", required=True)
        if with_mode:
            q.add_argument("--mode", default="submission", choices=["submission", "comment"])
        q.add_argument("--week", required=True, help="first day of the window, yyyy-mm-dd")
        q.add_argument("--days", type=int, default=7, help="window length in days")

    q = sub.add_parser("ingest", help="land one window as typed Parquet in the lake")
    window_args(q)
    q.add_argument("--lake", required=True)
    q = sub.add_parser("load", help="replace one window of the day-partitioned posts or comments table")
    window_args(q)
    q.add_argument("--table", required=True)
    q = sub.add_parser("wordcount", help="recount one window and replace it in the term table")
    window_args(q)
    q.add_argument("--table", required=True)
    q = sub.add_parser("backfill", help="daily term counts for every week of every feed")
    q.add_argument("--input", required=True)
    q.add_argument("--mode", default="submission", choices=["submission", "comment"])
    q.add_argument("--output", required=True, help="folder for the counts, partitioned by day")
    q = sub.add_parser("catch-up", help="load all landed weeks, or a range of them, into posts and term tables")
    q.add_argument("--input", required=True)
    q.add_argument("--database", required=True)
    q.add_argument("--folder", required=True, help="folder for the tables' files and the lines set aside")
    q.add_argument("--from", dest="first", help="first week's start, yyyy-mm-dd")
    q.add_argument("--to", dest="last", help="last week's start, yyyy-mm-dd")
    q = sub.add_parser("replay", help="land raw responses run by run; print failed runs")
    q.add_argument("--input", required=True)
    q.add_argument("--lake", required=True)
    q = sub.add_parser("export", help="append every feed's term counts to a store in any format")
    q.add_argument("--input", required=True)
    q.add_argument("--store", required=True)
    q.add_argument("--format", default="parquet")
    q.add_argument("--option", action="append", default=[], help="name=value for the writer; may be repeated")
    q = sub.add_parser("correct", help="correct published term tables for late captures; print changed counts per feed")
    q.add_argument("--input", required=True)
    q.add_argument("--database", required=True)
    q.add_argument("--state", required=True, help="folder for the statistics behind the tables")
    q.add_argument("--first", action="store_true", help="publish the tables before correcting them")
    for name, command in sub.choices.items():
        if name not in ("ingest", "load", "replay"):
            command.add_argument("--join-dictionaries", action="store_true")
    return p


def _window(args) -> Window:
    from postmill.config import epoch_of_day

    start = epoch_of_day(as_date(args.week))
    return Window(start, start + args.days * 86400)


def _lexicon(spark, args) -> Lexicon:
    words = [read_table(spark, args.input, t) for t in ("lemmas", "stopwords")]
    return Lexicon(*words, inline=not args.join_dictionaries)


def run(argv: list[str], spark=None) -> None:
    args = _parser().parse_args(argv)
    spark = spark or build_session(app=f"postmill-{args.command}")
    if args.command == "ingest":
        ingest.ingest_window(spark, records_of_mode(spark, args.input, args.mode), args.lake, args.subreddit, args.mode, _window(args))
    elif args.command == "load":
        records = records_of_mode(spark, args.input, args.mode)
        if args.mode == "submission":
            load.load_posts_window(spark, args.table, records, args.subreddit, _window(args))
        else:
            load.load_comments_window(spark, args.table, records, args.subreddit, _window(args))
    elif args.command == "wordcount":
        load.refresh_wordcount_window(
            spark, args.table, records_of_mode(spark, args.input, args.mode), _lexicon(spark, args),
            args.subreddit, _window(args), args.mode,
        )
    elif args.command == "backfill":
        feeds = read_table(spark, args.input, "feeds")
        rows = wordcount.backfill_wordcount(records_of_mode(spark, args.input, args.mode), feeds, _lexicon(spark, args), args.mode)
        wordcount.write_backfill(rows, feeds, args.output, args.mode)
    elif args.command == "catch-up":
        weeks = {name: as_date(value) for name, value in (("first", args.first), ("last", args.last)) if value}
        lines = read_table(spark, args.input, "record_lines")
        _counts, aside = catch_up.catch_up(spark, lines, _lexicon(spark, args), args.database, args.folder, **weeks)
        aside.groupBy("reason").count().show()
    elif args.command == "replay":
        _records, runs = ingest.replay_runs(spark, read_table(spark, args.input, "response_pages"), args.lake)
        runs.filter("outcome = 'failed'").show(1000, truncate=False)
    elif args.command == "export":
        options = dict(o.split("=", 1) for o in args.option)
        export.check_format(spark, args.format)
        feeds = read_table(spark, args.input, "feeds")
        counts = wordcount.backfill_wordcount(records_of_mode(spark, args.input, "submission"), feeds, _lexicon(spark, args))
        export.deliver_wordcounts(counts, args.store, args.format, options)
    elif args.command == "correct":
        given = records_of_mode(spark, args.input, "submission"), read_table(spark, args.input, "feeds"), _lexicon(spark, args)
        if args.first:
            corrections.publish_weekly(spark, *given, args.database, args.state)
        corrections.correct(spark, *given, args.database, args.state).groupBy("feed_id").count().show()


if __name__ == "__main__":
    run(sys.argv[1:])
