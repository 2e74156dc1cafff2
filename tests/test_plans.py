"""Physical plans: pruned, filtered scans and no Python in the flagship job."""

from postmill.operators import terms
from postmill.plans import jobs, wordcount


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    week = jobs.WEEK
    texts = wordcount.window_terms(jobs._subs(spark, root), jobs.lexicon(spark, root), "tickertalk", week)
    df = terms.term_stats(texts, ["window_start"], "day", len(week.days))
    text = df._jdf.queryExecution().executedPlan().toString()
    # One shuffle for current captures, one for the title dedup, one for terms.
    assert text.count("Exchange hashpartitioning") == 3, text
    assert text.count("FileScan parquet") == 1, text
    assert "PythonEval" not in text and "ArrowEval" not in text and "BatchEvalPython" not in text
    scans = [line for line in text.splitlines() if "FileScan parquet" in line and "submissions" in line]
    assert scans, text
    for scan in scans:
        assert "selftext" not in scan and "score" not in scan
        assert "created_utc" in scan and "PushedFilters" in scan and "GreaterThanOrEqual(created_utc" in scan


def test_reports_have_no_python(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    for job in (jobs.daily_comment_activity, jobs.comments_per_thread, jobs.backfill_wordcount, jobs.jsonl_parse):
        text = job(spark, root)._jdf.queryExecution().sparkPlan().toString()
        assert "PythonEval" not in text and "ArrowEval" not in text


def test_day_filters_prune_partitions(spark, data_dir, scratch):
    import datetime as dt
    import uuid

    from postmill.sources import tables
    from postmill.sources.archive import read_table

    db = f"plan_{uuid.uuid4().hex[:8]}"
    tables.create_database(spark, db, f"{scratch}/wh")
    table = f"{db}.posts"
    tables.create_partitioned_table_as(spark, table, read_table(spark, f"{data_dir}/odd", "posts_loaded"), "submission_date")
    q = spark.table(table).filter(tables.in_days("submission_date", dt.date(2022, 3, 6), dt.date(2022, 3, 12)))
    text = q._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(submission_date" in text and "submission_date#" in text
