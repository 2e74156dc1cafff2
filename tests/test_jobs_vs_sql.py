"""Every job with a DuckDB statement returns exactly the statement's rows."""

import pytest

from compare import diff, duck_connection
from postmill.plans import jobs, jobs_sql, wordcount_sql

STATEMENTS = {**jobs_sql.STATEMENTS, **wordcount_sql.STATEMENTS}
JOB_FUNCS = {name: getattr(jobs, name if name != "text_terms" else "text_terms_job", None) for name in STATEMENTS}
RUNNABLE = sorted(name for name, fn in JOB_FUNCS.items() if fn is not None)


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd", duck_connection(f"{data_dir}/odd")


@pytest.mark.parametrize("name", RUNNABLE)
def test_job_matches_statement_on_odd_rows(spark, odd, name):
    root, con = odd
    assert diff(JOB_FUNCS[name](spark, root), con, STATEMENTS[name]) == ""


@pytest.mark.parametrize("name", ["wordcount_by_date", "backfill_wordcount", "extract_from_pages", "jsonl_parse", "daily_comment_activity"])
def test_job_matches_statement_at_sf001(spark, data_dir, name):
    root = f"{data_dir}/sf0.01"
    assert diff(JOB_FUNCS[name](spark, root), duck_connection(root), STATEMENTS[name]) == ""
