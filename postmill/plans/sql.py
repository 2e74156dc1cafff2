"""DuckDB statements of the jobs, keyed by job name."""

from __future__ import annotations


def statements() -> dict[str, str]:
    from postmill.plans import jobs_sql, wordcount_sql

    out = dict(jobs_sql.STATEMENTS)
    out.update(wordcount_sql.STATEMENTS)
    return out
