"""Row-level operators over archived captures: selection by community and
window, current capture per id, bot filter, weeks and warehouse shape.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postmill.config import BOT_MARKER, Window
from postmill.functions.ids import base36_to_long
from postmill.functions.time import utc_date, week_start_of_epoch


def community_is(community: str) -> Column:
    """Rows of one community, compared ignoring case.

    For an ASCII name every spelling of it lies between its upper-case and
    lower-case forms in byte order, so a range on the raw column is added: the
    scan can skip Parquet row groups by their statistics, while the
    case-insensitive equality decides.
    """
    col = F.col("subreddit")
    exact = F.lower(col) == F.lit(community.lower())
    if community.isascii():
        return col.between(F.lit(community.upper()), F.lit(community.lower())) & exact
    return exact


def in_window(window: Window, col: str = "created_utc") -> Column:
    """start <= col < end, on raw seconds so Parquet statistics prune row groups."""
    c = F.col(col)
    return (c >= F.lit(window.start)) & (c < F.lit(window.end))


def window_extract(records: DataFrame, community: str, window: Window) -> DataFrame:
    """One community's records created inside a half-open window, every capture
    and copy kept, columns unchanged."""
    return records.filter(in_window(window)).filter(community_is(community))


def current_captures(
    records: DataFrame,
    columns: Sequence[str] | None = None,
    key: str | Sequence[str] = "id",
    order: str = "retrieved_utc",
    count_as: str | None = None,
) -> DataFrame:
    """One row per ``key``: the capture with the greatest ``order`` value.

    Captures equal in (key, order) are exact copies, so the pick is unique in
    value. ``max_by`` is combinable, so copies of a hot id merge map-side before
    the shuffle. ``count_as`` adds the number of captures per key.
    """
    keys = [key] if isinstance(key, str) else list(key)
    cols = [c for c in (columns or records.columns) if c not in keys]
    aggs = [F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_cur")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = records.groupBy(*keys).agg(*aggs)
    extra = [count_as] if count_as else []
    return out.select(*keys, *[F.col(f"_cur.{c}").alias(c) for c in cols], *extra)


def exclude_bots(records: DataFrame, marker: str = BOT_MARKER) -> DataFrame:
    """Drop rows whose author is null or contains ``marker`` (case-sensitive)."""
    author = F.col("author")
    return records.filter(author.isNotNull() & ~author.contains(marker))


def with_id_num(records: DataFrame, id_col: str = "id", out: str = "id_num") -> DataFrame:
    return records.withColumn(out, base36_to_long(id_col))


def assign_weeks(records: DataFrame) -> DataFrame:
    """id, created_utc and the tumbling week [window_start, window_end) holding it."""
    ws = week_start_of_epoch("created_utc")
    return records.select(
        "id", "created_utc", ws.alias("window_start"), F.date_add(ws, 7).alias("window_end")
    )


def project_warehouse(records: DataFrame, date_col: str = "submission_date") -> DataFrame:
    """Posts-table shape: created_utc replaced by its UTC calendar date."""
    return records.select(
        "id",
        "title",
        "author",
        "num_comments",
        "total_awards_received",
        utc_date("created_utc").alias(date_col),
    )


def project_comments_table(records: DataFrame, date_col: str = "comment_date") -> DataFrame:
    """Comments-table shape: the comment fields with the UTC date of creation."""
    return records.select(
        "id", "author", "body", "total_awards_received", utc_date("created_utc").alias(date_col)
    )
