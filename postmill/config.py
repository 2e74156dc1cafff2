"""Schemas, feed settings and defaults shared by every job.

The archive is a set of flat tables of timestamped forum records. A feed is one
community in one mode ('submission' or 'comment'); a window is a half-open UTC
range, by default one week starting Sunday 00:00.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import types as T

# Author marker of the moderation bot, matched as a case-sensitive substring.
BOT_MARKER = "AutoModerator"
# A term enters a window's vocabulary when this many kept texts contain it.
MIN_DOC_FREQ = 3
# Largest vocabulary a window keeps (the usual count-vectorizer default, 2**18).
VOCAB_SIZE = 262_144
# Terms are unigrams plus adjacent pairs joined by an underscore.
NGRAM_N = 2
NGRAM_DELIMITER = "_"

SUBMISSION = "submission"
COMMENT = "comment"
MODES = (SUBMISSION, COMMENT)

# Archive tables, as stored.
SUBMISSIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("selftext", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_utc", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("total_awards_received", T.LongType()),
        T.StructField("link_flair_text", T.StringType()),
    ]
)

COMMENTS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("link_id", T.StringType()),
        T.StructField("parent_id", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("author", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("created_utc", T.LongType()),
        T.StructField("retrieved_utc", T.LongType()),
        T.StructField("score", T.LongType()),
        T.StructField("total_awards_received", T.LongType()),
    ]
)

# Flat record fields of each mode, in file order.
SUBMISSION_FIELDS = (
    "id",
    "title",
    "author",
    "created_utc",
    "num_comments",
    "total_awards_received",
)
COMMENT_FIELDS = ("id", "author", "created_utc", "body", "total_awards_received")

FIELD_TYPES = {
    "id": T.StringType(),
    "title": T.StringType(),
    "body": T.StringType(),
    "author": T.StringType(),
    "created_utc": T.LongType(),
    "num_comments": T.LongType(),
    "total_awards_received": T.LongType(),
}

# Fields that hold integers in a raw record; a string of digits is accepted too.
INTEGER_FIELDS = ("created_utc", "num_comments", "total_awards_received")


def mode_fields(mode: str) -> tuple[str, ...]:
    """Flat record fields of a mode; an unknown mode is an error."""
    if mode == SUBMISSION:
        return SUBMISSION_FIELDS
    if mode == COMMENT:
        return COMMENT_FIELDS
    raise ValueError(f"unknown mode {mode!r}; expected one of {MODES}")


def text_column(mode: str) -> str:
    """The text a mode's terms are counted over."""
    mode_fields(mode)
    return "title" if mode == SUBMISSION else "body"


def date_column(mode: str) -> str:
    """Name of the day partition column of a mode's tables."""
    mode_fields(mode)
    return f"{mode}_date"


def flat_schema(mode: str) -> T.StructType:
    """Explicit schema of a mode's flat records."""
    return T.StructType([T.StructField(f, FIELD_TYPES[f]) for f in mode_fields(mode)])


@dataclass(frozen=True)
class Window:
    """Half-open UTC range [start, end) in Unix seconds."""

    start: int
    end: int

    def __post_init__(self) -> None:
        if self.end <= self.start:
            raise ValueError(f"empty window [{self.start}, {self.end})")

    @staticmethod
    def of_dates(start: dt.date | str, end: dt.date | str) -> "Window":
        """Window from midnight UTC of ``start`` to midnight UTC of ``end``."""
        return Window(epoch_of_day(start), epoch_of_day(end))

    @staticmethod
    def week(start: dt.date | str) -> "Window":
        s = as_date(start)
        return Window.of_dates(s, s + dt.timedelta(days=7))

    @property
    def first_day(self) -> dt.date:
        return day_of_epoch(self.start)

    @property
    def last_day(self) -> dt.date:
        """Last UTC day holding an instant of the window."""
        return day_of_epoch(self.end - 1)

    @property
    def days(self) -> list[dt.date]:
        n = (self.last_day - self.first_day).days + 1
        return [self.first_day + dt.timedelta(days=i) for i in range(n)]


_EPOCH = dt.date(1970, 1, 1)


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def epoch_of_day(value: dt.date | str) -> int:
    return (as_date(value) - _EPOCH).days * 86400


def day_of_epoch(seconds: int) -> dt.date:
    return _EPOCH + dt.timedelta(days=seconds // 86400)


DEFAULT_COMMUNITY = "tickertalk"
DEFAULT_WINDOW = Window.week("2022-03-06")
