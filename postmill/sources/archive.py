"""Reading the archive's tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postmill.config import COMMENTS_SCHEMA, SUBMISSIONS_SCHEMA

_SCHEMAS = {"submissions": SUBMISSIONS_SCHEMA, "comments": COMMENTS_SCHEMA}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under ``root``; the archive tables are read with their
    explicit schema so a file never changes a column's type."""
    reader = spark.read
    if name in _SCHEMAS:
        reader = reader.schema(_SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def records_of_mode(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """The archive table holding records of ``mode``."""
    if mode == "submission":
        return read_table(spark, root, "submissions")
    if mode == "comment":
        return read_table(spark, root, "comments")
    raise ValueError(f"unknown mode {mode!r}")
