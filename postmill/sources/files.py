"""JSON Lines, CSV and Parquet files of flat records.

Writes replace their target folder, so rerunning a window never appends a
second copy. Reads always take an explicit schema: a file's content never
changes a column's type (an all-digit id stays a string).
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postmill.config import flat_schema

# CSV dialect: header line, fields quoted when needed with quotes doubled,
# white space kept. A null is an empty unquoted field and an empty string a
# quoted one; the reader's null marker is new for every read, so only the
# unquoted empty field reads back as null, whatever a text holds.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "multiLine": "true",
    "mode": "FAILFAST",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}


def write_json_lines(df: DataFrame, path: str) -> None:
    """One object per line, keys sorted, nulls written, non-ASCII escaped as
    \\uXXXX; replaces ``path``."""
    (
        df.select(*sorted(df.columns))
        .write.mode("overwrite")
        .option("ignoreNullFields", "false")
        .option("writeNonAsciiCharacterAsCodePoint", "true")
        .json(path)
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: T.StructType, required: Sequence[str] | None = None
) -> DataFrame:
    """Parse JSON Lines with ``schema``; a malformed line fails the read and
    extra keys are ignored. With ``required``, a line lacking one of those
    keys raises ValueError (a missing key would otherwise read as null)."""
    if required:
        keys = F.json_object_keys("value")
        lacking = spark.read.text(path).filter(
            ~F.forall(F.array(*[F.lit(k) for k in required]), lambda k: F.coalesce(F.array_contains(keys, k), F.lit(False)))
        )
        if lacking.limit(1).count():
            raise ValueError(f"a line in {path!r} lacks one of the keys {list(required)}")
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str]) -> None:
    """Headed UTF-8 CSV of ``columns`` in that order; replaces ``path``."""
    df.select(*columns).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read headed CSV with ``schema``; without one, column types are inferred
    from the data (which can change with the file's content)."""
    reader = spark.read.options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex)
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)


def csv_to_parquet(spark: SparkSession, csv_path: str, parquet_path: str, mode: str) -> DataFrame:
    """Convert a headed CSV file (or folder) of ``mode`` records to Parquet.

    The path must end in '.csv' and the mode must be known, else ValueError
    and nothing is written. Returns the Parquet read back.
    """
    schema = flat_schema(mode)
    if not csv_path.rstrip("/").endswith(".csv"):
        raise ValueError(f"not a CSV path: {csv_path!r}")
    read_csv(spark, csv_path, schema).write.mode("overwrite").parquet(parquet_path)
    return spark.read.schema(schema).parquet(parquet_path)
