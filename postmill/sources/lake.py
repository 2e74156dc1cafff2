"""The lake: Parquet keyed by community, mode and window start.

Layout ``<root>/subreddit=<c>/mode=<m>/window_start=<yyyy-mm-dd>/``, on any
Hadoop-compatible file system. Writing a key replaces that key's folder and
no other, so reruns and backfills are idempotent.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from postmill.config import as_date, flat_schema
from postmill.sources.layout import cluster_for_write

LAKE_KEYS = ("subreddit", "mode", "window_start")
_KEY_TYPES = {"subreddit": T.StringType(), "mode": T.StringType(), "window_start": T.DateType()}


def lake_schema(mode: str) -> T.StructType:
    """Lake rows of ``mode``: the three key columns, then the flat fields."""
    return T.StructType([T.StructField(k, _KEY_TYPES[k]) for k in LAKE_KEYS] + list(flat_schema(mode).fields))


def key_path(root: str, community: str, mode: str, window_start: dt.date | str) -> str:
    return f"{root.rstrip('/')}/subreddit={community}/mode={mode}/window_start={as_date(window_start).isoformat()}"


def lake_key(community: str, mode: str, window_start: dt.date | str) -> str:
    """Short form of a key, '<community>/<mode>/<yyyy-mm-dd>'."""
    return f"{community}/{mode}/{as_date(window_start).isoformat()}"


def publish(df: DataFrame, root: str) -> None:
    """Write rows carrying the key columns; each key present replaces its folder,
    keys absent from ``df`` stay as they are (dynamic partition overwrite)."""
    (
        cluster_for_write(df, LAKE_KEYS, ["id"] if "id" in df.columns else [])
        .write.partitionBy(*LAKE_KEYS)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )


def held_keys(spark: SparkSession, root: str, keys_ddl: str) -> DataFrame | None:
    """The keys that have rows under ``root``; None if nothing was written there yet."""
    try:
        return spark.read.schema(keys_ddl).parquet(root).distinct()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def clear_emptied(rows: DataFrame, scope: DataFrame, root: str, keys: Sequence[str]) -> None:
    """Empty the folders under ``root`` of keys that ``scope`` names and ``rows`` no
    longer has, so that a rerun leaves no old rows behind. There is one key per
    community and week."""
    gone = scope.select(*keys).dropna().distinct().join(rows.select(*keys).distinct(), list(keys), "left_anti").collect()
    empty = rows.drop(*keys).limit(0)
    for key in gone:
        empty.write.mode("overwrite").parquet("/".join([root, *(f"{k}={key[k]}" for k in keys)]))


def write_key(df: DataFrame, root: str, community: str, mode: str, window_start: dt.date | str) -> None:
    """Replace one key's folder with ``df`` (without key columns). An empty
    ``df`` still writes a file carrying the full schema."""
    df.write.mode("overwrite").parquet(key_path(root, community, mode, window_start))


def read_lake(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """Every key of ``mode`` under ``root``, key columns included."""
    return spark.read.schema(lake_schema(mode)).parquet(root).filter(f"mode = '{mode}'")


def read_key(spark: SparkSession, root: str, community: str, mode: str, window_start: dt.date | str) -> DataFrame:
    return spark.read.schema(flat_schema(mode)).parquet(key_path(root, community, mode, window_start))


def view_name(community: str, mode: str, window_start: dt.date | str, run_id: str) -> str:
    """A SQL name unique to one run and key, so concurrent runs never share one."""
    safe = re.sub(r"[^0-9A-Za-z]", "_", f"{community}_{mode}_{as_date(window_start):%Y%m%d}_{run_id}")
    return f"lake_{safe}"


def register_key_view(
    spark: SparkSession, root: str, community: str, mode: str, window_start: dt.date | str, run_id: str
) -> str:
    """Create or replace a temporary view over one key's files, without copying
    them, and return its name."""
    name = view_name(community, mode, window_start, run_id)
    path = key_path(root, community, mode, window_start).replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} USING parquet OPTIONS (path '{path}')")
    return name
