"""Day-partitioned catalog tables: create, append, delete days, replace a window.

Tables are managed Parquet tables partitioned by a DATE column. Dropping a
partition of a managed table removes its files, so deleting a day range is a
metadata operation on whole days. A window is replaced by writing its rows to
new files first, then pointing its days to them and dropping its other days: a
query that runs meanwhile still finds the files of replaced days, a failed write
changes nothing, and nothing is ever appended on top of old rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postmill.config import Window
from postmill.session import materialize, run_suffix
from postmill.sources.layout import cluster_for_write

_OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")


def create_partitioned_table(
    spark: SparkSession, table: str, columns_ddl: str, partition_col: str, location: str | None = None
) -> None:
    """CREATE TABLE IF NOT EXISTS ... USING parquet PARTITIONED BY (partition_col).
    With ``location`` the table is external: dropping a day leaves its files."""
    where = f" LOCATION {_literal(location)}" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({columns_ddl}) USING parquet PARTITIONED BY ({partition_col}){where}"
    )


def create_partitioned_table_as(spark: SparkSession, table: str, df: DataFrame, partition_col: str) -> None:
    """Create and fill the table from ``df`` on the first run; later runs do nothing."""
    if spark.catalog.tableExists(table):
        return
    others = [c for c in df.columns if c != partition_col]
    cluster_for_write(df, [partition_col], others[:1]).write.partitionBy(partition_col).format("parquet").saveAsTable(table)


def append(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Insert rows by position, with no key check."""
    parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    ordered = df.toDF(*spark.table(table).columns)
    others = [c for c in ordered.columns if c not in parts]
    cluster_for_write(ordered, parts, others[:1]).write.insertInto(table)


def drop_days(spark: SparkSession, table: str, partition_col: str, days: Iterable[dt.date]) -> None:
    """Drop whole day partitions; days without a partition are ignored."""
    specs = [f"PARTITION ({partition_col} = DATE'{d.isoformat()}')" for d in sorted(set(days))]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def delete_date_range(spark: SparkSession, table: str, partition_col: str, first: dt.date, last: dt.date) -> None:
    """Remove days ``first`` to ``last`` inclusive, leaving every other day."""
    n = (last - first).days + 1
    drop_days(spark, table, partition_col, [first + dt.timedelta(days=i) for i in range(max(n, 0))])


def delete_window(spark: SparkSession, table: str, partition_col: str, window: Window) -> None:
    """Remove the days from the window's start to the day before its end."""
    delete_date_range(spark, table, partition_col, window.first_day, window.last_day)


def _staged(batch: DataFrame) -> DataFrame:
    """The batch written once to the checkpoint folder, so validating it and
    inserting it read the same rows without computing them twice."""
    return materialize(batch)


def _overwrite_partitions(spark: SparkSession, table: str, rows: DataFrame, partition_cols: list[str]) -> None:
    """Dynamic partition overwrite: only partitions present in ``rows`` change.

    ``insertInto`` ignores the writer option and obeys the session's setting. A
    session of its own does the write, so loads that overlap can't change the
    setting under each other.
    """
    columns = spark.table(table).columns
    tiebreak = "id" if "id" in columns else next(c for c in columns if c not in partition_cols)
    writer = spark.newSession()
    writer.conf.set(_OVERWRITE_MODE, "dynamic")
    writer.catalog.setCurrentDatabase(spark.catalog.currentDatabase())
    view = f"replacement_{run_suffix()}"
    rows.select(*columns).createGlobalTempView(view)
    try:
        batch = writer.table(f"global_temp.{view}")
        cluster_for_write(batch, partition_cols, [tiebreak]).write.insertInto(table, overwrite=True)
    finally:
        spark.catalog.dropGlobalTempView(view)
    spark.catalog.refreshTable(table)


def replace_window(spark: SparkSession, table: str, batch: DataFrame, partition_col: str, window: Window) -> None:
    """Make the window's days of ``table`` hold exactly ``batch``.

    The rows are written once, to a new folder inside the table's own. A batch
    row outside the window's days is rejected before the table changes. Each day
    then changes from old to new rows at once; window days that the batch lacks are
    dropped with their files. Running it twice gives the same table. Files of replaced
    days stay in the table's folder, for queries that still read them, until the
    table is dropped.
    """
    place = spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Location'").first().data_type
    folder = f"{place}/load-{run_suffix()}"
    rows = batch.select(*[F.col(f.name).cast(f.dataType) for f in spark.table(table).schema])
    others = [c for c in rows.columns if c != partition_col]
    tiebreak = "id" if "id" in others else others[0]
    cluster_for_write(rows, [partition_col], [tiebreak]).write.partitionBy(partition_col).parquet(folder)
    # One row per calendar day.
    written = spark.read.schema(f"{partition_col} DATE").parquet(folder).distinct().collect()
    switch_days(spark, table, partition_col, {d: f"{folder}/{partition_col}={d}" for (d,) in written}, window.days)


def _literal(value) -> str:
    if isinstance(value, dt.date):
        return f"DATE'{value.isoformat()}'"
    return "'" + str(value).replace("'", "\\'") + "'"


def replace_partitions(
    spark: SparkSession, table: str, rows: DataFrame, partition_cols: list[str], keys: list[tuple]
) -> None:
    """Make the partitions named by ``keys`` hold exactly ``rows``: partitions
    with rows are overwritten, the other named ones are dropped. ``rows`` must
    only hold keys from ``keys``; other partitions stay untouched."""
    staged = _staged(rows)
    present = {tuple(r) for r in staged.select(*partition_cols).distinct().collect()}
    stray = present - set(keys)
    if stray:
        raise ValueError(f"rows outside the partitions being replaced: {sorted(stray)[:5]}")
    if present:
        _overwrite_partitions(spark, table, staged, partition_cols)
    gone = sorted(set(keys) - present)
    if gone:
        specs = [
            "PARTITION (" + ", ".join(f"{c} = {_literal(v)}" for c, v in zip(partition_cols, key)) + ")" for key in gone
        ]
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def switch_days(
    spark: SparkSession, table: str, partition_col: str, folders: dict[dt.date, str], days: Iterable[dt.date]
) -> None:
    """Point days of a table to the folders that hold their new rows.

    ``days`` are all days being replaced; those without a folder leave the table.
    Rows are never moved, so each day changes from old to new at once, and a
    repeated call changes nothing.
    """
    stray = set(folders) - set(days)
    if stray:
        raise ValueError(f"rows outside the days being replaced: {sorted(map(str, stray))[:5]}")
    # One row per day of the table, as the catalog holds them.
    held = {r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
    spec = {d: f"PARTITION ({partition_col} = {_literal(d)})" for d in days}
    for day in sorted(d for d in folders if d.isoformat() in held):
        spark.sql(f"ALTER TABLE {table} {spec[day]} SET LOCATION {_literal(folders[day])}")
    added = [f"{spec[d]} LOCATION {_literal(folders[d])}" for d in sorted(folders) if d.isoformat() not in held]
    if added:
        spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
    drop_days(spark, table, partition_col, [d for d in days if d not in folders and d.isoformat() in held])
    spark.catalog.refreshTable(table)


def in_days(col: str, first: dt.date, last: dt.date):
    return F.col(col).between(F.lit(first), F.lit(last))
