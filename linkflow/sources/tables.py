"""Stored tables: one Parquet dataset per table under a common folder.

Tables are read with their fixed schema, so a scan never infers types and a
projection reaches the Parquet reader as a pruned ``ReadSchema``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkflow.schema import TABLE_SCHEMAS

TABLES = tuple(TABLE_SCHEMAS)


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` under ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read stored table ``name`` from ``folder`` with its fixed schema."""
    if name not in TABLE_SCHEMAS:
        raise KeyError(f"unknown table {name!r}; known tables: {', '.join(TABLES)}")
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def for_link_lookups(rows: DataFrame, files: int | None = None) -> DataFrame:
    """``rows`` sorted by link and time over all files, so that a lookup of one link skips most others.

    Parquet keeps the least and greatest link of each file and row group; a busy
    link spreads over several files by time.  Spark chooses the number of files
    by size unless ``files`` is given.
    """
    spread = rows.repartitionByRange(files, "link", "t") if files else rows.repartitionByRange("link", "t")
    return spread.sortWithinPartitions("link", "t")


def replace_table(rows: DataFrame, path: str) -> str | None:
    """Store ``rows`` as the table at ``path``, in place of the one that is there.

    The rows are written beside it first, so ``rows`` may come from the old
    table and a failed write changes nothing.  The old table is kept under a new
    name, which is returned; None if there was none.
    """
    spark, path = rows.sparkSession, path.rstrip("/")
    mark = uuid.uuid4().hex[:12]
    rows.write.parquet(f"{path}.new-{mark}")
    jvm = spark.sparkContext._jvm
    place = jvm.org.apache.hadoop.fs.Path
    files = place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    old = f"{path}.old-{mark}" if files.exists(place(path)) else None
    if old and not files.rename(place(path), place(old)):
        raise OSError(f"cannot move {path} aside")
    if not files.rename(place(f"{path}.new-{mark}"), place(path)):
        raise OSError(f"cannot move the new table to {path}")
    return old
