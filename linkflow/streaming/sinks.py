"""Micro-batch writers for the consumer's stored tables.

Each writer is idempotent per batch id, so a batch that Spark re-runs after
a failure replaces its earlier output instead of adding to it:

* changelog tables keep one folder per batch, ``batch_id=N``, overwritten
  whole when the batch is written again;
* keyed tables are merged: the partitions a batch touches are rewritten with
  the batch's rows replacing the stored rows of the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BatchWriter = Callable[[DataFrame, int], None]


def changelog_writer(path: str) -> BatchWriter:
    """Store each batch's rows under ``path/batch_id=N``, replacing a re-run."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/batch_id={batch_id}")

    return write


def _exists(spark, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def merge_writer(path: str, keys: Sequence[str], partition_col: str,
                 partition_expr: Callable[[DataFrame], F.Column]) -> BatchWriter:
    """Merge each batch's rows into a keyed table stored at ``path``.

    The table is partitioned by ``partition_col`` (computed from the row by
    ``partition_expr``).  For a batch, the touched partitions' stored rows
    lose the keys the batch carries (null-safe) and gain the batch's rows;
    the result is clustered by partition (so each touched partition gets
    its own few files), checkpointed, then written with dynamic partition
    overwrite so untouched partitions stay as they are.  Writing the same
    batch twice leaves the same table.
    """
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.withColumn(partition_col, partition_expr(batch))
        if not _exists(spark, base):
            rows.write.partitionBy(partition_col).parquet(base)
            return
        rows = rows.persist()
        touched = rows.select(F.col(partition_col).alias("_touched")).distinct()
        stored = spark.read.schema(rows.schema).parquet(base)
        stored = stored.join(
            touched, stored[partition_col].eqNullSafe(F.col("_touched")), "left_semi")
        s, b = stored.alias("s"), rows.select(*keys).alias("b")
        on = None
        for k in keys:
            c = F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}"))
            on = c if on is None else on & c
        kept = s.join(b, on, "left_anti")
        merged = kept.unionByName(rows).repartition(partition_col).checkpoint()
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(partition_col).parquet(base))
        rows.unpersist()

    return write
