"""Publishing positions as messages, and replaying stored data as a stream.

* :func:`publish_positions` encodes moving rows as unkeyed JSON messages and
  writes them to a Kafka topic or a message folder, ordered by time.
* :func:`publish_topic_log` replays an archived topic log into a message
  folder in publish-time slices, each slice committed after the previous
  one, so a folder-watching consumer sees the log arrive in order.
* :func:`stage_timestep_slices` and :func:`feed_slices` turn moving rows into a
  replay with one slice per timestep, released oldest first as a query reads them.
"""

from __future__ import annotations

import time
import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions.codec import encode_positions
from linkflow.operators.positions import moving_positions
from linkflow.sources.topic import DEFAULT_TOPIC


def encode_moving(trajectories: DataFrame) -> DataFrame:
    """One message per moving row: ``name``, ``t`` and the JSON ``value``."""
    moving = moving_positions(trajectories)
    return moving.select("name", "t", encode_positions(moving).alias("value"))


def publish_positions(trajectories: DataFrame, *, folder: str | None = None,
                      bootstrap_servers: str | None = None,
                      topic: str = DEFAULT_TOPIC) -> None:
    """Publish every moving row as one unkeyed message, in ascending time.

    Messages are range-partitioned by ``(t, name)`` and sorted within each
    output task, so every task holds a contiguous time range; the vehicle name
    splits one busy timestep over several tasks.

    A folder receives Parquet files with the columns a topic source delivers
    (``key`` null, ``value``, ``topic``, ``timestamp``), one per time range.
    The files are written in parallel beside the folder and then moved into it
    one after the other, so no message appears after a later one.  On Kafka the
    ranges are sent in parallel: order holds within a range only.
    """
    if (folder is None) == (bootstrap_servers is None):
        raise ValueError("give exactly one of folder and bootstrap_servers")
    messages = encode_moving(trajectories)
    ordered = messages.repartitionByRange("t", "name").sortWithinPartitions("t", "name")
    out = ordered.select(
        F.lit(None).cast("binary").alias("key"),
        "value",
        F.lit(topic).alias("topic"),
        F.current_timestamp().alias("timestamp"),
    )
    if bootstrap_servers is not None:
        (out.select("key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic)
         .save())
    else:
        run = uuid.uuid4().hex[:12]
        staging = f"{folder.rstrip('/')}.staging-{run}"
        out.write.parquet(staging)
        _move_in_order(trajectories.sparkSession, staging, folder, run)


def _make_folder(spark: SparkSession, folder: str) -> tuple:
    """The file system of ``folder``, which is made if it is missing, and the class of its paths."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = place(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.mkdirs(place(folder))
    return files, place


def _move_in_order(spark: SparkSession, staging: str, folder: str, run: str) -> None:
    """Move the part files of ``staging`` into ``folder`` by part number, stamped in that order."""
    files, place = _make_folder(spark, folder)
    parts = sorted((f.getPath() for f in files.listStatus(place(staging))
                    if f.getPath().getName().startswith("part-")), key=lambda path: path.getName())
    start = int(time.time() * 1000) - len(parts)
    for k, part in enumerate(parts):
        files.setTimes(part, start + k, -1)
        files.rename(part, place(f"{folder.rstrip('/')}/{run}-{k:06d}.parquet"))
    files.delete(place(staging), True)


def publish_topic_log(messages: DataFrame, folder: str, slices: int = 4,
                      files_per_slice: int | None = None,
                      only: range | None = None) -> list[tuple]:
    """Replay an archived topic log into ``folder`` in publish-time order.

    The log's publish-time span is cut into ``slices`` equal ranges; each is
    written (appended) after the previous one has committed, so file
    modification times follow publish order.  With ``files_per_slice`` a
    slice is spread round-robin over that many files, written in parallel.  ``only`` limits the write to some slice
    numbers (the bounds still come from the whole log), for a producer that
    resumes later.  Rows are written unchanged.  Returns the slice bounds.
    """
    span = messages.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    if span is None or span["lo"] is None:
        return []
    lo, hi = span["lo"], span["hi"]
    step = (hi - lo) / slices if hi > lo else timedelta(seconds=1)
    published = F.col("timestamp")
    bounds = []
    for i in range(slices):
        start, end = lo + i * step, lo + (i + 1) * step
        bounds.append((start.timestamp(), end.timestamp()))
        if only is not None and i not in only:
            continue
        # Compared as they are, so each slice reads only the row groups it needs.
        cond = published >= F.lit(start) if i == 0 else published > F.lit(start)
        if i < slices - 1:
            cond = cond & (published <= F.lit(end))
        if i == 0:
            cond = cond | F.col("timestamp").isNull()
        part = messages.where(cond)
        if files_per_slice:
            part = part.repartition(files_per_slice)
        part.write.mode("append").parquet(folder)
    return bounds


def dense_rank_distributed(values: DataFrame, col: str, rank_col: str = "rank") -> DataFrame:
    """The distinct values of ``col`` with their 0-based ascending rank.

    No single task sees every value: the distinct values are range-
    partitioned and sorted, each partition numbers its own values, and a
    per-partition offset (one row per partition) shifts the local numbers.
    The partitioned values are checkpointed so both passes see the same
    partitioning.
    """
    distinct = (
        values.select(col).distinct().repartitionByRange(col).sortWithinPartitions(col)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint()
    )
    local = distinct.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_pid").orderBy(col)) - 1
    )
    sizes = distinct.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    )
    return local.join(F.broadcast(offsets), "_pid").select(
        col, (F.coalesce("_offset", F.lit(0)) + F.col("_local")).cast("bigint").alias(rank_col)
    )


def timestep_slices(moving: DataFrame) -> DataFrame:
    """Distinct times of ``moving`` with their 0-based ascending rank, ``slice``."""
    return dense_rank_distributed(moving, "t", "slice")


SLICE_SCHEMA = "name string, t double, link string, v double, slice bigint"


def stage_timestep_slices(trajectories: DataFrame, staging: str) -> int:
    """Store moving rows as one folder per timestep slice; return the slice count.

    Rows are range-partitioned by ``(slice, name)``: each task writes a few
    consecutive slices, and a busy timestep is split over several tasks.
    The slice number is also kept inside the files, so a slice file is
    self-describing once released.
    """
    moving = moving_positions(trajectories.select("name", "t", "link", "v"))
    slices = timestep_slices(moving).persist()
    numbered = moving.join(slices, "t").select(
        "name", "t", "link", "v", "slice", F.col("slice").alias("slice_no")
    )
    (numbered.repartitionByRange("slice", "name")
     .write.partitionBy("slice").parquet(staging))
    count = slices.count()
    slices.unpersist()
    return count


def release_slices(spark: SparkSession, staging: str, folder: str, slices: range) -> None:
    """Release the staged ``slices`` into ``folder`` together.

    Their files gather in a folder that readers pass over, which then gets its
    final name, so no reader sees half a timestep; no row passes through the
    driver.  Slices that were released before are passed over and half-gathered
    ones completed, so a replay that stopped can go on.  Needs a file system
    that renames folders at once (HDFS, local or mounted shared storage).
    """
    files, place = _make_folder(spark, f"{folder.rstrip('/')}/_next")
    gathering = place(f"{folder.rstrip('/')}/_next")
    for k in slices:
        staged = place(f"{staging.rstrip('/')}/slice={k}")
        for i, part in enumerate(files.listStatus(staged) if files.exists(staged) else []):
            name = f"{k:08d}-{i:04d}-{uuid.uuid4().hex}.parquet"
            if part.getPath().getName().endswith(".parquet") and not files.rename(
                    part.getPath(), place(gathering, name)):
                raise OSError(f"slice {k} could not be moved from {staging} to {folder}")
    if len(files.listStatus(gathering)) and not files.rename(
            gathering, place(f"{folder.rstrip('/')}/{uuid.uuid4().hex}")):
        raise OSError(f"slices could not be released into {folder}")


def replay_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the slices released into ``folder``."""
    _make_folder(spark, folder)
    return (
        spark.readStream.schema("name string, t double, link string, v double, slice_no bigint")
        .option("recursiveFileLookup", "true")
        .parquet(folder)
        .withColumnRenamed("slice_no", "slice")
    )


def feed_slices(spark: SparkSession, query: StreamingQuery, staging: str, folder: str, count: int,
                slices_per_batch: int = 1) -> None:
    """Release slices 0 to ``count - 1`` to ``query``, which reads ``folder``.

    ``slices_per_batch`` timesteps are released, and the next ones only after
    the query has finished them, however many files they have: no batch holds
    more timesteps than that.  Ends early if the query is stopped; what is left
    stays staged.
    """
    for first in range(0, count, slices_per_batch):
        if not query.isActive:
            return
        release_slices(spark, staging, folder, range(first, min(first + slices_per_batch, count)))
        query.processAllAvailable()
