"""A consumer whose stored tables serve the dashboard's reads.

Three queries follow the topic, each with its own checkpoint: raw rows, timestep
statistics and window statistics.  They store their tables under one folder, by
the names and schemas that every read, lookup and rebuild job knows, so those
jobs run on a consumer's folder as they are.

A stored raw row carries a storage id, its batch and the time of the write.  A
batch that was stored whole before a failure is left alone when it runs again,
so ids and times that readers have seen stay valid.

The topic can be read in steps of one publish minute.  Each query's source log
says which files it has read, which is how unread messages and a point that all
tables have reached are found.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions.codec import decode_messages
from linkflow.operators.changelog import STEP_KEYS, WINDOW_KEYS, latest_view
from linkflow.operators.stats import link_summary, step_stats, window_stats
from linkflow.schema import RAW_SCHEMA
from linkflow.session import shuffle_partitions
from linkflow.sources.tables import read_table, table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming.consumer import DRAIN
from linkflow.streaming.sinks import BatchWriter, changelog_writer

RAW, STEPS, WINDOWS = "raw_positions", "step_stats_log", "window_stats_log"
OUTPUTS = (RAW, STEPS, WINDOWS)


def _files(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return place(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def raw_writer(path: str) -> BatchWriter:
    """Store each batch's rows once, with a storage id and the time of the write."""
    base = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{base}/batch_id={batch_id}"
        files, place = _files(batch.sparkSession, folder)
        if files.exists(place(f"{folder}/_SUCCESS")):
            return
        number = F.lpad(F.lower(F.hex(F.monotonically_increasing_id())), 16, "0")
        stored = batch.withColumns({"doc_id": F.concat(F.lit(f"{batch_id:08x}"), number),
                                    "inserted_at": F.current_timestamp()})
        stored.select(*[f for f in RAW_SCHEMA.fieldNames() if f != "batch_id"]) \
            .write.mode("overwrite").parquet(folder)

    return write


def checkpoint_of(root: str, output: str) -> str:
    """Where the query behind the table ``output`` keeps its progress and state."""
    return f"{root.rstrip('/')}/_checkpoints/{output}"


def start_tables(messages: DataFrame, root: str, trigger: dict = DRAIN,
                 outputs: Sequence[str] = OUTPUTS,
                 state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the queries that keep ``outputs`` under ``root``; each decodes only what it stores."""
    plans = {
        RAW: (decode_messages(messages), "append", raw_writer),
        STEPS: (step_stats(decode_messages(messages, fields=("t", "link", "v"))), "update", changelog_writer),
        WINDOWS: (window_stats(decode_messages(messages, fields=("t", "link", "v"))), "update", changelog_writer),
    }
    started = []
    for output in outputs:
        rows, mode, writer = plans[output]
        with shuffle_partitions(messages.sparkSession, state_partitions):
            started.append(
                rows.writeStream.outputMode(mode).foreachBatch(writer(table_path(root, output)))
                .option("checkpointLocation", checkpoint_of(root, output))
                .queryName(output).trigger(**trigger).start())
    return started


def finish(queries: Sequence[StreamingQuery]) -> None:
    """Wait for draining queries; if one fails, stop the rest and raise its error."""
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def publish_minutes(messages: DataFrame, folder: str) -> list[int]:
    """Put a topic log into ``folder``, no file with messages of two publish minutes.

    Returns the minutes (since 1970, UTC) that have messages, oldest first.
    Messages without a publish time count as the very first.
    """
    spark, folder = messages.sparkSession, folder.rstrip("/")
    staging = f"{folder}.staging-{uuid.uuid4().hex[:12]}"
    minute = F.coalesce(F.floor(F.unix_seconds("timestamp") / 60), F.lit(0))
    (messages.withColumn("minute", minute).repartitionByRange("minute", "partition", "offset")
     .write.partitionBy("minute").parquet(staging))
    files, place = _files(spark, folder)
    files.mkdirs(place(folder))
    minutes = []
    for part in files.listStatus(place(staging)):
        name = part.getPath().getName()
        if not name.startswith("minute="):
            continue
        minutes.append(int(name.removeprefix("minute=")))
        for k, file in enumerate(files.listStatus(part.getPath())):
            files.rename(file.getPath(), place(f"{folder}/{minutes[-1]:010d}-{k:06d}.parquet"))
    files.delete(place(staging), True)
    return sorted(minutes)


def consume_minutes(spark: SparkSession, folder: str, minutes: Sequence[int], root: str,
                    outputs: Sequence[str] = OUTPUTS, state_partitions: int | None = None) -> None:
    """Read the given publish minutes, one batch each, and go on from the last checkpoint.

    The whole topic may be there already; what lies beyond ``minutes`` stays unread.
    """
    for minute in minutes:
        messages = read_topic_stream(spark, folder=folder, path_glob=f"{minute:010d}-*")
        finish(start_tables(messages, root, DRAIN, outputs, state_partitions))


def files_read(spark: SparkSession, root: str, output: str) -> DataFrame:
    """``path, batch_id`` of every topic file that the query behind ``output`` has read."""
    log = f"{checkpoint_of(root, output)}/sources/0"
    entry = F.from_json("value", "path string, batchId long")
    return spark.read.text(log).where(F.col("value").startswith("{")).select(entry.alias("e")).select(
        "e.path", F.col("e.batchId").alias("batch_id")).distinct()


def common_point(spark: SparkSession, root: str, outputs: Sequence[str] = OUTPUTS) -> dict[str, int] | None:
    """The last batch of each table after which all of them had read the same messages.

    Compares what the tables' queries had read after each of their batches, so
    they may have cut the topic into different batches.  None if there is no
    such point yet.
    """
    points = []
    for output in outputs:
        sizes = files_read(spark, root, output).groupBy("batch_id").agg(
            F.count("*").alias("files"), F.sum(F.xxhash64("path").cast("decimal(38,0)")).alias("mark"))
        total, marks, own = 0, 0, {}
        for row in sizes.orderBy("batch_id").collect():
            total, marks = total + row["files"], marks + int(row["mark"])
            own[total, marks] = row["batch_id"]
        points.append(own)
    shared = reduce(lambda a, b: a & b, (set(own) for own in points))
    return {o: own[max(shared)] for o, own in zip(outputs, points)} if shared else None


def unread_messages(spark: SparkSession, folder: str, root: str, output: str = RAW) -> DataFrame:
    """The topic's messages that the query behind ``output`` has yet to read."""
    messages = spark.read.schema("value binary").parquet(folder).select("value", "_metadata.file_name")
    seen = files_read(spark, root, output).select(F.element_at(F.split("path", "/"), -1).alias("file_name"))
    return messages.join(seen, "file_name", "left_anti").select("value")


def records_per_link(spark: SparkSession, root: str, as_of: dict[str, int] | None = None) -> DataFrame:
    """What the three stored tables say about each link, side by side.

    ``link, vehicle_records, average_speed`` from the raw rows; ``timesteps,
    step_records, windows, window_records`` from the current statistics.  With
    ``as_of``, each table is read as it stood after its given batch.
    """
    raw, steps, windows = (read_table(spark, root, output) for output in OUTPUTS)
    if as_of:
        raw, steps, windows = (table.where(F.col("batch_id") <= as_of[output])
                               for table, output in zip((raw, steps, windows), OUTPUTS))
    summary = link_summary(raw).select("link", "vehicle_records", "average_speed")
    for log, keys, name, records in ((steps, STEP_KEYS, "timesteps", "step_records"),
                                     (windows, WINDOW_KEYS, "windows", "window_records")):
        counts = latest_view(log, keys).groupBy(F.col("link").alias("_link")).agg(
            F.count("*").alias(name), F.sum("vcount").alias(records))
        summary = summary.join(counts, summary["link"].eqNullSafe(counts["_link"]), "left").drop("_link")
    return summary


def stale_statistics(spark: SparkSession, root: str, log: DataFrame | None = None) -> DataFrame:
    """Timestep keys whose stored count differs from the one the running query keeps.

    Reads the query's own state, so a lost write shows even when the raw rows are
    gone.  Returns ``t, link, state_vcount, stored_vcount, stored_batch`` (0 and
    null if no row is stored); nothing is changed.  A key that a later batch
    has written again is up to date.  ``log`` is the stored changelog, by default
    the one under ``root``.
    """
    # The state's columns are unnamed sums and counts, so they are named by place.
    measures = F.col("value").cast("struct<vcount:bigint,total:double,numbers:bigint,least:double,greatest:double>")
    state = spark.read.format("statestore").load(checkpoint_of(root, STEPS)).select(
        "key.t", "key.link", measures["vcount"].alias("state_vcount"))
    stored = latest_view(read_table(spark, root, STEPS) if log is None else log).select(
        F.col("t").alias("_t"), F.col("link").alias("_link"), "vcount", "last_batch")
    both = state.join(stored, state["t"].eqNullSafe(stored["_t"]) & state["link"].eqNullSafe(stored["_link"]), "left")
    return both.select("t", "link", "state_vcount", F.coalesce("vcount", F.lit(0)).alias("stored_vcount"),
                       F.col("last_batch").alias("stored_batch")).where("state_vcount <> stored_vcount")


def busiest_windows(spark: SparkSession, root: str) -> DataFrame:
    """Each link's speeds, timesteps and busiest window from the stored tables, fastest link first.

    Of equally busy windows the earliest counts.
    """
    counts = latest_view(read_table(spark, root, STEPS)).groupBy(F.col("link").alias("_link")).agg(
        F.count("*").alias("timesteps"))
    windows = latest_view(read_table(spark, root, WINDOWS), WINDOW_KEYS).groupBy(F.col("link").alias("_in")).agg(
        F.max(F.struct("vcount", -F.col("window_start"), "window_start")).alias("busiest"))
    summary = link_summary(read_table(spark, root, RAW))
    return (summary.join(counts, summary["link"].eqNullSafe(counts["_link"]), "left")
            .join(windows, summary["link"].eqNullSafe(windows["_in"]), "left")
            .select("link", "average_speed", "min_speed", "max_speed", "vehicle_records", "timesteps",
                    F.col("busiest.window_start").alias("busiest_window"),
                    F.col("busiest.vcount").alias("busiest_records"))
            .orderBy(F.desc_nulls_last("average_speed"), F.asc_nulls_last("link")))
