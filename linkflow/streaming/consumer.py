"""The position consumer: decode the topic once and keep every stored table.

Outputs, each its own streaming query with its own checkpoint:

* ``raw``          every decoded row, appended (file sink, exactly once);
* ``step_log``     per-``(t, link)`` statistics, changed groups per batch;
* ``window_log``   the same per 30-second window;
* ``console``      the complete per-``(t, link)`` snapshot after each batch.

The topic is decoded once: the raw query lands decoded rows, and the
aggregate queries stream from the raw table.  There is no watermark, so a
late row always revises its group and state is never evicted; the state
lives in the state store, partitioned by group key.

Triggers are parameters.  ``{"availableNow": True}`` drains what is there
and stops (batch-like runs and tests); ``{"processingTime": "5 seconds"}``
runs continuously.
"""

from __future__ import annotations

import time
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions.codec import decode_messages, decode_value, is_bad_message
from linkflow.functions.columns import speed_measures
from linkflow.schema import POSITION_SCHEMA, STEP_LOG_SCHEMA, WINDOW_LOG_SCHEMA
from linkflow.operators.stats import step_stats, window_stats
from linkflow.session import shuffle_partitions
from linkflow.streaming.sinks import changelog_writer, merge_writer

DRAIN = {"availableNow": True}

# Seconds that a timestamp, counted in microseconds, can hold.
LARGEST_EVENT_TIME = 9.0e12


@dataclass
class ConsumerPaths:
    """Where one consumer keeps its tables and checkpoints."""

    root: str
    raw: str = field(init=False)
    step_log: str = field(init=False)
    window_log: str = field(init=False)
    console_snapshot: str = field(init=False)
    checkpoints: str = field(init=False)

    def __post_init__(self) -> None:
        base = self.root.rstrip("/")
        self.raw = f"{base}/raw_data"
        self.step_log = f"{base}/stats"
        self.window_log = f"{base}/window_stats"
        self.console_snapshot = f"{base}/console_snapshot"
        self.checkpoints = f"{base}/_checkpoints"

    def checkpoint(self, output: str) -> str:
        return f"{self.checkpoints}/{output}"


def _start(source: DataFrame, writer, trigger: dict, checkpoint: str, name: str,
           state_partitions: int | None = None) -> StreamingQuery:
    """Start ``writer`` (built on ``source``); ``state_partitions`` sizes a new
    checkpoint's state."""
    with shuffle_partitions(source.sparkSession, state_partitions):
        return (writer.trigger(**trigger).option("checkpointLocation", checkpoint)
                .queryName(name).start())


def start_raw_sink(positions: DataFrame, path: str, checkpoint: str,
                   trigger: dict = DRAIN, name: str = "raw_data") -> StreamingQuery:
    """Append every decoded row to the raw table (Parquet file sink).

    The file sink commits each batch's files in its own log, so a restart
    neither skips nor repeats a message.
    """
    writer = positions.writeStream.format("parquet").outputMode("append").option("path", path)
    return _start(positions, writer, trigger, checkpoint, name)


def start_changelog(stats: DataFrame, path: str, checkpoint: str,
                    trigger: dict = DRAIN, name: str = "changelog",
                    state_partitions: int | None = None) -> StreamingQuery:
    """Store each batch's changed groups (cumulative values) under ``batch_id=N``."""
    writer = stats.writeStream.outputMode("update").foreachBatch(changelog_writer(path))
    return _start(stats, writer, trigger, checkpoint, name, state_partitions)


def print_rows(batch: DataFrame) -> None:
    """Print every row untruncated, holding one partition at a time on the driver."""
    print(f"|{'|'.join(batch.columns)}|")
    for row in batch.toLocalIterator():
        print(f"|{'|'.join('NULL' if value is None else str(value) for value in row)}|")


def start_console(stats: DataFrame, checkpoint: str, trigger: dict = DRAIN,
                  snapshot_path: str | None = None, name: str = "console",
                  state_partitions: int | None = None) -> StreamingQuery:
    """Show the complete current statistics after every batch, untruncated.

    With ``snapshot_path`` the latest snapshot is also kept as a table.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        print(f"-------------------------------------------\nBatch: {batch_id}\n"
              f"-------------------------------------------", flush=True)
        print_rows(batch)
        if snapshot_path:
            batch.write.mode("overwrite").parquet(snapshot_path)
        batch.unpersist()

    writer = stats.writeStream.outputMode("complete").foreachBatch(show)
    return _start(stats, writer, trigger, checkpoint, name, state_partitions)


def start_upsert(stats: DataFrame, path: str, checkpoint: str, keys: tuple[str, ...],
                 partition_by, trigger: dict = DRAIN, name: str = "upsert",
                 state_partitions: int | None = None) -> StreamingQuery:
    """Merge each batch's changed groups into a keyed table at ``path``."""
    writer = stats.writeStream.outputMode("update").foreachBatch(
        merge_writer(path, keys, "_part", partition_by)
    )
    return _start(stats, writer, trigger, checkpoint, name, state_partitions)


def await_all(spark: SparkSession, queries: Iterable[StreamingQuery],
              timeout_s: float | None = None) -> None:
    """Wait until every query stops; if one fails, stop the rest and raise.

    Queries on an ``availableNow`` trigger stop by themselves once drained.
    The error names the failed query and carries Spark's exception.
    """
    pending = list(queries)
    deadline = None if timeout_s is None else time.monotonic() + timeout_s
    try:
        while pending:
            try:
                spark.streams.awaitAnyTermination(timeout=5)
            except StreamingQueryException:
                pass
            spark.streams.resetTerminated()
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    error = q.exception()
                    if error is not None:
                        raise RuntimeError(f"streaming query {q.name!r} failed: {error}") from error
            if deadline is not None and time.monotonic() > deadline:
                raise TimeoutError("streaming queries did not finish in time")
    finally:
        for q in pending:
            if q.isActive:
                q.stop()


def decoded_positions(messages: DataFrame) -> DataFrame:
    """The nine decoded fields of each message; nothing is filtered."""
    return decode_messages(messages)


def raw_table_stream(spark: SparkSession, raw_path: str) -> DataFrame:
    """The raw table as a stream of its committed rows."""
    return spark.readStream.schema(POSITION_SCHEMA).parquet(raw_path)


def start_consumer(spark: SparkSession, messages: DataFrame, paths: ConsumerPaths,
                   trigger: dict = DRAIN, console: bool = True,
                   state_partitions: int | None = None) -> list[StreamingQuery]:
    """Start the consumer's queries over the message stream ``messages``.

    With a draining trigger the raw query has finished on return and the others
    are draining the raw table; with a continuous trigger all run together.
    ``state_partitions`` sizes the aggregates' state on a fresh checkpoint
    (default: the session's shuffle partitions).
    """
    started = [start_raw_sink(decoded_positions(messages), paths.raw, paths.checkpoint("raw"), trigger)]
    if trigger.get("availableNow"):
        await_all(spark, started)
    positions = raw_table_stream(spark, paths.raw)
    started.append(start_changelog(step_stats(positions), paths.step_log,
                                   paths.checkpoint("stats"), trigger, "stats", state_partitions))
    started.append(start_changelog(window_stats(positions), paths.window_log,
                                   paths.checkpoint("window_stats"), trigger, "window_stats",
                                   state_partitions))
    if console:
        started.append(start_console(step_stats(positions), paths.checkpoint("console"),
                                     trigger, paths.console_snapshot,
                                     state_partitions=state_partitions))
    return started


def run_consumer(spark: SparkSession, messages: DataFrame, paths: ConsumerPaths,
                 trigger: dict = DRAIN, console: bool = True,
                 state_partitions: int | None = None) -> None:
    """Run the whole consumer until its queries end; any that fails stops the others and raises."""
    await_all(spark, start_consumer(spark, messages, paths, trigger, console, state_partitions))


def stop_after_first_batch(query: StreamingQuery, timeout_s: float = 600) -> None:
    """Stop a continuous query once it has finished a batch, whatever is left to read."""
    deadline = time.monotonic() + timeout_s
    while query.isActive and not any(p.numInputRows for p in query.recentProgress):
        if time.monotonic() > deadline:
            break
        time.sleep(0.05)
    query.stop()


def read_step_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored timestep changelog, with its ``batch_id`` column."""
    return spark.read.schema(STEP_LOG_SCHEMA).parquet(path)


def read_window_log(spark: SparkSession, path: str) -> DataFrame:
    """A stored window changelog, with its ``batch_id`` column."""
    return spark.read.schema(WINDOW_LOG_SCHEMA).parquet(path)


def read_raw(spark: SparkSession, path: str) -> DataFrame:
    """The stored raw table."""
    return spark.read.schema(POSITION_SCHEMA).parquet(path)


def read_keyed(spark: SparkSession, path: str, schema) -> DataFrame:
    """A merged keyed table, without its storage partition column."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def quarantine_writer(good_path: str, bad_path: str):
    """Split each batch: clean messages decoded to ``good_path``, the rest
    with their raw text to ``bad_path``; both per ``batch_id=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        flagged = batch.withColumn("_bad", is_bad_message("value")).persist()
        good = decode_messages(flagged.where(~F.col("_bad")))
        bad = flagged.where("_bad").select(
            "partition", "offset", F.col("value").cast("string").alias("raw")
        )
        good.write.mode("overwrite").parquet(f"{good_path}/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{bad_path}/batch_id={batch_id}")
        flagged.unpersist()

    return write


def start_quarantine(messages: DataFrame, good_path: str, bad_path: str, checkpoint: str,
                     trigger: dict = DRAIN, name: str = "quarantine") -> StreamingQuery:
    """Route clean messages on and bad ones to a quarantine table."""
    writer = messages.writeStream.foreachBatch(quarantine_writer(good_path, bad_path))
    return _start(messages, writer, trigger, checkpoint, name)


def start_payload_dedupe(messages: DataFrame, path: str, checkpoint: str,
                         trigger: dict = DRAIN, name: str = "dedupe",
                         state_partitions: int | None = None) -> StreamingQuery:
    """Emit each distinct non-null payload once, across batches and restarts.

    Payloads are remembered by their SHA-256 digest in the state store, so
    state holds 32 bytes per distinct message rather than the payload.
    """
    distinct = (
        messages.where(F.col("value").isNotNull())
        .select("value", F.unhex(F.sha2("value", 256)).alias("_digest"))
        .dropDuplicates(["_digest"])
    )
    decoded = distinct.select("value", decode_value("value").alias("_p")).select(
        "value", "_p.name", "_p.t", "_p.link", "_p.v"
    )
    writer = decoded.writeStream.format("parquet").outputMode("append").option("path", path)
    return _start(messages, writer, trigger, checkpoint, name, state_partitions)


def watermarked_window_stats(positions: DataFrame, delay: str = "30 seconds",
                             width: str = "30 seconds") -> DataFrame:
    """Window statistics that close: a watermark on simulation time.

    Simulation seconds become an event time (``timestamp_seconds``); rows
    later than ``delay`` behind the greatest time seen are dropped, and each
    window is emitted once, in append mode, after the watermark passes its
    end.  State for closed windows is evicted.
    """
    timed = positions.where(F.abs("t") < LARGEST_EVENT_TIME).withColumn(
        "event_time", F.timestamp_seconds("t")
    )
    grouped = (
        timed.withWatermark("event_time", delay)
        .groupBy(F.window("event_time", width).alias("w"), "link")
        .agg(*speed_measures("v"))
    )
    return grouped.select(
        F.unix_seconds(F.col("w.start")).alias("window_start"),
        "link",
        "vcount",
        "vspeed",
        "min_speed",
        "max_speed",
    )
