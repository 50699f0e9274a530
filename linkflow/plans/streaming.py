"""Streaming jobs, run to completion over the stored topic log.

Each job replays the ``position_messages`` log into a fresh message folder
under the session's checkpoint root (in publish-time slices, so the stream
sees several micro-batches and late messages revise groups), runs its
streaming queries on an ``availableNow`` trigger, and returns what they
stored, read back as a batch DataFrame.  Against a live broker the same
queries run with a Kafka source and a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.codec import DECODED_MESSAGES_SQL, decode_messages
from linkflow.functions.columns import time_bucket
from linkflow.operators.changelog import STEP_KEYS, WINDOW_KEYS, latest_view
from linkflow.operators.stats import link_summary, step_stats, window_stats
from linkflow.schema import MEASURES, STEP_STATS_SCHEMA, WINDOW_STATS_SCHEMA
from linkflow.session import input_bytes, new_run_dir, partitions_for, shuffle_partitions
from linkflow.sources.tables import read_table, table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming import consumer as C
from linkflow.streaming.replay import (
    SLICE_SCHEMA,
    feed_slices,
    publish_positions,
    publish_topic_log,
    replay_stream,
    stage_timestep_slices,
)

# Publish-time slices the topic log is replayed in; one micro-batch each.
REPLAY_SLICES = 4

# Groups of timesteps a replay is released in.
REPLAY_BATCHES = 12


def _files_per_slice(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def _replayed_topic(spark: SparkSession, data_dir: str, run: str,
                    slices: range | None = None, total: int = REPLAY_SLICES) -> str:
    """Replay the stored topic log (or some of its slices) into ``run/topic``."""
    folder = f"{run}/topic"
    messages = read_table(spark, data_dir, "position_messages")
    publish_topic_log(messages, folder, total, _files_per_slice(spark), only=slices)
    return folder


def _state_partitions(spark: SparkSession, data_dir: str) -> int:
    """State partitions for a fresh checkpoint, sized by the topic log's bytes."""
    return partitions_for(spark, input_bytes(spark, table_path(data_dir, "position_messages")))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The replayed topic, about one publish-time slice per micro-batch."""
    return read_topic_stream(spark, folder=folder,
                             max_files_per_trigger=_files_per_slice(spark))


def _current(log: DataFrame, keys) -> DataFrame:
    return latest_view(log, keys).select(*keys, *MEASURES)


def ingest_raw_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the topic stream and append every decoded row to the raw table."""
    run = new_run_dir(spark, "ingest")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    paths = C.ConsumerPaths(run)
    q = C.start_raw_sink(C.decoded_positions(stream), paths.raw, paths.checkpoint("raw"))
    C.await_all(spark, [q])
    return C.read_raw(spark, paths.raw)


def stream_step_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-(t, link) statistics stored as a changelog; returns its current view."""
    run = new_run_dir(spark, "step-changelog")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    paths = C.ConsumerPaths(run)
    q = C.start_changelog(step_stats(C.decoded_positions(stream)), paths.step_log,
                          paths.checkpoint("stats"), name="stats",
                          state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return _current(C.read_step_log(spark, paths.step_log), STEP_KEYS)


def stream_window_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-(window, link) statistics stored as a changelog; returns its current view."""
    run = new_run_dir(spark, "window-changelog")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    paths = C.ConsumerPaths(run)
    q = C.start_changelog(window_stats(C.decoded_positions(stream)), paths.window_log,
                          paths.checkpoint("window_stats"), name="window_stats",
                          state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return _current(C.read_window_log(spark, paths.window_log), WINDOW_KEYS)


def console_step_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete per-(t, link) statistics shown after every batch; returns the last."""
    run = new_run_dir(spark, "console")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    paths = C.ConsumerPaths(run)
    q = C.start_console(step_stats(C.decoded_positions(stream)), paths.checkpoint("console"),
                        snapshot_path=paths.console_snapshot,
                        state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return spark.read.schema(STEP_STATS_SCHEMA).parquet(paths.console_snapshot)


def consumer_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole consumer; returns the per-link summary of the raw table."""
    run = new_run_dir(spark, "consumer")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    paths = C.ConsumerPaths(run)
    C.run_consumer(spark, stream, paths,
                   state_partitions=_state_partitions(spark, data_dir))
    return link_summary(C.read_raw(spark, paths.raw))


def consumer_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer midway, restart it from its checkpoints, run to the end.

    The whole topic is there from the start.  The first run is stopped after its
    first batch, with messages still unread; the second run, on the same
    checkpoints, goes on from there.  Returns the current timestep statistics.
    """
    run = new_run_dir(spark, "restart")
    paths = C.ConsumerPaths(run)
    folder = _replayed_topic(spark, data_dir, run)
    interrupted = C.start_raw_sink(
        C.decoded_positions(read_topic_stream(spark, folder=folder, max_files_per_trigger=1)),
        paths.raw, paths.checkpoint("raw"), {"processingTime": "0 seconds"})
    C.stop_after_first_batch(interrupted)
    C.run_consumer(spark, _topic_stream(spark, folder), paths, console=False,
                   state_partitions=_state_partitions(spark, data_dir))
    return _current(C.read_step_log(spark, paths.step_log), STEP_KEYS)


def upsert_step_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed table of current per-(t, link) statistics, merged per batch."""
    run = new_run_dir(spark, "upsert-step")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    table = f"{run}/stats_current"
    q = C.start_upsert(step_stats(C.decoded_positions(stream)), table,
                       f"{run}/_checkpoints/stats_current", STEP_KEYS,
                       lambda df: time_bucket("t"), name="stats_current",
                       state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return C.read_keyed(spark, table, STEP_STATS_SCHEMA)


def upsert_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """A keyed table of current per-(window, link) statistics, merged per batch."""
    run = new_run_dir(spark, "upsert-window")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    table = f"{run}/window_stats_current"
    q = C.start_upsert(window_stats(C.decoded_positions(stream)), table,
                       f"{run}/_checkpoints/window_stats_current", WINDOW_KEYS,
                       lambda df: F.col("window_start"), name="window_stats_current",
                       state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return C.read_keyed(spark, table, WINDOW_STATS_SCHEMA)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the stream; returns the quarantined messages with their raw text."""
    run = new_run_dir(spark, "quarantine")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    good, bad = f"{run}/raw_data", f"{run}/quarantine"
    q = C.start_quarantine(stream, good, bad, f"{run}/_checkpoints/quarantine")
    C.await_all(spark, [q])
    return spark.read.schema("partition int, offset bigint, raw string").parquet(bad).select(
        "partition", "offset", "raw"
    )


def stream_dedupe_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct payload once, with its decoded name, t, link and v."""
    run = new_run_dir(spark, "dedupe")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    out = f"{run}/distinct_messages"
    q = C.start_payload_dedupe(stream, out, f"{run}/_checkpoints/dedupe",
                               state_partitions=_state_partitions(spark, data_dir))
    C.await_all(spark, [q])
    return spark.read.schema(
        "value binary, name string, t double, link string, v double"
    ).parquet(out)


def watermarked_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window statistics emitted once per closed window under a 30 s watermark."""
    run = new_run_dir(spark, "watermark")
    stream = _topic_stream(spark, _replayed_topic(spark, data_dir, run))
    out = f"{run}/window_stats_closed"
    stats = C.watermarked_window_stats(C.decoded_positions(stream))
    writer = stats.writeStream.format("parquet").outputMode("append").option("path", out)
    with shuffle_partitions(spark, _state_partitions(spark, data_dir)):
        q = writer.option("checkpointLocation", f"{run}/_checkpoints/watermark").trigger(
            availableNow=True).start()
    C.await_all(spark, [q])
    return spark.read.schema(WINDOW_STATS_SCHEMA).parquet(out)


def publish_moving_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish moving trajectory rows as JSON messages to a message folder.

    Returns the published messages read back from the folder, with ``name``
    and ``t`` decoded from each message.
    """
    run = new_run_dir(spark, "publish")
    folder = f"{run}/topic"
    publish_positions(read_table(spark, data_dir, "trajectories"), folder=folder)
    published = spark.read.schema("value binary").parquet(folder)
    return decode_messages(published, keep=("value",), fields=("name", "t")).select(
        "name", "t", "value"
    )


def replay_timestep_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay moving rows one timestep slice at a time, oldest first.

    Slices are staged in one write.  A running stream gets them in time order,
    and the next ones only after it has finished those before, in about
    ``REPLAY_BATCHES`` groups of consecutive timesteps (:func:`feed_slices`
    releases single timesteps unless told otherwise).  Returns the rows the
    stream delivered, with their slice.
    """
    run = new_run_dir(spark, "replay")
    staging, released, out = f"{run}/staging", f"{run}/released", f"{run}/delivered"
    count = stage_timestep_slices(read_table(spark, data_dir, "trajectories"), staging)
    q = (replay_stream(spark, released).writeStream.format("parquet").outputMode("append")
         .option("path", out)
         .option("checkpointLocation", f"{run}/_checkpoints/replay").start())
    try:
        q.processAllAvailable()
        feed_slices(spark, q, staging, released, count, max(1, -(-count // REPLAY_BATCHES)))
    finally:
        q.stop()
    return spark.read.schema(SLICE_SCHEMA).parquet(out)


# Expected-result SQL (DuckDB dialect) over views named after the input tables:
# what each streaming job has stored once the whole log has streamed.

_D = DECODED_MESSAGES_SQL

_STEP = _D + """
SELECT t, link, count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM decoded GROUP BY t, link
"""

_WINDOW = _D + """
SELECT CASE WHEN isfinite(t) THEN CAST(floor(t / 30) * 30 AS BIGINT) END AS window_start, link,
       count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM decoded GROUP BY 1, 2
"""

INGEST_RAW_POSITIONS_SQL = _D + """
SELECT name, dn, orig, dest, t, link, x, s, v FROM decoded
"""

STREAM_STEP_CHANGELOG_SQL = _STEP
CONSOLE_STEP_SNAPSHOT_SQL = _STEP
CONSUMER_RESTART_SQL = _STEP
UPSERT_STEP_STATS_SQL = _STEP
STREAM_WINDOW_CHANGELOG_SQL = _WINDOW
UPSERT_WINDOW_STATS_SQL = _WINDOW

CONSUMER_FAN_OUT_SQL = _D + """
SELECT link, avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed,
       count(*) AS vehicle_records
FROM decoded GROUP BY link
ORDER BY average_speed DESC NULLS LAST, link NULLS LAST
"""

STREAM_DEDUPE_PAYLOADS_SQL = _D + """
SELECT DISTINCT value, name, t, link, v FROM decoded WHERE value IS NOT NULL
"""

REPLAY_TIMESTEP_SLICES_SQL = """
SELECT name, t, link, v, CAST(dense_rank() OVER (ORDER BY t) - 1 AS BIGINT) AS slice
FROM trajectories
WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'
"""

QUARANTINE_BAD_MESSAGES_SQL = _D + """
SELECT "partition", "offset", decode(value) AS raw
FROM decoded
WHERE value IS NULL OR octet_length(value) = 0 OR o IS NULL
   OR json_type(o, '$.dn') NOT IN ('BIGINT', 'UBIGINT', 'NULL')
   OR (json_type(o, '$.dn') IN ('BIGINT', 'UBIGINT') AND dn IS NULL)
   OR (json_type(o, '$.t') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
       AND coalesce(json_extract_string(o, '$.t'), '') <> '__nan_token__')
   OR (json_type(o, '$.x') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
       AND coalesce(json_extract_string(o, '$.x'), '') <> '__nan_token__')
   OR (json_type(o, '$.s') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
       AND coalesce(json_extract_string(o, '$.s'), '') <> '__nan_token__')
   OR (json_type(o, '$.v') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
       AND coalesce(json_extract_string(o, '$.v'), '') <> '__nan_token__')
   OR json_type(o, '$.name') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
   OR json_type(o, '$.orig') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
   OR json_type(o, '$.dest') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
   OR json_type(o, '$.link') NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')
"""
