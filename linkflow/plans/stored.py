"""Jobs that run the consumer with its stored tables, and read from what it stored.

Each job publishes the ``position_messages`` log to a fresh message folder, runs
the consumer's queries over it, and answers from the stored tables alone.  Where
batches matter, each holds the messages of one publish minute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.functions.codec import DECODED_MESSAGES_SQL, decode_messages
from linkflow.operators.changelog import STEP_KEYS
from linkflow.operators.raw import reconcile_stats_with_raw
from linkflow.schema import MEASURES
from linkflow.session import input_bytes, new_run_dir, partitions_for
from linkflow.sources.tables import read_table, table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming import tables as T
from linkflow.streaming.live import latest_positions, start_live_positions
from linkflow.streaming.replay import publish_positions


def _published(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str, list[int], int]:
    """A run's folder, its topic folder, the topic's publish minutes, and state partitions."""
    run = new_run_dir(spark, job)
    minutes = T.publish_minutes(read_table(spark, data_dir, "position_messages"), f"{run}/topic")
    partitions = partitions_for(spark, input_bytes(spark, table_path(data_dir, "position_messages")))
    return run, f"{run}/topic", minutes, partitions


def serve_consumer_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer, then say from its tables what each link's records are.

    Before it answers, the statistics rebuilt from the stored raw rows are
    compared with the stored ones; a difference is an error.
    """
    run, topic, _, partitions = _published(spark, data_dir, "serve")
    T.finish(T.start_tables(read_topic_stream(spark, folder=topic), run, state_partitions=partitions))
    differing = reconcile_stats_with_raw(read_table(spark, run, T.STEPS), read_table(spark, run, T.RAW))
    if not differing.isEmpty():
        raise ValueError("the stored timestep statistics differ from the stored raw rows")
    return T.records_per_link(spark, run).select(
        "link", "vehicle_records", "average_speed", "timesteps", "step_records", "windows", "window_records")


def stream_step_changelog_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored timestep changelog, one batch per publish minute."""
    run, topic, minutes, partitions = _published(spark, data_dir, "step-log")
    T.consume_minutes(spark, topic, minutes, run, (T.STEPS,), partitions)
    return read_table(spark, run, T.STEPS).select("batch_id", *STEP_KEYS, *MEASURES)


def restart_with_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the consumer halfway through the topic, count what is unread, and finish.

    All messages are on the topic from the start.  The second run goes on from
    each query's own checkpoint.
    """
    run, topic, minutes, partitions = _published(spark, data_dir, "backlog")
    half = len(minutes) // 2
    T.consume_minutes(spark, topic, minutes[:half], run, state_partitions=partitions)
    unread = decode_messages(T.unread_messages(spark, topic, run), fields=("link",)).groupBy("link").agg(
        F.count("*").alias("unread_at_stop")).checkpoint()
    T.consume_minutes(spark, topic, minutes[half:], run, state_partitions=partitions)
    end = T.records_per_link(spark, run)
    waiting = F.coalesce("unread_at_stop", F.lit(0))
    return end.join(unread.withColumnRenamed("link", "_link"), end["link"].eqNullSafe(F.col("_link")), "left").select(
        "link", (F.col("vehicle_records") - waiting).alias("read_at_stop"), waiting.alias("unread_at_stop"),
        "vehicle_records", "average_speed", "step_records", "window_records")


def common_table_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three tables as of the newest point that all have reached.

    The raw table has seen the whole topic, the window statistics three quarters
    of its minutes and the timestep statistics half.
    """
    run, topic, minutes, partitions = _published(spark, data_dir, "common")
    half, most = len(minutes) // 2, 3 * len(minutes) // 4
    for part, outputs in ((minutes[:half], T.OUTPUTS), (minutes[half:most], (T.RAW, T.WINDOWS)),
                          (minutes[most:], (T.RAW,))):
        T.consume_minutes(spark, topic, part, run, outputs, partitions)
    return T.records_per_link(spark, run, T.common_point(spark, run)).select(
        "link", F.col("vehicle_records").alias("raw_records"), "average_speed", "step_records", "window_records")


def simulation_to_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a simulation's moving vehicles, consume them, and summarise each link."""
    run = new_run_dir(spark, "simulation")
    publish_positions(read_table(spark, data_dir, "trajectories"), folder=f"{run}/topic")
    partitions = partitions_for(spark, input_bytes(spark, table_path(data_dir, "trajectories")))
    T.finish(T.start_tables(read_topic_stream(spark, folder=f"{run}/topic"), run, state_partitions=partitions))
    return T.busiest_windows(spark, run)


def live_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's latest known position, kept up to date batch by batch."""
    run, topic, _, partitions = _published(spark, data_dir, "live")
    messages = read_topic_stream(spark, folder=topic, max_files_per_trigger=4)
    T.finish([start_live_positions(messages, run, state_partitions=partitions)])
    return latest_positions(spark, run)


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

_D = DECODED_MESSAGES_SQL

SERVE_CONSUMER_TABLES_SQL = _D + """
SELECT link, count(*) AS vehicle_records, avg(v) AS average_speed,
       count(DISTINCT t) + max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS timesteps, count(*) AS step_records,
       count(DISTINCT floor(t / 30)) + max(CASE WHEN t IS NULL THEN 1 ELSE 0 END) AS windows, count(*) AS window_records
FROM decoded GROUP BY link
"""

# Every message with the number of its publish minute, ``batch``, and the number of minutes, ``n``.
_MINUTES = _D + """,
numbered AS (
  SELECT *, dense_rank() OVER (ORDER BY date_trunc('minute', "timestamp")) - 1 AS batch FROM decoded),
cut AS (SELECT *, max(batch) OVER () + 1 AS n FROM numbered)
"""

STREAM_STEP_CHANGELOG_LOG_SQL = _MINUTES + """,
part AS (
  SELECT batch, t, link, count(*) AS n_rows, count(v) AS n_speeds, sum(v) AS total, min(v) AS lo, max(v) AS hi
  FROM cut GROUP BY batch, t, link)
SELECT batch AS batch_id, t, link, CAST(sum(n_rows) OVER w AS BIGINT) AS vcount,
       sum(total) OVER w / nullif(sum(n_speeds) OVER w, 0) AS vspeed,
       min(lo) OVER w AS min_speed, max(hi) OVER w AS max_speed
FROM part WINDOW w AS (PARTITION BY t, link ORDER BY batch)
"""

RESTART_WITH_BACKLOG_SQL = _MINUTES + """
SELECT link, count(*) FILTER (WHERE batch < n // 2) AS read_at_stop,
       count(*) FILTER (WHERE batch >= n // 2) AS unread_at_stop, count(*) AS vehicle_records,
       avg(v) AS average_speed, count(*) AS step_records, count(*) AS window_records
FROM cut GROUP BY link
"""

COMMON_TABLE_STATE_SQL = _MINUTES + """
SELECT link, count(*) AS raw_records, avg(v) AS average_speed, count(*) AS step_records, count(*) AS window_records
FROM cut WHERE batch < n // 2 GROUP BY link
"""

SIMULATION_TO_SUMMARY_SQL = """
WITH moving AS (
  SELECT t, link, v, CAST(floor(t / 30) * 30 AS BIGINT) AS w FROM trajectories
  WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'),
busiest AS (
  SELECT link, w, count(*) AS n, row_number() OVER (PARTITION BY link ORDER BY count(*) DESC, w) AS place
  FROM moving GROUP BY link, w)
SELECT m.link, avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed, count(*) AS vehicle_records,
       count(DISTINCT t) AS timesteps, any_value(b.w) AS busiest_window, any_value(b.n) AS busiest_records
FROM moving m JOIN busiest b ON b.link IS NOT DISTINCT FROM m.link AND b.place = 1
GROUP BY m.link ORDER BY average_speed DESC, m.link
"""

LIVE_VEHICLE_POSITIONS_SQL = _D + """
SELECT name, t, link, x, v FROM (
  SELECT *, row_number() OVER (
    PARTITION BY name ORDER BY t DESC, "timestamp" DESC, topic DESC, "partition" DESC, "offset" DESC) AS place
  FROM decoded WHERE name IS NOT NULL AND isfinite(t))
WHERE place = 1
"""
