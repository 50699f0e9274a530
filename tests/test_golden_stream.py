"""A small stream with known batch boundaries and its exact changelogs.

Eleven made-up position messages arrive in five micro-batches (one file per
batch).  They cover two rows in one group, a vehicle seen twice in a
window, a batch that revises an earlier group, both edges of a window, an
empty window, and a row 95 seconds late.
"""

from __future__ import annotations

import json
import time

import pytest
from pyspark.sql import functions as F

from linkflow.functions.codec import decode_messages
from linkflow.operators.stats import link_summary, step_stats, window_stats
from linkflow.schema import MESSAGE_SCHEMA
from linkflow.session import new_run_dir
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming import consumer as C
from linkflow.operators.changelog import latest_view

# Made-up messages for the test: (batch, name, t, link, v).
ROWS = [
    (0, "a", 5, "E1I4", 50), (0, "b", 5, "E1I4", 30), (0, "c", 5, "N1I1", 30),
    (0, "a", 10, "E1I4", 40),
    (1, "d", 5, "E1I4", 10), (1, "a", 25, "E1I4", 20), (1, "a", 30, "E1I4", 50),
    (1, "c", 30, "N1I1", 15),
    (2, "c", 95, "N1I1", 30),
    (3, "a", 100, "I4I3", 25),
    (4, "e", 5, "N1I1", 10),
]

STEP_LOG = {
    (0, 5.0, "E1I4", 2, 40.0, 30.0, 50.0), (0, 5.0, "N1I1", 1, 30.0, 30.0, 30.0),
    (0, 10.0, "E1I4", 1, 40.0, 40.0, 40.0), (1, 5.0, "E1I4", 3, 30.0, 10.0, 50.0),
    (1, 25.0, "E1I4", 1, 20.0, 20.0, 20.0), (1, 30.0, "E1I4", 1, 50.0, 50.0, 50.0),
    (1, 30.0, "N1I1", 1, 15.0, 15.0, 15.0), (2, 95.0, "N1I1", 1, 30.0, 30.0, 30.0),
    (3, 100.0, "I4I3", 1, 25.0, 25.0, 25.0), (4, 5.0, "N1I1", 2, 20.0, 10.0, 30.0),
}

WINDOW_LOG = {
    (0, 0, "E1I4", 3, 40.0, 30.0, 50.0), (0, 0, "N1I1", 1, 30.0, 30.0, 30.0),
    (1, 0, "E1I4", 5, 30.0, 10.0, 50.0), (1, 30, "E1I4", 1, 50.0, 50.0, 50.0),
    (1, 30, "N1I1", 1, 15.0, 15.0, 15.0), (2, 90, "N1I1", 1, 30.0, 30.0, 30.0),
    (3, 90, "I4I3", 1, 25.0, 25.0, 25.0), (4, 0, "N1I1", 2, 20.0, 10.0, 30.0),
}


@pytest.fixture(scope="module")
def topic(spark):
    """A message folder receiving one file per batch, oldest first."""
    folder = f"{new_run_dir(spark, 'golden')}/topic"
    for batch in range(5):
        messages = [
            (None, json.dumps({"name": n, "t": t, "link": link, "v": v}).encode(), "vehicle_positions",
             0, i, None, 0)
            for i, (b, n, t, link, v) in enumerate(ROWS) if b == batch
        ]
        df = spark.createDataFrame(messages, MESSAGE_SCHEMA).withColumn(
            "timestamp", F.current_timestamp())
        df.coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    return folder


def _stream(spark, topic):
    return C.decoded_positions(read_topic_stream(spark, folder=topic, max_files_per_trigger=1))


def test_step_changelog_rows_per_batch(spark, topic):
    run = new_run_dir(spark, "golden-step")
    q = C.start_changelog(step_stats(_stream(spark, topic)), f"{run}/stats", f"{run}/ck")
    C.await_all(spark, [q])
    log = C.read_step_log(spark, f"{run}/stats")
    got = {(r.batch_id, r.t, r.link, r.vcount, r.vspeed, r.min_speed, r.max_speed)
           for r in log.collect()}
    assert got == STEP_LOG and log.count() == 10
    assert latest_view(log).count() == 8


def test_window_changelog_rows_per_batch(spark, topic):
    run = new_run_dir(spark, "golden-window")
    q = C.start_changelog(window_stats(_stream(spark, topic)), f"{run}/w", f"{run}/ck")
    C.await_all(spark, [q])
    log = C.read_window_log(spark, f"{run}/w")
    got = {(r.batch_id, r.window_start, r.link, r.vcount, r.vspeed, r.min_speed, r.max_speed)
           for r in log.collect()}
    assert got == WINDOW_LOG
    assert latest_view(log, ("window_start", "link")).count() == 6


def test_summary_is_over_raw_rows(spark, topic):
    decoded = decode_messages(spark.read.schema(MESSAGE_SCHEMA).parquet(topic))
    rows = [tuple(r) for r in link_summary(decoded).collect()]
    assert rows == [("E1I4", 100.0 / 3.0, 10.0, 50.0, 6), ("I4I3", 25.0, 25.0, 25.0, 1),
                    ("N1I1", 21.25, 10.0, 30.0, 4)]


def test_watermark_closes_windows_and_drops_the_late_row(spark, topic):
    run = new_run_dir(spark, "golden-watermark")
    stats = C.watermarked_window_stats(_stream(spark, topic))
    q = (stats.writeStream.format("parquet").outputMode("append").option("path", f"{run}/out")
         .option("checkpointLocation", f"{run}/ck").trigger(availableNow=True).start())
    C.await_all(spark, [q])
    got = {(r.window_start, r.link, r.vcount) for r in
           spark.read.parquet(f"{run}/out").collect()}
    assert got == {(0, "E1I4", 5), (0, "N1I1", 1), (30, "E1I4", 1), (30, "N1I1", 1)}


def test_console_prints_every_group_after_every_batch(spark, topic, capsys):
    run = new_run_dir(spark, "golden-console")
    q = C.start_console(step_stats(_stream(spark, topic)), f"{run}/ck",
                        snapshot_path=f"{run}/snapshot")
    C.await_all(spark, [q])
    out = capsys.readouterr().out
    assert out.count("Batch: ") == 5
    # After the last batch every one of the 8 groups is shown, untruncated.
    last = out.split("Batch: 4")[1]
    for link in ("E1I4", "N1I1", "I4I3"):
        assert link in last
    table = [line for line in last.splitlines() if line.startswith("|")][1:9]
    assert len(table) == 8
    assert any(line.replace(" ", "") == "|5.0|N1I1|2|20.0|10.0|30.0|" for line in table)
    assert any(line.replace(" ", "") == "|5.0|E1I4|3|30.0|10.0|50.0|" for line in table)
    assert spark.read.parquet(f"{run}/snapshot").count() == 8
