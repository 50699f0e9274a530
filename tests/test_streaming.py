"""Streaming jobs: once drained, what they stored equals the batch result.

Laws checked here, for the replayed topic log:
* the raw table holds exactly the decoded message rows;
* the changelogs' current views, the console snapshot, the upserted tables
  and the restarted consumer all equal the batch aggregate of decoded rows;
* quarantine and payload dedupe equal their batch definitions.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkflow.functions.codec import decode_messages, decode_value
from linkflow.operators.stats import link_summary, step_stats, window_stats
from linkflow.operators.topic_checks import bad_messages
from linkflow.plans import streaming
from linkflow.sources.tables import read_table
from tests.compare import rows_equal


@pytest.fixture(scope="module")
def folder(sf0001):
    return sf0001


@pytest.fixture(scope="module")
def decoded(spark, folder):
    return decode_messages(read_table(spark, folder, "position_messages")).cache()


def same(a, b, ordered=False):
    ok, why = rows_equal([tuple(r) for r in a.collect()], [tuple(r) for r in b.collect()], ordered)
    assert ok, why


def test_ingest_keeps_every_message_row(spark, folder, decoded):
    same(streaming.ingest_raw_positions(spark, folder), decoded)


def test_step_changelog_current_view_equals_batch(spark, folder, decoded):
    same(streaming.stream_step_changelog(spark, folder), step_stats(decoded))


def test_window_changelog_current_view_equals_batch(spark, folder, decoded):
    same(streaming.stream_window_changelog(spark, folder), window_stats(decoded))


def test_console_final_snapshot_equals_batch(spark, folder, decoded):
    same(streaming.console_step_snapshot(spark, folder), step_stats(decoded))


def test_fan_out_summary_equals_batch(spark, folder, decoded):
    same(streaming.consumer_fan_out(spark, folder), link_summary(decoded), ordered=True)


def test_restart_equals_uninterrupted_run(spark, folder, decoded):
    same(streaming.consumer_restart(spark, folder), step_stats(decoded))


def test_upserted_step_table_has_one_current_row_per_key(spark, folder, decoded):
    same(streaming.upsert_step_stats(spark, folder), step_stats(decoded))


def test_upserted_window_table_has_one_current_row_per_key(spark, folder, decoded):
    same(streaming.upsert_window_stats(spark, folder), window_stats(decoded))


def test_quarantine_equals_batch_split(spark, folder):
    same(streaming.quarantine_bad_messages(spark, folder),
         bad_messages(read_table(spark, folder, "position_messages")))


def test_payload_dedupe_keeps_each_distinct_value_once(spark, folder):
    messages = read_table(spark, folder, "position_messages").where(F.col("value").isNotNull())
    expected = messages.select("value").distinct().select(
        "value", decode_value("value").alias("p")
    ).select("value", "p.name", "p.t", "p.link", "p.v")
    same(streaming.stream_dedupe_payloads(spark, folder), expected)


def test_watermark_never_emits_more_than_the_unbounded_result(spark, folder, decoded):
    closed = streaming.watermarked_window_stats(spark, folder)
    full = window_stats(decoded).select("window_start", "link", F.col("vcount").alias("full"))
    joined = closed.join(full, ["window_start", "link"], "left")
    assert joined.where(F.col("full").isNull() | (F.col("vcount") > F.col("full"))).count() == 0
    assert closed.groupBy("window_start", "link").count().where("count > 1").count() == 0


def test_publish_round_trip(spark, folder):
    published = streaming.publish_moving_positions(spark, folder)
    back = decode_messages(published.select("value"))
    moving = read_table(spark, folder, "trajectories").where(
        (F.col("v") > 0) & ~F.isnan("v")
    )
    same(back, moving)


def test_replay_numbers_slices_densely_in_time_order(spark, folder):
    replayed = streaming.replay_timestep_slices(spark, folder)
    moving = read_table(spark, folder, "trajectories").where((F.col("v") > 0) & ~F.isnan("v"))
    same(replayed.select("name", "t", "link", "v"), moving.select("name", "t", "link", "v"))
    times = sorted({r["t"] for r in moving.select("t").distinct().collect()})
    expected = {t: i for i, t in enumerate(times)}
    got = {r["t"]: r["slice"] for r in replayed.select("t", "slice").distinct().collect()}
    assert got == expected


def test_a_replay_delivers_one_timestep_per_batch_and_can_go_on(spark):
    from linkflow.session import new_run_dir
    from linkflow.streaming.replay import feed_slices, replay_stream

    run = new_run_dir(spark, "one-by-one")
    # Five timesteps of 40 vehicles, each in several files.
    rows = spark.range(200).select(
        F.concat(F.lit("car"), "id").alias("name"), (F.col("id") % 5 * 2.0).alias("t"), F.lit("AB").alias("link"),
        F.lit(3.0).alias("v"), (F.col("id") % 5).alias("slice_no"), (F.col("id") % 5).alias("slice"))
    rows.repartition(3).write.partitionBy("slice").parquet(f"{run}/staging")
    batches = []

    def start():
        return (replay_stream(spark, f"{run}/released").writeStream
                .foreachBatch(lambda batch, _: batches.append(
                    [tuple(r) for r in batch.groupBy("slice", "t").count().collect()]))
                .option("checkpointLocation", f"{run}/checkpoint").start())

    query = start()
    try:
        feed_slices(spark, query, f"{run}/staging", f"{run}/released", 2)
    finally:
        query.stop()
    feed_slices(spark, query, f"{run}/staging", f"{run}/released", 5)
    assert len(batches) == 2
    query = start()
    try:
        feed_slices(spark, query, f"{run}/staging", f"{run}/released", 5)
    finally:
        query.stop()
    assert batches == [[(k, k * 2.0, 40)] for k in range(5)]


def test_raw_table_has_one_row_per_message_across_restarts(spark, folder):
    from linkflow.session import new_run_dir
    from linkflow.sources.topic import read_topic_stream
    from linkflow.streaming import consumer as C
    from linkflow.streaming.replay import publish_topic_log

    messages = read_table(spark, folder, "position_messages")
    run = new_run_dir(spark, "raw-restart")
    topic, paths = f"{run}/topic", C.ConsumerPaths(run)
    publish_topic_log(messages, topic, 3, 2, only=range(0, 1))
    for part in (range(1, 2), range(2, 3), None):
        stream = C.decoded_positions(read_topic_stream(spark, folder=topic, max_files_per_trigger=2))
        C.await_all(spark, [C.start_raw_sink(stream, paths.raw, paths.checkpoint("raw"))])
        if part is not None:
            publish_topic_log(messages, topic, 3, 2, only=part)
    stream = C.decoded_positions(read_topic_stream(spark, folder=topic))
    C.await_all(spark, [C.start_raw_sink(stream, paths.raw, paths.checkpoint("raw"))])
    assert C.read_raw(spark, paths.raw).count() == messages.count()


def test_consumer_stopped_with_messages_unread_reads_each_once(spark, folder):
    from linkflow.session import new_run_dir
    from linkflow.sources.topic import read_topic_stream
    from linkflow.streaming import consumer as C

    run = new_run_dir(spark, "unread")
    topic = streaming._replayed_topic(spark, folder, run)
    paths = C.ConsumerPaths(run)
    stream = C.decoded_positions(read_topic_stream(spark, folder=topic, max_files_per_trigger=1))
    C.stop_after_first_batch(C.start_raw_sink(
        stream, paths.raw, paths.checkpoint("raw"), {"processingTime": "0 seconds"}))
    total = read_table(spark, folder, "position_messages").count()
    assert 0 < C.read_raw(spark, paths.raw).count() < total
    C.await_all(spark, [C.start_raw_sink(stream, paths.raw, paths.checkpoint("raw"))])
    assert C.read_raw(spark, paths.raw).count() == total


def test_no_message_is_published_after_a_later_one(spark, folder):
    import json
    import os

    import pyarrow.parquet as pq

    from linkflow.session import new_run_dir
    from linkflow.streaming.replay import publish_positions

    topic = f"{new_run_dir(spark, 'order')}/topic".removeprefix("file:")
    publish_positions(read_table(spark, folder, "trajectories").repartition(6), folder=topic)
    published = sorted((os.stat(f"{topic}/{f}").st_mtime_ns, f) for f in os.listdir(topic)
                       if f.endswith(".parquet"))
    assert len({stamp for stamp, _ in published}) == len(published)
    times = [json.loads(v)["t"] for _, f in published
             for v in pq.read_table(f"{topic}/{f}", columns=["value"])["value"].to_pylist()]
    assert times and times == sorted(times)
