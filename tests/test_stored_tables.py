"""The consumer's stored tables: jobs against SQL, restarts, re-run batches and lost writes."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from linkflow.operators import reads
from linkflow.plans import batch, stored
from linkflow.schema import MESSAGE_SCHEMA
from linkflow.session import new_run_dir
from linkflow.sources.tables import read_table, table_path
from linkflow.sources.topic import read_topic_stream
from linkflow.streaming import live
from linkflow.streaming import tables as T
from tests.compare import TABLES, assert_matches, duck

JOBS = ("serve_consumer_tables", "stream_step_changelog_log", "restart_with_backlog", "common_table_state",
        "simulation_to_summary", "live_vehicle_positions")


@pytest.fixture(scope="module")
def tables(spark, sf0001, tmp_path_factory):
    """The smallest tables, with the topic published in a quarter of the time: four minutes."""
    folder = str(tmp_path_factory.mktemp("tables"))
    for name in TABLES:
        rows = read_table(spark, sf0001, name)
        if name == "position_messages":
            first = rows.agg({"timestamp": "min"}).first()[0].timestamp()
            rows = rows.withColumn("timestamp", F.timestamp_seconds(
                first + (F.col("timestamp").cast("double") - first) / 4))
        rows.write.parquet(table_path(folder, name))
    return folder


@pytest.mark.parametrize("job", JOBS)
def test_jobs_equal_sql(spark, tables, job):
    assert_matches(getattr(stored, job)(spark, tables), duck(tables, "/*.parquet"), getattr(stored, f"{job.upper()}_SQL"),
                   ordered=job == "simulation_to_summary")


def _messages(spark, rows):
    """Made-up messages: minute of publishing, then the payload's fields."""
    start = datetime(2026, 1, 1)
    return spark.createDataFrame(
        [(None, json.dumps(fields).encode(), "positions", k % 2, k, start + timedelta(minutes=minute), 0)
         for k, (minute, fields) in enumerate(rows)], MESSAGE_SCHEMA)


def _row(name, t, v, link="A1"):
    return {"name": name, "t": t, "link": link, "x": v * 2, "v": v}


@pytest.fixture
def consumed(spark):
    rows = [(0, _row("1", 5.0, 3.0)), (0, _row("2", 5.0, 4.0)), (1, _row("1", 10.0, 5.0)), (2, _row("3", 5.0, 6.0)),
            (3, _row("2", 10.0, 7.0, "B2")), (4, _row("1", 5.0, 1.0))]
    run = new_run_dir(spark, "test-tables")
    minutes = T.publish_minutes(_messages(spark, rows), f"{run}/topic")
    T.consume_minutes(spark, f"{run}/topic", minutes, run, state_partitions=1)
    return run


def test_read_jobs_run_on_a_consumers_folder(spark, consumed):
    assert [tuple(r) for r in batch.stats_page(spark, consumed, limit=2).collect()] == [
        (5.0, "A1", 2, 3.5, 3.0, 4.0), (5.0, "A1", 3, 13 / 3, 3.0, 6.0)]
    assert batch.link_stats_lookup(spark, consumed, link="B2").count() == 1
    with pytest.raises(reads.NotFoundError):
        batch.link_stats_lookup(spark, consumed, link="b2")
    assert batch.window_stats_page(spark, consumed).count() == 5
    assert [r.link for r in batch.link_speed_summary(spark, consumed).collect()] == ["B2", "A1"]
    assert batch.reconcile_stats_with_raw(spark, consumed).count() == 0
    rebuilt = {tuple(r) for r in batch.rebuild_step_stats_from_raw(spark, consumed).collect()}
    assert rebuilt == {tuple(r)[:6] for r in batch.latest_step_stats(spark, consumed).collect()}


def test_a_batch_that_runs_again_keeps_its_rows(spark, consumed):
    before = sorted(map(tuple, read_table(spark, consumed, T.RAW).collect()))
    assert len({r[0] for r in before}) == 6 and all(len(r[0]) == 24 for r in before)
    again = read_table(spark, consumed, T.RAW).where("batch_id = 0").drop("doc_id", "batch_id", "inserted_at")
    T.raw_writer(table_path(consumed, T.RAW))(again, 0)
    assert sorted(map(tuple, read_table(spark, consumed, T.RAW).collect())) == before


def test_lost_writes_show_until_the_key_is_written_again(spark, consumed):
    assert T.stale_statistics(spark, consumed).count() == 0
    lost = read_table(spark, consumed, T.STEPS).where("batch_id <> 2 AND batch_id <> 3").checkpoint()
    copy = new_run_dir(spark, "test-lost")
    lost.write.partitionBy("batch_id").parquet(table_path(copy, T.STEPS))
    found = T.stale_statistics(spark, consumed, read_table(spark, copy, T.STEPS))
    assert [tuple(r) for r in found.collect()] == [(10.0, "B2", 1, 0, None)]


def test_the_common_point_of_tables_with_other_batches(spark):
    rows = [(k, _row("1", 5.0 * k, 3.0)) for k in range(6)]
    run = new_run_dir(spark, "test-common")
    minutes = T.publish_minutes(_messages(spark, rows), f"{run}/topic")
    T.consume_minutes(spark, f"{run}/topic", minutes[:5], run, (T.RAW,), 1)
    T.consume_minutes(spark, f"{run}/topic", minutes[:3], run, (T.WINDOWS,), 1)
    first_two = "{" + ",".join(f"{m:010d}-*" for m in minutes[:2]) + "}"
    T.finish(T.start_tables(read_topic_stream(spark, folder=f"{run}/topic", path_glob=first_two), run,
                            outputs=(T.STEPS,), state_partitions=1))
    point = T.common_point(spark, run)
    assert point == {T.RAW: 1, T.STEPS: 0, T.WINDOWS: 1}
    assert [r.vehicle_records for r in T.records_per_link(spark, run, point).collect()] == [2]
    assert T.unread_messages(spark, f"{run}/topic", run).count() == 1


@pytest.mark.parametrize("files", [1, 3, None])
def test_the_live_map_is_the_same_for_any_batches(spark, files):
    # Made-up: late, repeated and equally old messages, and some that don't count.
    rows = [(0, _row("1", 50.0, 1.0)), (1, _row("1", 20.0, 2.0)), (2, _row("2", 5.0, 3.0)), (3, _row("2", 5.0, 4.0)),
            (4, _row(None, 5.0, 4.0)), (4, _row("3", None, 4.0)), (5, _row("1", 50.0, 5.0, None)), (6, {"name": "4", "t": 1})]
    messages = _messages(spark, rows)
    run = new_run_dir(spark, "test-live")
    T.publish_minutes(messages.union(messages.limit(2)), f"{run}/topic")
    stream = read_topic_stream(spark, folder=f"{run}/topic", max_files_per_trigger=files)
    T.finish([live.start_live_positions(stream, run, state_partitions=1)])
    assert sorted(map(tuple, live.latest_positions(spark, run).collect())) == [
        ("1", 50.0, None, 10.0, 5.0), ("2", 5.0, "A1", 8.0, 4.0), ("4", 1.0, None, None, None)]
