"""Batch writers are idempotent per batch id; a failing query stops the rest."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linkflow.functions.columns import time_bucket
from linkflow.schema import STEP_STATS_SCHEMA
from linkflow.session import new_run_dir
from linkflow.streaming.consumer import await_all, read_keyed, read_step_log
from linkflow.streaming.sinks import changelog_writer, merge_writer


def _stats(spark, rows):
    return spark.createDataFrame(rows, STEP_STATS_SCHEMA)


def test_rewriting_a_batch_replaces_its_rows(spark):
    path = f"{new_run_dir(spark, 'sink-test')}/stats"
    write = changelog_writer(path)
    # Made-up statistics rows for two batches.
    first = _stats(spark, [(5.0, "a", 1, 10.0, 10.0, 10.0), (None, None, 1, None, None, None)])
    write(first, 0)
    write(first, 0)
    write(_stats(spark, [(5.0, "a", 2, 15.0, 10.0, 20.0)]), 1)
    log = read_step_log(spark, path)
    assert log.count() == 3
    assert sorted(r.batch_id for r in log.collect()) == [0, 0, 1]


def test_merge_keeps_one_current_row_per_key_and_repeats_change_nothing(spark):
    path = f"{new_run_dir(spark, 'merge-test')}/current"
    write = merge_writer(path, ("t", "link"), "_part", lambda df: time_bucket("t"))
    # Made-up statistics rows, null keys included.
    write(_stats(spark, [(5.0, "a", 1, 10.0, 10.0, 10.0), (None, None, 1, None, None, None),
                         (95.0, "b", 1, 3.0, 3.0, 3.0)]), 0)
    second = _stats(spark, [(5.0, "a", 2, 15.0, 10.0, 20.0), (None, None, 2, None, None, None)])
    write(second, 1)
    table = read_keyed(spark, path, STEP_STATS_SCHEMA)
    snapshot = sorted((str(tuple(r)) for r in table.collect()))
    write(second, 1)
    again = sorted(str(tuple(r)) for r in read_keyed(spark, path, STEP_STATS_SCHEMA).collect())
    assert snapshot == again
    table = read_keyed(spark, path, STEP_STATS_SCHEMA)
    assert table.count() == 3
    assert table.where(F.col("link") == "a").first().vcount == 2
    assert table.where(F.col("link").isNull()).first().vcount == 2


def test_a_failing_query_stops_the_others(spark):
    rate = spark.readStream.format("rate").option("rowsPerSecond", 5).load()

    def explode(batch, batch_id):
        if batch_id >= 1:
            raise ValueError("made-up sink failure for the test")

    root = new_run_dir(spark, "fail-test")
    failing = (rate.writeStream.foreachBatch(explode)
               .option("checkpointLocation", f"{root}/a").trigger(processingTime="1 second")
               .start())
    healthy = (rate.writeStream.format("noop")
               .option("checkpointLocation", f"{root}/b").trigger(processingTime="1 second")
               .start())
    with pytest.raises(RuntimeError, match="failed"):
        await_all(spark, [failing, healthy], timeout_s=120)
    assert not healthy.isActive


def test_merge_keeps_untouched_windows(spark):
    # Made-up statistics rows over three windows and one without a time.
    first = _stats(spark, [(5.0, "a", 1, 10.0, 10.0, 10.0), (35.0, "a", 1, 5.0, 5.0, 5.0),
                           (65.0, "b", 1, 3.0, 3.0, 3.0), (None, None, 4, None, None, None)])
    second = _stats(spark, [(5.0, "a", 2, 15.0, 10.0, 20.0), (None, None, 5, None, None, None)])
    path = f"{new_run_dir(spark, 'merge-windows')}/current"
    write = merge_writer(path, ("t", "link"), "_part", lambda df: time_bucket("t"))
    write(first, 0)
    write(second, 1)
    rows = {(r.t, r.link): r.vcount for r in read_keyed(spark, path, STEP_STATS_SCHEMA).collect()}
    assert rows == {(5.0, "a"): 2, (35.0, "a"): 1, (65.0, "b"): 1, (None, None): 5}
