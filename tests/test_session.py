"""The shared working folder and job-sized partitions."""

from __future__ import annotations

from linkflow.session import (
    checkpoint_root,
    input_bytes,
    new_run_dir,
    partitions_for,
    shuffle_partitions,
)
from linkflow.sources.tables import table_path


def test_runs_live_under_the_session_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.sparkContext.getCheckpointDir()
    first, second = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert first.startswith(root.rstrip("/")) and first != second


def test_partitions_follow_input_size_up_to_the_session_setting(spark, sf0001):
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = input_bytes(spark, table_path(sf0001, "trajectories"))
    assert size > 0
    assert partitions_for(spark, size) == 1
    assert partitions_for(spark, 10**15) == configured


def test_shuffle_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with shuffle_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
