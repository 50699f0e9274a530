"""Stored-table and topic readers."""

from __future__ import annotations

import pytest

from linkflow.schema import TABLE_SCHEMAS
from linkflow.sources.tables import read_table
from linkflow.sources.topic import read_topic_stream, topic_writer_options


@pytest.mark.parametrize("name", sorted(TABLE_SCHEMAS))
def test_tables_read_with_their_fixed_schema(spark, sf0001, name):
    df = read_table(spark, sf0001, name)
    assert df.schema == TABLE_SCHEMAS[name]
    assert df.count() > 0


def test_unknown_table_is_an_error(spark, sf0001):
    with pytest.raises(KeyError):
        read_table(spark, sf0001, "nope")


def test_topic_source_needs_exactly_one_origin(spark):
    with pytest.raises(ValueError):
        read_topic_stream(spark)
    with pytest.raises(ValueError):
        read_topic_stream(spark, folder="/x", bootstrap_servers="h:1")


def test_kafka_source_asks_for_the_kafka_format(spark):
    # The connector is not installed here; the error shows the source asked for it.
    with pytest.raises(Exception, match="(?i)kafka"):
        read_topic_stream(spark, bootstrap_servers="localhost:1", topic="vehicle_positions")
    assert topic_writer_options("h:1") == {"kafka.bootstrap.servers": "h:1",
                                           "topic": "vehicle_positions"}


def test_topic_log_landing_puts_every_row_in_one_slice(spark, sf0001):
    from pyspark.sql import functions as F

    from linkflow.schema import MESSAGE_SCHEMA
    from linkflow.session import new_run_dir
    from linkflow.streaming.replay import publish_topic_log

    messages = read_table(spark, sf0001, "position_messages")
    run = new_run_dir(spark, "landing")
    whole, parts = f"{run}/whole", f"{run}/parts"
    bounds = publish_topic_log(messages, whole, 4, 2)
    for k in range(4):
        publish_topic_log(messages, parts, 4, 2, only=range(k, k + 1))
    assert len(bounds) == 4 and bounds[0][0] < bounds[-1][1]
    for folder in (whole, parts):
        landed = spark.read.schema(MESSAGE_SCHEMA).parquet(folder)
        assert landed.count() == messages.count()
        key = ["partition", "offset", "value"]
        assert landed.groupBy(key).count().exceptAll(messages.groupBy(key).count()).count() == 0
    assert messages.agg(F.max("timestamp")).first()[0] is not None


def test_rebuilding_twice_replaces_the_stored_table(spark, sf0001):
    from linkflow.plans import batch
    from linkflow.session import new_run_dir

    target = f"{new_run_dir(spark, 'stored')}/stats"
    spark.range(3).write.parquet(target)  # an older table with other rows
    first = sorted(batch.rebuild_step_stats_from_raw(spark, sf0001, target).collect(), key=str)
    again = sorted(batch.rebuild_step_stats_from_raw(spark, sf0001, target).collect(), key=str)
    assert len(first) > 100 and str(first) == str(again)
