"""A live map table: each vehicle's latest known position.

The query's state holds one record per vehicle, the one with the greatest time.
Equal times go to the message published last, then to the later place on the
topic, so the table is the same however the stream is cut into batches, and a
repeated message changes nothing.  Every batch stores the vehicles whose record
may have changed; a vehicle's current position is in its last batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linkflow.functions.codec import decode_messages
from linkflow.functions.columns import is_finite
from linkflow.session import shuffle_partitions
from linkflow.streaming.consumer import DRAIN
from linkflow.streaming.sinks import changelog_writer

ORDER = ("timestamp", "topic", "partition", "offset")
POSITION = ("link", "x", "v")
LIVE_SCHEMA = "name string, t double, link string, x double, v double, batch_id bigint"


def newest_records(messages: DataFrame) -> DataFrame:
    """``name, t, link, x, v`` of each vehicle's newest message.

    Messages without a name or a finite time are left out.
    """
    rows = decode_messages(messages, keep=ORDER, fields=("name", "t", *POSITION))
    newest = F.max(F.struct("t", *ORDER, *POSITION)).alias("_newest")
    return rows.where(F.col("name").isNotNull() & is_finite("t")).groupBy("name").agg(newest).select(
        "name", *[F.col(f"_newest.{c}").alias(c) for c in ("t", *POSITION)])


def start_live_positions(messages: DataFrame, root: str, trigger: dict = DRAIN,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep the live map table under ``root`` up to date with ``messages``."""
    writer = changelog_writer(f"{root.rstrip('/')}/live_positions")
    with shuffle_partitions(messages.sparkSession, state_partitions):
        return (newest_records(messages).writeStream.outputMode("update").foreachBatch(writer)
                .option("checkpointLocation", f"{root.rstrip('/')}/_checkpoints/live_positions")
                .queryName("live_positions").trigger(**trigger).start())


def latest_positions(spark: SparkSession, root: str) -> DataFrame:
    """The live map: one row per vehicle, as of the last finished batch."""
    stored = spark.read.schema(LIVE_SCHEMA).parquet(f"{root.rstrip('/')}/live_positions")
    last = F.max(F.struct("batch_id", "t", *POSITION)).alias("_last")
    return stored.groupBy("name").agg(last).select(
        "name", *[F.col(f"_last.{c}").alias(c) for c in ("t", *POSITION)])
