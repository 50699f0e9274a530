"""Reading corpus tables, and cutting a plan at a durable copy of its rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkflow.session import checkpoint_root


def read_corpus(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the Parquet table ``table`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and go on from that copy.

    A lost executor then costs a re-read, and values that depend on the order
    of evaluation (range bounds, partition numbers) are fixed from here on.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


#: Rows up to which a table of keys and short values is broadcast.
BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it has few rows; leave it to a shuffle join if not.

    The rows are counted, so ``df`` should be cheap to read again.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def text_of(column: str = "text") -> Column:
    """The text column as a string, null read as empty."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def remainder_of_id(column: str, modulus: int) -> Column:
    """A stable pseudo-random remainder per id: crc32 of its decimal text.

    A null id counts as an empty text, so its remainder is 0.
    """
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % modulus
