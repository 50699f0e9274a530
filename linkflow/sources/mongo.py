"""Optional MongoDB adapter for the stored tables.

The consumer's tables can live in a document store instead of Parquet.
These helpers only build readers and micro-batch writers for the MongoDB
Spark connector; the connector jar must be on the cluster's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.streaming.sinks import BatchWriter


def read_collection(spark: SparkSession, uri: str, database: str, collection: str,
                    schema=None) -> DataFrame:
    """Read a collection with a fixed schema; the storage ``_id`` is dropped."""
    reader = (spark.read.format("mongodb").option("connection.uri", uri)
              .option("database", database).option("collection", collection))
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.load()
    return df.drop("_id") if "_id" in df.columns else df


def collection_writer(uri: str, database: str, collection: str) -> BatchWriter:
    """A micro-batch writer appending each batch, tagged with its batch id.

    The batch id lets readers drop a retried batch's second copy (see the
    raw-table and changelog maintenance jobs).
    """
    from pyspark.sql import functions as F

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.format("mongodb").mode("append")
         .option("connection.uri", uri).option("database", database)
         .option("collection", collection).save())

    return write
