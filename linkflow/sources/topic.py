"""The position topic as a stream: a Kafka subscription or a message folder.

A message folder holds Parquet files with the columns a Kafka source
delivers (``key``, ``value``, ``topic``, ``partition``, ``offset``,
``timestamp``, ``timestampType``).  It is how an archived topic log is
replayed, and how the consumer runs where no broker is reachable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.schema import MESSAGE_SCHEMA

DEFAULT_TOPIC = "vehicle_positions"


def read_topic_stream(spark: SparkSession, *, folder: str | None = None,
                      bootstrap_servers: str | None = None,
                      topic: str = DEFAULT_TOPIC,
                      starting_offsets: str = "latest",
                      max_files_per_trigger: int | None = None,
                      max_offsets_per_trigger: int | None = None,
                      path_glob: str | None = None) -> DataFrame:
    """Open the position topic as a streaming DataFrame of raw messages.

    Exactly one of ``folder`` and ``bootstrap_servers`` must be given.  For
    Kafka, ``starting_offsets`` applies to a fresh checkpoint only ("latest"
    skips earlier messages, "earliest" reads the retained log); a restarted
    query resumes from its checkpoint.  For a folder, every file present or
    arriving later is read once, oldest first.
    """
    if (folder is None) == (bootstrap_servers is None):
        raise ValueError("give exactly one of folder and bootstrap_servers")
    if bootstrap_servers is not None:
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topic)
            .option("startingOffsets", starting_offsets)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        return reader.load()
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if path_glob:
        reader = reader.option("pathGlobFilter", path_glob)
    return reader.parquet(folder)


def topic_writer_options(bootstrap_servers: str, topic: str = DEFAULT_TOPIC) -> dict[str, str]:
    """Options for ``DataFrame.write.format("kafka")`` publishing to ``topic``."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}
