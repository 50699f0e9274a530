"""Readers for stored tables and for the position topic."""

from linkflow.sources.tables import TABLES, read_table, table_path
from linkflow.sources.topic import read_topic_stream, topic_writer_options

__all__ = ["TABLES", "read_table", "table_path", "read_topic_stream", "topic_writer_options"]
