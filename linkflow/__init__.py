"""linkflow: Spark-native analytics for vehicle-position data.

The package turns simulated vehicle trajectories and the position messages a
producer publishes about them into per-link traffic statistics, in batch and
as checkpointed Structured Streaming jobs, and answers the read queries a
traffic dashboard needs over the stored tables.

Layout
------
``functions``  column expressions: the moving predicate, time buckets, JSON codec
``sources``    table and topic readers, message-folder landing
``operators``  DataFrame -> DataFrame transforms grouped by subject
``streaming``  the streaming consumer, its sinks, publishing and replay
``plans``      named jobs that read a table folder and return a result
"""

__version__ = "0.1.0"
