"""Maintenance of the stored raw table.

The raw sink appends every decoded message with the micro-batch that wrote
it.  A retried batch may have been written twice: the same rows under the
same ``batch_id`` with new ``doc_id`` values and a later ``inserted_at``.
A write is one distinct ``(batch_id, inserted_at)`` pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.changelog import latest_view
from linkflow.operators.stats import step_stats, window_stats


def first_writes(raw: DataFrame) -> DataFrame:
    """Rows of each batch's earliest write; equal rows within a write all stay.

    The earliest write time per batch is a small aggregate joined back on
    ``(batch_id, inserted_at)``; Spark broadcasts it when its measured size
    allows and shuffles both sides otherwise.
    """
    first = raw.groupBy("batch_id").agg(F.min("inserted_at").alias("inserted_at"))
    return raw.join(first, ["batch_id", "inserted_at"], "left_semi")


def repeated_raw_batches(raw: DataFrame) -> DataFrame:
    """Batches written two or more times, with write count, rows and times."""
    writes = raw.groupBy("batch_id", "inserted_at").agg(F.count(F.lit(1)).alias("rows"))
    per_batch = writes.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("writes"),
        F.sum("rows").cast("bigint").alias("rows"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )
    return per_batch.where(F.col("writes") >= 2)


def rebuild_step_stats(raw: DataFrame) -> DataFrame:
    """Timestep statistics recomputed from the raw table's first writes."""
    return step_stats(first_writes(raw).select("t", "link", "v"))


def rebuild_window_stats(raw: DataFrame) -> DataFrame:
    """Window statistics recomputed from the raw table's first writes."""
    return window_stats(first_writes(raw).select("t", "link", "v"))


RAW_COLUMNS = ("doc_id", "batch_id", "inserted_at", "name", "dn", "orig", "dest",
               "t", "link", "x", "s", "v")


def dedupe_raw_positions(raw: DataFrame) -> DataFrame:
    """The raw table without the rows of repeated writes, columns unchanged."""
    return first_writes(raw).select(*RAW_COLUMNS)


def reconcile_stats_with_raw(log: DataFrame, raw: DataFrame) -> DataFrame:
    """Keys whose current stored vcount differs from the raw rows' count.

    The stored side is the changelog's current view; the raw side counts the
    first-write rows per ``(t, link)``.  Both sides are aggregated before the
    null-safe full outer join, so only one row per key is shuffled; a key
    missing on one side counts 0 there.
    """
    stored = latest_view(log).select("t", "link", F.col("vcount").alias("stored_vcount"))
    counted = (
        first_writes(raw).groupBy("t", "link").agg(F.count(F.lit(1)).alias("raw_vcount"))
    )
    s, r = stored.alias("s"), counted.alias("r")
    joined = s.join(
        r, s["t"].eqNullSafe(r["t"]) & s["link"].eqNullSafe(r["link"]), "full_outer"
    )
    has_stored = F.col("s.stored_vcount").isNotNull()
    out = joined.select(
        F.when(has_stored, F.col("s.t")).otherwise(F.col("r.t")).alias("t"),
        F.when(has_stored, F.col("s.link")).otherwise(F.col("r.link")).alias("link"),
        F.coalesce(F.col("s.stored_vcount"), F.lit(0)).cast("bigint").alias("stored_vcount"),
        F.coalesce(F.col("r.raw_vcount"), F.lit(0)).cast("bigint").alias("raw_vcount"),
    )
    return out.where(F.col("stored_vcount") != F.col("raw_vcount"))


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

_FIRST_WRITES_SQL = """
WITH first_write AS (
  SELECT batch_id, min(inserted_at) AS inserted_at FROM raw_positions GROUP BY batch_id),
kept AS (
  SELECT r.* FROM raw_positions r JOIN first_write f
    ON r.batch_id = f.batch_id AND r.inserted_at = f.inserted_at)
"""

REBUILD_STEP_STATS_SQL = _FIRST_WRITES_SQL + """
SELECT t, link, count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM kept
GROUP BY t, link
"""

REBUILD_WINDOW_STATS_SQL = _FIRST_WRITES_SQL + """
SELECT CASE WHEN isfinite(t) THEN CAST(floor(t / 30) * 30 AS BIGINT) END AS window_start, link,
       count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM kept
GROUP BY 1, 2
"""

DEDUPE_RAW_POSITIONS_SQL = _FIRST_WRITES_SQL + """
SELECT doc_id, batch_id, inserted_at, name, dn, orig, dest, t, link, x, s, v FROM kept
"""

REPEATED_RAW_BATCHES_SQL = """
SELECT batch_id, count(DISTINCT inserted_at) AS writes, count(*) AS rows,
       min(inserted_at) AS first_inserted_at, max(inserted_at) AS last_inserted_at
FROM raw_positions
GROUP BY batch_id
HAVING count(DISTINCT inserted_at) >= 2
"""

RECONCILE_STATS_WITH_RAW_SQL = """
WITH stored AS (
  SELECT t, link, vcount FROM (
    SELECT t, link, vcount, row_number() OVER (
      PARTITION BY t, link ORDER BY batch_id DESC, vcount DESC) AS rn
    FROM step_stats_log) WHERE rn = 1),
first_write AS (
  SELECT batch_id, min(inserted_at) AS inserted_at FROM raw_positions GROUP BY batch_id),
raw AS (
  SELECT r.t, r.link, count(*) AS vcount FROM raw_positions r JOIN first_write f
    ON r.batch_id = f.batch_id AND r.inserted_at = f.inserted_at
  GROUP BY r.t, r.link)
SELECT CASE WHEN s.vcount IS NOT NULL THEN s.t ELSE r.t END AS t, CASE WHEN s.vcount IS NOT NULL THEN s.link ELSE r.link END AS link,
       coalesce(s.vcount, 0) AS stored_vcount, coalesce(r.vcount, 0) AS raw_vcount
FROM stored s FULL OUTER JOIN raw r
  ON s.t IS NOT DISTINCT FROM r.t AND s.link IS NOT DISTINCT FROM r.link
WHERE coalesce(s.vcount, 0) <> coalesce(r.vcount, 0)
"""
