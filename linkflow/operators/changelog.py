"""Current views, history and checks of stored statistics changelogs.

A changelog holds one row per key per micro-batch that touched the key, each
carrying the key's cumulative values at that batch.  Retried batches may
have been appended twice, and runs that restart simulation time interleave
their keys.  Every function here treats null key values as ordinary values
and compares links exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkflow.schema import MEASURES

STEP_KEYS = ("t", "link")
WINDOW_KEYS = ("window_start", "link")


def _null_safe_on(left: DataFrame, right: DataFrame, keys) -> Column:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else cond & c
    return cond


def latest_view(log: DataFrame, keys=STEP_KEYS) -> DataFrame:
    """One row per key: its latest revision, with that batch as ``last_batch``.

    The latest revision is the row with the highest ``batch_id``, then the
    highest ``vcount``, then the greatest ``vspeed``, ``min_speed`` and
    ``max_speed`` (NaN above numbers, null below).  A struct maximum encodes
    that order, so the reduction is one partial-then-final aggregation.
    """
    best = F.max(F.struct("batch_id", *MEASURES)).alias("_best")
    return log.groupBy(*keys).agg(best).select(
        *keys,
        *[F.col(f"_best.{m}").alias(m) for m in MEASURES],
        F.col("_best.batch_id").alias("last_batch"),
    )


def as_of_batch(log: DataFrame, batch: int, keys=STEP_KEYS) -> DataFrame:
    """The current view as it stood after micro-batch ``batch``."""
    return latest_view(log.where(F.col("batch_id") <= F.lit(batch)), keys)


def dedupe_changelog(log: DataFrame) -> DataFrame:
    """Collapse rows equal in every column; null equals null and NaN equals NaN."""
    return log.distinct()


def compact_changelog(log: DataFrame, keep: int = 300, keys=STEP_KEYS) -> DataFrame:
    """The changelog without copies and without superseded rows of old batches.

    The last ``keep`` batch ids keep every distinct row.  Of the rows before, each
    key keeps its latest, so the view as of any batch from there on stays the
    same, and compacting again changes nothing.
    """
    newest = log.agg(F.max("batch_id")).first()[0]
    old = F.col("batch_id") <= F.lit((newest or 0) - keep)
    latest = latest_view(log.where(old), keys).withColumnRenamed("last_batch", "batch_id")
    return latest.unionByName(log.where(~old).distinct()).select(*log.columns)


def revised_keys(log: DataFrame, keys=STEP_KEYS) -> DataFrame:
    """Keys with two or more distinct revisions (batch ids), and how often.

    ``first_vcount`` and ``last_vcount`` are the greatest vcount among the
    key's rows of its first and of its last batch.
    """
    per_batch = log.groupBy(*keys, "batch_id").agg(F.max("vcount").alias("vcount"))
    rev = per_batch.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("revisions"),
        F.min(F.struct("batch_id", "vcount")).alias("_first"),
        F.max(F.struct("batch_id", "vcount")).alias("_last"),
    )
    return rev.where(F.col("revisions") >= 2).select(
        *keys,
        "revisions",
        F.col("_first.batch_id").alias("first_batch"),
        F.col("_last.batch_id").alias("last_batch"),
        F.col("_first.vcount").alias("first_vcount"),
        F.col("_last.vcount").alias("last_vcount"),
    )


def _goes_back(later: Column, earlier: Column, lower_is_bad: bool) -> Column:
    ok_values = ~F.isnan(later) & ~F.isnan(earlier)
    worse = later < earlier if lower_is_bad else later > earlier
    return F.coalesce(ok_values & worse, F.lit(False))


def _previous_batches(rows: DataFrame, keys, block: int) -> DataFrame:
    """``keys, batch_id, prev_batch``: the next lower batch of the same key.

    The null key gets a row in many batches, so its rows grow with the log.  They
    are therefore compared within blocks of batch ids; the first batch of a
    block takes the last one of the key's block before.
    """
    batches = rows.select(*keys, "batch_id").distinct().withColumn(
        "block", F.floor(F.col("batch_id") / block))
    inside = F.lag("batch_id").over(Window.partitionBy(*keys, "block").orderBy("batch_id"))
    lasts = batches.groupBy(*keys, "block").agg(F.max("batch_id").alias("last"))
    before = F.lag("last").over(Window.partitionBy(*keys).orderBy("block"))
    carried = lasts.withColumn("carried", before).alias("c")
    numbered = batches.withColumn("inside", inside).alias("n")
    same = F.col("n.block") == F.col("c.block")
    for k in keys:
        same = same & F.col(f"n.{k}").eqNullSafe(F.col(f"c.{k}"))
    return numbered.join(carried, same).select(
        *(F.col(f"n.{k}").alias(k) for k in keys), F.col("n.batch_id").alias("batch_id"),
        F.coalesce("inside", "carried").alias("prev_batch"))


def changelog_violations(log: DataFrame, keys=STEP_KEYS, block: int = 1 << 16) -> DataFrame:
    """Rows whose values go backwards against the key's previous revision.

    After removing exact copies, every row is compared with each row of the
    same key's next lower batch.  A pair violates when the later row has a
    lower vcount, a higher min_speed or a lower max_speed; comparisons with
    null or NaN never violate.  ``reason`` names the first failing check.
    The stored table is only read; ``block`` is the range of batch ids that one
    task compares for a key, and doesn't change the result.
    """
    rows = log.distinct()
    links = _previous_batches(rows, keys, block).where(F.col("prev_batch").isNotNull())
    later = rows.alias("l")
    prev_link = links.alias("p")
    with_prev = later.join(
        prev_link,
        _null_safe_on(later, prev_link, keys) & (later["batch_id"] == prev_link["batch_id"]),
    ).select(*[later[k] for k in keys], later["batch_id"], prev_link["prev_batch"],
             *[later[m] for m in MEASURES])
    earlier = rows.select(
        *[F.col(k).alias(f"e_{k}") for k in keys],
        F.col("batch_id").alias("e_batch"),
        *[F.col(m).alias(f"e_{m}") for m in MEASURES],
    )
    cond = None
    for k in keys:
        c = with_prev[k].eqNullSafe(earlier[f"e_{k}"])
        cond = c if cond is None else cond & c
    pairs = with_prev.join(earlier, cond & (with_prev["prev_batch"] == earlier["e_batch"]))
    count_back = F.coalesce(F.col("vcount") < F.col("e_vcount"), F.lit(False))
    min_back = _goes_back(F.col("min_speed"), F.col("e_min_speed"), lower_is_bad=False)
    max_back = _goes_back(F.col("max_speed"), F.col("e_max_speed"), lower_is_bad=True)
    reason = (
        F.when(count_back, F.lit("vcount"))
        .when(min_back, F.lit("min_speed"))
        .when(max_back, F.lit("max_speed"))
    )
    return pairs.where(count_back | min_back | max_back).select(
        *keys,
        "batch_id",
        "prev_batch",
        "vcount",
        F.col("e_vcount").alias("prev_vcount"),
        reason.alias("reason"),
    )


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

LATEST_STEP_STATS_SQL = """
SELECT t, link, vcount, vspeed, min_speed, max_speed, batch_id AS last_batch
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY t, link
    ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST,
             min_speed DESC NULLS LAST, max_speed DESC NULLS LAST) AS rn
  FROM step_stats_log)
WHERE rn = 1
"""

LATEST_WINDOW_STATS_SQL = """
SELECT window_start, link, vcount, vspeed, min_speed, max_speed, batch_id AS last_batch
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY window_start, link
    ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST,
             min_speed DESC NULLS LAST, max_speed DESC NULLS LAST) AS rn
  FROM window_stats_log)
WHERE rn = 1
"""

CHANGELOG_AS_OF_BATCH_SQL = """
SELECT t, link, vcount, vspeed, min_speed, max_speed, batch_id AS last_batch
FROM (
  SELECT *, row_number() OVER (
    PARTITION BY t, link
    ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST,
             min_speed DESC NULLS LAST, max_speed DESC NULLS LAST) AS rn
  FROM step_stats_log
  WHERE batch_id <= 500)
WHERE rn = 1
"""

DEDUPE_CHANGELOG_ROWS_SQL = """
SELECT DISTINCT t, link, vcount, vspeed, min_speed, max_speed, batch_id FROM step_stats_log
"""

REVISED_KEYS_SQL = """
WITH b AS (
  SELECT t, link, batch_id, max(vcount) AS vcount FROM step_stats_log GROUP BY t, link, batch_id),
g AS (
  SELECT t, link, count(*) AS revisions, min(batch_id) AS first_batch, max(batch_id) AS last_batch
  FROM b GROUP BY t, link HAVING count(*) >= 2)
SELECT g.t, g.link, g.revisions, g.first_batch, g.last_batch,
       f.vcount AS first_vcount, l.vcount AS last_vcount
FROM g
JOIN b f ON f.t IS NOT DISTINCT FROM g.t AND f.link IS NOT DISTINCT FROM g.link
        AND f.batch_id = g.first_batch
JOIN b l ON l.t IS NOT DISTINCT FROM g.t AND l.link IS NOT DISTINCT FROM g.link
        AND l.batch_id = g.last_batch
"""

CHANGELOG_VIOLATIONS_SQL = """
WITH d AS (SELECT DISTINCT * FROM step_stats_log),
bt AS (SELECT DISTINCT t, link, batch_id FROM d),
pb AS (
  SELECT t, link, batch_id,
         lag(batch_id) OVER (PARTITION BY t, link ORDER BY batch_id) AS prev_batch
  FROM bt),
pairs AS (
  SELECT c.t, c.link, c.batch_id, pb.prev_batch, c.vcount, e.vcount AS prev_vcount,
         coalesce(c.vcount < e.vcount, false) AS cb,
         coalesce(lower(CAST(c.min_speed AS VARCHAR)) <> 'nan' AND lower(CAST(e.min_speed AS VARCHAR)) <> 'nan'
                  AND c.min_speed > e.min_speed, false) AS mb,
         coalesce(lower(CAST(c.max_speed AS VARCHAR)) <> 'nan' AND lower(CAST(e.max_speed AS VARCHAR)) <> 'nan'
                  AND c.max_speed < e.max_speed, false) AS xb
  FROM d c
  JOIN pb ON c.t IS NOT DISTINCT FROM pb.t AND c.link IS NOT DISTINCT FROM pb.link
         AND c.batch_id = pb.batch_id
  JOIN d e ON e.t IS NOT DISTINCT FROM c.t AND e.link IS NOT DISTINCT FROM c.link
         AND e.batch_id = pb.prev_batch)
SELECT t, link, batch_id, prev_batch, vcount, prev_vcount,
       CASE WHEN cb THEN 'vcount' WHEN mb THEN 'min_speed' ELSE 'max_speed' END AS reason
FROM pairs WHERE cb OR mb OR xb
"""

COMPACT_STEP_CHANGELOG_SQL = """
WITH cut AS (SELECT DISTINCT *, (SELECT max(batch_id) FROM step_stats_log) - 300 AS r FROM step_stats_log)
SELECT t, link, vcount, vspeed, min_speed, max_speed, batch_id FROM (
  SELECT *, row_number() OVER (
    PARTITION BY t, link, batch_id > r
    ORDER BY batch_id DESC, vcount DESC, vspeed DESC NULLS LAST,
             min_speed DESC NULLS LAST, max_speed DESC NULLS LAST) AS place
  FROM cut)
WHERE batch_id > r OR place = 1
"""
