"""Speed statistics per timestep, per tumbling window and per link.

One measure set (record count, mean, least and greatest speed) at three
grains.  The same functions serve batch DataFrames and streaming ones; the
aggregation is partial per partition and final after one shuffle on the
group key, so a busy link is pre-aggregated before it is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.columns import WINDOW_SECONDS, speed_measures, time_bucket
from linkflow.operators.positions import moving_positions


def step_stats(positions: DataFrame) -> DataFrame:
    """Per ``(t, link)``: vcount, vspeed, min_speed, max_speed.

    Null keys form their own groups; link is compared exactly.
    """
    return positions.groupBy("t", "link").agg(*speed_measures("v"))


def with_window_start(positions: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Add ``window_start``, the zero-aligned bucket of ``t``."""
    return positions.withColumn("window_start", time_bucket("t", width))


def window_stats(positions: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Per ``(window_start, link)`` over raw rows; means are not means of means."""
    return (
        positions.select(time_bucket("t", width).alias("window_start"), "link", "v")
        .groupBy("window_start", "link")
        .agg(*speed_measures("v"))
    )


def link_summary(positions: DataFrame) -> DataFrame:
    """Per-link totals over all rows, fastest link first.

    Columns ``link, average_speed, min_speed, max_speed, vehicle_records``.
    Order: average speed descending with NaN first and null last, then link
    ascending with null last.
    """
    summary = positions.groupBy("link").agg(
        F.avg("v").alias("average_speed"),
        F.min("v").alias("min_speed"),
        F.max("v").alias("max_speed"),
        F.count(F.lit(1)).alias("vehicle_records"),
    )
    return summary.orderBy(
        F.col("average_speed").desc_nulls_last(), F.col("link").asc_nulls_last()
    )


def moving_step_stats(trajectories: DataFrame) -> DataFrame:
    """Timestep statistics of moving rows."""
    return step_stats(moving_positions(trajectories.select("t", "link", "v")))


def moving_window_stats(trajectories: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Window statistics of moving rows."""
    return window_stats(moving_positions(trajectories.select("t", "link", "v")), width)


def moving_link_summary(trajectories: DataFrame) -> DataFrame:
    """Per-link summary of moving rows, fastest first."""
    return link_summary(moving_positions(trajectories.select("link", "v")))


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

MOVING_STEP_STATS_SQL = """
SELECT t, link, count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM trajectories
WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'
GROUP BY t, link
"""

MOVING_WINDOW_STATS_SQL = """
SELECT CAST(floor(t / 30) * 30 AS BIGINT) AS window_start, link,
       count(*) AS vcount, avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
FROM trajectories
WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'
GROUP BY 1, 2
"""

MOVING_LINK_SUMMARY_SQL = """
SELECT link, avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed,
       count(*) AS vehicle_records
FROM trajectories
WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'
GROUP BY link
ORDER BY average_speed DESC, link
"""

LINK_SPEED_SUMMARY_SQL = """
SELECT link, avg(v) AS average_speed, min(v) AS min_speed, max(v) AS max_speed,
       count(*) AS vehicle_records
FROM raw_positions
GROUP BY link
ORDER BY average_speed DESC NULLS LAST, link NULLS LAST
"""


def compare_runs(run_a: DataFrame, run_b: DataFrame) -> DataFrame:
    """Mean moving speeds of two runs per link, and how far their difference is from chance.

    ``t_value`` is Welch's statistic: the change of the mean in units of its
    standard error.  It is null where a run has fewer than two moving records on
    the link, or where no speed varies.
    """
    runs = moving_positions(run_a.select("link", "v")).withColumn("run", F.lit("a")).unionByName(
        moving_positions(run_b.select("link", "v")).withColumn("run", F.lit("b")))
    of = {run: F.when(F.col("run") == run, F.col("v")) for run in "ab"}
    per_link = runs.groupBy("link").agg(*(
        measure(of[run]).alias(f"{name}_{run}")
        for name, measure in (("records", F.count), ("mean", F.avg), ("var", F.var_samp))
        for run in "ab"))
    error = F.sqrt(F.col("var_a") / F.col("records_a") + F.col("var_b") / F.col("records_b"))
    change = F.col("mean_b") - F.col("mean_a")
    measured = (F.col("records_a") > 1) & (F.col("records_b") > 1) & (error > 0)
    return per_link.select(
        "link", "records_a", "records_b", "mean_a", "mean_b", change.alias("change"),
        F.when(measured, change / error).alias("t_value"))


# Expected result of ``compare_runs`` for ``trajectories`` and the first write of
# each batch of ``raw_positions`` (DuckDB dialect).
COMPARE_RUN_SPEEDS_SQL = """
WITH b AS (SELECT * FROM raw_positions QUALIFY inserted_at = min(inserted_at) OVER (PARTITION BY batch_id)),
a_stats AS (
  SELECT link, count(*) AS n, avg(v) AS m, var_samp(v) AS s FROM trajectories
  WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan' GROUP BY link),
b_stats AS (
  SELECT link, count(*) AS n, avg(v) AS m, var_samp(v) AS s FROM b
  WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan' GROUP BY link)
SELECT coalesce(a.link, b.link) AS link, coalesce(a.n, 0) AS records_a, coalesce(b.n, 0) AS records_b,
       a.m AS mean_a, b.m AS mean_b, b.m - a.m AS change,
       CASE WHEN a.n > 1 AND b.n > 1 AND a.s / a.n + b.s / b.n > 0
            THEN (b.m - a.m) / sqrt(a.s / a.n + b.s / b.n) END AS t_value
FROM a_stats a FULL JOIN b_stats b ON a.link IS NOT DISTINCT FROM b.link
"""
