"""Filters, snapshots and per-timestep counts over position rows."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.functions.columns import is_moving
from linkflow.schema import POSITION_FIELDS


def moving_positions(positions: DataFrame) -> DataFrame:
    """Rows of moving vehicles only: speed a number above zero.

    Stopped, queued and finished vehicles are dropped before anything is
    published, so every downstream average describes moving traffic.
    """
    return positions.where(is_moving("v"))


def timestep_snapshot(positions: DataFrame, t: float | None) -> DataFrame:
    """Every row at exactly simulation time ``t``, whatever its speed or link.

    Equality is numeric (100 and 100.0 match).  A null or NaN time selects
    nothing.
    """
    if t is None or (isinstance(t, float) and math.isnan(t)):
        return positions.where(F.lit(False))
    return positions.where(F.col("t") == F.lit(float(t)))


def distinct_timesteps(positions: DataFrame) -> DataFrame:
    """The distinct simulation times, ascending, taken before any speed filter."""
    return positions.select("t").distinct().orderBy(F.col("t").asc_nulls_first())


def moving_count_per_timestep(positions: DataFrame) -> DataFrame:
    """Moving rows per simulation time, with 0 for times when nothing moves.

    Counts records, not vehicles: platoon size is ignored.
    """
    return positions.groupBy("t").agg(
        F.count_if(is_moving("v")).cast("bigint").alias("moving")
    )


def positions_preview(positions: DataFrame, n: int = 5) -> DataFrame:
    """A few unchanged rows, in no promised order."""
    if n < 1:
        raise ValueError(f"preview size must be at least 1, got {n}")
    return positions.select(*POSITION_FIELDS).limit(n)


# Expected-result SQL (DuckDB dialect) over a view named after the input table.

TIMESTEP_SNAPSHOT_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM trajectories
WHERE t = 100
"""

DISTINCT_TIMESTEPS_SQL = """
SELECT DISTINCT t FROM trajectories ORDER BY t
"""

MOVING_COUNT_PER_TIMESTEP_SQL = """
SELECT t, CAST(count(*) FILTER (WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan') AS BIGINT) AS moving
FROM trajectories
GROUP BY t
"""

MOVING_POSITIONS_SQL = """
SELECT name, dn, orig, dest, t, link, x, s, v
FROM trajectories
WHERE v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'
"""
