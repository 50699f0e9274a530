"""Predicates, buckets and aggregate expressions over position columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Width of the tumbling window, in simulation seconds.
WINDOW_SECONDS = 30

# Seconds from which a time has no bucket, because no bigint can hold it.
LARGEST_TIME = float(2**63)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(c: str | Column) -> Column:
    """True for a number that is neither NaN nor infinite; null stays null."""
    c = _col(c)
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def is_moving(v: str | Column = "v") -> Column:
    """A record is moving when its speed is a number above zero.

    Spark orders NaN above every number, so ``v > 0`` alone would keep NaN;
    null, zero, negative status values and NaN are all "not moving".  A null
    speed gives null, which filters and conditional counts treat as false;
    the plain comparison lets ``v > 0`` reach the Parquet reader as a pushed
    filter.
    """
    v = _col(v)
    return (v > 0) & ~F.isnan(v)


def time_bucket(t: str | Column = "t", width: int = WINDOW_SECONDS) -> Column:
    """Start of the half-open ``[start, start + width)`` bucket holding ``t``.

    Buckets are aligned to zero, so -1 falls in -width.  Null, NaN and
    infinite times have no bucket and give null, and so do times whose bucket no
    bigint can hold.
    """
    t = _col(t)
    return F.when(F.abs(t) < LARGEST_TIME, (F.floor(t / width).cast("double") * width).try_cast("bigint"))


def speed_measures(v: str | Column = "v", prefix: str = "") -> list[Column]:
    """Record count and mean, least and greatest speed of a group.

    ``vcount`` counts rows, null speeds included; the speed measures skip
    nulls.  A NaN speed makes the mean and maximum NaN, as Spark orders NaN
    above every number.
    """
    v = _col(v)
    return [
        F.count(F.lit(1)).alias(f"{prefix}vcount"),
        F.avg(v).alias(f"{prefix}vspeed"),
        F.min(v).alias(f"{prefix}min_speed"),
        F.max(v).alias(f"{prefix}max_speed"),
    ]


def ordered_asc(*cols: str) -> list[Column]:
    """Ascending sort keys with nulls first; NaN sorts above numbers."""
    return [F.col(c).asc_nulls_first() for c in cols]
