"""Position of each row within its key, and runs of equal values.

One window per key does it: a vehicle has at most one row per simulation step,
720 in all, so no key is too large for a task, and several results over the same
window share one shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_number(rows: DataFrame, keys: Sequence[str], order: str,
                    out: str = "seq") -> DataFrame:
    """Add ``out``: the 1-based position of each row among its key's rows by ``order``.

    ``order`` must be unique within a key.  Null key values form their own group.
    """
    within = Window.partitionBy(*keys).orderBy(order)
    return rows.withColumn(out, F.row_number().over(within).cast("bigint"))


def run_id(rows: DataFrame, key: str, order: str, value: str, out: str = "run") -> DataFrame:
    """Add ``out``, numbering the maximal runs of equal ``value`` within ``key`` by ``order``.

    A run begins at the key's first row and wherever the value differs from the
    row before; null equals null.
    """
    within = Window.partitionBy(key).orderBy(order)
    begins = (F.row_number().over(within) == 1) | ~F.col(value).eqNullSafe(F.lag(value).over(within))
    return rows.withColumn("_begins", begins.cast("int")).withColumn(
        out, F.sum("_begins").over(within)).drop("_begins")
