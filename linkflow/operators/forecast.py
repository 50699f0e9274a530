"""Next-window speed forecasting per link.

Targets are each link's mean moving speed per 30-second window.  A window's
forecast uses only windows that start before it: the link's previous
window with rows (``lag``) and the mean of all its earlier windows
(``level``).  A linear blend of the two plus an intercept is fitted by least
squares on the training windows; the fit needs nine sums, computed in one
distributed aggregation.  If the blend does worse than repeating the last
window on the training data, the forecast falls back to that.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.columns import time_bucket
from linkflow.operators.positions import moving_positions

# Windows starting before this time (seconds) train the model; later ones are forecast.
TRAIN_END = 2400


def window_features(trajectories: DataFrame) -> DataFrame:
    """Per ``(link, window_start)``: ``vspeed`` and its ``lag`` and ``level`` features."""
    speeds = (
        moving_positions(trajectories.select("t", "link", "v"))
        .select("link", time_bucket("t").alias("window_start"), "v")
        .groupBy("link", "window_start")
        .agg(F.avg("v").alias("vspeed"))
    )
    by_link = Window.partitionBy("link").orderBy("window_start")
    earlier = by_link.rowsBetween(Window.unboundedPreceding, -1)
    return speeds.select(
        "link",
        "window_start",
        "vspeed",
        F.lag("vspeed").over(by_link).alias("lag"),
        F.avg("vspeed").over(earlier).alias("level"),
    )


def _fit(train: DataFrame) -> tuple[np.ndarray, float]:
    """Least-squares weights for ``[lag, level, 1]`` and the training mean."""
    cols = {"lag": F.col("lag"), "level": F.col("level"), "one": F.lit(1.0)}
    names = list(cols)
    sums = [F.sum(cols[a] * cols[b]).alias(f"{a}_{b}") for i, a in enumerate(names)
            for b in names[i:]]
    sums += [F.sum(cols[a] * F.col("vspeed")).alias(f"{a}_y") for a in names]
    sums += [F.avg("vspeed").alias("mean_y"),
             F.sum(F.abs(F.col("vspeed") - F.col("lag"))).alias("persist_err")]
    row = train.where(F.col("lag").isNotNull()).agg(*sums).first()
    if row is None or row["one_one"] is None or row["one_one"] < 3:
        return np.array([1.0, 0.0, 0.0]), float(row["mean_y"] or 0.0) if row else 0.0
    xtx = np.zeros((3, 3))
    for i, a in enumerate(names):
        for j, b in enumerate(names):
            key = f"{a}_{b}" if i <= j else f"{b}_{a}"
            xtx[i, j] = row[key]
    xty = np.array([row[f"{a}_y"] for a in names])
    weights = np.linalg.lstsq(xtx, xty, rcond=None)[0]
    return weights, float(row["mean_y"])


def speed_forecast_next_window(trajectories: DataFrame, train_end: int = TRAIN_END) -> DataFrame:
    """Forecast ``vspeed`` of every window starting at ``train_end`` or later."""
    features = window_features(trajectories).persist()
    train = features.where(F.col("window_start") < train_end)
    weights, mean_y = _fit(train)
    blend = (F.lit(float(weights[0])) * F.col("lag") + F.lit(float(weights[1])) * F.col("level")
             + F.lit(float(weights[2])))
    errors = train.where(F.col("lag").isNotNull()).agg(
        F.avg(F.abs(blend - F.col("vspeed"))).alias("blend"),
        F.avg(F.abs(F.col("lag") - F.col("vspeed"))).alias("persist"),
    ).first()
    if errors["blend"] is not None and errors["blend"] > errors["persist"]:
        blend = F.col("lag")
    predicted = F.when(F.col("lag").isNotNull(), blend).otherwise(F.lit(mean_y))
    return features.where(F.col("window_start") >= train_end).select(
        "link", "window_start", predicted.cast("double").alias("predicted")
    )
