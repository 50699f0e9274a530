"""Per-link traffic measures, rankings and distributions over trajectories.

Every measure aggregates first (partial per partition, then final after one
shuffle on the group key) and joins the small road network only to the
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.columns import LARGEST_TIME, WINDOW_SECONDS, time_bucket
from linkflow.operators.positions import moving_positions
from linkflow.operators.trips import road_rows

# Width of the speed histogram bins, in speed units.
SPEED_BIN = 5

# Relative standard deviation asked of the distinct-vehicle sketch.  It gives
# 4096 registers, and on the small counts of one link and window the sketch
# runs as linear counting with about 1% error.
DISTINCT_RSD = 0.02

# Rank accuracy of the percentile sketch: ranks are off by at most n / 10000.
PERCENTILE_ACCURACY = 10000

# Number of 30-second windows in the simulated hour.
HOUR_WINDOWS = 120


def _moving(trajectories: DataFrame, *cols: str) -> DataFrame:
    return moving_positions(trajectories.select(*cols))


def _window_speeds(trajectories: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Per ``(link, window_start)`` of moving rows: ``vspeed`` and ``vcount``."""
    return (
        _moving(trajectories, "t", "link", "v")
        .select("link", time_bucket("t", width).alias("window_start"), "v")
        .groupBy("link", "window_start")
        .agg(F.avg("v").alias("vspeed"), F.count(F.lit(1)).alias("vcount"))
    )


def stopped_share_per_link(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per road link: rows with a numeric speed, stopped rows and their share."""
    rows = trajectories.select("link", "v").where(F.col("v").isNotNull() & ~F.isnan("v"))
    per_link = rows.groupBy("link").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("v") == 0).cast("bigint").alias("stopped"),
    )
    return road_rows(per_link, road_links).select(
        "link", "records", "stopped", (F.col("stopped") / F.col("records")).alias("stopped_share")
    )


def queue_length_per_step(trajectories: DataFrame) -> DataFrame:
    """Per ``(t, link)``: stopped rows (v exactly 0) and the vehicles they hold."""
    return (
        trajectories.select("t", "link", "v", "dn")
        .where(F.col("v") == 0)
        .groupBy("t", "link")
        .agg(F.count(F.lit(1)).alias("queued"), F.sum("dn").cast("bigint").alias("queued_vehicles"))
    )


def congestion_ratio_per_link(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Mean moving speed over free-flow speed, per road link with moving rows."""
    speeds = _moving(trajectories, "link", "v").groupBy("link").agg(
        F.avg("v").alias("mean_speed")
    )
    network = road_links.select(F.col("link_id").alias("link"), "free_flow_speed")
    return speeds.join(network, "link").select(
        "link",
        "mean_speed",
        "free_flow_speed",
        (F.col("mean_speed") / F.col("free_flow_speed")).alias("speed_ratio"),
    )


def platoon_weighted_counts(trajectories: DataFrame) -> DataFrame:
    """Per link: moving records, platoon-weighted vehicles and distinct names."""
    per_name = _moving(trajectories, "link", "name", "dn", "v").groupBy("link", "name").agg(
        F.count(F.lit(1)).alias("records"), F.sum("dn").alias("vehicles")
    )
    return per_name.groupBy("link").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.sum("vehicles").cast("bigint").alias("vehicles"),
        F.count(F.lit(1)).alias("distinct_names"),
    )


def busiest_links(trajectories: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` links with the most moving records, ranked 1 to k.

    Ties go to the link that sorts first.  The counts are aggregated in a
    distributed way; only the top ``k`` rows reach the final ranking.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    counts = _moving(trajectories, "link", "v").groupBy("link").agg(
        F.count(F.lit(1)).alias("records")
    )
    order = [F.col("records").desc(), F.col("link").asc_nulls_last()]
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def speed_histogram(trajectories: DataFrame, width: float = SPEED_BIN) -> DataFrame:
    """Moving records per link and speed bin ``[bin_start, bin_start + width)``.

    A speed too large for a whole number of bins is its own bin.
    """
    v = F.col("v")
    bin_start = F.when(v / width < LARGEST_TIME, F.floor(v / width) * width).otherwise(v)
    return (
        _moving(trajectories, "link", "v")
        .select("link", bin_start.cast("double").alias("bin_start"))
        .groupBy("link", "bin_start")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def slowest_links_per_window(trajectories: DataFrame, k: int = 3) -> DataFrame:
    """Per 30-second window, the ``k`` links with the lowest mean moving speed.

    Ranking runs on the aggregated rows (one per link and window), so a
    window's group holds at most one row per link.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    order = Window.partitionBy("window_start").orderBy(
        F.col("vspeed").asc(), F.col("link").asc_nulls_last()
    )
    ranked = _window_speeds(trajectories).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select(
        "window_start", "link", "vspeed", "vcount", F.col("rank").cast("int")
    )


def window_speed_change(trajectories: DataFrame) -> DataFrame:
    """Change of each link's mean moving speed from its previous window with rows."""
    order = Window.partitionBy("link").orderBy("window_start")
    speeds = _window_speeds(trajectories)
    return speeds.select(
        "link",
        "window_start",
        "vspeed",
        F.lag("window_start").over(order).alias("prev_window_start"),
        F.lag("vspeed").over(order).alias("prev_vspeed"),
    ).withColumn("change", F.col("vspeed") - F.col("prev_vspeed"))


def window_speed_anomalies(trajectories: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Windows whose mean speed lies over ``threshold`` standard deviations from
    the link's mean of window speeds (population deviation, which must be > 0)."""
    speeds = _window_speeds(trajectories)
    levels = speeds.groupBy("link").agg(
        F.avg("vspeed").alias("m"), F.stddev_pop("vspeed").alias("sd")
    )
    scored = speeds.join(levels, "link")
    return scored.where(
        (F.col("sd") > 0) & (F.abs(F.col("vspeed") - F.col("m")) > threshold * F.col("sd"))
    ).select("link", "window_start", "vspeed", ((F.col("vspeed") - F.col("m")) / F.col("sd")).alias("z"))


def dense_window_grid(trajectories: DataFrame, road_links: DataFrame,
                      windows: int = HOUR_WINDOWS, width: int = WINDOW_SECONDS) -> DataFrame:
    """Window statistics for every road link and every window of the hour.

    The grid is generated from the road network by a sequence explode (no
    cross join), then left-joined with the aggregated moving rows; windows
    with no moving row get vcount 0 and null speeds.
    """
    stats = (
        _moving(trajectories, "t", "link", "v")
        .select(time_bucket("t", width).alias("window_start"), "link", "v")
        .groupBy("window_start", "link")
        .agg(
            F.count(F.lit(1)).alias("vcount"),
            F.avg("v").alias("vspeed"),
            F.min("v").alias("min_speed"),
            F.max("v").alias("max_speed"),
        )
    )
    grid = road_links.select(
        F.explode(
            F.sequence(F.lit(0).cast("bigint"), F.lit((windows - 1) * width).cast("bigint"),
                       F.lit(width).cast("bigint"))
        ).alias("window_start"),
        F.col("link_id").alias("link"),
    )
    return grid.join(stats, ["window_start", "link"], "left").select(
        "window_start",
        "link",
        F.coalesce("vcount", F.lit(0)).cast("bigint").alias("vcount"),
        "vspeed",
        "min_speed",
        "max_speed",
    )


def distinct_vehicles_per_window_approx(trajectories: DataFrame,
                                        rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct moving vehicles per ``(window_start, link)``.

    The group set is exact; the count is a HyperLogLog++ sketch merged from
    per-partition partials, never below 1.
    """
    return (
        _moving(trajectories, "t", "link", "name", "v")
        .select(time_bucket("t").alias("window_start"), "link", "name")
        .groupBy("window_start", "link")
        .agg(F.greatest(F.approx_count_distinct("name", rsd), F.lit(1)).cast("bigint")
             .alias("approx_vehicles"))
    )


def link_speed_percentiles_approx(trajectories: DataFrame,
                                  accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th moving-speed percentiles per link.

    Each percentile is one of the link's observed speeds, from a mergeable
    quantile sketch; ``records`` is the exact moving row count.
    """
    q = F.percentile_approx("v", [0.1, 0.5, 0.9], accuracy)
    return (
        _moving(trajectories, "link", "v")
        .groupBy("link")
        .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"))
        .select("link", "records", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def link_occupancy_per_step(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Per ``(t, link)`` on road links: vehicles present, density and occupancy.

    ``vehicles`` sums platoon sizes of every row on the link (moving or
    stopped); ``density`` is vehicles per lane-metre (length times lanes);
    ``occupancy`` is density over the link's jam density, 1 meaning a full
    jam.  Rows are counted per key first; the small network joins the counts.
    """
    counts = trajectories.select("t", "link", "dn").groupBy("t", "link").agg(
        F.count(F.lit(1)).alias("records"), F.sum("dn").cast("bigint").alias("vehicles")
    )
    network = road_links.select(
        F.col("link_id").alias("link"), "length_m", "lanes", "jam_density"
    )
    density = F.col("vehicles") / (F.col("length_m") * F.col("lanes"))
    return counts.join(network, "link").select(
        "t", "link", "records", "vehicles", density.alias("density"),
        (density / F.col("jam_density")).alias("occupancy"),
    )


def network_speed_per_window(trajectories: DataFrame, width: int = WINDOW_SECONDS) -> DataFrame:
    """Network-wide moving traffic per window: records, vehicles, mean speed, links.

    One point per window of the network's speed-flow relation: moving
    records, platoon-weighted vehicles, the record-weighted mean speed and
    how many links carried moving traffic.  Aggregated per ``(window,
    link)`` first, then per window, so each window is one small group.
    """
    per_link = (
        _moving(trajectories, "t", "link", "dn", "v")
        .select(time_bucket("t", width).alias("window_start"), "link", "dn", "v")
        .groupBy("window_start", "link")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("dn").alias("d"), F.sum("v").alias("vs"))
    )
    return per_link.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("moving_records"),
        F.sum("d").cast("bigint").alias("moving_vehicles"),
        (F.sum("vs") / F.sum("n")).alias("mean_speed"),
        F.count(F.lit(1)).alias("links"),
    )


def signal_group_delay(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Queueing and moving speed per signal group; unsignalised links form the null group.

    Rows with a numeric speed on road links count.  Per group: links with
    such rows, records, stopped records (v exactly 0), their share, and the
    mean speed of the moving records.  Aggregated per link first, so the
    network joins one row per link.
    """
    v = F.col("v")
    moving = (v > 0) & ~F.isnan(v)
    per_link = (
        trajectories.select("link", "v").where(v.isNotNull() & ~F.isnan(v))
        .groupBy("link")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(v == 0).alias("stopped"),
            F.count_if(moving).alias("moving"),
            F.sum(F.when(moving, v)).alias("vsum"),
        )
    )
    network = road_links.select(F.col("link_id").alias("link"), "signal_group")
    per_group = per_link.join(network, "link").groupBy("signal_group").agg(
        F.count(F.lit(1)).alias("links"),
        F.sum("records").cast("bigint").alias("records"),
        F.sum("stopped").cast("bigint").alias("stopped"),
        F.sum("moving").alias("_moving"),
        F.sum("vsum").alias("_vsum"),
    )
    return per_group.select(
        "signal_group",
        "links",
        "records",
        "stopped",
        (F.col("stopped") / F.col("records")).alias("stopped_share"),
        F.when(F.col("_moving") > 0, F.col("_vsum") / F.col("_moving")).alias("mean_moving_speed"),
    )


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

_MOVING = "v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'"

STOPPED_SHARE_PER_LINK_SQL = """
SELECT link, count(*) AS records, count(*) FILTER (WHERE v = 0) AS stopped,
       (count(*) FILTER (WHERE v = 0)) / count(*) AS stopped_share
FROM trajectories
WHERE link IN (SELECT link_id FROM road_links) AND v IS NOT NULL AND lower(CAST(v AS VARCHAR)) <> 'nan'
GROUP BY link
"""

QUEUE_LENGTH_PER_STEP_SQL = """
SELECT t, link, count(*) AS queued, CAST(sum(dn) AS BIGINT) AS queued_vehicles
FROM trajectories WHERE v = 0
GROUP BY t, link
"""

CONGESTION_RATIO_PER_LINK_SQL = f"""
SELECT s.link, s.mean_speed, r.free_flow_speed, s.mean_speed / r.free_flow_speed AS speed_ratio
FROM (SELECT link, avg(v) AS mean_speed FROM trajectories WHERE {_MOVING} GROUP BY link) s
JOIN road_links r ON r.link_id = s.link
"""

PLATOON_WEIGHTED_COUNTS_SQL = f"""
SELECT link, count(*) AS records, CAST(sum(dn) AS BIGINT) AS vehicles,
       count(DISTINCT name) AS distinct_names
FROM trajectories WHERE {_MOVING}
GROUP BY link
"""

BUSIEST_LINKS_SQL = f"""
SELECT link, records, CAST(rank AS INTEGER) AS rank FROM (
  SELECT link, count(*) AS records,
         row_number() OVER (ORDER BY count(*) DESC, link) AS rank
  FROM trajectories WHERE {_MOVING}
  GROUP BY link)
WHERE rank <= 10
"""

SPEED_HISTOGRAM_SQL = f"""
SELECT link, CAST(floor(v / 5) * 5 AS DOUBLE) AS bin_start, count(*) AS records
FROM trajectories WHERE {_MOVING}
GROUP BY 1, 2
"""

_WINDOW_SPEEDS = f"""
WITH w AS (
  SELECT link, CAST(floor(t / 30) * 30 AS BIGINT) AS window_start,
         avg(v) AS vspeed, count(*) AS vcount
  FROM trajectories WHERE {_MOVING}
  GROUP BY 1, 2)
"""

SLOWEST_LINKS_PER_WINDOW_SQL = _WINDOW_SPEEDS + """
SELECT window_start, link, vspeed, vcount, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY vspeed, link) AS rank FROM w)
WHERE rank <= 3
"""

WINDOW_SPEED_CHANGE_SQL = _WINDOW_SPEEDS + """
SELECT link, window_start, vspeed,
       lag(window_start) OVER (PARTITION BY link ORDER BY window_start) AS prev_window_start,
       lag(vspeed) OVER (PARTITION BY link ORDER BY window_start) AS prev_vspeed,
       vspeed - lag(vspeed) OVER (PARTITION BY link ORDER BY window_start) AS change
FROM w
"""

WINDOW_SPEED_ANOMALIES_SQL = _WINDOW_SPEEDS + """
, l AS (SELECT link, avg(vspeed) AS m, stddev_pop(vspeed) AS sd FROM w GROUP BY link)
SELECT w.link, w.window_start, w.vspeed, (w.vspeed - l.m) / l.sd AS z
FROM w JOIN l USING (link)
WHERE l.sd > 0 AND abs(w.vspeed - l.m) > 3 * l.sd
"""

DENSE_WINDOW_GRID_SQL = f"""
WITH s AS (
  SELECT CAST(floor(t / 30) * 30 AS BIGINT) AS window_start, link, count(*) AS vcount,
         avg(v) AS vspeed, min(v) AS min_speed, max(v) AS max_speed
  FROM trajectories WHERE {_MOVING}
  GROUP BY 1, 2),
g AS (
  SELECT CAST(w AS BIGINT) AS window_start, link_id AS link
  FROM road_links, range(0, 3600, 30) AS r(w))
SELECT g.window_start, g.link, coalesce(s.vcount, 0) AS vcount, s.vspeed, s.min_speed, s.max_speed
FROM g LEFT JOIN s ON s.window_start = g.window_start AND s.link = g.link
"""

LINK_OCCUPANCY_PER_STEP_SQL = """
WITH c AS (
  SELECT t, link, count(*) AS records, CAST(sum(dn) AS BIGINT) AS vehicles
  FROM trajectories GROUP BY t, link)
SELECT c.t, c.link, c.records, c.vehicles, c.vehicles / (r.length_m * r.lanes) AS density,
       c.vehicles / (r.length_m * r.lanes) / r.jam_density AS occupancy
FROM c JOIN road_links r ON r.link_id = c.link
"""

NETWORK_SPEED_PER_WINDOW_SQL = f"""
SELECT CAST(floor(t / 30) * 30 AS BIGINT) AS window_start, count(*) AS moving_records,
       CAST(sum(dn) AS BIGINT) AS moving_vehicles, avg(v) AS mean_speed,
       count(DISTINCT link) AS links
FROM trajectories WHERE {_MOVING}
GROUP BY 1
"""

SIGNAL_GROUP_DELAY_SQL = """
WITH r AS (
  SELECT t.link, t.v, n.signal_group
  FROM trajectories t JOIN road_links n ON n.link_id = t.link
  WHERE t.v IS NOT NULL AND lower(CAST(t.v AS VARCHAR)) <> 'nan')
SELECT signal_group, count(DISTINCT link) AS links, count(*) AS records,
       count(*) FILTER (WHERE v = 0) AS stopped,
       (count(*) FILTER (WHERE v = 0)) / count(*) AS stopped_share,
       avg(v) FILTER (WHERE v > 0) AS mean_moving_speed
FROM r GROUP BY signal_group
"""
