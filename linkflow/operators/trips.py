"""Per-vehicle sequences over trajectories: visits, routes, trips and stops.

``(name, t)`` identifies a trajectory row.  Runs of a vehicle's rows (on one
link, or stopped on one link) are found with one window per vehicle (see
``operators.sequences``); a vehicle has at most one row per simulation step.

A "road link" is a value equal to some ``road_links.link_id``; the status
values ``queued_at_origin`` and ``trip_done`` and any other text are not.
The road network is small and fixed, so joining it is a broadcast whenever
Spark's size estimate allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.columns import is_moving, time_bucket
from linkflow.operators.sequences import run_id

# Length of one simulation step in seconds: a row stands for this much time.
STEP_SECONDS = 5

TRIP_DONE = "trip_done"



def mark_road_rows(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Add ``on_road``: whether the row's link is a road link."""
    ids = road_links.select(F.col("link_id").alias("link"), F.lit(True).alias("on_road"))
    return trajectories.join(ids, "link", "left").withColumn(
        "on_road", F.coalesce("on_road", F.lit(False))
    )


def road_rows(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Only the rows on a road link."""
    ids = road_links.select(F.col("link_id").alias("link"))
    return trajectories.join(ids, "link", "left_semi")


def link_visits(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """One row per visit: a maximal run of a vehicle's rows on one road link.

    Runs are found over all of the vehicle's rows in ``t`` order, so a status
    row or another link ends a run.  Columns: ``name, link, entry_t, rows,
    dn`` (platoon size at entry).
    """
    rows = mark_road_rows(trajectories.select("name", "t", "link", "dn"), road_links)
    runs = run_id(rows, "name", "t", "link", "_run")
    return (
        runs.where("on_road")
        .groupBy("name", "link", "_run")
        .agg(F.min(F.struct("t", "dn")).alias("_entry"), F.count(F.lit(1)).alias("rows"))
        .select("name", "link", F.col("_entry.t").alias("entry_t"), "rows",
                F.col("_entry.dn").alias("dn"))
    )


def link_dwell_times(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Visits per road link with mean and longest stay in seconds."""
    seconds = F.col("rows") * STEP_SECONDS
    return link_visits(trajectories, road_links).groupBy("link").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(seconds).cast("double").alias("mean_seconds"),
        F.max(seconds).cast("double").alias("max_seconds"),
    )


def link_inflow_per_window(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Visits entering each road link per 30-second window, and their vehicles."""
    visits = link_visits(trajectories, road_links)
    return (
        visits.select("link", time_bucket("entry_t").alias("window_start"), "dn")
        .groupBy("link", "window_start")
        .agg(F.count(F.lit(1)).alias("entries"), F.sum("dn").cast("bigint").alias("vehicles"))
    )


def link_entries(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Each vehicle's road rows in ``t`` order with runs of one link collapsed.

    Status rows are dropped first, so a vehicle that waits between two rows
    on the same link stays one entry.  Columns ``name, link, entry_t,
    from_link``: one row per entry into a link, with the link the vehicle
    came from (null for its first).
    """
    road = road_rows(trajectories.select("name", "t", "link"), road_links)
    before = F.lag("link").over(Window.partitionBy("name").orderBy("t"))
    return (
        road.withColumn("from_link", before)
        .where(F.col("from_link").isNull() | (F.col("from_link") != F.col("link")))
        .select("name", "link", F.col("t").alias("entry_t"), "from_link")
    )


def turning_movements(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """How often vehicles move from each road link directly onto the next."""
    moves = link_entries(trajectories, road_links).where("from_link is not null").select(
        "name", "from_link", F.col("link").alias("to_link"))
    per_vehicle = moves.groupBy("from_link", "to_link", "name").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_vehicle.groupBy("from_link", "to_link").agg(
        F.sum("n").cast("bigint").alias("movements"), F.count(F.lit(1)).alias("vehicles")
    )


def trip_ends(trajectories: DataFrame) -> DataFrame:
    """Per vehicle, ``orig`` and ``dest`` of its earliest row."""
    first = trajectories.groupBy("name").agg(F.min(F.struct("t", "orig", "dest")).alias("_f"))
    return first.select("name", F.col("_f.orig").alias("orig"), F.col("_f.dest").alias("dest"))


def route_choice_shares(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Vehicles per origin-destination pair and link sequence, with shares.

    A route is the vehicle's collapsed road links joined by ``>``: one value
    per vehicle, gathered from its link entries only (one row per link it
    entered), never from its raw rows.
    """
    entries = link_entries(trajectories, road_links)
    routes = entries.groupBy("name").agg(
        F.array_join(
            F.transform(F.sort_array(F.collect_list(F.struct("entry_t", "link"))),
                        lambda e: e["link"]),
            ">",
        ).alias("route")
    )
    per_route = (
        routes.join(trip_ends(trajectories), "name")
        .groupBy("orig", "dest", "route")
        .agg(F.count(F.lit(1)).alias("vehicles"))
    )
    totals = per_route.groupBy("orig", "dest").agg(F.sum("vehicles").alias("_total"))
    return per_route.join(totals, ["orig", "dest"]).select(
        "orig", "dest", "route", "vehicles", (F.col("vehicles") / F.col("_total")).alias("share")
    )


def od_travel_times(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Completed trips per origin-destination pair with mean and longest time.

    A completed trip has a ``trip_done`` row and a road-link row; its time is
    the ``trip_done`` time minus its first road-link time.  ``orig`` and
    ``dest`` come from the ``trip_done`` row.
    """
    marked = mark_road_rows(trajectories.select("name", "t", "link", "orig", "dest"), road_links)
    done = F.col("link") == F.lit(TRIP_DONE)
    per_vehicle = marked.groupBy("name").agg(
        F.min(F.when(done, F.struct("t", "orig", "dest"))).alias("_done"),
        F.min(F.when(F.col("on_road"), F.col("t"))).alias("_start"),
    ).where(F.col("_done").isNotNull() & F.col("_start").isNotNull())
    trips = per_vehicle.select(
        F.col("_done.orig").alias("orig"),
        F.col("_done.dest").alias("dest"),
        (F.col("_done.t") - F.col("_start")).alias("travel_time"),
    )
    return trips.groupBy("orig", "dest").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("travel_time").alias("mean_travel_time"),
        F.max("travel_time").alias("max_travel_time"),
    )


def od_demand_per_window(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Vehicles departing per origin-destination pair and 30-second window.

    A vehicle departs at its first road-link row, whose ``orig``, ``dest``
    and ``dn`` it carries.
    """
    road = road_rows(trajectories.select("name", "t", "link", "orig", "dest", "dn"), road_links)
    departures = road.groupBy("name").agg(F.min(F.struct("t", "orig", "dest", "dn")).alias("_d"))
    return (
        departures.select(
            F.col("_d.orig").alias("orig"),
            F.col("_d.dest").alias("dest"),
            time_bucket(F.col("_d.t")).alias("window_start"),
            F.col("_d.dn").alias("dn"),
        )
        .groupBy("orig", "dest", "window_start")
        .agg(
            F.count(F.lit(1)).alias("departures"),
            F.sum("dn").cast("bigint").alias("platoon_vehicles"),
        )
    )


def stop_episodes(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """Maximal runs of stopped rows (``v`` exactly 0) of a vehicle on one road link.

    Any other row (moving, another link, a status row) ends an episode.
    Summarised per link: episodes, mean and longest duration, and vehicles.
    """
    rows = mark_road_rows(trajectories.select("name", "t", "link", "v"), road_links)
    stopped = F.col("on_road") & F.coalesce(F.col("v") == 0, F.lit(False))
    flagged = rows.withColumn("_stop", stopped).withColumn(
        "_state", F.when(F.col("_stop"), F.col("link"))
    )
    runs = run_id(flagged, "name", "t", "_state", "_run")
    episodes = (
        runs.where("_stop")
        .groupBy("name", "link", "_run")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    seconds = F.col("rows") * STEP_SECONDS
    per_vehicle = episodes.groupBy("link", "name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(seconds).alias("total"), F.max(seconds).alias("longest")
    )
    return per_vehicle.groupBy("link").agg(
        F.sum("n").cast("bigint").alias("episodes"),
        (F.sum("total") / F.sum("n")).cast("double").alias("mean_seconds"),
        F.max("longest").cast("double").alias("max_seconds"),
        F.count(F.lit(1)).alias("vehicles"),
    )


def vehicle_trip_summary(trajectories: DataFrame, road_links: DataFrame) -> DataFrame:
    """One row per vehicle: trip ends, road time span, links used, speed, arrival.

    One shuffle by vehicle: the distinct links are a per-vehicle set, whose
    size is bounded by the links one vehicle visits.
    """
    marked = mark_road_rows(
        trajectories.select("name", "t", "link", "orig", "dest", "v"), road_links
    )
    road_t = F.when(F.col("on_road"), F.col("t"))
    moving = is_moving("v")
    summary = marked.groupBy("name").agg(
        F.min(F.struct("t", "orig", "dest")).alias("_first"),
        F.min(road_t).alias("first_t"),
        F.max(road_t).alias("last_t"),
        F.size(F.collect_set(F.when(F.col("on_road"), F.col("link")))).cast("bigint")
        .alias("links"),
        F.count_if(moving).cast("bigint").alias("moving_records"),
        F.avg(F.when(moving, F.col("v"))).alias("mean_speed"),
        F.max(F.col("link") == F.lit(TRIP_DONE)).alias("arrived"),
    )
    return summary.select(
        "name",
        F.col("_first.orig").alias("orig"),
        F.col("_first.dest").alias("dest"),
        "first_t",
        "last_t",
        "links",
        "moving_records",
        "mean_speed",
        "arrived",
    )


# Expected-result SQL (DuckDB dialect) over views named after the input tables.

_ROAD = "link IN (SELECT link_id FROM road_links)"
_MOVING = "v > 0 AND lower(CAST(v AS VARCHAR)) <> 'nan'"

_VISITS = f"""
WITH r AS (
  SELECT name, t, link, dn, {_ROAD} AS on_road,
         CASE WHEN lag(link) OVER (PARTITION BY name ORDER BY t) = link THEN 0 ELSE 1 END AS new_run
  FROM trajectories),
runs AS (
  SELECT *, sum(new_run) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS run
  FROM r),
visits AS (
  SELECT name, run, any_value(link) AS link, min(t) AS entry_t, count(*) AS rows,
         arg_min(dn, t) AS dn
  FROM runs WHERE on_road GROUP BY name, run)
"""

LINK_DWELL_TIMES_SQL = _VISITS + """
SELECT link, count(*) AS visits, CAST(avg(rows * 5) AS DOUBLE) AS mean_seconds,
       CAST(max(rows * 5) AS DOUBLE) AS max_seconds
FROM visits GROUP BY link
"""

LINK_INFLOW_PER_WINDOW_SQL = _VISITS + """
SELECT link, CAST(floor(entry_t / 30) * 30 AS BIGINT) AS window_start, count(*) AS entries,
       CAST(sum(dn) AS BIGINT) AS vehicles
FROM visits GROUP BY 1, 2
"""

_ENTRIES = f"""
WITH road AS (SELECT name, t, link FROM trajectories WHERE {_ROAD}),
e AS (SELECT *, lag(link) OVER (PARTITION BY name ORDER BY t) AS prev FROM road),
entries AS (SELECT name, t, link FROM e WHERE prev IS NULL OR prev <> link)
"""

TURNING_MOVEMENTS_SQL = _ENTRIES + """
, moves AS (
  SELECT name, lag(link) OVER (PARTITION BY name ORDER BY t) AS from_link, link AS to_link
  FROM entries)
SELECT from_link, to_link, count(*) AS movements, count(DISTINCT name) AS vehicles
FROM moves WHERE from_link IS NOT NULL GROUP BY 1, 2
"""

ROUTE_CHOICE_SHARES_SQL = _ENTRIES + """
, routes AS (SELECT name, string_agg(link, '>' ORDER BY t) AS route FROM entries GROUP BY name),
ends AS (SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest
         FROM trajectories GROUP BY name),
per AS (SELECT orig, dest, route, count(*) AS vehicles
        FROM routes JOIN ends USING (name) GROUP BY 1, 2, 3)
SELECT orig, dest, route, vehicles,
       vehicles / sum(vehicles) OVER (PARTITION BY orig, dest) AS share
FROM per
"""

OD_TRAVEL_TIMES_SQL = f"""
WITH done AS (
  SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest, min(t) AS done_t
  FROM trajectories WHERE link = 'trip_done' GROUP BY name),
start AS (
  SELECT name, min(t) AS start_t FROM trajectories WHERE {_ROAD} GROUP BY name)
SELECT orig, dest, count(*) AS trips, avg(done_t - start_t) AS mean_travel_time,
       max(done_t - start_t) AS max_travel_time
FROM done JOIN start USING (name) GROUP BY 1, 2
"""

OD_DEMAND_PER_WINDOW_SQL = f"""
WITH dep AS (
  SELECT name, min(t) AS t, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
         arg_min(dn, t) AS dn
  FROM trajectories WHERE {_ROAD} GROUP BY name)
SELECT orig, dest, CAST(floor(t / 30) * 30 AS BIGINT) AS window_start, count(*) AS departures,
       CAST(sum(dn) AS BIGINT) AS platoon_vehicles
FROM dep GROUP BY 1, 2, 3
"""

STOP_EPISODES_SQL = f"""
WITH r AS (
  SELECT name, t, link, coalesce({_ROAD} AND v = 0, false) AS stop FROM trajectories),
s AS (
  SELECT *, CASE WHEN stop THEN link END AS state,
         lag(CASE WHEN stop THEN link END) OVER (PARTITION BY name ORDER BY t) AS prev_state
  FROM r),
n AS (
  SELECT *, CASE WHEN stop AND (prev_state IS NULL OR prev_state <> state) THEN 1 ELSE 0 END
         AS new_ep
  FROM s),
e AS (SELECT *, sum(new_ep) OVER (PARTITION BY name ORDER BY t ROWS UNBOUNDED PRECEDING) AS ep
      FROM n),
eps AS (SELECT name, ep, any_value(link) AS link, count(*) AS rows
        FROM e WHERE stop GROUP BY name, ep)
SELECT link, count(*) AS episodes, CAST(avg(rows * 5) AS DOUBLE) AS mean_seconds,
       CAST(max(rows * 5) AS DOUBLE) AS max_seconds, count(DISTINCT name) AS vehicles
FROM eps GROUP BY link
"""

VEHICLE_TRIP_SUMMARY_SQL = f"""
WITH m AS (
  SELECT *, {_ROAD} AS on_road, {_MOVING} AS moving FROM trajectories)
SELECT name, arg_min(orig, t) AS orig, arg_min(dest, t) AS dest,
       min(t) FILTER (WHERE on_road) AS first_t, max(t) FILTER (WHERE on_road) AS last_t,
       count(DISTINCT link) FILTER (WHERE on_road) AS links,
       count(*) FILTER (WHERE moving) AS moving_records,
       avg(v) FILTER (WHERE moving) AS mean_speed,
       bool_or(link = 'trip_done') AS arrived
FROM m GROUP BY name
"""
