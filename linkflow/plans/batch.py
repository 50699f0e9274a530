"""Batch jobs over the stored tables.

Jobs over ``trajectories`` analyse the simulator's output; jobs over
``position_messages`` check the topic log; jobs over ``raw_positions``,
``step_stats_log`` and ``window_stats_log`` serve and maintain what the
streaming consumer stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkflow.operators import (
    changelog,
    forecast,
    jams,
    positions,
    profiles,
    raw,
    reads,
    routing,
    stats,
    topic_checks,
    traffic,
    trips,
)
from linkflow.schema import RAW_SCHEMA, STEP_LOG_SCHEMA, STEP_STATS_SCHEMA, WINDOW_STATS_SCHEMA
from linkflow.session import new_run_dir
from linkflow.sources.tables import for_link_lookups, read_table, replace_table, table_path


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


# --- trajectories: filters, snapshots and statistics ---------------------------

def moving_positions(spark, data_dir):
    """Trajectory rows of moving vehicles: what the producer publishes."""
    return positions.moving_positions(_t(spark, data_dir, "trajectories"))


def compare_run_speeds(spark, data_dir):
    """Speeds per link of the simulated run against those of the streamed run."""
    streamed = raw.dedupe_raw_positions(_t(spark, data_dir, "raw_positions"))
    return stats.compare_runs(_t(spark, data_dir, "trajectories"), streamed)


def traffic_jams(spark, data_dir, ratio: float = 0.5):
    """Connected groups of links and windows slower than ``ratio`` of free flow."""
    return jams.traffic_jams(_t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links"), ratio)


def timestep_snapshot(spark, data_dir, t: float = 100.0):
    """All trajectory rows at simulation time ``t``."""
    return positions.timestep_snapshot(_t(spark, data_dir, "trajectories"), t)


def distinct_timesteps(spark, data_dir):
    """Distinct simulation times, ascending, before any speed filter."""
    return positions.distinct_timesteps(_t(spark, data_dir, "trajectories"))


def moving_count_per_timestep(spark, data_dir):
    """Moving rows per simulation time, zero included."""
    return positions.moving_count_per_timestep(_t(spark, data_dir, "trajectories"))


def positions_preview(spark, data_dir, n: int = 5):
    """A few unchanged trajectory rows."""
    return positions.positions_preview(_t(spark, data_dir, "trajectories"), n)


def moving_step_stats(spark, data_dir):
    """Speed statistics of moving rows per timestep and link."""
    return stats.moving_step_stats(_t(spark, data_dir, "trajectories"))


def moving_window_stats(spark, data_dir):
    """Speed statistics of moving rows per 30-second window and link."""
    return stats.moving_window_stats(_t(spark, data_dir, "trajectories"))


def moving_link_summary(spark, data_dir):
    """Per-link speed summary of moving rows, fastest first."""
    return stats.moving_link_summary(_t(spark, data_dir, "trajectories"))


def dense_window_grid(spark, data_dir):
    """Window statistics for every road link and window, zero where nothing moved."""
    return traffic.dense_window_grid(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


# --- trajectories: traffic measures --------------------------------------------

def stopped_share_per_link(spark, data_dir):
    """Share of stopped records per road link."""
    return traffic.stopped_share_per_link(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def queue_length_per_step(spark, data_dir):
    """Stopped records and vehicles per timestep and link."""
    return traffic.queue_length_per_step(_t(spark, data_dir, "trajectories"))


def congestion_ratio_per_link(spark, data_dir):
    """Mean moving speed over free-flow speed per road link."""
    return traffic.congestion_ratio_per_link(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def platoon_weighted_counts(spark, data_dir):
    """Moving records, platoon-weighted vehicles and distinct vehicles per link."""
    return traffic.platoon_weighted_counts(_t(spark, data_dir, "trajectories"))


def busiest_links(spark, data_dir, k: int = 10):
    """The k links with the most moving records."""
    return traffic.busiest_links(_t(spark, data_dir, "trajectories"), k)


def speed_histogram(spark, data_dir):
    """Moving records per link and 5-unit speed bin."""
    return traffic.speed_histogram(_t(spark, data_dir, "trajectories"))


def slowest_links_per_window(spark, data_dir, k: int = 3):
    """The k slowest links of each 30-second window."""
    return traffic.slowest_links_per_window(_t(spark, data_dir, "trajectories"), k)


def window_speed_change(spark, data_dir):
    """Window-to-window change of each link's mean moving speed."""
    return traffic.window_speed_change(_t(spark, data_dir, "trajectories"))


def window_speed_anomalies(spark, data_dir):
    """Windows far from their link's usual speed."""
    return traffic.window_speed_anomalies(_t(spark, data_dir, "trajectories"))


def link_occupancy_per_step(spark, data_dir):
    """Vehicles, density and share of jam density per timestep and road link."""
    return traffic.link_occupancy_per_step(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def signal_group_delay(spark, data_dir):
    """Stopped share and moving speed per signal group (null: unsignalised links)."""
    return traffic.signal_group_delay(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def network_speed_per_window(spark, data_dir):
    """Network-wide moving records, vehicles, mean speed and busy links per window."""
    return traffic.network_speed_per_window(_t(spark, data_dir, "trajectories"))


def distinct_vehicles_per_window_approx(spark, data_dir):
    """Approximate distinct moving vehicles per window and link."""
    return traffic.distinct_vehicles_per_window_approx(_t(spark, data_dir, "trajectories"))


def link_speed_percentiles_approx(spark, data_dir):
    """Approximate moving-speed percentiles per link."""
    return traffic.link_speed_percentiles_approx(_t(spark, data_dir, "trajectories"))


def fastest_route_times(spark, data_dir, source: str = routing.DEFAULT_SOURCE):
    """Least travel time from ``source`` to every reachable node."""
    return routing.fastest_route_times(
        _t(spark, data_dir, "road_links"), _t(spark, data_dir, "trajectories"), source
    )


def speed_forecast_next_window(spark, data_dir):
    """Forecast each link's next-window mean moving speed."""
    return forecast.speed_forecast_next_window(_t(spark, data_dir, "trajectories"))


# --- trajectories: per-vehicle sequences ----------------------------------------

def vehicle_trip_summary(spark, data_dir):
    """One summary row per vehicle."""
    return trips.vehicle_trip_summary(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def od_travel_times(spark, data_dir):
    """Completed trips and travel times per origin-destination pair."""
    return trips.od_travel_times(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def link_dwell_times(spark, data_dir):
    """Visits and stay lengths per road link."""
    return trips.link_dwell_times(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def turning_movements(spark, data_dir):
    """Movements from each road link onto the next."""
    return trips.turning_movements(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def route_choice_shares(spark, data_dir):
    """Route shares per origin-destination pair."""
    return trips.route_choice_shares(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def od_demand_per_window(spark, data_dir):
    """Departures per origin-destination pair and window."""
    return trips.od_demand_per_window(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def stop_episodes(spark, data_dir):
    """Stop episodes per road link."""
    return trips.stop_episodes(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


def link_inflow_per_window(spark, data_dir):
    """Vehicles entering each road link per window."""
    return trips.link_inflow_per_window(
        _t(spark, data_dir, "trajectories"), _t(spark, data_dir, "road_links")
    )


# --- stored tables: reads --------------------------------------------------------

def stats_page(spark, data_dir, limit: int = reads.DEFAULT_LIMIT):
    """A page of the stored timestep changelog."""
    return reads.stats_page(_t(spark, data_dir, "step_stats_log"), limit)


def link_stats_lookup(spark, data_dir, link: str = "H1H2", limit: int = reads.DEFAULT_LIMIT):
    """A page of one link's stored timestep statistics; no match is an error."""
    return reads.link_stats_lookup(_t(spark, data_dir, "step_stats_log"), link, limit)


def link_stats_lookup_missing(spark, data_dir,
                              links: tuple[str, ...] = ("Z9Z9", "h1h2", " H1H2 ", "", "H1H2")):
    """Which of ``links`` the timestep log doesn't hold, as exact lookups report it."""
    return reads.missing_links(_t(spark, data_dir, "step_stats_log"), links)


def window_stats_page(spark, data_dir, link: str | None = None,
                      limit: int = reads.DEFAULT_LIMIT):
    """A page of the stored window changelog, optionally of one link."""
    return reads.window_stats_page(_t(spark, data_dir, "window_stats_log"), link, limit)


def window_stats_page_for_link(spark, data_dir, link: str = "H1H2",
                               limit: int = reads.DEFAULT_LIMIT):
    """A page of the stored window changelog of one link; unknown links give no rows."""
    return reads.window_stats_page(_t(spark, data_dir, "window_stats_log"), link, limit)


def stats_page_current(spark, data_dir, limit: int = reads.DEFAULT_LIMIT):
    """A page of the timestep changelog's current view."""
    return reads.stats_page_current(_t(spark, data_dir, "step_stats_log"), limit)


def link_speed_summary(spark, data_dir):
    """Per-link summary over every stored raw row, fastest first."""
    return stats.link_summary(_t(spark, data_dir, "raw_positions").select("link", "v"))


# --- stored tables: changelog maintenance ---------------------------------------

def latest_step_stats(spark, data_dir):
    """Current view of the timestep changelog."""
    return changelog.latest_view(_t(spark, data_dir, "step_stats_log"), changelog.STEP_KEYS)


def latest_window_stats(spark, data_dir):
    """Current view of the window changelog."""
    return changelog.latest_view(_t(spark, data_dir, "window_stats_log"), changelog.WINDOW_KEYS)


def changelog_as_of_batch(spark, data_dir, batch: int = 500):
    """Timestep statistics as they stood after ``batch``."""
    return changelog.as_of_batch(_t(spark, data_dir, "step_stats_log"), batch)


def dedupe_changelog_rows(spark, data_dir):
    """The timestep changelog without retried copies."""
    return changelog.dedupe_changelog(_t(spark, data_dir, "step_stats_log"))


def revised_keys(spark, data_dir):
    """Timestep keys with several revisions."""
    return changelog.revised_keys(_t(spark, data_dir, "step_stats_log"))


def changelog_violations(spark, data_dir):
    """Changelog rows whose values go backwards."""
    return changelog.changelog_violations(_t(spark, data_dir, "step_stats_log"))


def reconcile_stats_with_raw(spark, data_dir):
    """Keys whose stored count differs from the raw table's."""
    return raw.reconcile_stats_with_raw(
        _t(spark, data_dir, "step_stats_log"), _t(spark, data_dir, "raw_positions")
    )


# --- stored tables: raw table maintenance ---------------------------------------

def repeated_raw_batches(spark, data_dir):
    """Micro-batches the raw table holds more than once."""
    return raw.repeated_raw_batches(_t(spark, data_dir, "raw_positions"))


def _stored(spark, rows: DataFrame, job: str, target: str | None, schema) -> DataFrame:
    """Replace the table at ``target`` (by default one in a fresh run folder) by ``rows``."""
    target = target or f"{new_run_dir(spark, job)}/table"
    replace_table(rows, target)
    return spark.read.schema(schema).parquet(target)


def dedupe_raw_positions(spark, data_dir, target: str | None = None):
    """Store the raw table without repeated writes at ``target``; returns the cleaned table."""
    cleaned = raw.dedupe_raw_positions(_t(spark, data_dir, "raw_positions"))
    return _stored(spark, cleaned, "raw-dedupe", target, RAW_SCHEMA)


def rebuild_step_stats_from_raw(spark, data_dir, target: str | None = None):
    """Rebuild the timestep statistics from the raw table and store them at ``target``."""
    rebuilt = raw.rebuild_step_stats(_t(spark, data_dir, "raw_positions"))
    return _stored(spark, rebuilt, "rebuild-stats", target, STEP_STATS_SCHEMA)


def rebuild_window_stats_from_raw(spark, data_dir, target: str | None = None):
    """Rebuild the window statistics from the raw table and store them at ``target``."""
    rebuilt = raw.rebuild_window_stats(_t(spark, data_dir, "raw_positions"))
    return _stored(spark, rebuilt, "rebuild-window-stats", target, WINDOW_STATS_SCHEMA)


# --- topic log checks ------------------------------------------------------------

def partition_offset_gaps(spark, data_dir):
    """Offset ranges, repeats and gaps per topic partition."""
    return topic_checks.partition_offset_gaps(_t(spark, data_dir, "position_messages"))


def repeated_payloads(spark, data_dir):
    """Payloads the topic carries more than once."""
    return topic_checks.repeated_payloads(_t(spark, data_dir, "position_messages"))


def late_message_report(spark, data_dir, delay: float = 30.0):
    """Messages published well behind their partition's time."""
    return topic_checks.late_messages(_t(spark, data_dir, "position_messages"), delay)


def publish_rate_per_second(spark, data_dir):
    """Messages and bytes per second of publish time."""
    return topic_checks.publish_rate_per_second(_t(spark, data_dir, "position_messages"))


def decode_quality_by_partition(spark, data_dir):
    """Decode quality per topic partition."""
    return topic_checks.decode_quality_by_partition(_t(spark, data_dir, "position_messages"))


def unexpected_payload_keys(spark, data_dir):
    """Top-level payload keys beyond the nine position fields."""
    return topic_checks.unexpected_payload_keys(_t(spark, data_dir, "position_messages"))


def unknown_links_report(spark, data_dir):
    """Decoded link values that are not road links."""
    return topic_checks.unknown_links(
        _t(spark, data_dir, "position_messages"), _t(spark, data_dir, "road_links")
    )


def validate_positions(spark, data_dir):
    """Failing rows per validation rule."""
    return topic_checks.validate_positions(
        _t(spark, data_dir, "position_messages"), _t(spark, data_dir, "road_links")
    )


def speed_profile_for_period(spark, data_dir, periods=((0, 900), (900, 1800), (1800, 2700), (2700, 3600), (0, 3600))):
    """Speeds and percentiles per link for any periods, from stored summaries."""
    summaries = f"{new_run_dir(spark, 'profiles')}/window_summaries"
    profiles.add_batches(_t(spark, data_dir, "raw_positions"), summaries)
    return profiles.speed_profile(profiles.stored_summaries(spark, summaries), periods)


def compact_step_changelog(spark, data_dir, keep: int = 300):
    """The timestep changelog, compacted and laid out for link lookups."""
    path = table_path(new_run_dir(spark, "compact"), "step_stats_log")
    replace_table(for_link_lookups(changelog.compact_changelog(_t(spark, data_dir, "step_stats_log"), keep)), path)
    return spark.read.schema(STEP_LOG_SCHEMA).parquet(path)
