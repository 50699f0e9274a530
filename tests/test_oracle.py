"""Each job with a SQL statement of its result must equal that SQL in DuckDB."""

from __future__ import annotations

import pytest

from linkflow.operators import changelog, positions, raw, reads, stats, topic_checks, traffic, trips
from linkflow.plans import batch, streaming
from tests.compare import assert_matches, duck

CASES = [
    ("timestep_snapshot", positions.TIMESTEP_SNAPSHOT_SQL, False),
    ("moving_positions", positions.MOVING_POSITIONS_SQL, False),
    ("window_stats_page_for_link", reads.WINDOW_STATS_PAGE_FOR_LINK_SQL, True),
    ("distinct_timesteps", positions.DISTINCT_TIMESTEPS_SQL, True),
    ("moving_count_per_timestep", positions.MOVING_COUNT_PER_TIMESTEP_SQL, False),
    ("moving_step_stats", stats.MOVING_STEP_STATS_SQL, False),
    ("moving_window_stats", stats.MOVING_WINDOW_STATS_SQL, False),
    ("moving_link_summary", stats.MOVING_LINK_SUMMARY_SQL, True),
    ("link_speed_summary", stats.LINK_SPEED_SUMMARY_SQL, True),
    ("latest_step_stats", changelog.LATEST_STEP_STATS_SQL, False),
    ("latest_window_stats", changelog.LATEST_WINDOW_STATS_SQL, False),
    ("changelog_as_of_batch", changelog.CHANGELOG_AS_OF_BATCH_SQL, False),
    ("dedupe_changelog_rows", changelog.DEDUPE_CHANGELOG_ROWS_SQL, False),
    ("revised_keys", changelog.REVISED_KEYS_SQL, False),
    ("changelog_violations", changelog.CHANGELOG_VIOLATIONS_SQL, False),
    ("compact_step_changelog", changelog.COMPACT_STEP_CHANGELOG_SQL, False),
    ("repeated_raw_batches", raw.REPEATED_RAW_BATCHES_SQL, False),
    ("reconcile_stats_with_raw", raw.RECONCILE_STATS_WITH_RAW_SQL, False),
    ("stats_page", reads.STATS_PAGE_SQL, True),
    ("link_stats_lookup", reads.LINK_STATS_LOOKUP_SQL, True),
    ("window_stats_page", reads.WINDOW_STATS_PAGE_SQL, True),
    ("stats_page_current", reads.STATS_PAGE_CURRENT_SQL, True),
    ("partition_offset_gaps", topic_checks.PARTITION_OFFSET_GAPS_SQL, False),
    ("repeated_payloads", topic_checks.REPEATED_PAYLOADS_SQL, False),
    ("publish_rate_per_second", topic_checks.PUBLISH_RATE_PER_SECOND_SQL, False),
    ("stopped_share_per_link", traffic.STOPPED_SHARE_PER_LINK_SQL, False),
    ("queue_length_per_step", traffic.QUEUE_LENGTH_PER_STEP_SQL, False),
    ("congestion_ratio_per_link", traffic.CONGESTION_RATIO_PER_LINK_SQL, False),
    ("platoon_weighted_counts", traffic.PLATOON_WEIGHTED_COUNTS_SQL, False),
    ("busiest_links", traffic.BUSIEST_LINKS_SQL, False),
    ("speed_histogram", traffic.SPEED_HISTOGRAM_SQL, False),
    ("slowest_links_per_window", traffic.SLOWEST_LINKS_PER_WINDOW_SQL, False),
    ("window_speed_change", traffic.WINDOW_SPEED_CHANGE_SQL, False),
    ("window_speed_anomalies", traffic.WINDOW_SPEED_ANOMALIES_SQL, False),
    ("dense_window_grid", traffic.DENSE_WINDOW_GRID_SQL, False),
    ("link_occupancy_per_step", traffic.LINK_OCCUPANCY_PER_STEP_SQL, False),
    ("network_speed_per_window", traffic.NETWORK_SPEED_PER_WINDOW_SQL, False),
    ("signal_group_delay", traffic.SIGNAL_GROUP_DELAY_SQL, False),
    ("compare_run_speeds", stats.COMPARE_RUN_SPEEDS_SQL, False),
    ("link_dwell_times", trips.LINK_DWELL_TIMES_SQL, False),
    ("link_inflow_per_window", trips.LINK_INFLOW_PER_WINDOW_SQL, False),
    ("turning_movements", trips.TURNING_MOVEMENTS_SQL, False),
    ("route_choice_shares", trips.ROUTE_CHOICE_SHARES_SQL, False),
    ("od_travel_times", trips.OD_TRAVEL_TIMES_SQL, False),
    ("od_demand_per_window", trips.OD_DEMAND_PER_WINDOW_SQL, False),
    ("stop_episodes", trips.STOP_EPISODES_SQL, False),
    ("vehicle_trip_summary", trips.VEHICLE_TRIP_SUMMARY_SQL, False),
    ("dedupe_raw_positions", raw.DEDUPE_RAW_POSITIONS_SQL, False),
    ("rebuild_step_stats_from_raw", raw.REBUILD_STEP_STATS_SQL, False),
    ("rebuild_window_stats_from_raw", raw.REBUILD_WINDOW_STATS_SQL, False),
]

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(data_root.rstrip("/")), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {request.param}")
    return path


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_sql(spark, folder, con, name, sql, ordered):
    assert_matches(getattr(batch, name)(spark, folder), con, sql, ordered)


def _decoded(spark, folder):
    from linkflow.functions.codec import decode_messages
    from linkflow.sources.tables import read_table

    return decode_messages(read_table(spark, folder, "position_messages"))


def _stream_equivalents():
    """Batch results that the drained streaming jobs equal (see test_streaming)."""
    from pyspark.sql import functions as F

    from linkflow.functions.codec import decode_value
    from linkflow.operators.stats import link_summary, step_stats, window_stats
    from linkflow.sources.tables import read_table

    def dedupe(spark, folder):
        m = read_table(spark, folder, "position_messages").where(F.col("value").isNotNull())
        return m.select("value").distinct().select("value", decode_value("value").alias("p")) \
            .select("value", "p.name", "p.t", "p.link", "p.v")

    def replay(spark, folder):
        from linkflow.streaming.replay import timestep_slices
        moving = read_table(spark, folder, "trajectories").where((F.col("v") > 0) & ~F.isnan("v"))
        return moving.join(timestep_slices(moving), "t").select("name", "t", "link", "v", "slice")

    return [
        ("ingest_raw_positions", lambda s, f: _decoded(s, f), streaming.INGEST_RAW_POSITIONS_SQL, False),
        ("stream_step_changelog", lambda s, f: step_stats(_decoded(s, f)),
         streaming.STREAM_STEP_CHANGELOG_SQL, False),
        ("stream_window_changelog", lambda s, f: window_stats(_decoded(s, f)),
         streaming.STREAM_WINDOW_CHANGELOG_SQL, False),
        ("consumer_fan_out", lambda s, f: link_summary(_decoded(s, f)),
         streaming.CONSUMER_FAN_OUT_SQL, True),
        ("stream_dedupe_payloads", dedupe, streaming.STREAM_DEDUPE_PAYLOADS_SQL, False),
        ("quarantine_bad_messages",
         lambda s, f: topic_checks.bad_messages(read_table(s, f, "position_messages")),
         streaming.QUARANTINE_BAD_MESSAGES_SQL, False),
        ("replay_timestep_slices", replay, streaming.REPLAY_TIMESTEP_SLICES_SQL, False),
    ]


STREAM_CASES = [c for c in _stream_equivalents()]


@pytest.mark.parametrize("name,build,sql,ordered", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_results_match_sql(spark, folder, con, name, build, sql, ordered):
    assert_matches(build(spark, folder), con, sql, ordered)


TOPIC_CASES = [
    ("decode_quality_by_partition", topic_checks.DECODE_QUALITY_BY_PARTITION_SQL),
    ("unknown_links_report", topic_checks.UNKNOWN_LINKS_REPORT_SQL),
    ("validate_positions", topic_checks.VALIDATE_POSITIONS_SQL),
    ("late_message_report", topic_checks.LATE_MESSAGE_REPORT_SQL),
    ("unexpected_payload_keys", topic_checks.UNEXPECTED_PAYLOAD_KEYS_SQL),
]


@pytest.mark.parametrize("name,sql", TOPIC_CASES, ids=[c[0] for c in TOPIC_CASES])
def test_topic_checks_match_sql(spark, folder, con, name, sql):
    assert_matches(getattr(batch, name)(spark, folder), con, sql)


SEQUENCE_CASES = [
    ("link_dwell_times", trips.LINK_DWELL_TIMES_SQL),
    ("link_inflow_per_window", trips.LINK_INFLOW_PER_WINDOW_SQL),
    ("turning_movements", trips.TURNING_MOVEMENTS_SQL),
    ("route_choice_shares", trips.ROUTE_CHOICE_SHARES_SQL),
    ("stop_episodes", trips.STOP_EPISODES_SQL),
]


@pytest.fixture(scope="module")
def sf01(data_root):
    import os
    return os.path.join(data_root, "sf0.1")


@pytest.fixture(scope="module")
def con01(sf01):
    return duck(sf01)


@pytest.mark.parametrize("name,sql", SEQUENCE_CASES, ids=[c[0] for c in SEQUENCE_CASES])
def test_sequences_match_sql_at_the_largest_scale(spark, sf01, con01, name, sql):
    """Run detection spans many range slices here, unlike at the smaller scales."""
    assert_matches(getattr(batch, name)(spark, sf01), con01, sql)
