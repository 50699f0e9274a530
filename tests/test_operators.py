"""Jobs without a SQL statement, checked against brute force or their laws."""

from __future__ import annotations

import heapq
import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from linkflow.operators import changelog, forecast, positions, routing, topic_checks, traffic
from linkflow.plans import batch
from linkflow.schema import POSITION_FIELDS, STEP_LOG_SCHEMA
from linkflow.sources.tables import for_link_lookups, read_table


def _moving_rows(spark, folder):
    return read_table(spark, folder, "trajectories").where((F.col("v") > 0) & ~F.isnan("v"))


def test_preview_returns_unchanged_distinct_input_rows(spark, sf0001):
    preview = positions.positions_preview(read_table(spark, sf0001, "trajectories"), 5)
    rows = preview.collect()
    assert len(rows) == 5
    full = read_table(spark, sf0001, "trajectories")
    assert preview.join(full, list(POSITION_FIELDS), "left_anti").count() == 0
    with pytest.raises(ValueError):
        positions.positions_preview(full, 0)


def test_snapshot_of_nan_or_null_time_is_empty(spark, sf0001):
    traj = read_table(spark, sf0001, "trajectories")
    assert positions.timestep_snapshot(traj, float("nan")).count() == 0
    assert positions.timestep_snapshot(traj, None).count() == 0
    assert positions.timestep_snapshot(traj, 100).count() == traj.where("t = 100").count()


def test_busiest_links_ranks_consecutively(spark, sf001):
    top = batch.busiest_links(spark, sf001, k=3).orderBy("rank").collect()
    assert [r.rank for r in top] == [1, 2, 3]
    assert top[0].records >= top[1].records >= top[2].records


def test_latest_view_laws(spark, sf001):
    log = read_table(spark, sf001, "step_stats_log")
    current = changelog.latest_view(log)
    again = changelog.latest_view(current.withColumnRenamed("last_batch", "batch_id"))
    assert again.exceptAll(current).count() == 0 and current.exceptAll(again).count() == 0
    top = log.agg(F.max("batch_id")).first()[0]
    as_of = changelog.as_of_batch(log, top)
    assert as_of.exceptAll(current).count() == 0
    assert changelog.as_of_batch(log, -1).count() == 0
    once = changelog.dedupe_changelog(log)
    assert changelog.dedupe_changelog(once).count() == once.count()


def test_latest_view_tie_break_prefers_nan_then_numbers_then_null(spark):
    nan = float("nan")
    # Made-up revisions of one key that tie on batch and count.
    rows = [(5.0, "a", 2, 1.0, 1.0, 1.0, 3), (5.0, "a", 2, nan, 1.0, nan, 3),
            (5.0, "a", 2, None, None, None, 3), (5.0, "a", 9, 9.0, 9.0, 9.0, 2)]
    log = spark.createDataFrame(rows, STEP_LOG_SCHEMA)
    row = changelog.latest_view(log).first()
    assert row.vcount == 2 and math.isnan(row.vspeed) and row.last_batch == 3


def test_violations_report_backward_steps(spark):
    # Made-up changelog: one count going back, NaN and null comparisons that never count.
    rows = [(5.0, "a", 3, 10.0, 5.0, 20.0, 1), (5.0, "a", 2, 10.0, 6.0, 20.0, 2),
            (5.0, "a", 4, 10.0, 4.0, float("nan"), 3), (None, None, 5, None, None, None, 1),
            (None, None, 5, None, None, None, 4)]
    log = spark.createDataFrame(rows, STEP_LOG_SCHEMA)
    got = sorted((r.batch_id, r.prev_batch, r.reason)
                 for r in changelog.changelog_violations(log).collect())
    assert got == [(2, 1, "vcount")]


def test_distinct_vehicle_sketch_within_bounds(spark, sf001):
    approx = batch.distinct_vehicles_per_window_approx(spark, sf001)
    moving = _moving_rows(spark, sf001)
    exact = moving.groupBy(
        (F.floor(F.col("t") / 30) * 30).cast("bigint").alias("window_start"), "link"
    ).agg(F.countDistinct("name").alias("n"))
    joined = exact.join(approx, ["window_start", "link"], "full_outer").collect()
    assert all(r.n is not None and r.approx_vehicles is not None for r in joined)
    errors = [abs(r.approx_vehicles - r.n) / r.n for r in joined]
    assert max(errors) <= 0.2
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)
    assert min(r.approx_vehicles for r in joined) >= 1


def test_percentiles_within_rank_tolerance(spark, sf001):
    result = {r.link: r for r in batch.link_speed_percentiles_approx(spark, sf001).collect()}
    speeds = defaultdict(list)
    for r in _moving_rows(spark, sf001).select("link", "v").collect():
        speeds[r.link].append(r.v)
    assert set(result) == set(speeds)
    for link, values in speeds.items():
        values.sort()
        n = len(values)
        row = result[link]
        assert row.records == n and row.p10 <= row.p50 <= row.p90
        for q, got in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def _dijkstra(edges, source):
    graph = defaultdict(list)
    for a, b, c in edges:
        graph[a].append((b, c))
    best = {source: (0.0, 0)}
    heap = [(0.0, 0, source)]
    while heap:
        d, h, node = heapq.heappop(heap)
        if (d, h) > best[node]:
            continue
        for nxt, c in graph[node]:
            cand = (d + c, h + 1)
            if nxt not in best or cand < best[nxt]:
                best[nxt] = cand
                heapq.heappush(heap, (cand[0], cand[1], nxt))
    return best


def test_shortest_paths_on_a_small_made_up_network(spark):
    # Made-up network: a cheaper two-link path, an unreachable node E.
    edges = [("A", "B", 1.0), ("B", "C", 1.0), ("A", "C", 2.0), ("C", "D", 5.0),
             ("B", "D", 10.0), ("D", "A", 1.0), ("E", "A", 1.0)]
    df = spark.createDataFrame(edges, "from_node string, to_node string, cost double")
    got = {r.node: (r.travel_time, r.hops) for r in routing.shortest_paths(df, "A").collect()}
    assert got == {"A": (0.0, 0), "B": (1.0, 1), "C": (2.0, 1), "D": (7.0, 2)}


def test_no_task_aggregates_all_partitions_of_the_node_table(spark):
    candidates = spark.range(1000).select(
        (F.col("id") % 300).cast("string").alias("node"), F.col("id").cast("double").alias("travel_time"),
        F.lit(1).alias("hops"), F.lit(1).alias("_offer"))
    state = routing._least(candidates, 1)
    assert state.count() == 300 and state.rdd.getNumPartitions() == 1
    assert "Coalesce" not in state._jdf.queryExecution().executedPlan().toString()


def test_fastest_routes_match_dijkstra(spark, sf001):
    costs = routing.link_costs(read_table(spark, sf001, "road_links"),
                               read_table(spark, sf001, "trajectories")).collect()
    expected = _dijkstra([(r.from_node, r.to_node, r.cost) for r in costs], "H1")
    got = {r.node: (r.travel_time, r.hops) for r in batch.fastest_route_times(spark, sf001).collect()}
    assert set(got) == set(expected)
    for node, (d, h) in expected.items():
        assert math.isclose(got[node][0], d, rel_tol=1e-9) and got[node][1] == h


def test_forecast_beats_repeating_the_last_window(spark, sf001):
    predicted = batch.speed_forecast_next_window(spark, sf001)
    feats = forecast.window_features(read_table(spark, sf001, "trajectories"))
    targets = feats.where(F.col("window_start") >= forecast.TRAIN_END)
    assert predicted.count() == targets.count()
    joined = targets.join(predicted, ["link", "window_start"]).where(F.col("lag").isNotNull())
    errs = joined.agg(F.avg(F.abs(F.col("predicted") - F.col("vspeed"))).alias("m"),
                      F.avg(F.abs(F.col("lag") - F.col("vspeed"))).alias("p")).first()
    assert errs.m <= errs.p


def _decode(value):
    """Brute-force decoder following the same rules, for comparison."""
    fields = {f: None for f in POSITION_FIELDS}
    if value is None or len(value) == 0:
        return fields, False
    try:
        obj = json.loads(bytes(value).decode("utf-8"))
    except ValueError:
        return fields, False
    if not isinstance(obj, dict):
        return fields, False
    for k in ("name", "orig", "dest", "link"):
        v = obj.get(k)
        fields[k] = v if isinstance(v, str) else (json.dumps(v) if isinstance(v, (int, float)) and v is not None and not isinstance(v, bool) else None)
    v = obj.get("dn")
    fields["dn"] = v if isinstance(v, int) and not isinstance(v, bool) else None
    for k in ("t", "x", "s", "v"):
        v = obj.get(k)
        fields[k] = float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None
    return fields, True


def test_decode_quality_and_unknown_links_match_brute_force(spark, sf0001):
    messages = read_table(spark, sf0001, "position_messages")
    road = {r.link_id for r in read_table(spark, sf0001, "road_links").collect()}
    quality = defaultdict(Counter)
    unknown = Counter()
    keys = Counter()
    for r in messages.select("partition", "value").collect():
        fields, is_obj = _decode(r.value)
        nulls = sum(v is None for v in fields.values())
        q = quality[r.partition]
        q["rows"] += 1
        q["complete" if nulls == 0 else "all_null" if nulls == 9 else "partial"] += 1
        q["nan_speed"] += isinstance(fields["v"], float) and math.isnan(fields["v"])
        if fields["link"] is not None and fields["link"] not in road:
            unknown[fields["link"]] += 1
        if is_obj:
            obj = json.loads(bytes(r.value).decode("utf-8"))
            for k in set(obj) - set(POSITION_FIELDS):
                keys[k] += 1
    got = {r.partition: r for r in topic_checks.decode_quality_by_partition(messages).collect()}
    assert set(got) == set(quality)
    for p, q in quality.items():
        for name in ("rows", "complete", "partial", "all_null", "nan_speed"):
            assert getattr(got[p], name) == q[name], (p, name)
    links = read_table(spark, sf0001, "road_links")
    assert {r.link: r.messages for r in topic_checks.unknown_links(messages, links).collect()} == dict(unknown)
    assert {r.key_name: r.messages for r in topic_checks.unexpected_payload_keys(messages).collect()} == dict(keys)


def test_late_messages_match_brute_force(spark, sf0001):
    messages = read_table(spark, sf0001, "position_messages")
    rows = sorted(((r.partition, r.offset, _decode(r.value)[0]["t"]) for r in
                   messages.select("partition", "offset", "value").collect()))
    expected = Counter()
    by_partition = defaultdict(list)
    for p, o, t in rows:
        by_partition[p].append((o, t))
    for p, items in by_partition.items():
        for o, t in items:
            prior = [u for q, u in items if q < o and u is not None and math.isfinite(u)]
            if t is not None and math.isfinite(t) and prior and max(prior) - t > 30:
                expected[(p, o, t, max(prior) - t)] += 1
    for block in (topic_checks.OFFSET_BLOCK, 7):
        got = Counter((r.partition, r.offset, r.t, r.lateness)
                      for r in topic_checks.late_messages(messages, 30.0, block).collect())
        assert got == expected


def test_validation_counts_match_brute_force(spark, sf0001):
    messages = read_table(spark, sf0001, "position_messages")
    road = {r.link_id for r in read_table(spark, sf0001, "road_links").collect()}
    counts = Counter({"null_field": 0, "t_range": 0, "speed": 0, "unknown_link": 0})
    for r in messages.select("value").collect():
        f, _ = _decode(r.value)
        counts["null_field"] += any(v is None for v in f.values())
        t, v = f["t"], f["v"]
        counts["t_range"] += t is not None and (math.isnan(t) or t < 0 or t >= 3600)
        counts["speed"] += v is not None and not (v > 0 and not math.isnan(v))
        counts["unknown_link"] += f["link"] is not None and f["link"] not in road
    got = {r.rule: r.failing for r in
           topic_checks.validate_positions(messages, read_table(spark, sf0001, "road_links")).collect()}
    assert got == dict(counts)


def test_anomaly_threshold(spark):
    # Made-up link with a flat speed and one outlying window.
    rows = [("a", float(t), 10.0) for t in range(0, 600, 30)] + [("a", 600.0, 100.0)]
    traj = spark.createDataFrame(rows, "link string, t double, v double")
    got = traffic.window_speed_anomalies(traj).collect()
    assert [(r.link, r.window_start) for r in got] == [("a", 600)]


def test_violations_do_not_depend_on_the_block_of_batches(spark):
    from linkflow.operators.changelog import changelog_violations
    from linkflow.schema import STEP_LOG_SCHEMA

    # Made-up revisions: the null key has most rows, and its count drops every fifth batch.
    rows = [(None, None, 100 + k - 9 * (k % 5 == 0), None, None, None, 3 * k) for k in range(60)]
    rows += [(5.0, "a", 4, 2.0, 1.0, 3.0, 7), (5.0, "a", 3, 2.0, 1.0, 3.0, 90)]
    log = spark.createDataFrame(rows, STEP_LOG_SCHEMA)
    found = [sorted(map(str, changelog_violations(log, block=b).collect())) for b in (1, 10, 1 << 16)]
    assert found[0] == found[1] == found[2] and len(found[0]) == 12


def test_compacting_keeps_every_later_view(spark, sf0001):
    log = read_table(spark, sf0001, "step_stats_log")
    newest = log.agg({"batch_id": "max"}).first()[0]
    compact = changelog.compact_changelog(log, 20).checkpoint()
    rows = lambda df: sorted(map(str, df.collect()))
    assert compact.count() < log.count()
    for batch_id in (newest - 20, newest - 7, newest):
        assert rows(changelog.as_of_batch(compact, batch_id)) == rows(changelog.as_of_batch(log, batch_id))
    assert rows(changelog.compact_changelog(compact, 20)) == rows(compact)


def test_link_lookups_skip_other_links_files(spark, sf0001, tmp_path):
    log = read_table(spark, sf0001, "step_stats_log")
    for_link_lookups(log, 8).write.parquet(str(tmp_path / "sorted"))
    stored = spark.read.parquet(str(tmp_path / "sorted")).select("link", "_metadata.file_path")
    files = stored.where("link = 'C4C5'").distinct().count()
    assert files <= 2 < stored.select("file_path").distinct().count()
