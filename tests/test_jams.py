"""Traffic jams against union-find in plain Python."""

from __future__ import annotations

import math
from collections import defaultdict

from linkflow.operators.jams import connected_groups, traffic_jams
from linkflow.schema import POSITION_SCHEMA, ROAD_LINKS_SCHEMA
from linkflow.sources.tables import read_table


def _plain(trajectories, links, ratio=0.5):
    links = {r.link_id: r for r in links}
    speeds = defaultdict(list)
    for r in trajectories:
        if r.link in links and r.v is not None and not math.isnan(r.v) and r.t is not None:
            speeds[r.link, math.floor(r.t / 30) * 30].append(r.v)
    cells = {c for c, v in speeds.items() if sum(v) / len(v) < ratio * links[c[0]].free_flow_speed}
    parent = {c: c for c in cells}

    def root(c):
        while parent[c] != c:
            parent[c] = parent[parent[c]]
            c = parent[c]
        return c

    after = defaultdict(list)
    for r in links.values():
        after[r.from_node].append(r.link_id)
    for link, window in cells:
        for other in [(link, window + 30), *((k, window) for k in after[links[link].to_node])]:
            if other in cells:
                parent[root((link, window))] = root(other)
    jams = defaultdict(list)
    for c in cells:
        jams[root(c)].append((c[1], c[0]))
    return sorted((*min(j), max(j)[0], len({link for _, link in j}), len(j)) for j in jams.values())


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_jams_of_the_simulated_hour(spark, sf001):
    trajectories, links = read_table(spark, sf001, "trajectories"), read_table(spark, sf001, "road_links")
    assert _rows(traffic_jams(trajectories, links)) == _plain(trajectories.collect(), links.collect())


def test_a_long_chain_is_one_jam(spark):
    # Made-up: a jam that moves on by one link every window, over 120 links in a
    # row, and a lone jammed cell; the last rows count for nothing.
    road = [(f"L{k:03}", f"N{k}", f"N{k + 1}", 100.0, 10.0, 1, 0.2, None) for k in range(150)]
    rows = [("1", 5, "a", "b", 30.0 * window, f"L{k:03}", 0.0, 0.0, 1.0)
            for k in range(120) for window in (k, k + 1)]
    rows += [("2", 5, "a", "b", 30.0, "L140", 0.0, 0.0, 4.0), ("3", 5, "a", "b", 30.0, "L145", 0.0, 0.0, 5.0),
             ("4", 5, "a", "b", 30.0, "L146", 0.0, 0.0, float("nan")), ("5", 5, "a", "b", None, "L147", 0.0, 0.0, 0.0),
             ("6", 5, "a", "b", 30.0, "trip_done", -1.0, -1.0, -1.0), ("7", 5, "a", "b", 30.0, None, 0.0, 0.0, None)]
    found = traffic_jams(spark.createDataFrame(rows, POSITION_SCHEMA), spark.createDataFrame(road, ROAD_LINKS_SCHEMA))
    assert _rows(found) == [(0, "L000", 3600, 120, 240), (30, "L140", 30, 1, 1)]


def test_groups_of_chains_and_stars(spark):
    edges = [(k, k + 1) for k in range(70)] + [(190, k) for k in range(150, 190)]
    nodes = spark.createDataFrame([(k,) for k in range(200)], "node long")
    found = {r.node: r.group for r in connected_groups(nodes, spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {k: 0 if k <= 70 else 150 if 150 <= k <= 190 else k for k in range(200)}


def test_no_jams(spark, sf0001):
    links = read_table(spark, sf0001, "road_links")
    assert traffic_jams(read_table(spark, sf0001, "trajectories").limit(0), links).count() == 0
