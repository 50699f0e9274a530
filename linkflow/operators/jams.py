"""Traffic jams: connected groups of congested links and windows.

A cell is one road link in one 30-second window; it is jammed when its mean
speed falls below a share of the link's free-flow speed.  Jammed cells touch in
time (the same link, one window later) and in space (a link and one that it
leads into, in the same window).

Grouping starts with runs: a link's jammed windows in a row are one run, found
with a window function.  A jam is then a connected group of runs, which needs
few joins even where a link stays jammed for hours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkflow.functions.columns import WINDOW_SECONDS, time_bucket
from linkflow.session import checkpoint_root


def jammed_cells(trajectories: DataFrame, road_links: DataFrame, ratio: float = 0.5) -> DataFrame:
    """``link, window_start`` of every cell slower than ``ratio`` of free flow.

    Stopped rows count; null and NaN speeds don't.
    """
    speeds = trajectories.where(F.col("v").isNotNull() & ~F.isnan("v")).groupBy(
        "link", time_bucket("t").alias("window_start")).agg(F.avg("v").alias("speed"))
    limits = road_links.select(F.col("link_id").alias("link"), (ratio * F.col("free_flow_speed")).alias("limit"))
    return speeds.where("window_start IS NOT NULL").join(limits, "link").where("speed < limit").select(
        "link", "window_start")


def jammed_runs(cells: DataFrame) -> DataFrame:
    """``link, start, end``: each link's jammed windows without a gap between them."""
    by_time = Window.partitionBy("link").orderBy("window_start")
    place = F.row_number().over(by_time) * WINDOW_SECONDS
    return cells.withColumn("_run", F.col("window_start") - place).groupBy("link", "_run").agg(
        F.min("window_start").alias("start"), F.max("window_start").alias("end")).drop("_run")


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``node, group`` for all ``nodes``: the least node that ``edges (a, b)`` lead to.

    In each round every node takes the least label among its neighbours', and
    then its label's own label, so a long chain shortens by more than half.
    Rounds are joins on the node; each is checkpointed, and they end when no
    label changes.
    """
    checkpoint_root(nodes.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct().checkpoint()
    labels = nodes.select("node", F.col("node").alias("group")).distinct().checkpoint()
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("group").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"], "left").select(
            "node", "group", F.least("group", "near").alias("next"))
        # A node that others are labelled with passes on what it has just learnt.
        told = lower.where("next < group").groupBy(F.col("group").alias("old")).agg(F.min("next").alias("told"))
        lower = lower.join(told, lower["group"] == told["old"], "left").select(
            "node", "group", F.least("next", "told").alias("next"))
        jump = lower.select(F.col("node").alias("head"), F.col("next").alias("jump"))
        after = lower.join(jump, lower["next"] == jump["head"]).select(
            "node", F.least("next", "jump").alias("group"),
            (F.least("next", "jump") < F.col("group")).alias("changed")).checkpoint()
        labels = after.select("node", "group")
        if after.where("changed").isEmpty():
            return labels


def traffic_jams(trajectories: DataFrame, road_links: DataFrame, ratio: float = 0.5) -> DataFrame:
    """One row per jam: where and when it began, when it ended, how far it spread.

    ``first_link`` is the least link that was jammed in ``first_window``,
    ``links`` the number of distinct links and ``cells`` of jammed cells.
    """
    runs = jammed_runs(jammed_cells(trajectories, road_links, ratio)).join(
        road_links.select(F.col("link_id").alias("link"), "from_node", "to_node"), "link")
    runs = runs.select(F.struct("start", "link").alias("node"), "start", "end", "from_node", "to_node")
    checkpoint_root(runs.sparkSession)
    runs = runs.checkpoint()
    a, b = runs.alias("a"), runs.alias("b")
    edges = a.join(b, (F.col("a.to_node") == F.col("b.from_node")) & (F.col("a.node") != F.col("b.node"))
                   & (F.col("a.start") <= F.col("b.end")) & (F.col("b.start") <= F.col("a.end"))).select(
        F.col("a.node").alias("a"), F.col("b.node").alias("b"))
    # A run's node begins with its start, so a group's least node is where the jam began.
    return connected_groups(runs.select("node"), edges).join(runs, "node").groupBy("group").agg(
        F.max("end").alias("last_window"), F.countDistinct("node.link").alias("links"),
        F.sum((F.col("end") - F.col("start")) / WINDOW_SECONDS + 1).cast("bigint").alias("cells"),
    ).select(F.col("group.start").alias("first_window"), F.col("group.link").alias("first_link"),
             "last_window", "links", "cells")
