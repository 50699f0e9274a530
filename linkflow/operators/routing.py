"""Least travel times over the road network, costed by observed speeds.

Single-source shortest paths as frontier-based Bellman-Ford relaxation on
DataFrames: each round joins the nodes improved in the previous round with
their outgoing links and keeps, per node, the least ``(travel_time, hops)``.
Rounds stop when nothing improves; a least-cost path uses each link at most
once, so the link count bounds the rounds.  Each round's node table is
checkpointed to the session's checkpoint folder, so the plan
stays one round deep and a lost executor recomputes one round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkflow.operators.positions import moving_positions

DEFAULT_SOURCE = "H1"

# Largest link table that is broadcast to every task of a relaxation round.
BROADCAST_MAX_LINKS = 1_000_000

# Links per partition of the per-node state (the state has at most one row
# per node, and a network has about as many nodes as links or fewer).
LINKS_PER_PARTITION = 200_000


def link_costs(road_links: DataFrame, trajectories: DataFrame) -> DataFrame:
    """Per directed link: ``from_node, to_node, cost`` in seconds.

    Cost is the link length over the mean speed of its moving rows, or over
    its free-flow speed when no vehicle moved on it.
    """
    speeds = (
        moving_positions(trajectories.select("link", "v"))
        .groupBy("link")
        .agg(F.avg("v").alias("mean_speed"))
    )
    links = road_links.select("link_id", "from_node", "to_node", "length_m", "free_flow_speed")
    return links.join(speeds, links["link_id"] == speeds["link"], "left").select(
        "from_node",
        "to_node",
        (F.col("length_m") / F.coalesce("mean_speed", "free_flow_speed")).alias("cost"),
    )


def _extend(paths: DataFrame, edges: DataFrame) -> DataFrame:
    """Every path in ``paths`` followed by one more link."""
    return paths.join(edges, paths["node"] == edges["from_node"]).select(
        F.col("to_node").alias("node"),
        (F.col("travel_time") + F.col("cost")).alias("travel_time"),
        (F.col("hops") + 1).alias("hops"),
    )


def _least(candidates: DataFrame, parts: int) -> DataFrame:
    """Per node the least ``(travel_time, hops)``, and whether it is a new path's, in ``parts`` partitions.

    The few rows left are shuffled together.  Coalescing them instead would run
    the aggregation of all partitions in one task, which holds a sort buffer
    for each of them until it ends.
    """
    best = candidates.groupBy("node").agg(
        F.min(F.struct("travel_time", "hops", "_offer")).alias("_b")
    )
    return best.select(
        "node",
        F.col("_b.travel_time").alias("travel_time"),
        F.col("_b.hops").alias("hops"),
        (F.col("_b._offer") == 1).alias("changed"),
    ).repartition(parts, "node")


def shortest_paths(edges: DataFrame, source: str, max_rounds: int | None = None,
                   hops_per_round: int = 4) -> DataFrame:
    """Least cost and, among least-cost paths, fewest links from ``source``.

    ``edges`` has ``from_node, to_node, cost`` with positive costs.  Returns
    ``node, travel_time, hops`` for every node reachable from ``source``,
    which itself has 0 and 0.

    The state is one row per reached node with a ``changed`` flag.  A round
    extends paths from the changed nodes by up to ``hops_per_round`` links
    (a chain of joins with the link table, broadcast when it has at most
    ``BROADCAST_MAX_LINKS`` rows), then keeps per node the least
    ``(travel_time, hops)`` among its current value and the new paths in one
    aggregation; a tie keeps the current value, and a node is ``changed``
    when a new path won.  The new state is checkpointed, so every round's
    plan starts from a stored table.  Paths that are not improvements lose
    the aggregation, so extra hops never change the answer, only how many
    rounds it takes.
    """
    spark = edges.sparkSession
    edges = (edges.where(F.col("cost").isNotNull())
             .select("from_node", "to_node", "cost").checkpoint())
    link_count = edges.count()
    parts = max(1, -(-link_count // LINKS_PER_PARTITION))
    if max_rounds is None:
        max_rounds = link_count + 1
    links = F.broadcast(edges) if link_count <= BROADCAST_MAX_LINKS else edges
    state = spark.createDataFrame(
        [(source, 0.0, 0, True)], "node string, travel_time double, hops int, changed boolean"
    )
    for _ in range(max_rounds):
        step = state.where("changed").select("node", "travel_time", "hops")
        candidates = state.select("node", "travel_time", "hops", F.lit(0).alias("_offer"))
        for _ in range(hops_per_round):
            step = _extend(step, links)
            candidates = candidates.unionByName(step.withColumn("_offer", F.lit(1)))
        state = _least(candidates, parts).persist()
        changed = state.agg(F.count_if("changed")).first()[0]
        previous, state = state, state.checkpoint()
        previous.unpersist()
        if changed == 0:
            break
    return state.select("node", "travel_time", "hops")


def fastest_route_times(road_links: DataFrame, trajectories: DataFrame,
                        source: str = DEFAULT_SOURCE) -> DataFrame:
    """Least travel time and hop count from ``source`` to every reachable node."""
    return shortest_paths(link_costs(road_links, trajectories), source)
