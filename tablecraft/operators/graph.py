"""Iterative graph operators written as repeated DataFrame joins.

Each round is one distributed join and aggregate; the driver only decides
whether another round is needed, from a single count. Every round's result is
checkpointed to the session's checkpoint directory (reliable storage shared by
the cluster), so lineage stays short and a lost executor costs one round, not
the whole iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _cut(df: DataFrame) -> DataFrame:
    """Materialise one round to the checkpoint directory and cut its lineage."""
    return df.checkpoint(eager=True)


def chain_roots(edges: DataFrame, child: str = "child", parent: str = "parent") -> DataFrame:
    """Follow child -> parent links to the end of each chain by pointer jumping.

    ``edges`` holds at most one parent per child. Returns one row per node
    (every child and every parent) with ``root`` (the last node reached, which has
    no parent) and ``depth`` (the number of links followed). Each round doubles
    the distance jumped, so a chain of length L needs about log2(L) rounds. Nodes
    whose links run into a cycle never reach a root: they get NULL root and depth.
    """
    links = edges.select(F.col(child).alias("node"), F.col(parent).alias("next")).distinct()
    nodes = links.select("node").union(links.select(F.col("next").alias("node"))).distinct()
    # state: node, the node reached so far (anc), links followed (dist), and
    # whether anc itself still has a parent (open)
    state = nodes.join(links, "node", "left").select(
        "node",
        F.coalesce("next", "node").alias("anc"),
        F.when(F.col("next").isNull(), 0).otherwise(1).cast("long").alias("dist"),
    )
    state = _mark_open(state, links)
    state = _cut(state)
    total = state.count()
    rounds = max(1, math.ceil(math.log2(total + 1)) + 1)
    for _ in range(rounds):
        if state.filter(F.col("open") & (F.col("dist") <= total)).limit(1).count() == 0:
            break
        hop = state.select(F.col("node").alias("h_node"), F.col("anc").alias("h_anc"), F.col("dist").alias("h_dist"))
        step = state.join(hop, F.col("anc") == F.col("h_node"), "left").select(
            "node",
            F.when(F.col("open"), F.col("h_anc")).otherwise(F.col("anc")).alias("anc"),
            F.when(F.col("open"), F.col("dist") + F.col("h_dist")).otherwise(F.col("dist")).alias("dist"),
        )
        state = _cut(_mark_open(step, links))
    cyclic = F.col("open")
    return state.select(
        "node",
        F.when(cyclic, F.lit(None)).otherwise(F.col("anc")).alias("root"),
        F.when(cyclic, F.lit(None)).otherwise(F.col("dist")).cast("int").alias("depth"),
    )


def _mark_open(state: DataFrame, links: DataFrame) -> DataFrame:
    has_parent = links.select(F.col("node").alias("p_node")).distinct()
    return state.join(has_parent, F.col("anc") == F.col("p_node"), "left").select(
        "node", "anc", "dist", F.col("p_node").isNotNull().alias("open")
    )


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Connected components of the ``left`` nodes linked through shared ``right`` nodes.

    Min-label propagation: each left node starts with its own id as label; a
    round passes the smallest label through every right node to its left nodes,
    then lets each label jump to its own label (which shortens long paths).
    Stops when no label changes. Returns (left, component) with the smallest
    left id of the component.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct()
    e = _cut(e)
    labels = _cut(e.select("l").distinct().select("l", F.col("l").alias("label")))
    while True:
        via_right = e.join(labels, "l").groupBy("r").agg(F.min("label").alias("rl"))
        spread = e.join(via_right, "r").groupBy("l").agg(F.min("rl").alias("nl"))
        jumped = spread.join(
            labels.select(F.col("l").alias("jl"), F.col("label").alias("jlabel")), F.col("nl") == F.col("jl"), "left"
        ).select("l", F.least("nl", F.coalesce("jlabel", "nl")).alias("label"))
        new = _cut(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "l").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.limit(1).count() == 0:
            return labels.select(F.col("l").alias(left), F.col("label").alias("component"))


def bipartite_reach(edges: DataFrame, node: str, hub: str, origin) -> DataFrame:
    """Fewest hubs needed to get from ``origin`` to every reachable node.

    Two nodes are one step apart when they share a hub (a stop and a route, here).
    Breadth-first: each round takes the hubs of the newest frontier not used yet
    and reaches their nodes not seen yet. Returns (node, steps); the origin has 0.
    """
    e = _cut(edges.select(F.col(node).alias("n"), F.col(hub).alias("h")).distinct())
    spark = edges.sparkSession
    reached = _cut(spark.range(1).select(F.lit(origin).cast("long").alias("n"), F.lit(0).alias("steps")))
    frontier = reached
    used = _cut(e.select("h").limit(0))
    level = 0
    while True:
        level += 1
        hubs = frontier.join(e, "n").select("h").distinct().join(used, "h", "left_anti")
        hubs = _cut(hubs)
        if hubs.limit(1).count() == 0:
            break
        used = _cut(used.union(hubs))
        fresh = e.join(hubs, "h").select("n").distinct().join(reached.select("n"), "n", "left_anti")
        frontier = _cut(fresh.select("n", F.lit(level).alias("steps")))
        if frontier.limit(1).count() == 0:
            break
        reached = _cut(reached.union(frontier))
    return reached.select(F.col("n").alias(node), F.col("steps").cast("int").alias("steps"))
