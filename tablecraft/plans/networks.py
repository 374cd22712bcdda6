"""Network reports: card replacement chains and the stop-route graph.

Replacement links run from a card to the card it replaced; following them back
reaches the original card of a rider. Stops and routes form a bipartite graph
through the stop-route bridge. Both are walked with the iterative operators of
``tablecraft.operators.graph``, one distributed join per round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.operators.graph import bipartite_components, bipartite_reach, chain_roots
from tablecraft.plans.transit import CENTRAL_INTERCHANGE
from tablecraft.sources.tables import read_table


def replacement_links(cards: DataFrame) -> DataFrame:
    return cards.filter(F.col("old_card_id").isNotNull()).select(
        F.col("card_id").alias("child"), F.col("old_card_id").alias("parent")
    )


def card_replacement_chains(cards: DataFrame) -> DataFrame:
    """For every registered card, the original card of its chain and the links between."""
    roots = chain_roots(replacement_links(cards))
    registered = cards.select("card_id").distinct()
    joined = registered.join(roots, registered["card_id"] == roots["node"], "left")
    in_graph = F.col("node").isNotNull()
    return joined.select(
        "card_id",
        F.when(in_graph, F.col("root")).otherwise(F.col("card_id")).alias("root_card_id"),
        F.when(in_graph, F.col("depth")).otherwise(F.lit(0)).cast("int").alias("depth"),
    )


def chain_ride_totals(cards: DataFrame, rides: DataFrame) -> DataFrame:
    """Rides summed over whole replacement chains, with the newest card of each chain.

    Rides are counted per card first, then each card's count is attached to its
    chain root; chains that run into a cycle are left out.
    """
    roots = chain_roots(replacement_links(cards))
    registered = cards.select(F.col("card_id").alias("node")).distinct()
    lonely = registered.join(roots.select("node"), "node", "left_anti").select(
        "node", F.col("node").alias("root"), F.lit(0).alias("depth")
    )
    members = roots.filter(F.col("root").isNotNull()).unionByName(lonely)
    per_card = rides.groupBy(F.col("card_id").alias("node")).agg(F.count(F.lit(1)).alias("rides"))
    counted = members.join(per_card, "node", "left")
    return counted.groupBy(F.col("root").alias("root_card_id")).agg(
        F.count(F.lit(1)).alias("chain_cards"),
        F.coalesce(F.sum("rides"), F.lit(0)).cast("bigint").alias("ride_count"),
        F.max(F.struct("depth", "node")).getField("node").alias("newest_card_id"),
    )


def route_connectivity_components(route_stops: DataFrame) -> DataFrame:
    """Routes grouped by shared stops, each group labelled by its smallest route id."""
    comp = bipartite_components(route_stops, "route_id", "stop_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        "route_id", F.col("component").alias("component_id"), "component_size"
    )


def stop_transfer_reach(route_stops: DataFrame, origin: int = CENTRAL_INTERCHANGE) -> DataFrame:
    """Fewest routes needed from ``origin`` to every reachable stop (the origin needs 0)."""
    reach = bipartite_reach(route_stops, "stop_id", "route_id", origin)
    return reach.select("stop_id", F.col("steps").alias("routes_needed"))


def card_replacement_chains_job(spark: SparkSession, folder: str) -> DataFrame:
    return card_replacement_chains(read_table(spark, folder, "fare_cards"))


def chain_ride_totals_job(spark: SparkSession, folder: str) -> DataFrame:
    return chain_ride_totals(read_table(spark, folder, "fare_cards"), read_table(spark, folder, "card_rides"))


def route_connectivity_components_job(spark: SparkSession, folder: str) -> DataFrame:
    return route_connectivity_components(read_table(spark, folder, "route_stops"))


def stop_transfer_reach_job(spark: SparkSession, folder: str) -> DataFrame:
    return stop_transfer_reach(read_table(spark, folder, "route_stops"))
