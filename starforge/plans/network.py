"""The fleet's route network: airports as vertices, flown routes as edges.

The graph is derived from the clean flights with aggregations (distinct codes,
distinct flights per route), so its size is bounded by the airport code space
however many reports there are; the iterative algorithms then run on that
small edge list with the operators in ``starforge.operators.graph``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.operators.graph import bfs_hops, component_sizes, connected_components, damped_rank
from starforge.session import materialize


def airports(clean: DataFrame) -> DataFrame:
    """Distinct non-null origin and destination codes, as column ``v``."""
    origins = clean.where(F.col("origin_airport").isNotNull()).select(
        F.col("origin_airport").alias("v"))
    destinations = clean.where(F.col("destination_airport").isNotNull()).select(
        F.col("destination_airport").alias("v"))
    return origins.unionByName(destinations).distinct()


def routes(clean: DataFrame) -> DataFrame:
    """Directed routes between two different airports with the number of
    distinct flights that flew them: ``src, dst, w``."""
    return (clean.where(F.col("origin_airport").isNotNull()
                        & F.col("destination_airport").isNotNull()
                        & (F.col("origin_airport") != F.col("destination_airport")))
            .groupBy(F.col("origin_airport").alias("src"),
                     F.col("destination_airport").alias("dst"))
            .agg(F.count_distinct("flight_id").alias("w")))


def route_network_components(clean: DataFrame) -> DataFrame:
    """Connected groups of airports linked by any route, direction ignored:
    each airport with the smallest code of its group and the group's size."""
    labels = connected_components(airports(clean), routes(clean).select("src", "dst"))
    return component_sizes(labels).select(F.col("v").alias("airport_iata"), "component", "size")


def airport_hub_rank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """Hub score of every airport: the stationary distribution of a damped
    random walk along routes weighted by their distinct flights."""
    rank = damped_rank(airports(clean), routes(clean), damping=damping)
    return rank.select(F.col("v").alias("airport_iata"), "score")


def hops_from_airport(clean: DataFrame, source: str) -> DataFrame:
    """Fewest route legs from ``source`` to every reachable airport."""
    hops = bfs_hops(airports(clean), routes(clean).select("src", "dst"), source)
    return hops.select(F.col("v").alias("airport_iata"), "hops")


def route_competition(clean: DataFrame) -> DataFrame:
    """Each pair of airlines that share a route: how many routes each has, how many both
    fly, and these as a share of all routes that either flies.

    Airlines meet in the list of airlines of a route, so pairs without a common route are
    never formed. Both tables are bounded by the code space, not by the number of flights.
    """
    routes = materialize(clean.where("airline_iata is not null and origin_airport is not null "
                                     "and destination_airport is not null")
                         .select("airline_iata", "origin_airport", "destination_airport").distinct(), "routes")
    sizes = routes.groupBy("airline_iata").agg(F.count(F.lit(1)).alias("n"))
    other = routes.withColumnRenamed("airline_iata", "airline_b")
    shared = (routes.withColumnRenamed("airline_iata", "airline_a")
              .join(other, ["origin_airport", "destination_airport"]).where("airline_a < airline_b")
              .groupBy("airline_a", "airline_b").agg(F.count(F.lit(1)).alias("shared_routes")))
    return (shared.join(sizes.select(F.col("airline_iata").alias("airline_a"), F.col("n").alias("routes_a")), "airline_a")
            .join(sizes.select(F.col("airline_iata").alias("airline_b"), F.col("n").alias("routes_b")), "airline_b")
            .select("airline_a", "airline_b", "routes_a", "routes_b", "shared_routes",
                    (F.col("shared_routes") / (F.col("routes_a") + F.col("routes_b") - F.col("shared_routes")))
                    .alias("overlap")))
