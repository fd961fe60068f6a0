"""Iterative graph operators on DataFrames of vertices and edges.

Each iteration is a join plus an aggregation over the edge list, so the work
is spread over the cluster by vertex key. The driver only steers the loop: it
reads one scalar per iteration (a change count or a residual) and never the
graph. Lineage is cut by writing each iteration's result as a table in the shared
folder (``session.materialize``), so a lost executor costs at most the
current iteration.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def _cut(df: DataFrame) -> DataFrame:
    return materialize(df, "graph")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge between two different vertices, once each."""
    e = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull() & (F.col(src) != F.col(dst)))
    fwd = e.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    back = e.select(F.col(dst).alias("src"), F.col(src).alias("dst"))
    return fwd.unionByName(back).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex of its connected component.

    ``vertices`` has column ``v``; ``edges`` has ``src`` and ``dst`` and is
    read as undirected. Min-label propagation is combined with pointer jumping
    (a vertex adopts its label's label), so the number of rounds grows with
    the logarithm of the component diameter rather than the diameter.
    Returns ``v, component``.
    """
    links = _cut(undirected(edges))
    labels = _cut(vertices.select("v").distinct().withColumn("component", F.col("v")))
    while True:
        offered = (links.join(labels.withColumnRenamed("v", "src"), on="src")
                   .groupBy(F.col("dst").alias("v")).agg(F.min("component").alias("offer")))
        propagated = (labels.join(offered, on="v", how="left")
                      .select("v", F.least("component", F.coalesce("offer", "component"))
                              .alias("component")))
        parent = propagated.select(F.col("v").alias("component"),
                                   F.col("component").alias("grand"))
        jumped = (propagated.join(parent, on="component", how="left")
                  .select("v", F.least("component", F.coalesce("grand", "component"))
                          .alias("component")))
        jumped = _cut(jumped)
        changed = (jumped.join(labels.withColumnRenamed("component", "before"), on="v")
                   .where(F.col("component") != F.col("before")).count())
        labels = jumped
        if changed == 0:
            return labels


def component_sizes(labels: DataFrame) -> DataFrame:
    """Add ``size``, the number of vertices sharing the vertex's component."""
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, on="component").select("v", "component", "size")


def bfs_hops(vertices: DataFrame, edges: DataFrame, source: str) -> DataFrame:
    """Fewest directed edges from ``source`` to every reachable vertex.

    The source itself has 0 hops; unreachable vertices have no row, and a
    source that is not a vertex gives no rows. Returns ``v, hops``.
    """
    links = _cut(edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull()
                             & (F.col("src") != F.col("dst"))).select("src", "dst").distinct())
    frontier = vertices.where(F.col("v") == F.lit(source)).select("v").distinct()
    visited = _cut(frontier.withColumn("hops", F.lit(0)))
    frontier = visited.select("v")
    for hop in itertools.count(1):
        reached = (frontier.join(links.withColumnRenamed("src", "v"), on="v")
                   .select(F.col("dst").alias("v")).distinct()
                   .join(visited.select("v"), on="v", how="left_anti"))
        reached = _cut(reached)
        if reached.isEmpty():
            break
        visited = _cut(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        frontier = reached
    return visited.withColumn("hops", F.col("hops").cast("int"))


def damped_rank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                tolerance: float = 1e-10, max_iterations: int = 2000,
                checkpoint_every: int = 10) -> DataFrame:
    """Stationary score of a damped random walk over weighted directed edges.

    ``edges`` has ``src, dst, w``. The score solves
    ``r(v) = (1-d)/N + d * (sum_u r(u) w(u,v)/W(u) + D/N)`` with ``W(u)`` the
    out-weight of ``u`` and ``D`` the score held by vertices without out-edges,
    and sums to 1.

    Because the held score is spread uniformly, like the teleport term, ``r``
    is the solution ``x`` of ``x = (1-d)/N + d * P'x`` (with ``P`` the
    transition matrix, zero rows for vertices without out-edges) scaled to sum
    1. That iteration needs no global quantity per step, so each step is one
    join and one aggregation over the edges referencing the previous vector
    once; ``checkpoint_every`` steps run per Spark job and the iteration stops
    when the relative L1 change over those steps falls below ``tolerance``.
    It raises if that takes more than ``max_iterations`` steps.
    Returns ``v, score``.
    """
    verts = _cut(vertices.select("v").distinct())
    n = verts.count()
    if n == 0:
        return verts.withColumn("score", F.lit(None).cast("double"))
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("_W"))
    # A zero-weight self edge per vertex makes every vertex a destination, so
    # each step is one join and one aggregation with no join back to the
    # vertex list.
    transitions = _cut(edges.join(out_weight, on="src")
                       .select("src", "dst", (F.col("w") / F.col("_W")).alias("p"))
                       .unionByName(verts.select(F.col("v").alias("src"),
                                                 F.col("v").alias("dst"),
                                                 F.lit(0.0).alias("p"))))
    base = (1.0 - damping) / n
    x = _cut(verts.withColumn("x", F.lit(1.0 / n)))
    checked = x
    for i in range(1, max_iterations + 1):
        x = (transitions.join(x.withColumnRenamed("v", "src"), on="src")
             .groupBy(F.col("dst").alias("v"))
             .agg((F.lit(base) + F.lit(damping) * F.sum(F.col("x") * F.col("p"))).alias("x")))
        if i % checkpoint_every == 0 or i == max_iterations:
            x = _cut(x)
            change = (x.join(checked.withColumnRenamed("x", "_old"), on="v")
                      .agg(F.sum(F.abs(F.col("x") - F.col("_old"))), F.sum("x")).first())
            checked = x
            if change[0] <= tolerance * change[1]:
                break
    else:
        raise RuntimeError(f"scores still change after {max_iterations} steps")
    total = x.agg(F.sum("x")).first()[0]
    return x.select("v", (F.col("x") / F.lit(total)).alias("score"))
