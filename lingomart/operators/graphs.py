"""Graph algorithms that converge in a logarithmic number of iterations, materializing each one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lingomart.operators.skew import join_aggregate
from lingomart.sources.scratch import materialize


def compute_hop_distances(nodes: DataFrame) -> DataFrame:
    """Compute hop distances in a graph where each ``node`` has at most one ``successor``.

    Returns each reachable ``node`` with ``hops``, its shortest distance from any ``is_start`` node.
    Uses pointer jumping: each iteration points a node at its successor's successor, doubling the
    distance covered. Cycles are safe, because the loop stops once no new nodes are reached.
    """
    state = nodes.select(
        "node", "successor", F.when(F.col("is_start"), 0).alias("hops")
    )
    stride = 1
    while True:
        successors = state.select(
            F.col("node").alias("successor"), F.col("successor").alias("beyond")
        )
        jumps = state.filter(F.col("successor").isNotNull()).join(
            successors, "successor"
        )
        reached = state.filter(F.col("hops").isNotNull())
        updates = (
            jumps.select(
                "node", F.col("beyond").alias("successor"), F.lit(None).alias("hops")
            )
            .union(reached.select("node", F.lit(None), "hops"))
            .union(reached.select("successor", F.lit(None), F.col("hops") + stride))
        )
        merged = (
            updates.filter(F.col("node").isNotNull())
            .groupBy("node")
            .agg(F.max("successor").alias("successor"), F.min("hops").alias("hops"))
        )
        state = materialize(merged, "hops")
        stride *= 2
        # Distances are contiguous: if the frontier is empty, no node can be farther away.
        if state.filter(F.col("hops") == stride - 1).isEmpty():
            return state.filter(F.col("hops").isNotNull()).select("node", "hops")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``edges`` has two node columns. Roots have no row of their own. Alternates the large-star and
    small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014),
    until every component is a star centred on its smallest node.
    """
    src, dst = edges.columns
    links = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    links = materialize(
        links.filter(F.col("node") != F.col("root")).distinct(), "links"
    )
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)), "links")
    return links


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    parents = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("parent")
    )
    joined = join_aggregate(edges, parents, ["root"], "left")
    return joined.select("node", F.coalesce("parent", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    larger_endpoint = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, min_neighbours, ["node"])
    return joined.select(
        larger_endpoint.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("n_links") > 1)).isEmpty()
