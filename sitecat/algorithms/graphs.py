"""Graph algorithms whose iteration count is logarithmic in the path length.

Every iteration is materialized to shared storage, so query plans stay short and a lost executor costs one task.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitecat.algorithms.joins import skew_safe_join
from sitecat.functions.columns import make_struct
from sitecat.sources.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one (node, component) row per node connected to another by the undirected ``edges`` (a, b).

    The component label is one of its nodes. Each iteration merges every node into a nearby node with a low hash
    and drops the resulting self-loops, a variant of randomized contraction (Bögeholz, Brand and Todor,
    "In-database connected component analysis", 2020). A node's neighbours are only aggregated, never
    collected into a list, and a hub merges with all its leaves in one iteration.
    """
    edges = materialize(_deduplicate_edges(edges), "links")
    mappings = []
    while not edges.isEmpty():
        mapping = materialize(_merge_targets(edges, seed=len(mappings)), "merges")
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            edges = skew_safe_join(
                edges, mapping.toDF(endpoint, "component"), endpoint, "inner"
            )
            edges = edges.drop(endpoint).withColumnRenamed("component", endpoint)
        edges = materialize(_deduplicate_edges(edges), "links")
    if not mappings:
        return edges.toDF("node", "component")
    return reduce(_relabel, reversed(mappings))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its min-hash neighbour or that neighbour's min-hash neighbour, whichever hashes lower."""

    def rank_key(node_col: str) -> Column:
        return make_struct(rank=F.xxhash64(F.lit(seed), node_col), node=F.col(node_col))

    a, b = F.col("a"), F.col("b")
    symmetric_edges = edges.select(
        F.inline(F.array(make_struct(node=a, other=b), make_struct(node=b, other=a)))
    )
    min_neighbours = symmetric_edges.groupBy("node").agg(
        F.min_by("other", rank_key("other")["rank"]).alias("choice")
    )
    two_hops = skew_safe_join(
        min_neighbours, min_neighbours.toDF("choice", "onward"), "choice"
    )
    return two_hops.select(
        "node",
        F.least(rank_key("choice"), rank_key("onward"))["node"].alias("component"),
    )


def _relabel(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = skew_safe_join(
        earlier, later.toDF("component", "merged_into"), "component"
    )
    return joined.select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )


def resolve_chains(edges: DataFrame) -> DataFrame:
    """Follow ``edges`` (node, next), at most one per node, to each chain's terminal node by pointer jumping.

    Returns (node, end, hops), with ``end`` and ``hops`` null for paths that enter a cycle. Each iteration doubles
    the distance covered by unresolved paths. While any acyclic path remains, every iteration resolves at least
    one, so an iteration that resolves none leaves only cyclic paths.
    """
    initial_paths = edges.select("node", "next", F.lit(1).cast("bigint").alias("hops"))
    non_terminal = edges.select(F.col("node").alias("next"), F.lit(False).alias("done"))
    paths = materialize(
        skew_safe_join(initial_paths, non_terminal, "next").fillna({"done": True}),
        "walks",
    )
    resolved = paths.filter("done")
    while paths.select("done").distinct().count() == 2:
        pending = paths.filter(~F.col("done"))
        successors = resolved.unionByName(pending).toDF(
            "next", "beyond", "more_hops", "done"
        )
        extended = skew_safe_join(
            pending.drop("done"), successors, "next", "inner"
        ).select(
            "node",
            F.col("beyond").alias("next"),
            (F.col("hops") + F.col("more_hops")).alias("hops"),
            "done",
        )
        paths = materialize(extended, "walks")
        resolved = resolved.unionByName(paths.filter("done"))
    cyclic = paths.filter(~F.col("done")).select("node")
    acyclic = resolved.select("node", F.col("next").alias("end"), "hops")
    return acyclic.unionByName(cyclic, allowMissingColumns=True)
