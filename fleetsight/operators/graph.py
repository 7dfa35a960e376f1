"""Graph algorithms on edge DataFrames with `source` and `target` columns.

Each algorithm iterates until convergence, staging intermediate state in the shared directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from fleetsight.sources.workspace import stage

# Number of iterations chained into one Spark job between convergence checks.
_ITERATIONS_PER_JOB = 12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each non-isolated `vertex` and its `component`, identified by a member vertex.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each vertex merges into the
    member of its neighbourhood with the lowest hash. The graph shrinks by a constant fraction per
    iteration regardless of topology, so even a long chain needs only O(log n) iterations.
    """
    remaining_edges = stage(_to_undirected_edges(edges))
    components = remaining_edges.toDF("vertex", "component").limit(0)
    mappings = []
    while not remaining_edges.isEmpty():
        mapping = stage(_find_min_neighbours(remaining_edges, seed=len(mappings)))
        mappings.append(mapping)
        contracted_edges = (
            remaining_edges.join(mapping.toDF("source", "new_source"), "source")
            .join(mapping.toDF("target", "new_target"), "target")
            .select(
                col("new_source").alias("source"), col("new_target").alias("target")
            )
        )
        remaining_edges = stage(_to_undirected_edges(contracted_edges))
    for mapping in reversed(mappings):
        components = mapping.join(
            components.toDF("into", "component"), "into", "left"
        ).select("vertex", coalesce("component", "into").alias("component"))
    return stage(components)


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    endpoints = ("source", "target")
    return (
        edges.filter(col("source") != col("target"))
        .select(least(*endpoints).alias("source"), greatest(*endpoints).alias("target"))
        .distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        struct(xxhash64(lit(seed), endpoint).alias("rank"), col(endpoint).alias("into"))
        for endpoint in ("source", "target")
    ]
    return (
        edges.withColumn("vertex", explode(array("source", "target")))
        .groupBy("vertex")
        .agg(F.min(least(*ranked_endpoints))["into"].alias("into"))
    )


def shortest_paths_to(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Return `vertex`, `hops` and `via` for each vertex that can reach a `vertex` in `roots`.

    `via` is the next hop on a shortest path (the smallest vertex on ties), or null for a root.
    """
    vertices = roots.select("vertex").union(edges.select("source")).distinct()
    # Self-loops carry each vertex's current best path into the next iteration.
    edges_with_loops = stage(
        edges.select("source", "target").union(vertices.select("vertex", "vertex"))
    )
    is_self_loop = col("source") == col("target")
    extended_path = struct(
        (col("path.hops") + 1).alias("hops"), col("target").alias("via")
    )
    best_path = F.min(when(is_self_loop, col("path")).otherwise(extended_path))
    null_vertex = lit(None).cast(roots.schema["vertex"].dataType)

    paths = roots.select(
        "vertex", struct(lit(0).alias("hops"), null_vertex.alias("via"))
    )
    iterations = max_hops = 0
    while max_hops == iterations:
        for _ in range(_ITERATIONS_PER_JOB):
            candidate_paths = paths.toDF("target", "path").join(
                edges_with_loops, "target"
            )
            paths = candidate_paths.groupBy("source").agg(best_path)
        paths = stage(paths.toDF("vertex", "path"))
        iterations += _ITERATIONS_PER_JOB
        max_hops = paths.agg(F.max("path.hops")).first()[0]
    return paths.select("vertex", "path.*")


def page_rank(
    vertices: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the weighted PageRank `score` of each `vertex`. `edges` needs a positive `weight`.

    Dangling vertices distribute their score uniformly, which only rescales the solution of
    `mass = 1 + damping * inflow`, so that simpler system is solved and normalised at the end.
    Each iteration's delta is at most `damping` times the previous one, which bounds the error.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    normalised_edges = edges.join(out_weights, "source").select(
        "source", "target", (col("weight") / col("outgoing")).alias("share")
    )
    # Zero-weight self-loops keep vertices with no incoming edges in the result.
    transitions = stage(
        normalised_edges.union(vertices.select("vertex", "vertex", lit(0.0)))
    )
    mass_inflow = damping * F.sum(col("mass") * col("share"))
    delta_inflow = damping * F.sum(col("gain") * col("share"))

    ranks = vertices.select("vertex", lit(1.0), lit(1.0))
    while True:
        for _ in range(_ITERATIONS_PER_JOB):
            contributions = ranks.toDF("source", "mass", "gain").join(
                transitions, "source"
            )
            ranks = contributions.groupBy("target").agg(1 + mass_inflow, delta_inflow)
        ranks = stage(ranks.toDF("vertex", "mass", "gain"))
        total_mass, last_delta = ranks.agg(F.sum("mass"), F.sum("gain")).first()
        if (
            total_mass is None
            or last_delta * damping / (1 - damping) <= tolerance * total_mass
        ):
            return ranks.select("vertex", (col("mass") / total_mass).alias("score"))
