"""Reports on the dependency graph derived from server-to-server requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lower, zeroifnull

from fleetsight.functions.signals import normalized_client_ip
from fleetsight.operators.graph import page_rank, shortest_paths_to
from fleetsight.reports.traffic import requests_per_server
from fleetsight.sources.workspace import stage


def build_call_graph(app_logs: DataFrame, servers: DataFrame) -> DataFrame:
    """Return `source` to `target` edges between registered servers, with call count as `weight`."""
    callers = servers.select(
        col("server_id").alias("source"), lower("ip_address").alias("client_ip")
    )
    return (
        app_logs.select(col("server_id").alias("target"), normalized_client_ip())
        .join(callers, "client_ip")
        .filter(col("source") != col("target"))
        .groupBy("source", "target")
        .agg(count("*").alias("weight"))
        .join(servers.select(col("server_id").alias("target")), "target", "left_semi")
    )


def find_busiest_server(app_logs: DataFrame, servers: DataFrame) -> DataFrame:
    """Return the registered server with the most requests, breaking ties by lowest ID."""
    return (
        servers.join(requests_per_server(app_logs), "server_id", "left")
        .orderBy(desc("request_count"), "server_id")
        .select("server_id")
        .limit(1)
    )


def outage_blast_radius(
    app_logs: DataFrame, servers: DataFrame, failed_servers: DataFrame | None = None
) -> DataFrame:
    """Return servers that transitively depend on `failed_servers` (default: the busiest server).

    `hops` is the shortest path length, and `via_server_id` is the next hop on that path.
    """
    failed_servers = (
        find_busiest_server(app_logs, servers)
        if failed_servers is None
        else failed_servers
    )
    roots = stage(failed_servers.select(col("server_id").alias("vertex")))
    paths = shortest_paths_to(roots, build_call_graph(app_logs, servers))
    return paths.toDF("server_id", "hops", "via_server_id")


def server_dependency_rank(app_logs: DataFrame, servers: DataFrame) -> DataFrame:
    """Score how much the fleet depends on each registered server, using call graph PageRank."""
    edges = stage(build_call_graph(app_logs, servers))
    inbound_calls = edges.groupBy(col("target").alias("vertex")).agg(
        F.sum("weight").alias("calls")
    )
    return (
        page_rank(servers.select(col("server_id").alias("vertex")), edges)
        .join(inbound_calls, "vertex", "left")
        .select(
            col("vertex").alias("server_id"),
            zeroifnull("calls").alias("calls_received"),
            "score",
        )
    )
