"""Connected components of links between records.

Links are rewired until every component is a star around its least id.  One
round points each node's larger neighbours at its least neighbour, then does
the same with its smaller ones (large-star and small-star).  The number of
rounds grows with the logarithm of the longest chain, not with its length.
A node's least neighbour is an aggregate with partial results, so a node with
very many links is no single task's work.  Each round is written to the shared
folder, so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from inboxlens.session import new_run_dir


def _rewired(links: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with ``m``, the least id among u and its v."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u").select("u", "v", "m")


def _are_stars(links: DataFrame) -> bool:
    """Whether no node has two smaller neighbours, or a smaller and a larger one."""
    ends = links.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("v", F.lit(0), F.lit(1)))
    wrong = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter("up > 0 AND up + down > 1")
    return wrong.agg(F.count(F.lit(1))).first()[0] == 0


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` of every node of a link, the component being its least node.

    ``links`` may repeat and go either way; rows with a NULL end are ignored.
    A node that is linked with itself only is a component of its own.
    """
    spark = links.sparkSession
    path = new_run_dir(spark, "components")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna()
    ends = written(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(), "links")
    links, rounds = ends.filter("u != v"), 0
    while not _are_stars(links):
        large = _rewired(links.union(links.select("v", "u"))).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = _rewired(large)
        small = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m")).filter("u != v")
        rounds += 1
        links = written(small.distinct(), f"round-{rounds}")
    found = links.union(ends.select("u", "u")).union(ends.select("v", "v")).toDF("node", "component")
    return written(found.groupBy("node").agg(F.min("component").alias("component")), "components")


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, value: str) -> DataFrame:
    """Least node id of each node's component, as ``(node, component)``; nodes sharing a value belong together.

    ``nodes`` holds distinct node ids; ``edges`` holds ``(node, value)`` pairs
    (duplicates allowed).  Each value links its nodes to the least of them, so
    no pairs of nodes are formed.
    """
    edges = edges.select(node, value).dropna()
    least = edges.groupBy(value).agg(F.min(node).alias("__least"))
    found = link_components(edges.join(least, value), node, "__least")
    return (nodes.join(found, nodes[node] == found["node"], "left")
            .select(nodes[node], F.coalesce("component", nodes[node]).alias("component")))
