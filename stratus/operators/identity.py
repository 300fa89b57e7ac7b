"""Connected components of a link graph, with Spark joins and aggregates.

Used to resolve which city keys denote one place. Every round links the
neighbours of each vertex to the smallest id among them, first towards larger
ids and then towards smaller ones. Long chains fold in half each time, so the
number of rounds grows with the logarithm of a component's size. Each round's
links are written to the shared folder and read back, which keeps the lineage
short, the size estimates real, and the work of a finished round safe from a
lost executor.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratus.session import written


def star_edges(members: DataFrame, group_cols: list[str], vertex: str) -> DataFrame:
    """Edges ``src, dst`` linking every vertex of a group to the group's smallest vertex.

    A group of n vertices gives n - 1 edges instead of n * (n - 1) pairs.
    """
    pairs = members.select(*group_cols, vertex).distinct()
    centre = pairs.groupBy(*group_cols).agg(F.min(vertex).alias("_centre"))
    return (
        pairs.join(centre, group_cols)
        .where(F.col(vertex) != F.col("_centre"))
        .select(F.col(vertex).alias("src"), F.col("_centre").alias("dst"))
    )


def _link_larger(links: DataFrame) -> DataFrame:
    """Every neighbour above a vertex is linked to the smallest id around that vertex."""
    around = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = around.groupBy("src").agg(F.min("dst").alias("_least"))
    return (
        around.join(least, "src")
        .where("dst > src")
        .select(F.col("dst").alias("src"), F.least("_least", "src").alias("dst"))
        .distinct()
    )


def _link_smaller(links: DataFrame) -> DataFrame:
    """A vertex and its neighbours below it are linked to the smallest of them."""
    least = links.groupBy("src").agg(F.min("dst").alias("_least"))
    below = links.join(least, "src").where("dst > _least").select(F.col("dst").alias("src"), F.col("_least").alias("dst"))
    return below.unionByName(least.withColumnRenamed("_least", "dst")).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``id, component`` for every vertex: the smallest id reachable from it.

    ``vertices`` has ``id``; ``edges`` has ``src, dst`` and is taken as undirected.
    Links with a null end are ignored.
    """
    links = written(
        edges.where("src <> dst")
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct(),
        "links",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("src", "dst")), F.bit_xor(F.xxhash64("dst", "src"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        links = written(_link_smaller(_link_larger(links)), "links")
    roots = links.select(F.col("src").alias("id"), F.col("dst").alias("_root"))
    return (
        vertices.select("id").distinct().join(roots, "id", "left")
        .select("id", F.coalesce("_root", "id").alias("component"))
    )
