"""The graph as two DataFrames: vertex ids and directed edges between them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.edges import resolve_targets


@dataclass
class Graph:
    """``vertices`` has ``video_id`` (unique) and any properties; ``edges`` has
    ``src`` and ``dst``, unique pairs whose ends are both vertices."""

    vertices: DataFrame
    edges: DataFrame

    @property
    def ids(self) -> DataFrame:
        return self.vertices.select("video_id")

    def persist(self) -> "Graph":
        return Graph(self.vertices.persist(), self.edges.persist())

    def unpersist(self) -> None:
        self.vertices.unpersist()
        self.edges.unpersist()


def restrict_edges(edges: DataFrame, ids: DataFrame, unique: bool = False) -> DataFrame:
    """Edges whose both ends are vertices; distinct unless already ``unique``.

    Repeats go before the joins, so that nothing after a join needs its rows
    kept together and Spark can split a hot end.
    """
    pairs = edges.select("src", "dst")
    return resolve_targets(resolve_targets(pairs if unique else pairs.distinct(), ids, "src"), ids, "dst")


def project_graph(vertices: DataFrame, edges: DataFrame, edges_unique: bool = False) -> Graph:
    """Keep only vertex ids (and given properties) and the edges between them."""
    return Graph(vertices, restrict_edges(edges, vertices.select("video_id"), edges_unique))


def undirected_pairs(edges: DataFrame) -> DataFrame:
    """Neighbour pairs ``(a, b)`` in both orders: a != b linked either way, distinct."""
    both = (edges.select(F.col("src").alias("a"), F.col("dst").alias("b"))
            .unionByName(edges.select(F.col("dst").alias("a"), F.col("src").alias("b"))))
    return both.where(F.col("a") != F.col("b")).distinct()


def undirected_edges(edges: DataFrame) -> DataFrame:
    """Each undirected link once, as ``(a, b)`` with a < b; self-loops dropped."""
    lo = F.least("src", "dst")
    hi = F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .select(lo.alias("a"), hi.alias("b")).distinct())
