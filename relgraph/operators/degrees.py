"""Degrees of a graph, their statistics, histogram and neighbour listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.schema import DEGREE_COLUMNS


def degrees(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Per vertex: distinct successors, distinct predecessors and their sum.

    ``edges`` must be unique pairs between vertices (see
    :func:`relgraph.operators.graph.restrict_edges`), so counting rows counts
    distinct neighbours.  Out-ends, in-ends and the ids are unioned and summed
    in one aggregation on the id: a single shuffle, combined map-side, so a
    video listed by a third of all lists costs no more than any other.
    Isolated vertices get zeros; a self-loop adds one to each direction.
    """
    ends = (edges.select(F.col("src").alias("video_id"), F.lit(1).alias("o"), F.lit(0).alias("i"))
            .unionByName(edges.select(F.col("dst").alias("video_id"), F.lit(0).alias("o"), F.lit(1).alias("i")))
            .unionByName(ids.select("video_id", F.lit(0).alias("o"), F.lit(0).alias("i"))))
    counted = ends.groupBy("video_id").agg(
        F.sum("o").cast("bigint").alias("outgoing_degree"),
        F.sum("i").cast("bigint").alias("incoming_degree"))
    return with_total_degree(counted)


def with_total_degree(degree_table: DataFrame) -> DataFrame:
    """Add ``total_degree`` = out + in (a sum, so a self-loop or mutual link adds 2)."""
    return degree_table.withColumn("total_degree", F.col("outgoing_degree") + F.col("incoming_degree"))


def degree_stats(degree_table: DataFrame) -> DataFrame:
    """One row: average, maximum and minimum of out-, in- and total degree.

    An empty graph gives one row of nulls.
    """
    aggs = []
    for c in DEGREE_COLUMNS:
        aggs += [F.avg(c).alias(f"avg_{c}"), F.max(c).alias(f"max_{c}"), F.min(c).alias(f"min_{c}")]
    return degree_table.agg(*aggs)


def degree_histogram(degree_table: DataFrame) -> DataFrame:
    """How many vertices have each out-, in- and total degree value."""
    long = degree_table.select(F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_degree").alias("degree"))
        for kind in ("outgoing", "incoming", "total")])).alias("d")).select("d.*")
    return long.groupBy("kind", "degree").agg(F.count(F.lit(1)).alias("videos"))


def degree_preview(degree_table: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` rows of the degree table by video id (a top-k, no full sort)."""
    return degree_table.orderBy("video_id").limit(n)


def out_neighbors(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, neighbor)`` per out-edge, or ``(video_id, null)`` without any."""
    pairs = edges.select(F.col("src").alias("video_id"), F.col("dst").alias("neighbor"))
    return _with_lonely(ids, pairs, "src", edges)


def in_neighbors(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, neighbor)`` per in-edge, or ``(video_id, null)`` without any."""
    pairs = edges.select(F.col("dst").alias("video_id"), F.col("src").alias("neighbor"))
    return _with_lonely(ids, pairs, "dst", edges)


def _with_lonely(ids: DataFrame, pairs: DataFrame, end: str, edges: DataFrame) -> DataFrame:
    # Vertices without such an edge: an anti join on the distinct ends, so the
    # pairs themselves are never joined to the id table (a hot end stays cheap).
    ends = edges.select(F.col(end).alias("video_id")).distinct()
    lonely = ids.join(ends, "video_id", "left_anti").select(
        "video_id", F.lit(None).cast("string").alias("neighbor"))
    return pairs.unionByName(lonely)
