"""Triangles, local clustering and two-hop reach.

Triangles use the degree-ordered node iterator of Suri and Vassilvitskii,
"Counting Triangles and the Curse of the Last Reducer" (2011).  Every
undirected link is oriented from the lower-ranked end to the higher-ranked
one, rank being (degree, id).  A triangle is then found once, at its
lowest-ranked vertex, by pairing two of that vertex's higher-ranked
neighbours and checking the closing link.  A vertex has at most
sqrt(2m) higher-ranked neighbours, so no vertex, however popular, produces
more than O(m) pairs, and the most popular vertices produce none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.graph import undirected_edges


def _oriented(und: DataFrame) -> tuple[DataFrame, DataFrame]:
    ends = und.select(F.col("a").alias("video_id")).unionByName(und.select(F.col("b").alias("video_id")))
    degree = ends.groupBy("video_id").agg(F.count(F.lit(1)).alias("degree"))
    da = degree.select(F.col("video_id").alias("a"), F.col("degree").alias("da"))
    db = degree.select(F.col("video_id").alias("b"), F.col("degree").alias("db"))
    ranked = und.join(da, "a").join(db, "b")
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = ranked.select(
        F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
        F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
        F.when(a_first, F.col("db")).otherwise(F.col("da")).alias("hi_degree"))
    return oriented, degree


def triangles(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, degree, triangles)`` in the undirected view, self-loops ignored."""
    und = undirected_edges(edges).persist()
    oriented, degree = _oriented(und)
    oriented = oriented.persist()
    x = oriented.select("lo", F.col("hi").alias("x"), F.col("hi_degree").alias("dx"))
    y = oriented.select("lo", F.col("hi").alias("y"), F.col("hi_degree").alias("dy"))
    wedges = x.join(y, "lo").where(F.col("x") < F.col("y"))
    x_first = (F.col("dx") < F.col("dy")) | ((F.col("dx") == F.col("dy")) & (F.col("x") < F.col("y")))
    closing = wedges.select("lo", "x", "y",
                            F.when(x_first, F.col("x")).otherwise(F.col("y")).alias("p"),
                            F.when(x_first, F.col("y")).otherwise(F.col("x")).alias("q"))
    found = closing.join(oriented.select(F.col("lo").alias("p"), F.col("hi").alias("q")), ["p", "q"], "left_semi")
    corners = found.select(F.explode(F.array("lo", "x", "y")).alias("video_id"))
    counted = corners.groupBy("video_id").agg(F.count(F.lit(1)).alias("triangles"))
    return (ids.join(degree, "video_id", "left").join(counted, "video_id", "left")
            .select("video_id", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"),
                    F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def clustering_coefficient(triangle_table: DataFrame) -> DataFrame:
    """Per vertex ``2t / (d (d - 1))`` (null below 2 neighbours), plus one row
    with a null id holding the mean over vertices with 2 or more neighbours."""
    d, t = F.col("degree"), F.col("triangles")
    coeff = F.when(d >= 2, (F.lit(2.0) * t) / (d * (d - 1)))
    per_vertex = triangle_table.select("video_id", coeff.alias("coefficient"))
    overall = per_vertex.agg(F.avg("coefficient").alias("coefficient")).select(
        F.lit(None).cast("string").alias("video_id"), "coefficient")
    return per_vertex.unionByName(overall)


def two_hop_reach(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, reach_1, reach_2)``: distinct others within one and two links.

    Two-step paths v -> u -> w are joined on the middle vertex.  Their number
    is bounded by the edge count times the largest out-degree (the length of
    a related list), whatever the in-degree of u; adaptive execution splits
    the join partition of a much-listed middle vertex.
    """
    step = edges.where(F.col("src") != F.col("dst")).select("src", "dst")
    first = step.select(F.col("src").alias("v"), F.col("dst").alias("u"))
    second = step.select(F.col("src").alias("u"), F.col("dst").alias("w"))
    two = first.join(second, "u").where(F.col("v") != F.col("w")).select("v", "w")
    reach = (first.select("v", F.col("u").alias("w"), F.lit(1).alias("one"))
             .unionByName(two.select("v", "w", F.lit(0).alias("one")))
             .groupBy("v", "w").agg(F.max("one").alias("one")))
    counted = reach.groupBy(F.col("v").alias("video_id")).agg(
        F.sum("one").cast("bigint").alias("reach_1"), F.count(F.lit(1)).alias("reach_2"))
    return (ids.join(counted, "video_id", "left")
            .select("video_id", F.coalesce("reach_1", F.lit(0)).cast("bigint").alias("reach_1"),
                    F.coalesce("reach_2", F.lit(0)).cast("bigint").alias("reach_2")))
