"""What the stored graph says about how viewers move and what goes with influence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators import companions, correlations
from relgraph.operators import degrees as deg
from relgraph.operators.iterate import cut, written
from relgraph.operators.pagerank import pagerank
from relgraph.operators.profiles import return_paths
from relgraph.plans.store_graph import stored_graph

MEASURES = ("incoming_degree", "outgoing_degree", "age", "length", "views", "rate", "ratings", "comments")


def videos_listed_together(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each stored video, the ten videos that most of the same videos list."""
    return companions.listed_together(written(stored_graph(spark, base_dir).edges, "edges"))


def influence_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the PageRank of stored videos goes along with their links, views, ratings and age."""
    g = stored_graph(spark, base_dir)
    edges = cut(g.edges)
    scores = pagerank(g.ids, edges).select("video_id", F.round("score", 9).alias("score"))
    rows = g.vertices.join(deg.degrees(g.ids, edges), "video_id").join(scores, "video_id")
    return correlations.rank_correlations(rows, "score", MEASURES)


def channel_return_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Paths of two links from an uploader's video over another uploader's back to the first uploader."""
    g = stored_graph(spark, base_dir)
    return return_paths(g.vertices, g.edges)
