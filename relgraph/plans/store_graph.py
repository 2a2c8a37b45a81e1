"""Reading the stored graph and the per-vertex measures built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators import degrees as deg
from relgraph.operators.graph import Graph, project_graph
from relgraph.sources import tables


def stored_graph(spark: SparkSession, base_dir: str) -> Graph:
    """The stored graph: video_nodes ids, and related_links pairs between them,
    distinct."""
    return project_graph(tables.video_nodes(spark, base_dir), tables.related_links(spark, base_dir))


def graph_from_store(spark: SparkSession, store_root: str) -> Graph:
    """The current versions of a store written by the load jobs, as a graph."""
    from relgraph.sources import store
    return project_graph(store.read_current(spark, store_root, store.VERTICES),
                         store.read_current(spark, store_root, store.EDGES))


#: Links out of and into each video.
DEGREE_QUERY = """
SELECT video_id, count_if(src = video_id) AS outgoing_degree, count_if(dst = video_id) AS incoming_degree
FROM videos LEFT JOIN (SELECT src, dst, explode(array_distinct(array(src, dst))) AS video_id FROM links) USING (video_id)
GROUP BY video_id
"""


def query_graph(graph: Graph, text: str) -> DataFrame:
    """Answer a SQL query over the views ``videos`` (every vertex column) and ``links`` (``src``, ``dst``).

    The views belong to the session and replace earlier ones of these names.
    """
    graph.vertices.createOrReplaceTempView("videos")
    graph.edges.createOrReplaceTempView("links")
    return graph.vertices.sparkSession.sql(text)


def ad_hoc_graph_query(spark: SparkSession, base_dir: str, text: str = DEGREE_QUERY) -> DataFrame:
    """The rows of any SQL query over the stored videos and links."""
    return query_graph(stored_graph(spark, base_dir), text)


def video_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-video out-, in- and total degree of the stored graph, zeros included."""
    g = stored_graph(spark, base_dir)
    return deg.degrees(g.ids, g.edges)


def degree_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many stored videos have each out-, in- and total degree."""
    return deg.degree_histogram(video_degrees(spark, base_dir))


def degree_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 rows of the degree table with the smallest video ids."""
    return deg.degree_preview(video_degrees(spark, base_dir))


def out_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored video with each successor, or with null when it lists none."""
    g = stored_graph(spark, base_dir)
    return deg.out_neighbors(g.ids, g.edges)


def in_neighbors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored video with each predecessor, or with null when none lists it."""
    g = stored_graph(spark, base_dir)
    return deg.in_neighbors(g.ids, g.edges)


def count_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    """The number of distinct vertex ids in the store."""
    return tables.video_nodes(spark, base_dir).agg(F.count_distinct("video_id").alias("node_count"))


def explode_related_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored video's packed related list, one row per listed piece."""
    from relgraph.operators.edges import explode_related_ids as explode
    return explode(tables.video_nodes(spark, base_dir))


def link_shape_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One-row shape report of the stored graph."""
    from relgraph.operators.profiles import link_shape_summary as shape
    g = stored_graph(spark, base_dir)
    edges = g.edges.persist()
    return shape(g.ids, edges, deg.degrees(g.ids, edges))


def reciprocal_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of distinct stored videos that list each other."""
    from relgraph.operators.profiles import reciprocal_links as recip
    return recip(stored_graph(spark, base_dir).edges)


def category_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per category key: videos, uploaders, total views and average rating."""
    from relgraph.operators.profiles import category_summary as summary
    return summary(tables.video_nodes(spark, base_dir))


def uploader_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploader: videos, total views, average rating and in-links received."""
    from relgraph.operators.profiles import uploader_summary as summary
    g = stored_graph(spark, base_dir)
    return summary(g.vertices, g.edges)


def top_videos_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most viewed stored videos of each category key."""
    from relgraph.operators.profiles import top_videos_per_category as top
    return top(tables.video_nodes(spark, base_dir))


def category_link_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edge counts between category keys of the stored graph."""
    from relgraph.operators.profiles import category_link_matrix as matrix
    g = stored_graph(spark, base_dir)
    return matrix(g.vertices, g.edges)


def uploader_link_matrix_top(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links from each uploader's videos to each uploader's, to find channels that list each other."""
    from relgraph.operators.profiles import uploader_link_matrix
    g = stored_graph(spark, base_dir)
    return uploader_link_matrix(g.vertices, g.edges)


def video_frequency_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored videos counted by category, length and views, alone and combined."""
    from relgraph.operators.profiles import frequency_tables
    return frequency_tables(tables.video_nodes(spark, base_dir))


def uploader_self_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per uploader, links between two different videos of that uploader."""
    from relgraph.operators.profiles import uploader_self_links as self_links
    g = stored_graph(spark, base_dir)
    return self_links(g.vertices, g.edges)


def category_neighbor_vote(spark: SparkSession, base_dir: str) -> DataFrame:
    """A suggested category for each uncategorised video, from its neighbours."""
    from relgraph.operators.graph import undirected_pairs
    from relgraph.operators.profiles import category_neighbor_vote as vote
    g = stored_graph(spark, base_dir)
    return vote(g.vertices, undirected_pairs(g.edges))


def implied_edges(videos: DataFrame) -> DataFrame:
    """Edges the stored vertex lists imply: tokens naming a stored id, distinct."""
    from relgraph.operators.edges import build_edges as build
    return build(videos.select("video_id", "related_ids"), videos.select("video_id"))


def stale_and_missing_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored edges no current list backs ('stale') and implied edges not yet
    stored ('missing')."""
    from relgraph.operators.edges import edge_diff
    stored = tables.related_links(spark, base_dir)
    return edge_diff(stored, implied_edges(tables.video_nodes(spark, base_dir)), "stale", "missing", "status")
