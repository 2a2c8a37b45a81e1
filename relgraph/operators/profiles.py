"""Profiles of the stored graph: per category, per uploader and its link shape."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.text import category_key
from relgraph.operators.iterate import written
from relgraph.operators.ranking import top_k_per_group


def with_category_key(videos: DataFrame) -> DataFrame:
    return videos.withColumn("category_key", category_key("category"))


def category_summary(videos: DataFrame) -> DataFrame:
    """Per category key: videos, distinct uploaders, total views, mean rate."""
    return with_category_key(videos).groupBy("category_key").agg(
        F.count(F.lit(1)).alias("videos"),
        F.count_distinct("uploader").alias("uploaders"),
        F.sum("views").cast("bigint").alias("total_views"),
        F.avg("rate").alias("avg_rate"))


def uploader_summary(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """Per uploader: videos, total views, mean rate and in-links to its videos.

    In-links are counted per target first (combined map-side), so a target
    listed by a third of all lists reaches the join as a single row.
    """
    in_links = edges.groupBy(F.col("dst").alias("video_id")).agg(F.count(F.lit(1)).alias("in_links"))
    return (videos.where(F.col("uploader").isNotNull())
            .join(in_links, "video_id", "left")
            .groupBy("uploader").agg(
                F.count(F.lit(1)).alias("videos"),
                F.sum("views").cast("bigint").alias("total_views"),
                F.avg("rate").alias("avg_rate"),
                F.coalesce(F.sum("in_links"), F.lit(0)).cast("bigint").alias("in_links")))


def top_videos_per_category(videos: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed videos of each category key, ties by id."""
    ranked = top_k_per_group(with_category_key(videos).where(F.col("views").isNotNull()),
                             ["category_key"], k, [F.col("views").desc(), F.col("video_id").asc()])
    return ranked.select("category_key", F.col("position").cast("int"), "video_id", "views")


def link_shape_summary(ids: DataFrame, edges: DataFrame, degree_table: DataFrame) -> DataFrame:
    """One row: vertices, edges, self-loops, mutual pairs, isolated and sink videos.

    Three one-row aggregates share one schema and are summed after a union,
    so no join of single-row frames is needed.
    """
    zero = F.lit(0).cast("bigint")
    names = ["vertices", "edges", "self_loops", "mutual_pairs", "isolated", "sinks"]

    def part(df, **vals):
        return df.select(*[(vals[n] if n in vals else zero).alias(n) for n in names])

    vertex_part = part(degree_table.agg(
        F.count(F.lit(1)).alias("v"),
        F.sum(F.when(F.col("total_degree") == 0, 1).otherwise(0)).alias("iso"),
        F.sum(F.when(F.col("outgoing_degree") == 0, 1).otherwise(0)).alias("snk")),
        vertices=F.col("v"), isolated=F.coalesce(F.col("iso"), zero), sinks=F.coalesce(F.col("snk"), zero))
    edge_part = part(edges.agg(F.count(F.lit(1)).alias("e"),
                               F.sum(F.when(F.col("src") == F.col("dst"), 1).otherwise(0)).alias("s")),
                     edges=F.col("e"), self_loops=F.coalesce(F.col("s"), zero))
    mutual = part(reciprocal_links(edges).agg(F.count(F.lit(1)).alias("m")), mutual_pairs=F.col("m"))
    both = vertex_part.unionByName(edge_part).unionByName(mutual)
    return both.agg(*[F.sum(n).cast("bigint").alias(n) for n in names])


def reciprocal_links(edges: DataFrame) -> DataFrame:
    """Unordered pairs of distinct vertices linked both ways, smaller id first.

    Each edge is keyed by its unordered pair and the pair kept when both
    directions occur: one aggregation, no self-join of the edge table.
    """
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    return (edges.where(F.col("src") != F.col("dst"))
            .groupBy(lo.alias("video_a"), hi.alias("video_b"))
            .agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") == 2).drop("_n"))


def category_link_matrix(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """Edge counts from each category key to each category key, nulls included.

    Edges are labelled with the source's key, then folded per (key, target)
    before the target join, so a popular target arrives as one row per key.
    """
    keys = with_category_key(videos).select("video_id", "category_key")
    by_src = (edges.join(keys.withColumnRenamed("video_id", "src"), "src")
              .groupBy(F.col("category_key").alias("src_category"), "dst")
              .agg(F.count(F.lit(1)).alias("n")))
    return (by_src.join(keys.select(F.col("video_id").alias("dst"), F.col("category_key").alias("dst_category")), "dst")
            .groupBy("src_category", "dst_category").agg(F.sum("n").cast("bigint").alias("edges")))


def uploader_self_links(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """Per uploader: links between two different videos it uploaded, and their
    share of all out-edges of its videos."""
    up = videos.select("video_id", "uploader")
    labelled = edges.join(up.withColumnRenamed("video_id", "src"), "src")
    out_edges = labelled.where(F.col("uploader").isNotNull()).groupBy("uploader").agg(
        F.count(F.lit(1)).alias("out_edges"))
    per_target = (labelled.where(F.col("uploader").isNotNull() & (F.col("src") != F.col("dst")))
                  .groupBy("uploader", "dst").agg(F.count(F.lit(1)).alias("n")))
    same = (per_target.join(up.select(F.col("video_id").alias("dst"), F.col("uploader").alias("dst_uploader")), "dst")
            .where(F.col("uploader") == F.col("dst_uploader"))
            .groupBy("uploader").agg(F.sum("n").cast("bigint").alias("self_links")))
    return (same.join(out_edges, "uploader")
            .select("uploader", "self_links", (F.col("self_links") / F.col("out_edges")).alias("share")))


def category_neighbor_vote(videos: DataFrame, pairs: DataFrame) -> DataFrame:
    """Suggest a category key for each vertex without one, from its neighbours.

    ``pairs`` holds distinct undirected neighbour pairs ``(a, b)`` in both
    orders.  Votes are counted per (vertex, key), the most frequent key wins,
    ties to the smallest key; a vertex with no categorised neighbour gets
    null and 0 votes.
    """
    keyed = with_category_key(videos).select("video_id", "category_key")
    missing = keyed.where(F.col("category_key").isNull()).select("video_id")
    votes = (pairs.join(missing.withColumnRenamed("video_id", "a"), "a", "left_semi")
             .join(keyed.where(F.col("category_key").isNotNull())
                   .select(F.col("video_id").alias("b"), "category_key"), "b")
             .groupBy("a", "category_key").agg(F.count(F.lit(1)).alias("votes")))
    best = votes.groupBy("a").agg(F.min(F.struct((-F.col("votes")).alias("neg"), "category_key")).alias("w"))
    return (missing.join(best.withColumnRenamed("a", "video_id"), "video_id", "left")
            .select("video_id", F.col("w.category_key").alias("suggested"),
                    F.coalesce(-F.col("w.neg"), F.lit(0)).cast("bigint").alias("votes")))


def uploader_link_matrix(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """``(src_uploader, dst_uploader, edges)``; ends without an uploader are left out.

    Edges are counted per source uploader and target video before the second
    join, so a video that many list meets it as one row per uploader.
    """
    known = videos.where(F.col("uploader").isNotNull()).select("video_id", "uploader")
    by_source = (edges.join(known.select(F.col("video_id").alias("src"), F.col("uploader").alias("src_uploader")), "src")
                 .groupBy("src_uploader", "dst").agg(F.count(F.lit(1)).alias("n")))
    return (by_source.join(known.select(F.col("video_id").alias("dst"), F.col("uploader").alias("dst_uploader")), "dst")
            .groupBy("src_uploader", "dst_uploader").agg(F.sum("n").alias("edges")))


def _power_of_ten(value: str) -> F.Column:
    """The largest of 0, 1, 10, 100, ... not above ``value``; null if negative."""
    digits = F.length(F.col(value).cast("string"))
    return F.when(F.col(value) == 0, F.lit(0)).when(F.col(value) > 0, F.rpad(F.lit("1"), digits, "0").cast("bigint"))


def frequency_tables(videos: DataFrame) -> DataFrame:
    """Counts for each subset of category key, length band and views band.

    Videos are counted once per full combination; only those counts are
    expanded to the eight subsets.
    """
    bands = {"category": "category_key", "length": "length_band", "views": "views_band"}
    cells = with_category_key(videos).select(
        "category_key", _power_of_ten("length").alias("length_band"), _power_of_ten("views").alias("views_band"))
    counts = cells.groupBy(*bands.values()).agg(F.count(F.lit(1)).alias("n"))
    return counts.cube(*bands.values()).agg(
        *[(F.grouping(c) == 0).alias(f"by_{name}") for name, c in bands.items()], F.sum("n").alias("videos")).select(
        *[f"by_{name}" for name in bands], *bands.values(), "videos")


def return_paths(videos: DataFrame, edges: DataFrame) -> DataFrame:
    """Paths ``start_id -> via_id -> end_id`` that leave an uploader and come back to it.

    Links are labelled with both uploaders and written; the join then needs
    the video between and the uploader returned to, so a video with very many
    links meets each uploader apart, and Spark can split what is left.
    """
    known = videos.where(F.col("uploader").isNotNull()).select("video_id", "uploader")
    links = written(edges.join(known.toDF("src", "src_uploader"), "src").join(known.toDF("dst", "dst_uploader"), "dst")
                    .where("src_uploader != dst_uploader"), "uploader-links")
    out = links.select(F.col("src").alias("start_id"), F.col("dst").alias("via_id"),
                       F.col("src_uploader").alias("uploader"), F.col("dst_uploader").alias("via_uploader"))
    back = links.select(F.col("src").alias("via_id"), F.col("dst").alias("end_id"), F.col("dst_uploader").alias("uploader"))
    return out.join(back, ["via_id", "uploader"]).select("start_id", "via_id", "end_id", "uploader", "via_uploader")
