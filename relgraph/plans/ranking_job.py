"""The ranking job: PageRank every stored video, list, write back, report."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators import pagerank as pr
from relgraph.operators.graph import Graph
from relgraph.operators.profiles import with_category_key
from relgraph.operators.ranking import global_positions, top_k, top_k_per_group
from relgraph.plans.store_graph import stored_graph
from relgraph.session import new_work_dir
from relgraph.sources import store, tables


@dataclass
class RankingReport:
    scores: DataFrame          # video_id, score
    listing: DataFrame         # video_id, score, position (all vertices)
    top10: DataFrame           # position, video_id, score
    written: DataFrame | None  # the new vertex version, page_rank replaced
    written_count: int | None  # scores written


def graph_scores(graph: Graph, damping: float = 0.85, max_rounds: int = 20,
                 tolerance: float = 1e-7) -> DataFrame:
    return pr.pagerank(graph.ids, graph.edges, damping, max_rounds, tolerance)


def run_ranking_job(graph: Graph, store_root: str | None = None, damping: float = 0.85,
                    max_rounds: int = 20, tolerance: float = 1e-7) -> RankingReport:
    """Rank once and reuse the checkpointed scores for every output.

    With ``store_root`` the vertices are written back as a new version of
    the store's vertex table, the old version staying intact.
    """
    scores = graph_scores(graph, damping, max_rounds, tolerance)
    listing = global_positions(scores, pr.ranking_order())
    top10 = top_k(scores, 10, pr.ranking_order()).select("position", "video_id", "score")
    written = count = None
    if store_root is not None:
        path = store.write_version(pr.write_back(graph.vertices, scores), store_root, store.VERTICES)
        written = graph.vertices.sparkSession.read.parquet(path)
        count = written.where(F.col("page_rank").isNotNull()).count()
    return RankingReport(scores, listing, top10, written, count)


def pagerank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored video with its score and position (score descending, id)."""
    g = stored_graph(spark, base_dir)
    report = run_ranking_job(g, new_work_dir(spark, "ranking"))
    return report.listing.select("video_id", "score", "position")


def pagerank_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-ranked stored videos, numbered from one."""
    g = stored_graph(spark, base_dir)
    return top_k(graph_scores(g), 10, pr.ranking_order()).select("position", "video_id", "score")


def pagerank_report_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The full listing as numbered text lines, also written as a text file.

    The written folder holds one file with all lines in position order, which
    one task sorts and streams out.
    """
    g = stored_graph(spark, base_dir)
    listing = global_positions(graph_scores(g), pr.ranking_order())
    lines = listing.select("position", "video_id", pr.report_line().alias("line"))
    out_dir = out_dir or new_work_dir(spark, "report")
    (lines.select("position", "line").repartition(1).sortWithinPartitions("position")
     .select("line").write.mode("errorifexists").text(out_dir))
    return lines


def pagerank_write_back(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every stored vertex row with page_rank replaced by its new score.

    Written as a new version of the vertex table; the count of scores written
    is compared with the vertex count, and a difference fails the job.
    """
    g = stored_graph(spark, base_dir)
    scores = graph_scores(g)
    root = store_root or new_work_dir(spark, "store")
    path = store.write_version(pr.write_back(tables.video_nodes(spark, base_dir), scores), root, store.VERTICES)
    written = spark.read.parquet(path)
    counts = written.agg(F.count("page_rank").alias("scores"), F.count(F.lit(1)).alias("vertices")).first()
    if counts["scores"] != counts["vertices"]:
        raise RuntimeError(f"{counts['scores']} scores were written for {counts['vertices']} vertices")
    return written


def pagerank_top3_per_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three best-ranked stored videos of each category key."""
    g = stored_graph(spark, base_dir)
    scores = graph_scores(g)
    keyed = with_category_key(g.vertices).select("video_id", "category_key").join(scores, "video_id")
    best = top_k_per_group(keyed, ["category_key"], 3, pr.ranking_order())
    return best.select("category_key", F.col("position").cast("int"), "video_id", "score")


def personalized_pagerank(spark: SparkSession, base_dir: str, uploader: str = "tallowfinch_tv",
                          seeds: DataFrame | None = None) -> DataFrame:
    """PageRank restarting only at the seed videos (by default one uploader's)."""
    g = stored_graph(spark, base_dir)
    if seeds is None:
        seeds = g.vertices.where(F.col("uploader") == F.lit(uploader)).select("video_id")
    return pr.personalized_pagerank(g.ids, g.edges, seeds)


def pagerank_convergence(spark: SparkSession, base_dir: str, damping: float = 0.85, max_rounds: int = 20,
                         tolerance: float = 1e-7) -> DataFrame:
    """Per round of the ranking job on the stored graph: the largest score
    change and the score sum, to tune the round limit and the tolerance.

    The figures are observed on the job that materialises each round, so
    they cost no extra pass; the result has one row per round run.
    """
    g = stored_graph(spark, base_dir)
    history: list = []
    base = g.ids.select("video_id", F.lit(round(1.0 - damping, 12)).alias("base"))
    pr.propagate(g.ids, g.edges, base, damping, max_rounds, tolerance, history=history)
    return spark.createDataFrame(history, "round int, max_change double, score_sum double")
