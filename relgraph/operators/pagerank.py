"""PageRank and its variants on a directed graph of vertex ids.

The score is the unnormalised form of Brin and Page, "The Anatomy of a
Large-Scale Hypertextual Web Search Engine" (1998):

    PR(v) = (1 - d) + d * sum(PR(u) / outdeg(u) for every edge u -> v)

Every vertex starts at ``1 - d``.  Rounds are synchronous; a vertex without
out-edges passes nothing on, so scores need not sum to the vertex count, a
vertex without in-edges scores exactly ``1 - d`` and none scores less.  The
job stops after ``max_rounds`` rounds, or after the first round whose largest
change is below ``tolerance``.

Each round is one join of the lists of targets (pre-partitioned by source)
with the score table (partitioned by vertex), one aggregation by target that
is combined on the map side, and one join back to every vertex; the new scores
are then checkpointed.  Rounds know vertices by numbers, which are shorter than
ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.hubs import Hubs
from relgraph.operators.iterate import cut_observed, pinned, written
from relgraph.operators.numbers import listed, numbered, numbered_links


def propagate(ids: DataFrame, edges: DataFrame, base: DataFrame, damping: float = 0.85,
              max_rounds: int = 20, tolerance: float = 1e-7, start: DataFrame | None = None,
              history: list | None = None) -> DataFrame:
    """Iterate ``PR = base + d * sum(PR(u)/outdeg(u))`` to ``(video_id, score)``.

    ``base`` is ``(video_id, base)`` for every vertex: the teleport term.
    ``start`` gives the initial scores (the base term by default).  When
    ``history`` is a list, one ``(round, largest change, score sum)`` tuple
    per round is appended to it.
    """
    names = numbered(ids)
    links = written(numbered_links(edges, names), "links")
    hubs = Hubs(links, "src")
    lists = listed(links, hubs)
    outdeg = links.groupBy(F.col("src").alias("number")).agg(F.count(F.lit(1)).cast("double").alias("outdeg"))
    scores = (base.withColumn("score", F.col("base")) if start is None else base.join(start, "video_id")).join(names, "video_id")
    scores = pinned(scores.join(outdeg, "number", "left")
                    .select(F.col("number").alias("video_id"), "base", "outdeg", "score"), "video_id")
    for _ in range(max_rounds):
        shares = hubs.copies(scores.select("video_id", (F.col("score") / F.col("outdeg")).alias("share")))
        contrib = (lists.join(shares, hubs.keys).select("share", F.explode("others").alias("dst"))
                   .groupBy("dst").agg(F.sum("share").alias("incoming")))
        new = (scores.join(contrib, scores.video_id == contrib.dst, "left")
               .select("video_id", "base", "outdeg",
                       (F.col("base") + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("score"),
                       F.col("score").alias("previous")))
        new, seen = cut_observed(new, change=F.max(F.abs(F.col("score") - F.col("previous"))),
                                 total=F.sum("score"))
        change = seen["change"] if seen["change"] is not None else 0.0
        if history is not None:
            history.append((len(history) + 1, float(change), float(seen["total"] or 0.0)))
        scores = new.select("video_id", "base", "outdeg", "score")
        if tolerance > 0 and change < tolerance:
            break
    return scores.select(F.col("video_id").alias("number"), "score").join(names, "number").select("video_id", "score")


def pagerank(ids: DataFrame, edges: DataFrame, damping: float = 0.85, max_rounds: int = 20,
             tolerance: float = 1e-7) -> DataFrame:
    """``(video_id, score)`` for every vertex; see the module notes."""
    base = ids.select("video_id", F.lit(round(1.0 - damping, 12)).alias("base"))
    return propagate(ids, edges, base, damping, max_rounds, tolerance)


def personalized_pagerank(ids: DataFrame, edges: DataFrame, seeds: DataFrame, damping: float = 0.85,
                          max_rounds: int = 20, tolerance: float = 1e-7) -> DataFrame:
    """PageRank that restarts only at ``seeds`` (a frame of ``video_id``).

    Each seed gets ``(1 - d) / |S|`` as its teleport term and start score,
    every other vertex 0.  An empty seed set gives all zeros.
    """
    seed_ids = seeds.select("video_id").distinct().join(ids, "video_id", "left_semi")
    n = seed_ids.count()
    share = (1.0 - damping) / n if n else 0.0
    marked = seed_ids.select("video_id", F.lit(True).alias("is_seed"))
    base = (ids.join(marked, "video_id", "left")
            .select("video_id", F.when(F.col("is_seed"), F.lit(share)).otherwise(F.lit(0.0)).alias("base")))
    return propagate(ids, edges, base, damping, max_rounds, tolerance)


def ranking_order():
    """Score descending, ties by video id ascending."""
    return [F.col("score").desc(), F.col("video_id").asc()]


def report_line(position="position", video_id="video_id", score="score"):
    """``'<position>. Video: <id>, PageRank Score: <score>'``, 6 decimals."""
    return F.format_string("%d. Video: %s, PageRank Score: %.6f", F.col(position), F.col(video_id), F.col(score))


def write_back(videos: DataFrame, scores: DataFrame, column: str = "page_rank") -> DataFrame:
    """Every vertex row with ``column`` replaced by its score (earlier values dropped)."""
    cols = videos.columns
    return (videos.drop(column).join(scores.select("video_id", F.col("score").alias(column)), "video_id", "left")
            .select(*cols))
