"""Monte Carlo PageRank: random walks over the link graph, counted by vertex."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from relgraph.operators.iterate import cut_observed, pinned

_STEPS = 1 << 30  # distinct values of a random share


def monte_carlo_pagerank(ids: DataFrame, edges: DataFrame, walks_per_vertex: int = 16,
                         damping: float = 0.85, seed: int = 7) -> DataFrame:
    """``(video_id, score)`` estimated from random walks with restart.

    Avrachenkov et al., "Monte Carlo methods in PageRank computation" (2007),
    complete-path variant: ``walks_per_vertex`` walks start at every vertex;
    a walk continues with probability ``damping`` and stops at a vertex
    without successors.  The unnormalised score is
    ``(1 - d) * visits(v) / walks_per_vertex``, whose expectation is the
    fixpoint of ``PR = (1 - d) + d * sum(PR(u) / outdeg(u))``.

    Walkers at one vertex are alike, so only their number is kept, and a
    vertex where a third of them meet is still one row.  They leave in equal
    numbers along each link; those left over take different links from a
    random one on.  Each walker is still as likely to take any link, and the
    scores vary less than with independent choices.  Random numbers are
    hashes of seed, step and vertex, so reruns agree.
    """
    listed = Window.partitionBy("src")
    links = pinned(edges.select("src", "dst", (F.row_number().over(listed.orderBy("dst")) - 1).alias("place"),
                                F.count(F.lit(1)).over(listed).alias("links")), "src")
    start = F.lit(walks_per_vertex).cast("bigint")
    state = pinned(ids.select("video_id", start.alias("walkers"), start.alias("visits")), "video_id")
    step, seen = 0, {"walking": 1}
    while seen["walking"]:
        step += 1
        chance = _random(seed, step, "stay", "video_id", F.lit(_STEPS)) / _STEPS
        staying = state.select(F.col("video_id").alias("src"),
                               F.floor(F.col("walkers") * damping + chance).alias("n")).where("n > 0")
        turn = F.pmod(F.col("place") + _random(seed, step, "turn", "src", F.col("links")), F.col("links"))
        moved = (links.join(staying, "src")
                 .select(F.col("dst").alias("video_id"), (F.expr("n div links") + (turn < F.expr("n % links")).cast("int")).alias("n"))
                 .groupBy("video_id").agg(F.sum("n").alias("came")))
        came = F.coalesce("came", F.lit(0))
        state, seen = cut_observed(state.join(moved, "video_id", "left").select(
            "video_id", came.alias("walkers"), (F.col("visits") + came).alias("visits")), walking=F.max("walkers"))
    return state.select("video_id", (F.col("visits") * F.lit((1.0 - damping) / walks_per_vertex)).alias("score"))


def _random(seed: int, step: int, use: str, vertex: str, below: Column) -> Column:
    """A whole number from 0 to ``below - 1``, fixed by seed, step, use and vertex."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(step), F.lit(use), F.col(vertex)), below)
