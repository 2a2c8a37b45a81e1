"""k-core decomposition by distributed h-index iteration.

Montresor, De Pellegrini and Miorandi, "Distributed k-Core Decomposition"
(2011): every vertex starts with its degree as estimate; each round it takes
the h-index of its neighbours' estimates (the largest k such that at least k
neighbours have an estimate of k or more), never rising.  The estimates
converge to the core numbers.

A round never collects a vertex's neighbour list: neighbour estimates are
counted per (vertex, value), a running count from the largest value down
gives, for each value x, how many neighbours reach x, and the h-index is
the largest ``min(x, count)``, capped by the vertex's own estimate.  Only
vertices with a large estimate have many neighbours with large estimates,
so the number of distinct values per vertex stays small (about sqrt(2m)).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.operators.graph import undirected_pairs
from relgraph.operators.hubs import Hubs
from relgraph.operators.iterate import cut_observed, pinned, written
from relgraph.operators.numbers import listed, numbered, numbered_links


def k_core(ids: DataFrame, edges: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(video_id, core)`` in the undirected view; isolated vertices get 0."""
    names = numbered(ids)
    pairs = undirected_pairs(numbered_links(edges, names))
    links = written(pairs.select(F.col("a").alias("src"), F.col("b").alias("dst")), "pairs")
    hubs = Hubs(links, "src")
    lists = listed(links, hubs)
    degree = links.groupBy(F.col("src").alias("video_id")).agg(F.count(F.lit(1)).alias("d"))
    est = pinned(names.select(F.col("number").alias("video_id")).join(degree, "video_id", "left")
                 .select("video_id", F.coalesce("d", F.lit(0)).cast("bigint").alias("core")), "video_id")
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        # Neighbour values are counted per (vertex, value) straight from the
        # edge join, combined map-side; the vertex's own estimate caps the
        # h-index afterwards (min(own, h) equals the h-index of capped values).
        offers = (lists.join(hubs.copies(est.select("video_id", F.col("core").alias("x"))), hubs.keys)
                  .select("x", F.explode("others").alias("dst"))
                  .groupBy("dst", "x").agg(F.count(F.lit(1)).alias("n")))
        running = F.sum("n").over(Window.partitionBy("dst").orderBy(F.col("x").desc()))
        h = (offers.withColumn("reach", running)
             .groupBy(F.col("dst").alias("video_id"))
             .agg(F.max(F.least("x", "reach")).alias("h")))
        new = (est.join(h, "video_id", "left")
               .select("video_id", F.least("core", F.coalesce("h", F.lit(0))).cast("bigint").alias("core"),
                       F.col("core").alias("_old")))
        new, seen = cut_observed(new, changed=F.max((F.col("core") != F.col("_old")).cast("int")))
        changed = seen["changed"] or 0
        est = new.select("video_id", "core")
        if not changed:
            break
    found = names.join(est.withColumnRenamed("video_id", "number"), "number").select("video_id", "core")
    return ids.join(found, "video_id", "left").select("video_id", F.coalesce("core", F.lit(0)).cast("bigint").alias("core"))
