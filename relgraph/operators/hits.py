"""Hub and authority scores (Kleinberg, "Authoritative Sources in a
Hyperlinked Environment", 1999)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.hubs import Hubs
from relgraph.operators.iterate import cut, pinned


def hits(ids: DataFrame, edges: DataFrame, rounds: int = 20) -> DataFrame:
    """``(video_id, hub, authority)`` after ``rounds`` rounds.

    Both scores start at 1.  A round sets authority(v) to the sum of the hub
    scores of the vertices listing v, then hub(v) to the sum of the new
    authorities of the vertices v lists, then scales each vector to unit
    Euclidean length (a zero vector stays).  The two norms are summed from the
    round's checkpoint, so tasks that run again are not counted twice.
    """
    by_src = pinned(edges.select("src", "dst"), "src")
    hubs = Hubs(edges, "dst")
    by_dst = pinned(hubs.deal(edges.select("src", "dst")), *hubs.keys)
    scores = pinned(ids.select("video_id", F.lit(1.0).alias("hub"), F.lit(1.0).alias("authority")), "video_id")
    for _ in range(rounds):
        auth = (by_src.join(scores.select(F.col("video_id").alias("src"), "hub"), "src")
                .groupBy(F.col("dst").alias("video_id")).agg(F.sum("hub").alias("a")))
        # One checkpoint per round: the authority aggregate feeds both the hub
        # sums and the round's output, and the plan shares its exchange.
        auth = (scores.select("video_id").join(auth, "video_id", "left")
                .select("video_id", F.coalesce("a", F.lit(0.0)).alias("authority")))
        hub = (by_dst.join(hubs.copies(auth), hubs.keys)
               .groupBy(F.col("src").alias("video_id")).agg(F.sum("authority").alias("h")))
        both = cut(auth.join(hub, "video_id", "left")
                   .select("video_id", F.coalesce("h", F.lit(0.0)).alias("hub"), "authority"))
        norms = both.agg(F.sum(F.col("hub") * F.col("hub")).alias("h"),
                         F.sum(F.col("authority") * F.col("authority")).alias("a")).first()
        nh = math.sqrt(norms["h"] or 0.0) or 1.0
        na = math.sqrt(norms["a"] or 0.0) or 1.0
        scores = both.select("video_id", (F.col("hub") / F.lit(nh)).alias("hub"),
                             (F.col("authority") / F.lit(na)).alias("authority"))
    return scores.select("video_id", "hub", "authority")
