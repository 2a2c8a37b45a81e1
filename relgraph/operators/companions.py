"""Videos that the same videos list: an exact top-k similarity join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.iterate import written
from relgraph.operators.ranking import top_k_per_group


def listed_together(edges: DataFrame, k: int = 10) -> DataFrame:
    """For each listed video, the ``k`` most similar ones: common listers over all listers of both.

    ``edges`` has unique ``(src, dst)`` pairs.  Videos with the very same
    listers are as similar to any other video, so only one of each such group
    is paired; in a list of very many videos most are listed nowhere else and
    form one group.  Groups are told apart by their number of listers and 128
    bits of hashes.  The rest is one join of the lists with themselves, in which
    Spark can split a long list, and counts that are combined before the
    shuffle.  Ties go to more common listers, then to the smaller id.
    """
    marks = edges.groupBy(F.col("dst").alias("video_id")).agg(
        F.count(F.lit(1)).alias("listers"), F.bit_xor(F.xxhash64("src")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("second"), "src")).alias("h2"))
    groups = marks.groupBy("listers", "h1", "h2").agg(F.min("video_id").alias("leader"))
    videos = written(marks.join(groups, ["listers", "h1", "h2"]).select("video_id", "leader", "listers"), "lister-groups")

    leaders = videos.where("video_id = leader").select(F.col("video_id").alias("dst"), "listers")
    lists = written(edges.join(leaders, "dst").select("src", "dst", "listers"), "leaders-lists")
    a, b = lists.alias("a"), lists.alias("b")
    together = (a.join(b, (F.col("a.src") == F.col("b.src")) & (F.col("a.dst") < F.col("b.dst")))
                .groupBy(F.col("a.dst").alias("x"), F.col("a.listers").alias("nx"), F.col("b.dst").alias("y"), F.col("b.listers").alias("ny"))
                .agg(F.count(F.lit(1)).alias("together")))
    both = together.select("together", (F.col("together") / (F.col("nx") + F.col("ny") - F.col("together"))).alias("similarity"),
                           F.explode(F.array(F.struct(F.col("x").alias("leader"), F.col("y").alias("near")),
                                             F.struct(F.col("y").alias("leader"), F.col("x").alias("near")))).alias("pair"))
    own = leaders.select(F.col("listers").alias("together"), F.lit(1.0).alias("similarity"),
                         F.col("dst").alias("leader"), F.col("dst").alias("near"))
    best = [F.desc("similarity"), F.desc("together")]
    # One more than k, as a video is among the members of its own group.
    near = top_k_per_group(both.select("pair.*", "together", "similarity").unionByName(own), ["leader"], k + 1, [*best, F.col("near")])
    members = top_k_per_group(videos.select(F.col("leader").alias("near"), F.col("video_id").alias("companion")), ["near"], k + 1,
                              [F.col("companion")], "_n").drop("_n")
    choices = top_k_per_group(near.drop("position").join(members, "near"), ["leader"], k + 1, [*best, F.col("companion")])
    pairs = videos.select("video_id", "leader").join(written(choices.drop("position", "near"), "companions"), "leader")
    found = top_k_per_group(pairs.where("video_id != companion"), ["video_id"], k, [*best, F.col("companion")])
    return found.select("video_id", F.col("position").cast("int").alias("position"), "companion", "together", "similarity")
