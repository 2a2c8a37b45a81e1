"""A vector for each video: random projections passed along related links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relgraph.operators.iterate import written

_UNIT = 1 << 20  # vectors are kept in whole steps of 1 / _UNIT, so sums don't depend on their order


def _scaled(vector: Column) -> Column:
    """``vector`` with length one, in steps of ``1 / _UNIT``."""
    norm = F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))
    return F.transform(vector, lambda x: F.coalesce(F.round(F.try_divide(x * F.lit(float(_UNIT)), norm)).cast("bigint"), F.lit(0)))


def link_embeddings(ids: DataFrame, pairs: DataFrame, size: int = 32, rounds: int = 3) -> DataFrame:
    """``video_id`` and ``embedding``, a vector of ``size`` floats with length one.

    Every video starts with random signs drawn from its id.  In each round it
    takes the sum of its neighbours' vectors, those with many neighbours
    counting less, and the rounds are added up (FastRP, Chen et al. 2019).
    Videos with common surroundings so get similar vectors.  ``pairs`` has both
    orders of each link between two videos.  A video without links keeps its
    start vector.  Runs on the same graph agree exactly.
    """
    place = range(size)
    signs = F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(F.xxhash64(i, "video_id") % 2 == 0, 1).otherwise(-1))
    counts = pairs.groupBy(F.col("a").alias("video_id")).agg(F.count(F.lit(1)).alias("n"))
    state = written(ids.join(counts, "video_id", "left").select(
        "video_id", (1 / F.sqrt(F.coalesce("n", F.lit(1)))).alias("weight"), _scaled(signs).alias("vector"),
        F.array_repeat(F.lit(0).cast("bigint"), size).alias("total")), "embedding")
    for _ in range(rounds):
        sent = state.select(F.col("video_id").alias("b"), F.transform(
            "vector", lambda x: F.round(x * F.col("weight")).cast("bigint")).alias("sent"))
        taken = pairs.join(sent, "b").groupBy(F.col("a").alias("video_id")).agg(F.array(*[F.sum(F.col("sent")[i]) for i in place]).alias("taken"))
        passed = taken.select("video_id", _scaled(F.col("taken")).alias("passed"))
        kept = state.join(passed, "video_id", "left").withColumn("vector", F.coalesce("passed", "vector"))
        state = written(kept.select("video_id", "weight", "vector", F.zip_with("total", "vector", lambda x, y: x + y).alias("total")), "embedding")
    return state.select("video_id", F.transform(_scaled(F.col("total")), lambda x: (x / _UNIT).cast("float")).alias("embedding"))
