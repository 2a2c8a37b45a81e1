"""Rank correlation of columns, with mean ranks for ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.iterate import written
from relgraph.operators.ranges import running_sum


def mean_ranks(rows: DataFrame, group: str, value: str, rank: str) -> DataFrame:
    """``group``, ``value`` and ``rank``: the mean rank of each distinct value in its group, from 1.

    Values are counted first, so a value on very many rows costs one row, and
    the counts are summed up in order by :func:`running_sum`.
    """
    counts = rows.groupBy(group, value).agg(F.count(F.lit(1)).alias("_n"))
    summed = written(running_sum(counts, "_n", "_before", group, value), "ranks")
    starts = summed.groupBy(group).agg(F.min("_before").alias("_start"))
    return summed.join(starts, group).select(group, value, (F.col("_before") - F.col("_start") + (F.col("_n") + 1) / 2).alias(rank))


def rank_correlations(rows: DataFrame, score: str, measures: Sequence[str]) -> DataFrame:
    """Spearman's correlation of ``score`` with each of ``measures``.

    One row for each measure: ``measure``, ``videos`` (rows where it is neither
    null nor NaN) and ``correlation``, null with fewer than two rows or if
    either side is constant.
    """
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures])
    long = written(rows.select(F.col(score).alias("score"), F.explode(pairs).alias("p")).select("score", "p.*")
                   .where("value is not null and not isnan(value)"), "measures")
    ranked = (long.join(mean_ranks(long, "measure", "value", "value_rank"), ["measure", "value"])
              .join(mean_ranks(long, "measure", "score", "score_rank"), ["measure", "score"]))
    spread = F.stddev_pop("value_rank") * F.stddev_pop("score_rank")
    found = ranked.groupBy("measure").agg(F.count(F.lit(1)).alias("videos"),
                                          F.try_divide(F.covar_pop("value_rank", "score_rank"), spread).alias("correlation"))
    names = rows.sparkSession.createDataFrame([(m,) for m in measures], "measure string")
    return names.join(found, "measure", "left").select("measure", F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"), "correlation")
