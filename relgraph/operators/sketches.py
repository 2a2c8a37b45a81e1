"""Approximate aggregates in bounded memory: distinct counts and quantiles.

Spark's sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna style
summaries for quantiles) are partial aggregates: every task keeps a small
summary per group and only summaries are shuffled, whatever the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Relative standard deviation of the distinct-count sketch (about 16 K registers).
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, group: Sequence[str], column: str, name: str) -> DataFrame:
    """Estimated distinct non-null values of ``column`` per group, as a double."""
    return df.groupBy(*group).agg(
        F.approx_count_distinct(column, DISTINCT_RSD).cast("double").alias(name))


def approx_quantiles(df: DataFrame, group: Sequence[str], column: str, qs: Sequence[float],
                     name: str) -> DataFrame:
    """One row per group and q: a value of ``column`` near rank ``ceil(q n)``."""
    summary = df.where(F.col(column).isNotNull()).groupBy(*group).agg(
        F.percentile_approx(column, F.array(*[F.lit(q) for q in qs]), QUANTILE_ACCURACY).alias("_v"))
    q_values = F.array(*[F.lit(float(q)) for q in qs])
    return (summary.select(*group, F.posexplode("_v").alias("_i", "_x"))
            .select(*group, F.element_at(q_values, F.col("_i") + 1).alias("q"), F.col("_x").alias(name)))
