"""Running figures over all rows in an order, without one task seeing them all.

Rows are cut into sorted ranges of about equal size, each small enough for one
task.  What a range needs of those before it is a row or a sum per range, a
table bounded by the number of ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.operators.iterate import written
from relgraph.session import shuffle_partitions


def in_ranges(df: DataFrame, *order: str, name: str = "_range") -> DataFrame:
    """``df`` with the number of its range in ``order``, written and read back so that ranges stay as they are."""
    ranged = df.repartitionByRange(shuffle_partitions(df.sparkSession), *order)
    return written(ranged.withColumn(name, F.spark_partition_id()), "ranges")


def running_sum(df: DataFrame, amount: str, total: str, *order: str) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over all rows before this one in ``order``, which should be unique."""
    ranged = in_ranges(df, *order)
    within = Window.partitionBy("_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range").agg(F.sum(amount).alias("_sum"))
    earlier = sums.select("_range", F.sum("_sum").over(
        Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)).alias("_earlier"))
    summed = ranged.withColumn(total, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return (summed.join(F.broadcast(earlier), "_range")  # a row for each range
            .withColumn(total, F.col(total) + F.coalesce("_earlier", F.lit(0))).drop("_range", "_earlier"))
