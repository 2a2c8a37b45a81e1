"""Shared steps of the corpus operators: reading, storing and running totals."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from relgraph.operators.iterate import written as stored
from relgraph.session import release_shuffles, shuffle_partitions

#: ASCII white space, which separates words.
SPACES = " \t\n\x0b\x0c\r"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def with_safe_names(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with all columns but ``used`` renamed, so that none clashes with
    those that a step adds, and the columns that undo it."""
    names = {c: c if c in used else f"column {i}" for i, c in enumerate(docs.columns)}
    return docs.toDF(*names.values()), [F.col(f"`{new}`").alias(old) for old, new in names.items()]


def utf8_size(text: Column) -> Column:
    """Bytes of ``text`` in UTF-8; 0 for null."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return (F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \t-\r]+")))
            .otherwise(F.lit(0)).cast("bigint"))


def running_totals(df: DataFrame, order: Sequence[Column], amount: str, total: str,
                   group: str | None = None) -> DataFrame:
    """Add ``total``: the sum of ``amount`` over the rows before this one.

    Rows are taken in ``order``; with ``group`` (a long column that must lead
    the order) each group starts again from 0.  Rows are range-partitioned on
    the order, so that a group with a third of all rows spreads over many
    tasks, summed within each partition, and shifted by the sums of the
    partitions before.  The order should end in a key that tells rows apart;
    rows equal in it stay in one task.
    """
    spark = df.sparkSession
    schema = StructType([*df.schema.fields, StructField(total, LongType()), StructField("_part", IntegerType())])

    def add(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, carry, last = TaskContext.get().partitionId(), 0, None
        for rows in frames:
            if not len(rows):
                continue
            amounts = rows[amount].to_numpy(np.int64)
            before = np.cumsum(amounts) - amounts
            if group is None:
                before += carry
            else:
                key = rows[group].to_numpy(np.int64)
                starts = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
                base = before[starts].copy()
                if key[0] == last:
                    base[0] -= carry
                before -= np.repeat(base, np.diff([*starts, len(key)]))
                last = key[-1]
            carry = before[-1] + amounts[-1]
            yield rows.assign(**{total: before, "_part": np.int32(part)})

    ranged = df.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
    local = stored(ranged.mapInPandas(add, schema), "running-totals")
    keys = ["_part"] if group is None else [group, "_part"]
    sums = local.groupBy(*keys).agg(F.sum(amount).alias("_sum"))
    earlier = Window.orderBy("_part") if group is None else Window.partitionBy(group).orderBy("_part")
    shifts = sums.select(*keys, F.coalesce(
        F.sum("_sum").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_shift"))
    return (local.join(shifts, keys).withColumn(total, F.col(total) + F.col("_shift"))
            .drop("_part", "_shift").select(*df.columns, total))
