"""Shards cut from a Hilbert curve over document metadata.

A file that holds neighbouring points of a space-filling curve covers a
narrow range of every dimension at once, so a reader that filters on any of
them skips most files by their minimum and maximum.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import running_totals, table, utf8_size, with_safe_names

_PREFIX_BYTES = 7  # as many as fit a signed 64-bit number


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each column of ``cells``.

    ``cells`` has one row per dimension, with values below ``2**bits``.
    The coordinates are turned into the transposed index (Skilling 2004) and
    its bits interleaved.
    """
    x = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        bit, low = 1 << level, (1 << level) - 1
        for i in range(len(x)):
            inverted = (x[i] & bit) != 0
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(inverted, low, swapped)
            if i:
                x[i] ^= swapped
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] & (1 << level), (1 << level) - 1, 0)
    x ^= flip
    index = np.zeros(x.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in x:
            index = (index << 1) | ((axis >> level) & 1)
    return index


def _numbers(docs: DataFrame, dimensions: Sequence[str]) -> list[Column]:
    """Each dimension as a long that keeps its order.

    Text becomes the number formed by the bytes after the prefix that all
    values share, which the smallest and largest value reveal.
    """
    texts = [c for c in dimensions if docs.schema[c].dataType.typeName() == "string"]
    ends = docs.agg(*[f(c).alias(f"{f.__name__}_{i}") for i, c in enumerate(texts) for f in (F.min, F.max)]).first() if texts else None
    out = []
    for c in dimensions:
        if c not in texts:
            out.append(F.col(c).cast("bigint"))
            continue
        i = texts.index(c)
        shared = os.path.commonprefix([(ends[f"{f}_{i}"] or "").encode() for f in ("min", "max")])
        part = F.hex(F.substring(F.encode(F.col(c), "utf-8"), len(shared) + 1, _PREFIX_BYTES))
        out.append(F.conv(F.rpad(part, 2 * _PREFIX_BYTES, "0"), 16, 10).cast("bigint"))
    return out


def curve_positions(docs: DataFrame, dimensions: Sequence[str], bits: int = 5) -> DataFrame:
    """Add ``curve``, the Hilbert index of the row's quantised ``dimensions``.

    Each dimension is cut at quantiles of all rows into ``2**bits`` cells of
    about equal row counts; nulls share the lowest cell, and a value that
    fills several quantiles takes the lowest of their cells.
    """
    names = [f"_dimension_{i}" for i in range(len(dimensions))]
    rows = docs.withColumns(dict(zip(names, _numbers(docs, dimensions))))
    steps = [i / 2 ** bits for i in range(1, 2 ** bits)]
    found = rows.agg(*[F.percentile_approx(n, steps, 10_000).alias(n) for n in names]).first()
    cuts = [np.unique(np.array(found[n] or [], np.int64)) for n in names]

    @F.pandas_udf("bigint")
    def index(*columns: pd.Series) -> pd.Series:
        cells = [np.where(c.isna(), 0, np.searchsorted(at, c.fillna(0).to_numpy(np.int64), "left"))
                 for c, at in zip(columns, cuts)]
        return pd.Series(hilbert_index(np.array(cells), bits))

    return rows.withColumn("curve", index(*names)).drop(*names)


def assign_shards(rows: DataFrame, shards: int, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``: equal runs of the order (``curve``, ``key``).

    Shard sizes differ by one row at most, and ``slot`` counts from 0 in each
    shard.  With fewer rows than shards, some shards stay empty.
    """
    n = max(rows.count(), 1)
    placed = running_totals(rows.withColumn("_one", F.lit(1)), [F.col("curve"), F.col(key)], "_one", "_at")
    placed = placed.withColumn("shard", F.expr(f"_at * {shards} div {n}"))
    return (placed.withColumn("slot", F.col("_at") - F.expr(f"(shard * {n} + {shards - 1}) div {shards}"))
            .withColumn("shard", F.col("shard").cast("int")).drop("_one", "_at"))


def shard_documents(spark: SparkSession, base_dir: str, shards: int = 24) -> DataFrame:
    """Place every document in one of ``shards`` runs of the curve over source,
    language and size.  One row per document, with its size and checksum."""
    docs = table(spark, base_dir, "documents")
    rows = docs.select("doc_id", "source", "lang", (utf8_size(F.col("text")) + 8).alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = assign_shards(curve_positions(rows, ["source", "lang", "size"]), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                         "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def sharded(docs: DataFrame, shards: int) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``, cut as by :func:`shard_documents`.

    Each output partition holds a run of the curve in order, so files written
    from it can be skipped by any of the dimensions.  Columns named ``curve``,
    ``shard`` or ``slot`` are replaced; rows may repeat a ``doc_id``.
    """
    rows, columns = with_safe_names(docs.drop("curve", "shard", "slot"), "doc_id", "text", "source", "lang")
    sized = rows.withColumn("_size", utf8_size(F.col("text")))
    return assign_shards(curve_positions(sized, ["source", "lang", "_size"]), shards).select(*columns, "shard", "slot")
