"""Upsert, validation and row counts of a crawl load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.schema import VERTEX_PROPERTIES


def latest_per_id(rows: DataFrame, order: Sequence[str] = ("file_seq", "line_no"),
                  columns: Sequence[str] = VERTEX_PROPERTIES) -> DataFrame:
    """One row per video id: the last row by ``order`` replaces every column.

    A later null erases an earlier value; nothing is merged per column.  Rows
    without an id are left out (set them aside with :func:`rows_without_id`).
    ``max_by`` over the order is an ordinary aggregate, so it is combined on
    the map side: a video crawled on very many lines never lands whole in
    one task.
    """
    packed = F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct(*[F.col(c) for c in order]))
    return (rows.where(F.col("video_id").isNotNull())
            .groupBy("video_id").agg(packed.alias("w"))
            .select("video_id", *[F.col(f"w.{c}").alias(c) for c in columns]))


def rows_without_id(rows: DataFrame) -> DataFrame:
    """Rows that carry no video id; a load sets them aside."""
    return rows.where(F.col("video_id").isNull())


def upsert_videos(stored: DataFrame, winners: DataFrame,
                  carried: Sequence[str] = ("page_rank",)) -> DataFrame:
    """Replace or add vertices by id; stored vertices not crawled stay as they are.

    ``winners`` holds one row per id (see :func:`latest_per_id`).  Columns
    in ``carried`` (scores written by earlier jobs) keep their stored value;
    a new id gets null there.  Applying the same winners again changes nothing.
    """
    props = [c for c in stored.columns if c != "video_id" and c not in carried]
    s = stored.alias("s")
    w = winners.select("video_id", *props, F.lit(True).alias("_crawled")).alias("w")
    joined = s.join(w, F.col("s.video_id") == F.col("w.video_id"), "full_outer")
    crawled = F.col("w._crawled").isNotNull()
    cols = [F.coalesce(F.col("w.video_id"), F.col("s.video_id")).alias("video_id")]
    cols += [F.when(crawled, F.col(f"w.{c}")).otherwise(F.col(f"s.{c}")).alias(c) for c in props]
    cols += [F.col(f"s.{c}").alias(c) for c in carried]
    return joined.select(*cols).select(*stored.columns)


def validate_counts(input_rows: DataFrame, vertices: DataFrame) -> DataFrame:
    """Compare the number of input rows with the number of distinct vertex ids.

    One row ``(csv_rows, node_count, is_valid)``.  Any repeated id or blank
    line makes the check fail; the load goes on either way.  The two counts
    are unioned and folded in one aggregate, so no join is needed.
    """
    rows = input_rows.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("k"), "n")
    nodes = (vertices.where(F.col("video_id").isNotNull())
             .agg(F.count_distinct("video_id").alias("n")).select(F.lit("nodes").alias("k"), "n"))
    both = rows.unionByName(nodes).agg(
        F.sum(F.when(F.col("k") == "rows", F.col("n"))).alias("csv_rows"),
        F.sum(F.when(F.col("k") == "nodes", F.col("n"))).alias("node_count"))
    return both.select(
        F.coalesce("csv_rows", F.lit(0)).cast("bigint").alias("csv_rows"),
        F.coalesce("node_count", F.lit(0)).cast("bigint").alias("node_count"),
    ).withColumn("is_valid", F.col("csv_rows") == F.col("node_count"))
