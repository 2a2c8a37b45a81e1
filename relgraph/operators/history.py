"""Every version of a record that a load overwrites, in the order it was crawled."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.operators.iterate import written
from relgraph.operators.ranges import in_ranges
from relgraph.schema import VERTEX_PROPERTIES

LINE_ORDER = ("file_seq", "line_no")


def versions(rows: DataFrame) -> DataFrame:
    """Turn typed crawl rows into numbered versions of each video.

    ``rows`` has the crawl fields, ``file_seq``, ``line_no`` and ``seen_at``.
    Of each video's lines in file order, one that equals the line before in
    every field opens no version (so copies of a line don't either).  A
    version keeps the place and time of its first line; ``is_current`` marks
    the last one.

    Lines are cut into sorted ranges, so a video on very many lines spreads
    over several tasks.  A range takes the last line of the range before it to
    compare with.  Its versions are numbered by themselves, and those of a video
    that goes on in other ranges are moved by the versions it has before.
    """
    order = ("video_id", *LINE_ORDER)
    state = F.struct("video_id", *VERTEX_PROPERTIES)
    # Spark takes the rows twice to cut ranges, first for a sample.  On disk they take no memory from its sorts.
    known = rows.where(F.col("video_id").isNotNull()).persist(StorageLevel.DISK_ONLY)
    ranged = in_ranges(known, *order)
    known.unpersist()
    ends = ranged.groupBy("_range").agg(F.max_by(state, F.struct(*order)).alias("_end"))
    borders = ends.select("_range", F.lag("_end").over(Window.orderBy("_range")).alias("_border"))  # a row for each range
    within = Window.partitionBy("_range").orderBy(*order)
    compared = ranged.withColumn("_first", F.row_number().over(within) == 1).withColumn("_before", F.lag(state).over(within))
    before = F.when(F.col("_first"), F.col("_border")).otherwise(F.col("_before"))
    changed = (compared.join(F.broadcast(borders), "_range").where(~state.eqNullSafe(before))
               .drop("_first", "_before", "_border"))
    own = Window.partitionBy("_range", "video_id").orderBy(*LINE_ORDER)
    opened = written(changed.withColumn("_number", F.row_number().over(own))
                     .withColumn("_last", F.lead("_range").over(own).isNull()), "versions")

    # Only the first and the last video of a range can have versions in others.
    video = F.struct("video_id", "_number")
    outer = opened.where("_last").groupBy("_range").agg(F.array_distinct(F.array(F.min(video), F.max(video))).alias("_outer"))
    across = Window.partitionBy("video_id").orderBy("_range")
    spread = outer.select("_range", F.inline("_outer")).select(
        "_range", "video_id", (F.sum("_number").over(across) - F.col("_number")).alias("_earlier"),
        F.lead("_range").over(across).isNotNull().alias("_goes_on"))
    return opened.join(F.broadcast(spread), ["_range", "video_id"], "left").select(
        "video_id", (F.col("_number") + F.coalesce("_earlier", F.lit(0))).cast("int").alias("version"), *LINE_ORDER, "seen_at",
        (F.col("_last") & ~F.coalesce("_goes_on", F.lit(False))).alias("is_current"), *VERTEX_PROPERTIES)


def merge_history(history: DataFrame, rows: DataFrame) -> DataFrame:
    """``history`` with the versions that ``rows`` add.

    Rows already in the history change nothing, so a crawl can be loaded
    again.  New rows should come from later files than those in the history,
    which no longer holds lines that changed nothing.
    """
    columns = ["video_id", *LINE_ORDER, "seen_at", *VERTEX_PROPERTIES]
    return versions(history.select(*columns).unionByName(rows.select(*columns)))
