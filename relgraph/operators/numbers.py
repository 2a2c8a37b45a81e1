"""Vertices as numbers and links as lists, for jobs that read all links in every round.

Numbers take less room than ids and are compared faster, and a vertex with
the list of those it is linked with is one row instead of one for each link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.hubs import Hubs
from relgraph.operators.iterate import pinned, written
from relgraph.session import shuffle_partitions


def numbered(ids: DataFrame) -> DataFrame:
    """``(video_id, number)`` for each different id; a larger id has a larger number."""
    different = ids.select("video_id").where(F.col("video_id").isNotNull()).distinct()
    ordered = (different.repartitionByRange(shuffle_partitions(ids.sparkSession), "video_id")
               .sortWithinPartitions("video_id"))
    return written(ordered.select("video_id", F.monotonically_increasing_id().alias("number")), "numbers")


def numbered_links(edges: DataFrame, names: DataFrame) -> DataFrame:
    """``edges(src, dst)`` between vertices of ``names``, with numbers for ids."""
    end = lambda c: names.select(F.col("video_id").alias(c), F.col("number").alias(f"{c}_number"))
    return (edges.join(end("src"), "src").select("src_number", "dst").join(end("dst"), "dst")
            .select(F.col("src_number").alias("src"), F.col("dst_number").alias("dst")))


def listed(links: DataFrame, hubs: Hubs) -> DataFrame:
    """``links(src, dst)`` as a row for each of the keys of ``hubs``, with the
    list ``others`` of the vertices at the other end, partitioned on the keys."""
    other = "dst" if hubs.end == "src" else "src"
    return pinned(hubs.deal(links).groupBy(*hubs.keys).agg(F.collect_list(other).alias("others")), *hubs.keys)
