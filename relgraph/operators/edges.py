"""Edges from related lists: explode, resolve against loaded ids, merge, diff."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions.text import related_tokens


def explode_related_ids(videos: DataFrame) -> DataFrame:
    """One row ``(video_id, related_id)`` per comma-separated piece of a list.

    Repeated and empty pieces stay, nothing is trimmed, null lists give no
    row: a video with k commas in its list gives k + 1 rows.
    """
    return videos.select("video_id", F.explode(related_tokens("related_ids")).alias("related_id"))


def listed_pairs(rows: DataFrame, src: str = "video_id", lists: str = "related_ids") -> DataFrame:
    """``(src, dst)`` for every non-empty token of every listed row with an id."""
    return (rows.where(F.col(src).isNotNull())
            .select(F.col(src).alias("src"), F.explode(related_tokens(lists)).alias("dst"))
            .where(F.col("dst") != ""))


def resolve_targets(pairs: DataFrame, ids: DataFrame, column: str = "dst") -> DataFrame:
    """Keep pairs whose ``column`` exactly names a loaded id (case-sensitive).

    A left semi join: the id table is shuffled once and never duplicated.  A
    target listed by a very large share of rows makes one join partition
    heavy; adaptive execution splits such partitions at run time.
    """
    keys = ids.select(F.col("video_id").alias(column))
    return pairs.join(keys, column, "left_semi").select(*pairs.columns)


def build_edges(winners: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Edges from each vertex's winning list to loaded vertices, distinct.

    Repeats collapse, self-loops stay, unknown targets give nothing, and a
    reference to a vertex loaded from a later file resolves, because the
    whole id set is known before edges are built.
    """
    ids = winners.select("video_id") if ids is None else ids
    return resolve_targets(listed_pairs(winners).distinct(), ids)


def build_edges_from_rows(rows: DataFrame, ids: DataFrame, sources_loaded: bool = False) -> DataFrame:
    """Edges from every row's list (not only the winning one), both ends loaded.

    Where ``ids`` come from the rows themselves, every source is loaded
    (``sources_loaded``) and the pairs are not shuffled to look it up.
    """
    pairs = listed_pairs(rows).distinct()
    return resolve_targets(pairs if sources_loaded else resolve_targets(pairs, ids, "src"), ids)


def merge_edges(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Add edges that are absent; nothing is removed, and merging twice is a no-op."""
    return stored.select("src", "dst").unionByName(new.select("src", "dst")).distinct()


def edge_diff(left: DataFrame, right: DataFrame, only_left: str, only_right: str,
              label: str = "change") -> DataFrame:
    """Pairs found in exactly one of two edge sets, labelled by the side.

    Both sets are tagged, unioned and grouped once on the pair: one shuffle,
    combined on the map side, instead of a full outer join.
    """
    tagged = (left.select("src", "dst", F.lit(1).alias("side"))
              .unionByName(right.select("src", "dst", F.lit(2).alias("side"))))
    sides = tagged.groupBy("src", "dst").agg(F.bit_or("side").alias("sides"))
    return (sides.where(F.col("sides") != 3)
            .select("src", "dst", F.when(F.col("sides") == 1, F.lit(only_left))
                    .otherwise(F.lit(only_right)).alias(label)))
