"""Connected components and communities by iterative label passing.

All three jobs keep one label per vertex, partitioned by vertex id, and
pass labels along a pre-partitioned edge table.  A round is a join and an
aggregation that is combined on the map side, so a vertex with a huge
neighbourhood never has its neighbours gathered in one place.  Each round
is checkpointed; the loops stop when a round changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.contraction import contract
from relgraph.operators.graph import undirected_pairs
from relgraph.operators.hubs import Hubs
from relgraph.operators.iterate import cut, cut_observed, pinned, written
from relgraph.operators.numbers import numbered, numbered_links


def _min_label_fixpoint(labels: DataFrame, links: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Lower each label to the smallest label among its in-neighbours in
    ``links(src, dst)`` until nothing changes.  ``labels(video_id, label)``."""
    rounds = 0
    while max_rounds is None or rounds < max_rounds:
        rounds += 1
        offered = (links.join(labels.select(F.col("video_id").alias("src"), "label"), "src")
                   .groupBy(F.col("dst").alias("video_id")).agg(F.min("label").alias("offer")))
        new = (labels.join(offered, "video_id", "left")
               .select("video_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
                       (F.col("offer") < F.col("label")).alias("_moved")))
        new, seen = cut_observed(new, moved=F.max(F.col("_moved").cast("int")))
        moved = seen["moved"] or 0
        labels = new.select("video_id", "label")
        if not moved:
            break
    return labels


def weakly_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, component, component_size)``: the component is named by its
    smallest id; isolated vertices are components of one."""
    found = contract(edges.select(F.col("src").alias("a"), F.col("dst").alias("b")))
    labels = ids.select("video_id").join(found.withColumnRenamed("id", "video_id"), "video_id", "left")
    return with_component_size(labels.withColumn("component", F.coalesce("component", "video_id")))


def with_component_size(labelled: DataFrame) -> DataFrame:
    """Add the number of vertices sharing each ``component``.

    Sizes are counted by aggregation (combined map-side) and joined back on
    the component name; adaptive execution splits the giant component's
    partition at join time.
    """
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labelled.join(sizes, "component").select("video_id", "component", "component_size")


def strongly_connected_components(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """``(video_id, component, component_size)`` for strongly connected components.

    Forward-backward colouring (Orzan 2004; Hong, Rodia and Olukotun 2013):
    each remaining vertex takes the smallest id that reaches it (forward
    minimum propagation).  A colour's root is the vertex named by it; the
    vertices of that colour that reach the root, found by a backward pass over
    links inside the colour, form the root's component, and the root is its
    smallest id.  Those vertices are removed, links between colours are
    dropped, and the rest is coloured again until every vertex is placed.

    Before each colouring, vertices without a remaining in-link or out-link
    are trimmed as components of their own (McLendon et al. 2005): a crawl
    has many videos whose lists only name videos never crawled, and
    trimming places them without a colouring pass.

    Links are kept by their source, whose list is short; joins on the listed
    video deal the links of a hub to several tasks.  The rounds know videos by
    numbers that are in the order of their ids.
    """
    names = numbered(ids)
    remaining = pinned(names.select(F.col("number").alias("video_id")), "video_id")
    links = written(numbered_links(edges.where(F.col("src") != F.col("dst")), names), "links")
    hubs = Hubs(links, "dst")
    links = pinned(hubs.deal(links), "src")
    done = None
    while True:
        remaining, links, trimmed = _trim(remaining, links, hubs)
        if trimmed is not None:
            done = trimmed if done is None else cut(done.unionByName(trimmed))
        if not remaining.take(1):
            break
        labels = pinned(remaining.select("video_id", F.col("video_id").alias("label")), "video_id")
        colour = _min_label_fixpoint(labels, links)
        colour = cut(colour)
        c_src = colour.select(F.col("video_id").alias("src"), F.col("label").alias("c_src"))
        c_dst = hubs.copies(colour.select("video_id", F.col("label").alias("c_dst")))
        inner = (links.join(c_src, "src").join(c_dst, hubs.keys)
                 .where(F.col("c_src") == F.col("c_dst")).select("src", *hubs.keys))
        inner = pinned(inner, *hubs.keys)
        # Backward pass: a vertex is reached when one of its successors of the
        # same colour is reached; roots start reached.
        reached, seen = cut_observed(colour.where(F.col("video_id") == F.col("label")).select("video_id"),
                                     n=F.count(F.lit(1)))
        frontier = reached
        while seen["n"]:
            step = (inner.join(hubs.copies(frontier.select("video_id")), hubs.keys)
                    .select(F.col("src").alias("video_id")).distinct()
                    .join(reached, "video_id", "left_anti"))
            step, seen = cut_observed(step, n=F.count(F.lit(1)))
            reached = cut(reached.unionByName(step))
            frontier = step
        placed = colour.join(reached, "video_id", "left_semi").select(
            "video_id", F.col("label").alias("component"))
        placed = cut(placed)
        done = placed if done is None else cut(done.unionByName(placed))
        remaining = pinned(remaining.join(placed, "video_id", "left_anti"), "video_id")
        links = pinned(inner.join(placed.select(F.col("video_id").alias("src")), "src", "left_anti")
                       .join(hubs.copies(placed.select("video_id")), hubs.keys, "left_anti"), "src")
    if done is None:
        done = remaining.select("video_id", F.col("video_id").alias("component"))
    sizes = done.groupBy(F.col("component").alias("number")).agg(F.count(F.lit(1)).alias("component_size")).join(names, "number")
    sizes = sizes.select(F.col("number").alias("root"), F.col("video_id").alias("component"), "component_size")
    placed = done.select(F.col("video_id").alias("number"), F.col("component").alias("root")).join(names, "number")
    return placed.join(sizes, "root").select("video_id", "component", "component_size")


def _trim(remaining: DataFrame, links: DataFrame, hubs: Hubs):
    """Repeatedly place vertices with no remaining in-link or no out-link.

    Returns the remaining vertices, the links among them and the placed
    ``(video_id, component)`` rows (or None when nothing was trimmed).
    """
    placed = None
    while True:
        has_out = links.select(F.col("src").alias("video_id")).distinct()
        has_in = links.select(F.col("dst").alias("video_id")).distinct()
        keep = remaining.join(has_out, "video_id", "left_semi").join(has_in, "video_id", "left_semi")
        gone, seen = cut_observed(remaining.join(keep, "video_id", "left_anti")
                                  .select("video_id", F.col("video_id").alias("component")),
                                  n=F.count(F.lit(1)))
        if not seen["n"]:
            return remaining, links, placed
        placed = gone if placed is None else cut(placed.unionByName(gone))
        remaining = pinned(keep, "video_id")
        links = pinned(links.join(gone.select(F.col("video_id").alias("src")), "src", "left_anti")
                       .join(hubs.copies(gone.select("video_id")), hubs.keys, "left_anti"), "src")


def label_propagation(ids: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """``(video_id, community)`` after synchronous label propagation.

    Every vertex starts with its own id.  Each round a vertex with neighbours
    takes the label most frequent among its neighbours' previous labels,
    ties to the smallest; a vertex without neighbours keeps its label.
    Labels are counted per (vertex, label) and the best picked by a second
    aggregation, both combined map-side.
    """
    links = written(undirected_pairs(edges).select(F.col("a").alias("src"), F.col("b").alias("dst")), "pairs")
    hubs = Hubs(links, "src")
    links = pinned(hubs.deal(links), *hubs.keys)
    labels = pinned(ids.select("video_id", F.col("video_id").alias("label")), "video_id")
    for _ in range(rounds):
        counts = (links.join(hubs.copies(labels), hubs.keys)
                  .groupBy("dst", "label").agg(F.count(F.lit(1)).alias("n")))
        best = counts.groupBy(F.col("dst").alias("video_id")).agg(
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("label").alias("label"))).alias("w"))
        labels = cut(labels.join(best, "video_id", "left")
                     .select("video_id", F.coalesce(F.col("w.label"), F.col("label")).alias("label")))
    return labels.select("video_id", F.col("label").alias("community"))
