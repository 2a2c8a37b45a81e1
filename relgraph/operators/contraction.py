"""Connected components in a logarithmic number of rounds.

Randomised contraction (Bögeholz, Brand and Todor 2020): each vertex joins
the neighbour with the smallest random priority, the links between the
joined groups are the next round's graph, and a constant share of the
vertices goes in every round whatever the shape of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.operators.iterate import written


def contract(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex of the undirected ``links(a, b)``.

    A component is named by its smallest id.  Links from a vertex to itself
    make a component of one; repeated links and both directions are fine.
    """
    links = written(links.select("a", "b").distinct(), "links")
    joined = []
    while not joined or links.take(1):
        priority = lambda c: F.struct(F.xxhash64(F.lit(len(joined)), c).alias("p"), F.col(c).alias("id"))
        sides = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("id"), priority("b").alias("best")), F.struct(F.col("b").alias("id"), priority("a").alias("best")),
            F.struct(F.col("a").alias("id"), priority("a").alias("best")), F.struct(F.col("b").alias("id"), priority("b").alias("best")))).alias("s"))
        joined.append(written(sides.groupBy("s.id").agg(F.min("s.best").alias("best"))
                               .select("id", F.col("best.id").alias("root")), "moves"))
        move = joined[-1]
        links = written(links.join(move.select(F.col("id").alias("a"), F.col("root").alias("ra")), "a")
                         .join(move.select(F.col("id").alias("b"), F.col("root").alias("rb")), "b")
                         .where("ra != rb").select(F.least("ra", "rb").alias("a"), F.greatest("ra", "rb").alias("b")).distinct(), "links")
    found = joined.pop()
    while joined:
        later = found.select(F.col("id").alias("root"), F.col("root").alias("_last"))
        found = written(joined.pop().join(later, "root", "left").select("id", F.coalesce("_last", "root").alias("root")), "roots")
    names = written(found.groupBy("root").agg(F.min("id").alias("component")), "names")
    return found.join(names, "root").select("id", "component")
