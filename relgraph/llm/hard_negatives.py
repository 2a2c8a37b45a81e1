"""Hard negatives: rows of other labels that score nearly as high as a positive.

All anchors are scored against all rows, in blocks.  Anchors form a spanning
tree along their shortest distances.  A row's score with an anchor differs from
its score with the anchor's parent by at most the length of the tree's edge
times the row's norm, so most rows need no scoring for an anchor close to its
parent.  Where an edge is too long to rule anything out, the tree is cut and
the anchor scored in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.llm.tables import running_totals, stored

GROUP = 4096  # anchors sent to every task at once
LARGEST = 1 << 28  # components beyond it could exceed 64 bits in a score
POSITIVES, NEGATIVES = 5, 10
LOW, HIGH = 30, 90  # a negative's score in percent of the positive's
_BLOCK = 2048  # rows scored at once
_CUT = 0.5  # an edge longer than this share of the anchor's norm rules out too little


def quantised(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component times ``scale``, rounded down.

    Rows without a label or vector, and those with a null, infinite, undefined
    or huge component (beyond ``LARGEST``), are left out.
    """
    sound = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where(F.col("label").isNotNull() & F.col("embedding").isNotNull() & sound)
    return rows.select("vec_id", F.col("label").cast("long").alias("label"),
                       F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrix(vectors: pd.Series, width: int, kind: type) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(vectors), width), kind)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


class AnchorForest:
    """Anchors and the edges of their spanning tree that are short enough to help."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        n = len(ids)
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.parents, self.edges, self.order = np.full(n, -1), np.zeros(n), []
        points = vectors.astype(np.float64)
        squares = (points ** 2).sum(axis=1)
        near, nearest = np.full(n, np.inf), np.full(n, -1)
        for _ in range(n):  # Prim's algorithm
            at = int(np.argmin(near)) if self.order else 0
            self.order.append(at)
            self.parents[at], self.edges[at] = nearest[at], near[at] if nearest[at] >= 0 else 0
            distances = np.sqrt(np.maximum(squares + squares[at] - 2 * (points @ points[at]), 0))
            near[at] = np.inf
            closer = (distances < near) & (nearest != -2)
            closer[at] = False
            near[closer], nearest[closer] = distances[closer], at
            nearest[at], near[at] = -2, np.inf  # taken
        self.parents[self.edges > _CUT * np.sqrt(squares)] = -1
        self.roots = np.flatnonzero(self.parents < 0)
        self.children = [i for i in self.order if self.parents[i] >= 0]
        self.inner = set(self.parents[self.children].tolist())

    def scores(self, rows: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Score ``rows`` with every anchor where the result can lie from ``low`` to ``high``.

        Yields anchors, row numbers and scores, as arrays that fit together;
        all scores are exact.
        """
        whole = self.vectors[self.roots] @ rows.T
        at, found = np.nonzero((whole >= low[self.roots, None]) & (whole <= high[self.roots, None]))
        yield self.roots[at], found, whole[at, found]
        if not self.children:
            return
        norms = np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1)) * (1 + 1e-9)
        place = {root: i for i, root in enumerate(self.roots.tolist())}
        known = {i: (whole[place[i]].astype(np.float64), np.zeros(len(rows))) for i in self.inner if i in place}
        for i in self.children:
            middle, radius = known[self.parents[i]]
            radius = radius + self.edges[i] * norms + 1e-3
            found = np.flatnonzero((middle + radius >= low[i]) & (middle - radius <= high[i]))
            exact = rows[found] @ self.vectors[i]
            if i in self.inner:
                middle = middle.copy()
                middle[found], radius[found] = exact, 0
                known[i] = middle, radius
            held = (exact >= low[i]) & (exact <= high[i])
            yield np.full(held.sum(), i), found[held], exact[held]


class _Best:
    """The ``k`` highest scores of each slot, ties by the smaller id."""

    def __init__(self, slots: int, k: int, low: np.ndarray):
        self.k, self.low = k, low.copy()  # a score below it is not among the best
        self.slot, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        slot, score, ids = (np.concatenate(p) for p in ((self.slot, slot), (self.score, score.astype(np.int64)), (self.id, ids)))
        order = np.lexsort((ids, -score, slot))
        slot, score, ids = slot[order], score[order], ids[order]
        new = np.ones(len(slot), bool)  # a repeated row counts once
        new[1:] = (slot[1:] != slot[:-1]) | (score[1:] != score[:-1]) | (ids[1:] != ids[:-1])
        slot, score, ids = slot[new], score[new], ids[new]
        starts = np.flatnonzero(np.concatenate([[True], slot[1:] != slot[:-1]])) if len(slot) else np.zeros(0, np.int64)
        rank = np.arange(len(slot)) - np.repeat(starts, np.diff([*starts, len(slot)]))
        last = rank == self.k - 1
        self.low[slot[last]] = np.maximum(self.low[slot[last]], score[last])
        self.slot, self.score, self.id = slot[rank < self.k], score[rank < self.k], ids[rank < self.k]


def _scan(rows: DataFrame, forest: AnchorForest, low: np.ndarray, high: np.ndarray, k: int, same_label: bool) -> DataFrame:
    """Each task's best ``k`` rows for each slot: ``anchor`` (its number), ``slot``, ``vec_id`` and ``score``.

    ``low`` and ``high`` have a row for each anchor and a column for each of
    its slots, the ranges in which scores must lie.
    """
    slots = low.shape[1]

    def scan(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, size = _Best(low.size, k, low.ravel()), 256  # small blocks first, until there are scores to beat
        for frame in frames:
            ids, labels = frame["vec_id"].to_numpy(np.int64), frame["label"].to_numpy(np.int64)
            start = 0
            while start < len(frame):
                part = slice(start, start + size)
                block = _matrix(frame["vector"].iloc[part], forest.vectors.shape[1], forest.vectors.dtype.type)
                start, size = start + size, min(2 * size, _BLOCK)
                least = best.low.reshape(low.shape)
                for anchor, row, score in forest.scores(block, least.min(axis=1), high.max(axis=1)):
                    own = (labels[part][row] == forest.labels[anchor]) == same_label
                    own &= ids[part][row] != forest.ids[anchor]
                    anchor, row, score = anchor[own], row[own], score[own]
                    for i in range(slots):
                        fits = (score >= least[anchor, i]) & (score <= high[anchor, i])
                        if fits.any():
                            best.add(anchor[fits] * slots + i, score[fits], ids[part][row[fits]])
        yield pd.DataFrame({"anchor": best.slot // slots, "slot": best.slot % slots, "vec_id": best.id, "score": best.score})

    found = rows.mapInPandas(scan, "anchor long, slot long, vec_id long, score long").distinct()
    order = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mine(spark: SparkSession, rows: DataFrame, anchors: pd.DataFrame, width: int, kind: type) -> DataFrame:
    """Hard negatives of one group of anchors."""
    forest = AnchorForest(anchors["vec_id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64), _matrix(anchors["vector"], width, kind))
    ends = np.iinfo(np.int64)
    everything = np.full((len(anchors), 1), ends.min), np.full((len(anchors), 1), ends.max)
    positives = _scan(rows, forest, *everything, POSITIVES, same_label=True).toPandas()  # a few for each anchor of the group
    low, high = np.full((len(anchors), POSITIVES), ends.max), np.full((len(anchors), POSITIVES), ends.min)
    at, slot, score = positives["anchor"].to_numpy(), positives["rank"].to_numpy() - 1, positives["score"].to_numpy(np.int64)
    low[at, slot], high[at, slot] = -(-LOW * score // 100), HIGH * score // 100
    negatives = _scan(rows, forest, low, high, NEGATIVES, same_label=False)
    known = spark.createDataFrame(
        [(int(a), int(s), int(forest.ids[a]), int(p), int(x)) for a, s, p, x in zip(at, slot, positives["vec_id"], score)],
        "anchor long, slot long, anchor_id long, positive_id long, positive_score long")
    return negatives.join(known, ["anchor", "slot"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def mine_negatives(vectors: DataFrame, is_anchor: str) -> DataFrame:
    """Hard negatives for the rows of ``vectors(vec_id, label, embedding)`` that ``is_anchor`` selects.

    Scores are inner products of the :func:`quantised` vectors.  An anchor's
    positives are the ``POSITIVES`` best other rows of its label; for each,
    the ``NEGATIVES`` best rows of other labels are returned whose score lies
    between ``LOW`` and ``HIGH`` percent of the positive's.  Ties go to the
    smaller ``vec_id``; repeated rows count once; rows without a ``vec_id``
    are left out.  Anchors are worked through in groups of ``GROUP``, each in
    two passes over all rows, so no task or broadcast holds more than that.
    """
    spark = vectors.sparkSession
    rows = stored(quantised(vectors.where("vec_id is not null")), "vectors")
    anchors = rows.where(is_anchor).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("v")).select("vec_id", "v.*")
    width, largest = rows.agg(F.max(F.size("vector")), F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")))).first()
    width, largest = max(width or 0, 1), largest or 0
    bits = (width * largest ** 2).bit_length()
    kind = np.float32 if bits <= 24 else np.float64 if bits <= 53 else np.int64  # all of them exact
    count = anchors.count()
    if count > GROUP:
        anchors = stored(running_totals(anchors.withColumn("_one", F.lit(1)), [F.col("vec_id")], "_one", "_at"), "anchors")
        groups = [anchors.where(F.expr(f"_at div {GROUP} = {g}")) for g in range(-(-count // GROUP))]
    else:
        groups = [anchors]
    return reduce(DataFrame.union, [_mine(spark, rows, g.select("vec_id", "label", "vector").toPandas(), width, kind) for g in groups])
