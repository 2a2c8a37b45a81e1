"""Hard negatives against scoring every pair; all vectors are made up for the tests."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from relgraph.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, vector string, score string"


def brute_force(rows, anchor_step):
    sound = {(i, y, tuple(math.floor(256 * float(np.float32(x))) for x in v)) for i, y, v in rows
             if i is not None and y is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, label, vector in sound:
        if anchor % anchor_step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, y) for i, y, v in sound if i != anchor)
        for score, positive, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and -30 * score <= -100 * s[0] <= -90 * score]
            out |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(window[:10], 1)}
    return out


@pytest.mark.parametrize("group, scale", [(4096, 1), (20, 1), (4096, 300), (4096, 3000)])
def test_negatives_match_brute_force(spark, monkeypatch, group, scale):
    monkeypatch.setattr(hard_negatives, "GROUP", group)
    random.seed(6)
    centres = [[random.gauss(0, 0.3) for _ in range(8)] for _ in range(12)]
    rows = [(i, random.randrange(4), [scale * (x + random.gauss(0, 0.03)) for x in random.choice(centres)]) for i in range(400)]
    rows += [(i, i % 4, rows[7][2]) for i in range(400, 430)] + rows[:20]  # ties and repeated rows
    rows += [(1000, None, rows[0][2]), (1010, 1, None), (1020, 1, [None] * 8), (1030, 1, [math.nan] * 8), (1040, 1, [math.inf] * 8),
             (None, 1, rows[0][2]), (1050, 2, []), (1060, 2, rows[3][2][:5])]
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    found = [tuple(r) for r in hard_negatives.mine_negatives(table, "vec_id % 10 = 0").collect()]
    assert len(found) == len(set(found)) > 1000
    assert set(found) == brute_force(rows, 10)


def test_bounds_spare_scores():
    """Anchors close to their parents are scored with few rows only."""
    numbers = np.random.default_rng(1)
    anchors = np.round(numbers.normal(0, 100, (1, 16)) + numbers.normal(0, 2, (50, 16))).astype(np.float32)
    forest = hard_negatives.AnchorForest(np.arange(50), np.zeros(50, np.int64), anchors)
    assert len(forest.roots) == 1 and len(forest.children) == 49
    rows = np.round(numbers.normal(0, 50, (1000, 16))).astype(np.float32)
    scores = anchors @ rows.T
    least = np.sort(scores, axis=1)[:, -5]
    found = [(a, r, s) for anchor, row, score in forest.scores(rows, least, np.full(50, np.inf)) for a, r, s in zip(anchor, row, score)]
    assert sorted(found) == sorted((a, r, scores[a, r]) for a in range(50) for r in np.flatnonzero(scores[a] >= least[a]))


def test_no_vectors(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 10 = 0").count() == 0
