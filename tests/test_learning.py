"""Learned models against held-out rows and simpler guesses."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from relgraph.operators.embeddings import link_embeddings
from relgraph.operators.graph import undirected_pairs
from relgraph.operators.iterate import written
from relgraph.operators.profiles import category_neighbor_vote
from relgraph.plans.store_graph import stored_graph, video_degrees


@pytest.fixture(scope="module")
def stored(spark, data_root):
    g = stored_graph(spark, os.path.join(data_root, "sf0.1"))
    return g.vertices, written(undirected_pairs(g.edges), "pairs")


def test_linked_videos_have_similar_vectors(spark):
    random.seed(8)
    edges = [(f"{g}{i:02}", f"{g}{random.randrange(30):02}") for g in "abcdef" for i in range(30) for _ in range(4)]
    edges += [("hub", f"{g}{i:02}") for g in "abcdef" for i in range(0, 30, 3)]
    pairs = undirected_pairs(spark.createDataFrame(edges, "src string, dst string"))
    ids = spark.createDataFrame([(v,) for v in sorted({v for e in edges for v in e} | {"alone"})], "video_id string")
    first, second = ({r[0]: np.array(r[1]) for r in link_embeddings(i, pairs).collect()} for i in (ids, ids.repartition(5)))
    assert len(first) == ids.count() and all((first[v] == second[v]).all() for v in first)
    assert all(abs(np.linalg.norm(v) - 1) < 1e-3 for v in first.values())
    likeness = lambda a, b: float(first[a] @ first[b])
    linked = np.mean([likeness(a, b) for a, b in edges if a != "hub"])
    others = np.mean([likeness(*random.sample(sorted(first), 2)) for _ in range(2000)])
    assert linked > others + 0.3
