"""Graph algorithms against brute-force versions on small random graphs."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from relgraph.operators import components, cores, triangles, walks
from relgraph.operators import pagerank as pr


def random_graph(seed: int, n: int = 40, m: int = 90):
    rng = random.Random(seed)
    ids = [f"v{i:02d}" for i in range(n)]
    edges = {(rng.choice(ids), rng.choice(ids)) for _ in range(m)}
    # A hub listed by many vertices, as in a crawl.
    edges |= {(v, "v00") for v in ids[5:25]}
    return ids, sorted(edges)


def frames(spark, ids, edges):
    return (spark.createDataFrame([(v,) for v in ids], "video_id string"),
            spark.createDataFrame(edges, "src string, dst string"))


def undirected(ids, edges):
    nb = {v: set() for v in ids}
    for a, b in edges:
        if a != b:
            nb[a].add(b)
            nb[b].add(a)
    return nb


def brute_core(ids, edges):
    nb = undirected(ids, edges)
    core, alive, k = {}, set(ids), 0
    while alive:
        k += 1
        while True:
            drop = [v for v in alive if len(nb[v] & alive) < k]
            if not drop:
                break
            for v in drop:
                core[v] = k - 1
                alive.discard(v)
    return core


def reach(ids, edges):
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    result = {}
    for v in ids:
        seen, todo = {v}, [v]
        while todo:
            for w in out[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        result[v] = seen
    return result


@pytest.mark.parametrize("seed", [1, 2])
def test_k_core(spark, seed):
    ids, edges = random_graph(seed)
    got = {r.video_id: r.core for r in cores.k_core(*frames(spark, ids, edges)).collect()}
    assert got == brute_core(ids, edges)


@pytest.mark.parametrize("seed", [3, 4])
def test_components(spark, seed):
    ids, edges = random_graph(seed, m=50)
    v, e = frames(spark, ids, edges)
    r = reach(ids, edges)
    nb = undirected(ids, edges)
    weak = {}
    for s in ids:
        if s in weak:
            continue
        seen, todo = {s}, [s]
        while todo:
            for w in nb[todo.pop()]:
                if w not in seen:
                    seen.add(w)
                    todo.append(w)
        for w in seen:
            weak[w] = (min(seen), len(seen))
    got = {x.video_id: (x.component, x.component_size)
           for x in components.weakly_connected_components(v, e).collect()}
    assert got == weak
    strong = {}
    for a in ids:
        members = {b for b in ids if b in r[a] and a in r[b]}
        strong[a] = (min(members), len(members))
    got = {x.video_id: (x.component, x.component_size)
           for x in components.strongly_connected_components(v, e).collect()}
    assert got == strong


def test_triangles_and_clustering(spark):
    ids, edges = random_graph(5)
    v, e = frames(spark, ids, edges)
    nb = undirected(ids, edges)
    tri = {x: sum(1 for a in nb[x] for b in nb[x] if a < b and b in nb[a]) for x in ids}
    t = triangles.triangles(v, e)
    got = {r.video_id: (r.degree, r.triangles) for r in t.collect()}
    assert got == {x: (len(nb[x]), tri[x]) for x in ids}
    cc = {r.video_id: r.coefficient for r in triangles.clustering_coefficient(t).collect()}
    for x in ids:
        d = len(nb[x])
        assert cc[x] == (pytest.approx(2 * tri[x] / (d * (d - 1))) if d >= 2 else None)


def test_two_hop_reach(spark):
    ids, edges = random_graph(6)
    out = defaultdict(set)
    for a, b in edges:
        if a != b:
            out[a].add(b)
    got = {r.video_id: (r.reach_1, r.reach_2) for r in triangles.two_hop_reach(*frames(spark, ids, edges)).collect()}
    for v in ids:
        two = set(out[v]) | {w for u in out[v] for w in out[u]}
        two.discard(v)
        assert got[v] == (len(out[v] - {v}), len(two))


def test_label_propagation_keeps_isolated_labels(spark):
    ids, edges = ["a", "b", "c", "z"], [("a", "b"), ("b", "c"), ("c", "a")]
    got = {r.video_id: r.community for r in components.label_propagation(*frames(spark, ids, edges)).collect()}
    assert got["z"] == "z" and len({got["a"], got["b"], got["c"]}) == 1


def test_monte_carlo_close_to_pagerank(spark):
    ids, edges = random_graph(9)
    v, e = frames(spark, ids, edges)
    exact = {r.video_id: r.score for r in pr.pagerank(v, e, max_rounds=60, tolerance=1e-12).collect()}
    est = {r.video_id: r.score for r in walks.monte_carlo_pagerank(v, e, walks_per_vertex=200).collect()}
    assert est["v00"] == pytest.approx(exact["v00"], rel=0.15)
    err = sum(abs(est[x] - exact[x]) for x in ids) / sum(exact.values())
    assert err < 0.1
