"""Whole queries on the scale tables against plain Python versions."""

from __future__ import annotations

from collections import defaultdict, deque

from relgraph.plans import crawl_load, load_jobs
from relgraph.plans.store_graph import stored_graph
from relgraph.sources import tables


def test_crawl_depth_recompute(spark, sf_mid):
    fl = crawl_load.fresh_load(spark, sf_mid)
    edges = [(r.src, r.dst) for r in fl.edges.collect()]
    winners = {r.video_id: r.file_seq for r in fl.vertices.select("video_id", "file_seq").collect()}
    depth = {r.file_seq: r.depth for r in tables.crawl_files(spark, sf_mid).collect()}
    rows = crawl_load.crawl_records(spark, sf_mid).select("file_seq", "video_id").collect()
    seeds = {r.video_id for r in rows if r.video_id is not None and depth.get(r.file_seq) == 0}
    out = defaultdict(set)
    for a, b in edges:
        out[a].add(b)
    hops, q = {s: 0 for s in seeds}, deque(seeds)
    while q:
        x = q.popleft()
        for w in out[x]:
            if w not in hops:
                hops[w] = hops[x] + 1
                q.append(w)
    got = {r.video_id: (r.hops, r.file_depth, r.mismatch)
           for r in load_jobs.crawl_depth_recompute(spark, sf_mid).collect()}
    assert set(got) == set(winners)
    for v, fs in winners.items():
        h, d = hops.get(v), depth[fs]
        assert got[v] == (h, d, h is None or h != d)
