"""Companions, rank correlations, return paths and history on made-up graphs."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pandas as pd

from relgraph.operators import companions, correlations, history
from relgraph.operators.profiles import return_paths
from relgraph.plans import discovery, load_jobs, store_graph
from relgraph.schema import VERTEX_PROPERTIES


def similar(edges, k):
    listers = defaultdict(set)
    for src, dst in edges:
        listers[dst].add(src)
    out = set()
    for v, own in listers.items():
        near = [(-len(own & o) / len(own | o), -len(own & o), w) for w, o in listers.items() if w != v and own & o]
        out |= {(v, i, w, -n, round(-s, 12)) for i, (s, n, w) in enumerate(sorted(near)[:k], 1)}
    return out


def test_companions_with_a_hub_and_a_long_list(spark):
    random.seed(1)
    edges = {(f"u{i:03}", f"v{min(int(random.expovariate(0.1)), 60):02}") for i in range(150) for _ in range(5)}
    edges |= {(f"u{i:03}", "hub") for i in range(0, 150, 3)}  # in a third of all lists
    edges |= {("u001", f"only{i:03}") for i in range(400)}  # listed nowhere else
    edges |= {("v01", "v01"), ("u149", "lonely")}
    found = companions.listed_together(spark.createDataFrame(sorted(edges), "src string, dst string"), k=4).collect()
    assert {(r[0], r[1], r[2], r[3], round(r[4], 12)) for r in found} == similar(edges, 4)


def test_rank_correlations_equal_pandas(spark):
    rng = np.random.default_rng(2)
    frame = pd.DataFrame({"score": rng.integers(0, 30, 500) / 7, "a": rng.integers(0, 5, 500).astype(float),
                          "b": rng.normal(size=500), "same": 1.0, "none": np.nan})
    frame.loc[::7, "a"] = np.nan
    frame["b"] += frame["score"]
    found = {r["measure"]: r for r in correlations.rank_correlations(spark.createDataFrame(frame), "score", ["a", "b", "same", "none"]).collect()}
    for m in ("a", "b"):
        held = frame[frame[m].notna()]
        assert found[m]["videos"] == len(held)
        assert abs(found[m]["correlation"] - held["score"].rank().corr(held[m].rank())) < 1e-9
    assert (found["same"]["videos"], found["same"]["correlation"]) == (500, None)
    assert (found["none"]["videos"], found["none"]["correlation"]) == (0, None)


def test_influence_correlations(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    g = store_graph.stored_graph(spark, base)
    videos, edges = g.vertices.toPandas().set_index("video_id"), g.edges.toPandas()
    out = edges.groupby("src").size()
    score = pd.Series(0.15, videos.index)
    for _ in range(20):
        passed = (score / out).reindex(edges["src"]).to_numpy()
        new = 0.15 + 0.85 * pd.Series(passed).groupby(edges["dst"].to_numpy()).sum().reindex(videos.index).fillna(0)
        change, score = (new - score).abs().max(), new
        if change < 1e-7:
            break
    videos["outgoing_degree"] = out.reindex(videos.index).fillna(0)
    videos["incoming_degree"] = edges.groupby("dst").size().reindex(videos.index).fillna(0)
    found = {r["measure"]: r for r in discovery.influence_correlations(spark, base).collect()}
    assert list(sorted(found)) == sorted(discovery.MEASURES)
    for m, r in found.items():
        held = videos[m].astype(float).dropna()
        assert r["videos"] == len(held)
        assert abs(r["correlation"] - score[held.index].round(9).rank().corr(held.rank())) < 1e-6, m


def test_return_paths_over_a_hub(spark):
    random.seed(3)
    owner = {f"v{i:02}": random.choice(["x", "y", "z", None]) for i in range(40)} | {"hub": "h"}
    edges = {(a, b) for a in owner for b in owner if random.random() < (0.9 if "hub" in (a, b) else 0.05)}
    found = [tuple(r) for r in return_paths(spark.createDataFrame(list(owner.items()), "video_id string, uploader string"),
                                            spark.createDataFrame(sorted(edges), "src string, dst string")).collect()]
    expected = {(s, v, t, owner[s], owner[v]) for s, v in edges for w, t in edges
                if v == w and owner[s] and owner[v] and owner[s] == owner[t] != owner[v]}
    assert len(found) == len(expected) and set(found) == expected
    assert any(s == t for s, _, t, _, _ in found)


def rows_of(spark, lines):
    """Crawl rows of which only the views differ."""
    frame = [(v, f, n, None, None, None, None, None, views, None, None, None, None) for v, f, n, views in lines]
    types = {"age": "bigint", "length": "bigint", "views": "bigint", "rate": "double", "ratings": "bigint", "comments": "bigint"}
    props = ", ".join(f"{p} {types.get(p, 'string')}" for p in VERTEX_PROPERTIES)
    return spark.createDataFrame(frame, f"video_id string, file_seq int, line_no bigint, seen_at timestamp, {props}")


def test_history_of_a_video_on_very_many_lines(spark, scratch):
    random.seed(4)
    lines = [("hot", i // 1000, i, random.choice([None, 1, 2])) for i in range(5000)]
    lines += [(f"v{i % 300:03}", 1 + i // 400, 10_000 + i, random.choice([1, 2])) for i in range(1000)] + [(None, 1, 1, 1)]
    expected, last = {}, {}
    for v, f, n, views in sorted((x for x in lines if x[0]), key=lambda x: x[1:3]):
        if v not in last or last[v] != views:
            expected.setdefault(v, []).append((f, n, views))
        last[v] = views

    def shape(df):
        out = defaultdict(list)
        for r in sorted(df.collect(), key=lambda r: (r["video_id"], r["version"])):
            out[r["video_id"]].append((r["file_seq"], r["line_no"], r["views"]))
            assert r["version"] == len(out[r["video_id"]])
            assert r["is_current"] == (r["version"] == len(expected[r["video_id"]]))
        return dict(out)

    rows = rows_of(spark, lines + lines[:50])  # some lines are delivered twice
    assert shape(history.versions(rows)) == expected
    store_root = f"{scratch}/store"
    for part in (rows.where("file_seq < 2"), rows, rows):  # a first part, everything, and everything again
        recorded = load_jobs.record_history(part, store_root)
    assert shape(recorded) == expected


def test_history_parses_once_and_carries_versions_over_unchanged_ranges(spark):
    # One video fills several ranges without a change in most of them, and has versions before and after.
    views = [1, 2] + [3] * 4000 + [None, None, 3]
    lines = [("long", 0, i, v) for i, v in enumerate(views)] + [("a", 0, 9000, 5), ("z", 0, 9001, 5), ("z", 1, 1, 5), (None, 0, 9002, 5)]
    rows, computed = rows_of(spark, lines), spark.sparkContext.accumulator(0)

    def counted(frames):
        for frame in frames:
            computed.add(len(frame))
            yield frame

    found = history.versions(rows.mapInPandas(counted, rows.schema)).orderBy("video_id", "version").collect()
    assert [(r["video_id"], r["version"], r["line_no"], r["views"], r["is_current"]) for r in found] == [
        ("a", 1, 9000, 5, True), ("long", 1, 0, 1, False), ("long", 2, 1, 2, False), ("long", 3, 2, 3, False),
        ("long", 4, 4002, None, False), ("long", 5, 4004, 3, True), ("z", 1, 9001, 5, True)]
    assert computed.value == len(lines)
