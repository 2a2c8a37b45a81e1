"""The versioned graph store: reload, write-back and merges add versions and
are idempotent; earlier versions stay readable."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relgraph.operators import edges as edg
from relgraph.operators import load
from relgraph.plans import load_jobs, ranking_job
from relgraph.plans.store_graph import stored_graph
from relgraph.sources import store, tables


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reload_is_repeatable(spark, sf_small, tmp_path):
    root = str(tmp_path / "store")
    first = load_jobs.load_graph_job(spark, sf_small, root)
    second = load_jobs.load_graph_job(spark, sf_small, root)
    assert same(first.vertices, second.vertices) and same(first.edges, second.edges)
    assert store.list_versions(spark, root, store.VERTICES) == [1, 2]
    assert store.current_versions(spark, root) == {store.VERTICES: 2, store.EDGES: 2}
    row = first.validation.first()
    lines = tables.crawl_lines(spark, sf_small).select("file_seq", "line_no").distinct().count()
    assert (row.csv_rows, row.node_count, row.is_valid) == (lines, first.vertices.count(), lines == row.node_count)
    assert first.rejected.where(F.col("video_id").isNotNull()).count() == 0
    # Both ends of every edge are vertices.
    ids = first.vertices.select(F.col("video_id").alias("x"))
    e = first.edges
    assert e.join(ids, e.src == ids.x, "left_anti").count() == 0
    assert e.join(ids, e.dst == ids.x, "left_anti").count() == 0


def test_failed_load_changes_nothing(spark, sf_small, tmp_path, monkeypatch):
    root = str(tmp_path / "store")
    load_jobs.load_graph_job(spark, sf_small, root)
    before = store.read_current(spark, root, store.VERTICES).count()
    with monkeypatch.context() as broken:
        broken.setattr(edg, "build_edges", lambda vertices: vertices.select(F.raise_error(F.lit("made to fail")).alias("src")))
        with pytest.raises(Exception, match="made to fail"):
            load_jobs.load_graph_job(spark, sf_small, root)
    assert store.current_versions(spark, root) == {store.VERTICES: 1, store.EDGES: 1}
    assert store.read_current(spark, root, store.VERTICES).count() == before > 0
    load_jobs.load_graph_job(spark, sf_small, root)
    assert store.current_versions(spark, root) == {store.VERTICES: 3, store.EDGES: 3}  # the failed load's folders are passed over
    store.reset(spark, root)
    assert store.read_current(spark, root, store.VERTICES).count() == store.read_current(spark, root, store.EDGES).count() == 0


def test_write_back_keeps_old_version(spark, sf_small, tmp_path):
    root = str(tmp_path / "store")
    store.write_version(tables.video_nodes(spark, sf_small), root, store.VERTICES)
    report = ranking_job.run_ranking_job(stored_graph(spark, sf_small), root)
    assert store.list_versions(spark, root, store.VERTICES) == [1, 2]
    assert report.written_count == report.written.count() == tables.video_nodes(spark, sf_small).count()
    old = spark.read.parquet(store.version_path(root, store.VERTICES, 1))
    assert same(old, tables.video_nodes(spark, sf_small))
    assert report.written.agg(F.min("page_rank")).first()[0] >= 0.15 - 1e-12
    listing = report.listing.orderBy("position").collect()
    assert [r.position for r in listing] == list(range(1, len(listing) + 1))
    assert all(a.score >= b.score for a, b in zip(listing, listing[1:]))


def test_upsert_and_edge_merge_are_idempotent(spark, sf_small):
    from relgraph.plans.crawl_load import typed_records
    stored = tables.video_nodes(spark, sf_small)
    winners = load.latest_per_id(typed_records(spark, sf_small, with_copies=True))
    once = load.upsert_videos(stored, winners)
    twice = load.upsert_videos(once, winners)
    assert same(once, twice)
    links = tables.related_links(spark, sf_small)
    new = edg.build_edges(stored)
    merged = edg.merge_edges(links, new)
    assert same(merged, edg.merge_edges(merged, new))
    assert merged.count() >= links.distinct().count()


def test_degree_sums_equal_edge_count(spark, sf_small):
    from relgraph.operators.degrees import degrees
    g = stored_graph(spark, sf_small)
    d = degrees(g.ids, g.edges).agg(F.sum("outgoing_degree"), F.sum("incoming_degree")).first()
    n = g.edges.count()
    assert d[0] == n and d[1] == n


def test_results_do_not_depend_on_partitions(spark, sf_small):
    from relgraph.plans.store_graph import video_degrees
    before = video_degrees(spark, sf_small).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = video_degrees(spark, sf_small).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(before) == sorted(after)


def test_pagerank_convergence_matches_scores(spark, sf_small):
    from relgraph.plans.ranking_job import graph_scores, pagerank_convergence
    rounds = pagerank_convergence(spark, sf_small).orderBy("round").collect()
    assert 1 <= len(rounds) <= 20 and [r["round"] for r in rounds] == list(range(1, len(rounds) + 1))
    assert len(rounds) == 20 or rounds[-1].max_change < 1e-7
    total = graph_scores(stored_graph(spark, sf_small)).agg(F.sum("score")).first()[0]
    assert abs(rounds[-1].score_sum - total) < 1e-6 * total


def test_report_file_is_in_position_order(spark, sf_small, tmp_path):
    import glob
    import os
    out = str(tmp_path / "report")
    lines = ranking_job.pagerank_report_lines(spark, sf_small, out_dir=out)
    expected = [r.line for r in lines.orderBy("position").collect()]
    part, = glob.glob(os.path.join(out, "part-*"))
    with open(part, encoding="utf-8") as fh:
        written = fh.read().splitlines()
    assert written == expected
    assert expected[0].startswith("1. Video: ") and ", PageRank Score: " in expected[0]
