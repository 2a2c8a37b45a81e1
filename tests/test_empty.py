"""Every stored-graph query runs on an empty store and on a store without links."""

from __future__ import annotations

import pytest

from relgraph.plans import degree_job, ranking_job, store_graph
from tests.fixtures import store_tables

QUERIES = [
    store_graph.video_degrees, store_graph.degree_histogram, store_graph.out_neighbors,
    store_graph.link_shape_summary, store_graph.reciprocal_links, store_graph.category_summary,
    store_graph.uploader_summary, store_graph.category_neighbor_vote, store_graph.stale_and_missing_edges,
    degree_job.degree_distribution, ranking_job.pagerank_job, ranking_job.pagerank_top10,
    ranking_job.personalized_pagerank,
    
    
    
    
]


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return store_tables(spark, str(tmp_path_factory.mktemp("empty")), [], [])


@pytest.fixture(scope="module")
def lonely(spark, tmp_path_factory):
    return store_tables(spark, str(tmp_path_factory.mktemp("lonely")), ["a", "b", "c"], [("a", "zz")],
                        uploader={"a": "tallowfinch_tv"})


@pytest.mark.parametrize("query", QUERIES, ids=lambda q: q.__name__)
def test_runs_without_rows(spark, empty, lonely, query):
    query(spark, empty).collect()
    rows = query(spark, lonely).collect()
    if query is ranking_job.pagerank_job:
        assert sorted((r.video_id, round(r.score, 6), r.position) for r in rows) == [
            ("a", 0.15, 1), ("b", 0.15, 2), ("c", 0.15, 3)]
    if query is degree_job.degree_distribution:
        assert rows[0].max_total_degree == 0 and rows[0].avg_outgoing_degree == 0.0


CRAWL_QUERIES = [
    "convert_rows", "typed_crawl_rows", "build_edges", "build_edges_from_rows", "crawl_degree_distribution",
    "most_listed_videos", "unresolved_references", "repeated_crawl_ids", "quarantine_bad_lines",
    "crawl_field_quality", "related_list_length_stats", "load_validation", "file_row_counts",
    "crawl_progress_report", "parse_crawl_csv", "crawl_duplicate_report", "degree_by_depth",
]
JOB_QUERIES = ["load_graph", "load_graph_from_csv", "load_all_crawl_batches", "incremental_crawl_upsert",
               "snapshot_changes", "crawl_edge_diff", "resume_edge_build", "crawl_pagerank_top10",
               "crawl_depth_recompute", "convert_crawl"]


@pytest.fixture(scope="module")
def no_lines(spark, tmp_path_factory):
    from tests.fixtures import write_tables
    return write_tables(spark, str(tmp_path_factory.mktemp("nolines")), {0: [], 1: []})


@pytest.mark.parametrize("name", CRAWL_QUERIES + JOB_QUERIES)
def test_crawl_queries_without_lines(spark, no_lines, name):
    from relgraph.plans import crawl_load, load_jobs
    module = crawl_load if name in CRAWL_QUERIES else load_jobs
    getattr(module, name)(spark, no_lines).collect()
