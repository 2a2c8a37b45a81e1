"""Every query with SQL beside its code returns the rows that SQL states."""

from __future__ import annotations

import os

import pytest

from relgraph.plans import crawl_load, degree_job, discovery, load_jobs, ranking_job, store_graph
from relgraph.plans.oracles import load_oracles
from tests.compare import assert_same_rows

QUERIES = {
    "video_degrees": store_graph.video_degrees,
    "degree_histogram": store_graph.degree_histogram,
    "degree_preview": store_graph.degree_preview,
    "out_neighbors": store_graph.out_neighbors,
    "in_neighbors": store_graph.in_neighbors,
    "count_videos": store_graph.count_videos,
    "explode_related_ids": store_graph.explode_related_ids,
    "degree_distribution": degree_job.degree_distribution,
    "link_shape_summary": store_graph.link_shape_summary,
    "reciprocal_links": store_graph.reciprocal_links,
    "category_summary": store_graph.category_summary,
    "uploader_summary": store_graph.uploader_summary,
    "top_videos_per_category": store_graph.top_videos_per_category,
    "category_link_matrix": store_graph.category_link_matrix,
    "uploader_link_matrix_top": store_graph.uploader_link_matrix_top,
    "video_frequency_tables": store_graph.video_frequency_tables,
    "uploader_self_links": store_graph.uploader_self_links,
    "category_neighbor_vote": store_graph.category_neighbor_vote,
    "stale_and_missing_edges": store_graph.stale_and_missing_edges,
    "pagerank_top10": ranking_job.pagerank_top10,
    "pagerank_job": ranking_job.pagerank_job,
    "pagerank_report_lines": ranking_job.pagerank_report_lines,
    "pagerank_write_back": ranking_job.pagerank_write_back,
    "pagerank_top3_per_category": ranking_job.pagerank_top3_per_category,
    "convert_crawl": crawl_load.convert_rows,
    "typed_crawl_rows": crawl_load.typed_crawl_rows,
    "build_edges": crawl_load.build_edges,
    "build_edges_from_rows": crawl_load.build_edges_from_rows,
    "crawl_degree_distribution": crawl_load.crawl_degree_distribution,
    "most_listed_videos": crawl_load.most_listed_videos,
    "unresolved_references": crawl_load.unresolved_references,
    "repeated_crawl_ids": crawl_load.repeated_crawl_ids,
    "quarantine_bad_lines": crawl_load.quarantine_bad_lines,
    "crawl_field_quality": crawl_load.crawl_field_quality,
    "related_list_length_stats": crawl_load.related_list_length_stats,
    "load_validation": crawl_load.load_validation,
    "file_row_counts": crawl_load.file_row_counts,
    "crawl_progress_report": crawl_load.crawl_progress_report,
    "parse_crawl_csv": crawl_load.parse_crawl_csv,
    "crawl_duplicate_report": crawl_load.crawl_duplicate_report,
    "degree_by_depth": crawl_load.degree_by_depth,
    "personalized_pagerank": ranking_job.personalized_pagerank,
    "load_graph": load_jobs.load_graph,
    "load_graph_from_csv": load_jobs.load_graph_from_csv,
    "load_all_crawl_batches": load_jobs.load_all_crawl_batches,
    "incremental_crawl_upsert": load_jobs.incremental_crawl_upsert,
    "snapshot_changes": load_jobs.snapshot_changes,
    "crawl_edge_diff": load_jobs.crawl_edge_diff,
    "resume_edge_build": load_jobs.resume_edge_build,
    "crawl_pagerank_top10": load_jobs.crawl_pagerank_top10,
    "videos_listed_together": discovery.videos_listed_together,
    "channel_return_paths": discovery.channel_return_paths,
    "video_history": load_jobs.video_history,
    "ad_hoc_graph_query": store_graph.ad_hoc_graph_query,
    "convert_crawl_job": load_jobs.convert_crawl,
}

ORACLES = load_oracles()


@pytest.mark.parametrize("name", sorted(n for n in QUERIES if n in ORACLES))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    assert_same_rows(QUERIES[name](spark, base), ORACLES[name], base)
