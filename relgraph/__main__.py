"""Command line: run a named job on a folder of source tables.

    python -m relgraph list
    python -m relgraph run degree_distribution /data/crawl --out /data/reports/degrees
    python -m relgraph run pagerank_top10 /data/crawl --show 10
    python -m relgraph convert /data/csv /data/raw/0.txt /data/raw/1.txt
    python -m relgraph load /data/store /data/raw/0.txt /data/raw/1.txt
    python -m relgraph load /data/store /data/csv/file_seq=0 /data/csv/file_seq=1 --csv
    python -m relgraph query /data/store "SELECT category, count(*) FROM videos GROUP BY category" --show 20

``run`` works on a folder of source tables, ``convert`` and ``load`` on crawl
files in load order, and ``query`` on a store that ``load`` has written.
``run`` and ``query`` write their result as Parquet to ``--out`` (a new folder)
and/or show its first rows.  Use ``spark-submit -m relgraph`` style launchers on a cluster
so that the master and resources come from the cluster configuration.
"""

from __future__ import annotations

import argparse
import sys

from relgraph.plans import (crawl_load, degree_job, discovery, estimates, graph_algorithms, learning,
                            load_jobs, ranking_job, store_graph)
from relgraph.session import build_session
from relgraph.streaming import jobs as streams

JOBS = {
    "convert_crawl": load_jobs.convert_crawl,
    "load_graph": load_jobs.load_graph,
    "load_graph_from_csv": load_jobs.load_graph_from_csv,
    "load_all_crawl_batches": load_jobs.load_all_crawl_batches,
    "incremental_crawl_upsert": load_jobs.incremental_crawl_upsert,
    "resume_edge_build": load_jobs.resume_edge_build,
    "load_validation": crawl_load.load_validation,
    "file_row_counts": crawl_load.file_row_counts,
    "quarantine_bad_lines": crawl_load.quarantine_bad_lines,
    "crawl_field_quality": crawl_load.crawl_field_quality,
    "crawl_progress_report": crawl_load.crawl_progress_report,
    "crawl_duplicate_report": crawl_load.crawl_duplicate_report,
    "degree_by_depth": crawl_load.degree_by_depth,
    "unresolved_references": crawl_load.unresolved_references,
    "snapshot_changes": load_jobs.snapshot_changes,
    "crawl_edge_diff": load_jobs.crawl_edge_diff,
    "crawl_depth_recompute": load_jobs.crawl_depth_recompute,
    "crawl_degree_distribution": crawl_load.crawl_degree_distribution,
    "crawl_pagerank_top10": load_jobs.crawl_pagerank_top10,
    "degree_distribution": degree_job.degree_distribution,
    "video_degrees": store_graph.video_degrees,
    "degree_histogram": store_graph.degree_histogram,
    "link_shape_summary": store_graph.link_shape_summary,
    "category_summary": store_graph.category_summary,
    "uploader_summary": store_graph.uploader_summary,
    "category_link_matrix": store_graph.category_link_matrix,
    "stale_and_missing_edges": store_graph.stale_and_missing_edges,
    "pagerank_job": ranking_job.pagerank_job,
    "pagerank_top10": ranking_job.pagerank_top10,
    "pagerank_report_lines": ranking_job.pagerank_report_lines,
    "pagerank_write_back": ranking_job.pagerank_write_back,
    "pagerank_convergence": ranking_job.pagerank_convergence,
    "personalized_pagerank": ranking_job.personalized_pagerank,
    "weakly_connected_components": graph_algorithms.weakly_connected_components,
    "strongly_connected_components": graph_algorithms.strongly_connected_components,
    "label_propagation_communities": graph_algorithms.label_propagation_communities,
    "k_core_decomposition": graph_algorithms.k_core_decomposition,
    "triangle_count": graph_algorithms.triangle_count,
    "clustering_coefficient": graph_algorithms.clustering_coefficient,
    "two_hop_reach": graph_algorithms.two_hop_reach,
    "hits_scores": graph_algorithms.hits_scores,
    "approx_distance_distribution": graph_algorithms.approx_distance_distribution,
    "monte_carlo_pagerank": graph_algorithms.monte_carlo_pagerank,
    "approx_heavy_listed_ids": estimates.approx_heavy_listed_ids,
    "approx_in_degree_quantiles": estimates.approx_in_degree_quantiles,
    "sample_videos_for_review": estimates.sample_videos_for_review,
    "videos_listed_together": discovery.videos_listed_together,
    "influence_correlations": discovery.influence_correlations,
    "channel_return_paths": discovery.channel_return_paths,
    "video_history": load_jobs.video_history,
    "category_classifier": learning.category_classifier,
    "views_popularity_model": learning.views_popularity_model,
    "link_prediction": learning.link_prediction,
    "video_embeddings": learning.video_embeddings,
    "stream_crawl_ingest": streams.stream_crawl_ingest,
    "stream_graph_refresh": streams.stream_graph_refresh,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="relgraph", description="Crawl graph jobs on Spark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("base_dir", help="folder holding the source tables")
    convert = sub.add_parser("convert", help="convert raw crawl files to CSV")
    convert.add_argument("out", help="a new folder for the CSV files")
    load = sub.add_parser("load", help="reload a graph store from crawl files")
    load.add_argument("store", help="folder of the graph store")
    load.add_argument("--csv", action="store_true", help="the files are converted CSV files")
    query = sub.add_parser("query", help="answer a SQL query over a store's videos and links")
    query.add_argument("store", help="folder of the graph store")
    query.add_argument("text", help="the query, over the views videos and links")
    for command in (convert, load):
        command.add_argument("files", nargs="+", help="crawl files in load order")
    for command in (run, query):
        command.add_argument("--out", help="write the result here as Parquet (a new folder)")
        command.add_argument("--show", type=int, default=0, help="print this many rows")
    for command in (run, convert, load, query):
        command.add_argument("--master", help="Spark master, e.g. local[8]; default from the launcher")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name in sorted(JOBS):
            doc = (JOBS[name].__doc__ or "").strip().splitlines()
            print(f"{name:36s} {doc[0] if doc else ''}")
        return 0
    spark = build_session(args.master)
    if args.command == "convert":
        load_jobs.convert_crawl_files(spark, list(enumerate(args.files)), args.out)
        return 0
    if args.command == "load":
        load_jobs.load_graph_from_files(spark, list(enumerate(args.files)), args.store, args.csv).validation.show()
        return 0
    if args.command == "query":
        result = store_graph.query_graph(store_graph.graph_from_store(spark, args.store), args.text)
    else:
        result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
