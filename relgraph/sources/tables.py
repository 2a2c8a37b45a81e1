"""Readers of the source tables, one Parquet dataset per table under a folder.

``base_dir`` holds ``crawl_files``, ``crawl_lines``, ``crawl_csv_lines``,
``video_nodes`` and ``related_links``.  Each reader selects its columns by
name so later projections prune the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def crawl_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per crawl output file: number, depth, name, crawl, format, times."""
    return read_table(spark, base_dir, "crawl_files").select(
        "file_seq", "depth", "file_name", "crawl", "format", "started_at", "finished_at")


def crawl_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw tab-separated crawl lines with their file, position and fetch time."""
    return read_table(spark, base_dir, "crawl_lines").select("file_seq", "line_no", "fetched_at", "line")


def crawl_csv_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw lines of converted crawl CSV files, header lines included."""
    return read_table(spark, base_dir, "crawl_csv_lines").select("file_seq", "line_no", "line")


def video_nodes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored vertices: one row per video id with typed properties and page_rank."""
    return read_table(spark, base_dir, "video_nodes").select(
        "video_id", "uploader", "age", "category", "length", "views", "rate",
        "ratings", "comments", "related_ids", "page_rank")


def related_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored directed edges (src lists dst)."""
    return read_table(spark, base_dir, "related_links").select("src", "dst")
