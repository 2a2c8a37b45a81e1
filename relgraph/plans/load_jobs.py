"""Jobs that write the graph store or crawl files.

Every writing job adds new versions (see :mod:`relgraph.sources.store`)
and returns what it wrote, read back from the written version.  A rerun on
the same input writes equal tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.operators import edges as edg
from relgraph.operators import load, parse
from relgraph.operators import pagerank as pr
from relgraph.operators.history import merge_history, versions
from relgraph.operators.ranking import top_k
from relgraph.schema import CRAWL_FIELDS, VERTEX_SCHEMA
from relgraph.plans import crawl_load
from relgraph.session import new_work_dir
from relgraph.sources import crawl as crawl_io
from relgraph.sources import store, tables


@dataclass
class LoadResult:
    vertices: DataFrame      # the written vertex version
    edges: DataFrame         # the written edge version
    validation: DataFrame    # csv_rows, node_count, is_valid
    rejected: DataFrame      # rows set aside (no video id), with file_seq and line_no
    vertex_path: str
    edge_path: str


def load_rows(rows: DataFrame, store_root: str, reject_dir: str | None = None,
              order: tuple[str, ...] = ("file_seq", "line_no")) -> LoadResult:
    """Full reload of the store from typed crawl rows keyed by ``order``; copies of a row count once.

    The last row per id wins, which equals upserting the files one by one in
    file order.  Edges come from the winning lists once every vertex is known.
    Both tables are written apart from the current ones, hold nothing of
    them, and replace them in one step at the end; readers never see a half
    load.  Rows without an id are set aside.  For the validation, input rows
    are counted by their keys alone and vertices in the table written.
    """
    spark = rows.sparkSession
    rejected = load.rows_without_id(rows).select(*order, *CRAWL_FIELDS).distinct()
    if reject_dir is not None:
        rejected.write.mode("errorifexists").parquet(reject_dir)
        rejected = spark.read.parquet(reject_dir)
    winners = load.latest_per_id(rows, order=order).select(*CRAWL_FIELDS)
    versions = {store.VERTICES: store.add_version(winners, store_root, store.VERTICES)}
    vertex_path = store.version_path(store_root, store.VERTICES, versions[store.VERTICES])
    vertices = spark.read.schema(VERTEX_SCHEMA).parquet(vertex_path)
    versions[store.EDGES] = store.add_version(edg.build_edges(vertices), store_root, store.EDGES)
    edge_path = store.version_path(store_root, store.EDGES, versions[store.EDGES])
    store.publish(spark, store_root, versions)
    validation = load.validate_counts(rows.select(*order).distinct(), vertices)
    return LoadResult(vertices, spark.read.parquet(edge_path), validation, rejected, vertex_path, edge_path)


def load_graph_job(spark: SparkSession, base_dir: str, store_root: str) -> LoadResult:
    """Reload the store from the raw crawl lines."""
    rows = crawl_load.typed_records(spark, base_dir, with_copies=True)
    return load_rows(rows, store_root, reject_dir=f"{store_root.rstrip('/')}/rejected-{_stamp()}")


def _stamp() -> str:
    import uuid
    return uuid.uuid4().hex[:12]


def load_graph_from_files(spark: SparkSession, files: list[tuple[int, str]], store_root: str,
                          csv: bool = False) -> LoadResult:
    """Reload the store straight from crawl files, in the order given.

    ``files`` pairs each file number with the path of a raw crawl text file
    (or, with ``csv``, a converted CSV file or folder).  Line order inside a
    file is taken from the scan, so the last line per id wins as it does for
    the line tables.
    """
    if csv:
        rows = parse.type_video_columns(crawl_io.scan_crawl_csv(spark, files))
        order = ("file_seq", "part_path", "block_start", "row_id")
    else:
        scanned = crawl_io.scan_crawl_text(spark, files)
        rows = parse.type_video_columns(parse.parse_crawl_records(scanned, keep=list(crawl_io.SCAN_ORDER)))
        order = crawl_io.SCAN_ORDER
    return load_rows(rows, store_root, reject_dir=f"{store_root.rstrip('/')}/rejected-{_stamp()}", order=order)


def load_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vertex table of a full reload from the raw crawl."""
    return load_graph_job(spark, base_dir, new_work_dir(spark, "store")).vertices


def load_graph_from_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vertex table loaded from the converted CSV batch, fields by header name."""
    rows = parse.type_video_columns(crawl_load.parse_crawl_csv(spark, base_dir))
    return load_rows(rows, new_work_dir(spark, "store")).vertices


def load_all_crawl_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """One vertex table from both the raw crawl and the converted CSV batch."""
    rows = crawl_load.load_all_rows(spark, base_dir)
    return load_rows(rows, new_work_dir(spark, "store")).vertices


def load_all_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validation row of the combined load: input rows against vertices."""
    rows = crawl_load.load_all_rows(spark, base_dir)
    return load.validate_counts(rows, load.latest_per_id(rows).select("video_id"))


def incremental_crawl_upsert(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Merge the crawl into the stored vertices without a reset.

    Crawled ids take their winning line's fields (nulls included), stored
    ids not crawled stay unchanged, and page_rank keeps its stored value.
    The result is written as a new vertex version; lines without an id are
    written apart.  Applying the same crawl again gives the same table.
    """
    root = store_root or new_work_dir(spark, "store")
    rows = crawl_load.typed_records(spark, base_dir, with_copies=True)
    rows.where(F.col("video_id").isNull()).distinct().write.mode("errorifexists").parquet(
        f"{root.rstrip('/')}/rejected-{_stamp()}")
    merged = load.upsert_videos(tables.video_nodes(spark, base_dir), load.latest_per_id(rows))
    path = store.write_version(merged, root, store.VERTICES)
    return spark.read.parquet(path)


def crawl_rows_seen(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of the text crawl and the CSV crawl with ``seen_at``: when the
    line was fetched or, for CSV lines, its file begun."""
    text = parse.parse_crawl_records(tables.crawl_lines(spark, base_dir), keep=["file_seq", "line_no", "fetched_at"])
    csv = parse.parse_crawl_csv_lines(tables.crawl_csv_lines(spark, base_dir)).where("not video_id <=> 'video ID'")
    begun = tables.crawl_files(spark, base_dir).select("file_seq", F.col("started_at").alias("seen_at"))
    rows = text.withColumnRenamed("fetched_at", "seen_at").unionByName(csv.join(begun, "file_seq", "left"))
    return parse.type_video_columns(rows)


def record_history(rows: DataFrame, store_root: str) -> DataFrame:
    """Add typed crawl ``rows`` to the store's history table and return its new version.

    Recording the same rows again gives the same table.
    """
    spark = rows.sparkSession
    path = store.current_path(spark, store_root, store.HISTORY)
    merged = merge_history(spark.read.parquet(path), rows) if path else versions(rows)
    return spark.read.parquet(store.write_version(merged, store_root, store.HISTORY))


def video_history(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Every crawled version of each video, across the text crawl and the CSV crawl."""
    return record_history(crawl_rows_seen(spark, base_dir), store_root or new_work_dir(spark, "store"))


def snapshot_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per video in the store or the crawl: new, changed, unchanged or not
    re-crawled, with views before, after and their difference."""
    stored = tables.video_nodes(spark, base_dir).drop("page_rank").alias("s")
    crawled = crawl_load.fresh_load(spark, base_dir).vertices.drop("file_seq").alias("c")
    joined = stored.join(crawled, F.col("s.video_id") == F.col("c.video_id"), "full_outer")
    same = None
    for c in CRAWL_FIELDS[1:]:
        eq = F.col(f"s.{c}").eqNullSafe(F.col(f"c.{c}"))
        same = eq if same is None else same & eq
    status = (F.when(F.col("s.video_id").isNull(), "new")
              .when(F.col("c.video_id").isNull(), "not_recrawled")
              .when(same, "unchanged").otherwise("changed"))
    return joined.select(F.coalesce("c.video_id", "s.video_id").alias("video_id"), status.alias("status"),
                         F.col("s.views").alias("views_before"), F.col("c.views").alias("views_after"),
                         (F.col("c.views") - F.col("s.views")).alias("views_delta"))


def crawl_edge_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links a fresh load of the crawl would add to, or drop from, the stored edges."""
    fresh = crawl_load.fresh_load(spark, base_dir).edges
    return edg.edge_diff(fresh, tables.related_links(spark, base_dir), "added", "removed", "change")


def resume_edge_build(spark: SparkSession, base_dir: str, store_root: str | None = None) -> DataFrame:
    """Stored edges plus every edge the stored lists imply, distinct, none removed.

    Written as a new edge version; a run stopped midway leaves the older
    version current, and rerunning from the start gives the same table.
    """
    from relgraph.plans.store_graph import implied_edges
    merged = edg.merge_edges(tables.related_links(spark, base_dir),
                             implied_edges(tables.video_nodes(spark, base_dir)))
    root = store_root or new_work_dir(spark, "store")
    return spark.read.parquet(store.write_version(merged, root, store.EDGES))


def crawl_pagerank_top10(spark: SparkSession, base_dir: str) -> DataFrame:
    """End to end: load the crawl into a fresh graph and report its ten best videos."""
    fl = crawl_load.fresh_load(spark, base_dir)
    scores = pr.pagerank(fl.ids, fl.edges)
    return top_k(scores, 10, pr.ranking_order()).select("position", "video_id", "score")


def crawl_depth_recompute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hop distance of each loaded video from the depth-0 seeds, against the
    depth of the file its winning line came from."""
    from relgraph.operators.paths import hops_from
    fl = crawl_load.fresh_load(spark, base_dir)
    files = tables.crawl_files(spark, base_dir).select("file_seq", "depth")
    rows = crawl_load.crawl_records(spark, base_dir, with_copies=True).select("file_seq", "video_id")
    seeds = (rows.where(F.col("video_id").isNotNull())
             .join(files.where(F.col("depth") == 0), "file_seq", "left_semi").select("video_id"))
    hops = hops_from(fl.ids, fl.edges, seeds)
    depth = fl.vertices.select("video_id", "file_seq").join(files, "file_seq", "left").select(
        "video_id", F.col("depth").cast("int").alias("file_depth"))
    out = hops.join(depth, "video_id")
    mismatch = F.col("hops").isNull() | (F.col("hops") != F.col("file_depth")) | F.col("file_depth").isNull()
    return out.select("video_id", "hops", "file_depth", mismatch.alias("mismatch"))


def convert_crawl_job(spark: SparkSession, base_dir: str, out_dir: str) -> DataFrame:
    """Convert the raw crawl lines to a CSV file for each crawl file under ``out_dir`` and return the rows."""
    rows = crawl_load.convert_rows(spark, base_dir)
    crawl_io.write_crawl_csv(rows, out_dir)
    return rows


def convert_crawl_files(spark: SparkSession, files: list[tuple[int, str]], out_dir: str) -> None:
    """Convert raw crawl text files, given with their numbers, to a CSV file each under ``out_dir``."""
    order = crawl_io.SCAN_ORDER
    rows = parse.parse_crawl_records(crawl_io.scan_crawl_text(spark, files), keep=list(order))
    crawl_io.write_crawl_csv(rows, out_dir, order)


def convert_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten text columns per distinct crawl line, also written as CSV files."""
    return convert_crawl_job(spark, base_dir, new_work_dir(spark, "csv"))
