"""Loading a fresh graph from the raw crawl, and the checks around the load.

The load keeps the semantics of a one-by-one upsert of every file in file
order: for each video id the last line by ``(file_seq, line_no)`` replaces
all properties.  Instead of replaying files in series, one aggregation on the
id picks that line for all files at once.  Edges are built after all
vertices are known, from each vertex's winning list.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.functions.text import fold_case
from relgraph.operators import degrees as deg
from relgraph.operators import edges as edg
from relgraph.operators import load, parse
from relgraph.operators.iterate import written
from relgraph.schema import VERTEX_PROPERTIES
from relgraph.session import new_work_dir
from relgraph.sources import tables


def crawl_records(spark: SparkSession, base_dir: str, with_copies: bool = False) -> DataFrame:
    """Raw crawl lines split into ten text columns, keyed by ``(file_seq, line_no)``.

    Redelivered copies are dropped unless ``with_copies`` is set; consumers
    that are indifferent to copies (the latest-per-id pick, distinct edge
    sets) skip that shuffle.
    """
    lines = tables.crawl_lines(spark, base_dir).select("file_seq", "line_no", "line")
    if not with_copies:
        lines = parse.distinct_lines(lines)
    return parse.parse_crawl_records(lines)


def typed_records(spark: SparkSession, base_dir: str, with_copies: bool = False) -> DataFrame:
    """Crawl records with the six numeric fields typed."""
    return parse.type_video_columns(crawl_records(spark, base_dir, with_copies))


@dataclass
class FreshLoad:
    vertices: DataFrame      # typed, one row per id, plus the winning file_seq
    edges: DataFrame         # distinct (src, dst) between loaded ids

    @property
    def ids(self) -> DataFrame:
        return self.vertices.select("video_id")


def fresh_load(spark: SparkSession, base_dir: str) -> FreshLoad:
    """Vertices and edges a full load of ``crawl_lines`` would store.

    The winning rows are written once and read back: the crawl is parsed a
    single time, and the join that resolves listed ids can split a hot one.
    """
    rows = typed_records(spark, base_dir, with_copies=True)
    winners = load.latest_per_id(rows, columns=[*VERTEX_PROPERTIES, "file_seq"])
    winners = written(winners, "winners")
    return FreshLoad(winners, edg.build_edges(winners))


def convert_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct crawl line as ten untyped text columns (nothing merged by id)."""
    return crawl_records(spark, base_dir)


def typed_crawl_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct crawl line with typed vertex columns, before any merge by id."""
    return typed_records(spark, base_dir)


def build_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges a full load builds: winning lists resolved against loaded ids."""
    return fresh_load(spark, base_dir).edges


def build_edges_from_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Edges from every line's list, not only the winning one, both ends loaded."""
    rows = crawl_records(spark, base_dir, with_copies=True)
    ids = written(rows.where(F.col("video_id").isNotNull()).select("video_id").distinct(), "crawled-ids")
    return edg.build_edges_from_rows(rows, ids, sources_loaded=True)


def crawl_degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average, maximum and minimum degrees of a freshly loaded crawl graph."""
    from relgraph.operators.iterate import cut
    fl = fresh_load(spark, base_dir)
    # The edges feed both ends of the degree count: materialise them once.
    return deg.degree_stats(deg.degrees(fl.ids, cut(fl.edges)))


def most_listed_videos(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` loaded videos with the most distinct listing videos."""
    from relgraph.operators.ranking import top_k
    fl = fresh_load(spark, base_dir)
    referrers = fl.edges.groupBy(F.col("dst").alias("video_id")).agg(F.count(F.lit(1)).alias("referrers"))
    # Videos nobody lists still rank (with 0) when fewer than k are listed.
    counted = (fl.ids.join(referrers, "video_id", "left")
               .select("video_id", F.coalesce("referrers", F.lit(0)).cast("bigint").alias("referrers")))
    out = top_k(counted, k, [F.col("referrers").desc(), F.col("video_id").asc()])
    return out.select(F.col("position").cast("int").alias("position"), "video_id", "referrers")


def unresolved_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed ids a load drops because no loaded video carries them.

    ``referrers`` counts distinct listing videos; ``case_variant`` tells
    whether a loaded id matches the token when letter case is ignored.
    """
    fl = fresh_load(spark, base_dir)
    pairs = edg.listed_pairs(fl.vertices).distinct()
    dropped = pairs.join(fl.ids.select(F.col("video_id").alias("dst")), "dst", "left_anti")
    counted = dropped.groupBy(F.col("dst").alias("related_id")).agg(F.count(F.lit(1)).alias("referrers"))
    folded = fl.ids.select(fold_case("video_id").alias("_folded")).distinct().withColumn("_hit", F.lit(True))
    return (counted.join(folded, fold_case("related_id") == F.col("_folded"), "left")
            .select("related_id", "referrers", F.coalesce("_hit", F.lit(False)).alias("case_variant")))


def repeated_crawl_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Videos found on two or more distinct lines, which a load overwrites."""
    rows = crawl_records(spark, base_dir, with_copies=True).select("file_seq", "line_no", "video_id")
    return (rows.where(F.col("video_id").isNotNull()).distinct().groupBy("video_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("file_seq").alias("files"),
                 F.min("file_seq").alias("first_file_seq"), F.max("file_seq").alias("last_file_seq"))
            .where(F.col("lines") >= 2))


def quarantine_bad_lines(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Distinct crawl lines a load cannot take as they are, with the reason,
    written to a folder of their own and read back from it.

    Copies are dropped among the bad lines only, so good lines are not shuffled.
    """
    lines = tables.crawl_lines(spark, base_dir).select("file_seq", "line_no", "line")
    out_dir = out_dir or new_work_dir(spark, "quarantine")
    parse.distinct_lines(parse.quarantine_reasons(lines)).write.mode("errorifexists").parquet(out_dir)
    return spark.read.parquet(out_dir)


def crawl_field_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and numeric field: values present, parsed, and failed.

    Counts are folded per file first and only then unpivoted to one row per
    field, so the unpivot touches six rows per file, not per line.
    """
    from relgraph.functions.casts import to_float, to_integer
    from relgraph.schema import FLOAT_FIELDS, NUMERIC_FIELDS
    rows = crawl_records(spark, base_dir, with_copies=True)
    marks = {}
    for c in NUMERIC_FIELDS:
        cast = to_float(c) if c in FLOAT_FIELDS else to_integer(c)
        marks |= {f"{c}__present": F.col(c).isNotNull(), f"{c}__parsed": cast.isNotNull()}
    lines = rows.select("file_seq", "line_no", *[mark.alias(name) for name, mark in marks.items()]).distinct()
    per_file = lines.groupBy("file_seq").agg(*[F.count_if(name).alias(name) for name in marks])
    long = per_file.select("file_seq", F.explode(F.array(*[
        F.struct(F.lit(c).alias("field"), F.col(f"{c}__present").alias("present"),
                 F.col(f"{c}__parsed").alias("parsed")) for c in NUMERIC_FIELDS])).alias("q"))
    return long.select("file_seq", "q.field", "q.present", "q.parsed",
                       (F.col("q.present") - F.col("q.parsed")).alias("failed"))


def related_list_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file: lines, lines without a list, average and longest list length."""
    from relgraph.functions.text import related_list_length, split_fields
    lines = tables.crawl_lines(spark, base_dir)
    lengths = lines.select("file_seq", "line_no", related_list_length(split_fields("line")).alias("n")).distinct()
    return lengths.groupBy("file_seq").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(F.col("n") == 0, 1).otherwise(0)).cast("bigint").alias("without_list"),
        F.avg("n").alias("avg_length"),
        F.max("n").cast("bigint").alias("max_length"))


def load_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct input lines against distinct loaded ids, and whether they agree."""
    rows = crawl_records(spark, base_dir, with_copies=True).select("file_seq", "line_no", "video_id").distinct()
    return load.validate_counts(rows, rows.select("video_id"))


def file_row_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Data rows of every crawl file, 0 for files without any."""
    tsv = parse.distinct_lines(tables.crawl_lines(spark, base_dir).select("file_seq", "line_no"))
    csv_lines = parse.distinct_lines(tables.crawl_csv_lines(spark, base_dir))
    csv = csv_lines.where(~parse.is_csv_header(F.col("line"))).select("file_seq", "line_no")
    counted = (tsv.select("file_seq", F.lit("tsv").alias("format"))
               .unionByName(csv.select("file_seq", F.lit("csv").alias("format")))
               .groupBy("file_seq", "format").agg(F.count(F.lit(1)).alias("rows")))
    files = tables.crawl_files(spark, base_dir).select("file_seq", "format")
    return (files.join(counted, ["file_seq", "format"], "left")
            .select("file_seq", "format", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows")))


def crawl_progress_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per raw crawl file: lines and videos written, first and last fetch, time taken."""
    from relgraph.functions.text import field_at, split_fields
    lines = tables.crawl_lines(spark, base_dir)
    per_file = (lines.select("file_seq", "line_no", "fetched_at", field_at(split_fields("line"), 0).alias("video_id"))
                .distinct().groupBy("file_seq").agg(
                    F.count(F.lit(1)).alias("lines"), F.count_distinct("video_id").alias("videos"),
                    F.min("fetched_at").alias("first_fetched"), F.max("fetched_at").alias("last_fetched")))
    files = tables.crawl_files(spark, base_dir).where(F.col("format") == "tsv")
    elapsed = F.floor((F.unix_micros("finished_at") - F.unix_micros("started_at")) / F.lit(1_000_000))
    return (files.join(per_file, "file_seq", "left")
            .select("file_seq", "depth",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                    "first_fetched", "last_fetched", elapsed.cast("bigint").alias("elapsed_seconds")))


def parse_crawl_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Converted crawl CSV lines as ten text columns; header lines give no row."""
    return parse.parse_crawl_csv_lines(parse.distinct_lines(tables.crawl_csv_lines(spark, base_dir)))


def load_all_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed rows of both the raw crawl and the converted CSV batch, deduplicated."""
    tsv = crawl_records(spark, base_dir)
    csv = parse_crawl_csv(spark, base_dir)
    return parse.type_video_columns(tsv.unionByName(csv))


def crawl_duplicate_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl file: rows delivered, distinct lines, redelivered copies,
    distinct video ids and ids found on more than one line of the file.

    Sizes the dedup work of a load and of the streaming jobs.  Copies are
    counted with one aggregation per (file, line) and ids with one per
    (file, id), both combined map-side.
    """
    from relgraph.functions.text import field_at, split_fields
    raw = tables.crawl_lines(spark, base_dir).select(
        "file_seq", "line_no", field_at(split_fields("line"), 0).alias("video_id"))
    ids = per_line = raw.groupBy("file_seq", "line_no", "video_id").agg(F.count(F.lit(1)).alias("copies"))
    per_id = (ids.where(F.col("video_id").isNotNull()).groupBy("file_seq", "video_id")
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("file_seq").agg(F.count(F.lit(1)).alias("videos"),
                                       F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("repeated_ids")))
    per_file = per_line.groupBy("file_seq").agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"))
    return (per_file.join(per_id, "file_seq", "left")
            .select("file_seq", F.col("rows").cast("bigint"), F.col("lines").cast("bigint"),
                    (F.col("rows") - F.col("lines")).cast("bigint").alias("redelivered"),
                    F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"),
                    F.coalesce("repeated_ids", F.lit(0)).cast("bigint").alias("repeated_ids")))


def degree_by_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl depth of each loaded video's winning file: videos, average
    and largest out- and in-degree of a fresh load.

    Shows how the crawl frontier thins out: deeper files hold videos whose
    lists point mostly at videos never crawled.
    """
    from relgraph.operators.iterate import cut
    fl = fresh_load(spark, base_dir)
    table = deg.degrees(fl.ids, cut(fl.edges))
    files = tables.crawl_files(spark, base_dir).select("file_seq", "depth")
    placed = table.join(fl.vertices.select("video_id", "file_seq"), "video_id").join(files, "file_seq", "left")
    return placed.groupBy("depth").agg(
        F.count(F.lit(1)).alias("videos"),
        F.avg("outgoing_degree").alias("avg_outgoing_degree"),
        F.max("outgoing_degree").alias("max_outgoing_degree"),
        F.avg("incoming_degree").alias("avg_incoming_degree"),
        F.max("incoming_degree").alias("max_incoming_degree"))
