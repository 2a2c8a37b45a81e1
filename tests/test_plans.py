"""Physical plans: no Python in the hot path, pruned scans, bounded top-k."""

from __future__ import annotations

from relgraph.operators import parse
from relgraph.plans import crawl_load, load_jobs, ranking_job, store_graph
from relgraph.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_udf(spark, sf_small):
    for df in [crawl_load.typed_crawl_rows(spark, sf_small), crawl_load.build_edges(spark, sf_small),
               store_graph.video_degrees(spark, sf_small), load_jobs.snapshot_changes(spark, sf_small)]:
        p = plan(df)
        assert "PythonUDF" not in p and "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_scan_reads_only_needed_columns(spark, sf_small):
    p = plan(store_graph.category_summary(spark, sf_small))
    assert "ReadSchema: struct<uploader:string,category:string,views:bigint,rate:double>" in p


def test_quarantine_splits_a_line_once(spark, sf_small):
    lines = tables.crawl_lines(spark, sf_small)
    optimized = parse.quarantine_reasons(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("regexp_replace(") == 1


def test_edges_of_all_rows_look_up_only_listed_ids(spark, sf_small):
    optimized = crawl_load.build_edges_from_rows(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert optimized.count("Join LeftSemi") == 1


def test_top_k_avoids_full_sort(spark, sf_small):
    p = plan(store_graph.degree_preview(spark, sf_small))
    assert "TakeOrderedAndProject" in p


def test_top_per_group_limits_before_shuffle(spark, sf_small):
    p = store_graph.top_videos_per_category(spark, sf_small)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in p


def test_pagerank_top10_is_take_ordered(spark, sf_small):
    p = plan(ranking_job.pagerank_top10(spark, sf_small))
    assert "TakeOrderedAndProject" in p


def test_hot_target_join_is_split(spark, tmp_path):
    """One video in every list: the join on listed ids splits its rows."""
    from relgraph.operators.edges import resolve_targets
    from relgraph.operators.iterate import written
    from pyspark.sql import functions as F
    keys = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    try:
        n = spark.range(0, 40_000, numPartitions=8).select(F.col("id").cast("string").alias("src"))
        pairs = n.withColumn("dst", F.when(F.col("src").cast("long") % 3 > 0, "0").otherwise(F.col("src")))
        ids = written(n.select(F.col("src").alias("video_id")).distinct(), "ids")
        kept = resolve_targets(pairs, ids, "dst")
        kept.write.format("noop").mode("overwrite").save()
        kept.collect()
        assert "skew=true" in kept._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
