"""What the rounds of iterative jobs send: numbers for ids, lists for links, nothing through the driver."""

from __future__ import annotations

from pyspark.sql import functions as F

from relgraph.operators import numbers, pagerank
from relgraph.operators.iterate import cut, pinned


def test_numbers_are_in_the_order_of_the_ids(spark):
    ids = ["b", "B", "é", "a~10", "a~9", "", "b", None]
    rows = numbers.numbered(spark.createDataFrame([(i,) for i in ids], "video_id string")).collect()
    assert [r.video_id for r in sorted(rows, key=lambda r: r.number)] == sorted({i for i in ids if i is not None})
    assert len({r.number for r in rows}) == 6


def test_rounds_do_not_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    left = pinned(spark.range(100).withColumn("x", F.col("id") * 2), "id")
    joined = left.join(spark.range(50), "id")
    cut(joined)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    assert spark.conf.get("spark.sql.autoBroadcastJoinThreshold") == before
