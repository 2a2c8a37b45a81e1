"""Support for iterative graph jobs: pre-partitioned state and lineage cuts.

Iterative jobs keep their per-vertex state hash-partitioned on the vertex id
with the session's shuffle partition count, and their edge table partitioned
on the join column, so each round joins without reshuffling the edges.
Every round ends with a reliable ``checkpoint`` into the session's shared
checkpoint folder: the plan stays one round deep and a lost executor costs
one round, not the whole job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation

from relgraph.session import checkpoint_root, new_work_dir, settings, shuffle_partitions


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor costs only its own
    tasks, and joins on the result can split hot keys, which they cannot do
    on the output of an aggregation.
    """
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pinned(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` on ``keys`` and cut its lineage with a checkpoint."""
    spark = df.sparkSession
    return cut(df.repartition(shuffle_partitions(spark), *keys))


def cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably, keeping its partitioning, and drop its lineage.

    The frame is computed once, with adaptive execution, into the cache; the
    checkpoint is then written from the cached blocks.  The checkpoint is
    planned with adaptive execution paused, because an adaptive plan reports
    no partitioning and the checkpointed frame would lose the hash
    partitioning that lets the next round join without a shuffle.

    No side of a join is broadcast unless the job asks for it: the sides are
    partitioned already, and over many rounds small broadcasts would add up to
    a lot of data that passes through the driver.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1",
                          "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}):
        cached = df.persist()
        cached.count()
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out


def cut_observed(df: DataFrame, **metrics) -> tuple[DataFrame, dict]:
    """:func:`cut` that also returns aggregate ``metrics`` of the frame.

    The metrics ride along the same job that materialises the round (a
    named observation), so a convergence test costs no extra pass.
    """
    import uuid
    obs = Observation(f"round-{uuid.uuid4().hex[:8]}")
    out = cut(df.observe(obs, *[col.alias(name) for name, col in metrics.items()]))
    return out, obs.get
