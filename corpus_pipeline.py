"""The corpus pipeline: from raw documents to shards of training text.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, which are written and read again before the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relgraph.llm import crf_language, curriculum, lsh_forest, sharding, spaced_seeds
from relgraph.llm.tables import stored, table


def keep_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told, such as those without letters."""
    return crf_language.keep_recognised(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies: 80 % of all
    sequences of five words in common."""
    return lsh_forest.deduplicate(docs, words=5, percent=80)


def drop_benchmark(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return spaced_seeds.decontaminate(docs, table(spark, base_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return curriculum.mix_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` along a curve over source, language and size."""
    return sharding.sharded(docs, shards=24)


STAGES = [
    ("language ID", keep_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark),
    ("source mix", mix_sources),
    ("shards", shard),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents in ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
