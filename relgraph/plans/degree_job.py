"""The degree job: per-video degrees, a preview and one summary row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from relgraph.operators import degrees as deg
from relgraph.operators.graph import Graph
from relgraph.plans.store_graph import stored_graph


@dataclass
class DegreeReport:
    degrees: DataFrame
    preview: DataFrame
    summary: DataFrame


def run_degree_job(graph: Graph) -> DegreeReport:
    """Degrees of every vertex (cached, they feed both outputs), the first 20
    rows by id, and average / maximum / minimum of each degree."""
    table = deg.degrees(graph.ids, graph.edges).persist()
    return DegreeReport(table, deg.degree_preview(table), deg.degree_stats(table))


def degree_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary row of the degree job on the stored graph."""
    return run_degree_job(stored_graph(spark, base_dir)).summary
