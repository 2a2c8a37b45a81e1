"""The graph store: tables kept as Parquet versions, switched together.

Each table lives under ``<root>/<table>/`` as numbered version folders
``v000001``, ``v000002`` ...  Writers never touch a folder that readers may
use: they write new versions and then publish them, by creating one empty file
under ``<root>/current`` whose name says which version of every table is
current.  So all tables of a load switch in one step, and a failed load changes
nothing.  Older versions stay until an operator removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relgraph.schema import EDGE_SCHEMA, STORED_VERTEX_SCHEMA

VERTICES = "videos"
EDGES = "edges"
HISTORY = "history"
_CURRENT = "current"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def list_versions(spark: SparkSession, root: str, table: str) -> list[int]:
    """Numbers of the complete versions of ``table``, oldest first."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v") and name[1:].isdigit():
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[1:]))
    return sorted(out)


def version_path(root: str, table: str, version: int) -> str:
    return f"{root.rstrip('/')}/{table}/v{version:06d}"


def current_versions(spark: SparkSession, root: str) -> dict[str, int]:
    """The current version of each table, from the newest published name."""
    fs, p, _ = _fs(spark, f"{root.rstrip('/')}/{_CURRENT}")
    names = sorted(status.getPath().getName() for status in fs.listStatus(p)) if fs.exists(p) else []
    if not names:
        return {}
    return {table: int(version) for table, version in (part.split("=") for part in names[-1].split(",")[1:])}


def publish(spark: SparkSession, root: str, versions: dict[str, int]) -> None:
    """Make ``versions`` current in one step; other tables stay as they are."""
    fs, p, jvm = _fs(spark, f"{root.rstrip('/')}/{_CURRENT}")
    earlier = [int(status.getPath().getName()[1:].split(",")[0]) for status in fs.listStatus(p)] if fs.exists(p) else []
    tables = current_versions(spark, root) | versions
    name = ",".join([f"m{max(earlier, default=0) + 1:09d}", *[f"{t}={v}" for t, v in sorted(tables.items())]])
    fs.mkdirs(p)
    if not fs.createNewFile(jvm.org.apache.hadoop.fs.Path(p, name)):
        raise RuntimeError(f"another job has just published to {root}")


def current_path(spark: SparkSession, root: str, table: str) -> str | None:
    version = current_versions(spark, root).get(table)
    return version_path(root, table, version) if version else None


def _next_version(spark: SparkSession, root: str, table: str) -> int:
    fs, p, _ = _fs(spark, f"{root.rstrip('/')}/{table}")
    taken = [0]
    if fs.exists(p):
        for status in fs.listStatus(p):
            name = status.getPath().getName()
            if name.startswith("v") and name[1:].isdigit():
                taken.append(int(name[1:]))
    return max(taken) + 1


def add_version(df: DataFrame, root: str, table: str) -> int:
    """Write ``df`` as the next version of ``table``, not yet current, and return its number."""
    version = _next_version(df.sparkSession, root, table)
    df.write.mode("errorifexists").parquet(version_path(root, table, version))
    return version


def write_version(df: DataFrame, root: str, table: str) -> str:
    """Write ``df`` as the next version of ``table``, make it current and return its path."""
    version = add_version(df, root, table)
    publish(df.sparkSession, root, {table: version})
    return version_path(root, table, version)


def read_current(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The current version of ``table``; an empty typed frame if none."""
    path = current_path(spark, root, table)
    schema = STORED_VERTEX_SCHEMA if table == VERTICES else EDGE_SCHEMA
    if path is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def reset(spark: SparkSession, root: str) -> None:
    """Start vertices and edges over with an empty version each."""
    publish(spark, root, {VERTICES: add_version(spark.createDataFrame([], STORED_VERTEX_SCHEMA), root, VERTICES),
                          EDGES: add_version(spark.createDataFrame([], EDGE_SCHEMA), root, EDGES)})
