"""Raw crawl text and CSV files read the same as the line tables."""

from __future__ import annotations

import os

from relgraph.operators import load
from relgraph.plans import load_jobs
from tests.fixtures import F1_FILES, write_tables


def test_load_from_text_files(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "tables"), F1_FILES)
    paths = []
    for seq, lines in F1_FILES.items():
        path = os.path.join(str(tmp_path), f"{seq}.txt")
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("\n".join(lines) + "\n")
        paths.append((seq, path))
    result = load_jobs.load_graph_from_files(spark, paths, str(tmp_path / "store"))
    from_table = load_jobs.load_graph_job(spark, base, str(tmp_path / "store2"))
    assert result.vertices.exceptAll(from_table.vertices).count() == 0
    assert result.edges.exceptAll(from_table.edges).count() == 0 and result.edges.count() == 7
    assert result.validation.first().csv_rows == 7
