"""DuckDB SQL that states what some queries return, for testing them.

Each ``<query>.sql`` file beside the query code reads the source tables as
views named after them (``video_nodes``, ``related_links``, ``crawl_lines``
...).  Tests run the SQL in DuckDB and compare the rows with the Spark query.
"""

from __future__ import annotations

from importlib import resources


def load_oracles() -> dict[str, str]:
    out = {}
    for package in ("relgraph.plans", "relgraph.streaming"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
