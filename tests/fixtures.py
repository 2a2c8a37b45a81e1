"""Hand-made crawl tables written to a scratch folder as the source tables."""

from __future__ import annotations

import datetime as dt
import os

from relgraph.schema import CRAWL_FILE_SCHEMA, CRAWL_LINE_SCHEMA, CSV_LINE_SCHEMA, EDGE_SCHEMA, STORED_VERTEX_SCHEMA

T0 = dt.datetime(2026, 3, 2, 6, 0, 0)

# A small crawl with every rule of the load in it (made up for the tests).
# File 0 is loaded first.
F1_FILES = {
    0: [
        "A\talice\t700\tMusic\t120\t1000\t4.5\t10\t3\tB\tC\tC\tZZ",
        "B\tbob\t701\tComedy\t60\t50\t3.0\t2\t0\tA\tD",
        "C\tcarol\t702\tMusic\t30\t3000000000\t5\t1\t1\tC\tA",
        "D",
    ],
    1: [
        "B\tbob\t701\t\t60\t75\tn/a\t2\t0\tC",
        "E\terin\t703\t Misc \t12.7\tx\t0\t0\t0",
        'F\to"neil\t704\tNews, Politics\t10\t5\t1.5\t1\t0\tA\t\tD\ta',
    ],
}


def write_tables(spark, folder: str, files: dict[int, list[str]], copies: tuple[tuple[int, int], ...] = (),
                 csv_lines: list[tuple[int, int, str]] = (), videos: list[tuple] = (),
                 links: list[tuple[str, str]] = ()) -> str:
    """Write crawl_files, crawl_lines (with the listed (file, line) copies
    repeated), crawl_csv_lines, video_nodes and related_links under ``folder``."""
    rows = []
    for seq, lines in files.items():
        for i, line in enumerate(lines):
            rows.append((seq, i * 10, T0 + dt.timedelta(minutes=seq * 60 + i), line))
    for seq, i in copies:
        rows.append((seq, i * 10, T0 + dt.timedelta(minutes=seq * 60 + i), files[seq][i]))
    file_rows = [(seq, seq, f"{seq}.txt", "c0302", "tsv", T0 + dt.timedelta(hours=seq),
                  T0 + dt.timedelta(hours=seq, minutes=59)) for seq in files]
    csv_seqs = sorted({s for s, _, _ in csv_lines})
    file_rows += [(seq, seq - 10, f"{seq - 10}.csv", "c0309", "csv", T0, T0) for seq in csv_seqs]
    spark.createDataFrame(file_rows, CRAWL_FILE_SCHEMA).write.parquet(os.path.join(folder, "crawl_files.parquet"))
    spark.createDataFrame(rows, CRAWL_LINE_SCHEMA).write.parquet(os.path.join(folder, "crawl_lines.parquet"))
    spark.createDataFrame(list(csv_lines), CSV_LINE_SCHEMA).write.parquet(
        os.path.join(folder, "crawl_csv_lines.parquet"))
    spark.createDataFrame(list(videos), STORED_VERTEX_SCHEMA).write.parquet(os.path.join(folder, "video_nodes.parquet"))
    spark.createDataFrame(list(links), EDGE_SCHEMA).write.parquet(os.path.join(folder, "related_links.parquet"))
    return folder


def store_tables(spark, folder: str, ids: list[str], links: list[tuple[str, str]],
                 uploader=None, category=None) -> str:
    """A stored graph only: vertices with optional uploader/category maps, and links."""
    videos = [(v, (uploader or {}).get(v), None, (category or {}).get(v), None, None, None, None, None, None, None)
              for v in ids]
    return write_tables(spark, folder, {0: []}, videos=videos, links=links)
