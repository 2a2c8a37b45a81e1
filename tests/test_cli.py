"""The command line lists its jobs and runs one on a folder of tables."""

from __future__ import annotations

from relgraph.__main__ import JOBS, main


def test_list(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_run_writes_result(spark, sf_small, tmp_path):
    out = str(tmp_path / "stats")
    assert main(["run", "degree_distribution", sf_small, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1


def test_files_to_store_and_query(spark, tmp_path, capsys):
    # A made-up crawl of two files; the second replaces a line of the first.
    raw = [tmp_path / "0.txt", tmp_path / "1.txt"]
    raw[0].write_text("A\tann\t1\tMusic, loud\t5\t6\t4.5\t1\t2\tB\tC\nB\tbob\n\n" + "".join(f"x{i}\tann\n" for i in range(50)))
    raw[1].write_text('B\tsays "hi"\t1\tArt\t5\t6\t4.5\t1\t2\tA\n')
    csv = str(tmp_path / "csv")
    assert main(["convert", csv, *map(str, raw)]) == 0
    parts = [list((tmp_path / "csv" / f"file_seq={i}").glob("*.csv")) for i in (0, 1)]
    assert [len(p) for p in parts] == [1, 1]
    lines = parts[0][0].read_text().splitlines()
    assert lines[0].startswith("video ID,uploader,") and lines[1] == 'A,ann,1,"Music, loud",5,6,4.5,1,2,"B,C"'
    assert [line.split(",")[0] for line in lines[4:]] == [f"x{i}" for i in range(50)]
    for name, files in (("text", map(str, raw)), ("csv", [f"{csv}/file_seq={i}" for i in (0, 1)])):
        store, out = str(tmp_path / f"store-{name}"), str(tmp_path / f"out-{name}")
        assert main(["load", store, *files, *["--csv"] * (name == "csv")]) == 0
        assert main(["query", store, "SELECT src, dst, uploader FROM links JOIN videos ON src = video_id", "--out", out]) == 0
        assert sorted(map(tuple, spark.read.parquet(out).collect())) == [("A", "B", "ann"), ("B", "A", 'says "hi"')]
