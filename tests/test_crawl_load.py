"""The crawl load on a hand-made crawl: parsing, casts, upsert, edges, degrees, ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relgraph.functions import casts, text
from relgraph.plans import crawl_load, load_jobs
from relgraph.operators import degrees as deg
from relgraph.operators import pagerank as pr
from tests.fixtures import F1_FILES, write_tables


@pytest.fixture(scope="module")
def f1(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("f1")), F1_FILES, copies=((0, 1),))


def by_id(df):
    return {r["video_id"]: r for r in df.collect()}


def test_strip_and_split_follow_python(spark):
    # Made-up lines with odd white space around and inside the fields.
    samples = ["\tX\ta", "X\ta\t\t\r", " 　X\tb c\t ", "", "\x1cX\x1f", "X​"]
    df = spark.createDataFrame([(s,) for s in samples], "line string")
    got = [r[0] for r in df.select(text.split_fields("line")).collect()]
    assert got == [s.strip().split("\t") for s in samples]


def test_lenient_casts(spark):
    values = ["12", "12.7", "-12.7", " 17", "+8", "-0", "n/a", "1e3", "3,5", "NaN", "",
              "9007199254740993", "99999999999999999999", "١٢", ".5", "-.5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(casts.to_integer("s")).collect()]
    assert got == [12, 12, -12, 17, 8, 0, None, None, None, None, None,
                   9007199254740993, None, None, 0, 0]
    rates = ["4.5", "1e3", "1e999", "NaN", "x", " 2 ", "-0.5"]
    df = spark.createDataFrame([(v,) for v in rates], "s string")
    got = [r[0] for r in df.select(casts.to_float("s")).collect()]
    assert got == [4.5, 1000.0, None, None, None, 2.0, -0.5]


def test_upsert_last_line_wins(spark, f1):
    v = by_id(crawl_load.fresh_load(spark, f1).vertices)
    assert sorted(v) == list("ABCDEF")
    assert v["B"]["views"] == 75 and v["B"]["category"] is None and v["B"]["rate"] is None
    assert v["C"]["views"] == 3000000000
    assert v["D"]["uploader"] is None and v["D"]["related_ids"] is None
    assert v["E"]["category"] == " Misc " and v["E"]["length"] == 12 and v["E"]["views"] is None
    assert v["F"]["uploader"] == 'o"neil' and v["F"]["related_ids"] == "A,,D,a"


def test_edges_from_winning_lists(spark, f1):
    got = {(r.src, r.dst) for r in crawl_load.build_edges(spark, f1).collect()}
    assert got == {("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "C"), ("F", "A"), ("F", "D")}
    rows = {(r.src, r.dst) for r in crawl_load.build_edges_from_rows(spark, f1).collect()}
    assert rows == got | {("B", "A"), ("B", "D")}


def test_degrees_and_summary(spark, f1):
    fl = crawl_load.fresh_load(spark, f1)
    d = by_id(deg.degrees(fl.ids, fl.edges))
    assert {k: (r.outgoing_degree, r.incoming_degree, r.total_degree) for k, r in d.items()} == {
        "A": (2, 2, 4), "B": (1, 1, 2), "C": (2, 3, 5), "D": (0, 1, 1), "E": (0, 0, 0), "F": (2, 0, 2)}
    s = crawl_load.crawl_degree_distribution(spark, f1).first()
    assert s.avg_outgoing_degree == pytest.approx(7 / 6) and s.max_incoming_degree == 3
    assert s.avg_total_degree == pytest.approx(14 / 6) and s.min_total_degree == 0


def test_validation_counts_lines_not_ids(spark, f1):
    row = crawl_load.load_validation(spark, f1).first()
    assert (row.csv_rows, row.node_count, row.is_valid) == (7, 6, False)


def test_pagerank_values(spark, f1):
    fl = crawl_load.fresh_load(spark, f1)
    one = by_id(pr.pagerank(fl.ids, fl.edges, max_rounds=1))
    assert one["A"].score == pytest.approx(0.2775) and one["C"].score == pytest.approx(0.405)
    full = by_id(pr.pagerank(fl.ids, fl.edges))
    expected = {"A": 0.967054399, "B": 0.558527199, "C": 1.784108797, "D": 0.21375, "E": 0.15, "F": 0.15}
    for k, v in expected.items():
        assert full[k].score == pytest.approx(v, abs=1e-8)
    top = load_jobs.crawl_pagerank_top10(spark, f1).orderBy("position").collect()
    assert [r.video_id for r in top] == ["C", "A", "B", "D", "E", "F"]
    assert [r.position for r in top] == [1, 2, 3, 4, 5, 6]


def test_pagerank_cycle_and_hub(spark):
    ids = spark.createDataFrame([(c,) for c in "abc"], "video_id string")
    cycle = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a")], "src string, dst string")
    for k in (1, 3, 7):
        got = pr.pagerank(ids, cycle, max_rounds=k, tolerance=0).collect()
        assert all(r.score == pytest.approx(1 - 0.85 ** (k + 1)) for r in got)
    n = 5
    leaves = [f"l{i}" for i in range(n)]
    ids = spark.createDataFrame([(v,) for v in leaves + ["hub"]], "video_id string")
    star = spark.createDataFrame([(v, "hub") for v in leaves], "src string, dst string")
    got = {r.video_id: r.score for r in pr.pagerank(ids, star).collect()}
    assert got["hub"] == pytest.approx(0.15 + 0.1275 * n)
    assert all(got[v] == pytest.approx(0.15) for v in leaves)


def test_blank_lines_and_shifted_columns(spark, tmp_path):
    # Made-up lines: blank, a leading tab that shifts every column, CRLF and
    # trailing tabs that must not change the row.
    files = {0: ["", "\tX\tu\t1", "Y\tu\t2\t\t\r", "Y2\tu\t2"]}
    base = write_tables(spark, str(tmp_path), files)
    rows = {r.line_no: r for r in crawl_load.convert_rows(spark, base).collect()}
    assert rows[0].video_id is None and rows[0].related_ids is None
    assert rows[10].video_id == "X" and rows[10].uploader == "u" and rows[10].age == "1"
    assert (rows[20].video_id, rows[20].uploader, rows[20].age, rows[20].category) == ("Y", "u", "2", None)
    quarantined = {r.line_no: r.reason for r in crawl_load.quarantine_bad_lines(spark, base).collect()}
    assert quarantined == {0: "no_id", 10: "short", 20: "short", 30: "short"}


def test_reference_into_later_file_resolves(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {0: ["A\tu\t1\tc\t1\t1\t1\t1\t1\tB"], 1: ["B"]})
    assert {(r.src, r.dst) for r in crawl_load.build_edges(spark, base).collect()} == {("A", "B")}


def test_repeated_id_across_splits(spark, tmp_path):
    # Many lines with one id spread over many input splits: the last line wins.
    lines = [f"V\tu{i}\t{i}" for i in range(3000)]
    base = write_tables(spark, str(tmp_path), {0: lines})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        v = crawl_load.fresh_load(spark, base).vertices.first()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert v.uploader == "u2999" and v.age == 2999


def test_header_only_and_empty_graph(spark, tmp_path):
    base = write_tables(spark, str(tmp_path), {0: []})
    s = crawl_load.crawl_degree_distribution(spark, base).collect()
    assert len(s) == 1 and all(v is None for v in s[0])
    assert crawl_load.load_validation(spark, base).first().is_valid


def test_csv_round_trip(spark, f1, tmp_path):
    rows = crawl_load.convert_rows(spark, f1)
    out = str(tmp_path / "csv")
    load_jobs.convert_crawl_job(spark, f1, out)
    back = spark.read.option("header", True).option("escape", '"').csv(out)
    names = ["video ID", "uploader", "age", "category", "length", "views", "rate", "ratings", "comments",
             "related IDs"]
    def key(t):
        return tuple((v is None, str(v)) for v in t)
    got = sorted((tuple(r[n] for n in names) + (r.file_seq,) for r in back.collect()), key=key)
    exp = sorted((tuple(r[c] for c in rows.columns[2:]) + (r.file_seq,) for r in rows.collect()), key=key)
    assert got == exp
    text_lines = spark.read.text(out + "/file_seq=1").collect()
    assert any('"o""neil"' in r.value for r in text_lines)
    assert any('"News, Politics"' in r.value for r in text_lines)


def test_csv_parts_keep_line_order(spark, tmp_path):
    import glob
    import os
    files = {0: [f"V{i:04d}\tu\t{i}" for i in range(400)]}
    base = write_tables(spark, str(tmp_path / "t"), files)
    out = str(tmp_path / "csv")
    load_jobs.convert_crawl_job(spark, base, out)
    parts = sorted(glob.glob(os.path.join(out, "file_seq=0", "part-*")))
    ids = []
    for part in parts:
        with open(part, encoding="utf-8") as fh:
            rows = fh.read().splitlines()
        assert rows[0].startswith("video ID,uploader,")
        ids += [r.split(",")[0] for r in rows[1:]]
    assert ids == [f"V{i:04d}" for i in range(400)]


def test_large_crawl_file_is_written_by_several_tasks(spark, tmp_path):
    base = write_tables(spark, str(tmp_path / "t"), {0: [f"V{i:04d}\tu\t{i}" for i in range(400)]})
    out = tmp_path / "csv"
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        load_jobs.convert_crawl_job(spark, base, str(out))
    finally:
        spark.conf.set(key, before)
    parts = [p.read_text().splitlines()[1:] for p in sorted((out / "file_seq=0").glob("part-*"))]
    assert max(map(len, parts)) < 200
    assert [line.split(",")[0] for part in parts for line in part] == [f"V{i:04d}" for i in range(400)]
