"""Property tests: parsing and casts agree with plain Python on random text."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from relgraph.functions import casts
from relgraph.operators import parse

# Characters that stress the parser: tabs, CR, commas, quotes, Unicode
# spaces, a zero-width space, digits, signs and letters (made up for the test).
ALPHABET = list("\t\t\t ,\"\r.+-eE0123456789abcXYZ_") + [" ", "　", "​", " ", "\x1c", "١"]
lines = st.text(alphabet=ALPHABET, max_size=60)
numbers = st.text(alphabet=list(" +-.eE0123456789x,") + ["١"], max_size=12)

INT_RE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[ \t\n\x0b\f\r]*$")
FLOAT_RE = re.compile(r"^[ \t\n\x0b\f\r]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\x0b\f\r]*$")


def python_fields(line: str):
    parts = line.strip().split("\t")
    head = [(parts[i] if i < len(parts) and parts[i] != "" else None) for i in range(9)]
    tail = ",".join(parts[9:])
    return head + [tail if tail != "" else None]


def python_int(text):
    if text is None or not INT_RE.match(text):
        return None
    whole = text.strip(" \t\n\x0b\f\r").split(".")[0]
    value = int(whole) if whole not in ("", "+", "-") else 0
    return value if -2**63 <= value < 2**63 else None


def python_float(text):
    if text is None or not FLOAT_RE.match(text):
        return None
    value = float(text.strip(" \t\n\x0b\f\r"))
    return value if abs(value) != float("inf") else None


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(lines, min_size=1, max_size=150))
def test_parse_matches_python(spark, sample):
    df = spark.createDataFrame([(0, i, s) for i, s in enumerate(sample)], "file_seq int, line_no bigint, line string")
    got = {r.line_no: list(r)[2:] for r in parse.parse_crawl_records(df).collect()}
    for i, s in enumerate(sample):
        assert got[i] == python_fields(s), repr(s)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(numbers, min_size=1, max_size=150))
def test_casts_match_python(spark, sample):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(sample)], "i int, s string")
    got = {r.i: (r.n, r.f) for r in df.select("i", casts.to_integer("s").alias("n"),
                                               casts.to_float("s").alias("f")).collect()}
    for i, s in enumerate(sample):
        assert got[i] == (python_int(s), python_float(s)), repr(s)
