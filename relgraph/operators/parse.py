"""Parsing of crawl lines into named and typed columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.functions import casts, text
from relgraph.schema import CRAWL_FIELDS, CSV_HEADER, FLOAT_FIELDS, INTEGER_FIELDS, NUMERIC_FIELDS

LINE_KEY = ["file_seq", "line_no"]


def distinct_lines(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop redelivered copies of a line.

    Copies share ``(file_seq, line_no)`` and are equal in every column, so a
    plain ``distinct`` over the needed columns removes them.  Grouping on all
    columns keeps the aggregation hash based and partial on the map side.
    """
    cols = columns or lines.columns
    return lines.select(*cols).distinct()


def parse_crawl_records(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Split each raw line into the ten named text columns.

    Short lines are padded with nulls and never rejected, a blank line gives
    an all-null row, and inner fields keep their text.  ``keep`` lists the
    columns carried along (by default the line key).
    """
    keep = LINE_KEY if keep is None else keep
    # Split once in its own projection; the ten fields then read the array
    # instead of repeating the strip and split for every field.
    split = lines.select(*keep, text.split_fields("line").alias("_fields"))
    return split.select(*keep, *text.crawl_fields("_fields"))


def type_video_columns(rows: DataFrame) -> DataFrame:
    """Cast the six numeric crawl fields: integers to bigint, rate to double."""
    out = []
    for c in rows.columns:
        if c in INTEGER_FIELDS:
            out.append(casts.to_integer(c).alias(c))
        elif c in FLOAT_FIELDS:
            out.append(casts.to_float(c).alias(c))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def csv_line_body(line) -> F.Column:
    """A CSV line less one final carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def parse_crawl_csv_lines(csv_lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse raw CSV lines of converted crawl files into ten text columns.

    Header lines give no row.  A field that starts with a double quote runs
    to its closing quote, doubled quotes inside standing for one.  Fields map
    to the header names in order; missing trailing fields and empty fields
    are null; other text is kept exactly.
    """
    keep = LINE_KEY if keep is None else keep
    body = csv_line_body(F.col("line"))
    schema = ", ".join(f"{c} string" for c in CRAWL_FIELDS)
    parsed = F.from_csv(body, schema, {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
                                       "ignoreLeadingWhiteSpace": "false",
                                       "ignoreTrailingWhiteSpace": "false"})
    return (csv_lines.where(body != F.lit(CSV_HEADER))
            .select(*keep, parsed.alias("r"))
            .select(*keep, *[F.nullif(F.col(f"r.{c}"), F.lit("")).alias(c) for c in CRAWL_FIELDS]))


def is_csv_header(line) -> F.Column:
    return csv_line_body(line) == F.lit(CSV_HEADER)


def quarantine_reasons(lines: DataFrame) -> DataFrame:
    """Lines a load cannot take as they are, with the first reason that applies.

    ``no_id``: the video id is null (blank line, leading tab ...);
    ``short``: 2 to 8 fields, so some properties are missing;
    ``bad_number``: a numeric field has text that does not parse.
    A bare id (one field) is a valid record.
    """
    # Split once in a projection of its own.  The reason comes from a generator,
    # because Spark moves a filter on a plain column below that projection and
    # then splits the line again for every mention of a field.
    split = lines.select("file_seq", "line_no", "line", text.split_fields("line").alias("_fields"))
    fields = F.col("_fields")
    video_id = text.field_at(fields, 0)
    n = F.size(fields)
    bad = F.lit(False)
    for i, name in enumerate(CRAWL_FIELDS[:9]):
        if name in NUMERIC_FIELDS:
            raw = text.field_at(fields, i)
            cast = casts.to_float(raw) if name in FLOAT_FIELDS else casts.to_integer(raw)
            bad = bad | (raw.isNotNull() & cast.isNull())
    reason = (F.when(video_id.isNull(), "no_id")
              .when((n >= 2) & (n <= 8), "short")
              .when(bad, "bad_number"))
    return (split.select("file_seq", "line_no", F.explode(F.array(reason)).alias("reason"), "line")
            .where(F.col("reason").isNotNull()))
