"""Web archives: WARC files written and read by Spark tasks.

Each record is a gzip member of its own, so a reader can start at any record.
Pages with equal payloads are stored once: the others become ``revisit``
records that name the stored one.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import stored, table
from relgraph.session import new_work_dir

#: Equal payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 1000
_CRLF2 = b"\r\n\r\n"
_SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:page:"
_PIECE = 1 << 16


def _member(record: bytes) -> bytes:
    """The record as one gzip member, without the zero byte that ends it.

    A member ends with its length in little-endian order, so its last byte is
    0 below 16 MB.  A longer record is followed by an empty member, which
    readers skip, to end in 0 as well.  The text writer adds the byte back.
    """
    def packed(data: bytes) -> bytes:
        gzip = zlib.compressobj(6, zlib.DEFLATED, 31)
        return gzip.compress(data) + gzip.flush()

    out = packed(record)
    return (out if out[-1] == 0 else out + packed(b""))[:-1]


def record(page_id: int, url: str | None, payload: bytes, sha1: str, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``refers_to`` without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{_ID}{page_id}>", "WARC-Date": date,
        "WARC-Target-URI": None if url is None else "".join(c if c.isprintable() and c != " " else "%20" for c in url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode(),
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{_ID}{refers_to}>", "WARC-Profile": _SAME_PAYLOAD}
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", *[f"{k}: {v}" for k, v in head.items() if v is not None], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + _CRLF2 + block + _CRLF2


def write_archives(pages: DataFrame, folder: str, date: str = "2026-01-01T00:00:00Z",
                   records_per_file: int = 20_000) -> None:
    """Write a record per row of ``pages(page_id, url, html)`` to ``folder``.

    The payload is the html in UTF-8; a null is an empty payload.  Of equal
    payloads of at least ``LEAST_SHARED_BYTES`` bytes, the one with the
    largest ``page_id`` is a response and the others revisit it; smaller ones
    are all responses.  Rows that repeat a ``page_id`` each get a record.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "utf-8")
    known = pages.select("page_id", "url", payload.alias("payload")).withColumn("sha1", F.sha1("payload"))
    origins = stored(known.where(F.octet_length("payload") >= LEAST_SHARED_BYTES).groupBy("sha1")
                     .agg(F.max("page_id").alias("origin"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"),
                     "page-origins")
    rows = known.join(origins, "sha1", "left").select(
        "page_id", "url", "payload", "sha1", F.when(F.col("origin") != F.col("page_id"), F.col("origin")).alias("origin"))

    def members(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"member": [
                _member(record(r.page_id, r.url, r.payload, r.sha1, None if pd.isna(r.origin) else int(r.origin), date))
                for r in frame.itertuples(index=False)]})

    (rows.mapInPandas(members, "member binary").select(F.col("member").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", records_per_file).text(folder))


def read_records(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of each record of an archive that arrives in pieces.

    Members are inflated piece by piece; the block is as long as its
    Content-Length says.  A cut or malformed archive raises ``ValueError``.
    """
    gzip, text = zlib.decompressobj(31), bytearray()
    for piece in pieces:
        while piece:
            text += gzip.decompress(piece)
            piece = gzip.unused_data
            if gzip.eof:
                yield from _whole_record(text)
                gzip, text = zlib.decompressobj(31), bytearray()
    if text or gzip.unconsumed_tail:
        raise ValueError("the archive ends inside a record")


def _whole_record(text: bytearray) -> Iterator[tuple[dict[str, str], bytes]]:
    if not text:
        return
    end = text.find(_CRLF2)
    version, *lines = text[:max(end, 0)].decode().split("\r\n")
    head = dict(line.split(": ", 1) for line in lines)
    start, length = end + 4, int(head.get("Content-Length", -1))
    if not version.startswith("WARC/") or length < 0 or text[start + length:] != _CRLF2:
        raise ValueError("a record's length is not what its header says")
    yield head, bytes(text[start:start + length])


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``,
    ``payload_digest`` (hex SHA-1), ``payload_bytes``, ``refers_to`` and
    ``payload`` (null for revisits).

    The digest of every stored payload is recomputed; a difference raises
    ``ValueError``.
    """
    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                pieces = (content[i:i + _PIECE] for i in range(0, len(content), _PIECE))
                rows, held = [], 0
                for head, block in read_records(pieces):
                    http, payload = block.split(_CRLF2, 1)
                    digest = base64.b32decode(head["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
                    stored_here = head["WARC-Type"] == "response"
                    if stored_here and hashlib.sha1(payload).hexdigest() != digest:
                        raise ValueError(f"payload digest differs in record {head['WARC-Record-ID']}")
                    number = lambda name: int(head[name].strip("<>").removeprefix(_ID)) if name in head else None
                    rows.append((number("WARC-Record-ID"), head.get("WARC-Target-URI"), head["WARC-Type"], digest,
                                 int(http.rpartition(b" ")[2]), number("WARC-Refers-To"), payload if stored_here else None))
                    held += len(payload)
                    if held > 1 << 24:  # pass rows on, so that an archive's payloads never lie in memory together
                        yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})
                        rows, held = [], 0
                yield pd.DataFrame(rows, columns=names).astype({"refers_to": "Int64"})

    schema = ("page_id long, url string, record_type string, payload_digest string, payload_bytes long, "
              "refers_to long, payload binary")
    names = [field.split()[0] for field in schema.split(", ")]
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, schema)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then read the archives back: one row per page."""
    folder = new_work_dir(spark, "archives")
    write_archives(table(spark, base_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
