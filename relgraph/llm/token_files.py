"""Token files that can be searched without unpacking them.

A file holds the token ids of a run of documents as a wavelet matrix
(Claude and Navarro 2012): one bit plane for each bit of an id, from the
highest down, where the ids with a 0 in one plane come first in the next.
With counts of ones kept every 512 bits, the file answers which token stands
at a place, how often a token occurs before it, and where it occurs.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import running_totals, stored, table
from relgraph.llm.word_tokens import WordEncoder, default_tokenizer
from relgraph.session import new_work_dir, settings, shuffle_partitions

_MAGIC = b"WVMX1\n"
_BLOCK = 512  # bits between two kept counts
_BATCH = 500  # texts sent to Python at once
_ONES = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).sum(1).astype(np.int64)


class WaveletMatrix:
    """Token ids of one file.  ``planes`` holds packed bits, the first bit highest."""

    def __init__(self, n: int, planes: list[np.ndarray]):
        self.n, self.planes = n, planes
        padded = [np.pad(p, (0, -len(p) % (_BLOCK // 8))).reshape(-1, _BLOCK // 8) for p in planes]
        self.counts = [np.concatenate([[0], np.cumsum(_ONES[p].sum(1))]) for p in padded]
        self.zeros = [n - int(c[-1]) for c in self.counts]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        ids = ids.astype(np.uint16 if not len(ids) or ids.max() < 1 << 16 else np.uint32)
        planes = []
        for bit in range(int(ids.max()).bit_length() - 1 if len(ids) else -1, -1, -1):
            ones = (ids & ids.dtype.type(1 << bit)) != 0
            planes.append(np.packbits(ones))
            ids = np.concatenate([ids.compress(~ones), ids.compress(ones)])
        return cls(len(ids), planes)

    def _ones_before(self, level: int, i: int) -> int:
        block, rest = divmod(i, _BLOCK)
        part = self.planes[level][block * _BLOCK // 8:(i + 7) // 8]
        ones = int(_ONES[part].sum())
        if rest % 8:
            ones -= int(_ONES[part[-1] & (0xFF >> rest % 8)])
        return int(self.counts[level][block]) + ones

    def access(self, i: int) -> int:
        """The token at place ``i``."""
        token = 0
        for level, plane in enumerate(self.planes):
            bit, ones = plane[i >> 3] >> (7 - (i & 7)) & 1, self._ones_before(level, i)
            token, i = token << 1 | int(bit), self.zeros[level] + ones if bit else i - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``end`` lie below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        start = 0
        for level in range(len(self.planes)):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> (len(self.planes) - 1 - level) & 1
            start, end = (self.zeros[level] + a, self.zeros[level] + b) if one else (start - a, end - b)
        return start, end

    def rank(self, token: int, end: int) -> int:
        """How often ``token`` occurs before place ``end``."""
        start, end = self._range(token, end)
        return end - start

    def select(self, token: int, k: int) -> int:
        """The place of occurrence ``k`` of ``token``, counted from 0."""
        start, end = self._range(token, self.n)
        if not 0 <= k < end - start:
            raise IndexError("no such occurrence")
        i = start + k
        for level in range(len(self.planes) - 1, -1, -1):
            one = token >> (len(self.planes) - 1 - level) & 1
            i = self._find(level, one, i - self.zeros[level] if one else i)
        return i

    def _find(self, level: int, bit: int, k: int) -> int:
        """The place in a plane of the ``k``-th bit equal to ``bit``."""
        ones = self.counts[level]
        seen = ones if bit else np.arange(len(ones)) * _BLOCK - ones
        block = int(np.searchsorted(seen, k, "right")) - 1
        bits = np.unpackbits(self.planes[level][block * _BLOCK // 8:(block + 1) * _BLOCK // 8])
        return block * _BLOCK + int(np.flatnonzero(bits == bit)[k - seen[block]])

    def tokens(self) -> np.ndarray:
        """All ids in order, found from the last plane up."""
        ids = np.zeros(self.n, np.uint32)
        for shift, plane in enumerate(reversed(self.planes)):
            ones = np.unpackbits(plane, count=self.n).astype(bool)
            above, zeros = np.empty_like(ids), self.n - int(ones.sum())
            above[~ones], above[ones] = ids[:zeros], ids[zeros:] | np.uint32(1 << shift)
            ids = above
        return ids


def pack_file(part: int, run: int, doc_ids: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """A file's bytes but for the line break that ends it: its place in the
    order of files, each document's id and length, and the bit planes, each
    compressed if that makes it smaller."""
    matrix = WaveletMatrix.build(ids)
    planes = []
    for plane in matrix.planes:
        raw = plane.tobytes()
        trial = zlib.compress(raw[:1 << 14], 1)  # random planes do not shrink: try a piece first
        planes.append(min(raw, zlib.compress(raw, 1), key=len) if len(trial) < 0.95 * len(raw[:1 << 14]) else raw)
    head = np.array([part, run, len(doc_ids), matrix.n, len(planes), *map(len, planes)], np.int64)
    return b"".join([_MAGIC, head.tobytes(), doc_ids.astype(np.int64).tobytes(), lengths.astype(np.int64).tobytes(), *planes])


def open_file(content: bytes) -> tuple[int, int, np.ndarray, np.ndarray, WaveletMatrix]:
    """Part, run, document ids, their lengths and the matrix of a token file."""
    if not content.startswith(_MAGIC):
        raise ValueError("not a token file")
    part, run, docs, n, levels = np.frombuffer(content, np.int64, 5, len(_MAGIC)).tolist()
    at = len(_MAGIC) + 40
    sizes = np.frombuffer(content, np.int64, levels, at).tolist()
    at += 8 * levels
    doc_ids, lengths = (np.frombuffer(content, np.int64, docs, at + i * 8 * docs) for i in (0, 1))
    at, planes, full = at + 16 * docs, [], (n + 7) // 8
    for size in sizes:
        raw = content[at:at + size]
        planes.append(np.frombuffer(raw if size == full else zlib.decompress(raw), np.uint8))
        at += size
    if content[at:] != b"\n":
        raise ValueError("the token file is cut")
    return part, run, doc_ids, lengths, WaveletMatrix(n, planes)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 0,
                      tokens_per_file: int = 1 << 21) -> None:
    """Write the tokens of ``docs(doc_id, text)`` in ascending ``doc_id`` order.

    ``end_id`` follows each document, also one whose text is null or empty.
    A file takes whole documents until it holds ``tokens_per_file`` ids.
    """
    def files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, run = WordEncoder(tokenizer_file), TaskContext.get().partitionId(), 0
        end, doc_ids, ids, held = np.array([end_id], np.uint32), [], [], 0

        def texts() -> Iterator[str]:  # read ahead of ``ids``
            for batch in batches:
                doc_ids.extend(batch.column("doc_id").to_pylist())
                yield from (text or "" for text in batch.column("text").to_pylist())

        for found in encoder.stream(texts()):
            ids.append(np.concatenate([found, end]))
            held += len(ids[-1])
            if held >= tokens_per_file:
                yield packed(part, run, doc_ids[:len(ids)], ids)
                del doc_ids[:len(ids)]
                run, ids, held = run + 1, [], 0
        if ids:
            yield packed(part, run, doc_ids, ids)

    def packed(part, run, doc_ids, ids) -> pa.RecordBatch:
        file = pack_file(part, run, np.array(doc_ids), np.array([len(x) for x in ids]), np.concatenate(ids))
        return pa.RecordBatch.from_pydict({"file": pa.array([file], pa.binary())})

    ordered = (docs.select("doc_id", "text").repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
               .sortWithinPartitions("doc_id"))
    with settings(docs.sparkSession, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(_BATCH)}):
        (ordered.mapInArrow(files, "file binary").select(F.col("file").cast("string"))
         .write.option("maxRecordsPerFile", 1).text(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document: ``doc_id``, ``start`` (ids of all documents before
    it), ``n_tokens`` and ``ids_crc32`` (of its ids as little-endian 32-bit)."""
    def documents(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                part, run, doc_ids, lengths, matrix = open_file(content)
                ends, data = np.cumsum(lengths), matrix.tokens().astype("<u4").tobytes()
                yield pd.DataFrame({
                    "part": part, "run": run, "doc_id": doc_ids, "inside": ends - lengths, "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]})

    schema = "part long, run long, doc_id long, inside long, n_tokens long, ids_crc32 long"
    rows = stored(spark.read.format("binaryFile").load(folder).select("content").mapInPandas(documents, schema), "token-rows")
    files = rows.groupBy("part", "run").agg(F.sum("n_tokens").alias("_ids"))
    starts = running_totals(files, [F.col("part"), F.col("run")], "_ids", "_before")
    return rows.join(starts, ["part", "run"]).select(
        "doc_id", (F.col("_before") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_corpus(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of all documents, then describe them as read back."""
    folder = new_work_dir(spark, "token-files")
    write_token_files(table(spark, base_dir, "documents"), folder, tokenizer_file or default_tokenizer())
    return read_token_files(spark, folder)
