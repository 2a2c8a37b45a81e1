"""Removal of passages that occur earlier in the corpus, by prefix-free parsing.

A rolling hash picks trigger places that depend on nearby text only, so equal
passages are cut into equal phrases wherever they stand (Boucher et al. 2019).
The corpus becomes a parse, the phrases in their order, over a dictionary of
distinct phrases.  A phrase seen before repeats all its strings; only
dictionary phrases that share a trigger with a different phrase are compared
string by string.  Both steps ask for the first place of each hash in corpus
order, which tasks answer for their own rows before they send one row per
hash on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import release_shuffles, stored, table
from relgraph.session import shuffle_partitions

LENGTH = 100  # bytes of a string that counts as repeated
TRIGGER = 32  # bytes hashed at each place; every string of LENGTH bytes holds a trigger
_BATCH = 4 << 20  # bytes of text whose phrases are compared before they are sent
_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_BYTES = np.random.default_rng(3).integers(1, 1 << 63, 256, np.uint64)
_FIELDS = {"key": np.uint64, "phrase": np.uint64, "mixed": np.bool_, "doc": np.int64, "start": np.uint32, "n": np.uint8}


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Hasher:
    """Hashes of substrings from running sums, with powers kept between texts."""

    def __init__(self):
        self.powers = self.inverses = np.zeros(0, np.uint64)

    def load(self, text: np.ndarray) -> None:
        if len(text) > len(self.powers):
            size = max(2 * len(self.powers), len(text), 1 << 16)
            self.powers, self.inverses = (np.cumprod(np.full(size, b)) for b in (_BASE, _UNBASE))
        self.sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[text] * self.powers[:len(text)])])

    def every(self, length: int) -> np.ndarray:
        """Hash of the string of ``length`` bytes at every place."""
        n = len(self.sums) - length
        return _mix((self.sums[length:] - self.sums[:n]) * self.inverses[:n])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.inverses[starts])


def _sliding_minimum(x: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each run of ``width`` values."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    rest = width - done
    return np.minimum(x[:len(x) - rest], x[rest:]) if rest else x


def phrases(hasher: Hasher) -> tuple[np.ndarray, ...]:
    """Cut the loaded text: trigger hash, phrase hash, first place and number of
    places of each phrase.

    The trigger of a string of ``LENGTH`` bytes is the smallest hash in it, the
    first if several are equal.  A phrase stands for the neighbouring strings
    with the same trigger, and reaches over all of them.
    """
    hashes = hasher.every(TRIGGER)
    least = _sliding_minimum(hashes, LENGTH - TRIGGER + 1)
    # The trigger changes with the smallest hash, or as its place is left behind.
    changes = (least[1:] != least[:-1]) | (hashes[:len(least) - 1] == least[:-1])
    starts = np.concatenate([[0], np.flatnonzero(changes) + 1])
    counts = np.diff([*starts, len(least)])
    return least[starts], hasher.between(starts, starts + counts - 1 + LENGTH), starts, counts


def first_places(rows: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, pd.DataFrame]:
    """Split rows into repeats, rows to compare string by string, and one row per key.

    Rows are equal in text if ``key`` and ``phrase`` are equal; all but the
    first of them repeat it.  A key with several phrases is mixed, and the
    first row of each of its phrases is to be compared.
    """
    rows = rows.sort_values(["key", "phrase", "doc", "start"], ignore_index=True)
    key, phrase = rows["key"].to_numpy(), rows["phrase"].to_numpy()
    new_key = np.concatenate([[True], key[1:] != key[:-1]])[:len(rows)]
    first = new_key | np.concatenate([[True], phrase[1:] != phrase[:-1]])[:len(rows)]
    group = np.cumsum(new_key) - 1
    mixed = (np.bincount(group, first) > 1) | (np.bincount(group, rows["mixed"]) > 0)
    return rows[~first], rows[first & mixed[group]], rows[new_key].assign(mixed=mixed)


def _pack(kind: str, bucket: np.ndarray, rows: pd.DataFrame) -> Iterator[dict]:
    """One record per bucket, with each field's values as bytes.

    All first bytes of a field come first, then all second ones and so on:
    the high bytes of ids and places hardly differ, and so compress well.
    """
    order = np.argsort(bucket, kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    fields = {c: np.split(rows[c].to_numpy(t)[order], starts[1:]) for c, t in _FIELDS.items()}
    for i, b in enumerate(found):
        yield {"bucket": int(b), "kind": kind} | {
            c: parts[i].view(np.uint8).reshape(len(parts[i]), -1).T.tobytes() for c, parts in fields.items()}


def _unpack(records: pd.DataFrame) -> pd.DataFrame:
    def values(packed: bytes, kind: type) -> np.ndarray:
        planes = np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1)
        return np.ascontiguousarray(planes.T).view(kind).ravel()

    return pd.DataFrame({c: np.concatenate([np.zeros(0, t), *[values(packed, t) for packed in records[c]]])
                         for c, t in _FIELDS.items()})


def _repeats(docs: DataFrame, places, purpose: str) -> DataFrame:
    """Rows ``(doc_id, start, n, compare)`` of all places that occur earlier.

    ``places(hasher, row)`` gives key, phrase, start and number of places for
    the strings of one document.  The result marks repeats, and with
    ``compare`` those first phrases that may hold repeats.
    """
    buckets = 4 * shuffle_partitions(docs.sparkSession)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher, held, size = Hasher(), [], 0

        def combined():
            rows = pd.DataFrame({c: np.concatenate([h[i] for h in held]) for i, c in enumerate(_FIELDS)})
            repeats, compare, one = first_places(rows)
            out = [*_pack("key", one["key"].to_numpy() % np.uint64(buckets), one)]
            for kind, part in (("repeat", repeats), ("compare", compare)):
                out += _pack(kind, part["doc"].to_numpy() % buckets, part)
            return pd.DataFrame(out)

        for frame in frames:
            for row in frame.itertuples(index=False):
                text = np.frombuffer((row.text or "").encode(), np.uint8)
                if len(text) < LENGTH:
                    continue
                hasher.load(text)
                key, phrase, start, n = places(hasher, row)
                held.append((key, phrase.astype(np.uint64), np.zeros(len(key), bool), np.full(len(key), row.doc_id), start.astype(np.uint32), n.astype(np.uint8)))
                size += len(text)
                if size >= _BATCH:
                    yield combined()
                    held, size = [], 0
        if held:
            yield combined()

    def settle(records: pd.DataFrame) -> pd.DataFrame:
        repeats, compare, _ = first_places(_unpack(records[records["kind"] == "key"]))
        out = [(False, repeats), (True, compare), *[(k == "compare", _unpack(records[records["kind"] == k])) for k in ("repeat", "compare")]]
        return pd.concat([pd.DataFrame({"doc_id": r["doc"], "start": r["start"], "n": r["n"], "compare": c}) for c, r in out])

    packed = docs.mapInPandas(send, "bucket int, kind string, " + ", ".join(f"{c} binary" for c in _FIELDS))
    return stored(packed.groupBy("bucket").applyInPandas(settle, "doc_id long, start int, n int, compare boolean"), purpose)


def _per_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("n").alias("counts"))


def repeated_places(docs: DataFrame) -> DataFrame:
    """``(doc_id, start, n)``: runs of places whose string of ``LENGTH`` bytes starts earlier too."""
    texts = docs.select("doc_id", "text")
    parsed = _repeats(texts, lambda hasher, row: phrases(hasher), "parse")
    release_shuffles(docs.sparkSession)

    def strings(hasher: Hasher, row) -> tuple[np.ndarray, ...]:
        starts, counts = np.asarray(row.starts), np.asarray(row.counts)
        at = np.unique(np.repeat(starts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()))
        return hasher.every(LENGTH)[at], np.zeros(len(at)), at, np.ones(len(at))

    compared = _repeats(texts.join(_per_document(parsed.where("compare")), "doc_id"), strings, "dictionary")
    release_shuffles(docs.sparkSession)
    return parsed.where("not compare").union(compared).select("doc_id", "start", "n")


def drop_repeats(docs: DataFrame) -> DataFrame:
    """Cut repeated passages out of ``docs(doc_id, text)``.

    Each byte of the UTF-8 text goes that is covered by a string of
    ``LENGTH`` bytes which also starts earlier, in a document with a smaller
    ``doc_id`` or before in the same one.  Strings never cross documents, and
    what is removed still counts as an earlier occurrence.  Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept``, the bytes left, which may end inside a character.  A null text
    is empty.  ``doc_id`` must tell rows apart.
    """
    def cut(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text, starts, counts in frame.itertuples(index=False):
                raw = np.frombuffer((text or "").encode(), np.uint8)
                edges = np.zeros(len(raw) + 1, np.int64)
                if starts is not None:
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, np.asarray(starts) + np.asarray(counts) + LENGTH - 1, -1)
                gone = np.cumsum(edges)[:-1] > 0
                spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
                rows.append((doc_id, len(raw), int(gone.sum()), spans, raw[~gone].tobytes()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    marked = docs.select("doc_id", "text").join(_per_document(repeated_places(docs)), "doc_id", "left")
    return marked.mapInPandas(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the passages that occur before it."""
    return drop_repeats(table(spark, base_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
