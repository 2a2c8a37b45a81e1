"""Document fingerprints that follow edit distance.

Order min-hashing (Marcais et al. 2019) keeps a few k-mers with the smallest
hashes and hashes them in the order in which they stand in the text, so that
moved text changes a fingerprint, which plain min-hashing does not notice.
Repeated k-mers are told apart by their occurrence number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

K = 8  # characters in a k-mer
BINS = 64  # tuples in a fingerprint
TUPLE = 2  # k-mers in a tuple
_BASE = 0x9E3779B97F4A7C15
_BIN_STARTS = np.arange(BINS, dtype=np.uint64) << np.uint64(58)  # smallest hash of each bin


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def kmers(text: str, k: int = K) -> np.ndarray:
    """Hash of every run of ``k`` characters, or of the whole text if it is shorter."""
    chars = _mix(np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    k = min(k, len(chars))
    found = np.zeros(len(chars) - k + 1, np.uint64)
    for i in range(k):
        found *= np.uint64(_BASE)
        found += chars[i:len(chars) - k + 1 + i]
    return found


def fingerprint(text: str) -> np.ndarray:
    """``BINS`` 32-bit tuple hashes; 0 marks a bin without a k-mer.

    A k-mer and its occurrence number are hashed once.  The hash picks a bin,
    and each bin keeps its ``TUPLE`` smallest hashes, in text order.
    """
    out = np.zeros(BINS, np.uint32)
    if not text:
        return out
    found = kmers(text)
    order = np.argsort(found)
    ranked = found[order]
    first = np.append(True, ranked[1:] != ranked[:-1])
    start = np.flatnonzero(first)[np.cumsum(first) - 1]  # where the k-mers equal to each one begin
    order += start * len(found)
    order.sort()  # brings equal k-mers into text order, faster than a stable argsort
    order -= start * len(found)
    ranked += (np.arange(len(found)) - start).astype(np.uint64) * np.uint64(_BASE)
    hashes = found  # the k-mers are not needed any more
    hashes[order] = _mix(ranked)
    del ranked, start

    # The bin is in the top bits, so one sort brings each bin's smallest hashes first.
    order = np.argsort(hashes)
    starts = np.append(np.searchsorted(hashes[order], _BIN_STARTS), len(hashes))
    places = starts[:-1, None] + np.arange(TUPLE)
    held = places < starts[1:, None]
    at = np.where(held, order[np.minimum(places, len(order) - 1)], len(found))
    at.sort(axis=1)  # text order; missing ones last
    padded = np.append(hashes, np.uint64(0))
    tuples = np.zeros(BINS, np.uint64)
    for i in range(TUPLE):
        tuples = _mix(tuples * np.uint64(_BASE) + padded[at[:, i]] + np.uint64(i))
    return np.where(held[:, 0], tuples.astype(np.uint32) | np.uint32(1), np.uint32(0))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of equal tuples among the bins that either text fills; 1 for two empty texts."""
    filled = (a != 0) | (b != 0)
    return float((a == b)[filled].mean()) if filled.any() else 1.0


def compare_texts(df: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Replace texts by fingerprints and compare them.

    ``text`` becomes ``fingerprint`` (hexadecimal), and for each entry of
    ``others``, column to name, the columns ``<name>_fingerprint`` and
    ``near_<name>``, the likeness of both texts from 0 to 1, are added.  Equal
    texts have equal fingerprints; a null text counts as empty.  Fingerprints
    of recent texts are kept, as neighbouring rows often share them.
    """
    kept = [f for f in df.schema.fields if f.name not in (text, *others)]
    added = ["fingerprint", *[c for n in others.values() for c in (f"{n}_fingerprint", f"near_{n}")]]
    schema = StructType([*kept, *[StructField(c, DoubleType() if c.startswith("near_") else StringType()) for c in added]])

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = lru_cache(maxsize=8)(fingerprint)
        for frame in frames:
            rows = []
            for own, *rest in frame[[text, *others]].itertuples(index=False):
                mine = known(own or "")
                row = [mine.astype(">u4").tobytes().hex()]
                for other in rest:
                    theirs = known(other or "")
                    row += [theirs.astype(">u4").tobytes().hex(), likeness(mine, theirs)]
                rows.append(row)
            yield pd.concat([frame[[f.name for f in kept]].reset_index(drop=True), pd.DataFrame(rows, columns=added)], axis=1)

    return df.mapInPandas(compare, schema)
