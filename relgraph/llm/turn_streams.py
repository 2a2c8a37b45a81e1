"""Conversations as sorted streams of turns.

Turns are dealt out by conversation and sorted, so a task reads each
conversation in order, piece by piece, and keeps only what it needs of it.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from itertools import islice
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.session import shuffle_partitions

#: The order of turns: rows without a turn number first, ties by role and text.
TURN_ORDER = ("turn", "role", "text")
_IN_MEMORY = 8 << 20  # bytes of one spool kept in memory


def dealt(turns: DataFrame) -> DataFrame:
    """``turns`` with each conversation in one partition; rows without a ``conv_id`` are one conversation."""
    return turns.repartition(shuffle_partitions(turns.sparkSession), "conv_id")


def in_order(turns: DataFrame, *more: str) -> DataFrame:
    """The columns of a turn and ``more``, sorted; ids and turn numbers as text, which keeps nulls and all digits."""
    ordered = turns.sortWithinPartitions("conv_id", *TURN_ORDER)
    return ordered.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", *more)


def runs(frames: Iterator[pd.DataFrame]) -> Iterator[tuple[bool, str | None, dict[str, list]]]:
    """Cut a sorted stream where ``conv_id`` changes.

    Yields whether a conversation begins, its id and the columns of its next
    rows, with None for nulls; a long conversation comes in several pieces.
    """
    begun, last = False, None
    for frame in frames:
        if not len(frame):
            continue
        columns = {c: frame[c].astype(object).where(frame[c].notna(), None).tolist() for c in frame}
        ids = columns["conv_id"]
        starts = [0, *[i for i in range(1, len(ids)) if ids[i] != ids[i - 1]], len(ids)]
        for start, end in zip(starts, starts[1:]):
            new = not begun or ids[start] != last
            begun, last = True, ids[start]
            yield new, last, {c: values[start:end] for c, values in columns.items()}


def batches(rows: Iterator[tuple], columns: list[str], size: int = 1000) -> Iterator[pd.DataFrame]:
    """``rows`` as frames of at most ``size`` rows."""
    while held := list(islice(rows, size)):
        yield pd.DataFrame(held, columns=columns)


class Spool:
    """A list that is written once and read in either direction.

    Beyond a few megabytes it moves to an unnamed file of the task, which
    goes when the task ends; a task that is run again writes its own.
    """

    def __init__(self) -> None:
        self._file = tempfile.SpooledTemporaryFile(max_size=_IN_MEMORY)
        self._places: list[int] = []

    def add(self, item: Any) -> None:
        self._places.append(self._file.tell())
        pickle.dump(item, self._file, pickle.HIGHEST_PROTOCOL)

    def _read(self, places: Iterator[int]) -> Iterator[Any]:
        for place in places:
            self._file.seek(place)
            yield pickle.load(self._file)

    def __iter__(self) -> Iterator[Any]:
        return self._read(iter(self._places))

    def __reversed__(self) -> Iterator[Any]:
        return self._read(reversed(self._places))
