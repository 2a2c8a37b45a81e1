"""Token counts of the sections of documents.

A document is encoded once, as a whole, because sections encoded alone would
give other tokens at their ends.  Token and section intervals, both in order,
are then joined, and a token that crosses a border goes to one section.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from relgraph.llm.tables import table
from relgraph.llm.word_tokens import WordEncoder, default_tokenizer


def line_ends(text: Column) -> Column:
    """Character offsets at which the lines of ``text`` end, breaks included.

    The last line ends with the text; a text without characters has no line.
    """
    lengths = F.transform(F.split(text, "\n"), lambda line: F.length(line) + 1)
    ends = F.aggregate(lengths, F.array().cast("array<int>"), lambda found, n: F.array_append(
        found, F.coalesce(F.element_at(found, -1), F.lit(0)) + n))
    return ends


def owners(starts: np.ndarray, ends: np.ndarray, borders: np.ndarray) -> np.ndarray:
    """The section that owns each token.

    ``borders`` are the ends of the sections, which follow one another from
    0.  A token belongs to the section with most of its characters, on a tie
    to the earliest; one without characters of its own (a later part of a
    multi-byte character) belongs where that character lies.
    """
    first = np.minimum(np.searchsorted(borders, starts, "right"), len(borders) - 1)
    last = np.minimum(np.searchsorted(borders, np.maximum(ends - 1, starts), "right"), len(borders) - 1)
    best = first.copy()
    for i in np.flatnonzero(first != last):
        cut = np.concatenate([[starts[i]], borders[first[i]:last[i]], [ends[i]]])
        best[i] = first[i] + int(np.argmax(np.diff(cut)))
    return best


def count_section_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Tokens of each line of ``docs(doc_id, text)``.

    Returns ``doc_id``, ``section`` (from 0), ``start`` and ``end`` (character
    offsets, the line break included) and ``n_tokens``.  The counts of a
    document add up to its tokens.  Null and empty texts have no sections;
    rows that repeat a ``doc_id`` are counted each on its own.
    """
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(tokenizer_file)
        for frame in frames:
            for at in range(0, len(frame), 200):
                rows, out = frame.iloc[at:at + 200], []
                texts = rows["text"].tolist()
                for doc_id, text, ids in zip(rows["doc_id"], texts, encoder.encode(texts)):
                    raw = np.frombuffer(text.encode(), np.uint8)
                    chars = np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])  # characters begun before each byte
                    after = np.cumsum(encoder.lengths[ids])
                    starts, ends = chars[after - encoder.lengths[ids]], chars[after]
                    borders = np.append(chars[np.flatnonzero(raw == 10) + 1], chars[-1])
                    borders = borders[:-1] if len(borders) > 1 and borders[-2] == chars[-1] else borders
                    counts = np.bincount(owners(starts, ends, borders), minlength=len(borders))
                    out.append(pd.DataFrame({"doc_id": doc_id, "section": np.arange(len(borders), dtype=np.int32),
                                             "start": np.concatenate([[0], borders[:-1]]), "end": borders, "n_tokens": counts}))
                if out:
                    yield pd.concat(out)

    rows = docs.where(F.length("text") > 0).select("doc_id", "text")
    return rows.mapInPandas(count, "doc_id long, section int, start long, end long, n_tokens long")


def section_tokens(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token counts of every line of every document."""
    return count_section_tokens(table(spark, base_dir, "documents"), tokenizer_file or default_tokenizer())
