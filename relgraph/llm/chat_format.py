r"""Conversations as training text, with the tokens a model should learn from.

A turn is written as::

    ### assistant:
    the text
    </turn>

``###`` and ``</turn>`` inside a text get a backslash in front, one more than
they had, so reading takes one away and every text comes back as it was.  The
rendered conversation is encoded once, as a whole, and the places of its
assistant texts are found among the sorted token offsets by binary search.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relgraph.llm.turn_streams import batches, dealt, in_order, runs

LEARNED = "assistant"  # the role whose texts count in training
PART_CHARS = 4_000_000  # a longer conversation is written in parts of whole turns
_HEAD, _END = "### ", "\n</turn>\n"
_CONTROLS = re.compile(r"(\\*)(###|</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:###|</turn>))")
FORMATTED = ("part int, formatted string, input_ids array<int>, "
             "learned array<struct<first_token: int, end_token: int, start: int, end: int>>")


def escape(text: str) -> str:
    """``text`` with one more backslash before each control string."""
    return _CONTROLS.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    """What :func:`escape` was given."""
    return _ESCAPED.sub(r"\1", text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """One turn as training text, and where in it the turn's own text stands."""
    name = role.replace("\\", "\\\\").replace("\n", "\\n")
    head, body = f"{_HEAD}{name}:\n", escape(text)
    return f"{head}{body}{_END}", len(head), len(head) + len(body)


def read_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    at = 0
    while at < len(formatted):
        line = formatted.index("\n", at)
        end = formatted.index(_END, line + 1)
        role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], formatted[at + len(_HEAD):line - 1])
        yield role, unescape(formatted[line + 1:end])
        at = end + len(_END)


def locate(offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The tokens that overlap each character span, and the characters of the span they cover.

    ``offsets`` has the first character of each token and the one after its
    last; spans are in order.  Gives rows of first token, token after the last,
    start and end; a span without characters has no tokens.
    """
    if not len(offsets) or not len(starts):
        return np.stack([np.zeros(len(starts), np.int64)] * 2 + [starts, starts], axis=1)
    until = offsets[:, 1]
    since = np.minimum(offsets[:, 0], np.concatenate([[0], until[:-1]]))  # white space left out of offsets goes with the next token
    first = np.searchsorted(until, starts, "right")
    last = np.maximum(np.searchsorted(since, ends, "left"), first)
    held = (last > first) & (ends > starts)
    begin = np.maximum(since[np.minimum(first, len(since) - 1)], starts)
    stop = np.minimum(until[np.maximum(last - 1, 0)], ends)
    return np.stack([first, np.where(held, last, first), np.where(held, begin, starts), np.where(held, stop, starts)], axis=1)


def format_conversations(turns: DataFrame, tokenizer_file: str, part_chars: int = PART_CHARS) -> DataFrame:
    """Render and encode every conversation of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``part``, ``formatted``, ``input_ids`` and
    ``learned``: for each assistant turn the range of its tokens, which form
    the loss mask, and of the characters of its text among them.  A
    conversation is one row, unless it is longer than ``part_chars``
    characters; then parts follow each other in order.  A null role or text is
    empty, rows without a ``conv_id`` are one conversation, and repeated rows
    are written as often as they stand there.
    """
    def stream(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_file(tokenizer_file)

        def encoded() -> tuple:
            text = "".join(pieces)
            found = tokenizer.encode(text, add_special_tokens=False)
            places = np.array(spans, np.int64).reshape(-1, 2)
            learned = locate(np.array(found.offsets, np.int64).reshape(-1, 2), places[:, 0], places[:, 1])
            names = ("first_token", "end_token", "start", "end")
            return owner, part, text, np.array(found.ids, np.int32), [dict(zip(names, row)) for row in learned.tolist()]

        pieces, spans, size, part, owner = [], [], 0, 0, None
        for new, conv_id, rows in runs(frames):
            if new:
                if pieces:
                    yield encoded()
                pieces, spans, size, part, owner = [], [], 0, 0, conv_id
            for role, text in zip(rows["role"], rows["text"]):
                if size > part_chars:
                    yield encoded()
                    pieces, spans, size, part = [], [], 0, part + 1
                piece, start, end = render(role, text)
                if role == LEARNED:
                    spans.append((size + start, size + end))
                pieces.append(piece)
                size += len(piece)
        if pieces:
            yield encoded()

    filled = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    columns = ["conv_id", "part", "formatted", "input_ids", "learned"]
    found = in_order(dealt(filled)).mapInPandas(lambda frames: batches(stream(frames), columns, 20), f"conv_id string, {FORMATTED}")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def digest_formatted(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back, one row each.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (each turn's role and
    text, a line break after both), ``loss_chars`` and ``loss_sha256`` (the
    texts under the loss mask, as they were before escaping) and
    ``formatted_chars``.  Parts of a conversation must follow each other, as
    :func:`format_conversations` returns them.
    """
    columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        def result() -> tuple:
            return owner, n_turns, turns.hexdigest(), loss_chars, loss.hexdigest(), chars

        turns = None
        for new, conv_id, rows in runs(frames):
            if new:
                if turns:
                    yield result()
                owner, n_turns, loss_chars, chars, turns, loss = conv_id, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for text, learned in zip(rows["formatted"], rows["learned"]):
                chars += len(text)
                for role, said in read_turns(text):
                    n_turns += 1
                    turns.update(f"{role}\n{said}\n".encode())
                for place in learned:
                    said = unescape(text[place["start"]:place["end"]])
                    loss_chars += len(said)
                    loss.update(said.encode())
        if turns:
            yield result()

    found = formatted.select(F.col("conv_id").cast("string"), "formatted", "learned").mapInPandas(
        lambda frames: batches(read(frames), columns), "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    return found.withColumn("conv_id", F.col("conv_id").cast(formatted.schema["conv_id"].dataType))
