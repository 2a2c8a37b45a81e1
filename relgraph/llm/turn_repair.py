"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn and then one or more pairs
of a user and an assistant turn.  Each row is kept, given another role or
deleted, and turns can be inserted; dynamic programming finds the cheapest
edits.  Rows are streamed in turn order: what is held of a conversation is a
byte for each row, and then two bytes that say how the row is best edited from
each state.  Both, and the texts, move to disk for giant conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relgraph.llm.tables import SPACES
from relgraph.llm.turn_streams import Spool, batches, dealt, in_order, runs

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5  # costs; the last is that of leaving a truncated turn in
#: States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT_ROLE = {_EMPTY: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
_ROLE_NAMES = {_USER: "user", _ASSISTANT: "assistant"}
_INITIALS = {"s": _SYSTEM, "u": _USER, "a": _ASSISTANT}
_SOUND = {"su", "ua", "au"}  # initials of neighbouring turns
_FAULTS = ("blank", "duplicate", "truncated")

# A row's code: 0 if it must go, else 1 + twice the state its role leads to (0: none), + 1 if truncated.
# An outlook: for each state the least cost of the rest, less the least of all, and the
# place of the rest's edits in alphabetical order.
Outlook = tuple[tuple[int, int], ...]
#: No rows left: a lone user turn needs one inserted turn, a lone system turn two.
_END: Outlook = ((0, 0), (2 * INSERT, 2), (INSERT, 1), (0, 0))


@lru_cache(maxsize=None)
def _step(outlook: Outlook, code: int) -> tuple[Outlook, int, tuple[tuple[str, int], ...]]:
    """The outlook one row earlier, what its costs rose by, and each state's best edits and next state.

    There are few different outlooks, as costs differ by a few edits at most.
    """
    role, cut = divmod(code - 1, 2) if code else (0, 0)
    found = []
    for state in range(4):
        options, at, inserted = [], state, ""
        for _ in range(3):
            paid = INSERT * len(inserted)
            options.append((paid + DELETE + outlook[at][0], inserted + "D", outlook[at][1], at))
            if code:
                named = _NEXT_ROLE[at]
                options.append((paid + REROLE + TRUNCATED * cut + outlook[named][0], inserted + "R", outlook[named][1], named))
                if role and (role == named or (role == _SYSTEM and at == _EMPTY)):
                    options.append((paid + TRUNCATED * cut + outlook[role][0], inserted + "K", outlook[role][1], role))
            at, inserted = _NEXT_ROLE[at], inserted + "I"
        found.append(min(options))
    least = min(cost for cost, *_ in found)
    order = sorted({(edits, place) for _, edits, place, _ in found})
    return (tuple((cost - least, order.index((edits, place))) for cost, edits, place, _ in found), least,
            tuple((edits, state) for _, edits, _, state in found))


class Conversation:
    """One conversation while its rows arrive in order."""

    def __init__(self) -> None:
        self.turns, self.codes = Spool(), Spool()
        self.counts = dict.fromkeys((*_FAULTS, "illegal"), 0)
        self.first = self.last = self.initial = None
        self.distinct = 0

    def add(self, rows: dict[str, list]) -> None:
        codes = bytearray()
        for turn, role, fault in zip(rows["turn"], rows["role"], rows["fault"]):
            initial = role[:1]
            if self.initial is not None and self.initial + initial not in _SOUND:
                self.counts["illegal"] += 1
            self.initial = initial
            if fault:
                self.counts[fault] += 1
            codes.append(0 if fault in ("blank", "duplicate") else 1 + 2 * _INITIALS.get(initial, 0) + (fault == "truncated"))
            if turn is not None and int(turn) != self.last:
                self.last = int(turn)
                self.first = self.last if self.first is None else self.first
                self.distinct += 1
        self.codes.add(bytes(codes))
        self.turns.add((rows["turn"], rows["role"], rows["text"]))

    @property
    def gaps(self) -> int:
        return 0 if self.first is None else self.last - self.first + 1 - self.distinct

    def solve(self) -> tuple[int, Iterator[tuple[str, str | None, str | None, str | None]]]:
        """The least cost, and each edit with the turn, role and text it leaves (no role: deleted)."""
        outlook, cost, known, tables, picks = _END, 0, {}, [], Spool()
        for codes in reversed(self.codes):
            ids = np.empty(len(codes), np.uint16)
            for i in range(len(codes) - 1, -1, -1):
                key = outlook, codes[i]
                if key not in known:
                    known[key] = len(tables)
                    tables.append(_step(*key))
                ids[i] = known[key]
                outlook, more, _ = tables[ids[i]]
                cost += more
            picks.add(ids)
        return cost + outlook[_EMPTY][0], self._edited(picks, tables)

    def _edited(self, picks: Spool, tables: list) -> Iterator[tuple[str, str | None, str | None, str | None]]:
        state = _EMPTY
        for ids, rows in zip(reversed(picks), self.turns):
            for i, turn, role, text in zip(ids, *rows):
                edits, after = tables[i][2][state]
                for _ in edits[1:]:
                    state = _NEXT_ROLE[state]
                    yield "I", None, _ROLE_NAMES[state], ""
                edit, state = edits[-1], after
                yield (edit, turn, None, None) if edit == "D" else (edit, turn, _ROLE_NAMES[state] if edit == "R" else role, text)
        while state not in (_EMPTY, _ASSISTANT):
            state = _NEXT_ROLE[state]
            yield "I", None, _ROLE_NAMES[state], ""


def mark_faults(turns: DataFrame) -> DataFrame:
    """Add ``fault``: the first that holds of ``blank`` (nothing but white
    space), ``duplicate`` (role and text stand earlier in the conversation)
    and ``truncated`` (the last character ends no sentence); else null.

    A null role or text becomes one space.
    """
    filled = dealt(turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")]))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    last = F.right(F.btrim("text", F.lit(SPACES)), F.lit(1))
    return filled.withColumn("fault", F.when(last == "", "blank").when(again, "duplicate")
                             .when(~last.isin(".", "!", "?"), "truncated"))


def _conversations(turns: DataFrame, schema: str, finish: Callable[[str | None, Conversation], Iterator[tuple]]) -> DataFrame:
    """Stream marked ``turns``; ``finish`` turns each complete conversation into rows of ``schema``."""
    columns = ["conv_id", *[field.split()[0] for field in schema.split(", ")]]

    def finished(frames: Iterator[pd.DataFrame]) -> Iterator[tuple]:
        held = None
        for new, conv_id, rows in runs(frames):
            if new:
                if held:
                    yield from finish(*held)
                held = conv_id, Conversation()
            held[1].add(rows)
        if held:
            yield from finish(*held)

    found = in_order(mark_faults(turns), "fault").mapInPandas(
        lambda frames: batches(finished(frames), columns), f"conv_id string, {schema}")
    return found.withColumn("conv_id", F.col("conv_id").cast(turns.schema["conv_id"].dataType))


def repair_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations of ``turns(conv_id, turn, role, text)``.

    Returns ``conv_id``, ``position`` (from 0), ``turn`` (the row's own number;
    null for inserted turns), ``role``, ``text`` and ``edit`` (``K`` kept,
    ``R`` given another role, ``I`` inserted).  Of the cheapest repairs, that
    with the alphabetically first edits is taken.  A conversation with nothing
    worth keeping has no rows; other columns are left out.
    """
    def finish(conv_id: str | None, held: Conversation) -> Iterator[tuple]:
        left = (row for row in held.solve()[1] if row[2] is not None)
        for position, (edit, turn, role, text) in enumerate(left):
            yield conv_id, position, turn, role, text, edit

    found = _conversations(turns, "position long, turn string, role string, text string, edit string", finish)
    return found.withColumn("turn", F.col("turn").cast(turns.schema["turn"].dataType))


def report_repairs(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` on its faults and repair.

    ``gaps`` counts missing turn numbers between the first and the last,
    ``blank``, ``duplicate`` and ``truncated`` rows by :func:`mark_faults`, and
    ``illegal`` neighbours whose roles cannot follow each other.  ``cost`` and
    ``audit`` give the cheapest edits, a letter each (``D``: deleted), and
    ``repaired_sha256`` is the digest of the lines ``role:text`` they leave.
    """
    counts = ("gaps", *_FAULTS, "illegal", "cost")

    def finish(conv_id: str | None, held: Conversation) -> Iterator[tuple]:
        cost, edited = held.solve()
        digest, audit, first = hashlib.sha256(), [], True
        for edit, _, role, text in edited:
            audit.append(edit)
            if role is not None:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
        found = {"gaps": held.gaps, **held.counts, "cost": cost}
        yield conv_id, *[found[c] for c in counts], "".join(audit), digest.hexdigest()

    return _conversations(turns, f"{', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string", finish)
