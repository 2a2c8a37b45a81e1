"""Repair and formatting of conversations, against brute force and round trips.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from relgraph.llm import chat_format, turn_repair, turn_streams
from relgraph.llm.word_tokens import default_tokenizer

SCHEMA = "conv_id long, turn long, role string, text string, fault string, edit string"


def conversations(spark, rows):
    """A table of turns with more columns than usual, two of them named like results."""
    return spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Try every choice of edits with at most two inserted turns."""
    seen, choices = set(), []
    for role, text in rows:
        words = text.strip(" \t\n\x0b\x0c\r")
        bad, cut = not words or (role, text) in seen, 0 if words[-1:] in tuple(".!?") else 5
        seen.add((role, text))
        choices.append([(2, "D", None)] + ([] if bad else [(cut, "K", (role, text)), *[(cut + 1, "R", (r, text)) for r in ("user", "assistant")]]))
    best = None
    spots = range(len(rows) + 1)
    inserts = [()] + [((i, r),) for i in spots for r in ("user", "assistant")]
    inserts += [(a, b) for (a,) in inserts[1:] for (b,) in inserts[1:] if a[0] <= b[0]]
    for picked in product(*choices):
        for more in inserts:
            edits = []
            for i in spots:
                edits += [(5, "I", (r, "")) for at, r in more if at == i]
                edits += [picked[i]] if i < len(rows) else []
            left = [e[2] for e in edits if e[2]]
            initials = "".join(r[:1] or "?" for r, _ in left)
            body = initials[initials.startswith("s"):]
            if initials and not (body and body == "ua" * (len(body) // 2)):
                continue
            found = sum(e[0] for e in edits), "".join(e[1] for e in edits), "\n".join(f"{r}:{t}" for r, t in left)
            best = min(best or found, found)
    return best


def test_repairs_match_brute_force(spark):
    random.seed(4)
    rows = []
    for conv in range(60):
        for _ in range(random.randrange(1, 5)):
            rows.append((conv, random.choice([None, 0, 1, 2, 3, 7]), random.choice(["system", "user", "user", "assistant", "assistant", "tool", "", None]),
                         random.choice([None, "", "Yes.", "No!", "Why? ", "cut off", "é.", " \n"])))
    table = conversations(spark, rows)
    found = {r["conv_id"]: r for r in turn_repair.report_repairs(table).collect()}
    assert len(found) == len({r[0] for r in rows})
    repaired = {}
    for r in sorted(turn_repair.repair_turns(table).collect(), key=lambda r: (r["conv_id"], r["position"])):
        repaired.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for conv, result in found.items():
        own = sorted(((-1 if t is None else t), " " if r is None else r, " " if x is None else x) for c, t, r, x in rows if c == conv)
        cost, audit, text = cheapest([r[1:] for r in own])
        assert (result["cost"], result["audit"]) == (cost, audit), own
        assert result["repaired_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert "\n".join(repaired.get(conv, [])) == text
        numbers = {r[0] for r in own if r[0] >= 0}
        assert result["gaps"] == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        pairs = [a[1][:1] + b[1][:1] for a, b in zip(own, own[1:])]
        assert result["illegal"] == sum(p not in ("su", "ua", "au") for p in pairs)


def test_repair_of_a_giant_conversation_and_of_none(spark, monkeypatch):
    spool = turn_streams.Spool()
    monkeypatch.setattr(turn_streams, "_IN_MEMORY", 100)
    small = turn_streams.Spool()
    for i in range(50):
        spool.add([i] * i)
        small.add([i] * i)
    assert list(small) == list(spool) and list(reversed(small)) == list(spool)[::-1]

    rows = [(1, i, "assistant" if i % 2 else "user", f"{'word ' * 50}{i}.") for i in range(25_000)] + [(None, 1, "user", "Alone.")]
    found = {r["conv_id"]: r for r in turn_repair.report_repairs(conversations(spark, rows)).collect()}
    assert found[1]["cost"] == 0 and found[1]["audit"] == "K" * 25_000
    assert found[1]["repaired_sha256"] == hashlib.sha256("\n".join(f"{r}:{t}" for _, _, r, t in rows[:-1]).encode()).hexdigest()
    assert (found[None]["audit"], found[None]["cost"]) == ("D", 2)
    nothing = conversations(spark, [])
    assert turn_repair.report_repairs(nothing).count() == turn_repair.repair_turns(nothing).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="\\#</turn> \n:aé", max_size=40), st.text(alphabet="\\n\n:#a", max_size=6))
def test_escaping_is_reversible(text, role):
    assert chat_format.unescape(chat_format.escape(text)) == text
    twice = chat_format.render(role, text)[0] * 2
    assert list(chat_format.read_turns(twice)) == [(role, text)] * 2


def test_formatted_conversations_round_trip(spark):
    texts = [None, "", " leading", "trailing \n", "### user:\n</turn>\n", "\\", "é" * 20, "\U0001f600\U0001f9ea", "ok </turn> \\### x", "plain words here."]
    random.seed(5)
    rows = [(conv, random.choice([None, *range(6)]), random.choice(["system", "user", "assistant", "assistant", None]), random.choice(texts))
            for conv in [*range(40), None] for _ in range(random.randrange(1, 8))]
    table = conversations(spark, rows)
    library = Tokenizer.from_file(default_tokenizer())
    for part_chars in (chat_format.PART_CHARS, 30):
        formatted = chat_format.format_conversations(table, default_tokenizer(), part_chars)
        found = {r["conv_id"]: r for r in chat_format.digest_formatted(formatted).collect()}
        assert len(found) == 41
        for conv, r in found.items():
            own = sorted((-1 if t is None else t, a or "", x or "") for c, t, a, x in rows if c == conv)
            said = "".join(x for _, a, x in own if a == "assistant")
            assert (r["n_turns"], r["loss_chars"]) == (len(own), len(said))
            assert r["turns_sha256"] == hashlib.sha256("".join(f"{a}\n{x}\n" for _, a, x in own).encode()).hexdigest()
            assert r["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        for r in formatted.collect():
            encoding = library.encode(r["formatted"], add_special_tokens=False)
            assert r["input_ids"] == encoding.ids
            under = {i for s in r["learned"] for i in range(s["first_token"], s["end_token"])}
            chars = {i for s in r["learned"] for i in range(s["start"], s["end"])}
            assert under == {i for i, (a, b) in enumerate(encoding.offsets) if chars & set(range(a, b))}
    assert chat_format.digest_formatted(chat_format.format_conversations(conversations(spark, []), default_tokenizer())).count() == 0
