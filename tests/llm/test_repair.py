"""Conversation repair against a search through all possible edits.  All turns are made up for the tests."""

import hashlib
import itertools
import re

import numpy as np
import pytest

from gaugeline.llm import editsearch, repair

LEGAL = re.compile(r"(s?(ua)+)?")
TURNS = "conv_id bigint, turn bigint, role string, text string, at string, lead int"


def all_edits(initials, marks):
    """Least (cost, letters, roles) over every way to edit a few turns."""
    gaps = [(0, "", "")] + [(5 * len(r), "I" * len(r), r) for r in ("u", "a", "ua", "au")]
    options = []
    for initial, mark in zip(initials, marks, strict=True):
        extra = 5 if mark == "-" else 0
        stay = [] if mark == "x" else [(extra, "K", initial), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        options += [gaps, [(2, "D", ""), *stay]]
    ways = itertools.product(*options, gaps)
    found = ((sum(x[0] for x in w), "".join(x[1] for x in w), "".join(x[2] for x in w)) for w in ways)
    return min(x for x in found if LEGAL.fullmatch(x[2]))


def one_block(initials, marks):
    ends = {s: n for s, n in editsearch.MISSING.items()}
    ways = [(w[0] + 5 * ends[s], w[1] + "I" * ends[s]) for s in ends if (w := editsearch.cheapest_edits(initials, marks, 0, s))]
    return min(ways)


def test_search_finds_the_cheapest_edits():
    for n in range(1, 4):
        for initials in itertools.product("sua-", repeat=n):
            for marks in itertools.product(".x-", repeat=n) if n < 3 else [(".", "-", ".")]:
                assert one_block("".join(initials), "".join(marks)) == all_edits(initials, marks)[:2], (initials, marks)


def by_hand(rows):
    """The report of one conversation, turn by turn; rows are (turn, role, text)."""
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    rows = [(t, r or "", x or "") for t, r, x in rows]
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("x" if not bare or (role, text) in seen else "-" if bare[-1] not in ".!?" else ".")
        seen.add((role, text))
    initials = "".join(r[:1] if r[:1] in tuple("sua") else "-" for _, r, _ in rows)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    return initials, "".join(faults), gaps, illegal, rows


def conversations(rng, n, longest):
    out = []
    for conv in range(n):
        for i in range(rng.integers(1, longest + 1)):
            role = rng.choice(["user", "assistant", "system", "tool", None], p=[0.4, 0.4, 0.1, 0.05, 0.05])
            text = rng.choice(["Yes.", "No!", "well", " \n", None, "So? ", "cut off"], p=[0.3, 0.2, 0.1, 0.1, 0.05, 0.15, 0.1])
            out.append((conv, None if rng.random() < 0.1 else int(i * rng.integers(1, 3)), role, text))
    return out


@pytest.mark.parametrize("block", [2, 512])
def test_conversations_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(repair, "BLOCK_TURNS", block)
    turns = conversations(np.random.default_rng(7), 60, 3)
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    found = {r.conv_id: r for r in repair.audit_conversations(table, spark.createDataFrame([(i,) for i in range(61)], "conv_id bigint")).collect()}
    assert len(found) == 61
    for conv in range(60):
        initials, marks, gaps, illegal, rows = by_hand([t[1:] for t in turns if t[0] == conv])
        cost, audit, roles = all_edits(initials, marks)
        got = found[conv]
        assert (got.gaps, got.illegal, got.cost, got.audit) == (gaps, illegal, cost, audit)
        assert got.blank + got.duplicate == marks.count("x") and got.truncated == marks.count("-")
        left, lines, names = iter(rows), [], {"u": "user", "a": "assistant", "s": "system"}
        written = iter(roles)
        for edit in audit:
            role, text = ("", "") if edit == "I" else next(left)[1:]
            if edit != "D":
                new = names[next(written)]
                lines.append(f"{role if edit == 'K' else new}:{text}")
        assert got.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    empty = found[60]
    assert (empty.gaps, empty.cost, empty.audit, empty.repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())


def test_a_long_conversation_is_repaired_in_blocks(spark, monkeypatch):
    turns = [(t[0] * 0, i, *t[2:]) for i, t in enumerate(conversations(np.random.default_rng(8), 100, 4))]
    table = spark.createDataFrame([(*t, "x", 1) for t in turns], TURNS)
    reports = []
    for block in (7, 512):
        monkeypatch.setattr(repair, "BLOCK_TURNS", block)
        reports.append(repair.audit_conversations(table, table).collect())
    assert reports[0] == reports[1] and len(reports[0]) == 1


def test_very_long_text_null_conversation_and_empty_table(spark):
    long = "word " * 300_000 + "end."
    rows = [(None, 0, "user", "Hello there."), (None, 1, "assistant", long)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    (got,) = repair.audit_conversations(table, table).collect()
    assert (got.conv_id, got.audit, got.cost) == (None, "KK", 0)
    assert got.repaired_sha256 == hashlib.sha256(f"user:Hello there.\nassistant:{long}".encode()).hexdigest()
    none = table.where("false")
    assert repair.audit_conversations(none, none).count() == 0
