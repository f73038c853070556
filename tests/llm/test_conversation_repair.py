"""Conversation repair against every possible edit.  All chat rows are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from simledger.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string"
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
SOUND = re.compile(r"(s?(ua)+)?")


def faults_of(rows):
    seen, faults = set(), []
    for _, role, text in rows:
        bare = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return faults


def every_repair(rows, faults):
    """The cheapest repair with the least audit, by trying all edits with up to two insertions in each place."""
    inserts = ["", "u", "a", "ua", "au"]
    choices = [["D"] if f in ("blank", "duplicate") else ["K", "Ru", "Ra", "D"] for f in faults]
    best = None
    for edits in itertools.product(*choices):
        for added in itertools.product(inserts, repeat=len(rows) + 1):
            audit, lines, initials, cost = "", [], "", 0
            for i in range(len(rows) + 1):
                for x in added[i]:
                    audit, initials, cost = audit + "I", initials + x, cost + 2
                    lines.append(cr.ROLES[x] + ":")
                if i < len(rows):
                    letter = edits[i][0]
                    audit, cost = audit + letter, cost + COSTS[letter] + (faults[i] == "truncated" and letter != "D")
                    if letter != "D":
                        role = cr.ROLES[edits[i][1]] if letter == "R" else rows[i][1]
                        initials += role[:1] or " "
                        lines.append(f"{role}:{rows[i][2]}")
            if (best is None or (cost, audit) < best[:2]) and SOUND.fullmatch(initials):
                best = cost, audit, "\n".join(lines)
    return best


def plain(rows):
    """The report on one conversation, with rows of (turn, role, text) in order."""
    rows = [(t, " " if r is None else r, " " if x is None else x) for t, r, x in rows]
    faults = faults_of(rows)
    turns = [t for t, _, _ in rows if t is not None]
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(rows, rows[1:], strict=False))
    cost, audit, text = every_repair(rows, faults)
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    return (gaps, *[faults.count(f) for f in ("blank", "duplicate", "truncated")], illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())


def made_up_talk(rng, n):
    roles = ["system", "user", "assistant", "user", "assistant", "tool", None, ""]
    return [(i + (i > 2), rng.choice(roles[: rng.choice([3, 5, 8])]), rng.choice(["Yes.", "No!", "so it", "", None, " \n", "Why? ", "é."]))
            for i in range(n)]


@pytest.mark.parametrize("rows_per_piece", [2, 1 << 14])
def test_equal_to_trying_every_edit(spark, monkeypatch, rows_per_piece):
    monkeypatch.setattr(cr, "ROWS_PER_PIECE", rows_per_piece)
    rng = random.Random(7)
    talks = {i: made_up_talk(rng, rng.choice([1, 2, 3, 4])) for i in range(60)}
    talks[None] = [(None, "user", "One."), (1, "assistant", "Two.")]
    rows = [(i, *row) for i, talk in talks.items() for row in talk]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, SCHEMA).withColumns({"row": F.lit("x"), "piece": F.lit(None), "code": F.lit(1)})
    reports, repaired = cr.repair(df)
    got = {r["conv_id"]: tuple(r)[1:] for r in reports.collect()}
    assert got == {i: plain(talk) for i, talk in talks.items()}
    texts = {}
    for r in sorted(repaired.collect(), key=lambda r: (r["row"], r["step"])):
        texts.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    for i, report in got.items():
        assert hashlib.sha256("\n".join(texts.get(i, [])).encode()).hexdigest() == report[-1]


def least_audit(codes):
    """Cost and audit by keeping a whole audit for each state."""
    best = {cr.START: (0, "")}
    for code in [*codes, "."]:
        after = {}
        for s, (cost, audit) in best.items():
            for t in cr.STATES:
                more, word, _ = cr.ROW_EDITS[code][s][t]
                if more < cr.NEVER:
                    after[t] = min(after.get(t, (cr.NEVER, "")), (cost + more, audit + word))
        best = after
    return best[cr.START]


def test_long_conversations_in_pieces_equal_those_kept_whole():
    rng = random.Random(1)
    for n in (1, 2, 7, 50, 700):
        codes = "".join(rng.choice("suaoSUAO-uaua") for _ in range(n))
        for size in (1, 3, n):
            pieces = [codes[i : i + size] for i in range(0, n, size)]
            steps = [*map(cr.table_of_piece, pieces), cr.ROW_TABLES["."]]
            states = [cr.START, *cr.states_after(steps, cr.START, cr.START)]
            edits = [e for p, a, b in zip(pieces, states, states[1:], strict=False) for e in cr.edits_of_piece(p, a, b)]
            edits.append(cr.ROW_EDITS["."][states[-2]][cr.START][2])
            assert "".join(edits).translate(cr.LETTER) == least_audit(codes)[1]


def test_one_very_long_conversation_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(cr, "ROWS_PER_PIECE", 64)
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.") for i in range(3000)]
    reports, repaired = cr.repair(spark.createDataFrame(rows + rows[:10], SCHEMA))
    (r,) = reports.collect()
    assert (r["gaps"], r["duplicate"], r["cost"], r["audit"].count("D"), len(r["audit"])) == (0, 10, 30, 10, 3010)
    assert r["repaired_sha256"] == hashlib.sha256("\n".join(f"{role}:{text}" for _, _, role, text in rows).encode()).hexdigest()
    assert repaired.count() == 3000


def test_empty_table(spark):
    reports, repaired = cr.repair(spark.createDataFrame([], SCHEMA))
    assert reports.count() == 0 == repaired.count()
