"""Conversation repair against a search through all edits. All turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

from shopmart.llm import turn_repair

SOUND = re.compile(r"(s?(ua)+)?\Z")
SPACE = " \t\n\x0b\x0c\r"


def _searched(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and digest of the best repair: cheapest first over all edits.

    What is popped from the heap is the cheapest unfinished list of edits and, among those,
    the first in the alphabet; each (row, roles so far) may come up many times.
    """
    seen, must_go, cut = set(), [], []
    for role, text in rows:
        visible = text.strip(SPACE)
        must_go.append(not visible or (role, text) in seen)
        cut.append(not must_go[-1] and visible[-1] not in ".!?")
        seen.add((role, text))
    best = None
    waiting = [(0, "", 0, ())]
    while waiting:
        cost, audit, i, out = heapq.heappop(waiting)
        if best is not None and cost > best[0]:
            break
        roles = "".join(line[0] for line in out)
        if i == len(rows) and SOUND.match(roles):
            best = min(best or (cost, audit, out), (cost, audit, out))
            continue
        follows = "a" if roles.endswith("u") else "u"
        name = {"u": "user", "a": "assistant"}[follows]
        if len(out) < len(rows) + 3:
            heapq.heappush(waiting, (cost + 5, audit + "I", i, (*out, f"{name}:")))
        if i == len(rows):
            continue
        role, text = rows[i]
        heapq.heappush(waiting, (cost + 2, audit + "D", i + 1, out))
        if not must_go[i]:
            extra = 5 * cut[i]
            if role[:1] == follows or (role[:1] == "s" and not out):
                heapq.heappush(waiting, (cost + extra, audit + "K", i + 1, (*out, f"{role}:{text}")))
            changed = (cost + extra + 1, audit + "R", i + 1, (*out, f"{name}:{text}"))
            heapq.heappush(waiting, changed)
    cost, audit, out = best
    return cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


def test_repairs_equal_a_search_through_all_edits(spark):
    draw = random.Random(3)
    texts = ["Yes.", "No!", "Why?", "and then", " \t", "", "Go on. \n"]
    rows = []
    for conv_id in range(150):
        for turn in range(draw.randint(1, 6)):
            role = draw.choice(["user", "assistant", "user", "assistant", "system", "tool", ""])
            rows.append((conv_id, turn, role, draw.choice(texts) + draw.choice(["", "", " Ok."])))
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = turn_repair.repair(messages)
    got = {r.conv_id: r for r in report.collect()}
    assert len(got) == 150
    for conv_id, given in groupby(rows, key=lambda row: row[0]):
        expected = _searched([(role, text) for _, _, role, text in given])
        found = got[conv_id]
        assert (found.cost, found.audit, found.repaired_sha256) == expected, conv_id
    repaired = {}
    for r in turn_repair.repaired_messages(messages, report).orderBy("conv_id", "place").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv_id, found in got.items():
        text = "\n".join(repaired.get(conv_id, []))
        assert hashlib.sha256(text.encode()).hexdigest() == found.repaired_sha256


def test_counts_on_odd_rows(spark):
    rows = [
        (1, None, "user", "First.", 0),
        (1, 2, None, "Lost its role.", 0),
        (1, 5, "user", None, 0),
        (1, 5, "user", "First.", 0),
        (1, 7, "assistant", "cut off", 0),
        (2, None, "user", "Hello?", 0),
    ]
    messages = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, fault int"
    )
    more = spark.createDataFrame([(1,), (3,), (3,)], "conv_id long")
    got = {r.conv_id: r for r in turn_repair.repair(messages, more).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated) == (3, 1, 1, 1)
    assert (one.illegal, one.cost, one.audit) == (3, 1 + 2 + 2 + 2, "KRDDD")
    assert (got[2].gaps, got[2].cost, got[2].audit) == (0, 2, "D")
    assert tuple(got[3])[1:8] == (0, 0, 0, 0, 0, 0, "")
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.repair(messages.limit(0)).count() == 0


def test_a_giant_conversation_spills_its_notes(spark, monkeypatch):
    monkeypatch.setattr(turn_repair, "NOTES_IN_MEMORY", 1 << 10)
    steps = turn_repair._Steps()
    one = turn_repair._Conversation(1, steps)
    count = 3 * turn_repair.BLOCK + 5
    for turn in range(count):
        one.add(turn, "user" if turn % 2 == 0 else "assistant", "x.", turn_repair.SOUND)
    report = dict(zip(turn_repair.REPORT, one.finish()))
    assert report["audit"] == "K" * (count - 1) + "D" and report["cost"] == 2
