"""Repair of damaged conversations by the cheapest edits of their rows.

A sound conversation is an optional system turn and then user and assistant turns by turns,
ending with an assistant's. Every row is kept, given another role or deleted, and empty
turns may be inserted; the cheapest edits are found by dynamic programming over what the
last turn was.

Rows are dealt out by conversation and sorted by turn, and each task reads them as a stream:
between Arrow batches it carries only the state of the conversation at hand. What was
decided is noted as one small number a row, which moves from memory to a temporary file for
giant conversations. Texts are never held: the digest of each possible repair grows along.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterable, Iterator
from functools import cache
from tempfile import SpooledTemporaryFile

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
NOTES_IN_MEMORY = 8 << 20
BLOCK = 1 << 16

#: From the cheapest last turn, three inserted turns and a new role make up for anything that
#: another one has ahead of it, so a last turn that costs more than that can't win any more.
HOPELESS = 3 * INSERT_COST + REROLE_COST

#: What the last turn was: nothing yet (-), system, user or assistant; and what may follow.
FOLLOWS = {("-", "s"): "s", ("-", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}
INSERTED = {"-": "u", "s": "u", "a": "u", "u": "a"}
COMPLETE = ("-", "a")
ROLES = {"u": "user", "a": "assistant"}

#: Each last turn that is possible so far with its extra cost, best edits first.
State = tuple[tuple[str, int], ...]
START: State = (("-", 0),)

BLANK, REPEATED, TRUNCATED, SOUND = "blank", "duplicate", "truncated", "sound"


def _paths(last: str) -> Iterator[tuple[str, str]]:
    """Up to two inserted turns after a last turn: (their roles, the new last turn).

    More of them would lead back to a last turn that was there before.
    """
    added = ""
    yield added, last
    for _ in range(2):
        last = INSERTED[last]
        added += last
        yield added, last


@cache
def _step(state: State, role: str, fault: str) -> tuple[int, State, tuple[tuple[int, str, str], ...]]:
    """One row's edits: added cost, new state, and how each of its entries came about.

    An entry comes from a place in the old state with some inserted turns (their roles) and
    one edit: K, D, or R followed by the new role. Edits compare as text where costs are
    equal. They take one edit a row, so no list of edits starts another, and the order of
    the old state decides before the newest edits do.
    """
    best: dict[str, tuple] = {}

    def offer(now: str, cost: int, place: int, added: str, edit: str) -> None:
        found = (cost, place, "I" * len(added) + edit[0], added, edit)
        if now not in best or found < best[now]:
            best[now] = found

    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    for place, (last, cost) in enumerate(state):
        for added, before in _paths(last):
            spent = cost + INSERT_COST * len(added)
            offer(before, spent + DELETE_COST, place, added, "D")
            if fault in (BLANK, REPEATED):
                continue
            now = FOLLOWS.get((before, role))
            if now:
                offer(now, spent + extra, place, added, "K")
            for other in ROLES:
                now = FOLLOWS.get((before, other))
                if now:
                    offer(now, spent + extra + REROLE_COST, place, added, "R" + other)
    least = min(found[0] for found in best.values())
    near = [item for item in best.items() if item[1][0] <= least + HOPELESS]
    ranked = sorted(near, key=lambda item: item[1][1:3])
    return (
        least,
        tuple((now, found[0] - least) for now, found in ranked),
        tuple((found[1], found[3], found[4]) for _, found in ranked),
    )


class _Steps:
    """The steps that occurred, numbered for the notes. There are some hundreds at most."""

    def __init__(self) -> None:
        self.numbers: dict[tuple[State, str, str], int] = {}
        self.steps: list = []

    def number(self, state: State, role: str, fault: str) -> int:
        key = (state, role, fault)
        if key not in self.numbers:
            self.numbers[key] = len(self.steps)
            self.steps.append(_step(*key))
        return self.numbers[key]


class _Conversation:
    """The repair of one conversation while its rows pass by."""

    def __init__(self, conv_id, steps: _Steps):
        self.conv_id, self.steps = conv_id, steps
        self.state, self.cost = START, 0
        self.digests = [(hashlib.sha256(), True)]  # of the repaired text, and whether empty
        self.notes, self.spilled = array("H"), None
        self.counts = {BLANK: 0, REPEATED: 0, TRUNCATED: 0, SOUND: 0}
        self.illegal, self.before = 0, None
        self.turns, self.least, self.most, self.turn = 0, None, None, None

    def add(self, turn, role: str, text: str, fault: str) -> None:
        self.counts[fault] += 1
        initial = role[:1] if role[:1] in ("s", "u", "a") else "?"
        if self.before is not None:
            self.illegal += self.before + initial not in ("su", "ua", "au")
        self.before = initial
        if turn is not None and turn != self.turn:
            self.turns, self.turn, self.most = self.turns + 1, turn, turn
            self.least = turn if self.least is None else self.least
        number = self.steps.number(self.state, initial, fault)
        cost, self.state, origins = self.steps.steps[number]
        self.cost += cost
        self.digests = [self._grown(origin, role, text) for origin in origins]
        self.notes.append(number)
        if len(self.notes) >= BLOCK:
            self._spill()

    def _grown(self, origin: tuple[int, str, str], role: str, text: str):
        place, added, edit = origin
        digest, empty = self.digests[place]
        lines = [f"{ROLES[a]}:" for a in added]
        if edit != "D":
            lines.append(f"{role if edit == 'K' else ROLES[edit[1]]}:{text}")
        if not lines:
            return digest, empty
        digest = digest.copy()
        digest.update((("" if empty else "\n") + "\n".join(lines)).encode())
        return digest, False

    def _spill(self) -> None:
        if self.spilled is None:
            self.spilled = SpooledTemporaryFile(max_size=NOTES_IN_MEMORY)
        self.spilled.write(self.notes.tobytes())
        self.notes = array("H")

    def _noted(self) -> Iterator[array]:
        """The notes in blocks, the last first."""
        yield self.notes
        if self.spilled is not None:
            size = BLOCK * self.notes.itemsize
            for start in range(self.spilled.tell() - size, -1, -size):
                self.spilled.seek(start)
                block = array("H")
                block.frombytes(self.spilled.read(size))
                yield block
            self.spilled.close()

    def finish(self) -> tuple:
        ends = []
        for place, (last, cost) in enumerate(self.state):
            for added, now in _paths(last):
                if now in COMPLETE:
                    ends.append((cost + INSERT_COST * len(added), place, added))
        cost, place, added = min(ends)
        digest, _ = self._grown_end(place, added)
        parts = ["I" * len(added)]
        for block in self._noted():
            edits = []
            for number in reversed(block):
                place, inserted, edit = self.steps.steps[number][2][place]
                edits.append("I" * len(inserted) + edit[0])
            parts.append("".join(reversed(edits)))
        gaps = 0 if self.least is None else self.most - self.least + 1 - self.turns
        return (
            self.conv_id, gaps, self.counts[BLANK], self.counts[REPEATED],
            self.counts[TRUNCATED], self.illegal, self.cost + cost,
            "".join(reversed(parts)), digest.hexdigest(),
        )

    def _grown_end(self, place: int, added: str):
        digest, empty = self.digests[place]
        if added:
            digest = digest.copy()
            lines = "\n".join(f"{ROLES[a]}:" for a in added)
            digest.update((("" if empty else "\n") + lines).encode())
        return digest, empty and not added


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
REPORT = ("conv_id", *COUNTS, "audit", "repaired_sha256")


def _conversations(frames: Iterable[pd.DataFrame], *columns: str) -> Iterator[tuple | None]:
    """The rows as tuples of conv_id, turn and these columns; None after each batch."""
    for frame in frames:
        known = [
            frame[c].astype(object).where(frame[c].notna(), None) for c in ("conv_id", "turn")
        ]
        yield from zip(*known, *[frame[c] for c in columns])
        yield None


def _repairs(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    steps, current, done = _Steps(), None, []
    for row in _conversations(frames, "role", "text", "fault"):
        if row is None:
            if done:
                yield pd.DataFrame(done, columns=REPORT)
                done = []
            continue
        conv_id, turn, role, text, fault = row
        if current is None or current.conv_id != conv_id:
            if current is not None:
                done.append(current.finish())
            current = _Conversation(conv_id, steps)
        current.add(None if turn is None else int(turn), role, text, fault)
    if current is not None:
        yield pd.DataFrame([current.finish()], columns=REPORT)


def faults(messages: DataFrame) -> DataFrame:
    """conv_id, turn, role and text of every row, with its first fault.

    blank: nothing but white space; duplicate: role and text stood earlier in the
    conversation; truncated: the last visible character ends no sentence; else sound.
    A NULL role or text counts as one space.
    """
    space = F.lit(" ")
    filled = messages.select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", space).alias("role"),
        F.coalesce("text", space).alias("text"),
    )
    text = F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     "))
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    return filled.select(
        "*",
        F.when(text == "", BLANK)
        .when(F.row_number().over(earlier) > 1, REPEATED)
        .when(~F.right(text, F.lit(1)).isin(".", "!", "?"), TRUNCATED)
        .otherwise(SOUND)
        .alias("fault"),
    )


def _in_order(rows: DataFrame, *first: str) -> DataFrame:
    """Whole conversations side by side, each by turn; copies behind the row they repeat."""
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", *first, F.asc_nulls_first("turn"), "role", "text", F.col("fault") == REPEATED
    )


def repair(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest edits and a digest of the result.

    messages needs conv_id, turn, role and text; other columns are ignored. Rows are taken
    by turn, those without one first; rows of one turn by role and text. A NULL role or text
    counts as one space. audit names the edits in order: K keep, R other role, D delete,
    I insert; among equally cheap ones the first in the alphabet is taken. A conversation
    may end up empty. repaired_sha256 digests the repaired rows as role:text, one a line.
    conversations may hold further conv_ids; those without messages get a row of zeros. An
    empty table gives an empty result.
    """
    rows = faults(messages)
    kind = rows.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{c} long" for c in COUNTS)
    found = _in_order(rows).mapInPandas(
        _repairs, f"conv_id {kind}, {counts}, audit string, repaired_sha256 string"
    )
    if conversations is None:
        return found
    silent = conversations.select("conv_id").distinct().join(
        messages.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    nothing = F.lit(hashlib.sha256().hexdigest())
    return found.unionByName(
        silent.select(
            "conv_id",
            *[F.lit(0).cast("long").alias(c) for c in COUNTS],
            F.lit("").alias("audit"),
            nothing.alias("repaired_sha256"),
        )
    )


def _applied(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ("conv_id", "place", "role", "text")
    current, edits, last, place, made = None, iter(""), "-", 0, []

    def put(initial: str, role: str, text: str) -> None:
        nonlocal last, place
        made.append((current, place, role, text))
        last, place = initial, place + 1

    def insert() -> str | None:
        """Put the turns inserted here; the edit that follows them, None at the end."""
        for edit in edits:
            if edit != "I":
                return edit
            put(INSERTED[last], ROLES[INSERTED[last]], "")
        return None

    for row in _conversations(frames, "role", "text", "audit"):
        if row is None:
            if made:
                yield pd.DataFrame(made, columns=columns)
                made = []
            continue
        conv_id, _, role, text, audit = row
        if audit is not None:
            insert()
            current, edits, last, place = conv_id, iter(audit), "-", 0
            continue
        edit = insert()
        if edit == "K":
            put(role[0], role, text)
        elif edit == "R":
            put(INSERTED[last], ROLES[INSERTED[last]], text)
    insert()
    if made:
        yield pd.DataFrame(made, columns=columns)


def repaired_messages(messages: DataFrame, report: DataFrame) -> DataFrame:
    """The conversations after the edits that repair() found: conv_id, place, role, text.

    place counts from 0. report is the result of repair() for the same messages. Each
    conversation's edits travel once, as a row ahead of its messages.
    """
    rows = faults(messages).withColumn("audit", F.lit(None).cast("string"))
    nothing = [F.lit(None).cast("string").alias(c) for c in ("role", "text", "fault")]
    plans = report.select("conv_id", F.lit(None).cast("long").alias("turn"), *nothing, "audit")
    both = rows.unionByName(plans).withColumn("later", F.col("audit").isNull())
    kind = rows.schema["conv_id"].dataType.simpleString()
    return _in_order(both, "later").mapInPandas(
        _applied, f"conv_id {kind}, place long, role string, text string"
    )
