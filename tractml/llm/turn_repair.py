"""Cheapest repair of conversations whose turns are damaged or out of order.

A conversation is sound if an optional system turn is followed by turns of user and
assistant in alternation, ending with the assistant. Rows of one conversation stream
through one task from last to first. For each point between two rows, the cheapest way to
end the conversation is known for every role that may have come before; only these four
costs are carried on, and for each row the number of the choice made. Reading the choices
back from the first row on gives the repair.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Costs of the edits; an unfinished text that stays costs UNFINISHED more.
RENAME, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3
#: What came before: nothing, a system turn, a user turn, an assistant turn. For each, which
#: initials may follow and what then came before.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The role that may always follow, and what then came before.
TURNS = (("user", 2), ("user", 2), ("assistant", 3), ("user", 2))
#: Costs to end a conversation after its last row: by inserted turns where one is missing.
AT_END = (0, 2 * INSERT, INSERT, 0)

SPACE = " \t\n\x0b\f\r"
#: Characters of a conversation that a task holds in memory before it writes them to disk.
HELD = 32 << 20
#: Characters or rows that are passed on together.
CHUNK = 1 << 20


class Choices(NamedTuple):
    """One row's edits and what comes before the next row, for each of the four cases."""

    edits: tuple[tuple[str, int], ...]
    cost: int
    later: tuple[int, ...]


def choose(initial: str, removed: bool, unfinished: bool, later: tuple[int, ...]) -> Choices:
    """The cheapest edit at a row: (K)eep, (R)ename its role, (D)elete it, or (I)nsert a turn first.

    ``later`` has the cost of all that follows the row. Of equally cheap edits the first in
    the alphabet is taken; each leads to one place, so the whole sequence is the first too.
    """
    stays = UNFINISHED if unfinished else 0
    found = []
    for before in range(4):
        options = [(DELETE + later[before], "D", before)]
        if not removed:
            role, after = TURNS[before]
            options.append((RENAME + stays + later[after], "R", after))
            if initial in FOLLOWS[before]:
                after = FOLLOWS[before][initial]
                options.append((stays + later[after], "K", after))
        found.append(options)
    costs = [min(o)[0] for o in found]
    for _ in range(2):
        costs = [min(c, INSERT + costs[TURNS[before][1]]) for before, c in enumerate(costs)]
    edits = tuple(min([*o, (INSERT + costs[TURNS[before][1]], "I", TURNS[before][1])])[1:]
                  for before, o in enumerate(found))
    least = min(costs)
    return Choices(edits, least, tuple(c - least for c in costs))


class Backlog:
    """Records that are read back last to first; many of them go to a file of this task.

    The file has no name and ends with the task. A repeated task writes its own.
    """

    def __init__(self):
        self.held, self.size, self.blocks, self.file = [], 0, [], None

    def push(self, record: tuple, size: int) -> None:
        self.held.append(record)
        self.size += size + 64
        if self.size >= HELD:
            self.file = self.file or tempfile.TemporaryFile()
            self.blocks.append(self.file.tell())
            pickle.dump(self.held, self.file)
            self.held, self.size = [], 0

    def reversed(self) -> Iterator[tuple]:
        yield from reversed(self.held)
        for at in reversed(self.blocks):
            self.file.seek(at)
            yield from reversed(pickle.load(self.file))
        if self.file:
            self.file.close()


class Conversation:
    """What is known of a conversation from its last row up to the current one."""

    def __init__(self, conv_id):
        self.conv_id, self.backlog = conv_id, Backlog()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal = self.turns = self.cost = 0
        self.initial = self.first = self.last = None
        self.later = AT_END

    def add(self, known: dict, turn: int, numbered: bool, role: str, text: str, fault: str) -> None:
        initial = role[:1]
        if self.initial is not None and initial + self.initial not in ("su", "ua", "au"):
            self.illegal += 1
        self.initial = initial
        if numbered:
            self.turns += turn != self.first
            self.first, self.last = turn, turn if self.last is None else self.last
        if fault:
            self.faults[fault] += 1
        removed = fault in ("blank", "duplicate")
        key = (initial if initial in ("s", "u", "a") else "", removed, fault == "truncated", self.later)
        if key not in known:
            known[key] = choose(*key)
        choices = known[key]
        self.cost += choices.cost
        self.later = choices.later
        self.backlog.push((key, None, None) if removed else (key, role, text), 0 if removed else len(text))

    @property
    def gaps(self) -> int:
        return self.last - self.first + 1 - self.turns if self.turns else 0

    def repaired(self, known: dict) -> Iterator[tuple[str, str | None, str | None]]:
        """(edit, role, text) from the first turn on; a deleted one has no role and text."""
        before = 0
        for key, role, text in self.backlog.reversed():
            edits = known[key].edits
            while edits[before][0] == "I":
                yield "I", TURNS[before][0], ""
                before = edits[before][1]
            edit, after = edits[before]
            yield edit, TURNS[before][0] if edit == "R" else role if edit == "K" else None, None if edit == "D" else text
            before = after
        while AT_END[before]:
            yield "I", TURNS[before][0], ""
            before = TURNS[before][1]


def _conversations(frames: Iterator[pd.DataFrame], known: dict) -> Iterator[Conversation]:
    current = None
    for frame in frames:
        for conv_id, *row in frame.itertuples(index=False, name=None):
            if current is None or conv_id != current.conv_id:
                if current:
                    yield current
                current = Conversation(conv_id)
            current.add(known, *row)
    if current:
        yield current


def _last_to_first(turns: DataFrame) -> DataFrame:
    """Rows of each conversation in one partition, last turn first, with the fault of each."""
    rows = (turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
        .repartition("conv_id").withColumn("digest", F.sha2("text", 256)))
    order = Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first())
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.row_number().over(order) > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise(""))
    return (rows.withColumn("fault", fault)
            .sortWithinPartitions("conv_id", F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"),
                                  F.col("fault") != "duplicate")  # of equal rows, the first is no duplicate
            .select("conv_id", F.coalesce("turn", F.lit(0)).alias("turn"), F.col("turn").isNotNull().alias("numbered"),
                    "role", "text", "fault"))


def reports(turns: DataFrame) -> DataFrame:
    """Faults of each conversation and the cheapest edits that make it sound.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Null turns come
    first, null roles and texts count as empty, rows of one turn are ordered by role and
    text, and rows without a conv_id belong to no conversation. A row is blank, else a
    duplicate if role and text came earlier, else truncated if its text doesn't end with a
    full stop, question or exclamation mark. Blank and duplicate rows are always deleted.

    Returns, per conversation with any row: conv_id, gaps (missing turn numbers), blank,
    duplicate, truncated (rows), illegal (neighbours whose roles may not follow each other),
    cost, audit (initials of the edits: K, R, D, I) and repaired_sha256 (digest of the
    repaired ``role:text`` lines). No rows give no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def reported(frames):
        known, rows, size = {}, [], 0
        for c in _conversations(frames, known):
            audit, digest, joint = [], hashlib.sha256(), ""
            for edit, role, text in c.repaired(known):
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            # The cost at the start is that of the case that nothing came before.
            rows.append((c.conv_id, c.gaps, *c.faults.values(), c.illegal, c.cost + c.later[0],
                         "".join(audit), digest.hexdigest()))
            size += len(audit) + 100
            if size >= CHUNK:
                yield pd.DataFrame(rows, columns=columns)
                rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    counts = ", ".join(f"{c} long" for c in columns[1:7])
    return _last_to_first(turns).mapInPandas(reported, f"conv_id {id_type}, {counts}, audit string, repaired_sha256 string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: (conv_id, turn, role, text, edit), turns counted from 0.

    Takes the rows that :func:`reports` takes. A conversation of which nothing is left has
    no rows.
    """
    id_type = turns.schema["conv_id"].dataType.simpleString()
    columns = ["conv_id", "turn", "role", "text", "edit"]

    def written(frames):
        known, rows, size = {}, [], 0
        for c in _conversations(frames, known):
            kept = (x for x in c.repaired(known) if x[0] != "D")
            for turn, (edit, role, text) in enumerate(kept):
                rows.append((c.conv_id, turn, role, text, edit))
                size += len(text) + 100
                if size >= CHUNK:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, size = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)

    return _last_to_first(turns).mapInPandas(
        written, f"conv_id {id_type}, turn long, role string, text string, edit string")
