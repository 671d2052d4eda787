"""Repair of conversations whose turns do not alternate: the cheapest edits that give an optional system turn, then pairs of a
user and an assistant turn.

The edits are found by weighted interval parsing. The repair grammar is in Chomsky normal form: a symbol (p, q) stands for turns
that lead from state p to state q, where the state is the role that came last; its rules are (p, q) -> (p, r) (r, q), and one turn
kept, given another role or deleted. Empty turns may be inserted anywhere, which closes every cell under insertion. A cell holds
the cheapest edits for a span of turns, of equally cheap ones the first in ASCII order. Cells are combined bottom-up by span
length. In this grammar any split of a span gives the same cell, so spans of doubling length are enough.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache, lru_cache
from itertools import groupby, islice
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

START, SYSTEM, USER, ASSISTANT = range(4)  # the role that came last
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
COMPLETE = (START, ASSISTANT)
REROLE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1  # costs
BLOCK_TURNS = 256
SHORT_SPAN = 8
REMEMBERED = 50_000  # short spans
BLANK, DUPLICATE, CUT_SHORT = "blank", "duplicate", "truncated"
COUNTS = ("gaps", BLANK, DUPLICATE, CUT_SHORT, "illegal")
NAMES = {USER: "user", ASSISTANT: "assistant"}
BATCH_TURNS = 5000

Cells = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cells, right: Cells) -> Cells:
    """Cells of two spans one after the other."""
    out: Cells = {}
    for (p, r), (cost, audit) in left.items():
        for (r2, q), (more, rest) in right.items():
            if r == r2 and ((p, q) not in out or (cost + more, audit + rest) < out[p, q]):
                out[p, q] = cost + more, audit + rest
    return out


@cache
def inserted() -> Cells:
    """Cells of a span without turns: nothing, or insertions. Three in a row never help."""
    nothing = {(p, p): (0, "") for p in range(4)}
    one = {(p, q): (INSERT, "I") for follows in (FOLLOWS["u"], FOLLOWS["a"]) for p, q in follows.items()}
    return one | {k: v for k, v in combined(one, one).items() if k not in one} | nothing


@cache
def turn_cells(initial: str, fault: str | None) -> Cells:
    """Cells of one turn, closed under insertion."""
    cells: Cells = {(p, p): (DELETE, "D") for p in range(4)}
    if fault not in (BLANK, DUPLICATE):
        extra = TRUNCATED if fault == CUT_SHORT else 0
        for follows in (FOLLOWS["u"], FOLLOWS["a"]):
            cells |= {(p, q): (REROLE + extra, "R") for p, q in follows.items()}
        cells |= {(p, q): (extra, "K") for p, q in FOLLOWS.get(initial, {}).items()}
    return combined(combined(inserted(), cells), inserted())


@lru_cache(REMEMBERED)
def short_span_cells(kinds: tuple[tuple[str, str | None], ...]) -> Cells:
    """Cells of up to ``SHORT_SPAN`` turns, given by their initials and faults. Few combinations are common, so they are remembered."""
    return bottom_up([turn_cells(*kind) for kind in kinds])


def bottom_up(level: list[Cells]) -> Cells:
    """Cells of a whole span from those of its parts, combined in pairs until one is left."""
    while len(level) > 1:
        level = [combined(*level[i:i + 2]) if i + 1 < len(level) else level[i] for i in range(0, len(level), 2)]
    return level[0]


def span_cells(turns: list[dict]) -> Cells:
    """Cells of a block of turns."""
    kinds = [((turn["role"] or "")[:1], turn["fault"]) for turn in turns]
    return bottom_up([short_span_cells(tuple(kinds[i:i + SHORT_SPAN])) for i in range(0, len(kinds), SHORT_SPAN)])


def edited(turns: list[dict], audit: str, state: int) -> tuple[list[dict], int]:
    """The turns after the edits of an audit that starts in ``state``, and the state it ends in."""
    left, out = iter(turns), []
    for edit in audit:
        turn = None if edit == "I" else next(left)
        if edit == "D":
            continue
        if edit == "K":
            state = FOLLOWS[turn["role"][0]][state]
            out.append({"role": turn["role"], "text": turn["text"]})
        else:
            state = ASSISTANT if state == USER else USER
            out.append({"role": NAMES[state], "text": turn["text"] if turn else ""})
    return out, state


def repair(turns: Iterable[dict]) -> Iterator[tuple[list[dict], str, int | None]]:
    """Pieces (turns, audit, cost) of one conversation; the last one has the cost.

    Turns come in blocks, so that a conversation of any length needs little memory: edits that are the same for every way in
    which it may go on are settled and passed on.
    """
    turns, waiting, state = iter(turns), [], START
    best: Cells = {(START, START): (0, "")}
    while block := list(islice(turns, BLOCK_TURNS)):
        if waiting:
            settled = commonprefix([audit for _, audit in best.values()])
            used = len(settled) - settled.count("I")
            out, state = edited(waiting[:used], settled, state)
            yield out, settled, None
            waiting = waiting[used:]
            best = {ends: (cost, audit[len(settled):]) for ends, (cost, audit) in best.items()}
        waiting += block
        best = combined(best, span_cells(block))
    cost, audit = min(best[START, end] for end in COMPLETE if (START, end) in best)
    yield edited(waiting, audit, state)[0], audit, cost


class Findings:
    """What is wrong with a conversation, counted while its turns pass."""

    def __init__(self) -> None:
        self.counts = dict.fromkeys(COUNTS, 0)

    def watch(self, turns: Iterable[dict]) -> Iterator[dict]:
        role = number = None
        for i, turn in enumerate(turns):
            initial = (turn["role"] or " ")[:1]
            self.counts["illegal"] += i > 0 and role + initial not in ("su", "ua", "au")
            if turn["fault"]:
                self.counts[turn["fault"]] += 1
            if number is not None:
                self.counts["gaps"] += max(0, turn["turn"] - number - 1)
            role, number = initial, turn["turn"]
            yield turn


def with_faults(turns: DataFrame) -> DataFrame:
    """The turns with their first fault: blank, duplicate (same role and text as an earlier turn), truncated (no full stop,
    exclamation or question mark at the end) or null."""
    earlier = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    fault = (F.when(~F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False)), BLANK)
             .when(F.row_number().over(earlier) > 1, DUPLICATE)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), CUT_SHORT))
    return turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text").withColumn("fault", fault)


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations in pieces: conv_id, piece, turns (role and text) and audit (K kept, R given another role, D deleted,
    I inserted); the last piece of each, which alone has a ``cost``, also counts gaps, blank, duplicate, truncated and illegal turns.

    Turns are taken in the order of ``turn``, nulls first, then role and text. Blank and repeated turns are always deleted. Null
    texts are blank, and a null role is none that may stay. A null conv_id is a conversation of its own; an empty table gives an
    empty table; other columns are ignored. The turns of a conversation pass through one task, sorted on disk if need be.
    """
    schema = StructType([turns.schema["conv_id"], *StructType.fromDDL("piece int, turns array<struct<role: string, text: string>>, audit string").fields,
                         *[StructField(name, LongType()) for name in ("cost", *COUNTS)]])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size = [], 0
        for key, group in groupby((row for batch in batches for row in batch.to_pylist()), key=lambda row: row["conv_id"]):
            found = Findings()
            for i, (piece, audit, cost) in enumerate(repair(found.watch(group))):
                out.append({"conv_id": key, "piece": i, "turns": piece, "audit": audit, "cost": cost} | ({} if cost is None else found.counts))
                size += 1 + len(piece)
                if size > BATCH_TURNS:
                    yield pa.RecordBatch.from_pylist(out, arrow_schema)
                    out, size = [], 0
        yield pa.RecordBatch.from_pylist(out, arrow_schema)

    ordered = with_faults(turns.repartition("conv_id")).sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text")
    return ordered.mapInArrow(run, schema)


def repair_reports(pieces: DataFrame) -> DataFrame:
    """One row per conversation from its pieces: the counts, cost, whole audit and sha256, the digest of the repaired turns as lines
    of ``role:text``. ``pieces`` must come straight from ``repaired_conversations``, whose order it relies on."""
    schema = StructType([pieces.schema["conv_id"], *[StructField(name, LongType()) for name in (*COUNTS, "cost")], StructField("audit", StringType()), StructField("sha256", StringType())])
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audits, digest, lines = [], hashlib.sha256(), 0
        for batch in batches:
            out = []
            for piece in batch.to_pylist():
                audits.append(piece["audit"])
                for turn in piece["turns"]:
                    digest.update(f"{chr(10) if lines else ''}{turn['role']}:{turn['text']}".encode())
                    lines += 1
                if piece["cost"] is not None:
                    out.append(piece | {"audit": "".join(audits), "sha256": digest.hexdigest()})
                    audits, digest, lines = [], hashlib.sha256(), 0
            yield pa.RecordBatch.from_pylist(out, arrow_schema)

    return pieces.mapInArrow(run, schema)
