"""Repair of the turn structure of conversations, by weighted CYK parsing.

A repaired conversation is empty or has an optional system turn and then user
and assistant turns in alternation.  Keeping a turn is free, giving it another
role costs 1, deleting it 2, inserting an empty turn 5, and a truncated turn
that stays costs 5 more.

The grammar is in Chomsky normal form.  It has a symbol for each way to get from
one state to another (``START``, after a system, a user or an assistant turn),
and its rules put two neighbouring spans together where the first ends in the
state in which the second begins.  A cell holds the cheapest edits of a span for
each symbol.  Since a span may be split anywhere with the same result, the
chart needs one split per span, and grows with the conversation, not with its
square.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railcast.llm.words import SPACE
from railcast.operators.stages import materialize

RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
START, SYSTEM, USER, ASSISTANT = range(4)
#: State after a turn with this initial, by the state before it.
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SYMBOLS = [(p, q) for p in range(4) for q in range(4) if q > p or q == p or p == ASSISTANT and q == USER]
#: For each symbol, the pairs of symbols that make it up.
RULES = [[(SYMBOLS.index((p, r)), SYMBOLS.index((r, q))) for r in range(4) if (p, r) in SYMBOLS and (r, q) in SYMBOLS]
         for p, q in SYMBOLS]
#: Cheapest edits of a span for each symbol: cost and initials of the edits, or None.
Cell = list[tuple[int, str] | None]
#: Kinds of turns: initials of legal roles (x: any other), in upper case if
#: truncated, and as digits if the turn must go.
KINDS, MUST_GO = "suax", "0123"
#: Turns that one task parses before their conversation is put together.
FRAGMENT_BITS = 12


def join(left: Cell, right: Cell) -> Cell:
    """The cell of two neighbouring spans; of equal costs, the edits that sort first."""
    cell: Cell = []
    for rule in RULES:
        best = None
        for i, j in rule:
            a, b = left[i], right[j]
            if a and b:
                cost = a[0] + b[0]
                if best is None or cost < best[0]:
                    best = cost, a[1] + b[1]
                elif cost == best[0]:
                    best = min(best, (cost, a[1] + b[1]))
        cell.append(best)
    return cell


def _closure() -> Cell:
    """Cheapest insertions between two turns, for each symbol."""
    one: Cell = [(0, "") if p == q else (INSERT, "I") if q in (NEXT["u"].get(p), NEXT["a"].get(p)) else None
                 for p, q in SYMBOLS]
    return join(one, one)  # no state is more than two insertions away


def _turn(kind: str) -> Cell:
    """The cell of a single turn, with insertions on both sides."""
    role, extra = kind.lower(), TRUNCATED if kind.isupper() else 0
    cell: Cell = []
    for p, q in SYMBOLS:
        edits = [(DELETE, "D")] if p == q else []
        if kind not in MUST_GO:
            if NEXT.get(role, {}).get(p) == q:
                edits.append((extra, "K"))
            if q in (NEXT["u"].get(p), NEXT["a"].get(p)):
                edits.append((extra + RELABEL, "R"))
        cell.append(min(edits, default=None))
    return join(join(_closure(), cell), _closure())


TURNS = {kind: _turn(kind) for kind in KINDS + KINDS.upper() + MUST_GO}


def merge(cells: list[Cell]) -> Cell:
    """The cell of a span from those of its parts, combined bottom-up by length."""
    while len(cells) > 1:
        cells = [join(*cells[i:i + 2]) if i + 1 < len(cells) else cells[i] for i in range(0, len(cells), 2)]
    return cells[0]


@lru_cache(maxsize=100_000)
def _parse_short(kinds: str) -> Cell:
    return merge([TURNS[kind] for kind in kinds])


def parse(kinds: str) -> Cell:
    """The cell of a span of turns; short spans, which recur, are parsed once."""
    return merge([_parse_short(kinds[i:i + 8]) for i in range(0, len(kinds), 8)])


def cheapest(cell: Cell) -> tuple[int, str]:
    """Cost and edits of a whole conversation."""
    return min(cell[SYMBOLS.index((START, q))] for q in (START, ASSISTANT))


def spell(kinds: str, edits: str) -> Iterator[tuple[int | None, str, str | None]]:
    """Number of the turn, edit and new role of each edit."""
    state, turn = START, 0
    for edit in edits:
        number = None if edit == "I" else turn
        role = None
        if edit == "K":
            state = NEXT[kinds[turn].lower()][state]
        elif edit in "RI":
            state = USER if state != USER else ASSISTANT
            role = "user" if state == USER else "assistant"
        turn += edit != "I"
        yield number, edit, role


class Repaired(NamedTuple):
    conversations: DataFrame
    turns: DataFrame


def _marked(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turns in order, with a ``position`` that rises by one, and their first fault and kind."""
    ordered = materialize(
        turns.select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("read"))
        .repartitionByRange("conv_id", "turn", "role", "text", "read")
        .sortWithinPartitions("conv_id", "turn", "role", "text", "read")
        .select("conv_id", "turn", "role", "text", F.monotonically_increasing_id().alias("position")))
    first = ordered.groupBy("conv_id", "role", "text").agg(F.min("position").alias("position")).select(
        "position", F.lit(True).alias("first"))
    fault = (F.when(F.coalesce("last", F.lit("")) == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    letters = (F.when(F.col("fault") == "truncated", KINDS.upper()).when(F.col("fault").isNotNull(), MUST_GO)
               .otherwise(KINDS))
    initial = F.substring("role", 1, 1)
    marked = (
        ordered.select("position", "conv_id", "turn",
                       F.regexp_extract("text", rf"([^{SPACE}])[{SPACE}]*\z", 1).alias("last"),
                       F.when(initial.isin("s", "u", "a"), F.position(initial, F.lit(KINDS))).otherwise(len(KINDS)).alias("place"))
        .join(first, "position", "left").withColumn("fault", fault)
        .select("position", "conv_id", "turn", "fault", F.substring(letters, F.col("place"), F.lit(1)).alias("kind")))
    return ordered, marked


def repair(turns: DataFrame) -> Repaired:
    """Repair conversations (conv_id, turn, role, text) at the least cost.

    Turns count in the order of ``turn``, nulls first, then of role and text;
    only a role's first letter matters.  A turn without any character but white
    space is blank, one whose role and text came before in its conversation is a
    duplicate, and both must go.  One that doesn't end with a full stop,
    exclamation or question mark is truncated.  A null text is blank, and a null
    role is no legal one.  Other columns are ignored.

    ``conversations`` has one row per conversation: gaps in the numbering, turns
    by their first fault, illegal neighbours, cost, and audit, the initials of
    the edits (Keep, Relabel, Delete, Insert).  ``turns`` has the repaired turns
    (conv_id, step, edit, turn, role, text), to be ordered by step.  A very long
    conversation is parsed in fragments by many tasks.
    """
    ordered, marked = _marked(turns)
    marked = materialize(marked)
    fragments = marked.groupBy("conv_id", F.shiftright("position", FRAGMENT_BITS).alias("fragment")).agg(
        F.min("position").alias("start"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("position", "kind"))), lambda t: t["kind"]), ""
                     ).alias("kinds"))

    def parse_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = [parse(kinds) for kinds in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([[c and c[0] for c in cell] for cell in cells], pa.list_(pa.int64())),
                 pa.array([[c and c[1] for c in cell] for cell in cells], pa.list_(pa.string()))],
                ["conv_id", "start", "kinds", "costs", "edits"])

    parsed = fragments.select("conv_id", "start", "kinds").mapInArrow(
        parse_fragments, "conv_id long, start long, kinds string, costs array<long>, edits array<string>")
    gathered = parsed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "kinds", "costs", "edits"))).alias("parts"))

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        legal = {"su", "ua", "au"}
        plain = str.maketrans(KINDS.upper() + MUST_GO, KINDS * 2)
        for batch in batches:
            rows = []
            for conversation in batch.column(1).to_pylist():
                cells = [[None if cost is None else (cost, edits) for cost, edits in zip(p["costs"], p["edits"])]
                         for p in conversation]
                roles = "".join(p["kinds"] for p in conversation).translate(plain)
                illegal = sum(roles[i:i + 2] not in legal for i in range(len(roles) - 1))
                rows.append((illegal, *cheapest(merge(cells))))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), (pa.int64(), pa.int64(), pa.string())))],
                ["conv_id", "parts", "illegal", "cost", "audit"])

    small = F.transform("parts", lambda p: F.struct(p["start"].alias("start"), p["kinds"].alias("kinds")))
    part = "array<struct<start:long,kinds:string,costs:array<long>,edits:array<string>>>"
    audited = materialize(gathered.mapInArrow(
        put_together, f"conv_id long, parts {part}, illegal long, cost long, audit string").withColumn("parts", small))

    def spell_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv, parts, audit in zip(*(column.to_pylist() for column in batch.columns)):
                places = [p["start"] + i for p in parts for i in range(len(p["kinds"]))]
                steps = [(conv, step, None if turn is None else places[turn], edit, role) for step, (turn, edit, role)
                         in enumerate(spell("".join(p["kinds"] for p in parts), audit)) if edit != "D"]
                if steps:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*steps), (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()))],
                        ["conv_id", "step", "position", "edit", "new_role"])

    steps = materialize(audited.select("conv_id", "parts", "audit").mapInArrow(
        spell_out, "conv_id long, step long, position long, edit string, new_role string"))
    stay = steps.where("edit <> 'I'").join(ordered.drop("conv_id"), "position").select(
        "conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), "text")
    fresh = steps.where("edit = 'I'").select("conv_id", "step", "edit", F.lit(None).cast("long").alias("turn"),
                                             F.col("new_role").alias("role"), F.lit("").alias("text"))
    of_fault = lambda fault: F.count_if(F.col("fault") == fault).alias(fault)
    facts = marked.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).alias("gaps"),
        *map(of_fault, ("blank", "duplicate", "truncated")))
    return Repaired(facts.join(audited.select("conv_id", "illegal", "cost", "audit"), "conv_id"), stay.unionByName(fresh))
