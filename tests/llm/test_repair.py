"""Conversation repair against a search over all edits."""

from __future__ import annotations

from heapq import heappop, heappush

from hypothesis import given
from hypothesis import strategies as st

from railcast.llm import repair
from tests.llm.rows import documents

AFTER = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Search over (turns read, last role), by cost and then by the edits' initials."""
    open_, done = [(0, "", 0, "")], set()
    while True:
        cost, edits, turn, last = heappop(open_)
        if (turn, last) in done:
            continue
        done.add((turn, last))
        if turn == len(kinds) and last in ("", "a"):
            return cost, edits
        for role in "ua":
            if role in AFTER[last]:
                heappush(open_, (cost + 5, edits + "I", turn, role))
        if turn < len(kinds):
            kind = kinds[turn]
            extra = 5 if kind.isupper() else 0
            heappush(open_, (cost + 2, edits + "D", turn + 1, last))
            if not kind.isdigit():
                for role, edit in ((kind.lower(), "K"), ("u", "R"), ("a", "R")):
                    if role in AFTER[last]:
                        heappush(open_, (cost + extra + (edit == "R"), edits + edit, turn + 1, role))


@given(st.text("suaxSUAX0123uauaua", min_size=1, max_size=24))
def test_parse_finds_the_cheapest_edits(kinds):
    assert repair.cheapest(repair.parse(kinds)) == cheapest_edits(kinds)


def test_any_split_of_a_span_gives_the_same_cell():
    kinds = "suXaau1uaS"
    whole = repair.parse(kinds)
    assert all(repair.join(repair.parse(kinds[:i]), repair.parse(kinds[i:])) == whole for i in range(1, len(kinds)))


def lines(repaired: repair.Repaired) -> dict[int, list[str]]:
    found: dict[int, list[str]] = {}
    for row in repaired.turns.orderBy("conv_id", "step").collect():
        found.setdefault(row.conv_id, []).append(f"{row.edit} {row.role}: {row.text}")
    return found


def test_repairs_made_up_conversations(spark):
    # Chat turns that are made up for the test, with the faults that are to be found.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 0, "user", "One."), (2, 2, "user", "Two."), (2, 3, "user", "Two."), (2, 4, None, "  "),
        (3, None, "user", "cut off"), (3, 5, "assistant", "Yes.\n"), (3, 5, "assistant", "Yes.\n"),
        (4, 7, "tool", None)]
    rows = [(*turn, "x", 0) for turn in turns]
    repaired = repair.repair(spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string, fault string, position int"))
    facts = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit)
             for r in repaired.conversations.collect()}
    assert facts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (1, 1, 1, 0, 3, 5, "KRDD"),
                     3: (0, 0, 1, 1, 1, *cheapest_edits("Ua2")), 4: (0, 1, 0, 0, 0, 2, "D")}
    assert lines(repaired)[1] == ["K system: Be brief.", "K user: Hello?", "K assistant: Hi."]
    assert lines(repaired)[2] == ["K user: One.", "R assistant: Two."]
    assert 4 not in lines(repaired)


def test_a_very_long_conversation_is_parsed_in_fragments(spark):
    turns = spark.range(20_000).selectExpr(
        "7L as conv_id", "id as turn", "if(id % 2 = 0 or id = 9999, 'user', 'assistant') as role", "concat(id, '.') as text")
    repaired = repair.repair(turns)
    facts = repaired.conversations.first()
    assert (facts.cost, facts.illegal) == (1, 2)
    assert facts.audit == "K" * 9999 + "R" + "K" * 10_000
    assert repaired.turns.where("role = if(step % 2 = 0, 'user', 'assistant') and turn = step").count() == 20_000


def test_no_conversations(spark):
    none = documents(spark, ["x"]).selectExpr("doc_id as conv_id", "doc_id as turn", "text as role", "text").where("false")
    repaired = repair.repair(none)
    assert repaired.conversations.count() == repaired.turns.count() == 0
