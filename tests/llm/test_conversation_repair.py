"""Conversation repair against an enumeration of all edits. All turns here are made up for the test."""

import hashlib
import itertools
import random
import re

from jobsift.llm.conversation_repair import Trail, repair_report, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, fault string, place string"
COST = {"K": 0, "R": 1, "D": 2, "I": 5}
SOUND = re.compile("(s?(ua)+)?")


def faults_of(turns):
    seen, faults = set(), []
    for _, role, text in turns:
        stripped = text.strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not stripped else "duplicate" if (role, text) in seen else ""
        faults.append(fault or ("truncated" if stripped[-1] not in ".!?" else ""))
        seen.add((role, text))
    return faults


def cheapest(turns):
    """Least (cost, audit, repaired lines) over all edits with at most three inserted turns."""
    choices = []
    for (_, role, text), fault in zip(turns, faults_of(turns)):
        extra = 5 if fault == "truncated" else 0
        options = [(2, "D", None)]
        if fault not in ("blank", "duplicate"):
            options += [(extra, "K", (role, text))] + [(1 + extra, "R", (r, text)) for r in ("user", "assistant")]
        choices.append(options)
    inserts = [(5, "I", (role, "")) for role in ("user", "assistant")]
    best = None
    for edits in itertools.product(*choices):
        for count in range(4):
            for places in itertools.combinations_with_replacement(range(len(turns) + 1), count):
                for added in itertools.product(inserts, repeat=count):
                    line = [[] for _ in range(len(turns) + 1)]
                    for at, insert in zip(places, added):
                        line[at].append(insert)
                    steps = [s for at in range(len(turns)) for s in [*line[at], edits[at]]] + line[-1]
                    kept = [new for _, _, new in steps if new]
                    if SOUND.fullmatch("".join(role[:1] for role, _ in kept)):
                        found = (sum(c for c, _, _ in steps), "".join(e for _, e, _ in steps), [f"{r}:{t}" for r, t in kept])
                        best = min(best or found, found)
    return best


def expected(turns):
    numbers = [turn for turn, _, _ in turns if turn is not None]
    faults = faults_of(turns)
    initials = "".join(role[:1] or "-" for _, role, _ in turns)
    cost, audit, lines = cheapest(turns)
    return (
        max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0,
        *[faults.count(fault) for fault in ("blank", "duplicate", "truncated")],
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(lines).encode()).hexdigest(),
    )


def test_report_equals_the_cheapest_of_all_edits(spark):
    draw = random.Random(5)
    conversations = {}
    for conv_id in range(70):
        turns, number = [], draw.choice([None, 0, -4])
        for _ in range(draw.randint(1, 4)):
            role = draw.choice(["system", "user", "user", "assistant", "assistant", "tool"])
            turns.append((number, role, draw.choice(["Good.", "Well!", "broken off", " \n", "Yes? \t", "Fin "])))
            number = draw.randint(0, 1) if number is None else number + draw.randint(1, 3)
        conversations[conv_id] = turns
    rows = [(conv_id, *turn, "x", "y") for conv_id, turns in conversations.items() for turn in turns]
    draw.shuffle(rows)
    found = {row[0]: tuple(row)[1:] for row in repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    assert found == {conv_id: expected(turns) for conv_id, turns in conversations.items()}


def test_a_long_conversation_is_read_in_parts(spark):
    turns = [(7, 3 * k, ("user", "assistant")[k % 2], f"Turn {k}.", None, None) for k in range(30_001)]
    row = repair_report(spark.createDataFrame(turns, SCHEMA)).first()
    assert (row.gaps, row.illegal, row.cost) == (60_000, 0, 2)
    assert row.audit.count("D") == 1 and len(row.audit) == 30_001


def test_odd_rows(spark):
    rows = [
        (None, None, None, None, None, None),
        (None, 1, "user", "Same.", None, None),
        (None, 1, "user", "Same.", None, None),
        (None, 2, None, "No role.", None, None),
        (2**60 + 1, 2**62, "", "Yes.", None, None),
    ]
    found = {row.conv_id: row for row in repair_report(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(found) == {None, 2**60 + 1}
    assert (found[None].blank, found[None].duplicate, found[None].cost) == (1, 1, 2 + 2 + 1)
    assert found[2**60 + 1].audit == "D"
    turns = repaired_turns(spark.createDataFrame(rows, SCHEMA)).where("conv_id is null").collect()
    assert [turn.new_role for turn in turns if turn.new_role] == ["user", "assistant"]
    assert repair_report(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trail_gives_back_what_it_moved_to_the_scratch_file(monkeypatch):
    monkeypatch.setattr(Trail, "BLOCK", 4)
    trail = Trail()
    for value in range(30):
        trail.push(value)
    assert [trail.pop() for _ in range(25)] == list(range(29, 4, -1))
    trail.push(99)
    assert [trail.pop() for _ in range(6)] == [99, 4, 3, 2, 1, 0]
