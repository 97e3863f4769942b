"""Cheapest repairs of conversations against a search over all edits, on made-up turns."""

import hashlib
import heapq
import random
import re

from memtier.llm.conversations import cheapest_edits, plan_repairs, repaired_turns

SCHEMA = "conv_id long, turn long, role string, text string, audit string, part int"
SPACE = " \t\n\x0b\x0c\r"


def legal(roles, whole=False):
    return roles == "" or re.fullmatch("s?(ua)+" if whole else "s?(ua)*u?", roles)


def search(turns):
    """(faults, cost, edits, repaired turns), trying edits in order of cost and then of their letters."""
    seen, faults = set(), ""
    for role, text in turns:
        stripped = text.strip(SPACE)
        faults += "b" if not stripped else "d" if (role, text) in seen else "-" if stripped[-1] in ".!?" else "t"
        seen.add((role, text))
    queue, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, roles, out = heapq.heappop(queue)
        if i == len(turns) and legal(roles, whole=True):
            return faults, cost, edits, list(out)
        if (i, roles[-1:], len(roles) == 1) in done:
            continue
        done.add((i, roles[-1:], len(roles) == 1))
        options = [(5, "I", 0, name, "") for name in ("user", "assistant")]
        if i < len(turns):
            role, text = turns[i]
            queue_cost = cost + 2
            heapq.heappush(queue, (queue_cost, edits + "D", i + 1, roles, out))
            if faults[i] in "t-":
                more = 5 * (faults[i] == "t")
                options += [(more, "K", 1, role, text)] + [(1 + more, "R", 1, n, text) for n in ("user", "assistant")]
        for price, letter, used, role, text in options:
            if legal(roles + (role[:1] or " ")):
                heapq.heappush(queue, (cost + price, edits + letter, i + used, roles + role[0], (*out, (role, text))))


def conversations():
    chance = random.Random(5)
    texts = ["Yes.", "No!", "cut off", "", " \t", "Why? ", "end.\n", None, "é.", " "]
    for conv_id in range(150):
        turns = [
            (chance.choice([None, *range(9)]), chance.choice(["user", "assistant"] * 3 + ["system", "tool", None, ""]), chance.choice(texts))
            for _ in range(chance.randint(1, 9))
        ]
        yield conv_id, turns
    yield None, [(0, "user", "Hello."), (1, "assistant", "word " * 40_000 + ".")]
    yield 999, [(i, "user", "Again.") for i in range(500)]


def in_order(turns):
    read = [(turn, role if role is not None else " ", text if text is not None else " ") for turn, role, text in turns]
    return sorted(read, key=lambda t: (t[0] is not None, t[0] or 0, t[1], hashlib.sha256(t[2].encode()).digest()))


def test_repairs_are_the_cheapest(spark):
    made = dict(conversations())
    rows = [(conv_id, *turn, "x", 7) for conv_id, turns in made.items() for turn in turns]
    table = spark.createDataFrame(rows, SCHEMA)
    plans = plan_repairs(table)
    found = {row.conv_id: row for row in plans.collect()}
    repaired = {}
    for row in repaired_turns(table, plans).collect():
        place = repaired.setdefault(row.conv_id, [])
        assert row.place == len(place)
        place.append((row.role, row.text))
    assert found.keys() == made.keys()
    for conv_id, turns in made.items():
        ordered = in_order(turns)
        faults, cost, edits, out = search([turn[1:] for turn in ordered])
        report = found[conv_id]
        assert (report.cost, report.audit, repaired.get(conv_id, [])) == (cost, edits, out), ordered
        assert (report.blank, report.duplicate, report.truncated) == tuple(faults.count(f) for f in "bdt")
        numbers = {turn[0] for turn in ordered} - {None}
        assert report.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        initials = [turn[1][:1] or " " for turn in ordered]
        assert report.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    empty = table.where("false")
    assert plan_repairs(empty).count() == 0
    assert repaired_turns(empty, plan_repairs(empty)).count() == 0


def test_long_runs_cost_what_their_turns_cost():
    runs = [("s-", 1), ("u-", 40), ("a-", 37), ("ub", 5)]
    single = [(symbol, 1) for symbol, length in runs for _ in range(length)]
    assert cheapest_edits(runs) == cheapest_edits(single)
    assert cheapest_edits([]) == (0, "")
