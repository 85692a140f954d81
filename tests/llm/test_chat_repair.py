"""Conversation repair against a search through all edits. All turns are made up."""

import heapq
import random
import re

from goalline.llm import chat_repair

SOUND = re.compile(r"(s?(ua)+)?$")


def cheapest(turns):
    """Cost, edits and roles of the first sound conversation found, cheapest first."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, i, roles = heapq.heappop(waiting)
        if i == len(turns) and SOUND.match(roles):
            return cost, edits, roles
        for new in "ua" if len(roles) < len(turns) + 3 else "":
            heapq.heappush(waiting, (cost + 3, edits + "I", i, roles + new))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(waiting, (cost + 4, edits + "D", i + 1, roles))
            if fault not in ("blank", "duplicate"):
                price = cost + 3 * (fault == "truncated")
                heapq.heappush(waiting, (price, edits + "K", i + 1, roles + role))
                for new in "ua":
                    heapq.heappush(waiting, (price + 3, edits + "R", i + 1, roles + new))


def test_repair_equals_search():
    choose = random.Random(1)
    for _ in range(300):
        turns = [(choose.choice("suuaax"), choose.choice(["", "", "", "truncated", "blank", "duplicate"]))
                 for _ in range(choose.randint(0, 4))]
        cost, edits, steps = chat_repair.repair(turns)
        roles = "".join((role or turns[i][0])[0] for i, role in steps)
        assert (cost, edits, roles) == cheapest(turns), turns


def test_reports(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes."), (1, 4, "user", "Yes.\n"), (1, 4, "user", "Yes.\n"),
            (2, None, None, None), (2, None, "user", " "), (3, 1, "assistant", "No"), (3, None, "system", "Be brief!"),
            (4, 7, "user", "word " * 50_000)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, id string")
    got = {r.conv_id: r.asDict(recursive=True) for r in chat_repair.repair_conversations(table).collect()}
    numbers = {i: tuple(r[n] for n in chat_repair.NUMBERS) + (r["audit"],) for i, r in got.items()}
    assert numbers == {1: (2, 0, 1, 0, 1, 7, "KKKDI"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 1, 1, 6, "KIK"),
                       4: (0, 0, 0, 1, 0, 4, "D")}
    assert got[1]["turns"] == [{"role": "user", "text": "Hi."}, {"role": "assistant", "text": "Yes."},
                               {"role": "user", "text": "Yes.\n"}, {"role": "assistant", "text": ""}]
    assert got[3]["turns"][1] == {"role": "user", "text": ""} and got[2]["turns"] == []
    assert chat_repair.repair_conversations(table.limit(0)).count() == 0


def test_long_conversation():
    turns = [("u", ""), ("a", "")] * 4000
    assert chat_repair.repair(turns)[:2] == (0, "K" * 8000)
