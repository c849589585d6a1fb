"""Conversation repair against a plain search. All chats are made up for the tests."""

import hashlib
import heapq
import itertools
import random
import re
import time

from stayledger.llm import turn_repair
from stayledger.llm.turn_repair import BLANK, DUPLICATE, TRUNCATED


def plain_repair(turns):
    """The cheapest edits, cheapest prefixes first, with the roles they give."""
    heap = [(0, "", 0, "")]
    while True:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        if not re.fullmatch("s?(ua)*u?", roles):
            continue
        for role in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", at, roles + role))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(heap, (cost + 2, audit + "D", at + 1, roles))
            if fault not in (BLANK, DUPLICATE):
                extra = 5 if fault == TRUNCATED else 0
                heapq.heappush(heap, (cost + extra, audit + "K", at + 1, roles + (initial or "?")))
                for role in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", at + 1, roles + role))


def test_edits_are_the_cheapest_and_alphabetically_first():
    for count in range(3):
        for turns in itertools.product(itertools.product("sua", [None, BLANK, TRUNCATED]), repeat=count):
            assert turn_repair.cheapest_edits(list(turns)) == plain_repair(turns)
    rng = random.Random(3)
    for _ in range(60):
        turns = [(rng.choice(["s", "u", "a", "t", ""]), rng.choice([None, None, None, BLANK, DUPLICATE, TRUNCATED])) for _ in range(rng.randint(4, 6))]
        assert turn_repair.cheapest_edits(turns) == plain_repair(turns)


def test_time_grows_with_the_number_of_turns():
    rng = random.Random(4)
    seconds = []
    for count in (4_000, 40_000):
        turns = [(rng.choice("suuaa"), rng.choice([None, None, None, BLANK, TRUNCATED])) for _ in range(count)]
        start = time.process_time()
        turn_repair.cheapest_edits(turns)
        seconds.append(time.process_time() - start)
    assert seconds[1] < 40 * seconds[0]


def test_repaired_conversations(spark):
    rows = [
        (1, 2, "assistant", "Hello."),
        (1, 1, "user", "Hi!"),
        (1, 5, "user", "And then"),
        (2, None, None, None),
        (2, 1, "user", "Same."),
        (2, 1, "user", "Same."),
        (3, 1, "assistant", " \t"),
        (None, 1, "system", "Be kind."),
        (None, 2, "user", "Hm? \n"),
    ]
    table = spark.createDataFrame([(*row, "x") for row in rows], "conv_id long, turn long, role string, text string, place string")
    got = {row.conv_id: row for row in turn_repair.report_repairs(table).collect()}
    assert {name: tuple(row)[1:8] for name, row in got.items()} == {
        1: (2, 0, 0, 1, 0, 2, "KKD"),
        2: (0, 1, 1, 0, 2, 6, "DDD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "RR"),
    }
    assert got[1].repaired_sha256 == hashlib.sha256(b"user:Hi!\nassistant:Hello.").hexdigest()
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert turn_repair.report_repairs(table.limit(0)).count() == 0


def test_inserted_turns_are_empty(spark):
    rows = [(1, k, role, f"{k}.") for k, role in enumerate(["user", "assistant", "assistant", "user", "assistant"])]
    table = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    edits = turn_repair.repair_turns(turn_repair.find_faults(table)).orderBy("step").collect()
    assert "".join(row.edit for row in edits) == plain_repair([(row[2][0], None) for row in rows])[1]
    lone = turn_repair.repair_turns(turn_repair.find_faults(table.where("turn > 3"))).collect()
    assert [(row.edit, row.role, row.text, row.turn) for row in lone] == [("D", "assistant", "4.", 4)]
