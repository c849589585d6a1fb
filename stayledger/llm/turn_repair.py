"""Repairs the turn structure of conversations with the cheapest edits.

A whole conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns that break this order are kept, given another role or
deleted, and missing ones are inserted. Spark orders the turns and finds their faults;
a search then sees a few letters per turn, and the texts are joined to its edits.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from functools import cache
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from stayledger.session import stage, work_folder

RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: What the last turn so far was. A repaired conversation ends in NOTHING or ASSISTANT.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)

ROLES = {USER: "user", ASSISTANT: "assistant"}

#: Rows given back to Spark at once.
BATCH_ROWS = 20_000


def turn_after(last: int) -> int:
    return ASSISTANT if last == USER else USER


@cache
def choices(initial: str, fault: str | None, last: int) -> tuple[tuple[str, int, int], ...]:
    """Edits of a turn as (letter, cost, what the last turn is then), in the order of their letters."""
    found = [("D", DELETE, last)]
    if fault not in (BLANK, DUPLICATE):
        extra = CUT_OFF if fault == TRUNCATED else 0
        wanted = turn_after(last)
        if initial == "s" and last == NOTHING:
            found.append(("K", extra, SYSTEM))
        if initial == ROLES[wanted][0]:
            found.append(("K", extra, wanted))
        else:
            found.append(("R", RELABEL + extra, wanted))
    return tuple(found)


def suffix_bounds(turns: list[tuple[str, str | None]]) -> list[list[int]]:
    """The least cost of the turns from each one on, by what came before, if a conversation could end anywhere."""
    bounds = [[0] * 4]
    for initial, fault in reversed(turns):
        after = bounds[-1]
        plain = [min(cost + after[then] for _, cost, then in choices(initial, fault, last)) for last in range(4)]
        bounds.append([min(plain[last], INSERT + plain[turn_after(last)]) for last in range(4)])
    bounds.reverse()
    return bounds


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of `turns`, given as (initial of the role, fault).

    Among equally cheap ones, the alphabetically first. Depth first, letters in
    order: a prefix goes no further if its cost and the bound of the rest exceed the
    best repair known, or if an earlier prefix came to the same turn in the same
    state as cheaply. The bounds only ignore how a conversation must end, so a turn
    is looked at a bounded number of times, however long the conversation is.
    """
    bounds, count = suffix_bounds(turns), len(turns)
    least: dict[tuple[int, int], int] = {}
    # A repair that follows the bounds costs this much at most: it lacks a pair of turns at the end.
    best = (bounds[0][NOTHING] + 2 * INSERT, "S")
    path: list[str] = []
    stack = [(0, NOTHING, 0, 0, "")]
    while stack:
        at, last, cost, depth, letter = stack.pop()
        path[depth:] = letter
        if cost + bounds[at][last] > best[0] or cost >= least.get((at, last), cost + 1):
            continue
        least[at, last] = cost
        if at == count and last in (NOTHING, ASSISTANT):
            best = min(best, (cost, "".join(path)))
            continue
        following = [(at + 1, then, cost + own, letter) for letter, own, then in choices(*turns[at], last)] if at < count else []
        following.insert(1, (at, turn_after(last), cost + INSERT, "I"))
        stack.extend((place, then, total, len(path), letter) for place, then, total, letter in reversed(following))
    return best


def edit_rows(conversation: object, turns: list[tuple[str, str | None]]) -> Iterator[tuple]:
    """Every edit of a conversation: its id, step, letter, the turn it applies to, and a new role."""
    _, letters = cheapest_edits(turns)
    place, last = 0, NOTHING
    for step, letter in enumerate(letters):
        place += letter != "I"
        if letter == "K":
            last = SYSTEM if last == NOTHING and turns[place - 1][0] == "s" else turn_after(last)
        elif letter != "D":
            last = turn_after(last)
        yield conversation, step, letter, None if letter == "I" else place, ROLES[last] if letter in "IR" else None


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, BATCH_ROWS):
        yield pa.RecordBatch.from_arrays(
            [pa.array(values, field.type) for values, field in zip(zip(*some, strict=True), schema, strict=True)], schema=schema
        )


def find_faults(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """`key`, `turn`, `role` and `text` of every turn, with its `place` (from 1) and `fault`.

    Turns are ordered by `turn`, nulls first, then by role and text; a null role or
    text is empty. The first fault counts: blank, a duplicate of an earlier turn's role
    and text, or truncated, which is not to end in `.`, `!` or `?`. `illegal` is true if
    the turn may not follow the one before it. Other columns are ignored.
    """
    order = Window.partitionBy(key).orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    in_place = Window.partitionBy(key).orderBy("place")
    equal_ones = Window.partitionBy(key, "role", "text").orderBy("place")
    initial = F.substring("role", 1, 1)
    fault = (
        F.when(~F.col("text").rlike(r"[^ \t-\r]"), BLANK)
        .when(F.row_number().over(equal_ones) > 1, DUPLICATE)
        .when(~F.col("text").rlike(r"[.!?][ \t-\r]*\z"), TRUNCATED)
    )
    return (
        turns.select(key, "turn", *(F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text")))
        .withColumn("place", F.row_number().over(order).cast("long"))
        .withColumn("illegal", ~F.concat(F.lag(initial).over(in_place), initial).isin("su", "ua", "au"))
        .withColumn("fault", fault)
    )


def repair_turns(faulty: DataFrame, key: str = "conv_id") -> DataFrame:
    """The edits that repair the conversations of `find_faults`, one row each, in the order of `step`.

    `edit` is D (delete), I (insert), K (keep) or R (new role); `cost` is what it and a
    truncated turn that stays add to the whole. `role` and `text` are those after the
    edit, so the rows other than D are the repaired conversations. An inserted turn
    has an empty text and a null `turn`.
    """
    kind = to_arrow_type(faulty.schema[key].dataType)
    schema = pa.schema({key: kind, "step": pa.int64(), "edit": pa.string(), "place": pa.int64(), "new_role": pa.string()})

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(rows_of(batches), key=itemgetter(0))
        edits = (edit_rows(name, [(initial, fault) for *_, initial, fault in rows]) for name, rows in conversations)
        return in_batches(itertools.chain.from_iterable(edits), schema)

    letters = faulty.select(key, "place", F.substring("role", 1, 1).alias("initial"), "fault")
    edits = letters.repartition(key).sortWithinPartitions(key, "place").mapInArrow(plan, from_arrow_schema(schema))
    old = faulty.select(F.col(key).alias("old_key"), F.col("place").alias("old_place"), "turn", "role", "text", "fault")
    same_turn = F.col(key).eqNullSafe(F.col("old_key")) & (F.col("place") == F.col("old_place"))
    own_cost = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "I", INSERT).when(F.col("edit") == "R", RELABEL).otherwise(0)
    cut_off = F.when((F.col("edit") != "D") & (F.col("fault") == TRUNCATED), CUT_OFF).otherwise(0)
    return edits.join(old, same_turn, "left").select(
        key,
        "step",
        "edit",
        (own_cost + cut_off).cast("long").alias("cost"),
        "turn",
        F.coalesce("new_role", "role").alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )


def digest_repairs(repaired: DataFrame, key: str = "conv_id") -> DataFrame:
    """Per conversation the cost and letters (`audit`) of its edits, and the SHA-256 of its repaired `role:text` lines.

    Texts are read one after the other, so a long conversation takes no more memory than its letters.
    """
    kind = to_arrow_type(repaired.schema[key].dataType)
    schema = pa.schema({key: kind, "cost": pa.int64(), "audit": pa.string(), "repaired_sha256": pa.string()})

    def digest(name: object, edits: Iterator[tuple]) -> tuple:
        total, letters, lines, between = 0, [], hashlib.sha256(), ""
        for _, letter, cost, role, text in edits:
            total += cost
            letters.append(letter)
            if letter != "D":
                lines.update(f"{between}{role}:{text}".encode())
                between = "\n"
        return name, total, "".join(letters), lines.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(rows_of(batches), key=itemgetter(0))
        return in_batches(itertools.starmap(digest, conversations), schema)

    in_order = repaired.repartition(key).sortWithinPartitions(key, "step").select(key, "edit", "cost", "role", "text")
    return in_order.mapInArrow(run, from_arrow_schema(schema))


def report_repairs(turns: DataFrame, key: str = "conv_id") -> DataFrame:
    """One row per conversation: missing turn numbers (`gaps`), its faults and illegal successions, and how it is repaired.

    Faults are counted before, `cost`, `audit` and `repaired_sha256` describe the
    cheapest repair. Repeated rows are duplicates of each other, null ids form one
    conversation, and an empty table gives an empty result.
    """
    faulty = stage(find_faults(turns, key), f"{work_folder(turns.sparkSession, 'turns')}/faulty")
    numbers = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faulty.groupBy(F.col(key).alias("counted")).agg(
        F.coalesce(numbers, F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault").eqNullSafe(fault)).alias(fault) for fault in (BLANK, DUPLICATE, TRUNCATED)),
        F.count_if("illegal").alias("illegal"),
    )
    repairs = digest_repairs(repair_turns(faulty, key), key)
    joined = repairs.join(counts, F.col(key).eqNullSafe(F.col("counted")))
    return joined.select(key, "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256")
