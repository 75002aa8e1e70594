"""Repairing the structure of conversations with the fewest, cheapest edits.

A well-formed conversation is empty or an optional system turn followed by
user and assistant turns that alternate and end with the assistant.  Turns can
be kept, given another role, deleted or inserted.  The cheapest edits are found
by depth-first branch and bound; of equally cheap ones, those whose initials
come first in ASCII order win.

Only each turn's role initial and fault reach the search, never its text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.common import SPACE, stored

ROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
FAULTS = ["blank", "duplicate", "truncated"]
ROLES = {"u": "user", "a": "assistant"}
# What may follow: nothing yet, a system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = [{"s": SYSTEM, "u": USER}, {"u": USER}, {"a": ASSISTANT}, {"u": USER}]
# The turn that can be made up or given a new role in each state.
NEXT_ROLE = ["u", "u", "a", "u"]
COMPLETE = (START, ASSISTANT)
NEVER = float("inf")


def _edits(turn: tuple[str, str | None] | None, state: int) -> list[tuple[str, int, int]]:
    """``(initial, cost, next state)`` of every edit; ``turn`` is None behind the last one."""
    made = FOLLOWS[state][NEXT_ROLE[state]]
    edits = [("I", INSERT_COST, made)]
    if turn:
        initial, fault = turn
        edits.append(("D", DELETE_COST, state))
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault == "truncated" else 0
            edits.append(("R", ROLE_COST + extra, made))
            if initial in FOLLOWS[state]:
                edits.append(("K", extra, FOLLOWS[state][initial]))
    return edits


def _bounds(turns: list[tuple[str, str | None]]) -> list[list[float]]:
    """For every turn and state, a cost below which no edits can finish the conversation."""
    after = [0 if state in COMPLETE else NEVER for state in range(4)]
    bounds = []
    for turn in [None, *reversed(turns)]:
        least = [min((cost + after[to] for edit, cost, to in _edits(turn, state) if edit != "I"), default=after[state])
                 for state in range(4)]
        # Two inserted turns lead back to the same state, so two passes cover all that pay.
        for _ in range(2):
            least = [min(least[state], INSERT_COST + least[FOLLOWS[state][NEXT_ROLE[state]]]) for state in range(4)]
        bounds.append(least)
        after = least
    return bounds[::-1]


def cheapest_edits(turns: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits for ``(role initial, fault)`` turns.

    K keeps a turn, R gives it the role that fits, D deletes it and I inserts
    one.  An explicit stack holds the open branches.  A branch is dropped if its
    cost and the bound for the rest exceed the best solution so far, or if its
    turn and state were reached as cheaply before: branches open in order of
    bound and initial, so the earlier one also has the smaller initials.
    """
    bounds = _bounds(turns)
    best_cost, best = NEVER, ""
    reached: dict[tuple[int, int], int] = {}
    path: list[str] = []
    branches = [(0, START, 0, 0, "")]
    while branches:
        at, state, cost, depth, edit = branches.pop()
        if cost + bounds[at][state] >= best_cost or reached.get((at, state), NEVER) <= cost:
            continue
        reached[at, state] = cost
        del path[max(depth - 1, 0):]
        path += edit
        if at == len(turns) and state in COMPLETE:
            best_cost, best = cost, "".join(path)
            continue
        open_edits = []
        for initial, price, to in _edits(turns[at] if at < len(turns) else None, state):
            then = at + (initial != "I")
            open_edits.append((cost + price + bounds[then][to], initial, (then, to, cost + price, depth + 1, initial)))
        branches += [branch for _, _, branch in sorted(open_edits, reverse=True)]
    return int(best_cost), best


def _solutions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        found = []
        for initials, faults in zip(batch["initials"], batch["faults"]):
            cost, audit = cheapest_edits(list(zip(initials, faults)))
            turns, source, state = [], 0, START
            for edit in audit:
                source += edit != "I"
                if edit == "D":
                    continue
                role = initials[source - 1] if edit == "K" else NEXT_ROLE[state]
                state = FOLLOWS[state][role]
                turns.append({"source": None if edit == "I" else source, "new_role": None if edit == "K" else ROLES[role]})
            found.append((cost, audit, turns))
        yield pd.concat([batch.drop(columns=["initials", "faults"]),
                         pd.DataFrame(found, columns=["cost", "audit", "turns"], index=batch.index)], axis=1)


def placed_turns(turns: DataFrame) -> DataFrame:
    """The turns with their ``place`` in the conversation (from 1) and first ``fault``.

    Turns are ordered by ``turn``, nulls first; of equal ones by role and text.
    Null roles and texts count as a blank.  A turn without visible text is blank,
    one whose role and text came before is a duplicate, and one that does not end
    with a full stop, exclamation or question mark is truncated.
    """
    rows = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = rows.withColumn("place", F.row_number().over(conversation))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    return rows.withColumn("copy", copy).select(
        "conv_id", "turn", "role", "text", "place",
        F.when(~F.col("text").rlike(f"[^{SPACE}]"), "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("text").rlike(f"[.!?][{SPACE}]*\\z"), "truncated").alias("fault"))


def plan_repairs(placed: DataFrame) -> DataFrame:
    """Faults and the cheapest edits of every conversation of :func:`placed_turns`.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` the neighbours whose roles may not follow each other, ``cost`` and
    ``audit`` are those of :func:`cheapest_edits`.  ``turns`` lists the repaired
    conversation: the ``source`` place of each turn (null if inserted) and its
    ``new_role`` (null if kept).
    """
    before = Window.partitionBy("conv_id").orderBy("place")
    initial = F.substring("role", 1, 1)
    steps = placed.select("conv_id", "turn", "place", "fault", initial.alias("initial"),
                          F.concat(F.lag(initial).over(before), initial).alias("pair"),
                          F.lag("turn").over(before).alias("turn_before"))
    plans = steps.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if(
            F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.coalesce(F.col("fault") == fault, F.lit(False))).alias(fault) for fault in FAULTS],
        F.count_if(~F.col("pair").isin("su", "ua", "au")).alias("illegal"),
        F.sort_array(F.collect_list(F.struct("place", "initial", "fault"))).alias("all"))
    plans = plans.select("conv_id", "gaps", *FAULTS, "illegal", F.col("all.initial").alias("initials"),
                         F.col("all.fault").alias("faults"))
    kept = ", ".join(f"`{c}` {plans.schema[c].dataType.simpleString()}" for c in plans.columns[:-2])
    return plans.mapInPandas(
        _solutions, f"{kept}, cost long, audit string, turns array<struct<source: int, new_role: string>>")


def repaired_turns(placed: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, place, role, text)`` of the repaired conversations; inserted turns have an empty text."""
    wanted = plans.select(F.col("conv_id").alias("_of"), F.posexplode("turns").alias("at", "edit"))
    return (wanted.join(placed, F.col("_of").eqNullSafe(F.col("conv_id")) & (F.col("edit.source") == F.col("place")), "left")
            .select(F.col("_of").alias("conv_id"), F.col("at").alias("place"),
                    F.coalesce("edit.new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))


def conversation_digests(turns: DataFrame, tasks: int | None = None) -> DataFrame:
    """``(conv_id, sha256)`` of each conversation's ``role:text`` lines in order of ``place``.

    Turns stream past in sorted order, so a task never holds a conversation.
    """
    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, digest = None, None
        for batch in batches:
            done = []
            for conv, is_first, role, text in zip(batch["conv_id"], batch["place"] == 0, batch["role"], batch["text"]):
                if is_first:
                    if digest:
                        done.append((key, digest.hexdigest()))
                    key, digest = conv, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode("utf-8", "replace"))
            yield pd.DataFrame(done, columns=["conv_id", "sha256"])
        if digest:
            yield pd.DataFrame([(key, digest.hexdigest())], columns=["conv_id", "sha256"])

    dealt = turns.repartition(tasks, "conv_id") if tasks else turns.repartition("conv_id")
    return dealt.sortWithinPartitions("conv_id", "place").mapInPandas(
        digests, f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, sha256 string")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(report, repaired turns)`` for turns with ``conv_id``, ``turn``, ``role`` and ``text``.

    The report holds one row a conversation with its fault counts, cost and
    audit.  Other columns are ignored, rows without a ``conv_id`` form one
    conversation, and an empty table gives two empty ones.
    """
    placed = stored(placed_turns(turns), "placed-turns")
    plans = stored(plan_repairs(placed), "repair-plans")
    return plans.drop("turns"), repaired_turns(placed, plans)
