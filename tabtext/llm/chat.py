"""Repairing and rendering chats whose roles don't take turns.

An automaton says which role may follow which. For each conversation the cheapest series of merges,
relabels and empty turns that it accepts is found by dynamic programming, and then rendered.

Long conversations are handled in parts. A part's cheapest costs from any state to any other are a
small table; the tables of all parts in order decide the states between parts, and each part is
then repaired by itself.
"""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tabtext.llm.rows import read, stored

#: State 0 is the start; the others are the role of the last turn.
ROLES = ("start", "system", "user", "assistant")
FOLLOWS = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, INSERT, RELABEL, NAME_UNKNOWN = 1, 2, 3, 1
ALIASES = {"human": "user", "bot": "assistant", "gpt": "assistant", "model": "assistant"}
#: What starts and ends a turn. A text that holds such a mark gets a blank into it, so that it can't open a turn.
MARK = re.compile(r"<\|(?=(?:system|user|assistant|end)\|>)")
PART_TURNS = 1000
NEVER = 10 ** 9


def turn_actions(role: int) -> dict[tuple[int, int], tuple[int, str, int]]:
    """For a turn of a role (0: unknown), by states before and after: the cost, the action and the role
    of an inserted turn. Of equal costs the action named first is taken: keep, merge, relabel, insert."""
    found: dict[tuple[int, int], tuple[int, str, int]] = {}

    def offer(before: int, after: int, cost: int, action: str, inserted: int = 0) -> None:
        if cost < found.get((before, after), (NEVER,))[0]:
            found[before, after] = cost, action, inserted

    other = RELABEL if role else NAME_UNKNOWN
    for before, following in FOLLOWS.items():
        if role in following:
            offer(before, role, 0, "keep")
        if before:
            offer(before, before, MERGE + (other if role != before else 0), "merge")
        for after in following:
            offer(before, after, other, "relabel")
            if role in FOLLOWS[after]:
                offer(before, role, INSERT, "insert", after)
    return found


ACTIONS = [turn_actions(role) for role in range(len(ROLES))]
COSTS = np.array([[[a.get((i, j), (NEVER,))[0] for j in range(4)] for i in range(4)] for a in ACTIONS])


def number(role: str | None) -> int:
    name = (role or "").strip().lower()
    name = ALIASES.get(name, name)
    return ROLES.index(name) if name in ROLES[1:] else 0


def part_costs(roles: list[str | None]) -> np.ndarray:
    """The least cost of a series of turns between each two states."""
    total = np.where(np.eye(4, dtype=bool), 0, NEVER)
    for role in roles:
        total = np.minimum((total[:, :, None] + COSTS[number(role)][None]).min(axis=1), NEVER)
    return total


def best_states(tables: list[np.ndarray], first: int = 0, last: int | None = None) -> list[int]:
    """The states before, between and after a series of steps with given costs, of least total cost."""
    cost, back = np.where(np.arange(4) == first, 0, NEVER), []
    for table in tables:
        every = cost[:, None] + table
        back.append(every.argmin(axis=0))
        cost = np.minimum(every.min(axis=0), NEVER)
    states = [int(cost.argmin()) if last is None else last]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def repaired(roles: list[str | None], texts: list[str | None], first: int, last: int, ends: bool) -> tuple:
    """(cost, actions, rendered text) of a part between two states. A turn is closed where the next one
    opens, so that the parts of a conversation can be joined as they are."""
    numbers = [number(role) for role in roles]
    states, out, actions, cost, at = best_states([COSTS[n] for n in numbers], first, last), [], [], 0, first

    def opened(role: int, before: int) -> str:
        return ("<|end|>\n" if before else "") + f"<|{ROLES[role]}|>\n"

    for n, text, before, after in zip(numbers, texts, states, states[1:]):
        price, action, inserted = ACTIONS[n][before, after]
        cost += price
        actions.append(action)
        if action == "merge":
            out.append("\n")
        elif action == "insert":
            out += [opened(inserted, before), opened(after, inserted)]
        else:
            out.append(opened(after, before))
        out.append(MARK.sub("< |", text or ""))
    return cost, actions, "".join(out) + ("<|end|>\n" if ends else "")


def in_parts(turns: DataFrame) -> DataFrame:
    """(conv_id, part, turns): the ordered turns of each conversation, cut after every 1000 rows.

    Turns of longer conversations are sorted across all tasks. Equal rows are told apart by a running
    number, so that no conversation, turn number or text has to fit into one task.
    """
    order = ["turn", "role", "text"]
    gathered = F.array_sort(F.collect_list(F.struct(*order))).alias("turns")
    whole = lambda rows: rows.groupBy("conv_id").agg(gathered).select("conv_id", F.lit(0).cast("long").alias("part"), "turns")
    sizes = turns.groupBy("conv_id").count().where(F.col("count") > PART_TURNS)
    long = stored(sizes.select(F.col("conv_id").alias("long_id")), "long-conversations")
    if long.isEmpty():
        return whole(turns)
    is_long = turns["conv_id"].eqNullSafe(long["long_id"])
    keys = ["conv_id", *order, "copy"]
    rows = turns.join(long, is_long, "left_semi").withColumn("copy", F.monotonically_increasing_id())
    # The number of a row has its task in the upper bits and counts the task's rows, in order, in the lower 33.
    rows = stored(rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select(
        "conv_id", *order, F.monotonically_increasing_id().alias("place")), "long-turns")
    rows = rows.withColumn("task", F.shiftright("place", 33))
    before = Window.partitionBy("conv").orderBy("in_task").rowsBetween(Window.unboundedPreceding, -1)
    runs = rows.groupBy(F.col("conv_id").alias("conv"), F.col("task").alias("in_task")).agg(
        F.min("place").alias("first"), F.count("*").alias("size"))
    runs = runs.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    placed = rows.join(runs, rows["conv_id"].eqNullSafe(runs["conv"]) & (rows["task"] == runs["in_task"]))
    part = F.floor((F.col("place") - F.col("first") + F.col("offset")) / PART_TURNS).alias("part")
    return whole(turns.join(long, is_long, "left_anti")).unionByName(placed.groupBy("conv_id", part).agg(gathered))


def format_chats(turns: DataFrame) -> DataFrame:
    """Repair and render conversations given as rows of (conv_id, turn, role, text).

    One row for each conversation, or for every 1000 turns of a longer one: `conv_id`, `part`,
    `n_turns`, `cost`, `actions` (one for each turn) and `rendered`; the parts of a conversation, in
    order, make up its text. Turns are ordered by number, role and text, nulls first, and repeated rows
    are turns of their own, which merge. Unknown and null roles take the cheapest legal role. Null texts
    are empty. Null conversation ids are one conversation.
    """
    parts = in_parts(turns).select("conv_id", "part", F.col("turns.role").alias("roles"), F.col("turns.text").alias("texts"))

    @F.pandas_udf("array<long>")
    def costs(roles: pd.Series) -> pd.Series:
        return roles.map(lambda r: part_costs(list(r)).ravel())

    @F.pandas_udf("array<int>")
    def between(tables: pd.Series) -> pd.Series:
        return tables.map(lambda t: best_states([np.array(x).reshape(4, 4) for x in t]))

    @F.pandas_udf("cost long, actions array<string>, rendered string")
    def repair(roles: pd.Series, texts: pd.Series, first: pd.Series, last: pd.Series, ends: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([repaired(list(r), list(t), *x) for r, t, *x in zip(roles, texts, first, last, ends)],
                            columns=["cost", "actions", "rendered"])

    tables = parts.select("conv_id", "part", costs("roles").alias("costs"))
    whole = tables.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("part", "costs"))).alias("parts"))
    states = whole.select("conv_id", F.col("parts.part").alias("numbers"), between(F.col("parts.costs")).alias("states"))
    each = states.select("conv_id", "numbers", "states", F.posexplode("numbers").alias("i", "part")).select(
        F.col("conv_id").alias("conv"), F.col("part").alias("number"), F.get("states", F.col("i")).alias("first"),
        F.get("states", F.col("i") + 1).alias("last"), (F.col("i") == F.size("numbers") - 1).alias("ends"))
    joined = parts.join(each, parts["conv_id"].eqNullSafe(each["conv"]) & (parts["part"] == each["number"]))
    return joined.withColumn("done", repair("roles", "texts", "first", "last", "ends")).select(
        "conv_id", "part", F.size("roles").alias("n_turns"), "done.*")


def format_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render every conversation for training."""
    return format_chats(read(spark, folder, "conversations"))
