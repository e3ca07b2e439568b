"""Cheapest repairs that give a conversation its proper order of roles.

A proper conversation is empty, or an optional system message followed by pairs of
a user's and an assistant's message. Rows can be kept, given another role or
deleted, and empty messages inserted. Rows without text and repeated rows must go.

What rows cost depends only on their kind, so the work is done on strings of kinds.
``BlockTables`` holds, for every block of ``BLOCK`` kinds and every vector of costs
that can follow it, the vector before it. Vectors are normalised: their least cost
is kept apart, which leaves few of them. A conversation is worked through from its
end, one look-up a block. Then its blocks are expanded from the front, where edits
that cost the same are told apart by their letters.
"""

from __future__ import annotations

from functools import cache, lru_cache
from itertools import product

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 4
INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
# The state is the role that came last: none, system, user or assistant.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT_ROLE = "uuau"  # the only role that can be inserted or given after each state
# Kinds of rows: s, u, a and o (any other role), in capitals where the text is cut short; x must go; - is no row.
KINDS = "suaoSUAOx-"
BLANKS = " \t\n\x0b\x0c\r"


def choices(kind: str, state: int) -> list[tuple[str, int, int]]:
    """Edits of a row as (letter, cost, next state), in the order of their letters."""
    if kind == "-":
        return [("", 0, state)]
    found = [("D", DELETE, state)]
    if kind != "x":
        extra = TRUNCATED if kind.isupper() else 0
        if (state, kind.lower()) in FOLLOWS:
            found.append(("K", extra, FOLLOWS[state, kind.lower()]))
        found.append(("R", REROLE + extra, FOLLOWS[state, NEXT_ROLE[state]]))
    return found


def with_inserts(costs: list[int]) -> tuple[int, ...]:
    """Costs per state when messages may be inserted first."""
    for _ in range(4):
        costs = [min(c, INSERT + costs[FOLLOWS[s, NEXT_ROLE[s]]]) for s, c in enumerate(costs)]
    return tuple(costs)


def before_row(kind: str, costs: tuple[int, ...]) -> tuple[int, ...]:
    """Least costs from each state on, given those after the row."""
    return with_inserts([min(cost + costs[to] for _, cost, to in choices(kind, state)) for state in range(4)])


AT_END = with_inserts([0, 1000, 1000, 0])  # a conversation may end before it begins, or after an assistant


class BlockTables:
    """Transitions between normalised cost vectors for all blocks of kinds."""

    def __init__(self) -> None:
        self.vectors, self.number = [AT_END], {AT_END: 0}
        step: list[dict[str, tuple[int, int]]] = []
        for vector in self.vectors:  # grows while new vectors are found
            step.append({})
            for kind in KINDS:
                costs = before_row(kind, vector)
                least = min(costs)
                rest = tuple(c - least for c in costs)
                if rest not in self.number:
                    self.number[rest] = len(self.vectors)
                    self.vectors.append(rest)
                step[-1][kind] = self.number[rest], least
        self.table: list[dict[str, tuple[int, int]]] = [{} for _ in self.vectors]
        for after, table in enumerate(self.table):
            for block in map("".join, product(KINDS, repeat=BLOCK)):
                at, total = after, 0
                for kind in reversed(block):
                    at, cost = step[at][kind]
                    total += cost
                table[block] = at, total
        self.expand = lru_cache(200_000)(self._expand)

    def _expand(self, block: str, after: int, state: int) -> tuple[str, int]:
        """First cheapest edits of a block by their letters, and the state they lead to.

        Each edit is its letter and the initial of the role that the message then has.
        """
        costs = [self.vectors[after]]
        for kind in reversed(block):
            costs.append(before_row(kind, costs[-1]))
        edits = ""
        for kind, now, then in zip(block, costs[::-1], costs[-2::-1]):
            while True:
                inserted = FOLLOWS[state, NEXT_ROLE[state]]
                options = [(letter, to) for letter, cost, to in choices(kind, state) if cost + then[to] == now[state]]
                if kind != "-" and INSERT + now[inserted] == now[state]:
                    options.append(("I", inserted))
                letter, state = min(options)
                edits += letter and letter + ("-" if letter == "D" else "-sua"[state])
                if letter != "I":
                    break
        return edits, state

    def repair(self, kinds: str) -> tuple[str, int]:
        """Edits of a whole conversation, and their cost."""
        kinds += "-" * (-len(kinds) % BLOCK)
        blocks = [kinds[i:i + BLOCK] for i in range(0, len(kinds), BLOCK)]
        at, total, borders = 0, 0, []
        for block in reversed(blocks):
            borders.append(at)
            at, cost = self.table[at][block]
            total += cost
        total += self.vectors[at][START]
        edits, state = [], START
        for block, after in zip(blocks, reversed(borders)):
            found, state = self.expand(block, after, state)
            edits.append(found)
        return "".join(edits) + {SYSTEM: "IuIa", USER: "Ia"}.get(state, ""), total


@cache
def block_tables() -> BlockTables:
    """The tables, built once in each process."""
    return BlockTables()


def _initial(role: str) -> Column:
    return F.substring(role, 1, 1)


def number_rows(rows: DataFrame) -> DataFrame:
    """Rows (conv_id, turn, role, text) with ``position`` from 1, ``fault``, ``illegal`` and ``kind``.

    Rows come by turn, missing turns first; those of one turn by role and text. Null
    roles and texts count as empty. The fault is blank, duplicate (role and text
    seen earlier), truncated (no closing mark) or null. ``illegal`` says that the role
    can't follow the one before. Other columns are dropped.
    """
    order = [F.col("turn").asc_nulls_first(), "role", "text"]
    conversation = Window.partitionBy("conv_id").orderBy(*order)
    rows = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    fault = F.when(last == "", "blank").when(again, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    known = F.when(_initial("role").isin("s", "u", "a"), _initial("role")).otherwise("o")
    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    pair = F.concat(F.lag(_initial("role")).over(conversation), _initial("role"))
    return rows.withColumn("fault", fault).select(
        "*", F.row_number().over(conversation).alias("position"),
        F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)).alias("illegal"), kind.alias("kind"))


def plan_repairs(numbered: DataFrame) -> DataFrame:
    """Cheapest edits per conversation, their letters (``audit``) and their ``cost``.

    K keeps a row, R gives it another role, D deletes it, and I inserts an empty
    message. Of edits that cost the same, the first by their letters are taken. What
    is gathered for a conversation is one letter per row, as long as its audit.
    """
    @F.pandas_udf("edits string, cost long")
    def repair(kinds: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([block_tables().repair(k) for k in kinds], columns=["edits", "cost"])

    ordered = F.array_sort(F.collect_list(F.struct("position", "kind")))
    plans = numbered.groupBy("conv_id").agg(F.array_join(ordered["kind"], "").alias("kinds"))
    return plans.select("conv_id", repair("kinds").alias("plan")).select(
        "conv_id", "plan.edits", F.regexp_replace("plan.edits", "(.).", "$1").alias("audit"), "plan.cost")


def repaired_messages(numbered: DataFrame, plans: DataFrame) -> DataFrame:
    """Messages of the repaired conversations: conv_id, position, part, edit, role and text.

    ``position`` is that of the row a message comes from, or before which it is
    inserted; ``part`` orders messages that share it. No task holds a whole conversation.
    """
    by_row = F.regexp_extract_all("edits", F.lit("(I.)*[DKR].|(I.)+$"), F.lit(0))
    edits = plans.select(F.col("conv_id").alias("_conv"), F.posexplode(by_row).alias("row", "edits"))
    same = numbered["conv_id"].eqNullSafe(F.col("_conv")) & (numbered["position"] == F.col("row") + 1)
    messages = edits.join(numbered, same, "left").select(
        F.col("_conv").alias("conv_id"), (F.col("row") + 1).alias("position"), "role", "text",
        F.posexplode(F.regexp_extract_all("edits", F.lit(".."), F.lit(0))).alias("part", "edit"))
    edit, given = _initial("edit"), F.when(F.right("edit", F.lit(1)) == "u", "user").otherwise("assistant")
    return messages.where(edit != "D").select(
        "conv_id", "position", "part", edit.alias("edit"), F.when(edit == "K", F.col("role")).otherwise(given).alias("role"),
        F.when(edit == "I", "").otherwise(F.col("text")).alias("text"))


def repair_report(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults, cheapest repair and a digest of the repaired text for each conv_id of ``conversations``.

    A conversation without rows has zeros, an empty audit and the digest of an empty text.
    """
    numbered = number_rows(rows)
    plans = plan_repairs(numbered)
    turns = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    faults = numbered.groupBy("conv_id").agg(
        turns.alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    listed = F.array_sort(F.collect_list(F.struct("position", "part", F.concat("role", F.lit(":"), "text").alias("line"))))
    texts = repaired_messages(numbered, plans).groupBy("conv_id").agg(F.array_join(listed["line"], "\n").alias("repaired"))
    found = conversations.select("conv_id").distinct()
    for part in (faults, plans.drop("edits"), texts):
        part = part.withColumnRenamed("conv_id", "_conv")
        found = found.join(part, F.col("conv_id").eqNullSafe(F.col("_conv")), "left").drop("_conv")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return found.select("conv_id", *[F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c) for c in counts],
                        F.coalesce("audit", F.lit("")).alias("audit"),
                        F.sha2(F.coalesce("repaired", F.lit("")), 256).alias("repaired_sha256"))
