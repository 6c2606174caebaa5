"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of a user
and an assistant turn. Turns can be kept, given another role or deleted, and empty ones
inserted. What may follow depends on one of four states, so the cost of getting through
any stretch of turns is a four-by-four matrix.

The edits come from divide and conquer (Hirschberg): costs from the front and costs from
the back meet in the middle, the cheapest crossing is fixed, and both halves are solved the
same way, which needs memory for the turns only and not for a table of all costs. The same
search runs twice: over blocks of consecutive turns, whose matrices Spark gathers for the
few conversations that cross from one block into the next, and then inside every block.
A conversation of any length is thus spread over many tasks.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import product
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.llm.staging import stored

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = range(4)
_NEXT = {(START, "s"): AFTER_SYSTEM, (AFTER_USER, "a"): AFTER_ASSISTANT} | {(state, "u"): AFTER_USER for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT)}
_ORDERLY = {"su", "ua", "au"}
_TIE_PREFIX = 64
"""Characters of the text that order turns of one number and role."""

Step = tuple[int, Any]
Matrix = list[list[Step | None]]
"""Per state before and after: the least cost, and what orders equally cheap ways."""


def _insertions(state: int) -> list[tuple[str, int]]:
    """No, one or two inserted turns and the state after them; more would only go round in circles."""
    ways = [("", state)]
    for _ in range(2):
        letters, at = ways[-1]
        ways.append((letters + "I", AFTER_ASSISTANT if at == AFTER_USER else AFTER_USER))
    return ways


@lru_cache(maxsize=None)
def turn_matrix(code: str) -> Matrix:
    """Costs and edits of one turn; ``code`` is its role's initial and ``x`` to delete it, ``t`` if truncated or ``-``."""
    initial, fault = code
    matrix: Matrix = [[None] * 4 for _ in range(4)]
    for before in range(4):
        for inserted, at in _insertions(before):
            ways = [("D", at, DELETE_COST)]
            if fault != "x":
                more = TRUNCATED_COST if fault == "t" else 0
                ways += [("K", _NEXT[at, initial], more)] if (at, initial) in _NEXT else []
                ways += [("R", AFTER_ASSISTANT if at == AFTER_USER else AFTER_USER, REROLE_COST + more)]
            for letter, after, cost in ways:
                step = (cost + INSERT_COST * len(inserted), inserted + letter)
                matrix[before][after] = min(matrix[before][after] or step, step)
    return matrix


END_MATRIX: Matrix = [[(0, ""), None, None, None], [(2 * INSERT_COST, "II"), None, None, None], [(INSERT_COST, "I"), None, None, None], [(0, ""), None, None, None]]
"""Turns inserted after the last one, so that the conversation may end."""


def forward(matrices: list[Matrix], start: int) -> list[tuple[int, int] | None]:
    """Least cost of each state after ``matrices``, and the place of its edits among those of all states.

    No way to one state is the beginning of a way to another, so the earlier order decides
    unless both come from the same state.
    """
    now: list[tuple[int, int] | None] = [None] * 4
    now[start] = (0, 0)
    for matrix in matrices:
        best: list[tuple[int, int, Any] | None] = [None] * 4
        for state, after in product(range(4), range(4)):
            if now[state] and matrix[state][after]:
                cost, order = matrix[state][after]
                way = (now[state][0] + cost, now[state][1], order)
                best[after] = min(best[after] or way, way)
        ways = sorted(way[1:] for way in best if way)
        now = [way and (way[0], ways.index(way[1:])) for way in best]
    return now


def backward(matrices: list[Matrix], end: int) -> list[int | None]:
    """Least cost from each state before ``matrices`` to ``end``."""
    then: list[int | None] = [None] * 4
    then[end] = 0
    for matrix in reversed(matrices):
        then = [min((step[0] + then[after] for after, step in enumerate(row) if step and then[after] is not None), default=None) for row in matrix]
    return then


def crossings(matrices: list[Matrix], start: int, end: int) -> list[int]:
    """The state after each matrix on the cheapest way, and of several the first by its edits."""
    if len(matrices) < 2:
        return [end] * len(matrices)
    half = len(matrices) // 2
    before, behind = forward(matrices[:half], start), backward(matrices[half:], end)
    middle = min((way[0] + behind[state], way[1], state) for state, way in enumerate(before) if way and behind[state] is not None)[2]
    return crossings(matrices[:half], start, middle) + crossings(matrices[half:], middle, end)


@lru_cache(maxsize=100_000)
def _edits_of_codes(codes: str, start: int, end: int, last: bool) -> list[tuple[str, int]]:
    matrices = [turn_matrix(codes[at : at + 2]) for at in range(0, len(codes), 2)] + [END_MATRIX] * last
    states = [start, *crossings(matrices, start, START if last else end)]
    return [(matrix[before][after][1], before) for matrix, before, after in zip(matrices, states, states[1:], strict=False)]


def find_edits(codes: str, start: int = START, end: int = START, last: bool = True) -> list[tuple[str, int]]:
    """Edits at each turn (two characters of ``codes``) with the state before them, then those after the last one."""
    return (_edits_of_codes if len(codes) <= 64 else _edits_of_codes.__wrapped__)(codes, start, end, last)


def _runs(block: pd.DataFrame) -> list[tuple[int, int]]:
    """Row ranges of the conversations of a block, whose turns are in order."""
    starts = block.index[block["conv"].ne(block["conv"].shift())].tolist()
    return list(zip(starts, [*starts[1:], len(block)], strict=True))


def _summarise_ends(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
    """Matrices of the first and the last conversation of a block, which may reach into others."""
    block = block.sort_values("place", ignore_index=True)
    runs = _runs(block)
    rows = []
    for low, high in dict.fromkeys((runs[0], runs[-1])):
        codes = block["code"].iloc[low:high].tolist()
        ways = [forward([turn_matrix(code) for code in codes], start) for start in range(4)]
        rows.append((key[0], block["conv"].iat[low], [way[0] if way else -1 for row in ways for way in row], [way[1] if way else -1 for row in ways for way in row], codes[-1][0]))
    return pd.DataFrame(rows, columns=["block", "conv", "costs", "orders", "initial"])


def _cross_blocks(parts: pd.DataFrame) -> pd.DataFrame:
    """The states in which a conversation enters and leaves each of its blocks."""
    parts = parts.sort_values("block", ignore_index=True)
    matrices = [[[(int(c), int(o)) if c >= 0 else None for c, o in zip(costs[k : k + 4], orders[k : k + 4], strict=True)] for k in range(0, 16, 4)] for costs, orders in zip(parts["costs"], parts["orders"], strict=True)]
    states = [START, *crossings([*matrices, END_MATRIX], START, START)]
    count = len(parts)
    return pd.DataFrame({"block": parts["block"], "conv": parts["conv"], "start": states[:count], "end": states[1 : count + 1], "last": parts.index == count - 1, "initial": parts["initial"].shift()})


def _edit_block(block: pd.DataFrame, spans: pd.DataFrame) -> pd.DataFrame:
    """One row for each edit: the place of its turn, its order there, its letter and the role it gives."""
    block = block.sort_values("place", ignore_index=True)
    known = {row.conv: row for row in spans.itertuples()}
    rows = []
    places, codes, convs = block["place"].tolist(), block["code"].tolist(), block["conv"].tolist()
    for low, high in _runs(block):
        span = known.get(convs[low])
        edits = find_edits("".join(codes[low:high]), *((span.start, span.end, bool(span.last)) if span else ()))
        previous = span.initial if span else None
        for at, (letters, state) in enumerate(edits):
            row = min(low + at, high - 1)
            order = 0 if low + at < high else 3
            for letter in letters:
                role = None
                if letter in "IR":
                    role, state = ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
                misplaced = letter != "I" and bool(previous) and previous + codes[row][0] not in _ORDERLY
                rows.append((places[row], order, letter, role, misplaced))
                order += 1
            if low + at < high:
                previous = codes[row][0]
    return pd.DataFrame(rows, columns=["place", "edit_no", "edit", "new_role", "misplaced"])


def _fault(first_seen: Column) -> Column:
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return F.when(last == "", "blank").when(~first_seen, "duplicate").when(~last.isin(".", "!", "?"), "truncated")


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that repair each conversation at the least cost, one row for each.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; further columns are ignored.
    Turns are taken by number, nulls first; those of one number by role, the first characters
    of the text, and a hash of it. A turn's fault is the first of ``blank`` (no text),
    ``duplicate`` (role and text seen earlier in the conversation) and ``truncated`` (the text
    ends in none of ``. ! ?``). The first two must be deleted.

    Returns ``conv_id``, ``place`` and ``edit_no`` (which order a conversation's rows), ``turn``,
    ``fault``, ``misplaced`` (the turn may not follow the one before it), ``edit`` (K keep, R new
    role, D delete, I insert), ``cost``, ``role`` and ``text`` after the edit. Of equally cheap
    repairs, the one whose letters come first in the alphabet is taken.

    A null or unknown role can only be changed or deleted; a null text is blank; a null
    ``conv_id`` is a conversation of its own. Repeated rows are duplicates. An empty table
    gives no rows. No task holds more texts than it reads rows at a time.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    role = F.coalesce(F.col("role").cast("string"), F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"), F.monotonically_increasing_id().alias("salt"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", F.substring("text", 1, _TIE_PREFIX), F.xxhash64("text"), "salt"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("salt")
    placed = stored(placed.withColumn("place", F.monotonically_increasing_id()), "ordered-turns")

    marked = placed.select("place", "conv_id", "role", F.md5(F.col("text").cast("binary")).alias("digest"))
    firsts = marked.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first_seen"))
    judged = placed.join(firsts, "place", "left").withColumn("fault", _fault(F.col("first_seen").isNotNull()))
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("?")
    mark = F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise("-")
    # Ids of any type become text; a null one becomes a text that no other id gives.
    conv = F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit(""))
    codes = stored(judged.select("place", F.shiftright("place", 33).alias("block"), conv.alias("conv"), F.concat(initial, mark).alias("code"), "fault"), "turn-codes")

    blocks = codes.select("block", "place", "conv", "code").groupBy("block")
    ends = blocks.applyInPandas(_summarise_ends, "block long, conv string, costs array<int>, orders array<int>, initial string")
    spans = ends.groupBy("conv").applyInPandas(_cross_blocks, "block long, conv string, start int, end int, last boolean, initial string")
    edits = blocks.cogroup(spans.groupBy("block")).applyInPandas(_edit_block, "place long, edit_no int, edit string, new_role string, misplaced boolean")

    inserted = F.col("edit") == "I"
    charge = F.when(inserted, INSERT_COST).when(F.col("edit") == "D", DELETE_COST).otherwise(
        F.when(F.col("edit") == "R", REROLE_COST).otherwise(0) + F.when(F.col("fault") == "truncated", TRUNCATED_COST).otherwise(0))
    return edits.join(placed.join(codes.select("place", "fault"), "place"), "place").select(
        "conv_id", "place", "edit_no", F.when(~inserted, F.col("turn")).alias("turn"), F.when(~inserted, F.col("fault")).alias("fault"), "misplaced", "edit",
        charge.alias("cost"), F.coalesce("new_role", "role").alias("role"), F.when(inserted, "").otherwise(F.col("text")).alias("text"))
