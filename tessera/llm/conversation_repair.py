"""Repair the structure of conversations at the least cost.

A sound conversation is an optional system turn, then user and assistant turns
in alternation, ending with the assistant, none of them blank or repeated.
Damaged ones are mended by keeping, re-labelling, deleting and inserting
turns. Which edits are cheapest is a lightest derivation in the sense of Knuth:
an item says that the first turns can become a valid beginning, a deduction
extends it by one edit, and an agenda hands out items in order of their
(cost, edits so far). Both only grow along a deduction, so the first item
popped for a place is final, and so is the first one that covers everything.

Spark groups the turns; the search itself only sees one letter per turn.
"""

from __future__ import annotations

from functools import lru_cache
from heapq import heappop, heappush

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.words import BREAKS

#: What edits cost; keeping or re-labelling a turn that breaks off costs TRUNCATED more.
RELABEL, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turns searched at once. Only the best way into each state is carried further.
BLOCK = 256

#: From each state, the state after a turn of a role: nothing yet, after the
#: system turn, after a user turn, after an assistant turn.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
LEGAL_PAIRS = {"su", "ua", "au"}
ROLE_NAMES = {"u": "user", "a": "assistant"}

PLAN = "blank long, duplicate long, truncated long, illegal long, cost long, audit string, edits array<struct<row:int,role:string>>"


def _edits(state: int, role: str, fault: str) -> list[tuple[int, str, int]]:
    """All ways ``(cost, letter, next state)`` to deal with a turn in a state."""
    out = [(DELETE, "D", state)]
    if fault in " t":
        more = TRUNCATED if fault == "t" else 0
        if role in NEXT[state]:
            out.append((more, "K", NEXT[state][role]))
        out += [(RELABEL + more, "R", after) for r, after in NEXT[state].items() if r != "s"]
    return out


def _search(roles: str, faults: str, begin: dict[int, tuple[int, str]], last: bool) -> dict[int, tuple[int, str]]:
    """The lightest ``(cost, audit)`` per state after a block of turns; after the last one, only of the best end."""
    n, done, found = len(roles), set(), {}
    agenda = [(cost, audit, 0, state) for state, (cost, audit) in begin.items()]
    agenda.sort()
    while agenda:
        cost, audit, at, state = heappop(agenda)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == n:
            if not last:
                found[state] = (cost, audit)
                continue
            if state in COMPLETE:
                return {state: (cost, audit)}
        else:
            for more, letter, after in _edits(state, roles[at], faults[at]):
                heappush(agenda, (cost + more, audit + letter, at + 1, after))
        for role, after in NEXT[state].items():
            if role != "s":
                heappush(agenda, (cost + INSERT, audit + "I", at, after))
    return found


def cheapest_edits(roles: str, faults: str) -> tuple[int, str]:
    """The least cost and its audit: K, R, D and I for edits in order, the lowest in ASCII of equally cheap ones.

    ``roles`` has the initials s, u, a or another sign for the turns,
    ``faults`` a blank for a sound turn, t for one that breaks off, and another
    sign for those that have to go.
    """
    ways, parts = {0: (0, "")}, []
    for start in range(0, len(roles) or 1, BLOCK):
        # Within a block, one letter stands for all edits before it. Audits that end with an edit
        # of the same turn are never the beginning of one another, so ranks keep their order.
        ranked = sorted(ways, key=lambda s: ways[s][1])
        end = start + BLOCK
        found = _search(
            roles[start:end], faults[start:end], {s: (ways[s][0], chr(65 + k)) for k, s in enumerate(ranked)}, end >= len(roles)
        )
        parts.append({s: (ranked[ord(audit[0]) - 65], audit[1:]) for s, (_, audit) in found.items()})
        ways = found
    (state, (cost, _)), = ways.items()
    audit = []
    for part in reversed(parts):
        state, letters = part[state]
        audit.append(letters)
    return cost, "".join(reversed(audit))


@lru_cache(maxsize=4096)
def repair_plan(roles: str, faults: str) -> tuple[int, int, int, int, int, str, list[dict[str, object]]]:
    """Counts of faults, the cost, the audit and the turns to build: an old row, a new role, or both."""
    cost, audit = cheapest_edits(roles, faults)
    state, row, edits = 0, 0, []
    for letter in audit:
        if letter == "K":
            state = NEXT[state][roles[row]]
            edits.append({"row": row, "role": None})
        elif letter != "D":
            role, state = next((r, after) for r, after in NEXT[state].items() if r != "s")
            edits.append({"row": None if letter == "I" else row, "role": ROLE_NAMES[role]})
        row += letter != "I"
    illegal = sum(a + b not in LEGAL_PAIRS for a, b in zip(roles, roles[1:], strict=False))
    return faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, edits


def _plans(roles: pd.Series, faults: pd.Series, keys: pd.Series) -> pd.DataFrame:
    out = []
    for initials, signs, hashes in zip(roles, faults, keys, strict=True):
        if len(set(hashes)) < len(hashes):
            seen: set[int] = set()
            marked = []
            for sign, key in zip(signs, hashes, strict=True):
                marked.append("d" if key in seen and sign != "b" else sign)
                seen.add(key)
            signs = "".join(marked)
        out.append(repair_plan(initials, signs))
    return pd.DataFrame(out, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit", "edits"])


def _fault(text: Column) -> Column:
    """b for a text without words, t for one whose last sign ends no sentence, else a blank."""
    rest = F.btrim(text, F.lit(BREAKS))
    return F.when(rest == "", "b").when(F.right(rest, F.lit(1)).isin(".", "!", "?"), " ").otherwise("t")


def repair_conversations(
    turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation with its faults, the cheapest edits and the repaired ``turns`` ``(role, text)``.

    Turns are ordered by number, those without a number first; turns of the
    same number by role and text. ``gaps`` counts missing numbers. ``blank``,
    ``duplicate`` (role and text came before) and ``truncated`` (the text ends
    no sentence) count each turn once, by its first fault; ``illegal`` counts
    neighbours whose roles may not follow each other. Null roles and texts
    count as empty. A conversation that nothing is left of has no turns and an
    empty repair. An empty table gives an empty result; other columns are left out.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    row = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), text.alias("text"))
    initial = lambda r: F.when(F.left(r["role"], F.lit(1)).isin("s", "u", "a"), F.left(r["role"], F.lit(1))).otherwise("?")
    plans = F.pandas_udf(_plans, PLAN)
    numbers = F.filter("rows.turn", lambda t: t.isNotNull())
    planned = (
        turns.select(F.col(conv_col).alias("conv"), row.alias("row"))
        .groupBy("conv").agg(F.sort_array(F.collect_list("row")).alias("rows"))
        .select(
            "conv", "rows",
            F.coalesce(F.array_max(numbers) - F.array_min(numbers) + 1 - F.size(F.array_distinct(numbers)), F.lit(0)).cast("long").alias("gaps"),
            plans(
                F.array_join(F.transform("rows", initial), ""),
                F.array_join(F.transform("rows", lambda r: _fault(r["text"])), ""),
                F.transform("rows", lambda r: F.xxhash64(r["role"], r["text"])),
            ).alias("plan"),
        )
    )

    def turn(edit: Column) -> Column:
        old = F.get("rows", edit["row"])
        return F.struct(F.coalesce(edit["role"], old["role"]).alias("role"), F.coalesce(old["text"], F.lit("")).alias("text"))

    return planned.select(
        F.col("conv").alias(conv_col), "gaps", "plan.blank", "plan.duplicate", "plan.truncated", "plan.illegal", "plan.cost", "plan.audit",
        F.transform("plan.edits", turn).alias("turns"),
    )
