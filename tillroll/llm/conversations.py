"""Conversations brought back to alternating turns by the cheapest edits.

A whole conversation has an optional system turn and then pairs of a user's and
an assistant's turn, without blank, repeated or cut-off ones. Iterative-deepening A*
looks for the edits: a depth-first search tries deletion (D), insertion (I),
keeping (K) and a new role (R) in this order within a bound of the cost, which
rises until a path is found. A table keeps what a failed state proved to
cost at least, also for the next bounds, so it is searched again only with
more. The first path found is thus the cheapest, and the least in ASCII order
among equally cheap ones.

The search sees a string of roles and a string of faults, no texts. A
conversation is cut into parts of ``PART_TURNS`` turns that are searched
apart, for each state in which a part may begin and end, and then put together.
So the work grows with the number of turns, and one very long conversation is
spread over many tasks.
"""

from __future__ import annotations

from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import written
from tillroll.operators.running import sequence_and_running_sum

PART_TURNS = 32
WHITE = " \t\n\x0b\f\r"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}
TRUNCATED_COST = 1
"""Added for a truncated turn that stays."""

# States: at the start, after a system turn, after a user's, after an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: ("u", USER), SYSTEM: ("u", USER), USER: ("a", ASSISTANT), ASSISTANT: ("u", USER)}
COMPLETE = (START, ASSISTANT)


def _moves(roles: str, faults: str, place: int, state: int, closing: bool) -> list[tuple[str, int, int, int]]:
    """Edits at a place, in ASCII order: letter, cost, next place and next state."""
    role, after = NEXT[state]
    moves = []
    here = place < len(roles)
    if here:
        moves.append(("D", COSTS["D"], place + 1, state))
    if here or closing:
        moves.append(("I", COSTS["I"], place, after))
    if here and faults[place] not in "bd":
        more = TRUNCATED_COST * (faults[place] == "t")
        if roles[place] == role:
            moves.append(("K", COSTS["K"] + more, place + 1, after))
        elif roles[place] == "s" and state == START:
            moves.append(("K", COSTS["K"] + more, place + 1, SYSTEM))
        moves.append(("R", COSTS["R"] + more, place + 1, after))
    return moves


def cheapest_edits(roles: str, faults: str, start: int = START, ends: tuple[int, ...] = COMPLETE, closing: bool = True,
                   proven: dict[tuple[int, int], float] | None = None) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``start`` to one of ``ends``.

    ``roles`` has the first letter of each turn's role; ``faults`` has b for blank, d for
    duplicate, t for truncated, or another letter. Only a ``closing`` part
    has insertions after its last turn. None if no edits lead there. Searches
    that differ in ``start`` alone may share ``proven``, the table of failed states.
    """
    usable = any(r == "s" and f not in "bd" for r, f in zip(roles, faults))
    if not any(end in (USER, ASSISTANT) or end == start or (end == SYSTEM and start == START and usable) for end in ends):
        return None
    least = [0]
    for role, fault in zip(reversed(roles), reversed(faults)):
        stays = TRUNCATED_COST * (fault == "t") + (COSTS["K"] if role in "sua" else COSTS["R"])
        least.append(least[-1] + (COSTS["D"] if fault in "bd" else min(stays, COSTS["D"])))
    least.reverse()
    proven = {} if proven is None else proven

    def path(place: int, state: int, budget: float) -> str | None:
        if place == len(roles) and state in ends:
            return ""
        if proven.get((place, state), least[place]) > budget:
            return None
        costs = float("inf")
        for letter, cost, then, after in _moves(roles, faults, place, state, closing):
            if cost <= budget and (rest := path(then, after, budget - cost)) is not None:
                return letter + rest
            costs = min(costs, cost + proven.get((then, after), least[then]))
        proven[place, state] = costs
        return None

    while True:
        bound = proven.get((0, start), least[0])
        if (found := path(0, start, bound)) is not None:
            return int(bound), found


def _options(roles: pd.Series, faults: pd.Series, first: pd.Series, full: pd.Series) -> pd.Series:
    """The cheapest edits of a part for each state before and after it; end -1 stands for the end of the conversation."""
    @cache
    def options(roles: str, faults: str, first: bool, full: bool) -> list[dict]:
        out = []
        for end in range(-1, 4 if full else 0):
            proven: dict = {}
            for start in (START,) if first else range(4):
                way = cheapest_edits(roles, faults, start, COMPLETE if end == -1 else (end,), end == -1, proven)
                out += [{"start": start, "end": end, "cost": way[0], "edits": way[1]}] if way else []
        return out
    return pd.Series([options(*x) for x in zip(roles, faults, first, full)])


def _steps(roles: str, state: int, edits: str) -> list[dict]:
    """For each edit the turn that it takes, from 0, and the new role, if any."""
    names, steps, place = {"u": "user", "a": "assistant"}, [], 0
    for letter in edits:
        role, after = NEXT[state]
        steps.append({"edit": letter, "turn": None if letter == "I" else place, "role": names[role] if letter in "IR" else None})
        if letter != "D":
            state = SYSTEM if letter == "K" and roles[place] == "s" else after
        place += letter != "I"
    return steps


def _joined(conversations: pd.Series) -> pd.DataFrame:
    """The cheapest way through all parts of a conversation, and how many neighbours may not follow each other."""
    out = []
    for parts in conversations:
        ways: list[dict] = []
        for part in reversed(parts):
            here: dict = {}
            for o in part["options"]:
                if (o["end"] == -1) == (not ways) and (not ways or o["end"] in ways[-1]):
                    way = (o["cost"] + (ways[-1][o["end"]][0] if ways else 0), o["edits"], o["end"])
                    here[o["start"]] = min(way, here.get(o["start"], way))
            ways.append(here)
        state, chosen = START, []
        for part, way in zip(parts, reversed(ways)):
            chosen.append({"part": part["part"], "steps": _steps(part["roles"], state, way[state][1])})
            state = way[state][2]
        roles = [part["roles"] for part in parts]
        pairs = [a + b for text in roles for a, b in zip(text, text[1:])] + [a[-1] + b[0] for a, b in zip(roles, roles[1:])]
        out.append((ways[-1][START][0], sum(pair not in ("su", "ua", "au") for pair in pairs), chosen))
    return pd.DataFrame(out, columns=["cost", "illegal", "parts"])


def _parts(turns: DataFrame, length: int) -> DataFrame:
    """Conversations in parts: their turns in order, and roles and faults as strings."""
    rows = turns.select(F.struct("conv_id").alias("id"), F.struct("turn").alias("at"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"), F.lit(1).alias("one"))
    rows = sequence_and_running_sum(rows, "id", "at", ["role", "text"], "one", "place", "through")
    seen = F.row_number().over(Window.partitionBy("id", "role", "text").orderBy("place")) > 1
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    fault = F.when(last == "", "b").when(seen, "d").when(~last.isin(".", "!", "?"), "t").otherwise("-")
    initial = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("-")
    rows = rows.select("id", ((F.col("place") - 1) / length).cast("int").alias("part"),
                       F.struct("place", F.col("at.turn").alias("turn"), "role", "text", initial.alias("initial"), fault.alias("fault")).alias("row"))
    parts = rows.groupBy("id", "part").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return parts.select("id", "part", "rows", *[F.array_join(F.col(f"rows.{c}"), "").alias(f"{c}s") for c in ("initial", "fault")])


def repaired(turns: DataFrame, part_turns: int = PART_TURNS) -> tuple[DataFrame, DataFrame]:
    """The edits that make each conversation whole, one row each, and one row of figures for each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    not read. Turns follow each other by ``turn``, null first, then by role
    and text. A null role or text counts as empty, and rows without ``conv_id``
    are one conversation. An empty table gives two empty results.

    The edits have ``conv_id``, ``part`` and ``step`` (their order), ``edit``,
    ``turn``, ``role``, ``text`` and ``fault``, with roles as repaired; deleted turns
    are listed too. The figures are ``gaps`` (missing turn numbers), ``blank``,
    ``duplicate``, ``truncated`` and ``illegal`` turns, and the ``cost`` of the edits.
    """
    options = F.pandas_udf(_options, "array<struct<start int, end int, cost long, edits string>>")
    joined = F.pandas_udf(_joined, "struct<cost long, illegal long, parts array<struct<part int, steps array<struct<edit string, turn int, role string>>>>>")
    parts = _parts(turns, part_turns)
    parts = parts.withColumn("options", options("initials", "faults", F.col("part") == 0, F.size("rows") == part_turns))
    parts = written(parts, "conversation-parts")
    light = F.struct("part", F.col("initials").alias("roles"), "options")
    figures = parts.groupBy("id").agg(F.sort_array(F.collect_list(light)).alias("parts"), *[
        F.sum(F.char_length("faults") - F.char_length(F.replace("faults", F.lit(letter), F.lit("")))).cast("long").alias(name)
        for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))])
    figures = written(figures.withColumn("way", joined("parts")).drop("parts"), "conversation-edits")
    steps = figures.select("id", F.inline("way.parts"))
    edits = parts.select("id", "part", "rows").join(steps, ["id", "part"]).select("id", "part", "rows", F.posexplode("steps").alias("step", "made"))
    row = F.get("rows", F.col("made.turn"))
    edits = edits.select("id.conv_id", "part", "step", "made.edit", row["turn"].alias("turn"), F.coalesce("made.role", row["role"]).alias("role"),
                         F.coalesce(row["text"], F.lit("")).alias("text"), row["fault"].alias("fault"))
    numbers = turns.groupBy(F.struct("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    figures = figures.join(numbers, "id").select("id.conv_id", "gaps", "blank", "duplicate", "truncated", "way.illegal", "way.cost")
    return edits, figures


def audited(turns: DataFrame, part_turns: int = PART_TURNS) -> DataFrame:
    """One row for each conversation: its faults, the edits' letters, and a digest of the repaired conversation.

    The digest is the SHA-256 of the repaired turns as ``role:text``, joined by line feeds.
    """
    edits, figures = repaired(turns, part_turns)
    line = F.when(F.col("edit") != "D", F.concat("role", F.lit(":"), "text"))
    whole = edits.groupBy(F.struct("conv_id").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("part", "step", "edit", line.alias("line")))).alias("made"))
    whole = whole.select("id", F.array_join("made.edit", "").alias("audit"), F.sha2(F.array_join("made.line", "\n"), 256).alias("repaired_sha256"))
    return figures.withColumn("id", F.struct("conv_id")).join(whole, "id").drop("id")
