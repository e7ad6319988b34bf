"""Repair of damaged conversations at the least cost.

A repaired conversation may open with a system turn, after which user and
assistant alternate and the assistant has the last word. Every turn is kept,
given another role or deleted, and empty turns may be inserted. The cheapest
edits are found by Hirschberg's method: costs run forward from the start and
backward from the end, meet in the middle, and each half is solved on its own,
so that no table over all turns and states is kept."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import batched, groupby
from operator import attrgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from settlekit.functions.joins import join_counted
from settlekit.llm.common import NO_ID, bound_batches, shuffle_partitions
from settlekit.session import stored

# What a conversation has so far: nothing, a system turn only, a user turn
# last, an assistant turn last.
NOTHING, SYSTEM, USER, ASSISTANT = STATES = range(4)
AFTER = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ROLES = {USER: "user", ASSISTANT: "assistant"}

REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
FAR = 1 << 40
# Turns that a conversation ending in each state still needs.
LACKING = (0, 2, 1, 0)
CLOSING = tuple(INSERT * n for n in LACKING)

# A turn's fault, as far as it decides the edits.
FINE, TRUNCATED, USELESS = range(3)

# The cheapest way from each state to each other, as (cost, what comes first
# among ways of equal cost).
Ways = tuple[tuple[tuple[int, str | int], ...], ...]
# Per state, the least cost beyond that of the cheapest state, and the rank of
# its edits among those of all states in ASCII order.
Ahead = tuple[tuple[int, int], ...]
Behind = tuple[int, ...]


def next_turn(state: int) -> int:
    return ASSISTANT if state == USER else USER


@cache
def edits(initial: str, fault: int) -> Ways:
    """The ways past a turn with this role initial and fault: letters for
    insertions before it (I), then K, R or D for the turn itself."""
    best = [[(FAR, "")] * len(STATES) for _ in STATES]
    for start in STATES:
        state = start
        for inserted in range(3):
            found = [(state, DELETE, "D")]
            if fault != USELESS:
                extra = UNFINISHED if fault == TRUNCATED else 0
                found.append((next_turn(state), REROLE + extra, "R"))
                if state in AFTER.get(initial, ()):
                    found.append((AFTER[initial][state], extra, "K"))
            for end, cost, letter in found:
                best[start][end] = min(best[start][end], (cost + INSERT * inserted, "I" * inserted + letter))
            state = next_turn(state)
    return tuple(map(tuple, best))


def start_at(state: int) -> Ahead:
    return tuple((0 if s == state else FAR, 0) for s in STATES)


# Few different costs occur once the least is taken off, so steps are remembered.
@cache
def forward(ahead: Ahead, turn: tuple) -> tuple[int, Ahead]:
    """One turn further; also the least cost, which is taken off. ``turn`` is
    (initial, fault) or the ways past a whole stretch of turns.

    Ways to different states differ before one of them ends, since all end with
    the edit of the same turn. So their ranks decide between what follows."""
    ways = edits(*turn) if len(turn) == 2 else turn
    found = [min((min(ahead[s][0] + ways[s][end][0], FAR), ahead[s][1], ways[s][end][1]) for s in STATES)
             for end in STATES]
    least = min(cost for cost, *_ in found)
    ranks = sorted({tuple(way) for cost, *way in found if cost < FAR})
    return least, tuple((cost - least, ranks.index(tuple(way))) if cost < FAR else (FAR, 0) for cost, *way in found)


@cache
def backward(behind: Behind, turn: tuple) -> Behind:
    ways = edits(*turn) if len(turn) == 2 else turn
    found = [min(min(ways[s][end][0] + behind[end], FAR) for end in STATES) for s in STATES]
    least = min(found)
    return tuple(cost - least if cost < FAR else FAR for cost in found)


def crossing(ahead: Ahead, behind: Behind) -> int:
    """The state that the cheapest way passes; of several, the way whose edits
    come first in ASCII order."""
    return min(STATES, key=lambda s: (min(ahead[s][0] + behind[s], FAR), ahead[s][1]))


def past(turns: list[tuple], ahead: Ahead) -> tuple[int, Ahead]:
    total = 0
    for turn in turns:
        least, ahead = forward(ahead, turn)
        total += least
    return total, ahead


def states_between(turns: list[tuple], start: int, end: int) -> Iterator[int]:
    """The state after each turn on the cheapest way from state to state."""
    if len(turns) == 1:
        yield end
        return
    half = len(turns) // 2
    behind = tuple(0 if s == end else FAR for s in STATES)
    for turn in reversed(turns[half:]):
        behind = backward(behind, turn)
    middle = crossing(past(turns[:half], start_at(start))[1], behind)
    yield from states_between(turns[:half], start, middle)
    yield from states_between(turns[half:], middle, end)


def states_to_end(turns: list[tuple], start: int = NOTHING) -> Iterator[int]:
    """The same up to the end of a conversation, which may lack some turns."""
    return states_between(turns, start, crossing(past(turns, start_at(start))[1], CLOSING))


def ways_past(turns: list[tuple]) -> Ways:
    """A stretch of turns as a single step."""
    found = (past(turns, start_at(s)) for s in STATES)
    return tuple(tuple((min(total + cost, FAR), rank) for cost, rank in ahead) for total, ahead in found)


def frames(rows: Iterable[tuple], schema: str) -> Iterator[pd.DataFrame]:
    names = [column.split()[0] for column in schema.split(", ")]
    return (pd.DataFrame(some, columns=names) for some in batched(rows, 10_000))


def conversations(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, Iterator]]:
    """Rows in order, by conversation."""
    return groupby((row for b in batches for row in b.itertuples(index=False)), attrgetter("conv_id"))


def said_turns(turns: DataFrame) -> DataFrame:
    """Turns with their texts; equal ones are one row with a count. ``line``
    is a digest of conversation, role and text."""
    number = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(NO_ID)).alias(c)
    text = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    line = F.concat_ws(":", "conv_id", F.length("role"), F.concat("role", "text"))
    return (turns.select(number("conv_id"), number("turn"), text("role"), text("text"))
            .groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("line", F.unhex(F.sha2(line, 256))))


def placed_turns(said: DataFrame) -> DataFrame:
    """Turns without their texts, with their faults, in order: ``place`` grows
    from row to row and its high bits name the part. A part is a range of turns,
    so that no task has to take a long conversation as a whole."""
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    short = said.select("conv_id", "turn", "role", F.substring("text", 1, 64).alias("head"), "line", "copies",
                        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("truncated"))
    firsts = stored(short.groupBy("line").agg(F.min("turn").alias("first"), F.count(F.lit(1)).alias("turns")), "first-turns")
    known = join_counted(short, firsts, "line", "turns", short.count()).withColumn("repeated", F.col("turn") != F.col("first"))
    order = ["conv_id", "turn", "role", "head", "line"]
    return (known.drop("first", "turns").repartitionByRange(shuffle_partitions(said), *order).sortWithinPartitions(*order)
            .withColumn("place", F.monotonically_increasing_id()))


EDITED = ("line binary, turn long, place long, edits string, cost long, before array<string>, own string, after array<string>")


def turn_edits(placed: DataFrame) -> DataFrame:
    """The edits of every placed turn. Most conversations lie in one part. Of
    those that do not, the driver gets each part's costs from state to state,
    at most two small tables a part, and finds where they cross the borders."""
    fault = F.when(F.col("blank") | F.col("repeated"), USELESS).when(F.col("truncated"), TRUNCATED).otherwise(FINE)
    rows = (placed.select("conv_id", "line", "turn", "place", F.shiftright("place", 33).cast("int").alias("part"), "role",
                          F.substring("role", 1, 1).alias("initial"), fault.alias("fault"), "copies")
            .repartitionById(shuffle_partitions(placed), "part").sortWithinPartitions("place"))

    def outer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ends = []
        for conv_id, run in conversations(batches):
            run = [(r.part, r.initial, r.fault) for r in run]
            ends[1:] = [(run[0][0], conv_id, [turn[1:] for turn in run])]
        yield from frames(((part, i, conv_id, [x for row in ways_past(turns) for way in row for x in way])
                           for i, (part, conv_id, turns) in enumerate(ends)), "part, i, conv_id, ways")

    pieces = rows.select("conv_id", "part", "initial", "fault").mapInPandas(outer, "part int, i int, conv_id long, ways array<long>")
    borders = {}
    found = sorted(pieces.collect(), key=lambda r: (r["part"], r["i"]))
    for conv_id, run in groupby(found, key=lambda r: r["conv_id"]):
        run = list(run)
        ways = [tuple(tuple(zip(r["ways"][i:i + 8:2], r["ways"][i + 1:i + 8:2])) for i in range(0, 32, 8)) for r in run]
        states = [NOTHING, *states_to_end(ways)]
        borders |= {(r["part"], conv_id): (states[i], states[i + 1], r is run[-1]) for i, r in enumerate(run)}

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return frames((row for conv_id, run in conversations(batches) for row in solved(conv_id, list(run))), EDITED)

    def solved(conv_id: int, run: list) -> Iterator[tuple]:
        turns = [(r.initial, r.fault) for r in run]
        state, end, closes = borders.get((run[0].part, conv_id), (NOTHING, None, True))
        states = states_to_end(turns) if end is None else states_between(turns, state, end)
        for i, (r, turn, then) in enumerate(zip(run, turns, states)):
            cost, letters = edits(*turn)[state][then]
            before, after = [], []
            for _ in range(letters.count("I")):
                state = next_turn(state)
                before.append(ROLES[state])
            own = {"K": r.role, "R": ROLES.get(then), "D": None}[letters[-1]]
            letters, cost, state = letters + "D" * (r.copies - 1), cost + DELETE * (r.copies - 1), then
            if closes and i == len(run) - 1:
                letters, cost = letters + "I" * LACKING[state], cost + CLOSING[state]
                after = [ROLES[s] for s in (USER, ASSISTANT)[2 - LACKING[state]:]]
            yield r.line, r.turn, r.place, letters, cost, before, own, after

    return rows.select("conv_id", "part", "line", "turn", "place", "role", "initial", "fault", "copies").mapInPandas(edit, EDITED)


def repair(turns: DataFrame) -> DataFrame:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text). One row
    for each different turn: conv_id, turn, role, ``copies`` (equal rows), its
    ``place`` in order, whether it is blank, repeated (said earlier by the same
    role) or truncated (without a closing mark), the letters of its ``edits``
    and their ``cost``, and ``messages`` (role, text), what stands there now.

    Edits are K (keep), R (another role), D (delete) and I (insert an empty
    turn). Blank and repeated turns are always deleted. Of equally cheap
    edits, the first in ASCII order count. Turns go by number, missing numbers
    first, then by role and text. A missing conv_id is a conversation of its
    own, a missing role or text is empty, no rows give none, and other columns
    are ignored."""
    bound_batches(turns)
    said = stored(said_turns(turns), "turns")
    placed = stored(placed_turns(said), "placed-turns")
    # Only the texts of turns that stay are read again.
    found = stored(turn_edits(placed), "turn-edits")
    message = lambda role, text: F.struct(role.alias("role"), text.alias("text"))
    empty = lambda c: F.transform(c, lambda role: message(role, F.lit("")))
    stay = found.where(F.col("own").isNotNull()).select("line", "turn", "own")
    texts = said.join(stay.hint("merge"), ["line", "turn"]).select("line", "turn", F.array(message(F.col("own"), F.col("text"))).alias("said"))
    rows = (placed.select("conv_id", "role", "copies", "blank", "repeated", "truncated", "place")
            .join(found.hint("merge"), "place").join(texts.hint("merge"), ["line", "turn"], "left"))
    missing = lambda c: F.nullif(F.col(c), F.lit(NO_ID)).alias(c)
    return rows.select(missing("conv_id"), missing("turn"), "role", "copies", "place", "blank", "repeated", "truncated", "edits", "cost",
                       F.concat(empty("before"), F.coalesce("said", F.array().cast("array<struct<role:string,text:string>>")),
                                empty("after")).alias("messages"))


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
FOLLOWING = {"su", "ua", "au"}


def reports(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: numbers missing between its first and
    last turn, turns by their first fault, neighbours whose roles may not
    follow each other, the edits' cost and letters, and the SHA-256 of the
    repaired ``role:text`` lines.

    A digest takes its lines one by one, so a conversation's rows stream through
    one task; none are held."""
    lines = F.array_join(F.transform("messages", lambda m: F.concat(m["role"], F.lit(":"), m["text"])), "\n")
    rows = repaired.select(F.coalesce("conv_id", F.lit(NO_ID)).alias("conv_id"), F.coalesce("turn", F.lit(NO_ID)).alias("turn"),
                           F.substring("role", 1, 1).alias("initial"), "copies", "place", "blank", "repeated", "truncated", "edits",
                           "cost", F.when(F.size("messages") > 0, lines).cast("binary").alias("lines"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return frames((report(conv_id, run) for conv_id, run in conversations(batches)), REPORT)

    def report(conv_id: int, run: Iterator) -> tuple:
        digest, letters, before, turns, first, last, begun = hashlib.sha256(), [], None, 0, None, None, False
        blank = duplicate = truncated = illegal = cost = 0
        for r in run:
            if r.turn != NO_ID and r.turn != last:
                turns, last, first = turns + 1, r.turn, r.turn if first is None else first
            illegal += (before is not None and before + r.initial not in FOLLOWING) + r.copies - 1
            fresh = not (r.blank or r.repeated)
            blank += r.copies * r.blank
            duplicate += 0 if r.blank else r.copies - fresh
            truncated += fresh and r.truncated
            before, cost = r.initial, cost + r.cost
            letters.append(r.edits)
            if r.lines is not None:
                digest.update(b"\n" * begun + r.lines)
                begun = True
        gaps = last - first + 1 - turns if turns else 0
        return conv_id, gaps, blank, duplicate, truncated, illegal, cost, "".join(letters), digest.hexdigest()

    found = (rows.repartition(shuffle_partitions(repaired), "conv_id").sortWithinPartitions("conv_id", "place").mapInPandas(read, REPORT))
    return found.withColumn("conv_id", F.nullif("conv_id", F.lit(NO_ID)))
