"""Repaired conversations against a plain search over all edits."""

from __future__ import annotations

import hashlib
import random
import re

from settlekit.llm import conversation_repair as cr

SCHEMA = "conv_id long, turn long, role string, text string, place string, copies string"


def plain_repair(rows: list[tuple[str, str]]) -> tuple:
    """Faults, cost, audit and lines of one conversation's (role, text) in order."""
    follow = {"s": {"": "s"}, "u": {"": "u", "s": "u", "a": "u"}, "a": {"u": "a"}}

    def with_inserts(found: dict) -> dict:
        for _ in range(3):
            for last, (cost, audit, lines) in list(found.items()):
                role = "assistant" if last == "u" else "user"
                new = (cost + 5, audit + "I", (*lines, role + ":"))
                found[role[0]] = min(found.get(role[0], new), new)
        return found

    faults, seen, best = [], set(), {"": (0, "", ())}
    for role, text in rows:
        end = re.findall(r"[^\x20\x09-\x0D]", text)[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[0] not in ".!?" else ""
        seen.add((role, text))
        faults.append(fault)
        then: dict = {}
        for last, (cost, audit, lines) in with_inserts(best).items():
            ways = [(last, cost + 2, "D", ())]
            if fault in ("", "truncated"):
                more = 5 if fault else 0
                new = "assistant" if last == "u" else "user"
                ways.append((new[0], cost + 1 + more, "R", (f"{new}:{text}",)))
                if last in follow.get(role[:1], ()):
                    ways.append((role[:1], cost + more, "K", (f"{role}:{text}",)))
            for state, c, letter, line in ways:
                way = (c, audit + letter, lines + line)
                then[state] = min(then.get(state, way), way)
        best = then
    ends = with_inserts(best)
    cost, audit, lines = min(ends[s] for s in ("", "a") if s in ends)
    count = lambda name: faults.count(name)
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (count("blank"), count("duplicate"), count("truncated"), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_turns(seed: int, sizes: list[int]) -> list[tuple]:
    """Conversations invented for the test, with many faults."""
    rng = random.Random(seed)
    texts = ["", None, " \n\t", "Yes.", "Yes. ", "no", "Why?", "Löwe!", "a\nb", "word " * 9000 + "end."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, ""]
    return [(c, rng.choice([t, t, t, None, 0]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{rng.random()}.",
             "clash", "clash") for c, n in enumerate(sizes) for t in range(n)]


def check(spark, rows: list[tuple]) -> None:
    got = {r["conv_id"]: r for r in cr.reports(cr.repair(spark.createDataFrame(rows, SCHEMA))).collect()}
    assert set(got) == {r[0] for r in rows}
    for conv_id, r in got.items():
        own = sorted((-1 if t is None else t, role or "", text or "") for c, t, role, text, *_ in rows if c == conv_id)
        assert tuple(r)[2:] == plain_repair([(role, text) for _, role, text in own]), own
        turns = {t for t, *_ in own if t >= 0}
        assert r["gaps"] == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)


def test_edits_equal_those_of_a_plain_search(spark):
    rng = random.Random(3)
    rows = made_up_turns(1, [rng.randint(1, 9) for _ in range(250)])
    check(spark, rows + [(None, 1, "user", "Alone.", "", "")] * 3)


def test_a_conversation_over_several_parts(spark):
    """One conversation has most of all turns and so lies in several parts."""
    check(spark, made_up_turns(2, [3, 700, 2, 1]))


def test_messages_and_no_rows(spark):
    rows = [(1, 0, "user", "Hi!", "", ""), (1, 1, "user", "Hello.", "", ""), (2, None, "system", "Be kind.", "", "")]
    got = cr.repair(spark.createDataFrame(rows, SCHEMA)).orderBy("place").collect()
    assert [(r["edits"], [tuple(m) for m in r["messages"]]) for r in got] == [
        ("K", [("user", "Hi!")]), ("R", [("assistant", "Hello.")]), ("D", [])]
    none = spark.createDataFrame([], SCHEMA)
    assert cr.reports(cr.repair(none)).collect() == []
