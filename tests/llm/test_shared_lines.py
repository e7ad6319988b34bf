"""Removal of shared lines against a plain count."""

from __future__ import annotations

import re
from collections import defaultdict

from samples import SCHEMA, documents

from settlekit.llm import line_dedup

BLANK = " \t\n\x0b\x0c\r"


def plain(rows, min_length=20, min_docs=3):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(BLANK))
    holders = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= min_length:
                holders[key(line)].add(doc)
    gone = {k: max(d) for k, d in holders.items() if len(d) >= min_docs}
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        keep = [x for x in lines if gone.get(key(x), doc) == doc]
        out.append((doc, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return out


def found(df):
    return sorted((r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in df.collect())


def test_lines_equal_a_plain_count(spark):
    rows = documents()
    rows += rows[:20] + [(rows[0][0], "another text under the same id\n" + (rows[1][1] or ""), *rows[0][2:])]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, SCHEMA), more=("source",))
    assert got.columns[-1] == "source"
    assert found(got) == sorted(plain([r[:2] for r in rows]))


def test_a_line_is_streamed_the_same_when_it_is_not_common(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "HOT_SHARE", 2)
    rows = [r[:2] for r in documents(seed=8)]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found(got) == sorted(plain(rows))


def test_missing_ids_and_no_rows(spark):
    line = "a line that is long enough to count"
    rows = [(None, line), (1, line), (2, line + "\nx")]
    got = line_dedup.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["n_dropped"], r["text"]) for r in got} == {(None, 1, ""), (1, 1, ""), (2, 0, line + "\nx")}
    assert line_dedup.drop_shared_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
