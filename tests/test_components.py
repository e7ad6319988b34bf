"""Connected components, also of long chains and of a node with many links."""

from __future__ import annotations

import random

from settlekit.operators import components
from settlekit.operators.aliases import sku_alias_groups
from settlekit.operators.components import connected_components


def by_search(links):
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    root = {}
    for start in sorted(near):
        todo = [] if start in root else [start]
        while todo:
            n = todo.pop()
            if n not in root:
                root[n] = start
                todo += near[n]
    return {n: r for n, r in root.items() if n != r}


def test_components_equal_a_plain_search(spark):
    rng = random.Random(3)
    chain = [(i, i + 1) for i in range(1000, 1400)]
    hub = [(5000, n) for n in range(5001, 8000)]
    other = [(rng.randrange(400), rng.randrange(400)) for _ in range(250)]
    links = chain + hub + other + [(9, 9)] + hub[:10]
    rng.shuffle(links)
    links = [p if rng.random() < 0.5 else p[::-1] for p in links]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(got) == len({r["node"] for r in got})
    assert {r["node"]: r["root"] for r in got} == by_search(links)


def test_links_that_all_lead_to_the_least_node_are_left_as_they_are(spark, monkeypatch):
    monkeypatch.delattr(components, "_star")
    links = [(n, n % 3) for n in range(3, 60)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == links


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "a string, b string")).collect() == []


def test_a_chain_of_a_thousand_links_is_one_family(spark):
    rows = [(f"S{i:04d}", f"S{i + 1:04d}") for i in range(1000)] + [("alone", "alone"), (" ", "x"), (None, "y")]
    got = {r["node"]: (r["family"], r["family_size"])
           for r in sku_alias_groups(spark.createDataFrame(rows, "channel_sku string, sku_backup string")).collect()}
    assert got.pop("alone") == ("alone", 1)
    assert set(got.values()) == {("S0000", 1001)} and len(got) == 1001
