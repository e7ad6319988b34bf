"""Jobs without a fixed SQL answer, checked against brute force, exact
counts, held-out data or their own laws."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from support import data_dir
from settlekit.functions.text import strip
from settlekit.operators import aliases, dimensions, ingest, ledger, ordering, redelivery
from settlekit.plans import jobs
from settlekit.session import run_folder
from settlekit.sources.tables import open_tables

ROOT_SF = "sf0.01"


@pytest.fixture(scope="module")
def root():
    return data_dir(ROOT_SF)


def test_alias_groups_match_brute_force(spark):
    # Made-up mapping rows: a chain, a hub, a self link, blanks and padding.
    rows = [("A", "M1", 1), ("B", "M1", 2), ("B", "M2", 3), ("C", "M2", 4), ("X", "X", 5),
            (" Y ", "M9", 6), ("", "M5", 7), ("Z", " ", 8), ("Q ", "M9", 9), ("P", "p", 10)]
    sku_map = spark.createDataFrame(rows, "channel_sku string, sku_backup string, row_no bigint")
    got = {r.node: (r.family, r.family_size) for r in aliases.sku_alias_groups(sku_map).collect()}
    adj = defaultdict(set)
    for a, b, _ in rows:
        a, b = a.strip(), b.strip()
        if a and b:
            adj[a].add(b)
            adj[b].add(a)
    expected = {}
    for start in adj:
        seen, todo = {start}, [start]
        while todo:
            for nxt in adj[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        expected[start] = (min(seen), len(seen))
    assert got == expected


def test_master_sku_suggestion_recovers_held_out_mappings(spark, root):
    """Hide a fifth of the mapping rows whose SKU carries a known affix and
    check that the suggestions recover most of them."""
    t = open_tables(spark, root)
    full = jobs.mapping_of(t)
    rows = full.collect()
    held = [r for i, r in enumerate(rows) if i % 5 == 0 and r.master_sku and r.master_sku in r.channel_sku]
    held_keys = {r.channel_sku for r in held}
    known = {r.master_sku for r in rows if r.channel_sku not in held_keys}
    held = [r for r in held if r.master_sku in known]
    keep = full.join(spark.createDataFrame([(r.channel_sku,) for r in held], "channel_sku string"),
                     "channel_sku", "left_anti")
    sold = spark.createDataFrame([(r.channel_sku, None, 1.0) for r in held],
                                 "sku string, master_sku string, total_amount double")
    sold = sold.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)"))
    sheet = t.sku_map.where(~strip("channel_sku").isin(*held_keys) | F.col("channel_sku").isNull())
    out = {r.sku: r.suggested_master_sku for r in aliases.master_sku_suggestion(sold, keep, sheet).collect()}
    hits = sum(1 for r in held if out.get(r.channel_sku) == r.master_sku)
    assert held and hits / len(held) >= 0.8


def test_product_names_resolve_skus_that_no_affix_does(spark):
    sheet = spark.createDataFrame([  # invented products
        ("A-1", "M-100", "Orion Lamp Walnut", 1), ("A-2", "M-200", "Orion Lamp Copper", 2), ("A-3", "M-300", "Vega Chair Walnut", 3)],
        "channel_sku string, sku_backup string, product_name string, row_no long")
    sold = spark.createDataFrame([("LAMP.copper", None, 1.0), ("ORION-LAMP", None, 1.0), ("chair-red", None, 1.0), ("A-2-FBA-M-300", None, 1.0)],
                                 "sku string, master_sku string, total_amount double")
    found = aliases.master_sku_suggestion(sold.withColumn("total_amount", F.col("total_amount").cast("decimal(18,2)")),
                                          dimensions.sku_mapping(sheet), sheet)
    assert {r.sku: (r.suggested_master_sku, r.method) for r in found.collect()} == {
        "LAMP.copper": ("M-200", "product_name"), "ORION-LAMP": (None, "none"), "chair-red": (None, "none"),
        "A-2-FBA-M-300": ("M-300", "token_run")}


def test_order_report_positions_are_a_dense_total_order(spark, root):
    out = jobs.order_report_rows(spark, root).collect()
    pos = sorted(r.position for r in out)
    assert pos == list(range(1, len(out) + 1))
    keyed = sorted(out, key=lambda r: r.position)
    keys = [(r.month, r.shipment_id, r.order_id, r.sku, r.source_file) for r in keyed]
    assert keys == sorted(keys)


def test_number_rows_survives_repartitioning(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    out = ordering.number_rows(df.repartition(13), ["k"]).collect()
    assert sorted((r.position, r.k) for r in out) == [(i + 1, i) for i in range(5000)]


def test_ingest_is_idempotent_and_equals_typed_ledger(spark, root):
    raw = open_tables(spark, root).settlement_lines
    out = run_folder(spark, "test-ingest")
    first = ingest.ingest(raw, out)
    once = sorted(ingest.read_ledger(spark, first["ledger"]).collect())
    ingest.ingest(raw, out)
    twice = sorted(ingest.read_ledger(spark, first["ledger"]).collect())
    assert once == twice == sorted(ingest.typed_ledger(raw).collect())
    assert len(once) == ledger.detail_lines(raw, ledger.line_failure().isNull()).count()


def test_merge_redelivered_is_idempotent(spark, root):
    t = open_tables(spark, root)
    out = run_folder(spark, "test-merge")
    paths = redelivery.merge_arrivals(spark, t.settlement_lines, t.file_arrivals, out)
    first = sorted(redelivery.read_merged(spark, paths["ledger"]).collect())
    redelivery.merge_arrivals(spark, t.settlement_lines, t.file_arrivals, out)
    again = sorted(redelivery.read_merged(spark, paths["ledger"]).collect())
    assert first == again
    arrived = [r[0] for r in t.file_arrivals.select("source_file").distinct().collect()]
    expected = ledger.detail_lines(t.settlement_lines, F.col("source_file").isin(arrived)).count()
    assert len(first) == expected
