"""File round trips and the edge cases of settlement, sheet and tax files."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

import golden
from settlekit.operators import dimensions, imports, ingest, ledger, orders, tax
from settlekit.sources import files
from settlekit.sources.tables import REPORT_COLUMNS, MissingColumns
from settlekit.sources.writers import write_reports


def _write(path: str, text: str) -> str:
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="settlekit-test-")


def _tsv(rows, header=REPORT_COLUMNS, dash=True):
    head = "\t".join(h.replace("_", "-") if dash else h for h in header)
    body = ["\t".join("" if r.get(c) is None else str(r[c]) for c in header) for r in rows]
    return "\n".join([head] + body) + "\n"


def test_settlement_file_round_trip_numbers_lines(spark, folder):
    rows = golden.ledger_rows("US")
    us = os.path.join(folder, "us")
    os.makedirs(us)
    path = _write(os.path.join(us, "s1.txt"), _tsv(rows))
    got = files.read_settlement_files(spark, path)
    assert got.count() == len(rows)
    by_line = {r.line_no: r for r in got.collect()}
    assert by_line[1].total_amount == golden.CONTROL_TOTAL and by_line[1].transaction_type is None
    assert by_line[2].amount == "100.00" and by_line[15].posted_date == "not-a-date"
    assert ledger.reconcile_settlements(got).collect()[0].is_balanced is True


def test_reordered_columns_bind_by_name(spark, folder):
    rows = golden.ledger_rows("US")
    us = os.path.join(folder, "us")
    os.makedirs(us)
    cols = list(reversed(REPORT_COLUMNS))
    a = _write(os.path.join(us, "a.txt"), _tsv(rows))
    b = _write(os.path.join(us, "b.txt"), _tsv(rows, header=cols))
    got = files.read_settlement_files(spark, [a, b])
    per_file = {r.source_file.rsplit("/", 1)[1]: r.total for r in
                got.groupBy("source_file").agg(F.sum(F.col("amount").try_cast("decimal(18,2)")).alias("total")).collect()}
    assert per_file["a.txt"] == per_file["b.txt"] == D("140.25")


def test_header_missing_a_report_column_fails(spark, folder):
    path = _write(os.path.join(folder, "bad.txt"), "settlement-id\tamount\n1\t2.00\n")
    with pytest.raises(MissingColumns):
        files.read_settlement_files(spark, path)


def test_text_stays_text_and_quotes_unescape(spark, folder):
    rows = golden.ledger_rows("US")[:3]
    rows[1] = dict(rows[1], sku="007", amount_description='"Principal ""x"""')
    rows[2] = dict(rows[2], sku="NA")
    us = os.path.join(folder, "us")
    os.makedirs(us)
    got = files.read_settlement_files(spark, _write(os.path.join(us, "q.txt"), _tsv(rows)))
    vals = {r.line_no: (r.sku, r.amount_description) for r in got.collect()}
    assert vals[2] == ("007", 'Principal "x"') and vals[3][0] == "NA"


def test_tax_report_headers_normalised_and_required(spark, folder):
    ok = _write(os.path.join(folder, "tax.csv"),
                " Order ID ,Jurisdiction Level,Jurisdiction  Name,Tax Amount\nA,State,Ontario,1.30\nA,Country,Canada,0\n")
    df = files.read_tax_report_file(spark, ok)
    assert {"order_id", "jurisdiction_level", "jurisdiction_name", "row_no"} <= set(df.columns)
    assert [(r.order_id, r.jurisdiction) for r in tax.order_jurisdictions(df).collect()] == [("A", "Ontario")]
    bad = _write(os.path.join(folder, "bad.csv"), "Order ID,Level\nA,State\n")
    with pytest.raises(MissingColumns):
        files.read_tax_report_file(spark, bad)


def test_sheet_headers_any_case_and_last_row_wins(spark, folder):
    path = _write(os.path.join(folder, "map.csv"), "Channel_SKU,SKU_Backup\nK1,OLD\n K1 ,NEW\n,M9\n")
    sheet = files.read_sheet(spark, path)
    assert [(r.channel_sku, r.master_sku, r.row_no) for r in dimensions.sku_mapping(sheet).collect()] == [
        ("K1", "NEW", 2)]


def test_cost_sheet_bad_costs_are_zero_and_flagged(spark):
    sheet = golden.cost_sheet(spark, [("A", "$5", 1), ("B", "1,234.5", 2), ("C", "", 3), ("D", " 7 ", 4),
                                      ("E", "-1.25", 5), ("A", "n/a", 6)])
    got = {r.sku: (r.cost, r.invalid) for r in dimensions.cost_lookup(sheet).collect()}
    assert got == {"A": (D("0"), True), "B": (D("0"), True), "C": (D("0"), False), "D": (D("7"), False),
                   "E": (D("-1.25"), False)}


def test_cost_sheet_needs_eleven_columns(spark, folder):
    from settlekit.sources.tables import open_tables
    narrow = spark.createDataFrame([tuple(["x"] * 10) + (1,)], ", ".join(f"c{i} string" for i in range(10)) + ", row_no bigint")
    narrow.write.parquet(os.path.join(folder, "landed_costs.parquet"))
    with pytest.raises(MissingColumns):
        open_tables(spark, folder).landed_costs


def test_writers_partition_by_month_and_never_overwrite(spark, folder):
    det = orders.order_details(golden.ledger(spark, "US"), dimensions.sku_mapping(golden.sku_map(spark)), "US")
    out = os.path.join(folder, "reports")
    write_reports({"order_details": det}, out)
    with pytest.raises(AnalysisException):
        write_reports({"order_details": det.where("month = '202501'")}, out)
    assert {"month=202501", "month=202502"} <= set(os.listdir(os.path.join(out, "order_details")))
    back = spark.read.parquet(os.path.join(out, "order_details"))
    assert back.count() == det.count()


def test_canadian_date_formats_and_unpadded_days(spark):
    rows = golden.ledger_rows("CA")
    rows[2] = dict(rows[2], posted_date="5.3.2025")
    raw = spark.createDataFrame(rows, golden.RAW_LINE_SCHEMA)
    months = {r.month for r in ledger.profile_lines(raw, "CA").collect()}
    assert "202503" in months and "202501" in months


def test_negative_quantity_rate_is_zero_and_zero_shipping_adds_no_row(spark):
    rows = golden.ledger_rows("US")[:2]
    rows[1] = dict(rows[1], quantity_purchased="-2")
    rows.append(dict(rows[1], line_no=30, amount_description="Shipping", amount="3.00"))
    rows.append(dict(rows[1], line_no=31, amount_description="Shipping", amount_type="Promotion", amount="-3.00"))
    raw = spark.createDataFrame(rows, golden.RAW_LINE_SCHEMA)
    mapping = dimensions.sku_mapping(golden.sku_map(spark))
    det = orders.order_details(raw, mapping, "US")
    costs = dimensions.product_costs(mapping, dimensions.cost_lookup(golden.cost_sheet(spark, [])),
                                     dimensions.cost_lookup(golden.cost_sheet(spark, [])), "US")
    out = imports.order_import(det, costs, "US").collect()
    assert [(r.master_sku, r.total_qty, r.product_rate, r.is_shipping) for r in out] == [("M1", -2, D("0.00"), False)]


def test_principal_with_null_quantity_counts_zero_without_fallback(spark):
    rows = golden.ledger_rows("US")[:2]
    rows[1] = dict(rows[1], quantity_purchased=None)
    rows.append(dict(rows[1], line_no=40, amount_type="ItemWithheldTax",
                     amount_description="MarketplaceFacilitatorTax-Principal", amount="-1.00", quantity_purchased="5"))
    raw = spark.createDataFrame(rows, golden.RAW_LINE_SCHEMA)
    det = orders.order_details(raw, dimensions.sku_mapping(golden.sku_map(spark)), "US").collect()
    assert [r.qty for r in det] == [0]


def test_same_key_in_two_files_counts_each_file(spark):
    a = golden.ledger_rows("US")
    b = [dict(r, source_file=r["source_file"].replace("1000", "2000")) for r in a]
    raw = spark.createDataFrame(a + b, golden.RAW_LINE_SCHEMA)
    fb = orders.fallback_quantities(raw).filter(F.col("order_id") == "B").collect()
    assert sorted(r.fallback_quantity for r in fb) == [2, 2]


def test_refund_without_shipment_is_left_out(spark):
    rows = golden.ledger_rows("US")
    rows[13] = dict(rows[13], shipment_id=None)
    raw = spark.createDataFrame(rows, golden.RAW_LINE_SCHEMA)
    assert orders.refund_amounts(raw, "US").count() == 0
    kept = orders.refund_amounts(raw, "US", keep_missing_shipment=True).collect()
    assert [(r.order_id, r.shipment_id, r.total_amount) for r in kept] == [("A", None, D("-40.00"))]


def test_no_tax_report_gives_blank_codes(spark):
    det = orders.order_details(golden.ledger(spark, "CA"), dimensions.sku_mapping(golden.sku_map(spark)), "CA")
    assert {(r.tax_location, r.tax_code) for r in det.collect()} == {("", "")}


def test_ingest_quarantines_with_first_failing_reason(spark):
    rows = golden.ledger_rows("US")
    rows[2] = dict(rows[2], amount="12,34", quantity_purchased="x")
    rows[3] = dict(rows[3], quantity_purchased="2.5")
    raw = spark.createDataFrame(rows, golden.RAW_LINE_SCHEMA)
    q = {r.line_no: r.reason for r in ledger.quarantine_bad_lines(raw).collect()}
    assert q == {3: "bad_amount", 4: "bad_quantity", 15: "bad_date"}
    assert ingest.typed_ledger(raw).count() == 14 - 3
