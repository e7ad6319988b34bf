"""A hand-worked settlement: one file with a control row and fourteen
detail lines (made up for the tests), covering a promotion, tax, shipping
tax, fees, withheld tax with no principal line, a null shipment id, a
refund and an unparseable date. Expected values are worked out by hand."""

from __future__ import annotations

from settlekit.sources.tables import RAW_LINE_SCHEMA, REPORT_COLUMNS

# (type, order, shipment, sku, amount type, description, amount, qty, posted yyyy-mm-dd)
LINES = [
    ("Order", "A", "sh1", "K1", "ItemPrice", "Principal", "100.00", "2", "2025-01-30"),
    ("Order", "A", "sh1", "K1", "Promotion", "Principal", "-20.00", None, "2025-01-30"),
    ("Order", "A", "sh1", "K1", "ItemPrice", "Tax", "10.00", "2", "2025-01-30"),
    ("Order", "A", "sh1", "K1", "ItemPrice", "Shipping", "5.00", "2", "2025-01-30"),
    ("Order", "A", "sh1", "K1", "ItemPrice", "ShippingTax", "0.65", "2", "2025-01-30"),
    ("Order", "A", "sh1", "K1", "ItemFees", "Commission", "-12.00", "2", "2025-01-30"),
    ("Order", "B", "sh2", "K2", "ItemWithheldTax", "MarketplaceFacilitatorTax-Principal", "-3.00", "1", "2025-01-31"),
    ("Order", "B", "sh2", "K2", "ItemWithheldTax", "MarketplaceFacilitatorTax-Shipping", "-0.40", "1", "2025-01-31"),
    ("Order", "C", "sh3", "K9", "ItemPrice", "Principal", "30.00", "1", "2025-01-31"),
    ("Order", "C", "sh3", "K9", "ItemPrice", "Shipping", "4.00", "1", "2025-01-31"),
    ("Order", "D", None, "K1", "ItemPrice", "Principal", "7.00", "1", "2025-01-31"),
    ("Order", "E", "sh5", "K3", "ItemPrice", "Principal", "50.00", "4", "2025-02-01"),
    ("Refund", "A", "sh1", "K1", "ItemPrice", "Principal", "-40.00", None, "2025-02-02"),
    ("Order", "F", "sh6", "K1", "ItemPrice", "Principal", "9.00", "1", "not-a-date"),
]
CONTROL_TOTAL = "140.25"


def _date(iso: str, profile: str) -> str:
    if profile == "US" or "-" not in iso or iso.count("-") != 2:
        return iso
    y, m, d = iso.split("-")
    return f"{d}.{m}.{y}"


def ledger_rows(profile: str = "US", repeat_block: bool = False) -> list[dict]:
    folder = "us" if profile == "US" else "ca"
    market = "Amazon.com" if profile == "US" else "Amazon.ca"
    source = f"settlements/{folder}/2025-0101-0228_1000.txt"
    start = "2025-01-01 08:00:00 UTC" if profile == "US" else "01.01.2025 08:00:00 UTC"
    rows = [dict.fromkeys(REPORT_COLUMNS) | {
        "settlement_id": 1000, "settlement_start_date": start, "settlement_end_date": start,
        "deposit_date": start, "total_amount": CONTROL_TOTAL, "currency": "USD",
        "source_file": source, "line_no": 1}]
    for i, (tt, order, ship, sku, at, desc, amt, qty, posted) in enumerate(LINES, start=2):
        rows.append(dict.fromkeys(REPORT_COLUMNS) | {
            "settlement_id": 1000, "transaction_type": tt, "order_id": order, "shipment_id": ship,
            "sku": sku, "marketplace_name": market, "amount_type": at, "amount_description": desc,
            "amount": amt, "quantity_purchased": qty, "posted_date": _date(posted, profile),
            "source_file": source, "line_no": i})
    if repeat_block:
        rows += [dict(r) for r in rows[2:6]]
    return rows


def ledger(spark, profile: str = "US", repeat_block: bool = False):
    return spark.createDataFrame(ledger_rows(profile, repeat_block), RAW_LINE_SCHEMA)


def sku_map(spark):
    rows = [("K1", "OLD", 1), ("K2", "M1", 2), ("K3", "M3", 3), (" K1 ", "M1", 4)]
    return spark.createDataFrame(rows, "channel_sku string, sku_backup string, row_no bigint")


def cost_sheet(spark, rows):
    names = ["sku", "product_name", "brand", "category", "supplier_code", "origin", "hs_code",
             "unit_weight_kg", "carton_qty", "fob_usd", "cost"]
    data = [tuple([sku] + [""] * 9 + [cost, row_no]) for sku, cost, row_no in rows]
    return spark.createDataFrame(data, ", ".join(f"{n} string" for n in names) + ", row_no bigint")


def tax_report(spark):
    rows = [("A", "State", "Alberta", 1), ("A", "State", "Ontario", 2), ("A", "Country", "Canada", 3),
            ("B", "State", "Quebec", 4), ("C", "State", "Yukon", 5)]
    return spark.createDataFrame(
        [(o, lvl, name, "M", "SHIPMENT", "2025-01-30", "X", "0", "0.00", "0", "GST", r) for o, lvl, name, r in rows],
        "order_id string, jurisdiction_level string, jurisdiction_name string, marketplace_id string, "
        "transaction_type string, tax_calculation_date string, ship_to_postal_code string, "
        "taxable_amount string, tax_amount string, tax_rate string, tax_type string, row_no bigint")
