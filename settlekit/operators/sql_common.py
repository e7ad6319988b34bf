"""Shared pieces of the reference SQL (DuckDB dialect).

The reference queries restate each job's definition directly in SQL over
the input tables registered as views under their own names; tests run
them with DuckDB and compare with the Spark jobs. They are written for
clarity, not speed, and share nothing with the Spark code but the spec.
"""

from __future__ import annotations

# Unicode white space at either end of a text (RE2 syntax).
WS = r"[\s\p{Z}\x{0B}\x{85}]"


def stripped(col: str) -> str:
    return f"regexp_replace({col}, '^{WS}+|{WS}+$', '', 'g')"


def half_even_div(num: str, den: str) -> str:
    """SQL for integer ``num / den`` rounded half to even (den != 0)."""
    q = f"(abs({num}) // abs({den}))"
    r = f"(abs({num}) % abs({den}))"
    up = f"(CASE WHEN 2 * {r} > abs({den}) OR (2 * {r} = abs({den}) AND {q} % 2 = 1) THEN 1 ELSE 0 END)"
    return f"(sign({num}) * sign({den}) * ({q} + {up}))"


# Distinct detail lines with typed helper columns: ``folder`` (us/ca),
# ``amt`` (plain money or null), ``us_date``/``ca_date`` (parsed in each
# account's format), ``fdate`` (parsed in the file's own format), ``qty``.
LINES = r"""
lines AS (
    SELECT *,
        CASE folder WHEN 'us' THEN us_date WHEN 'ca' THEN ca_date END AS fdate
    FROM (
        SELECT *,
            regexp_extract(source_file, '^(?:.*/)?(us|ca)/', 1) AS folder,
            CASE WHEN regexp_full_match(amount, '-?[0-9]+(\.[0-9]{1,2})?')
                 THEN CAST(amount AS DECIMAL(18,2)) END AS amt,
            CASE WHEN regexp_full_match(posted_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 THEN CAST(try_strptime(posted_date, '%Y-%m-%d') AS DATE) END AS us_date,
            CASE WHEN regexp_full_match(posted_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}')
                 THEN CAST(try_strptime(posted_date, '%d.%m.%Y') AS DATE) END AS ca_date,
            CASE WHEN regexp_full_match(quantity_purchased, '-?[0-9]+(\.0+)?')
                 THEN CAST(regexp_replace(quantity_purchased, '\.0+$', '') AS BIGINT) END AS qty
        FROM (
            SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy_no
            FROM settlement_lines WHERE transaction_type IS NOT NULL
        ) c
        WHERE copy_no = 1
    ) t
)"""

# Control rows, each (source_file, line_no) once.
CONTROLS = r"""
controls AS (
    SELECT *, regexp_extract(source_file, '^(?:.*/)?(us|ca)/', 1) AS folder
    FROM (
        SELECT *, row_number() OVER (PARTITION BY source_file, line_no) AS copy_no
        FROM settlement_lines WHERE transaction_type IS NULL AND total_amount IS NOT NULL
    ) c
    WHERE copy_no = 1
)"""


def profile_base(profile: str) -> str:
    """``base``: lines of a profile report with ``month`` and ``pdate``."""
    d = "us_date" if profile == "US" else "ca_date"
    return f"""
base AS (
    SELECT *, {d} AS pdate, strftime({d}, '%Y%m') AS month
    FROM lines WHERE amt IS NOT NULL AND {d} IS NOT NULL
)"""


def file_base() -> str:
    """``fbase``: lines with plain money and a date valid in the file format."""
    return """
fbase AS (
    SELECT *, strftime(fdate, '%Y%m') AS month FROM lines WHERE amt IS NOT NULL AND fdate IS NOT NULL
)"""


def order_base(profile: str, transaction_type: str = "Order", any_type: bool = False) -> str:
    """``ol``: order (or refund) lines of a profile with component key."""
    d = "us_date" if profile == "US" else "ca_date"
    mp = "Amazon.com" if profile == "US" else "Amazon.ca"
    if any_type:
        types = ""
    elif profile == "US":
        types = "AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion')"
    else:
        types = "AND amount_type IN ('ItemPrice', 'ItemWithheldTax', 'Promotion', 'Tax')"
    comp = "amount_description || ':' || amount_type"
    if profile == "CA" and transaction_type == "Order":
        comp = f"CASE WHEN {comp} = 'ShippingTax:ItemPrice' THEN 'Shipping:Tax' ELSE {comp} END"
    return f"""
ol AS (
    SELECT source_file, line_no, strftime({d}, '%Y%m') AS month, order_id, shipment_id, sku,
           {comp} AS comp, amt, qty
    FROM lines
    WHERE transaction_type = '{transaction_type}' AND marketplace_name = '{mp}'
      AND amt IS NOT NULL AND {d} IS NOT NULL
      AND order_id IS NOT NULL AND shipment_id IS NOT NULL AND sku IS NOT NULL
      AND amount_type IS NOT NULL AND amount_description IS NOT NULL {types}
)"""


def s(*components: str) -> str:
    """Sum of ``amt`` over the named components of ``ol``, 0 if none."""
    names = ", ".join(f"'{c}'" for c in components)
    return f"CAST(sum(CASE WHEN comp IN ({names}) THEN amt ELSE 0 END) AS DECIMAL(18,2))"


def rate_text(tax: str, amount: str) -> str:
    """``tax / amount`` rounded half-even to whole percent, as ``'12%'``."""
    num = f"CAST(round({tax} * 100) AS HUGEINT) * 100"
    den = f"CAST(round({amount} * 100) AS HUGEINT)"
    return (f"(CASE WHEN {amount} = 0 THEN '0%' ELSE "
            f"CAST(CAST({half_even_div(num, den)} AS BIGINT) AS VARCHAR) || '%' END)")


def amounts_select(shipping_tax: str, rate: str = "text") -> str:
    """The measures of an order-amounts table from ``ol`` grouped by key."""
    pa = s("Principal:ItemPrice", "Principal:Promotion")
    pt = s("Tax:ItemPrice", "MarketplaceFacilitatorTax-Principal:ItemWithheldTax",
           "MarketplaceFacilitatorVAT-Principal:ItemWithheldTax", "LowValueGoodsTax-Principal:ItemWithheldTax")
    sh = s("Shipping:ItemPrice", "Shipping:Promotion")
    gw = s("GiftWrap:ItemPrice", "GiftWrap:Promotion")
    gt = s("GiftWrapTax:ItemPrice", "MarketplaceFacilitatorTax-Other:ItemWithheldTax")
    return f"""
folded AS (
    SELECT source_file, month, order_id, shipment_id, sku,
           {pa} AS product_amount, {pt} AS product_tax, {sh} AS shipping,
           {shipping_tax} AS shipping_tax, {gw} AS giftwrap, {gt} AS giftwrap_tax,
           count(CASE WHEN comp = 'Principal:ItemPrice' THEN 1 END) AS principal_lines,
           sum(CASE WHEN comp = 'Principal:ItemPrice' THEN coalesce(qty, 0) END) AS principal_qty
    FROM ol GROUP BY source_file, month, order_id, shipment_id, sku
),
amounts AS (
    SELECT source_file, month, order_id, shipment_id, sku, product_amount, product_tax,
           {rate_text('product_tax', 'product_amount') if rate == 'text'
            else "CASE WHEN product_amount = 0 THEN NULL ELSE CAST(product_tax AS DOUBLE) / CAST(product_amount AS DOUBLE) END"} AS tax_rate,
           shipping, shipping_tax, CAST(shipping + shipping_tax AS DECIMAL(18,2)) AS total_shipping,
           giftwrap, giftwrap_tax,
           CAST(product_amount + product_tax + giftwrap + giftwrap_tax AS DECIMAL(18,2)) AS total_amount,
           principal_lines, principal_qty
    FROM folded
)"""


AMOUNT_COLUMNS = ("source_file, month, order_id, shipment_id, sku, product_amount, product_tax, tax_rate, "
                  "shipping, shipping_tax, total_shipping, giftwrap, giftwrap_tax, total_amount")
