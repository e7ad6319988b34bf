"""Order and refund lines: components folded into amounts, units and SKUs.

An order line is keyed by ``(source_file, month, order_id, shipment_id,
sku)``. Its ledger lines are price, promotion, tax, shipping and gift-wrap
components; one aggregate folds them into the report measures with
conditional sums (no pivot, so one exchange).

Plan shape. The ledger lines of orders are hash-partitioned once on the
order key without month, ``(source_file, order_id, shipment_id, sku)``.
Copies of a line share that key, so de-duplication, the amount aggregate
(which adds month to the key), the fallback-quantity aggregate and the join
between them all reuse that one partitioning: a single shuffle of the fact
data for the whole order-details pipeline. The SKU mapping is joined by
broadcast after a size check, which also keeps a hot SKU from piling onto
one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from settlekit.functions.dates import month_of, parse_date
from settlekit.functions.joins import lookup
from settlekit.functions.money import money_sum, sum_if, tax_rate_text, ratio_or_null, tax_code
from settlekit.functions.text import MONEY, component, is_plain_money, money, whole_number
from settlekit.operators.ledger import distinct_lines, in_range, is_detail
from settlekit.profiles import (
    ALL_DATES, CA_SHIPPING_TAX_ALIAS, FULL_SHIPPING_TAX, GIFTWRAP, GIFTWRAP_TAX, PRINCIPAL,
    PRODUCT_AMOUNT, PRODUCT_TAX, SHIPPING, DateRange, Profile, profile as as_profile,
)

ORDER_KEY = ["source_file", "order_id", "shipment_id", "sku"]
LINE_KEY = ["source_file", "month", "order_id", "shipment_id", "sku"]
AMOUNT_COLUMNS = ["product_amount", "product_tax", "tax_rate", "shipping", "shipping_tax",
                  "total_shipping", "giftwrap", "giftwrap_tax", "total_amount"]

# Ledger lines that one task de-duplicates, so that its memory does not follow
# the size of the ledger.
LINES_PER_TASK = 500_000


def by_order_key(lines: DataFrame, total: int) -> DataFrame:
    """``lines`` hash-partitioned on the order key. Of a large ledger (``total``
    lines) the partitions have a number of their own: left to itself, Spark joins
    them by their compressed size, which says little about the memory they take."""
    if total <= LINES_PER_TASK * 4:
        return lines.repartition(*ORDER_KEY)
    usual = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return lines.repartition(max(usual, -(-total // LINES_PER_TASK)), *ORDER_KEY)


def transaction_ledger(raw: DataFrame, transaction_type: str = "Order",
                       require_shipment: bool = True) -> DataFrame:
    """Distinct detail lines of one transaction type with a full order key,
    hash-partitioned on the order key (see the module notes)."""
    cond = (is_detail() & (F.col("transaction_type") == transaction_type)
            & F.col("order_id").isNotNull() & F.col("sku").isNotNull())
    if require_shipment:
        cond = cond & F.col("shipment_id").isNotNull()
    cols = ORDER_KEY + ["line_no", "marketplace_name", "amount_type", "amount_description",
                        "amount", "posted_date", "quantity_purchased"]
    return distinct_lines(by_order_key(raw.filter(cond).select(*cols), raw.count()))


def _order_line_parts(prof: Profile, rng: DateRange, amount_types: tuple[str, ...] | None,
                      relabel: bool | None):
    """(condition, month, component) defining a profile's report lines."""
    types = prof.order_amount_types if amount_types is None else amount_types
    relabel = prof.relabel_shipping_tax if relabel is None else relabel
    posted = parse_date("posted_date", prof.date_format)
    cond = ((F.col("marketplace_name") == prof.marketplace) & is_plain_money("amount")
            & in_range(posted, rng) & F.col("amount_type").isNotNull()
            & F.col("amount_description").isNotNull())
    if types:
        cond = cond & F.col("amount_type").isin(*types)
    comp = component("amount_description", "amount_type")
    if relabel:
        old, new = CA_SHIPPING_TAX_ALIAS
        comp = F.when(comp == old, F.lit(new)).otherwise(comp)
    return cond, month_of(posted), comp


def order_lines(ledger: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES,
                amount_types: tuple[str, ...] | None = None,
                relabel: bool | None = None) -> DataFrame:
    """Lines of a profile's order (or refund) report: its marketplace, plain
    money, a posted date in its format inside the range, known component.
    Adds ``value``, ``month``, ``component`` and ``qty``."""
    cond, month, comp = _order_line_parts(as_profile(prof), rng, amount_types, relabel)
    return ledger.filter(cond).select(
        *ORDER_KEY, "line_no", month.alias("month"), comp.alias("component"),
        money("amount").alias("value"), whole_number("quantity_purchased").alias("qty"))


def _in(components) -> Column:
    return F.col("component").isin(*components) if components else F.lit(False)


def _measure_aggs(shipping_tax=(), with_units: bool = False, when: Column | None = None) -> list[Column]:
    """Conditional sums of the order measures over component lines."""
    def part(components):
        hit = _in(components) if when is None else (_in(components) & when)
        return sum_if(hit, "value")
    aggs = [
        part(PRODUCT_AMOUNT).alias("product_amount"),
        part(PRODUCT_TAX).alias("product_tax"),
        part(SHIPPING).alias("shipping"),
        (part(shipping_tax) if shipping_tax else F.lit(0).cast(MONEY)).alias("shipping_tax"),
        part(GIFTWRAP).alias("giftwrap"),
        part(GIFTWRAP_TAX).alias("giftwrap_tax"),
    ]
    if with_units:
        principal = F.col("component") == PRINCIPAL
        aggs += [F.count(F.when(principal, 1)).alias("principal_lines"),
                 F.coalesce(F.sum(F.when(principal, F.coalesce("qty", F.lit(0)))), F.lit(0))
                 .cast("bigint").alias("principal_qty")]
    return aggs


def _finish_amounts(folded: DataFrame, numeric_rate: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    rate = (ratio_or_null("product_tax", "product_amount") if numeric_rate
            else tax_rate_text("product_tax", "product_amount"))
    return folded.select(
        *LINE_KEY, "product_amount", "product_tax", rate.alias("tax_rate"), "shipping",
        "shipping_tax", (F.col("shipping") + F.col("shipping_tax")).cast(MONEY).alias("total_shipping"),
        "giftwrap", "giftwrap_tax",
        (F.col("product_amount") + F.col("product_tax") + F.col("giftwrap") + F.col("giftwrap_tax"))
        .cast(MONEY).alias("total_amount"), *extra)


def fold_amounts(lines: DataFrame, shipping_tax=(), numeric_rate: bool = False,
                 with_units: bool = False) -> DataFrame:
    """Fold component lines into the order measures per line key.

    ``with_units`` also returns ``principal_lines`` and ``principal_qty``
    (units over ``Principal:ItemPrice`` lines, null as 0)."""
    folded = lines.groupBy(*LINE_KEY).agg(*_measure_aggs(shipping_tax, with_units))
    extra = ("principal_lines", "principal_qty") if with_units else ()
    return _finish_amounts(folded, numeric_rate, extra)


def order_amounts(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES) -> DataFrame:
    """Per month and order line, product, tax, shipping and gift-wrap amounts.
    US shipping tax is 0; Canada sums its shipping tax components."""
    prof = as_profile(prof)
    lines = order_lines(transaction_ledger(raw, "Order"), prof, rng)
    return fold_amounts(lines, shipping_tax=prof.shipping_tax)


def refund_amounts(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES,
                   keep_missing_shipment: bool = False) -> DataFrame:
    """Refunded order lines of any amount type, signs as posted, shipping
    tax 0. Refund lines with no shipment id are left out unless
    ``keep_missing_shipment``, which keeps them under a null shipment id."""
    ledger = transaction_ledger(raw, "Refund", require_shipment=not keep_missing_shipment)
    lines = order_lines(ledger, prof, rng, amount_types=(), relabel=False)
    return fold_amounts(lines)


def full_shipping_tax_order_amounts(raw: DataFrame, rng: DateRange = ALL_DATES) -> DataFrame:
    """US order amounts with shipping tax from every shipping tax component
    and ``tax_rate`` as an unrounded double (null when no product amount)."""
    lines = order_lines(transaction_ledger(raw, "Order"), "US", rng)
    return fold_amounts(lines, shipping_tax=FULL_SHIPPING_TAX, numeric_rate=True)


def order_quantities(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES) -> DataFrame:
    """Units sold per month and order line, from its principal price lines."""
    lines = order_lines(transaction_ledger(raw, "Order"), prof, rng)
    return (lines.filter(F.col("component") == PRINCIPAL).groupBy(*LINE_KEY)
            .agg(F.coalesce(F.sum(F.coalesce("qty", F.lit(0))), F.lit(0)).cast("bigint").alias("quantity")))


def fallback_from_ledger(ledger: DataFrame) -> DataFrame:
    """Units per file and order line from its withheld-tax lines (any date
    or marketplace). Two such lines for one unit count it twice."""
    return (ledger.filter(F.col("amount_type") == "ItemWithheldTax")
            .groupBy(*ORDER_KEY)
            .agg(F.coalesce(F.sum(F.coalesce(whole_number("quantity_purchased"), F.lit(0))), F.lit(0))
                 .cast("bigint").alias("fallback_quantity"),
                 F.count(F.lit(1)).alias("withheld_lines")))


def fallback_quantities(raw: DataFrame) -> DataFrame:
    return fallback_from_ledger(transaction_ledger(raw, "Order")).drop("withheld_lines")


def amounts_with_units(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES) -> DataFrame:
    """Order amounts with ``qty`` resolved: principal units when the line has
    a principal line (null quantity counts 0, no fallback), else the
    fallback units of its file and order key, else 0. Keeps
    ``principal_lines``, ``fallback_quantity`` and ``withheld_lines``.

    One scan and one shuffle: the order lines are partitioned on the order
    key; a single aggregate per (order key, month) carries both the report
    measures of the lines in the report and the withheld-tax units of every
    withheld-tax line (those outside the report, with an invalid date or
    another marketplace, fall in a null month). The fallback per order key
    is summed from that small aggregate and joined back on the same
    partitioning."""
    prof = as_profile(prof)
    cond, month, comp = _order_line_parts(prof, rng, None, None)
    withheld = F.col("amount_type") == "ItemWithheldTax"
    lines = (transaction_ledger(raw, "Order").filter(cond | withheld)
             .select(*ORDER_KEY, F.when(cond, month).alias("month"), F.when(cond, comp).alias("component"),
                     F.when(cond, money("amount")).alias("value"),
                     whole_number("quantity_purchased").alias("qty"), withheld.alias("withheld")))
    grouped = lines.groupBy(*LINE_KEY).agg(
        *_measure_aggs(prof.shipping_tax, with_units=True),
        F.coalesce(F.sum(F.when(F.col("withheld"), F.coalesce("qty", F.lit(0)))), F.lit(0))
        .cast("bigint").alias("fb_qty"),
        F.count(F.when(F.col("withheld"), 1)).alias("fb_lines"))
    # The window's partition is one order key's few months; the rows are
    # already hash-partitioned on that key, so it adds no exchange.
    key = Window.partitionBy(*ORDER_KEY)
    withheld_lines = F.sum("fb_lines").over(key)
    with_fallback = (grouped.withColumn("withheld_lines", withheld_lines)
                     .withColumn("fallback_quantity",
                                 F.when(F.col("withheld_lines") > 0, F.sum("fb_qty").over(key)).cast("bigint")))
    amounts = _finish_amounts(with_fallback.filter(F.col("month").isNotNull()),
                              extra=("principal_lines", "principal_qty", "fallback_quantity", "withheld_lines"))
    qty = (F.when(F.col("principal_lines") > 0, F.col("principal_qty"))
           .otherwise(F.coalesce("fallback_quantity", F.lit(0))))
    return amounts.withColumn("qty", qty.cast("bigint")).withColumn(
        "withheld_lines", F.when(F.col("withheld_lines") > 0, F.col("withheld_lines")))


def missing_qty_keys(raw: DataFrame, prof: Profile | str, rng: DateRange = ALL_DATES) -> DataFrame:
    """Order lines with no principal line that month, and whether the
    fallback has units for them."""
    return (amounts_with_units(raw, prof, rng).filter(F.col("principal_lines") == 0)
            .select(*LINE_KEY, F.col("fallback_quantity").isNotNull().alias("has_fallback")))


def with_master_sku(details: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``master_sku`` looked up from the ledger SKU, compared exactly."""
    dim = mapping.select(F.col("channel_sku").alias("sku"), "master_sku")
    return lookup(details, dim, "sku")


def order_details(raw: DataFrame, mapping: DataFrame, prof: Profile | str,
                  rng: DateRange = ALL_DATES, jurisdictions: DataFrame | None = None,
                  keep_diagnostics: bool = False) -> DataFrame:
    """The order details report: amounts, units and master SKU per order
    line; the Canadian profile adds ship-to province and tax code."""
    prof = as_profile(prof)
    det = with_master_sku(amounts_with_units(raw, prof, rng), mapping)
    cols = LINE_KEY + AMOUNT_COLUMNS + ["qty", "master_sku"]
    if prof.by_tax_code:
        juris = (jurisdictions.select("order_id", F.col("jurisdiction").alias("tax_location"))
                 if jurisdictions is not None else None)
        if juris is not None:
            det = det.join(juris, "order_id", "left")
            det = det.withColumn("tax_location", F.coalesce("tax_location", F.lit("")))
        else:
            det = det.withColumn("tax_location", F.lit(""))
        det = det.withColumn("tax_code", tax_code("tax_location"))
        cols += ["tax_location", "tax_code"]
    if keep_diagnostics:
        cols += ["principal_lines", "fallback_quantity", "withheld_lines"]
    return det.select(*cols)


def flat_rate_tax_estimate(raw: DataFrame, product_rate: str = "0.1",
                           shipping_rate: str = "0.05") -> DataFrame:
    """Per US order ledger line, a flat-rate estimate: the amount taxed at
    ``product_rate`` as product and at ``shipping_rate`` as shipping."""
    cond = (is_detail() & (F.col("transaction_type") == "Order")
            & (F.col("marketplace_name") == "Amazon.com")
            & F.col("amount_type").isin("ItemPrice", "ItemWithheldTax", "Promotion"))
    lines = distinct_lines(raw.filter(cond).select(
        "source_file", "line_no", "order_id", "shipment_id", "sku", "amount_type", "amount_description",
        "amount"))
    amt = F.coalesce(money("amount"), F.lit(0).cast(MONEY))
    prate = F.lit(Decimal(product_rate))
    srate = F.lit(Decimal(shipping_rate))
    out = lines.select("source_file", "line_no", "order_id", "shipment_id", "sku",
                       component("amount_description", "amount_type").alias("component"),
                       amt.alias("line_amount"))
    return out.select(
        "*",
        F.col("line_amount").alias("product_amount"),
        (F.col("line_amount") * prate).cast("decimal(20,3)").alias("product_tax"),
        (F.col("line_amount") + F.col("line_amount") * prate).cast("decimal(20,3)").alias("total_amount"),
        F.col("line_amount").alias("shipping"),
        (F.col("line_amount") * srate).cast("decimal(20,3)").alias("shipping_tax"),
        (F.col("line_amount") + F.col("line_amount") * srate).cast("decimal(20,3)").alias("total_shipping"),
        ratio_or_null(F.col("line_amount") * prate, "line_amount").alias("tax_rate"),
    ).select("source_file", "line_no", "order_id", "shipment_id", "sku", "component", "line_amount",
             "product_amount", "product_tax", "total_amount", "shipping", "shipping_tax",
             "total_shipping", "tax_rate")


def facilitator_tax_check(raw: DataFrame, rng: DateRange = ALL_DATES) -> DataFrame:
    """US order lines whose collected sales tax is not fully withheld by the
    marketplace as facilitator."""
    lines = order_lines(transaction_ledger(raw, "Order"), "US", rng)
    folded = lines.groupBy(*LINE_KEY).agg(
        sum_if(F.col("component") == "Tax:ItemPrice", "value").alias("collected"),
        sum_if(F.col("component") == "MarketplaceFacilitatorTax-Principal:ItemWithheldTax",
               "value").alias("withheld"))
    net = (F.col("collected") + F.col("withheld")).cast(MONEY)
    return folded.select(*LINE_KEY, "collected", "withheld", net.alias("net")).filter(F.col("net") != 0)


def keys_in_several_months(raw: DataFrame, prof: Profile | str) -> DataFrame:
    """Order keys whose rows fall in two or more months."""
    amounts = order_amounts(raw, prof)
    return (amounts.groupBy("order_id", "shipment_id", "sku")
            .agg(F.countDistinct("month").alias("months"), F.min("month").alias("first_month"),
                 F.max("month").alias("last_month"), money_sum("total_amount").alias("total_amount"))
            .filter(F.col("months") >= 2))


def fallback_double_counts(raw: DataFrame, mapping: DataFrame) -> DataFrame:
    """US detail rows whose units came from a fallback group of two or more
    withheld-tax lines."""
    det = order_details(raw, mapping, "US", keep_diagnostics=True)
    return (det.filter((F.col("principal_lines") == 0) & F.col("fallback_quantity").isNotNull()
                       & (F.col("withheld_lines") >= 2))
            .select(*LINE_KEY, "qty", "withheld_lines"))
