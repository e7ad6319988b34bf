"""Exact decimal measures: rounded ratios, rate text and tax codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import MONEY, col_of
from settlekit.profiles import TAX_CODES


def money_sum(c: str | Column) -> Column:
    """Exact sum of ``decimal(18,2)`` values, 0 for an empty or all-null
    group, kept at the report's ``decimal(18,2)``."""
    return F.coalesce(F.sum(col_of(c)), F.lit(0)).cast(MONEY)


def sum_if(cond: Column, value: str | Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, 0 when none do."""
    return money_sum(F.when(cond, col_of(value)))


def tax_rate_text(tax: str | Column, amount: str | Column) -> Column:
    """``tax / amount`` rounded half-even to 2 places, as whole-percent text
    (``'12%'``); ``'0%'`` when the amount is 0. Decimals have no negative
    zero, so a zero tax on a negative amount prints ``'0%'``."""
    tax, amount = col_of(tax).cast(MONEY), col_of(amount).cast(MONEY)
    ratio = F.bround(tax / F.when(amount != 0, amount), 2)
    pct = F.coalesce((ratio * 100).cast("bigint"), F.lit(0))
    return F.concat(pct.cast("string"), F.lit("%"))


def ratio_or_null(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    den = col_of(den)
    return (col_of(num).cast("double") / F.when(den != 0, den).cast("double"))


def unit_rate(amount: str | Column, qty: str | Column) -> Column:
    """``amount / qty`` rounded half-even to 2 places when qty > 0, else 0."""
    amount, qty = col_of(amount).cast(MONEY), col_of(qty)
    rate = F.bround(amount / F.when(qty > 0, qty).cast("decimal(20,0)"), 2)
    return F.coalesce(rate, F.lit(0)).cast(MONEY)


def tax_code(jurisdiction: str | Column) -> Column:
    """Canadian sales tax code of a province name, compared upper-cased
    (accents kept); ``''`` for blank or unknown names."""
    pairs = [F.lit(x) for kv in TAX_CODES.items() for x in kv]
    codes = F.create_map(*pairs)
    return F.coalesce(F.try_element_at(codes, F.upper(col_of(jurisdiction))), F.lit(""))
