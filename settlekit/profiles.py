"""Marketplace profiles and the accounting rules that differ between them.

A ``Profile`` holds everything that separates the US account from the
Canadian one, so every job is one pipeline parameterised by a profile.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from settlekit.functions.dates import CA_DATE, US_DATE

# Money components (``description:amount type``) folded into each order measure.
PRODUCT_AMOUNT = ("Principal:ItemPrice", "Principal:Promotion")
PRODUCT_TAX = (
    "Tax:ItemPrice",
    "MarketplaceFacilitatorTax-Principal:ItemWithheldTax",
    "MarketplaceFacilitatorVAT-Principal:ItemWithheldTax",
    "LowValueGoodsTax-Principal:ItemWithheldTax",
)
SHIPPING = ("Shipping:ItemPrice", "Shipping:Promotion")
GIFTWRAP = ("GiftWrap:ItemPrice", "GiftWrap:Promotion")
GIFTWRAP_TAX = ("GiftWrapTax:ItemPrice", "MarketplaceFacilitatorTax-Other:ItemWithheldTax")
PRINCIPAL = "Principal:ItemPrice"

# Shipping tax on Canadian orders; a ``ShippingTax:ItemPrice`` line counts as ``Shipping:Tax``.
CA_SHIPPING_TAX = ("Shipping:Tax", "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax")
CA_SHIPPING_TAX_ALIAS = ("ShippingTax:ItemPrice", "Shipping:Tax")

# Every shipping tax component, for the full shipping tax variant of US order amounts.
FULL_SHIPPING_TAX = (
    "ShippingTax:ItemPrice",
    "MarketplaceFacilitatorTax-Shipping:ItemWithheldTax",
    "MarketplaceFacilitatorVATTax-Shipping:ItemWithheldTax",
    "LowValueGoodsTax-Shipping:ItemWithheldTax",
    "MarketplaceFacilitatorVAT-Shipping:ItemWithheldTax",
)

# Canadian sales tax code by upper-cased province; anything else maps to ''.
TAX_CODES = {
    "MANITOBA": "GST",
    "SASKATCHEWAN": "GST",
    "ALBERTA": "GST",
    "QUEBEC": "GST",
    "BRITISH COLUMBIA": "GST",
    "NUNAVUT": "GST",
    "NORTHWEST TERRITORIES": "GST",
    "YUKON TERRITORY": "GST",
    "NEW BRUNSWICK": "HST NB 2016",
    "ONTARIO": "HST ON",
    "NOVA SCOTIA": "HST NS 2025",
    "PRINCE EDWARD ISLAND": "HST PEI",
    "NEWFOUNDLAND AND LABRADOR": "HST NL 2016",
}


@dataclass(frozen=True)
class Profile:
    name: str
    marketplace: str
    date_format: str
    order_amount_types: tuple[str, ...]
    shipping_tax: tuple[str, ...]
    relabel_shipping_tax: bool
    unknown_cost_is_zero: bool
    by_tax_code: bool


US = Profile(
    name="US",
    marketplace="Amazon.com",
    date_format=US_DATE,
    order_amount_types=("ItemPrice", "ItemWithheldTax", "Promotion"),
    shipping_tax=(),
    relabel_shipping_tax=False,
    unknown_cost_is_zero=False,
    by_tax_code=False,
)

CA = Profile(
    name="CA",
    marketplace="Amazon.ca",
    date_format=CA_DATE,
    order_amount_types=("ItemPrice", "ItemWithheldTax", "Promotion", "Tax"),
    shipping_tax=CA_SHIPPING_TAX,
    relabel_shipping_tax=True,
    unknown_cost_is_zero=True,
    by_tax_code=True,
)

PROFILES = {"US": US, "CA": CA}


def profile(p: str | Profile) -> Profile:
    return p if isinstance(p, Profile) else PROFILES[p.upper()]


@dataclass(frozen=True)
class DateRange:
    """Optional inclusive report range; either end may be open."""

    start: date | None = None
    end: date | None = None


ALL_DATES = DateRange()
