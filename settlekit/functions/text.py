"""Text predicates and cleaners shared by every job.

All helpers return Spark ``Column`` expressions so that they stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (no-break space included), the
# same characters Python's ``str.strip`` removes from sheet cells.
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"

# A plain decimal: optional minus sign, digits, optional point and digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# Money as written in settlement files: at most two decimal places.
PLAIN_MONEY = r"^-?[0-9]+(\.[0-9]{1,2})?$"
# A whole quantity, optionally written with a ``.0`` suffix (``2.0``).
WHOLE_NUMBER = r"^-?[0-9]+(\.0+)?$"

MONEY = "decimal(18,2)"
COST = "decimal(18,6)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.regexp_replace(col_of(c), _EDGE_WHITESPACE, "")


def is_plain_decimal(c: str | Column) -> Column:
    """True for text like ``-12``, ``3.5`` or ``0.125``; false for null."""
    return F.coalesce(col_of(c).rlike(PLAIN_DECIMAL), F.lit(False))


def is_plain_money(c: str | Column) -> Column:
    """True for a plain signed decimal with at most two places."""
    return F.coalesce(col_of(c).rlike(PLAIN_MONEY), F.lit(False))


def money(c: str | Column) -> Column:
    """Settlement amount text as ``decimal(18,2)``, null when not plain money."""
    c = col_of(c)
    return F.when(is_plain_money(c), c.try_cast(MONEY)).cast(MONEY)


def decimal_or_null(c: str | Column, dtype: str = COST) -> Column:
    """Plain decimal text cast to ``dtype``, null when it is not plain."""
    c = col_of(c)
    return F.when(is_plain_decimal(c), c.try_cast(dtype)).cast(dtype)


def is_whole_number(c: str | Column) -> Column:
    return F.coalesce(col_of(c).rlike(WHOLE_NUMBER), F.lit(False))


def whole_number(c: str | Column) -> Column:
    """Quantity text as ``bigint`` (``2.0`` reads as 2); null otherwise."""
    c = col_of(c)
    return F.when(is_whole_number(c), F.regexp_replace(c, r"\.0+$", "").try_cast("bigint"))


def account_of(source_file: str | Column) -> Column:
    """Account of a delivered file from the folders above it: ``US`` below a
    ``us`` folder, ``CA`` below a ``ca`` folder, else null. The nearer counts."""
    path = F.concat(F.lit("/"), col_of(source_file))
    below = [F.length(F.substring_index(path, f"/{folder}/", -1)) for folder in ("us", "ca")]
    return F.when(below[0] < below[1], F.lit("US")).when(below[1] < below[0], F.lit("CA"))


def component(description: str | Column, amount_type: str | Column) -> Column:
    """Money component key ``description:type``; null if either is null."""
    return F.concat(col_of(description), F.lit(":"), col_of(amount_type))
