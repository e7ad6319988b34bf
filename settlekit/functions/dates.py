"""Date parsing by account.

US settlement files write dates ``yyyy-MM-dd`` and Canadian ones
``dd.MM.yyyy``; some leave day and month unpadded, so the lenient
``yyyy-M-d`` / ``d.M.yyyy`` patterns are used. Parsing never raises:
an invalid calendar date or free text gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from settlekit.functions.text import account_of, col_of

US_DATE = "yyyy-M-d"
CA_DATE = "d.M.yyyy"
US_TIME = "yyyy-MM-dd HH:mm:ss z"
CA_TIME = "dd.MM.yyyy HH:mm:ss z"
US_DAY = "yyyy-MM-dd"
CA_DAY = "dd.MM.yyyy"


# The two report formats are parsed with one pattern check and Spark's
# ISO text-to-date cast, which accepts one- or two-digit month and day and
# yields null for an impossible date such as 2025-02-30. This is several
# times cheaper per row than a formatter-based parse.
US_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
CA_PATTERN = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$"


def parse_date(c: str | Column, fmt: str) -> Column:
    """Text as a date in ``fmt``; null for free text or an impossible date."""
    c = col_of(c)
    if fmt == US_DATE:
        return F.when(c.rlike(US_PATTERN), c.try_cast("date"))
    if fmt == CA_DATE:
        parts = F.split(c, r"\.")
        iso = F.concat_ws("-", F.get(parts, 2), F.get(parts, 1), F.get(parts, 0))
        return F.when(c.rlike(CA_PATTERN), iso.try_cast("date"))
    return F.try_to_date(c, fmt)


def date_in_file_format(posted_date: str | Column, source_file: str | Column) -> Column:
    """Posted date parsed in the format of its file's account folder."""
    acct = account_of(source_file)
    return (F.when(acct == "US", parse_date(posted_date, US_DATE))
            .when(acct == "CA", parse_date(posted_date, CA_DATE)))


def time_in_file_format(text: str | Column, source_file: str | Column) -> Column:
    """Control-row time text (``... HH:mm:ss UTC``) as a UTC timestamp."""
    acct = account_of(source_file)
    return (F.when(acct == "US", F.try_to_timestamp(col_of(text), F.lit(US_TIME)))
            .when(acct == "CA", F.try_to_timestamp(col_of(text), F.lit(CA_TIME))))


def posted_time(text: str | Column, source_file: str | Column) -> Column:
    """A line's posted time (``... HH:mm:ss UTC``, day and month possibly
    unpadded) as a UTC timestamp; null for anything else."""
    c = col_of(text)
    day = date_in_file_format(F.regexp_extract(c, r"^(\S+) [0-9]{2}:[0-9]{2}:[0-9]{2} UTC$", 1), source_file)
    time = F.regexp_extract(c, r" ([0-9]{2}:[0-9]{2}:[0-9]{2}) UTC$", 1)
    return F.concat(day.cast("string"), F.lit(" "), time, F.lit("Z")).try_cast("timestamp")


def day_in_file_format(text: str | Column, source_file: str | Column) -> Column:
    """Date part of control-row time text, parsed by account folder."""
    acct = account_of(source_file)
    day = F.substring_index(col_of(text), " ", 1)
    return (F.when(acct == "US", F.try_to_date(day, US_DAY))
            .when(acct == "CA", F.try_to_date(day, CA_DAY)))


def month_close(month: str | Column) -> Column:
    """When a month given as ``yyyyMM`` closes: 00:00 UTC on the 6th of the next."""
    after = F.add_months(F.to_date(col_of(month), "yyyyMM"), 1)
    return F.make_timestamp(F.year(after), F.month(after), F.lit(6), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))


def month_of(date_col: str | Column) -> Column:
    """Calendar month as ``yyyyMM`` text."""
    return F.date_format(col_of(date_col), "yyyyMM")
