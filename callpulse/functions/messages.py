"""Parsing of the raw WhatsApp message count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MAX = 2147483647


def billing_messages(raw: Column) -> Column:
    """Billable messages of a communication.

    Leading and trailing white space is dropped; what remains must be ASCII digits only with a value
    in 1..2^31-1, else the communication bills one message. Null, '', '0', '-2', '3.0', '1e3', words,
    non-ASCII digits and too-large values give 1; '007' gives 7.
    """
    digits = F.regexp_extract(raw, r"^\s*([0-9]+)\s*$", 1)
    significant = F.regexp_replace(digits, r"^0+", "")
    value = F.when((F.length(significant) >= 1) & (F.length(significant) <= 10), significant.try_cast("bigint"))
    return F.when((value >= 1) & (value <= INT32_MAX), value).otherwise(F.lit(1)).cast("int")
