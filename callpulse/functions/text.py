"""Number formatting for alert texts. Every helper returns null for a null number, and texts are built
with ``concat``, which is null when any part is null, so an alert never prints a made-up number."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fmt(value: Column, decimals: int = 1) -> Column:
    """Fixed-point text with ``decimals`` places, independent of magnitude (no exponent notation)."""
    return F.when(value.isNotNull(), F.format_string(f"%.{decimals}f", value.cast("double")))


def fmt_pct(rate: Column, decimals: int = 1) -> Column:
    """A 0..1 rate as a percentage text, e.g. 0.7561 → '75.6%'."""
    return F.concat(fmt(rate * F.lit(100.0), decimals), F.lit("%"))


def fmt_signed(value: Column, decimals: int = 1) -> Column:
    return F.when(value.isNotNull(), F.format_string(f"%+.{decimals}f", value.cast("double")))


def text(*parts) -> Column:
    """Concatenate literals and columns; null if any column part is null."""
    return F.concat(*[p if isinstance(p, Column) else F.lit(p) for p in parts])
