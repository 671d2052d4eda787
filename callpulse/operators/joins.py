"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension is broadcast only when it has at most this many rows (one per organization, country and
# product for the rate card); beyond it the join falls back to a shuffle join, with AQE skew handling.
BROADCAST_MAX_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows. The count runs on the dimension only (a small
    scan that stops after ``max_rows + 1`` rows), never on the fact side."""
    return dim.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, small: bool | None = None) -> DataFrame:
    """``F.broadcast(dim)`` if its row count is proven small, else ``dim`` unchanged.

    ``small`` passes a check already made, e.g. on a table that ``dim`` is a filter of.
    """
    if small is None:
        small = is_small(dim, max_rows)
    return F.broadcast(dim) if small else dim
