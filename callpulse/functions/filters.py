"""Optional filters of the dashboards (organization, country, product, date range, classification).

A filter that is not given adds no predicate at all, so Catalyst sees the plain scan. Predicates are on
raw columns, so they reach the Parquet scan and partition pruning.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from typing import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _values(v) -> list | None:
    if v is None:
        return None
    if isinstance(v, (str, bytes)) or not isinstance(v, Iterable):
        return [v]
    return list(v)


@dataclass(frozen=True)
class Filters:
    organization_name: object = None
    country: object = None
    product: object = None
    call_classification: object = None
    start: dt.date | str | None = None
    end: dt.date | str | None = None

    def predicate(self, date_col: str | None = None, columns: Iterable[str] | None = None) -> Column | None:
        """AND of the given filters; ``columns`` limits which value filters apply (others are ignored)."""
        allowed = set(columns) if columns is not None else None
        parts: list[Column] = []
        for name in ("organization_name", "country", "product", "call_classification"):
            values = _values(getattr(self, name))
            if values is not None and (allowed is None or name in allowed):
                parts.append(F.col(name).isin(values))
        if date_col is not None:
            if self.start is not None:
                parts.append(F.col(date_col) >= F.lit(str(self.start)[:10]).cast("date"))
            if self.end is not None:
                parts.append(F.col(date_col) <= F.lit(str(self.end)[:10]).cast("date"))
        if not parts:
            return None
        out = parts[0]
        for p in parts[1:]:
            out = out & p
        return out


def apply_filters(df: DataFrame, filters: Filters | None, date_col: str | None = None,
                  columns: Iterable[str] | None = None) -> DataFrame:
    if filters is None:
        return df
    pred = filters.predicate(date_col, columns)
    return df if pred is None else df.filter(pred)
