"""Calendar keys of the revenue mart and the Spanish labels of the heatmaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday abbreviations of the heatmap labels, Sunday first (dayofweek 1..7).
WEEKDAY_ABBREVIATIONS_ES = ("Dom", "Lun", "Mar", "Mié", "Jue", "Vie", "Sáb")
# Full weekday names of the heatmap day labels, Sunday first.
WEEKDAY_NAMES_ES = ("Domingo", "Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado")


def _weekday_text(date: Column, names: tuple[str, ...]) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in names]), F.dayofweek(date))


def weekday_abbreviation_es(date: Column) -> Column:
    return _weekday_text(date, WEEKDAY_ABBREVIATIONS_ES)


def weekday_name_es(date: Column) -> Column:
    return _weekday_text(date, WEEKDAY_NAMES_ES)


def calendar_columns(date: Column) -> dict[str, Column]:
    """Month, Monday-week and quarter first days, year, month number, day of month, weekday."""
    return {
        "revenue_month": F.trunc(date, "month"),
        "revenue_week": F.trunc(date, "week"),
        "revenue_quarter": F.trunc(date, "quarter"),
        "revenue_year": F.year(date),
        "month_number": F.month(date),
        "day_of_month": F.dayofmonth(date),
        "day_name": F.date_format(date, "EEEE"),
        "day_of_week": F.dayofweek(date),
    }


def day_of_quarter(date: Column) -> Column:
    """Days since the first day of the date's quarter, plus one."""
    return F.datediff(date, F.trunc(date, "quarter")) + F.lit(1)
