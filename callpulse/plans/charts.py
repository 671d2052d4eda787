"""Heatmaps of calls per day and hour, and the base count summaries (today so far, closed hours)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions.calendar import weekday_abbreviation_es, weekday_name_es
from callpulse.functions.calls import COMPLETED_FAMILY, count_if
from callpulse.functions.clock import Clock, minute_of_day
from callpulse.operators.calls import CALLS_SQL
from callpulse.operators.daily import CLOCK_SQL


def heatmap(calls: DataFrame, as_of, organization_name: str | None = None, start=None, end=None,
            completed_only: bool = False) -> DataFrame:
    """Calls per (day, organization name, country, hour) labelled for a heatmap.

    ``organization_name`` None means every organization. The current hour of ``as_of`` is marked
    CURRENT_HOUR, earlier hours of its day TODAY_COMPLETED, later ones TODAY_PENDING, other days PAST_DAY.
    """
    clock = Clock.of(as_of)
    scoped = calls
    if organization_name is not None:
        scoped = scoped.filter(F.col("organization_name") == F.lit(organization_name))
    if start is not None:
        scoped = scoped.filter(F.col("created_date") >= F.lit(str(start)[:10]).cast("date"))
    if end is not None:
        scoped = scoped.filter(F.col("created_date") <= F.lit(str(end)[:10]).cast("date"))
    if completed_only:
        scoped = scoped.filter(F.col("call_classification").isin(*COMPLETED_FAMILY))
    cells = scoped.groupBy("created_date", "organization_name", "country", "hour_of_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_calls"))
    today = F.col("created_date") == F.lit(clock.date)
    hour = F.col("hour_of_day")
    status = (F.when(today & (hour == clock.as_of.hour), F.lit("CURRENT_HOUR"))
               .when(today & (hour < clock.as_of.hour), F.lit("TODAY_COMPLETED"))
               .when(today & (hour > clock.as_of.hour), F.lit("TODAY_PENDING"))
               .otherwise(F.lit("PAST_DAY")))
    block_label = F.concat(weekday_abbreviation_es(F.col("created_date")), F.lit(" "),
                           F.date_format("created_date", "yyyy-MM-dd"), F.lit(" - "),
                           F.lpad(hour.cast("string"), 2, "0"), F.lit(":00"))
    day_label = F.concat(weekday_name_es(F.col("created_date")), F.lit(" "),
                         F.dayofmonth("created_date").cast("string"), F.lit("/"),
                         F.month("created_date").cast("string"))
    return (cells.select("created_date", "organization_name", "country", F.col("hour_of_day").cast("int"),
                         "total_calls", status.alias("block_status"), block_label.alias("block_label"),
                         day_label.alias("day_label"))
                 .orderBy("created_date", "organization_name", "country", "hour_of_day"))


def _class_counts(prefix: str = "") -> list:
    cls = F.col("call_classification")
    return [
        F.count(F.lit(1)).cast("bigint").alias(f"{prefix}total_calls"),
        count_if(cls.isin(*COMPLETED_FAMILY)).alias(f"{prefix}completed_calls"),
        count_if(cls == "good_calls").alias(f"{prefix}good_calls"),
        count_if(cls == "short_calls").alias(f"{prefix}short_calls"),
        count_if(cls == "failed").alias(f"{prefix}failed_calls"),
        count_if(cls == "voicemail").alias(f"{prefix}voicemail_calls"),
    ]


def current_base(calls: DataFrame, as_of) -> DataFrame:
    """Today's counts by class per organization name and country, up to the evaluation minute."""
    clock = Clock.of(as_of)
    scoped = calls.filter((F.col("created_date") == F.lit(clock.date))
                          & (minute_of_day(F.col("created_at")) <= F.lit(clock.minute_of_day)))
    return (scoped.groupBy("organization_name", "country").agg(*_class_counts("current_"))
                  .select(clock.ts().alias("evaluated_at"), "*")
                  .orderBy("organization_name", "country"))


def hourly_base(calls: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Counts by class per closed hour, organization name and country over the last ``days`` days."""
    clock = Clock.of(as_of)
    scoped = calls.filter((F.col("created_date") >= F.lit(clock.date - dt.timedelta(days=days)))
                          & (F.col("created_hour") < clock.hour_start_lit()))
    return (scoped.groupBy(F.col("created_hour").alias("eval_hour"), "organization_name", "country")
                  .agg(*_class_counts())
                  .orderBy(F.col("eval_hour").desc(), "organization_name", "country"))


# Reference SQL (DuckDB) of the heatmaps and base summaries at the default evaluation instant; the
# default organization of the single-organization heatmaps is the name with the most call records.
def _calls_with_clock() -> str:
    return "WITH" + ",".join([CALLS_SQL, CLOCK_SQL])


def _heatmap_sql(organization_filter: bool, completed_only: bool) -> str:
    where = ["true"]
    if organization_filter:
        where.append("organization_name = (SELECT organization_name FROM call_records GROUP BY organization_name "
                     "ORDER BY count(*) DESC, organization_name LIMIT 1)")
    if completed_only:
        where.append("call_classification IN ('good_calls', 'short_calls', 'completed')")
    return _calls_with_clock() + f"""
SELECT created_date, organization_name, country, hour_of_day, CAST(count(*) AS BIGINT) AS total_calls,
       CASE WHEN created_date = clock.d AND hour_of_day = hour(clock.as_of) THEN 'CURRENT_HOUR'
            WHEN created_date = clock.d AND hour_of_day < hour(clock.as_of) THEN 'TODAY_COMPLETED'
            WHEN created_date = clock.d AND hour_of_day > hour(clock.as_of) THEN 'TODAY_PENDING'
            ELSE 'PAST_DAY' END AS block_status,
       ['Dom', 'Lun', 'Mar', 'Mié', 'Jue', 'Vie', 'Sáb'][dayofweek(created_date) + 1] || ' '
           || strftime(created_date, '%Y-%m-%d') || ' - ' || lpad(CAST(hour_of_day AS VARCHAR), 2, '0') || ':00'
           AS block_label,
       ['Domingo', 'Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado'][dayofweek(created_date) + 1]
           || ' ' || day(created_date) || '/' || month(created_date) AS day_label
FROM calls, clock WHERE {' AND '.join(where)}
GROUP BY created_date, organization_name, country, hour_of_day, clock.d, clock.as_of"""


HOURLY_HEATMAP_SQL = _heatmap_sql(True, False)
COMPLETED_HEATMAP_SQL = _heatmap_sql(True, True)
ALL_ORGS_HEATMAP_SQL = _heatmap_sql(False, False)

_CLASS_COUNTS_SQL = """CAST(count(*) AS BIGINT) AS {p}total_calls,
       CAST(count(*) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')) AS BIGINT)
           AS {p}completed_calls,
       CAST(count(*) FILTER (WHERE call_classification = 'good_calls') AS BIGINT) AS {p}good_calls,
       CAST(count(*) FILTER (WHERE call_classification = 'short_calls') AS BIGINT) AS {p}short_calls,
       CAST(count(*) FILTER (WHERE call_classification = 'failed') AS BIGINT) AS {p}failed_calls,
       CAST(count(*) FILTER (WHERE call_classification = 'voicemail') AS BIGINT) AS {p}voicemail_calls"""

CURRENT_BASE_SQL = _calls_with_clock() + f"""
SELECT clock.as_of AS evaluated_at, organization_name, country, {_CLASS_COUNTS_SQL.format(p='current_')}
FROM calls, clock
WHERE created_date = clock.d AND hour(created_at) * 60 + minute(created_at) <= clock.cut
GROUP BY clock.as_of, organization_name, country"""

HOURLY_BASE_SQL = _calls_with_clock() + f"""
SELECT created_hour AS eval_hour, organization_name, country, {_CLASS_COUNTS_SQL.format(p='')}
FROM calls, clock
WHERE created_date >= clock.d - 7 AND created_hour < clock.hour0
GROUP BY created_hour, organization_name, country"""

STREAM_HOURLY_METRICS_SQL = "WITH" + CALLS_SQL + f"""
SELECT organization_code, organization_name, country, created_hour, {_CLASS_COUNTS_SQL.format(p='')}
FROM calls GROUP BY organization_code, organization_name, country, created_hour"""
