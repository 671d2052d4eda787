"""Hour-by-hour checks of the last seven days: each closed hour against the same hour yesterday, the
same hour last week and the mean of that weekday and hour.

Calls are aggregated once to (organization, name, country, day, hour) over the lookback window and
rolled up over names. The baselines are window frames over that small table: the same hour exactly
one day before is ``RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING`` on the day number (null when that
hour is missing, unlike LAG), one week before is the 7-day frame, and the deviations are whole-partition
aggregates per (organization, country, hour) and per (organization, country, weekday, hour). The call
table is scanned once and every step after the first aggregate works on at most organizations ×
countries × lookback days × 24 rows, independent of call volume.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.calls import COMPLETED_FAMILY, count_if
from callpulse.functions.clock import Clock
from callpulse.operators.detectors import INSUFFICIENT, consensus, z_score, z_severity

HOUR_KEYS = ["organization_code", "country", "hour_of_day"]
DISPLAY_DAYS = 7
DOD_MIN_SAMPLES, WEEKDAY_MIN_SAMPLES = 5, 3


def _ratio(num: str, den: str) -> Column:
    return F.round(F.col(num) / F.when(F.col(den) > 0, F.col(den)), 4)


# metric -> (value, hour minimum (count column, minimum) or None, rounding of means and of deviations, direction,
# rounded z)
HOURLY_POLICIES = {
    "volume": (lambda: F.col("total_calls").cast("double"), None, 0, 2, "down", False),
    "completion": (lambda: _ratio("completed_calls", "total_calls"), ("total_calls", 5), 4, 4, "down", False),
    "quality": (lambda: _ratio("good_calls", "completed_calls"), ("completed_calls", 5), 4, 2, "down", False),
    "short_call": (lambda: _ratio("short_calls", "completed_calls"), ("completed_calls", 5), 4, 2, "up", False),
    "duration": (lambda: F.round(F.col("duration_sum") / F.col("duration_calls"), 2), ("duration_calls", 5), 2,
                 2, "both", True),
}


def hourly_counts(calls: DataFrame, as_of, lookback_days: int) -> DataFrame:
    """Counts per (organization_code, country, day, hour) of closed hours since D − lookback_days,
    with the names seen in that hour (one or two per organization and hour)."""
    clock = Clock.of(as_of)
    cls = F.col("call_classification")
    family = cls.isin(*COMPLETED_FAMILY)
    with_duration = family & F.col("call_duration_seconds").isNotNull()
    scoped = calls.filter((F.col("created_date") >= F.lit(clock.date - dt.timedelta(days=lookback_days)))
                          & (F.col("created_hour") < clock.hour_start_lit()))
    per_name = scoped.groupBy("organization_code", "organization_name", "country", "created_date", "hour_of_day",
                              "created_hour").agg(
        F.count(F.lit(1)).cast("bigint").alias("total_calls"),
        count_if(family).alias("completed_calls"),
        count_if(cls == "good_calls").alias("good_calls"),
        count_if(cls == "short_calls").alias("short_calls"),
        count_if(with_duration).alias("duration_calls"),
        F.sum(F.when(with_duration, F.col("call_duration_seconds").cast("bigint"))).alias("duration_sum"))
    sums = ["total_calls", "completed_calls", "good_calls", "short_calls", "duration_calls", "duration_sum"]
    return per_name.groupBy("organization_code", "country", "created_date", "hour_of_day", "created_hour").agg(
        *[F.sum(c).alias(c) for c in sums], F.collect_set("organization_name").alias("names"))


def hourly_check(calls: DataFrame, as_of, metric: str, lookback_days: int = 14, extras: bool = False) -> DataFrame:
    """One row per closed hour of the last seven days and organization code, name and country.

    ``extras`` appends the columns the dashboards document beyond the published ones: eval_date,
    hour_of_day and main_severity (the consensus of the three comparisons)."""
    clock = Clock.of(as_of)
    value, minimum, avg_round, sd_round, direction, rounded = HOURLY_POLICIES[metric]
    counts = hourly_counts(calls, clock, lookback_days)
    if minimum is not None:
        counts = counts.filter(F.col(minimum[0]) >= F.lit(minimum[1]))
    day = F.datediff(F.col("created_date"), F.lit(dt.date(1970, 1, 1)))
    history_v = F.when(F.col("created_date") < F.lit(clock.date), F.col("v"))
    by_hour = Window.partitionBy(*HOUR_KEYS)
    by_day = by_hour.orderBy("day")
    by_weekday_hour = Window.partitionBy(*HOUR_KEYS, "weekday")
    values = (counts.select(*HOUR_KEYS, "created_date", "created_hour", "names", value().alias("v"))
                    .withColumn("day", day)
                    .withColumn("weekday", F.dayofweek("created_date"))
                    .withColumn("b_dod", F.max("v").over(by_day.rangeBetween(-1, -1)))
                    .withColumn("b_wow", F.max("v").over(by_day.rangeBetween(-7, -7)))
                    .withColumn("n_all", F.count(history_v).over(by_hour))
                    .withColumn("sd_all", F.round(F.stddev_pop(history_v).over(by_hour), sd_round))
                    .withColumn("n_wd", F.count(history_v).over(by_weekday_hour))
                    .withColumn("avg_wd", F.round(F.avg(history_v).over(by_weekday_hour), avg_round))
                    .withColumn("sd_wd", F.round(F.stddev_pop(history_v).over(by_weekday_hour), sd_round)))
    display = (values.filter(F.col("created_date") >= F.lit(clock.date - dt.timedelta(days=DISPLAY_DAYS)))
                     .withColumn("organization_name", F.explode("names")))
    cols: list[Column] = [F.col("created_hour").alias("eval_hour"), F.col("organization_code"),
                          F.col("organization_name"), F.col("country"), F.col("v").cast("double").alias("current_value")]
    for comp, base, sd, n, n_min in (("dod", "b_dod", "sd_all", "n_all", DOD_MIN_SAMPLES),
                                     ("wow", "b_wow", "sd_wd", "n_wd", WEEKDAY_MIN_SAMPLES),
                                     ("30d", "avg_wd", "sd_wd", "n_wd", WEEKDAY_MIN_SAMPLES)):
        b, s = F.col(base), F.col(sd)
        z = z_score(F.col("v"), b, s)
        if rounded:
            rated = z_severity(z, direction)
        else:
            rated = z_severity((F.col("v") - b) / F.when(s != 0, s), direction)
        sev = F.when(b.isNull() | (F.col(n) < n_min), F.lit(INSUFFICIENT)).otherwise(rated)
        cols += [b.cast("double").alias(f"baseline_{comp}"),
                 (F.col("v") - F.coalesce(b, F.lit(0.0))).cast("double").alias(f"change_{comp}"),
                 z.cast("double").alias(f"z_score_{comp}"), sev.alias(f"severity_{comp}")]
    if extras:
        cols += [F.col("created_date").alias("eval_date"), F.col("hour_of_day").cast("int")]
    out = display.select(*cols)
    if extras:
        out = out.withColumn("main_severity", consensus(F.col("severity_dod"), F.col("severity_wow"),
                                                        F.col("severity_30d")))
    return out.orderBy(F.col("eval_hour").desc(), "organization_name", "country")


# Reference SQL (DuckDB) of the hourly checks at the default evaluation instant and lookback 14 days.
_HOURLY_VALUE_SQL = {
    "volume": ("CAST(total_calls AS DOUBLE)", "true"),
    "completion": ("round(completed_calls / total_calls, 4)", "total_calls >= 5"),
    "quality": ("round(good_calls / completed_calls, 4)", "completed_calls >= 5"),
    "short_call": ("round(short_calls / completed_calls, 4)", "completed_calls >= 5"),
    "duration": ("round(duration_sum / duration_calls, 2)", "duration_calls >= 5"),
}


def _hourly_rated_sql(x: str, direction: str) -> str:
    if direction == "down":
        return f"CASE WHEN {x} < -2.5 THEN 'CRITICAL' WHEN {x} < -2.0 THEN 'WARNING' ELSE 'FINE' END"
    if direction == "up":
        return f"CASE WHEN {x} > 2.5 THEN 'CRITICAL' WHEN {x} > 2.0 THEN 'WARNING' ELSE 'FINE' END"
    return f"CASE WHEN abs({x}) > 2.5 THEN 'CRITICAL' WHEN abs({x}) > 2.0 THEN 'WARNING' ELSE 'FINE' END"


def hourly_check_sql(metric: str, lookback_days: int = 14) -> str:
    from callpulse.operators.calls import CALLS_SQL
    from callpulse.operators.daily import CLOCK_SQL
    value, minimum = _HOURLY_VALUE_SQL[metric]
    _, _, avg_round, sd_round, direction, rounded = HOURLY_POLICIES[metric]
    cols = []
    for comp, base, sd, n, n_min in (("dod", "b_dod", "sd_all", "n_all", DOD_MIN_SAMPLES),
                                     ("wow", "b_wow", "sd_wd", "n_wd", WEEKDAY_MIN_SAMPLES),
                                     ("30d", "avg_wd", "sd_wd", "n_wd", WEEKDAY_MIN_SAMPLES)):
        z = f"CASE WHEN {sd} <> 0 THEN round((v - {base}) / {sd}, 2) END"
        ratio = z if rounded else f"(v - {base}) / NULLIF({sd}, 0)"
        cols += [f"{base} AS baseline_{comp}", f"v - coalesce({base}, 0) AS change_{comp}", f"{z} AS z_score_{comp}",
                 f"CASE WHEN {base} IS NULL OR {n} < {n_min} THEN 'INSUFFICIENT_DATA' "
                 f"ELSE {_hourly_rated_sql(ratio, direction)} END AS severity_{comp}"]
    return "WITH" + ",".join([CALLS_SQL, CLOCK_SQL]) + f""",
hourly AS (
    SELECT organization_code, country, created_date, hour_of_day, created_hour, count(*) AS total_calls,
           count(*) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')) AS completed_calls,
           count(*) FILTER (WHERE call_classification = 'good_calls') AS good_calls,
           count(*) FILTER (WHERE call_classification = 'short_calls') AS short_calls,
           count(*) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')
                              AND call_duration_seconds IS NOT NULL) AS duration_calls,
           sum(call_duration_seconds) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')
                                                AND call_duration_seconds IS NOT NULL) AS duration_sum,
           list(DISTINCT organization_name) AS names
    FROM calls, clock
    WHERE created_date >= clock.d - {lookback_days} AND created_hour < clock.hour0
    GROUP BY organization_code, country, created_date, hour_of_day, created_hour
),
vals AS (SELECT *, {value} AS v FROM hourly WHERE {minimum}),
hist AS (SELECT vals.* FROM vals, clock WHERE created_date < clock.d),
sa AS (SELECT organization_code, country, hour_of_day, count(v) AS n_all, round(stddev_pop(v), {sd_round}) AS sd_all
       FROM hist GROUP BY ALL),
sw AS (SELECT organization_code, country, hour_of_day, dayofweek(created_date) AS wd, count(v) AS n_wd,
              round(avg(v), {avg_round}) AS avg_wd, round(stddev_pop(v), {sd_round}) AS sd_wd FROM hist GROUP BY ALL),
disp AS (SELECT vals.*, unnest(names) AS organization_name FROM vals, clock WHERE created_date >= clock.d - 7),
joined AS (
    SELECT disp.*, b1.v AS b_dod, b7.v AS b_wow, sa.n_all, sa.sd_all, sw.n_wd, sw.avg_wd, sw.sd_wd
    FROM disp
    LEFT JOIN vals b1 ON b1.organization_code = disp.organization_code AND b1.country = disp.country
         AND b1.hour_of_day = disp.hour_of_day AND b1.created_date = disp.created_date - 1
    LEFT JOIN vals b7 ON b7.organization_code = disp.organization_code AND b7.country = disp.country
         AND b7.hour_of_day = disp.hour_of_day AND b7.created_date = disp.created_date - 7
    LEFT JOIN sa ON sa.organization_code = disp.organization_code AND sa.country = disp.country
         AND sa.hour_of_day = disp.hour_of_day
    LEFT JOIN sw ON sw.organization_code = disp.organization_code AND sw.country = disp.country
         AND sw.hour_of_day = disp.hour_of_day AND sw.wd = dayofweek(disp.created_date)
)
SELECT created_hour AS eval_hour, organization_code, organization_name, country, v AS current_value,
       {', '.join(cols)}
FROM joined"""


HOURLY_VOLUME_SQL = hourly_check_sql("volume")
HOURLY_COMPLETION_SQL = hourly_check_sql("completion")
HOURLY_QUALITY_SQL = hourly_check_sql("quality")
HOURLY_SHORT_CALL_SQL = hourly_check_sql("short_call")
HOURLY_DURATION_SQL = hourly_check_sql("duration")
