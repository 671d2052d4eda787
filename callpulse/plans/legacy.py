"""The earlier generation of call detectors: ratio alerts against one or two baselines and sigma
alerts against per-hour 30-day statistics.

They run on the same aggregated tables as the current detectors (daily-to-minute and hourly counts),
so they cost one more small aggregation each.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.calls import COMPLETED_FAMILY, count_if
from callpulse.functions.clock import Clock
from callpulse.operators.detectors import CRITICAL, FINE, INSUFFICIENT, WARNING
from callpulse.plans.hourly import HOUR_KEYS

# Ratio alerts: CRITICAL below 0.70 of the baseline, WARNING below 0.90.
RATIO_CRITICAL, RATIO_WARNING = 0.70, 0.90
QUALITY_HOUR_MIN_COMPLETED = 20
QUALITY_HOURS = (6, 23)
QUALITY_DAY_MIN_COMPLETED = 50
QUALITY_MIN_HISTORY_DAYS = 20
VOLUME_FROM_HOUR = 13
VOLUME_MIN_WEEKDAYS = 3
SIGMA_MIN_CALLS = 10


def _ratio_severity(*ratios: Column) -> Column:
    crit = ratios[0] < RATIO_CRITICAL
    warn = ratios[0] < RATIO_WARNING
    for r in ratios[1:]:
        crit, warn = crit & (r < RATIO_CRITICAL), warn & (r < RATIO_WARNING)
    return F.when(crit, F.lit(CRITICAL)).when(warn, F.lit(WARNING)).otherwise(F.lit(FINE))


def _safe_div(num: Column, den: Column) -> Column:
    return num / F.when(den != 0, den)


def hourly_quality_ratio(calls: DataFrame, as_of) -> DataFrame:
    """Quality of each closed hour of today (hours 6–23, ≥ 20 completed) against the same hour a week before."""
    clock = Clock.of(as_of)
    family = F.col("call_classification").isin(*COMPLETED_FAMILY)
    lo, hi = QUALITY_HOURS
    scoped = calls.filter(((F.col("created_date") == F.lit(clock.date))
                           | (F.col("created_date") == F.lit(clock.date - dt.timedelta(days=7))))
                          & (F.col("created_hour") < clock.hour_start_lit())
                          & F.col("hour_of_day").between(lo, hi))
    # one aggregation holds both days; a window frame finds the same hour a week before
    hours = (scoped.groupBy("organization_code", "organization_name", "country", "created_date", "created_hour", "hour_of_day")
                   .agg(count_if(family).alias("completed"), count_if(F.col("call_classification") == "good_calls").alias("good"))
                   .filter(F.col("completed") >= QUALITY_HOUR_MIN_COMPLETED)
                   .withColumn("quality", F.col("good") / F.col("completed")))
    earlier = (Window.partitionBy("organization_code", "organization_name", "country", "hour_of_day")
                     .orderBy("created_date"))
    joined = (hours.withColumn("baseline", F.lag("quality").over(earlier))
                   .filter((F.col("created_date") == F.lit(clock.date)) & (F.col("baseline") != 0))
                   .withColumn("ratio", F.col("quality") / F.col("baseline")))
    return (joined.select("created_hour", "organization_code", "organization_name", "country",
                          F.col("quality").cast("double"), F.col("baseline").cast("double"),
                          F.col("ratio").cast("double"), _ratio_severity(F.col("ratio")).alias("severity"))
                  .orderBy("created_hour", "organization_name", "country"))


def _per_code_daily(daily: DataFrame) -> DataFrame:
    return daily.groupBy("organization_code", "country", "created_date", "eval_date").agg(
        F.sum("total_calls").alias("total_calls"), F.sum("completed_calls").alias("completed_calls"),
        F.sum("good_calls").alias("good_calls"))


def _names_today(daily: DataFrame) -> DataFrame:
    """Names that an organization's calls carry today; each gets the verdict on all its calls."""
    return daily.filter(F.col("created_date") == F.col("eval_date")).select("organization_code", "organization_name", "country")


def daily_quality_dual(daily: DataFrame) -> DataFrame:
    """Today's quality against yesterday (r1) and against the 30-day mean (r2); both must be low."""
    per_code = _per_code_daily(daily).filter(F.col("completed_calls") >= QUALITY_DAY_MIN_COMPLETED)
    q = F.col("good_calls") / F.col("completed_calls")
    d, e = F.col("created_date"), F.col("eval_date")
    hist = (d >= F.date_sub(e, 30)) & (d < e)
    stats = per_code.groupBy("organization_code", "country").agg(
        F.max(F.when(d == F.date_sub(e, 1), q)).alias("q_yday"),
        F.avg(F.when(hist, q)).alias("q_mean"),
        F.count(F.when(hist, q)).alias("n_days"),
        F.max(F.when(d == e, q)).alias("quality_today"))
    out = (_names_today(daily).join(stats.filter(F.col("quality_today").isNotNull()), ["organization_code", "country"])
                .withColumn("r1", _safe_div(F.col("quality_today"), F.col("q_yday")))
                .withColumn("r2", F.when(F.col("n_days") >= QUALITY_MIN_HISTORY_DAYS,
                                         _safe_div(F.col("quality_today"), F.col("q_mean"))))
                .filter(F.col("r1").isNotNull() & F.col("r2").isNotNull()))
    return (out.select("organization_code", "organization_name", "country",
                       F.col("quality_today").cast("double"), F.col("r1").cast("double"), F.col("r2").cast("double"),
                       _ratio_severity(F.col("r1"), F.col("r2")).alias("severity"))
               .orderBy("organization_name", "country"))


def daily_volume_dual(daily: DataFrame, as_of) -> DataFrame:
    """Today's volume against last week (r1) and the same-weekday mean (r2), only from 13:00 on."""
    clock = Clock.of(as_of)
    per_code = _per_code_daily(daily)
    d, e = F.col("created_date"), F.col("eval_date")
    weekday = (d >= F.date_sub(e, 30)) & (d < e) & (F.dayofweek(d) == F.dayofweek(e))
    stats = per_code.groupBy("organization_code", "country").agg(
        F.max(F.when(d == F.date_sub(e, 7), F.col("total_calls"))).alias("v_week"),
        F.avg(F.when(weekday, F.col("total_calls"))).alias("v_mean"),
        F.count(F.when(weekday, F.col("total_calls"))).alias("n_wd"),
        F.max(F.when(d == e, F.col("total_calls"))).alias("total_today"))
    out = (_names_today(daily).join(stats, ["organization_code", "country"])
                .withColumn("r1", _safe_div(F.col("total_today").cast("double"), F.col("v_week").cast("double")))
                .withColumn("r2", F.when(F.col("n_wd") >= VOLUME_MIN_WEEKDAYS,
                                         _safe_div(F.col("total_today").cast("double"), F.col("v_mean"))))
                .filter(F.col("r1").isNotNull() & F.col("r2").isNotNull())
                .filter(F.lit(clock.as_of.hour >= VOLUME_FROM_HOUR)))
    return (out.select("organization_code", "organization_name", "country",
                       F.col("total_today").cast("bigint"), F.col("r1").cast("double"), F.col("r2").cast("double"),
                       _ratio_severity(F.col("r1"), F.col("r2")).alias("severity"))
               .orderBy("organization_name", "country"))


def _mean_and_sigma(n: Column, total: Column, squares: Column) -> tuple[Column, Column]:
    """Mean and population deviation from a count, a sum and a sum of squares; null for no values."""
    n = F.nullif(n.cast("double"), F.lit(0.0))
    return total / n, F.sqrt(F.greatest(n * squares - total * total, F.lit(0.0))) / n


def baseline_stats(calls: DataFrame, as_of) -> DataFrame:
    """Per (organization_code, country, hour_of_day) over D−30..D−1: mean, population deviation and
    95th percentile of the hourly short-call rate and of single call durations.

    The calls are read once, into counts per day and duration; both kinds of statistics come from those.
    Percentiles are exact (linear interpolation). Durations are whole seconds, so the state of even the
    hottest group is bounded by the number of distinct durations, not by its call count.
    """
    clock = Clock.of(as_of)
    day = Window.partitionBy(*HOUR_KEYS, "created_date")
    first_of_day = F.row_number().over(day.orderBy("call_duration_seconds")) == 1
    counts = (calls.filter((F.col("created_date") >= F.lit(clock.date - dt.timedelta(days=30)))
                           & (F.col("created_date") < F.lit(clock.date))
                           & F.col("call_classification").isin(*COMPLETED_FAMILY))
                   .groupBy(*HOUR_KEYS, "created_date", "call_duration_seconds")
                   .agg(F.count("*").alias("n"), count_if(F.col("call_classification") == "short_calls").alias("short"))
                   .withColumn("rate", F.when(first_of_day, F.sum("short").over(day) / F.sum("n").over(day))))
    seconds, n = F.col("call_duration_seconds").cast("double"), F.col("n")
    mean, sigma = _mean_and_sigma(F.sum(F.when(seconds.isNotNull(), n)), F.sum(seconds * n), F.sum(seconds * seconds * n))
    stats = counts.groupBy(*HOUR_KEYS).agg(
        F.avg("rate").alias("short_mu"), F.stddev_pop("rate").alias("short_sigma"), F.percentile("rate", 0.95).alias("short_p95"),
        mean.alias("dur_mu"), sigma.alias("dur_sigma"), F.percentile("call_duration_seconds", 0.95, n).alias("dur_p95"))
    return stats.orderBy(*HOUR_KEYS)


def _closed_hours(calls: DataFrame, clock: Clock) -> DataFrame:
    """Completed calls of every closed hour since D−30, counted in one pass; ``past`` marks the hours that
    today's are compared with. Calls without an organization code or country have no history."""
    seconds = F.col("call_duration_seconds").cast("double")
    today = F.col("created_date") == F.lit(clock.date)
    return (calls.filter((F.col("created_date") >= F.lit(clock.date - dt.timedelta(days=30)))
                         & ((F.col("created_date") < F.lit(clock.date)) | (today & (F.col("created_hour") < clock.hour_start_lit())))
                         & F.col("call_classification").isin(*COMPLETED_FAMILY))
                 .groupBy(*HOUR_KEYS, "organization_name", "created_date", "created_hour")
                 .agg(F.count("*").alias("completed_calls"),
                      count_if(F.col("call_classification") == "short_calls").alias("short_calls"),
                      F.count(seconds).alias("duration_calls"), F.sum(seconds).alias("seconds"),
                      F.sum(seconds * seconds).alias("squares"))
                 .withColumn("past", ~today & F.col("organization_code").isNotNull() & F.col("country").isNotNull()))


def short_rate_sigma(calls: DataFrame, as_of) -> DataFrame:
    """Closed hours of today with ≥ 10 completed calls: short-call rate against μ + 2σ (WARNING) and
    μ + 3σ or 1.2 × P95 (CRITICAL) of that hour over the last 30 days."""
    clock = Clock.of(as_of)
    hour, day = Window.partitionBy(*HOUR_KEYS), Window.partitionBy(*HOUR_KEYS, "created_date")
    first_of_day = F.row_number().over(day.orderBy("organization_name", "created_hour")) == 1
    day_rate = F.when(F.col("past") & first_of_day, F.sum("short_calls").over(day) / F.sum("completed_calls").over(day))
    out = (_closed_hours(calls, clock).withColumn("day_rate", day_rate)
           .withColumns({"short_mu": F.avg("day_rate").over(hour), "short_sigma": F.stddev_pop("day_rate").over(hour),
                         "short_p95": F.percentile("day_rate", 0.95).over(hour)})
           .filter((F.col("created_date") == F.lit(clock.date)) & (F.col("completed_calls") >= SIGMA_MIN_CALLS))
           .withColumn("short_rate", F.col("short_calls") / F.col("completed_calls")))
    r, mu, sd, p95 = F.col("short_rate"), F.col("short_mu"), F.col("short_sigma"), F.col("short_p95")
    sev = (F.when(mu.isNull(), F.lit(INSUFFICIENT))
            .when((r > mu + 3 * sd) | (r > p95 * 1.2), F.lit(CRITICAL))
            .when(r > mu + 2 * sd, F.lit(WARNING))
            .otherwise(F.lit(FINE)))
    return (out.select("created_hour", "organization_code", "organization_name", "country",
                       F.col("completed_calls").cast("bigint"), r.cast("double").alias("short_rate"),
                       "short_mu", "short_sigma", "short_p95", sev.alias("severity"))
               .orderBy("created_hour", "organization_name", "country"))


def duration_sigma(calls: DataFrame, as_of) -> DataFrame:
    """Closed hours of today with ≥ 10 completed calls with a duration: mean duration more than 2σ
    (WARNING) or 3σ (CRITICAL) from that hour's 30-day mean, in either direction."""
    clock = Clock.of(as_of)
    hour = Window.partitionBy(*HOUR_KEYS)
    mean, sigma = _mean_and_sigma(*[F.sum(F.when(F.col("past"), F.col(c))).over(hour) for c in ("duration_calls", "seconds", "squares")])
    out = (_closed_hours(calls, clock).withColumns({"dur_mu": mean, "dur_sigma": sigma})
           .filter((F.col("created_date") == F.lit(clock.date)) & (F.col("duration_calls") >= SIGMA_MIN_CALLS))
           .withColumn("avg_duration", F.col("seconds") / F.col("duration_calls")))
    x, mu, sd = F.col("avg_duration"), F.col("dur_mu"), F.col("dur_sigma")
    dev = F.abs(x - mu)
    sev = (F.when(mu.isNull() | sd.isNull(), F.lit(INSUFFICIENT))
            .when(dev > 3 * sd, F.lit(CRITICAL))
            .when(dev > 2 * sd, F.lit(WARNING))
            .otherwise(F.lit(FINE)))
    direction = F.when(x > mu, "TOO_LONG").when(x < mu, "TOO_SHORT").otherwise("NORMAL")
    return (out.select("created_hour", "organization_code", "organization_name", "country",
                       F.col("duration_calls").cast("bigint"), F.col("avg_duration").cast("double"),
                       "dur_mu", "dur_sigma", sev.alias("severity"), direction.alias("anomaly_type"))
               .orderBy("created_hour", "organization_name", "country"))


# Reference SQL (DuckDB) at the default evaluation instant; percentiles are exact (linear interpolation).
def _prefix(*fragments: str, as_of: str | None = None) -> str:
    from callpulse.operators.calls import CALLS_SQL
    from callpulse.operators.daily import clock_sql
    return "WITH" + ",".join([CALLS_SQL, clock_sql(as_of), *fragments])


_FAMILY = "call_classification IN ('good_calls', 'short_calls', 'completed')"

_STATS_FRAGMENTS = f"""
scoped AS (SELECT calls.* FROM calls, clock WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1),
hour_rates AS (
    SELECT organization_code, country, hour_of_day, created_date,
           count(*) FILTER (WHERE {_FAMILY}) AS completed,
           count(*) FILTER (WHERE call_classification = 'short_calls') AS short
    FROM scoped GROUP BY ALL HAVING count(*) FILTER (WHERE {_FAMILY}) > 0
),
short_stats AS (
    SELECT organization_code, country, hour_of_day, avg(short / completed) AS short_mu,
           stddev_pop(short / completed) AS short_sigma, quantile_cont(short / completed, 0.95) AS short_p95
    FROM hour_rates GROUP BY ALL
),
dur_stats AS (
    SELECT organization_code, country, hour_of_day, avg(call_duration_seconds) AS dur_mu,
           stddev_pop(call_duration_seconds) AS dur_sigma, quantile_cont(call_duration_seconds, 0.95) AS dur_p95
    FROM scoped WHERE {_FAMILY} AND call_duration_seconds IS NOT NULL GROUP BY ALL
),
stats AS (
    SELECT organization_code, country, hour_of_day, short_mu, short_sigma, short_p95,
           CAST(dur_mu AS DOUBLE) AS dur_mu, dur_sigma, CAST(dur_p95 AS DOUBLE) AS dur_p95
    FROM short_stats FULL OUTER JOIN dur_stats USING (organization_code, country, hour_of_day)
)"""

def baseline_stats_sql(as_of: str | None = None) -> str:
    return _prefix(_STATS_FRAGMENTS, as_of=as_of) + "\nSELECT * FROM stats"


BASELINE_STATS_SQL = baseline_stats_sql()

_TODAY_HOURS = f"""
hours AS (
    SELECT organization_code, organization_name, country, created_hour, hour_of_day,
           count(*) FILTER (WHERE {_FAMILY}) AS completed_calls,
           count(*) FILTER (WHERE call_classification = 'short_calls') AS short_calls,
           count(*) FILTER (WHERE {_FAMILY} AND call_duration_seconds IS NOT NULL) AS duration_calls,
           avg(call_duration_seconds) FILTER (WHERE {_FAMILY} AND call_duration_seconds IS NOT NULL) AS avg_duration
    FROM calls, clock WHERE created_date = clock.d AND created_hour < clock.hour0 GROUP BY ALL
)"""


def short_rate_sigma_sql(as_of: str | None = None) -> str:
    return _prefix(_STATS_FRAGMENTS, _TODAY_HOURS, as_of=as_of) + """
SELECT created_hour, organization_code, organization_name, country, CAST(completed_calls AS BIGINT) AS completed_calls,
       short_calls / completed_calls AS short_rate, short_mu, short_sigma, short_p95,
       CASE WHEN short_mu IS NULL THEN 'INSUFFICIENT_DATA'
            WHEN short_calls / completed_calls > short_mu + 3 * short_sigma
                 OR short_calls / completed_calls > short_p95 * 1.2 THEN 'CRITICAL'
            WHEN short_calls / completed_calls > short_mu + 2 * short_sigma THEN 'WARNING'
            ELSE 'FINE' END AS severity
FROM hours LEFT JOIN stats USING (organization_code, country, hour_of_day) WHERE completed_calls >= 10"""


def duration_sigma_sql(as_of: str | None = None) -> str:
    return _prefix(_STATS_FRAGMENTS, _TODAY_HOURS, as_of=as_of) + """
SELECT created_hour, organization_code, organization_name, country, CAST(duration_calls AS BIGINT) AS duration_calls,
       avg_duration, dur_mu, dur_sigma,
       CASE WHEN dur_mu IS NULL OR dur_sigma IS NULL THEN 'INSUFFICIENT_DATA'
            WHEN abs(avg_duration - dur_mu) > 3 * dur_sigma THEN 'CRITICAL'
            WHEN abs(avg_duration - dur_mu) > 2 * dur_sigma THEN 'WARNING' ELSE 'FINE' END AS severity,
       CASE WHEN avg_duration > dur_mu THEN 'TOO_LONG' WHEN avg_duration < dur_mu THEN 'TOO_SHORT'
            ELSE 'NORMAL' END AS anomaly_type
FROM hours LEFT JOIN stats USING (organization_code, country, hour_of_day) WHERE duration_calls >= 10"""


HOURLY_QUALITY_RATIO_SQL = _prefix() + f""",
today AS (
    SELECT organization_code, organization_name, country, created_hour, hour_of_day,
           count(*) FILTER (WHERE {_FAMILY}) AS completed, count(*) FILTER (WHERE call_classification = 'good_calls') AS good
    FROM calls, clock
    WHERE created_date = clock.d AND created_hour < clock.hour0 AND hour_of_day BETWEEN 6 AND 23
    GROUP BY ALL HAVING count(*) FILTER (WHERE {_FAMILY}) >= 20
),
week_ago AS (
    SELECT organization_code, organization_name, country, hour_of_day,
           count(*) FILTER (WHERE call_classification = 'good_calls') / count(*) FILTER (WHERE {_FAMILY}) AS baseline
    FROM calls, clock
    WHERE created_date = clock.d - 7 AND hour_of_day BETWEEN 6 AND 23
    GROUP BY ALL HAVING count(*) FILTER (WHERE {_FAMILY}) >= 20
)
SELECT created_hour, organization_code, organization_name, country, good / completed AS quality, baseline,
       (good / completed) / baseline AS ratio,
       CASE WHEN (good / completed) / baseline < 0.70 THEN 'CRITICAL'
            WHEN (good / completed) / baseline < 0.90 THEN 'WARNING' ELSE 'FINE' END AS severity
FROM today JOIN week_ago USING (organization_code, organization_name, country, hour_of_day) WHERE baseline <> 0"""


def _daily_fragment() -> str:
    from callpulse.operators.daily import DAILY_SQL
    return DAILY_SQL


def _dual_severity(a: str, b: str) -> str:
    return (f"CASE WHEN {a} < 0.70 AND {b} < 0.70 THEN 'CRITICAL' WHEN {a} < 0.90 AND {b} < 0.90 THEN 'WARNING' "
            f"ELSE 'FINE' END")


DAILY_QUALITY_DUAL_SQL = _prefix(_daily_fragment()) + """,
per_code AS (
    SELECT organization_code, country, created_date, sum(good_calls) / sum(completed_calls) AS q
    FROM daily GROUP BY ALL HAVING sum(completed_calls) >= 50
),
stats AS (
    SELECT organization_code, country, max(q) FILTER (WHERE created_date = clock.d - 1) AS q_yday,
           avg(q) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1) AS q_mean,
           count(q) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1) AS n_days
    FROM per_code, clock GROUP BY organization_code, country
),
today AS (
    SELECT organization_code, organization_name, country, q AS quality_today
    FROM daily JOIN per_code USING (organization_code, country, created_date), clock WHERE created_date = clock.d
),
ratios AS (
    SELECT organization_code, organization_name, country, quality_today,
           quality_today / NULLIF(q_yday, 0) AS r1,
           CASE WHEN n_days >= 20 THEN quality_today / NULLIF(q_mean, 0) END AS r2
    FROM today JOIN stats USING (organization_code, country)
)
SELECT organization_code, organization_name, country, quality_today, r1, r2, """ + _dual_severity("r1", "r2") + """ AS severity
FROM ratios WHERE r1 IS NOT NULL AND r2 IS NOT NULL"""

DAILY_VOLUME_DUAL_SQL = _prefix(_daily_fragment()) + """,
per_code AS (SELECT organization_code, country, created_date, sum(total_calls) AS v FROM daily GROUP BY ALL),
stats AS (
    SELECT organization_code, country, max(v) FILTER (WHERE created_date = clock.d - 7) AS v_week,
           avg(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1
                            AND dayofweek(created_date) = dayofweek(clock.d)) AS v_mean,
           count(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1
                              AND dayofweek(created_date) = dayofweek(clock.d)) AS n_wd
    FROM per_code, clock GROUP BY organization_code, country
),
ratios AS (
    SELECT organization_code, organization_name, country, CAST(v AS BIGINT) AS total_today,
           v / NULLIF(v_week, 0) AS r1, CASE WHEN n_wd >= 3 THEN v / NULLIF(v_mean, 0) END AS r2
    FROM daily JOIN per_code USING (organization_code, country, created_date)
               JOIN stats USING (organization_code, country), clock
    WHERE created_date = clock.d AND hour(clock.as_of) >= 13
)
SELECT organization_code, organization_name, country, total_today, r1, r2, """ + _dual_severity("r1", "r2") + """ AS severity
FROM ratios WHERE r1 IS NOT NULL AND r2 IS NOT NULL"""
