"""The daily-to-minute table: the common input of every daily detector.

For an evaluation instant with date D and minute cut c, a call counts when its date is in D−30..D and
its hour×60+minute ≤ c, so each history day is compared "up to the same minute" as today.

One scan of the 31 days (a partition-pruned range on a stored detail table), one partial + final
aggregation to (organization, name, country, day). Everything a detector needs afterwards is a few
rows per organization and country, so the single shuffle carries pre-aggregated rows and a hot
organization only grows its own handful of output rows.

The table carries ``evaluated_at`` and ``eval_date`` so that many evaluation instants (a backfill) run
through the same detector code as one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.calls import COMPLETED_FAMILY, count_if
from callpulse.functions.clock import Clock, minute_of_day, timestamp_lit
from callpulse.operators.calls import CALLS_SQL

HISTORY_DAYS = 30
KEYS = ["organization_code", "organization_name", "country"]
CODE_KEYS = ["organization_code", "country"]
COUNT_COLUMNS = ["total_calls", "completed_calls", "good_calls", "short_calls", "failed_calls",
                 "voicemail_calls", "duration_calls", "duration_sum"]


def _count_aggs() -> list[Column]:
    cls = F.col("call_classification")
    family = cls.isin(*COMPLETED_FAMILY)
    with_duration = family & F.col("call_duration_seconds").isNotNull()
    return [
        F.count(F.lit(1)).cast("bigint").alias("total_calls"),
        count_if(family).alias("completed_calls"),
        count_if(cls == "good_calls").alias("good_calls"),
        count_if(cls == "short_calls").alias("short_calls"),
        count_if(cls == "failed").alias("failed_calls"),
        count_if(cls == "voicemail").alias("voicemail_calls"),
        count_if(with_duration).alias("duration_calls"),
        F.sum(F.when(with_duration, F.col("call_duration_seconds").cast("bigint"))).alias("duration_sum"),
    ]


def daily_to_minute(calls: DataFrame, as_of, history_days: int = HISTORY_DAYS) -> DataFrame:
    """Per (evaluated_at, organization_code, organization_name, country, created_date) call counts."""
    clock = Clock.of(as_of)
    start = clock.date - dt.timedelta(days=history_days)
    scoped = calls.filter((F.col("created_date") >= F.lit(start)) & (F.col("created_date") <= F.lit(clock.date))
                          & (minute_of_day(F.col("created_at")) <= F.lit(clock.minute_of_day)))
    return (scoped.groupBy(*KEYS, "created_date").agg(*_count_aggs())
                  .withColumn("evaluated_at", clock.ts())
                  .withColumn("eval_date", F.lit(clock.date)))


def evaluation_grid(spark, start, end, step_minutes: int = 5) -> DataFrame:
    """One row per evaluation instant start, start+step, … ≤ end (a handful of rows, built by Spark)."""
    first, last = Clock.of(start).as_of, Clock.of(end).as_of
    if last < first:
        raise ValueError("end is before start")
    n = int((last - first).total_seconds() // (step_minutes * 60))
    return (spark.range(0, n + 1)
                 .select((timestamp_lit(first) + F.make_interval(mins=(F.col("id") * step_minutes).cast("int")))
                         .alias("evaluated_at"))
                 .withColumn("eval_date", F.to_date("evaluated_at"))
                 .withColumn("eval_cut", minute_of_day(F.col("evaluated_at"))))


def daily_to_minute_grid(calls: DataFrame, grid: DataFrame, history_days: int = HISTORY_DAYS, by_name: bool = True) -> DataFrame:
    """The daily-to-minute table for every instant of ``grid`` in one job.

    ``calls`` holds current calls, or record versions with ``known_from`` and ``known_until`` (see
    ``operators.calls.with_version_times``): a version then counts only while it was the latest one known.

    Without ``by_name`` (current calls only), all names of an organization are counted together, and
    ``named_calls``, the calls that carry a name, takes the place of ``organization_name``.
    """
    lo_hi = grid.agg(F.min("eval_date").alias("lo"), F.max("eval_date").alias("hi")).first()
    start = lo_hi["lo"] - dt.timedelta(days=history_days)
    scoped = (calls.filter((F.col("created_date") >= F.lit(start)) & (F.col("created_date") <= F.lit(lo_hi["hi"])))
                   .withColumn("minute", minute_of_day(F.col("created_at"))))
    if "known_from" in calls.columns:
        return _grid_of_versions(scoped, grid, lo_hi["lo"], lo_hi["hi"], history_days)
    return _grid_of_current_calls(scoped, grid, history_days, by_name)


def _grid_of_current_calls(scoped: DataFrame, grid: DataFrame, history_days: int, by_name: bool) -> DataFrame:
    """A current call counts from its minute on, whichever day is evaluated. So the running sums are taken once per
    (organization, name, country, day), and every instant looks up those of its minute. Only counts per minute
    cross a shuffle; the many rows of the result are made after it."""
    day = [*(KEYS if by_name else CODE_KEYS), "created_date"]
    named = [] if by_name else [F.count("organization_name").alias("named_calls")]
    counted = scoped.groupBy(*day, "minute").agg(*_count_aggs(), *named)
    counts = [c for c in counted.columns if c not in (*day, "minute")]
    by_minute = Window.partitionBy(*day).orderBy("minute")
    so_far = by_minute.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # a sum holds until the minute before the next call's, or the end of the day
    last_minute = F.lead("minute", 1, 24 * 60).over(by_minute) - 1
    running = counted.select(*day, "minute", last_minute.alias("last_minute"), *[F.sum(c).over(so_far).alias(c) for c in counts])
    evaluated = F.col("eval_date").between(F.col("created_date"), F.date_add("created_date", history_days))
    return (running.withColumn("eval_cut", F.explode(F.sequence("minute", "last_minute")))
                   .join(grid.select("eval_cut", "eval_date", "evaluated_at"), "eval_cut").filter(evaluated)
                   .select(*day, "eval_date", "evaluated_at", *counts))


def _grid_of_versions(scoped: DataFrame, grid: DataFrame, first: dt.date, last: dt.date, history_days: int) -> DataFrame:
    """Each version counts from a moment on: on an evaluation day, from the minute at which its call started,
    and not before it was known. So the table at an instant is a running sum over these moments. Versions are
    first counted per (organization, name, country, day, evaluation day, moment); the instants are unioned in
    as markers, and a running-sum window per (organization, name, country, day, evaluation day) gives every
    marker its value. There is no range or cross join."""
    group = [*KEYS, "created_date", "minute"]
    known = scoped.groupBy(*group, F.col("known_from").alias("since")).agg(*_count_aggs())
    replaced = scoped.filter(F.col("known_until").isNotNull()).groupBy(*group, F.col("known_until").alias("since"))
    counted = known.unionByName(replaced.agg(*_count_aggs()).withColumns({c: -F.col(c) for c in COUNT_COLUMNS}))
    first_day, last_day = F.greatest("created_date", F.lit(first)), F.least(F.date_add("created_date", history_days), F.lit(last))
    per_day = counted.withColumn("eval_date", F.explode(F.sequence(first_day, last_day)))
    moment = F.greatest(F.col("eval_date").cast("timestamp") + F.make_interval(mins=F.col("minute")), F.col("since"))
    window_keys = [*KEYS, "created_date", "eval_date"]
    data = (per_day.withColumn("evaluated_at", moment).filter(F.to_date("evaluated_at") == F.col("eval_date"))
                   .groupBy(*window_keys, "evaluated_at").agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS])
                   .withColumn("_marker", F.lit(0)))
    markers = (data.select(*window_keys).distinct().join(grid.select("eval_date", "evaluated_at"), "eval_date")
                   .withColumns({**{c: F.lit(0).cast("bigint") for c in COUNT_COLUMNS}, "_marker": F.lit(1)}))
    w = (Window.partitionBy(*window_keys).orderBy("evaluated_at", "_marker")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = data.unionByName(markers).select(*window_keys, "evaluated_at", "_marker",
                                               *[F.sum(c).over(w).alias(c) for c in COUNT_COLUMNS])
    out = running.filter((F.col("_marker") == 1) & (F.col("total_calls") > 0)).drop("_marker")
    # a day without a call with duration has a null sum in the single-instant table; keep that meaning
    return out.withColumn("duration_sum", F.when(F.col("duration_calls") > 0, F.col("duration_sum")))


def daily_to_minute_metrics(daily: DataFrame) -> DataFrame:
    """The published shape of the daily table (one evaluation instant)."""
    return (daily.select(*KEYS, "created_date", "total_calls", "completed_calls", "good_calls", "short_calls",
                         "duration_calls",
                         F.round(F.col("duration_sum") / F.when(F.col("duration_calls") > 0, F.col("duration_calls")), 2)
                          .cast("double").alias("avg_duration"))
                 .orderBy(*KEYS, "created_date"))


# Reference SQL (DuckDB), as CTE fragments after the calls fragment: the default evaluation instant (the
# newest call start) and the daily-to-minute table at that instant.
def clock_sql(as_of: str | None = None, tables: tuple[str, ...] = ("call_records",)) -> str:
    """The ``clock`` fragment: the given instant ('YYYY-MM-DD HH:MM:SS'), or the newest start of a
    communication in ``tables``."""
    newest = " UNION ALL ".join(f"SELECT created_at AT TIME ZONE 'UTC' AS t FROM {name}" for name in tables)
    source = (f"(SELECT max(t) AS as_of FROM ({newest}))" if as_of is None
              else f"(SELECT TIMESTAMP '{as_of}' AS as_of)")
    return f"""
clock AS (
    SELECT as_of, CAST(as_of AS DATE) AS d, hour(as_of) * 60 + minute(as_of) AS cut,
           date_trunc('hour', as_of) AS hour0
    FROM {source}
)"""


CLOCK_SQL = clock_sql()

DAILY_SQL = """
daily AS (
    SELECT organization_code, organization_name, country, created_date,
           count(*) AS total_calls,
           count(*) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')) AS completed_calls,
           count(*) FILTER (WHERE call_classification = 'good_calls') AS good_calls,
           count(*) FILTER (WHERE call_classification = 'short_calls') AS short_calls,
           count(*) FILTER (WHERE call_classification = 'failed') AS failed_calls,
           count(*) FILTER (WHERE call_classification = 'voicemail') AS voicemail_calls,
           count(*) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')
                              AND call_duration_seconds IS NOT NULL) AS duration_calls,
           sum(call_duration_seconds) FILTER (WHERE call_classification IN ('good_calls', 'short_calls', 'completed')
                                                AND call_duration_seconds IS NOT NULL) AS duration_sum
    FROM calls, clock
    WHERE created_date BETWEEN clock.d - 30 AND clock.d
      AND hour(created_at) * 60 + minute(created_at) <= clock.cut
    GROUP BY ALL
)"""


def _daily_metrics_sql() -> str:
    return "WITH" + ",".join([CALLS_SQL, CLOCK_SQL, DAILY_SQL]) + """
SELECT organization_code, organization_name, country, created_date, CAST(total_calls AS BIGINT) AS total_calls,
       CAST(completed_calls AS BIGINT) AS completed_calls, CAST(good_calls AS BIGINT) AS good_calls,
       CAST(short_calls AS BIGINT) AS short_calls, CAST(duration_calls AS BIGINT) AS duration_calls,
       round(duration_sum / duration_calls, 2) AS avg_duration
FROM daily"""


DAILY_TO_MINUTE_METRICS_SQL = _daily_metrics_sql()
