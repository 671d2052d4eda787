"""Analyses of the alert history: incidents, candidate thresholds, and what an alert is made of.

The first two judge every evaluation instant of a range. They read the baselines of all metrics, which hold at
most one row per organization, country, metric and instant, so their size depends on the range and the number of
organizations, never on the number of calls.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.clock import Clock, minute_of_day, timestamp_lit
from callpulse.operators.detectors import CRITICAL, INSUFFICIENT, METRICS, POLICIES, WARNING, Policy
from callpulse.plans.detectors import consensus_terms

PAIR = ["organization_code", "country"]
THRESHOLDS = (1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
BASELINE_WEEKS = 4


def alerting(daily: DataFrame) -> DataFrame:
    """(metric, evaluated_at, organization_code, country, main_severity) for each consensus alert, whatever
    names the organization carries. ``daily`` is a daily-to-minute table or its ``metric_baselines``."""
    parts = [consensus_terms(daily, metric, by_name=False).filter(F.col("main_severity").isin(CRITICAL, WARNING))
             .select(F.lit(metric).alias("metric"), "evaluated_at", *PAIR, "main_severity") for metric in METRICS]
    return reduce(DataFrame.unionByName, parts)


def incidents(alerts: DataFrame, start: dt.datetime, step_minutes: int) -> DataFrame:
    """Unbroken runs of successive evaluation instants at which a metric of an organization and country
    alerts. The instants are ``start`` and every ``step_minutes`` after it."""
    key = ["metric", *PAIR]
    slot = F.timestamp_diff("MINUTE", timestamp_lit(start), F.col("evaluated_at")) / step_minutes
    by_time = Window.partitionBy(*key).orderBy("evaluated_at")
    # the slot number and the running number of an alert differ by the same amount all through a run
    runs = (alerts.withColumn("run", F.round(slot).cast("bigint") - F.row_number().over(by_time))
                  .groupBy(*key, "run").agg(
                      F.min("evaluated_at").alias("started_at"), F.max("evaluated_at").alias("ended_at"),
                      F.count(F.lit(1)).alias("evaluations"),
                      F.count(F.when(F.col("main_severity") == CRITICAL, 1)).alias("critical_evaluations")))
    earlier = F.row_number().over(Window.partitionBy(*key).orderBy("started_at")) - 1
    peak = F.when(F.col("critical_evaluations") > 0, CRITICAL).otherwise(WARNING)
    return runs.select(*key, "started_at", "ended_at", "evaluations", "critical_evaluations",
                       peak.alias("peak_severity"), earlier.cast("bigint").alias("earlier_incidents"))


def _margin(policy: Policy) -> Column:
    """How far the least anomalous of the three z-scores lies in the bad direction."""
    signed = {"down": lambda z: -z, "up": lambda z: z, "both": F.abs}[policy.direction]
    return F.least(*[signed(F.col(z)) for z in ("z_dod", "z_wow", "z_30d")])


def threshold_review(daily: DataFrame, thresholds=THRESHOLDS) -> DataFrame:
    """For every metric and candidate z threshold, the alerts that it would have raised. ``daily`` is a
    daily-to-minute table or its ``metric_baselines``.

    Each evaluation is judged once: a threshold is exceeded if the least of the three deviations exceeds it."""
    lowest, candidates = min(thresholds), F.array(*[F.lit(float(t)) for t in thresholds])
    judged = []
    for metric in METRICS:
        terms = consensus_terms(daily, metric, by_name=False).withColumn("margin", _margin(POLICIES[metric]))
        for comparison in ("dod", "wow", "30d"):
            terms = terms.filter(F.col(f"severity_{comparison}") != INSUFFICIENT)
        judged.append(terms.filter(F.col("margin") > lowest).select(F.lit(metric).alias("metric"), "evaluated_at", *PAIR, "margin"))
    raised = (reduce(DataFrame.unionByName, judged)
              .withColumn("threshold", F.explode(F.filter(candidates, lambda t: t < F.col("margin"))))
              .groupBy("metric", "threshold", *PAIR, F.to_date("evaluated_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
              .groupBy("metric", "threshold").agg(F.sum("n").alias("alerts"), F.count(F.lit(1)).alias("alert_days"),
                                                  F.countDistinct("organization_code").alias("organizations")))
    every = (daily.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, METRICS))).alias("metric"))
                  .select("metric", F.explode(candidates).alias("threshold")))
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("alerts", "alert_days", "organizations")]
    return every.join(raised, ["metric", "threshold"], "left").select("metric", "threshold", *counts).orderBy("metric", "threshold")


def root_cause(calls: DataFrame, alerts: DataFrame, as_of) -> DataFrame:
    """Today's calls of every alerting organization and country by hour and class, up to the evaluation minute,
    against the same weekday of the last four weeks.

    Counts of a class and hour that one side lacks are 0, and only weeks in which the pair has calls up to that
    minute count. ``share_change`` is in percentage points and adds up to 0 per pair."""
    clock = Clock.of(as_of)
    dates = [clock.date - dt.timedelta(weeks=k) for k in range(BASELINE_WEEKS + 1)]
    today = F.col("created_date") == F.lit(clock.date)
    counts = (calls.filter(F.col("created_date").isin(dates) & (minute_of_day(F.col("created_at")) <= clock.minute_of_day))
                   .join(alerts.select(*PAIR).distinct(), PAIR, "left_semi")
                   .groupBy(*PAIR, "hour_of_day", "call_classification", "created_date").agg(F.count(F.lit(1)).alias("n")))
    pair = Window.partitionBy(*PAIR)
    weeks = F.size(F.collect_set(F.when(~today, F.col("created_date"))).over(pair))
    cells = (counts.withColumn("weeks", weeks).groupBy(*PAIR, "weeks", "hour_of_day", "call_classification")
                   .agg(F.coalesce(F.sum(F.when(today, F.col("n"))), F.lit(0)).alias("calls_today"),
                        F.coalesce(F.sum(F.when(~today, F.col("n"))), F.lit(0)).alias("calls_before")))

    def share(column: str) -> Column:
        whole = F.sum(column).over(pair)
        return F.when(whole > 0, 100.0 * F.col(column) / whole).otherwise(0.0)

    expected = F.when(F.col("weeks") > 0, F.col("calls_before") / F.col("weeks")).otherwise(0.0)
    return (cells.select(*PAIR, F.col("hour_of_day").cast("int").alias("hour_of_day"), "call_classification", "calls_today",
                         expected.alias("calls_expected"), (F.col("calls_today") - expected).alias("excess"),
                         (share("calls_today") - share("calls_before")).alias("share_change"))
                 .orderBy(*PAIR, F.abs("excess").desc(), "hour_of_day", "call_classification"))
