"""Daily detectors: metric policies, detector terms, guards, severities and consensus.

For one metric and each (organization, country) the terms are: today's value t (per name), yesterday
y = v(D−1), last week w = v(D−7), and over the history days D−30..D−1 that pass the daily minimum:
n_all and sd_all (population deviation), and on the weekday of D: n_wd, avg_wd, sd_wd. Three z-scores
compare t with y (by sd_all), with w and with avg_wd (by sd_wd).

All terms of a metric come from one aggregation over the small daily table (conditional aggregates),
joined once to today's rows; no per-baseline rescans of the call table.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace
from itertools import chain
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.operators.daily import COUNT_COLUMNS

CODE_KEYS = ["evaluated_at", "organization_code", "country"]
NAME_KEYS = ["evaluated_at", "organization_code", "organization_name", "country"]

INSUFFICIENT = "INSUFFICIENT_DATA"
CRITICAL, WARNING, FINE = "CRITICAL", "WARNING", "FINE"
CRITICAL_Z, WARNING_Z = 2.5, 2.0
DOD_MIN_SAMPLES, WEEKDAY_MIN_SAMPLES = 10, 3
COMPARED_DAYS = {"t": 0, "y": 1, "w": 7}   # term -> days before the evaluation day


def _ratio(num: str, den: str) -> Column:
    return F.round(F.col(num) / F.when(F.col(den) > 0, F.col(den)), 4)


@dataclass(frozen=True)
class Policy:
    """One daily metric: its value, minima, rounding and bad direction."""

    name: str
    value: Callable[[], Column]
    sd_round: int
    avg_round: int
    direction: str                      # 'down', 'up' or 'both'
    history_min: tuple[str, int] | None = None   # (count column, minimum) a history day needs
    today_min: tuple[str, int] | None = None     # the same for today and for yesterday / last week
    few_label: str = "CALLS"            # FEW_<label>_TODAY / FEW_<label>_BASELINE
    label_es: str = ""


POLICIES: dict[str, Policy] = {
    "volume": Policy("volume", lambda: F.col("total_calls").cast("double"), 2, 0, "down",
                     label_es="volumen de llamadas"),
    "completion": Policy("completion", lambda: _ratio("completed_calls", "total_calls"), 4, 4, "down",
                         ("total_calls", 50), ("total_calls", 50), "CALLS", "tasa de completadas"),
    "quality": Policy("quality", lambda: _ratio("good_calls", "completed_calls"), 4, 4, "down",
                      ("completed_calls", 30), ("completed_calls", 30), "COMPLETED", "tasa de calidad"),
    "short_call": Policy("short_call", lambda: _ratio("short_calls", "completed_calls"), 4, 4, "up",
                         ("completed_calls", 30), ("completed_calls", 30), "COMPLETED", "tasa de llamadas cortas"),
    "duration": Policy("duration",
                       lambda: F.round(F.col("duration_sum") / F.when(F.col("duration_calls") > 0,
                                                                      F.col("duration_calls")), 2),
                       2, 2, "both", ("duration_calls", 30), ("completed_calls", 30), "COMPLETED",
                       "duración media"),
}
METRICS = tuple(POLICIES)
# The live checks count only calls that have a duration towards today's and the baselines' minimum of the mean
# duration; single-baseline checks and alerts count all completed calls.
LIVE_POLICIES = POLICIES | {"duration": replace(POLICIES["duration"], today_min=("duration_calls", 30))}


def _passes(spec: tuple[str, int] | None, prefix: str = "") -> Column:
    if spec is None:
        return F.lit(True)
    col, minimum = spec
    return F.col(prefix + col) >= F.lit(minimum)


def _day_columns(policy: Policy) -> dict[str, Column]:
    """Of a day: the metric's value, whether the day counts as history, and the count that its minimum is set for."""
    return {"v": policy.value(), "passes": _passes(policy.history_min),
            "min_count": F.col(policy.today_min[0] if policy.today_min else "total_calls")}


def _on(days_back: int, column: str) -> Column:
    """The value of ``column`` on the day that lies ``days_back`` before the evaluation day."""
    return F.max(F.when(F.col("created_date") == F.date_sub("eval_date", days_back), F.col(column)))


def _baselines() -> list[Column]:
    """Today's value and all baselines of a metric, as aggregates over days with ``_day_columns``."""
    d, e = F.col("created_date"), F.col("eval_date")
    hist = (d >= F.date_sub(e, 30)) & (d < e) & F.col("passes")
    weekday = hist & (F.dayofweek(d) == F.dayofweek(e))
    return [*[_on(back, "v").alias(term) for term, back in COMPARED_DAYS.items()],
            *[_on(back, "min_count").alias(f"{term}_min_count") for term, back in COMPARED_DAYS.items()],
            F.count(F.when(hist, F.col("v"))).alias("n_all"),
            F.stddev_pop(F.when(hist, F.col("v"))).alias("sd_all"),
            F.count(F.when(weekday, F.col("v"))).alias("n_wd"),
            F.avg(F.when(weekday, F.col("v"))).alias("avg_wd"),
            F.stddev_pop(F.when(weekday, F.col("v"))).alias("sd_wd")]


def metric_baselines(daily: DataFrame, policies: Iterable[Policy] = POLICIES.values()) -> DataFrame:
    """Today's value and all baselines of several metrics, per (evaluated_at, organization_code, country, metric).
    ``detector_terms`` takes them in place of the daily table, which here is one without names.

    Meant for many evaluation instants, whose daily table is far larger than the calls: its rows cross one
    shuffle for all metrics and are then judged where they lie. They are dealt by evaluation day, not by instant,
    since successive instants of a day are nearly alike and compress well. An organization is judged only if a
    call of today carries its name.
    """
    values = [(F.lit(p.name), *_day_columns(p).values()) for p in policies]
    metric_rows = F.stack(F.lit(len(values)), *chain(*values)).alias("metric", "v", "passes", "min_count")
    return (daily.repartition("organization_code", "country", "eval_date")
                 .select(*CODE_KEYS, "eval_date", "created_date", "named_calls", metric_rows)
                 .groupBy(*CODE_KEYS, "eval_date", "metric").agg(_on(0, "named_calls").alias("named_today"), *_baselines())
                 .filter(F.col("named_today") > 0).drop("eval_date", "named_today"))


def detector_terms(daily: DataFrame, policy: Policy, by_name: bool = True) -> DataFrame:
    """Terms of one metric per (evaluated_at, organization_code, organization_name, country) of today, or
    without the names.

    A linear chain of aggregations over the daily table, so the call table is scanned once: the day
    level sums names per (organization_code, country) and keeps today's names aside (one or two per
    organization and day); the organization level computes today's value and all baselines with
    conditional aggregates; today's names are exploded back at the end. An organization that carries
    two names today is judged by all its calls, and both names get the same verdict.

    ``daily`` may also be ``metric_baselines`` made with this policy, which have no names.
    """
    if "metric" in daily.columns:
        stats, name = daily.filter(F.col("metric") == policy.name).drop("metric"), []
    else:
        names_today = F.collect_list(F.when(F.col("created_date") == F.col("eval_date"), F.col("organization_name")))
        per_code = (daily.groupBy(*CODE_KEYS, "eval_date", "created_date")
                         .agg(*[F.sum(c).alias(c) for c in COUNT_COLUMNS], names_today.alias("names_today"))
                         .withColumns(_day_columns(policy)))
        classes = [_on(back, f"{c}_calls").alias(f"{term}_{c}") for term, back in COMPARED_DAYS.items() for c in ("good", "short")]
        stats = (per_code.groupBy(*CODE_KEYS).agg(_on(0, "names_today").alias("names_today"), *_baselines(), *classes)
                         .filter(F.size("names_today") > 0))
        name = [F.explode("names_today").alias("organization_name")] if by_name else []
    stat_cols = [c for c in stats.columns if c not in CODE_KEYS and c != "names_today"]
    terms = stats.select(*CODE_KEYS, *stat_cols, *name).withColumns({"sd_all": F.round("sd_all", policy.sd_round),
                                                                    "sd_wd": F.round("sd_wd", policy.sd_round),
                                                                    "avg_wd": F.round("avg_wd", policy.avg_round)})
    return terms.withColumns({"z_dod": z_score(F.col("t"), F.col("y"), F.col("sd_all")),
                              "z_wow": z_score(F.col("t"), F.col("w"), F.col("sd_wd")),
                              "z_30d": z_score(F.col("t"), F.col("avg_wd"), F.col("sd_wd")),
                              "today_ok": _min_ok(policy, "t_min_count"),
                              "y_ok": _min_ok(policy, "y_min_count"),
                              "w_ok": _min_ok(policy, "w_min_count")})


def _min_ok(policy: Policy, col: str) -> Column:
    if policy.today_min is None:
        return F.lit(True)
    return F.coalesce(F.col(col) >= F.lit(policy.today_min[1]), F.lit(False))


def z_score(value: Column, baseline: Column, sd: Column) -> Column:
    """round((value − baseline) / sd, 2); null when a term is null or the deviation is 0."""
    return F.when(sd.isNotNull() & (sd != 0), F.round((value - baseline) / sd, 2))


def z_severity(z: Column, direction: str) -> Column:
    """CRITICAL beyond 2.5, WARNING beyond 2.0 (strict) in the bad direction, else FINE."""
    if direction == "down":
        crit, warn = z < -CRITICAL_Z, z < -WARNING_Z
    elif direction == "up":
        crit, warn = z > CRITICAL_Z, z > WARNING_Z
    else:
        crit, warn = F.abs(z) > CRITICAL_Z, F.abs(z) > WARNING_Z
    return F.when(crit, F.lit(CRITICAL)).when(warn, F.lit(WARNING)).otherwise(F.lit(FINE))


def consensus(dod: Column, wow: Column, avg30: Column) -> Column:
    """CRITICAL if all three are CRITICAL; WARNING if all three are CRITICAL or WARNING; else FINE."""
    hot = [CRITICAL, WARNING]
    return (F.when((dod == CRITICAL) & (wow == CRITICAL) & (avg30 == CRITICAL), F.lit(CRITICAL))
             .when(dod.isin(hot) & wow.isin(hot) & avg30.isin(hot), F.lit(WARNING))
             .otherwise(F.lit(FINE)))


COMPARISONS = {
    # comparison -> (baseline term, z column, sample count, minimum samples, baseline minimum flag)
    "dod": ("y", "z_dod", "n_all", DOD_MIN_SAMPLES, "y_ok"),
    "wow": ("w", "z_wow", "n_wd", WEEKDAY_MIN_SAMPLES, "w_ok"),
    "30d": ("avg_wd", "z_30d", "n_wd", WEEKDAY_MIN_SAMPLES, None),
}


def insufficient(comparison: str, check_baseline_min: bool) -> Column:
    """Guard of a comparison: today below its minimum, no baseline (or one below its minimum when
    checked), no z (no or zero deviation), or too few samples."""
    base, z, n, n_min, base_ok = COMPARISONS[comparison]
    cond = ~F.col("today_ok") | F.col(base).isNull() | F.col(z).isNull() | (F.coalesce(F.col(n), F.lit(0)) < n_min)
    if check_baseline_min and base_ok is not None:
        cond = cond | ~F.col(base_ok)
    return cond


def severity(policy: Policy, comparison: str, check_baseline_min: bool) -> Column:
    _, z, _, _, _ = COMPARISONS[comparison]
    return F.when(insufficient(comparison, check_baseline_min), F.lit(INSUFFICIENT)).otherwise(
        z_severity(F.col(z), policy.direction))


def with_consensus(terms: DataFrame, policy: Policy, baseline_min_for: tuple[str, ...]) -> DataFrame:
    """Add severity_dod/_wow/_30d and main_severity; ``baseline_min_for`` lists the comparisons whose
    baseline day must also meet the minimum."""
    out = terms.withColumns({f"severity_{comp}": severity(policy, comp, comp in baseline_min_for)
                             for comp in ("dod", "wow", "30d")})
    return out.withColumn("main_severity", consensus(F.col("severity_dod"), F.col("severity_wow"),
                                                     F.col("severity_30d")))


def detector_terms_view(daily: DataFrame, metrics=METRICS) -> DataFrame:
    """Terms, z-scores and consensus severity of the given metrics as the live checks have them, one row
    per (organization_code, organization_name, country, metric)."""
    parts = []
    for name in metrics:
        policy = LIVE_POLICIES[name]
        terms = with_consensus(detector_terms(daily, policy), policy, ("dod",))
        parts.append(terms.select(
            "organization_code", "organization_name", "country", F.lit(name).alias("metric"),
            *[F.col(c).cast("double").alias(c) for c in ("t", "y", "w", "avg_wd", "sd_all", "sd_wd")],
            F.col("n_all").cast("bigint"), F.col("n_wd").cast("bigint"),
            "z_dod", "z_wow", "z_30d", "main_severity"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
