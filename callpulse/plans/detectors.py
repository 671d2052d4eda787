"""Detector views over the daily-to-minute table: live summaries, single-baseline checks and
consensus alerts for the five call metrics.

The three views share the terms of ``operators.detectors`` and differ in their guards:

* live summaries check today's minimum and, for the comparison with yesterday only, yesterday's;
* single-baseline checks name the first failing guard (``insufficient_reason``);
* consensus alerts check today's minimum and the minimum of yesterday and last week, and keep only
  organizations where all three comparisons agree on WARNING or CRITICAL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.text import fmt, fmt_pct, fmt_signed, text
from callpulse.operators.detectors import (COMPARISONS, CRITICAL, FINE, INSUFFICIENT, LIVE_POLICIES, POLICIES,
                                           WARNING, Policy, detector_terms, with_consensus, z_severity)

BASELINE_TERM = {"dod": "y", "wow": "w", "30d": "avg_wd"}
BASELINE_LABEL_ES = {"dod": "ayer", "wow": "la semana pasada", "30d": "el promedio de 30 días del mismo día"}
REASON_ES = {
    "FEW_CALLS_TODAY": "pocas llamadas hoy",
    "FEW_COMPLETED_TODAY": "pocas llamadas completadas hoy",
    "NO_BASELINE": "sin dato de referencia",
    "FEW_CALLS_BASELINE": "pocas llamadas en el día de referencia",
    "FEW_COMPLETED_BASELINE": "pocas llamadas completadas en el día de referencia",
    "NO_VARIANCE": "sin variación histórica",
    "FEW_SAMPLES": "pocos días de historia",
}
SEVERITY_ES = {CRITICAL: "CRÍTICO", WARNING: "ADVERTENCIA", FINE: "NORMAL"}


def _severity_rank(col: Column) -> Column:
    return (F.when(col == CRITICAL, 1).when(col == WARNING, 2).when(col == INSUFFICIENT, 3).otherwise(4))


def _worst_z(policy: Policy, *zs: Column) -> Column:
    """Sort key putting the most anomalous row first (ascending)."""
    filled = [F.coalesce(z, F.lit(0.0)) for z in zs]
    if policy.direction == "down":
        return F.least(*filled) if len(filled) > 1 else filled[0]
    if policy.direction == "up":
        return -(F.greatest(*filled) if len(filled) > 1 else filled[0])
    absolute = [F.abs(z) for z in filled]
    return -(F.greatest(*absolute) if len(absolute) > 1 else absolute[0])


def _value_text(policy: Policy, col: Column) -> Column:
    if policy.name == "volume":
        return fmt(col, 0)
    if policy.name == "duration":
        return F.concat(fmt(col, 1), F.lit(" s"))
    return fmt_pct(col, 1)


def daily_terms(daily: DataFrame, metric: str) -> tuple[Policy, DataFrame]:
    policy = POLICIES[metric]
    return policy, detector_terms(daily, policy)


# ------------------------------------------------------------------------------------ live summaries

def current_summary(daily: DataFrame, metric: str) -> DataFrame:
    """Every organization and country present today, all severities, with the consensus severity."""
    policy = LIVE_POLICIES[metric]
    t = with_consensus(detector_terms(daily, policy), policy, ("dod",))
    cols: list[Column] = [F.col("evaluated_at"), F.col("organization_code"), F.col("organization_name"),
                          F.col("country"), F.col("t").cast("double").alias("current_value")]
    for comp in ("dod", "wow", "30d"):
        base = F.col(BASELINE_TERM[comp])
        filled = F.coalesce(base, F.lit(0.0))
        if metric == "volume":
            change = F.col("t") - filled
        elif metric == "duration":
            change = F.round(F.col("t") - filled, 2)
        else:
            change = F.round((F.col("t") - filled) * F.lit(100.0), 2)
        cols += [base.cast("double").alias(f"baseline_{comp}"), change.cast("double").alias(f"change_{comp}"),
                 F.col(COMPARISONS[comp][1]).cast("double").alias(f"z_score_{comp}"), F.col(f"severity_{comp}")]
    if metric == "volume":
        for comp in ("dod", "wow", "30d"):
            cols.append(_pct_change(F.col("t"), F.col(BASELINE_TERM[comp])).alias(f"pct_change_{comp}"))
    if metric == "quality":
        cols += [F.col("t_good").cast("bigint").alias("good_calls_today"),
                 F.col("y_good").cast("bigint").alias("good_calls_dod"),
                 F.col("w_good").cast("bigint").alias("good_calls_wow")]
    if metric == "short_call":
        cols += [F.col("t_short").cast("bigint").alias("short_calls_today"),
                 F.col("y_short").cast("bigint").alias("short_calls_dod"),
                 F.col("w_short").cast("bigint").alias("short_calls_wow")]
    if metric == "duration":
        total = F.coalesce(F.col("z_dod"), F.lit(0.0)) + F.coalesce(F.col("z_wow"), F.lit(0.0)) + F.coalesce(F.col("z_30d"), F.lit(0.0))
        cols.append(F.when(total > 0, "TOO_LONG").when(total < 0, "TOO_SHORT").otherwise("NORMAL").alias("anomaly_type"))
    cols.append(F.col("main_severity"))
    return t.select(*cols).orderBy("organization_name", "country")


def _pct_change(value: Column, base: Column) -> Column:
    return F.when(base.isNotNull() & (base != 0), F.round((value - base) * F.lit(100.0) / base, 1)).cast("double")


# ---------------------------------------------------------------------------- single-baseline checks

def _reason(policy: Policy, comparison: str) -> Column:
    base, z, n, n_min, base_ok = COMPARISONS[comparison]
    sd = "sd_all" if comparison == "dod" else "sd_wd"
    label = policy.few_label
    steps: list[tuple[Column, str]] = []
    if policy.today_min is not None:
        steps.append((~F.col("today_ok"), f"FEW_{label}_TODAY"))
    steps.append((F.col(base).isNull(), "NO_BASELINE"))
    no_variance = (F.col(sd).isNull() | (F.col(sd) == 0), "NO_VARIANCE")
    few_samples = (F.coalesce(F.col(n), F.lit(0)) < n_min, "FEW_SAMPLES")
    if comparison == "30d":
        steps += [few_samples, no_variance]
    else:
        if policy.today_min is not None:
            steps.append((~F.col(base_ok), f"FEW_{label}_BASELINE"))
        steps += [no_variance, few_samples]
    out = None
    for cond, label_text in steps:
        out = F.when(cond, F.lit(label_text)) if out is None else out.when(cond, F.lit(label_text))
    return out.otherwise(F.lit("OK"))


def single_baseline(daily: DataFrame, metric: str, comparison: str) -> DataFrame:
    """One comparison (dod, wow or 30d) for every organization and country present today."""
    policy, terms = daily_terms(daily, metric)
    base = F.col(BASELINE_TERM[comparison])
    z = F.col(COMPARISONS[comparison][1])
    t = F.col("t")
    if metric == "volume":
        change = t - F.coalesce(base, F.lit(0.0))
        pct = _pct_change(t, base)
    elif metric == "duration":
        change = F.round(t - base, 1)
        pct = _pct_change(t, base)
    else:
        change = F.round((t - base) * F.lit(100.0), 1)
        pct = F.lit(None).cast("double")
    reason = _reason(policy, comparison)
    out = terms.withColumns({
        "insufficient_reason": reason,
        "severity": F.when(reason != "OK", F.lit(INSUFFICIENT)).otherwise(z_severity(z, policy.direction)),
        "current_value": t.cast("double"),
        "baseline_value": base.cast("double"),
        "change": change.cast("double"),
        "pct_change": pct,
        "z_score": z.cast("double"),
    })
    extra = []
    if metric == "duration":
        out = out.withColumn("anomaly_type", F.when(z > 0, "TOO_LONG").when(z < 0, "TOO_SHORT").otherwise("NORMAL"))
        extra = ["anomaly_type"]
    out = out.withColumn("alert_message", _single_message(policy, comparison))
    return (out.select("organization_code", "organization_name", "country", "current_value", "baseline_value",
                       "change", "pct_change", "z_score", "severity", "insufficient_reason", *extra, "alert_message")
               .orderBy(_severity_rank(F.col("severity")), _worst_z(policy, F.col("z_score")),
                        "organization_name", "country"))


def _single_message(policy: Policy, comparison: str) -> Column:
    who = text(F.col("organization_name"), " (", F.col("country"), ")")
    reason_text = F.element_at(F.create_map(*[x for k, v in REASON_ES.items() for x in (F.lit(k), F.lit(v))]),
                               F.col("insufficient_reason"))
    insufficient = text(who, ": ", policy.label_es, " aún sin comparar con ",
                        BASELINE_LABEL_ES[comparison], " (", reason_text, ").")
    if policy.name == "volume":
        delta = text(fmt_signed(F.col("change"), 0), " llamadas, ", fmt_signed(F.col("pct_change"), 1), "%")
    elif policy.name == "duration":
        delta = text(fmt_signed(F.col("change"), 1), " s, ", fmt_signed(F.col("pct_change"), 1), "%")
    else:
        delta = text(fmt_signed(F.col("change"), 1), " pp")
    rated = text(F.element_at(F.create_map(*[x for k, v in SEVERITY_ES.items() for x in (F.lit(k), F.lit(v))]),
                              F.col("severity")),
                 ": ", who, " - ", policy.label_es, " ", _value_text(policy, F.col("current_value")),
                 " contra ", BASELINE_LABEL_ES[comparison], " ", _value_text(policy, F.col("baseline_value")),
                 " (", delta, "; z = ", fmt(F.col("z_score"), 2), ").")
    return F.when(F.col("severity") == INSUFFICIENT, insufficient).otherwise(rated)


# ---------------------------------------------------------------------------------- consensus alerts

def consensus_terms(daily: DataFrame, metric: str, by_name: bool = True) -> DataFrame:
    """Terms with the alert guards (today's and the baseline days' minima) and the consensus."""
    policy = POLICIES[metric]
    return with_consensus(detector_terms(daily, policy, by_name), policy, ("dod", "wow"))


def consensus_alert(daily: DataFrame, metric: str) -> DataFrame:
    """Rows only where all three comparisons agree on WARNING or CRITICAL, with a chat text."""
    policy = POLICIES[metric]
    t = consensus_terms(daily, metric).filter(F.col("main_severity").isin(CRITICAL, WARNING))
    extra = []
    if metric == "duration":
        total = F.coalesce(F.col("z_dod"), F.lit(0.0)) + F.coalesce(F.col("z_wow"), F.lit(0.0)) + F.coalesce(F.col("z_30d"), F.lit(0.0))
        t = t.withColumn("anomaly_type", F.when(total > 0, "TOO_LONG").otherwise("TOO_SHORT"))
        extra = ["anomaly_type"]
    t = t.withColumn("alert_message", _consensus_message(policy))
    return (t.select("evaluated_at", "organization_code", "organization_name", "country",
                     F.col("t").cast("double").alias("current_value"),
                     F.col("z_dod").cast("double").alias("z_score_dod"),
                     F.col("z_wow").cast("double").alias("z_score_wow"),
                     F.col("z_30d").cast("double").alias("z_score_30d"),
                     "severity_dod", "severity_wow", "severity_30d", "main_severity", *extra, "alert_message")
             .orderBy(_severity_rank(F.col("main_severity")),
                      _worst_z(policy, F.col("z_score_dod"), F.col("z_score_wow"), F.col("z_score_30d")),
                      "organization_name", "country"))


def _consensus_message(policy: Policy) -> Column:
    who = text(F.col("organization_name"), " (", F.col("country"), ")")
    def v(col: str) -> Column:
        return _value_text(policy, F.col(col))

    detail = text("Actual: ", v("t"), ". Ayer: ", v("y"), " (z ", fmt(F.col("z_dod"), 2), "). Semana pasada: ",
                  v("w"), " (z ", fmt(F.col("z_wow"), 2), "). Promedio 30 días del mismo día: ", v("avg_wd"),
                  " (z ", fmt(F.col("z_30d"), 2), ").")
    kind = policy.label_es
    if policy.name == "duration":
        kind = text(policy.label_es, F.when(F.col("anomaly_type") == "TOO_LONG", F.lit(" demasiado alta"))
                    .otherwise(F.lit(" demasiado baja")))
    critical = text(who, ": ", kind, " muy lejos de lo habitual. ", detail,
                    " Compruebe ahora si las llamadas salen y se atienden.")
    warning = text(who, ": ", kind, " se aparta de lo habitual. ", detail,
                   " Si sigue así en la próxima evaluación, avise al equipo de telefonía.")
    return F.when(F.col("main_severity") == CRITICAL, critical).otherwise(warning)


# Reference SQL (DuckDB) of the live summaries and the detector terms at the default evaluation instant,
# generated from the same policies; used by the tests.
def _value_sql(metric: str) -> str:
    return {
        "volume": f"CAST(total_calls AS DOUBLE)",
        "completion": f"round(completed_calls / NULLIF(total_calls, 0), 4)",
        "quality": f"round(good_calls / NULLIF(completed_calls, 0), 4)",
        "short_call": f"round(short_calls / NULLIF(completed_calls, 0), 4)",
        "duration": f"round(duration_sum / NULLIF(duration_calls, 0), 2)",
    }[metric]


def terms_sql(metric: str, policies: dict[str, Policy] = POLICIES) -> str:
    """CTE fragments ending in ``zs``: one row per organization code, name and country of today."""
    policy = policies[metric]
    hist_min = "true" if policy.history_min is None else f"{policy.history_min[0]} >= {policy.history_min[1]}"
    min_col = policy.today_min[0] if policy.today_min else "total_calls"
    ok = (lambda c: "true") if policy.today_min is None else (lambda c: f"coalesce({c} >= {policy.today_min[1]}, false)")
    r, a = policy.sd_round, policy.avg_round
    return f""",
per_code AS (
    SELECT organization_code, country, created_date, sum(total_calls) AS total_calls,
           sum(completed_calls) AS completed_calls, sum(good_calls) AS good_calls, sum(short_calls) AS short_calls,
           sum(duration_calls) AS duration_calls, sum(duration_sum) AS duration_sum
    FROM daily GROUP BY ALL
),
vals AS (SELECT *, {_value_sql(metric)} AS v, {hist_min} AS passes FROM per_code),
stats AS (
    SELECT organization_code, country,
           max(v) FILTER (WHERE created_date = clock.d - 1) AS y,
           max({min_col}) FILTER (WHERE created_date = clock.d - 1) AS y_min,
           max(good_calls) FILTER (WHERE created_date = clock.d - 1) AS y_good,
           max(short_calls) FILTER (WHERE created_date = clock.d - 1) AS y_short,
           max(v) FILTER (WHERE created_date = clock.d - 7) AS w,
           max({min_col}) FILTER (WHERE created_date = clock.d - 7) AS w_min,
           max(good_calls) FILTER (WHERE created_date = clock.d - 7) AS w_good,
           max(short_calls) FILTER (WHERE created_date = clock.d - 7) AS w_short,
           count(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1 AND passes) AS n_all,
           round(stddev_pop(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1 AND passes), {r}) AS sd_all,
           count(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1 AND passes
                              AND dayofweek(created_date) = dayofweek(clock.d)) AS n_wd,
           round(avg(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1 AND passes
                                  AND dayofweek(created_date) = dayofweek(clock.d)), {a}) AS avg_wd,
           round(stddev_pop(v) FILTER (WHERE created_date BETWEEN clock.d - 30 AND clock.d - 1 AND passes
                                         AND dayofweek(created_date) = dayofweek(clock.d)), {r}) AS sd_wd
    FROM vals, clock GROUP BY organization_code, country
),
today AS (
    SELECT daily.organization_code, daily.organization_name, daily.country, clock.as_of AS evaluated_at,
           vals.v AS t, vals.{min_col} AS t_min, vals.good_calls AS t_good, vals.short_calls AS t_short
    FROM daily JOIN vals USING (organization_code, country, created_date), clock WHERE daily.created_date = clock.d
),
zs AS (
    SELECT today.*, stats.* EXCLUDE (organization_code, country),
           CASE WHEN sd_all <> 0 THEN round((t - y) / sd_all, 2) END AS z_dod,
           CASE WHEN sd_wd <> 0 THEN round((t - w) / sd_wd, 2) END AS z_wow,
           CASE WHEN sd_wd <> 0 THEN round((t - avg_wd) / sd_wd, 2) END AS z_30d,
           {ok('t_min')} AS today_ok, {ok('y_min')} AS y_ok, {ok('w_min')} AS w_ok
    FROM today LEFT JOIN stats USING (organization_code, country)
)"""


def _rated_sql(z: str, direction: str) -> str:
    if direction == "down":
        crit, warn = f"{z} < -2.5", f"{z} < -2.0"
    elif direction == "up":
        crit, warn = f"{z} > 2.5", f"{z} > 2.0"
    else:
        crit, warn = f"abs({z}) > 2.5", f"abs({z}) > 2.0"
    return f"CASE WHEN {crit} THEN 'CRITICAL' WHEN {warn} THEN 'WARNING' ELSE 'FINE' END"


def _severities_sql(metric: str, baseline_min_for: tuple[str, ...]) -> str:
    policy = POLICIES[metric]
    parts = []
    for comp, (base, z, n, n_min, base_ok) in COMPARISONS.items():
        guard = f"NOT today_ok OR {base} IS NULL OR {z} IS NULL OR coalesce({n}, 0) < {n_min}"
        if comp in baseline_min_for and base_ok is not None:
            guard += f" OR NOT {base_ok}"
        parts.append(f"CASE WHEN {guard} THEN 'INSUFFICIENT_DATA' ELSE {_rated_sql(z, policy.direction)} END "
                     f"AS severity_{comp}")
    return ",\n       ".join(parts)


_CONSENSUS_SQL = """CASE WHEN severity_dod = 'CRITICAL' AND severity_wow = 'CRITICAL' AND severity_30d = 'CRITICAL'
                 THEN 'CRITICAL'
            WHEN severity_dod IN ('CRITICAL', 'WARNING') AND severity_wow IN ('CRITICAL', 'WARNING')
                 AND severity_30d IN ('CRITICAL', 'WARNING') THEN 'WARNING'
            ELSE 'FINE' END"""


def _daily_prefix(as_of: str | None = None, clock_tables: tuple[str, ...] = ("call_records",)) -> str:
    from callpulse.operators.calls import CALLS_SQL
    from callpulse.operators.daily import DAILY_SQL, clock_sql
    return "WITH" + ",".join([CALLS_SQL, clock_sql(as_of, clock_tables), DAILY_SQL])


def current_summary_sql(metric: str, as_of: str | None = None,
                        clock_tables: tuple[str, ...] = ("call_records",)) -> str:
    cols = ["evaluated_at", "organization_code", "organization_name", "country", "t AS current_value"]
    for comp, base in BASELINE_TERM.items():
        z = COMPARISONS[comp][1]
        if metric == "volume":
            change = f"t - coalesce({base}, 0)"
        elif metric == "duration":
            change = f"round(t - coalesce({base}, 0), 2)"
        else:
            change = f"round((t - coalesce({base}, 0)) * 100, 2)"
        cols += [f"{base} AS baseline_{comp}", f"{change} AS change_{comp}", f"{z} AS z_score_{comp}",
                 f"severity_{comp}"]
    if metric == "volume":
        cols += [f"CASE WHEN {b} <> 0 THEN round((t - {b}) * 100 / {b}, 1) END AS pct_change_{c}"
                 for c, b in BASELINE_TERM.items()]
    if metric == "quality":
        cols += ["t_good AS good_calls_today", "y_good AS good_calls_dod", "w_good AS good_calls_wow"]
    if metric == "short_call":
        cols += ["t_short AS short_calls_today", "y_short AS short_calls_dod", "w_short AS short_calls_wow"]
    if metric == "duration":
        cols.append("CASE WHEN coalesce(z_dod, 0) + coalesce(z_wow, 0) + coalesce(z_30d, 0) > 0 THEN 'TOO_LONG' "
                    "WHEN coalesce(z_dod, 0) + coalesce(z_wow, 0) + coalesce(z_30d, 0) < 0 THEN 'TOO_SHORT' "
                    "ELSE 'NORMAL' END AS anomaly_type")
    cols.append("main_severity")
    return _daily_prefix(as_of, clock_tables) + terms_sql(metric, LIVE_POLICIES) + f""",
rated AS (SELECT *, {_severities_sql(metric, ('dod',))} FROM zs),
agreed AS (SELECT *, {_CONSENSUS_SQL} AS main_severity FROM rated)
SELECT {', '.join(cols)} FROM agreed"""


def detector_terms_sql(as_of: str | None = None) -> str:
    parts = []
    for metric in POLICIES:
        parts.append("(" + _daily_prefix(as_of) + terms_sql(metric, LIVE_POLICIES) + f""",
rated AS (SELECT *, {_severities_sql(metric, ('dod',))} FROM zs),
agreed AS (SELECT *, {_CONSENSUS_SQL} AS main_severity FROM rated)
SELECT organization_code, organization_name, country, '{metric}' AS metric, CAST(t AS DOUBLE) AS t,
       CAST(y AS DOUBLE) AS y, CAST(w AS DOUBLE) AS w, CAST(avg_wd AS DOUBLE) AS avg_wd, sd_all, sd_wd,
       CAST(n_all AS BIGINT) AS n_all, CAST(n_wd AS BIGINT) AS n_wd, z_dod, z_wow, z_30d, main_severity
FROM agreed)""")
    return "\nUNION ALL\n".join(parts)


def _reason_sql(metric: str, comparison: str) -> str:
    """First failing guard of a single-baseline check, in the order of ``_reason``."""
    policy = POLICIES[metric]
    base, _, n, n_min, base_ok = COMPARISONS[comparison]
    sd = "sd_all" if comparison == "dod" else "sd_wd"
    label = policy.few_label
    steps = []
    if policy.today_min is not None:
        steps.append(("NOT today_ok", f"FEW_{label}_TODAY"))
    steps.append((f"{base} IS NULL", "NO_BASELINE"))
    no_variance = (f"{sd} IS NULL OR {sd} = 0", "NO_VARIANCE")
    few_samples = (f"coalesce({n}, 0) < {n_min}", "FEW_SAMPLES")
    if comparison == "30d":
        steps += [few_samples, no_variance]
    else:
        if policy.today_min is not None:
            steps.append((f"NOT {base_ok}", f"FEW_{label}_BASELINE"))
        steps += [no_variance, few_samples]
    return "CASE " + " ".join(f"WHEN {cond} THEN '{label_text}'" for cond, label_text in steps) + " ELSE 'OK' END"


def single_baseline_sql(metric: str, comparison: str, as_of: str | None = None) -> str:
    """Every column of ``single_baseline`` except the free-text ``alert_message``."""
    policy = POLICIES[metric]
    base, z, _, _, _ = COMPARISONS[comparison]
    if metric == "volume":
        change = f"t - coalesce({base}, 0)"
    elif metric == "duration":
        change = f"round(t - {base}, 1)"
    else:
        change = f"round((t - {base}) * 100, 1)"
    pct = (f"CASE WHEN {base} <> 0 THEN round((t - {base}) * 100 / {base}, 1) END"
           if metric in ("volume", "duration") else "NULL")
    extra = (f", CASE WHEN {z} > 0 THEN 'TOO_LONG' WHEN {z} < 0 THEN 'TOO_SHORT' ELSE 'NORMAL' END AS anomaly_type"
             if metric == "duration" else "")
    return _daily_prefix(as_of) + terms_sql(metric) + f""",
reasoned AS (SELECT *, {_reason_sql(metric, comparison)} AS insufficient_reason FROM zs)
SELECT organization_code, organization_name, country, CAST(t AS DOUBLE) AS current_value,
       CAST({base} AS DOUBLE) AS baseline_value, CAST({change} AS DOUBLE) AS change,
       CAST({pct} AS DOUBLE) AS pct_change, CAST({z} AS DOUBLE) AS z_score,
       CASE WHEN insufficient_reason <> 'OK' THEN 'INSUFFICIENT_DATA' ELSE {_rated_sql(z, policy.direction)} END
           AS severity,
       insufficient_reason{extra}
FROM reasoned"""


def consensus_alert_sql(metric: str, as_of: str | None = None) -> str:
    """Every column of the consensus alert except the free-text ``alert_message``."""
    extra = ""
    if metric == "duration":
        extra = (", CASE WHEN coalesce(z_dod, 0) + coalesce(z_wow, 0) + coalesce(z_30d, 0) > 0 "
                 "THEN 'TOO_LONG' ELSE 'TOO_SHORT' END AS anomaly_type")
    return _daily_prefix(as_of) + terms_sql(metric) + f""",
rated AS (SELECT *, {_severities_sql(metric, ('dod', 'wow'))} FROM zs),
agreed AS (SELECT *, {_CONSENSUS_SQL} AS main_severity FROM rated)
SELECT organization_code, organization_name, country, CAST(t AS DOUBLE) AS current_value,
       CAST(z_dod AS DOUBLE) AS z_score_dod, CAST(z_wow AS DOUBLE) AS z_score_wow,
       CAST(z_30d AS DOUBLE) AS z_score_30d, severity_dod, severity_wow, severity_30d, main_severity{extra}
FROM agreed WHERE main_severity IN ('CRITICAL', 'WARNING')"""


CURRENT_VOLUME_SQL = current_summary_sql("volume")
CURRENT_COMPLETION_SQL = current_summary_sql("completion")
CURRENT_QUALITY_SQL = current_summary_sql("quality")
CURRENT_SHORT_CALL_SQL = current_summary_sql("short_call")
CURRENT_DURATION_SQL = current_summary_sql("duration")
DETECTOR_TERMS_SQL = detector_terms_sql()
