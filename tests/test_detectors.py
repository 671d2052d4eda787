"""Detectors on worked examples and on call logs built by the test."""

import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.operators.daily import daily_to_minute, daily_to_minute_grid, evaluation_grid
from callpulse.operators.detectors import METRICS, POLICIES, consensus, metric_baselines, z_score, z_severity
from callpulse.plans.detectors import consensus_alert, consensus_terms, current_summary, single_baseline
from callpulse.plans.hourly import hourly_check
from callpulse.plans.legacy import daily_quality_dual, daily_volume_dual, hourly_quality_ratio

AS_OF = dt.datetime(2026, 11, 30, 18, 30, 15)   # a Monday


@pytest.mark.parametrize("direction,t,y,w,avg,sd_all,sd_wd,zs,sevs", [
    ("down", 156, 189, 245, 238, 42, 35, (-0.79, -2.54, -2.34), ("FINE", "CRITICAL", "WARNING")),
    ("down", 0.756, 0.804, 0.849, 0.832, 0.045, 0.038, (-1.07, -2.45, -2.0), ("FINE", "WARNING", "FINE")),
    ("down", 0.610, 0.645, 0.750, 0.725, 0.052, 0.041, (-0.67, -3.41, -2.8), ("FINE", "CRITICAL", "CRITICAL")),
    ("up", 0.390, 0.355, 0.250, 0.275, 0.048, 0.039, (0.73, 3.59, 2.95), ("FINE", "CRITICAL", "CRITICAL")),
    ("both", 45.2, 52.8, 78.5, 82.3, 12.5, 9.8, (-0.61, -3.4, -3.79), ("FINE", "CRITICAL", "CRITICAL")),
    ("both", 145.8, 142.3, 78.5, 82.3, 12.5, 9.8, (0.28, 6.87, 6.48), ("FINE", "CRITICAL", "CRITICAL")),
])
def test_worked_examples(spark, direction, t, y, w, avg, sd_all, sd_wd, zs, sevs):
    df = spark.createDataFrame([(float(t), float(y), float(w), float(avg), float(sd_all), float(sd_wd))],
                               "t double, y double, w double, a double, s1 double, s2 double")
    z = [z_score(F.col("t"), F.col("y"), F.col("s1")), z_score(F.col("t"), F.col("w"), F.col("s2")),
         z_score(F.col("t"), F.col("a"), F.col("s2"))]
    row = df.select(*[c.alias(f"z{i}") for i, c in enumerate(z)]).first()
    assert tuple(row) == zs
    sev = df.select(*[z_severity(F.lit(v), direction).alias(f"s{i}") for i, v in enumerate(zs)]).first()
    assert tuple(sev) == sevs
    main = df.select(consensus(F.lit(sevs[0]), F.lit(sevs[1]), F.lit(sevs[2]))).first()[0]
    assert main == "FINE"


def test_consensus_levels(spark):
    df = spark.createDataFrame([("CRITICAL", "CRITICAL", "CRITICAL"), ("CRITICAL", "WARNING", "CRITICAL"),
                                ("CRITICAL", "INSUFFICIENT_DATA", "CRITICAL")], "a string, b string, c string")
    got = [r[0] for r in df.select(consensus(F.col("a"), F.col("b"), F.col("c"))).collect()]
    assert got == ["CRITICAL", "WARNING", "FINE"]


def _calls(spark, plan):
    """Made-up narrow call log: plan rows are (code, name, country, days before AS_OF, calls, class, seconds);
    calls are spread over the day before 18:00 so they all count up to the evaluation minute."""
    days = spark.createDataFrame(plan, "code string, name string, country string, back int, n int, cls string, secs int")
    rows = days.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n"))))
    created = (F.lit(AS_OF.date()).cast("timestamp") - F.make_interval(days=F.col("back"))
               + F.make_interval(mins=(F.col("i") % 1000).cast("int")))
    return rows.select(
        F.concat_ws("-", "code", "back", "i").alias("conversation_id"), F.lit("cm").alias("communication_id"),
        created.alias("ingested_at"), created.alias("created_at"), F.to_date(created).alias("created_date"),
        F.date_trunc("hour", created).alias("created_hour"), F.hour(created).alias("hour_of_day"),
        F.col("code").alias("organization_code"), F.col("name").alias("organization_name"), "country",
        F.lit("completed").alias("provider_call_status"), F.col("cls").alias("call_classification"),
        F.col("secs").alias("call_duration_seconds"))


@pytest.fixture(scope="module")
def incident_calls(spark):
    plan = []
    for back in range(1, 31):
        plan.append(("org-a", "Alfa", "PE", back, 100 + 4 * (back % 5), "good_calls", 120))
    plan.append(("org-a", "Alfa", "PE", 0, 20, "good_calls", 120))       # volume collapses today
    plan.append(("org-b", "Beta", "CO", 0, 5, "short_calls", 30))         # new organization, today only
    for back in range(1, 31):
        plan.append(("org-c", "Gama", "MX", back, 60, "good_calls", 100 + back % 5))
    plan.append(("org-c", "Gama", "MX", 0, 40, "good_calls", 400))        # long calls, few of them
    return _calls(spark, plan)


def test_volume_drop_fires_in_all_three_comparisons(spark, incident_calls):
    daily = daily_to_minute(incident_calls, AS_OF)
    alerts = consensus_alert(daily, "volume").collect()
    assert [(r["organization_code"], r["main_severity"]) for r in alerts] == [("org-a", "CRITICAL")]
    assert alerts[0]["alert_message"] is not None and "Alfa" in alerts[0]["alert_message"]
    summary = {r["organization_code"]: r for r in current_summary(daily, "volume").collect()}
    assert summary["org-a"]["current_value"] == 20.0 and summary["org-a"]["severity_dod"] == "CRITICAL"
    assert summary["org-b"]["severity_dod"] == "INSUFFICIENT_DATA" and summary["org-b"]["main_severity"] == "FINE"


def test_single_baseline_reasons(spark, incident_calls):
    daily = daily_to_minute(incident_calls, AS_OF)
    vol = {r["organization_code"]: r for r in single_baseline(daily, "volume", "dod").collect()}
    assert vol["org-b"]["insufficient_reason"] == "NO_BASELINE"
    assert vol["org-a"]["insufficient_reason"] == "OK" and vol["org-a"]["severity"] == "CRITICAL"
    comp = {r["organization_code"]: r for r in single_baseline(daily, "completion", "dod").collect()}
    assert comp["org-a"]["insufficient_reason"] == "FEW_CALLS_TODAY"
    assert comp["org-c"]["insufficient_reason"] == "FEW_CALLS_TODAY"
    dur = {r["organization_code"]: r for r in single_baseline(daily, "duration", "30d").collect()}
    assert dur["org-c"]["current_value"] == 400.0 and dur["org-c"]["anomaly_type"] == "TOO_LONG"
    assert dur["org-c"]["insufficient_reason"] == "OK" and dur["org-c"]["severity"] == "CRITICAL"
    assert dur["org-b"]["insufficient_reason"] == "FEW_COMPLETED_TODAY"


def test_whole_current_minute_counts(spark):
    calls = _calls(spark, [("org-a", "Alfa", "PE", 0, 1, "good_calls", 60)])
    at = calls.withColumn("created_at", F.lit("2026-11-30 18:30:59").cast("timestamp"))
    after = calls.withColumn("created_at", F.lit("2026-11-30 18:31:00").cast("timestamp"))
    assert daily_to_minute(at, AS_OF).count() == 1
    assert daily_to_minute(after, AS_OF).count() == 0


def test_grid_equals_single_instant_tables(spark, incident_calls):
    start = AS_OF - dt.timedelta(minutes=20)
    grid = evaluation_grid(spark, start, AS_OF, 10)
    many = daily_to_minute_grid(incident_calls, grid)
    cols = ["evaluated_at", "organization_code", "organization_name", "country", "created_date",
            "total_calls", "completed_calls", "good_calls", "short_calls", "duration_calls", "duration_sum"]
    for k in range(3):
        instant = start + dt.timedelta(minutes=10 * k)
        one = daily_to_minute(incident_calls, instant).select(*cols)
        sel = many.filter(F.col("evaluated_at") == F.lit(instant.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp"))
        assert sorted(map(tuple, sel.select(*cols).collect())) == sorted(map(tuple, one.collect()))


def test_baselines_of_many_instants_judge_like_single_instants(spark):
    """Organizations with one name, with two on the same day, without a name or a country, and with none on one day."""
    classes = [("good_calls", 60, 45), ("short_calls", 9, 30), ("failed", None, 8)]
    plan = [(code, name, country, back, n + back * k % 13, cls, secs)
            for k, (code, name, country) in enumerate([("o1", "Uno", "PE"), ("o2", "Dos", None), ("o3", None, "PE"), (None, "Cuatro", "MX")], 3)
            for back in range(33) for cls, secs, n in classes]
    plan += [("o1", "Uno SA", "PE", back, 20, "good_calls", 90) for back in (0, 1, 8)]
    plan = [p for p in plan if (p[0], p[3]) != ("o2", 1)] + [("o2", None, None, 1, 60, "good_calls", 60)]
    calls = _calls(spark, plan).cache()
    start = AS_OF - dt.timedelta(days=2, hours=18, minutes=10)   # 0:20, when some calls of a day are still to come
    instants = [start + dt.timedelta(minutes=10 * k + 1440 * day) for day in range(3) for k in range(2)]
    grid = evaluation_grid(spark, start, AS_OF, 10).filter(F.col("eval_cut").isin(20, 30))
    many = metric_baselines(daily_to_minute_grid(calls, grid, by_name=False)).cache()
    singles = reduce(DataFrame.unionByName, [daily_to_minute(calls, instant) for instant in instants]).cache()
    key = ["evaluated_at", "organization_code", "country"]
    exact = ["t", "y", "w", "n_all", "n_wd", "today_ok", "y_ok", "w_ok"]
    rounded = ["sd_all", "avg_wd", "sd_wd"]   # the order of summing can move their last digit
    for metric in METRICS:
        found, expected = [{tuple(r[:3]): r for r in consensus_terms(daily, metric, by_name=False).select(*key, *exact, *rounded).collect()}
                           for daily in (many, singles)]
        assert {k: r[3:11] for k, r in found.items()} == {k: r[3:11] for k, r in expected.items()}
        assert all(found[k][11:] == pytest.approx(r[11:], abs=0.011) for k, r in expected.items())
        assert {code for _, code, _ in expected} == {"o1", "o2", None}
        assert len(expected) == 3 * len(instants) - 2   # o2 has no name on one of the days


def test_days_of_many_instants_cross_one_shuffle(spark, incident_calls):
    """Counts per minute cross two shuffles; the rows of all instants, made from them, cross one for all metrics."""
    grid = evaluation_grid(spark, AS_OF - dt.timedelta(days=1), AS_OF, 10)

    def shuffles(df):
        return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")

    before = shuffles(incident_calls)
    assert shuffles(daily_to_minute_grid(incident_calls, grid)) - before == 2
    baselines = metric_baselines(daily_to_minute_grid(incident_calls, grid, by_name=False))
    assert shuffles(baselines) - before == 3
    assert shuffles(consensus_terms(baselines, "quality", by_name=False)) - before == 3


def test_a_day_of_renaming_is_judged_by_all_calls(spark):
    """100 to 116 calls a day before, 104 yesterday; today 60 + 50 under two names is 110 calls: nothing unusual."""
    history = [("o1", "Old", "PE", back, 100 + back * 7 % 17 if back > 1 else 104, "good_calls", 60) for back in range(1, 31)]
    calls = _calls(spark, history + [("o1", "Old", "PE", 0, 60, "good_calls", 60), ("o1", "New", "PE", 0, 50, "good_calls", 60)])
    rows = current_summary(daily_to_minute(calls, AS_OF), "volume").collect()
    assert {(r.organization_name, r.current_value, r.severity_dod, r.main_severity) for r in rows} == {("Old", 110.0, "FINE", "FINE"), ("New", 110.0, "FINE", "FINE")}


def _hour(metric, back, value):
    """Made-up calls of one organization in the first hour of a day, for which the metric has this value (rates: of 50)."""
    if metric == "volume":
        return [("o1", "Uno", "PE", back, value, "good_calls", 60)]
    if metric == "duration":
        return [("o1", "Uno", "PE", back, 20, "good_calls", value)]
    rest = "voicemail" if metric == "completion" else "short_calls"
    return [("o1", "Uno", "PE", back, value, "good_calls", 60), ("o1", "Uno", "PE", back, 50 - value, rest, 60)]


@pytest.mark.parametrize("metric,usual,today,current,zs,severities", [
    ("volume", (45, 40), 34, 34.0, (-2.4, -2.4, -3.6), ("WARNING", "WARNING", "CRITICAL")),
    ("completion", (45, 40), 34, 0.68, (-2.4, -2.4, -3.4), ("WARNING", "WARNING", "CRITICAL")),
    ("quality", (45, 40), 34, 0.68, (-2.4, -2.4, -3.4), ("WARNING", "WARNING", "CRITICAL")),
    ("short_call", (45, 40), 34, 0.32, (2.4, 2.4, 3.4), ("WARNING", "WARNING", "CRITICAL")),
    ("duration", (110, 100), 112, 112.0, (2.4, 2.4, 1.4), ("WARNING", "WARNING", "FINE")),
])
def test_hourly_checks_rate_an_hour_against_three_baselines(spark, metric, usual, today, current, zs, severities):
    """Even days back have the first usual value, odd ones the second: yesterday and last week the second, weekdays both."""
    plan = [row for back in range(1, 29) for row in _hour(metric, back, usual[back % 2])] + _hour(metric, 0, today)
    calls = _calls(spark, plan)
    row = hourly_check(calls, AS_OF, metric, lookback_days=30).first()
    assert row["eval_hour"] == dt.datetime(2026, 11, 30) and row["current_value"] == pytest.approx(current)
    assert tuple(row[f"z_score_{c}"] for c in ("dod", "wow", "30d")) == zs
    assert tuple(row[f"severity_{c}"] for c in ("dod", "wow", "30d")) == severities
    short = hourly_check(calls, AS_OF, metric, lookback_days=14).first()  # two weekdays are too few
    assert (short["severity_dod"], short["severity_wow"], short["severity_30d"]) == (severities[0], "INSUFFICIENT_DATA", "INSUFFICIENT_DATA")


def test_dual_alerts_need_both_ratios_low(spark):
    """90 of 100 calls a day are good. Today o1 has 30 good calls of 60 and o2 has 72 of 100."""
    plan = [(code, code, "PE", back, n, cls, 60) for code in ("o1", "o2") for back in range(1, 31)
            for n, cls in ((90, "good_calls"), (10, "short_calls"))]
    plan += [("o1", "o1", "PE", 0, 30, "good_calls", 60), ("o1", "o1", "PE", 0, 30, "short_calls", 60),
             ("o2", "o2", "PE", 0, 72, "good_calls", 60), ("o2", "o2", "PE", 0, 28, "short_calls", 60)]
    daily = daily_to_minute(_calls(spark, plan), AS_OF)
    quality = [(r.organization_code, round(r.r1, 4), round(r.r2, 4), r.severity) for r in daily_quality_dual(daily).collect()]
    assert quality == [("o1", 0.5556, 0.5556, "CRITICAL"), ("o2", 0.8, 0.8, "WARNING")]
    volume = [(r.organization_code, r.total_today, r.r1, r.r2, r.severity) for r in daily_volume_dual(daily, AS_OF).collect()]
    assert volume == [("o1", 60, 0.6, 0.6, "CRITICAL"), ("o2", 100, 1.0, 1.0, "FINE")]


def test_hourly_quality_ratio_against_last_week(spark):
    calls = _calls(spark, _hour("quality", 7, 45) + _hour("quality", 0, 25))
    at_seven = calls.withColumns({"created_hour": F.col("created_hour") + F.expr("INTERVAL 7 HOURS"), "hour_of_day": F.lit(7)})
    rows = [(r.quality, r.baseline, round(r.ratio, 4), r.severity) for r in hourly_quality_ratio(at_seven, AS_OF).collect()]
    assert rows == [(0.5, 0.9, 0.5556, "CRITICAL")]
    assert hourly_quality_ratio(calls, AS_OF).count() == 0  # the same calls at night


def test_weekly_quality_ratio_compares_the_same_name(spark):
    calls = _calls(spark, _hour("quality", 7, 45) + _hour("quality", 0, 25))
    at_seven = calls.withColumns({"created_hour": F.col("created_hour") + F.expr("INTERVAL 7 HOURS"), "hour_of_day": F.lit(7)})
    renamed = at_seven.withColumn("organization_name", F.when(F.col("created_date") == F.lit(AS_OF.date()), "Dos").otherwise("Uno"))
    assert hourly_quality_ratio(at_seven, AS_OF).count() == 1
    assert hourly_quality_ratio(renamed, AS_OF).count() == 0


def test_deviations_of_the_hourly_completion_rate_keep_four_decimals(spark):
    # rates of 0.90, 0.88 and 0.80 on ten days each deviate by 0.0432
    plan = [row for back in range(1, 31) for row in _hour("completion", back, (45, 44, 40)[back % 3])] + _hour("completion", 0, 34)
    row = hourly_check(_calls(spark, plan), AS_OF, "completion", lookback_days=30).first()
    assert (row.current_value, row.baseline_dod, row.z_score_dod) == (0.68, 0.88, -4.63)


def test_live_duration_counts_only_calls_with_a_duration(spark):
    from callpulse.operators.detectors import detector_terms_view
    # 40 completed calls a day, of which today only 20 have a duration
    plan = [("o1", "o1", "PE", back, 40, "good_calls", 60 + back) for back in range(1, 31)]
    plan += [("o1", "o1", "PE", 0, 20, "good_calls", 400), ("o1", "o1", "PE", 0, 20, "completed", None)]
    daily = daily_to_minute(_calls(spark, plan), AS_OF)
    live = current_summary(daily, "duration").first()
    assert (live.severity_dod, live.severity_wow, live.severity_30d) == ("INSUFFICIENT_DATA",) * 3
    assert consensus_alert(daily, "duration").first().main_severity == "CRITICAL"
    assert detector_terms_view(daily, ["duration"]).first().main_severity == "FINE"


def test_detector_terms_do_not_check_the_minimum_of_last_week(spark):
    from callpulse.operators.detectors import detector_terms_view
    plan = [("o1", "o1", "PE", back, 100, "good_calls", 60 + back) for back in range(1, 31) if back != 7]
    plan += [("o1", "o1", "PE", 7, 10, "good_calls", 60), ("o1", "o1", "PE", 0, 100, "good_calls", 400)]
    daily = daily_to_minute(_calls(spark, plan), AS_OF)
    assert detector_terms_view(daily, ["duration"]).first().main_severity == "CRITICAL"
    assert consensus_alert(daily, "duration").count() == 0


def test_policies_cover_five_metrics():
    assert set(POLICIES) == {"volume", "completion", "quality", "short_call", "duration"}


def test_feed_written_twice_keeps_one_copy(spark, incident_calls):
    import tempfile

    from callpulse.plans.alerts import alert_feed_rows, read_feed, write_feed
    path = tempfile.mkdtemp(prefix="feed-") + "/feed"
    daily = daily_to_minute(incident_calls, AS_OF)
    for _ in range(2):
        write_feed(spark, alert_feed_rows(daily), [AS_OF], path)
    rows = read_feed(spark, path, [AS_OF]).collect()
    assert sorted((r["metric"], r["organization_code"], r["main_severity"]) for r in rows) == [
        ("duration", "org-c", "CRITICAL"), ("volume", "org-a", "CRITICAL")]
    later = AS_OF + dt.timedelta(minutes=5)
    write_feed(spark, alert_feed_rows(daily_to_minute(incident_calls, later)), [later], path)
    assert read_feed(spark, path).count() == 4


def test_feed_rewrite_without_alerts_clears_the_instant(spark, incident_calls):
    import tempfile

    from callpulse.plans.alerts import alert_feed_rows, read_feed, write_feed
    path = tempfile.mkdtemp(prefix="feed-") + "/feed"
    rows = alert_feed_rows(daily_to_minute(incident_calls, AS_OF))
    write_feed(spark, rows, [AS_OF], path)
    assert read_feed(spark, path, [AS_OF]).count() == 2
    write_feed(spark, rows.limit(0), [AS_OF], path)
    assert read_feed(spark, path, [AS_OF]).count() == 0
    assert read_feed(spark, path).count() == 0
