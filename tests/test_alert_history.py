"""Alert history jobs on hand-written alerts and on the dense call table, whose incidents are known."""

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.functions.filters import Filters
from callpulse.plans import history
from callpulse.plans.alerts import read_feed, write_feed
from compare import rows_of_spark

NOON = dt.datetime(2026, 11, 24, 12, 0)


@pytest.fixture(scope="module")
def busy() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.001"


def _at(k: int) -> str:
    return (NOON + dt.timedelta(minutes=5 * k)).strftime("%Y-%m-%d %H:%M:%S")


def test_one_quiet_evaluation_splits_an_incident(spark):
    rows = [("volume", _at(k), "o1", "PE", "CRITICAL" if k == 2 else "WARNING") for k in (1, 2, 3, 5, 6)]
    rows += [("volume", _at(3), "o1", "MX", "WARNING"), ("quality", _at(4), "o1", "PE", "WARNING")]
    alerts = spark.createDataFrame(rows, "metric string, t string, organization_code string, country string, main_severity string")
    found = history.incidents(alerts.withColumn("evaluated_at", F.col("t").cast("timestamp")), NOON, 5)
    got = sorted((r.metric, r.country, str(r.started_at), str(r.ended_at), *r[5:]) for r in found.collect())
    assert got == [("quality", "PE", _at(4), _at(4), 1, 0, "WARNING", 0),
                   ("volume", "MX", _at(3), _at(3), 1, 0, "WARNING", 0),
                   ("volume", "PE", _at(1), _at(3), 3, 1, "CRITICAL", 0),
                   ("volume", "PE", _at(5), _at(6), 2, 0, "WARNING", 1)]


def test_incidents_cover_the_backfilled_alerts_and_a_rerun_adds_none(spark, busy, out_dir):
    start, end = "2026-11-24 09:00:00", "2026-11-24 21:00:00"
    found = jobs.alert_incidents(spark, busy, start, end, 30, out_dir)
    incidents, first = found.collect(), rows_of_spark(found)
    feed = jobs.alert_backfill(spark, busy, start, end, 30, f"{out_dir}/feed", table="busy_calls")
    alerts = feed.select("metric", "evaluated_at", "organization_code", "country").distinct().count()
    assert alerts == sum(r["evaluations"] for r in incidents) > 0
    assert rows_of_spark(jobs.alert_incidents(spark, busy, start, end, 30, out_dir)) == first
    # the busiest organization's outage of that day is one of them
    outage = max((r for r in incidents if r["metric"] == "completion" and r["peak_severity"] == "CRITICAL"), key=lambda r: r["evaluations"])
    assert outage["started_at"].hour >= 11 and outage["evaluations"] >= 6

    review = {(r["metric"], r["threshold"]): r for r in jobs.alert_threshold_review(spark, busy, start, end, 30).collect()}
    assert len(review) == 5 * len(history.THRESHOLDS)
    assert sum(r["alerts"] for (_, t), r in review.items() if t == 2.0) == alerts
    for metric in ("volume", "completion", "quality", "short_call", "duration"):
        counts = [review[metric, t]["alerts"] for t in history.THRESHOLDS]
        assert counts == sorted(counts, reverse=True)


def test_incidents_are_judged_without_another_shuffle(spark, busy, out_dir, monkeypatch):
    """The alerts of all metrics are read off stored baselines, and are those of the daily-to-minute table."""
    start, end, judged, alerting = "2026-11-24 12:00:00", "2026-11-24 20:00:00", [], history.alerting
    monkeypatch.setattr(history, "alerting", lambda daily: judged.append(alerting(daily)) or judged[0])
    jobs.alert_incidents(spark, busy, start, end, 60, out_dir)
    assert "Exchange" not in judged[0]._jdf.queryExecution().executedPlan().toString()
    _, daily = jobs.replayed_days(spark, busy, start, end, 60, table="busy_calls")
    assert rows_of_spark(judged[0]) == rows_of_spark(alerting(daily.cache())) != []


def _calls(spark, plan):
    """A made-up call log: (code, country, date, hour, class, calls)."""
    rows = spark.createDataFrame(plan, "organization_code string, country string, d string, hour_of_day int, call_classification string, n int")
    return (rows.withColumn("i", F.explode(F.sequence(F.lit(1), F.col("n"))))
                .withColumn("created_date", F.col("d").cast("date"))
                .withColumn("created_at", F.col("created_date").cast("timestamp") + F.make_interval(hours=F.col("hour_of_day"))))


def test_root_cause_keeps_hours_that_one_side_lacks(spark):
    plan = [("o1", "PE", "2026-11-24", 9, "failed", 6), ("o1", "PE", "2026-11-24", 10, "good_calls", 2),
            ("o1", "PE", "2026-11-17", 10, "good_calls", 8), ("o1", "PE", "2026-11-03", 11, "good_calls", 4),
            ("o1", "PE", "2026-11-23", 10, "good_calls", 50),   # another weekday
            ("o1", "PE", "2026-11-17", 13, "good_calls", 50),   # later than the evaluation minute
            ("o2", "PE", "2026-11-24", 9, "failed", 5)]         # not alerting
    alerts = spark.createDataFrame([("o1", "PE"), ("o1", "PE")], "organization_code string, country string")
    rows = history.root_cause(_calls(spark, plan), alerts, NOON).collect()
    got = [(*r[:7], round(r.share_change, 4)) for r in rows]
    assert got == [("o1", "PE", 9, "failed", 6, 0.0, 6.0, 75.0),
                   ("o1", "PE", 10, "good_calls", 2, 4.0, -2.0, -41.6667),
                   ("o1", "PE", 11, "good_calls", 0, 2.0, -2.0, -33.3333)]


def test_a_write_that_stops_half_way_changes_no_feed(spark, busy, out_dir):
    feed = f"{out_dir}/feed"
    first = rows_of_spark(jobs.alert_feed_incident(spark, busy, feed_path=feed))
    assert first
    # alerts without the file that completes the write
    later = f"{out_dir}/later"
    write_feed(spark, read_feed(spark, feed).withColumn("main_severity", F.lit("WARNING")), [dt.datetime(2026, 11, 24, 18, 30)], later)
    shutil.copytree(f"{later}/alerts", f"{feed}/alerts", dirs_exist_ok=True, ignore=shutil.ignore_patterns("_SUCCESS", "._SUCCESS.crc"))
    assert rows_of_spark(read_feed(spark, feed)) == first


def test_live_feed_knows_only_what_had_arrived(spark, busy, out_dir):
    """A stream stopped half-way and restarted publishes what an unbroken one does: at each instant, the feed of
    the records that had arrived by then."""
    start, end, step = "2026-11-24 12:00:00", "2026-11-24 20:00:00", 120
    cut = F.lit("2026-11-24 15:10:00").cast("timestamp")
    records = jobs.busy_calls(spark, busy)
    landing = f"{out_dir}/landing"
    records.filter(F.col("ingested_at") <= cut).coalesce(1).write.parquet(f"{landing}/busy_calls-0.parquet")
    partial = jobs.live_alert_feed(spark, landing, start, end, step, f"{out_dir}/state")
    published = rows_of_spark(partial)
    assert {r["evaluated_at"].hour for r in partial.collect()} <= {12, 14}
    records.filter(F.col("ingested_at") > cut).coalesce(1).write.parquet(f"{landing}/busy_calls-1.parquet")
    resumed = rows_of_spark(jobs.live_alert_feed(spark, landing, start, end, step, f"{out_dir}/state"))
    assert published and set(published) < set(resumed)
    assert resumed == rows_of_spark(jobs.live_alert_feed(spark, busy, start, end, step, f"{out_dir}/unbroken"))
    for hour in (14, 18):
        then = f"{out_dir}/known-{hour}"
        records.filter(F.col("ingested_at") <= F.lit(f"2026-11-24 {hour}:00:00").cast("timestamp")).write.parquet(f"{then}/busy_calls.parquet")
        known = jobs.alert_feed(spark, then, f"2026-11-24 {hour}:00:00", f"{then}/feed", table="busy_calls")
        assert sorted(rows_of_spark(known)) == sorted(r for r in resumed if r[1].hour == hour)


def test_feed_filters_equal_a_feed_of_those_calls(spark, busy, out_dir):
    as_of = "2026-11-24 18:30:00"
    every = jobs.alert_feed_incident(spark, busy, feed_path=f"{out_dir}/all")
    name, country = every.select("organization_name", "country").first()
    one = jobs.alert_feed(spark, busy, as_of, f"{out_dir}/one", Filters(organization_name=name, country=country), "busy_calls")
    kept = jobs.busy_calls(spark, busy).filter((F.col("organization_name") == name) & (F.col("country") == country))
    kept.write.parquet(f"{out_dir}/kept/busy_calls.parquet")
    assert rows_of_spark(one) == rows_of_spark(jobs.alert_feed_incident(spark, f"{out_dir}/kept", feed_path=f"{out_dir}/kept-feed"))
    assert one.count() > 0


def test_every_baseline_of_the_hourly_check_judges_with_thirty_days(spark, busy):
    rows = jobs.hourly_volume_30d(spark, busy)
    judged = rows.filter("severity_dod <> 'INSUFFICIENT_DATA' AND severity_wow <> 'INSUFFICIENT_DATA' AND severity_30d <> 'INSUFFICIENT_DATA'")
    assert judged.count() > rows.count() / 2
    assert judged.filter("severity_30d IN ('CRITICAL', 'WARNING')").count() > 0
