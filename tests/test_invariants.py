"""Invariants between queries: a filter equals the same report on a pre-filtered mart, breakdowns add up
to the month-to-date totals, and a single-baseline check agrees with the live summary wherever their
guards are the same."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.functions.filters import Filters
from callpulse.plans import revenue
from compare import rows_of_spark
from test_detector_views_against_sql import AS_OF, SINGLE, _incident_records

COMPARISON_COLUMN = {"dod": "severity_dod", "wow": "severity_wow", "30d": "severity_30d"}


@pytest.fixture(scope="module")
def mart_and_date(spark, sf001):
    mart = jobs.mart(spark, sf001)
    return mart, jobs.snapshot_time(spark, sf001, ("call_records", "wa_conversations")).date()


def _busiest(mart):
    row = mart.groupBy("organization_name", "country").count().orderBy(F.desc("count"), "organization_name").first()
    return row["organization_name"], row["country"]


@pytest.mark.parametrize("report", ["mtd_revenue", "mtd_communications", "billable_rate", "yoy_rate", "mom_rate",
                                    "qoq_rate", "mom_trend", "qoq_trend", "revenue_by_product",
                                    "calls_by_classification", "revenue_kpi_board"])
def test_filter_equals_prefiltered_mart(spark, mart_and_date, report):
    mart, as_of = mart_and_date
    name, country = _busiest(mart)
    fn = getattr(revenue, report)
    got = fn(mart, as_of, Filters(organization_name=name, country=[country]))
    want = fn(mart.filter((F.col("organization_name") == name) & (F.col("country") == country)), as_of)
    assert rows_of_spark(got) == rows_of_spark(want)


@pytest.mark.parametrize("report", ["total_revenue", "daily_revenue", "monthly_revenue", "quarterly_revenue", "weekly_revenue"])
def test_filters_of_revenue_by_period_equal_prefiltered_mart(spark, sf001, mart_and_date, report):
    mart, _ = mart_and_date
    name, country = _busiest(mart)
    start = "2026-03-01"
    got = getattr(jobs, report)(spark, sf001, start=start, filters=Filters(organization_name=name, country=country))
    own = mart.filter((F.col("organization_name") == name) & (F.col("country") == country) & (F.col("revenue_date") >= start))
    assert rows_of_spark(got) == rows_of_spark(getattr(revenue, report)(own))


def test_product_and_date_filters_equal_prefiltered_mart(spark, mart_and_date):
    mart, as_of = mart_and_date
    calls_only = mart.filter(F.col("product") == "PHONE_CALL")
    assert rows_of_spark(revenue.mtd_revenue(mart, as_of, Filters(product="PHONE_CALL"))) == \
        rows_of_spark(revenue.mtd_revenue(calls_only, as_of))
    start, end = "2026-03-01", "2026-05-31"
    window = mart.filter(F.col("revenue_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    assert rows_of_spark(revenue.total_revenue(mart, Filters(start=start, end=end))) == \
        rows_of_spark(revenue.total_revenue(window))
    assert rows_of_spark(revenue.monthly_revenue(mart, Filters(start=start, end=end))) == \
        rows_of_spark(revenue.monthly_revenue(window))


def test_breakdowns_add_up_to_month_to_date(spark, mart_and_date):
    mart, as_of = mart_and_date
    total = revenue.mtd_revenue(mart, as_of).first()["revenue_mtd"]
    count = revenue.mtd_communications(mart, as_of).first()["comunicaciones_mtd"]
    by_org = revenue.revenue_by_org(mart, as_of).agg(F.sum("revenue"), F.sum("comunicaciones")).first()
    by_product = revenue.revenue_by_product(mart, as_of).agg(F.sum("revenue"), F.sum("comunicaciones")).first()
    assert math.isclose(by_org[0], total, rel_tol=1e-9) and by_org[1] == count
    assert math.isclose(by_product[0], total, rel_tol=1e-9) and by_product[1] == count
    calls_total = revenue.mtd_revenue(mart, as_of, Filters(product="PHONE_CALL")).first()["revenue_mtd"]
    by_class = revenue.calls_by_classification(mart, as_of).agg(F.sum("revenue")).first()[0]
    assert math.isclose(by_class, calls_total, rel_tol=1e-9)


@pytest.fixture(scope="module")
def incident_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("incident-invariants")
    pq.write_table(_incident_records(), folder / "call_records.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(SINGLE))
def test_single_baseline_agrees_with_live_summary(spark, incident_dir, name):
    """Both views share the guards except the minimum of last week's day, which only the single check
    tests; everywhere else their severities are equal."""
    metric, comparison = SINGLE[name]
    single = {(r["organization_code"], r["organization_name"], r["country"]): r
              for r in getattr(jobs, name)(spark, incident_dir, as_of=AS_OF).collect()}
    summary = {(r["organization_code"], r["organization_name"], r["country"]): r
               for r in getattr(jobs, f"current_{metric}")(spark, incident_dir, as_of=AS_OF).collect()}
    assert single.keys() == summary.keys()
    compared = 0
    for key, row in single.items():
        if row["insufficient_reason"].endswith("_BASELINE") and comparison == "wow":
            continue
        assert row["severity"] == summary[key][COMPARISON_COLUMN[comparison]], key
        compared += 1
    assert compared > 0


@pytest.mark.parametrize("report,day", [("mom_trend", "day_of_month"), ("qoq_trend", "day_of_quarter")])
def test_cumulative_trend_is_the_running_total(spark, mart_and_date, report, day):
    mart, as_of = mart_and_date
    fn = getattr(revenue, report)
    daily = fn(mart, as_of).collect()
    running = fn(mart, as_of, cumulative=True).collect()
    assert [r[day] for r in running] == [r[day] for r in daily]
    totals = [0.0, 0.0]
    for d, r in zip(daily, running):
        totals = [totals[0] + d[1], totals[1] + d[2]]
        assert math.isclose(r[1], totals[0], rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r[2], totals[1], rel_tol=1e-9, abs_tol=1e-9)


def test_year_over_year_to_date_cuts_last_year_at_the_same_day(spark, mart_and_date):
    import datetime as dt
    mart, _ = mart_and_date
    as_of = dt.date(2026, 8, 20)     # August 2025 is in the data, so both months have revenue
    a = revenue.mtd_revenue(mart, as_of).first()[0] or 0.0
    b = (mart.filter((F.col("revenue_month") == F.lit(dt.date(2025, 8, 1))) & (F.col("day_of_month") <= 20))
             .agg(F.sum(F.col("revenue").cast("double"))).first()[0])
    got = revenue.yoy_rate(mart, as_of, to_date=True).first()["yoy_pct"]
    assert got == round((a - b) * 100 / b, 1)
    whole = revenue.yoy_rate(mart, as_of).first()["yoy_pct"]
    assert whole != got


def test_hourly_extras_add_day_hour_and_consensus(spark, sf001):
    plain = jobs.hourly_volume(spark, sf001, lookback_days=30)
    extra = jobs.hourly_volume(spark, sf001, lookback_days=30, extras=True)
    assert extra.columns == plain.columns + ["eval_date", "hour_of_day", "main_severity"]
    rows = extra.collect()
    assert rows
    for r in rows:
        assert r["eval_date"] == r["eval_hour"].date() and r["hour_of_day"] == r["eval_hour"].hour
        sevs = (r["severity_dod"], r["severity_wow"], r["severity_30d"])
        want = ("CRITICAL" if all(s == "CRITICAL" for s in sevs)
                else "WARNING" if all(s in ("CRITICAL", "WARNING") for s in sevs) else "FINE")
        assert r["main_severity"] == want
    assert rows_of_spark(extra.drop("eval_date", "hour_of_day", "main_severity")) == rows_of_spark(plain)


@pytest.mark.parametrize("name", ["current_volume", "current_quality", "volume_vs_last_week", "alert_volume_drop",
                                  "current_base", "hourly_base", "hourly_completion", "daily_to_minute_metrics",
                                  "daily_volume_dual", "baseline_stats"])
def test_call_filters_equal_prefiltered_calls(spark, incident_dir, tmp_path, name):
    """A name and country filter gives what the same job gives on a call log holding only those calls."""
    import pyarrow.compute as pc
    table = _incident_records()
    keep = pc.and_(pc.is_in(table["organization_name"], pa_values(["Alfa", "Gama"])),
                   pc.is_in(table["country"], pa_values(["PE", "MX"])))
    pq.write_table(table.filter(keep), tmp_path / "call_records.parquet")
    job = getattr(jobs, name)
    got = job(spark, incident_dir, as_of=AS_OF, filters=Filters(organization_name=["Alfa", "Gama"], country=["PE", "MX"]))
    want = job(spark, str(tmp_path), as_of=AS_OF)
    assert got.count() > 0
    assert rows_of_spark(got) == rows_of_spark(want)


def pa_values(values):
    import pyarrow as pa
    return pa.array(values)


def test_heatmap_country_filter_keeps_only_those_markets(spark, sf001):
    every = jobs.all_orgs_heatmap(spark, sf001)
    countries = sorted({r["country"] for r in every.select("country").distinct().collect()})[:2]
    picked = jobs.all_orgs_heatmap(spark, sf001, country=countries)
    assert rows_of_spark(picked) == rows_of_spark(every.filter(F.col("country").isin(countries)))
