"""Runnable jobs: each takes a SparkSession and the folder holding the raw tables
(``call_records``, ``wa_conversations``, ``price_list`` as ``<name>.parquet``) and returns a DataFrame.

Parameters that a dashboard would set (evaluation time, organization, date range) are keyword
arguments. The evaluation time defaults to the snapshot time of the input, the start of the newest
communication it holds (latest ``created_at``), never the wall clock, so rerunning a job on the same
snapshot gives the same answer.

Jobs that build tables write them under ``out_dir`` (default: ``<spark.checkpoint.dir>/tables``) and
return the table as read back.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse import schemas
from callpulse.functions.clock import Clock, as_date
from callpulse.functions.filters import Filters, apply_filters
from callpulse.operators import calls as calls_ops
from callpulse.operators.joins import is_small
from callpulse.operators.mart import build_mart, priced_versions
from callpulse.operators.messages import messages_detail, parsed_records
from callpulse.operators.rate_card import rate_card, rate_card_lookup as lookup_rates, split_rate_card
from callpulse.operators import daily as daily_ops
from callpulse.operators import detectors as detector_ops
from callpulse.plans import alerts, boards, charts, history, hourly, legacy, revenue, revenue_history
from callpulse.plans import detectors as detector_views
from callpulse.streaming import jobs as streams
from callpulse.streaming.live_feed import start_live_feed
from callpulse.streaming.refresh import refresh_mart
from callpulse.streaming.warehouse import refresh_warehouse, table_days
from callpulse.session import materialize, use_utc, work_dir
from callpulse.sources.raw import (read_call_records, read_price_list, read_wa_conversations, stream_path,
                                   table_path)
from callpulse.sources.tables import read_table, write_partitioned


# ---------------------------------------------------------------------------------------------- inputs
#
# ``data_dir`` is either a folder of raw tables or a folder written by ``revenue_mart_build`` (call and
# message detail partitioned by created_date, the rate card, the mart partitioned by revenue_month);
# the raw tables are used when the folder holds them.
# On built tables the reports and detectors skip the de-duplication shuffle of the raw history, and
# their date filters prune partitions: a month-to-date card reads one month, a detector 31 days.

BUILT_FOR = {"call_records": "calls_detail", "wa_conversations": "messages_detail", "price_list": "rate_card"}
BUILT_SCHEMAS = {"calls_detail": schemas.CALLS_DETAIL, "messages_detail": schemas.MESSAGES_DETAIL,
                 "rate_card": schemas.PRICE_LIST, "revenue_mart": schemas.REVENUE_MART}


def built_table(spark: SparkSession, data_dir: str, name: str) -> str | None:
    """Path of the built table ``name`` inside ``data_dir``, or None if the folder holds no completed
    table of that name. Only the commit marker of the write is looked up, so the check does not list
    the table's partitions."""
    path = f"{data_dir.rstrip('/')}/{name}"
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except Exception as exc:  # no such table: the folder holds raw tables
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    return path


def _newest_day(detail: DataFrame) -> DataFrame:
    """Rows of the newest ``created_date`` partition of a built detail table, found from the file
    listing, so the latest created_at is read from one day instead of the whole history."""
    days = {part.split("=", 1)[1] for f in detail.inputFiles() for part in f.split("/")
            if part.startswith("created_date=")}
    if not days:
        return detail
    return detail.filter(F.col("created_date") == F.lit(max(days)).cast("date"))


def call_records(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_call_records(spark, table_path(data_dir, "call_records"))


def busy_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call records of few organizations with dense traffic, the default table of the alert history jobs."""
    use_utc(spark)
    return read_call_records(spark, table_path(data_dir, "busy_calls"))


def wa_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_wa_conversations(spark, table_path(data_dir, "wa_conversations"))


RAW_READERS = {"call_records": call_records, "busy_calls": busy_calls, "wa_conversations": wa_conversations,
               "price_list": lambda spark, data_dir: read_price_list(spark, table_path(data_dir, "price_list"))}


def _raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame | None:
    """The raw table ``name`` of ``data_dir``, or None when the folder holds none (a folder of built
    tables). A raw folder is therefore read exactly as before, with no lookup of built tables."""
    try:
        return RAW_READERS[name](spark, data_dir)
    except Exception as exc:  # no such raw table
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def _built(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    path = built_table(spark, data_dir, name)
    if path is None:
        raise ValueError(f"{data_dir} holds neither raw tables nor a built {name} table")
    use_utc(spark)
    return read_table(spark, path, BUILT_SCHEMAS[name])


def price_list(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = _raw(spark, data_dir, "price_list")
    return raw if raw is not None else _built(spark, data_dir, "rate_card")


def _current_rows(spark: SparkSession, data_dir: str, name: str) -> tuple[DataFrame, bool]:
    """Rows of a communication table with a created_at: the raw table, else the built detail; and
    whether it is the built one."""
    raw = _raw(spark, data_dir, name)
    return (raw, False) if raw is not None else (_built(spark, data_dir, BUILT_FOR[name]), True)


def snapshot_time(spark: SparkSession, data_dir: str, tables=("call_records",)) -> dt.datetime:
    """Latest created_at over the given tables: the "now" of a snapshot (one scalar to the driver)."""
    stamps = None
    for name in tables:
        rows, built = _current_rows(spark, data_dir, name)
        rows = (_newest_day(rows) if built else rows).select("created_at")
        stamps = rows if stamps is None else stamps.unionByName(rows)
    text = stamps.agg(F.date_format(F.max("created_at"), "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("t")).first()["t"]
    if text is None:
        raise ValueError(f"no records in {data_dir}; pass as_of explicitly")
    return dt.datetime.fromisoformat(text)


def _clock(spark, data_dir, as_of, table: str = "call_records") -> Clock:
    return Clock.of(as_of if as_of is not None else snapshot_time(spark, data_dir, (table,)))


def _revenue_date(spark, data_dir, as_of) -> dt.date:
    if as_of is not None:
        return as_date(as_of)
    return snapshot_time(spark, data_dir, ("call_records", "wa_conversations")).date()


def metric_calls(spark: SparkSession, data_dir: str, table: str = "call_records") -> DataFrame:
    """Current, classified calls with narrow columns (the input of every call metric); ``table`` names the
    raw call table to read."""
    raw = _raw(spark, data_dir, table)
    if raw is None:
        return calls_ops.from_detail(_built(spark, data_dir, "calls_detail"))
    return calls_ops.metric_calls(raw)


def mart(spark: SparkSession, data_dir: str, keep_ingested_at: bool = False) -> DataFrame:
    """The revenue mart as a plan over the raw tables, or the stored one in a folder of built tables."""
    if not keep_ingested_at and _raw(spark, data_dir, "call_records") is None:
        return _built(spark, data_dir, "revenue_mart")
    prices = price_list(spark, data_dir)
    return build_mart(metric_calls(spark, data_dir),
                      messages_detail(wa_conversations(spark, data_dir)),
                      rate_card(prices),
                      keep_ingested_at=keep_ingested_at, card_is_small=is_small(prices))


def _out(spark: SparkSession, out_dir: str | None, data_dir: str | None = None) -> str:
    """Output folder of the table-building jobs: ``out_dir``, or a folder of the shared work folder
    named after the input folder, so different inputs never share tables or job state."""
    if out_dir:
        return out_dir.rstrip("/")
    tag = hashlib.sha1(os.path.abspath(data_dir or "").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/callpulse/{tag}"


# ------------------------------------------------------------------------------------- table builds

def calls_detail_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the call detail table (latest record per call, classified) partitioned by created_date."""
    path = f"{_out(spark, out_dir, data_dir)}/calls_detail"
    write_partitioned(calls_ops.calls_detail(call_records(spark, data_dir)), path, "created_date")
    return read_table(spark, path, schemas.CALLS_DETAIL)


def messages_detail_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the message detail table (one row per communication) partitioned by created_date."""
    path = f"{_out(spark, out_dir, data_dir)}/messages_detail"
    write_partitioned(messages_detail(wa_conversations(spark, data_dir)), path, "created_date")
    return read_table(spark, path, schemas.MESSAGES_DETAIL)


def rate_card_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the rate card; every row of a key that occurs more than once goes to quarantine."""
    base = _out(spark, out_dir, data_dir)
    published, quarantined = split_rate_card(price_list(spark, data_dir))
    quarantined.write.mode("overwrite").parquet(f"{base}/rate_card_quarantine")
    published.write.mode("overwrite").parquet(f"{base}/rate_card")
    return read_table(spark, f"{base}/rate_card", schemas.PRICE_LIST)


def revenue_mart_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build call and message detail, validate the rate card, write the mart partitioned by month."""
    base = _out(spark, out_dir, data_dir)
    calls_detail_build(spark, data_dir, base)
    messages_detail_build(spark, data_dir, base)
    card = rate_card_load(spark, data_dir, base)
    detail_calls = calls_ops.from_detail(read_table(spark, f"{base}/calls_detail", schemas.CALLS_DETAIL))
    detail_messages = read_table(spark, f"{base}/messages_detail", schemas.MESSAGES_DETAIL)
    path = f"{base}/revenue_mart"
    write_partitioned(build_mart(detail_calls, detail_messages, card), path, "revenue_month")
    return read_table(spark, path, schemas.REVENUE_MART)


# ----------------------------------------------------------------------------------- revenue reports

def mtd_revenue(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.mtd_revenue(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def mtd_communications(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.mtd_communications(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def billable_rate(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.billable_rate(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def yoy_rate(spark, data_dir, as_of=None, filters: Filters | None = None, to_date: bool = False) -> DataFrame:
    return revenue.yoy_rate(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters, to_date)


def mom_rate(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.mom_rate(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def qoq_rate(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.qoq_rate(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def revenue_kpi_board(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.revenue_kpi_board(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def mom_trend(spark, data_dir, as_of=None, filters: Filters | None = None, cumulative: bool = False) -> DataFrame:
    return revenue.mom_trend(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters, cumulative)


def qoq_trend(spark, data_dir, as_of=None, filters: Filters | None = None, cumulative: bool = False) -> DataFrame:
    return revenue.qoq_trend(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters, cumulative)


def revenue_by_org(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.revenue_by_org(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def calls_by_classification(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.calls_by_classification(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def revenue_by_product(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return revenue.revenue_by_product(mart(spark, data_dir), _revenue_date(spark, data_dir, as_of), filters)


def monthly_product_summary(spark, data_dir, filters: Filters | None = None) -> DataFrame:
    return revenue.monthly_product_summary(mart(spark, data_dir), filters)


def _between(start, end, filters: Filters | None) -> Filters:
    """``filters`` with the dates that are given."""
    filters = filters or Filters()
    return replace(filters, start=start or filters.start, end=end or filters.end)


def total_revenue(spark, data_dir, start=None, end=None, filters: Filters | None = None) -> DataFrame:
    return revenue.total_revenue(mart(spark, data_dir), _between(start, end, filters))


def daily_revenue(spark, data_dir, start=None, end=None, filters: Filters | None = None) -> DataFrame:
    return revenue.daily_revenue(mart(spark, data_dir), _between(start, end, filters))


def monthly_revenue(spark, data_dir, start=None, end=None, filters: Filters | None = None) -> DataFrame:
    return revenue.monthly_revenue(mart(spark, data_dir), _between(start, end, filters))


def quarterly_revenue(spark, data_dir, start=None, end=None, filters: Filters | None = None) -> DataFrame:
    return revenue.quarterly_revenue(mart(spark, data_dir), _between(start, end, filters))


def weekly_revenue(spark, data_dir, start=None, end=None, filters: Filters | None = None) -> DataFrame:
    return revenue.weekly_revenue(mart(spark, data_dir), _between(start, end, filters))


def client_revenue_history(spark, data_dir, filters: Filters | None = None, start=None, end=None) -> DataFrame:
    return revenue_history.client_revenue_history(mart(spark, data_dir), _between(start, end, filters))


def revenue_restatement(spark, data_dir) -> DataFrame:
    """How each day's revenue changed after the day had closed. It needs the raw records, since a built table
    keeps only the latest one of each communication."""
    calls = calls_ops.with_version_times(calls_ops.classified_records(call_records(spark, data_dir)))
    messages = calls_ops.with_version_times(parsed_records(wa_conversations(spark, data_dir)), "communication_id")
    return revenue_history.revenue_restatement(priced_versions(calls, messages, rate_card(price_list(spark, data_dir))))


def month_end_projection(spark, data_dir, cut_day: int = 15) -> DataFrame:
    """Each client's revenue of the whole month, projected from the rows up to ``cut_day``."""
    daily = materialize(spark, revenue_history.daily_client_revenue(mart(spark, data_dir)))
    return revenue_history.month_end_projection(daily, cut_day)


def month_end_projection_errors(spark, data_dir, cut_day: int = 15) -> DataFrame:
    """How far the projections of past months were off in total, beside plain extrapolation."""
    return revenue_history.projection_errors(month_end_projection(spark, data_dir, cut_day), cut_day)


def mart_health(spark, data_dir, since=None) -> DataFrame:
    """Default ``since``: the first day of the snapshot's month."""
    since = as_date(since) if since is not None else _revenue_date(spark, data_dir, None).replace(day=1)
    return revenue.mart_health(mart(spark, data_dir), since)


def _largest_organization(spark, data_dir) -> str:
    """Name with the most call records: the default organization of single-organization views."""
    row = (_current_rows(spark, data_dir, "call_records")[0].groupBy("organization_name").count()
           .orderBy(F.col("count").desc(), F.col("organization_name")).first())
    if row is None:
        raise ValueError(f"no call records in {data_dir}; pass organization_name explicitly")
    return row["organization_name"]


def classification_distribution(spark, data_dir, organization_name: str | None = None) -> DataFrame:
    name = organization_name or _largest_organization(spark, data_dir)
    return revenue.classification_distribution(mart(spark, data_dir), name)


def mart_freshness(spark, data_dir) -> DataFrame:
    return revenue.mart_freshness(mart(spark, data_dir))


def rate_card_lookup(spark, data_dir, organization_name: str | None = None) -> DataFrame:
    """Default organization: the name with the most published rate rows (ties by name)."""
    card = rate_card(price_list(spark, data_dir))
    if organization_name is None:
        row = (card.groupBy("organization_name").count()
               .orderBy(F.col("count").desc(), F.col("organization_name")).first())
        if row is None:
            raise ValueError(f"empty rate card in {data_dir}; pass organization_name explicitly")
        organization_name = row["organization_name"]
    return lookup_rates(card, organization_name)


def unpriced_traffic(spark, data_dir) -> DataFrame:
    return revenue.unpriced_traffic(mart(spark, data_dir), rate_card(price_list(spark, data_dir)))


# ----------------------------------------------------------------------------------- call detectors

def filtered_calls(spark, data_dir, filters: Filters | None = None, table: str = "call_records") -> DataFrame:
    """Metric calls restricted by the organization-name and country filters of the call dashboards.

    The filter applies to the one call scan every baseline is computed from, so today and the
    baselines are filtered alike."""
    return apply_filters(metric_calls(spark, data_dir, table), filters, columns=("organization_name", "country"))


def daily_table(spark, data_dir, as_of=None, filters: Filters | None = None, table: str = "call_records") -> DataFrame:
    """The daily-to-minute table at ``as_of`` (default: snapshot time)."""
    return daily_ops.daily_to_minute(filtered_calls(spark, data_dir, filters, table), _clock(spark, data_dir, as_of, table))


def daily_to_minute_metrics(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
    return daily_ops.daily_to_minute_metrics(daily_table(spark, data_dir, as_of, filters))


def detector_terms(spark, data_dir, as_of=None, metric: str | None = None, filters: Filters | None = None) -> DataFrame:
    """Terms of one metric, or of all five when ``metric`` is None."""
    metrics = detector_ops.METRICS if metric is None else (metric,)
    return detector_ops.detector_terms_view(materialize(spark, daily_table(spark, data_dir, as_of, filters)), metrics)


def _current(metric):
    def job(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
        return detector_views.current_summary(daily_table(spark, data_dir, as_of, filters), metric)
    job.__name__ = f"current_{metric}"
    job.__doc__ = f"Live {metric} check per organization and country against the three baselines."
    return job


current_volume = _current("volume")
current_completion = _current("completion")
current_quality = _current("quality")
current_short_call = _current("short_call")
current_duration = _current("duration")


def _single(metric, comparison, name):
    def job(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
        return detector_views.single_baseline(daily_table(spark, data_dir, as_of, filters), metric, comparison)
    job.__name__ = name
    job.__doc__ = f"Single-baseline {metric} check ({comparison}) with the reason when data are insufficient."
    return job


volume_vs_yesterday = _single("volume", "dod", "volume_vs_yesterday")
volume_vs_last_week = _single("volume", "wow", "volume_vs_last_week")
volume_vs_weekday_mean = _single("volume", "30d", "volume_vs_weekday_mean")
completion_rate_vs_yesterday = _single("completion", "dod", "completion_rate_vs_yesterday")
completion_rate_vs_last_week = _single("completion", "wow", "completion_rate_vs_last_week")
completion_rate_vs_weekday_mean = _single("completion", "30d", "completion_rate_vs_weekday_mean")
quality_rate_vs_yesterday = _single("quality", "dod", "quality_rate_vs_yesterday")
quality_rate_vs_last_week = _single("quality", "wow", "quality_rate_vs_last_week")
quality_rate_vs_weekday_mean = _single("quality", "30d", "quality_rate_vs_weekday_mean")
short_call_rate_vs_yesterday = _single("short_call", "dod", "short_call_rate_vs_yesterday")
short_call_rate_vs_last_week = _single("short_call", "wow", "short_call_rate_vs_last_week")
short_call_rate_vs_weekday_mean = _single("short_call", "30d", "short_call_rate_vs_weekday_mean")
duration_vs_yesterday = _single("duration", "dod", "duration_vs_yesterday")
duration_vs_last_week = _single("duration", "wow", "duration_vs_last_week")
duration_vs_weekday_mean = _single("duration", "30d", "duration_vs_weekday_mean")


def _alert(metric, name):
    def job(spark, data_dir, as_of=None, filters: Filters | None = None) -> DataFrame:
        return detector_views.consensus_alert(daily_table(spark, data_dir, as_of, filters), metric).drop("evaluated_at")
    job.__name__ = name
    job.__doc__ = f"Consensus {metric} alert: rows only where all three comparisons agree on WARNING or CRITICAL."
    return job


alert_volume_drop = _alert("volume", "alert_volume_drop")
alert_completion_rate_drop = _alert("completion", "alert_completion_rate_drop")
alert_quality_rate_drop = _alert("quality", "alert_quality_rate_drop")
alert_short_call_rate_spike = _alert("short_call", "alert_short_call_rate_spike")
alert_call_duration_anomaly = _alert("duration", "alert_call_duration_anomaly")


def alert_feed(spark, data_dir, as_of=None, feed_path: str | None = None, filters: Filters | None = None,
               table: str = "call_records") -> DataFrame:
    """Consensus alerts of all five metrics at ``as_of``, written idempotently to the feed table."""
    clock = _clock(spark, data_dir, as_of, table)
    path = feed_path or f"{_out(spark, None, data_dir)}/{table}_alert_feed"
    daily = materialize(spark, daily_table(spark, data_dir, clock, filters, table))
    alerts.write_feed(spark, alerts.alert_feed_rows(daily), [clock.as_of], path)
    return alerts.read_feed(spark, path, [clock.as_of])


def replayed_days(spark, data_dir, start, end, step: int, filters: Filters | None = None, table: str = "call_records",
                  by_name: bool = True):
    """(evaluation instants start, start + step minutes, … ≤ end; their daily-to-minute tables)."""
    grid = daily_ops.evaluation_grid(spark, start, end, step)
    return grid, daily_ops.daily_to_minute_grid(filtered_calls(spark, data_dir, filters, table), grid, by_name=by_name)


def replayed_baselines(spark, data_dir, start, end, step: int, filters: Filters | None, table: str) -> DataFrame:
    """Today's value and the baselines of every metric at the instants of a range. Only these are stored: the days
    that they are made of take several times the room."""
    _, daily = replayed_days(spark, data_dir, start, end, step, filters, table, by_name=False)
    return materialize(spark, detector_ops.metric_baselines(daily))


def alert_backfill(spark, data_dir, start=None, end=None, step: int = 5, feed_path: str | None = None,
                   filters: Filters | None = None, table: str = "call_records") -> DataFrame:
    """Replay the feed for every instant start, start+step min, … ≤ end (default: the last day up to
    the snapshot time), in one Spark job, writing each instant's rows to the feed table."""
    end_clock = _clock(spark, data_dir, end, table)
    start_at = Clock.of(start).as_of if start is not None else end_clock.as_of - dt.timedelta(days=1)
    grid, daily = replayed_days(spark, data_dir, start_at, end_clock, step, filters, table)
    path = feed_path or f"{_out(spark, None, data_dir)}/{table}_alert_feed"
    alerts.write_feed(spark, alerts.alert_feed_rows(materialize(spark, daily)), grid, path)
    return (alerts.read_feed(spark, path, grid)
            .select("evaluated_at", "metric", "organization_code", "organization_name", "country", "main_severity")
            .orderBy("evaluated_at", "metric", "organization_name", "country"))


# ---------------------------------------------------------------------------------------- alert history
#
# These jobs replay many evaluation times. They read ``busy_calls`` by default, whose organizations have enough
# calls for all five metrics; their default times cover its last two weeks, or the day of its largest outage.

HISTORY = ("2026-11-16 00:00:00", "2026-11-30 23:55:00")
OUTAGE_DAY = ("2026-11-24 00:00:00", "2026-11-24 23:55:00")
IN_OUTAGE = "2026-11-24 18:30:00"


def alert_feed_incident(spark, data_dir, as_of=IN_OUTAGE, feed_path: str | None = None, filters: Filters | None = None) -> DataFrame:
    """The alert feed at an instant inside an outage of the busiest organization."""
    return alert_feed(spark, data_dir, as_of, feed_path, filters, "busy_calls")


def alert_incidents(spark, data_dir, start=HISTORY[0], end=HISTORY[1], step: int = 5, out_dir: str | None = None,
                    filters: Filters | None = None, table: str = "busy_calls") -> DataFrame:
    """When each anomaly began, how long it lasted, how bad it got and whether it had occurred before.

    The incidents of a range are one table, which a rerun of the range replaces."""
    baselines = replayed_baselines(spark, data_dir, start, end, step, filters, table)
    begin, last = Clock.of(start).as_of, Clock.of(end).as_of
    path = f"{_out(spark, out_dir, data_dir)}/alert_incidents/{table}-{begin:%Y%m%dT%H%M}-{last:%Y%m%dT%H%M}-{step}"
    found = history.incidents(history.alerting(baselines), begin, step)
    found.write.mode("overwrite").parquet(path)
    return spark.read.schema(found.schema).parquet(path).orderBy("started_at", "metric", "organization_code", "country")


def alert_threshold_review(spark, data_dir, start=HISTORY[0], end=HISTORY[1], step: int = 5,
                           thresholds=history.THRESHOLDS, filters: Filters | None = None, table: str = "busy_calls") -> DataFrame:
    """How many consensus alerts each candidate z threshold would have raised, per metric."""
    return history.threshold_review(replayed_baselines(spark, data_dir, start, end, step, filters, table), thresholds)


def alert_root_cause(spark, data_dir, as_of=IN_OUTAGE, filters: Filters | None = None, table: str = "busy_calls") -> DataFrame:
    """Which hours and call outcomes account for the deviation of every organization and country now alerting."""
    clock = Clock.of(as_of)
    calls = filtered_calls(spark, data_dir, filters, table)
    alerting = history.alerting(materialize(spark, daily_ops.daily_to_minute(calls, clock)))
    return history.root_cause(calls, materialize(spark, alerting), clock)


def live_alert_feed(spark, data_dir, start=OUTAGE_DAY[0], end=OUTAGE_DAY[1], step: int = 5, out_dir: str | None = None,
                    filters: Filters | None = None, table: str = "busy_calls", trigger: dict | None = None) -> DataFrame:
    """Run the live alert stream until it has caught up and return the feed it maintains: for each evaluation
    time the alerts as known then. A later run resumes from the stream checkpoint."""
    begin, last = Clock.of(start).as_of, Clock.of(end).as_of
    chosen = hashlib.sha1(repr((table, begin, last, step, filters)).encode()).hexdigest()[:12]
    base = f"{_out(spark, out_dir, data_dir)}/live_alert_feed/{chosen}"
    use_utc(spark)
    query = start_live_feed(spark, stream_path(data_dir, table), f"{base}/records", f"{base}/feed", f"{base}/checkpoint",
                            begin, last, step, filters, trigger or {"availableNow": True})
    query.awaitTermination()
    return alerts.read_feed(spark, f"{base}/feed").orderBy("evaluated_at", "metric", "organization_name", "country")


# ------------------------------------------------------------------------------- charts and bases

def _country_calls(spark, data_dir, country) -> DataFrame:
    return filtered_calls(spark, data_dir, Filters(country=country) if country is not None else None)


def hourly_heatmap(spark, data_dir, as_of=None, organization_name: str | None = None, start=None, end=None,
                   country=None):
    """``country``: one or more markets (default all)."""
    name = organization_name or _largest_organization(spark, data_dir)
    return charts.heatmap(_country_calls(spark, data_dir, country), _clock(spark, data_dir, as_of), name, start, end)


def completed_heatmap(spark, data_dir, as_of=None, organization_name: str | None = None, start=None, end=None,
                      country=None):
    name = organization_name or _largest_organization(spark, data_dir)
    return charts.heatmap(_country_calls(spark, data_dir, country), _clock(spark, data_dir, as_of), name, start, end,
                   completed_only=True)


def all_orgs_heatmap(spark, data_dir, as_of=None, start=None, end=None, country=None):
    return charts.heatmap(_country_calls(spark, data_dir, country), _clock(spark, data_dir, as_of), None, start, end)


def current_base(spark, data_dir, as_of=None, filters: Filters | None = None):
    return charts.current_base(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


def hourly_base(spark, data_dir, as_of=None, filters: Filters | None = None):
    return charts.hourly_base(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


# ------------------------------------------------------------------------------------ hourly checks

def _hourly(metric):
    def job(spark, data_dir, as_of=None, lookback_days: int = 14, extras: bool = False,
            filters: Filters | None = None) -> DataFrame:
        return hourly.hourly_check(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of), metric,
                                   lookback_days, extras)
    job.__name__ = f"hourly_{metric}"
    job.__doc__ = f"Hour-by-hour {metric} check of the last seven days against three baselines."
    return job


hourly_volume = _hourly("volume")
hourly_completion = _hourly("completion")
hourly_quality = _hourly("quality")
hourly_short_call = _hourly("short_call")
hourly_duration = _hourly("duration")


def hourly_volume_30d(spark, data_dir, as_of=None, extras: bool = False, filters: Filters | None = None) -> DataFrame:
    """The hourly volume check on dense traffic with 30 days of history, enough for every baseline to judge."""
    return hourly.hourly_check(filtered_calls(spark, data_dir, filters, "busy_calls"),
                               _clock(spark, data_dir, as_of, "busy_calls"), "volume", 30, extras)


# ------------------------------------------------------------------------ earlier-generation alerts

def hourly_quality_ratio(spark, data_dir, as_of=None, filters: Filters | None = None):
    return legacy.hourly_quality_ratio(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


def daily_quality_dual(spark, data_dir, as_of=None, filters: Filters | None = None):
    return legacy.daily_quality_dual(daily_table(spark, data_dir, as_of, filters))


def daily_volume_dual(spark, data_dir, as_of=None, filters: Filters | None = None):
    clock = _clock(spark, data_dir, as_of)
    return legacy.daily_volume_dual(daily_table(spark, data_dir, clock, filters), clock)


def baseline_stats(spark, data_dir, as_of=None, filters: Filters | None = None):
    return legacy.baseline_stats(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


def short_rate_sigma(spark, data_dir, as_of=None, filters: Filters | None = None):
    return legacy.short_rate_sigma(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


def duration_sigma(spark, data_dir, as_of=None, filters: Filters | None = None):
    return legacy.duration_sigma(filtered_calls(spark, data_dir, filters), _clock(spark, data_dir, as_of))


# -------------------------------------------------------------------------------------------- boards

def org_health_board(spark, data_dir, as_of=None):
    """Current-month revenue and today's five consensus severities per organization name and country."""
    clock = _clock(spark, data_dir, as_of) if as_of is not None else Clock.of(
        snapshot_time(spark, data_dir, ("call_records", "wa_conversations")))
    return boards.org_health_board(mart(spark, data_dir), materialize(spark, daily_table(spark, data_dir, clock)), clock)


# ------------------------------------------------------------------------------ incremental jobs

def revenue_mart_refresh(spark, data_dir, out_dir: str | None = None, up_to=None) -> DataFrame:
    """One refresh run of the stored mart from records ingested since the last committed run."""
    base = _out(spark, out_dir, data_dir)
    return refresh_mart(spark, call_records(spark, data_dir), wa_conversations(spark, data_dir),
                        price_list(spark, data_dir), f"{base}/revenue_mart_incremental",
                        f"{base}/revenue_mart_refresh_state", up_to)


def warehouse_refresh(spark, data_dir, out_dir: str | None = None, up_to=None) -> DataFrame:
    """One refresh run of call detail, message detail, rate card and revenue mart together, from the records
    ingested since the last committed run; returns rows, units and revenue per table and day.

    The folder ``<out_dir>/warehouse`` can be passed to every report and detector as its data folder."""
    base = f"{_out(spark, out_dir, data_dir)}/warehouse"
    refresh_warehouse(spark, call_records(spark, data_dir), wa_conversations(spark, data_dir), price_list(spark, data_dir), base, up_to)
    return table_days(*[read_table(spark, f"{base}/{name}", BUILT_SCHEMAS[name]) for name in ("calls_detail", "messages_detail", "revenue_mart")])


def stream_revenue_mart(spark, data_dir, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the mart stream over the raw files until it has caught up (``availableNow``) and return
    the mart table it maintains; a later run resumes from the stream checkpoint."""
    base = _out(spark, out_dir, data_dir)
    use_utc(spark)
    query = streams.start_revenue_mart_stream(spark, stream_path(data_dir, "call_records"),
                                      stream_path(data_dir, "wa_conversations"), rate_card(price_list(spark, data_dir)),
                                      f"{base}/revenue_mart_stream", f"{base}/revenue_mart_stream_checkpoint",
                                      trigger or {"availableNow": True})
    query.awaitTermination()
    return streams.read_mart(spark, f"{base}/revenue_mart_stream")


def stream_hourly_metrics(spark, data_dir, out_dir: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Run the hourly count stream until caught up and return the counts per organization and hour."""
    base = _out(spark, out_dir, data_dir)
    use_utc(spark)
    query = streams.start_hourly_metrics_stream(spark, stream_path(data_dir, "call_records"), f"{base}/stream_current_calls",
                                        f"{base}/stream_hourly_counts", f"{base}/stream_hourly_checkpoint",
                                        trigger or {"availableNow": True})
    query.awaitTermination()
    return streams.read_hourly_counts(spark, f"{base}/stream_hourly_counts")
