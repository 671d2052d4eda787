"""Incremental jobs end where a full build ends: refresh runs in steps, a stream restarted half-way,
and alert feeds written twice."""

import datetime as dt
import shutil
import tempfile

from pyspark.sql import functions as F

from callpulse import jobs, schemas
from callpulse.plans.alerts import read_feed
from callpulse.streaming.jobs import read_hourly_counts, read_mart, start_hourly_metrics_stream, start_revenue_mart_stream
from callpulse.streaming.refresh import refresh_mart


def _rows(df):
    return sorted(tuple(r) for r in df.select(*schemas.names(schemas.REVENUE_MART)).collect())


def test_refresh_in_steps_equals_full_build(spark, sf001):
    calls, messages, prices = (jobs.call_records(spark, sf001), jobs.wa_conversations(spark, sf001),
                               jobs.price_list(spark, sf001))
    base = tempfile.mkdtemp(prefix="refresh-")
    for cut in ("2026-03-01 00:00:00.000000", "2026-11-20 00:00:00.000000", "2026-11-29 12:00:00.000000"):
        refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state", up_to=cut)
    final = refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state")
    again = refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state")
    assert _rows(final) == _rows(jobs.mart(spark, sf001))
    assert _rows(again) == _rows(final)


def test_refresh_reads_messages_that_land_a_run_later_than_calls(spark, sf001):
    calls, messages, prices = (jobs.call_records(spark, sf001), jobs.wa_conversations(spark, sf001),
                               jobs.price_list(spark, sf001))
    base = tempfile.mkdtemp(prefix="refresh-late-")
    landed = messages.filter(F.col("ingested_at") <= F.lit("2026-11-01").cast("timestamp"))
    refresh_mart(spark, calls, landed, prices, f"{base}/mart", f"{base}/state")
    final = refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state")
    assert landed.count() < messages.count()
    assert _rows(final) == _rows(jobs.mart(spark, sf001))


def test_refresh_reprices_stored_rows_after_a_price_change(spark, sf001):
    calls, messages, prices = (jobs.call_records(spark, sf001), jobs.wa_conversations(spark, sf001),
                               jobs.price_list(spark, sf001))
    base = tempfile.mkdtemp(prefix="refresh-prices-")
    other = prices.withColumns({"unit_cost": (F.col("unit_cost") * 2).cast(prices.schema["unit_cost"].dataType),
                                "bill_short_calls": ~F.col("bill_short_calls")})
    before = _rows(refresh_mart(spark, calls, messages, other, f"{base}/mart", f"{base}/state"))
    final = _rows(refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state"))
    assert final == _rows(jobs.mart(spark, sf001)) != before


def _split_by_ingestion(spark, data_dir, name, folder, cuts):
    """Write a raw table as files in arrival order (records ingested in each interval), to feed a stream."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    bounds = [None, *cuts, None]
    paths = []
    for i, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        part = df
        if lo is not None:
            part = part.filter(F.col("ingested_at") > F.lit(lo).cast("timestamp"))
        if hi is not None:
            part = part.filter(F.col("ingested_at") <= F.lit(hi).cast("timestamp"))
        path = f"{folder}/{name}-{i:02d}.parquet"
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_stream_restarted_half_way_equals_full_build(spark, sf001):
    base = tempfile.mkdtemp(prefix="stream-")
    cuts = ["2026-06-01 00:00:00", "2026-11-25 00:00:00"]
    landing = f"{base}/landing"
    first = tempfile.mkdtemp(prefix="early-")
    _split_by_ingestion(spark, sf001, "call_records", first, cuts)
    _split_by_ingestion(spark, sf001, "wa_conversations", first, cuts)
    card = jobs.rate_card(jobs.price_list(spark, sf001))
    # first run sees only the first two arrival intervals
    shutil.copytree(first, landing, ignore=lambda d, names: [n for n in names if n.endswith("-02.parquet")])
    q = start_revenue_mart_stream(spark, f"{landing}/call_records-*", f"{landing}/wa_conversations-*", card,
                                  f"{base}/mart", f"{base}/ckpt", {"availableNow": True}, max_files_per_trigger=1)
    q.awaitTermination()
    partial = read_mart(spark, f"{base}/mart").count()
    # the rest arrives; the restarted stream resumes from its checkpoint
    for name in ("call_records", "wa_conversations"):
        shutil.copytree(f"{first}/{name}-02.parquet", f"{landing}/{name}-02.parquet")
    q = start_revenue_mart_stream(spark, f"{landing}/call_records-*", f"{landing}/wa_conversations-*", card,
                                  f"{base}/mart", f"{base}/ckpt", {"availableNow": True}, max_files_per_trigger=1)
    q.awaitTermination()
    final = read_mart(spark, f"{base}/mart")
    assert 0 < partial < final.count()
    assert _rows(final) == _rows(jobs.mart(spark, sf001))


def test_hourly_stream_counts_latest_record_once(spark, sf001):
    base = tempfile.mkdtemp(prefix="hourly-")
    folder = tempfile.mkdtemp(prefix="arrivals-")
    _split_by_ingestion(spark, sf001, "call_records", folder, ["2026-09-01 00:00:00"])
    q = start_hourly_metrics_stream(spark, f"{folder}/call_records-*", f"{base}/calls", f"{base}/counts",
                                    f"{base}/ckpt", {"availableNow": True}, max_files_per_trigger=1)
    q.awaitTermination()
    got = read_hourly_counts(spark, f"{base}/counts")
    calls = jobs.metric_calls(spark, sf001)
    want = calls.groupBy("organization_code", "organization_name", "country", "created_hour").agg(
        F.count(F.lit(1)).alias("total_calls"),
        F.sum(F.col("call_classification").isin("good_calls", "short_calls", "completed").cast("int")).alias("c"))
    assert sorted((r[0], r[1], r[2], r[3], r[4]) for r in got.collect()) == \
        sorted((r[0], r[1], r[2], r[3], r[4]) for r in want.collect())


def test_alert_feed_rerun_replaces_rows(spark, sf001):
    feed = tempfile.mkdtemp(prefix="feed-") + "/feed"
    as_of = dt.datetime(2026, 11, 24, 17, 0)
    first = sorted(tuple(r) for r in jobs.alert_feed(spark, sf001, as_of=as_of, feed_path=feed).collect())
    second = sorted(tuple(r) for r in jobs.alert_feed(spark, sf001, as_of=as_of, feed_path=feed).collect())
    assert first == second
    assert read_feed(spark, feed).count() == len(first)
    assert len({r[0] for r in first}) == len(first)


def test_backfill_rows_equal_single_instant_feeds(spark, sf001):
    feed = tempfile.mkdtemp(prefix="backfill-") + "/feed"
    end = dt.datetime(2026, 11, 24, 17, 0)
    start = end - dt.timedelta(minutes=30)
    backfill = jobs.alert_backfill(spark, sf001, start=start, end=end, step=15, feed_path=feed)
    single_feed = tempfile.mkdtemp(prefix="single-") + "/feed"
    for k in range(3):
        instant = start + dt.timedelta(minutes=15 * k)
        one = jobs.alert_feed(spark, sf001, as_of=instant, feed_path=single_feed)
        want = sorted((r["metric"], r["organization_code"], r["main_severity"]) for r in one.collect())
        got = sorted((r["metric"], r["organization_code"], r["main_severity"]) for r in backfill.filter(
            F.col("evaluated_at") == F.lit(instant.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")).collect())
        assert got == want


def test_refresh_finishes_a_run_that_stopped_after_staging(spark, sf001):
    """A run whose merge was staged but never applied nor committed is completed by the next run."""
    from callpulse.streaming.refresh import (MART_KEY, MART_PARTITIONS, STORED_MART, _log, refresh_mart, run_state)
    from callpulse.streaming.upsert import merged_content, stage
    from callpulse.operators.calls import metric_calls
    from callpulse.operators.mart import build_mart
    from callpulse.operators.messages import messages_detail
    from callpulse.operators.rate_card import rate_card

    calls, messages, prices = (jobs.call_records(spark, sf001), jobs.wa_conversations(spark, sf001),
                               jobs.price_list(spark, sf001))
    base = tempfile.mkdtemp(prefix="refresh-stop-")
    first, second = "2026-06-01 00:00:00.000000", "2026-11-20 00:00:00.000000"
    refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state", up_to=first)
    window = (F.col("ingested_at") > F.lit(first).cast("timestamp")) & (F.col("ingested_at") <= F.lit(second).cast("timestamp"))
    rows = build_mart(metric_calls(calls.filter(window)), messages_detail(messages.filter(window)), rate_card(prices),
                      keep_ingested_at=True)
    seen = run_state(spark, f"{base}/state")[0]
    _log(spark, f"{base}/state", "stopped-run", (second, second), "started")
    content, touched = merged_content(spark, rows, f"{base}/mart", MART_KEY, "ingested_at", MART_PARTITIONS, STORED_MART)
    stage(content, touched, f"{base}/state/staging/stopped-run", MART_PARTITIONS)
    assert run_state(spark, f"{base}/state") == (seen, [("stopped-run", (second, second))])
    final = refresh_mart(spark, calls, messages, prices, f"{base}/mart", f"{base}/state")
    assert run_state(spark, f"{base}/state")[1] == []
    assert _rows(final) == _rows(jobs.mart(spark, sf001))
