"""Earlier-generation sigma alerts and their hourly baselines against reference SQL, on the given tables
and on a made-up raw call log with busy hours (the given tables never reach ten calls in one hour)."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callpulse import jobs
from callpulse.plans.legacy import baseline_stats_sql, duration_sigma_sql, short_rate_sigma_sql
from compare import assert_same, duck

AS_OF = dt.datetime(2026, 11, 30, 18, 30, 15)
AS_OF_TEXT = AS_OF.strftime("%Y-%m-%d %H:%M:%S")
SQL = {"short_rate_sigma": short_rate_sigma_sql, "duration_sigma": duration_sigma_sql}


def _busy_hours() -> pa.Table:
    """Made-up call records. org-h: hour 10 gets a spike of short calls today, hour 14 much longer
    calls, hour 11 has no history; org-i stays normal in hour 9. Calls of the open hour 18 and a
    preliminary record of one call are included."""
    rows = []

    def call(code, name, back, hour, minute, status, seconds, length):
        created = dt.datetime.combine(AS_OF.date() - dt.timedelta(days=back), dt.time(hour, minute))
        cid = f"{code}-{back}-{len(rows)}"
        rows.append((cid, f"cm-{cid}", "PHONE_CALL", created, created + dt.timedelta(minutes=3), code, name, "CL",
                     status, seconds, None if length is None else "x" * length, length))

    def hour(code, name, back, h, n, short=0, seconds=120):
        for i in range(n):
            if i < short:
                call(code, name, back, h, i % 60, "completed", 40, 300)
            else:
                call(code, name, back, h, i % 60, "completed", seconds + (i % 7) - 3, 1500)

    for back in range(1, 31):
        hour("org-h", "Hora Punta", back, 10, 30, short=3 + back % 3)
        hour("org-h", "Hora Punta", back, 14, 12, seconds=100 + back % 5)
        hour("org-i", "Ídem", back, 9, 20, short=2 + back % 2)
    hour("org-h", "Hora Punta", 0, 10, 30, short=15)
    hour("org-h", "Hora Punta", 0, 14, 12, seconds=300)
    hour("org-h", "Hora Punta", 0, 11, 10)
    hour("org-i", "Ídem", 0, 9, 20, short=3)
    hour("org-h", "Hora Punta", 0, 18, 20, short=20)                  # the open hour does not count
    call("org-i", "Ídem", 0, 9, 59, None, None, None)                   # a record without a status
    first = rows[0]
    rows.append(first[:4] + (first[3] + dt.timedelta(minutes=1),) + first[5:8] + ("in-progress", None, None, None))
    names = ["conversation_id", "communication_id", "channel", "created_at", "ingested_at", "organization_code",
             "organization_name", "country", "provider_call_status", "call_duration_seconds", "transcription",
             "transcription_length"]
    types = ([pa.string()] * 3 + [pa.timestamp("us", tz="UTC")] * 2 + [pa.string()] * 4
             + [pa.int32(), pa.string(), pa.int32()])
    return pa.Table.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)], names=names)


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("busy")
    pq.write_table(_busy_hours(), folder / "call_records.parquet")
    return str(folder)


@pytest.mark.parametrize("name", sorted(SQL))
def test_sigma_alert_matches_sql(spark, sf001, odd, name):
    for data in (sf001, odd):
        assert_same(getattr(jobs, name)(spark, data), duck(data), SQL[name]())


@pytest.mark.parametrize("name", sorted(SQL))
def test_sigma_alert_matches_sql_on_busy_hours(spark, busy_dir, name):
    got = getattr(jobs, name)(spark, busy_dir, as_of=AS_OF)
    assert_same(got, duck(busy_dir, ("call_records",)), SQL[name](AS_OF_TEXT))


def test_sigma_alerts_find_the_busy_hour_incidents(spark, busy_dir):
    short = {(r["organization_code"], r["created_hour"].hour): r["severity"]
             for r in jobs.short_rate_sigma(spark, busy_dir, as_of=AS_OF).collect()}
    assert short[("org-h", 10)] == "CRITICAL" and short[("org-i", 9)] == "FINE"
    assert short[("org-h", 11)] == "INSUFFICIENT_DATA" and ("org-h", 18) not in short
    duration = {(r["organization_code"], r["created_hour"].hour): (r["severity"], r["anomaly_type"])
                for r in jobs.duration_sigma(spark, busy_dir, as_of=AS_OF).collect()}
    assert duration[("org-h", 14)] == ("CRITICAL", "TOO_LONG")


def test_baseline_stats_match_sql_on_busy_hours(spark, busy_dir):
    got = jobs.baseline_stats(spark, busy_dir, as_of=AS_OF)
    assert_same(got, duck(busy_dir, ("call_records",)), baseline_stats_sql(AS_OF_TEXT))


@pytest.mark.parametrize("name", ["baseline_stats", *sorted(SQL)])
def test_calls_are_scanned_once(spark, busy_dir, name):
    plan = getattr(jobs, name)(spark, busy_dir, as_of=AS_OF)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1
