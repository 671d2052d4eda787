"""Single-baseline checks and consensus alerts against their reference SQL, on the given tables and on
a made-up raw call log where every metric has an incident. The alert text has no fixed wording, so it
is left out of the comparison and checked for presence only."""

import datetime as dt
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from callpulse import jobs
from callpulse.plans.detectors import consensus_alert_sql, single_baseline_sql
from compare import assert_same, duck

SINGLE = {
    "volume_vs_yesterday": ("volume", "dod"), "volume_vs_last_week": ("volume", "wow"),
    "volume_vs_weekday_mean": ("volume", "30d"),
    "completion_rate_vs_yesterday": ("completion", "dod"), "completion_rate_vs_last_week": ("completion", "wow"),
    "completion_rate_vs_weekday_mean": ("completion", "30d"),
    "quality_rate_vs_yesterday": ("quality", "dod"), "quality_rate_vs_last_week": ("quality", "wow"),
    "quality_rate_vs_weekday_mean": ("quality", "30d"),
    "short_call_rate_vs_yesterday": ("short_call", "dod"), "short_call_rate_vs_last_week": ("short_call", "wow"),
    "short_call_rate_vs_weekday_mean": ("short_call", "30d"),
    "duration_vs_yesterday": ("duration", "dod"), "duration_vs_last_week": ("duration", "wow"),
    "duration_vs_weekday_mean": ("duration", "30d"),
}
ALERTS = {"alert_volume_drop": "volume", "alert_completion_rate_drop": "completion",
          "alert_quality_rate_drop": "quality", "alert_short_call_rate_spike": "short_call",
          "alert_call_duration_anomaly": "duration"}

AS_OF = dt.datetime(2026, 11, 30, 18, 30, 15)   # a Monday
AS_OF_TEXT = AS_OF.strftime("%Y-%m-%d %H:%M:%S")


def _transcript(length: int) -> str:
    return ("hola buenos dias " * (length // 17 + 1))[:length]


def _incident_records() -> pa.Table:
    """Made-up raw call records: 30 quiet days and a today with one incident per organization.

    org-a: volume collapses; org-d: half of today's calls fail; org-q: good calls turn plain completed;
    org-e: short calls spike; org-c: few, very long calls; org-b: new today. Preliminary records,
    off-case statuses, null durations and calls after the evaluation minute are mixed in."""
    rng = random.Random(7)
    rows = []

    def add(code, name, country, back, status, seconds, length, minute):
        created = dt.datetime.combine(AS_OF.date() - dt.timedelta(days=back), dt.time()) + dt.timedelta(minutes=minute)
        cid = f"{code}-{back}-{len(rows)}"
        text = None if length is None else _transcript(length)
        rows.append((cid, f"cm-{cid}", "PHONE_CALL", created, created + dt.timedelta(minutes=5), code, name, country,
                     status, seconds, text, None if text is None else length))
        if len(rows) % 37 == 0:     # a preliminary delivery of the same call, superseded by the final one
            rows.append((cid, f"cm-{cid}", "PHONE_CALL", created, created + dt.timedelta(minutes=1), code, name,
                         country, "in-progress", None, None, None))

    def day(code, name, country, back, n, failed=0, short=0, completed_plain=0, seconds=120, start=0):
        for i in range(n):
            minute = start + (i * 7) % 1000
            if i < failed:
                add(code, name, country, back, "failed", 0, None, minute)
            elif i < failed + short:
                add(code, name, country, back, "completed", 40, 300, minute)
            elif i < failed + short + completed_plain:
                add(code, name, country, back, "completed", seconds, None, minute)
            else:
                add(code, name, country, back, "completed", seconds + rng.randint(-3, 3), 1500, minute)

    for back in range(1, 31):
        day("org-a", "Alfa", "PE", back, 100 + 4 * (back % 5), failed=10 + back % 3)
        day("org-d", "Delta", "CO", back, 120 + 3 * (back % 4), failed=10 + back % 4)
        day("org-q", "Quíntuple", "MX", back, 90, failed=5, completed_plain=5 + back % 4)
        day("org-e", "Épsilon Ñandú", "AR", back, 80, short=8 + back % 3)
        day("org-c", "Gama", "MX", back, 60, seconds=100 + back % 5)
    day("org-a", "Alfa", "PE", 0, 10, failed=1)
    day("org-a", "Alfa S.A.", "PE", 0, 10, failed=1)                 # the name changed during the day
    day("org-d", "Delta", "CO", 0, 120, failed=60)
    day("org-q", "Quíntuple", "MX", 0, 90, failed=5, completed_plain=45)
    day("org-e", "Épsilon Ñandú", "AR", 0, 80, short=40)
    day("org-c", "Gama", "MX", 0, 40, seconds=400)
    day("org-b", "Beta", "CO", 0, 5)
    add("org-c", "Gama", "MX", 0, "Completed", 90, 1500, 600)          # off-case status is not completed
    add("org-c", "Gama", "MX", 0, "completed", None, 1500, 601)        # completed without a duration
    add("org-a", "Alfa", "PE", 0, "completed", 100, 1500, 18 * 60 + 31)  # after the evaluation minute
    names = ["conversation_id", "communication_id", "channel", "created_at", "ingested_at", "organization_code",
             "organization_name", "country", "provider_call_status", "call_duration_seconds", "transcription",
             "transcription_length"]
    types = [pa.string()] * 3 + [pa.timestamp("us", tz="UTC")] * 2 + [pa.string()] * 4 + [pa.int32(), pa.string(),
                                                                                          pa.int32()]
    columns = [pa.array([r[i] for r in rows], type=t) for i, t in enumerate(types)]
    return pa.Table.from_arrays(columns, names=names)


@pytest.fixture(scope="module")
def incident_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("incident")
    pq.write_table(_incident_records(), folder / "call_records.parquet")
    return str(folder)


def _without_text(df):
    return df.drop("alert_message")


@pytest.mark.parametrize("name", sorted(SINGLE))
def test_single_baseline_matches_sql(spark, sf001, odd, name):
    metric, comparison = SINGLE[name]
    for data in (sf001, odd):
        assert_same(_without_text(getattr(jobs, name)(spark, data)), duck(data), single_baseline_sql(metric, comparison))


@pytest.mark.parametrize("name", sorted(SINGLE))
def test_single_baseline_matches_sql_on_incidents(spark, incident_dir, name):
    metric, comparison = SINGLE[name]
    got = getattr(jobs, name)(spark, incident_dir, as_of=AS_OF)
    assert_same(_without_text(got), duck(incident_dir, ("call_records",)), single_baseline_sql(metric, comparison, AS_OF_TEXT))
    rows = got.collect()
    assert rows and all(r["alert_message"] for r in rows)


@pytest.mark.parametrize("name", sorted(ALERTS))
def test_alert_matches_sql(spark, sf001, odd, name):
    for data in (sf001, odd):
        assert_same(_without_text(getattr(jobs, name)(spark, data)), duck(data), consensus_alert_sql(ALERTS[name]))


EXPECTED_ALERTS = {"alert_volume_drop": {("org-a", "Alfa"), ("org-a", "Alfa S.A.")},
                   "alert_completion_rate_drop": {("org-d", "Delta")},
                   # the spike of short calls also lowers org-e's quality rate and mean duration
                   "alert_quality_rate_drop": {("org-q", "Quíntuple"), ("org-e", "Épsilon Ñandú")},
                   "alert_short_call_rate_spike": {("org-e", "Épsilon Ñandú")},
                   "alert_call_duration_anomaly": {("org-c", "Gama"), ("org-e", "Épsilon Ñandú")}}


@pytest.mark.parametrize("name", sorted(ALERTS))
def test_alert_matches_sql_on_incidents(spark, incident_dir, name):
    got = getattr(jobs, name)(spark, incident_dir, as_of=AS_OF)
    assert_same(_without_text(got), duck(incident_dir, ("call_records",)), consensus_alert_sql(ALERTS[name], AS_OF_TEXT))
    rows = got.collect()
    assert {(r["organization_code"], r["organization_name"]) for r in rows} == EXPECTED_ALERTS[name]
    assert all(r["alert_message"] for r in rows)
    if name == "alert_call_duration_anomaly":
        assert {r["organization_code"]: r["anomaly_type"] for r in rows} == {"org-c": "TOO_LONG", "org-e": "TOO_SHORT"}
