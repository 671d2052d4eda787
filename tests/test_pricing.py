"""Pricing of calls and messages against worked examples of the rate rules."""

import datetime as dt
from decimal import Decimal

from callpulse import schemas
from callpulse.operators.mart import build_mart

T0 = dt.datetime(2026, 11, 2, 10, 0)


def _card(spark, rows):
    return spark.createDataFrame(rows, schemas.PRICE_LIST)


def _calls(spark, rows):
    return spark.createDataFrame(
        [(cid, "cm_" + cid, T0, T0, T0.date(), T0, 10, code, "Org", "PE", status, cls, secs)
         for cid, code, status, cls, secs in rows],
        "conversation_id string, communication_id string, ingested_at timestamp, created_at timestamp, "
        "created_date date, created_hour timestamp, hour_of_day int, organization_code string, "
        "organization_name string, country string, provider_call_status string, call_classification string, "
        "call_duration_seconds int")


def _messages(spark, rows):
    return spark.createDataFrame(
        [(mid, "WHATSAPP_MESSAGE", T0, T0, T0.date(), "OUTBOUND", code, "Org", "PE", str(n), n) for mid, code, n in rows],
        schemas.MESSAGES_DETAIL)


def test_call_and_message_prices(spark):
    d = Decimal
    card = _card(spark, [
        ("good", "Org", "PE", "PHONE_CALL", d("0.20"), None, "USD", "minute", True, False, False),
        ("short", "Org", "PE", "PHONE_CALL", d("0.20"), None, "USD", "minute", True, True, False),
        ("good", "Org", "PE", "WHATSAPP_MESSAGE", d("0.01"), d("0.07"), "USD", "conversation+message", None, None, None),
        ("short", "Org", "PE", "WHATSAPP_MESSAGE", d("0.00"), d("0.50"), "USD", "conversation+message", None, None, None),
        ("third", "Org", "PE", "WHATSAPP_MESSAGE", d("0.03"), None, "USD", "conversation+message", None, None, None),
    ])
    calls = _calls(spark, [("c1", "good", "completed", "good_calls", 185),
                           ("c2", "good", "completed", "short_calls", 45),
                           ("c3", "short", "completed", "short_calls", 45),
                           ("c4", "missing", "completed", "good_calls", 600),
                           ("c5", "good", "failed", "failed", 0)])
    messages = _messages(spark, [("m1", "good", 5), ("m2", "short", 3), ("m3", "third", 8), ("m4", "missing", 2)])
    mart = {r["communication_unique_id"]: r for r in build_mart(calls, messages, card).collect()}
    assert mart["c1"]["revenue"] == d("0.8000") and mart["c1"]["is_billable"]
    assert mart["c2"]["revenue"] == d("0.0000") and not mart["c2"]["is_billable"]
    assert mart["c3"]["revenue"] == d("0.2000") and mart["c3"]["is_billable"]
    assert mart["c4"]["revenue"] == d("0.0000") and not mart["c4"]["is_billable"]
    assert mart["c5"]["units"] == d("0.0000") and mart["c5"]["call_status"] == "failed"
    assert mart["m1"]["revenue"] == d("0.1200")
    assert mart["m2"]["revenue"] == d("0.5000")
    assert mart["m3"]["revenue"] == d("0.2400")
    assert mart["m4"]["revenue"] == d("0.0000") and mart["m4"]["is_billable"]
    assert mart["m1"]["call_classification"] == "OUTBOUND" and mart["m1"]["duration"] is None
