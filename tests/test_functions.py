"""Column functions on small hand-made rows, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from callpulse.functions.calendar import calendar_columns
from callpulse.functions.calls import billed_minutes, call_classification, has_voicemail_keywords
from callpulse.functions.messages import billing_messages


def test_billing_messages_parses_only_plain_positive_32_bit_integers(spark):
    cases = [(None, 1), ("", 1), ("0", 1), ("-2", 1), ("3.0", 1), ("1e3", 1), ("tres", 1), ("٣", 1), ("１", 1),
             ("2147483648", 1), ("99999999999999999999999", 1), (" 3 ", 3), ("\t4\n", 4), ("007", 7),
             ("2147483647", 2147483647), ("0000000000000000000000005", 5), ("12", 12)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "raw string")
    got = [r[0] for r in df.select(billing_messages(F.col("raw"))).collect()]
    assert got == [want for _, want in cases]


def test_classification_first_match_and_exact_status(spark):
    long_text = "hola " * 300
    rows = [
        ("completed", long_text, 1500, "good_calls"),
        ("completed", long_text + " Buzón de voz", 1500, "completed"),
        ("completed", "corta", 5, "short_calls"),
        ("completed", None, None, "completed"),
        ("completed", "texto", None, "completed"),
        ("Completed", long_text, 1500, "Completed"),
        ("COMPLETED ", long_text, 1500, "COMPLETED "),
        ("voice_mail", None, None, "voicemail"),
        ("failed", None, None, "failed"),
        (None, None, None, "unknown"),
        ("in-progress", None, None, "in-progress"),
    ]
    df = spark.createDataFrame([r[:3] for r in rows], "status string, text string, n int")
    vm = has_voicemail_keywords(F.col("text"))
    got = [r[0] for r in df.select(call_classification(F.col("status"), F.col("text"), F.col("n"), vm)).collect()]
    assert got == [r[3] for r in rows]


def test_voicemail_keywords_ignore_case_but_keep_accents(spark):
    texts = ["Por favor DEJA TU MENSAJE", "el CONTESTADOR", "buzon de voz", None, "grabe su mensaje después del tono"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(has_voicemail_keywords(F.col("t"))).collect()] == [True, True, False, False, True]


def test_billed_minutes_round_up(spark):
    df = spark.createDataFrame([(0,), (1,), (60,), (61,), (185,), (None,)], "s int")
    assert [r[0] for r in df.select(billed_minutes(F.col("s"))).collect()] == [0, 1, 1, 2, 4, None]


def test_calendar_columns_monday_week_and_sunday_first_weekday(spark):
    df = spark.createDataFrame([(dt.date(2026, 11, 30),), (dt.date(2026, 11, 29),)], "d date")
    cols = calendar_columns(F.col("d"))
    rows = df.select(*[c.alias(n) for n, c in cols.items()]).collect()
    assert rows[0]["revenue_week"] == dt.date(2026, 11, 30) and rows[0]["day_of_week"] == 2
    assert rows[1]["revenue_week"] == dt.date(2026, 11, 23) and rows[1]["day_name"] == "Sunday"
    assert rows[0]["revenue_quarter"] == dt.date(2026, 10, 1) and rows[0]["revenue_month"] == dt.date(2026, 11, 1)
