"""Call detail: one current row per call, classified, with time keys and billed minutes.

A call may be delivered several times (a preliminary record, then the final one; or identical copies).
The current row is the record with the latest ``ingested_at``. Classification is a function of a single
record, so it is computed on every record *before* the de-duplication shuffle: the metric path then
shuffles a few narrow columns instead of transcripts of up to 20,000 characters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse import schemas
from callpulse.functions.calls import billed_minutes, call_classification, has_voicemail_keywords


def latest_per_key(df: DataFrame, key: str, order_col: str = "ingested_at") -> DataFrame:
    """Keep the row with the greatest ``order_col`` per ``key``.

    One hash shuffle on ``key`` (a high-cardinality id, so no hot partition) and a sort inside each
    partition; rows tied on (key, order_col) are copies of one delivery, so either may be kept.
    """
    w = Window.partitionBy(key).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def with_time_keys(df: DataFrame, ts: str = "created_at") -> DataFrame:
    return df.withColumns({"created_date": F.to_date(F.col(ts)),
                           "created_hour": F.date_trunc("hour", F.col(ts)),
                           "hour_of_day": F.hour(F.col(ts))})


def classify(df: DataFrame) -> DataFrame:
    """Add has_voicemail_keywords and call_classification to raw call records."""
    vm = has_voicemail_keywords(F.col("transcription"))
    return (df.withColumn("has_voicemail_keywords", vm)
              .withColumn("call_classification",
                          call_classification(F.col("provider_call_status"), F.col("transcription"),
                                              F.col("transcription_length"), F.col("has_voicemail_keywords"))))


def calls_detail(call_records: DataFrame) -> DataFrame:
    """The full call detail table (every raw column carried over, plus derived keys)."""
    latest = latest_per_key(classify(call_records), "conversation_id")
    out = (with_time_keys(latest)
           .withColumn("call_duration_minutes", billed_minutes(F.col("call_duration_seconds"))))
    return out.select(*schemas.names(schemas.CALLS_DETAIL))


METRIC_CALL_COLUMNS = ["conversation_id", "communication_id", "ingested_at", "created_at", "created_date",
                       "created_hour", "hour_of_day", "organization_code", "organization_name", "country",
                       "provider_call_status", "call_classification", "call_duration_seconds"]


RECORD_COLUMNS = ["conversation_id", "communication_id", "ingested_at", "created_at", "organization_code",
                  "organization_name", "country", "provider_call_status", "call_duration_seconds"]


def classified_records(call_records: DataFrame) -> DataFrame:
    """Every raw record with its classification and narrow columns (no transcript), not de-duplicated.

    The voicemail test runs only for completed calls with a long transcript (short-circuit AND), so
    most transcripts are never scanned by the matcher.
    """
    vm = has_voicemail_keywords(F.col("transcription"))
    return call_records.select(
        *RECORD_COLUMNS,
        call_classification(F.col("provider_call_status"), F.col("transcription"),
                            F.col("transcription_length"), vm).alias("call_classification"))


def with_version_times(records: DataFrame, key: str = "conversation_id") -> DataFrame:
    """Every record with the time for which it was the latest one known of its key: ``known_from``
    (inclusive) its arrival, ``known_until`` (exclusive) the arrival of the next one, or null.

    Copies of one delivery arrive at the same time, so all but one are known for no time at all."""
    by_arrival = Window.partitionBy(key).orderBy("ingested_at")
    return records.withColumns({"known_from": F.col("ingested_at"), "known_until": F.lead("ingested_at").over(by_arrival)})


def metric_calls(call_records: DataFrame) -> DataFrame:
    """Narrow call detail for the detectors, charts and revenue: no transcript crosses the shuffle."""
    latest = latest_per_key(classified_records(call_records), "conversation_id")
    return with_time_keys(latest).select(*METRIC_CALL_COLUMNS)


def from_detail(detail: DataFrame) -> DataFrame:
    """The narrow metric view of an already materialized call detail table."""
    return detail.select(*METRIC_CALL_COLUMNS)


# Reference SQL (DuckDB) of the call detail, as CTE fragments over the raw view ``call_records``;
# used by the tests to check the Spark plans. Timestamps are taken as UTC wall-clock times.
CALLS_SQL = """
call_versions AS (
    SELECT conversation_id, communication_id, channel,
           created_at AT TIME ZONE 'UTC' AS created_at, ingested_at AT TIME ZONE 'UTC' AS ingested_at,
           organization_code, organization_name, country, provider_call_status, call_duration_seconds,
           transcription, transcription_length,
           coalesce(contains(lower(transcription), 'presiona la tecla numeral')
                    OR contains(lower(transcription), 'grabe su mensaje después del tono')
                    OR contains(lower(transcription), 'buzón de voz')
                    OR contains(lower(transcription), 'contestador')
                    OR contains(lower(transcription), 'por favor deja tu mensaje'), false) AS has_voicemail_keywords,
           row_number() OVER (PARTITION BY conversation_id ORDER BY ingested_at DESC) AS version_rank
    FROM call_records
),
calls AS (
    SELECT conversation_id, communication_id, channel, created_at, ingested_at,
           CAST(created_at AS DATE) AS created_date, date_trunc('hour', created_at) AS created_hour,
           CAST(hour(created_at) AS INTEGER) AS hour_of_day,
           organization_code, organization_name, country, provider_call_status, call_duration_seconds,
           CAST(ceil(call_duration_seconds / 60.0) AS BIGINT) AS call_duration_minutes,
           transcription, transcription_length, has_voicemail_keywords,
           CASE WHEN provider_call_status = 'completed' AND transcription IS NOT NULL
                     AND transcription_length >= 1000 AND NOT has_voicemail_keywords THEN 'good_calls'
                WHEN provider_call_status = 'completed' AND transcription IS NOT NULL
                     AND transcription_length < 1000 THEN 'short_calls'
                WHEN provider_call_status = 'completed' THEN 'completed'
                WHEN provider_call_status = 'voice_mail' THEN 'voicemail'
                ELSE coalesce(provider_call_status, 'unknown') END AS call_classification
    FROM call_versions WHERE version_rank = 1
)"""

CALLS_DETAIL_SQL = "WITH" + CALLS_SQL + """
SELECT conversation_id, communication_id, channel, created_at, ingested_at, created_date, created_hour, hour_of_day,
       organization_code, organization_name, country, provider_call_status, call_duration_seconds,
       call_duration_minutes, transcription, transcription_length, has_voicemail_keywords, call_classification
FROM calls"""
