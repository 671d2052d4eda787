"""Message detail: one row per WhatsApp communication with its billable message count."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse import schemas
from callpulse.functions.messages import billing_messages
from callpulse.operators.calls import latest_per_key


def parsed_records(wa_conversations: DataFrame) -> DataFrame:
    """Every raw record with created_date and billing_messages, not de-duplicated."""
    out = (wa_conversations.withColumn("created_date", F.to_date("created_at"))
                           .withColumn("billing_messages", billing_messages(F.col("messages_raw"))))
    return out.select(*schemas.names(schemas.MESSAGES_DETAIL))


def messages_detail(wa_conversations: DataFrame) -> DataFrame:
    """Repeated deliveries of a communication are identical, so one is kept (the latest, to be safe)."""
    return latest_per_key(parsed_records(wa_conversations), "communication_id")


# Reference SQL (DuckDB) of the message detail, as a CTE fragment over the raw view ``wa_conversations``.
MESSAGES_SQL = r"""
message_versions AS (
    SELECT communication_id, channel, created_at AT TIME ZONE 'UTC' AS created_at,
           ingested_at AT TIME ZONE 'UTC' AS ingested_at, direction, organization_code, organization_name,
           country, messages_raw,
           ltrim(regexp_extract(messages_raw, '^\s*([0-9]+)\s*$', 1), '0') AS significant_digits,
           row_number() OVER (PARTITION BY communication_id ORDER BY ingested_at DESC) AS version_rank
    FROM wa_conversations
),
messages AS (
    SELECT communication_id, channel, created_at, ingested_at, CAST(created_at AS DATE) AS created_date,
           direction, organization_code, organization_name, country, messages_raw,
           CAST(CASE WHEN length(significant_digits) BETWEEN 1 AND 10
                      AND CAST(significant_digits AS BIGINT) BETWEEN 1 AND 2147483647
                     THEN CAST(significant_digits AS BIGINT) ELSE 1 END AS INTEGER) AS billing_messages
    FROM message_versions WHERE version_rank = 1
)"""

MESSAGES_DETAIL_SQL = "WITH" + MESSAGES_SQL + """
SELECT communication_id, channel, created_at, ingested_at, created_date, direction, organization_code,
       organization_name, country, messages_raw, billing_messages
FROM messages"""
