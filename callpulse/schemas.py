"""Declared schemas of the raw inputs and of the tables the library builds. Nothing is inferred."""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 4)

CALL_RECORDS = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("communication_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("provider_call_status", T.StringType()),
    T.StructField("call_duration_seconds", T.IntegerType()),
    T.StructField("transcription", T.StringType()),
    T.StructField("transcription_length", T.IntegerType()),
])

WA_CONVERSATIONS = T.StructType([
    T.StructField("communication_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("direction", T.StringType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("messages_raw", T.StringType()),
])

PRICE_LIST = T.StructType([
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("unit_cost", MONEY),
    T.StructField("conversation_cost", MONEY),
    T.StructField("currency", T.StringType()),
    T.StructField("pricing_unit", T.StringType()),
    T.StructField("bill_good_calls", T.BooleanType()),
    T.StructField("bill_short_calls", T.BooleanType()),
    T.StructField("bill_completed", T.BooleanType()),
])

CALLS_DETAIL = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("communication_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("created_hour", T.TimestampType()),
    T.StructField("hour_of_day", T.IntegerType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("provider_call_status", T.StringType()),
    T.StructField("call_duration_seconds", T.IntegerType()),
    T.StructField("call_duration_minutes", T.LongType()),
    T.StructField("transcription", T.StringType()),
    T.StructField("transcription_length", T.IntegerType()),
    T.StructField("has_voicemail_keywords", T.BooleanType()),
    T.StructField("call_classification", T.StringType()),
])

MESSAGES_DETAIL = T.StructType([
    T.StructField("communication_id", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("created_date", T.DateType()),
    T.StructField("direction", T.StringType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("messages_raw", T.StringType()),
    T.StructField("billing_messages", T.IntegerType()),
])

REVENUE_MART = T.StructType([
    T.StructField("communication_unique_id", T.StringType()),
    T.StructField("communication_id", T.StringType()),
    T.StructField("revenue_timestamp", T.TimestampType()),
    T.StructField("revenue_date", T.DateType()),
    T.StructField("revenue_hour", T.IntegerType()),
    T.StructField("revenue_month", T.DateType()),
    T.StructField("revenue_week", T.DateType()),
    T.StructField("revenue_quarter", T.DateType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("call_classification", T.StringType()),
    T.StructField("items", T.IntegerType()),
    T.StructField("units", MONEY),
    T.StructField("is_billable", T.BooleanType()),
    T.StructField("revenue", MONEY),
    T.StructField("unit_price", MONEY),
    T.StructField("pricing_unit", T.StringType()),
    T.StructField("currency", T.StringType()),
    T.StructField("call_status", T.StringType()),
    T.StructField("duration", T.IntegerType()),
    T.StructField("revenue_year", T.IntegerType()),
    T.StructField("month_number", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
    T.StructField("day_name", T.StringType()),
    T.StructField("day_of_week", T.IntegerType()),
])


def names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
