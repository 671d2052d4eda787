"""Structured Streaming jobs: the revenue mart and the hourly call counts, kept current from the
streams of raw records.

Both are stateless per record (classification and pricing need one record and the static rate card)
and hand each micro-batch to a keyed upsert (``foreachBatch``): a later record of a call replaces its
earlier row, identical copies change nothing, and records count however late they arrive, without any
state growing in the stream. The stream checkpoint records the source progress; each batch is merged
through a staging folder named after its batch id, so a batch replayed after a restart re-applies
the same content and neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse import schemas
from callpulse.functions.calls import COMPLETED_FAMILY, count_if
from callpulse.operators.calls import classified_records, with_time_keys
from callpulse.operators.mart import price_calls, price_messages, with_calendar
from callpulse.operators.messages import parsed_records
from callpulse.streaming.refresh import MART_KEY, MART_PARTITIONS, STORED_MART, read_mart
from callpulse.streaming.upsert import apply, read_if_exists, upsert

CALL_KEY = ["conversation_id"]
CURRENT_CALLS = T.StructType([
    T.StructField("conversation_id", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("created_hour", T.TimestampType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("call_classification", T.StringType()),
    T.StructField("created_date", T.DateType()),
])
HOURLY_COUNTS = T.StructType([
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("created_hour", T.TimestampType()),
    T.StructField("total_calls", T.LongType()),
    T.StructField("completed_calls", T.LongType()),
    T.StructField("good_calls", T.LongType()),
    T.StructField("short_calls", T.LongType()),
    T.StructField("failed_calls", T.LongType()),
    T.StructField("voicemail_calls", T.LongType()),
    T.StructField("created_date", T.DateType()),
])


def mart_rows(calls: DataFrame, messages: DataFrame, card: DataFrame) -> DataFrame:
    """Mart rows of raw records (one per record, with its ingested_at), calls and messages together."""
    priced = price_calls(classified_records(calls), card).unionByName(price_messages(parsed_records(messages), card))
    return with_calendar(priced)


def start_revenue_mart_stream(spark: SparkSession, calls_path: str, messages_path: str, card: DataFrame,
                              mart_path: str, checkpoint_path: str, trigger: dict | None = None,
                              max_files_per_trigger: int | None = None):
    """Start the stream; the caller owns the returned StreamingQuery (await or stop it)."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    calls = reader.schema(schemas.CALL_RECORDS).parquet(calls_path)
    messages = reader.schema(schemas.WA_CONVERSATIONS).parquet(messages_path)
    rows = mart_rows(calls, messages, card)

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert(batch.sparkSession, batch, mart_path, MART_KEY, "ingested_at", MART_PARTITIONS, STORED_MART,
               f"{checkpoint_path}/staging/batch={batch_id}")

    return (rows.writeStream.foreachBatch(merge)
                .option("checkpointLocation", f"{checkpoint_path}/source")
                .trigger(**(trigger or {"processingTime": "5 minutes"}))
                .start())


def start_hourly_metrics_stream(spark: SparkSession, calls_path: str, calls_table: str, counts_path: str,
                                checkpoint_path: str, trigger: dict | None = None,
                                max_files_per_trigger: int | None = None):
    """Keep a table of current calls (latest record per call) and recount the days a batch touches."""
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    records = with_time_keys(classified_records(reader.schema(schemas.CALL_RECORDS).parquet(calls_path)))

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        touched = upsert(session, batch, calls_table, CALL_KEY, "ingested_at", ["created_date"], CURRENT_CALLS,
                         f"{checkpoint_path}/staging/batch={batch_id}")
        if not touched:
            return
        days = [r["created_date"] for r in touched]
        current = session.read.schema(CURRENT_CALLS).parquet(calls_table).filter(F.col("created_date").isin(days))
        apply(hourly_counts(current), session.createDataFrame([(d,) for d in days], "created_date date"),
              counts_path, ["created_date"])

    return (records.writeStream.foreachBatch(merge)
                   .option("checkpointLocation", f"{checkpoint_path}/source")
                   .trigger(**(trigger or {"processingTime": "5 minutes"}))
                   .start())


def hourly_counts(current_calls: DataFrame) -> DataFrame:
    cls = F.col("call_classification")
    return (current_calls.groupBy("organization_code", "organization_name", "country", "created_hour", "created_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("total_calls"),
                 count_if(cls.isin(*COMPLETED_FAMILY)).alias("completed_calls"),
                 count_if(cls == "good_calls").alias("good_calls"),
                 count_if(cls == "short_calls").alias("short_calls"),
                 count_if(cls == "failed").alias("failed_calls"),
                 count_if(cls == "voicemail").alias("voicemail_calls"))
            .select(*[f.name for f in HOURLY_COUNTS.fields]))


def read_hourly_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    counts = read_if_exists(spark, counts_path, HOURLY_COUNTS)
    if counts is None:
        counts = spark.createDataFrame([], HOURLY_COUNTS)
    return (counts.drop("created_date")
                  .orderBy("created_hour", "organization_name", "country"))


__all__ = ["start_revenue_mart_stream", "start_hourly_metrics_stream", "read_mart", "read_hourly_counts",
           "mart_rows", "hourly_counts"]
