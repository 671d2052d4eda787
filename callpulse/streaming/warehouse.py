"""Call detail, message detail, rate card and revenue mart kept current together by repeated runs.

All four follow the run log of the mart refresh: a run reads the records that each source has delivered since the
last committed run, merges them into both detail tables, publishes the rate card and updates the mart, and is then
committed. A run that stops is finished or repeated by the next one. Merging the same records twice changes nothing,
so no row is lost or doubled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse import schemas
from callpulse.operators.calls import calls_detail
from callpulse.operators.messages import messages_detail
from callpulse.operators.rate_card import split_rate_card
from callpulse.sources.tables import mark_complete
from callpulse.streaming.refresh import refresh_mart
from callpulse.streaming.upsert import apply, staged, upsert

DAY = ["created_date"]


def _stored(schema: T.StructType) -> T.StructType:
    """A detail table's schema with its partition column last, as it is stored."""
    return T.StructType([*[f for f in schema.fields if f.name not in DAY], *[schema[c] for c in DAY]])


# table -> (schema, key, its rows from raw records)
DETAILS = {"calls_detail": (_stored(schemas.CALLS_DETAIL), ["conversation_id"], calls_detail),
           "messages_detail": (_stored(schemas.MESSAGES_DETAIL), ["communication_id"], messages_detail)}


def refresh_warehouse(spark: SparkSession, call_records: DataFrame, wa_conversations: DataFrame, price_list: DataFrame,
                      base: str, up_to=None) -> None:
    """One run over the tables below ``base``; ``up_to`` caps the records that it may see."""
    def details(staging: str, calls: DataFrame | None, messages: DataFrame | None) -> None:
        for (name, (schema, key, build)), records in zip(DETAILS.items(), (calls, messages)):
            if records is not None:
                upsert(spark, build(records), f"{base}/{name}", key, "ingested_at", DAY, schema, f"{staging}/{name}")
            elif (ready := staged(spark, f"{staging}/{name}", schema, DAY)) is not None:
                apply(*ready, f"{base}/{name}", DAY)

    published, quarantined = split_rate_card(price_list)
    quarantined.write.mode("overwrite").parquet(f"{base}/rate_card_quarantine")
    published.write.mode("overwrite").parquet(f"{base}/rate_card")
    refresh_mart(spark, call_records, wa_conversations, price_list, f"{base}/revenue_mart", f"{base}/refresh_state", up_to, details)
    for name in (*DETAILS, "revenue_mart"):
        mark_complete(spark, f"{base}/{name}")


def table_days(calls: DataFrame, messages: DataFrame, mart: DataFrame) -> DataFrame:
    """Rows, units, revenue and newest communication of each table and day; only the mart has revenue."""
    def days(name: str, table: DataFrame, date: str, units: str, revenue, stamp: str) -> DataFrame:
        return table.groupBy(F.lit(name).alias("table_name"), F.col(date).alias("created_date")).agg(
            F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(units), F.lit(0)).cast("double").alias("units"),
            revenue.cast("double").alias("revenue"), F.max(stamp).alias("latest_created_at"))

    none = F.max(F.lit(None))
    parts = [days("calls_detail", calls, "created_date", "call_duration_minutes", none, "created_at"),
             days("messages_detail", messages, "created_date", "billing_messages", none, "created_at"),
             days("revenue_mart", mart, "revenue_date", "units", F.sum("revenue"), "revenue_timestamp")]
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "created_date")
