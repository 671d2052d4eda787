"""The deliverable alert feed: consensus alerts of the five metrics for one evaluation instant or for
every instant of a range (a backfill), published idempotently in a feed table.

The table is only ever appended to. A write adds its alerts under an id of its own, then one file that says
which instants it has evaluated; with that file the write is complete. Of several writes that cover an
instant, readers see the last one. So a rerun replaces its instants and never adds copies, an instant that
no longer has alerts shows none, and a write that stops half-way changes nothing.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse.operators.detectors import METRICS
from callpulse.plans.detectors import consensus_alert
from callpulse.sources.tables import read_if_exists

FEED_SCHEMA = T.StructType([
    T.StructField("alert_id", T.StringType()),
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("metric", T.StringType()),
    T.StructField("organization_code", T.StringType()),
    T.StructField("organization_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("main_severity", T.StringType()),
    T.StructField("alert_message", T.StringType()),
])
FEED_COLUMNS = [f.name for f in FEED_SCHEMA.fields]
FEED_TABLE_SCHEMA = T.StructType([*FEED_SCHEMA.fields, T.StructField("write_id", T.StringType()), T.StructField("eval_day", T.DateType())])
EVALUATIONS = T.StructType([
    T.StructField("evaluated_at", T.TimestampType()),
    T.StructField("turn", T.LongType()),
    T.StructField("write_id", T.StringType()),
])


def alert_id(evaluated_at, metric, code, country):
    """Stable id of (instant, metric, organization_code, country): the same on every rerun."""
    return F.sha2(F.concat_ws("|", F.date_format(evaluated_at, "yyyy-MM-dd HH:mm:ss.SSSSSS"), metric, code, country), 256)


def alert_feed_rows(daily: DataFrame, metrics=METRICS) -> DataFrame:
    """Union of the consensus alerts of every metric, for every instant present in ``daily``."""
    parts = []
    for metric in metrics:
        rows = consensus_alert(daily, metric).withColumn("metric", F.lit(metric))
        parts.append(rows.select(
            alert_id(F.col("evaluated_at"), F.col("metric"), F.col("organization_code"), F.col("country")).alias("alert_id"),
            "evaluated_at", "metric", "organization_code", "organization_name", "country", "main_severity",
            "alert_message"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def as_instants(spark: SparkSession, instants: DataFrame | list[dt.datetime]) -> DataFrame:
    """Evaluation instants as a table; a list is meant for a few."""
    if isinstance(instants, DataFrame):
        return instants.select("evaluated_at")
    stamps = [(i.strftime("%Y-%m-%d %H:%M:%S.%f"),) for i in instants]
    return spark.createDataFrame(stamps, "t string").select(F.col("t").cast("timestamp").alias("evaluated_at"))


def write_feed(spark: SparkSession, rows: DataFrame, instants: DataFrame | list[dt.datetime], path: str) -> None:
    """Publish ``rows`` as all alerts of ``instants`` in the feed table at ``path``."""
    done = read_if_exists(spark, f"{path}/evaluations", EVALUATIONS)
    turn = 1 + ((done.agg(F.max("turn")).first()[0] or 0) if done is not None else 0)
    write_id = uuid.uuid4().hex
    (rows.select(*FEED_COLUMNS).withColumns({"write_id": F.lit(write_id), "eval_day": F.to_date("evaluated_at")})
         .repartition("eval_day").write.mode("append").partitionBy("eval_day").parquet(f"{path}/alerts"))
    # a single file appears as a whole or not at all
    (as_instants(spark, instants).withColumns({"turn": F.lit(turn).cast("bigint"), "write_id": F.lit(write_id)})
         .coalesce(1).write.mode("append").parquet(f"{path}/evaluations"))


def read_feed(spark: SparkSession, path: str, instants: DataFrame | list[dt.datetime] | None = None) -> DataFrame:
    """The alerts in force: of each instant, or each of ``instants``, those of the last write that covers it."""
    feed = read_if_exists(spark, f"{path}/alerts", FEED_TABLE_SCHEMA)
    done = read_if_exists(spark, f"{path}/evaluations", EVALUATIONS)
    if feed is None or done is None:
        return spark.createDataFrame([], FEED_SCHEMA)
    if instants is not None:
        wanted = as_instants(spark, instants)
        first, last = wanted.agg(F.to_date(F.min("evaluated_at")), F.to_date(F.max("evaluated_at"))).first()
        feed = feed.filter(F.col("eval_day").between(F.lit(first), F.lit(last)))
        done = done.join(wanted, "evaluated_at", "left_semi")
    latest = done.groupBy("evaluated_at").agg(F.max_by("write_id", "turn").alias("write_id"))
    return feed.join(latest, ["evaluated_at", "write_id"]).select(*FEED_COLUMNS)
