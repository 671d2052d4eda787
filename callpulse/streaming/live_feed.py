"""Consensus alerts published while call records arrive.

Records come in the order of their arrival. An evaluation instant is due once a later record has arrived: from
then on, everything that was known at the instant is there. Due instants are judged by the record versions known
at each of them, so a call counts with its preliminary record until the final one comes, and what arrives later
never changes a published row.

A batch first stores its narrow records under its own id, replacing what an earlier attempt of the same batch
has left, then publishes all due instants that the feed table does not have yet. Both steps can be repeated, so a
restart neither loses nor repeats an alert.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse import schemas
from callpulse.functions.filters import Filters, apply_filters
from callpulse.operators.calls import RECORD_COLUMNS, classified_records, with_time_keys, with_version_times
from callpulse.operators.daily import HISTORY_DAYS, daily_to_minute_grid, evaluation_grid
from callpulse.plans.alerts import EVALUATIONS, alert_feed_rows, write_feed
from callpulse.session import materialize
from callpulse.sources.tables import read_if_exists

RECORDS = T.StructType([*[schemas.CALL_RECORDS[c] for c in RECORD_COLUMNS], T.StructField("call_classification", T.StringType()),
                        T.StructField("batch", T.LongType())])


def publish_due(spark: SparkSession, records_path: str, feed_path: str, start: dt.datetime, end: dt.datetime,
                step_minutes: int, filters: Filters | None) -> None:
    """Evaluate the instants that are due and not yet in the feed table."""
    records = spark.read.schema(RECORDS).parquet(records_path)
    grid = evaluation_grid(spark, start, end, step_minutes)
    done = read_if_exists(spark, f"{feed_path}/evaluations", EVALUATIONS)
    if done is not None:
        grid = grid.join(done, "evaluated_at", "left_anti")
    newest = records.agg(F.max("ingested_at").alias("newest"))
    due = materialize(spark, grid.join(F.broadcast(newest), F.col("evaluated_at") < F.col("newest")).drop("newest"))
    if due.isEmpty():
        return
    first, last = due.agg(F.min("eval_date"), F.max("eval_date")).first()
    # a record outside these days can still be the later version of a call inside them
    days = F.to_date("created_at").between(F.lit(first - dt.timedelta(days=HISTORY_DAYS)), F.lit(last))
    versions = apply_filters(with_time_keys(with_version_times(records)).filter(days), filters, columns=("organization_name", "country"))
    daily = materialize(spark, daily_to_minute_grid(versions, due))
    write_feed(spark, alert_feed_rows(daily), due, feed_path)


def start_live_feed(spark: SparkSession, calls_path: str, records_path: str, feed_path: str, checkpoint_path: str,
                    start: dt.datetime, end: dt.datetime, step_minutes: int = 5, filters: Filters | None = None,
                    trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Start the stream over the files of ``calls_path``, oldest first; the caller owns the returned query."""
    reader = spark.readStream.schema(schemas.CALL_RECORDS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def take(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(records_path))
        publish_due(session, records_path, feed_path, start, end, step_minutes, filters)

    return (classified_records(reader.parquet(calls_path)).writeStream.foreachBatch(take)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**(trigger or {"processingTime": f"{step_minutes} minutes"}))
            .start())
