"""Incremental refresh of a stored revenue mart from newly ingested records.

Each run reads the records whose ``ingested_at`` is later than the high-water mark of their source at
the last committed run, prices them, and upserts their mart rows
by (communication_unique_id, product): a later record of a call replaces its earlier row, a repeated
record changes nothing. The run log is an append-only JSON table written by Spark next to the staging
folders in the state folder; a run is committed only after its rows are in the mart, and a run that
stopped half-way is finished from its staged content on the next start. A run also reprices stored rows
whose rates changed since the last run; the state folder keeps the rate cards used. After any sequence
of runs that has seen all input, the mart equals a full build on the same input.

The stored mart is partitioned by revenue_month and revenue_date, so a run rewrites only the days its
records touch while month predicates still prune.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from callpulse import schemas
from callpulse.operators.calls import metric_calls
from callpulse.operators.joins import bounded_broadcast
from callpulse.operators.mart import build_mart, repriced
from callpulse.operators.messages import messages_detail
from callpulse.operators.rate_card import RATE_KEY, changed_rates, rate_card
from callpulse.streaming.upsert import apply, read_if_exists, staged, upsert

MART_KEY = ["communication_unique_id", "product"]
MART_PARTITIONS = ["revenue_month", "revenue_date"]
STORED_MART = T.StructType(
    [f for f in schemas.REVENUE_MART.fields if f.name not in MART_PARTITIONS]
    + [T.StructField("ingested_at", T.TimestampType())]
    + [f for f in schemas.REVENUE_MART.fields if f.name in MART_PARTITIONS])
LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("calls_mark", T.StringType()),
    T.StructField("messages_mark", T.StringType()),
    T.StructField("phase", T.StringType()),
])
USED_CARDS = T.StructType([*schemas.PRICE_LIST.fields, T.StructField("turn", T.IntegerType())])
STAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"
Marks = tuple[str | None, str | None]


def _log(spark: SparkSession, state_path: str, run_id: str, marks: Marks, phase: str) -> None:
    spark.createDataFrame([(run_id, *marks, phase)], LOG_SCHEMA).coalesce(1).write.mode("append").json(
        f"{state_path}/runs")


def run_state(spark: SparkSession, state_path: str) -> tuple[Marks, list[tuple[str, Marks]]]:
    """The high-water marks of the committed runs and the runs started but neither committed nor given up.

    Calls and messages have a mark each: either source may lag behind the other and still be read in full.
    Both are computed by Spark over the log, so the driver receives two values and the few unfinished
    runs, however many runs the log holds."""
    log = read_if_exists(spark, f"{state_path}/runs", LOG_SCHEMA, "json")
    if log is None:
        return (None, None), []
    committed = log.filter(F.col("phase") == "committed")
    marks = committed.agg(F.max("calls_mark"), F.max("messages_mark")).first()
    pending = (log.filter(F.col("phase") == "started")
                  .join(log.filter(F.col("phase") != "started").select("run_id"), "run_id", "left_anti")
                  .select("run_id", "calls_mark", "messages_mark").distinct().orderBy("calls_mark", "messages_mark").collect())
    return tuple(marks), [(r["run_id"], (r["calls_mark"], r["messages_mark"])) for r in pending]


def read_mart(spark: SparkSession, mart_path: str) -> DataFrame:
    stored = read_if_exists(spark, mart_path, STORED_MART)
    if stored is None:
        return spark.createDataFrame([], schemas.REVENUE_MART)
    return stored.select(*schemas.names(schemas.REVENUE_MART))


def _mark(records: DataFrame, up_to: str | None) -> str | None:
    """The latest ``ingested_at`` of a source, up to a given time."""
    seen = records if up_to is None else records.filter(F.col("ingested_at") <= F.lit(up_to).cast("timestamp"))
    return seen.agg(F.date_format(F.max("ingested_at"), STAMP).alias("m")).first()["m"]


def _later(a: str | None, b: str | None) -> str | None:
    return max(a or "", b or "") or None


def _between(records: DataFrame, low: str | None, high: str | None) -> DataFrame:
    """Records ingested after ``low`` and up to ``high``; none if the source has nothing yet."""
    if high is None:
        return records.limit(0)
    recent = records.filter(F.col("ingested_at") <= F.lit(high).cast("timestamp"))
    return recent if low is None else recent.filter(F.col("ingested_at") > F.lit(low).cast("timestamp"))


def _last_card(spark: SparkSession, state_path: str) -> tuple[int, DataFrame | None]:
    """The newest rate card in the state folder and its number; (0, None) if there is none."""
    cards = read_if_exists(spark, f"{state_path}/rate_cards", USED_CARDS)
    turn = None if cards is None else cards.agg(F.max("turn")).first()[0]
    return (0, None) if turn is None else (turn, cards.filter(F.col("turn") == turn).drop("turn"))


def _mispriced(spark: SparkSession, mart_path: str, card: DataFrame, changed: DataFrame | None) -> DataFrame | None:
    """Stored rows with new prices, where the card gives other ones; None if there are none.

    ``changed`` limits the search to these rate keys; without it all rows are compared."""
    stored = read_if_exists(spark, mart_path, STORED_MART)
    if stored is None:
        return None
    if changed is not None:
        stored = stored.join(bounded_broadcast(changed), RATE_KEY, "left_semi")
    rows = repriced(stored, card)
    return None if rows.isEmpty() else rows


def refresh_mart(spark: SparkSession, call_records: DataFrame, wa_conversations: DataFrame,
                 price_list: DataFrame, mart_path: str, state_path: str, up_to=None,
                 details: Callable[[str, DataFrame | None, DataFrame | None], None] | None = None) -> DataFrame:
    """One refresh run; ``up_to`` caps the records this run may see (default: all ingested so far).

    ``details(staging, calls, messages)`` keeps other tables current from the run's new records, before the mart
    takes them. For a run that had stopped it is called first without records, to finish what it has staged.
    Returns the mart after the run.
    """
    low, pending = run_state(spark, state_path)
    card = rate_card(price_list)
    resumed = False
    for run_id, marks in pending:
        # a run that stopped: if its merge was fully staged, finish replacing partitions and commit it;
        # otherwise nothing of it reached the mart and the next run covers its records again
        if details is not None:
            details(f"{state_path}/staging/{run_id}", None, None)
        ready = staged(spark, f"{state_path}/staging/{run_id}", STORED_MART, MART_PARTITIONS)
        if ready is not None:
            apply(*ready, mart_path, MART_PARTITIONS)
            _log(spark, state_path, run_id, marks, "committed")
            low = tuple(map(_later, low, marks))
            resumed = True
        else:  # its staged details are in place now and must not replace what later runs write
            _log(spark, state_path, run_id, marks, "given up")
    cap = up_to.strftime("%Y-%m-%d %H:%M:%S.%f") if isinstance(up_to, dt.datetime) else up_to
    high = tuple(_later(mark, _mark(records, cap)) for mark, records in zip(low, (call_records, wa_conversations)))
    turn, last = _last_card(spark, state_path)
    # the rows of a run finished just now may carry prices of a card that was never saved: compare them all
    changed = None if last is None or resumed else changed_rates(last, card)
    new_prices = changed is None or not changed.isEmpty()
    stale = _mispriced(spark, mart_path, card, changed) if new_prices else None
    if high == low and stale is None:
        return read_mart(spark, mart_path)
    calls, messages = _between(call_records, low[0], high[0]), _between(wa_conversations, low[1], high[1])
    rows = build_mart(metric_calls(calls), messages_detail(messages), card, keep_ingested_at=True)
    if stale is not None:
        rows = rows.unionByName(stale)
    run_id = f"{max(filter(None, high)).replace(' ', 'T').replace(':', '')}-{uuid.uuid4().hex[:8]}"
    staging = f"{state_path}/staging/{run_id}"
    _log(spark, state_path, run_id, high, "started")
    if details is not None:
        details(staging, calls, messages)
    upsert(spark, rows, mart_path, MART_KEY, "ingested_at", MART_PARTITIONS, STORED_MART, staging)
    if new_prices:
        card.withColumn("turn", F.lit(turn + 1)).write.mode("append").parquet(f"{state_path}/rate_cards")
    _log(spark, state_path, run_id, high, "committed")
    return read_mart(spark, mart_path)
