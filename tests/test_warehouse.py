"""The four tables of the warehouse after refresh runs in steps, a stop, late messages and moved calls."""

import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.streaming import upsert as merging
from compare import rows_of_spark

TABLES = ("calls_detail", "messages_detail", "rate_card", "revenue_mart")


@pytest.fixture(scope="module")
def landed(spark, sf001, tmp_path_factory) -> str:
    """The last weeks of the given tables, with some calls whose later record has another date and status."""
    folder = tmp_path_factory.mktemp("landed")
    calls = jobs.call_records(spark, sf001).filter("created_at >= '2026-09-25'")
    moved = calls.filter("abs(hash(conversation_id)) % 40 = 0").withColumns({
        "created_at": F.col("created_at") - F.expr("INTERVAL 3 DAYS"), "provider_call_status": F.lit("failed"),
        "ingested_at": F.greatest(F.col("ingested_at"), F.lit("2026-11-10").cast("timestamp")) + F.expr("INTERVAL 9 DAYS")})
    calls.unionByName(moved).write.parquet(f"{folder}/call_records.parquet")
    jobs.wa_conversations(spark, sf001).filter("created_at >= '2026-09-25'").write.parquet(f"{folder}/wa_conversations.parquet")
    jobs.price_list(spark, sf001).write.parquet(f"{folder}/price_list.parquet")
    return str(folder)


def test_runs_in_steps_equal_full_builds(spark, landed, tmp_path, monkeypatch):
    out = str(tmp_path)
    # the first run sees no message that arrived after October 10, the next ones do
    early = tmp_path / "early"
    for name in ("call_records", "wa_conversations", "price_list"):
        table = spark.read.parquet(f"{landed}/{name}.parquet")
        (table.filter("ingested_at < '2026-10-10'") if name == "wa_conversations" else table).write.parquet(f"{early}/{name}.parquet")
    jobs.warehouse_refresh(spark, str(early), out, up_to="2026-11-12 00:00:00.000000")

    real, calls = merging.apply, []

    def stops(*args, **kwargs):
        calls.append(args)
        if len(calls) == 2:  # call detail is merged, message detail only staged, the mart untouched
            raise RuntimeError("stopped")
        return real(*args, **kwargs)
    monkeypatch.setattr(merging, "apply", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        jobs.warehouse_refresh(spark, landed, out, up_to="2026-11-20 00:00:00.000000")
    monkeypatch.undo()

    jobs.warehouse_refresh(spark, landed, out, up_to="2026-11-21 00:00:00.000000")
    summary = rows_of_spark(jobs.warehouse_refresh(spark, landed, out))
    assert rows_of_spark(jobs.warehouse_refresh(spark, landed, out)) == summary

    full = f"{out}/full"
    jobs.revenue_mart_build(spark, landed, full)
    for name in TABLES:
        schema = jobs.BUILT_SCHEMAS[name]
        got, want = (rows_of_spark(jobs.read_table(spark, f"{base}/{name}", schema)) for base in (f"{out}/warehouse", full))
        assert got == want and got, name
    assert sum(r[2] for r in summary) == sum(jobs.read_table(spark, f"{full}/{name}", jobs.BUILT_SCHEMAS[name]).count() for name in TABLES if name != "rate_card")

    for report in ("revenue_by_org", "monthly_revenue", "current_volume", "hourly_base"):
        on_tables, on_raw = getattr(jobs, report)(spark, f"{out}/warehouse"), getattr(jobs, report)(spark, landed)
        assert rows_of_spark(on_tables) == rows_of_spark(on_raw), report


def test_a_merge_opens_only_the_partitions_it_touches(spark, tmp_path):
    from pyspark.sql import types as T
    schema = T.StructType.fromDDL("id string, at timestamp, text string, day date")
    rows = spark.range(300).select(F.col("id").cast("string"), F.lit("2026-01-01").cast("timestamp").alias("at"), F.lit("old").alias("text"),
                                   F.date_add(F.lit("2026-01-01").cast("date"), (F.col("id") % 30).cast("int")).alias("day"))
    args = (str(tmp_path / "table"), ["id"], "at", ["day"], schema)
    merging.upsert(spark, rows, *args, str(tmp_path / "one"))
    new = rows.filter("id IN ('3', '5')").withColumns({"text": F.lit("new"), "at": F.col("at") + F.expr("INTERVAL 1 DAY"), "day": F.lit("2026-01-20").cast("date")})
    content, touched = merging.merged_content(spark, new, *args)
    assert sorted(str(r["day"]) for r in touched.collect()) == ["2026-01-04", "2026-01-06", "2026-01-20"]
    plan = content._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "PartitionFilters" in line)
    assert "day" in scan.split("PartitionFilters")[1].split("PushedFilters")[0] and " IN " in scan.split("PartitionFilters")[1]
    merging.upsert(spark, new, *args, str(tmp_path / "two"))
    stored = spark.read.schema(schema).parquet(str(tmp_path / "table"))
    assert stored.count() == 300 and stored.filter("text = 'new' AND day = '2026-01-20'").count() == 2
