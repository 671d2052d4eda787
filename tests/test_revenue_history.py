"""Revenue over the whole history: hand-written rows, and states of the mart built one by one."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callpulse import jobs
from callpulse.functions.calendar import calendar_columns


def _mart(spark, rows):
    """Made-up mart rows (organization, country, product, date, revenue)."""
    mart = spark.createDataFrame(rows, "organization_name string, country string, product string, d string, r double")
    mart = mart.select("organization_name", "country", "product", F.col("d").cast("date").alias("revenue_date"), F.col("r").cast("decimal(18,4)").alias("revenue"))
    return mart.withColumns(calendar_columns(F.col("revenue_date"))).withColumn("organization_code", F.col("organization_name"))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_restatement_equals_marts_built_at_each_moment(spark, request, tmp_path, folder):
    data = request.getfixturevalue(folder)
    found = {(r["revenue_date"], r["product"]): r for r in jobs.revenue_restatement(spark, data).collect()}
    final = jobs.mart(spark, data).groupBy("revenue_date", "product").agg(F.sum("revenue").cast("double").alias("r"), F.count("*").alias("n")).collect()
    assert {(r["revenue_date"], r["product"]): (round(r["r"], 4), r["n"]) for r in final} == {
        k: (round(r["revenue_final"], 4), r["communications_final"]) for k, r in found.items() if r["communications_final"]}
    days = sorted({d for d, _ in found})[-20::9]
    for day in days:
        for column, later in (("revenue_at_close", 1), ("revenue_after_1d", 2), ("revenue_after_3d", 4)):
            moment, state = F.lit(str(day + dt.timedelta(days=later))).cast("timestamp"), tmp_path / f"{day}-{later}"
            for name in ("call_records", "wa_conversations"):
                jobs.RAW_READERS[name](spark, data).filter(F.col("ingested_at") < moment).write.parquet(f"{state}/{name}.parquet")
            jobs.price_list(spark, data).write.parquet(f"{state}/price_list.parquet")
            then = jobs.mart(spark, str(state)).filter(F.col("revenue_date") == F.lit(day)).groupBy("product").agg(F.sum("revenue").cast("double")).collect()
            want = defaultdict(float, {r[0]: round(r[1], 4) for r in then})
            assert all(round(r[column], 4) == want[product] for (d, product), r in found.items() if d == day)
