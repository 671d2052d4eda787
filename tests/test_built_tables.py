"""Jobs run on the tables written by ``revenue_mart_build`` give the same answers as on the raw tables."""

import pytest

from callpulse import jobs
from compare import rows_of_spark

SAME_ON_BUILT_TABLES = [
    "mtd_revenue", "revenue_kpi_board", "revenue_by_org", "calls_by_classification", "monthly_product_summary",
    "weekly_revenue", "qoq_trend", "mart_health", "classification_distribution", "mart_freshness",
    "rate_card_lookup", "unpriced_traffic", "current_volume", "current_duration", "detector_terms",
    "quality_rate_vs_last_week", "alert_completion_rate_drop", "hourly_volume", "hourly_heatmap",
    "all_orgs_heatmap", "current_base", "hourly_base", "baseline_stats", "daily_volume_dual", "org_health_board",
]


@pytest.fixture(scope="module")
def built_dir(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("built"))
    jobs.revenue_mart_build(spark, sf001, out_dir=folder)
    return folder


def test_built_folder_is_recognized(spark, sf001, built_dir):
    assert jobs.built_table(spark, built_dir, "revenue_mart") is not None
    assert jobs.built_table(spark, sf001, "revenue_mart") is None
    assert jobs.snapshot_time(spark, built_dir) == jobs.snapshot_time(spark, sf001)


@pytest.mark.parametrize("name", SAME_ON_BUILT_TABLES)
def test_same_answer_on_built_tables(spark, sf001, built_dir, name):
    job = getattr(jobs, name)
    raw = job(spark, sf001)
    built = job(spark, built_dir)
    assert built.columns == raw.columns
    assert rows_of_spark(built) == rows_of_spark(raw)   # doubles to 6 decimals: sums may run in another order
