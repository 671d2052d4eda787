"""Reference SQL of the queries, for DuckDB over the raw tables registered as views under their names
(call_records, wa_conversations, price_list). Each statement states what the job of the same name in
``callpulse.jobs`` returns with its default parameters; the statements live beside the code they check."""

from __future__ import annotations

from callpulse.operators.calls import CALLS_DETAIL_SQL
from callpulse.operators.daily import DAILY_TO_MINUTE_METRICS_SQL
from callpulse.operators.messages import MESSAGES_DETAIL_SQL
from callpulse.operators.rate_card import RATE_CARD_LOAD_SQL, RATE_CARD_LOOKUP_SQL
from callpulse.plans import boards, charts, detectors, hourly, legacy, revenue


def oracle_queries() -> dict[str, str]:
    return {
        "calls_detail_build": CALLS_DETAIL_SQL,
        "messages_detail_build": MESSAGES_DETAIL_SQL,
        "rate_card_load": RATE_CARD_LOAD_SQL,
        "rate_card_lookup": RATE_CARD_LOOKUP_SQL,
        "revenue_mart_build": revenue.REVENUE_MART_SQL,
        "revenue_mart_refresh": revenue.REVENUE_MART_SQL,
        "stream_revenue_mart": revenue.REVENUE_MART_SQL,
        "mtd_revenue": revenue.MTD_REVENUE_SQL,
        "mtd_communications": revenue.MTD_COMMUNICATIONS_SQL,
        "billable_rate": revenue.BILLABLE_RATE_SQL,
        "yoy_rate": revenue.YOY_RATE_SQL,
        "mom_rate": revenue.MOM_RATE_SQL,
        "qoq_rate": revenue.QOQ_RATE_SQL,
        "revenue_kpi_board": revenue.REVENUE_KPI_BOARD_SQL,
        "mom_trend": revenue.MOM_TREND_SQL,
        "qoq_trend": revenue.QOQ_TREND_SQL,
        "revenue_by_org": revenue.REVENUE_BY_ORG_SQL,
        "calls_by_classification": revenue.CALLS_BY_CLASSIFICATION_SQL,
        "revenue_by_product": revenue.REVENUE_BY_PRODUCT_SQL,
        "monthly_product_summary": revenue.MONTHLY_PRODUCT_SUMMARY_SQL,
        "total_revenue": revenue.TOTAL_REVENUE_SQL,
        "daily_revenue": revenue.DAILY_REVENUE_SQL,
        "monthly_revenue": revenue.MONTHLY_REVENUE_SQL,
        "quarterly_revenue": revenue.QUARTERLY_REVENUE_SQL,
        "weekly_revenue": revenue.WEEKLY_REVENUE_SQL,
        "mart_health": revenue.MART_HEALTH_SQL,
        "classification_distribution": revenue.CLASSIFICATION_DISTRIBUTION_SQL,
        "mart_freshness": revenue.MART_FRESHNESS_SQL,
        "unpriced_traffic": revenue.UNPRICED_TRAFFIC_SQL,
        "hourly_heatmap": charts.HOURLY_HEATMAP_SQL,
        "completed_heatmap": charts.COMPLETED_HEATMAP_SQL,
        "all_orgs_heatmap": charts.ALL_ORGS_HEATMAP_SQL,
        "current_base": charts.CURRENT_BASE_SQL,
        "hourly_base": charts.HOURLY_BASE_SQL,
        "stream_hourly_metrics": charts.STREAM_HOURLY_METRICS_SQL,
        "daily_to_minute_metrics": DAILY_TO_MINUTE_METRICS_SQL,
        "detector_terms": detectors.DETECTOR_TERMS_SQL,
        "current_volume": detectors.CURRENT_VOLUME_SQL,
        "current_completion": detectors.CURRENT_COMPLETION_SQL,
        "current_quality": detectors.CURRENT_QUALITY_SQL,
        "current_short_call": detectors.CURRENT_SHORT_CALL_SQL,
        "current_duration": detectors.CURRENT_DURATION_SQL,
        "hourly_volume": hourly.HOURLY_VOLUME_SQL,
        "hourly_completion": hourly.HOURLY_COMPLETION_SQL,
        "hourly_quality": hourly.HOURLY_QUALITY_SQL,
        "hourly_short_call": hourly.HOURLY_SHORT_CALL_SQL,
        "hourly_duration": hourly.HOURLY_DURATION_SQL,
        "baseline_stats": legacy.BASELINE_STATS_SQL,
        "hourly_quality_ratio": legacy.HOURLY_QUALITY_RATIO_SQL,
        "daily_quality_dual": legacy.DAILY_QUALITY_DUAL_SQL,
        "daily_volume_dual": legacy.DAILY_VOLUME_DUAL_SQL,
        "org_health_board": boards.ORG_HEALTH_BOARD_SQL,
    }
