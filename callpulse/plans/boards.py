"""Organization health board: current-month revenue next to today's five consensus severities."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callpulse.functions.clock import Clock
from callpulse.operators.detectors import METRICS
from callpulse.plans.detectors import current_summary, current_summary_sql
from callpulse.plans.revenue import REVENUE_BY_ORG_SQL, revenue_by_org

KEYS = ["organization_name", "country"]
SEVERITY_COLUMNS = {m: f"{m}_severity" for m in METRICS}


def _worst_for(metric: str):
    """Worst main severity of ``metric`` among organization codes sharing one name
    (CRITICAL > WARNING > FINE > INSUFFICIENT_DATA)."""
    sev = F.col("main_severity")
    rank = F.when(sev == "CRITICAL", 3).when(sev == "WARNING", 2).when(sev == "FINE", 1).otherwise(0)
    return F.max(F.when(F.col("metric") == metric, F.struct(rank.alias("r"), sev.alias("s"))))["s"]


def org_health_board(mart: DataFrame, daily: DataFrame, as_of) -> DataFrame:
    """Full outer combination on (organization_name, country): a missing side gives nulls.

    The five live summaries are stacked and pivoted in one aggregation, so the board needs one join
    (with the revenue side) instead of one per metric."""
    clock = Clock.of(as_of)
    money = revenue_by_org(mart, clock.date).select(*KEYS, "revenue", "comunicaciones")
    stacked = None
    for metric in SEVERITY_COLUMNS:
        part = current_summary(daily, metric).select(*KEYS, F.lit(metric).alias("metric"), "main_severity")
        stacked = part if stacked is None else stacked.unionByName(part)
    severities = stacked.groupBy(*KEYS).agg(*[_worst_for(m).alias(c) for m, c in SEVERITY_COLUMNS.items()])
    board = money.join(severities, KEYS, "full_outer")
    return (board.select(*KEYS, "revenue", "comunicaciones", *SEVERITY_COLUMNS.values())
                 .orderBy(F.col("revenue").desc_nulls_last(), *KEYS))


def org_health_board_sql() -> str:
    """Reference SQL (DuckDB) of the board at the default instant, the newest call or message start."""
    both = ("call_records", "wa_conversations")
    rank = "CASE main_severity WHEN 'CRITICAL' THEN 3 WHEN 'WARNING' THEN 2 WHEN 'FINE' THEN 1 ELSE 0 END"
    summaries = ",\n".join(f"sev_{m} AS ({current_summary_sql(m, clock_tables=both)})" for m in SEVERITY_COLUMNS)
    stacked = "\nUNION ALL ".join(f"SELECT organization_name, country, '{m}' AS metric, main_severity FROM sev_{m}"
                                  for m in SEVERITY_COLUMNS)
    pivots = ",\n       ".join(f"arg_max(main_severity, {rank}) FILTER (WHERE metric = '{m}') AS {c}"
                               for m, c in SEVERITY_COLUMNS.items())
    return f"""WITH money AS ({REVENUE_BY_ORG_SQL}),
{summaries},
stacked AS ({stacked}),
sev AS (SELECT organization_name, country,
       {pivots}
FROM stacked GROUP BY organization_name, country)
SELECT coalesce(money.organization_name, sev.organization_name) AS organization_name,
       coalesce(money.country, sev.country) AS country, money.revenue, money.comunicaciones,
       {", ".join(f"sev.{c}" for c in SEVERITY_COLUMNS.values())}
FROM money FULL OUTER JOIN sev ON money.organization_name = sev.organization_name AND money.country = sev.country"""


ORG_HEALTH_BOARD_SQL = org_health_board_sql()
