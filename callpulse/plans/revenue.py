"""Revenue reports over the mart: month-to-date cards, growth rates, trends and breakdowns.

Every card that compares two periods reads the mart once: one filter covering both periods, then
conditional sums (a partial aggregate per task and one tiny final aggregate), instead of one scan per
period joined back together. Date predicates are on ``revenue_date`` plus the equivalent
``revenue_month`` / ``revenue_quarter`` predicate, so a stored mart partitioned by month is pruned.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callpulse.functions.calendar import day_of_quarter
from callpulse.functions.calls import count_if
from callpulse.functions.clock import as_date
from callpulse.functions.filters import Filters, apply_filters
from callpulse.operators.calls import CALLS_SQL
from callpulse.operators.joins import bounded_broadcast
from callpulse.operators.mart import MART_SQL
from callpulse.operators.messages import MESSAGES_SQL
from callpulse.operators.rate_card import RATE_CARD_SQL, RATE_KEY


def _month_start(d: dt.date) -> dt.date:
    return d.replace(day=1)


def _add_months(d: dt.date, months: int) -> dt.date:
    idx = d.year * 12 + (d.month - 1) + months
    return dt.date(idx // 12, idx % 12 + 1, 1)


def _quarter_start(d: dt.date) -> dt.date:
    return dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)


def _between(col: str, start: dt.date, end: dt.date) -> Column:
    return (F.col(col) >= F.lit(start)) & (F.col(col) <= F.lit(end))


def _month_to_date(as_of: dt.date) -> Column:
    start = _month_start(as_of)
    return _between("revenue_date", start, as_of) & (F.col("revenue_month") == F.lit(start))


def _sum_double(col: str = "revenue", cond: Column | None = None) -> Column:
    value = F.col(col) if cond is None else F.when(cond, F.col(col))
    return F.sum(value).cast("double")


def _growth_pct(a: Column, b: Column) -> Column:
    """round((a − b) × 100 / b, 1); null when b is null or 0."""
    return F.when(b.isNotNull() & (b != 0), F.round((a - b) * F.lit(100.0) / b, 1))


def _rate_pct(part: Column, whole: Column) -> Column:
    return F.when(whole > 0, F.round(part * F.lit(100.0) / whole, 1))


def _current_month(mart: DataFrame, as_of, filters: Filters | None) -> DataFrame:
    as_of = as_date(as_of)
    return apply_filters(mart, filters, "revenue_date").filter(_month_to_date(as_of))


def mtd_revenue(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    return _current_month(mart, as_of, filters).agg(_sum_double().alias("revenue_mtd"))


def mtd_communications(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    return _current_month(mart, as_of, filters).agg(F.count(F.lit(1)).cast("bigint").alias("comunicaciones_mtd"))


def billable_rate(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    return (_current_month(mart, as_of, filters)
            .agg(count_if(F.col("is_billable")).alias("b"), F.count(F.lit(1)).alias("n"))
            .select(_rate_pct(F.col("b"), F.col("n")).cast("double").alias("tasa_facturable_pct")))


def _periods(as_of: dt.date) -> dict[str, Column]:
    """Predicates of the periods the growth cards compare, all relative to ``as_of``."""
    month = _month_start(as_of)
    prev_month = _add_months(month, -1)
    last_year_month = _add_months(month, -12)
    quarter = _quarter_start(as_of)
    prev_quarter = _add_months(quarter, -3)
    k = (as_of - quarter).days
    return {
        "current_month": _month_to_date(as_of),
        "last_year_month": F.col("revenue_month") == F.lit(last_year_month),
        "last_year_month_cut": (F.col("revenue_month") == F.lit(last_year_month))
                               & (F.col("day_of_month") <= F.lit(as_of.day)),
        "prev_month_cut": (F.col("revenue_month") == F.lit(prev_month)) & (F.col("day_of_month") <= F.lit(as_of.day)),
        "current_quarter": _between("revenue_date", quarter, as_of) & (F.col("revenue_quarter") == F.lit(quarter)),
        "prev_quarter_cut": (F.col("revenue_quarter") == F.lit(prev_quarter))
                            & (F.datediff(F.col("revenue_date"), F.lit(prev_quarter)) <= F.lit(k)),
    }


def _growth(mart: DataFrame, as_of, filters, current: str, previous: str, name: str) -> DataFrame:
    p = _periods(as_date(as_of))
    scoped = apply_filters(mart, filters, "revenue_date").filter(p[current] | p[previous])
    return (scoped.agg(F.coalesce(_sum_double(cond=p[current]), F.lit(0.0)).alias("a"),
                       _sum_double(cond=p[previous]).alias("b"))
                  .select(_growth_pct(F.col("a"), F.col("b")).cast("double").alias(name)))


def yoy_rate(mart: DataFrame, as_of, filters: Filters | None = None, to_date: bool = False) -> DataFrame:
    """Month so far against the whole same month one year before (no day cut-off on the old month);
    with ``to_date`` the old month is cut at the same day of month, like the other growth cards."""
    previous = "last_year_month_cut" if to_date else "last_year_month"
    return _growth(mart, as_of, filters, "current_month", previous, "yoy_pct")


def mom_rate(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    """Month so far against the previous month cut at the same day of month."""
    return _growth(mart, as_of, filters, "current_month", "prev_month_cut", "mom_pct")


def qoq_rate(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    """Quarter so far against the previous quarter cut at the same day of quarter."""
    return _growth(mart, as_of, filters, "current_quarter", "prev_quarter_cut", "qoq_pct")


def revenue_kpi_board(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    """All month-to-date cards in one scan and one aggregate: the six values of the single-card reports."""
    as_of = as_date(as_of)
    p = _periods(as_of)
    scoped = apply_filters(mart, filters, "revenue_date").filter(
        p["current_month"] | p["last_year_month"] | p["prev_month_cut"] | p["current_quarter"] | p["prev_quarter_cut"])
    cur = p["current_month"]
    agg = scoped.agg(
        _sum_double(cond=cur).alias("revenue_mtd"),
        count_if(cur).alias("comunicaciones_mtd"),
        count_if(cur & F.col("is_billable")).alias("billables"),
        _sum_double(cond=p["last_year_month"]).alias("b_yoy"),
        _sum_double(cond=p["prev_month_cut"]).alias("b_mom"),
        F.coalesce(_sum_double(cond=p["current_quarter"]), F.lit(0.0)).alias("a_qoq"),
        _sum_double(cond=p["prev_quarter_cut"]).alias("b_qoq"),
    )
    a = F.coalesce(F.col("revenue_mtd"), F.lit(0.0))
    return agg.select(
        "revenue_mtd",
        F.col("comunicaciones_mtd").cast("bigint"),
        _rate_pct(F.col("billables"), F.col("comunicaciones_mtd")).cast("double").alias("tasa_facturable_pct"),
        _growth_pct(a, F.col("b_yoy")).cast("double").alias("yoy_pct"),
        _growth_pct(a, F.col("b_mom")).cast("double").alias("mom_pct"),
        _growth_pct(F.col("a_qoq"), F.col("b_qoq")).cast("double").alias("qoq_pct"),
    )


def _running(trend: DataFrame, day: str, *values: str) -> DataFrame:
    """Running totals of ``values`` in ``day`` order. The window has no partition key on purpose: it runs
    over the aggregated trend, at most 92 rows, never over mart rows."""
    w = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return trend.withColumns({v: F.sum(v).over(w) for v in values})


def mom_trend(mart: DataFrame, as_of, filters: Filters | None = None, cumulative: bool = False) -> DataFrame:
    """Per day of month: revenue of this month and of the previous month, days up to as_of's day;
    with ``cumulative`` each day shows the month's running total instead."""
    as_of = as_date(as_of)
    p = _periods(as_of)
    scoped = apply_filters(mart, filters, "revenue_date").filter(p["current_month"] | p["prev_month_cut"])
    trend = (scoped.groupBy("day_of_month")
                   .agg(F.coalesce(_sum_double(cond=p["current_month"]), F.lit(0.0)).alias("revenue_mes_actual"),
                        F.coalesce(_sum_double(cond=p["prev_month_cut"]), F.lit(0.0)).alias("revenue_mes_anterior")))
    if cumulative:
        trend = _running(trend, "day_of_month", "revenue_mes_actual", "revenue_mes_anterior")
    return trend.orderBy("day_of_month")


def qoq_trend(mart: DataFrame, as_of, filters: Filters | None = None, cumulative: bool = False) -> DataFrame:
    """Per day of quarter: revenue of this quarter and of the previous one, days up to as_of's; with
    ``cumulative`` each day shows the quarter's running total instead."""
    as_of = as_date(as_of)
    quarter = _quarter_start(as_of)
    prev_quarter = _add_months(quarter, -3)
    k = (as_of - quarter).days + 1
    doq = day_of_quarter(F.col("revenue_date"))
    cur = _between("revenue_date", quarter, as_of) & (F.col("revenue_quarter") == F.lit(quarter))
    prev = (F.col("revenue_quarter") == F.lit(prev_quarter)) & (doq <= F.lit(k))
    scoped = apply_filters(mart, filters, "revenue_date").filter(cur | prev)
    trend = (scoped.groupBy(doq.cast("int").alias("day_of_quarter"))
                   .agg(F.coalesce(_sum_double(cond=cur), F.lit(0.0)).alias("revenue_q_actual"),
                        F.coalesce(_sum_double(cond=prev), F.lit(0.0)).alias("revenue_q_anterior")))
    if cumulative:
        trend = _running(trend, "day_of_quarter", "revenue_q_actual", "revenue_q_anterior")
    return trend.orderBy("day_of_quarter")


def revenue_by_org(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    """Current month per organization name and country (a renamed organization shows once per name)."""
    return (_current_month(mart, as_of, filters)
            .groupBy("organization_name", "country")
            .agg(_sum_double().alias("revenue"),
                 F.count(F.lit(1)).cast("bigint").alias("comunicaciones"),
                 count_if(F.col("is_billable")).alias("billables"))
            .withColumn("tasa_facturable_pct", _rate_pct(F.col("billables"), F.col("comunicaciones")).cast("double"))
            .orderBy(F.col("revenue").desc()))


def calls_by_classification(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    scoped = _current_month(mart, as_of, filters).filter(F.col("product") == "PHONE_CALL")
    return (scoped.groupBy("call_classification")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("cantidad"), _sum_double().alias("revenue"))
                  .orderBy(F.col("cantidad").desc()))


def revenue_by_product(mart: DataFrame, as_of, filters: Filters | None = None) -> DataFrame:
    return (_current_month(mart, as_of, filters)
            .groupBy("product")
            .agg(_sum_double().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("comunicaciones"))
            .orderBy(F.col("revenue").desc()))


def monthly_product_summary(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Billable rows per month, organization name and country, split by product."""
    call = F.col("product") == "PHONE_CALL"
    wa = F.col("product") == "WHATSAPP_MESSAGE"
    scoped = apply_filters(mart, filters, "revenue_date").filter(F.col("is_billable"))
    return (scoped.groupBy("revenue_month", "organization_name", "country")
                  .agg(F.coalesce(_sum_double("units", call), F.lit(0.0)).alias("minutos_billables"),
                       F.coalesce(_sum_double("units", wa), F.lit(0.0)).alias("mensajes_billables"),
                       count_if(call).alias("total_llamadas"),
                       count_if(wa).alias("total_whatsapp"),
                       _sum_double().alias("revenue_total"),
                       F.coalesce(_sum_double(cond=call), F.lit(0.0)).alias("revenue_llamadas"),
                       F.coalesce(_sum_double(cond=wa), F.lit(0.0)).alias("revenue_whatsapp"))
                  .select("revenue_month", F.date_format("revenue_month", "yyyy-MM").alias("mes"),
                          "organization_name", "country", "minutos_billables", "mensajes_billables",
                          "total_llamadas", "total_whatsapp", "revenue_total", "revenue_llamadas",
                          "revenue_whatsapp")
                  .orderBy(F.col("revenue_month").desc(), "organization_name", "country"))


def total_revenue(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    return apply_filters(mart, filters, "revenue_date").agg(_sum_double().alias("revenue"))


def daily_revenue(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    return (apply_filters(mart, filters, "revenue_date")
            .groupBy("revenue_date")
            .agg(_sum_double().alias("revenue"), F.count(F.lit(1)).cast("bigint").alias("comunicaciones"))
            .orderBy("revenue_date"))


def _period_over_period(mart: DataFrame, filters: Filters | None, period: str, pct_name: str) -> DataFrame:
    """Revenue per period with the nearest earlier period present and the change in percent.

    LAG runs after the aggregation, over one row per period (a few hundred rows at most), so the
    single-partition window is harmless at any data size.
    """
    per = (apply_filters(mart, filters, "revenue_date")
           .groupBy(period).agg(_sum_double().alias("revenue")))
    prev = F.lag("revenue").over(Window.orderBy(period))
    return (per.withColumn("revenue_anterior", prev)
               .withColumn(pct_name, _growth_pct(F.col("revenue"), F.col("revenue_anterior")).cast("double"))
               .orderBy(F.col(period).desc()))


def monthly_revenue(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    return _period_over_period(mart, filters, "revenue_month", "mom_pct")


def quarterly_revenue(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    return _period_over_period(mart, filters, "revenue_quarter", "qoq_pct")


def weekly_revenue(mart: DataFrame, filters: Filters | None = None) -> DataFrame:
    """Weeks start on Monday (the mart's revenue_week)."""
    return _period_over_period(mart, filters, "revenue_week", "wow_pct")


def mart_health(mart: DataFrame, since) -> DataFrame:
    """Rows, revenue and billable rows per organization name since a date (names compare exactly)."""
    return (mart.filter(F.col("revenue_date") >= F.lit(as_date(since)))
                .groupBy("organization_name")
                .agg(F.count(F.lit(1)).cast("bigint").alias("registros"), _sum_double().alias("revenue"),
                     count_if(F.col("is_billable")).alias("billables"))
                .orderBy(F.col("registros").desc()))


def classification_distribution(mart: DataFrame, organization_name: str) -> DataFrame:
    scoped = mart.filter((F.col("organization_name") == F.lit(organization_name))
                         & (F.col("product") == "PHONE_CALL"))
    return (scoped.groupBy("call_classification")
                  .agg(F.count(F.lit(1)).cast("bigint").alias("cantidad"),
                       count_if(F.col("is_billable")).alias("billables"))
                  .orderBy(F.col("cantidad").desc()))


def mart_freshness(mart: DataFrame) -> DataFrame:
    return mart.agg(F.max("revenue_timestamp").alias("ultima_actualizacion"))


def unpriced_traffic(mart: DataFrame, card: DataFrame) -> DataFrame:
    """Mart rows whose (organization, country, product) found no published rate row.

    The anti join probes the broadcast key set of the rate card, so the mart is not shuffled for it.
    """
    keys = bounded_broadcast(card.select(*RATE_KEY).distinct())
    return (mart.join(keys, RATE_KEY, "left_anti")
                .groupBy("organization_code", "organization_name", "country", "product")
                .agg(F.count(F.lit(1)).cast("bigint").alias("comunicaciones"),
                     _sum_double("units").alias("units"))
                .orderBy(F.col("comunicaciones").desc()))


# Reference SQL (DuckDB) of the reports over the raw views call_records, wa_conversations and price_list,
# at the default evaluation date (the date of the newest communication); used by the tests.
def _with_mart() -> str:
    return "WITH" + ",".join([CALLS_SQL, MESSAGES_SQL, RATE_CARD_SQL, MART_SQL])


REVENUE_DATES_SQL = """,
rp AS (
    SELECT d, CAST(date_trunc('month', d) AS DATE) AS m0,
           CAST(date_trunc('month', d) - INTERVAL 1 MONTH AS DATE) AS pm0,
           CAST(date_trunc('month', d) - INTERVAL 12 MONTH AS DATE) AS ly0,
           CAST(date_trunc('quarter', d) AS DATE) AS q0,
           CAST(date_trunc('quarter', d) - INTERVAL 3 MONTH AS DATE) AS pq0
    FROM (SELECT CAST(max(t) AS DATE) AS d
          FROM (SELECT max(created_at AT TIME ZONE 'UTC') AS t FROM call_records
                UNION ALL SELECT max(created_at AT TIME ZONE 'UTC') FROM wa_conversations))
),
cur AS (SELECT mart.* FROM mart, rp WHERE revenue_date BETWEEN rp.m0 AND rp.d)"""

_BASE = _with_mart() + REVENUE_DATES_SQL

MTD_REVENUE_SQL = _BASE + "\nSELECT CAST(sum(revenue) AS DOUBLE) AS revenue_mtd FROM cur"
MTD_COMMUNICATIONS_SQL = _BASE + "\nSELECT CAST(count(*) AS BIGINT) AS comunicaciones_mtd FROM cur"
BILLABLE_RATE_SQL = _BASE + """
SELECT CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE is_billable) * 100.0 / count(*), 1) END
       AS tasa_facturable_pct FROM cur"""

_GROWTH_TERMS = """
terms AS (
    SELECT coalesce(CAST(sum(revenue) FILTER (WHERE revenue_date BETWEEN rp.m0 AND rp.d) AS DOUBLE), 0) AS a_month,
           CAST(sum(revenue) FILTER (WHERE revenue_month = rp.ly0) AS DOUBLE) AS b_yoy,
           CAST(sum(revenue) FILTER (WHERE revenue_month = rp.pm0 AND day_of_month <= day(rp.d)) AS DOUBLE) AS b_mom,
           coalesce(CAST(sum(revenue) FILTER (WHERE revenue_date BETWEEN rp.q0 AND rp.d) AS DOUBLE), 0) AS a_qoq,
           CAST(sum(revenue) FILTER (WHERE revenue_quarter = rp.pq0
                                       AND revenue_date - rp.pq0 <= rp.d - rp.q0) AS DOUBLE) AS b_qoq
    FROM mart, rp GROUP BY ALL
)"""


def _pct(a: str, b: str) -> str:
    return f"CASE WHEN {b} IS NOT NULL AND {b} <> 0 THEN round(({a} - {b}) * 100 / {b}, 1) END"


YOY_RATE_SQL = _BASE + "," + _GROWTH_TERMS + f"\nSELECT {_pct('a_month', 'b_yoy')} AS yoy_pct FROM terms"
MOM_RATE_SQL = _BASE + "," + _GROWTH_TERMS + f"\nSELECT {_pct('a_month', 'b_mom')} AS mom_pct FROM terms"
QOQ_RATE_SQL = _BASE + "," + _GROWTH_TERMS + f"\nSELECT {_pct('a_qoq', 'b_qoq')} AS qoq_pct FROM terms"
REVENUE_KPI_BOARD_SQL = _BASE + "," + _GROWTH_TERMS + f"""
SELECT (SELECT CAST(sum(revenue) AS DOUBLE) FROM cur) AS revenue_mtd,
       (SELECT CAST(count(*) AS BIGINT) FROM cur) AS comunicaciones_mtd,
       (SELECT CASE WHEN count(*) > 0 THEN round(count(*) FILTER (WHERE is_billable) * 100.0 / count(*), 1) END
        FROM cur) AS tasa_facturable_pct,
       {_pct('a_month', 'b_yoy')} AS yoy_pct, {_pct('a_month', 'b_mom')} AS mom_pct,
       {_pct('a_qoq', 'b_qoq')} AS qoq_pct
FROM terms"""

MOM_TREND_SQL = _BASE + """
SELECT day_of_month,
       coalesce(CAST(sum(revenue) FILTER (WHERE revenue_date BETWEEN rp.m0 AND rp.d) AS DOUBLE), 0) AS revenue_mes_actual,
       coalesce(CAST(sum(revenue) FILTER (WHERE revenue_month = rp.pm0) AS DOUBLE), 0) AS revenue_mes_anterior
FROM mart, rp
WHERE revenue_date BETWEEN rp.m0 AND rp.d OR (revenue_month = rp.pm0 AND day_of_month <= day(rp.d))
GROUP BY day_of_month"""

QOQ_TREND_SQL = _BASE + """
SELECT CAST(revenue_date - revenue_quarter + 1 AS INTEGER) AS day_of_quarter,
       coalesce(CAST(sum(revenue) FILTER (WHERE revenue_quarter = rp.q0) AS DOUBLE), 0) AS revenue_q_actual,
       coalesce(CAST(sum(revenue) FILTER (WHERE revenue_quarter = rp.pq0) AS DOUBLE), 0) AS revenue_q_anterior
FROM mart, rp
WHERE (revenue_date BETWEEN rp.q0 AND rp.d)
   OR (revenue_quarter = rp.pq0 AND revenue_date - revenue_quarter <= rp.d - rp.q0)
GROUP BY 1"""

REVENUE_BY_ORG_SQL = _BASE + """
SELECT organization_name, country, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(count(*) AS BIGINT) AS comunicaciones, CAST(count(*) FILTER (WHERE is_billable) AS BIGINT) AS billables,
       round(count(*) FILTER (WHERE is_billable) * 100.0 / count(*), 1) AS tasa_facturable_pct
FROM cur GROUP BY organization_name, country"""

CALLS_BY_CLASSIFICATION_SQL = _BASE + """
SELECT call_classification, CAST(count(*) AS BIGINT) AS cantidad, CAST(sum(revenue) AS DOUBLE) AS revenue
FROM cur WHERE product = 'PHONE_CALL' GROUP BY call_classification"""

REVENUE_BY_PRODUCT_SQL = _BASE + """
SELECT product, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS comunicaciones
FROM cur GROUP BY product"""

MONTHLY_PRODUCT_SUMMARY_SQL = _with_mart() + """
SELECT revenue_month, strftime(revenue_month, '%Y-%m') AS mes, organization_name, country,
       coalesce(CAST(sum(units) FILTER (WHERE product = 'PHONE_CALL') AS DOUBLE), 0) AS minutos_billables,
       coalesce(CAST(sum(units) FILTER (WHERE product = 'WHATSAPP_MESSAGE') AS DOUBLE), 0) AS mensajes_billables,
       CAST(count(*) FILTER (WHERE product = 'PHONE_CALL') AS BIGINT) AS total_llamadas,
       CAST(count(*) FILTER (WHERE product = 'WHATSAPP_MESSAGE') AS BIGINT) AS total_whatsapp,
       CAST(sum(revenue) AS DOUBLE) AS revenue_total,
       coalesce(CAST(sum(revenue) FILTER (WHERE product = 'PHONE_CALL') AS DOUBLE), 0) AS revenue_llamadas,
       coalesce(CAST(sum(revenue) FILTER (WHERE product = 'WHATSAPP_MESSAGE') AS DOUBLE), 0) AS revenue_whatsapp
FROM mart WHERE is_billable GROUP BY revenue_month, organization_name, country"""

TOTAL_REVENUE_SQL = _with_mart() + "\nSELECT CAST(sum(revenue) AS DOUBLE) AS revenue FROM mart"
DAILY_REVENUE_SQL = _with_mart() + """
SELECT revenue_date, CAST(sum(revenue) AS DOUBLE) AS revenue, CAST(count(*) AS BIGINT) AS comunicaciones
FROM mart GROUP BY revenue_date"""


def _period_sql(period: str, pct: str) -> str:
    return _with_mart() + f""",
per AS (SELECT {period}, CAST(sum(revenue) AS DOUBLE) AS revenue FROM mart GROUP BY {period}),
lagged AS (SELECT {period}, revenue, lag(revenue) OVER (ORDER BY {period}) AS revenue_anterior FROM per)
SELECT {period}, revenue, revenue_anterior, {_pct('revenue', 'revenue_anterior')} AS {pct} FROM lagged"""


MONTHLY_REVENUE_SQL = _period_sql("revenue_month", "mom_pct")
QUARTERLY_REVENUE_SQL = _period_sql("revenue_quarter", "qoq_pct")
WEEKLY_REVENUE_SQL = _period_sql("revenue_week", "wow_pct")

MART_HEALTH_SQL = _BASE + """
SELECT organization_name, CAST(count(*) AS BIGINT) AS registros, CAST(sum(revenue) AS DOUBLE) AS revenue,
       CAST(count(*) FILTER (WHERE is_billable) AS BIGINT) AS billables
FROM mart, rp WHERE revenue_date >= rp.m0 GROUP BY organization_name"""

# The default organization is the name with the most call records (ties by name).
CLASSIFICATION_DISTRIBUTION_SQL = _with_mart() + """,
chosen AS (SELECT organization_name FROM call_records GROUP BY organization_name
           ORDER BY count(*) DESC, organization_name LIMIT 1)
SELECT call_classification, CAST(count(*) AS BIGINT) AS cantidad,
       CAST(count(*) FILTER (WHERE is_billable) AS BIGINT) AS billables
FROM mart WHERE product = 'PHONE_CALL' AND organization_name = (SELECT organization_name FROM chosen)
GROUP BY call_classification"""

MART_FRESHNESS_SQL = _with_mart() + "\nSELECT max(revenue_timestamp) AS ultima_actualizacion FROM mart"

UNPRICED_TRAFFIC_SQL = _with_mart() + """
SELECT organization_code, organization_name, country, product, CAST(count(*) AS BIGINT) AS comunicaciones,
       CAST(sum(units) AS DOUBLE) AS units
FROM mart m
WHERE NOT EXISTS (SELECT 1 FROM rate_card r WHERE r.organization_code = m.organization_code
                  AND r.country = m.country AND r.product = m.product)
GROUP BY organization_code, organization_name, country, product"""

REVENUE_MART_SQL = _with_mart() + "\nSELECT * FROM mart"
