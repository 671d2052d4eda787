"""The atomic revenue mart: every call and WhatsApp communication priced from the rate card.

Calls are billed per started minute when their class is billable for the organization (good, short or
plain completed calls each have a flag); WhatsApp communications are always billed a conversation fee
plus a per-message price. A missing price row prices at 0 and bills nothing for calls.

The rate card is a dimension (one row per organization, country and product), so the price lookup is a
broadcast hash join behind a row-count check; the fact side is never shuffled for it and a hot
organization cannot skew it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse import schemas
from callpulse.functions.calendar import calendar_columns
from callpulse.functions.calls import billed_minutes
from callpulse.operators.joins import bounded_broadcast, is_small
from callpulse.operators.rate_card import RATE_KEY

MONEY = "decimal(18,4)"


def _zero() -> Column:
    return F.lit(0).cast(MONEY)


def _price_columns(card: DataFrame, product: str) -> DataFrame:
    return (card.filter(F.col("product") == F.lit(product))
                .select("organization_code", "country", "product", "unit_cost", "conversation_cost",
                        "bill_good_calls", "bill_short_calls", "bill_completed"))


def call_is_billable(classification: Column) -> Column:
    flag = (F.when(classification == "good_calls", F.col("bill_good_calls"))
             .when(classification == "short_calls", F.col("bill_short_calls"))
             .when(classification == "completed", F.col("bill_completed")))
    return F.coalesce(flag, F.lit(False))


def price_calls(calls: DataFrame, card: DataFrame, card_is_small: bool | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows of calls. ``calls`` has the narrow call columns (see ``operators.calls``) and those to ``carry``."""
    prices = bounded_broadcast(_price_columns(card, "PHONE_CALL"), small=card_is_small)
    joined = calls.withColumn("product", F.lit("PHONE_CALL")).join(prices, RATE_KEY, "left")
    units = F.coalesce(billed_minutes(F.col("call_duration_seconds")), F.lit(0)).cast(MONEY)
    unit_price = F.coalesce(F.col("unit_cost"), _zero())
    billable = call_is_billable(F.col("call_classification"))
    return joined.select(
        F.col("conversation_id").alias("communication_unique_id"),
        "communication_id", "ingested_at",
        F.col("created_at").alias("revenue_timestamp"),
        "organization_code", "organization_name", "country", "product", "call_classification",
        units.alias("units"),
        billable.alias("is_billable"),
        F.when(billable, units * unit_price).otherwise(_zero()).cast(MONEY).alias("revenue"),
        unit_price.cast(MONEY).alias("unit_price"),
        F.lit("minute").alias("pricing_unit"),
        F.col("provider_call_status").alias("call_status"),
        F.col("call_duration_seconds").alias("duration"), *carry,
    )


def price_messages(messages: DataFrame, card: DataFrame, card_is_small: bool | None = None, carry: tuple[str, ...] = ()) -> DataFrame:
    """Mart rows of WhatsApp communications; ``messages`` is the message detail with the columns to ``carry``."""
    prices = bounded_broadcast(_price_columns(card, "WHATSAPP_MESSAGE"), small=card_is_small)
    joined = messages.withColumn("product", F.lit("WHATSAPP_MESSAGE")).join(prices, RATE_KEY, "left")
    units = F.col("billing_messages").cast(MONEY)
    unit_price = F.coalesce(F.col("unit_cost"), _zero())
    return joined.select(
        F.col("communication_id").alias("communication_unique_id"),
        "communication_id", "ingested_at",
        F.col("created_at").alias("revenue_timestamp"),
        "organization_code", "organization_name", "country", "product",
        F.col("direction").alias("call_classification"),
        units.alias("units"),
        F.lit(True).alias("is_billable"),
        (F.coalesce(F.col("conversation_cost"), _zero()) + units * unit_price).cast(MONEY).alias("revenue"),
        unit_price.cast(MONEY).alias("unit_price"),
        F.lit("conversation+message").alias("pricing_unit"),
        F.lit(None).cast("string").alias("call_status"),
        F.lit(None).cast("int").alias("duration"), *carry,
    )


def repriced(mart: DataFrame, card: DataFrame) -> DataFrame:
    """The mart rows that ``card`` prices differently from what they carry, with their new prices."""
    prices = card.select(*RATE_KEY, "unit_cost", "conversation_cost", "bill_good_calls", "bill_short_calls", "bill_completed")
    is_call = F.col("product") == F.lit("PHONE_CALL")
    unit_price = F.coalesce(F.col("unit_cost"), _zero())
    fee = F.when(is_call, _zero()).otherwise(F.coalesce(F.col("conversation_cost"), _zero()))
    billable = ~is_call | call_is_billable(F.col("call_classification"))
    new = {"is_billable": billable, "unit_price": unit_price.cast(MONEY),
           "revenue": F.when(billable, fee + F.col("units") * unit_price).otherwise(_zero()).cast(MONEY)}
    joined = mart.join(bounded_broadcast(prices), RATE_KEY, "left").withColumns({f"new_{c}": v for c, v in new.items()})
    same = F.lit(True)
    for c in new:
        same = same & F.col(c).eqNullSafe(F.col(f"new_{c}"))
    return joined.filter(~same).select(*[F.col(f"new_{c}").alias(c) if c in new else F.col(c) for c in mart.columns])


def with_calendar(priced: DataFrame) -> DataFrame:
    out = priced.withColumns({"revenue_date": F.to_date(F.col("revenue_timestamp")),
                              "revenue_hour": F.hour("revenue_timestamp"),
                              "items": F.lit(1),
                              "currency": F.lit("USD")})
    return out.withColumns(calendar_columns(F.col("revenue_date")))


def priced_versions(calls: DataFrame, messages: DataFrame, card: DataFrame) -> DataFrame:
    """A mart row for every record version, with the time for which it was the latest one known."""
    times, small = ("known_from", "known_until"), is_small(card)
    return with_calendar(price_calls(calls, card, small, times).unionByName(price_messages(messages, card, small, times)))


def build_mart(calls: DataFrame, messages: DataFrame, card: DataFrame, keep_ingested_at: bool = False,
               card_is_small: bool | None = None) -> DataFrame:
    """Union of priced calls and priced messages with calendar columns, in the mart's column order.

    ``keep_ingested_at`` keeps the arrival time of the source record, which incremental refreshes use
    to decide which version of a row is newer. ``card_is_small`` passes a size check already made.
    """
    # one size check for both products, since each price table is a filter of the card; a caller may pass
    # the check made on the raw price list, of which the card is a subset
    small = is_small(card) if card_is_small is None else card_is_small
    mart = with_calendar(price_calls(calls, card, small).unionByName(price_messages(messages, card, small)))
    cols = schemas.names(schemas.REVENUE_MART) + (["ingested_at"] if keep_ingested_at else [])
    return mart.select(*cols)


# Reference SQL (DuckDB) of the revenue mart, as a CTE fragment; needs the calls, messages and rate_card
# fragments before it.
MART_SQL = """
priced AS (
    SELECT c.conversation_id AS communication_unique_id, c.communication_id, c.created_at AS revenue_timestamp,
           c.organization_code, c.organization_name, c.country, 'PHONE_CALL' AS product, c.call_classification,
           CAST(coalesce(c.call_duration_minutes, 0) AS DECIMAL(18,4)) AS units,
           coalesce(CASE c.call_classification WHEN 'good_calls' THEN r.bill_good_calls
                                               WHEN 'short_calls' THEN r.bill_short_calls
                                               WHEN 'completed' THEN r.bill_completed END, false) AS is_billable,
           CAST(coalesce(r.unit_cost, 0) AS DECIMAL(18,4)) AS unit_price, 'minute' AS pricing_unit,
           c.provider_call_status AS call_status, c.call_duration_seconds AS duration,
           CAST(0 AS DECIMAL(18,4)) AS conversation_fee
    FROM calls c LEFT JOIN rate_card r
      ON r.organization_code = c.organization_code AND r.country = c.country AND r.product = 'PHONE_CALL'
    UNION ALL
    SELECT m.communication_id, m.communication_id, m.created_at, m.organization_code, m.organization_name,
           m.country, 'WHATSAPP_MESSAGE', m.direction, CAST(m.billing_messages AS DECIMAL(18,4)), true,
           CAST(coalesce(r.unit_cost, 0) AS DECIMAL(18,4)), 'conversation+message', NULL, NULL,
           CAST(coalesce(r.conversation_cost, 0) AS DECIMAL(18,4))
    FROM messages m LEFT JOIN rate_card r
      ON r.organization_code = m.organization_code AND r.country = m.country AND r.product = 'WHATSAPP_MESSAGE'
),
mart AS (
    SELECT communication_unique_id, communication_id, revenue_timestamp,
           CAST(revenue_timestamp AS DATE) AS revenue_date, CAST(hour(revenue_timestamp) AS INTEGER) AS revenue_hour,
           CAST(date_trunc('month', revenue_timestamp) AS DATE) AS revenue_month,
           CAST(date_trunc('week', revenue_timestamp) AS DATE) AS revenue_week,
           CAST(date_trunc('quarter', revenue_timestamp) AS DATE) AS revenue_quarter,
           organization_code, organization_name, country, product, call_classification, 1 AS items, units,
           is_billable,
           CAST(CASE WHEN product = 'PHONE_CALL' THEN (CASE WHEN is_billable THEN units * unit_price ELSE 0 END)
                     ELSE conversation_fee + units * unit_price END AS DECIMAL(18,4)) AS revenue,
           unit_price, pricing_unit, 'USD' AS currency, call_status, duration,
           CAST(year(revenue_timestamp) AS INTEGER) AS revenue_year,
           CAST(month(revenue_timestamp) AS INTEGER) AS month_number,
           CAST(day(revenue_timestamp) AS INTEGER) AS day_of_month, dayname(revenue_timestamp) AS day_name,
           CAST(dayofweek(revenue_timestamp) + 1 AS INTEGER) AS day_of_week
    FROM priced
)"""
