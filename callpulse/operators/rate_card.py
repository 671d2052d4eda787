"""Rate card validation: publish keys that occur once, quarantine every row of an ambiguous key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callpulse import schemas

RATE_KEY = ["organization_code", "country", "product"]


def split_rate_card(price_list: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(published, quarantined). Keys compare exactly; no other cleaning is done."""
    counted = price_list.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*RATE_KEY)))
    cols = schemas.names(schemas.PRICE_LIST)
    published = counted.filter(F.col("_rows") == 1).select(*cols)
    quarantined = counted.filter(F.col("_rows") > 1).select(*cols)
    return published, quarantined


def rate_card(price_list: DataFrame) -> DataFrame:
    return split_rate_card(price_list)[0]


def changed_rates(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys that were added, removed or priced differently between two rate cards."""
    terms = [*RATE_KEY, "unit_cost", "conversation_cost", "bill_good_calls", "bill_short_calls", "bill_completed"]
    old, new = before.select(*terms), after.select(*terms)
    return old.subtract(new).union(new.subtract(old)).select(*RATE_KEY).distinct()


def rate_card_lookup(card: DataFrame, organization_name: str) -> DataFrame:
    """Rate rows of one organization name, compared exactly (case and white space count)."""
    return card.filter(F.col("organization_name") == F.lit(organization_name))


# Reference SQL (DuckDB) of the published rate card, as a CTE fragment over the raw view ``price_list``.
RATE_CARD_SQL = """
rate_card AS (
    SELECT organization_code, organization_name, country, product, unit_cost, conversation_cost, currency,
           pricing_unit, bill_good_calls, bill_short_calls, bill_completed
    FROM (SELECT *, count(*) OVER (PARTITION BY organization_code, country, product) AS key_rows FROM price_list)
    WHERE key_rows = 1
)"""

RATE_CARD_LOAD_SQL = "WITH" + RATE_CARD_SQL + "\nSELECT * FROM rate_card"

# The default organization of the lookup is the name with the most published rows (ties by name).
RATE_CARD_LOOKUP_SQL = "WITH" + RATE_CARD_SQL + """,
chosen AS (SELECT organization_name FROM rate_card GROUP BY organization_name
           ORDER BY count(*) DESC, organization_name LIMIT 1)
SELECT * FROM rate_card WHERE organization_name = (SELECT organization_name FROM chosen)"""
